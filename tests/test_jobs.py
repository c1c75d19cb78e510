"""Training jobs end to end: the command-line job writes model, scored rows and a report that agrees
with the scored rows; landed JSON feed pages read back unchanged."""

from __future__ import annotations

import json
import math
import os
import tempfile
from epiframe.sources.feed import ingest_pages
from epiframe.sources.tables import read_api_pages, read_api_pages_json


def test_feed_pages_round_trip_through_json(spark, sf001):
    root = tempfile.mkdtemp(prefix="feed-json-")
    pages = read_api_pages(spark, sf001)
    pages.write.mode("overwrite").json(f"{root}/pages")
    # Spark writes one JSON document per line; a multi-line reader accepts one document per file.
    back = spark.read.schema(pages.schema).json(f"{root}/pages")
    assert sorted(map(tuple, ingest_pages(back).collect())) == sorted(map(tuple, ingest_pages(pages).collect()))
    single = f"{root}/single.json"
    with open(single, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"page_id": 1, "fetch_id": 7, "start": 0, "rows": 2, "nhits": 0, "records": []}, indent=2))
    one = read_api_pages_json(spark, single)
    assert one.count() == 1 and ingest_pages(one).count() == 0
    assert ingest_pages(one).columns == ingest_pages(pages).columns
