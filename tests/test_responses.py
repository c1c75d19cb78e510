"""The daily feed job on raw responses made up for the tests."""

import datetime as dt
import json

import pytest

from epiframe.sources.responses import load_feed_history

FIRST, SECOND, THIRD = (dt.date(2021, 3, d) for d in (5, 6, 8))


def record(name, age=30, **fields):
    fields = {"id_registro": 7, "fecha_actualizacion": "2021-03-04", "sexo": "MUJER ", "edad": age, **fields}
    return {"recordid": name, "record_timestamp": "2021-03-04T08:00:00Z", "fields": fields, "unknown": 1}


def land(root, day, fetch, page, nhits, records):
    folder = root / f"fetch_date={day}" / f"fetch_id={fetch}" / f"page_id={page}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "response.json").write_text(json.dumps({"nhits": nhits, "records": records}, indent=1), encoding="utf-8")


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing"
    land(root, FIRST, 1, 9, 3, [record("a"), record("b", sexo="é, \"x\"\n")])
    land(root, FIRST, 1, 10, 3, [record("b", 41), record("c", edad=None)])
    land(root, FIRST, 1, 11, 3, [])
    land(root, SECOND, 2, 1, 5, [record("a", 50, fecha_actualizacion="4/3/2021")])
    land(root, THIRD, 3, 1, 0, None)
    return root


def rows(spark, table):
    return sorted((str(r.fetch_date), r.fetch_id, r.recordid, r.age) for r in spark.table(table).collect())


ALL = [("2021-03-05", 1, "a", 30), ("2021-03-05", 1, "b", 41), ("2021-03-05", 1, "c", None), ("2021-03-06", 2, "a", 50)]


def test_days_load_in_order_and_repeat_harmlessly(spark, landing, tmp_path):
    load = lambda day, **how: load_feed_history(spark, str(landing), "feed_history", day, path=str(tmp_path / "table"), **how)
    assert load(FIRST) == [FIRST]
    assert rows(spark, "feed_history") == ALL[:3]
    assert load(THIRD) == [SECOND, THIRD]
    assert load(SECOND) == [SECOND]
    assert rows(spark, "feed_history") == ALL
    row = spark.table("feed_history").where("recordid = 'a' AND fetch_id = 1").first()
    assert (row.sex, row.update_date, row.case_id) == ("MUJER ", dt.date(2021, 3, 4), 7)
    assert spark.table("feed_history").where("fetch_id = 2").first().update_date is None
    assert [(r.fetch_id, r.nhits, r.distinct_records) for r in spark.table("feed_history_incomplete").collect()] == [(2, 5, 1)]

    # A corrected response without records empties its day, and only that.
    land(landing, SECOND, 2, 1, 0, [])
    load(SECOND)
    assert rows(spark, "feed_history") == ALL[:3]
    assert spark.table("feed_history_incomplete").count() == 0
    load(FIRST, mode="append")
    assert spark.table("feed_history").groupBy("fetch_id", "recordid").count().where("count = 2").count() == 3

    # Another session does not know the table, but finds it where it lies; days without rows are read again.
    spark.sql("DROP TABLE feed_history")
    assert load(THIRD) == [SECOND, THIRD]
    assert spark.table("feed_history").count() == 6


def test_first_run_takes_all_days(spark, landing, tmp_path):
    load_feed_history(spark, str(landing), "feed_at_once", THIRD, path=str(tmp_path / "table"))
    assert spark.table("feed_at_once").count() == 4
    with pytest.raises(ValueError):
        load_feed_history(spark, str(landing), "feed_at_once", THIRD, mode="replace")
    assert load_feed_history(spark, str(tmp_path / "nowhere"), "feed_at_once", THIRD) == []
