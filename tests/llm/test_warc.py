import base64
import gzip
import hashlib
import io

import pytest

from epiframe.llm.warc import archive_pages, mark_revisits, read_archives, read_records, record_bytes, write_archives

HTML = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<p>a</p>", "b"]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(k, None if k == 2 else f"http://h/{k}\n", h, "extra") for k, h in enumerate(HTML)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)


def test_round_trip(pages):
    got = {r.page_id: r for r in archive_pages(pages).collect()}
    assert sorted(got) == list(range(len(HTML)))
    for k, text in enumerate(HTML):
        data = (text or "").encode()
        first = max(j for j, other in enumerate(HTML) if (other or "") == (text or ""))
        r = got[k]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == k else ("revisit", first))
        assert bytes(r.payload) == (data if first == k else b"")


def test_small_payloads_are_stored_each(pages):
    rows = mark_revisits(pages, min_bytes=9).collect()
    assert all(r.refers_to is None for r in rows)


def test_archives_are_standard_gzip_and_damage_is_noticed():
    record = record_bytes({"WARC-Type": "response"}, b"block")
    assert gzip.decompress(record * 2).count(b"WARC/1.1\r\n") == 2
    assert [b for _, b in read_records(io.BytesIO(record * 3))] == [b"block"] * 3
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record[:-4])))
    wrong = gzip.compress(gzip.decompress(record).replace(b"\r\n\r\nblock", b"\r\n\r\nblack"))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(wrong)))


def test_no_pages(pages, tmp_path):
    folder = tmp_path.as_uri()
    assert read_archives(write_archives(mark_revisits(pages.limit(0)), folder), folder).collect() == []
