import gzip
import hashlib
import io

import zstandard

from lodgeprep.llm import warc

PAGES = [(1, "http://a.com/", "x" * 1000), (2, None, "x" * 1000), (3, "http://a b/\n", "x" * 999),
         (4, "http://c/", "x" * 999), (5, "", None), (6, "http://é/", "ü☃" * 700), (7, "http://d/", "x" * 1000)]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = f"file://{tmp_path}/archives"
    files = warc.write_archives(pages, folder, max_archive_bytes=300)
    assert files.count() > 3
    rows = {int(r["record_id"][10:-1]): r for r in warc.read_archives(files, folder).collect()}
    assert len(rows) == len(PAGES)
    for key, _, html in PAGES:
        data, r = (html or "").encode(), rows[key]
        assert r["problem"] is None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        if key in (1, 2):
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", "<urn:page:7>", None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = warc.write_archives(pages, f"file://{tmp_path}/none")
    assert warc.read_archives(files, f"file://{tmp_path}/none").count() == 0


def test_dictionary_samples_are_bounded(spark):
    pages = spark.range(2000).selectExpr("id % 900 AS page_id", "repeat(concat(id, ' '), 30000) AS html")
    samples = [bytes(r[0]) for r in warc.dictionary_samples(pages, "page_id", "html").collect()]
    assert len(samples) == warc.DICTIONARY_PAYLOADS
    assert max(map(len, samples)) == warc.SAMPLE_BYTES


def test_repeated_keys(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "x" * 2000), (1, None, "x" * 2000), (1, None, "y"), (None, None, "z")],
                                  "page_id long, url string, html string")
    files = warc.write_archives(pages, f"file://{tmp_path}/twice")
    rows = warc.read_archives(files, f"file://{tmp_path}/twice").collect()
    assert [r["problem"] for r in rows] == [None] * 4
    assert sorted(r["payload_bytes"] for r in rows) == [1, 1, 2000, 2000]


def record(text="hello"):
    row = {"key": 1, "url": "http://a/", "payload": text.encode(), "refers_to": None,
           "digest": hashlib.sha1(text.encode()).hexdigest()}
    return warc.record(row, "2024-01-01T00:00:00Z")


def test_damaged_records():
    # The damage below is made up for the test.
    good = record()
    assert warc.parse(good).problem is None
    assert "digest" in warc.parse(good.replace(b"hello", b"hallo")).problem
    assert "length" in warc.parse(good[:-5] + good[-4:]).problem
    assert "missing" in warc.parse(good.replace(b"WARC-Date", b"X-Date")).problem
    assert warc.parse(b"").problem == warc.parse(gzip.compress(good)).problem == "no WARC header"


def test_damaged_archives():
    # The damage below is made up for the test.
    frame = zstandard.compress(record())
    for chunk in (1, 7, 1 << 20):
        assert [p for _, p in warc.frames(io.BytesIO(frame + frame), chunk)] == [None, None]
        assert [p for _, p in warc.frames(io.BytesIO(frame + frame[:-9]), chunk)][1] == "the archive ends inside a frame"
        assert "damaged" in [p for _, p in warc.frames(io.BytesIO(frame + b"not a frame"), chunk)][1]
