"""Archives read in small splits give back every record."""

import hashlib

from opsframe.llm import warc


def test_round_trip_in_small_splits(spark, out_dir):
    long = "é<p>text</p>\r\n\r\n" * 120
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [None, "", "short", "short", long, long, long + "x", fake, "WARC/1.0\r\n", fake * 30, "x" + fake * 30,
             "WARC/1.0\r\nContent-Length: 99999\r\n\r\n" + long, fake * 30, "\r\n\r\n" * 500]
    pages += [f"page {i} " * (i % 300) for i in range(200)]
    rows = [(i, None if i == 3 else f"http://x.test/{i}\n", html, "x") for i, html in enumerate(pages)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3),
                     f"{out_dir}/a")
    stored = {}
    for i, html in enumerate(pages):
        if len((html or "").encode()) >= 1000:
            stored[html] = i
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", "7777", "100m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = {r.record: r for r in warc.read_records(spark, f"{out_dir}/a").collect()}
            assert len(found) == len(pages)
            for i, html in enumerate(pages):
                r, raw = found[f"<urn:page:{i}>"], (html or "").encode()
                assert (r.payload_bytes, r.digest) == (len(raw), hashlib.sha1(raw).hexdigest()), i
                other = stored.get(html, i)
                assert (r.kind, r.refers_to) == (("response", None) if other == i else ("revisit", f"<urn:page:{other}>"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_pages(spark, out_dir):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{out_dir}/a")
    assert warc.read_records(spark, f"{out_dir}/a").count() == 0
