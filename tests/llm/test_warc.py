from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path

from velotrack.llm.warc import read_records, write_archives


def test_round_trip_and_revisits(spark, workdir):
    long, short = "é" * 200, "x" * 99
    rows = [(5, "http://a/ü b\r\nX: y", long), (3, "http://b", long), (9, None, long), (1, "u", short),
            (2, "u", short), (4, "u", None), (6, "u", ""), (3, "http://b", long), (None, "n", long),
            (7, "u", "a\r\n\r\nb" * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest")
    index = write_archives(pages, workdir + "/archive", "2024-01-01T00:00:00Z")
    found = read_records(index, workdir + "/archive").collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for key, url, html in rows:
        payload, r = (html or "").encode(), by_id[key]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), sha256(payload).hexdigest())
        revisit = html == long and key != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    one = read_records(index.where("page_id = 7"), workdir + "/archive").collect()
    assert [r.page_id for r in one] == [7]
    files = list(Path(workdir, "archive").glob("*.warc.gz"))
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files) == len(rows)
    empty = write_archives(pages.limit(0), workdir + "/none", "2024-01-01T00:00:00Z")
    assert read_records(empty, workdir + "/none").count() == 0
