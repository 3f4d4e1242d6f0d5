"""Landing files with unusual text: bare quotes, wide headers, byte-order marks and compression."""

from __future__ import annotations

import gzip
from pathlib import Path

from pyspark.sql import functions as F

from velotrack.operators.layouts import surrogate_ids
from velotrack.sources.landing import read_landing_folder, scan_landing


def landed(spark, workdir, name, content):
    folder = Path(workdir, "occ_day=20220101", "batch_id=20220102000000")
    folder.mkdir(parents=True)
    (folder / name).write_bytes(content)
    rows = scan_landing(read_landing_folder(spark, workdir)).orderBy("ROW_ID").collect()
    return [(r.ROW_ID, r.BIKE_MODEL, r.NEIGHBOURHOOD) for r in rows]


def test_bare_quotes_do_not_open_a_field(spark, workdir):
    text = 'ROW_ID,BIKE_MODEL,NEIGHBOURHOOD\n1,fx 26" x,a\n2,"two\nlines, 5"" y",b\n3,"q"" 1\nb 7"" ,c\n"" d",c\n4,z,d\n'
    assert landed(spark, workdir, "a.csv", text.encode()) == [
        (1, 'fx 26" x', "a"), (2, 'two\nlines, 5" y', "b"), (3, 'q" 1\nb 7" ,c\n" d', "c"), (4, "z", "d")]


def test_columns_of_a_wide_header(spark, workdir):
    header = ",".join([f"extra{i}" for i in range(97)] + ["ROW_ID", "BIKE_MODEL", "NEIGHBOURHOOD"])
    text = f"{header}\n{',' * 97}1,m,n\n"
    assert landed(spark, workdir, "a.csv", text.encode()) == [(1, "m", "n")]


def test_byte_order_mark_and_compressed_file(spark, workdir):
    text = "ROW_ID,BIKE_MODEL,NEIGHBOURHOOD\n1,m,n\n2,é,o\n"
    expected = [(1, "m", "n"), (2, "é", "o")]
    assert landed(spark, workdir + "/bom", "a.csv", b"\xef\xbb\xbf" + text.encode()) == expected
    assert landed(spark, workdir + "/gz", "a.csv.gz", gzip.compress(text.encode())) == expected
    cut = b"\xef\xbb\xbf" + text.encode()[:-1]
    assert landed(spark, workdir + "/cut", "a.csv", cut) == expected[:1]


def test_ids_of_a_large_table_have_no_gaps(spark):
    table = spark.range(150_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    ids = surrogate_ids(table, ["key"], id_type="bigint")
    found = ids.agg(F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(found) == (150_000, 150_000, 1, 150_000)
