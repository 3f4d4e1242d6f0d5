"""The landing parser against a plain-Python CSV model, on built files and on the given tables."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from velotrack.schema import LINES_SCHEMA, MASTER_COLUMNS
from velotrack.sources.landing import landing_records, read_landing_folder, scan_landing

# Made-up deliveries for the test: a full header, a reordered header without
# BIKE_SPEED, CR LF endings, a quoted value spanning lines, doubled quotes and
# a last record cut off during upload.
HEADER = ",".join(MASTER_COLUMNS)
REORDERED = ",".join(["REPORT_DATE", "ROW_ID"] + [c for c in MASTER_COLUMNS
                                                   if c not in ("REPORT_DATE", "ROW_ID", "BIKE_SPEED")])


def record(values: dict, header: str) -> str:
    cols = header.split(",")
    out = []
    for c in cols:
        v = values.get(c, "")
        if any(ch in v for ch in ',"\n\r'):
            v = '"' + v.replace('"', '""') + '"'
        out.append(v)
    return ",".join(out)


def base_values(row_id: int, **kw) -> dict:
    v = {"ROW_ID": str(row_id), "OCC_DATE": "2022-07-15 10:00:00", "OCC_YEAR": "2022",
         "OCC_MONTH": "7", "OCC_DOW": "5", "OCC_HOUR": "10", "REPORT_DATE": "2022-07-16",
         "PREMISES_TYPE": "House", "BIKE_SPEED": "21", "BIKE_COST": "100", "HOOD_ID": "5",
         "LONG_WGS84": "4.5", "LAT_WGS84": "52.1", "BIKE_MODEL": "fx"}
    v.update(kw)
    return v


def lines_of(path: str, text: str, day="20220715", batch="20220716000500"):
    parts = text.split("\n")
    rows = []
    for i, p in enumerate(parts):
        last = i == len(parts) - 1
        if last and p == "":
            break
        rows.append((path, i + 1, p, not last, day, batch, dt.datetime(2022, 7, 16, 0, 6)))
    return rows


@pytest.fixture(scope="module")
def built_lines(spark):
    f1 = "\n".join([
        HEADER,
        record(base_values(1, BIKE_MODEL='26" x, y'), HEADER),
        record(base_values(2, BIKE_MODEL="two\nlines", BIKE_MAKE="  padded  "), HEADER),
        record(base_values(3), HEADER),
    ]) + "\n"
    f2 = "\r\n".join([
        REORDERED,
        record(base_values(4, BIKE_MODEL="crlf\r\ninside"), REORDERED),
        record(base_values(5), REORDERED),
    ]) + "\r\n"
    f3 = "\n".join([HEADER, record(base_values(6), HEADER), record(base_values(7), HEADER)[:25]])
    f4 = "\n".join([HEADER, record(base_values(8), HEADER), '9,"open quote never closed', "more"])
    f5 = HEADER + "\n"
    rows = (lines_of("/z/a.csv", f1) + lines_of("/z/b.csv", f2) + lines_of("/z/c.csv", f3)
            + lines_of("/z/d.csv", f4) + lines_of("/z/e.csv", f5))
    texts = {"/z/a.csv": f1, "/z/b.csv": f2, "/z/c.csv": f3, "/z/d.csv": f4, "/z/e.csv": f5}
    return spark.createDataFrame(rows, LINES_SCHEMA), texts


def test_built_files_records(built_lines):
    lines, _ = built_lines
    got = {r["ROW_ID"]: r.asDict() for r in scan_landing(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 8]
    assert got[1]["BIKE_MODEL"] == '26" x, y'
    assert got[2]["BIKE_MODEL"] == "two\nlines"
    assert got[2]["BIKE_MAKE"] == "  padded  "
    assert got[4]["BIKE_MODEL"] == "crlf\r\ninside"
    assert got[4]["BIKE_SPEED"] is None and got[5]["REPORT_DATE"] == "2022-07-16"
    assert got[5]["LAT_WGS84"] == 52.1 and got[5]["HOOD_ID"] == 5


def test_built_files_record_numbers_and_completeness(built_lines):
    lines, _ = built_lines
    recs = landing_records(lines).select("FILE_PATH", "record_no", "complete").collect()
    by_file = {}
    for r in recs:
        by_file.setdefault(r.FILE_PATH, []).append((r.record_no, r.complete))
    assert sorted(by_file["/z/a.csv"]) == [(0, True), (1, True), (2, True), (3, True)]
    assert sorted(by_file["/z/c.csv"]) == [(0, True), (1, True), (2, False)]
    assert sorted(by_file["/z/d.csv"]) == [(0, True), (1, True), (2, False)]
    assert sorted(by_file["/z/e.csv"]) == [(0, True)]


def test_small_chunks_give_same_records(built_lines):
    lines, _ = built_lines
    # The text of an incomplete record is not kept, so it is not compared.
    cols = ["FILE_PATH", "start_line", F.when(F.col("complete"), F.col("text")), "complete", "header",
            "record_no"]
    full = sorted(tuple(map(str, r)) for r in landing_records(lines).select(*cols).collect())
    for size in (1, 2, 3):
        chunked = sorted(tuple(map(str, r)) for r in landing_records(lines, chunk_lines=size)
                         .select(*cols).collect())
        assert full == chunked, size


def test_only_values_that_span_lines_are_shuffled(spark, built_lines):
    lines, _ = built_lines
    plain = landing_records(lines.where("FILE_PATH IN ('/z/c.csv', '/z/e.csv')"))
    spanning = landing_records(lines)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (plain, spanning)]
    assert ["Window" in plan for plan in plans] == [False, True]
    assert sorted(r.record_no for r in plain.collect()) == [0, 0, 1, 2]


def _compare_with_model(spark, data_dir, chunk_lines=None):
    from velotrack.sources.landing import map_by_header
    pdf = pd.read_parquet(os.path.join(data_dir, "landed_lines.parquet"))
    expected = sorted(
        (r["FILE_PATH"], r["ROW_ID"], r["BIKE_MODEL"], r["BIKE_COST"], r["OCC_DATE"], r["BIKE_SPEED"])
        for r in model.landed_records(model.lines_by_file(pdf)))
    lines = spark.read.parquet(os.path.join(data_dir, "landed_lines.parquet"))
    if chunk_lines is None:
        recs = scan_landing(lines)
    else:
        recs = map_by_header(landing_records(lines, chunk_lines).where("complete AND start_line > 1"))
    got = sorted(tuple(r) for r in recs.select(
        "FILE_PATH", "ROW_ID", "BIKE_MODEL", "BIKE_COST", "OCC_DATE", "BIKE_SPEED").collect())
    assert got == expected


def test_scan_matches_model_small(spark, small_dir):
    _compare_with_model(spark, small_dir)


def test_scan_matches_model_odd(spark, odd_dir):
    _compare_with_model(spark, odd_dir)


def test_scan_matches_model_tiny_chunks(spark, small_dir):
    _compare_with_model(spark, small_dir, chunk_lines=2)


def test_folder_reader_matches_line_table(spark, built_lines, workdir):
    lines, texts = built_lines
    for path, text in texts.items():
        folder = os.path.join(workdir, "occ_day=20220715", "batch_id=20220716000500")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, os.path.basename(path)), "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    back = read_landing_folder(spark, workdir)
    got = sorted((os.path.basename(r.FILE_PATH), r.LINE_NO, r.LINE, r.TERMINATED)
                 for r in back.collect())
    want = sorted((os.path.basename(r.FILE_PATH), r.LINE_NO, r.LINE, r.TERMINATED)
                  for r in lines.collect())
    assert got == want
    assert {r.OCC_DAY for r in back.collect()} == {"20220715"}


def test_row_count_law(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "landed_lines.parquet"))
    total = scan_landing(lines).count()
    per_file = scan_landing(lines).groupBy("FILE_PATH").count().agg(F.sum("count")).first()[0]
    assert total == per_file
