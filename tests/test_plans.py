"""Plan checks: no Python evaluation, pruned scans and partition filters."""

from __future__ import annotations

import os

from velotrack import jobs
from velotrack.functions.columns import normalize_date, parse_number
from velotrack.sources.landing import read_landing_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, small_dir):
    for job in (jobs.landed_premises_summary, jobs.landed_facts, jobs.clean_master, jobs.master_profile):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_master_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.recoded_premises(spark, small_dir))
    schema = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schema and all("BIKE_MODEL" not in line for line in schema)
    assert any("PREMISES_TYPE" in line for line in schema)


def test_numbering_lines_reads_their_files_once(spark, workdir):
    folder = os.path.join(workdir, "occ_day=20220101", "batch_id=20220102000000")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("ROW_ID\n1\n2")
    lines = read_landing_folder(spark, workdir)
    assert _plan(lines).count("FileScan text") == 1
    assert [tuple(r) for r in lines.orderBy("LINE_NO").select("LINE_NO", "LINE", "TERMINATED").collect()] == [
        (1, "ROW_ID", True), (2, "1", True), (3, "2", False)]


def test_dates_and_numbers_are_read_without_trimming_them_first(spark):
    texts = spark.createDataFrame([(" \t2021-1-02\r\n",), ("\x0b2021-01-02\x0c",), ("2021-01-02\tx",), (" 2021-01-02 x",),
                                   ("\t-1.5e1 ",), ("\n.5\x0b",), ("1 5",), ("\xa07",)], "v STRING")
    read = texts.select(normalize_date("v").cast("string"), parse_number("v"))
    assert "trim" not in _plan(read)
    day = "2021-01-02"
    assert [tuple(r) for r in read.collect()] == [(day, None), (day, None), (None, None), (day, None),
                                                  (None, -15.0), (None, 0.5), (None, None), (None, None)]
