"""Bringing a landing zone in line with the master, reading a large master in parts, deliveries in several parts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from velotrack import tables
from velotrack.operators.audits import landing_audit, redelivered_days, trace_requests, union_batches
from velotrack.operators.occurrence import drop_undated
from velotrack.plans.publish import refresh_reports
from velotrack.schema import MASTER_COLUMNS
from velotrack.sources.files import read_master_csv, write_csv


@pytest.fixture(scope="module")
def master(spark, small_dir):
    """The master rows of one quarter."""
    rows = drop_undated(tables.master(spark, small_dir)).where("occ_ts >= '2022-04-01' AND occ_ts < '2022-07-01'")
    return rows.drop("occ_ts").checkpoint()


def files(landing):
    return {str(p): (p.stat().st_mtime_ns, p.read_bytes()) for p in Path(landing).glob("occ_day=*/*/*.csv")}


def test_a_large_master_file_is_read_by_several_tasks(spark, small_dir, workdir):
    table = tables.raw_master(spark, small_dir)
    write_csv(table.select(*reversed(MASTER_COLUMNS)).coalesce(1), workdir)
    assert table.where(F.col("BIKE_MODEL").contains("\n")).count() > 0
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(workdir).rdd.getNumPartitions() > 5
        found = Counter(map(tuple, read_master_csv(spark, workdir).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == Counter(map(tuple, tables.master(spark, small_dir).select(*MASTER_COLUMNS).collect()))
