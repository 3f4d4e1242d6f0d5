"""Distinct reports of periods from daily sketches, against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from velotrack.operators.distinct import daily_report_sketches, monthly_new_reports, reports_between


def test_counts_of_periods(spark, workdir):
    # 50,000 reports in each month; half of those of February had landed in January.
    def month(start, day):
        return spark.range(start, start + 50_000).select(
            F.col("id").alias("ROW_ID"), F.expr(f"timestamp_ntz'{day} 10:00:00' + make_dt_interval(id % 20)").alias("LANDED_AT"))

    records = month(0, "2022-01-01").union(month(25_000, "2022-02-01")).union(month(0, "2022-04-01").limit(300))
    records = records.union(month(0, "2022-01-05"))
    daily_report_sketches(records).write.parquet(workdir + "/days")
    days = spark.read.parquet(workdir + "/days")
    found = {str(r.month)[:7]: tuple(r)[1:] for r in monthly_new_reports(days).collect()}
    exact = {"2022-01": (50_000, 50_000, 0), "2022-02": (50_000, 25_000, 25_000), "2022-04": (300, 0, 300)}
    assert found.keys() == exact.keys()
    for name, counts in exact.items():
        assert found[name] == pytest.approx(counts, rel=0.03, abs=30)
    january, february = (reports_between(days, f"2022-{m}-01", f"2022-{m}-28") for m in ("01", "02"))
    shared = spark.range(1).select(F.theta_sketch_estimate(F.theta_intersection(january, february))).first()[0]
    assert shared == pytest.approx(25_000, rel=0.03)
    assert monthly_new_reports(days.limit(0)).collect() == []
