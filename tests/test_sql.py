"""Jobs against their SQL statements, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from velotrack import jobs

CASES = [
    ("recode", jobs.recoded_premises, jobs.RECODED_PREMISES_SQL),
    ("categories", jobs.filled_categories, jobs.FILLED_CATEGORIES_SQL),
    ("speeds", jobs.validated_speeds, jobs.VALIDATED_SPEEDS_SQL),
    ("valid_speeds", jobs.rows_with_valid_speed, jobs.VALID_SPEED_ROWS_SQL),
    ("costs", jobs.declared_values, jobs.DECLARED_VALUES_SQL),
    ("dates", jobs.normalized_dates, jobs.NORMALIZED_DATES_SQL),
    ("delays", jobs.reporting_delays, jobs.REPORTING_DELAYS_SQL),
    ("times", jobs.occurrence_times, jobs.OCCURRENCE_TIMES_SQL),
    ("dated", jobs.dated_rows, jobs.DATED_ROWS_SQL),
    ("slice", jobs.day_slice, jobs.DAY_SLICE_SQL),
    ("per_day", jobs.cases_per_day, jobs.CASES_PER_DAY_SQL),
    ("area_codes", jobs.area_code_problems, jobs.AREA_CODE_PROBLEMS_SQL),
    ("late", jobs.late_files, jobs.LATE_FILES_SQL),
    ("redelivered", jobs.redelivered, jobs.REDELIVERED_DAYS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=str)


def _duck(data_dir, sql):
    con = duckdb.connect()
    for name in ("theft_master", "landed_lines", "day_requests", "neighbourhoods"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, which, name, job, sql):
    data_dir = os.path.join(data_root, which)
    got = _rows(job(spark, data_dir).collect())
    want = _rows(_duck(data_dir, sql))
    assert len(got) == len(want)
    assert got == want
