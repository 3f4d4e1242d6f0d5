"""Serving layouts, quantiles, the master profile and the published tables against pandas models."""

from __future__ import annotations

import math
import os

import model
import pandas as pd
import pytest

from velotrack import jobs
from velotrack.schema import MASTER_COLUMNS


def _plain(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    return round(value, 4) if isinstance(value, float) else value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[str]:
    return sorted(str([_plain(v) for v in row]) for row in frame[columns].astype(object).itertuples(index=False))


def _assert_same(found: pd.DataFrame, expected: pd.DataFrame, keys: list[str]) -> None:
    """The same groups with the same values, but for the rounding of sums taken in another order."""
    found, expected = (frame.sort_values(keys).reset_index(drop=True) for frame in (found, expected))
    pd.testing.assert_frame_equal(found, expected[list(found.columns)], check_dtype=False, rtol=1e-9)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    return jobs.landed_facts_parsed_once(spark, data_dir).toPandas()


def test_incident_layout(spark, data_dir, facts):
    found = jobs.incident_table_parsed_once(spark, data_dir)
    assert [t for _, t in found.dtypes] == ["timestamp_ntz"] * 2 + ["string", "double", "double", "string", "string"]
    expected = facts.rename(columns=str.lower)
    for name in ("occ_date", "report_date"):
        expected[name] = pd.to_datetime(expected[name])
    assert _rows(found.toPandas(), found.columns) == _rows(expected, found.columns)


def test_summary_layouts(spark, data_dir, facts):
    cost = facts.BIKE_COST.where(facts.BIKE_COST != 0)
    for job, names in (
            (jobs.premises_table, {"PREMISES_TYPE": "type", "OCC_YEAR": "year", "OCC_MONTH": "month"}),
            (jobs.temporal_table, {"OCC_HOUR": "hour", "OCC_DOW": "day_of_week", "OCC_YEAR": "year"})):
        groups = facts.assign(cost=cost).groupby(list(names), dropna=False)
        expected = groups.agg(total_cases=("ROW_ID", "size"), avg_value=("cost", "mean")).reset_index()
        found = job(spark, data_dir)
        assert set(found.columns) == {*names.values(), "total_cases", "avg_value"}
        assert dict(found.dtypes)["total_cases"] == "int"
        _assert_same(found.toPandas(), expected.rename(columns=names), list(names.values()))


def test_each_landed_row_counts_once(spark, data_dir, facts):
    found = jobs.premises_summary_once_per_row(spark, data_dir).toPandas()
    once = facts.drop_duplicates("ROW_ID")
    assert found.total_cases.sum() == len(once)
    assert found.sum_non_zero.sum() == pytest.approx(once.BIKE_COST.sum())


def test_merged_summary_equals_full_summary(spark, data_dir):
    merged, full = (job(spark, data_dir).toPandas() for job in (jobs.merged_premises_summary,
                                                                jobs.landed_premises_summary))
    _assert_same(merged, full, ["PREMISES_TYPE", "OCC_YEAR", "OCC_MONTH"])


def _in_rank(values: list[float], found: float, share: float) -> bool:
    """Whether ``found`` stands within one percent of the wanted rank."""
    return any(v == found and abs(rank - share * len(values)) <= max(1, 0.01 * len(values))
               for rank, v in enumerate(sorted(values), 1))


def test_medians(spark, data_dir):
    texts = [r.BIKE_SPEED for r in jobs.landed_records(spark, data_dir).select("BIKE_SPEED").collect()]
    speeds = sorted(s for s in map(model.validate_speed, texts) if s is not None)
    approximate = jobs.landed_speed_median(spark, data_dir).first()
    assert approximate.n_valid == len(speeds) and _in_rank(speeds, approximate.median_speed, 0.5)
    assert tuple(jobs.landed_speed_median_exact(spark, data_dir).first()) == (
        len(speeds), speeds[(len(speeds) - 1) // 2])


def test_delay_quantiles(spark, data_dir, facts):
    found = {r.DIVISION: r for r in jobs.delay_quantiles_by_division(spark, data_dir).collect()}
    groups = {_plain(k): g.REPORT_DELAY.dropna().tolist() for k, g in facts.groupby("DIVISION", dropna=False)}
    assert set(found) == set(groups)
    for division, delays in groups.items():
        row = found[division]
        assert row.n == len(delays)
        if delays:
            assert _in_rank(delays, row.p50, 0.5) and _in_rank(delays, row.p90, 0.9)
        else:
            assert row.p50 is None and row.p90 is None


def test_master_profile(spark, data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "theft_master.parquet")).astype(object)
    hoods = set(pd.read_parquet(os.path.join(data_dir, "neighbourhoods.parquet")).HOOD_ID)
    rules = {"OCC_DATE": model.parse_timestamp, "REPORT_DATE": model.normalize_date,
             "BIKE_SPEED": model.validate_speed, "BIKE_COST": model.default_cost,
             "HOOD_ID": lambda v: v if v in hoods else None}
    expected = {}
    for name in MASTER_COLUMNS:
        values = [v for v in rows[name] if model.missing(_plain(v) if isinstance(v, float) else v) is not None]
        rule = rules.get(name, lambda v: v)
        expected[name] = (len(rows) - len(values), sum(rule(v) is None for v in values), len(set(values)))
    found = {r.column_name: (r.n_null, r.n_invalid, r.n_distinct) for r in jobs.master_profile(spark, data_dir).collect()}
    assert found == expected


def test_published_tables(spark, data_dir, facts):
    published = {r.table_name: r for r in jobs.publish_three(spark, data_dir).collect()}
    assert {name: r.n_columns for name, r in published.items()} == {"crime": 24, "premise": 6, "temporal": 5}
    assert published["crime"].n_rows == len(facts)
    declared = {r.table_name: r for r in jobs.declared_tables(spark, data_dir).collect()}
    assert set(declared) == {"crime", "premise", "temporal", "division", "neighbourhood"}
    assert all(r.max_id == r.n_rows > 0 for r in declared.values())
    assert declared["crime"].n_rows == len(facts)
