"""Cleaning and summaries: golden rows worked out by hand, and the model on the given tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from velotrack import jobs
from velotrack.operators.cleaning import clean_incidents
from velotrack.operators.summaries import (
    division_summary,
    merge_summary_state,
    neighbourhood_summary,
    premises_summary,
    summary_state,
    finish_summary,
    temporal_summary,
)
from velotrack.schema import PREMISES_KEYS

# Ten made-up incident rows, each pinning down a rule (empty field = NULL).
GOLDEN = """\
1,2024-03-04,2024-03-06,2024,3,1,9,Apartment,Garage,MT, acme ,fx 2,21,500,D1,North
2,2024-03-04 23:30:00,2024-03-05 00:10:00,2024,3,1,23,House,,RG,Borel,,18,0,D1,North
3,2024-03-04,2024-03-04,2024,3,1,9,House,Porch,,,escape,fast,1500,D1,South
4,2024-03-05,2024-03-04,2024,3,2,17,Transit,Station,RG,corvo,Storm,-5,,D2,South
5,2024-03-05,,2024,3,2,17,,Street,EL,CORVO,storm,,0,D2,South
6,2024-02-28,2024-03-01,2024,2,3,12,Educational,School,MT,dart,Apex,7.5,250.5,D2,North
7,2024-02-28,junk,2024,2,3,12,Commercial,Shop,MT,dart,apex,0,-50.5,D2,North
8,2023-12-31,2024-01-01,2023,12,7,0,Outside,Park,RC,Elan,z5,1e1,abc,,
9,junk,2024-03-04,2024,3,1,9,house,Shed,RG,Fenn,Dew,.5,100,D1,North
10,,2024-03-04,,,,,Outside,Street,RG,Fenn,Dew, 3,300,D1,North
"""
COLS = ("ROW_ID,OCC_DATE,REPORT_DATE,OCC_YEAR,OCC_MONTH,OCC_DOW,OCC_HOUR,PREMISES_TYPE,"
        "LOCATION_TYPE,BIKE_TYPE,BIKE_MAKE,BIKE_MODEL,BIKE_SPEED,BIKE_COST,DIVISION,NEIGHBOURHOOD")
SCHEMA = ("ROW_ID BIGINT, OCC_DATE STRING, REPORT_DATE STRING, OCC_YEAR INT, OCC_MONTH INT, "
          "OCC_DOW INT, OCC_HOUR INT, PREMISES_TYPE STRING, LOCATION_TYPE STRING, BIKE_TYPE STRING, "
          "BIKE_MAKE STRING, BIKE_MODEL STRING, BIKE_SPEED STRING, BIKE_COST STRING, DIVISION STRING, "
          "NEIGHBOURHOOD STRING")


def _value(name, v):
    if v == "":
        return None
    if name in ("ROW_ID", "OCC_YEAR", "OCC_MONTH", "OCC_DOW", "OCC_HOUR"):
        return int(v)
    return v


@pytest.fixture(scope="module")
def golden(spark):
    names = COLS.split(",")
    rows = []
    for line in GOLDEN.splitlines():
        # Field 11 (BIKE_MAKE of row 1) and 13 (BIKE_SPEED of row 10) keep their spaces.
        parts = line.split(",")
        rows.append(tuple(_value(n, p) for n, p in zip(names, parts)))
    return spark.createDataFrame(rows, SCHEMA)


def test_golden_clean(golden):
    got = {r.ROW_ID: r for r in clean_incidents(golden).collect()}
    assert got[1].PREMISES_TYPE == "Residential" and got[1].BIKE_MAKE == "ACME"
    assert got[1].BIKE_MODEL == "FX 2" and got[1].REPORT_DELAY == 48.0
    assert got[2].REPORT_DELAY == 24.0 and got[2].LOCATION_TYPE == "UNKNOWN" and got[2].BIKE_MODEL is None
    assert got[3].BIKE_SPEED == 7.5 and got[3].BIKE_TYPE == "UNKNOWN" and got[3].BIKE_MAKE is None
    assert got[4].REPORT_DELAY == -24.0 and got[4].BIKE_COST == 0.0 and got[4].PREMISES_TYPE == "Other"
    assert got[5].PREMISES_TYPE == "Other" and got[5].REPORT_DELAY is None
    assert got[6].REPORT_DELAY == 48.0 and got[6].BIKE_SPEED == 7.5 and got[6].PREMISES_TYPE == "Commercial"
    assert got[7].REPORT_DATE is None and got[7].BIKE_SPEED == 0.0 and got[7].BIKE_COST == -50.5
    assert got[8].BIKE_COST is None and got[8].BIKE_SPEED == 7.5
    assert got[9].OCC_DATE is None and got[9].PREMISES_TYPE == "house"
    assert got[10].BIKE_SPEED == 7.5 and got[10].OCC_DATE is None
    assert [c for c in clean_incidents(golden).columns] == COLS.split(",") + ["REPORT_DELAY"]


def _table(df):
    return sorted((tuple("" if v is None else v for v in r) for r in df.collect()), key=str)


def test_golden_premises(golden):
    got = _table(premises_summary(clean_incidents(golden)))
    want = _table_from([
        ("Residential", 2024, 3, 3, 2000.0, 1000.0), ("Other", 2024, 3, 2, 0.0, None),
        ("Commercial", 2024, 2, 2, 200.0, 100.0), ("Outside", 2023, 12, 1, 0.0, None),
        ("house", 2024, 3, 1, 100.0, 100.0), ("Outside", None, None, 1, 300.0, 300.0),
    ])
    assert got == want


def test_golden_temporal(golden):
    got = _table(temporal_summary(clean_incidents(golden)))
    want = _table_from([
        (9, 1, 2024, 3, 700.0), (23, 1, 2024, 1, None), (17, 2, 2024, 2, None),
        (12, 3, 2024, 2, 100.0), (0, 7, 2023, 1, None), (None, None, None, 1, 300.0),
    ])
    assert got == want


def test_golden_division_and_neighbourhood(golden):
    facts = clean_incidents(golden)
    assert _table(division_summary(facts)) == _table_from([
        ("D1", "Residential", 3, 2024, 1000.0), ("D2", "Other", 2, 2024, None),
        ("D2", "Commercial", 2, 2024, 100.0), (None, "Outside", 1, 2023, None),
        ("D1", "house", 1, 2024, 100.0), ("D1", "Outside", 1, None, 300.0),
    ])
    assert _table(neighbourhood_summary(facts)) == _table_from([
        ("North", 3, 2024, 300.0, 3), ("South", 3, 2024, 1500.0, 3), ("North", 2, 2024, 100.0, 2),
        (None, 1, 2023, None, 12), ("North", 1, None, 300.0, None),
    ])


def _table_from(rows):
    return sorted((tuple("" if v is None else v for v in r) for r in rows), key=str)


def test_no_valid_speed_leaves_null(golden):
    facts = clean_incidents(golden.where(F.col("ROW_ID").isin(3, 4, 5)))
    assert [r.BIKE_SPEED for r in facts.collect()] == [None, None, None]


def test_no_speed_column(golden):
    facts = clean_incidents(golden.drop("BIKE_SPEED"))
    assert "BIKE_SPEED" not in facts.columns and facts.count() == 10


def test_merge_equals_full(golden):
    facts = clean_incidents(golden)
    first = summary_state(facts.where(F.col("ROW_ID") <= 4), PREMISES_KEYS)
    second = summary_state(facts.where(F.col("ROW_ID") > 4), PREMISES_KEYS)
    merged = finish_summary(merge_summary_state(first, second, PREMISES_KEYS), PREMISES_KEYS, True)
    assert _table(merged) == _table(premises_summary(facts))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_landed_reports_match_model(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    pdf = pd.read_parquet(os.path.join(data_dir, "landed_lines.parquet"))
    facts = model.clean_rows(model.landed_records(model.lines_by_file(pdf)))
    for fn, keys, with_sum in [
        (jobs.landed_premises_summary, ["PREMISES_TYPE", "OCC_YEAR", "OCC_MONTH"], True),
        (jobs.landed_temporal_summary, ["OCC_HOUR", "OCC_DOW", "OCC_YEAR"], False),
    ]:
        want = model.summarize(facts, keys, with_sum)
        got = {tuple(r[k] for k in keys): tuple(r[len(keys):]) for r in fn(spark, data_dir).collect()}
        assert set(got) == set(want)
        for k, v in want.items():
            assert all(_close(a, b) for a, b in zip(got[k], v)), (k, got[k], v)


def test_landed_facts_match_model(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "landed_lines.parquet"))
    facts = model.clean_rows(model.landed_records(model.lines_by_file(pdf)))
    want = sorted((f["ROW_ID"], f["OCC_DATE"], f["BIKE_SPEED"], f["BIKE_COST"], f["BIKE_MAKE"],
                   f["REPORT_DELAY"]) for f in facts)
    got = sorted(tuple(r) for r in jobs.landed_facts(spark, odd_dir).select(
        "ROW_ID", "OCC_DATE", "BIKE_SPEED", "BIKE_COST", "BIKE_MAKE", "REPORT_DELAY").collect())
    assert len(got) == len(want)
    assert got == want


def test_master_columns_match_model(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "theft_master.parquet"))
    rows = [{k: model.missing(v) if isinstance(v, str) else (None if pd.isna(v) else v)
             for k, v in r.items()} for r in pdf.to_dict("records")]
    want = {r["ROW_ID"]: (model.parse_timestamp(r["OCC_DATE"]), model.normalize_date(r["OCC_DATE"]),
                          model.normalize_date(r["REPORT_DATE"]), model.default_cost(r["BIKE_COST"]),
                          model.validate_speed(r["BIKE_SPEED"]), model.normalize_text(r["BIKE_MAKE"]),
                          model.normalize_text(r["BIKE_MODEL"]), model.recode(r["PREMISES_TYPE"]))
            for r in rows}
    ts = {r.ROW_ID: r.occ_ts for r in jobs.occurrence_times(spark, odd_dir).collect()}
    dates = {r.ROW_ID: (r.OCC_DATE, r.REPORT_DATE) for r in jobs.normalized_dates(spark, odd_dir).collect()}
    cost = {r.ROW_ID: r.BIKE_COST for r in jobs.declared_values(spark, odd_dir).collect()}
    speed = {r.ROW_ID: r.BIKE_SPEED for r in jobs.validated_speeds(spark, odd_dir).collect()}
    text = {r.ROW_ID: (r.BIKE_MAKE, r.BIKE_MODEL) for r in jobs.normalized_text(spark, odd_dir).collect()}
    prem = {r.ROW_ID: r.PREMISES_TYPE for r in jobs.recoded_premises(spark, odd_dir).collect()}
    for rid, w in want.items():
        assert ts[rid] == w[0], (rid, ts[rid], w[0])
        assert dates[rid] == (w[1], w[2]), rid
        assert _close(cost[rid], w[3]) or (cost[rid] != cost[rid] and w[3] != w[3]), (rid, cost[rid], w[3])
        assert speed[rid] == w[4], rid
        assert text[rid] == (w[5], w[6]), rid
        assert prem[rid] == w[7], rid


def test_median_is_lower_median(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "theft_master.parquet"))
    valid = [s for s in (model.validate_speed(model.missing(v)) for v in pdf.BIKE_SPEED) if s is not None]
    m = model.lower_median(valid)
    imputed = {r.ROW_ID: r.BIKE_SPEED for r in jobs.imputed_speeds(spark, odd_dir).collect()}
    for rid, v in zip(pdf.ROW_ID, pdf.BIKE_SPEED):
        s = model.validate_speed(model.missing(v))
        assert imputed[rid] == (s if s is not None else m)


def test_report_delay_sample():
    assert model.report_delay(dt.date(2024, 2, 28), dt.date(2024, 3, 1)) == 48.0


def test_insights_match_model(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "landed_lines.parquet"))
    facts = model.clean_rows(model.landed_records(model.lines_by_file(pdf)))
    rec, late, hot = {}, {}, {}
    for f in facts:
        k = (f["NEIGHBOURHOOD"], f["OCC_YEAR"])
        n, r = rec.get(k, (0, 0))
        rec[k] = (n + 1, r + (f["STATUS"] == "RECOVERED"))
        k = (f["DIVISION"], f["OCC_YEAR"])
        n, l = late.get(k, (0, 0))
        if f["REPORT_DELAY"] is not None:
            late[k] = (n + 1, l + (f["REPORT_DELAY"] > 168))
        else:
            late[k] = (n, l)
        if f["OCC_YEAR"] is not None and f["NEIGHBOURHOOD"] is not None:
            hot[(f["OCC_YEAR"], f["NEIGHBOURHOOD"])] = hot.get((f["OCC_YEAR"], f["NEIGHBOURHOOD"]), 0) + 1
    got = {(r.NEIGHBOURHOOD, r.OCC_YEAR): (r.total_cases, r.recovered)
           for r in jobs.recoveries(spark, odd_dir).collect()}
    assert got == rec
    got = {(r.DIVISION, r.OCC_YEAR): (r.n_known, r.n_late) for r in jobs.late_reports(spark, odd_dir).collect()}
    assert got == late
    want_top = {}
    for (year, hood), n in hot.items():
        want_top.setdefault(year, []).append((-n, hood))
    want_rows = {(year, rank + 1, hood) for year, items in want_top.items()
                 for rank, (_, hood) in enumerate(sorted(items)[:10])}
    got_rows = {(r.OCC_YEAR, r.rank, r.NEIGHBOURHOOD) for r in jobs.hotspots(spark, odd_dir).collect()}
    assert got_rows == want_rows


def test_facts_parsed_once_equal_lazy_facts(spark, odd_dir):
    cols = ["ROW_ID", "OCC_DATE", "BIKE_SPEED", "BIKE_COST", "PREMISES_TYPE", "REPORT_DELAY"]
    a = sorted((tuple(r) for r in jobs.landed_facts(spark, odd_dir).select(*cols).collect()), key=str)
    b = sorted((tuple(r) for r in jobs.landed_facts_parsed_once(spark, odd_dir).select(*cols).collect()),
               key=str)
    assert a == b
