"""Estimated losses, thefts still to be reported, and theft series against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import model
import numpy as np
import pandas as pd
import pytest

from velotrack import jobs
from velotrack.operators.forecasts import nowcast_thefts
from velotrack.operators.series import theft_series
from velotrack.schema import MASTER_SCHEMA


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _master(data_dir):
    found = pd.read_parquet(os.path.join(data_dir, "theft_master.parquet")).astype(object)
    return found.where(found.notna(), None).to_dict("records")


def test_losses(spark, data_dir):
    facts = jobs.clean_master(spark, data_dir).toPandas().astype(object)
    facts = facts.where(facts.notna(), None).to_dict("records")
    declared = defaultdict(list)
    for row in facts:
        if row["BIKE_COST"]:
            make, kind = row["BIKE_MAKE"], row["BIKE_MODEL"]
            for group in {(), (make,), (make, kind)}:
                if None not in group:
                    declared[group].append(row["BIKE_COST"])

    def estimate(make, kind):
        for group in ((make, kind), (make,)):
            if len(declared.get(group, [])) >= 10:
                return model.lower_median(declared[group])
        return model.lower_median(declared[()])

    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for row in facts:
        sums = expected[row["PREMISES_TYPE"], row["OCC_YEAR"], row["OCC_MONTH"]]
        value = row["BIKE_COST"] or 0.0
        sums[0] += 1
        sums[1] += not value
        sums[2] += value
        sums[3] += value or estimate(row["BIKE_MAKE"], row["BIKE_MODEL"])
    found = {tuple(r)[:3]: list(r)[3:] for r in jobs.losses_with_estimates(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    for key, sums in expected.items():
        assert found[key] == pytest.approx(sums), key


def _growing_months(rows, now):
    """Expected reports by the table of months and delays, filled in cell by cell."""
    delays = defaultdict(list)
    for row in rows:
        at = model.parse_timestamp(model.missing(row["OCC_DATE"]))
        reported = model.normalize_date(model.missing(row["REPORT_DATE"]))
        if at and reported:
            month = at.year * 12 + at.month
            delays[month].append(max(0, reported.year * 12 + reported.month - month))

    def count(month, delay):
        return sum(d <= delay for d in delays[month])

    old = {month: now - month for month in delays if month <= now}
    growth = []
    for delay in range(max(old.values(), default=0)):
        reached = [m for m, age in old.items() if age > delay]
        before = sum(count(m, delay) for m in reached)
        growth.append(sum(count(m, delay + 1) for m in reached) / before if before else 1.0)
    return {m: (count(m, age), count(m, age) * math.prod(growth[age:]), len(delays[m]))
            for m, age in old.items() if count(m, age)}


@pytest.mark.parametrize("month", ["2023-12-01", "2022-03-31"])
def test_thefts_still_to_be_reported(spark, data_dir, month):
    year, number = int(month[:4]), int(month[5:7])
    expected = _growing_months(_master(data_dir), year * 12 + number)
    found = jobs.thefts_still_to_be_reported(spark, data_dir, month).collect()
    assert {r.month.day for r in found} == {1}
    found = {r.month.year * 12 + r.month.month: (r.reported, r.expected, r.actual) for r in found}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key


def _reports(spark, rows):
    """Master rows made up for a test, with NULL in all columns that a row does not name."""
    return spark.createDataFrame([[row.get(c) for c in MASTER_SCHEMA.names] for row in rows], MASTER_SCHEMA)


def test_later_reports_change_only_the_actual_count(spark):
    rows = [{"ROW_ID": i, "OCC_DATE": f"2022-0{m}-15", "REPORT_DATE": f"2022-0{m + d}-20"}
            for i, (m, d) in enumerate([(1, 0), (1, 1), (2, 0), (2, 2), (3, 0), (3, 3), (5, 0)])]
    whole = {r.month.month: r for r in nowcast_thefts(_reports(spark, rows), "2022-03-10").collect()}
    known = [r for r in rows if r["REPORT_DATE"] < "2022-04"]
    part = {r.month.month: r for r in nowcast_thefts(_reports(spark, known), "2022-03-10").collect()}
    assert {m: (r.reported, r.expected) for m, r in whole.items()} == {m: (r.reported, r.expected) for m, r in part.items()}
    assert {m: (r.reported, r.expected, r.actual) for m, r in whole.items()} == {
        1: (2, 2.0, 2), 2: (1, 1.0, 2), 3: (1, 1.5, 2)}
    assert nowcast_thefts(_reports(spark, []), "2022-03-10").count() == 0


def _plain_series(rows, metres=100.0, days=7):
    """Series by comparing every two reports."""
    kept, seen = [], set()
    for row in sorted(rows, key=lambda r: r["ROW_ID"]):
        report = tuple(v for k, v in row.items() if k != "ROW_ID")
        at, lat, lon = model.parse_timestamp(row["OCC_DATE"]), row["LAT_WGS84"], row["LONG_WGS84"]
        if report not in seen and at and lat is not None and lon is not None and (lat or lon) \
                and abs(lat) <= 90 and abs(lon) <= 180:
            kept.append((row["ROW_ID"], row["EVENT_UNIQUE_ID"], at, lat, lon))
        seen.add(report)
    if not kept:
        return {}
    at = np.array([(r[2] - kept[0][2]).total_seconds() for r in kept])
    lat, lon = (np.radians([r[i] for r in kept]) for i in (3, 4))
    group = list(range(len(kept)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(kept)):
        half = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        apart = 2 * 6_371_000 * np.arcsin(np.sqrt(half))
        for j in np.flatnonzero((apart <= metres) & (abs(at - at[i]) <= days * 86400)):
            a, b = sorted((root(i), root(int(j))))
            group[b] = a
    events = defaultdict(set)
    for i, row in enumerate(kept):
        events[root(i)].add(row[1])
    return {row[0]: kept[root(i)][0] for i, row in enumerate(kept) if len(events[root(i)] - {None}) > 1}


def test_series(spark, data_dir):
    found = jobs.linked_thefts(spark, data_dir).collect()
    assert {r.ROW_ID: r.series_id for r in found} == _plain_series(_master(data_dir))
    assert len({r.ROW_ID for r in found}) == len(found)


def test_series_in_crowded_places_and_at_the_edges_of_the_map(spark):
    # Reports made up for this test: crowded streets, the date line, both poles and repeated places.
    rng = random.Random(5)
    centres = [(43.65, -79.38), (0.0, 180.0), (0.0005, -180.0), (90.0, 12.0), (89.9995, -100.0), (-33.9, 18.4)]
    rows = []
    for i in range(900):
        lat, lon = rng.choice(centres)
        spread = rng.choice([0, 0.0002, 0.004])
        rows.append({"ROW_ID": i, "EVENT_UNIQUE_ID": rng.choice([None, f"E{i // 3}"]),
                     "OCC_DATE": f"2022-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02} {rng.randrange(24):02}:00:00",
                     "LAT_WGS84": max(-90.0, min(90.0, lat + rng.uniform(-spread, spread))),
                     "LONG_WGS84": max(-180.0, min(180.0, lon + rng.uniform(-spread, spread)))})
    rows += [row | {"ROW_ID": 1000 + row["ROW_ID"]} for row in rows[:50]]
    rows += [{"ROW_ID": 2000, "OCC_DATE": "2022-05-01", "LAT_WGS84": 0.0, "LONG_WGS84": 0.0},
             {"ROW_ID": 2001, "OCC_DATE": "2022-05-01", "LAT_WGS84": 95.0, "LONG_WGS84": 0.0},
             {"ROW_ID": 2002, "OCC_DATE": None, "LAT_WGS84": 43.65, "LONG_WGS84": -79.38}]
    expected = _plain_series([{c: row.get(c) for c in MASTER_SCHEMA.names} for row in rows])
    found = {r.ROW_ID: r.series_id for r in theft_series(_reports(spark, rows)).collect()}
    assert found == expected
    assert max(Counter(found.values()).values()) > 50 and len(set(found.values())) > 10
    assert theft_series(_reports(spark, [])).count() == 0


def test_a_series_takes_seven_days_and_a_hundred_metres_at_most(spark):
    metre = math.degrees(1 / 6_371_000)
    base = {"OCC_DATE": "2022-05-01 10:00:00", "LAT_WGS84": 43.0, "LONG_WGS84": -79.0}
    for change, linked in [({"OCC_DATE": "2022-05-08 10:00:00"}, True), ({"OCC_DATE": "2022-05-08 10:00:01"}, False),
                           ({"LAT_WGS84": 43.0 + 99.99 * metre}, True), ({"LAT_WGS84": 43.0 + 100.01 * metre}, False)]:
        rows = [base | {"ROW_ID": 1, "EVENT_UNIQUE_ID": "a"}, base | change | {"ROW_ID": 2, "EVENT_UNIQUE_ID": "b"}]
        assert theft_series(_reports(spark, rows)).count() == (2 if linked else 0), change
