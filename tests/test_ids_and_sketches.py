"""Ids that survive refreshes, and medians from sketches stored per day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from velotrack.operators.quantiles import daily_value_sketches, median_between, rolling_median
from velotrack.plans.ids import with_stable_ids


def test_ids_are_given_out_once(spark, workdir):
    schema = "kind string, year int, first_seen date, total_cases long"
    day = dt.date
    first = [("b", 2021, day(2022, 1, 2), 5), (None, None, day(2022, 1, 2), 1), ("a", 2021, day(2022, 1, 3), 2),
             ("b", None, day(2022, 1, 2), 3)]
    later = [("B", 2021, day(2022, 1, 1), 1), ("é", 2020, day(2022, 2, 1), 1), ("z", 2020, day(2022, 2, 1), 1)]
    store = f"{workdir}/ids"

    def run(rows):
        found = with_stable_ids(spark, spark.createDataFrame(rows, schema), ["kind", "year"], store)
        assert found.columns == ["id", "kind", "year", "first_seen", "total_cases"]
        assert sorted(map(str, (tuple(r)[1:] for r in found.collect()))) == sorted(map(str, rows))
        return {(r.kind, r.year): r.id for r in found.collect()}

    assert run([]) == {}
    assert run(first) == {(None, None): 1, ("b", None): 2, ("b", 2021): 3, ("a", 2021): 4}
    both = {(None, None): 1, ("b", None): 2, ("b", 2021): 3, ("a", 2021): 4,
            ("B", 2021): 5, ("z", 2020): 6, ("é", 2020): 7}
    for _ in range(2):
        assert run(first + later) == both
    # A group that is gone keeps its id in the store.
    assert run(later)[("z", 2020)] == 6 and run(first + later) == both


def within_one_percent(value, values):
    ranks = [i for i, x in enumerate(sorted(values), 1) if x == value]
    return any(abs(r - len(values) / 2) <= 0.01 * len(values) + 1 for r in ranks)


def test_medians_of_spans_follow_from_daily_sketches(spark, workdir):
    rng = random.Random(6)
    start = dt.date(2021, 1, 1)
    rows = [(str(start + dt.timedelta(days=d)), rng.choice([None, "0", "abc", "-5.5", *(
        f"{rng.lognormvariate(6, 2):.2f}" for _ in range(6))])) for d in (*range(0, 40, 3), 500) for _ in range(400)]
    rows += [(None, "3"), ("2021-01-02", "0")]
    master = spark.createDataFrame(rows, "OCC_DATE string, BIKE_COST string")
    daily_value_sketches(master).write.parquet(workdir + "/days")
    stored = spark.read.parquet(workdir + "/days")
    values = defaultdict(list)
    for day, cost in rows:
        if day and cost not in (None, "0", "abc"):
            values[dt.date.fromisoformat(day)].append(float(cost))
    found = {r.day: r for r in rolling_median(stored, days=10).collect()}
    assert set(found) == set(values)
    for day, row in found.items():
        span = [v for d, vs in values.items() if 0 <= (day - d).days < 10 for v in vs]
        assert row.n_values == len(span) and within_one_percent(row.median_value, span)
    total = [v for d, vs in values.items() if d < dt.date(2021, 2, 1) for v in vs]
    row = median_between(stored, "2021-01-01", "2021-01-31").first()
    assert row.n_values == len(total) and within_one_percent(row.median_value, total)
    assert median_between(stored, "2025-01-01", "2025-01-31").collect() == []
