"""Serving tables that are kept current while facts arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from velotrack.operators.cleaning import impute_speed
from velotrack.operators.summaries import PREMISES_KEYS, merge_summary_state, summary_state
from velotrack.plans.publish import RunningTables, publish_facts_and_summaries
from velotrack.sources.sinks import ParquetTarget

FACTS = ("ROW_ID long, PREMISES_TYPE string, OCC_YEAR int, OCC_MONTH int, OCC_HOUR int, OCC_DOW int, "
         "BIKE_SPEED double, BIKE_COST double")


class Recording(ParquetTarget):
    """Notes how many facts each write of ``crime`` takes."""

    written: list[int] = []

    def overwrite(self, df, table):
        self.written += [df.count()] if table == "crime" else []
        super().overwrite(df, table)

    def append(self, df, table):
        self.written += [df.count()]
        super().append(df, table)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_only_new_facts_are_written_while_the_median_stays(spark, workdir):
    target, full = Recording(os.path.join(workdir, "served")), ParquetTarget(os.path.join(workdir, "full"))
    target.written = []
    running, stored = RunningTables(target), spark.createDataFrame([], FACTS)
    for speeds in ([None], [3.0, None, 9.0], [3.0, None], [9.0, 9.0, None], [9.0]):
        first = stored.count()
        new = spark.createDataFrame([(first + i, None if i else "Outside", 2024, i or None, 5, 1, speed, 2.5 * i)
                                     for i, speed in enumerate(speeds)], FACTS)
        stored = stored.union(new)
        running.add(new, lambda: stored)
        publish_facts_and_summaries(spark, impute_speed(stored), full)
        for name in ("crime", "premise", "temporal"):
            found, expected = target.read(spark, name), full.read(spark, name)
            assert found.dtypes == expected.dtypes
            assert _rows(found) == _rows(expected), name
    # The median is none, then 3 twice, and 9 from the fourth time on.
    assert target.written == [1, 4, 2, 9, 1]


def test_states_of_several_parts_merge_into_one_row_per_group(spark):
    rows = spark.createDataFrame([(1, None, 2024, 1, 5, 1, None, 2.5), (2, None, 2024, 1, 5, 1, None, 0.0),
                                  (3, "Outside", 2024, 1, 5, 1, None, None), (4, None, 2024, 1, 5, 1, None, 4.0)], FACTS)
    parts = [summary_state(rows.where(F.col("ROW_ID") == i), PREMISES_KEYS) for i in range(1, 5)]
    merged = merge_summary_state(parts[0].union(parts[1]), parts[2].union(parts[3]), PREMISES_KEYS)
    assert _rows(merged) == _rows(summary_state(rows, PREMISES_KEYS))
