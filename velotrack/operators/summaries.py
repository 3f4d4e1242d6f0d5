"""Grouped reports over the clean facts.

Every report counts all rows of a group and averages the declared values that
are neither 0 nor NULL.  The aggregates are algebraic (count, sum, count), so
Spark combines them map-side before the shuffle and a hot key costs one
partial row per task.  The same partial state is what an incremental merge
keeps (:func:`merge_summary_state`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.schema import (
    BIKE_COST,
    BIKE_SPEED,
    DIVISION_KEYS,
    NEIGHBOURHOOD_KEYS,
    PREMISES_KEYS,
    TEMPORAL_KEYS,
)


def _qualifying_cost() -> Column:
    cost = F.col(BIKE_COST)
    return F.when(cost != 0, cost)


def summary_state(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: ``total_cases``, ``cost_sum`` and ``cost_n`` of qualifying costs."""
    q = _qualifying_cost()
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.sum(q).alias("cost_sum"),
        F.count(q).alias("cost_n"),
    )


def finish_summary(state: DataFrame, keys: list[str], with_sum: bool) -> DataFrame:
    """Turn summary state into the report columns."""
    cols = [F.col(k) for k in keys] + [F.col("total_cases")]
    if with_sum:
        cols.append(F.coalesce(F.col("cost_sum"), F.lit(0.0)).alias("sum_non_zero"))
    cols.append(F.try_divide(F.col("cost_sum"), F.col("cost_n")).alias("avg_value"))
    return state.select(*cols)


def summarize(facts: DataFrame, keys: list[str], with_sum: bool = False) -> DataFrame:
    """``total_cases``, optional ``sum_non_zero`` and ``avg_value`` by ``keys``.

    NULL keys form their own groups; groups without rows do not appear.
    """
    return finish_summary(summary_state(facts, keys), keys, with_sum)


def premises_summary(facts: DataFrame) -> DataFrame:
    """Cases and values by premises type, year and month (the monthly report)."""
    return summarize(facts, PREMISES_KEYS, with_sum=True)


def temporal_summary(facts: DataFrame) -> DataFrame:
    """Cases and average value by hour of day, day of week and year."""
    return summarize(facts, TEMPORAL_KEYS)


def division_summary(facts: DataFrame) -> DataFrame:
    """Cases and average value by police division, premises type and year, in the declared layout."""
    s = summarize(facts, DIVISION_KEYS)
    return s.select(
        F.col("DIVISION").alias("division"),
        F.col("PREMISES_TYPE").alias("premise_type"),
        "total_cases",
        F.col("OCC_YEAR").alias("year"),
        "avg_value",
    )


def neighbourhood_summary(facts: DataFrame) -> DataFrame:
    """Cases and average value by neighbourhood, year and month, in the declared layout."""
    s = summarize(facts, NEIGHBOURHOOD_KEYS)
    return s.select(
        F.col("NEIGHBOURHOOD").alias("type"),
        "total_cases",
        F.col("OCC_YEAR").alias("year"),
        "avg_value",
        F.col("OCC_MONTH").alias("month"),
    )


def merge_summary_state(stored: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert summary state: groups in both are added up, new groups inserted, none deleted.

    NULL keys merge with NULL keys.
    """
    return stored.unionByName(delta).groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("total_cases", "cost_sum", "cost_n")))


#: What :func:`report_counts` groups by.  Each of its tables uses some of these columns.
COUNT_KEYS = [*PREMISES_KEYS, "OCC_HOUR", "OCC_DOW", BIKE_SPEED]


def report_counts(facts: DataFrame) -> DataFrame:
    """The state of the premises and the time-of-week report and the cases per gear count, from one pass.

    ``table_name`` says which of the three a row belongs to: ``premise``, ``temporal`` or ``speed``.
    """
    q = _qualifying_cost()
    name = (F.when(F.grouping("OCC_MONTH") == 0, "premise").when(F.grouping("OCC_HOUR") == 0, "temporal")
            .otherwise("speed"))
    return facts.groupingSets([PREMISES_KEYS, TEMPORAL_KEYS, [BIKE_SPEED]], *COUNT_KEYS).agg(
        name.alias("table_name"), F.count(F.lit(1)).alias("total_cases"), F.sum(q).alias("cost_sum"),
        F.count(q).alias("cost_n"))


def counted_median_speed(counts: DataFrame) -> float | None:
    """The exact lower median of the gear counts in :func:`report_counts`; None if there are none."""
    speeds = counts.where((F.col("table_name") == "speed") & F.col(BIKE_SPEED).isNotNull())
    # One row per distinct gear count, like the state of Spark's own exact percentile.
    up_to = F.sum("total_cases").over(Window.orderBy(BIKE_SPEED))
    every = F.sum("total_cases").over(Window.partitionBy())
    return speeds.select(BIKE_SPEED, up_to.alias("up_to"), every.alias("every")).where(
        "2 * up_to >= every").agg(F.min(BIKE_SPEED)).first()[0]
