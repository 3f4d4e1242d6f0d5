"""Medians and percentiles of gear counts and reporting delays.

Approximate quantiles use Spark's mergeable quantile sketch
(``percentile_approx``), which is combined map-side like any other
aggregate, so a hot group costs one sketch per task.  The exact lower median
uses ``percentile_disc``, whose state is a count per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions import default_cost, validate_speed
from velotrack.operators.cleaning import APPROX_ACCURACY
from velotrack.operators.occurrence import drop_undated
from velotrack.schema import BIKE_COST, BIKE_SPEED, REPORT_DELAY


def valid_speeds(records: DataFrame) -> DataFrame:
    """The valid gear counts of raw records as a DOUBLE column ``speed``."""
    if BIKE_SPEED not in records.columns:
        return records.select(F.lit(None).cast("double").alias("speed")).where(F.lit(False))
    return records.select(validate_speed(BIKE_SPEED).alias("speed")).where(F.col("speed").isNotNull())


def approx_median_speed(records: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: the exact number of valid gear counts and their approximate median."""
    return valid_speeds(records).agg(
        F.count("speed").cast("long").alias("n_valid"),
        F.percentile_approx("speed", 0.5, accuracy).cast("double").alias("median_speed"),
    )


def exact_median_speed(records: DataFrame) -> DataFrame:
    """One row: the number of valid gear counts and their exact lower median."""
    return valid_speeds(records).agg(
        F.count("speed").cast("long").alias("n_valid"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY speed)").cast("double").alias(
            "median_speed"),
    )


def report_delay_quantiles(facts: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per division as written: count of known delays, approximate p50 and p90 of the delay."""
    q = F.percentile_approx(REPORT_DELAY, [0.5, 0.9], accuracy)
    return facts.groupBy("DIVISION").agg(
        F.count(REPORT_DELAY).cast("long").alias("n"), q.alias("_q")
    ).select(
        "DIVISION", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


#: Size of a stored sketch; medians are then well within one percent of rank.
SKETCH_SIZE = 1000


def daily_value_sketches(master: DataFrame) -> DataFrame:
    """Per occurrence day: ``n_values``, the declared values other than 0, and a small ``sketch`` of them.

    Sketches can be merged, so the median of any span of days follows from this
    table alone (:func:`median_between`), without the incidents.
    """
    values = drop_undated(master).select(
        F.col("occ_ts").cast("date").alias("day"), default_cost(BIKE_COST).alias("value")).where("value != 0")
    return values.groupBy("day").agg(F.count("*").alias("n_values"),
                                     F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def _median(sketch: Column) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))


def median_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """``n_values, median_value`` over the days from ``first`` to ``last``; no row if there are no values."""
    span = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = span.agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.where("n_values > 0").select("n_values", _median(F.col("sketch")).alias("median_value"))


def rolling_median(sketches: DataFrame, days: int = 365) -> DataFrame:
    """For each stored day, ``n_values`` and ``median_value`` over it and the ``days - 1`` days before.

    The window runs over one small row per calendar day, however many incidents there are.
    """
    span = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return sketches.select("day", F.sum("n_values").over(span).alias("n_values"),
                           F.kll_merge_agg_double("sketch").over(span).alias("merged")).select(
        "day", "n_values", _median(F.col("merged")).alias("median_value"))
