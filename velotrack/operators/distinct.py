"""Distinct reports of any period, from small sketches stored per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.schema import LANDED_AT, ROW_ID

#: Base-2 logarithm of a sketch's size. Counts up to that size are exact, larger ones within about one percent.
SKETCH_BITS = 14


def daily_report_sketches(records: DataFrame) -> DataFrame:
    """``day, sketch``: the distinct ``ROW_ID`` values among the records that landed on each day.

    Each task sends one sketch per day, however often a report was delivered.
    """
    return records.groupBy(F.to_date(LANDED_AT).alias("day")).agg(
        F.theta_sketch_agg(ROW_ID, SKETCH_BITS).alias("sketch"))


def reports_between(sketches: DataFrame, first: str, last: str) -> Column:
    """The sketch of all reports that landed from ``first`` to ``last``, as a scalar column.

    Combine two of them with ``theta_union``, ``theta_intersection`` or ``theta_difference`` and read
    the count with ``theta_sketch_estimate``; it is off by about a percent of the larger period at most.
    """
    span = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.agg(F.theta_union_agg("sketch", SKETCH_BITS)).scalar()


def monthly_new_reports(sketches: DataFrame) -> DataFrame:
    """Per month of landing: the distinct reports delivered, and how many of them for the first time.

    ``month, reports, new_reports, repeated_reports``. The window holds one sketch per month.
    """
    months = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    earlier = F.theta_union_agg("sketch", SKETCH_BITS).over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    # An intersection is only as exact as its larger side, so repeats are what is left beside new ones.
    return months.withColumn("earlier", earlier).select(
        "month", F.theta_sketch_estimate("sketch").alias("reports"),
        F.theta_sketch_estimate(F.theta_difference("sketch", "earlier")).alias("new_reports")).withColumn(
        "repeated_reports", F.col("reports") - F.col("new_reports"))
