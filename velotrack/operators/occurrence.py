"""Occurrence-time operators over the master table: dating, day slices, order, calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.functions import parse_timestamp
from velotrack.operators.ordering import with_positions
from velotrack.schema import OCC_DATE, ROW_ID


def with_occurrence_time(master: DataFrame, name: str = "occ_ts") -> DataFrame:
    """Add the parsed occurrence time (TIMESTAMP_NTZ, NULL when unparseable)."""
    return master.withColumn(name, parse_timestamp(OCC_DATE))


def drop_undated(master: DataFrame) -> DataFrame:
    """Master rows whose occurrence time parses, with that time as ``occ_ts``."""
    return with_occurrence_time(master).where(F.col("occ_ts").isNotNull())


def day_bounds(day: dt.date | str | Column) -> tuple[Column, Column]:
    """Midnight starting ``day`` and the next midnight, as TIMESTAMP_NTZ literals or columns."""
    if isinstance(day, Column):
        start = day.cast("timestamp_ntz")
    else:
        start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    return start, start + F.expr("INTERVAL 1 DAY")


def filter_day(master: DataFrame, day: dt.date | str) -> DataFrame:
    """Master rows whose occurrence time falls on ``day`` (wall-clock), with ``occ_ts``."""
    start, end = day_bounds(day)
    dated = drop_undated(master)
    return dated.where((F.col("occ_ts") >= start) & (F.col("occ_ts") < end))


def sort_by_occurrence(master: DataFrame) -> DataFrame:
    """Dated master rows with ``pos`` 1..n in ascending occurrence time."""
    dated = drop_undated(master).select(ROW_ID, "occ_ts")
    return with_positions(dated, [F.col("occ_ts"), F.col(ROW_ID)], "pos")


def daily_case_counts(master: DataFrame) -> DataFrame:
    """Rows per occurrence day from the first to the last dated day, zero days included."""
    days = drop_undated(master).select(F.col("occ_ts").cast("date").alias("day"))
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    calendar = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
