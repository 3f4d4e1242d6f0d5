"""Declared serving layouts and their surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.operators.ordering import with_positions

INCIDENT_COLUMNS = ["occ_date", "report_date", "premises_type", "bike_cost", "bike_speed",
                    "bike_make", "bike_model"]
LAYOUT_KEYS = {
    "crime": INCIDENT_COLUMNS,
    "premise": ["type", "year", "month"],
    "temporal": ["hour", "day_of_week", "year"],
    "division": ["division", "premise_type", "year"],
    "neighbourhood": ["type", "year", "month"],
}


def incident_layout(facts: DataFrame) -> DataFrame:
    """Seven fact columns in lower case; dates become midnight timestamps."""
    return facts.select(
        F.col("OCC_DATE").cast("timestamp_ntz").alias("occ_date"),
        F.col("REPORT_DATE").cast("timestamp_ntz").alias("report_date"),
        F.col("PREMISES_TYPE").alias("premises_type"),
        F.col("BIKE_COST").alias("bike_cost"),
        F.col("BIKE_SPEED").alias("bike_speed"),
        F.col("BIKE_MAKE").alias("bike_make"),
        F.col("BIKE_MODEL").alias("bike_model"),
    )


def premises_layout(summary: DataFrame) -> DataFrame:
    """The premises summary renamed to the declared table, without the sum."""
    return summary.select(
        F.col("PREMISES_TYPE").alias("type"),
        F.col("total_cases").cast("int").alias("total_cases"),
        "avg_value",
        F.col("OCC_YEAR").alias("year"),
        F.col("OCC_MONTH").alias("month"),
    )


def temporal_layout(summary: DataFrame) -> DataFrame:
    """The time-of-week summary renamed to the declared table."""
    return summary.select(
        F.col("total_cases").cast("int").alias("total_cases"),
        F.col("OCC_HOUR").alias("hour"),
        F.col("OCC_DOW").alias("day_of_week"),
        "avg_value",
        F.col("OCC_YEAR").alias("year"),
    )


def surrogate_ids(table: DataFrame, keys: list[str], name: str = "id",
                  id_type: str = "int") -> DataFrame:
    """Add ``id`` 1..n in ascending order of ``keys`` (NULLs first, text by code point).

    Tables that can pass two billion rows need the ``id_type`` ``bigint``.

    The numbering is a distributed range sort, not a single-task window.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    numbered = with_positions(table, order, name)
    return numbered.select(F.col(name).cast(id_type).alias(name), *table.columns)
