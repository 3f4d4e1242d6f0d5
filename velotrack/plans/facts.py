"""Fact tables from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.operators.cleaning import clean_incidents
from velotrack.schema import BIKE_SPEED, MASTER_COLUMNS
from velotrack.sources.landing import landing_records, map_by_header, scan_landing


def load_clean(lines: DataFrame, median: str = "exact") -> DataFrame:
    """Every landed record, re-sent copies included, cleaned into the fact table.

    The gear-count median is taken over all valid landed speeds; records of
    files without a ``BIKE_SPEED`` column are imputed with it too.
    """
    records = scan_landing(lines).select(*MASTER_COLUMNS)
    return clean_incidents(records, median=median)


def load_clean_validated(lines: DataFrame) -> DataFrame:
    """Landed records cleaned without imputation: invalid or absent speeds stay NULL."""
    records = scan_landing(lines).select(*MASTER_COLUMNS)
    return clean_incidents(records, impute=False)


def clean_without_speed(lines: DataFrame) -> DataFrame:
    """Clean the records of files whose header lacks ``BIKE_SPEED``; the column stays absent.

    The test is on each record's own header after parsing, so no join of the
    lines against a file list is needed.
    """
    records = landing_records(lines, numbered=False).where(
        F.col("complete") & (F.col("start_line") > 1)
        & (F.array_position(F.col("header"), F.lit(BIKE_SPEED)) == 0))
    mapped = map_by_header(records).select(*[c for c in MASTER_COLUMNS if c != BIKE_SPEED])
    return clean_incidents(mapped)
