"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrack.sources.files import with_missing_as_null


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table with missing-value tokens of its text columns as NULL."""
    return with_missing_as_null(load(spark, data_dir, "theft_master"))


def raw_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table exactly as stored."""
    return load(spark, data_dir, "theft_master")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing zone's line table."""
    return load(spark, data_dir, "landed_lines")


def day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "day_requests")


def neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "neighbourhoods")
