"""Ids that groups keep from refresh to refresh."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.operators.cleaning import clean_incidents
from velotrack.operators.ordering import with_positions
from velotrack.schema import LANDED_AT, PREMISES_KEYS
from velotrack.sources.landing import scan_landing
from velotrack.workspace import checkpoint_root, read_if_written


def premises_groups(lines: DataFrame) -> DataFrame:
    """The groups of the monthly premises report with ``total_cases`` and the day they were ``first_seen``."""
    records = clean_incidents(scan_landing(lines, keep_file_columns=True), impute=False)
    return records.groupBy(*PREMISES_KEYS).agg(F.min(F.to_date(LANDED_AT)).alias("first_seen"),
                                               F.count("*").alias("total_cases"))


def with_stable_ids(spark: SparkSession, groups: DataFrame, keys: list[str], store: str) -> DataFrame:
    """Add ``id`` to ``groups``, taking known groups' ids from the table at ``store``.

    New groups take the next free ids from 1, in order of ``first_seen`` and then
    of their keys, NULLs first.  They are appended to ``store``; an id given out
    once is never changed or removed.  NULL keys are equal.  Only one run may
    write to ``store`` at a time.
    """
    types = {field.name: field.dataType.simpleString() for field in groups.schema}
    schema = ", ".join(["id INT", *(f"`{key}` {types[key]}" for key in keys)])

    def known() -> DataFrame:
        stored = read_if_written(spark, store, schema)
        stored = spark.createDataFrame([], schema) if stored is None else stored
        return stored.select("id", *(F.col(key).alias(f"_{key}") for key in keys))

    checkpoint_root(spark)
    groups = groups.checkpoint()
    same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys))
    stored = known()
    last = stored.agg(F.max("id")).first()[0] or 0
    new = with_positions(groups.join(stored, same, "left_anti").select("first_seen", *keys), ["first_seen", *keys], "_at")
    if not new.isEmpty():
        new.select((F.col("_at") + last).cast("int").alias("id"), *keys).write.mode("append").parquet(store)
    return groups.join(known(), same).select("id", *groups.columns)
