"""Positions in a total order, computed without a single-partition window.

Rows are range-partitioned on the order and sorted inside each task; each
row's position is its index in the task plus the number of rows in earlier
tasks.  The per-task counts are one row per partition, a table whose size is
the partition count, so broadcasting it is bounded.  Ties in the order are
spread over tasks when a tie-breaking column is part of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.workspace import checkpoint_root


def with_positions(
    df: DataFrame,
    order: list[str | Column],
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the positions 1..n of the rows in ascending ``order``.

    The sorted rows are checkpointed once.  Range boundaries come from a sample
    and can differ between two evaluations, so the counts and the positions
    must both come from the same stored partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    checkpoint_root(spark)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + local + 1)
        .drop("_pid", "_mid", "_off")
    )
