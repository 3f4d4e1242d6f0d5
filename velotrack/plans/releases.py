"""Publishing the serving tables as one set.

Every refresh writes its tables into a folder of its own, a release.  Readers
open the tables of the newest release that is complete.  What makes a release
complete is one small file, written last, so readers never see tables of two
refreshes, and a refresh that fails leaves the earlier set in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.plans.publish import publish_facts_and_summaries
from velotrack.sources.sinks import ParquetTarget, TableTarget
from velotrack.workspace import read_if_written

RELEASE = "release STRING, number BIGINT"


def _releases(root: str) -> str:
    return f"{root.rstrip('/')}/releases"


def current_release(spark: SparkSession, root: str) -> ParquetTarget | None:
    """The tables of the newest complete release below ``root``, or None before the first one."""
    known = read_if_written(spark, _releases(root), RELEASE)
    newest = None if known is None else known.orderBy(F.desc("number"), "release").first()
    return None if newest is None else ParquetTarget(f"{root.rstrip('/')}/{newest['release']}")


def publish_release(spark: SparkSession, facts: DataFrame, root: str,
                    target: type[ParquetTarget] = ParquetTarget) -> TableTarget:
    """Publish ``crime``, ``premise`` and ``temporal`` together; returns the new release.

    Any error reaches the caller and leaves readers with the earlier release.
    Earlier releases stay until they are cleared away, so readers that have opened
    one can finish.  One refresh may run at a time.
    """
    name = f"tables-{uuid.uuid4().hex}"
    release = target(f"{root.rstrip('/')}/{name}")
    publish_facts_and_summaries(spark, facts, release)
    known = read_if_written(spark, _releases(root), RELEASE)
    number = 0 if known is None else known.agg(F.max("number")).first()[0] or 0
    (spark.createDataFrame([(name, number + 1)], RELEASE).coalesce(1)
     .write.mode("append").parquet(_releases(root)))
    return release
