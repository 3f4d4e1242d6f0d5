"""Working folders for jobs that write, kept under the session's checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most narrow rows that are sent to every executor.
BROADCAST_MAX_KEYS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a fresh temporary
    folder is set as its checkpoint folder.  On a cluster an unset folder is
    an error: jobs must not fall back to a folder only one machine can see.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="velotrack-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there.

    Later steps no longer depend on the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_keys(keys: DataFrame) -> DataFrame:
    """``keys``, a table of one or two narrow columns, stored, and marked for broadcast unless it is large.

    Spark cannot know how few rows such a table holds, and would shuffle a large table to join it.
    """
    keys = checkpointed(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_MAX_KEYS else keys


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path for one run of a job (not created yet)."""
    return f"{checkpoint_root(spark)}/velotrack/{label}-{uuid.uuid4().hex}"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
