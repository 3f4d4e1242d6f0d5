"""Serving-table targets: options of the JDBC target and a Parquet overwrite round trip."""

from __future__ import annotations

import os

from velotrack.sources.sinks import JdbcTarget, ParquetTarget, jdbc_url


def test_jdbc_options_come_from_arguments():
    # Made-up connection settings for the test; no database is contacted.
    target = JdbcTarget.connect("db.example", 5432, "incidents", "reporter", "not-a-real-secret",
                                num_partitions=4, batch_size=500)
    opts = target._options("premise")
    assert target.url == jdbc_url("db.example", 5432, "incidents") == "jdbc:postgresql://db.example:5432/incidents"
    assert opts["dbtable"] == "premise" and opts["user"] == "reporter"
    assert opts["driver"] == "org.postgresql.Driver"
    assert opts["numPartitions"] == "4" and opts["batchsize"] == "500"


def test_parquet_overwrite_replaces_schema_and_rows(spark, workdir):
    target = ParquetTarget(os.path.join(workdir, "serving"))
    target.overwrite(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x INT, y STRING"), "t")
    target.overwrite(spark.createDataFrame([(1.5,)], "z DOUBLE"), "t")
    back = target.read(spark, "t")
    assert back.columns == ["z"] and [r.z for r in back.collect()] == [1.5]
