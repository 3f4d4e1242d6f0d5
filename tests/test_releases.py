"""Serving tables are published together or not at all."""

from __future__ import annotations

import pytest

from velotrack import tables
from velotrack.operators.cleaning import clean_incidents
from velotrack.plans.releases import current_release, publish_release
from velotrack.sources.sinks import ParquetTarget


class FailsAfterFirstTable(ParquetTarget):
    def overwrite(self, df, table):
        if table != "crime":
            raise OSError("disk full")
        super().overwrite(df, table)


def test_a_failed_refresh_leaves_the_earlier_tables(spark, small_dir, workdir):
    facts = clean_incidents(tables.master(spark, small_dir))
    few = facts.where("OCC_YEAR = 2021").checkpoint()

    def served():
        release = current_release(spark, workdir)
        cases = {name: release.read(spark, name).agg({"total_cases": "sum"}).first()[0] for name in ("premise", "temporal")}
        return {"crime": release.read(spark, "crime").count()} | cases

    assert current_release(spark, workdir) is None
    with pytest.raises(OSError):
        publish_release(spark, few, workdir, FailsAfterFirstTable)
    assert current_release(spark, workdir) is None
    publish_release(spark, few, workdir)
    first = served()
    assert first == dict.fromkeys(first, few.count())
    with pytest.raises(OSError):
        publish_release(spark, facts, workdir, FailsAfterFirstTable)
    assert served() == first
    publish_release(spark, facts, workdir)
    assert served() == dict.fromkeys(first, facts.count())
