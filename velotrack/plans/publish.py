"""Publishing the fact table and the reports to serving tables.

The facts are written first; the summaries are then computed from the
written fact table, so the landing zone is parsed once per refresh and each
summary is a column-pruned scan of the served facts.  Every table is
replaced; there is no transaction across tables, and running a publish again
repairs a partial one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack.operators.layouts import (
    LAYOUT_KEYS,
    incident_layout,
    premises_layout,
    surrogate_ids,
    temporal_layout,
)
from velotrack.operators.summaries import (
    COUNT_KEYS,
    PREMISES_KEYS,
    TEMPORAL_KEYS,
    counted_median_speed,
    division_summary,
    finish_summary,
    merge_summary_state,
    neighbourhood_summary,
    premises_summary,
    report_counts,
    temporal_summary,
)
from velotrack.operators.cleaning import impute_speed
from velotrack.plans.facts import load_clean, load_clean_validated
from velotrack.plans.ingest import ingest_day
from velotrack.sources.landing import read_landing_folder
from velotrack.schema import BIKE_SPEED
from velotrack.sources.sinks import TableTarget
from velotrack.workspace import checkpointed

RECEIPT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), False),
])


def publish_facts_and_summaries(spark: SparkSession, facts: DataFrame,
                                target: TableTarget) -> list[tuple[str, DataFrame]]:
    """Write ``crime`` (facts), then ``premise`` and ``temporal`` from the written facts.

    Returns the tables read back, in write order.
    """
    target.overwrite(facts, "crime")
    served = target.read(spark, "crime")
    target.overwrite(premises_summary(served), "premise")
    target.overwrite(temporal_summary(served), "temporal")
    return [(name, target.read(spark, name)) for name in ("crime", "premise", "temporal")]


class RunningTables:
    """``crime``, ``premise`` and ``temporal`` in ``target``, kept current while validated facts arrive.

    They equal a full refresh over all facts so far.  Both reports come from running counts, and new
    facts are appended to ``crime``, so an update costs as much as the facts it adds.  Only when the
    median gear count has moved is ``crime`` written anew.
    """

    def __init__(self, target: TableTarget) -> None:
        self.target = target
        self.counts: DataFrame | None = None
        self.median: float | None = None

    def _imputed(self, facts: DataFrame) -> DataFrame:
        return facts.withColumn(BIKE_SPEED, F.coalesce(BIKE_SPEED, F.lit(self.median).cast("double")))

    def add(self, new: DataFrame, stored: Callable[[], DataFrame]) -> None:
        """Publish the facts ``new``; ``stored`` reads all facts, ``new`` included.

        The first call starts from all stored facts and replaces all tables.  It so repairs what a
        stopped run left behind.
        """
        first, before = self.counts is None, self.median
        counts = report_counts(stored() if first else new)
        if not first:
            counts = merge_summary_state(self.counts, counts, ["table_name", *COUNT_KEYS])
        self.counts = checkpointed(counts)
        self.median = counted_median_speed(self.counts)
        if first or self.median != before:
            self.target.overwrite(self._imputed(stored()), "crime")
        else:
            self.target.append(self._imputed(new), "crime")
        for name, keys in (("premise", PREMISES_KEYS), ("temporal", TEMPORAL_KEYS)):
            state = self.counts.where(F.col("table_name") == name)
            self.target.overwrite(finish_summary(state, keys, with_sum=name == "premise"), name)


def clean_facts(spark: SparkSession, lines: DataFrame, staging: TableTarget | None = None) -> DataFrame:
    """The clean fact table of the landing zone.

    With a ``staging`` target the landing zone is parsed once: the validated
    facts are written there, and the gear-count median is taken from that
    table.  Without one, the median is a scalar subquery over the landing
    zone, which parses it a second time.
    """
    if staging is None:
        return load_clean(lines)
    staging.overwrite(load_clean_validated(lines), "validated_facts")
    return impute_speed(staging.read(spark, "validated_facts"))


def _receipt(spark: SparkSession, tables: list[tuple[str, DataFrame]], with_columns: bool) -> DataFrame:
    rows = []
    for name, df in tables:
        n = df.count()
        rows.append((name, n, len(df.columns)) if with_columns else (name, n))
    if with_columns:
        schema = T.StructType(RECEIPT_SCHEMA.fields + [T.StructField("n_columns", T.IntegerType(), False)])
    else:
        schema = RECEIPT_SCHEMA
    return spark.createDataFrame(rows, schema)


def refresh_reports(spark: SparkSession, lines: DataFrame, target: TableTarget,
                    staging: TableTarget | None = None) -> DataFrame:
    """Rebuild ``crime``, ``premise`` and ``temporal`` from every landed delivery.

    Returns ``(table_name, n_rows)`` read back from the target.  Errors are
    raised, never swallowed, so a scheduler sees a failed run.  ``staging``
    (see :func:`clean_facts`) lets the landing zone be parsed once.
    """
    tables = publish_facts_and_summaries(spark, clean_facts(spark, lines, staging), target)
    return _receipt(spark, tables, with_columns=False)


def publish_tables(spark: SparkSession, lines: DataFrame, target: TableTarget,
                   staging: TableTarget | None = None) -> DataFrame:
    """Publish the three serving tables; returns ``(table_name, n_rows, n_columns)``."""
    tables = publish_facts_and_summaries(spark, clean_facts(spark, lines, staging), target)
    return _receipt(spark, tables, with_columns=True)


def publish_declared_layouts(spark: SparkSession, lines: DataFrame, target: TableTarget,
                             staging: TableTarget) -> DataFrame:
    """Publish the five declared tables with surrogate ids 1..n.

    The validated facts are staged once as a table (cutting the lineage back
    to the landing zone), and every layout is derived from them.
    Returns ``(table_name, n_rows, max_id)`` read back.
    """
    facts = clean_facts(spark, lines, staging)
    layouts = {
        "crime": incident_layout(facts),
        "premise": premises_layout(premises_summary(facts)),
        "temporal": temporal_layout(temporal_summary(facts)),
        "division": division_summary(facts),
        "neighbourhood": neighbourhood_summary(facts),
    }
    rows = []
    for name, table in layouts.items():
        id_type = "bigint" if name == "crime" else "int"  # one row per incident
        target.overwrite(surrogate_ids(table, LAYOUT_KEYS[name], id_type=id_type), name)
        back = target.read(spark, name)
        stats = back.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
        rows.append((name, int(stats["n"]), int(stats["m"] or 0)))
    schema = "table_name STRING, n_rows BIGINT, max_id BIGINT"
    return spark.createDataFrame(rows, schema)


def daily_run(spark: SparkSession, master: DataFrame, request: str, run_at: dt.datetime | str,
              landing: str, target: TableTarget, staging: TableTarget | None = None) -> DataFrame:
    """One scheduled day: replace the day's deliveries, then refresh the reports.

    The refresh runs only when the delivery succeeded; otherwise nothing is
    written and the receipt is empty.  Running it again with the same
    arguments leaves the same landing zone and tables.
    """
    receipt = ingest_day(spark, master, request, run_at, landing, replace=True).first()
    if receipt["status"] != "ok":
        return spark.createDataFrame([], RECEIPT_SCHEMA)
    return refresh_reports(spark, read_landing_folder(spark, landing), target, staging)
