"""Further reports: recoveries, late reports, hotspots, area trends, full losses and the premises report's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.operators.cleaning import clean_incidents
from velotrack.operators.occurrence import drop_undated
from velotrack.operators.summaries import finish_summary, summary_state
from velotrack.schema import BIKE_COST, BIKE_MAKE, BIKE_MODEL, LANDED_AT, PREMISES_KEYS
from velotrack.sources.landing import scan_landing

# A report filed more than a week after the occurrence day counts as late.
LATE_REPORT_HOURS = 168.0
# A make or model has a typical value of its own from so many declared values on.
LEAST_DECLARED = 10


def recovered_share(facts: DataFrame) -> DataFrame:
    """Per neighbourhood (as written) and year: cases, recovered bicycles and their share."""
    recovered = F.col("STATUS") == "RECOVERED"
    return facts.groupBy("NEIGHBOURHOOD", "OCC_YEAR").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count(F.when(recovered, F.lit(1))).alias("recovered"),
    ).withColumn("recovered_share", F.col("recovered") / F.col("total_cases"))


def late_report_share(facts: DataFrame, hours: float = LATE_REPORT_HOURS) -> DataFrame:
    """Per division (as written) and year: reports with a known delay, late ones and their share."""
    delay = F.col("REPORT_DELAY")
    return facts.groupBy("DIVISION", "OCC_YEAR").agg(
        F.count(delay).alias("n_known"),
        F.count(F.when(delay > F.lit(hours), F.lit(1))).alias("n_late"),
    ).withColumn("late_share", F.try_divide(F.col("n_late"), F.col("n_known")))


def theft_hotspots(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` neighbourhoods by cases in each year, with their rank (ties by name).

    The ranking runs over the per-(year, neighbourhood) counts, one row per
    group, so no year's facts are gathered in one task.
    """
    counts = facts.where(F.col("OCC_YEAR").isNotNull() & F.col("NEIGHBOURHOOD").isNotNull()).groupBy(
        "OCC_YEAR", "NEIGHBOURHOOD").agg(F.count(F.lit(1)).alias("total_cases"))
    by_year = Window.partitionBy("OCC_YEAR").orderBy(F.desc("total_cases"), F.asc("NEIGHBOURHOOD"))
    return counts.withColumn("rank", F.row_number().over(by_year)).where(F.col("rank") <= top)


def area_trends(master: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Thefts per neighbourhood of the lookup and month, beside those of twelve months earlier.

    A report belongs to the neighbourhood with its id, or else to the one with its name, whatever
    the case and surrounding spaces. Reports that match neither, or without a readable occurrence
    time, are left out. Months without thefts are included; ``year_before`` and ``change`` are NULL
    in the first year. Reports are counted per area and month before they meet the lookup.
    """
    def plain(name: str) -> Column:
        return F.upper(F.btrim(F.col(name)))

    counts = (drop_undated(master)
              .groupBy("HOOD_ID", plain("NEIGHBOURHOOD").alias("name"), F.trunc("occ_ts", "month").alias("month"))
              .agg(F.count("*").alias("cases")))
    ids = neighbourhoods.select("HOOD_ID", F.col("HOOD_ID").alias("by_id"))
    names = neighbourhoods.groupBy(plain("NEIGHBOURHOOD").alias("name")).agg(F.min("HOOD_ID").alias("by_name"))
    monthly = (counts.join(ids, "HOOD_ID", "left").join(names, "name", "left")
               .groupBy(F.coalesce("by_id", "by_name").alias("HOOD_ID"), "month")
               .agg(F.sum("cases").alias("cases")).where(F.col("HOOD_ID").isNotNull()))
    span = monthly.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).scalar()
    year_before = F.lag("cases", 12).over(Window.partitionBy("HOOD_ID").orderBy("month"))
    return (neighbourhoods.select("HOOD_ID", "NEIGHBOURHOOD", "DIVISION", F.explode(span).alias("month"))
            .join(monthly, ["HOOD_ID", "month"], "left")
            .select("HOOD_ID", "NEIGHBOURHOOD", "DIVISION", "month",
                    F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))
            .withColumn("year_before", year_before)
            .withColumn("change", F.col("cases") - F.col("year_before")))


def premises_history(lines: DataFrame) -> DataFrame:
    """Every version of the monthly premises report, from the day it became valid.

    A group gets a new version on each day on which one of its records landed. The version covers
    all records landed up to then and is valid until the group's next one. Records are summed up
    per group and day first, so a window only holds a group's days.
    """
    records = clean_incidents(scan_landing(lines, keep_file_columns=True), impute=False)
    landed = summary_state(records.withColumn("valid_from", F.to_date(LANDED_AT)), [*PREMISES_KEYS, "valid_from"])
    versions = Window.partitionBy(*PREMISES_KEYS).orderBy("valid_from")
    so_far = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = landed.select(
        *PREMISES_KEYS, "valid_from", F.lead("valid_from").over(versions).alias("valid_to"),
        *(F.sum(name).over(so_far).alias(name) for name in ("total_cases", "cost_sum", "cost_n")))
    return finish_summary(state, [*PREMISES_KEYS, "valid_from", "valid_to"], with_sum=True)


def estimated_losses(master: DataFrame, least: int = LEAST_DECLARED) -> DataFrame:
    """The premises report with an estimate for every bicycle whose value nobody declared.

    Per premises type, year and month: ``total_cases``, ``undeclared``, ``declared_value`` and
    ``full_value``. A value of NULL or 0 counts as undeclared and is estimated as the lower median of
    the values declared for the same make and model. With fewer than ``least`` of those, the make
    decides, and then all bicycles; 0 if no value is declared at all. One aggregation yields the
    medians of all three levels, and reports are summed up per make and model before they meet them.
    """
    facts = clean_incidents(master, impute=False)
    declared = F.col(BIKE_COST).isNotNull() & (F.col(BIKE_COST) != 0)
    bikes = [BIKE_MAKE, BIKE_MODEL]
    typical = facts.where(declared).rollup(*bikes).agg(
        F.grouping_id().alias("level"), F.count("*").alias("n"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {BIKE_COST})").alias("value"))
    # The levels 0, 1 and 3 stand for make and model, make alone, and all bicycles.
    usual = typical.where(F.col("n") >= least)
    of_model = usual.where("level = 0").select(*bikes, F.col("value").alias("of_model"))
    of_make = usual.where("level = 1").select(BIKE_MAKE, F.col("value").alias("of_make"))
    of_all = typical.where("level = 3").select("value").scalar()
    sums = facts.groupBy(*PREMISES_KEYS, *bikes).agg(
        F.count("*").alias("cases"), F.count_if(~declared).alias("missing"),
        F.coalesce(F.sum(F.when(declared, F.col(BIKE_COST))), F.lit(0.0)).alias("declared"))
    estimate = F.col("missing") * F.coalesce("of_model", "of_make", of_all, F.lit(0.0))
    return (sums.join(of_model, bikes, "left").join(of_make, BIKE_MAKE, "left").groupBy(*PREMISES_KEYS)
            .agg(F.sum("cases").alias("total_cases"), F.sum("missing").alias("undeclared"),
                 F.sum("declared").alias("declared_value"), F.sum(F.col("declared") + estimate).alias("full_value")))
