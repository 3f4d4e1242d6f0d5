"""Models fitted to the master table: expected thefts per day, late reports to come and chances of recovery.

Spark reduces the reports to counts per day or per pattern of values first, so the fits work on
tables whose size does not depend on the number of reports.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions import normalize_date
from velotrack.operators.cleaning import clean_incidents
from velotrack.operators.occurrence import daily_case_counts, drop_undated
from velotrack.schema import BIKE_TYPE, DIVISION, OCC_HOUR, PREMISES_TYPE, REPORT_DATE, ROW_ID

#: Days that a forecast covers, and the fewest observed days it needs.
YEAR_DAYS = 365
#: What a bicycle's chance of recovery depends on.
RECOVERY_COLUMNS = (PREMISES_TYPE, BIKE_TYPE, DIVISION, OCC_HOUR)


def season_factors(days: np.ndarray, cases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The month and weekday factors under which Poisson counts are most likely.

    Both arguments are tables of 12 months by 7 weekdays: the observed days and their cases. At the
    most likely factors, expected and observed cases agree for every month and every weekday, so
    the two sets of factors are fitted to these sums in turn. Expected cases over all observed days
    add up to 1.
    """
    def share(wanted: np.ndarray, given: np.ndarray) -> np.ndarray:
        return np.divide(wanted, given, out=np.zeros(len(wanted)), where=wanted > 0)

    months, weekdays = cases.sum(1) / cases.sum(), cases.sum(0) / cases.sum()
    by_weekday, before = np.ones(7), np.zeros(7)
    while not np.allclose(by_weekday, before, rtol=1e-14, atol=0):
        before = by_weekday
        by_month = share(months, days @ by_weekday)
        by_weekday = share(weekdays, by_month @ days)
    return by_month, by_weekday


def theft_forecast(master: DataFrame) -> DataFrame:
    """``DIVISION, day, expected``: thefts to expect in each division on each day of the next year.

    The expectation is a division's level times a factor for the month and one for the weekday,
    fitted to the counts of all days from the first to the last dated report. Reports without a
    division or a readable occurrence time are left out. With less than a year of days there is no
    forecast.
    """
    known = master.where(F.col(DIVISION).isNotNull())
    cells = (daily_case_counts(known)
             .groupBy(F.month("day").alias("month"), F.weekday("day").alias("weekday"))
             .agg(F.count("*").alias("days"), F.sum("n_rows").alias("cases"), F.max("day").alias("last"))
             .collect())  # at most 12 x 7 rows
    if sum(cell.days for cell in cells) < YEAR_DAYS:
        return master.sparkSession.createDataFrame([], "DIVISION string, day date, expected double")
    days, cases = np.zeros((12, 7)), np.zeros((12, 7))
    for cell in cells:
        days[cell.month - 1, cell.weekday] = cell.days
        cases[cell.month - 1, cell.weekday] = cell.cases
    by_month, by_weekday = (F.array(*map(F.lit, factors.tolist())) for factors in season_factors(days, cases))

    last = F.lit(max(cell.last for cell in cells))
    coming = F.sequence(F.date_add(last, 1), F.date_add(last, YEAR_DAYS))
    levels = drop_undated(known).groupBy(DIVISION).agg(F.count("*").alias("level"))
    return levels.select(DIVISION, "level", F.explode(coming).alias("day")).select(
        DIVISION, "day",
        (F.col("level") * F.get(by_month, F.month("day") - 1) * F.get(by_weekday, F.weekday("day")))
        .alias("expected"))


def nowcast_thefts(master: DataFrame, as_of: str) -> DataFrame:
    """How many thefts of each month will have been reported in the end, seen from the end of a month.

    ``as_of`` is any day of that month. Per month of occurrence with reports by then: ``reported`` so
    far, ``expected`` in the end, and ``actual``, all reports known today. Earlier months show by what
    factor the reports of a month grow from one month of delay to the next (the chain-ladder method),
    and a recent month is expected to grow likewise. Reports without a readable occurrence time or
    report day are left out.

    For a delay, only months old enough to have reached it count. Their earlier reports are all
    reports with a shorter delay, less those of months that are too young. So running sums over one
    row per delay suffice; both windows hold as many rows as there are months.
    """
    def number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    reported_on, now = normalize_date(REPORT_DATE), F.lit(as_of).cast("date")
    counts = (drop_undated(master).where(reported_on.isNotNull())
              .groupBy(F.trunc("occ_ts", "month").alias("month"),
                       F.greatest(number(reported_on) - number(F.col("occ_ts")), F.lit(0)).alias("delay"))
              .agg(F.count("*").alias("n"))
              .withColumn("age", number(now) - number(F.col("month"))))
    known = F.col("delay") <= F.col("age")
    months = (counts.groupBy("month", "age").agg(F.sum(F.when(known, F.col("n"))).alias("reported"),
                                                 F.sum("n").alias("actual")).where("reported > 0"))

    none = F.lit(0).cast("long")
    steps = counts.where(known).select(F.inline(F.array(
        F.struct(F.col("delay").alias("step"), F.col("n").alias("delayed"), none.alias("aged")),
        F.struct(F.col("age").alias("step"), none.alias("delayed"), F.col("n").alias("aged")))))
    steps = steps.groupBy("step").agg(F.sum("delayed").alias("delayed"), F.sum("aged").alias("aged"))
    in_order = Window.orderBy("step")
    earlier = F.sum(F.col("delayed") - F.col("aged")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    growth = steps.withColumn("growth", 1 + F.coalesce(F.try_divide("delayed", earlier), F.lit(0.0)))
    to_come = F.product("growth").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    return months.join(growth.select(F.col("step").alias("age"), to_come.alias("to_come")), "age").select(
        "month", "reported", (F.col("reported") * F.coalesce("to_come", F.lit(1.0))).alias("expected"), "actual")


def _as_text(name: str) -> Column:
    """A value as a category of its own, NULL included."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("missing"))


def recovery_chances(master: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """``ROW_ID, chance`` of every bicycle that is not recovered.

    A logistic regression on premises type, bicycle type, division and hour learns from the
    recovered and the stolen bicycles. ``penalty`` weighs the sum of squared weights against the
    mean loss. Values that the model has not seen do not change a chance. All chances are NULL if
    only one of the two outcomes is known.
    """
    cases = clean_incidents(master, impute=False).select(
        ROW_ID, "STATUS", *(_as_text(name).alias(name) for name in RECOVERY_COLUMNS))
    missing = cases.where(~F.col("STATUS").eqNullSafe("RECOVERED"))
    patterns = (cases.where(F.col("STATUS").isin("RECOVERED", "STOLEN"))
                .groupBy((F.col("STATUS") == "RECOVERED").cast("double").alias("recovered"), *RECOVERY_COLUMNS)
                .agg(F.count("*").cast("double").alias("reports"))).persist()
    try:
        if patterns.select("recovered").distinct().count() < 2:
            return missing.select(ROW_ID, F.lit(None).cast("double").alias("chance"))
        numbers, flags = ([f"{name}_{kind}" for name in RECOVERY_COLUMNS] for kind in ("number", "flags"))
        model = Pipeline(stages=[
            StringIndexer(inputCols=list(RECOVERY_COLUMNS), outputCols=numbers, handleInvalid="keep"),
            OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=flags, outputCol="features"),
            LogisticRegression(labelCol="recovered", weightCol="reports", regParam=2 * penalty,
                               standardization=False, tol=1e-14, maxIter=1000),
        ]).fit(patterns)
    finally:
        patterns.unpersist()
    return model.transform(missing).select(ROW_ID, F.get(vector_to_array("probability"), 1).alias("chance"))
