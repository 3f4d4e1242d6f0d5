"""Cleaning of raw incident rows into the fact table.

The cleaning is one lazy projection: categories are recoded and defaulted,
dates and numbers are parsed, text is normalised and the reporting delay is
derived.  The gear count is validated and, when imputing, missing or
rejected values take the median of all valid gear counts of the input.  The
median is a scalar subquery, so Spark computes it once as its own small job
and the facts never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.functions import (
    default_cost,
    fill_category,
    normalize_date,
    normalize_text,
    recode_premises,
    report_delay,
    validate_speed,
)
from velotrack.schema import (
    BIKE_COST,
    BIKE_MAKE,
    BIKE_MODEL,
    BIKE_SPEED,
    BIKE_TYPE,
    LOCATION_TYPE,
    OCC_DATE,
    PREMISES_TYPE,
    REPORT_DATE,
    REPORT_DELAY,
)

# Relative rank error of the approximate median is 1 / accuracy.
APPROX_ACCURACY = 10000


def median_of(values: DataFrame, column: str, method: str = "exact") -> Column:
    """The median of a column as a scalar-subquery Column.

    ``exact`` is the lower median (the smallest value with at least half of the
    values at or below it; ``percentile_disc``), ``approx`` Spark's
    Greenwald-Khanna sketch with rank error ``1 / APPROX_ACCURACY``.  Both are
    observed values, never an average of two, and NULL when there is no value.
    """
    c = F.col(column)
    if method == "exact":
        agg = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")
    elif method == "approx":
        agg = F.percentile_approx(c, 0.5, APPROX_ACCURACY)
    else:
        raise ValueError(f"unknown median method {method!r}")
    return values.where(c.isNotNull()).select(agg.alias("median")).scalar()


def speed_median(df: DataFrame, method: str = "exact") -> Column:
    """Median of the valid gear counts of ``df`` (raw text column ``BIKE_SPEED``)."""
    valid = df.select(validate_speed(BIKE_SPEED).alias("_speed"))
    return median_of(valid, "_speed", method)


def clean_incidents(
    df: DataFrame,
    impute: bool = True,
    median: str = "exact",
    median_value: Column | None = None,
) -> DataFrame:
    """Clean raw incident rows; keeps every row and the column order, appends ``REPORT_DELAY``.

    ``BIKE_SPEED`` is validated and imputed only when the column exists.  With
    ``impute=False`` it is only validated (the form stored by incremental
    jobs, which impute when publishing).  ``median_value`` overrides the
    median, e.g. one taken over a larger history.
    """
    occ_day = normalize_date(OCC_DATE)
    report_day = normalize_date(REPORT_DATE)
    changes: dict[str, Column] = {
        PREMISES_TYPE: fill_category(recode_premises(PREMISES_TYPE), PREMISES_TYPE),
        OCC_DATE: occ_day,
        REPORT_DATE: report_day,
        BIKE_COST: default_cost(BIKE_COST),
        BIKE_TYPE: fill_category(BIKE_TYPE, BIKE_TYPE),
        LOCATION_TYPE: fill_category(LOCATION_TYPE, LOCATION_TYPE),
        BIKE_MAKE: normalize_text(BIKE_MAKE),
        BIKE_MODEL: normalize_text(BIKE_MODEL),
        REPORT_DELAY: report_delay(occ_day, report_day),
    }
    if BIKE_SPEED in df.columns:
        speed = validate_speed(BIKE_SPEED)
        if impute:
            m = median_value if median_value is not None else speed_median(df, median)
            speed = F.coalesce(speed, m)
        changes[BIKE_SPEED] = speed
    present = {k: v for k, v in changes.items() if k in df.columns or k == REPORT_DELAY}
    return df.withColumns(present)


def impute_speed(facts: DataFrame, median: str = "exact") -> DataFrame:
    """Fill NULL gear counts of validated facts with the median of the stored valid ones."""
    m = median_of(facts, BIKE_SPEED, median)
    return facts.withColumn(BIKE_SPEED, F.coalesce(F.col(BIKE_SPEED), m))
