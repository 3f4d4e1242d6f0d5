"""Column rules on hand-made values, including edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velotrack.functions import (
    default_cost,
    missing_to_null,
    normalize_date,
    normalize_text,
    parse_request_day,
    parse_timestamp,
    recode_premises,
    validate_speed,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_timestamp_forms(spark):
    values = [
        "2022-07-15 13:45:10", "2022-07-15", "2022/7/5", "07/15/2022 13:45", "7/5/2022",
        " 2022-07-15 01:02:03 ", "2022-07-15T23:30:00-05:00", "2022-13-45", "0000-00-00",
        "2023-02-30", "junk", None, "2022-07-15T23:30:00", "2022-07-15 24:00:00", "2022-07/15",
    ]
    got = one_column(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2022, 7, 15, 13, 45, 10), dt.datetime(2022, 7, 15), dt.datetime(2022, 7, 5),
        dt.datetime(2022, 7, 15, 13, 45), dt.datetime(2022, 7, 5), dt.datetime(2022, 7, 15, 1, 2, 3),
        dt.datetime(2022, 7, 15, 23, 30), None, None, None, None, None, None, None, None,
    ]


def test_normalize_date(spark):
    values = ["2024-03-04", "2024-03-04 23:30:00", "2024-2-9T10:00", "03/04/2024", "2024/03/04",
              "junk", "2022-13-45", "0000-00-00", None, " 2024-03-05 "]
    got = one_column(spark, values, normalize_date)
    assert got == [dt.date(2024, 3, 4), dt.date(2024, 3, 4), dt.date(2024, 2, 9), None, None, None,
                   None, None, None, dt.date(2024, 3, 5)]


def test_default_cost(spark):
    values = [None, "0", "00", "1.2e3", " 350", "-50.5", "abc", "$1,200", "1 200", "unknown", "250.50"]
    got = one_column(spark, values, default_cost)
    assert got == [0.0, 0.0, 0.0, 1200.0, 350.0, -50.5, None, None, None, None, 250.5]


def test_validate_speed(spark):
    values = ["0", "7.5", "21", "-5", "1e1", " 3", "21 ", ".5", "5.", "fast", "unknown", None, "21\n"]
    got = one_column(spark, values, validate_speed)
    assert got == [0.0, 7.5, 21.0] + [None] * 10


def test_recode_premises_is_exact(spark):
    values = ["Apartment", "House", "Transit", "Educational", "house", " Apartment", "OUTSIDE",
              "Residential", "Other", None]
    got = one_column(spark, values, recode_premises)
    assert got == ["Residential", "Residential", "Other", "Commercial", "house", " Apartment",
                   "OUTSIDE", "Residential", "Other", None]


def test_normalize_text(spark):
    values = [" acme ", "ß", "é", "\tfx 2 ", "   ", None, "fx  2"]
    got = one_column(spark, values, normalize_text)
    assert got == ["ACME", "SS", "É", "\tFX 2", "", None, "FX  2"]


def test_missing_tokens_are_exact(spark):
    values = ["NA", "na", "N/A", " NA", "NULL", "null", "NaN", "", "value"]
    got = one_column(spark, values, missing_to_null)
    assert got == [None, "na", None, " NA", None, None, None, None, "value"]


@pytest.mark.parametrize("text,day", [
    ("2022-07-15", dt.date(2022, 7, 15)),
    ("2022/07/15", dt.date(2022, 7, 15)),
    ("07/15/2022", dt.date(2022, 7, 15)),
    ("20220715", dt.date(2022, 7, 15)),
    ("  2022-07-15  ", dt.date(2022, 7, 15)),
    ("2022-07-15T10:11:12", dt.date(2022, 7, 15)),
    ("2022-07-15 10:11", dt.date(2022, 7, 15)),
    ("2023-02-30", None),
    ("tomorrow", None),
    ("", None),
    (None, None),
])
def test_parse_request_day(spark, text, day):
    assert one_column(spark, [text], parse_request_day) == [day]


def test_dates_are_read_by_compiled_expressions(spark):
    rows = spark.createDataFrame([("2021-02-03 04:05",)], "text string")
    read = rows.select(parse_timestamp("text"), normalize_date("text"))
    # Spark interprets lambda functions row by row.
    assert "lambda" not in read._jdf.queryExecution().optimizedPlan().toString()
    assert [str(value) for value in read.first()] == ["2021-02-03 04:05:00", "2021-02-03"]
