"""Column names, types and fixed rules of the incident data model."""

from __future__ import annotations

from pyspark.sql import types as T

ROW_ID = "ROW_ID"
OCC_DATE = "OCC_DATE"
REPORT_DATE = "REPORT_DATE"
OCC_YEAR = "OCC_YEAR"
OCC_MONTH = "OCC_MONTH"
OCC_DOW = "OCC_DOW"
OCC_HOUR = "OCC_HOUR"
DIVISION = "DIVISION"
LOCATION_TYPE = "LOCATION_TYPE"
PREMISES_TYPE = "PREMISES_TYPE"
BIKE_MAKE = "BIKE_MAKE"
BIKE_MODEL = "BIKE_MODEL"
BIKE_TYPE = "BIKE_TYPE"
BIKE_SPEED = "BIKE_SPEED"
BIKE_COST = "BIKE_COST"
HOOD_ID = "HOOD_ID"
NEIGHBOURHOOD = "NEIGHBOURHOOD"
REPORT_DELAY = "REPORT_DELAY"

# The master file's columns, in master order, with their raw types.
MASTER_FIELDS: list[tuple[str, T.DataType]] = [
    ("ROW_ID", T.LongType()),
    ("EVENT_UNIQUE_ID", T.StringType()),
    ("PRIMARY_OFFENCE", T.StringType()),
    ("OCC_DATE", T.StringType()),
    ("OCC_YEAR", T.IntegerType()),
    ("OCC_MONTH", T.IntegerType()),
    ("OCC_DOW", T.IntegerType()),
    ("OCC_HOUR", T.IntegerType()),
    ("REPORT_DATE", T.StringType()),
    ("DIVISION", T.StringType()),
    ("LOCATION_TYPE", T.StringType()),
    ("PREMISES_TYPE", T.StringType()),
    ("BIKE_MAKE", T.StringType()),
    ("BIKE_MODEL", T.StringType()),
    ("BIKE_TYPE", T.StringType()),
    ("BIKE_SPEED", T.StringType()),
    ("BIKE_COLOUR", T.StringType()),
    ("BIKE_COST", T.StringType()),
    ("STATUS", T.StringType()),
    ("HOOD_ID", T.IntegerType()),
    ("NEIGHBOURHOOD", T.StringType()),
    ("LONG_WGS84", T.DoubleType()),
    ("LAT_WGS84", T.DoubleType()),
]
MASTER_COLUMNS: list[str] = [name for name, _ in MASTER_FIELDS]
MASTER_TYPES: dict[str, T.DataType] = dict(MASTER_FIELDS)
MASTER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MASTER_FIELDS])
STRING_COLUMNS: list[str] = [n for n, t in MASTER_FIELDS if isinstance(t, T.StringType)]

# Text that the master file uses for a missing value.  These are the default
# missing-value markers of the pandas CSV reader, matched exactly
# (case-sensitive, nothing trimmed).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Premises categories folded into the reporting categories; anything else,
# including NULL, is kept as it is.
PREMISES_RECODE: dict[str, str] = {
    "Apartment": "Residential",
    "House": "Residential",
    "Transit": "Other",
    "Educational": "Commercial",
}

# Defaults for missing categories.
CATEGORY_DEFAULTS: dict[str, str] = {
    "BIKE_TYPE": "UNKNOWN",
    "LOCATION_TYPE": "UNKNOWN",
    "PREMISES_TYPE": "Other",
}

# Landing zone line table (one row per text line of a delivered CSV file).
FILE_PATH = "FILE_PATH"
LINE_NO = "LINE_NO"
LINE = "LINE"
TERMINATED = "TERMINATED"
OCC_DAY = "OCC_DAY"
BATCH_TS = "BATCH_TS"
LANDED_AT = "LANDED_AT"

LINES_SCHEMA = T.StructType([
    T.StructField(FILE_PATH, T.StringType(), False),
    T.StructField(LINE_NO, T.IntegerType(), False),
    T.StructField(LINE, T.StringType(), False),
    T.StructField(TERMINATED, T.BooleanType(), False),
    T.StructField(OCC_DAY, T.StringType(), True),
    T.StructField(BATCH_TS, T.StringType(), True),
    T.StructField(LANDED_AT, T.TimestampNTZType(), True),
])

# Formats of the landing zone's partition values.
DAY_FORMAT = "yyyyMMdd"
BATCH_FORMAT = "yyyyMMddHHmmss"
OCC_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Summary keys.
PREMISES_KEYS = ["PREMISES_TYPE", "OCC_YEAR", "OCC_MONTH"]
TEMPORAL_KEYS = ["OCC_HOUR", "OCC_DOW", "OCC_YEAR"]
DIVISION_KEYS = ["DIVISION", "PREMISES_TYPE", "OCC_YEAR"]
NEIGHBOURHOOD_KEYS = ["NEIGHBOURHOOD", "OCC_YEAR", "OCC_MONTH"]
