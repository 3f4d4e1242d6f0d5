"""Master file and CSV sink: headered, quoted CSV read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.functions import missing_to_null
from velotrack.schema import MASTER_COLUMNS, MASTER_SCHEMA, STRING_COLUMNS, TERMINATED
from velotrack.sources.landing import landing_records, map_by_header, number_lines, text_lines

# One CSV dialect for writing and reading: comma-separated, quotes doubled
# inside quoted fields, NULL as an empty field, values never trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def with_missing_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn exact missing-value tokens of the text columns into NULL."""
    names = [c for c in (columns or STRING_COLUMNS) if c in df.columns]
    return df.withColumns({c: missing_to_null(c) for c in names})


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the master file (a headered CSV file or a folder of such files) with the master schema.

    Columns are found by the header names of each file, in any order; a missing
    column is NULL.  Quoted fields may span lines, blank lines are skipped, and
    missing-value tokens become NULL.  A large file is read by several tasks:
    whether a file split begins inside a quoted field follows from the splits
    before it (see :mod:`velotrack.sources.landing`).
    """
    scan = spark.read.schema("value STRING").option("lineSep", "\n").text(path)
    nothing = F.lit(None).cast("string")
    # The last line of a master file counts with or without a line break at its end.
    lines = number_lines(text_lines(scan, nothing, nothing)).withColumn(TERMINATED, F.lit(True))
    records = landing_records(lines, numbered=False).where("complete AND start_line > 1 AND text != ''")
    return with_missing_as_null(map_by_header(records).select(*MASTER_COLUMNS))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write rows as headered UTF-8 CSV files with no index column and no trimming."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema=MASTER_SCHEMA) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the same dialect."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in STRING_COLUMNS if c in df.columns})
