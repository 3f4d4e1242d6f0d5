"""Data-quality checks over the master table and the landing zone.

All checks are grouped aggregates or joins against the small, fixed
neighbourhood lookup, so they run as ordinary distributed jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions import (
    normalize_date,
    parse_number,
    parse_timestamp,
    validate_speed,
)
from velotrack.schema import (
    BATCH_FORMAT,
    BATCH_TS,
    DAY_FORMAT,
    FILE_PATH,
    HOOD_ID,
    LANDED_AT,
    LINE,
    LINE_NO,
    MASTER_COLUMNS,
    MISSING_TOKENS,
    OCC_DAY,
    ROW_ID,
    STRING_COLUMNS,
    TERMINATED,
)
from velotrack.sources.landing import delivery_of, landing_records, map_by_header, scan_landing
from velotrack.workspace import checkpointed, stored_keys


def check_area_codes(master: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Master rows whose neighbourhood id is unknown or whose division disagrees with the lookup.

    The lookup is a fixed table of city neighbourhoods, so it is broadcast.
    """
    lookup = F.broadcast(neighbourhoods.select(
        HOOD_ID, F.col("DIVISION").alias("_lookup_division"), F.lit(True).alias("_known")))
    rows = master.select(ROW_ID, HOOD_ID, "DIVISION").where(F.col(HOOD_ID).isNotNull())
    joined = rows.join(lookup, HOOD_ID, "left")
    division = F.col("DIVISION")
    written = F.lower(F.btrim(division, F.lit(" ")))
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_hood"))
        .when(division.isNotNull() & (division != "NSA")
              & (written != F.lower(F.col("_lookup_division"))), F.lit("division_mismatch"))
    )
    return joined.select(ROW_ID, HOOD_ID, "DIVISION", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def data_quality_profile(master: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Per master column: missing values, values failing the column's rule, distinct values.

    The table is unpivoted to ``(column_name, value)`` and reduced to distinct
    values with their counts (combined map-side), so each rule runs once per
    distinct value rather than once per row.
    """
    as_text = master.select(*[F.col(c).cast("string").alias(c) for c in MASTER_COLUMNS])
    long = as_text.unpivot([], MASTER_COLUMNS, "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    hoods = F.broadcast(neighbourhoods.select(
        F.col(HOOD_ID).cast("string").alias("_hood"), F.lit(True).alias("_hood_known")))
    counts = counts.join(
        hoods, (F.col("column_name") == F.lit(HOOD_ID)) & (F.col("value") == F.col("_hood")), "left")

    name, v = F.col("column_name"), F.col("value")
    is_missing = v.isNull() | (name.isin(*STRING_COLUMNS) & v.isin(*MISSING_TOKENS))
    invalid = (
        F.when(name == "OCC_DATE", parse_timestamp(v).isNull())
        .when(name == "REPORT_DATE", normalize_date(v).isNull())
        .when(name == "BIKE_SPEED", validate_speed(v).isNull())
        .when(name == "BIKE_COST", parse_number(v).isNull())
        .when(name == HOOD_ID, F.col("_hood_known").isNull())
        .otherwise(F.lit(False))
    )
    flagged = counts.select(
        "column_name", "n", is_missing.alias("_missing"), (~is_missing & invalid).alias("_invalid"))
    return flagged.groupBy("column_name").agg(
        F.sum(F.when(F.col("_missing"), F.col("n")).otherwise(0)).cast("long").alias("n_null"),
        F.sum(F.when(F.col("_invalid"), F.col("n")).otherwise(0)).cast("long").alias("n_invalid"),
        F.count(F.when(~F.col("_missing"), F.lit(1))).cast("long").alias("n_distinct"),
    )


def late_deliveries(lines: DataFrame, hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``hours`` after the midnight ending their occurrence day."""
    files = lines.groupBy(FILE_PATH).agg(
        F.first(OCC_DAY).alias(OCC_DAY), F.max(LANDED_AT).alias("_landed"))
    day_end = F.to_timestamp_ntz(F.col(OCC_DAY), F.lit("yyyyMMdd")) + F.expr("INTERVAL 1 DAY")
    late = F.timestamp_diff("MICROSECOND", day_end, F.col("_landed")) / F.lit(3.6e9)
    return files.select(FILE_PATH, OCC_DAY, late.cast("double").alias("hours_late")).where(
        F.col("hours_late") > F.lit(float(hours)))


def redelivered_days(lines: DataFrame) -> DataFrame:
    """Occurrence days delivered more than once, and whether all their deliveries have equal text.

    Equality is exact: for every line number of the day, every delivery has that
    line and all copies agree in text and termination.  The part files of one
    delivery are read one after the other, with the header of the first.
    """
    files = lines.groupBy(OCC_DAY, FILE_PATH).agg(
        F.first(BATCH_TS).alias("_batch"), F.max(LINE_NO).alias("_lines")).withColumn("_delivery", delivery_of())
    days = files.groupBy(OCC_DAY).agg(
        F.count_distinct("_delivery").alias("deliveries"),
        F.min("_batch").alias("first_batch"),
        F.max("_batch").alias("last_batch"),
    ).where(F.col("deliveries") > 1)
    # Few days are sent again, and only their text is compared.
    earlier = Window.partitionBy(OCC_DAY, "_delivery").orderBy(FILE_PATH).rowsBetween(Window.unboundedPreceding, -1)
    parts = files.join(days.select(OCC_DAY), OCC_DAY, "left_semi").select(
        FILE_PATH, F.sum(F.col("_lines") - 1).over(earlier).alias("_earlier"))
    placed = lines.join(parts, FILE_PATH).where(F.col("_earlier").isNull() | (F.col(LINE_NO) > 1))
    per_line = placed.groupBy(OCC_DAY, F.col(LINE_NO) + F.coalesce("_earlier", F.lit(0))).agg(
        F.count(F.lit(1)).alias("_n"),
        ((F.min(LINE) == F.max(LINE)) & (F.min(TERMINATED) == F.max(TERMINATED))).alias("_same"),
    )
    agreement = per_line.groupBy(OCC_DAY).agg(
        F.bool_and("_same").alias("_all_same"), F.min("_n").alias("_min_n"))
    return days.join(agreement, OCC_DAY, "left").select(
        OCC_DAY, "deliveries", "first_batch", "last_batch",
        (F.col("_all_same") & (F.col("_min_n") == F.col("deliveries"))).alias("identical"),
    )


def union_batches(lines: DataFrame) -> DataFrame:
    """Per occurrence day: files delivered and their complete records, copies counted.

    The part files that Spark writes into one delivery's folder count as one file.
    """
    files = lines.select(OCC_DAY, FILE_PATH).distinct()
    per_file = scan_landing(lines, keep_file_columns=True).groupBy(FILE_PATH).agg(
        F.count(F.lit(1)).alias("_records"))
    return files.join(per_file, FILE_PATH, "left").groupBy(OCC_DAY).agg(
        F.count_distinct(delivery_of()).alias("files"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("records"),
    )


def dedupe_deliveries(lines: DataFrame) -> DataFrame:
    """Per landed ROW_ID: its number of copies and the file to take it from.

    The chosen file is the one landed last, ties broken by the greatest path.
    """
    records = scan_landing(lines, keep_file_columns=True)
    return records.groupBy(ROW_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct(F.col(LANDED_AT), F.col(FILE_PATH)))[FILE_PATH].alias(FILE_PATH),
    )


def landing_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: header layout, completeness, copies of its day, off-day records."""
    records = landing_records(lines, numbered=False)
    mapped = map_by_header(records.withColumn("_names", F.col("header")))
    data = F.col("complete") & (F.col("start_line") > 1)
    occ_day = F.date_format(normalize_date(F.col("OCC_DATE")), "yyyyMMdd")
    per_file = mapped.groupBy(FILE_PATH).agg(
        F.first(OCC_DAY).alias(OCC_DAY),
        F.first("_names").alias("header"),
        F.max_by("complete", "start_line").alias("complete"),
        F.count_if(data).alias("records"),
        F.count_if(data & ~occ_day.eqNullSafe(F.col(OCC_DAY))).alias("off_day"),
    )
    master = F.array(*[F.lit(c) for c in MASTER_COLUMNS])
    header = F.col("header")

    # The header array is padded with NULLs, so membership is tested by position.
    def in_header(c):
        return F.array_position(header, c) > 0

    def in_master(c):
        return F.coalesce(F.array_position(master, c) > 0, F.lit(False))

    present_in_master_order = F.filter(master, in_header)
    known_in_file_order = F.filter(header, in_master)
    copies = F.size(F.collect_set(delivery_of()).over(Window.partitionBy(OCC_DAY)))
    return per_file.select(
        FILE_PATH,
        OCC_DAY,
        "records",
        F.filter(master, lambda c: ~in_header(c)).alias("missing_columns"),
        (known_in_file_order != present_in_master_order).alias("reordered"),
        F.col("complete"),
        copies.cast("long").alias("copies"),
        "off_day",
    )


QUARANTINE_REASONS = ("bad_cost", "bad_occ_date", "bad_report_date", "bad_speed", "incomplete")


def quarantine_bad_rows(lines: DataFrame) -> DataFrame:
    """Landed records that fail a date, value or gear-count check, or are incomplete.

    ``record`` is the record's 1-based position in its file (header
    excluded); ``reasons`` is sorted.  An incomplete record gets only
    ``incomplete`` and a NULL ``ROW_ID``.
    """
    data = landing_records(lines).where(F.col("record_no") >= 1)
    mapped = map_by_header(data)
    ok = F.col("complete")
    occ, rep = F.col("OCC_DATE"), F.col("REPORT_DATE")
    cost, speed = F.col("BIKE_COST"), F.col("BIKE_SPEED")
    reasons = F.array_compact(F.array(
        F.when(ok & cost.isNotNull() & parse_number(cost).isNull(), F.lit("bad_cost")),
        F.when(ok & (occ.isNull() | normalize_date(occ).isNull()), F.lit("bad_occ_date")),
        F.when(ok & rep.isNotNull() & normalize_date(rep).isNull(), F.lit("bad_report_date")),
        F.when(ok & speed.isNotNull() & validate_speed(speed).isNull(), F.lit("bad_speed")),
        F.when(~ok, F.lit("incomplete")),
    ))
    checked = F.struct(
        F.col(FILE_PATH),
        F.col("record_no").cast("long").alias("record"),
        F.when(ok, F.col(ROW_ID)).alias(ROW_ID),
        reasons.alias("reasons"),
    )
    # The filter stays above the generator; otherwise the optimizer would copy the
    # whole parse into it and read every record several times.
    return mapped.select(F.inline(F.array(checked))).where(F.size("reasons") > 0)


def duplicate_reports(master: DataFrame) -> DataFrame:
    """``ROW_ID, FIRST_ROW_ID`` of rows that repeat an earlier row in every column but ``ROW_ID``.

    A digest finds the few rows that may have an equal, so only those are compared in full. The
    digests that occur more than once are stored and, unless there are very many, sent to the rows,
    which then need no shuffle. Each set of equal rows is reduced to its first one before the others
    are joined to it.
    """
    columns = [c for c in master.columns if c != ROW_ID]
    rows = master.select(ROW_ID, F.xxhash64(*columns).alias("digest"), F.struct(*columns).alias("report"))
    repeated = stored_keys(rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"))
    rows = checkpointed(rows.join(repeated, "digest", "left_semi"))
    firsts = rows.groupBy("digest", "report").agg(F.min(ROW_ID).alias("FIRST_ROW_ID"))
    return (rows.join(firsts, ["digest", "report"]).where(F.col(ROW_ID) > F.col("FIRST_ROW_ID"))
            .select(ROW_ID, "FIRST_ROW_ID"))


def trace_requests(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of every accepted day request: ``delivered``, ``incomplete`` or ``lost``.

    ``checked`` is the request log with each request's ``day`` and ``status``. A file answers the
    latest accepted request for its day that was made no later than its delivery time; requests for
    one day in the same second share their files. Files and requests of a day are put in time order
    together, so they are never paired with each other.
    """
    requests = checked.where("status = 'ok'").select(
        "REQUEST_ID", "day", F.date_format("REQUESTED_AT", BATCH_FORMAT).alias("asked"))
    sent = lines.groupBy(FILE_PATH).agg(F.first(OCC_DAY).alias("occ_day"), F.first(BATCH_TS).alias("at"))
    # A delivery in several part files is one file, and complete if all its parts are.
    files = sent.join(landing_audit(lines).select(FILE_PATH, "complete"), FILE_PATH).groupBy(delivery_of()).agg(
        F.first("occ_day").alias("occ_day"), F.first("at").alias("at"), F.min("complete").alias("complete")).select(
        F.to_date("occ_day", DAY_FORMAT).alias("day"), "at", "complete", F.lit(None).cast("string").alias("asked"))
    asked = requests.select("day", F.col("asked").alias("at"), F.lit(None).cast("boolean").alias("complete"),
                            "asked").distinct()
    in_order = Window.partitionBy("day").orderBy("at", F.col("asked").isNull())
    answers = (asked.union(files).withColumn("asked", F.last("asked", ignorenulls=True).over(in_order))
               .where(F.col("complete").isNotNull() & F.col("asked").isNotNull())
               .groupBy("day", "asked").agg(F.count("*").alias("files"), F.max("complete").alias("complete")))
    outcome = (F.when(F.col("files").isNull(), "lost").when(F.col("complete"), "delivered")
               .otherwise("incomplete"))
    return requests.join(answers, ["day", "asked"], "left").select(
        "REQUEST_ID", "day", F.coalesce("files", F.lit(0)).cast("long").alias("files"), outcome.alias("outcome"))
