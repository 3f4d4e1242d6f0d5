"""The landing zone: delivered CSV files, as a table of text lines.

A delivery is a headered CSV file holding one occurrence day.  The zone is
handled as a line table (``FILE_PATH, LINE_NO, LINE, TERMINATED`` plus
file-level columns such as ``OCC_DAY``, ``BATCH_TS`` and ``LANDED_AT``), which
is what an ingestion log of raw files looks like and which a folder of files
can be read into (:func:`read_landing_folder`).

Records are rebuilt from lines with the CSV rules: a quoted field may hold
commas, doubled quotes and line breaks, a record ends at a line feed outside
quotes (a CR just before it is dropped), and a last record without such an
end is incomplete.  Fields map to columns by the header of each file.

Whether a line starts inside a quoted field depends on everything before it in
the file.  A line's own text tells how it changes that state: it keeps it,
switches it, or sets it (:func:`_quote_effect`).  Such effects can be composed,
so a run of lines has an effect of the same kind.  Files are cut into chunks of
lines.  A small per-chunk table (built with map-side aggregation) composes the
effects of whole chunks and so says which chunks hold lines of quoted values
that span lines.  In all other chunks each line is a record, and is read where
it lies, without a shuffle.

The lines of the chunks with spanning values are shuffled by chunk.  Leading
lines that continue a quoted record begun earlier move to that record's chunk
first, so every chunk starts at a record, and windows inside each
``(FILE_PATH, chunk)`` find the records and gather their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack.functions.columns import bind
from velotrack.workspace import checkpoint_root, checkpointed, read_if_written
from velotrack.schema import (
    BATCH_TS,
    FILE_PATH,
    LANDED_AT,
    LINE,
    LINE_NO,
    MASTER_COLUMNS,
    MASTER_TYPES,
    OCC_DAY,
    TERMINATED,
)

# Lines of a chunk.  A value that spans lines sends its whole chunk through a shuffle.
CHUNK_LINES = 1 << 9
# Largest number of rows of a per-chunk or per-split table that is broadcast
# to the line scan; larger tables are joined by a shuffle.
BROADCAST_MAX_ROWS = 200_000

# A field that starts with a quote runs to its closing quote; any other quote is
# plain text.  These match a line that ends inside a quoted field, having
# started outside or inside one.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
OPEN_FROM_OUTSIDE = rf"^{_FIELDS}{_QUOTED}\z"
OPEN_FROM_INSIDE = rf'^{_QUOTED[1:]}(?:\z|"[^,]*+,{_FIELDS}{_QUOTED}\z)'
# The CSV dialect of deliveries.  A small input buffer matters: the parser
# allocates it for every record it reads.
CSV_RECORD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                      "inputBufferSize": "4096"}


def parse_csv_record(text: Column, max_fields: int) -> Column:
    """One CSV record parsed into a STRUCT of ``max_fields`` string fields ``f0, f1, ...``.

    Empty fields are NULL; quoted fields lose their quotes and doubled quotes
    become one quote; line breaks inside quotes are kept; white space is kept.
    """
    schema = ", ".join(f"f{i} STRING" for i in range(max_fields))
    return F.from_csv(text, schema, CSV_RECORD_OPTIONS)


def csv_fields(text: Column, max_fields: int) -> Column:
    """The fields of the CSV record ``text`` as ARRAY<STRING>, parsed once.

    The parsed struct is bound to a lambda variable before its fields are
    read.  Reading ``from_csv(...).fN`` directly would let the optimizer
    prune the parser's schema per field and parse the record once per field.
    """
    return bind(parse_csv_record(text, max_fields),
                lambda rec: F.array(*[rec[f"f{i}"] for i in range(max_fields)]))


def with_csv_fields(df: DataFrame, text: str, out: str, max_fields: int) -> DataFrame:
    """Add ``out``: the fields of the CSV record in column ``text`` as ARRAY<STRING>."""
    return df.withColumn(out, csv_fields(F.col(text), max_fields))


def _strip_final_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r\\z", "")


# What a line or a chunk of lines does to the state "inside a quoted field".
SETS_OUTSIDE, KEEPS, SWITCHES, SETS_INSIDE = range(4)


def _quote_effect() -> Column:
    """The effect of a line, from the states it ends in when it starts outside and inside quotes."""
    line = F.col(LINE)
    return F.when(F.contains(line, F.lit('"')),
                  2 * line.rlike(OPEN_FROM_OUTSIDE).cast("int") + line.rlike(OPEN_FROM_INSIDE).cast("int")
                  ).otherwise(F.lit(KEEPS))


def _with_states(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``_before`` and ``_after``: 1 where a row of ``df`` starts and ends inside quotes, else 0.

    The first row of each group starts outside.  The state follows from the last row before that sets
    it and the number of switches since.
    """
    effect = F.col("_effect")
    sets = effect.isin(SETS_OUTSIDE, SETS_INSIDE)
    value = (effect == SETS_INSIDE).cast("int")
    switch = (effect == SWITCHES).cast("int")
    rows = Window.partitionBy(*keys).orderBy(order)
    counted = df.withColumn("_switches", F.sum(switch).over(
        rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # In parity, the switches since a row are those up to now plus those up to that row.
    last_set = F.last(F.when(sets, value + F.col("_switches")), ignorenulls=True).over(
        rows.rowsBetween(Window.unboundedPreceding, -1))
    known = counted.withColumn("_before", (F.coalesce(last_set, F.lit(0)) + F.col("_switches") - switch) % 2)
    return known.withColumn("_after", F.when(sets, value).otherwise((F.col("_before") + switch) % 2)).drop(
        "_switches")


def _chunk_table(base: DataFrame) -> DataFrame:
    """One row per chunk: the state it starts in, whether a value spans lines, its header, where an open record began.

    The table is small and read several times, so it is checkpointed, which also cuts its lineage.
    """
    effect = F.col("_effect")
    # The last line that sets the state, with the state it sets, as one number.
    last_set = F.max(F.when(effect.isin(SETS_OUTSIDE, SETS_INSIDE),
                            2 * F.col(LINE_NO).cast("long") + (effect == SETS_INSIDE).cast("int")))
    stats = base.groupBy(FILE_PATH, "_chunk").agg(
        last_set.alias("_last_set"),
        # Lines that only switch the state begin a record of several lines; they are rare.
        F.collect_list(F.when(effect == SWITCHES, F.col(LINE_NO))).alias("_switches"),
        F.min(F.when(effect.isin(SETS_OUTSIDE, SWITCHES), F.col(LINE_NO))).alias("_first_close"),
        F.max(effect.isin(SWITCHES, SETS_INSIDE)).alias("_opens"),
        F.max(F.when(F.col(LINE_NO) == 1, F.col(LINE))).alias("_h"),
    )
    since = F.size(F.filter("_switches", lambda n: n > F.coalesce(F.floor(F.col("_last_set") / 2), F.lit(0)))) % 2
    stats = stats.withColumn("_effect", F.when(F.col("_last_set").isNull(), F.lit(KEEPS) + since).otherwise(
        SETS_INSIDE * ((F.col("_last_set") + since) % 2)).cast("int"))
    stats = _with_states(stats, [FILE_PATH], "_chunk")

    in_file = Window.partitionBy(FILE_PATH).orderBy("_chunk")
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A chunk opens a record that runs past its end when a record starts in it and it ends inside quotes.
    opens = F.when(((F.col("_before") == 0) | F.col("_first_close").isNotNull()) & (F.col("_after") == 1),
                   F.col("_chunk"))
    stats = stats.select(
        FILE_PATH, "_chunk", "_first_close", (F.col("_before") == 1).alias("_open_in"),
        (F.col("_opens") | (F.col("_before") == 1)).alias("_spans"),
        F.max(opens).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_to"),
        ((F.last("_after").over(whole_file) == 1)).alias("_file_open"),
        (F.row_number().over(in_file) == 1).alias("_first"),
        F.max(opens).over(whole_file).alias("_last_opens"), "_h")
    checkpoint_root(base.sparkSession)
    return stats.checkpoint()


def _small_side(table: DataFrame, rows: int) -> DataFrame:
    """``table``, marked for broadcast unless its counted ``rows`` are too many."""
    return F.broadcast(table) if rows <= BROADCAST_MAX_ROWS else table


def _at_their_record(base: DataFrame, chunks: DataFrame, spanning: int) -> DataFrame:
    """The lines of the ``spanning`` chunks with values that span lines, each in the chunk where its record begins.

    Leading lines of a chunk that are still inside a quoted field go to the chunk that opened it.
    Lines after a quote that is never closed are left out: that last record is incomplete anyway.
    """
    never_closed = F.col("_open_in") & F.col("_file_open") & (F.col("_carry_to") == F.col("_last_opens"))
    carry = chunks.where("_spans").select(
        FILE_PATH, "_chunk", "_open_in", "_first_close", F.coalesce(never_closed, F.lit(False)).alias("_drop"), "_carry_to")
    in_head = F.col("_open_in") & (F.col("_first_close").isNull() | (F.col(LINE_NO) <= F.col("_first_close")))
    return (base.join(_small_side(carry, spanning), [FILE_PATH, "_chunk"])
            .where(~(in_head & F.col("_drop")))
            .withColumn("_chunk", F.when(in_head, F.col("_carry_to")).otherwise(F.col("_chunk")))
            .drop("_open_in", "_first_close", "_drop", "_carry_to")
            .repartition(FILE_PATH, "_chunk")
            .withColumn("_effect", _quote_effect()))


def _spanning_records(placed: DataFrame, extra: list[str]) -> DataFrame:
    """The records of the lines that :func:`_at_their_record` places.

    ``_inner`` counts the lines before a record, in its chunk, that only continue an earlier one.
    """
    in_chunk = (Window.partitionBy(FILE_PATH, "_chunk").orderBy(LINE_NO)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = _with_states(placed, [FILE_PATH, "_chunk"], LINE_NO).withColumns({
        "_rec": F.max(F.when(F.col("_before") == 0, F.col(LINE_NO))).over(in_chunk),
        "_inner": F.sum("_before").over(in_chunk),
    })
    in_record = (Window.partitionBy(FILE_PATH, "_chunk", "_rec").orderBy(LINE_NO)
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    part = F.struct(F.col(LINE).alias("line"), F.col(TERMINATED).alias("terminated"),
                    F.col("_after").alias("open"))
    return (located.withColumns({"_parts": F.collect_list(part).over(in_record), "_last": F.last(part).over(in_record)})
            .where(F.col(LINE_NO) == F.col("_rec"))
            .select(FILE_PATH, "_chunk", *extra, F.col(LINE_NO).alias("start_line"), "_inner",
                    F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
                    (F.col("_last")["terminated"] & (F.col("_last")["open"] == 0)).alias("complete")))


def _continued_before(placed: DataFrame, chunks: DataFrame) -> DataFrame:
    """``FILE_PATH, _chunk, _continued``: the lines in earlier chunks that continue a record, where there are any."""
    inner = (_with_states(placed, [FILE_PATH, "_chunk"], LINE_NO)
             .groupBy(FILE_PATH, "_chunk").agg(F.sum("_before").alias("_n")).where("_n > 0"))
    earlier = Window.partitionBy(FILE_PATH).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (chunks.select(FILE_PATH, "_chunk").join(inner, [FILE_PATH, "_chunk"], "left")
            .select(FILE_PATH, "_chunk", F.sum("_n").over(earlier).alias("_continued")).where("_continued > 0"))


def landing_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES, numbered: bool = True) -> DataFrame:
    """Every CSV record of every file, the header record included.

    Columns: ``FILE_PATH``, the file-level columns of ``lines``,
    ``start_line`` (the record's first line; the header is line 1), ``text``
    (the record without its final line break), ``complete``, ``header``
    (the file's column names), ``places`` (where the header has each master
    column, from 1; 0 if it has not) and, if ``numbered``, ``record_no`` (0 for
    the header, then 1, 2, ... in file order).
    """
    extra = [c for c in lines.columns if c not in (FILE_PATH, LINE_NO, LINE, TERMINATED)]
    base = lines.select(
        FILE_PATH, LINE_NO, LINE, TERMINATED, *extra,
        F.floor((F.col(LINE_NO) - 1) / F.lit(chunk_lines)).cast("long").alias("_chunk"))
    chunks = _chunk_table(base.withColumn("_effect", _quote_effect()))
    # Fields past the widest header have no name, so no record is read further.
    widest, spanning, files = chunks.agg(
        F.max(F.length("_h") - F.length(F.replace(F.col("_h"), F.lit(","), F.lit(""))) + 1),
        F.count_if("_spans"), F.count_if("_first")).first()
    widest = widest or 1

    records = base
    if spanning:
        placed = _at_their_record(base, chunks, spanning)
        apart = _small_side(chunks.where("_spans").select(FILE_PATH, "_chunk"), spanning)
        records = base.join(apart, [FILE_PATH, "_chunk"], "left_anti")
    records = records.select(FILE_PATH, "_chunk", *extra, F.col(LINE_NO).alias("start_line"),
                             F.lit(0).cast("long").alias("_inner"), F.col(LINE).alias("text"),
                             F.col(TERMINATED).alias("complete"))
    if spanning:
        records = records.unionByName(_spanning_records(placed, extra))
    records = records.withColumn(
        "text", F.when(F.col("complete"), _strip_final_cr(F.col("text"))).otherwise(F.col("text")))
    headers = with_csv_fields(chunks.groupBy(FILE_PATH).agg(_strip_final_cr(F.max("_h")).alias("_h")), "_h", "header", widest)
    headers = headers.select(FILE_PATH, "header", F.array(
        *(F.array_position("header", F.lit(n)).cast("int") for n in MASTER_COLUMNS)).alias("places"))
    records = records.join(_small_side(headers, files), FILE_PATH, "left").withMetadata("header", {"widest": widest})
    if numbered:
        number = F.col("start_line") - 1 - F.col("_inner")
        if spanning:
            records = records.join(_continued_before(placed, chunks), [FILE_PATH, "_chunk"], "left")
            number -= F.coalesce("_continued", F.lit(0))
        records = records.withColumn("record_no", number).drop("_continued")
    return records.drop("_chunk", "_inner")


def map_by_header(records: DataFrame) -> DataFrame:
    """Map each record's fields to the master columns by its file's header.

    The record is parsed once into an array of fields; each master column
    takes the field at its place in the file's header.  A column missing
    from the header is NULL, and numeric columns are read with the master's
    types.
    """
    widest = records.schema["header"].metadata["widest"]
    with_fields = with_csv_fields(records, "text", "_fields", widest)
    cols = []
    for i, name in enumerate(MASTER_COLUMNS):
        # The place is 0 when the column is absent, so get() gives NULL.
        value = F.get(F.col("_fields"), F.get("places", F.lit(i)) - 1)
        dtype = MASTER_TYPES[name]
        if not isinstance(dtype, T.StringType):
            value = value.try_cast(dtype)
        cols.append(value.alias(name))
    keep = [c for c in records.columns if c not in ("text", "header", "places")]
    return with_fields.select(*keep, *cols)


def scan_landing(lines: DataFrame, keep_file_columns: bool = False) -> DataFrame:
    """Complete data records of every landed file, mapped to the master columns.

    Returns ``FILE_PATH`` and the 23 master columns (plus the file-level
    columns when ``keep_file_columns``).  Re-sent copies of a day stay, since
    each file contributes its own records.
    """
    records = landing_records(lines, numbered=False).where(F.col("complete") & (F.col("start_line") > 1))
    mapped = map_by_header(records)
    if keep_file_columns:
        return mapped.drop("complete")
    return mapped.select(FILE_PATH, *MASTER_COLUMNS)


# ---------------------------------------------------------------------------
# Landing zone as a folder of CSV files.

DELIVERY_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def delivery_of(path: Column | str = FILE_PATH) -> Column:
    """The delivery that a file belongs to.

    Spark writes a delivery as one or more part files in a folder of its own, so part files count as
    their folder.  Any other file is a delivery by itself.
    """
    return F.regexp_replace(path, "/part-[^/]+$", "")


BOM_BYTES = 3
COMPRESSED = r"(?i)\.(gz|bz2|deflate|lz4|snappy|zst)$"


def read_landing_folder(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Read a landing folder ``root/occ_day=.../batch_id=.../*.csv`` as a line table.

    Lines are split at LF only, so a CR before it stays in the line.  Line
    numbers come from a two-level count: the lines of each file split (a
    contiguous run of one task) are numbered inside the task, and each split's
    offset is the number of lines in the file's earlier splits.  ``TERMINATED``
    is false only for a last line that the file's byte size shows has no LF.
    A byte-order mark is skipped.  A compressed file is taken as complete, since
    one that was cut off cannot be unpacked.
    ``LANDED_AT`` is the file's modification time.  ``days`` (``yyyyMMdd``)
    restricts the read to those day folders (partition pruning).  Files that the
    folder's own list of retired files names (:func:`retire_files`) are left out.
    """
    schema = "value STRING, occ_day STRING, batch_id STRING"
    scan = spark.read.schema(schema).option("lineSep", "\n").text(root)
    if days is not None:
        scan = scan.where(F.col("occ_day").isin(*days))
    lines = number_lines(text_lines(scan, F.col("occ_day"), F.col("batch_id")))
    retired = read_if_written(spark, f"{root.rstrip('/')}/{RETIRED}", f"{FILE_PATH} STRING")
    # Lines are numbered by their place in a file split, so files are left out only afterwards.
    return lines if retired is None else lines.join(retired.distinct(), FILE_PATH, "left_anti")


#: Folder in a landing folder that lists its retired files.  Spark's readers skip such names.
RETIRED = "_retired"


def retire_files(files: DataFrame, root: str) -> None:
    """Take the files in column ``FILE_PATH`` out of the landing folder ``root`` without deleting them."""
    files.select(FILE_PATH).write.mode("append").parquet(f"{root.rstrip('/')}/{RETIRED}")


def text_lines(scan: DataFrame, occ_day: Column, batch_id: Column) -> DataFrame:
    """Lines read by Spark's text source with the place of their file split."""
    return scan.select(
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("value").alias(LINE),
        occ_day.alias(OCC_DAY),
        # A delivery for a request has the request's id after its time.
        F.substring_index(batch_id, "-", 1).alias(BATCH_TS),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """The line table of :func:`text_lines`, as :func:`read_landing_folder` describes it."""
    raw = lines.withColumn("_mid", F.monotonically_increasing_id())
    in_file = Window.partitionBy(FILE_PATH).orderBy("_blk")
    blocks = (
        raw.groupBy(FILE_PATH, "_blk")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"),
             F.sum(F.octet_length(LINE) + 1).alias("_bytes"), F.max("_size").alias("_size"))
        .select(
            FILE_PATH, "_blk", "_mid0",
            F.coalesce(F.sum("_n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("_before"),
            F.sum("_n").over(Window.partitionBy(FILE_PATH)).alias("_lines"),
            ((F.col("_size") - F.sum("_bytes").over(Window.partitionBy(FILE_PATH))).isin(0, BOM_BYTES)
             | F.col(FILE_PATH).rlike(COMPRESSED)).alias("_ends_lf"),
        )
    )
    # One row per file split: stored, as each use would read all lines again, and broadcast when its size allows.
    blocks = checkpointed(blocks)
    blocks_side = F.broadcast(blocks) if blocks.count() <= BROADCAST_MAX_ROWS else blocks
    line_no = F.col("_before") + (F.col("_mid") - F.col("_mid0")) + 1
    return raw.join(blocks_side, [FILE_PATH, "_blk"]).select(
        FILE_PATH,
        line_no.cast("int").alias(LINE_NO),
        LINE,
        ((line_no < F.col("_lines")) | F.col("_ends_lf")).alias(TERMINATED),
        OCC_DAY,
        BATCH_TS,
        F.col("_mtime").cast("timestamp_ntz").alias(LANDED_AT),
    )


def delivery_frame(rows: DataFrame, occ_ts: str = "occ_ts") -> DataFrame:
    """Shape rows for landing: master columns with OCC_DATE written as ``yyyy-MM-dd HH:mm:ss``."""
    cols = [
        F.date_format(F.col(occ_ts), "yyyy-MM-dd HH:mm:ss").alias(c) if c == "OCC_DATE" else F.col(c)
        for c in MASTER_COLUMNS
    ]
    return rows.select(*cols, "occ_day", "batch_id", occ_ts)


def write_deliveries(
    rows: DataFrame,
    root: str,
    mode: str = "append",
    occ_ts: str = "occ_ts",
    partition_by: tuple[str, ...] = ("occ_day", "batch_id"),
    dynamic: bool = False,
) -> None:
    """Land rows as headered CSV files under ``root/occ_day=D/batch_id=B``.

    ``rows`` holds the master columns, ``occ_day``, ``batch_id`` and the parsed
    occurrence time ``occ_ts``.  Rows are range-partitioned on
    the partition columns, ``occ_ts`` and ``ROW_ID`` and sorted inside each task, so
    every file of a delivery is in ascending occurrence time, the files follow
    each other in time order, and a large day is written by several tasks.
    ``partition_by=("batch_id",)`` writes below one day's folder (``root`` is
    then ``.../occ_day=D``).  ``dynamic`` with ``mode="overwrite"`` replaces
    only the deliveries being written.
    """
    write_in_place(rows.repartitionByRange(*partition_by, occ_ts, "ROW_ID"), root, mode, occ_ts, partition_by, dynamic)


def write_in_place(
    rows: DataFrame,
    root: str,
    mode: str = "append",
    occ_ts: str = "occ_ts",
    partition_by: tuple[str, ...] = ("occ_day", "batch_id"),
    dynamic: bool = False,
    compression: str = "none",
) -> None:
    """:func:`write_deliveries` for rows that already lie in the tasks that are to write them."""
    dropped = [c for c in ("occ_day", "batch_id") if c not in partition_by]
    (
        delivery_frame(rows, occ_ts)
        .sortWithinPartitions(*partition_by, occ_ts, "ROW_ID")
        .drop(occ_ts, *dropped)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("compression", compression)
        .partitionBy(*partition_by)
        .options(**DELIVERY_WRITE_OPTIONS)
        .csv(root)
    )


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read landing files written by :func:`write_deliveries` (master header order).

    Returns the 23 master columns with the master types plus ``occ_day``,
    ``batch_id`` and ``FILE_PATH``.  For folders that may hold files of other
    layouts use :func:`read_landing_folder` with :func:`scan_landing`.
    """
    schema = T.StructType(
        [T.StructField(n, MASTER_TYPES[n], True) for n in MASTER_COLUMNS]
        + [T.StructField("occ_day", T.StringType(), True),
           T.StructField("batch_id", T.StringType(), True)]
    )
    return (
        spark.read.schema(schema)
        .options(**{k: v for k, v in DELIVERY_WRITE_OPTIONS.items() if k != "lineSep"})
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(root)
        .withColumn(FILE_PATH, F.col("_metadata.file_path"))
        .withColumn("batch_id", F.substring_index("batch_id", "-", 1))
    )
