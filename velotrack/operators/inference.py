"""Finding out from the data what no one has stated: column types, and the order of day and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.schema import FILE_PATH
from velotrack.sources.landing import csv_fields, landing_records
from velotrack.workspace import checkpointed

# Column types from narrow to wide, with the Spark type that holds them.
TYPES = {"INT": "int", "BIGINT": "bigint", "DOUBLE": "double", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
         "BOOLEAN": "boolean", "STRING": "string"}

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _fitting_types(value: Column) -> Column:
    """The types that hold ``value`` as one number: bit ``i`` for the ``i``-th of ``TYPES``.

    The first character and the length rule out most types, so most values meet few patterns.
    """
    bit = {name: 1 << i for i, name in enumerate(TYPES)}
    length = F.length(value)
    date = (length == 10) & value.rlike(_DATE) & value.try_cast("date").isNotNull()
    time = (length == 19) & value.rlike(_TIME) & value.try_cast("timestamp_ntz").isNotNull()
    integer = (F.when(~value.rlike(_INTEGER), 0)
               .when(value.try_cast("int").isNotNull(), bit["INT"] | bit["BIGINT"])
               .when(value.try_cast("bigint").isNotNull(), bit["BIGINT"]).otherwise(0))
    # Signs, the point and digits all come before the colon; letters come after it.
    numeric = (F.when(date, bit["DATE"] | bit["TIMESTAMP"]).when(time, bit["TIMESTAMP"])
               .when(value.rlike(_DECIMAL), bit["DOUBLE"] + integer).otherwise(0))
    boolean = length.isin(4, 5) & F.lower(value).isin("true", "false")
    return bit["STRING"] + F.when(value < ":", numeric).when(boolean, bit["BOOLEAN"]).otherwise(0)


def all_records(lines: DataFrame) -> DataFrame:
    """The records of the landed files, to pass to both :func:`infer_schema` and :func:`with_inferred_columns`."""
    return landing_records(lines, numbered=False)


def infer_schema(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """The columns that the headers of the landed files name, with the narrowest type for all their values.

    One row per header name: ``column_name``, ``type``, ``files`` that have the
    column and ``n_null``, the empty fields in those files' records.  A column
    without values is a ``STRING``.  The types that fit are combined over all
    values by a bitwise AND, so each task sends one row per column.  If a header
    repeats a name, its first column counts.  ``records`` are those of ``lines``
    if they were found before.
    """
    records = all_records(lines) if records is None else records
    fields = csv_fields(F.col("text"), records.schema["header"].metadata["widest"])
    is_header = F.col("start_line") == 1
    values = (records.where(is_header | F.col("complete"))
              .select("header", is_header.alias("is_header"), F.posexplode(fields).alias("place", "value"))
              .select("is_header", "value", F.get("header", F.col("place")).alias("column_name"),
                      (F.array_position("header", F.get("header", F.col("place"))) == F.col("place") + 1).alias("first"))
              .where("first"))
    value = F.when(~F.col("is_header"), F.col("value"))
    found = values.groupBy("column_name").agg(
        F.bit_and(F.when(value.isNotNull(), _fitting_types(value))).alias("fits"),
        F.count_if("is_header").alias("files"),
        F.count_if(~F.col("is_header") & F.col("value").isNull()).alias("n_null"))
    narrowest = F.lit("STRING")
    for i, name in reversed(list(enumerate(TYPES))):
        narrowest = F.when(F.col("fits").bitwiseAND(1 << i) != 0, name).otherwise(narrowest)
    return found.select("column_name", narrowest.alias("type"), "files", "n_null")


def with_inferred_columns(lines: DataFrame, columns: list[tuple[str, str]],
                          records: DataFrame | None = None) -> DataFrame:
    """All landed records with the given ``(name, type)`` columns; NULL where a file lacks one.

    Spark does not tell names apart by case, so a name that differs from an earlier one in case only
    gets a number.
    """
    records = all_records(lines) if records is None else records
    widest = records.schema["header"].metadata["widest"]
    places = F.array(*(F.array_position("header", F.lit(name)).cast("int") for name, _ in columns))
    parsed = records.where("complete AND start_line > 1").select(FILE_PATH, csv_fields(F.col("text"), widest).alias("fields"), places.alias("places"))
    used: set[str] = set()
    selected = []
    for i, (name, kind) in enumerate(columns):
        unique, n = name, 1
        while unique.lower() in used:
            n += 1
            unique = f"{name}_{n}"
        used.add(unique.lower())
        selected.append(F.get("fields", F.col("places")[i] - 1).try_cast(TYPES[kind]).alias(unique))
    return parsed.select(*selected)


def read_slashed_dates(texts: DataFrame) -> DataFrame:
    """Read dates such as ``03/04/2021`` in the order that their source writes them.

    ``texts`` has ``ROW_ID, source, text``.  A text that is a date in one order
    only votes for it; the order with more votes in the whole source is
    ``source_order``: ``day_first``, ``month_first``, or ``unclear`` if neither
    leads.  ``OCC_DATE`` is the only possible date if there is one, else the date
    in the order of the source, NULL if that is unclear.  Votes are summed per
    source before they are joined back, so a source may hold any share of the rows.
    """
    parts = [F.regexp_extract("text", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", i).try_cast("int") for i in (1, 2, 3)]

    def date(day: Column, month: Column) -> Column:
        return F.try_make_timestamp_ntz(parts[2], month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")

    dates = texts.select("ROW_ID", "source", date(parts[0], parts[1]).alias("day_first"),
                         date(parts[1], parts[0]).alias("month_first"))
    only_day, only_month = F.col("month_first").isNull(), F.col("day_first").isNull()
    lead = F.count_if(only_day & ~only_month) - F.count_if(only_month & ~only_day)
    orders = dates.groupBy("source").agg(
        F.when(lead > 0, "day_first").when(lead < 0, "month_first").otherwise("unclear").alias("source_order"))
    votes = dates.withColumn("known", F.col("source"))
    orders = orders.withColumnRenamed("source", "known")
    same = votes["known"].eqNullSafe(orders["known"])
    date_meant = (F.when(only_day | only_month | (F.col("day_first") == F.col("month_first")),
                         F.coalesce("day_first", "month_first"))
                  .when(F.col("source_order") == "day_first", F.col("day_first"))
                  .when(F.col("source_order") == "month_first", F.col("month_first")))
    return votes.join(orders, same).select("ROW_ID", "source", "source_order", date_meant.alias("OCC_DATE"))


def unclear_sources(dates: DataFrame) -> DataFrame:
    """The sources of :func:`read_slashed_dates` whose order is unclear, with the dates left unread."""
    return dates.where("source_order = 'unclear'").groupBy("source").agg(
        F.count_if(F.col("OCC_DATE").isNull()).alias("unread"))


def canonical_makes(makes: DataFrame) -> DataFrame:
    """Map each distinct ``make`` (with its ``cases``) to the make that was probably meant.

    Makes are close if one inserted, deleted or replaced character turns one
    into the other.  A make's next form is the most frequent of the close makes
    with at least ten times its cases, the first in code-point order of equals;
    following next forms leads to ``canonical_make``.

    Close makes are equal after deleting a character from one of them, or from
    both at the same place.  Each such remainder only needs its most frequent
    make, so the work grows with the length of the makes, not with their pairs.
    """
    best = F.min(F.struct((-F.col("cases")).alias("rank"), F.col("make").alias("next"))).alias("best")
    cut = makes.select("make", "cases", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.char_length("make")),
        lambda i: F.concat(F.substring("make", F.lit(1), i - 1), F.substring("make", i + 1, F.char_length("make")))))
        .alias("place", "rest")).where("make != ''")
    replaced = cut.join(cut.groupBy("place", "rest").agg(best), ["place", "rest"]).select("make", "cases", "best")
    whole = makes.select(F.col("make").alias("rest"), "make", "cases")
    inserted = whole.join(cut.groupBy("rest").agg(best), "rest").select("make", "cases", "best")
    deleted = cut.select("make", "cases", "rest").join(whole.groupBy("rest").agg(best), "rest").select(
        "make", "cases", "best")
    step = (replaced.union(inserted).union(deleted).where(-F.col("best.rank") >= 10 * F.col("cases"))
            .groupBy("make").agg(F.min("best")["next"].alias("next")))
    steps = makes.join(step, "make", "left").select("make", "cases", F.coalesce("next", "make").alias("canonical_make"))
    # Each step has ten times the cases of the one before, so 64-bit counts allow fewer than 2**5 steps.
    for _ in range(5):
        steps = checkpointed(steps)
        ahead = steps.select(F.col("make").alias("canonical_make"), F.col("canonical_make").alias("ahead"))
        steps = steps.join(ahead, "canonical_make").select("make", "cases", F.col("ahead").alias("canonical_make"))
    return steps
