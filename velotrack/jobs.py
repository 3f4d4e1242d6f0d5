"""Runnable jobs over a data folder.

Each job takes a SparkSession and a folder holding the input tables
(``theft_master``, ``landed_lines``, ``day_requests``, ``neighbourhoods`` as
Parquet) and returns a DataFrame.  Jobs that write take a fresh folder under
the session's ``spark.checkpoint.dir``.  Parameters such as a day or a
delivery time have defaults and can be passed by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack import tables
from velotrack.functions import (
    default_cost,
    fill_category,
    normalize_date,
    normalize_text,
    parse_timestamp,
    recode_premises,
    report_delay,
    validate_speed,
)
from velotrack.operators import audits, distinct, forecasts, inference, insights, occurrence, quantiles, series
from velotrack.operators.cleaning import clean_incidents, median_of
from velotrack.operators.layouts import (
    incident_layout,
    premises_layout,
    surrogate_ids,
    temporal_layout,
)
from velotrack.operators.summaries import (
    PREMISES_KEYS,
    division_summary,
    finish_summary,
    merge_summary_state,
    neighbourhood_summary,
    premises_summary,
    summary_state,
    temporal_summary,
)
from velotrack.plans import facts as fact_plans
from velotrack.plans import ids, ingest, publish
from velotrack.schema import (
    BIKE_COST,
    BIKE_MAKE,
    BIKE_MODEL,
    BIKE_SPEED,
    BIKE_TYPE,
    LANDED_AT,
    LOCATION_TYPE,
    MASTER_COLUMNS,
    OCC_DATE,
    PREMISES_TYPE,
    REPORT_DATE,
    ROW_ID,
)
from velotrack.sources.files import read_csv, write_csv
from velotrack.sources.landing import read_deliveries, scan_landing
from velotrack.sources.sinks import ParquetTarget
from velotrack.streaming.landing import incremental_refresh
from velotrack.workspace import new_work_dir

DEFAULT_DAY = "2022-07-15"
DEFAULT_DELIVERY = "2022-07-16 00:05:00"
DEFAULT_CUT = "2022-07-01 00:00:00"
DEFAULT_MONTH = "2023-12-01"


# --- Column rules over the master table -------------------------------------

def occurrence_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID and the parsed occurrence time of every master row."""
    m = tables.master(spark, data_dir)
    return m.select(ROW_ID, parse_timestamp(OCC_DATE).alias("occ_ts"))


def recoded_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID and the premises type folded into the reporting categories."""
    m = tables.master(spark, data_dir)
    return m.select(ROW_ID, recode_premises(PREMISES_TYPE).alias(PREMISES_TYPE))


def normalized_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID with occurrence and report text reduced to dates."""
    m = tables.master(spark, data_dir)
    return m.select(ROW_ID, normalize_date(OCC_DATE).alias(OCC_DATE),
                    normalize_date(REPORT_DATE).alias(REPORT_DATE))


def declared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID and the declared value as a number (missing is 0.0, malformed is NULL)."""
    m = tables.master(spark, data_dir)
    return m.select(ROW_ID, default_cost(BIKE_COST).alias(BIKE_COST))


def validated_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID and the gear count when it is a plain unsigned decimal."""
    m = tables.master(spark, data_dir)
    return m.select(ROW_ID, validate_speed(BIKE_SPEED).alias(BIKE_SPEED))


def rows_with_valid_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master rows whose gear count is valid."""
    return validated_speeds(spark, data_dir).where(F.col(BIKE_SPEED).isNotNull())


def imputed_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gear counts with missing or rejected values replaced by the exact lower median."""
    speeds = validated_speeds(spark, data_dir)
    m = median_of(speeds, BIKE_SPEED, "exact")
    return speeds.select(ROW_ID, F.coalesce(F.col(BIKE_SPEED), m).alias(BIKE_SPEED))


def filled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID with bicycle, location and premises types defaulted."""
    m = tables.master(spark, data_dir)
    return m.select(
        ROW_ID,
        fill_category(BIKE_TYPE, BIKE_TYPE).alias(BIKE_TYPE),
        fill_category(LOCATION_TYPE, LOCATION_TYPE).alias(LOCATION_TYPE),
        fill_category(recode_premises(PREMISES_TYPE), PREMISES_TYPE).alias(PREMISES_TYPE),
    )


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID and the reporting delay in hours."""
    m = tables.master(spark, data_dir)
    return m.select(ROW_ID, report_delay(normalize_date(OCC_DATE), normalize_date(REPORT_DATE))
                    .alias("REPORT_DELAY"))


def normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_ID with make and model trimmed and upper-cased."""
    m = tables.master(spark, data_dir)
    return m.select(ROW_ID, normalize_text(BIKE_MAKE).alias(BIKE_MAKE),
                    normalize_text(BIKE_MODEL).alias(BIKE_MODEL))


def clean_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table cleaned into facts (gear counts imputed with the master's median)."""
    return clean_incidents(tables.master(spark, data_dir))


# --- Occurrence days ---------------------------------------------------------

def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows whose occurrence time parses, with that time."""
    return occurrence.drop_undated(tables.master(spark, data_dir)).select(ROW_ID, "occ_ts")


def day_slice(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Master rows of one occurrence day."""
    return occurrence.filter_day(tables.master(spark, data_dir), day).select(ROW_ID, "occ_ts")


def occurrence_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated master rows numbered in occurrence order."""
    return occurrence.sort_by_occurrence(tables.master(spark, data_dir))


def cases_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per occurrence day over the whole span, zero days included."""
    return occurrence.daily_case_counts(tables.master(spark, data_dir))


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day request's day, row count and status."""
    checked = ingest.check_day_requests(tables.day_requests(spark, data_dir),
                                        tables.master(spark, data_dir))
    return checked.select("REQUEST_ID", "day", "n_rows", "status")


# --- Checks ------------------------------------------------------------------

def area_code_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows whose neighbourhood id or division disagrees with the lookup."""
    return audits.check_area_codes(tables.raw_master(spark, data_dir),
                                   tables.neighbourhoods(spark, data_dir))


def master_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, invalid and distinct values per master column."""
    return audits.data_quality_profile(tables.raw_master(spark, data_dir),
                                       tables.neighbourhoods(spark, data_dir))


def audit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: layout, completeness, copies of its day, off-day records."""
    return audits.landing_audit(tables.landed_lines(spark, data_dir))


def redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence days delivered more than once."""
    return audits.redelivered_days(tables.landed_lines(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Delivery files that landed long after their day ended."""
    return audits.late_deliveries(tables.landed_lines(spark, data_dir), hours)


def batches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and records per occurrence day, re-sent copies counted."""
    return audits.union_batches(tables.landed_lines(spark, data_dir))


def deduplicated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed ROW_ID, its copies and the file to take it from."""
    return audits.dedupe_deliveries(tables.landed_lines(spark, data_dir))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing landed records, written to their own table and read back."""
    target = ParquetTarget(new_work_dir(spark, "quarantine"))
    target.overwrite(audits.quarantine_bad_rows(tables.landed_lines(spark, data_dir)), "quarantine")
    return target.read(spark, "quarantine")


# --- Landing zone facts and reports -------------------------------------------

def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete landed record, mapped to the master columns."""
    return scan_landing(tables.landed_lines(spark, data_dir))


def landed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact table of every landed record."""
    return fact_plans.load_clean(tables.landed_lines(spark, data_dir))


def landed_facts_parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact table, with the landing zone parsed once.

    The validated facts are written to a working table under the checkpoint
    folder and the gear-count median is taken from it, instead of a scalar
    subquery that would parse the landing zone again.
    """
    staging = ParquetTarget(new_work_dir(spark, "facts"))
    return publish.clean_facts(spark, tables.landed_lines(spark, data_dir), staging)


def incident_table_parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared incident layout over facts from a single parse of the landing zone."""
    return incident_layout(landed_facts_parsed_once(spark, data_dir))


def clean_files_without_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facts of the files delivered without a gear-count column."""
    return fact_plans.clean_without_speed(tables.landed_lines(spark, data_dir))


def landed_premises_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly premises report over the landed facts."""
    return premises_summary(landed_facts(spark, data_dir))


def landed_temporal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-of-week report over the landed facts."""
    return temporal_summary(landed_facts(spark, data_dir))


def landed_division_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The division report over the landed facts."""
    return division_summary(landed_facts(spark, data_dir))


def landed_neighbourhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood report over the landed facts."""
    return neighbourhood_summary(landed_facts(spark, data_dir))


def premises_summary_once_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premises report with each landed ROW_ID counted once."""
    return premises_summary(landed_facts(spark, data_dir).dropDuplicates([ROW_ID]))


def landed_speed_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of the valid landed gear counts."""
    return quantiles.approx_median_speed(scan_landing(tables.landed_lines(spark, data_dir)))


def landed_speed_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of the valid landed gear counts."""
    return quantiles.exact_median_speed(scan_landing(tables.landed_lines(spark, data_dir)))


def delay_quantiles_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of reporting delay per division."""
    return quantiles.report_delay_quantiles(landed_facts(spark, data_dir))


def premises_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premises report in the declared layout."""
    return premises_layout(landed_premises_summary(spark, data_dir))


def temporal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-of-week report in the declared layout."""
    return temporal_layout(landed_temporal_summary(spark, data_dir))


def premises_table_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared premises table with surrogate ids."""
    return surrogate_ids(premises_table(spark, data_dir), ["type", "year", "month"])


def merged_premises_summary(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """The premises report kept by merging files landed at or after ``cut`` into a stored state.

    The stored state keeps, per group, the case count and the sum and count
    of qualifying values, which is what merging an average needs.
    """
    lines = tables.landed_lines(spark, data_dir)
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    store = ParquetTarget(new_work_dir(spark, "premise-state"))
    before = lines.where(F.col(LANDED_AT) < cut_ts)
    after = lines.where(F.col(LANDED_AT) >= cut_ts)
    store.overwrite(summary_state(fact_plans.load_clean(before), PREMISES_KEYS), "state_v1")
    delta = summary_state(fact_plans.load_clean(after), PREMISES_KEYS)
    merged = merge_summary_state(store.read(spark, "state_v1"), delta, PREMISES_KEYS)
    store.overwrite(merged, "state_v2")
    return finish_summary(store.read(spark, "state_v2"), PREMISES_KEYS, with_sum=True)


# --- Writing jobs ----------------------------------------------------------------

def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master written as headered CSV and read back with the same dialect."""
    path = new_work_dir(spark, "master-csv")
    write_csv(tables.raw_master(spark, data_dir), path)
    return read_csv(spark, path).select(*MASTER_COLUMNS)


def deliver_day(spark: SparkSession, data_dir: str, request: str = DEFAULT_DAY,
                delivered_at: str = DEFAULT_DELIVERY) -> DataFrame:
    """Deliver one requested day to a fresh landing folder; returns the receipt."""
    landing = new_work_dir(spark, "landing")
    return ingest.ingest_day(spark, tables.master(spark, data_dir), request, delivered_at, landing)


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the whole request log into a fresh landing folder."""
    landing = new_work_dir(spark, "landing")
    return ingest.ingest_requests(tables.day_requests(spark, data_dir),
                                  tables.master(spark, data_dir), landing)


def backfill(spark: SparkSession, data_dir: str, delivered_at: str = DEFAULT_DELIVERY) -> DataFrame:
    """Land the whole master history at once; rows landed per occurrence day."""
    landing = new_work_dir(spark, "landing")
    ingest.backfill_landing(tables.master(spark, data_dir), landing, delivered_at)
    return read_deliveries(spark, landing).groupBy("occ_day").agg(
        F.count(F.lit(1)).alias("n_rows"))


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three serving tables from the landing zone into a fresh folder."""
    work = new_work_dir(spark, "serving")
    return publish.refresh_reports(spark, tables.landed_lines(spark, data_dir),
                                   ParquetTarget(f"{work}/tables"), ParquetTarget(f"{work}/staging"))


def publish_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three serving tables into a fresh folder; table sizes read back."""
    work = new_work_dir(spark, "serving")
    return publish.publish_tables(spark, tables.landed_lines(spark, data_dir),
                                  ParquetTarget(f"{work}/tables"), ParquetTarget(f"{work}/staging"))


def declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five declared tables with ids into a fresh folder."""
    work = new_work_dir(spark, "declared")
    return publish.publish_declared_layouts(
        spark, tables.landed_lines(spark, data_dir),
        ParquetTarget(f"{work}/serving"), ParquetTarget(f"{work}/staging"))


def recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stolen bicycles recovered, per neighbourhood and year, over the landed facts."""
    return insights.recovered_share(landed_facts(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of thefts reported more than a week late, per division and year."""
    return insights.late_report_share(landed_facts(spark, data_dir))


def hotspots(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The neighbourhoods with most thefts in each year."""
    return insights.theft_hotspots(landed_facts(spark, data_dir), top)


def trends_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly thefts per neighbourhood beside those of a year earlier."""
    return insights.area_trends(tables.master(spark, data_dir), tables.neighbourhoods(spark, data_dir))


def premises_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the monthly premises report as deliveries landed."""
    return insights.premises_history(tables.landed_lines(spark, data_dir))


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected thefts per division and day over the coming year."""
    return forecasts.theft_forecast(tables.master(spark, data_dir))


def chances_of_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of recovery of every bicycle that is still missing."""
    return forecasts.recovery_chances(tables.master(spark, data_dir))


def losses_with_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full value stolen per premises type and month, undeclared values estimated."""
    return insights.estimated_losses(tables.master(spark, data_dir))


def thefts_still_to_be_reported(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Thefts per month as reported by the end of ``month``, as expected in the end, and as known today."""
    return forecasts.nowcast_thefts(tables.master(spark, data_dir), month)


def linked_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series to which thefts close together in place and time belong."""
    return series.theft_series(tables.raw_master(spark, data_dir))


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows that repeat an earlier report."""
    return audits.duplicate_reports(tables.raw_master(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each accepted day request led to a complete file."""
    checked = ingest.check_day_requests(tables.day_requests(spark, data_dir), tables.master(spark, data_dir))
    return audits.trace_requests(checked, tables.landed_lines(spark, data_dir))


def reports_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every requested day, let the streaming refresh pick the files up, read the premises report."""
    work = new_work_dir(spark, "requests")
    landing, target = f"{work}/landing", ParquetTarget(f"{work}/serving")
    served = ingest.ingest_requests(tables.day_requests(spark, data_dir), tables.master(spark, data_dir), landing)
    if served.where("n_rows > 0").isEmpty():
        return premises_summary(clean_incidents(tables.master(spark, data_dir).limit(0), impute=False))
    incremental_refresh(spark, landing, f"{work}/facts", f"{work}/checkpoint", target, csv=True)
    return target.read(spark, "premise")


def landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred columns of the landing zone, whose records are published with all of them."""
    lines = tables.landed_lines(spark, data_dir)
    target = ParquetTarget(new_work_dir(spark, "inferred"))
    records = inference.all_records(lines)
    target.overwrite(inference.infer_schema(lines, records), "columns")
    found = target.read(spark, "columns")
    columns = [(r["column_name"], r["type"]) for r in found.orderBy("column_name").collect()]
    if columns:
        target.overwrite(inference.with_inferred_columns(lines, columns, records), "records")
    return found


def premises_groups_with_stable_ids(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """The groups of the premises report with ids given out before ``cut`` and kept in a second run over all files."""
    lines = tables.landed_lines(spark, data_dir)
    store = f"{new_work_dir(spark, 'ids')}/premises"
    ids.with_stable_ids(spark, ids.premises_groups(lines.where(F.col(LANDED_AT) < F.lit(cut).cast("timestamp_ntz"))),
                        PREMISES_KEYS, store)
    return ids.with_stable_ids(spark, ids.premises_groups(lines), PREMISES_KEYS, store).select(
        "id", *PREMISES_KEYS, "first_seen", "total_cases")


def typical_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median declared value over the year up to each day, from sketches stored per day."""
    store = ParquetTarget(new_work_dir(spark, "value-sketches"))
    store.overwrite(quantiles.daily_value_sketches(tables.master(spark, data_dir)), "days")
    return quantiles.rolling_median(store.read(spark, "days"))


def new_reports_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reports landed in each month, and how many of them had landed before, from daily sketches."""
    store = ParquetTarget(new_work_dir(spark, "report-sketches"))
    records = scan_landing(tables.landed_lines(spark, data_dir), keep_file_columns=True)
    store.overwrite(distinct.daily_report_sketches(records), "days")
    return distinct.monthly_new_reports(store.read(spark, "days"))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly premises report over every landed delivery."""
    return landed_premises_summary(spark, data_dir)


# --- SQL statements of the same results, for checking the jobs with DuckDB -----
# They run over the input tables registered as views under their names.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"))


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS_SQL}) THEN NULL ELSE {col} END"


def _trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _date_sql(expr: str) -> str:
    t = _trimmed(expr)
    return (f"CASE WHEN regexp_full_match({t}, '(?s)\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}([ T].*)?') "
            f"AND CAST(regexp_extract({t}, '^(\\d{{4}})', 1) AS INT) >= 1 "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d', "
            f"CAST(regexp_extract({t}, '^(\\d+)-(\\d+)-(\\d+)', 1) AS INT), "
            f"CAST(regexp_extract({t}, '^(\\d+)-(\\d+)-(\\d+)', 2) AS INT), "
            f"CAST(regexp_extract({t}, '^(\\d+)-(\\d+)-(\\d+)', 3) AS INT)) AS DATE) END")


def _timestamp_sql(expr: str) -> str:
    t = _trimmed(expr)
    n = f"regexp_extract_all({t}, '\\d+')"
    time_part = "( \\d{1,2}:\\d{1,2}(:\\d{1,2})?)?"

    def build(y: int, m: int, d: int) -> str:
        return (f"CASE WHEN TRY_CAST({n}[{y}] AS INT) >= 1 "
                f"AND coalesce(TRY_CAST({n}[4] AS INT), 0) < 24 "
                f"AND coalesce(TRY_CAST({n}[5] AS INT), 0) < 60 "
                f"AND coalesce(TRY_CAST({n}[6] AS INT), 0) < 60 "
                f"THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST({n}[{y}] AS INT), "
                f"TRY_CAST({n}[{m}] AS INT), TRY_CAST({n}[{d}] AS INT), "
                f"coalesce(TRY_CAST({n}[4] AS INT), 0), coalesce(TRY_CAST({n}[5] AS INT), 0), "
                f"coalesce(TRY_CAST({n}[6] AS INT), 0)) AS TIMESTAMP) END")

    return (f"CASE WHEN regexp_full_match({t}, '(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}|\\d{{4}}/\\d{{1,2}}/\\d{{1,2}})"
            f"{time_part}') THEN {build(1, 2, 3)} "
            f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}{time_part}') THEN {build(3, 1, 2)} "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}T\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}"
            f"(Z|[+-]\\d{{2}}:?\\d{{2}})') THEN {build(1, 2, 3)} END")


RECODED_PREMISES_SQL = f"""
SELECT ROW_ID,
       CASE p WHEN 'Apartment' THEN 'Residential' WHEN 'House' THEN 'Residential'
              WHEN 'Transit' THEN 'Other' WHEN 'Educational' THEN 'Commercial' ELSE p END
         AS PREMISES_TYPE
FROM (SELECT ROW_ID, {_nulled('PREMISES_TYPE')} AS p FROM theft_master)
"""

FILLED_CATEGORIES_SQL = f"""
SELECT ROW_ID,
       coalesce({_nulled('BIKE_TYPE')}, 'UNKNOWN') AS BIKE_TYPE,
       coalesce({_nulled('LOCATION_TYPE')}, 'UNKNOWN') AS LOCATION_TYPE,
       coalesce(CASE p WHEN 'Apartment' THEN 'Residential' WHEN 'House' THEN 'Residential'
                       WHEN 'Transit' THEN 'Other' WHEN 'Educational' THEN 'Commercial' ELSE p END,
                'Other') AS PREMISES_TYPE
FROM (SELECT *, {_nulled('PREMISES_TYPE')} AS p FROM theft_master)
"""

VALIDATED_SPEEDS_SQL = """
SELECT ROW_ID,
       CASE WHEN regexp_full_match(BIKE_SPEED, '[0-9]+(\\.[0-9]+)?') THEN CAST(BIKE_SPEED AS DOUBLE) END
         AS BIKE_SPEED
FROM theft_master
"""

VALID_SPEED_ROWS_SQL = f"""
SELECT * FROM ({VALIDATED_SPEEDS_SQL}) WHERE BIKE_SPEED IS NOT NULL
"""

DECLARED_VALUES_SQL = f"""
SELECT ROW_ID,
       CASE WHEN c IS NULL THEN 0.0
            WHEN regexp_full_match({_trimmed('c')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST({_trimmed('c')} AS DOUBLE) END AS BIKE_COST
FROM (SELECT ROW_ID, {_nulled('BIKE_COST')} AS c FROM theft_master)
"""

NORMALIZED_DATES_SQL = f"""
SELECT ROW_ID, {_date_sql(_nulled('OCC_DATE'))} AS OCC_DATE,
       {_date_sql(_nulled('REPORT_DATE'))} AS REPORT_DATE
FROM theft_master
"""

REPORTING_DELAYS_SQL = f"""
SELECT ROW_ID, CAST(date_diff('day', OCC_DATE, REPORT_DATE) * 24 AS DOUBLE) AS REPORT_DELAY
FROM ({NORMALIZED_DATES_SQL})
"""

OCCURRENCE_TIMES_SQL = f"""
SELECT ROW_ID, {_timestamp_sql(_nulled('OCC_DATE'))} AS occ_ts FROM theft_master
"""

DATED_ROWS_SQL = f"""
SELECT * FROM ({OCCURRENCE_TIMES_SQL}) WHERE occ_ts IS NOT NULL
"""

DAY_SLICE_SQL = f"""
SELECT * FROM ({DATED_ROWS_SQL})
WHERE occ_ts >= TIMESTAMP '{DEFAULT_DAY} 00:00:00'
  AND occ_ts < TIMESTAMP '{DEFAULT_DAY} 00:00:00' + INTERVAL 1 DAY
"""

CASES_PER_DAY_SQL = f"""
WITH days AS (SELECT CAST(occ_ts AS DATE) AS day FROM ({DATED_ROWS_SQL})),
     counts AS (SELECT day, count(*) AS n FROM days GROUP BY day),
     span AS (SELECT min(day) AS lo, max(day) AS hi FROM days)
SELECT CAST(g.day AS DATE) AS day, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(day)
LEFT JOIN counts c ON c.day = CAST(g.day AS DATE)
"""

AREA_CODE_PROBLEMS_SQL = """
SELECT m.ROW_ID, m.HOOD_ID, m.DIVISION,
       CASE WHEN n.HOOD_ID IS NULL THEN 'unknown_hood' ELSE 'division_mismatch' END AS problem
FROM theft_master m LEFT JOIN neighbourhoods n ON m.HOOD_ID = n.HOOD_ID
WHERE m.HOOD_ID IS NOT NULL
  AND (n.HOOD_ID IS NULL
       OR (m.DIVISION IS NOT NULL AND m.DIVISION <> 'NSA'
           AND lower(trim(m.DIVISION, ' ')) <> lower(n.DIVISION)))
"""

LATE_FILES_SQL = """
SELECT FILE_PATH, OCC_DAY,
       CAST(epoch_us(max(LANDED_AT)) - epoch_us(CAST(strptime(OCC_DAY, '%Y%m%d') AS TIMESTAMP)
            + INTERVAL 1 DAY) AS DOUBLE) / 3.6e9 AS hours_late
FROM landed_lines
GROUP BY FILE_PATH, OCC_DAY
HAVING hours_late > 24
"""

REDELIVERED_DAYS_SQL = """
WITH files AS (
  SELECT OCC_DAY, FILE_PATH, min(BATCH_TS) AS batch FROM landed_lines GROUP BY OCC_DAY, FILE_PATH
), days AS (
  SELECT OCC_DAY, count(*) AS deliveries, min(batch) AS first_batch, max(batch) AS last_batch
  FROM files GROUP BY OCC_DAY HAVING count(*) > 1
), per_line AS (
  SELECT OCC_DAY, LINE_NO, count(*) AS n,
         count(DISTINCT LINE) = 1 AND count(DISTINCT TERMINATED) = 1 AS same
  FROM landed_lines GROUP BY OCC_DAY, LINE_NO
)
SELECT d.OCC_DAY, CAST(d.deliveries AS BIGINT) AS deliveries, d.first_batch, d.last_batch,
       bool_and(p.same AND p.n = d.deliveries) AS identical
FROM days d JOIN per_line p ON p.OCC_DAY = d.OCC_DAY
GROUP BY d.OCC_DAY, d.deliveries, d.first_batch, d.last_batch
"""
