"""Jobs over the daily archive: scan, derive, judge, report, load.

Every job takes a session and a folder of Parquet tables holding
``archive_lines`` (and ``breadcrumb`` for the merge).  Each archive day is one
batch and ``line_no`` is its arrival order.  Row-local outputs (typing, rules
that look at one reading) skip the trip window and the duplicate-key join
entirely; only jobs that need them pay for those shuffles.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.clock import event_timestamp, parse_opd_date
from crumbtrail.functions.codec import encode_reading
from crumbtrail.operators import rules as V
from crumbtrail.operators.trips import derive_kinematics
from crumbtrail.plans import reports
from crumbtrail.plans.cleaning import BREADCRUMB_COLUMNS, judge, kept, rejected
from crumbtrail.session import fresh_folder, saved
from crumbtrail.sinks.day_table import create_day_table, read_day_table, replace_days
from crumbtrail.sinks.files import append_rows, read_partitioned, replace_groups, replace_partitions
from crumbtrail.sources.archive import (
    ARCHIVE_BATCH,
    ARCHIVE_ORDER,
    archive_readings,
    classify_lines,
    corrupt_lines,
    select_days,
)
from crumbtrail.sources.tables import read_table

KEY = ("archive_day", "line_no")

# Reference SQL (DuckDB) for the archive profile: per day, the number of
# non-blank lines and the texts of the first two.
ARCHIVE_PROFILE_SQL = """
WITH records AS (
  SELECT archive_day, line_no, line,
         row_number() OVER (PARTITION BY archive_day ORDER BY line_no) AS pos
  FROM archive_lines
  WHERE NOT regexp_matches(line, '^[ \t\n\r\f\v]*$')
)
SELECT archive_day,
       CAST(count(*) AS BIGINT) AS records,
       max(line) FILTER (WHERE pos = 1) AS first_line,
       max(line) FILTER (WHERE pos = 2) AS second_line
FROM records
GROUP BY archive_day
"""


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines").select("archive_day", "line_no", "line")


def readings_of(spark: SparkSession, tables_dir: str, keep_line: bool = False) -> DataFrame:
    """Typed readings of every archive day."""
    return archive_readings(lines_of(spark, tables_dir), keep_line=keep_line)


def judged_of(spark: SparkSession, tables_dir: str, keep_line: bool = False) -> DataFrame:
    return judge(readings_of(spark, tables_dir, keep_line), ARCHIVE_BATCH, ARCHIVE_ORDER)


def kinematics_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_kinematics(readings_of(spark, tables_dir), ARCHIVE_BATCH, ARCHIVE_ORDER)


# --- scans ---------------------------------------------------------------

def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per reading of every archive day."""
    return readings_of(spark, tables_dir)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six measured fields of each reading as doubles; junk becomes null."""
    return readings_of(spark, tables_dir).select(
        *KEY, "act_time", "meters", "latitude", "longitude", "satellites", "hdop"
    )


def corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that are not one JSON object, written to a corrupt-records table."""
    out = fresh_folder(spark, "corrupt_records")
    replace_partitions(corrupt_lines(lines_of(spark, tables_dir)), out, ["archive_day"])
    return read_partitioned(spark, out, "archive_day string, line_no bigint, line string").select(
        *KEY, "line"
    )


def archive_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and first two records of each archive day."""
    return reports.archive_profile(lines_of(spark, tables_dir))


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading re-encoded as a JSON message with every key, nulls kept."""
    return readings_of(spark, tables_dir).select(*KEY, encode_reading().alias("message"))


# --- time and kinematics -------------------------------------------------

def parse_opd_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating day of each reading as a wall-clock timestamp."""
    return readings_of(spark, tables_dir).select(*KEY, parse_opd_date(F.col("opd_date")).alias("opd"))


def event_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each reading: operating day plus its seconds."""
    opd = parse_opd_date(F.col("opd_date"))
    return readings_of(spark, tables_dir).select(*KEY, event_timestamp(opd, F.col("act_time")).alias("tstamp"))


def trip_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based position of each reading in its trip (null outside any trip)."""
    return kinematics_of(spark, tables_dir).select(*KEY, "trip_pos")


def trip_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odometer and time of the previous reading in the trip."""
    return kinematics_of(spark, tables_dir).select(*KEY, "prev_meters", "prev_tstamp")


def trip_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and seconds since the previous reading of the trip."""
    return kinematics_of(spark, tables_dir).select(*KEY, "delta_meters", "delta_seconds")


def trip_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw speed before backfill."""
    return kinematics_of(spark, tables_dir).select(*KEY, "raw_speed")


def speed_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed after filling a missing value from the next reading, one step."""
    return kinematics_of(spark, tables_dir).select(*KEY, "speed")


def transform_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with event time, speed and their intermediate steps; nothing dropped."""
    return kinematics_of(spark, tables_dir).select(
        *KEY, "opd_date", "act_time", "tstamp", "trip_pos", "prev_tstamp", "prev_meters",
        "delta_seconds", "delta_meters", "speed",
    )


# --- rules ---------------------------------------------------------------

def _row_rule(spark: SparkSession, tables_dir: str, flag) -> DataFrame:
    return readings_of(spark, tables_dir).select(*KEY, flag.alias("violated"))


def rule_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, V.required_missing())


def rule_latitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, V.latitude_outside())


def rule_longitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, V.longitude_outside())


def rule_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, V.meters_negative())


def rule_satellites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, V.satellites_outside())


def rule_act_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, V.act_time_late())


def rule_hdop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, V.hdop_without_satellites())


def rule_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kinematics_of(spark, tables_dir).select(*KEY, V.speed_excessive().alias("violated"))


def rule_monotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kinematics_of(spark, tables_dir).select(*KEY, F.col("non_increasing").alias("violated"))


def rule_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = V.flag_shared_keys(readings_of(spark, tables_dir), ARCHIVE_BATCH)
    return flagged.select(*KEY, F.col("shares_key").alias("violated"))


def violation_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of every rule each reading fails, in rule order."""
    return judged_of(spark, tables_dir).select(*KEY, "violations")


# --- cleaning outputs ----------------------------------------------------

def clean_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that pass all ten rules, judged per archive day, with time and speed."""
    return kept(judged_of(spark, tables_dir)).select(
        *KEY, "vehicle_id", "trip_id", "tstamp", "latitude", "longitude", "speed"
    )


def drop_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities of the readings no rule flags."""
    return kept(judged_of(spark, tables_dir)).select(*KEY)


def project_breadcrumb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving readings as the five loaded columns."""
    return kept(judged_of(spark, tables_dir)).select(*BREADCRUMB_COLUMNS)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected readings with their raw line and every reason, written as a rejects table."""
    out = fresh_folder(spark, "rejected_rows")
    rejects = rejected(judged_of(spark, tables_dir, keep_line=True)).select(*KEY, "line", "violations")
    replace_partitions(rejects, out, ["archive_day"])
    schema = "line_no bigint, line string, violations array<string>, archive_day string"
    return read_partitioned(spark, out, schema).select(*KEY, "line", "violations")


# --- reports -------------------------------------------------------------

def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rule_report(judged_of(spark, tables_dir), ARCHIVE_BATCH)


def required_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = readings_of(spark, tables_dir).withColumn("v1", V.required_missing())
    return reports.required_null_report(judged, ARCHIVE_BATCH)


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = lines_of(spark, tables_dir)
    return reports.load_summary(lines, judge(archive_readings(lines), ARCHIVE_BATCH, ARCHIVE_ORDER))


# --- loads ---------------------------------------------------------------

LOADED_SCHEMA = (
    "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id bigint, archive_day string"
)


def load_archive_days(lines: DataFrame, target: str, rejects: str, corrupt: str,
                      days=None, first: str | None = None, last: str | None = None) -> DataFrame:
    """Clean each selected archive day on its own and replace its rows in ``target``.

    Survivors go to ``target``, rejected readings (with their violations) to
    ``rejects`` and corrupt lines to ``corrupt``, all partitioned by
    ``archive_day``.  Every selected day is replaced in all three, also where
    it has no rows now, so a rerun leaves the tables as one run would.  Returns
    the per-day counts (lines, corrupt, readings, rejected, loaded).
    """
    spark = lines.sparkSession
    lines = select_days(lines, days, first, last)
    judged = judge(archive_readings(lines, keep_line=True), ARCHIVE_BATCH, ARCHIVE_ORDER)
    judged = saved(judged.select(*KEY, "line", "violations", *BREADCRUMB_COLUMNS), "judged_days")
    named = lines.select("archive_day").distinct()
    if days is not None:
        named = named.union(spark.createDataFrame([(day,) for day in days], "archive_day string"))
    elif first is not None or last is not None:
        named = named.union(select_days(_loaded_days(spark, target), first=first, last=last))
    # Fixed before the first write, which changes the days that the target holds.
    named = saved(named.distinct(), "days")
    replace_groups(kept(judged).select(*BREADCRUMB_COLUMNS, "archive_day"), named, target)
    replace_groups(rejected(judged).select(*KEY, "line", "violations"), named, rejects)
    replace_groups(corrupt_lines(lines), named, corrupt)
    return saved(reports.load_summary(lines, judged), "load_summary")


def _loaded_days(spark: SparkSession, target: str) -> DataFrame:
    """The days that a fact table holds; none if it does not exist yet."""
    try:
        return read_partitioned(spark, target, LOADED_SCHEMA).select("archive_day").distinct()
    except AnalysisException:
        return spark.createDataFrame([], "archive_day string")


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every archive day into a fresh fact table; return the table as loaded."""
    root = fresh_folder(spark, "backfill_load")
    target = f"{root}/breadcrumb"
    load_archive_days(lines_of(spark, tables_dir), target, f"{root}/rejected", f"{root}/corrupt")
    return read_partitioned(spark, target, LOADED_SCHEMA).select(
        "archive_day", *BREADCRUMB_COLUMNS
    )


def observed_load(lines: DataFrame, judged_path: str, corrupt_path: str) -> dict[str, int]:
    """Clean all archive days into new folders and return what the two writes counted on their way.

    Judged readings are written once, to ``outcome=loaded`` and
    ``outcome=rejected`` by archive day, and corrupt lines to a folder of their
    own.  Both counts are taken in the tasks that write, after the last
    exchange, so a task that is run again counts once and no row is read a
    second time.  Returns lines, corrupt, readings, rejected and loaded.
    """
    scanned, written = Observation("scanned"), Observation("written")
    corrupt = F.col("_obj").isNull()
    classify_lines(lines).observe(
        scanned, F.count(F.lit(1)).alias("lines"), F.count_if(corrupt).alias("corrupt")
    ).filter(corrupt).select("archive_day", "line_no", "line").write.partitionBy("archive_day").parquet(corrupt_path)

    flagged = F.size("violations") > 0
    judge(archive_readings(lines, keep_line=True), ARCHIVE_BATCH, ARCHIVE_ORDER).select(
        "line_no", "line", "violations", *BREADCRUMB_COLUMNS,
        F.when(flagged, "rejected").otherwise("loaded").alias("outcome"), "archive_day",
    ).observe(
        written, F.count(F.lit(1)).alias("readings"), F.count_if(flagged).alias("rejected"), F.count_if(~flagged).alias("loaded")
    ).write.partitionBy("outcome", "archive_day").parquet(judged_path)
    return scanned.get | written.get


def load_counts_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole archive and return its counts in one row, as observed during the load."""
    root = fresh_folder(spark, "observed_load")
    counts = observed_load(lines_of(spark, tables_dir), f"{root}/judged", f"{root}/corrupt")
    return spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])


def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the clean rows of all archive days to a new fact table and read it back.

    The write mode is append: running it twice on one table doubles the rows.
    """
    target = fresh_folder(spark, "table_sink")
    append_rows(project_breadcrumb(spark, tables_dir), target)
    return spark.read.parquet(target).select(*BREADCRUMB_COLUMNS)


# --- merge into the existing fact table ----------------------------------

def target_day_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned archive into the fact table, replacing the days it covers.

    The given fact rows become a table by day first; the merge itself writes
    the covered days alone.
    """
    target = fresh_folder(spark, "target_day_merge")
    fact = read_table(spark, tables_dir, "breadcrumb").select(*BREADCRUMB_COLUMNS)
    create_day_table(fact, target)
    replace_days(project_breadcrumb(spark, tables_dir), target)
    return read_day_table(spark, target, fact.schema)
