"""Loading days again: from the stream's text archive, or as whole service days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.clock import parse_opd_date
from crumbtrail.functions.readings import READING_COLUMNS
from crumbtrail.operators.differences import differing_parts
from crumbtrail.plans.archive_jobs import KEY, LOADED_SCHEMA, judged_of, load_archive_days, readings_of
from crumbtrail.plans.cleaning import BREADCRUMB_COLUMNS, judge, kept, rejected
from crumbtrail.plans.stream_jobs import stream_source
from crumbtrail.session import fresh_folder, saved
from crumbtrail.sinks.files import read_partitioned, replace_groups
from crumbtrail.sources.archive import read_text_archive
from crumbtrail.streaming.ingest import IngestLayout, delivery_stream, start_archive

_REBUILT_COLUMNS = (*KEY, "vehicle_id", "trip_id", "tstamp", "latitude", "longitude", "speed")
_REBUILT_SCHEMA = (
    "archive_day string, line_no bigint, vehicle_id bigint, trip_id bigint, tstamp timestamp_ntz, "
    "latitude double, longitude double, speed double, service_day date"
)


def archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the message stream as text, then load every arrival day from that text alone."""
    root = fresh_folder(spark, "archive_replay")
    layout = IngestLayout(f"{root}/ingest")
    start_archive(delivery_stream(spark, stream_source(tables_dir)), layout).awaitTermination()
    load_archive_days(
        read_text_archive(spark, layout.archive), f"{root}/breadcrumb", f"{root}/rejected", f"{root}/corrupt"
    )
    return read_partitioned(spark, f"{root}/breadcrumb", LOADED_SCHEMA).select(
        "archive_day", *BREADCRUMB_COLUMNS
    )


def first_copies(readings: DataFrame, arrival: Sequence[str] = KEY) -> DataFrame:
    """Readings with their ``opd``, keeping the first in order of ``arrival`` of those with equal values.

    The day counts as parsed, so the case of its month does not matter.
    """
    values = ["opd", *[name for name in READING_COLUMNS if name != "opd_date"]]
    first = F.min(F.struct(*arrival, "opd_date")).alias("_first")
    unique = readings.withColumn("opd", parse_opd_date(F.col("opd_date"))).groupBy(*values).agg(first)
    return unique.select("_first.*", *values)


def rebuild_service_days(readings: DataFrame, target: str, rejects: str, undated: str) -> None:
    """Clean each service day as one batch, from whichever archive days its readings came.

    Replaces the service days that ``readings`` holds in ``target`` and
    ``rejects``, and no others.  Readings without a readable day are written
    to ``undated``, by archive day.
    """
    without = readings.filter(parse_opd_date(F.col("opd_date")).isNull())
    replace_groups(without, readings.select("archive_day").distinct(), undated)
    dated = first_copies(readings).filter("opd is not null").withColumn("service_day", F.to_date("opd"))
    judged = saved(
        judge(dated.drop("opd"), ["service_day"], KEY).select(*_REBUILT_COLUMNS, "violations", "service_day"), "judged_days"
    )
    days = judged.select("service_day").distinct()
    replace_groups(kept(judged).drop("violations"), days, target)
    replace_groups(rejected(judged), days, rejects)


def service_day_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every service day of the archive; return the rebuilt table."""
    root = fresh_folder(spark, "service_day_rebuild")
    rebuild_service_days(readings_of(spark, tables_dir), f"{root}/days", f"{root}/rejected", f"{root}/undated")
    return read_partitioned(spark, f"{root}/days", _REBUILT_SCHEMA).select("service_day", *_REBUILT_COLUMNS)


def replay_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and hours whose rows change when archive days are loaded again as whole service days.

    The load by archive day and the rebuild by service day read the same
    archive.  They differ where late readings join their trips and where a
    repeated reading no longer removes its first copy.
    """
    def parts(rows: DataFrame) -> DataFrame:
        return rows.select(F.to_date("tstamp").alias("day"), F.hour("tstamp").alias("hour"), "vehicle_id", *BREADCRUMB_COLUMNS)

    daily = saved(parts(kept(judged_of(spark, tables_dir))), "daily_load")
    rebuilt = parts(service_day_rebuild(spark, tables_dir))
    return differing_parts(daily, rebuilt, ["day", "hour", "vehicle_id"], BREADCRUMB_COLUMNS).select(
        "day", "hour", "vehicle_id", F.col("first_rows").alias("daily_rows"), F.col("second_rows").alias("rebuilt_rows")
    )
