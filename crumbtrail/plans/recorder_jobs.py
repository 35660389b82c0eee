"""Jobs over readings copied from on-board recorders, where one trip can hold most of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.clock import seconds_between
from crumbtrail.functions.readings import explode_objects, typed_fields
from crumbtrail.operators.divided_trips import derive_divided
from crumbtrail.operators.nearest import with_neighbours
from crumbtrail.operators.trips import derive_kinematics
from crumbtrail.plans.cleaning import positioned
from crumbtrail.session import fresh_folder
from crumbtrail.sources import collection
from crumbtrail.sources.archive import archive_readings
from crumbtrail.sources.tables import read_table

#: A recorder reading this near to a delivered one tells nothing new.
NEAR_SECONDS = 10

DERIVED_COLUMNS = ("trip_pos", "prev_tstamp", "prev_meters", "speed")


def require_equal(left: DataFrame, right: DataFrame, key: str) -> None:
    """Raise ``ValueError`` unless both hold the same rows; ``key`` is unique in each."""
    pairs = left.select(key, F.struct(*left.columns).alias("_left")).join(
        right.select(key, F.struct(*left.columns).alias("_right")), key, "full_outer"
    )
    differing = pairs.filter(~F.col("_left").eqNullSafe(F.col("_right"))).select(key).take(5)
    if differing:
        raise ValueError(f"rows differ, among them {key} {[row[0] for row in differing]}")


def recorder_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the recorder lines, with ``line_no`` and ``upload_day``."""
    lines = read_table(spark, tables_dir, "recorder_lines").withColumnRenamed("upload_day", "archive_day")
    return archive_readings(lines).withColumnRenamed("archive_day", "upload_day")


def fetched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the usable fetched responses, with ``response_id`` and ``position``."""
    # Few rows hold many readings each, so they are dealt out before they are taken apart.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    responses = collection.fetch_outcomes(read_table(spark, tables_dir, "fetch_responses").repartition(parts))
    place = ["response_id", "position"]
    parsed = explode_objects(collection.explode_readings(responses), "reading", place)
    return parsed.select(*place, *typed_fields(F.col("_obj")))


def missed_readings(recorded: DataFrame, delivered: DataFrame) -> DataFrame:
    """Recorder readings that no delivered reading of their vehicle is near to, put into the delivered trips.

    Both are typed readings, of which those with a time and a plausible
    position count; ``recorded`` also has ``line_no``.  Of recovered readings
    of one vehicle and time the smallest line stays.  A reading between two of
    one delivered trip belongs to that trip, any other keeps its own.
    """
    marks = positioned(delivered).groupBy("vehicle_id", "tstamp").agg(F.min("trip_id").alias("trip_id"))
    rows = positioned(recorded).select("line_no", "vehicle_id", "trip_id", "tstamp", "latitude", "longitude")
    placed = with_neighbours(rows, marks, "vehicle_id", "tstamp", "trip_id")
    before, after = F.col("before.tstamp"), F.col("after.tstamp")
    near = (seconds_between(before, F.col("tstamp")) <= NEAR_SECONDS) | (seconds_between(F.col("tstamp"), after) <= NEAR_SECONDS)
    missed = placed.filter(~F.coalesce(near, F.lit(False)))
    first = missed.groupBy("vehicle_id", "tstamp").agg(F.min_by(F.struct(*missed.columns), "line_no").alias("r")).select("r.*")
    trip = F.when(F.col("before.trip_id") == F.col("after.trip_id"), F.col("before.trip_id")).otherwise(F.col("trip_id"))
    return first.select(
        "line_no", "vehicle_id", trip.alias("trip_id"), "tstamp", "latitude", "longitude",
        before.alias("prev_delivered"), after.alias("next_delivered"),
    )


def recorder_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover from the on-board recorders the readings that the fetched feed missed."""
    return missed_readings(recorder_readings(spark, tables_dir), fetched_readings(spark, tables_dir))


def hot_trip_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip order, predecessor and speed of recorder readings, with large trips divided among tasks.

    Each upload day is one batch.  The result is compared with that of the
    undivided trips, and the job fails where they differ.
    """
    readings = recorder_readings(spark, tables_dir)
    columns = ["line_no", "upload_day", *DERIVED_COLUMNS]
    out = fresh_folder(spark, "hot_trip_split")
    derive_divided(readings, ["upload_day"], ["line_no"]).select(*columns).write.parquet(out)
    divided = spark.read.parquet(out)
    whole = derive_kinematics(readings, ["upload_day"], ["line_no"]).withColumn("trip_pos", F.col("trip_pos").cast("bigint"))
    require_equal(divided, whole.select(*columns), "line_no")
    return divided
