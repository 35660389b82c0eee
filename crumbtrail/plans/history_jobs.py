"""Jobs over every store that still holds readings: snapshots, archive, messages, responses and recorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.clock import parse_opd_date
from crumbtrail.functions.readings import READING_COLUMNS, coerce_bigint, decode_object, explode_objects, typed_fields
from crumbtrail.plans.archive_jobs import lines_of, readings_of
from crumbtrail.plans.cleaning import judge
from crumbtrail.plans.message_jobs import deliveries_of
from crumbtrail.plans.rebuild_jobs import first_copies
from crumbtrail.plans.recorder_jobs import fetched_readings, recorder_readings
from crumbtrail.session import fresh_folder, saved
from crumbtrail.sources import collection
from crumbtrail.sources.archive import corrupt_lines
from crumbtrail.sources.messages import corrupt_payloads, message_readings
from crumbtrail.sources.tables import read_table

#: The stores in the order in which their readings count as arrived.
STORES = ("snapshots", "archive", "messages", "fetched", "recorder")
#: What orders readings: the store, then up to four values of it, of which others are empty.
ARRIVAL = ("store_no", "place", "number", "item", "payload")

_REBUILT_SCHEMA = (
    "store string, vehicle_id bigint, trip_id bigint, tstamp timestamp_ntz, latitude double, longitude double, "
    "speed double, violations array<string>, outcome string, service_day date"
)


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of all stores with :data:`ARRIVAL`; copies are still there."""
    files = collection.snapshot_readings(read_table(spark, tables_dir, "snapshot_files").select("path", "content"))
    parsed = explode_objects(files, "reading", ["path", "position"])
    stores = {
        "snapshots": (parsed.select("path", "position", *typed_fields(F.col("_obj"))), ("path", "position", None, None)),
        "archive": (readings_of(spark, tables_dir), ("archive_day", "line_no", None, None)),
        "messages": (
            message_readings(deliveries_of(spark, tables_dir), ("message_id", "delivered_at", "data")),
            (None, F.unix_micros("delivered_at"), "message_id", "data"),
        ),
        "fetched": (fetched_readings(spark, tables_dir), (None, "response_id", "position", None)),
        "recorder": (recorder_readings(spark, tables_dir), (None, "line_no", None, None)),
    }
    found = None
    for number, name in enumerate(STORES):
        readings, order = stores[name]
        typed = [
            (F.lit(None) if value is None else F.col(value) if isinstance(value, str) else value).cast(kind).alias(column)
            for value, column, kind in zip(order, ARRIVAL[1:], ("string", "bigint", "bigint", "string"), strict=True)
        ]
        rows = readings.select(F.lit(number).alias("store_no"), *typed, *READING_COLUMNS)
        found = rows if found is None else found.unionByName(rows)
    return found


def set_aside_unreadable(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Write the lines, files, payloads and array elements that hold no reading, each kind to a table of its own."""
    files = read_table(spark, tables_dir, "snapshot_files").select("path", "content")
    collection.corrupt_snapshots(files).write.parquet(f"{root}/files")
    elements = collection.snapshot_readings(files)
    elements.filter(decode_object(F.col("reading")).isNull()).write.parquet(f"{root}/elements")
    recorder = read_table(spark, tables_dir, "recorder_lines").withColumnRenamed("upload_day", "archive_day")
    corrupt_lines(lines_of(spark, tables_dir)).unionByName(corrupt_lines(recorder)).write.parquet(f"{root}/lines")
    corrupt_payloads(deliveries_of(spark, tables_dir)).write.parquet(f"{root}/payloads")


def rebuild_history(readings: DataFrame, root: str) -> None:
    """Write every reading once to ``<root>/days`` by service day and outcome, each day judged as one batch.

    Readings are copies when all their values are equal, whichever stores they
    lie in; the first to arrive stays.  Those without a readable day go to
    ``<root>/undated``.
    """
    # Written, so that the stores are read and parsed once for all that follows.
    unique = saved(first_copies(readings, ARRIVAL).withColumn("service_day", F.to_date("opd")).drop("opd"), "unique_readings")
    unique.filter("service_day is null").write.parquet(f"{root}/undated")
    judged = judge(unique.filter("service_day is not null"), ["service_day"], ARRIVAL)
    names = F.array(*[F.lit(name) for name in STORES])
    judged.select(
        F.get(names, F.col("store_no")).alias("store"), "vehicle_id", "trip_id", "tstamp", "latitude", "longitude", "speed",
        "violations", F.when(F.size("violations") == 0, "kept").otherwise("rejected").alias("outcome"), "service_day",
    ).write.partitionBy("outcome", "service_day").parquet(f"{root}/days")


def history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the complete fact table from every store, each reading once; return the kept readings."""
    root = fresh_folder(spark, "history_rebuild")
    set_aside_unreadable(spark, tables_dir, f"{root}/unreadable")
    rebuild_history(stored_readings(spark, tables_dir), root)
    rebuilt = spark.read.schema(_REBUILT_SCHEMA).parquet(f"{root}/days").filter("outcome = 'kept'")
    return rebuilt.select("store", "service_day", "vehicle_id", "trip_id", "tstamp", "latitude", "longitude", "speed")


def fleet_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different times each store has for every vehicle and service day, also where none has any.

    Vehicles are those of the roster and of all readings.  The days of a feed
    are few, so each vehicle is simply given all of them.
    """
    readings = stored_readings(spark, tables_dir).select(
        "store_no", "vehicle_id", F.to_date(parse_opd_date(F.col("opd_date"))).alias("service_day"), "act_time"
    )
    path = fresh_folder(spark, "fleet_coverage")
    readings.dropna().distinct().groupBy("vehicle_id", "service_day").agg(
        *[F.count_if(F.col("store_no") == number).alias(name) for number, name in enumerate(STORES)]
    ).write.parquet(path)
    counts = spark.read.parquet(path)
    roster = collection.roster_ids(read_table(spark, tables_dir, "roster_lines"))
    listed = roster.select(coerce_bigint(F.col("vehicle_id")).alias("vehicle_id"), F.lit(True).alias("listed"))
    seen = counts.select("vehicle_id", F.lit(False).alias("listed"))
    vehicles = listed.dropna().union(seen).groupBy("vehicle_id").agg(F.max("listed").alias("in_roster"))
    days = [F.lit(row.service_day) for row in counts.select("service_day").distinct().collect()]
    grid = vehicles.withColumn("service_day", F.explode(F.array(*days).cast("array<date>")))
    return grid.join(counts, ["vehicle_id", "service_day"], "left").select(
        "vehicle_id", "service_day", "in_roster", *[F.coalesce(name, F.lit(0)).alias(name) for name in STORES]
    )
