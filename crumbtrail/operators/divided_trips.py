"""Trip order, predecessors and speed where one trip is too large for one task.

The readings are dealt out in ranges of trip order, so a large trip spans
several parts.  Each part works on its own; what it needs from its neighbours
is their number of readings and the readings at the dividing lines, one row
per trip and part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbtrail.functions.clock import seconds_between
from crumbtrail.operators.trips import raw_speed, with_event_time
from crumbtrail.session import fresh_folder


def _speed(before: Column, after: Column) -> Column:
    return raw_speed(after["meters"] - before["meters"], seconds_between(before["tstamp"], after["tstamp"]))


def derive_divided(readings: DataFrame, batch: Sequence[str], order: Sequence[str], parts: int | None = None) -> DataFrame:
    """Add ``tstamp, trip_pos, prev_tstamp, prev_meters`` and ``speed`` as the undivided trip has them.

    ``readings`` are those of :func:`crumbtrail.operators.trips.derive_kinematics`;
    ``order`` must tell the readings of a batch apart.  Readings with a null
    vehicle or trip id get nulls.  ``parts`` is the number of ranges, by
    default that of the session's shuffle partitions.
    """
    spark = readings.sparkSession
    trip = [*batch, "vehicle_id", "trip_id"]
    place = ["_untimed", "tstamp", *order]
    timed = with_event_time(readings).withColumn("_untimed", F.col("tstamp").isNull())
    dealt = timed.repartitionByRange(parts or int(spark.conf.get("spark.sql.shuffle.partitions")), *trip, *place)
    dealt = dealt.withColumn("_part", F.spark_partition_id())
    # Written, so that every later step sees the same parts.
    path = fresh_folder(spark, "trip_parts")
    dealt.write.parquet(path)
    placed = spark.read.schema(dealt.schema).parquet(path).withColumn("_reading", F.struct("tstamp", "meters"))
    has_trip = F.col("vehicle_id").isNotNull() & F.col("trip_id").isNotNull()
    inside = placed.filter(has_trip)

    across = Window.partitionBy(*trip).orderBy("_part")
    borders = inside.groupBy(*trip, "_part").agg(
        F.count(F.lit(1)).alias("_size"),
        F.min_by("_reading", F.struct(*place)).alias("_first"),
        F.max_by("_reading", F.struct(*place)).alias("_last"),
    ).select(
        *trip, "_part", "_size",
        F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(across).alias("_entry"),
        _speed(F.col("_last"), F.lead("_first").over(across)).alias("_exit_speed"),
    )

    within = Window.partitionBy(*trip, "_part").orderBy(*place)
    joined = inside.join(borders, [*trip, "_part"]).withColumn("_at", F.row_number().over(within))
    joined = joined.withColumn(
        "_previous", F.when(F.col("_at") == 1, F.col("_entry")).otherwise(F.lag("_reading").over(within))
    ).withColumn("_raw", _speed(F.col("_previous"), F.col("_reading")))
    following = F.when(F.col("_at") == F.col("_size"), F.col("_exit_speed")).otherwise(F.lead("_raw").over(within))
    derived = joined.select(
        *readings.columns,
        "tstamp",
        (F.col("_before") + F.col("_at")).alias("trip_pos"),
        F.col("_previous.tstamp").alias("prev_tstamp"),
        F.col("_previous.meters").alias("prev_meters"),
        F.coalesce("_raw", following).alias("speed"),
    )
    outside = placed.filter(~has_trip).select(*readings.columns, "tstamp")
    return derived.unionByName(outside, allowMissingColumns=True)
