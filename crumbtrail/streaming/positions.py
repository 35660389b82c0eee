"""The last known position of every vehicle, kept up to date from the message stream.

The state is one row per vehicle, so it is bounded by the fleet.  It lives in
the query's checkpoint and outlasts a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crumbtrail.plans.cleaning import positioned
from crumbtrail.sinks.files import read_partitioned, replace_partitions
from crumbtrail.sources.messages import message_readings

_POSITION_SCHEMA = (
    "vehicle_id bigint, trip_id bigint, tstamp timestamp_ntz, latitude double, longitude double, "
    "delivered_at timestamp, epoch bigint"
)


def latest_positions(deliveries: DataFrame) -> DataFrame:
    """Per vehicle, the reading with the latest event time among those with a plausible position.

    Of readings with the same time, the one delivered first counts, so a
    redelivery changes nothing.
    """
    timed = positioned(message_readings(deliveries))
    position = F.struct("trip_id", "tstamp", "latitude", "longitude", "delivered_at")
    rank = F.struct("tstamp", -F.unix_micros("delivered_at"), -F.col("message_id"))
    return timed.groupBy("vehicle_id").agg(F.max_by(position, rank).alias("_latest")).select("vehicle_id", "_latest.*")


def start_positions(deliveries: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the positions table below ``root`` up to date; a restart goes on from its checkpoint."""

    def write(positions: DataFrame, epoch_id: int) -> None:
        replace_partitions(positions.withColumn("epoch", F.lit(epoch_id).cast("bigint")), f"{root}/positions", ["epoch"])

    writer = latest_positions(deliveries).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """The positions after the newest micro-batch."""
    table = read_partitioned(spark, f"{root}/positions", _POSITION_SCHEMA)
    newest = table.agg(F.max("epoch")).first()[0]
    return table.filter(F.col("epoch") == F.lit(newest)).drop("epoch")
