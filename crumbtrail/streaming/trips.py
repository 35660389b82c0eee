"""Speeds and service runs from the message stream, corrected when late readings arrive.

The state of a trip, or of a vehicle's day, holds what is needed of its
readings, so it outlasts a stop and is bounded by a day of one vehicle.  Each
micro-batch writes only results that are new or have changed; readers take the
newest of each.  Cuts between micro-batches and the order of delivery
therefore leave no trace.  With many trips, keep the state on disk:
``spark.sql.streaming.stateStore.providerClass`` names the RocksDB store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crumbtrail.functions.clock import from_wall_micros, wall_micros
from crumbtrail.operators.trips import with_event_time
from crumbtrail.plans.cleaning import positioned
from crumbtrail.sinks.files import read_partitioned
from crumbtrail.sources.messages import message_readings

#: A vehicle's run ends where it sends nothing for this long.
RUN_GAP_SECONDS = 600

# The time of readings without one; they come last in their trip.
_UNTIMED = np.iinfo(np.int64).max
_READING = np.dtype([
    ("at", "i8"), ("delivered", "i8"), ("message_id", "i8"), ("text_hash", "i8"), ("meters", "f8"), ("speed", "f8"),
    ("told", "?"),
])
_SPEED_SCHEMA = (
    "vehicle_id bigint, trip_id bigint, message_id bigint, text_hash bigint, delivered bigint, at bigint, speed double"
)
_RUN_SCHEMA = "vehicle_id bigint, day bigint, first bigint, last bigint, readings bigint, trips array<bigint>"


def _start_changes(changes: DataFrame, root: str, trigger: dict | None) -> StreamingQuery:
    """Write each micro-batch's changes below ``root``; a replayed one replaces its own."""

    def write(rows: DataFrame, epoch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{root}/changes/epoch={epoch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- speeds ----------------------------------------------------------------

def _trip_speeds(readings: np.ndarray) -> np.ndarray:
    """Speeds of a trip's sorted readings, a missing one taken from the next reading."""
    timed = readings["at"] != _UNTIMED
    seconds = np.where(timed[1:] & timed[:-1], np.diff(np.where(timed, readings["at"], 0)) / 1e6, np.nan)
    with np.errstate(divide="ignore", invalid="ignore"):
        raw = np.append(np.nan, np.diff(readings["meters"]) / seconds)
    return np.where(np.isnan(raw), np.append(raw[1:], np.nan), raw)


def _update_trip(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = np.frombuffer(state.get[0], _READING) if state.exists else np.zeros(0, _READING)
    rows = pd.concat(frames)
    fresh = np.zeros(len(rows), _READING)
    for name in ("at", "delivered", "message_id", "text_hash", "meters"):
        fresh[name] = rows[name].to_numpy()
    readings = np.concatenate([known, fresh])
    # A message counts once, as first delivered.
    readings = readings[np.lexsort((~readings["told"], readings["delivered"], readings["text_hash"], readings["message_id"]))]
    same = (np.diff(readings["message_id"]) == 0) & (np.diff(readings["text_hash"]) == 0)
    readings = readings[np.append(True, ~same)]
    readings = readings[np.argsort(readings, order=["at", "delivered", "message_id", "text_hash"])]
    speeds = _trip_speeds(readings)
    changed = ~readings["told"] | ~((speeds == readings["speed"]) | (np.isnan(speeds) & np.isnan(readings["speed"])))
    readings["speed"], readings["told"] = speeds, True
    state.update((bytearray(readings.tobytes()),))
    told = readings[changed]
    names = ["message_id", "text_hash", "delivered", "at", "speed"]
    yield pd.DataFrame({"vehicle_id": key[0], "trip_id": key[1]} | {name: told[name] for name in names})


def start_speeds(deliveries: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the speed of every streamed reading as it is in its whole trip; a restart goes on from the checkpoint."""
    hashed = deliveries.withColumn("text_hash", F.xxhash64("data"))
    timed = with_event_time(message_readings(hashed, ("message_id", "delivered_at", "text_hash")))
    rows = timed.select(
        "vehicle_id", "trip_id", "message_id", "text_hash", F.unix_micros("delivered_at").alias("delivered"),
        F.coalesce(wall_micros(F.col("tstamp")), F.lit(int(_UNTIMED))).alias("at"), "meters",
    )
    in_trip = F.col("vehicle_id").isNotNull() & F.col("trip_id").isNotNull()
    speeds = rows.filter(in_trip).groupBy("vehicle_id", "trip_id").applyInPandasWithState(
        _update_trip, _SPEED_SCHEMA, "readings binary", "update", GroupStateTimeout.NoTimeout
    )
    outside = rows.filter(~in_trip).drop("meters").withColumn("speed", F.lit(None).cast("double"))
    return _start_changes(speeds.unionByName(outside), root, trigger)


def read_speeds(spark: SparkSession, root: str) -> DataFrame:
    """One row per message that holds a reading, with its first delivery and its speed so far."""
    told = read_partitioned(spark, f"{root}/changes", _SPEED_SCHEMA + ", epoch bigint")
    newest = F.max_by(F.struct("vehicle_id", "trip_id", "at", "speed"), "epoch").alias("r")
    rows = told.groupBy("message_id", "text_hash").agg(F.min("delivered").alias("delivered"), newest)
    at = F.when(F.col("r.at") != int(_UNTIMED), F.col("r.at"))
    return rows.select(
        "message_id", F.timestamp_micros("delivered").alias("delivered_at"), "r.vehicle_id", "r.trip_id",
        from_wall_micros(at).alias("tstamp"), "r.speed",
    )


# --- service runs ----------------------------------------------------------

def _update_day(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All runs of a vehicle's day, from the times and trips of its readings."""
    known = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    fresh = pd.concat(frames)[["at", "trip_id"]].to_numpy(np.int64)
    seen = np.unique(np.concatenate([known, fresh]), axis=0)
    if len(seen) == len(known):
        return
    state.update((bytearray(seen.tobytes()),))
    starts = np.flatnonzero(np.append(True, np.diff(seen[:, 0]) >= RUN_GAP_SECONDS * 1_000_000))
    runs = np.split(seen, starts[1:])
    yield pd.DataFrame({
        "vehicle_id": key[0], "day": key[1],
        "first": [run[0, 0] for run in runs], "last": [run[-1, 0] for run in runs],
        "readings": [len(np.unique(run[:, 0])) for run in runs], "trips": [np.unique(run[:, 1]) for run in runs],
    })


def start_runs(deliveries: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the runs of every vehicle's day up to date; a restart goes on from the checkpoint."""
    at = wall_micros(F.col("tstamp"))
    rows = positioned(message_readings(deliveries)).select(
        "vehicle_id", F.floor(at / F.lit(86_400_000_000)).alias("day"), at.alias("at"), "trip_id"
    )
    runs = rows.groupBy("vehicle_id", "day").applyInPandasWithState(
        _update_day, _RUN_SCHEMA, "seen binary", "update", GroupStateTimeout.NoTimeout
    )
    return _start_changes(runs, root, trigger)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run so far, those that pass midnight in one piece."""
    told = read_partitioned(spark, f"{root}/changes", _RUN_SCHEMA + ", epoch bigint")
    newest = told.groupBy("vehicle_id", "day").agg(F.max("epoch").alias("epoch"))
    order = Window.partitionBy("vehicle_id").orderBy("first")
    gap = F.col("first") - F.lag("last").over(order)
    begins = F.coalesce(gap >= RUN_GAP_SECONDS * 1_000_000, F.lit(True)).cast("int")
    numbered = told.join(newest, ["vehicle_id", "day", "epoch"]).withColumn("begins", begins)
    return (
        numbered.withColumn("run", F.sum("begins").over(order))
        .groupBy("vehicle_id", "run")
        .agg(
            from_wall_micros(F.min("first")).alias("run_start"), from_wall_micros(F.max("last")).alias("run_end"),
            F.sum("readings").alias("readings"),
            F.size(F.array_distinct(F.flatten(F.collect_list("trips")))).cast("bigint").alias("trips"),
        )
        .drop("run")
    )
