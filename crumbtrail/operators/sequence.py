"""Positions in a total order, and delivery batches cut from them.

A row's position in a global order is computed without funnelling the data
through one task: the rows are range-partitioned and sorted on the order
columns, each partition numbers its rows locally, and a tiny table of
per-partition counts turns local numbers into global ones.  The sorted rows
are written to the shared folder first, so both the counting pass and
the numbering pass see the identical numbers, also after an executor is
lost.  (The rows are written as a table rather than passed to
``checkpoint()``, which would compute them a second time to save them.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbtrail.session import fresh_folder, saved

# Delivery batching: a flush every 1,200 s of delivery time, aligned to
# 00:00 UTC, and a size cut after every 10,000 readings.
FLUSH_SECONDS = 1200
BATCH_READINGS = 10_000


def _staged_in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows, written in the order of ``order``, with their partition and a number that counts up within it."""
    cols = [F.col(c).asc() for c in order]
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    staged = fresh_folder(spark, "ordered")
    (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .write.parquet(staged)
    )
    return spark.read.parquet(staged)


def ordered_index(df: DataFrame, order: Sequence[str], index_col: str = "seq") -> DataFrame:
    """Add the 0-based position of each row in the order of ``order`` (ties broken arbitrarily)."""
    ranged = _staged_in_order(df, order)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranged.join(offsets, "_part")
    position = F.col("_offset") + (F.col("_mono") - F.col("_first"))
    return numbered.withColumn(index_col, position).drop("_part", "_mono", "_first", "_offset")


def interval_rank(df: DataFrame, order: Sequence[str], before: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Add the position of each row within its ``interval``, in the order of ``order`` (ties broken arbitrarily).

    ``order`` begins with the time that the intervals divide, and ``before``
    (``interval``, ``n``) says how many rows of an interval came earlier.  The
    table of where each interval goes on in each partition has no more rows
    than there are intervals and partitions.  It is saved, so that Spark knows
    it to be small and joins it without shuffling the rows.
    """
    ranged = _staged_in_order(df, order)
    pieces = ranged.groupBy("_part", "interval").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy("interval").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.join(before, "interval", "left").select(
        "_part", "interval",
        (F.coalesce("n", F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    ranked = ranged.join(saved(starts.coalesce(1), "interval_starts"), ["_part", "interval"])
    return ranked.withColumn(rank_col, F.col("_mono") + F.col("_shift")).drop("_part", "_mono", "_shift")


def flush_interval(instant: Column, seconds: int = FLUSH_SECONDS) -> Column:
    """Number of the ``seconds``-long interval, aligned to 00:00 UTC, holding the instant."""
    return F.floor(F.unix_micros(instant.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


def size_batches(indexed: DataFrame, index_col: str = "seq", size: int = BATCH_READINGS) -> DataFrame:
    """Batch number (from 1) when cutting the order into runs of ``size`` rows."""
    return indexed.withColumn("batch_no", (F.floor(F.col(index_col) / size) + 1).cast("bigint"))


def timed_batches(indexed: DataFrame, time_col: str, index_col: str = "seq",
                  seconds: int = FLUSH_SECONDS, size: int = BATCH_READINGS) -> DataFrame:
    """Batch number (from 1, in time order) for interval flushes plus the size cut.

    Adds ``interval`` and ``chunk`` (0-based run of ``size`` inside the
    interval).  Intervals without rows make no batch.  The per-interval table
    has one row per non-empty interval, so it is bounded by the time span
    covered, not by the number of rows.
    """
    df = indexed.withColumn("interval", flush_interval(F.col(time_col), seconds))
    per_interval = df.groupBy("interval").agg(
        F.min(index_col).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    per_interval = per_interval.select(
        "interval",
        "_first",
        F.coalesce(F.sum(F.ceil(F.col("_n") / size)).over(earlier), F.lit(0)).alias("_batches_before"),
    )
    df = df.join(per_interval, "interval")
    chunk = F.floor((F.col(index_col) - F.col("_first")) / size).cast("bigint")
    return (
        df.withColumn("chunk", chunk)
        .withColumn("batch_no", (F.col("_batches_before") + chunk + 1).cast("bigint"))
        .drop("_first", "_batches_before")
    )
