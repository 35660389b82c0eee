"""Streaming jobs over the delivered messages, run to completion on what is there.

Each job runs its Structured Streaming queries with ``availableNow`` over the
deliveries table, so the same code that runs continuously in production
(``processingTime`` trigger) gives a finished, checkable result here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crumbtrail.session import fresh_folder
from crumbtrail.sources.messages import DELIVERY_SCHEMA
from crumbtrail.sources.tables import table_path
from crumbtrail.streaming.ingest import (
    IngestLayout,
    delivery_stream,
    read_archive,
    read_loaded,
    run_ingest,
    start_archive,
)
from crumbtrail.streaming.positions import read_positions, start_positions
from crumbtrail.streaming.trips import read_runs, read_speeds, start_runs, start_speeds


def stream_source(tables_dir: str, name: str = "bus_messages") -> str:
    """Streaming source path of a table stored as a single file or as a folder."""
    return table_path(tables_dir, name) + "*"


def message_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the deliveries as a stream into a checkpointed Parquet sink; return what it holds."""
    root = fresh_folder(spark, "message_source")
    query = (
        delivery_stream(spark, stream_source(tables_dir))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/deliveries")
    )
    query.awaitTermination()
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{root}/deliveries")


def archive_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every deliverable payload by Los Angeles arrival day; return the archive read back."""
    layout = IngestLayout(fresh_folder(spark, "archive_sink"))
    start_archive(delivery_stream(spark, stream_source(tables_dir)), layout).awaitTermination()
    return read_archive(spark, layout)


def fleet_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known position of every vehicle once the whole stream is consumed."""
    root = fresh_folder(spark, "fleet_positions")
    start_positions(delivery_stream(spark, stream_source(tables_dir)), root).awaitTermination()
    return read_positions(spark, root)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive, count and load every delivery batch of the stream; return the loaded rows."""
    layout = IngestLayout(fresh_folder(spark, "stream_ingest"))
    run_ingest(spark, stream_source(tables_dir), layout)
    return read_loaded(spark, layout)


def redelivery_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stream with every message counted once, so that a redelivery rejects no reading; return the loaded rows."""
    layout = IngestLayout(fresh_folder(spark, "redelivery_filter"), once_in_days=7)
    run_ingest(spark, stream_source(tables_dir), layout, archive=False)
    return read_loaded(spark, layout)


def continuous_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed of every streamed reading in its undivided trip, once the whole stream is consumed."""
    root = fresh_folder(spark, "continuous_speed")
    start_speeds(delivery_stream(spark, stream_source(tables_dir)), root).awaitTermination()
    return read_speeds(spark, root)


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vehicle was in service, as runs without a ten-minute gap, once the whole stream is consumed."""
    root = fresh_folder(spark, "trip_sessions")
    start_runs(delivery_stream(spark, stream_source(tables_dir)), root).awaitTermination()
    return read_runs(spark, root)
