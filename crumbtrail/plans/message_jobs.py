"""Jobs over the delivered messages: decoding, labels, counts and delivery batches.

Delivery batches replay how the subscriber flushes: every 1,200 s of
delivery time (aligned to 00:00 UTC) and after every 10,000 readings.  Each
batch is judged on its own, exactly as a streamed micro-batch would be, so
lags, backfill and duplicate checks restart at every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.clock import local_day_label
from crumbtrail.operators.sequence import ordered_index, size_batches, timed_batches
from crumbtrail.plans.cleaning import judge
from crumbtrail.session import fresh_folder
from crumbtrail.sinks.files import read_partitioned
from crumbtrail.sources.messages import (
    arrival_labels,
    corrupt_payloads,
    drop_empty_payloads,
    message_readings,
    read_deliveries,
    receipt_counts,
)
from crumbtrail.sources.tables import table_path

# Delivery order: by delivery time, then message id.
DELIVERY_ORDER = ("delivered_at", "message_id")

# Reference SQL (DuckDB) for the delivery counts: all deliveries and non-empty ones.
RECEIPT_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE length(data) > 0) AS BIGINT) AS nonempty
FROM bus_messages
"""

# Reference SQL (DuckDB) for deliveries with a non-empty payload.
NONEMPTY_DELIVERIES_SQL = """
SELECT message_id, delivered_at, data FROM bus_messages WHERE length(data) > 0
"""

# Reference SQL (DuckDB) for the Los Angeles arrival labels of each delivery.
ARRIVAL_LABELS_SQL = """
SELECT message_id, delivered_at,
       strftime(timezone('America/Los_Angeles', delivered_at), '%Y%m%d') AS archive_day,
       strftime(timezone('America/Los_Angeles', delivered_at), '%Y%m%d_%H%M%S') AS local_time
FROM bus_messages
"""


def deliveries_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(tables_dir, "bus_messages"))


def indexed_readings(deliveries: DataFrame) -> DataFrame:
    """Decoded readings with ``seq``, their 0-based place in delivery order."""
    return ordered_index(message_readings(deliveries), DELIVERY_ORDER, "seq")


def drop_empty_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with a non-empty payload, columns unchanged."""
    return drop_empty_payloads(deliveries_of(spark, tables_dir)).select("message_id", "delivered_at", "data")


def received_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries received, empty and malformed ones included, and the non-empty ones."""
    return receipt_counts(deliveries_of(spark, tables_dir))


def ingest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Los Angeles arrival day and time of each delivery."""
    return arrival_labels(deliveries_of(spark, tables_dir))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the deliveries whose payload is one JSON object; other payloads are set aside in a table."""
    deliveries = deliveries_of(spark, tables_dir)
    corrupt_payloads(deliveries).write.parquet(fresh_folder(spark, "corrupt_payloads"))
    return message_readings(deliveries)


def stream_size_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch number of each reading under the 10,000-reading size cut alone."""
    batched = size_batches(indexed_readings(deliveries_of(spark, tables_dir)))
    return batched.select("message_id", "delivered_at", "batch_no")


def stream_timed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch number of each reading under the 1,200-s flush plus the size cut."""
    batched = timed_batches(indexed_readings(deliveries_of(spark, tables_dir)), "delivered_at")
    return batched.select("message_id", "delivered_at", "batch_no")


def judge_delivery_batches(deliveries: DataFrame) -> DataFrame:
    """Every reading judged within its own delivery batch."""
    batched = timed_batches(indexed_readings(deliveries), "delivered_at")
    return judge(batched, ["batch_no"], ["seq"])


def stream_batch_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge each delivery batch alone and write its clean and its rejected rows.

    Batches are small, so they share the folder of their arrival day, each in few files.
    """
    root = fresh_folder(spark, "stream_batch_clean")
    judged = judge_delivery_batches(deliveries_of(spark, tables_dir)).select(
        "message_id", "delivered_at", "batch_no", "violations", "speed", "tstamp", "latitude", "longitude", "trip_id",
        F.when(F.size("violations") == 0, "loaded").otherwise("rejected").alias("outcome"),
        local_day_label(F.col("delivered_at")).alias("archive_day"),
    )
    judged.sortWithinPartitions("outcome", "archive_day", "batch_no").write.partitionBy("outcome", "archive_day").parquet(root)
    return read_partitioned(spark, root, judged.schema).select(
        "message_id", "delivered_at", "batch_no", "violations", "speed", "tstamp"
    )


def stream_backfill_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that delivery batches and one whole-table batch treat differently."""
    indexed = indexed_readings(deliveries_of(spark, tables_dir))
    streamed = judge(timed_batches(indexed, "delivered_at"), ["batch_no"], ["seq"]).select(
        "seq", "message_id", "delivered_at",
        (F.size("violations") == 0).alias("kept_stream"),
        F.col("violations").alias("_v_stream"),
        F.col("speed").alias("speed_stream"),
    )
    whole = judge(indexed, [], ["seq"]).select(
        "seq",
        (F.size("violations") == 0).alias("kept_backfill"),
        F.col("violations").alias("_v_backfill"),
        F.col("speed").alias("speed_backfill"),
    )
    both = streamed.join(whole, "seq")
    differs = (
        (F.col("kept_stream") != F.col("kept_backfill"))
        | (F.col("_v_stream") != F.col("_v_backfill"))
        | ~F.col("speed_stream").eqNullSafe(F.col("speed_backfill"))
    )
    return both.filter(differs).select(
        "message_id", "delivered_at", "kept_stream", "kept_backfill", "speed_stream", "speed_backfill"
    )
