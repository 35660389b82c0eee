"""The message subscription: deliveries of one JSON reading each.

Deliveries are ``(message_id, publish_time, delivered_at, data)``.  Empty
payloads are counted and dropped; a payload that is not one JSON object goes
to a corrupt output instead of failing the batch.  Redeliveries and repeated
rows are separate deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.clock import local_day_label, local_time_label
from crumbtrail.functions.readings import decode_object, explode_objects, typed_fields

DELIVERY_SCHEMA = "message_id bigint, publish_time timestamp, delivered_at timestamp, data string"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of deliveries."""
    return spark.read.parquet(path).select("message_id", "publish_time", "delivered_at", "data")


def nonempty(data: Column) -> Column:
    """True when the payload has at least one character (white space counts)."""
    return F.coalesce(F.length(data) > 0, F.lit(False))


def drop_empty_payloads(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose payload is not empty; everything else passes unchanged."""
    return deliveries.filter(nonempty(F.col("data")))


def decoded_deliveries(deliveries: DataFrame) -> DataFrame:
    """Non-empty deliveries with their decoded object (``_obj``, null when not one object)."""
    return drop_empty_payloads(deliveries).withColumn("_obj", decode_object(F.col("data")))


def message_readings(deliveries: DataFrame, keep: tuple[str, ...] = ("message_id", "delivered_at")) -> DataFrame:
    """One typed reading per delivery whose payload is one JSON object."""
    decoded = explode_objects(drop_empty_payloads(deliveries), "data", list(keep))
    return decoded.select(*keep, *typed_fields(F.col("_obj")))


def readings_and_corrupt(deliveries: DataFrame, keep: tuple[str, ...] = ("message_id", "delivered_at")) -> DataFrame:
    """Every non-empty delivery, parsed once: the rows of :func:`message_readings` and of :func:`corrupt_payloads`.

    ``publish_time`` and ``data`` are null in readings, which have typed columns instead.
    """
    whole = [c for c in ("publish_time", "data") if c not in keep]
    decoded = explode_objects(drop_empty_payloads(deliveries), "data", [*keep, *whole], outer=True)
    corrupt = F.col("_obj").isNull()
    return decoded.select(*keep, *typed_fields(F.col("_obj")), *[F.when(corrupt, F.col(c)).alias(c) for c in whole])


def corrupt_payloads(deliveries: DataFrame) -> DataFrame:
    """Non-empty deliveries whose payload is not one JSON object."""
    decoded = decoded_deliveries(deliveries).filter(F.col("_obj").isNull())
    return decoded.select("message_id", "publish_time", "delivered_at", "data")


def arrival_labels(deliveries: DataFrame) -> DataFrame:
    """Each delivery's Los Angeles arrival day and wall-clock time."""
    return deliveries.select(
        "message_id",
        "delivered_at",
        local_day_label(F.col("delivered_at")).alias("archive_day"),
        local_time_label(F.col("delivered_at")).alias("local_time"),
    )


def receipt_counts(deliveries: DataFrame) -> DataFrame:
    """Deliveries received (all of them) and those with a non-empty payload."""
    return deliveries.agg(
        F.count(F.lit(1)).alias("received"), F.count_if(nonempty(F.col("data"))).alias("nonempty")
    )
