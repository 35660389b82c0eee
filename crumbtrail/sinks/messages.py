"""Publishing readings as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_messages(messages: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Publish each row's ``value`` as one message, with no key or attributes.

    ``fmt="text"`` appends one message per line to a message folder;
    ``fmt="kafka"`` writes to a topic (pass ``kafka.bootstrap.servers`` and
    ``topic`` in ``options``).  A failed write raises and fails the job; it
    is never counted as published.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    writer = values.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)


def read_message_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a message folder, one per line, as ``value``."""
    return spark.read.text(folder)
