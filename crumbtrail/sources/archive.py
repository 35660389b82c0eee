"""The daily NDJSON archive of received messages.

The archive is one text line per received message, grouped by the Los
Angeles day of arrival (``archive_day``); ``line_no`` is the line's position
in its day's file and stands for arrival order.  It can come either as a
table of lines or as the text folder that the stream's archive query writes.

Lines are classified once: blank (skipped), a single JSON object (a reading)
or anything else (corrupt, set aside instead of failing the load).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.readings import decode_object, explode_objects, is_blank, typed_fields
from crumbtrail.operators.sequence import ordered_index

# Each archive day is one batch; line_no is arrival order within it.
ARCHIVE_BATCH = ("archive_day",)
ARCHIVE_ORDER = ("line_no",)


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of ``(archive_day, line_no, line)`` rows."""
    return spark.read.parquet(path).select("archive_day", "line_no", "line")


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text archive, numbered in arrival order.

    The archive query sorts each micro-batch, so arrival order is that of the
    micro-batches, of the files in each, and of the lines in a file.
    """
    lines = spark.read.schema("line string, archive_day string, epoch bigint").text(path)
    placed = lines.select(
        "archive_day", "epoch", "line",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = ordered_index(placed, ["archive_day", "epoch", "_file", "_block", "_line"], "line_no")
    return numbered.select("archive_day", "line_no", "line")


def select_days(lines: DataFrame, days: Iterable[str] | None = None, first: str | None = None,
                last: str | None = None) -> DataFrame:
    """Keep the named archive days, or an inclusive ``yyyyMMdd`` range.

    The predicate is on the partition/day column, so it reaches the scan as a
    pushed filter or partition pruning.
    """
    cond: Column = F.lit(True)
    if days is not None:
        cond = cond & F.col("archive_day").isin(list(days))
    if first is not None:
        cond = cond & (F.col("archive_day") >= first)
    if last is not None:
        cond = cond & (F.col("archive_day") <= last)
    return lines.filter(cond)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their decoded object (``_obj``, null when corrupt)."""
    return lines.filter(~is_blank(F.col("line"))).withColumn("_obj", decode_object(F.col("line")))


def archive_readings(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One typed row per reading: archive_day, line_no, then the typed fields."""
    keep = ["archive_day", "line_no"] + (["line"] if keep_line else [])
    parsed = explode_objects(lines.filter(~is_blank(F.col("line"))), "line", keep)
    return parsed.select("archive_day", "line_no", *typed_fields(F.col("_obj")), *keep[2:])


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not blank and not exactly one JSON object, unchanged."""
    return classify_lines(lines).filter(F.col("_obj").isNull()).select("archive_day", "line_no", "line")
