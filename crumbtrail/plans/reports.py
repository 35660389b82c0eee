"""Batch reports: rule outcomes, missing required fields, load counts, archive peek.

Each report is one grouped aggregation (partial aggregation map-side, one
small shuffle), never a per-row loop on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbtrail.functions.readings import is_blank
from crumbtrail.operators.rules import REQUIRED, RULE_CODES
from crumbtrail.session import saved

# Rules that also warn when their input is missing somewhere in the batch,
# although missing values are not rejected.
_WARN_ON_NULL = {"V4": "meters", "V6": "act_time", "V7": "speed"}


def rule_report(judged: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Per batch and rule: ``warned`` and ``n_flagged``, all ten rules, zeros included."""
    aggs = [F.count_if(F.col(code.lower())).alias(f"n_{code}") for code in RULE_CODES]
    aggs += [F.bool_or(F.col(col).isNull()).alias(f"null_{code}") for code, col in _WARN_ON_NULL.items()]
    per_batch = judged.groupBy(*batch).agg(*aggs)
    rows = []
    for code in RULE_CODES:
        n = F.col(f"n_{code}")
        warned = n > 0
        if code in _WARN_ON_NULL:
            warned = warned | F.col(f"null_{code}")
        rows.append(F.struct(F.lit(code).alias("rule"), warned.alias("warned"), n.alias("n_flagged")))
    exploded = per_batch.select(*batch, F.explode(F.array(*rows)).alias("_r"))
    return exploded.select(*batch, "_r.rule", "_r.warned", "_r.n_flagged")


def required_null_report(judged: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Per batch: the first required field (in report order) that is ever null, and V1's count."""
    aggs = [F.count_if(F.col(col).isNull()).alias(f"_null_{col}") for _, col in REQUIRED]
    per_batch = judged.groupBy(*batch).agg(*aggs, F.count_if(F.col("v1")).alias("n_rows"))
    first = F.coalesce(*[F.when(F.col(f"_null_{col}") > 0, F.lit(name)) for name, col in REQUIRED])
    return per_batch.select(*batch, first.alias("first_null_column"), "n_rows")


def load_summary(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """Per archive day: lines read, corrupt lines, readings, rejected and loaded."""
    line_counts = (
        lines.filter(~is_blank(F.col("line")))
        .groupBy("archive_day")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    reading_counts = judged.groupBy("archive_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.size("violations") > 0).alias("rejected"),
    )
    out = line_counts.join(reading_counts, "archive_day", "left")
    readings = F.coalesce(F.col("readings"), F.lit(0)).cast("bigint")
    return out.select(
        "archive_day",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines") - readings).cast("bigint").alias("corrupt"),
        readings.alias("readings"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        (readings - F.coalesce(F.col("rejected"), F.lit(0))).cast("bigint").alias("loaded"),
    )


def archive_profile(lines: DataFrame) -> DataFrame:
    """Per archive day: record count and the texts of its first two non-blank lines.

    Two scans with an aggregation each instead of a sort of each day: the first
    finds each day's first line, the second the smallest line number after it.
    """
    records = lines.filter(~is_blank(F.col("line")))
    first = records.groupBy("archive_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("line_no").alias("_first_no"),
        F.min_by("line", "line_no").alias("first_line"),
    )
    first = saved(first, "first_lines")
    later = records.join(first.select("archive_day", "_first_no"), "archive_day")
    second = (
        later.filter(F.col("line_no") > F.col("_first_no"))
        .groupBy("archive_day")
        .agg(F.min_by("line", "line_no").alias("second_line"))
    )
    return first.join(second, "archive_day", "left").select(
        "archive_day", F.col("records").cast("bigint").alias("records"), "first_line", "second_line"
    )
