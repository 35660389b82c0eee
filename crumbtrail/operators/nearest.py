"""The nearest marks in time before and after each row, without bringing a whole key into one task.

Rows and marks are compared within an hour of their key.  What a row needs from
other hours is the last mark before its hour and the first one after it, which
come from a table with one row per key and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbtrail.functions.clock import wall_micros

_HOUR_MICROS = 3_600_000_000


def with_neighbours(rows: DataFrame, marks: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add ``before`` and ``after``: time and value of the nearest marks of the row's key.

    ``before`` is the last mark at or before the row's time, ``after`` the first
    one later; either is null where there is none.  ``marks`` has the columns
    ``key``, ``time`` (never null, each time once for a key) and ``value``.
    """
    hour = F.floor(wall_micros(F.col(time)) / F.lit(_HOUR_MICROS))
    marked = marks.select(key, time, F.struct(time, value).alias("_mark"), F.lit(0).alias("_is_row"))
    both = rows.withColumn("_is_row", F.lit(1)).unionByName(marked, allowMissingColumns=True).withColumn("_hour", hour)

    along = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy(key).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(key, "_hour").agg(F.max("_mark").alias("_last"), F.min("_mark").alias("_first"))
    hours = hours.select(
        key, "_hour", F.last("_last", ignorenulls=True).over(along).alias("_earlier"),
        F.last("_first", ignorenulls=True).over(back).alias("_later"),
    )

    # At equal times a mark comes first, so it is before the row and not after it.
    up = Window.partitionBy(key, "_hour").orderBy(time, "_is_row")
    down = Window.partitionBy(key, "_hour").orderBy(F.desc(time), F.desc("_is_row"))
    placed = both.select(
        "*",
        F.last("_mark", ignorenulls=True).over(up.rowsBetween(Window.unboundedPreceding, 0)).alias("_up"),
        F.last("_mark", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("_down"),
    ).filter("_is_row = 1")
    return placed.join(hours, [key, "_hour"]).select(
        *rows.columns, F.coalesce("_up", "_earlier").alias("before"), F.coalesce("_down", "_later").alias("after")
    )
