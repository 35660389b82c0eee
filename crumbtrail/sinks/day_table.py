"""A fact table by calendar day, in which a load replaces the days it covers.

Each load writes its rows to folders of its own, one a day.  A small list says
which folders the table consists of; it is one file, written last, so readers
go over to a load in one step and never see a part of it.  Days that a load
does not cover are neither read nor written.  Folders of replaced days stay
for readers that still use the earlier list.  There may be one writer at a
time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST_SCHEMA = "version long, day date, folder string"


def _folders(spark: SparkSession, table: str) -> tuple[int, list[tuple]]:
    """The newest version of the list and its (day, folder) rows: one a day, and one or more without a day."""
    lists = spark.read.schema(_LIST_SCHEMA).parquet(f"{table}/lists")
    newest = lists.agg(F.max("version")).first()[0] or 0
    return newest, [(row.day, row.folder) for row in lists.filter(F.col("version") == newest).collect()]


def _publish(spark: SparkSession, table: str, version: int, folders: list[tuple]) -> None:
    rows = [(version, day, folder) for day, folder in folders]
    spark.createDataFrame(rows, _LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/lists")


def _read(spark: SparkSession, table: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders])


def _write(rows: DataFrame, table: str, time: str) -> list[tuple]:
    """Write the rows of a load by day and return its (day, folder) pairs."""
    load = f"load-{uuid.uuid4().hex[:12]}"
    rows.withColumn("day", F.to_date(time)).write.partitionBy("day").parquet(f"{table}/{load}")
    days = rows.sparkSession.read.schema("day date").parquet(f"{table}/{load}").distinct().collect()
    return [(day, f"{load}/day={day or '__HIVE_DEFAULT_PARTITION__'}") for (day,) in days]


def create_day_table(rows: DataFrame, table: str, time: str = "tstamp") -> None:
    """Write ``rows`` as a new table by the calendar day of the column ``time``."""
    _publish(rows.sparkSession, table, 1, _write(rows, table, time))


def read_day_table(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows of the table as its newest list has them."""
    return _read(spark, table, [folder for _, folder in _folders(spark, table)[1]], schema)


def replace_days(rows: DataFrame, table: str, time: str = "tstamp") -> None:
    """Put ``rows`` in place of all rows of the calendar days that they cover.

    Rows without a time belong to no day: those of the table stay unless
    ``rows`` holds them again, so a load that is run twice changes nothing.
    No rows change nothing.
    """
    spark, schema = rows.sparkSession, rows.schema
    loaded = _write(rows, table, time)
    version, listed = _folders(spark, table)
    covered = {day for day, _ in loaded}
    kept = [(day, folder) for day, folder in listed if day not in covered]
    if None in covered:
        before = _read(spark, table, [folder for day, folder in listed if day is None], schema).alias("b")
        again = _read(spark, table, [folder for day, folder in loaded if day is None], schema).distinct().alias("a")
        same = [F.col(f"b.{name}").eqNullSafe(F.col(f"a.{name}")) for name in rows.columns]
        rest = f"load-{uuid.uuid4().hex[:12]}"
        before.join(again, same, "left_anti").write.parquet(f"{table}/{rest}")
        kept.append((None, rest))
    _publish(spark, table, version + 1, kept + loaded)
