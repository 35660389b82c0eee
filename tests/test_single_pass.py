"""Costly steps see each row once, and the code generated for readings is small enough to be compiled."""

from __future__ import annotations

import datetime
import json
import re

from pyspark.sql import functions as F

from crumbtrail.functions.clock import parse_opd_date
from crumbtrail.functions.readings import READING_COLUMNS
from crumbtrail.operators.sequence import interval_rank
from crumbtrail.plans import history_jobs
from crumbtrail.plans.cleaning import judge
from crumbtrail.session import fresh_folder
from crumbtrail.sources.messages import DELIVERY_SCHEMA, message_readings
from crumbtrail.streaming import ingest

#: The JVM only interprets methods with more bytes of code than this.
COMPILED_BYTES = 8000


def _counted(spark, kind, function):
    """A function of one column, and the accumulator of how many values it has seen."""
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return function(value)

    return F.udf(count, kind).asNondeterministic(), seen


def test_code_for_readings_with_their_day_is_compiled(spark, capsys):
    path = fresh_folder(spark, "deliveries")
    spark.createDataFrame([], DELIVERY_SCHEMA).write.parquet(path)
    readings = message_readings(spark.read.schema(DELIVERY_SCHEMA).parquet(path))
    readings.withColumn("opd", parse_opd_date(F.col("opd_date"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < COMPILED_BYTES


def test_history_reads_its_stores_once(spark):
    # Readings made up for this test: 20 different ones, each found in two stores.
    rows = spark.range(40).select(
        (F.col("id") % 2).cast("int").alias("store_no"), F.lit("a").alias("place"), F.col("id").alias("number"),
        F.lit(0).cast("bigint").alias("item"), F.lit(None).cast("string").alias("payload"),
        F.lit(1).cast("bigint").alias("vehicle_id"), F.lit(2).cast("bigint").alias("trip_id"),
        F.lit("05MAR2026:00:00:00").alias("opd_date"), F.floor(F.col("id") / 2).cast("double").alias("act_time"),
        *[F.lit(10.0).alias(name) for name in READING_COLUMNS[4:]],
    )
    same, seen = _counted(spark, "double", lambda value: value)
    root = fresh_folder(spark, "history_test")
    history_jobs.rebuild_history(rows.withColumn("act_time", same("act_time")), root)
    assert spark.read.parquet(f"{root}/days").count() == 20
    assert seen.value == 40


def test_archive_parses_each_payload_once(spark, monkeypatch):
    # Payloads made up for this test; every fourth is cut short.
    noon = datetime.datetime(2026, 3, 6, 12)
    texts = ['{"a": 1' if i % 4 == 0 else json.dumps({"a": i}) for i in range(20)]
    deliveries = spark.createDataFrame([(i, noon, noon, text) for i, text in enumerate(texts)], DELIVERY_SCHEMA)
    whole, seen = _counted(spark, "boolean", lambda text: text.endswith("}"))
    monkeypatch.setattr(ingest, "one_json_value", whole)
    layout = ingest.IngestLayout(fresh_folder(spark, "archive_test"))
    ingest.archive_batch(layout)(deliveries, 0)
    assert [row.line for row in ingest.read_archive(spark, layout).orderBy("message_id").collect()] == [
        text for text in texts if text.endswith("}")
    ]
    assert spark.read.parquet(layout.archive_corrupt).count() == 5
    assert seen.value == 20


def test_load_reads_payloads_once_to_count_and_once_to_parse(spark):
    # Payloads made up for this test; every fourth is cut short.
    noon = datetime.datetime(2026, 3, 6, 12)
    texts = ['{"a": 1' if i % 4 == 0 else json.dumps({"VEHICLE_ID": i}) for i in range(20)]
    deliveries = spark.createDataFrame([(i, noon, noon, text) for i, text in enumerate(texts)], DELIVERY_SCHEMA)
    same, seen = _counted(spark, "string", lambda text: text)
    layout = ingest.IngestLayout(fresh_folder(spark, "load_test"))
    ingest.load_batch(spark, layout)(deliveries.withColumn("data", same("data")), 0)
    corrupt = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{layout.corrupt}/epoch=0").orderBy("message_id").collect()
    assert [tuple(row) for row in corrupt] == [(i, noon, noon, texts[i]) for i in range(0, 20, 4)]
    ingest.drain(spark, layout)
    assert ingest.read_judged(spark, layout).count() == 15
    assert seen.value == 40


def test_small_batches_are_shuffled_once_and_judged_alike(spark, capsys):
    # Readings made up for this test, with repeated times and missing vehicles, trips and days.
    n = F.col("id")
    rows = spark.range(300).select(
        n.alias("seq"), (n % 7).cast("string").alias("batch_id"),
        F.when(n % 5 > 0, n % 3).alias("vehicle_id"), F.when(n % 11 > 0, n % 2).alias("trip_id"),
        F.when(n % 13 > 0, F.lit("05MAR2026:00:00:00")).alias("opd_date"), F.floor(n / 20).cast("double").alias("act_time"),
        *[n.cast("double").alias(name) for name in READING_COLUMNS[4:]],
    )
    path = fresh_folder(spark, "small_batches")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    once = judge(rows, ["batch_id"], ["seq"], small_batches=True)
    capsys.readouterr()
    once.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert sorted(map(str, once.collect())) == sorted(map(str, judge(rows, ["batch_id"], ["seq"]).collect()))


def test_ranks_go_on_within_intervals(spark):
    # Times made up for this test: intervals of 40 rows that begin and end inside partitions.
    rows = spark.range(200).select((199 - F.col("id")).alias("at"), F.floor((199 - F.col("id")) / 40).alias("interval"))
    before = spark.createDataFrame([(2, 100)], "interval bigint, n bigint")
    got = {row["at"]: row["rank"] for row in interval_rank(rows, ["at"], before).collect()}
    assert got == {at: at % 40 + (100 if at // 40 == 2 else 0) for at in range(200)}
