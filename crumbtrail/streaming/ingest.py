"""Structured Streaming ingest of the message subscription.

Two queries share one delivery source, each with its own checkpoint:

* the **archive** query appends every non-empty payload that is one JSON
  value, before any validation, to NDJSON text partitioned by the Los Angeles
  arrival day (with message id and delivery time in a table beside it), and
  sets aside the rest as corrupt payloads;
* the **load** query counts every delivery, decodes readings and cleans each
  delivery batch on its own: a batch is a 1,200-s interval of delivery time
  aligned to 00:00 UTC, cut after every 10,000 readings.  Readings of the
  newest interval wait until a later delivery shows that the interval is
  complete; :func:`drain` loads what is waiting when the stream stops, as a
  batch of its own, and a restart continues the cut where the stop left it.

A stream can be killed at any moment.  What a micro-batch or a drain loads is a
*segment*, and its rows count only once the segment is marked as done, after
everything else is written.  A micro-batch first notes which readings it leaves
waiting, and the next one takes them up unless a drain has loaded them.  A
replayed micro-batch thus finds what its first run found and writes the same
files again, so deliveries are archived exactly once and loaded at most once.
Each micro-batch reads the notes of the one before it, and no older ones.
Checkpoints, staging and outputs all live below one root folder, which should be
in the cluster's shared checkpoint space.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crumbtrail.functions.clock import local_day_label
from crumbtrail.functions.readings import READING_COLUMNS, one_json_value
from crumbtrail.operators.sequence import BATCH_READINGS, FLUSH_SECONDS, flush_interval, interval_rank
from crumbtrail.plans.cleaning import judge
from crumbtrail.sinks.files import read_partitioned, replace_partitions
from crumbtrail.sources.messages import DELIVERY_SCHEMA, nonempty, readings_and_corrupt

# ``tie`` orders deliveries that are equal in the other two, where that matters.
DELIVERY_ORDER = ("delivered_at", "message_id", "tie")

_READING_TYPES = {
    "vehicle_id": "bigint", "trip_id": "bigint", "opd_date": "string", "act_time": "double",
    "meters": "double", "latitude": "double", "longitude": "double", "satellites": "double", "hdop": "double",
}
_WAITING_SCHEMA = (
    "message_id bigint, delivered_at timestamp, tie string, "
    + ", ".join(f"{c} {_READING_TYPES[c]}" for c in READING_COLUMNS)
    + ", interval bigint"
)
# What a micro-batch notes: readings that wait or not, and corrupt payloads, whose ``waiting`` is null.
_NOTED_SCHEMA = _WAITING_SCHEMA + ", publish_time timestamp, data string, waiting boolean"
_JUDGED_SCHEMA = (
    "message_id bigint, delivered_at timestamp, tstamp timestamp_ntz, latitude double, longitude double, "
    "speed double, trip_id bigint, violations array<string>, batch_id string, segment string, outcome string"
)
_COUNTS_SCHEMA = "interval bigint, n bigint"
_RECEIVED_SCHEMA = "received bigint, nonempty bigint, newest bigint, epoch bigint"
_SEEN_SCHEMA = "message_id bigint, text_hash bigint, first_at timestamp, day bigint, epoch bigint"
_ARCHIVE_SCHEMA = "line string, archive_day string, epoch bigint"
_INDEX_SCHEMA = "message_id bigint, delivered_at timestamp, line_sha2 string, archive_day string, epoch bigint"


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one ingest deployment, all below ``root``."""

    root: str
    flush_seconds: int = FLUSH_SECONDS
    batch_readings: int = BATCH_READINGS
    #: Count a message once, however often it is delivered; after this many days it may count again.
    once_in_days: int | None = None

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def archive(self) -> str:
        return self._p("archive")

    @property
    def archive_index(self) -> str:
        return self._p("archive_index")

    @property
    def archive_corrupt(self) -> str:
        return self._p("archive_corrupt")

    @property
    def judged(self) -> str:
        return self._p("judged")

    @property
    def corrupt(self) -> str:
        return self._p("corrupt")

    @property
    def received(self) -> str:
        return self._p("received")

    @property
    def readings(self) -> str:
        return self._p("_readings")

    @property
    def counts(self) -> str:
        return self._p("_counts")

    @property
    def seen(self) -> str:
        return self._p("_seen")

    @property
    def done(self) -> str:
        return self._p("_done")

    def checkpoint(self, query: str) -> str:
        return self._p(f"_checkpoints/{query}")


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as an unbounded stream from Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _try_read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException:
        return None


# --- archive query -------------------------------------------------------

def _one_line(text: Column) -> Column:
    for end in "\r\n":
        text = F.replace(text, F.lit(end), F.lit(" "))
    return text


def archive_rows(deliveries: DataFrame) -> DataFrame:
    """Non-empty deliveries with their arrival day, and ``line`` where the payload is one JSON value.

    Raw line breaks in valid JSON are white space between tokens, so turning
    them into spaces keeps the value while making it one line.  Other payloads
    have a null ``line``.
    """
    return deliveries.filter(nonempty(F.col("data"))).select(
        "*",
        local_day_label(F.col("delivered_at")).alias("archive_day"),
        F.when(one_json_value(F.col("data")), _one_line(F.col("data"))).alias("line"),
    )


def _line_key():
    return F.sha2("line", 256).alias("line_sha2")


def archive_batch(layout: IngestLayout):
    """``foreachBatch`` writer of the archive, idempotent per micro-batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Files and their lines follow arrival order, which the text itself does not hold.  The deliveries are
        # dealt out as they came, so that finding the ranges parses nothing, and each payload is parsed once.
        arrival = ["delivered_at", "message_id", "data"]
        rows = archive_rows(batch.repartitionByRange(*arrival)).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        rows = rows.sortWithinPartitions("archive_day", "epoch", *arrival).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = rows.filter("line is not null")
            (
                lines.select("line", "archive_day", "epoch").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("archive_day", "epoch")
                .text(layout.archive)
            )
            index = lines.select("message_id", "delivered_at", _line_key(), "archive_day", "epoch")
            replace_partitions(index, layout.archive_index, ["archive_day", "epoch"])
            bad = rows.filter("line is null").select(*batch.columns, "epoch")
            replace_partitions(bad, layout.archive_corrupt, ["epoch"])
        finally:
            rows.unpersist()

    return write


def start_archive(stream: DataFrame, layout: IngestLayout, trigger: dict | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(archive_batch(layout)).option(
        "checkpointLocation", layout.checkpoint("archive")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_archive(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Lines of the text archive with the message id and delivery time kept beside it.

    Equal lines of a micro-batch are interchangeable, so each delivery finds
    its line by digest among the distinct ones.
    """
    lines = spark.read.schema(_ARCHIVE_SCHEMA).text(layout.archive)
    distinct = lines.groupBy("archive_day", "epoch", _line_key()).agg(F.first("line").alias("line"))
    index = read_partitioned(spark, layout.archive_index, _INDEX_SCHEMA)
    return index.join(distinct, ["archive_day", "epoch", "line_sha2"]).select(
        "archive_day", "message_id", "delivered_at", "line"
    )


# --- load query ----------------------------------------------------------

def _mark_done(spark: SparkSession, layout: IngestLayout, step: str) -> None:
    spark.range(1, numPartitions=1).write.mode("overwrite").parquet(f"{layout.done}/step={step}")


def _is_done(spark: SparkSession, layout: IngestLayout, step: str) -> bool:
    return _try_read(spark, f"{layout.done}/step={step}", "id bigint") is not None


def _done_steps(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    steps = _try_read(spark, layout.done, "id bigint, step string")
    return spark.range(0).select(F.col("id").cast("string").alias("step")) if steps is None else steps.select("step")


def _loaded_before(spark: SparkSession, layout: IngestLayout, epoch: int) -> DataFrame:
    """Readings of each interval that were loaded before micro-batch ``epoch``."""
    counts = spark.range(0).select(F.col("id").alias("interval"), F.col("id").alias("n"))
    for segment in (f"m{epoch - 1}", f"d{epoch - 1}"):
        if _is_done(spark, layout, segment):
            counts = counts.union(read_partitioned(spark, f"{layout.counts}/{segment}", _COUNTS_SCHEMA))
    return counts.groupBy("interval").agg(F.sum("n").alias("n"))


def load_readings(spark: SparkSession, rows: DataFrame, layout: IngestLayout, segment: str, epoch: int) -> None:
    """Cut ``rows`` (whole intervals, or a drained remainder) into batches, judge each and write it once.

    ``segment`` names the micro-batch or drain that loads them; loading it
    again replaces what it wrote.  A late delivery for an interval that is
    already loaded adds to that interval: its size cut goes on from the
    readings loaded before.
    """
    before = _loaded_before(spark, layout, epoch)
    if rows.take(1):
        ranked = interval_rank(rows, DELIVERY_ORDER, before)
        chunk = F.floor(F.col("rank") / layout.batch_readings).cast("string")
        batch_id = F.concat_ws("-", F.col("interval").cast("string"), chunk, F.lit(segment))
        judged = judge(ranked.withColumn("batch_id", batch_id), ["batch_id"], ["rank"], small_batches=True).select(
            "message_id", "delivered_at", "tstamp", "latitude", "longitude", "speed", "trip_id", "violations", "batch_id",
            F.when(F.size("violations") == 0, "loaded").otherwise("rejected").alias("outcome"),
        )
        judged.write.mode("overwrite").partitionBy("outcome").parquet(f"{layout.judged}/segment={segment}")
    counts = rows.groupBy("interval").agg(F.count(F.lit(1)).alias("n"))
    if segment.startswith("m"):
        # A micro-batch keeps the totals, so that the next needs no older counts.
        counts = counts.union(before).groupBy("interval").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{layout.counts}/{segment}")
    _mark_done(spark, layout, segment)


def first_deliveries(spark: SparkSession, batch: DataFrame, layout: IngestLayout, epoch: int) -> DataFrame:
    """The earliest delivery of each message of a micro-batch that no earlier micro-batch has seen.

    Deliveries equal in ``message_id`` and ``data`` are one message.  Messages
    are remembered by the UTC day of their first delivery, and only the days
    that still count are read.
    """
    first = batch.groupBy("message_id", "data").agg(
        F.min_by("publish_time", "delivered_at").alias("publish_time"), F.min("delivered_at").alias("delivered_at")
    )
    first = first.select(*batch.columns, F.xxhash64("data").alias("text_hash"))
    seen = _try_read(spark, layout.seen, _SEEN_SCHEMA)
    day = flush_interval(F.col("delivered_at"), 86_400)
    if seen is not None:
        oldest = batch.agg(F.min(day)).first()[0]
        known = seen.filter((F.col("epoch") < epoch) & (F.col("day") >= (oldest or 0) - layout.once_in_days - 1)).alias("k")
        new = first.alias("f")
        same = (F.col("f.message_id") == F.col("k.message_id")) & (F.col("f.text_hash") == F.col("k.text_hash"))
        recent = F.col("f.delivered_at") <= F.col("k.first_at") + F.expr(f"interval {layout.once_in_days} days")
        first = new.join(known, same & recent, "left_anti")
    noted = first.select("message_id", "text_hash", F.col("delivered_at").alias("first_at"), day.alias("day"))
    replace_partitions(noted.withColumn("epoch", F.lit(epoch).cast("bigint")), layout.seen, ["day", "epoch"])
    return first.drop("text_hash")


def load_batch(spark: SparkSession, layout: IngestLayout):
    """``foreachBatch`` handler of the load query."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        interval = flush_interval(F.col("delivered_at"), layout.flush_seconds)
        counts = batch.agg(
            F.count(F.lit(1)).alias("received"), F.count_if(nonempty(F.col("data"))).alias("nonempty"),
            F.max(interval).alias("newest"),
        ).first()
        earlier = _try_read(spark, f"{layout.received}/epoch={epoch_id - 1}", _RECEIVED_SCHEMA)
        reached = [x for x in (counts.newest, earlier and earlier.first().newest) if x is not None]
        newest = max(reached, default=None)
        total = spark.range(1, numPartitions=1).select(
            F.lit(counts.received).cast("bigint").alias("received"), F.lit(counts.nonempty).cast("bigint").alias("nonempty"),
            F.lit(newest).cast("bigint").alias("newest"),
        )
        total.write.mode("overwrite").parquet(f"{layout.received}/epoch={epoch_id}")

        tie = F.lit(None).cast("string")
        if layout.once_in_days is not None:
            batch, tie = first_deliveries(spark, batch, layout, epoch_id), F.col("data")
        rows = readings_and_corrupt(batch.withColumn("tie", tie), ("message_id", "delivered_at", "tie"))
        rows = rows.withColumn("interval", interval)
        if earlier is not None and not _is_done(spark, layout, f"d{epoch_id - 1}"):
            rows = rows.unionByName(_waiting(spark, layout, epoch_id - 1), allowMissingColumns=True)
        path = f"{layout.readings}/epoch={epoch_id}"
        waiting = F.when(F.col("data").isNull(), F.col("interval") == F.lit(newest))
        rows.withColumn("waiting", waiting).write.mode("overwrite").partitionBy("waiting").parquet(path)
        noted = read_partitioned(spark, path, _NOTED_SCHEMA)
        corrupt = noted.filter("waiting is null and data is not null").select(*batch.columns)
        corrupt.write.mode("overwrite").parquet(f"{layout.corrupt}/epoch={epoch_id}")
        _mark_done(spark, layout, f"r{epoch_id}")
        complete = noted.filter("not waiting").drop("waiting", "publish_time", "data")
        load_readings(spark, complete, layout, f"m{epoch_id}", epoch_id)

    return handle


def _waiting(spark: SparkSession, layout: IngestLayout, epoch: int) -> DataFrame:
    """Readings that a micro-batch has left for the next one."""
    noted = read_partitioned(spark, f"{layout.readings}/epoch={epoch}", _WAITING_SCHEMA + ", waiting boolean")
    return noted.filter("waiting").drop("waiting")


def start_load(spark: SparkSession, stream: DataFrame, layout: IngestLayout,
               trigger: dict | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(load_batch(spark, layout)).option(
        "checkpointLocation", layout.checkpoint("load")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def drain(spark: SparkSession, layout: IngestLayout) -> None:
    """Load the readings still waiting as a batch of their own; safe to repeat, also after the stream was killed."""
    noted = _done_steps(spark, layout).filter(F.col("step").startswith("r"))
    epoch = noted.agg(F.max(F.substring("step", 2, 20).cast("bigint"))).first()[0]
    if epoch is not None and not _is_done(spark, layout, f"d{epoch}"):
        load_readings(spark, _waiting(spark, layout, epoch), layout, f"d{epoch}", epoch)


def stop_gracefully(query: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Stop between micro-batches, never in the middle of one."""
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(poll_seconds)
    query.stop()


def run_ingest(spark: SparkSession, source: str, layout: IngestLayout, trigger: dict | None = None,
               max_files_per_trigger: int | None = None, archive: bool = True) -> IngestLayout:
    """Run archive and load over what ``source`` holds now, then drain what is pending."""
    queries = []
    if archive:
        queries.append(start_archive(delivery_stream(spark, source, max_files_per_trigger), layout, trigger))
    queries.append(start_load(spark, delivery_stream(spark, source, max_files_per_trigger), layout, trigger))
    for q in queries:
        q.awaitTermination()
    drain(spark, layout)
    return layout


def read_judged(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Every reading loaded or rejected so far, with ``outcome`` and the rules it violates."""
    judged = _try_read(spark, layout.judged, _JUDGED_SCHEMA)
    if judged is None:
        return spark.createDataFrame([], _JUDGED_SCHEMA)
    # A segment whose load was cut short is left out until it is loaded again.
    return judged.join(_done_steps(spark, layout), F.col("segment") == F.col("step"), "left_semi")


def read_loaded(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Rows loaded so far: message_id, delivered_at, tstamp, latitude, longitude, speed, trip_id."""
    loaded = read_judged(spark, layout).filter(F.col("outcome") == "loaded")
    return loaded.drop("violations", "batch_id", "segment", "outcome")


def read_received(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Running totals of deliveries received and non-empty ones."""
    counts = read_partitioned(spark, layout.received, _RECEIVED_SCHEMA)
    return counts.agg(F.sum("received").alias("received"), F.sum("nonempty").alias("nonempty"))
