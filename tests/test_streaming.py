"""Streaming ingest and archive against the plain-Python model."""

from __future__ import annotations

import json
import time
from collections import Counter
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import StreamingQueryException

from crumbtrail.plans import stream_jobs
from crumbtrail.sources.archive import read_text_archive
from crumbtrail.sources.messages import DELIVERY_SCHEMA
from crumbtrail.streaming import ingest
from crumbtrail.streaming.ingest import (
    IngestLayout,
    delivery_stream,
    drain,
    read_archive,
    read_judged,
    read_loaded,
    run_ingest,
    start_archive,
    start_load,
    stop_gracefully,
)
from crumbtrail.streaming.positions import read_positions, start_positions
from tests import brute
from tests.test_deliveries import _bag, _deliveries


def test_stream_ingest_loads_each_batch_alone(spark, data_dir):
    rows = _deliveries(spark, data_dir, "odd")
    readings = brute.delivery_readings(rows)
    brute.assign_timed_batches(readings)
    judged = brute.judge_by(readings, lambda r: r["batch_no"])
    expected = [r for r in judged if not r["violations"]]
    cols = ["message_id", "delivered_at", "tstamp", "latitude", "longitude", "speed", "trip_id"]
    got = [r.asDict() for r in stream_jobs.stream_ingest(spark, f"{data_dir}/odd").collect()]
    assert _bag(got, cols) == _bag(expected, cols)


def _json_value(text: str) -> bool:
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def test_archive_sink_keeps_every_json_payload(spark, data_dir):
    rows = _deliveries(spark, data_dir, "odd")
    la = ZoneInfo("America/Los_Angeles")
    expected = Counter(
        (d.astimezone(la).strftime("%Y%m%d"), m, d, json.dumps(json.loads(data), sort_keys=True))
        for m, _p, d, data in rows
        if len(data) > 0 and _json_value(data)
    )
    got = Counter(
        (r["archive_day"], r["message_id"], r["delivered_at"], json.dumps(json.loads(r["line"]), sort_keys=True))
        for r in stream_jobs.archive_sink(spark, f"{data_dir}/odd").collect()
    )
    assert got == expected
    assert all("\n" not in k[3] for k in got)


def test_message_source_passes_rows_unchanged(spark, data_dir):
    rows = Counter(_deliveries(spark, data_dir, "sf0.001"))
    got = Counter(tuple(r) for r in stream_jobs.message_source(spark, f"{data_dir}/sf0.001").collect())
    assert got == rows


def test_archive_lines_come_from_the_text(spark, small_dir, tmp_path):
    layout = IngestLayout(str(tmp_path))
    start_archive(delivery_stream(spark, stream_jobs.stream_source(small_dir)), layout).awaitTermination()
    text = Counter((r["archive_day"], r["line"]) for r in read_text_archive(spark, layout.archive).collect())
    assert text == Counter((r["archive_day"], r["line"]) for r in read_archive(spark, layout).collect())


def _split(spark, data_dir, folder, parts, tables="sf0.001"):
    """Deliveries of a table, in arrival order, in files of their own."""
    rows = sorted(_deliveries(spark, data_dir, tables), key=lambda r: (r[2], r[0]))
    size = -(-len(rows) // parts)
    for n in range(parts):
        yield spark.createDataFrame(rows[n * size : (n + 1) * size], DELIVERY_SCHEMA).coalesce(1), f"{folder}/{n}"


def test_a_stream_stopped_midway_loses_and_repeats_nothing(spark, data_dir, tmp_path):
    for part, path in _split(spark, data_dir, f"{tmp_path}/topic", 4):
        part.write.parquet(path)
    layout, source = IngestLayout(f"{tmp_path}/ingest"), f"{tmp_path}/topic/*/*.parquet"
    query = start_load(spark, delivery_stream(spark, source, 1), layout, {"processingTime": "0 seconds"})
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    stop_gracefully(query)
    drain(spark, layout)
    run_ingest(spark, source, layout, max_files_per_trigger=1, archive=False)
    done = read_judged(spark, layout).select("message_id", "delivered_at")
    expected = brute.delivery_readings(_deliveries(spark, data_dir, "sf0.001"))
    assert Counter(map(tuple, done.collect())) == Counter((r["message_id"], r["delivered_at"]) for r in expected)


@pytest.mark.parametrize("step", ["r1", "m1", "after m1"])
def test_a_stream_killed_inside_a_micro_batch_loads_each_delivery_once(spark, data_dir, tmp_path, monkeypatch, step):
    for part, path in _split(spark, data_dir, f"{tmp_path}/topic", 3):
        part.write.parquet(path)
    layout, source = IngestLayout(f"{tmp_path}/ingest"), f"{tmp_path}/topic/*/*.parquet"
    mark = ingest._mark_done

    def killed(session, place, name):
        if step.startswith("after"):
            mark(session, place, name)
        if name == step.removeprefix("after "):
            raise RuntimeError("killed for the test")
        if not step.startswith("after"):
            mark(session, place, name)

    monkeypatch.setattr(ingest, "_mark_done", killed)
    with pytest.raises(StreamingQueryException):
        start_load(spark, delivery_stream(spark, source, 1), layout).awaitTermination()
    monkeypatch.setattr(ingest, "_mark_done", mark)
    drain(spark, layout)
    drain(spark, layout)
    run_ingest(spark, source, layout, max_files_per_trigger=1, archive=False)
    done = read_judged(spark, layout).select("message_id", "delivered_at")
    expected = brute.delivery_readings(_deliveries(spark, data_dir, "sf0.001"))
    assert Counter(map(tuple, done.collect())) == Counter((r["message_id"], r["delivered_at"]) for r in expected)


def _once(rows):
    """The earliest delivery of each message."""
    first = {}
    for message_id, published, delivered, data in sorted(rows, key=lambda r: (r[2], r[0], r[3])):
        first.setdefault((message_id, data), (message_id, published, delivered, data))
    return list(first.values())


def test_redeliveries_change_nothing(spark, data_dir, tmp_path):
    rows = _deliveries(spark, data_dir, "odd")
    readings = brute.delivery_readings(_once(rows))
    brute.assign_timed_batches(readings)
    expected = [r for r in brute.judge_by(readings, lambda r: r["batch_no"]) if not r["violations"]]
    for part, path in _split(spark, data_dir, f"{tmp_path}/topic", 2, "odd"):
        part.write.parquet(path)
    layout = IngestLayout(f"{tmp_path}/ingest", once_in_days=7)
    run_ingest(spark, f"{tmp_path}/topic/*/*.parquet", layout, max_files_per_trigger=1, archive=False)
    cols = ["message_id", "delivered_at", "tstamp", "latitude", "longitude", "speed", "trip_id"]
    assert _bag([r.asDict() for r in read_loaded(spark, layout).collect()], cols) == _bag(expected, cols)


def test_messages_are_forgotten(spark, tmp_path):
    # Made-up deliveries of one message, whose second comes 6 days after the first and whose third 8 days after it.
    layout = IngestLayout(f"{tmp_path}/ingest", once_in_days=7)
    start = datetime(2026, 3, 1, 12)
    for epoch, (days, left) in enumerate([(0, 1), (6, 0), (8, 1)]):
        batch = spark.createDataFrame([(1, start, start + timedelta(days=days), "{}")] * 2, DELIVERY_SCHEMA)
        assert ingest.first_deliveries(spark, batch, layout, epoch).count() == left


def test_positions_outlast_a_restart(spark, data_dir, tmp_path):
    source = f"{tmp_path}/topic/*/*.parquet"
    # The newest deliveries come first, so the later ones must not replace them.
    for part, path in reversed(list(_split(spark, data_dir, f"{tmp_path}/topic", 2))):
        part.write.parquet(path)
        start_positions(delivery_stream(spark, source), f"{tmp_path}/fleet").awaitTermination()
    readings = brute.judge_by(brute.delivery_readings(_deliveries(spark, data_dir, "sf0.001")), lambda r: 0)
    best = {}
    for r in readings:
        if r["tstamp"] is None or {"V1", "V2", "V3", "V5", "V6"} & set(r["violations"]):
            continue
        rank = (r["tstamp"], -r["delivered_at"].timestamp(), -r["message_id"])
        best[r["vehicle_id"]] = max(best.get(r["vehicle_id"], (rank, r)), (rank, r), key=lambda x: x[0])
    cols = ["vehicle_id", "trip_id", "tstamp", "latitude", "longitude", "delivered_at"]
    got = [r.asDict() for r in read_positions(spark, f"{tmp_path}/fleet").collect()]
    assert _bag(got, cols) == _bag([r for _rank, r in best.values()], cols)
    assert got
