"""Delivery decoding and delivery batches against the plain-Python model."""

from __future__ import annotations

import math
from collections import Counter
from zoneinfo import ZoneInfo

import pytest

from crumbtrail.operators.sequence import size_batches, timed_batches
from crumbtrail.plans import message_jobs
from tests import brute


def _deliveries(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/bus_messages.parquet")
    return [tuple(r) for r in df.select("message_id", "publish_time", "delivered_at", "data").collect()]


def _canon(v):
    if isinstance(v, float):
        return "inf" if v == math.inf else "-inf" if v == -math.inf else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows, cols):
    return Counter(tuple(_canon(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_timed_batches_and_batch_cleaning(spark, data_dir, folder):
    readings = brute.delivery_readings(_deliveries(spark, data_dir, folder))
    brute.assign_timed_batches(readings)
    expected = brute.judge_by(readings, lambda r: r["batch_no"])

    tables = f"{data_dir}/{folder}"
    batches = [r.asDict() for r in message_jobs.stream_timed_batches(spark, tables).collect()]
    assert _bag(batches, ["message_id", "delivered_at", "batch_no"]) == _bag(
        expected, ["message_id", "delivered_at", "batch_no"]
    )
    cols = ["message_id", "delivered_at", "batch_no", "violations", "speed", "tstamp"]
    got = [r.asDict() for r in message_jobs.stream_batch_clean(spark, tables).collect()]
    assert _bag(got, cols) == _bag(expected, cols)


def test_size_batches(spark, odd_dir):
    readings = brute.delivery_readings(_deliveries(spark, odd_dir.rsplit("/", 1)[0], "odd"))
    expected = Counter((r["message_id"], r["delivered_at"], r["seq"] // 10_000 + 1) for r in readings)
    got = Counter(tuple(r) for r in message_jobs.stream_size_batches(spark, odd_dir).collect())
    assert got == expected
    indexed = message_jobs.indexed_readings(message_jobs.deliveries_of(spark, odd_dir))
    cut = Counter(row.batch_no for row in size_batches(indexed, size=100).select("batch_no").collect())
    assert [cut.pop(n) for n in range(1, len(cut))] == [100] * (len(readings) // 100) and set(cut.values()) == {len(readings) % 100}
    batches = timed_batches(indexed, "delivered_at", size=20).groupBy("interval", "batch_no").count().collect()
    sizes = Counter(brute._micros(r["delivered_at"]) // brute.FLUSH_MICROS for r in readings)
    assert max(sizes.values()) > 20
    for interval, size in sizes.items():
        found = sorted((row.batch_no, row["count"]) for row in batches if row.interval == interval)
        assert [n for _, n in found] == [20] * (size // 20) + [size % 20] * (size % 20 > 0)


@pytest.mark.parametrize("folder", ["odd"])
def test_reconcile_lists_exactly_the_differences(spark, data_dir, folder):
    readings = brute.delivery_readings(_deliveries(spark, data_dir, folder))
    brute.assign_timed_batches(readings)
    streamed = {r["seq"]: r for r in brute.judge_by(readings, lambda r: r["batch_no"])}
    whole = {r["seq"]: r for r in brute.judge_batch(readings)}
    expected = []
    for seq, s in streamed.items():
        w = whole[seq]
        if (not s["violations"]) != (not w["violations"]) or s["violations"] != w["violations"] or _canon(
            s["speed"]
        ) != _canon(w["speed"]):
            expected.append({"message_id": s["message_id"], "delivered_at": s["delivered_at"],
                             "kept_stream": not s["violations"], "kept_backfill": not w["violations"],
                             "speed_stream": s["speed"], "speed_backfill": w["speed"]})
    got = [r.asDict() for r in message_jobs.stream_backfill_reconcile(spark, f"{data_dir}/{folder}").collect()]
    cols = ["message_id", "delivered_at", "kept_stream", "kept_backfill", "speed_stream", "speed_backfill"]
    assert _bag(got, cols) == _bag(expected, cols)
    assert expected


def test_decode_labels_and_counts(spark, odd_dir):
    rows = _deliveries(spark, odd_dir.rsplit("/", 1)[0], "odd")
    readings = brute.delivery_readings(rows)
    cols = ["message_id", "delivered_at", "vehicle_id", "trip_id", "opd_date", "act_time", "meters",
            "latitude", "longitude", "satellites", "hdop"]
    got = [r.asDict() for r in message_jobs.message_decode(spark, odd_dir).collect()]
    assert _bag(got, cols) == _bag(readings, cols)

    la = ZoneInfo("America/Los_Angeles")
    expected = Counter(
        (m, d, d.astimezone(la).strftime("%Y%m%d"), d.astimezone(la).strftime("%Y%m%d_%H%M%S"))
        for m, _p, d, _data in rows
    )
    got_labels = Counter(tuple(r) for r in message_jobs.ingest_labels(spark, odd_dir).collect())
    assert got_labels == expected

    counts = message_jobs.received_count(spark, odd_dir).collect()[0]
    assert counts["received"] == len(rows)
    assert counts["nonempty"] == sum(1 for *_x, data in rows if len(data) > 0)
    kept = message_jobs.drop_empty_payloads_job(spark, odd_dir).count()
    assert kept == counts["nonempty"]
