"""Speeds and service runs kept in the stream's state, over one and over several micro-batches."""

from __future__ import annotations

from datetime import timedelta

from crumbtrail.plans import stream_jobs
from crumbtrail.streaming.ingest import delivery_stream
from crumbtrail.streaming.trips import read_runs, read_speeds, start_runs, start_speeds
from tests import brute
from tests.test_deliveries import _bag, _deliveries
from tests.test_streaming import _once, _split

SPEED_COLUMNS = ["message_id", "delivered_at", "vehicle_id", "trip_id", "tstamp", "speed"]
RUN_COLUMNS = ["vehicle_id", "run_start", "run_end", "readings", "trips"]


def _runs(readings):
    vehicles = {}
    for r in brute.judge_by(readings, lambda r: 0):
        if r["tstamp"] is not None and not {"V1", "V2", "V3", "V5", "V6"} & set(r["violations"]):
            vehicles.setdefault(r["vehicle_id"], set()).add((r["tstamp"], r["trip_id"]))
    found = []
    for vehicle, seen in vehicles.items():
        run = []
        for at, trip in [*sorted(seen), (None, None)]:
            if run and (at is None or at - run[-1][0] >= timedelta(seconds=600)):
                times = {t for t, _ in run}
                found.append(dict(zip(RUN_COLUMNS, (vehicle, run[0][0], run[-1][0], len(times), len({x for _, x in run})))))
                run = []
            run.append((at, trip))
    return found


def test_the_whole_stream_at_once(spark, data_dir):
    rows = _deliveries(spark, data_dir, "odd")
    speeds = brute.judge_by(brute.delivery_readings(_once(rows)), lambda r: 0)
    got = [r.asDict() for r in stream_jobs.continuous_speed(spark, f"{data_dir}/odd").collect()]
    assert _bag(got, SPEED_COLUMNS) == _bag(speeds, SPEED_COLUMNS)
    got = [r.asDict() for r in stream_jobs.trip_sessions(spark, f"{data_dir}/odd").collect()]
    assert _bag(got, RUN_COLUMNS) == _bag(_runs(brute.delivery_readings(rows)), RUN_COLUMNS)


def test_cuts_stops_and_late_readings_leave_no_trace(spark, data_dir, tmp_path):
    rows = _deliveries(spark, data_dir, "sf0.001")
    source = f"{tmp_path}/topic/*/*.parquet"
    # The later half comes first, so that most readings are late.
    for part, path in reversed(list(_split(spark, data_dir, f"{tmp_path}/topic", 2))):
        part.write.parquet(path)
        start_speeds(delivery_stream(spark, source), f"{tmp_path}/speeds").awaitTermination()
        start_runs(delivery_stream(spark, source), f"{tmp_path}/runs").awaitTermination()
    got = [r.asDict() for r in read_speeds(spark, f"{tmp_path}/speeds").collect()]
    speeds = brute.judge_by(brute.delivery_readings(_once(rows)), lambda r: 0)
    assert _bag(got, SPEED_COLUMNS) == _bag(speeds, SPEED_COLUMNS)
    got = [r.asDict() for r in read_runs(spark, f"{tmp_path}/runs").collect()]
    assert _bag(got, RUN_COLUMNS) == _bag(_runs(brute.delivery_readings(rows)), RUN_COLUMNS)
