"""Trip, vehicle, delivery and street reports, and reloads, against plain Python and SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from zoneinfo import ZoneInfo

import duckdb
import pytest
from pyspark.sql import functions as F

from crumbtrail.functions.clock import local_time_label
from crumbtrail.plans import fleet_reports, rebuild_jobs
from tests import brute
from tests.test_deliveries import _bag, _deliveries

FOLDERS = ["odd", "sf0.001"]
LOCAL = ZoneInfo("America/Los_Angeles")


def _day(row):
    opd = brute.parse_opd(row["opd_date"])
    return opd and opd.date()


def _lines(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/archive_lines.parquet")
    return [tuple(r) for r in df.select("archive_day", "line_no", "line").collect()]


def _check(got, expected):
    columns = list(got.columns)
    rows = [r.asDict() for r in got.collect()]
    assert _bag(rows, columns) == _bag([dict(zip(columns, e, strict=True)) for e in expected], columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trip_summary_and_vehicle_quality(spark, data_dir, folder):
    judged, _corrupt = brute.judge_archive(_lines(spark, data_dir, folder))
    trips, vehicles = defaultdict(list), defaultdict(list)
    for r in judged:
        vehicles[r["vehicle_id"], _day(r)].append(r["violations"])
        if not r["violations"]:
            trips[r["vehicle_id"], r["trip_id"], _day(r)].append(r)
    expected = []
    for key, rows in trips.items():
        meters = [r["meters"] for r in rows if r["meters"] is not None]
        times = [r["tstamp"] for r in rows if r["tstamp"] is not None]
        speeds = [r["speed"] for r in rows if r["speed"] is not None and r["speed"] >= 0]
        expected.append((
            *key, len(rows), max(meters) - min(meters) if meters else None,
            (max(times) - min(times)).total_seconds() if times else None,
            sum(speeds) / len(speeds) if speeds else None, max(speeds, default=None),
        ))
    _check(fleet_reports.trip_summary(spark, f"{data_dir}/{folder}"), expected)

    shares = [
        (*key, len(rows), sum(map(bool, rows)) / len(rows), *[sum(c in v for v in rows) / len(rows) for c in brute.CODES])
        for key, rows in vehicles.items()
    ]
    _check(fleet_reports.vehicle_day_quality(spark, f"{data_dir}/{folder}"), shares)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_delivery_report(spark, data_dir, folder):
    readings = brute.delivery_readings(_deliveries(spark, data_dir, folder))
    brute.assign_timed_batches(readings)
    late = defaultdict(list)
    for r in readings:
        utc = r["delivered_at"].astimezone(ZoneInfo("UTC"))
        arrived = utc.astimezone(LOCAL).replace(tzinfo=None)
        day = _day(r)
        if day is not None and day < arrived.date():
            at = brute.event_time(brute.parse_opd(r["opd_date"]), r["act_time"])
            late[r["batch_no"], arrived.date(), day].append(at and (arrived - at).total_seconds())
    expected = [
        (*key, (key[1] - key[2]).days, len(rows), max((x for x in rows if x is not None), default=None))
        for key, rows in late.items()
    ]
    _check(fleet_reports.late_delivery_report(spark, f"{data_dir}/{folder}"), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_speed_grid_matches_reference_sql(spark, data_dir, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW breadcrumb AS SELECT * FROM read_parquet('{data_dir}/{folder}/breadcrumb.parquet')")
    expected = con.execute(fleet_reports.SPEED_GRID_SQL).fetchall()
    assert expected
    _check(fleet_reports.speed_grid(spark, f"{data_dir}/{folder}"), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_replay_loads_what_the_stream_archived(spark, data_dir, folder):
    deliveries = sorted(_deliveries(spark, data_dir, folder), key=lambda r: (r[2], r[0], r[3] or ""))
    lines = [
        (r[2].astimezone(ZoneInfo("UTC")).astimezone(LOCAL).strftime("%Y%m%d"), i, r[3])
        for i, r in enumerate(deliveries) if r[3]
    ]
    judged, _corrupt = brute.judge_archive(lines)
    columns = ["archive_day", "tstamp", "latitude", "longitude", "speed", "trip_id"]
    got = [r.asDict() for r in rebuild_jobs.archive_replay(spark, f"{data_dir}/{folder}").collect()]
    assert _bag(got, columns) == _bag([r for r in judged if not r["violations"]], columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_days_are_rebuilt_from_all_archive_days(spark, data_dir, folder):
    first = {}
    for day, no, line in sorted(set(_lines(spark, data_dir, folder))):
        kind, obj = brute.classify(line)
        row = brute.typed(obj) if kind == "reading" else {}
        if row and _day(row):
            copy = (brute.parse_opd(row["opd_date"]), *[v for k, v in row.items() if k != "opd_date"])
            first.setdefault(copy, {"archive_day": day, "line_no": no, "seq": (day, no), "service_day": _day(row), **row})
    judged = brute.judge_by(list(first.values()), lambda r: r["service_day"])
    got = rebuild_jobs.service_day_rebuild(spark, f"{data_dir}/{folder}")
    assert _bag([r.asDict() for r in got.collect()], got.columns) == _bag(
        [r for r in judged if not r["violations"]], got.columns
    )


def test_local_time_does_not_depend_on_the_session_zone(spark):
    # The hour that London's clocks repeat in autumn.
    instants = [int(datetime(2026, 10, 25, hour, 30, tzinfo=ZoneInfo("UTC")).timestamp()) for hour in (0, 1)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([(s,) for s in instants], "s bigint")
        labels = Counter(r[0] for r in df.select(local_time_label(F.timestamp_seconds("s"))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert labels == Counter(["20261024_173000", "20261024_183000"])
