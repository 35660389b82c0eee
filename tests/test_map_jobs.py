"""Standing areas, trip lines, quality shifts and recovered readings against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from crumbtrail.functions.readings import READING_COLUMNS
from crumbtrail.plans import fleet_reports, map_jobs, recorder_jobs
from tests import brute
from tests.test_deliveries import _bag


def _judged(spark, tables):
    rows = spark.read.parquet(f"{tables}/archive_lines.parquet").select("archive_day", "line_no", "line").distinct()
    return brute.judge_archive([tuple(r) for r in rows.collect()])[0]


def _cell(degrees):
    return math.floor(round(degrees * 1e6) / 1000)


def test_standing_spots(spark, odd_dir):
    cells = defaultdict(list)
    for r in _judged(spark, odd_dir):
        if not r["violations"] and r["speed"] is not None and r["speed"] >= 0:
            cells[_cell(r["latitude"]), _cell(r["longitude"])].append(r)
    standing = {c: [r for r in rows if r["speed"] < 1] for c, rows in cells.items()}
    standing = {c: rows for c, rows in standing.items() if len(rows) >= 2 and 4 * len(rows) >= len(cells[c])}
    expected, left = [], set(standing)
    while left:
        spot, reached = set(), [min(left)]
        first = reached[0]
        while reached:
            lat, lon = reached.pop()
            if (lat, lon) in left:
                left.remove((lat, lon))
                spot.add((lat, lon))
                reached += [(lat + a, lon + b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
        rows = [r for c in spot for r in standing[c]]
        trips = {(r["vehicle_id"], r["trip_id"]) for r in rows}
        mean = [sum(r[k] for r in rows) / len(rows) for k in ("latitude", "longitude")]
        expected.append((*first, len(spot), len(rows), len(trips), *(round(x, 8) for x in mean)))
    got = [(*row[:5], round(row[5], 8), round(row[6], 8)) for row in map_jobs.standing_spots(spark, odd_dir).collect()]
    assert sorted(got) == sorted(expected)
    assert any(row[2] > 1 for row in got)


def test_a_long_chain_of_links_is_one_group(spark):
    ids = spark.range(200)
    pairs = spark.range(149).selectExpr("id as a", "id + 1 as b")
    labels = dict(map_jobs.label_groups(ids, pairs.union(pairs.select("b", "a"))).collect())
    assert labels == {i: 0 if i < 150 else i for i in range(200)}


def _distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def test_every_point_lies_near_its_line(spark, small_dir):
    points, lines = defaultdict(set), defaultdict(list)
    for r in spark.read.parquet(f"{small_dir}/breadcrumb.parquet").collect():
        if math.isfinite(r.latitude) and math.isfinite(r.longitude):
            points[r.trip_id].add((r.tstamp, r.latitude, r.longitude))
    for r in map_jobs.route_shapes(spark, small_dir).orderBy("trip_id", "point_no").collect():
        lines[r.trip_id].append((r.tstamp, r.latitude, r.longitude))
        assert r.point_no == len(lines[r.trip_id])
    assert set(lines) == set(points)
    plane = lambda p: (p[2] * 78_000, p[1] * 111_000)
    for trip, seen in points.items():
        line, seen = lines[trip], sorted(seen)
        assert (line[0], line[-1]) == (seen[0], seen[-1]) and set(line) <= set(seen)
        place = 0
        for p in seen:
            while place + 2 < len(line) and p > line[place + 1]:
                place += 1
            assert _distance(plane(p), plane(line[place]), plane(line[min(place + 1, len(line) - 1)])) <= 20.000001
    assert sum(map(len, lines.values())) < sum(map(len, points.values()))


def test_the_farthest_point_is_kept_first():
    x, y = np.array([0.0, 10, 20, 30, 40]), np.array([0.0, 30, 30, 0, 0])
    # The first two inner points are equally far off; with the earlier one kept, the others lie near the line.
    assert map_jobs.kept_points(x, y, 20).tolist() == [True, True, False, False, True]
    assert map_jobs.kept_points(x[:1], y[:1], 20).tolist() == [True]
    assert map_jobs.kept_points(np.zeros(3), np.array([0.0, 21, 0]), 20).tolist() == [True, True, True]


def test_planted_shifts_are_dated(spark):
    # Made-up counts: a fault from the third day on, a steady vehicle, one without any rejects, one with a single day.
    shares = {1: [10, 12, 60, 55], 2: [10] * 4, 3: [0] * 4, 4: [50]}
    rows = [(v, date(2026, 3, 1 + d), 100, r) for v, days in shares.items() for d, r in enumerate(days)]
    days = spark.createDataFrame(rows, "vehicle_id long, service_day date, readings long, rejected long")
    found = {row.vehicle_id: row for row in fleet_reports.day_shifts(days).collect()}
    assert tuple(found[1])[1:] == (date(2026, 3, 3), 0.11, 0.575, True)
    assert tuple(found[2])[1:] == (date(2026, 3, 2), 0.1, 0.1, False)
    assert tuple(found[3])[1:] == (date(2026, 3, 2), 0.0, 0.0, False)
    assert set(found) == {1, 2, 3}


def test_quality_shifts_name_every_vehicle_with_two_days(spark, odd_dir):
    days = defaultdict(set)
    for r in _judged(spark, odd_dir):
        if r["vehicle_id"] is not None and r["opd"] is not None:
            days[r["vehicle_id"]].add(r["opd"].date())
    found = {row.vehicle_id: row.shift_day for row in fleet_reports.quality_shifts(spark, odd_dir).collect()}
    assert set(found) == {v for v, seen in days.items() if len(seen) > 1}
    assert all(found[v] in days[v] and found[v] > min(days[v]) for v in found)


@pytest.fixture(scope="module")
def two_feeds():
    """Made-up readings: delivered every minute with gaps, recorded every 7 seconds, over two hours of two vehicles."""
    def reading(vehicle, trip, second):
        return (vehicle, trip, "05MAR2026:00:00:00", float(second), 1.0, 45.5, -122.5, 9.0, 1.0)

    delivered = [reading(1, 100 + s // 4000, s) for s in range(3000, 10_000, 60) if not 5000 < s < 8000] * 2
    recorded = [(n, *reading(v, 7, s)) for n, (v, s) in enumerate((v, s) for v in (1, 2) for s in range(2900, 10_500, 7))]
    return delivered, recorded + [(n + 10_000, *rest) for n, *rest in recorded[:500]]


def test_missed_readings(spark, two_feeds):
    delivered, recorded = two_feeds
    types = "vehicle_id long, trip_id long, opd_date string, " + ", ".join(f"{c} double" for c in READING_COLUMNS[3:])
    got = recorder_jobs.missed_readings(
        spark.createDataFrame(recorded, "line_no long, " + types), spark.createDataFrame(delivered, types)
    )
    trips = {(r[0], r[3]): r[1] for r in delivered}
    expected = []
    for n, vehicle, trip, _, second, *_ in recorded[:-500]:
        times = [t for v, t in trips if v == vehicle]
        if any(abs(t - second) <= 10 for t in times):
            continue
        before, after = max((t for t in times if t <= second), default=None), min((t for t in times if t > second), default=None)
        inside = before and after and trips[vehicle, before] == trips[vehicle, after]
        at = lambda t: None if t is None else datetime(2026, 3, 5) + timedelta(seconds=t)
        trip_id = trips[vehicle, before] if inside else trip
        expected.append(dict(line_no=n, vehicle_id=vehicle, trip_id=trip_id, tstamp=at(second), prev_delivered=at(before), next_delivered=at(after)))
    columns = list(expected[0])
    assert _bag([r.asDict() for r in got.collect()], columns) == _bag(expected, columns)
    assert {r["trip_id"] for r in expected} > {7, 101}


def test_recorder_gap_fill_reads_both_feeds(spark, odd_dir):
    rows = recorder_jobs.recorder_gap_fill(spark, odd_dir).collect()
    assert len(rows) == len({r.line_no for r in rows}) == len({(r.vehicle_id, r.tstamp) for r in rows}) > 0
