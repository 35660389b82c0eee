"""Speed sketches against exact ranks, and differing parts against plain multisets."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from crumbtrail.operators.differences import differing_parts
from crumbtrail.plans import archive_jobs, rebuild_jobs, speed_sketches
from crumbtrail.plans.cleaning import BREADCRUMB_COLUMNS, kept
from crumbtrail.session import fresh_folder

FACT = "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id bigint"


def _in_rank(speeds: list[float], share: float, found: float) -> bool:
    """Whether ``found`` is one of the speeds and its rank is near ``share``."""
    below, upto = sum(s < found for s in speeds), sum(s <= found for s in speeds)
    error = speed_sketches.RANK_ERROR * 1.5 * len(speeds) if len(speeds) > speed_sketches.SKETCH_SIZE else 0
    return found in speeds and below - error <= share * len(speeds) <= upto + error


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_speed_quantiles_have_the_ranks_of_exact_ones(spark, data_dir, folder):
    cells = defaultdict(list)
    rows = {tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/breadcrumb.parquet").select(*BREADCRUMB_COLUMNS).collect()}
    for at, lat, lon, speed, _trip in rows:
        if None not in (at, lat, lon, speed) and 0 <= speed < float("inf"):
            cells[round(lat * 1e6) // 1000, round(lon * 1e6) // 1000, at.hour].append(speed)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in speed_sketches.speed_quantiles(spark, f"{data_dir}/{folder}").collect()}
    assert cells and got.keys() == cells.keys()
    for cell, (readings, median, fast) in got.items():
        assert readings == len(cells[cell])
        assert _in_rank(cells[cell], 0.5, median) and _in_rank(cells[cell], 0.85, fast)


def test_any_range_of_days_is_answered_and_a_day_loaded_again_counts_once(spark):
    start = datetime(2026, 3, 1, 8)
    speeds = {day: [(i * 7919 + day * 31) % 4000 / 100 + day for i in range(3000)] for day in range(4)}
    rows = [
        (start + timedelta(days=day, seconds=i), 45.5, -122.5, speed, i)
        for day, all_speeds in speeds.items() for i, speed in enumerate(all_speeds)
    ]
    rows += [(start, 45.5, -122.5, float("-inf"), 1), (start, 45.5, -122.5, None, 1), (None, 45.5, -122.5, 3.0, 1), rows[0]]
    folder = fresh_folder(spark, "sketches")
    fact = spark.createDataFrame(rows, FACT)
    speed_sketches.write_speed_sketches(fact, folder)
    speed_sketches.write_speed_sketches(fact.filter("day(tstamp) = 2"), folder)
    for first, last in ((0, 3), (1, 2), (2, 2)):
        (row,) = speed_sketches.speeds_between(
            spark, folder, date(2026, 3, 1 + first), date(2026, 3, 1 + last), shares=[0.1, 0.5]
        ).collect()
        inside = [s for day in range(first, last + 1) for s in speeds[day]]
        assert row.readings == len(inside)
        assert all(_in_rank(inside, share, found) for share, found in zip([0.1, 0.5], row.speeds, strict=True))
    assert speed_sketches.speeds_between(spark, folder, first=date(2026, 4, 1)).count() == 0
    speed_sketches.write_speed_sketches(fact.limit(0), folder)
    assert speed_sketches.speeds_between(spark, folder).count() == 1


def test_only_parts_that_differ_are_found(spark):
    schema = "day int, hour int, a string, b string"
    same = [(1, h, "x", None) for h in range(3)] + [(None, None, None, None)]
    first = same + [(2, 0, "x", "y"), (2, 1, "x", "x"), (2, 1, "x", "x"), (3, 0, None, "z"), (None, 5, "q", "q")]
    # Two copies of another row, a value in the other column, a row only here.
    second = same[::-1] + [(2, 0, "x", "y"), (2, 1, "w", "w"), (2, 1, "w", "w"), (3, 0, "z", None), (4, 0, "n", "n")]

    def table(rows):
        return spark.createDataFrame(rows, schema)

    found = differing_parts(table(first), table(second), ["day", "hour"], ["a", "b"])
    assert {tuple(r) for r in found.collect()} == {(2, 1, 2, 2), (3, 0, 1, 1), (None, 5, 1, 0), (4, 0, 0, 1)}
    assert differing_parts(table(first), table(first[::-1]), ["day", "hour"], ["a", "b"]).count() == 0
    assert differing_parts(table([]), table([]), ["day"], ["a"]).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_replay_difference_equals_a_comparison_of_all_rows(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"

    def parts(rows):
        groups = defaultdict(Counter)
        for r in rows.select("vehicle_id", *BREADCRUMB_COLUMNS).collect():
            groups[r.tstamp and r.tstamp.date(), r.tstamp and r.tstamp.hour, r.vehicle_id][tuple(map(str, r))] += 1
        return groups

    daily = parts(kept(archive_jobs.judged_of(spark, tables)))
    rebuilt = parts(rebuild_jobs.service_day_rebuild(spark, tables))
    expected = {
        (*key, daily[key].total(), rebuilt[key].total()) for key in {*daily, *rebuilt} if daily[key] != rebuilt[key]
    }
    assert {tuple(r) for r in rebuild_jobs.replay_difference(spark, tables).collect()} == expected
    assert expected
