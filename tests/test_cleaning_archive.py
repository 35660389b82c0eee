"""The archive cleaning plan against the plain-Python model, row by row."""

from __future__ import annotations

import math

import pytest

from crumbtrail.plans import archive_jobs
from crumbtrail.plans.cleaning import judge
from crumbtrail.session import fresh_folder
from crumbtrail.sources.archive import ARCHIVE_BATCH, ARCHIVE_ORDER, archive_readings, corrupt_lines, read_archive_table
from tests import brute


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_judged_archive_matches_model(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/archive_lines.parquet"
    lines = read_archive_table(spark, path)
    raw = [tuple(r) for r in lines.collect()]
    expected, expected_corrupt = brute.judge_archive(raw)

    judged = judge(archive_readings(lines), ARCHIVE_BATCH, ARCHIVE_ORDER)
    got = {(r["archive_day"], r["line_no"]): r.asDict() for r in judged.collect()}
    assert len(got) == len(expected)
    cols = ["vehicle_id", "trip_id", "opd_date", "act_time", "meters", "latitude", "longitude", "satellites",
            "hdop", "tstamp", "trip_pos", "prev_tstamp", "prev_meters", "delta_meters", "delta_seconds",
            "raw_speed", "speed", "violations"]
    for row in expected:
        mine = got[(row["archive_day"], row["line_no"])]
        for c in cols:
            assert _same(mine[c], row[c]), (row["archive_day"], row["line_no"], c, mine[c], row[c])

    corrupt = sorted(tuple(r) for r in corrupt_lines(lines).collect())
    assert corrupt == sorted(expected_corrupt)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_observed_while_writing_equal_the_summary(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    (row,) = archive_jobs.load_counts_observed(spark, tables).collect()
    days = archive_jobs.load_summary(spark, tables).collect()
    assert row.asDict() == {name: sum(day[name] for day in days) for name in ("lines", "corrupt", "readings", "rejected", "loaded")}
    assert row.loaded and row.rejected


def test_observed_load_writes_what_it_counts(spark):
    """Made-up lines: one reading, one that lacks its place, a broken and a blank line."""
    good = (
        '{"VEHICLE_ID":1,"EVENT_NO_TRIP":2,"OPD_DATE":"02MAR2026:00:00:00","ACT_TIME":%d,"METERS":5,'
        '"GPS_LATITUDE":%s,"GPS_LONGITUDE":-122.5,"GPS_SATELLITES":9,"GPS_HDOP":1}'
    )
    rows = [("20260303", 1, good % (100, "45.5")), ("20260303", 2, good % (105, "null")), ("20260303", 3, "{"), ("20260303", 4, " ")]
    schema = "archive_day string, line_no bigint, line string"
    root = fresh_folder(spark, "observed")
    counts = archive_jobs.observed_load(spark.createDataFrame(rows, schema), f"{root}/judged", f"{root}/corrupt")
    assert counts == {"lines": 3, "corrupt": 1, "readings": 2, "rejected": 1, "loaded": 1}
    judged = spark.read.parquet(f"{root}/judged").groupBy("outcome").count().collect()
    assert {tuple(r) for r in judged} == {("loaded", 1), ("rejected", 1)}
    assert [r.line for r in spark.read.parquet(f"{root}/corrupt").collect()] == ["{"]
    counts = archive_jobs.observed_load(spark.createDataFrame([], schema), f"{root}/none", f"{root}/none_corrupt")
    assert counts == dict.fromkeys(["lines", "corrupt", "readings", "rejected", "loaded"], 0)
