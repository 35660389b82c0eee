"""Names, types and values of every job that returns columns of the archive's readings."""

from __future__ import annotations

import math

import pytest

from crumbtrail.plans import archive_jobs as A
from tests import brute

KEY = {"archive_day": "string", "line_no": "bigint"}
NUMBERS = dict.fromkeys(("act_time", "meters", "latitude", "longitude", "satellites", "hdop"), "double")
IDS = {"vehicle_id": "bigint", "trip_id": "bigint"}
TIME = "timestamp_ntz"

DERIVED = {
    A.archive_scan: IDS | {"opd_date": "string"} | NUMBERS,
    A.coerce_numeric: NUMBERS,
    A.parse_opd_date_job: {"opd": TIME},
    A.event_timestamp_job: {"tstamp": TIME},
    A.trip_order: {"trip_pos": "int"},
    A.trip_lag: {"prev_meters": "double", "prev_tstamp": TIME},
    A.trip_deltas: {"delta_meters": "double", "delta_seconds": "double"},
    A.trip_speed: {"raw_speed": "double"},
    A.speed_backfill: {"speed": "double"},
    A.transform_breadcrumbs: {
        "opd_date": "string", "act_time": "double", "tstamp": TIME, "trip_pos": "int", "prev_tstamp": TIME,
        "prev_meters": "double", "delta_seconds": "double", "delta_meters": "double", "speed": "double",
    },
    A.violation_union: {"violations": "array<string>"},
}
KEPT = {
    A.clean_breadcrumbs: IDS | {"tstamp": TIME, "latitude": "double", "longitude": "double", "speed": "double"},
    A.drop_invalid: {},
}
RULES = {
    A.rule_required: "V1", A.rule_latitude: "V2", A.rule_longitude: "V3", A.rule_meters: "V4", A.rule_satellites: "V5",
    A.rule_act_time: "V6", A.rule_speed: "V7", A.rule_hdop: "V8", A.rule_unique: "V9", A.rule_monotonic: "V10",
}


# Made up for these tests: a reading after the end of its service day, which the small tables lack.
LATE = (
    '{"VEHICLE_ID":7,"EVENT_NO_TRIP":8,"OPD_DATE":"03MAR2026:00:00:00","ACT_TIME":86401,"METERS":5,'
    '"GPS_LATITUDE":45.5,"GPS_LONGITUDE":-122.5,"GPS_SATELLITES":9,"GPS_HDOP":1}'
)


@pytest.fixture(scope="module")
def tables(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = spark.read.parquet(f"{odd_dir}/archive_lines.parquet")
    late = spark.createDataFrame([("20260304", 1 << 40, LATE)], "archive_day string, line_no long, line string")
    lines.unionByName(late).write.parquet(f"{folder}/archive_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def judged(spark, tables):
    lines = spark.read.parquet(f"{tables}/archive_lines.parquet").select("archive_day", "line_no", "line")
    return brute.judge_archive([tuple(row) for row in lines.collect()])[0]


def plain(value):
    """Floats by twelve digits, since sums may be taken in another order."""
    return float(f"{value:.12g}") if isinstance(value, float) and math.isfinite(value) else value


def check(result, types: dict[str, str], rows: list[dict]) -> None:
    assert dict(result.dtypes) == KEY | types
    assert result.columns[:2] == list(KEY)
    names = result.columns
    found = sorted((tuple(plain(row[name]) for name in names) for row in result.collect()), key=lambda row: row[:2])
    assert found == sorted((tuple(plain(row[name]) for name in names) for row in rows), key=lambda row: row[:2])


@pytest.mark.parametrize("job", DERIVED, ids=lambda job: job.__name__)
def test_derived_columns(spark, tables, judged, job):
    check(job(spark, tables), DERIVED[job], judged)


@pytest.mark.parametrize("job", KEPT, ids=lambda job: job.__name__)
def test_kept_readings(spark, tables, judged, job):
    check(job(spark, tables), KEPT[job], [row for row in judged if not row["violations"]])


@pytest.mark.parametrize("job", RULES, ids=lambda job: job.__name__)
def test_rule_flags(spark, tables, judged, job):
    rows = [row | {"violated": RULES[job] in row["violations"]} for row in judged]
    assert any(row["violated"] for row in rows)
    check(job(spark, tables), {"violated": "boolean"}, rows)
