"""Archive reports, loads and merge against the plain-Python model."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crumbtrail.plans import archive_jobs as A
from crumbtrail.operators.rules import RULE_CODES
from tests import brute
from tests.test_deliveries import _bag

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def models(spark, data_dir):
    out = {}
    for folder in FOLDERS:
        lines = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/archive_lines.parquet").collect()]
        judged, corrupt = brute.judge_archive(lines)
        out[folder] = (lines, judged, corrupt)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_report(spark, data_dir, models, folder):
    _lines, judged, _c = models[folder]
    by_day = defaultdict(list)
    for r in judged:
        by_day[r["archive_day"]].append(r)
    expected = set()
    for day, rows in by_day.items():
        for code in RULE_CODES:
            n = sum(code in r["violations"] for r in rows)
            warned = n > 0 or (code == "V4" and any(r["meters"] is None for r in rows)) \
                or (code == "V6" and any(r["act_time"] is None for r in rows)) \
                or (code == "V7" and any(r["speed"] is None for r in rows))
            expected.add((day, code, warned, n))
    got = {tuple(r) for r in A.rule_report(spark, f"{data_dir}/{folder}").collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_required_null_report_and_load_summary(spark, data_dir, models, folder):
    lines, judged, corrupt = models[folder]
    order = [("VEHICLE_ID", "vehicle_id"), ("EVENT_NO_TRIP", "trip_id"), ("ACT_TIME", "act_time"),
             ("OPD_DATE", "opd_date"), ("GPS_LATITUDE", "latitude"), ("GPS_LONGITUDE", "longitude")]
    by_day = defaultdict(list)
    for r in judged:
        by_day[r["archive_day"]].append(r)
    expected = {}
    for day, rows in by_day.items():
        first = next((name for name, col in order if any(r[col] is None for r in rows)), None)
        expected[day] = (first, sum("V1" in r["violations"] for r in rows))
    got = {r["archive_day"]: (r["first_null_column"], r["n_rows"])
           for r in A.required_null_report(spark, f"{data_dir}/{folder}").collect()}
    assert got == expected

    summary = {}
    for day, _no, line in lines:
        if line.strip():
            summary.setdefault(day, [0, 0, 0, 0, 0])[0] += 1
    for day, _no, _line in corrupt:
        summary[day][1] += 1
    for r in judged:
        s = summary[r["archive_day"]]
        s[2] += 1
        s[3 if r["violations"] else 4] += 1
    got_summary = {r["archive_day"]: [r["lines"], r["corrupt"], r["readings"], r["rejected"], r["loaded"]]
                   for r in A.load_summary(spark, f"{data_dir}/{folder}").collect()}
    assert got_summary == summary


@pytest.mark.parametrize("folder", FOLDERS)
def test_outputs_partition_the_readings(spark, data_dir, models, folder):
    _lines, judged, corrupt = models[folder]
    tables = f"{data_dir}/{folder}"
    kept_keys = {(r["archive_day"], r["line_no"]) for r in judged if not r["violations"]}
    rejected = {(r["archive_day"], r["line_no"]): (r["line"], r["violations"]) for r in judged if r["violations"]}
    assert {tuple(r) for r in A.drop_invalid(spark, tables).collect()} == kept_keys
    got_rejected = {(r["archive_day"], r["line_no"]): (r["line"], r["violations"])
                    for r in A.rejected_rows(spark, tables).collect()}
    assert got_rejected == rejected
    assert sorted(tuple(r) for r in A.corrupt_records(spark, tables).collect()) == sorted(corrupt)

    cols = ["tstamp", "latitude", "longitude", "speed", "trip_id"]
    survivors = [r for r in judged if not r["violations"]]
    assert _bag([r.asDict() for r in A.project_breadcrumb(spark, tables).collect()], cols) == _bag(survivors, cols)
    assert _bag([r.asDict() for r in A.table_sink(spark, tables).collect()], cols) == _bag(survivors, cols)
    with_day = ["archive_day", *cols]
    assert _bag([r.asDict() for r in A.backfill_load(spark, tables).collect()], with_day) == _bag(survivors, with_day)


def test_backfill_rerun_replaces_only_its_days(spark, data_dir, models):
    from crumbtrail.session import fresh_folder
    from crumbtrail.sinks.files import read_partitioned

    lines_df = A.lines_of(spark, f"{data_dir}/odd")
    days = sorted({d for d, _n, _l in models["odd"][0]})
    root = fresh_folder(spark, "backfill_rerun")
    target = f"{root}/fact"
    A.load_archive_days(lines_df, target, f"{root}/rej", f"{root}/bad")
    once = Counter(tuple(r) for r in read_partitioned(spark, target, A.LOADED_SCHEMA).collect())
    A.load_archive_days(lines_df, target, f"{root}/rej", f"{root}/bad", days=days[:1])
    A.load_archive_days(lines_df, target, f"{root}/rej", f"{root}/bad")
    twice = Counter(tuple(r) for r in read_partitioned(spark, target, A.LOADED_SCHEMA).collect())
    assert once == twice


@pytest.mark.parametrize("folder", FOLDERS)
def test_target_day_merge(spark, data_dir, models, folder):
    _lines, judged, _c = models[folder]
    tables = f"{data_dir}/{folder}"
    cols = ["tstamp", "latitude", "longitude", "speed", "trip_id"]
    incoming = [tuple(r[c] for c in cols) for r in judged if not r["violations"]]
    days = {t[0].date() for t in incoming if t[0] is not None}
    existing = [tuple(r) for r in spark.read.parquet(f"{tables}/breadcrumb.parquet").select(*cols).collect()]
    expected = Counter([t for t in existing if t[0].date() not in days] + incoming)
    got = Counter(tuple(r) for r in A.target_day_merge(spark, tables).collect())
    assert got == expected


def test_message_encode_round_trips(spark, data_dir, models):
    _lines, judged, _c = models["odd"]
    keys = ["VEHICLE_ID", "EVENT_NO_TRIP", "OPD_DATE", "ACT_TIME", "METERS", "GPS_LATITUDE", "GPS_LONGITUDE",
            "GPS_SATELLITES", "GPS_HDOP"]
    by_key = {(r["archive_day"], r["line_no"]): r for r in judged}
    for row in A.message_encode(spark, f"{data_dir}/odd").collect():
        obj = json.loads(row["message"])
        assert list(obj) == keys
        assert brute.typed(obj) == {k: by_key[(row["archive_day"], row["line_no"])][k]
                                    for k in brute.typed(obj)}


def test_day_range_reaches_the_scan_and_loads_only_those_days(spark, data_dir, models):
    import contextlib
    import io

    from crumbtrail.session import fresh_folder
    from crumbtrail.sinks.files import read_partitioned
    from crumbtrail.sources.archive import select_days

    lines_df = spark.read.parquet(f"{data_dir}/odd/archive_lines.parquet")
    days = sorted({d for d, _n, _l in models["odd"][0]})
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        select_days(lines_df, first=days[1], last=days[1]).explain("formatted")
    assert "PushedFilters" in buf.getvalue() and f"GreaterThanOrEqual(archive_day,{days[1]})" in buf.getvalue()

    root = fresh_folder(spark, "backfill_range")
    A.load_archive_days(lines_df, f"{root}/fact", f"{root}/rej", f"{root}/bad", first=days[1], last=days[1])
    loaded_days = {r[0] for r in read_partitioned(spark, f"{root}/fact", A.LOADED_SCHEMA)
                   .select("archive_day").distinct().collect()}
    assert loaded_days == {days[1]}


def test_a_day_without_lines_is_emptied_and_no_other(spark, odd_dir, tmp_path):
    lines = A.lines_of(spark, odd_dir)
    tables = [f"{tmp_path}/{name}" for name in ("fact", "rejected", "corrupt")]
    A.load_archive_days(lines, *tables)
    before = {row.archive_day: row["count"] for row in spark.read.parquet(tables[0]).groupBy("archive_day").count().collect()}
    first, *others = sorted(before)
    A.load_archive_days(lines.filter(F.col("archive_day") != str(first)), *tables, first=str(first), last=str(first))
    stored = spark.read.parquet(tables[0])
    assert {r.archive_day: r["count"] for r in stored.groupBy("archive_day").count().collect()} == {d: before[d] for d in others}
    # Any reader sees readings alone.
    assert stored.filter("latitude is null").count() == 0
