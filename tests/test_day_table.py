"""Tables by day: a load replaces its days alone, in one step."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from crumbtrail.sinks.day_table import create_day_table, read_day_table, replace_days

SCHEMA = "tstamp timestamp_ntz, trip_id long"


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour)


def test_loads_replace_their_days(spark, tmp_path):
    table = f"{tmp_path}/fact"
    old = [(at(1), 1), (at(1), 1), (at(2), 2), (None, 3), (None, 4)]
    new = [(at(2, 5), 5), (at(3), 6), (None, 4), (None, 7)]
    create_day_table(spark.createDataFrame(old, SCHEMA), table)
    earlier = read_day_table(spark, table, SCHEMA)
    untouched = {path: path.stat().st_mtime_ns for path in tmp_path.glob("fact/load-*/day=2026-03-01/*")}
    assert untouched

    expected = Counter([(at(1), 1), (at(1), 1), (None, 3), *new])
    for _ in range(2):
        replace_days(spark.createDataFrame(new, SCHEMA), table)
        assert Counter(map(tuple, read_day_table(spark, table, SCHEMA).collect())) == expected
    # Days outside the load keep their files, and readers of the earlier list their rows.
    assert {path: path.stat().st_mtime_ns for path in tmp_path.glob("fact/load-*/day=2026-03-01/*")} == untouched
    assert Counter(map(tuple, earlier.collect())) == Counter(old)


def test_a_load_stopped_before_its_list_changes_nothing(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/fact"
    create_day_table(spark.createDataFrame([(at(1), 1)], SCHEMA), table)

    def stop(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("crumbtrail.sinks.day_table._publish", stop)
        try:
            replace_days(spark.createDataFrame([(at(1), 2)], SCHEMA), table)
        except KeyboardInterrupt:
            pass
    assert [tuple(row) for row in read_day_table(spark, table, SCHEMA).collect()] == [(at(1), 1)]


def test_no_rows(spark, tmp_path):
    table = f"{tmp_path}/fact"
    none = spark.createDataFrame([], SCHEMA)
    create_day_table(none, table)
    assert read_day_table(spark, table, SCHEMA).count() == 0
    replace_days(spark.createDataFrame([(at(1), 1)], SCHEMA), table)
    replace_days(none, table)
    assert read_day_table(spark, table, SCHEMA).count() == 1
