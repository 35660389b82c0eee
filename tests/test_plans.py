"""Physical-plan properties of the cleaning job."""

from __future__ import annotations

from crumbtrail.plans import archive_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_stays_in_the_jvm_and_never_single_partition(spark, small_dir):
    plan = _plan(archive_jobs.clean_breadcrumbs(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan
    assert plan.count("hashpartitioning(archive_day") >= 1
    assert "Window" in plan


def test_row_rules_skip_shuffles(spark, small_dir):
    plan = _plan(archive_jobs.rule_latitude(spark, small_dir))
    assert "Window" not in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_scan_reads_only_the_columns_used(spark, small_dir):
    from crumbtrail.plans import message_jobs

    decoded = _formatted(message_jobs.message_decode(spark, small_dir))
    assert "ReadSchema: struct<message_id:bigint,delivered_at:timestamp,data:string>" in decoded
    audit = _formatted(archive_jobs.event_timestamp_job(spark, small_dir))
    assert "ReadSchema: struct<archive_day:string,line_no:bigint,line:string>" in audit


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
