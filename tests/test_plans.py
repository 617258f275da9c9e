"""Plan shape: no Python evaluation, no nested loops outside the name joins,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

from kinoscope.plans import catalog, history, inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_film_plan_has_no_python_and_no_nested_loop(spark, tiny_dir):
    plan = _plan(inputs.films(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_week_filters_are_pushed_to_the_scan(spark, tiny_dir):
    plan = _plan(inputs.week_listings(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(duration), IsNotNull(timestamp), GreaterThanOrEqual(duration,3600)" in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(catalog.filter_not_future(spark, tiny_dir))
    assert "ReadSchema: struct<listing_id:bigint,timestamp:bigint>" in plan
    keys = _plan(history.known_keys(spark, tiny_dir))
    assert "ReadSchema: struct<title:string,channel:string>" in keys


def test_search_matching_is_a_broadcast_nested_loop(spark, tiny_dir):
    plan = _plan(catalog.match_sources(spark, tiny_dir))
    assert "BroadcastNestedLoopJoin" in plan
