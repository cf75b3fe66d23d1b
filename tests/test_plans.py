"""Physical plans: no Python in the hot path, no cross products, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from listenlake.plans import jobs

LAZY_JOBS = [
    "lake_scan", "fill_null_defaults", "play_filter", "stg_events", "fct_listens", "fct_listens_known_users",
    "parse_event_times", "table_preview", "mart_top_artists", "mart_hourly_trends", "mart_location_stats",
    "mart_user_play_counts", "dashboard_overview", "top_artists", "top_locations", "hourly_series",
    "artist_metrics_long", "hourly_metrics_long", "location_metrics_long", "spot_top_artists",
    "spot_latest_hours", "spot_top_locations", "spot_top_user_songs", "recommended_users",
    "user_recommendations", "active_users", "active_interactions", "song_artist_pairs",
    "training_size_check", "list_lake_files", "freshness_gate", "events_nonempty_gate",
    "recommendations_output_gate", "model_row_counts", "keep_json_lines", "decode_messages",
    "events_flow_preview", "stg_events_preview",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_cross_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                     "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name}: {operator}"


@pytest.mark.parametrize("name", ["fct_listens", "stg_events", "mart_top_artists", "mart_hourly_trends",
                                  "mart_location_stats", "mart_user_play_counts", "dashboard_overview"])
def test_play_filter_is_pushed_and_columns_pruned(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(page,NextSong)" in plan
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "method" not in read_schema and "itemInSession" not in read_schema and "status" not in read_schema


def test_marts_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.mart_top_artists(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "md5" not in plan


def test_active_listeners_are_found_without_a_second_play_count(spark, data_root):
    plan = _plan(jobs.active_interactions(spark, f"{data_root}/sf0.001"))
    final_counts = [line for line in plan.splitlines() if "HashAggregate(keys=[user_id" in line and "artist" in line]
    assert len(final_counts) <= 2  # partial and final, once
    assert "REPARTITION_BY" not in plan
