"""Plan properties: no row-at-a-time Python, pushed filters, bounded broadcasts, pruned partitions."""

from __future__ import annotations

import pytest

from clickweave.config import DEFAULT_AS_OF
from clickweave.plans import dashboard_runs, jobs, mart_runs
from clickweave.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [mart_runs.prepare_events, mart_runs.kpi_daily, mart_runs.user_cohorts_daily,
                                dashboard_runs.active_users, dashboard_runs.device_id_share, jobs.request_verdicts,
                                dashboard_runs.latency_quantiles, jobs.unify_channels])
def test_no_row_at_a_time_python(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    assert "BatchEvalPython" not in plan


def test_time_filters_reach_the_scan(spark, sf001):
    plan = plan_text(dashboard_runs.invalid_by_error(spark, sf001))
    assert "PushedFilters: [IsNotNull(received_time), GreaterThanOrEqual(received_time" in plan


@pytest.mark.parametrize("fn", [dashboard_runs.active_now, dashboard_runs.ctr_heatmap, dashboard_runs.active_users,
                                dashboard_runs.daily_volume, dashboard_runs.dau, dashboard_runs.ctr_by_page,
                                dashboard_runs.top_referrers, dashboard_runs.chart_traffic_sources])
def test_recent_activity_reads_only_recent_arrivals(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    assert "PushedFilters: [Or(GreaterThanOrEqual(received_time,ScalarSubquery" in plan
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_shares_deduplicate_once(spark, sf001):
    shares = dashboard_runs.device_id_share(spark, sf001)
    shares.collect()
    plan = plan_text(shares)
    assert "ReusedExchange" in plan or plan.count("Scan parquet") == 1


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_text(dashboard_runs.request_totals(spark, sf001))
    assert "ReadSchema: struct<method:string,path:string,status:int,duration_seconds:double>" in plan
    assert "raw_payload" not in plan_text(mart_runs.kpi_daily(spark, sf001))


def test_mart_refresh_prunes_day_partitions(spark, sf001):
    from pyspark.sql import functions as F

    store = jobs.new_store(spark, "plan-prune")
    raw = read_table(spark, sf001, "raw_events")
    store.append(raw, "raw_events")
    jobs.store_events(store, store.read("raw_events").drop("day"), DEFAULT_AS_OF)
    pruned = store.read_current("prepared_events").where(F.col("day") >= F.lit("2026-05-01"))
    plan = plan_text(pruned)
    assert "PartitionFilters: [isnotnull(day" in plan


def test_hot_key_dedup_is_combined_before_the_shuffle(spark, sf001):
    plan = plan_text(mart_runs.prepare_events(spark, sf001))
    # The struct max runs as a partial aggregate below the exchange on dedup_key.
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(dedup_key")
