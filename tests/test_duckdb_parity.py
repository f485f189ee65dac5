"""Every query with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import pytest

from clickweave.plans import dashboard_runs, jobs, mart_runs, stream_runs
from tests.compare import assert_same, duck

CASES = [
    (mart_runs, "valid_events"), (mart_runs, "invalid_events"), (mart_runs, "prepare_events"),
    (mart_runs, "mart_window"), (mart_runs, "kpi_daily"), (mart_runs, "pages_daily"),
    (mart_runs, "session_quality_daily"), (mart_runs, "referrer_daily"), (mart_runs, "user_cohorts_daily"),
    (mart_runs, "session_metrics_5m"), (mart_runs, "merge_session_metric_partials"),
    (dashboard_runs, "dau"), (dashboard_runs, "wau"), (dashboard_runs, "mau"), (dashboard_runs, "active_users"),
    (dashboard_runs, "ctr_by_day"), (dashboard_runs, "ctr_by_page"), (dashboard_runs, "ctr_heatmap"),
    (dashboard_runs, "conversion_by_day"), (dashboard_runs, "funnel_daily"),
    (dashboard_runs, "session_duration_by_day"), (dashboard_runs, "session_stats"),
    (dashboard_runs, "device_distribution"), (dashboard_runs, "device_trend"),
    (dashboard_runs, "top_pages_by_views"), (dashboard_runs, "top_pages_by_users"),
    (dashboard_runs, "top_referrers"), (dashboard_runs, "direct_vs_referral"),
    (dashboard_runs, "new_vs_returning"), (dashboard_runs, "activity_segments"),
    (dashboard_runs, "events_per_minute"), (dashboard_runs, "active_now"), (dashboard_runs, "invalid_by_day"),
    (dashboard_runs, "invalid_by_error"), (dashboard_runs, "element_clicks"), (dashboard_runs, "click_grid"),
    (dashboard_runs, "chart_dau"), (dashboard_runs, "chart_ctr"), (dashboard_runs, "chart_conversion"),
    (dashboard_runs, "chart_session_duration"), (dashboard_runs, "chart_top_pages"),
    (dashboard_runs, "chart_traffic_sources"), (dashboard_runs, "chart_new_vs_returning"),
    (dashboard_runs, "chart_bounce_rate"), (dashboard_runs, "table_profile"), (dashboard_runs, "event_type_share"),
    (dashboard_runs, "device_id_share"), (dashboard_runs, "top_urls_by_events"),
    (dashboard_runs, "top_referrers_by_events"), (dashboard_runs, "top_error_codes"),
    (dashboard_runs, "daily_volume"), (dashboard_runs, "mart_row_counts"), (dashboard_runs, "freshness"),
    (dashboard_runs, "ingest_rate"), (dashboard_runs, "invalid_percent_today"),
    (dashboard_runs, "recent_csv_check"), (dashboard_runs, "latest_session_trace"),
    (dashboard_runs, "request_totals"), (dashboard_runs, "latency_histogram"), (dashboard_runs, "request_rate"),
    (dashboard_runs, "latency_quantiles"), (dashboard_runs, "error_rates"),
    (jobs, "http_event_errors"), (jobs, "request_verdicts"), (jobs, "discover_new_files"),
    (jobs, "http_ingest"), (stream_runs, "kafka_stream_ingest"), (stream_runs, "export_contract_csv"),
    (stream_runs, "export_event_json"), (dashboard_runs, "source_quality_daily"),
    (dashboard_runs, "arrival_delay_profile"), (jobs, "write_event_tables"), (jobs, "incremental_prepare"),
    (dashboard_runs, "refresh_marts"), (stream_runs, "stream_prepare"), (stream_runs, "stream_session_metrics"),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


RUNS = {"refresh_marts": jobs.refresh_marts_job, "stream_prepare": stream_runs.stream_prepare_run,
        "apply_retention": jobs.retention}


@pytest.mark.parametrize("module,name", CASES + [(jobs, "apply_retention")], ids=[n for _, n in CASES] + ["apply_retention"])
def test_matches_duckdb_statement(spark, sf001, con, module, name):
    df = RUNS[name](spark, sf001) if name in RUNS else getattr(module, name)(spark, sf001)
    assert_same(df, con, getattr(module, name.upper() + "_SQL", None) or getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["kpi_daily", "user_cohorts_daily", "session_quality_daily", "prepare_events"])
def test_matches_duckdb_statement_on_odd_rows(spark, odd_dir, name):
    df = getattr(mart_runs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), getattr(mart_runs, name.upper() + "_SQL"))
