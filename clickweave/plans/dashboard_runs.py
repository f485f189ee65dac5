"""Runs of the dashboard, chart, quality and telemetry queries over a folder of tables.

Queries that read a mart compute it over the refresh window at ``as_of`` and
then filter it; the day filter is pushed below the mart's aggregation, so only
the needed days are aggregated. Each ``*_SQL`` constant states the same result
as a DuckDB query over the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import DEFAULT_AS_OF, prepare_session
from clickweave.operators import charts, dashboards, marts, quality, telemetry
from clickweave.plans.event_store import EVENT_CTES, MART_COLUMNS, EventFrames, load_events
from clickweave.sources.tables import read_table


def _mart(ev: EventFrames, name: str) -> DataFrame:
    start, end = marts.window_bounds(ev.prepared, ev.as_of)
    if name == "kpi_daily":
        return marts.kpi_daily(ev.prepared, ev.invalid, start, end)
    return getattr(marts, name)(ev.prepared, start, end)


# Mart bodies in DuckDB, as named views the dashboard statements read.
MART_CTES = EVENT_CTES + """,
kpi AS (
  SELECT p.day, p.events, p.users, p.sessions, p.views, p.clicks, p.purchases,
         coalesce(i.invalid_events, 0) AS invalid_events,
         CASE WHEN p.views = 0 THEN 0.0 ELSE p.clicks / p.views END AS ctr,
         CASE WHEN p.views = 0 THEN 0.0 ELSE p.purchases / p.views END AS conversion,
         CASE WHEN p.events + coalesce(i.invalid_events, 0) = 0 THEN 0.0
              ELSE coalesce(i.invalid_events, 0) / (p.events + coalesce(i.invalid_events, 0)) END AS invalid_share
  FROM (SELECT day, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
               count_if(event_type = 'view') AS views, count_if(event_type = 'click') AS clicks,
               count_if(event_type = 'purchase') AS purchases
        FROM pw GROUP BY day) p
  LEFT JOIN (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS invalid_events
             FROM invalid GROUP BY 1) i ON p.day = i.day
),
pages AS (
  SELECT day, page_path AS page_url, count_if(event_type = 'view') AS views,
         count_if(event_type = 'click') AS clicks, count(DISTINCT user_id) AS users
  FROM pw GROUP BY day, page_path
),
sess AS (
  SELECT session_id, CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         epoch(date_trunc('second', max(event_time))) - epoch(date_trunc('second', min(event_time))) AS duration
  FROM pw GROUP BY session_id
),
sranked AS (
  SELECT day, n, duration, row_number() OVER (PARTITION BY day ORDER BY duration) - 1 AS rn_d,
         count(*) OVER (PARTITION BY day) AS k
  FROM sess
),
quality AS (
  SELECT day, count(*) AS sessions, avg(duration) AS avg_duration_sec,
         CAST(max(CASE WHEN rn_d = k // 2 THEN duration END) AS DOUBLE) AS median_duration_sec,
         avg(CASE WHEN n = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate
  FROM sranked GROUP BY day
),
refs AS (
  SELECT day, referrer, events, users, views, clicks, events / sum(events) OVER (PARTITION BY day) AS traffic_share
  FROM (SELECT day, CASE WHEN referrer = '' THEN '(direct)' ELSE referrer END AS referrer, count(*) AS events,
               count(DISTINCT user_id) AS users, count_if(event_type = 'view') AS views,
               count_if(event_type = 'click') AS clicks
        FROM pw GROUP BY 1, 2)
),
ud AS (
  SELECT day, user_id, count(*) AS c, min(day) OVER (PARTITION BY user_id) AS first_day
  FROM prepared GROUP BY day, user_id
),
cohorts AS (
  SELECT ud.day, count_if(first_day = ud.day) AS new_users, count_if(first_day < ud.day) AS returning_users,
         count_if(first_day = ud.day) / count(*) AS new_share,
         count_if(c >= 5) AS heavy_users, count_if(c BETWEEN 2 AND 4) AS medium_users, count_if(c = 1) AS light_users
  FROM ud, win WHERE ud.day BETWEEN win.start_day AND win.end_day GROUP BY ud.day
)
"""


def dau(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily active users for the last 30 days, from the KPI mart."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"], last=dt.timedelta(days=30))
    return dashboards.dau(_mart(ev, "kpi_daily"), ev.today)


DAU_SQL = MART_CTES + "SELECT day, users::BIGINT AS dau FROM kpi WHERE day >= DATE '2026-05-02'"


def ctr_by_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily views, clicks and click-to-view ratio for the last 30 days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"], last=dt.timedelta(days=30))
    return dashboards.ctr_by_day(_mart(ev, "kpi_daily"), ev.today)


CTR_BY_DAY_SQL = MART_CTES + """
SELECT day, views::BIGINT AS views, clicks::BIGINT AS clicks, ctr AS click_to_view_ratio
FROM kpi WHERE day >= DATE '2026-05-02'"""


def conversion_by_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily clicks, purchases and purchases per view for the last 30 days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"], last=dt.timedelta(days=30))
    return dashboards.conversion_by_day(_mart(ev, "kpi_daily"), ev.today)


CONVERSION_BY_DAY_SQL = MART_CTES + """
SELECT day, clicks::BIGINT AS clicks, purchases::BIGINT AS purchases, conversion AS conversion_rate
FROM kpi WHERE day >= DATE '2026-05-02'"""


def invalid_by_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily event count, invalid count and invalid share for the last 30 days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"], last=dt.timedelta(days=30))
    return dashboards.invalid_by_day(_mart(ev, "kpi_daily"), ev.today)


INVALID_BY_DAY_SQL = MART_CTES + """
SELECT day, events::BIGINT AS events, invalid_events::BIGINT AS invalid_events, invalid_share
FROM kpi WHERE day >= DATE '2026-05-02'"""


def session_duration_by_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions, mean and upper-median duration and bounce rate per day, from the session mart."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["session_quality_daily"])
    return dashboards.session_duration_by_day(_mart(ev, "session_quality_daily"), ev.today)


SESSION_DURATION_BY_DAY_SQL = MART_CTES + """
SELECT day, sessions::BIGINT AS sessions, avg_duration_sec, median_duration_sec, bounce_rate
FROM quality WHERE day >= DATE '2026-05-02'"""


def new_vs_returning(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily new and returning users with the new share, last 30 days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["user_cohorts_daily"])
    return dashboards.new_vs_returning(_mart(ev, "user_cohorts_daily"), ev.today)


NEW_VS_RETURNING_SQL = MART_CTES + """
SELECT day, new_users::BIGINT AS new_users, returning_users::BIGINT AS returning_users, new_share
FROM cohorts WHERE day >= DATE '2026-05-02'"""


def activity_segments(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily heavy, medium and light user counts, last 30 days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["user_cohorts_daily"])
    return dashboards.activity_segments(_mart(ev, "user_cohorts_daily"), ev.today)


ACTIVITY_SEGMENTS_SQL = MART_CTES + """
SELECT day, heavy_users::BIGINT AS heavy_users, medium_users::BIGINT AS medium_users, light_users::BIGINT AS light_users
FROM cohorts WHERE day >= DATE '2026-05-02'"""


def ctr_by_page(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top 20 page paths by views over the last 30 days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["pages_daily"], last=dt.timedelta(days=30))
    return dashboards.ctr_by_page(_mart(ev, "pages_daily"), ev.today)


CTR_BY_PAGE_SQL = MART_CTES + """
SELECT page_url, sum(views)::BIGINT AS total_views, sum(clicks)::BIGINT AS total_clicks,
       CASE WHEN sum(views) = 0 THEN 0.0 ELSE sum(clicks) / sum(views) END AS ctr
FROM pages WHERE day >= DATE '2026-05-02' GROUP BY page_url
ORDER BY total_views DESC, page_url LIMIT 20"""


def top_pages_by_views(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top 10 page paths by views with clicks, click rate and summed daily users."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["pages_daily"], last=dt.timedelta(days=30))
    return dashboards.top_pages_by_views(_mart(ev, "pages_daily"), ev.today)


TOP_PAGES_BY_VIEWS_SQL = MART_CTES + """
SELECT page_url, sum(views)::BIGINT AS total_views, sum(clicks)::BIGINT AS total_clicks,
       CASE WHEN sum(views) = 0 THEN 0.0 ELSE sum(clicks) / sum(views) END AS ctr,
       sum(users)::BIGINT AS unique_users
FROM pages WHERE day >= DATE '2026-05-02' GROUP BY page_url
ORDER BY total_views DESC, page_url LIMIT 10"""


def top_referrers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top 10 referrers by events over 30 days from the referrer mart."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["referrer_daily"], last=dt.timedelta(days=30))
    return dashboards.top_referrers(_mart(ev, "referrer_daily"), ev.today)


TOP_REFERRERS_SQL = MART_CTES + """
SELECT referrer, sum(events)::BIGINT AS total_events, sum(users)::BIGINT AS unique_users,
       sum(views)::BIGINT AS views, sum(clicks)::BIGINT AS clicks, avg(traffic_share) AS avg_traffic_share
FROM refs WHERE day >= DATE '2026-05-02' AND referrer <> '' GROUP BY referrer
ORDER BY total_events DESC, referrer LIMIT 10"""


def active_users(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily, rolling weekly and rolling monthly active users for the last 30 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id"], last=dt.timedelta(days=59))
    return dashboards.active_users(ev.prepared, ev.today)


ACTIVE_USERS_SQL = EVENT_CTES + """,
ud AS (SELECT DISTINCT day, user_id FROM prepared),
days AS (SELECT DISTINCT day FROM prepared WHERE day >= DATE '2026-05-02')
SELECT d.day,
       count(DISTINCT CASE WHEN ud.day = d.day THEN ud.user_id END)::BIGINT AS dau,
       count(DISTINCT CASE WHEN ud.day >= d.day - 6 THEN ud.user_id END)::BIGINT AS wau,
       count(DISTINCT ud.user_id)::BIGINT AS mau
FROM days d JOIN ud ON ud.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""


def wau(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, rolling: bool = True) -> DataFrame:
    """Rolling seven-day active users for each of the last 30 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id"], last=dt.timedelta(days=59))
    return dashboards.wau(ev.prepared, ev.today, rolling)


WAU_SQL = EVENT_CTES + """,
ud AS (SELECT DISTINCT day, user_id FROM prepared),
days AS (SELECT DISTINCT day FROM prepared WHERE day >= DATE '2026-05-02')
SELECT d.day, count(DISTINCT ud.user_id)::BIGINT AS wau
FROM days d JOIN ud ON ud.day BETWEEN d.day - 6 AND d.day GROUP BY d.day
"""


def mau(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, rolling: bool = True) -> DataFrame:
    """Rolling thirty-day active users for each of the last 30 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id"], last=dt.timedelta(days=59))
    return dashboards.mau(ev.prepared, ev.today, rolling)


MAU_SQL = EVENT_CTES + """,
ud AS (SELECT DISTINCT day, user_id FROM prepared),
days AS (SELECT DISTINCT day FROM prepared WHERE day >= DATE '2026-05-02')
SELECT d.day, count(DISTINCT ud.user_id)::BIGINT AS mau
FROM days d JOIN ud ON ud.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""


def ctr_heatmap(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Views, clicks and click rate per day and hour over the last 7 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "event_type"], last=dt.timedelta(days=7))
    return dashboards.ctr_heatmap(ev.prepared, ev.today)


CTR_HEATMAP_SQL = EVENT_CTES + """
SELECT day, CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count_if(event_type = 'view')::BIGINT AS views, count_if(event_type = 'click')::BIGINT AS clicks,
       CASE WHEN count_if(event_type = 'view') = 0 THEN 0.0
            ELSE count_if(event_type = 'click') / count_if(event_type = 'view') END AS ctr
FROM prepared WHERE day >= DATE '2026-05-25' GROUP BY 1, 2
"""


def funnel_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily view, click and purchase counts with step ratios, last 30 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "event_type"], last=dt.timedelta(days=30))
    return dashboards.funnel_daily(ev.prepared, ev.today)


FUNNEL_DAILY_SQL = EVENT_CTES + """
SELECT day, count_if(event_type = 'view')::BIGINT AS views, count_if(event_type = 'click')::BIGINT AS clicks,
       count_if(event_type = 'purchase')::BIGINT AS purchases,
       CASE WHEN count_if(event_type = 'view') = 0 THEN 0.0
            ELSE count_if(event_type = 'click') / count_if(event_type = 'view') END AS view_to_click,
       CASE WHEN count_if(event_type = 'click') = 0 THEN 0.0
            ELSE count_if(event_type = 'purchase') / count_if(event_type = 'click') END AS click_to_purchase
FROM prepared WHERE day >= DATE '2026-05-02' GROUP BY day
"""


def session_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily session statistics computed from events, with interpolated medians."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "session_id"], last=dt.timedelta(days=30))
    return dashboards.session_stats(ev.prepared, ev.today)


SESSION_STATS_SQL = EVENT_CTES + """,
s AS (
  SELECT session_id, min(event_time) AS first_time, count(*) AS n,
         epoch(date_trunc('second', max(event_time))) - epoch(date_trunc('second', min(event_time))) AS duration
  FROM prepared WHERE day >= DATE '2026-05-02' GROUP BY session_id
)
SELECT CAST(first_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS sessions,
       avg(duration) AS avg_duration, CAST(quantile_cont(duration, 0.5) AS DOUBLE) AS median_duration,
       avg(CASE WHEN n = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate
FROM s GROUP BY 1
"""

_DEVICE_CLASS_SQL = """CASE WHEN contains(user_agent, 'Mobile') OR (contains(user_agent, 'Android') AND NOT contains(user_agent, 'Tablet')) THEN 'Mobile'
            WHEN contains(user_agent, 'iPad') OR contains(user_agent, 'Tablet') THEN 'Tablet' ELSE 'Desktop' END"""


def device_distribution(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events and users per device class from the user agent, last 30 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_agent", "user_id"], last=dt.timedelta(days=30))
    return dashboards.device_distribution(ev.prepared, ev.today)


DEVICE_DISTRIBUTION_SQL = EVENT_CTES + f"""
SELECT {_DEVICE_CLASS_SQL} AS device_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM prepared WHERE day >= DATE '2026-05-02' GROUP BY 1
"""


def device_trend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily events per device class over the last 14 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_agent"], last=dt.timedelta(days=14))
    return dashboards.device_trend(ev.prepared, ev.today)


DEVICE_TREND_SQL = EVENT_CTES + f"""
SELECT day, {_DEVICE_CLASS_SQL} AS device_type, count(*)::BIGINT AS events
FROM prepared WHERE day >= DATE '2026-05-18' GROUP BY 1, 2
"""


def top_pages_by_users(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top 10 full page URLs by exact distinct users over 30 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "page_url", "user_id", "event_type"], last=dt.timedelta(days=30))
    return dashboards.top_pages_by_users(ev.prepared, ev.today)


TOP_PAGES_BY_USERS_SQL = EVENT_CTES + """
SELECT page_url, count(DISTINCT user_id)::BIGINT AS unique_users, count(*)::BIGINT AS total_events,
       count_if(event_type = 'view')::BIGINT AS views, count_if(event_type = 'click')::BIGINT AS clicks
FROM prepared WHERE day >= DATE '2026-05-02' GROUP BY page_url
ORDER BY unique_users DESC, page_url LIMIT 10
"""


def direct_vs_referral(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events, users and sessions of direct versus referred traffic, last 30 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "referrer", "user_id", "session_id"], last=dt.timedelta(days=30))
    return dashboards.direct_vs_referral(ev.prepared, ev.today)


DIRECT_VS_REFERRAL_SQL = EVENT_CTES + """
SELECT CASE WHEN referrer = '' THEN 'Direct' ELSE 'Referral' END AS traffic_type, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT session_id)::BIGINT AS sessions
FROM prepared WHERE day >= DATE '2026-05-02' GROUP BY 1
"""


def events_per_minute(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-minute events, users, views and clicks over the last hour."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id", "event_type"], last=dt.timedelta(hours=1))
    return dashboards.events_per_minute(ev.prepared, ev.as_of)


EVENTS_PER_MINUTE_SQL = EVENT_CTES + """
SELECT date_trunc('minute', event_time) AS minute, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users, count_if(event_type = 'view')::BIGINT AS views,
       count_if(event_type = 'click')::BIGINT AS clicks
FROM prepared WHERE event_time >= TIMESTAMPTZ '2026-05-31 23:00:00+00' GROUP BY 1
"""


def active_now(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users, sessions and events in the last five minutes."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id", "session_id"], last=dt.timedelta(minutes=5))
    return dashboards.active_now(ev.prepared, ev.as_of)


ACTIVE_NOW_SQL = EVENT_CTES + """
SELECT count(DISTINCT user_id)::BIGINT AS active_users, count(DISTINCT session_id)::BIGINT AS active_sessions,
       count(*)::BIGINT AS events
FROM prepared WHERE event_time >= TIMESTAMPTZ '2026-05-31 23:55:00+00'
"""


def invalid_by_error(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invalid events per arrival day and error code over the last 7 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time"])
    return dashboards.invalid_by_error(ev.invalid, ev.today)


INVALID_BY_ERROR_SQL = EVENT_CTES + """
SELECT CAST(received_time AT TIME ZONE 'UTC' AS DATE) AS day, error_code, count(*)::BIGINT AS count
FROM invalid WHERE received_time >= TIMESTAMPTZ '2026-05-25 00:00:00+00' GROUP BY 1, 2
"""


def element_clicks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top 20 clicked page elements over the last 7 days."""
    columns = ["event_time", "event_type", "props_element_id", "user_id", "props_x", "props_y"]
    ev = load_events(spark, tables_dir, as_of, columns, last=dt.timedelta(days=7))
    return dashboards.element_clicks(ev.prepared, ev.today)


ELEMENT_CLICKS_SQL = EVENT_CTES + """
SELECT props_element_id AS element_id, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS unique_users,
       avg(props_x) AS avg_x, avg(props_y) AS avg_y
FROM prepared WHERE event_type = 'click' AND props_element_id <> '' AND day >= DATE '2026-05-25'
GROUP BY 1 ORDER BY clicks DESC, element_id LIMIT 20
"""


def click_grid(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Click counts per 50-pixel screen cell over the last 7 days."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "event_type", "props_x", "props_y"], last=dt.timedelta(days=7))
    return dashboards.click_grid(ev.prepared, ev.today)


CLICK_GRID_SQL = EVENT_CTES + """
SELECT CAST(floor(props_x / 50) * 50 AS BIGINT) AS x_bucket, CAST(floor(props_y / 50) * 50 AS BIGINT) AS y_bucket,
       count(*)::BIGINT AS clicks
FROM prepared WHERE event_type = 'click' AND day >= DATE '2026-05-25' GROUP BY 1, 2
"""


# Chart datasets.

def metric_query(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, mart: str = "kpi_daily",
                 metrics=("events", "users", "avg_ctr"), by=("day",), days: int = 30,
                 limit: int | None = None) -> DataFrame:
    """Named or ad-hoc metrics over a mart, grouped, over the last full days; all rows unless limited."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS[mart])
    return charts.metric_query(_mart(ev, mart), mart, list(metrics), list(by),
                               charts.last_full_days(ev.today, days), limit)


def chart_dau(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Summed daily active users per day over the last 30 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"], last=dt.timedelta(days=30))
    return charts.chart_dau(_mart(ev, "kpi_daily"), ev.today)


CHART_DAU_SQL = MART_CTES + """
SELECT day, sum(users)::BIGINT AS users FROM kpi WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31'
GROUP BY day ORDER BY day LIMIT 1000"""


def chart_ctr(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean daily click-through rate per day over the last 30 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"], last=dt.timedelta(days=30))
    return charts.chart_ctr(_mart(ev, "kpi_daily"), ev.today)


CHART_CTR_SQL = MART_CTES + """
SELECT day, avg(ctr) AS avg_ctr FROM kpi WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31'
GROUP BY day"""


def chart_conversion(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean daily conversion per day over the last 30 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"], last=dt.timedelta(days=30))
    return charts.chart_conversion(_mart(ev, "kpi_daily"), ev.today)


CHART_CONVERSION_SQL = MART_CTES + """
SELECT day, avg(conversion) AS avg_conversion FROM kpi WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31'
GROUP BY day"""


def chart_session_duration(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean session duration per day over the last 30 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["session_quality_daily"])
    return charts.chart_session_duration(_mart(ev, "session_quality_daily"), ev.today)


CHART_SESSION_DURATION_SQL = MART_CTES + """
SELECT day, avg(avg_duration_sec) AS avg_duration_sec FROM quality
WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31' GROUP BY day"""


def chart_top_pages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Summed views and clicks of the 10 most viewed paths over 30 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["pages_daily"], last=dt.timedelta(days=30))
    return charts.chart_top_pages(_mart(ev, "pages_daily"), ev.today)


CHART_TOP_PAGES_SQL = MART_CTES + """
SELECT page_url, sum(views)::BIGINT AS views, sum(clicks)::BIGINT AS clicks FROM pages
WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31' GROUP BY page_url
ORDER BY views DESC, page_url LIMIT 10"""


def chart_traffic_sources(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Summed events of the 10 largest referrers over 30 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["referrer_daily"], last=dt.timedelta(days=30))
    return charts.chart_traffic_sources(_mart(ev, "referrer_daily"), ev.today)


CHART_TRAFFIC_SOURCES_SQL = MART_CTES + """
SELECT referrer, sum(events)::BIGINT AS events FROM refs
WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31' GROUP BY referrer
ORDER BY events DESC, referrer LIMIT 10"""


def chart_new_vs_returning(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New and returning users per day over 30 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["user_cohorts_daily"])
    return charts.chart_new_vs_returning(_mart(ev, "user_cohorts_daily"), ev.today)


CHART_NEW_VS_RETURNING_SQL = MART_CTES + """
SELECT day, sum(new_users)::BIGINT AS new_users, sum(returning_users)::BIGINT AS returning_users FROM cohorts
WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31' GROUP BY day"""


def chart_bounce_rate(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean daily bounce rate over the last 7 full days."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["session_quality_daily"])
    return charts.chart_bounce_rate(_mart(ev, "session_quality_daily"), ev.today)


CHART_BOUNCE_RATE_SQL = MART_CTES + """
SELECT avg(bounce_rate) AS bounce_rate FROM quality WHERE day BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'"""


# Data quality and health.

def table_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row, user and session counts and time range of raw, prepared and invalid events."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id", "session_id"])
    return quality.table_profile(ev.raw, ev.prepared, ev.invalid)


TABLE_PROFILE_SQL = EVENT_CTES + """
SELECT 'raw_events' AS table_name, count(*)::BIGINT AS total_rows, count(DISTINCT user_id)::BIGINT AS unique_users,
       count(DISTINCT session_id)::BIGINT AS unique_sessions, min(event_time) AS min_date, max(event_time) AS max_date
FROM raw_events
UNION ALL
SELECT 'prepared_events', count(*), count(DISTINCT user_id), count(DISTINCT session_id), min(event_time), max(event_time)
FROM prepared
UNION ALL
SELECT 'invalid_events', count(*), NULL, NULL, NULL, NULL FROM invalid
"""


def event_type_share(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count and percentage of prepared events per event type."""
    return quality.event_type_share(load_events(spark, tables_dir, as_of, ["event_type"]).prepared)


EVENT_TYPE_SHARE_SQL = EVENT_CTES + """
SELECT event_type, count(*)::BIGINT AS cnt, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM prepared GROUP BY event_type ORDER BY cnt DESC, event_type
"""


def device_id_share(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count and percentage of prepared events per device id value."""
    return quality.device_id_share(load_events(spark, tables_dir, as_of, ["device_id"]).prepared)


DEVICE_ID_SHARE_SQL = EVENT_CTES + """
SELECT device_id AS device, count(*)::BIGINT AS cnt, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM prepared GROUP BY device_id ORDER BY cnt DESC, device
"""


def top_urls_by_events(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All-time top 10 full URLs by prepared events."""
    return quality.top_urls_by_events(load_events(spark, tables_dir, as_of, ["page_url", "user_id"]).prepared)


TOP_URLS_BY_EVENTS_SQL = EVENT_CTES + """
SELECT page_url, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM prepared GROUP BY page_url ORDER BY events DESC, page_url LIMIT 10
"""


def top_referrers_by_events(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All-time top 10 non-empty referrers by prepared events."""
    return quality.top_referrers_by_events(load_events(spark, tables_dir, as_of, ["referrer", "user_id"]).prepared)


TOP_REFERRERS_BY_EVENTS_SQL = EVENT_CTES + """
SELECT referrer, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM prepared WHERE referrer <> '' GROUP BY referrer ORDER BY events DESC, referrer LIMIT 10
"""


def top_error_codes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top 10 error codes of invalid events."""
    return quality.top_error_codes(load_events(spark, tables_dir, as_of, []).invalid)


TOP_ERROR_CODES_SQL = EVENT_CTES + """
SELECT error_code, count(*)::BIGINT AS cnt FROM invalid GROUP BY error_code ORDER BY cnt DESC, error_code LIMIT 10
"""


def daily_volume(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events, users and sessions per day over the last 7 days, newest first."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id", "session_id"], last=dt.timedelta(days=7))
    return quality.daily_volume(ev.prepared, ev.today)


DAILY_VOLUME_SQL = EVENT_CTES + """
SELECT day, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT session_id)::BIGINT AS sessions
FROM prepared WHERE day >= DATE '2026-05-25' GROUP BY day ORDER BY day DESC
"""


def mart_row_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row count of each of the five daily marts over the refresh window."""
    ev = load_events(spark, tables_dir, as_of, sorted({c for cols in MART_COLUMNS.values() for c in cols}))
    names = ["kpi_daily", "pages_daily", "session_quality_daily", "referrer_daily", "user_cohorts_daily"]
    return quality.mart_row_counts({n: _mart(ev, n) for n in names})


MART_ROW_COUNTS_SQL = MART_CTES + """
SELECT 'kpi_daily' AS mart, count(*)::BIGINT AS rows FROM kpi
UNION ALL SELECT 'pages_daily', count(*) FROM pages
UNION ALL SELECT 'session_quality_daily', count(*) FROM quality
UNION ALL SELECT 'referrer_daily', count(*) FROM refs
UNION ALL SELECT 'user_cohorts_daily', count(*) FROM cohorts
"""


# Rows per mart and day written by a refresh over the window, in DuckDB.
REFRESH_MARTS_SQL = MART_CTES + """
SELECT 'kpi_daily' AS mart, day, count(*)::BIGINT AS row_count FROM kpi GROUP BY day
UNION ALL SELECT 'pages_daily', day, count(*) FROM pages GROUP BY day
UNION ALL SELECT 'session_quality_daily', day, count(*) FROM quality GROUP BY day
UNION ALL SELECT 'referrer_daily', day, count(*) FROM refs GROUP BY day
UNION ALL SELECT 'user_cohorts_daily', day, count(*) FROM cohorts GROUP BY day
"""


def freshness(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest arrival in raw events and latest prepared event, with their age."""
    ev = load_events(spark, tables_dir, as_of, ["event_time"])
    return quality.freshness(ev.raw, ev.prepared, ev.as_of)


FRESHNESS_SQL = EVENT_CTES + """
SELECT 'raw_events' AS source, max(received_time) AS last_event,
       (epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00') - floor(epoch(max(received_time))))::BIGINT AS seconds_ago
FROM raw_events
UNION ALL
SELECT 'prepared_events', max(event_time),
       (epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00') - floor(epoch(max(event_time))))::BIGINT
FROM prepared
"""


def ingest_rate(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw rows received in the last five minutes and the rate per second."""
    ev = load_events(spark, tables_dir, as_of, ["event_time"])
    return quality.ingest_rate(ev.raw, ev.as_of)


INGEST_RATE_SQL = """
SELECT count(*)::BIGINT AS events_5min, round_even(count(*) / 300.0, 2) AS events_per_sec
FROM raw_events WHERE received_time >= TIMESTAMPTZ '2026-05-31 23:55:00+00'
"""


def invalid_percent_today(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invalid rows as a percent of raw rows received today."""
    ev = load_events(spark, tables_dir, as_of, ["event_time"])
    return quality.invalid_percent_today(ev.raw, ev.invalid, ev.as_of)


INVALID_PERCENT_TODAY_SQL = EVENT_CTES + """
SELECT i.n::BIGINT AS invalid_today, t.n::BIGINT AS total_today,
       CASE WHEN t.n > 0 THEN round_even(100.0 * i.n / t.n, 2) END AS invalid_percent
FROM (SELECT count(*) AS n FROM invalid WHERE received_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00') i,
     (SELECT count(*) AS n FROM raw_events WHERE received_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00') t
"""


def recent_csv_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """CSV rows received within the last 30 minutes: count and latest times."""
    ev = load_events(spark, tables_dir, as_of, ["event_time"])
    return quality.recent_csv_check(ev.raw, ev.as_of)


RECENT_CSV_CHECK_SQL = """
SELECT count(*)::BIGINT AS count, max(event_time) AS max_event_time, max(received_time) AS max_received_time
FROM raw_events WHERE source = 'csv' AND received_time > TIMESTAMPTZ '2026-05-31 23:30:00+00'
"""


def latest_rows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest five rows each of raw, prepared, invalid and KPI tables."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"])
    return quality.latest_rows(ev.raw, ev.prepared, ev.invalid, _mart(ev, "kpi_daily"))


def latest_session_trace(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Time-ordered trace of the session that owns the newest prepared event."""
    cols = ["event_time", "session_id", "event_type", "page_url", "props_element_id"]
    return quality.latest_session_trace(load_events(spark, tables_dir, as_of, cols).prepared)


LATEST_SESSION_TRACE_SQL = EVENT_CTES + """,
s AS (SELECT session_id FROM prepared ORDER BY event_time DESC, session_id DESC LIMIT 1)
SELECT event_time, event_type, page_url, props_element_id AS element_id
FROM prepared WHERE session_id IN (SELECT session_id FROM s) ORDER BY event_time
"""


def table_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and stored bytes per table of the event store."""
    prepare_session(spark)
    return quality.table_sizes(spark, tables_dir)


# Request telemetry.

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "request_log")


def request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request count and summed duration per method, path and status."""
    return telemetry.request_totals(_log(spark, tables_dir))


REQUEST_TOTALS_SQL = """
SELECT method, path, status, count(*)::BIGINT AS requests, sum(duration_seconds) AS duration_sum
FROM request_log GROUP BY 1, 2, 3
"""

_BOUNDS_SQL = "(VALUES (0.005), (0.01), (0.025), (0.05), (0.1), (0.25), (0.5), (1.0), (2.5), (5.0), (10.0), ('Infinity'::DOUBLE)) b(le)"


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency bucket counts per method, path and status."""
    return telemetry.latency_histogram(_log(spark, tables_dir))


LATENCY_HISTOGRAM_SQL = f"""
SELECT method, path, status, CAST(b.le AS DOUBLE) AS le, count(*)::BIGINT AS cnt
FROM request_log JOIN {_BOUNDS_SQL} ON duration_seconds <= b.le
GROUP BY 1, 2, 3, 4
"""


def request_rate(spark: SparkSession, tables_dir: str, interval: int = 60) -> DataFrame:
    """Requests per second per interval, in total, by path and by status."""
    return telemetry.request_rate(_log(spark, tables_dir), interval)


REQUEST_RATE_SQL = """
WITH r AS (SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS interval_start, path, status FROM request_log)
SELECT interval_start, 'total' AS dimension, 'all' AS value, count(*)::BIGINT AS requests, count(*) / 60.0 AS rate FROM r GROUP BY 1
UNION ALL SELECT interval_start, 'path', path, count(*), count(*) / 60.0 FROM r GROUP BY 1, 3
UNION ALL SELECT interval_start, 'status', CAST(status AS VARCHAR), count(*), count(*) / 60.0 FROM r GROUP BY 1, 3
"""


def latency_quantiles(spark: SparkSession, tables_dir: str, interval: int = 300) -> DataFrame:
    """Latency p50, p95 and p99 per interval estimated from the cumulative buckets."""
    return telemetry.latency_quantiles(_log(spark, tables_dir), interval)


LATENCY_QUANTILES_SQL = f"""
WITH c AS (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS interval_start, b.le,
         count_if(duration_seconds <= b.le) AS cnt
  FROM request_log, {_BOUNDS_SQL} GROUP BY 1, 2
),
w AS (
  SELECT interval_start, le, cnt,
         coalesce(lag(le) OVER (PARTITION BY interval_start ORDER BY le), 0.0) AS prev_le,
         coalesce(lag(cnt) OVER (PARTITION BY interval_start ORDER BY le), 0) AS prev_cnt,
         max(cnt) OVER (PARTITION BY interval_start) AS total
  FROM c
),
q AS (
  SELECT w.*, qs.q FROM w, (VALUES (0.5), (0.95), (0.99)) qs(q)
),
pick AS (
  SELECT interval_start, q,
         arg_min(CASE WHEN le = 'Infinity'::DOUBLE THEN 10.0
                      ELSE prev_le + (le - prev_le) * (q * total - prev_cnt) / (cnt - prev_cnt) END, le) AS v
  FROM q WHERE cnt >= q * total GROUP BY 1, 2
)
SELECT interval_start,
       max(CASE WHEN q = 0.5 THEN v END) AS p50, max(CASE WHEN q = 0.95 THEN v END) AS p95,
       max(CASE WHEN q = 0.99 THEN v END) AS p99
FROM pick GROUP BY 1
"""


def error_rates(spark: SparkSession, tables_dir: str, interval: int = 60) -> DataFrame:
    """Client-error and server-error responses per second per interval."""
    return telemetry.error_rates(_log(spark, tables_dir), interval)


ERROR_RATES_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS interval_start,
       count_if(status BETWEEN 400 AND 499)::BIGINT AS errors_4xx, count_if(status BETWEEN 500 AND 599)::BIGINT AS errors_5xx,
       count_if(status BETWEEN 400 AND 499) / 60.0 AS rate_4xx, count_if(status BETWEEN 500 AND 599) / 60.0 AS rate_5xx
FROM request_log GROUP BY 1
"""


def source_quality_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per arrival day and channel: deliveries, rejected rows and removed redeliveries."""
    ev = load_events(spark, tables_dir, as_of, ["source", "cleaned_time"])
    return quality.source_quality_daily(ev.raw, ev.valid, ev.prepared)


SOURCE_QUALITY_DAILY_SQL = EVENT_CTES + """,
r AS (SELECT CAST(received_time AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS raw_rows FROM raw_events GROUP BY 1, 2),
v AS (SELECT CAST(cleaned_time AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS valid_rows FROM valid GROUP BY 1, 2),
p AS (SELECT CAST(cleaned_time AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS prepared_rows FROM prepared GROUP BY 1, 2)
SELECT r.day, r.source, r.raw_rows::BIGINT AS raw_rows, (r.raw_rows - coalesce(v.valid_rows, 0))::BIGINT AS invalid_rows,
       (coalesce(v.valid_rows, 0) - coalesce(p.prepared_rows, 0))::BIGINT AS redeliveries,
       CASE WHEN r.raw_rows = 0 THEN 0.0 ELSE (r.raw_rows - coalesce(v.valid_rows, 0)) / r.raw_rows END AS invalid_share
FROM r LEFT JOIN v ON r.day = v.day AND r.source = v.source LEFT JOIN p ON r.day = p.day AND r.source = p.source
"""


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late deliveries arrive, per source channel, in delay classes."""
    prepare_session(spark)
    return quality.arrival_delay_profile(read_table(spark, tables_dir, "raw_events"))


ARRIVAL_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT source, CAST(floor(epoch(received_time)) - floor(epoch(event_time)) AS BIGINT) AS delay FROM raw_events
),
b AS (
  SELECT source, delay, CASE WHEN delay < 0 THEN '0_negative' WHEN delay < 60 THEN '1_under_1m'
    WHEN delay < 3600 THEN '2_under_1h' WHEN delay < 86400 THEN '3_under_1d' WHEN delay < 604800 THEN '4_under_7d'
    WHEN delay < 2592000 THEN '5_under_30d' WHEN delay < 8640000 THEN '6_under_100d' ELSE '7_100d_or_more' END AS delay_class
  FROM d
)
SELECT source, delay_class, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share, max(delay) AS max_delay_sec
FROM b GROUP BY 1, 2
"""
