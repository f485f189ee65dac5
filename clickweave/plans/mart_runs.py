"""Runs of the contract check, preparation and daily marts over a folder of tables.

Each function takes a Spark session and the folder holding the tables, reads
the stored raw events and returns the lazy result. Marts cover the refresh
window at ``as_of`` unless bounds are given. Each ``*_SQL`` constant states the
same result as a DuckDB query over the stored tables and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import DEFAULT_AS_OF
from clickweave.operators import marts, prepare
from clickweave.plans.event_store import EVENT_CTES, MART_COLUMNS, load_events


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that pass the table-level check, stamped with ``cleaned_time``."""
    return load_events(spark, tables_dir).valid


VALID_EVENTS_SQL = EVENT_CTES + "SELECT * FROM valid"


def invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that fail the check, with every reason listed."""
    return load_events(spark, tables_dir).invalid


INVALID_EVENTS_SQL = EVENT_CTES + "SELECT * FROM invalid"


def prepare_events(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid events deduplicated by delivery identity and enriched."""
    return load_events(spark, tables_dir, as_of).prepared


PREPARE_EVENTS_SQL = EVENT_CTES + "SELECT * EXCLUDE (day) FROM prepared"


def mart_window(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                backfill_days: int = 120, full_days_only: bool = False) -> DataFrame:
    """The day range a mart refresh recomputes, and whether it runs."""
    ev = load_events(spark, tables_dir, as_of, ["event_time"])
    return marts.mart_window(ev.prepared, ev.as_of, backfill_days, full_days_only)


MART_WINDOW_SQL = EVENT_CTES + """
SELECT CASE WHEN min(day) IS NULL THEN NULL ELSE greatest(DATE '2026-06-01' - INTERVAL 119 DAY, min(day))::DATE END AS start_day,
       DATE '2026-06-01' AS end_day,
       coalesce(greatest(DATE '2026-06-01' - INTERVAL 119 DAY, min(day))::DATE <= DATE '2026-06-01', false) AS run
FROM prepared
"""


def _window(ev, start_day=None, end_day=None):
    if start_day is not None and end_day is not None:
        return start_day, end_day
    return marts.window_bounds(ev.prepared, ev.as_of)


def kpi_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
              start_day=None, end_day=None) -> DataFrame:
    """Daily KPIs of prepared events with the day's invalid-event count."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["kpi_daily"])
    start, end = _window(ev, start_day, end_day)
    return marts.kpi_daily(ev.prepared, ev.invalid, start, end)


KPI_DAILY_SQL = EVENT_CTES + """,
p AS (
  SELECT day, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
         count_if(event_type = 'view') AS views, count_if(event_type = 'click') AS clicks,
         count_if(event_type = 'purchase') AS purchases
  FROM pw GROUP BY day
),
i AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS invalid_events
  FROM invalid GROUP BY 1
)
SELECT p.day, p.events::BIGINT AS events, p.users::BIGINT AS users, p.sessions::BIGINT AS sessions,
       p.views::BIGINT AS views, p.clicks::BIGINT AS clicks, p.purchases::BIGINT AS purchases,
       coalesce(i.invalid_events, 0)::BIGINT AS invalid_events,
       CASE WHEN p.views = 0 THEN 0.0 ELSE p.clicks / p.views END AS ctr,
       CASE WHEN p.views = 0 THEN 0.0 ELSE p.purchases / p.views END AS conversion,
       CASE WHEN p.events + coalesce(i.invalid_events, 0) = 0 THEN 0.0
            ELSE coalesce(i.invalid_events, 0) / (p.events + coalesce(i.invalid_events, 0)) END AS invalid_share,
       CASE WHEN p.sessions = 0 THEN 0.0 ELSE p.events / p.sessions END AS avg_events_per_session
FROM p LEFT JOIN i ON p.day = i.day
"""


def pages_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                start_day=None, end_day=None) -> DataFrame:
    """Daily traffic per page path."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["pages_daily"])
    start, end = _window(ev, start_day, end_day)
    return marts.pages_daily(ev.prepared, start, end)


PAGES_DAILY_SQL = EVENT_CTES + """
SELECT day, page_path AS page_url,
       count_if(event_type = 'view')::BIGINT AS views, count_if(event_type = 'click')::BIGINT AS clicks,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT session_id)::BIGINT AS sessions,
       CASE WHEN count_if(event_type = 'view') = 0 THEN 0.0
            ELSE count_if(event_type = 'click') / count_if(event_type = 'view') END AS ctr,
       avg(length(props_json)) AS avg_props_size
FROM pw GROUP BY day, page_path
"""


def session_quality_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          start_day=None, end_day=None) -> DataFrame:
    """Daily session quality with upper medians."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["session_quality_daily"])
    start, end = _window(ev, start_day, end_day)
    return marts.session_quality_daily(ev.prepared, start, end)


SESSION_QUALITY_DAILY_SQL = EVENT_CTES + """,
s AS (
  SELECT session_id, CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         epoch(date_trunc('second', max(event_time))) - epoch(date_trunc('second', min(event_time))) AS duration
  FROM pw GROUP BY session_id
),
r AS (
  SELECT day, n, duration,
         row_number() OVER (PARTITION BY day ORDER BY n) - 1 AS rn_n,
         row_number() OVER (PARTITION BY day ORDER BY duration) - 1 AS rn_d,
         count(*) OVER (PARTITION BY day) AS k
  FROM s
)
SELECT day, count(*)::BIGINT AS sessions, avg(n) AS avg_events_per_session,
       CAST(max(CASE WHEN rn_n = k // 2 THEN n END) AS DOUBLE) AS median_events_per_session,
       avg(duration) AS avg_duration_sec,
       CAST(max(CASE WHEN rn_d = k // 2 THEN duration END) AS DOUBLE) AS median_duration_sec,
       avg(CASE WHEN n = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate
FROM r GROUP BY day
"""


def referrer_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   start_day=None, end_day=None) -> DataFrame:
    """Daily traffic per referrer with its share of the day."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["referrer_daily"])
    start, end = _window(ev, start_day, end_day)
    return marts.referrer_daily(ev.prepared, start, end)


REFERRER_DAILY_SQL = EVENT_CTES + """,
r AS (
  SELECT day, CASE WHEN referrer = '' THEN '(direct)' ELSE referrer END AS referrer,
         count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
         count_if(event_type = 'view') AS views, count_if(event_type = 'click') AS clicks
  FROM pw GROUP BY 1, 2
)
SELECT day, referrer, events::BIGINT AS events, users::BIGINT AS users, sessions::BIGINT AS sessions,
       views::BIGINT AS views, clicks::BIGINT AS clicks,
       CASE WHEN views = 0 THEN 0.0 ELSE clicks / views END AS ctr,
       events / sum(events) OVER (PARTITION BY day) AS traffic_share
FROM r
"""


def user_cohorts_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       start_day=None, end_day=None) -> DataFrame:
    """Daily new versus returning users and activity segments."""
    ev = load_events(spark, tables_dir, as_of, MART_COLUMNS["user_cohorts_daily"])
    start, end = _window(ev, start_day, end_day)
    return marts.user_cohorts_daily(ev.prepared, start, end)


USER_COHORTS_DAILY_SQL = EVENT_CTES + """,
ud AS (
  SELECT day, user_id, count(*) AS c, min(day) OVER (PARTITION BY user_id) AS first_day
  FROM prepared GROUP BY day, user_id
)
SELECT ud.day, count_if(first_day = ud.day)::BIGINT AS new_users,
       count_if(first_day < ud.day)::BIGINT AS returning_users,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(first_day = ud.day) / count(*) END AS new_share,
       count_if(c >= 5)::BIGINT AS heavy_users, count_if(c BETWEEN 2 AND 4)::BIGINT AS medium_users,
       count_if(c = 1)::BIGINT AS light_users
FROM ud, win WHERE ud.day BETWEEN win.start_day AND win.end_day
GROUP BY ud.day
"""


def session_metrics_5m(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per five-minute window, session and user: counts by type and distinct paths."""
    return prepare.session_metrics_5m(load_events(spark, tables_dir, as_of, ["event_time", "session_id", "user_id", "event_type", "page_path"]).prepared)


SESSION_METRICS_5M_SQL = EVENT_CTES + """
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, session_id, user_id,
       count(*)::BIGINT AS events_count, count_if(event_type = 'click')::BIGINT AS clicks,
       count_if(event_type = 'view')::BIGINT AS views, count_if(event_type = 'purchase')::BIGINT AS purchases,
       count_if(event_type = 'login')::BIGINT AS logins, count_if(event_type = 'signup')::BIGINT AS signups,
       count_if(event_type = 'logout')::BIGINT AS logouts, count(DISTINCT page_path)::BIGINT AS uniq_pages
FROM prepared GROUP BY 1, 2, 3
"""


def merge_session_metric_partials(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Session metrics computed per source channel, then added up by key.

    This is how an additive table combines partial rows that arrive from
    separate loads: counts add exactly, while the distinct page counts of the
    parts are summed and can exceed the exact figure.
    """
    prep = load_events(spark, tables_dir, as_of, ["event_time", "session_id", "user_id", "event_type", "page_path", "source"]).prepared
    partials = prepare.session_metrics_5m(prep, extra_keys=["source"])
    return prepare.merge_additive(partials, prepare.SESSION_METRIC_KEYS, prepare.SESSION_METRIC_COUNTS)


MERGE_SESSION_METRIC_PARTIALS_SQL = EVENT_CTES + """,
parts AS (
  SELECT source, to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, session_id, user_id,
         count(*) AS events_count, count_if(event_type = 'click') AS clicks,
         count_if(event_type = 'view') AS views, count_if(event_type = 'purchase') AS purchases,
         count_if(event_type = 'login') AS logins, count_if(event_type = 'signup') AS signups,
         count_if(event_type = 'logout') AS logouts, count(DISTINCT page_path) AS uniq_pages
  FROM prepared GROUP BY 1, 2, 3, 4
)
SELECT window_start, session_id, user_id,
       sum(events_count)::BIGINT AS events_count, sum(clicks)::BIGINT AS clicks, sum(views)::BIGINT AS views,
       sum(purchases)::BIGINT AS purchases, sum(logins)::BIGINT AS logins, sum(signups)::BIGINT AS signups,
       sum(logouts)::BIGINT AS logouts, sum(uniq_pages)::BIGINT AS uniq_pages
FROM parts GROUP BY 1, 2, 3
"""
