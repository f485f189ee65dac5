"""Runs of the queries about what users do over time, over a folder of tables.

Each ``*_SQL`` constant states the same result as a DuckDB query over the stored tables, in a
plainer way: it pairs events where the operators go by their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import DEFAULT_AS_OF, shared_dir
from clickweave.operators import journeys, propensity
from clickweave.plans.event_store import EVENT_CTES, load_events


def sessionized_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily session quality with sessions cut by 30 minutes of inactivity, beside the clients' own sessions."""
    return journeys.sessionized_metrics(load_events(spark, tables_dir, as_of, ["event_time", "user_id", "session_id"]).prepared)


SESSIONIZED_METRICS_SQL = EVENT_CTES + """,
gaps AS (
  SELECT user_id, event_time, dedup_key,
         coalesce(event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE, true)::INT AS starts
  FROM prepared WINDOW w AS (PARTITION BY user_id ORDER BY event_time, dedup_key)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, dedup_key) AS s FROM gaps),
own AS (
  SELECT CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         epoch(date_trunc('second', max(event_time))) - epoch(date_trunc('second', min(event_time))) AS d
  FROM numbered GROUP BY user_id, s
),
client AS (
  SELECT CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         epoch(date_trunc('second', max(event_time))) - epoch(date_trunc('second', min(event_time))) AS d
  FROM prepared GROUP BY session_id
),
a AS (
  SELECT day, count(*) AS sessions, avg(n) AS an, list_sort(list(n))[count(*) // 2 + 1] AS mn, avg(d) AS ad,
         list_sort(list(d))[count(*) // 2 + 1] AS md, avg((n = 1)::INT) AS b
  FROM own GROUP BY day
),
c AS (SELECT day, count(*) AS sessions, avg(d) AS ad, avg((n = 1)::INT) AS b FROM client GROUP BY day)
SELECT day, coalesce(a.sessions, 0)::BIGINT AS sessions, an AS avg_events_per_session, mn::DOUBLE AS median_events_per_session,
       a.ad AS avg_duration_sec, md::DOUBLE AS median_duration_sec, a.b AS bounce_rate,
       coalesce(c.sessions, 0)::BIGINT AS client_sessions, c.ad AS client_avg_duration_sec, c.b AS client_bounce_rate
FROM a FULL JOIN c USING (day)
"""


def conversion_funnel(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users of each day who view, then click, then buy within seven days."""
    return journeys.conversion_funnel(load_events(spark, tables_dir, as_of, ["event_time", "user_id", "event_type"]).prepared)


CONVERSION_FUNNEL_SQL = EVENT_CTES + """,
entries AS (SELECT user_id, day, min(event_time) AS entry FROM prepared WHERE event_type = 'view' GROUP BY ALL),
clicked AS (
  SELECT e.user_id, e.day, e.entry, min(c.event_time) AS click
  FROM entries e LEFT JOIN prepared c ON c.user_id = e.user_id AND c.event_type = 'click'
       AND c.event_time BETWEEN e.entry AND e.entry + INTERVAL 168 HOUR
  GROUP BY ALL
),
bought AS (
  SELECT k.user_id, k.day, any_value(k.click) AS click, min(b.event_time) AS purchase
  FROM clicked k LEFT JOIN prepared b ON b.user_id = k.user_id AND b.event_type = 'purchase'
       AND b.event_time BETWEEN k.click AND k.entry + INTERVAL 168 HOUR
  GROUP BY k.user_id, k.day
)
SELECT day, count(*)::BIGINT AS viewers, count(click)::BIGINT AS clickers, count(purchase)::BIGINT AS buyers,
       count(click) / count(*) AS view_to_click,
       CASE WHEN count(click) = 0 THEN 0.0 ELSE count(purchase) / count(click) END AS click_to_purchase
FROM bought GROUP BY day
"""

_DOMAIN_CTE = """,
hosts AS (
  SELECT *, regexp_replace(regexp_replace(regexp_extract(referrer, '^[^/?#]*://([^/?#]*)', 1), '^.*@', '', 's'), ':[0-9]*$', '') AS host
  FROM prepared
),
sites AS (
  SELECT * EXCLUDE (host), CASE WHEN referrer = '' THEN '(direct)' WHEN starts_with(referrer, '/') THEN '(internal)' WHEN host = '' THEN '(other)'
         ELSE translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS domain
  FROM hosts
)
"""


def referrer_domains(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily traffic per referring host."""
    return journeys.referrer_domains(load_events(
        spark, tables_dir, as_of, ["event_time", "referrer", "user_id", "session_id", "event_type"]).prepared)


REFERRER_DOMAINS_SQL = EVENT_CTES + _DOMAIN_CTE + """
SELECT day, domain, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT session_id)::BIGINT AS sessions, count_if(event_type = 'view')::BIGINT AS views,
       count_if(event_type = 'click')::BIGINT AS clicks,
       CASE WHEN count_if(event_type = 'view') = 0 THEN 0.0 ELSE count_if(event_type = 'click') / count_if(event_type = 'view') END AS ctr,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS traffic_share
FROM sites GROUP BY day, domain
"""


def purchase_attribution(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchases by the site that first and last brought the user in the 30 days before."""
    return journeys.purchase_attribution(load_events(
        spark, tables_dir, as_of, ["event_time", "referrer", "user_id", "event_type"]).prepared)


PURCHASE_ATTRIBUTION_SQL = EVENT_CTES + _DOMAIN_CTE + """,
touched AS (
  SELECT p.dedup_key, coalesce(arg_min(t.domain, {'at': t.event_time, 'd': t.domain}), '(direct)') AS first,
         coalesce(arg_min(t.domain, {'at': -epoch_us(t.event_time), 'd': t.domain}), '(direct)') AS last
  FROM sites p LEFT JOIN sites t ON t.user_id = p.user_id AND t.domain NOT IN ('(direct)', '(internal)')
       AND t.event_time BETWEEN p.event_time - INTERVAL 720 HOUR AND p.event_time
  WHERE p.event_type = 'purchase' GROUP BY p.dedup_key
),
sides AS (SELECT first AS domain, 1 AS f, 0 AS l FROM touched UNION ALL SELECT last, 0, 1 FROM touched)
SELECT domain, sum(f)::BIGINT AS first_touch, sum(l)::BIGINT AS last_touch FROM sides GROUP BY domain
"""


def weekly_retention(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many users of each weekly cohort come back in each later week."""
    return journeys.weekly_retention(load_events(spark, tables_dir, as_of, ["event_time", "user_id"]).prepared)


WEEKLY_RETENTION_SQL = EVENT_CTES + """,
active AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM prepared),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
weeks AS (SELECT DISTINCT cohort_week, unnest(range(0, (date_diff('day', cohort_week, (SELECT max(week) FROM active)) // 7) + 1)) AS n FROM cohorts)
SELECT w.cohort_week, w.n::INT AS week_number, (SELECT count(*) FROM cohorts c WHERE c.cohort_week = w.cohort_week)::BIGINT AS cohort_users,
       count(a.user_id)::BIGINT AS active_users, count(a.user_id) / count(DISTINCT c.user_id) AS retention
FROM weeks w JOIN cohorts c USING (cohort_week)
     LEFT JOIN active a ON a.user_id = c.user_id AND a.week = w.cohort_week + (7 * w.n)::INT
GROUP BY ALL
"""


def page_flows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where visitors go from each page, with where visits start and end."""
    return journeys.page_flows(load_events(
        spark, tables_dir, as_of, ["event_time", "user_id", "session_id", "event_type", "page_path"]).prepared)


PAGE_FLOWS_SQL = EVENT_CTES + """,
visits AS (
  SELECT user_id, session_id, list(page_path ORDER BY event_time, dedup_key) AS pages
  FROM prepared WHERE event_type = 'view' GROUP BY ALL
),
whole AS (SELECT user_id, session_id, list_concat(['(entry)'], pages, ['(exit)']) AS pages FROM visits),
steps AS (
  SELECT user_id, session_id, unnest(pages[:-2]) AS from_page, unnest(pages[2:]) AS to_page FROM whole
)
SELECT from_page, to_page, count(*)::BIGINT AS steps, count(DISTINCT (user_id, session_id))::BIGINT AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE from_page <> to_page GROUP BY from_page, to_page
"""


def purchase_propensity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely each user known two weeks ago was to buy since then, and who did."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id", "event_type"])
    shared_dir(spark)  # applies the checkpoint folder
    return propensity.purchase_propensity(ev.prepared, ev.as_of)
