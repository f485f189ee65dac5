"""Runs of the reports on experiments, restated figures and user segments, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT_AS_OF, as_utc, shared_dir
from clickweave.functions.columns import lit_ts
from clickweave.operators import reporting, segments
from clickweave.plans.event_store import EVENT_CTES, load_events


def experiment_results(spark: SparkSession, tables_dir: str, experiment: str = "checkout", start="2026-05-01T00:00:00Z",
                       end="2026-06-01T00:00:00Z") -> DataFrame:
    """Conversion of both variants of an experiment between two moments, and whether they differ by more than chance."""
    start, end = as_utc(start), as_utc(end)
    prep = load_events(spark, tables_dir, end, ["event_time", "user_id", "event_type"], last=end - start).prepared
    during = (F.col("event_time") >= lit_ts(start)) & (F.col("event_time") < lit_ts(end))
    return reporting.experiment_results(prep.where(during), experiment)


# DuckDB has no normal distribution, so this leaves out the p-value.
EXPERIMENT_CONVERSION_SQL = EVENT_CTES + """,
dealt AS (
  SELECT user_id, event_type, CASE WHEN sha256('checkout:' || user_id)[1] IN ('0', '1', '2', '3', '4', '5', '6', '7') THEN 'a' ELSE 'b' END AS variant
  FROM prepared WHERE event_time >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
counted AS (
  SELECT v.variant, count(DISTINCT user_id)::BIGINT AS users,
         (count(DISTINCT user_id) FILTER (event_type = 'purchase'))::BIGINT AS buyers
  FROM (VALUES ('a'), ('b')) v(variant) LEFT JOIN dealt USING (variant) GROUP BY v.variant
)
SELECT variant, users, buyers, buyers / nullif(users, 0) AS conversion,
       CASE variant WHEN 'b' THEN buyers / nullif(users, 0) - (SELECT buyers / nullif(users, 0) FROM counted WHERE variant = 'a') END AS difference
FROM counted
"""


def restated_kpis(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each day's figures as known 1, 7 and 30 days after it began, beside the final count."""
    ev = load_events(spark, tables_dir, as_of)
    return reporting.restated_kpis(ev.valid, ev.as_of)


# Prepares the events again for each moment.
RESTATED_KPIS_SQL = EVENT_CTES + """,
finals AS (SELECT day, count(*)::BIGINT AS final_events FROM prepared GROUP BY day),
grid AS (
  SELECT day, age_days, final_events, (day + age_days)::DATE AS moment FROM finals, (VALUES (1), (7), (30)) a(age_days)
  WHERE day + age_days <= DATE '2026-06-01'
),
known AS (
  SELECT m.moment, k.user_id, k.event_type, CAST(k.event_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT DISTINCT moment FROM grid) m JOIN keyed k ON CAST(k.cleaned_time AT TIME ZONE 'UTC' AS DATE) < m.moment
  QUALIFY row_number() OVER (PARTITION BY m.moment, k.dedup_key ORDER BY k.cleaned_time DESC, k.event_id DESC, k.event_time DESC,
                             k.user_id DESC, k.event_type DESC) = 1
)
SELECT g.day, g.age_days, count(k.day)::BIGINT AS events, count(DISTINCT k.user_id)::BIGINT AS users,
       count_if(k.event_type = 'purchase')::BIGINT AS purchases, g.final_events, count(k.day) / g.final_events AS known_share
FROM grid g LEFT JOIN known k ON k.moment = g.moment AND k.day = g.day GROUP BY g.day, g.age_days, g.final_events
"""


def user_segments(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five groups of users by how much, how often and how recently they were active."""
    ev = load_events(spark, tables_dir, as_of, ["event_time", "user_id", "event_type"])
    shared_dir(spark)  # applies the checkpoint folder
    return segments.user_segments(ev.prepared, ev.today)
