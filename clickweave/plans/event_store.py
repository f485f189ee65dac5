"""Loading the event tables and deriving the shared intermediate frames.

Every run reads the stored raw table, derives valid, invalid and prepared
events with the operators, and hands them to the query. All of it is one lazy
plan per query: Catalyst prunes the raw columns a query does not need, and the
filters of a query reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickweave.config import as_utc, prepare_session
from clickweave.operators.prepare import prepare_events
from clickweave.operators.validate import invalid_events, valid_events
from clickweave.sources.tables import read_table


@dataclass
class EventFrames:
    raw: DataFrame
    valid: DataFrame
    invalid: DataFrame
    prepared: DataFrame
    as_of: dt.datetime

    @property
    def today(self) -> dt.date:
        return self.as_of.date()


def load_events(spark: SparkSession, tables_dir: str, as_of=None, columns=None,
                last: dt.timedelta | None = None) -> EventFrames:
    """Raw events of ``tables_dir`` and the frames derived from them.

    ``as_of`` is the processing instant: it stamps ``prepared_time`` and anchors
    every "last N days" range. ``columns`` limits the prepared frame to the
    columns a query reads, so the scan and the deduplication shuffle carry no
    others. ``last`` limits it to the events of that time before ``as_of``, from
    midnight on if it is a day or more.
    """
    prepare_session(spark)
    as_of = as_utc(as_of)
    raw = read_table(spark, tables_dir, "raw_events")
    valid = valid_events(raw)
    since = as_of - last if last else None
    if last and last.days:
        since = since.replace(hour=0, minute=0, second=0, microsecond=0)
    return EventFrames(raw=raw, valid=valid, invalid=invalid_events(raw),
                       prepared=prepare_events(valid, as_of, columns, since), as_of=as_of)


# Prepared columns each mart reads.
MART_COLUMNS = {
    "kpi_daily": ["event_time", "user_id", "session_id", "event_type"],
    "pages_daily": ["event_time", "page_path", "event_type", "user_id", "session_id", "props_json"],
    "session_quality_daily": ["event_time", "session_id"],
    "referrer_daily": ["event_time", "referrer", "user_id", "session_id", "event_type"],
    "user_cohorts_daily": ["event_time", "user_id"],
}


# DuckDB statements that state the same derivations over the stored raw table;
# every DuckDB statement of the package starts with them. Ties on cleaned_time
# go to the greatest event_id, then the remaining columns in table order; the
# Spark operator also ranks event_id first, then the columns it carries.
EVENT_CTES = """
WITH valid AS (
  SELECT event_id, event_time, user_id, session_id, device_id, event_type, page_url, referrer,
         user_agent, ip, props_json, source, source_topic, source_partition, source_offset,
         source_object, source_row_number, ingest_run_id, received_time AS cleaned_time
  FROM raw_events
  WHERE coalesce(user_id, '') <> '' AND coalesce(session_id, '') <> '' AND coalesce(page_url, '') <> ''
    AND event_type IN ('click', 'view', 'purchase', 'signup', 'login', 'logout')
),
invalid AS (
  SELECT *, 'VALIDATION_FAILED' AS error_code,
         (CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user_id; ' ELSE '' END ||
          CASE WHEN coalesce(session_id, '') = '' THEN 'missing_session_id; ' ELSE '' END ||
          CASE WHEN coalesce(page_url, '') = '' THEN 'missing_page_url; ' ELSE '' END ||
          CASE WHEN coalesce(event_type IN ('click', 'view', 'purchase', 'signup', 'login', 'logout'), false)
               THEN '' ELSE 'bad_event_type; ' END) AS error_message
  FROM raw_events
  WHERE NOT (coalesce(user_id, '') <> '' AND coalesce(session_id, '') <> '' AND coalesce(page_url, '') <> ''
    AND coalesce(event_type IN ('click', 'view', 'purchase', 'signup', 'login', 'logout'), false))
),
keyed AS (
  SELECT *, CASE source
              WHEN 'kafka' THEN concat_ws(':', source_topic, CAST(source_partition AS VARCHAR), CAST(source_offset AS VARCHAR))
              WHEN 'csv' THEN concat_ws(':', source_object, CAST(source_row_number AS VARCHAR))
              ELSE event_id END AS dedup_key
  FROM valid
),
dedup AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY cleaned_time DESC, event_id DESC, event_time DESC,
      user_id DESC, session_id DESC, device_id DESC, event_type DESC, page_url DESC, referrer DESC,
      user_agent DESC, ip DESC, props_json DESC, source DESC, source_topic DESC, source_partition DESC,
      source_offset DESC, source_object DESC, source_row_number DESC, ingest_run_id DESC) = 1
),
props AS (
  SELECT *,
    CASE WHEN json_valid(props_json) AND json_type(props_json) = 'OBJECT' THEN props_json END AS pj
  FROM dedup
),
prepared AS (
  SELECT event_id, event_time, user_id, session_id, device_id, event_type, page_url, referrer,
    user_agent, ip, props_json, source, source_topic, source_partition, source_offset, source_object,
    source_row_number, ingest_run_id, cleaned_time, dedup_key,
    TIMESTAMPTZ '2026-06-01 00:00:00+00' AS prepared_time,
    split_part(page_url, '?', 1) AS page_path,
    CASE WHEN strpos(page_url, '?') > 0 THEN substr(page_url, strpos(page_url, '?') + 1) ELSE '' END AS page_query,
    coalesce(CASE WHEN json_type(pj, '$.event_title') = 'VARCHAR' THEN json_extract_string(pj, '$.event_title') END, '') AS props_event_title,
    coalesce(CASE WHEN json_type(pj, '$.element_id') = 'VARCHAR' THEN json_extract_string(pj, '$.element_id') END, '') AS props_element_id,
    coalesce(CASE WHEN trunc(TRY_CAST(json_extract_string(pj, '$.x') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
                  THEN CAST(trunc(TRY_CAST(json_extract_string(pj, '$.x') AS DOUBLE)) AS INTEGER) END, 0) AS props_x,
    coalesce(CASE WHEN trunc(TRY_CAST(json_extract_string(pj, '$.y') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
                  THEN CAST(trunc(TRY_CAST(json_extract_string(pj, '$.y') AS DOUBLE)) AS INTEGER) END, 0) AS props_y,
    CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM props
),
win AS (
  SELECT greatest(DATE '2026-06-01' - INTERVAL 119 DAY, min(day))::DATE AS start_day, DATE '2026-06-01' AS end_day
  FROM prepared
),
pw AS (
  SELECT p.* FROM prepared p, win WHERE p.day BETWEEN win.start_day AND win.end_day
)
"""
