"""Batch jobs over a folder of tables: channel ingestion, storing, retention,
incremental preparation, mart refresh and exports.

Each job writes into the event store it is given, or into one under a fresh folder
of the shared working folder (``spark.checkpoint.dir``), and returns what it
committed, read back from the store. Jobs only move a cursor or append to the
ledger after the tables they feed are committed, so a job that dies half-way is
simply rerun, and a second run on the same store changes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT_AS_OF, as_utc, new_run_dir, prepare_session
from clickweave.functions.columns import lit_day, lit_ts
from clickweave.operators import marts
from clickweave.operators.prepare import incremental_slice, latest_wins, prepare_events
from clickweave.operators.validate import invalid_events, valid_events
from clickweave.schemas import (
    HTTP_ALLOWED_KEYS,
    MART_NAMES,
    PIPELINE_MARTS,
    PIPELINE_PREPARE,
    PREPARED_COLUMNS,
    RAW_COLUMNS,
)
from clickweave.sinks.store import EventStore, day_list, days_between, write_table
from clickweave.sources import csv as csv_source
from clickweave.sources import http as http_source
from clickweave.sources.http import http_to_raw
from clickweave.sources.kafka import kafka_to_raw
from clickweave.sources.tables import read_table
from clickweave.sources.unify import unify_raw

CSV_SOURCE = "s3"
CSV_BUCKET = "events-landing"


def new_store(spark: SparkSession, job: str) -> EventStore:
    """A fresh event store for one run of ``job`` under the shared folder."""
    return EventStore(spark, new_run_dir(spark, job))


# Channels.

def planned_files(store: EventStore, new: DataFrame, load: str) -> DataFrame:
    """The files that the load of this name takes, written down before any of them is loaded.

    A load that died is repeated with the same files, so its rows and the ledger always agree;
    files that have come since are left to the next load.
    """
    columns = ["object_key", "etag"]
    if store.has_plain("planned_loads"):
        earlier = store.read_plain("planned_loads").where(F.col("load") == load)
        if not earlier.isEmpty():
            return earlier.select(*columns)
    store.append_plain(new.select(F.lit(load).alias("load"), *columns), "planned_loads")
    return store.read_plain("planned_loads").where(F.col("load") == load).select(*columns)


def record_files(store: EventStore, files: DataFrame, as_of: dt.datetime, source: str, bucket: str) -> None:
    """Add loaded files to the ledger, unless it has them."""
    loaded = store.read_plain("ingested_objects").where((F.col("source") == source) & (F.col("bucket") == bucket))
    missing = files.join(loaded, "object_key", "left_anti").checkpoint()
    store.append_plain(csv_source.ledger_rows(missing, source, bucket, as_of), "ingested_objects")


def ingest_csv_batch(store: EventStore, listing: DataFrame, run_id: str, as_of: dt.datetime,
                     source: str = CSV_SOURCE, bucket: str = CSV_BUCKET,
                     prefix: str = csv_source.EVENT_FILE_PREFIX) -> DataFrame:
    """Load event files the store's ledger has not seen, then record them in the ledger.

    The listing is matched against the ledger on keys only; contents are read for the new
    files alone. The load is named after the length of the ledger. If it dies before the
    ledger grows, the next run finishes it under the same name, which adds no row twice.
    """
    keys, ledger = listing.select("object_key", "etag"), store.read_plain("ingested_objects")
    load = f"csv#{ledger.count()}"
    new = planned_files(store, csv_source.discover_new_files(keys, ledger, source, bucket, prefix), load)
    files = listing.join(new.select("object_key"), "object_key", "left_semi")
    store.append(csv_source.csv_to_raw(csv_source.read_contract_csv(files), run_id, as_of), "raw_events", load)
    record_files(store, new, as_of, source, bucket)
    return store.read("raw_events").where(F.col("ingest_run_id") == run_id)


CSV_INGEST_COLUMNS = ["event_id", "event_time", "received_time", "user_id", "session_id", "device_id", "event_type",
                      "page_url", "referrer", "user_agent", "ip", "props_json", "source", "source_object",
                      "source_row_number", "raw_payload", "ingest_run_id"]


def csv_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, run_id: str | None = None,
               store: EventStore | None = None) -> DataFrame:
    """Load CSV event files not yet in the ledger into raw rows, then record them.

    The object listing (with contents) and the ledger are read from
    ``tables_dir``; the store of this run starts from that ledger.
    """
    prepare_session(spark)
    as_of = as_utc(as_of)
    store = store or new_store(spark, "csv_ingest")
    store.init_plain(read_table(spark, tables_dir, "ingested_objects"), "ingested_objects")
    listing = read_table(spark, tables_dir, "csv_objects")
    loaded = ingest_csv_batch(store, listing, run_id or csv_source.default_run_id(as_of), as_of)
    return loaded.select(*CSV_INGEST_COLUMNS)


def discover_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event files of the listing that the ledger has not recorded for this source and bucket."""
    prepare_session(spark)
    listing = read_table(spark, tables_dir, "csv_objects").select("object_key", "etag")
    return csv_source.discover_new_files(listing, read_table(spark, tables_dir, "ingested_objects"),
                                         CSV_SOURCE, CSV_BUCKET)


def ingest_http_batch(store: EventStore, requests: DataFrame) -> DataFrame:
    """Append the raw rows of accepted requests that the raw table does not hold yet."""
    return append_new(store, http_to_raw(requests))


def append_new(store: EventStore, raw: DataFrame, batch: str | None = None) -> DataFrame:
    """Append raw rows, leaving out requests and messages that the raw table already holds.

    A named batch that the table has is not added again.

    Their event ids derive from request id and position, or from topic, partition and
    offset, so a rerun finds every id and appends nothing. File rows are new by the
    ledger. The lookup is a join on (day, event_id), so only the days the batch touches
    are read.
    """
    raw = raw.withColumn("day", F.to_date("event_time")).persist()
    fresh = raw
    if store.has_versions("raw_events"):
        known = store.read("raw_events").where("source != 'csv'").select("source", "day", "event_id")
        fresh = raw.join(known, ["source", "day", "event_id"], "left_anti").select(raw.columns)
    store.append(fresh, "raw_events", batch)
    raw.unpersist()
    return fresh.drop("day")


def http_ingest(spark: SparkSession, tables_dir: str, store: EventStore | None = None) -> DataFrame:
    """Raw rows of the events of accepted HTTP requests, appended to the raw table."""
    prepare_session(spark)
    store = store or new_store(spark, "http_ingest")
    ingest_http_batch(store, read_table(spark, tables_dir, "event_requests"))
    return store.read("raw_events").select(*RAW_COLUMNS)


def unified_raw(spark: SparkSession, tables_dir: str, as_of: dt.datetime,
                store: EventStore | None = None) -> DataFrame:
    """Raw rows of all three channels: HTTP requests, stream messages and new CSV files."""
    http = http_to_raw(read_table(spark, tables_dir, "event_requests"))
    stream = kafka_to_raw(read_table(spark, tables_dir, "stream_messages"))
    listing = read_table(spark, tables_dir, "csv_objects")
    ledger = store.read_plain("ingested_objects") if store else read_table(spark, tables_dir, "ingested_objects")
    new = csv_source.discover_new_files(listing.select("object_key", "etag"), ledger, CSV_SOURCE, CSV_BUCKET)
    files = listing.join(new.select("object_key"), "object_key", "left_semi")
    csv = csv_source.csv_to_raw(csv_source.read_contract_csv(files), csv_source.default_run_id(as_of), as_of)
    return unify_raw(http, stream, csv)


def unify_channels(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Batch load of all three channels into one raw table of the common 20-column shape."""
    prepare_session(spark)
    return unified_raw(spark, tables_dir, as_utc(as_of))


def channel_kpi_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      store: EventStore | None = None) -> DataFrame:
    """End to end: load all channels, validate, deduplicate, store, and build daily KPIs from them.

    The KPIs cover every day with prepared rows. They are computed from the
    tables read back from the store, which also cuts the lineage of the load.
    """
    prepare_session(spark)
    as_of = as_utc(as_of)
    store = store or new_store(spark, "channel_kpi_daily")
    store.init_plain(read_table(spark, tables_dir, "ingested_objects"), "ingested_objects")
    append_new(store, unified_raw(spark, tables_dir, as_of, store))
    listing = read_table(spark, tables_dir, "csv_objects").select("object_key", "etag")
    loaded = store.read("raw_events").where(F.col("source") == "csv").select(
        F.col("source_object").alias("object_key")).distinct()
    new = csv_source.discover_new_files(listing.join(loaded, "object_key", "left_semi"),
                                        store.read_plain("ingested_objects"), CSV_SOURCE, CSV_BUCKET)
    store.append_plain(csv_source.ledger_rows(new, CSV_SOURCE, CSV_BUCKET, as_of), "ingested_objects")
    stored = store_events(store, store.read("raw_events").drop("day"), as_of)
    return marts.kpi_daily(stored["prepared"], stored["invalid"], None, None)


# Storing and retention.

def store_events(store: EventStore, raw_rows: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Write valid, invalid and prepared tables for raw rows already in the store.

    Each table's days are replaced whole, so a second run over the same rows changes
    nothing. Returns the tables read back.
    """
    write_table(valid_events(raw_rows), "valid_events", store, day_list(raw_rows), clustered=True)
    write_table(invalid_events(raw_rows), "invalid_events", store, day_list(raw_rows, "received_time"))
    valid_back = store.read("valid_events").drop("day")
    prepared = prepare_events(valid_back, as_of)
    store.replace_days(prepared, "prepared_events", day_list(valid_back))
    return {
        "raw": store.read("raw_events").drop("day"),
        "valid": valid_back,
        "invalid": store.read("invalid_events").drop("day"),
        "prepared": store.read_current("prepared_events").select(*PREPARED_COLUMNS),
    }


def write_event_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       store: EventStore | None = None) -> DataFrame:
    """Store raw, valid, invalid and prepared events partitioned by day; return raw read back."""
    prepare_session(spark)
    as_of = as_utc(as_of)
    store = store or new_store(spark, "write_event_tables")
    write_table(read_table(spark, tables_dir, "raw_events"), "raw_events", store)
    store_events(store, store.read("raw_events").drop("day"), as_of)
    return store.read("raw_events").select(*RAW_COLUMNS, "day")


def apply_retention(store: EventStore, as_of: dt.datetime, days: int = 30) -> None:
    """Remove raw rows by event time and invalid rows by arrival time, ``days`` after it.

    Only days with expired rows are rewritten; of these, at most the last keeps some.
    Downstream tables keep their copies.
    """
    horizon = as_of - dt.timedelta(days=days)
    for table, time_col in (("raw_events", "event_time"), ("invalid_events", "received_time")):
        old = store.read(table).where(F.col("day") <= lit_day(horizon.date()))
        expired = old.where(F.col(time_col) <= lit_ts(horizon)).select("day").distinct()
        store.replace_days(old.where(F.col(time_col) > lit_ts(horizon)), table, expired)


def retention(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
              store: EventStore | None = None) -> DataFrame:
    """Store raw and invalid events, expire old rows, and return the raw rows that remain."""
    prepare_session(spark)
    as_of = as_utc(as_of)
    store = store or new_store(spark, "apply_retention")
    raw = read_table(spark, tables_dir, "raw_events")
    write_table(raw, "raw_events", store)
    write_table(invalid_events(raw), "invalid_events", store)
    apply_retention(store, as_of, days)
    return store.read("raw_events").select("event_id", "event_time", "received_time", "user_id", "session_id",
                                           "source", "source_object", "source_row_number", "source_offset")


# Incremental preparation.

INCREMENTAL_COLUMNS = ["dedup_key", "event_time", "user_id", "session_id", "event_type", "page_url", "page_path",
                       "page_query", "cleaned_time", "props_event_title", "props_element_id", "props_x", "props_y",
                       "prepared_time"]


def prepare_increment(store: EventStore, valid: DataFrame, as_of: dt.datetime, delay_seconds: int = 10) -> DataFrame:
    """Prepare the valid rows cleaned since the cursor and merge them into the prepared table.

    The merge rewrites only the event days that hold an older copy: existing rows
    of those days and the new rows go through latest-wins on ``dedup_key``
    (newest ``prepared_time``, then newest ``cleaned_time``). The cursor
    moves to ``as_of - delay`` after the prepared table is committed. Returns
    the prepared rows of the slice.
    """
    last_ts = store.cursor(PIPELINE_PREPARE)
    upper = as_of - dt.timedelta(seconds=delay_seconds)
    # The slice bounds are literals, so recomputing the batch from its lineage
    # (after a lost executor) gives the same rows; persisting only saves work.
    batch = prepare_events(incremental_slice(valid, "cleaned_time", last_ts, as_of, delay_seconds), as_of).persist()
    merge_into_prepared(store, batch)
    store.set_cursor(PIPELINE_PREPARE, max(upper, last_ts))
    return batch


def merge_into_prepared(store: EventStore, batch: DataFrame) -> DataFrame:
    """Merge prepared rows into the day-versioned prepared table, latest version per key winning.

    Only days on which the table holds one of the batch's keys are rewritten; finding them
    reads two columns of the table. New events are added to their days, so a merge costs as
    much as its batch, not as the history of its days. A redelivery may carry another event
    day than the copy it replaces. The merged rows go to a new version, so reading the
    current version while writing needs no intermediate copy. Returns the changed days.
    """
    combined, rewritten = batch.select(*PREPARED_COLUMNS), None
    if store.has_versions("prepared_events"):
        existing = store.read_current("prepared_events")
        keys = batch.select(F.col("dedup_key").alias("new_key"))
        older = existing.join(keys, F.col("dedup_key").eqNullSafe(F.col("new_key")), "left_semi")
        rewritten = older.select("day").distinct().checkpoint()
        days = F.broadcast(rewritten.withColumnRenamed("day", "old_day"))
        existing = existing.join(days, F.col("day").eqNullSafe(F.col("old_day")), "left_semi")
        combined = existing.select(*PREPARED_COLUMNS).unionByName(combined)
    ordered = combined.withColumn("_version", F.struct("prepared_time", "cleaned_time"))
    merged = latest_wins(ordered.drop("prepared_time", "cleaned_time")
                         .withColumn("prepared_time", F.col("_version.prepared_time"))
                         .withColumn("cleaned_time", F.col("_version.cleaned_time")),
                         ["dedup_key"], "_version").drop("_version").select(*PREPARED_COLUMNS)
    return store.merge_days(merged, "prepared_events", rewritten).select("day")


def incremental_prepare(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, delay_seconds: int = 10,
                        store: EventStore | None = None) -> DataFrame:
    """Prepare only valid events cleaned since the stored cursor and merge them in.

    The store starts from the cursors of ``tables_dir``; its prepared table
    starts as the preparation of the rows cleaned up to the cursor, which is
    what earlier runs would have committed.
    """
    prepare_session(spark)
    as_of = as_utc(as_of)
    store = store or new_store(spark, "incremental_prepare")
    store.init_cursors(read_table(spark, tables_dir, "etl_state"))
    valid = valid_events(read_table(spark, tables_dir, "raw_events"))
    if not store.has_versions("prepared_events"):
        last_ts = store.cursor(PIPELINE_PREPARE)
        earlier = prepare_events(valid.where(F.col("cleaned_time") <= F.lit(last_ts)), last_ts)
        store.replace_days(earlier, "prepared_events", day_list(earlier))
    return prepare_increment(store, valid, as_of, delay_seconds).select(*INCREMENTAL_COLUMNS)


# Mart refresh.

def refresh_marts(store: EventStore, as_of: dt.datetime, backfill_days: int = 120) -> DataFrame | None:
    """Recompute all five marts over the refresh window and move the cursor.

    The window comes from the prepared table (the cursor never narrows it).
    Each mart replaces the window's days, stamped with ``calculated_at``; a day
    that lost its rows becomes empty. Returns the committed rows per mart and
    day, or None when the window says not to run. The cursor moves either way, to a few seconds
    before ``as_of``, since rows of the last moment may still be on their way.
    """
    stored = store.read_current("prepared_events")
    prep = stored.select(*PREPARED_COLUMNS)
    win = marts.mart_window(prep, as_of, backfill_days).first()
    written = None
    if win is not None and win["run"]:
        start, end = win["start_day"], win["end_day"]
        # Filtering the partition column prunes the scan to the window's day folders;
        # the pruned columns are kept once for the four marts that read them.
        needed = ["event_time", "user_id", "session_id", "event_type", "page_path", "referrer", "props_json"]
        pruned = stored.where(F.col("day").between(lit_day(start), lit_day(end))).select(*needed).persist()
        invalid = store.read("invalid_events").drop("day")
        window_days = days_between(store.spark, start, end)
        built = {
            "kpi_daily": marts.kpi_daily(pruned, invalid, start, end),
            "pages_daily": marts.pages_daily(pruned, start, end),
            "session_quality_daily": marts.session_quality_daily(pruned, start, end),
            "referrer_daily": marts.referrer_daily(pruned, start, end),
            "user_cohorts_daily": marts.user_cohorts_daily(prep.select("event_time", "user_id"), start, end),
        }

        def refresh(name: str) -> DataFrame:
            stamped = built[name].withColumn("calculated_at", F.lit(as_of).cast("timestamp")).persist()
            rows = store.replace_days(stamped, name, window_days)
            stamped.unpersist()
            return rows.where(F.col("rows") > 0).select(F.lit(name).alias("mart"), "day", F.col("rows").alias("row_count"))

        # The marts do not depend on each other, so Spark may work on all of them at once.
        with ThreadPoolExecutor(len(MART_NAMES)) as pool:
            written = reduce(DataFrame.unionByName, pool.map(refresh, MART_NAMES))
        pruned.unpersist()
    store.set_cursor(PIPELINE_MARTS, as_of - dt.timedelta(seconds=10))
    return written


def refresh_marts_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, backfill_days: int = 120,
                      store: EventStore | None = None) -> DataFrame:
    """Daily job: store the events, recompute the five marts over the window, move the cursor."""
    prepare_session(spark)
    as_of = as_utc(as_of)
    store = store or new_store(spark, "refresh_marts")
    store.init_cursors(read_table(spark, tables_dir, "etl_state"))
    write_table(read_table(spark, tables_dir, "raw_events"), "raw_events", store)
    store_events(store, store.read("raw_events").drop("day"), as_of)
    written = refresh_marts(store, as_of, backfill_days)
    if written is None:
        return spark.createDataFrame([], "mart string, day date, row_count bigint")
    return written


# HTTP contract checks.

def request_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing verdict per HTTP request: status, accepted count and up to five error details."""
    prepare_session(spark)
    return http_source.request_verdicts(read_table(spark, tables_dir, "event_requests"))


def http_event_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First contract failure of every event inside well-formed HTTP request bodies."""
    prepare_session(spark)
    return http_source.http_event_errors(read_table(spark, tables_dir, "event_requests"))


def _name_uuid_sql(*parts: str) -> str:
    """DuckDB text of :func:`clickweave.functions.columns.name_uuid` over the given expressions."""
    h = f"md5(concat_ws(chr(1), {', '.join(parts)}))"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-3' || substr({h}, 14, 3) || '-' || "
            f"substr('89ab', ((strpos('0123456789abcdef', substr({h}, 17, 1)) - 1) % 4) + 1, 1) || "
            f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12)")


def _parse_time_sql(expr: str) -> str:
    """DuckDB text of :func:`clickweave.functions.columns.parse_event_time`."""
    c = f"trim({expr})"
    return (f"date_trunc('millisecond', CASE "
            f"WHEN regexp_full_match({c}, '[0-9]{{1,12}}') THEN to_timestamp(CAST({c} AS BIGINT)) "
            f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y %H:%M:%S') AS TIMESTAMPTZ) "
            f"WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS TIMESTAMPTZ) END)")


_ALLOWED_KEYS_SQL = "[" + ", ".join(f"'{k}'" for k in HTTP_ALLOWED_KEYS) + "]"

# Event objects of well-formed bodies with their fields and first contract failure, in DuckDB.
_HTTP_EVENTS_CTES = f"""
b AS (SELECT request_id, received_time, trim(body, ' \t\r\n') AS t FROM event_requests),
a AS (
  SELECT request_id, received_time,
         CASE WHEN json_valid(t) THEN CASE json_type(t) WHEN 'OBJECT' THEN '[' || t || ']' WHEN 'ARRAY' THEN t END END AS arr
  FROM b
),
el AS (
  SELECT request_id, received_time, unnest(json_extract(arr, '$[*]')) AS e,
         generate_subscripts(json_extract(arr, '$[*]'), 1) AS i
  FROM a WHERE arr IS NOT NULL
),
f AS (
  SELECT request_id, received_time, e, CAST(row_number() OVER (PARTITION BY request_id ORDER BY i) - 1 AS INTEGER) AS pos,
         list_min(list_filter(json_keys(e), lambda k: NOT list_contains({_ALLOWED_KEYS_SQL}, k))) AS unknown,
         translate(coalesce(json_extract_string(e, '$.event_type'), json_extract_string(e, '$.type')),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS et,
         trim(json_extract_string(e, '$.payload'), ' \t\r\n') AS payload,
         coalesce(json_extract_string(e, '$.session_id'), '') = '' OR coalesce(json_extract_string(e, '$.created_at'), '') = ''
           OR coalesce(json_extract_string(e, '$.page_url'), json_extract_string(e, '$.url'), '') = ''
           OR coalesce(json_extract_string(e, '$.user_agent'), '') = '' OR coalesce(json_extract_string(e, '$.ip'), '') = ''
           OR coalesce(json_extract_string(e, '$.device_type'), '') = '' AS missing
  FROM el WHERE json_type(e) = 'OBJECT'
),
g AS (
  SELECT *, CASE WHEN et IN ('page_view', 'pageview', 'view_page') THEN 'view'
                 WHEN et IN ('sign_up', 'register', 'registration') THEN 'signup'
                 WHEN et = 'sign_in' THEN 'login' WHEN et = 'sign_out' THEN 'logout' ELSE et END AS ntype
  FROM f
),
checked AS (
  SELECT *,
    CASE WHEN unknown IS NOT NULL THEN 'unknown field: ' || unknown
         WHEN NOT coalesce(ntype IN ('click', 'view', 'purchase', 'signup', 'login', 'logout'), false)
           THEN 'invalid event_type (allowed: click/view/purchase/signup/login/logout, plus page_view as alias)'
         WHEN payload IS NULL OR payload = '' THEN 'missing required field: payload (must be JSON object)'
         WHEN NOT ((starts_with(payload, '{{') AND ends_with(payload, '}}')) OR (starts_with(payload, '[') AND ends_with(payload, ']')))
           THEN 'payload must be a JSON object (example: "payload":{{...}})'
         WHEN missing THEN 'missing required fields (session_id/created_at/url/user_agent/ip/device_type)'
    END AS error
  FROM g
)
"""

HTTP_EVENT_ERRORS_SQL = "WITH " + _HTTP_EVENTS_CTES + "SELECT request_id, pos, error FROM checked"

HTTP_INGEST_SQL = "WITH " + _HTTP_EVENTS_CTES + f""",
accepted AS (
  SELECT request_id FROM b
  WHERE CASE WHEN json_valid(t) THEN json_type(t) IN ('OBJECT', 'ARRAY') ELSE false END
    AND request_id NOT IN (SELECT request_id FROM checked WHERE error IS NOT NULL)
)
SELECT {_name_uuid_sql("'http'", "CAST(request_id AS VARCHAR)", "CAST(pos AS VARCHAR)")} AS event_id,
       coalesce({_parse_time_sql("json_extract_string(e, '$.created_at')")}, received_time) AS event_time,
       received_time,
       coalesce(json_extract_string(e, '$.user_id'), '') AS user_id,
       coalesce(json_extract_string(e, '$.session_id'), '') AS session_id,
       coalesce(json_extract_string(e, '$.device_id'), 'unknown') AS device_id,
       ntype AS event_type,
       coalesce(json_extract_string(e, '$.page_url'), json_extract_string(e, '$.url'), '') AS page_url,
       coalesce(json_extract_string(e, '$.referrer'), '') AS referrer,
       coalesce(json_extract_string(e, '$.user_agent'), '') AS user_agent,
       coalesce(json_extract_string(e, '$.ip'), '') AS ip,
       coalesce(json_extract_string(e, '$.payload'), '') AS props_json,
       'http' AS source, '' AS source_topic, -1 AS source_partition, CAST(-1 AS BIGINT) AS source_offset,
       '' AS source_object, CAST(0 AS BIGINT) AS source_row_number, CAST(e AS VARCHAR) AS raw_payload,
       '' AS ingest_run_id
FROM checked WHERE request_id IN (SELECT request_id FROM accepted)
"""

REQUEST_VERDICTS_SQL = f"""
WITH errs AS ({HTTP_EVENT_ERRORS_SQL}),
b AS (SELECT request_id, trim(body, ' \t\r\n') AS t FROM event_requests),
ok AS (SELECT request_id, CASE WHEN json_valid(t) THEN json_type(t) IN ('OBJECT', 'ARRAY') ELSE false END AS wellformed FROM b),
per AS (
  SELECT request_id, count(*) AS n, min(pos) FILTER (WHERE error IS NOT NULL) AS fp FROM errs GROUP BY request_id
),
det AS (
  SELECT e.request_id,
         list_slice(list_concat(list(error ORDER BY pos) FILTER (WHERE pos = per.fp),
                                coalesce(list(error ORDER BY pos) FILTER (WHERE pos > per.fp AND starts_with(error, 'unknown field: ')), [])),
                    1, 5) AS details
  FROM errs e JOIN per USING (request_id) WHERE per.fp IS NOT NULL GROUP BY e.request_id
)
SELECT ok.request_id,
       CASE WHEN NOT ok.wellformed OR per.fp IS NOT NULL THEN 400 ELSE 200 END AS status,
       CAST(CASE WHEN NOT ok.wellformed OR per.fp IS NOT NULL THEN 0 ELSE coalesce(per.n, 0) END AS BIGINT) AS accepted,
       CASE WHEN NOT ok.wellformed THEN ['malformed JSON body'] WHEN per.fp IS NOT NULL THEN det.details
            ELSE CAST([] AS VARCHAR[]) END AS details
FROM ok LEFT JOIN per USING (request_id) LEFT JOIN det USING (request_id)
"""

DISCOVER_NEW_FILES_SQL = """
SELECT object_key, etag FROM csv_objects
WHERE starts_with(object_key, 'events_contract_v1_') AND ends_with(object_key, '.csv')
  AND object_key NOT IN (SELECT object_key FROM ingested_objects WHERE source = 's3' AND bucket = 'events-landing')
"""


# Stream messages mapped to raw rows, in DuckDB.
KAFKA_STREAM_INGEST_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM stream_messages
)
SELECT {_name_uuid_sql("'kafka'", "topic", "CAST(partition AS VARCHAR)", 'CAST("offset" AS VARCHAR)')} AS event_id,
       coalesce({_parse_time_sql("json_extract_string(value, '$.created_at')")},
                date_trunc('millisecond', "timestamp")) AS event_time,
       date_trunc('millisecond', "timestamp") AS received_time,
       coalesce(json_extract_string(value, '$.user_id'), '') AS user_id,
       coalesce(json_extract_string(value, '$.session_id'), '') AS session_id,
       coalesce(json_extract_string(value, '$.device_id'), '') AS device_id,
       coalesce(json_extract_string(value, '$.type'), '') AS event_type,
       coalesce(json_extract_string(value, '$.url'), '') AS page_url,
       coalesce(json_extract_string(value, '$.referrer'), '') AS referrer,
       coalesce(json_extract_string(value, '$.user_agent'), '') AS user_agent,
       coalesce(json_extract_string(value, '$.ip'), '') AS ip,
       coalesce(json_extract_string(value, '$.props'), json_extract_string(value, '$.props_json'),
                json_extract_string(value, '$.payload'), '{{}}') AS props_json,
       'kafka' AS source, topic AS source_topic, partition AS source_partition, "offset" AS source_offset,
       value AS raw_payload
FROM m WHERE is_object
"""

# Contract CSV rows of raw events as the export writes them, in DuckDB.
EXPORT_CONTRACT_CSV_SQL = """
SELECT coalesce(event_id, '') AS event_id, coalesce(event_type, '') AS event_type,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at,
       strftime(received_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS received_at,
       coalesce(session_id, '') AS session_id, coalesce(user_id, '') AS user_id, coalesce(ip, '') AS ip,
       coalesce(page_url, '') AS url, coalesce(referrer, '') AS referrer, coalesce(device_id, '') AS device_type,
       coalesce(user_agent, '') AS user_agent,
       coalesce(CASE WHEN json_valid(props_json) AND json_type(props_json, '$.element_id') = 'VARCHAR'
                     THEN json_extract_string(props_json, '$.element_id') END, '') AS element_id,
       '' AS element_type, '' AS element_text, coalesce(props_json, '') AS payload_json
FROM raw_events
"""

# One JSON message per raw event, in DuckDB.
EXPORT_EVENT_JSON_SQL = """
SELECT event_id,
       left(CAST(json_object('type', event_type, 'event_type', event_type, 'url', page_url, 'page_url', page_url,
                             'session_id', session_id, 'user_id', user_id, 'device_id', device_id,
                             'device_type', device_id, 'referrer', referrer, 'ip', ip,
                             'created_at', strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
                             'received_at', strftime(received_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
                             'user_agent', user_agent) AS VARCHAR), -1)
       || ',"payload":'
       || CASE WHEN json_valid(props_json) THEN regexp_replace(props_json, '[\\r\\n]', ' ', 'g')
               ELSE CAST(to_json(props_json) AS VARCHAR) END
       || '}' AS message
FROM raw_events
"""

# Stored raw table read back with its day partition, in DuckDB.
WRITE_EVENT_TABLES_SQL = """
SELECT event_id, event_time, received_time, user_id, session_id, device_id, event_type, page_url, referrer, user_agent,
       ip, props_json, source, source_topic, source_partition, source_offset, source_object, source_row_number,
       raw_payload, ingest_run_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
FROM raw_events
"""

# Raw rows that survive 30 days of retention at the default instant, in DuckDB.
APPLY_RETENTION_SQL = """
SELECT event_id, event_time, received_time, user_id, session_id, source, source_object, source_row_number,
       source_offset
FROM raw_events WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY
"""

# Preparation of the valid rows cleaned after the stored cursor, in DuckDB.
INCREMENTAL_PREPARE_SQL = """
WITH cursor AS (
  SELECT coalesce(max(last_ts) FILTER (WHERE pipeline = 'prepare_events'), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_ts
  FROM etl_state
),
valid AS (
  SELECT r.*, r.received_time AS cleaned_time FROM raw_events r, cursor c
  WHERE coalesce(user_id, '') <> '' AND coalesce(session_id, '') <> '' AND coalesce(page_url, '') <> ''
    AND event_type IN ('click', 'view', 'purchase', 'signup', 'login', 'logout')
    AND r.received_time > c.last_ts AND r.received_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 10 SECOND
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
p AS (SELECT *, CASE WHEN json_valid(props_json) THEN props_json END AS pj FROM dedup)
SELECT dedup_key, event_time, user_id, session_id, event_type, page_url,
       split_part(page_url, '?', 1) AS page_path,
       CASE WHEN strpos(page_url, '?') > 0 THEN substr(page_url, strpos(page_url, '?') + 1) ELSE '' END AS page_query,
       cleaned_time,
       coalesce(CASE WHEN json_type(pj, '$.event_title') = 'VARCHAR' THEN json_extract_string(pj, '$.event_title') END, '') AS props_event_title,
       coalesce(CASE WHEN json_type(pj, '$.element_id') = 'VARCHAR' THEN json_extract_string(pj, '$.element_id') END, '') AS props_element_id,
       coalesce(CASE WHEN trunc(TRY_CAST(json_extract_string(pj, '$.x') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
                     THEN CAST(trunc(TRY_CAST(json_extract_string(pj, '$.x') AS DOUBLE)) AS INTEGER) END, 0) AS props_x,
       coalesce(CASE WHEN trunc(TRY_CAST(json_extract_string(pj, '$.y') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
                     THEN CAST(trunc(TRY_CAST(json_extract_string(pj, '$.y') AS DOUBLE)) AS INTEGER) END, 0) AS props_y,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS prepared_time
FROM p
"""
