"""Runs of the streaming pipelines and the exports over a folder of tables.

Streams read the stored tables as file streams (the same frames a message
source delivers), run to completion with an ``availableNow`` trigger, and
return the committed result read back from the store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT_AS_OF, as_utc, new_run_dir, prepare_session
from clickweave.plans.event_store import EVENT_CTES
from clickweave.plans.jobs import new_store
from clickweave.plans.mart_runs import SESSION_METRICS_5M_SQL
from clickweave.sinks import exports
from clickweave.sources import csv as csv_source
from clickweave.sources.tables import read_table, table_path
from clickweave.streaming.pipelines import stream_ingest, stream_prepare
from clickweave.streaming.traffic import current_alerts, watch_traffic

STREAM_RAW_COLUMNS = ["event_id", "event_time", "received_time", "user_id", "session_id", "device_id", "event_type",
                      "page_url", "referrer", "user_agent", "ip", "props_json", "source", "source_topic",
                      "source_partition", "source_offset", "raw_payload"]


def file_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A table's files read as a stream, up to ``files_per_batch`` files per micro-batch.

    Every micro-batch pays for its own writes and merges, so a backlog of many files is
    taken in few of them.
    """
    schema = read_table(spark, tables_dir, name).schema
    # A glob keeps the file source from treating the table path as a base folder,
    # so a table stored as a single file streams as well as a folder of files.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(table_path(tables_dir, name) + "*"))


def kafka_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land stream messages as raw rows, routed to valid and invalid, with a checkpoint."""
    prepare_session(spark)
    store = new_store(spark, "kafka_stream_ingest")
    q = stream_ingest(file_stream(spark, tables_dir, "stream_messages"), store,
                      os.path.join(store.root, "_checkpoints", "ingest"))
    q.awaitTermination()
    return store.read("raw_events").select(*STREAM_RAW_COLUMNS)


def _prepared_stream(spark: SparkSession, tables_dir: str, as_of, with_metrics: bool):
    prepare_session(spark)
    as_of = as_utc(as_of)
    store = new_store(spark, "stream_prepare")
    q = stream_prepare(file_stream(spark, tables_dir, "raw_events"), store,
                       os.path.join(store.root, "_checkpoints", "prepare"), as_of, with_metrics)
    q.awaitTermination()
    return store


def stream_prepare_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keep the prepared table current from the stream of raw events."""
    store = _prepared_stream(spark, tables_dir, as_of, False)
    return store.read_current("prepared_events").select(
        "dedup_key", "event_time", "user_id", "session_id", "event_type", "page_path", "page_query",
        "props_x", "props_y")


# The stream's final prepared rows equal a batch preparation, in DuckDB.
STREAM_PREPARE_SQL = EVENT_CTES + """
SELECT dedup_key, event_time, user_id, session_id, event_type, page_path, page_query, props_x, props_y FROM prepared
"""


def stream_session_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keep five-minute session metrics current from the prepared stream."""
    store = _prepared_stream(spark, tables_dir, as_of, True)
    return store.read_current("session_metrics_5m").select(
        "window_start", "session_id", "user_id", "events_count", "clicks", "views", "purchases", "logins",
        "signups", "logouts", "uniq_pages")


# The stream's final session metrics equal the batch metrics, in DuckDB.
STREAM_SESSION_METRICS_SQL = SESSION_METRICS_5M_SQL


def traffic_alerts(spark: SparkSession, tables_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Days on which a channel's volume collapsed or surged, from the stream of raw events."""
    folder = new_run_dir(prepare_session(spark), "traffic_alerts")
    watch_traffic(file_stream(spark, tables_dir, "raw_events", files_per_batch), folder).awaitTermination()
    return current_alerts(spark, folder)


TRAFFIC_ALERTS_SQL = """
WITH received AS (SELECT source, CAST(received_time AT TIME ZONE 'UTC' AS DATE) AS day FROM raw_events),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM received),
daily AS (
  SELECT s.source, d.day, (SELECT count(*) FROM received r WHERE r.source = s.source AND r.day = d.day) AS n
  FROM (SELECT DISTINCT source FROM received) s, days d
),
judged AS (
  SELECT t.source, t.day, any_value(t.n) AS received, avg(b.n) AS expected
  FROM daily t JOIN daily b ON b.source = t.source AND b.day BETWEEN t.day - 7 AND t.day - 1
  GROUP BY t.source, t.day HAVING count(*) = 7
)
SELECT source, day, received::BIGINT AS received, expected, CASE WHEN received < expected / 2 THEN 'drop' ELSE 'surge' END AS alert
FROM judged WHERE received < expected / 2 OR received > expected * 2
"""


def export_contract_csv(spark: SparkSession, tables_dir: str, rows_per_file: int = 20000) -> DataFrame:
    """Export raw events as contract CSV files and return the files read back through the CSV reader."""
    prepare_session(spark)
    out = os.path.join(new_run_dir(spark, "export_contract_csv"), "files")
    exports.export_contract_csv(read_table(spark, tables_dir, "raw_events"), out, rows_per_file)
    listing = csv_source.list_objects(spark, out).where(F.col("object_key").endswith(".csv"))
    records = csv_source.read_contract_csv(listing)
    from clickweave.schemas import CSV_COLUMNS

    return records.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_COLUMNS])


def export_event_json(spark: SparkSession, tables_dir: str, batch_size: int | None = None) -> DataFrame:
    """Export raw events as JSON messages (or arrays of them); return one row per message."""
    prepare_session(spark)
    out = os.path.join(new_run_dir(spark, "export_event_json"), "messages")
    return exports.export_event_json(read_table(spark, tables_dir, "raw_events"), out, batch_size)
