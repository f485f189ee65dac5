"""Loading, validation, preparation and mart refresh as one job that a scheduler repeats.

All runs share one store, and each continues where the last one ended. A run goes by its
name: everything it adds is stored under that name, and nothing is added twice under one.
So a run that died at any point is simply repeated, and a finished run does nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT_AS_OF, as_utc, prepare_session
from clickweave.functions.columns import lit_ts
from clickweave.operators.prepare import prepare_events
from clickweave.operators.validate import invalid_events, valid_events
from clickweave.plans.jobs import (
    CSV_BUCKET,
    CSV_SOURCE,
    append_new,
    merge_into_prepared,
    new_store,
    planned_files,
    record_files,
    refresh_marts,
)
from clickweave.schemas import PIPELINE_PREPARE
from clickweave.sinks.store import EventStore
from clickweave.sources import csv as csv_source
from clickweave.sources.http import http_to_raw
from clickweave.sources.kafka import kafka_to_raw
from clickweave.sources.tables import read_table
from clickweave.sources.unify import unify_raw

RUN_LOG = "run_at timestamp, files bigint, landed bigint, valid bigint, invalid bigint, prepared bigint"
MONTHLY = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (3, 4, 5, 6)]


def _dated(frame: DataFrame, column: str, run_at: dt.datetime, reach: dt.timedelta | None) -> DataFrame:
    frame = frame.where(F.col(column) < lit_ts(run_at))
    return frame.where(F.col(column) >= lit_ts(run_at - reach)) if reach else frame


def _land(store: EventStore, inputs: dict[str, DataFrame], run: str, run_at: dt.datetime, as_of: dt.datetime,
          reach: dt.timedelta | None) -> DataFrame:
    """Add the raw rows of all inputs that no earlier run landed; return the CSV files among them."""
    listing = inputs["csv_objects"].where(F.col("last_modified") < lit_ts(run_at))
    new = csv_source.discover_new_files(listing.select("object_key", "etag"), store.read_plain("ingested_objects"), CSV_SOURCE, CSV_BUCKET)
    files = planned_files(store, new, run)
    contents = listing.join(files.select("object_key"), "object_key", "left_semi")
    append_new(store, unify_raw(
        http_to_raw(_dated(inputs["event_requests"], "received_time", run_at, reach)),
        kafka_to_raw(_dated(inputs["stream_messages"], "timestamp", run_at, reach)),
        csv_source.csv_to_raw(csv_source.read_contract_csv(contents), csv_source.default_run_id(run_at), as_of)), run)
    return files


def run_once(store: EventStore, inputs: dict[str, DataFrame], run_at: dt.datetime, as_of: dt.datetime,
             reach: dt.timedelta | None = None) -> None:
    """One scheduled run over the inputs dated before `run_at`.

    Only the rows that this run landed are validated and prepared, whatever their event times.
    `as_of` stands for times that cannot be read. `reach` limits how far back requests and
    messages are looked through for any that came late; without it, all are.
    """
    run = run_at.isoformat()
    if store.has_plain("run_log") and not store.read_plain("run_log").where(F.col("run_at") == lit_ts(run_at)).isEmpty():
        return
    files = _land(store, inputs, run, run_at, as_of, reach)
    landed = store.read_batch("raw_events", run).drop("day")
    store.append(valid_events(landed), "valid_events", run)
    store.append(invalid_events(landed), "invalid_events", run)
    # All runs prepare with one instant, so that between deliveries the later arrival wins, not the later run.
    merge_into_prepared(store, prepare_events(store.read_batch("valid_events", run).drop("day"), as_of))
    record_files(store, files, run_at, CSV_SOURCE, CSV_BUCKET)
    refresh_marts(store, run_at)
    store.set_cursor(PIPELINE_PREPARE, run_at)
    counts = [store.row_count(table, run) for table in ("raw_events", "valid_events", "invalid_events")]
    row = (run_at, files.count(), *counts, store.row_count("prepared_events"))
    store.append_plain(store.spark.createDataFrame([row], RUN_LOG), "run_log")


def scheduled_runs(spark: SparkSession, tables_dir: str, runs: Sequence[dt.datetime] = MONTHLY, as_of=DEFAULT_AS_OF,
                   store: EventStore | None = None) -> DataFrame:
    """Several runs in a row on one lasting store; one row for each, with what it loaded and what then was stored."""
    prepare_session(spark)
    store = store or new_store(spark, "scheduled_runs")
    store.init_plain(read_table(spark, tables_dir, "ingested_objects"), "ingested_objects")
    inputs = {name: read_table(spark, tables_dir, name) for name in ("event_requests", "stream_messages", "csv_objects")}
    for run_at in runs:
        run_once(store, inputs, run_at, as_utc(as_of))
    return store.read_plain("run_log")
