"""Structured Streaming pipelines: stream ingestion, preparation and session metrics.

All three run the batch operators inside ``foreachBatch`` and write to the
event store, so streaming and batch results are the same by construction.

* Ingestion lands each micro-batch of messages as raw rows and routes them to
  valid and invalid. The store remembers each batch by checkpoint and number, so a
  batch that Spark replays after a failure is added once.
* Preparation takes each micro-batch of raw rows, validates it and merges it
  into the prepared table: new events are added to their days, and only days with an
  older copy of one are rewritten. There is no event-time watermark: an event arriving
  100 days late updates its old day.
* Session metrics are recomputed exactly (including distinct pages) for the
  days a batch touched, from the committed prepared table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators.prepare import prepare_events, session_metrics_5m
from clickweave.operators.validate import invalid_events, valid_events
from clickweave.sinks.store import EventStore
from clickweave.sources.kafka import kafka_to_raw


def stream_ingest(messages: DataFrame, store: EventStore, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Continuously land messages as raw rows and route each row to valid or invalid."""

    def land(batch: DataFrame, batch_id: int) -> None:
        raw, name = kafka_to_raw(batch).persist(), f"{checkpoint}#{batch_id}"
        store.append(raw, "raw_events", name)
        store.append(valid_events(raw), "valid_events", name)
        store.append(invalid_events(raw), "invalid_events", name)
        raw.unpersist()

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 minutes")
    return writer.start()


def _merge_prepared(store: EventStore, batch_valid: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge one batch of valid rows into the prepared table; return the changed days."""
    from clickweave.plans.jobs import merge_into_prepared

    return merge_into_prepared(store, prepare_events(batch_valid, as_of))


def stream_prepare(raw_stream: DataFrame, store: EventStore, checkpoint: str, as_of: dt.datetime,
                   with_session_metrics: bool = False, available_now: bool = True) -> StreamingQuery:
    """Keep the prepared table (and optionally five-minute session metrics) current.

    Each micro-batch is validated, prepared and merged into the days it
    touches; late events rewrite their old day. With session metrics on, the
    touched days' metrics are recomputed from the committed prepared rows.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = valid_events(batch).persist()
        if valid.isEmpty():
            valid.unpersist()
            return
        touched = _merge_prepared(store, valid, as_of).persist()
        if with_session_metrics:
            current = store.read_current("prepared_events").join(F.broadcast(touched), "day", "left_semi")
            # A window never spans two days, so the changed days are also those of the metrics.
            store.replace_days(session_metrics_5m(current.drop("day")), "session_metrics_5m", touched)
        touched.unpersist()
        valid.unpersist()

    writer = raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 minutes")
    return writer.start()
