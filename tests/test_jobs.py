"""Jobs that write the event store: reruns, increments, streams and retention."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickweave.config import new_run_dir
from clickweave.operators import marts, prepare, validate
from clickweave.plans import jobs, stream_runs
from clickweave.schemas import MART_NAMES, PREPARED_COLUMNS
from clickweave.sinks.store import write_table
from clickweave.sources.tables import read_table
from clickweave.streaming.pipelines import stream_ingest, stream_prepare
from tests.sample import SAMPLE_AS_OF, raw_frame, raw_row, sample_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 6, 1, tzinfo=UTC)
COMPARED = [c for c in PREPARED_COLUMNS if c != "prepared_time"]


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_csv_ingest_second_run_loads_nothing(spark, sf0001):
    store = jobs.new_store(spark, "csv-rerun")
    store.append_plain(read_table(spark, sf0001, "ingested_objects"), "ingested_objects")
    listing = read_table(spark, sf0001, "csv_objects")
    first = jobs.ingest_csv_batch(store, listing, "run-1", AS_OF).count()
    second = jobs.ingest_csv_batch(store, listing, "run-2", AS_OF).count()
    assert first > 0 and second == 0
    assert store.read("raw_events").count() == first


def test_valid_and_invalid_partition_raw(spark, sf001):
    raw = read_table(spark, sf001, "raw_events")
    assert validate.valid_events(raw).count() + validate.invalid_events(raw).count() == raw.count()


def test_incremental_runs_equal_one_batch(spark, sf001):
    raw = read_table(spark, sf001, "raw_events")
    valid = validate.valid_events(raw)
    store = jobs.new_store(spark, "increments")
    cuts = [dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 4, 15, tzinfo=UTC), AS_OF + dt.timedelta(days=400)]
    for cut in cuts:
        jobs.prepare_increment(store, valid, cut, delay_seconds=10)
    again = jobs.prepare_increment(store, valid, cuts[-1], delay_seconds=10)
    assert again.count() == 0
    batch = prepare.prepare_events(valid, AS_OF)
    assert rows_of(store.read_current("prepared_events"), COMPARED) == rows_of(batch, COMPARED)


def test_stream_prepare_equals_batch_across_batches_and_restart(spark, sf001):
    raw = read_table(spark, sf001, "raw_events")
    folder = new_run_dir(spark, "stream-input")
    # Arrival order: files cut by received time, one file per micro-batch.
    cuts = ["2026-03-01", "2026-04-15", "2100-01-01"]
    lo = "1970-01-01"
    for i, hi in enumerate(cuts):
        part = raw.where((F.col("received_time") >= F.lit(lo)) & (F.col("received_time") < F.lit(hi)))
        part.coalesce(1).write.parquet(os.path.join(folder, "raw_events", f"part={i}"))
        lo = hi
    store = jobs.new_store(spark, "stream-prepare")
    checkpoint = os.path.join(store.root, "_cp")
    stream = lambda: (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
                      .option("recursiveFileLookup", "true").parquet(os.path.join(folder, "raw_events")))
    stream_prepare(stream(), store, checkpoint, AS_OF, with_session_metrics=True).awaitTermination()
    stream_prepare(stream(), store, checkpoint, AS_OF, with_session_metrics=True).awaitTermination()
    batch = prepare.prepare_events(validate.valid_events(raw), AS_OF)
    assert rows_of(store.read_current("prepared_events"), COMPARED) == rows_of(batch, COMPARED)
    metric_cols = ["window_start", "session_id", "user_id"] + prepare.SESSION_METRIC_COUNTS
    assert rows_of(store.read_current("session_metrics_5m"), metric_cols) == \
        rows_of(prepare.session_metrics_5m(batch), metric_cols)


def test_stream_ingest_restart_neither_loses_nor_repeats(spark, sf0001):
    store = jobs.new_store(spark, "stream-ingest")
    checkpoint = os.path.join(store.root, "_cp")
    stream_ingest(stream_runs.file_stream(spark, sf0001, "stream_messages"), store, checkpoint).awaitTermination()
    first = store.read("raw_events").count()
    stream_ingest(stream_runs.file_stream(spark, sf0001, "stream_messages"), store, checkpoint).awaitTermination()
    raw = store.read("raw_events")
    assert raw.count() == first > 0
    assert raw.select("source_topic", "source_partition", "source_offset").distinct().count() == first
    assert store.read("valid_events").count() + store.read("invalid_events").count() == first


def test_retention_rewrites_days_with_old_rows(spark):
    t0 = dt.datetime(2026, 5, 1, 12, tzinfo=UTC)
    rows = [raw_row(1, t0 - dt.timedelta(days=40), "u", "s", "view", "/", ""),
            raw_row(2, AS_OF - dt.timedelta(days=30), "u", "s", "view", "/", ""),
            raw_row(3, AS_OF - dt.timedelta(days=30) + dt.timedelta(milliseconds=1), "u", "s", "view", "/", ""),
            raw_row(4, AS_OF + dt.timedelta(hours=2), "u", "s", "view", "/", "")]
    store = jobs.new_store(spark, "retention")
    store.append(raw_frame(spark, rows), "raw_events")
    store.append(validate.invalid_events(raw_frame(spark, rows)), "invalid_events")
    jobs.apply_retention(store, AS_OF, 30)
    assert sorted(r.event_id[-1] for r in store.read("raw_events").collect()) == ["3", "4"]
    # The current files hold nothing that expired.
    folders = [f"{store.path('raw_events')}/day={r.day}/version={r.version}" for r in store.current_versions("raw_events").collect()]
    assert sorted(r.event_id[-1] for r in spark.read.parquet(*folders).collect()) == ["3", "4"]


def test_refresh_marts_rerun_and_emptied_day(spark):
    store = jobs.new_store(spark, "marts")
    rows = sample_rows() + [raw_row(99, dt.datetime(2026, 3, 4, 9, tzinfo=UTC), "9", "Z", "view", "/", "")]
    store.append(raw_frame(spark, rows), "raw_events")
    jobs.store_events(store, store.read("raw_events").drop("day"), SAMPLE_AS_OF)
    first = rows_of(jobs.refresh_marts(store, SAMPLE_AS_OF), ["mart", "day", "row_count"])
    again = rows_of(jobs.refresh_marts(store, SAMPLE_AS_OF), ["mart", "day", "row_count"])
    assert first == again
    assert store.read_current("kpi_daily").count() == 2
    # The event of the 4th is withdrawn: its day, inside the window, must become empty in every mart.
    empty_day = store.read_current("prepared_events").where(F.col("day") == F.lit("2026-03-04"))
    store.replace_days(empty_day.limit(0).drop("day"), "prepared_events",
                       spark.createDataFrame([(dt.date(2026, 3, 4),)], "day date"))
    jobs.refresh_marts(store, SAMPLE_AS_OF)
    assert [r.day for r in store.read_current("kpi_daily").collect()] == [dt.date(2026, 3, 3)]
    assert store.cursor("analytics_marts") == SAMPLE_AS_OF - dt.timedelta(seconds=10)


def test_refresh_without_events_moves_cursor_only(spark):
    store = jobs.new_store(spark, "marts-empty")
    store.replace_days(raw_frame(spark, sample_rows()).limit(0).transform(validate.valid_events)
                       .transform(lambda v: prepare.prepare_events(v, SAMPLE_AS_OF)), "prepared_events",
                       spark.createDataFrame([], "day date"))
    assert jobs.refresh_marts(store, SAMPLE_AS_OF) is None
    assert store.cursor("analytics_marts") == SAMPLE_AS_OF - dt.timedelta(seconds=10)


def test_mart_window_rules(spark):
    prep = prepare.prepare_events(validate.valid_events(raw_frame(spark, sample_rows())), SAMPLE_AS_OF)
    w = marts.mart_window(prep, SAMPLE_AS_OF).first()
    assert (w.start_day, w.end_day, w.run) == (dt.date(2026, 3, 3), dt.date(2026, 3, 4), True)
    w = marts.mart_window(prep, dt.datetime(2026, 3, 3, 5, tzinfo=UTC), full_days_only=True).first()
    assert w.run is False
    w = marts.mart_window(prep.limit(0), SAMPLE_AS_OF).first()
    assert w.run is False and w.start_day is None


@pytest.mark.parametrize("name", ["channel_kpi_daily"])
def test_channel_kpi_daily_law(spark, sf0001, name):
    kpi = jobs.channel_kpi_daily(spark, sf0001)
    unified = jobs.unify_channels(spark, sf0001)
    valid = validate.valid_events(unified)
    prepared = prepare.prepare_events(valid, AS_OF)
    removed = valid.count() - prepared.count()
    invalid = validate.invalid_events(unified).count()
    assert prepared.count() + removed + invalid == unified.count()
    assert kpi.agg(F.sum("events")).first()[0] == prepared.count()


def test_http_rerun_writes_nothing_new(spark, sf0001):
    store = jobs.new_store(spark, "http-rerun")
    requests = read_table(spark, sf0001, "event_requests")
    first = jobs.ingest_http_batch(store, requests).count()
    second = jobs.ingest_http_batch(store, requests).count()
    assert first > 0 and second == 0
    assert store.read("raw_events").count() == first


def test_writing_a_table_again_changes_nothing(spark):
    store = jobs.new_store(spark, "write-table")
    raw = raw_frame(spark, sample_rows())
    write_table(raw, "raw_events", store)
    write_table(raw, "raw_events", store)
    assert store.read("raw_events").count() == 13
    prep = prepare.prepare_events(validate.valid_events(raw), SAMPLE_AS_OF)
    write_table(prep, "prepared_events", store)
    write_table(prep, "prepared_events", store)
    assert store.read_current("prepared_events").count() == 13


def test_event_stream_reader_reads_stored_message_frames(spark, sf0001):
    from clickweave.sources.kafka import kafka_to_raw, read_event_stream

    messages = read_table(spark, sf0001, "stream_messages")
    folder = new_run_dir(spark, "messages")
    messages.write.parquet(os.path.join(folder, "in"))
    stream = read_event_stream(spark, "parquet", schema=messages.schema, path=os.path.join(folder, "in"))
    q = kafka_to_raw(stream).writeStream.format("memory").queryName("stream_raw").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("stream_raw").count() == kafka_to_raw(messages).count() > 0


def test_retry_of_a_rewrite_that_died_before_its_commit(spark, monkeypatch):
    store = jobs.new_store(spark, "killed-rewrite")
    prep = prepare.prepare_events(validate.valid_events(raw_frame(spark, sample_rows())), SAMPLE_AS_OF)
    for _ in range(2):
        with monkeypatch.context() as broken:
            broken.setattr(store, "_manifest_path", lambda table: (_ for _ in ()).throw(OSError("killed"))
                           if os.path.isdir(store.path(table)) else os.path.join(store.root, "_manifest", table))
            with pytest.raises(OSError):
                jobs.merge_into_prepared(store, prep)
                jobs.merge_into_prepared(store, prep)
        jobs.merge_into_prepared(store, prep)
        assert store.read_current("prepared_events").count() == 13


def test_second_run_on_one_store_changes_nothing(spark):
    store = jobs.new_store(spark, "lasting")
    raw = raw_frame(spark, sample_rows() + [raw_row(50, SAMPLE_AS_OF - dt.timedelta(hours=1), "", "s", "view", "/", "")])
    for _ in range(2):
        write_table(raw, "raw_events", store)
        stored = jobs.store_events(store, raw, SAMPLE_AS_OF)
        assert [stored[k].count() for k in ("raw", "valid", "invalid", "prepared")] == [14, 13, 1, 13]


def test_redelivery_on_another_day_replaces_the_older_copy(spark):
    first = dt.datetime(2026, 3, 3, 12, tzinfo=UTC)
    old = raw_row(1, first, "u", "s", "view", "/", "", received=first)
    new = raw_row(1, first + dt.timedelta(days=5), "u", "s", "view", "/", "", received=first + dt.timedelta(days=6))
    store = jobs.new_store(spark, "moved-day")
    for row in (old, new):
        valid = validate.valid_events(raw_frame(spark, [row]))
        days = jobs.merge_into_prepared(store, prepare.prepare_events(valid, row["received_time"]))
    assert sorted(r.day for r in days.collect()) == [dt.date(2026, 3, 3), dt.date(2026, 3, 8)]
    assert [r.event_time for r in store.read_current("prepared_events").collect()] == \
        [r.event_time for r in raw_frame(spark, [new]).collect()]


@pytest.mark.parametrize("since", [dt.datetime(2026, 3, 10, tzinfo=UTC), dt.datetime(2026, 5, 31, 23, tzinfo=UTC), AS_OF])
def test_preparing_recent_events_alone_gives_the_same_rows(spark, odd_dir, since):
    valid = validate.valid_events(read_table(spark, odd_dir, "raw_events"))
    whole = prepare.prepare_events(valid, AS_OF).where(F.col("event_time") >= F.lit(since))
    recent = prepare.prepare_events(valid, AS_OF, since=since)
    key = lambda df: sorted(map(repr, df.select(*COMPARED).collect()))
    assert key(recent) == key(whole)


def test_recent_event_replaced_by_an_older_one_is_gone(spark):
    # Made-up deliveries of one event: the later one moves it out of the range.
    first = dt.datetime(2026, 3, 3, 12, tzinfo=UTC)
    rows = [raw_row(1, first, "u", "s", "view", "/", "", received=first),
            raw_row(1, first - dt.timedelta(days=5), "u", "s", "view", "/", "", received=first + dt.timedelta(days=1)),
            raw_row(2, first, "u", "s", "view", "/", "", received=first - dt.timedelta(hours=3))]
    valid = validate.valid_events(raw_frame(spark, rows))
    recent = prepare.prepare_events(valid, AS_OF, ["event_time"], since=first - dt.timedelta(days=1)).collect()
    assert [r.event_id[-1] for r in recent] == ["2"]


JOBS = {"csv_ingest": jobs.csv_ingest, "http_ingest": jobs.http_ingest, "channel_kpi_daily": jobs.channel_kpi_daily,
        "write_event_tables": jobs.write_event_tables, "apply_retention": jobs.retention,
        "incremental_prepare": jobs.incremental_prepare, "refresh_marts": jobs.refresh_marts_job}


@pytest.mark.parametrize("name", JOBS)
def test_second_run_of_a_job_on_its_store_changes_nothing(spark, sf0001, name):
    store = jobs.new_store(spark, f"twice-{name}")

    def state():
        kept = ["raw_events", "valid_events", "invalid_events", "prepared_events", *MART_NAMES]
        ledger = [store.read_plain("ingested_objects").count()] if os.path.isdir(store.path("ingested_objects")) else []
        return [sorted(map(repr, store.read(t).collect())) for t in kept if store.has_versions(t)] + ledger

    JOBS[name](spark, sf0001, store=store).count()
    first = state()
    JOBS[name](spark, sf0001, store=store).count()
    assert first[0] and state() == first


def test_appends_after_a_rewrite_and_repeated_batches(spark):
    store = jobs.new_store(spark, "mixed-writes")
    raw = raw_frame(spark, sample_rows())
    write_table(raw, "raw_events", store)
    for _ in range(2):
        store.append(raw.limit(2), "raw_events", "stream#7")
    assert store.read("raw_events").count() == 15
    write_table(raw, "raw_events", store)
    assert store.read("raw_events").count() == 13


def test_marts_are_stored_by_day(spark):
    store = jobs.new_store(spark, "mart-folders")
    write_table(raw_frame(spark, sample_rows()), "raw_events", store)
    jobs.store_events(store, store.read("raw_events").drop("day"), SAMPLE_AS_OF)
    jobs.refresh_marts(store, SAMPLE_AS_OF)
    for name in MART_NAMES:
        assert [f for f in os.listdir(store.path(name)) if f.startswith("day=")] == ["day=2026-03-03"]


def test_merge_adds_new_events_and_rewrites_only_days_with_older_copies(spark):
    noon = dt.datetime(2026, 3, 3, 12, tzinfo=UTC)
    store = jobs.new_store(spark, "merge-adds")

    def merge(*rows) -> dict[dt.date, int]:
        """Merge rows; how many writes make up each day."""
        valid = validate.valid_events(raw_frame(spark, list(rows)))
        jobs.merge_into_prepared(store, prepare.prepare_events(valid, AS_OF))
        return {r["day"]: r["count"] for r in store.current_versions("prepared_events").groupBy("day").count().collect()}

    other = noon + dt.timedelta(days=1)
    merge(raw_row(1, noon, "u", "s", "view", "/", ""), raw_row(2, other, "u", "s", "view", "/", ""))
    assert merge(raw_row(3, noon, "u", "s", "view", "/", ""), raw_row(4, other, "u", "s", "view", "/", "")) == \
        {noon.date(): 2, other.date(): 2}
    again = raw_row(1, noon, "u", "s", "click", "/", "", received=other)
    assert merge(again, raw_row(5, other, "u", "s", "view", "/", "")) == {noon.date(): 1, other.date(): 3}
    stored = store.read_current("prepared_events").collect()
    assert sorted((r.event_id[-1], r.event_type) for r in stored) == \
        [("1", "click"), ("2", "view"), ("3", "view"), ("4", "view"), ("5", "view")]


def test_backlog_of_many_files_is_one_micro_batch(spark, sf0001):
    folder = new_run_dir(spark, "backlog")
    raw = read_table(spark, sf0001, "raw_events")
    raw.repartition(6).write.parquet(os.path.join(folder, "raw_events.parquet"))
    store = stream_runs._prepared_stream(spark, folder, AS_OF, False)
    assert store._manifest("prepared_events").select("version").distinct().count() == 1
    batch = prepare.prepare_events(validate.valid_events(raw), AS_OF)
    assert rows_of(store.read_current("prepared_events"), COMPARED) == rows_of(batch, COMPARED)


def test_session_metrics_of_a_backlog_are_written_once_and_equal_the_batch(spark, sf0001):
    folder = new_run_dir(spark, "metrics-backlog")
    raw = read_table(spark, sf0001, "raw_events")
    raw.repartition(4).write.parquet(os.path.join(folder, "raw_events.parquet"))
    store = stream_runs._prepared_stream(spark, folder, AS_OF, True)
    assert store._manifest("session_metrics_5m").select("version").distinct().count() == 1
    metric_cols = ["window_start", "session_id", "user_id"] + prepare.SESSION_METRIC_COUNTS
    batch = prepare.prepare_events(validate.valid_events(raw), AS_OF)
    assert rows_of(store.read_current("session_metrics_5m"), metric_cols) == rows_of(prepare.session_metrics_5m(batch), metric_cols)


def test_a_write_does_not_look_through_earlier_ones(spark, monkeypatch):
    store = jobs.new_store(spark, "own-folders")
    raw = raw_frame(spark, sample_rows())
    monkeypatch.setattr(store, "_read_files", lambda table: pytest.fail("all files were listed"))
    for batch, rows in (("a", raw), ("b", raw), ("c", raw.limit(0)), ("b", raw)):
        store.append(rows, "raw_events", batch)
    assert [store.row_count("raw_events", b) for b in "abc"] == [raw.count(), raw.count(), 0]
