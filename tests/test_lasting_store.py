"""Jobs on one lasting store: scheduled runs, repairs and masked copies, also after a run that died."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from clickweave.operators import prepare, validate
from clickweave.plans import jobs, scheduled_runs, upkeep
from clickweave.schemas import MART_NAMES
from clickweave.sources.tables import read_table
from tests.compare import assert_same, duck
from tests.sample import SAMPLE_AS_OF, raw_frame, raw_row, sample_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 6, 1, tzinfo=UTC)
KEPT = ["raw_events", "valid_events", "invalid_events", "prepared_events", *MART_NAMES]


def contents(store, tables=KEPT) -> dict[str, list[str]]:
    return {t: sorted(map(repr, store.read(t).drop("calculated_at").collect())) for t in tables if store.has_versions(t)}


class Killed(Exception):
    pass


def killed(*_):
    raise Killed


def test_scheduled_runs_continue_and_survive_being_killed(spark, sf0001, monkeypatch):
    runs = [dt.datetime(2026, 4, 15, tzinfo=UTC), AS_OF]
    stores = [jobs.new_store(spark, "scheduled") for _ in range(2)]
    log = scheduled_runs.scheduled_runs(spark, sf0001, runs, store=stores[0]).orderBy("run_at").collect()
    with monkeypatch.context() as broken:
        broken.setattr(scheduled_runs, "record_files", killed)
        with pytest.raises(Killed):
            scheduled_runs.scheduled_runs(spark, sf0001, runs, store=stores[1])
    for _ in range(2):
        assert scheduled_runs.scheduled_runs(spark, sf0001, runs, store=stores[1]).orderBy("run_at").collect() == log
    assert contents(stores[0]) == contents(stores[1])
    together = jobs.unify_channels(spark, sf0001)
    batch = prepare.prepare_events(validate.valid_events(together), AS_OF).drop("ingest_run_id")
    assert sum(r["landed"] for r in log) == together.count() and all(r["landed"] == r["valid"] + r["invalid"] for r in log)
    stored = stores[0].read_current("prepared_events").select(batch.columns)
    assert log[-1]["prepared"] == batch.count() and sorted(map(repr, stored.collect())) == sorted(map(repr, batch.collect()))


def test_a_csv_load_killed_before_the_ledger_adds_each_row_once(spark, sf001, monkeypatch):
    store = jobs.new_store(spark, "csv-killed")
    store.init_plain(read_table(spark, sf001, "ingested_objects"), "ingested_objects")
    listing = read_table(spark, sf001, "csv_objects")
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "record_files", killed)
        with pytest.raises(Killed):
            jobs.ingest_csv_batch(store, listing, "run-1", AS_OF)
    first = store.read("raw_events").count()
    jobs.ingest_csv_batch(store, listing, "run-2", AS_OF)
    assert store.read("raw_events").count() == first > 0
    assert jobs.discover_new_files(spark, sf001).join(store.read_plain("ingested_objects"), "object_key", "left_anti").isEmpty()


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_recovered_events_match_duckdb_statement(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(upkeep.recover_invalid_events(spark, folder), duck(folder), upkeep.RECOVER_INVALID_EVENTS_SQL)


def test_recovered_events_move_once(spark):
    noon = dt.datetime(2026, 3, 3, 12, tzinfo=UTC)
    csv = {"source": "csv", "source_object": "f.csv"}
    odd = [raw_row(50, noon, "7", "s", "Page_View", "/a", ""), raw_row(51, noon, "7", "s", " view", "/a", ""),
           raw_row(52, noon, "", "s", "View", "/a", ""), raw_row(53, noon, "7", "s", "CLICK", "/a", "", source_row_number=1, **csv),
           raw_row(54, noon, "7", "s", "click", "/a", "", source_row_number=1, **csv),
           raw_row(50, noon, "7", "s", "VIEW", "/b", "", received=noon + dt.timedelta(days=1))]
    store = jobs.new_store(spark, "repair")
    store.append(raw_frame(spark, sample_rows() + odd), "raw_events")
    jobs.store_events(store, store.read("raw_events").drop("day"), SAMPLE_AS_OF)
    found = [(r["event_id"][-2:], r["sent_type"], r["event_type"]) for r in upkeep.recover_events(store, SAMPLE_AS_OF).collect()]
    assert found == [("50", "VIEW", "view")]
    after = contents(store)
    # What stays: a type with a blank, a missing user, and an event that was known from a proper delivery.
    assert sorted(r["event_id"][-2:] for r in store.read("invalid_events").collect()) == ["51", "52", "53"]
    assert store.read("kpi_daily").first()["events"] == 15 and store.read("kpi_daily").first()["invalid_events"] == 3
    assert upkeep.recover_events(store, SAMPLE_AS_OF).count() == 0 and contents(store) == after


def test_a_repair_leaves_stored_events_as_they_are(spark):
    odd = raw_row(50, dt.datetime(2026, 3, 3, 12, tzinfo=UTC), "7", "s", "Page_View", "/a", "")
    store = jobs.new_store(spark, "repair-adds")
    store.append(raw_frame(spark, [*sample_rows(), odd]), "raw_events")
    jobs.store_events(store, store.read("raw_events").drop("day"), SAMPLE_AS_OF)
    before = {tuple(r) for r in store.current_versions("prepared_events").collect()}
    assert upkeep.recover_events(store, SAMPLE_AS_OF).count() == 1
    after = {tuple(r) for r in store.current_versions("prepared_events").collect()}
    assert before < after and len(after) == len(before) + 1


def test_masked_events_can_be_counted_but_not_traced(spark, sf001):
    raw = raw_frame(spark, [raw_row(1, AS_OF, "71", "é", "view", "/a?b", "https://x.example/q", ip="203.0.113.9"),
                            raw_row(2, AS_OF, "71", "t", "view", "/a", "", ip="2001:db8::1"), raw_row(3, AS_OF, "8", "t", "view", "/", "", ip="1.2.3.256")])
    rows = upkeep.mask_events(prepare.prepare_events(validate.valid_events(raw), AS_OF), "k" * 70).orderBy("ip_prefix", "page_path").collect()
    key = lambda text, secret: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
    assert [r["ip_prefix"] for r in rows] == ["", "", "203.0.113.0"]
    assert [r["user_key"] for r in rows] == [key(u, "k" * 70) for u in ("8", "71", "71")] and rows[2]["session_key"] == key("é", "k" * 70)
    prep = prepare.prepare_events(validate.valid_events(read_table(spark, sf001, "raw_events")), AS_OF)
    masked = upkeep.masked_events(spark, sf001, "mine")
    daily = lambda df, user, session: sorted(map(tuple, df.groupBy(F.to_date("event_time")).agg(
        F.count("*"), F.count_distinct(user), F.count_distinct(session)).collect()))
    assert daily(masked, "user_key", "session_key") == daily(prep, "user_id", "session_id")
