"""Experiments, restated figures and user segments: DuckDB statements, hand-worked cases and laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from clickweave.config import shared_dir
from clickweave.operators import reporting, segments
from clickweave.plans import report_runs
from tests.compare import assert_same, duck

UTC = dt.timezone.utc


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_reports_match_duckdb_statements(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(report_runs.restated_kpis(spark, folder), duck(folder), report_runs.RESTATED_KPIS_SQL)
    assert_same(report_runs.experiment_results(spark, folder).drop("p_value"), duck(folder), report_runs.EXPERIMENT_CONVERSION_SQL)


def test_experiment_is_judged_by_a_z_test(spark):
    rows = [(f"u{i}", "purchase" if i % 3 == 0 else "view") for i in range(400)] + [("u1", "view")]
    prep = spark.createDataFrame(rows, "user_id string, event_type string")
    a, b = sorted(reporting.experiment_results(prep, "checkout").collect())
    assert a["users"] + b["users"] == 400 and a["buyers"] + b["buyers"] == 134 and (a["difference"], a["p_value"]) == (None, None)
    p = 134 / 400
    z = (b["conversion"] - a["conversion"]) / math.sqrt(p * (1 - p) * (1 / a["users"] + 1 / b["users"]))
    assert b["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_experiment_without_users_or_buyers(spark):
    prep = spark.createDataFrame([(f"u{i}", "view") for i in range(50)], "user_id string, event_type string")
    _, b = sorted(reporting.experiment_results(prep, "x").collect())
    assert (b["conversion"], b["difference"], b["p_value"]) == (0, 0, None)
    assert [tuple(r) for r in reporting.experiment_results(prep.limit(0), "x").collect()] == [
        ("a", 0, 0, None, None, None), ("b", 0, 0, None, None, None)]


def test_late_and_corrected_events_restate_a_day(spark):
    def row(key, happened, arrived, kind="view"):
        at = lambda text: dt.datetime.strptime(f"2026-{text}", "%Y-%m-%d %H").replace(tzinfo=UTC)
        return "http", key, None, None, None, None, None, at(happened), at(arrived), "u", kind

    valid = spark.createDataFrame([
        row("1", "03-01 10", "03-01 11"), row("2", "03-01 12", "03-02 00"),  # just too late for the first report
        row("3", "03-01 10", "03-01 11"), row("3", "03-01 10", "03-05 11", "purchase"),  # corrected on the fifth
        row("4", "03-01 10", "03-01 11"), row("4", "03-02 10", "03-20 11")],  # moved to another day
        "source string, event_id string, source_topic string, source_partition int, source_offset long, source_object string, "
        "source_row_number long, event_time timestamp, cleaned_time timestamp, user_id string, event_type string")
    got = reporting.restated_kpis(valid, dt.datetime(2026, 3, 31, tzinfo=UTC)).collect()
    assert {(r["day"].day, r["age_days"]): (r["events"], r["purchases"], r["final_events"]) for r in got} == {
        (1, 1): (3, 0, 3), (1, 7): (4, 1, 3), (1, 30): (3, 1, 3), (2, 1): (0, 0, 1), (2, 7): (0, 0, 1)}


def test_segments_hold_similar_users(spark, sf001):
    rows = report_runs.user_segments(spark, sf001).collect()
    x = np.log1p(np.array([[r[m] for m in segments.MEASURES] for r in rows], dtype=float))
    deviation = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(deviation > 1e-9, deviation, 1)
    own = np.array([r["segment"] for r in rows])
    assert set(own) == set(range(5)) and len({r["user_id"] for r in rows}) == len(rows)
    centres = np.array([x[own == k].mean(axis=0) for k in range(5)])
    apart = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (apart.argmin(axis=1) != own).sum() <= math.ceil(len(rows) / 100)
    assert len({tuple(r[m] for m in segments.MEASURES) for r in rows}) == len({tuple(r[1:]) for r in rows})


def test_segments_of_few_or_no_users(spark):
    shared_dir(spark)
    at = dt.datetime(2026, 5, 30, 12, tzinfo=UTC)
    prep = spark.createDataFrame([("a", at, "view"), ("b", at, "view"), ("c", at, "purchase")], "user_id string, event_time timestamp, event_type string")
    found = {r["user_id"]: r for r in segments.user_segments(prep, dt.date(2026, 6, 1)).collect()}
    assert found["a"]["segment"] == found["b"]["segment"] != found["c"]["segment"] and found["c"]["idle_days"] == 2
    assert segments.user_segments(prep.limit(0), dt.date(2026, 6, 1)).count() == 0
