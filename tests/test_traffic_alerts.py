"""Alerts on a channel's daily volume: counts worked by hand, restarts, and the DuckDB statement."""

from __future__ import annotations

import datetime as dt

import pytest

from clickweave.plans import stream_runs
from clickweave.streaming.traffic import current_alerts, judge_days, watch_traffic
from tests.compare import assert_same, duck
from tests.sample import UTC, raw_frame, raw_row


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_matches_duckdb_statement(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(stream_runs.traffic_alerts(spark, folder), duck(folder), stream_runs.TRAFFIC_ALERTS_SQL)


def alerts(frame) -> dict[tuple, tuple]:
    return {(r["source"], r["day"].day): (r["received"], r["expected"], r["alert"]) for r in frame.where("alert IS NOT NULL").collect()}


def test_half_and_double_are_no_alerts(spark):
    days = [("http", d, n) for d, n in enumerate([4] * 7 + [2, 1, 9], 1)] + [("csv", 1, 7)]
    counts = spark.createDataFrame([(s, dt.date(2026, 3, d), n) for s, d, n in days], "source string, day date, received long")
    found = alerts(judge_days(counts))
    # On day 8 the first channel has exactly half; the other has been silent since day 1.
    assert found == {("http", 9): (1, 26 / 7, "drop"), ("http", 10): (9, 23 / 7, "surge"), ("csv", 8): (0, 1.0, "drop")}


def test_a_restarted_stream_goes_on_where_it_stopped(spark, tmp_path):
    def arrive(name, day, rows):
        at = dt.datetime(2026, 3, day, 12, tzinfo=UTC)
        raw_frame(spark, [raw_row(i, at, "u", "s", "view", "/", "") for i in range(rows)]).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")

    def watch():
        schema = raw_frame(spark, []).schema
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
        watch_traffic(stream, f"{tmp_path}/out").awaitTermination()
        return alerts(current_alerts(spark, f"{tmp_path}/out"))

    arrive("a", 1, 7)
    arrive("b", 8, 3)
    assert watch() == {("http", 8): (3, 1.0, "surge")}
    assert watch() == {("http", 8): (3, 1.0, "surge")}
    arrive("late", 2, 7)  # arrives last and lifts what was expected
    assert watch() == {}
