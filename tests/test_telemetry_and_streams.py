"""Request telemetry from hand-made logs, and the bounded-state stream variants."""

from __future__ import annotations

import datetime as dt

import pytest
from clickweave.operators import telemetry

UTC = dt.timezone.utc


def log(spark, durations, status=200, path="/events"):
    t = dt.datetime(2026, 5, 1, 10, 0, 0, tzinfo=UTC)
    rows = [(t + dt.timedelta(seconds=i), "POST", path, status, d) for i, d in enumerate(durations)]
    return spark.createDataFrame(rows, "ts timestamp, method string, path string, status int, duration_seconds double")


def test_histogram_is_cumulative(spark):
    rows = telemetry.latency_histogram(log(spark, [0.001, 0.007, 0.03, 0.5, 3.0])).orderBy("le").collect()
    assert [r.cnt for r in rows] == [1, 2, 2, 3, 3, 3, 4, 4, 4, 5, 5, 5]
    assert rows[-1].le == float("inf")


def test_zero_buckets_are_omitted_and_bounds_are_inclusive(spark):
    rows = telemetry.latency_histogram(log(spark, [0.25, 7.0])).orderBy("le").collect()
    assert [(r.le, r.cnt) for r in rows] == [(0.25, 1), (0.5, 1), (1.0, 1), (2.5, 1), (5.0, 1), (10.0, 2),
                                             (float("inf"), 2)]


def test_quantiles_interpolate_within_bucket(spark):
    # 10 requests: 4 at 0.003 (first bucket), 6 at 0.2 (bucket 0.1..0.25).
    r = telemetry.latency_quantiles(log(spark, [0.003] * 4 + [0.2] * 6)).collect()[0]
    assert r.p50 == pytest.approx(0.1 + (0.25 - 0.1) * (5 - 4) / (10 - 4))
    assert r.p95 == pytest.approx(0.1 + (0.25 - 0.1) * (9.5 - 4) / 6)
    r = telemetry.latency_quantiles(log(spark, [20.0] * 3)).collect()[0]
    assert r.p99 == 10.0


def test_rates_and_errors(spark):
    df = log(spark, [0.1] * 3, status=404).unionByName(log(spark, [0.1] * 2, status=502, path="/x"))
    e = telemetry.error_rates(df).collect()[0]
    assert (e.errors_4xx, e.errors_5xx) == (3, 2)
    assert e.rate_4xx == pytest.approx(3 / 60)
    rates = {(r.dimension, r.value): r.requests for r in telemetry.request_rate(df).collect()}
    assert rates == {("total", "all"): 5, ("path", "/events"): 3, ("path", "/x"): 2, ("status", "404"): 3,
                     ("status", "502"): 2}
    totals = {(r.path, r.status): (r.requests, r.duration_sum) for r in telemetry.request_totals(df).collect()}
    assert totals[("/events", 404)][0] == 3
