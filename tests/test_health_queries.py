"""Channel health, arrival delays and the metric layer on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from clickweave.operators import charts, marts, prepare, quality, validate
from tests.sample import SAMPLE_AS_OF, SAMPLE_DAY, raw_frame, raw_row, sample_rows

UTC = dt.timezone.utc
T = dt.datetime(2026, 1, 15, 12, 0, tzinfo=UTC)


def test_source_quality_counts_rejects_and_redeliveries(spark):
    # Made-up deliveries: one stream message delivered twice, one rejected CSV row.
    rows = [
        raw_row(1, T, "u", "s", "view", "/", "", source="kafka", source_topic="t", source_partition=0, source_offset=7),
        raw_row(2, T, "u", "s", "view", "/", "", source="kafka", source_topic="t", source_partition=0, source_offset=7,
                received=T + dt.timedelta(minutes=1)),
        raw_row(3, T, "", "s", "view", "/", "", source="csv", source_object="f.csv", source_row_number=0),
        raw_row(4, T, "u", "s", "click", "/", "", source="csv", source_object="f.csv", source_row_number=1),
    ]
    raw = raw_frame(spark, rows)
    valid = validate.valid_events(raw)
    prep = prepare.prepare_events(valid, SAMPLE_AS_OF)
    got = {r.source: (r.raw_rows, r.invalid_rows, r.redeliveries, r.invalid_share)
           for r in quality.source_quality_daily(raw, valid, prep).collect()}
    assert got == {"kafka": (2, 0, 1, 0.0), "csv": (2, 1, 0, 0.5)}


def test_arrival_delay_classes(spark):
    delays = [dt.timedelta(seconds=-5), dt.timedelta(seconds=30), dt.timedelta(minutes=5), dt.timedelta(hours=5),
              dt.timedelta(days=3), dt.timedelta(days=10), dt.timedelta(days=50), dt.timedelta(days=150)]
    rows = [raw_row(i, T, "u", "s", "view", "/", "", received=T + d) for i, d in enumerate(delays)]
    got = [(r.delay_class, r.rows) for r in quality.arrival_delay_profile(raw_frame(spark, rows)).collect()]
    assert got == [("0_negative", 1), ("1_under_1m", 1), ("2_under_1h", 1), ("3_under_1d", 1), ("4_under_7d", 1),
                   ("5_under_30d", 1), ("6_under_100d", 1), ("7_100d_or_more", 1)]


def test_metric_query_with_named_and_sql_metrics(spark):
    raw = raw_frame(spark, sample_rows())
    prep = prepare.prepare_events(validate.valid_events(raw), SAMPLE_AS_OF)
    kpi = marts.kpi_daily(prep, validate.invalid_events(raw), SAMPLE_DAY, SAMPLE_DAY)
    r = charts.metric_query(kpi, "kpi_daily", ["events", "avg_ctr", "sum(purchases) / sum(views) AS rate"],
                            ["day"], (SAMPLE_DAY, SAMPLE_DAY), 10).collect()
    assert [(x.day, x.events, x.avg_ctr) for x in r] == [(SAMPLE_DAY, 13, 3 / 7)]
    assert r[0].rate == pytest.approx(1 / 7)
    empty = charts.chart_bounce_rate(marts.session_quality_daily(prep, SAMPLE_DAY, SAMPLE_DAY),
                                     dt.date(2026, 3, 1)).collect()
    assert empty[0].bounce_rate is None
