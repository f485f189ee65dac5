"""Hand-worked figures for the sample day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickweave.operators import dashboards, marts, prepare, validate
from tests.sample import SAMPLE_AS_OF, SAMPLE_DAY, raw_frame, sample_rows


@pytest.fixture(scope="module")
def frames(spark):
    raw = raw_frame(spark, sample_rows())
    valid = validate.valid_events(raw)
    prep = prepare.prepare_events(valid, SAMPLE_AS_OF).cache()
    return raw, prep, validate.invalid_events(raw)


def test_kpi_daily(frames):
    raw, prep, invalid = frames
    start, end = marts.window_bounds(prep, SAMPLE_AS_OF)
    r = marts.kpi_daily(prep, invalid, start, end).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.day, r.events, r.users, r.sessions, r.views, r.clicks, r.purchases, r.invalid_events) == \
        (SAMPLE_DAY, 13, 4, 5, 7, 3, 1, 0)
    assert r.ctr == pytest.approx(3 / 7)
    assert r.conversion == pytest.approx(1 / 7)
    assert r.invalid_share == 0.0
    assert r.avg_events_per_session == pytest.approx(2.6)


def test_pages_daily(frames):
    _, prep, _ = frames
    rows = {r.page_url: r for r in marts.pages_daily(prep, SAMPLE_DAY, SAMPLE_DAY).collect()}
    assert len(rows) == 6
    assert (rows["/recipes"].views, rows["/recipes"].clicks) == (3, 1)
    assert rows["/recipes/lentil-soup"].ctr == 1.0
    assert rows["/account"].ctr == 0.0


def test_session_quality_daily(frames):
    _, prep, _ = frames
    r = marts.session_quality_daily(prep, SAMPLE_DAY, SAMPLE_DAY).collect()[0]
    assert r.sessions == 5
    assert r.avg_events_per_session == pytest.approx(2.6)
    assert r.median_events_per_session == 2.0
    assert r.avg_duration_sec == pytest.approx(168.0)
    assert r.median_duration_sec == 60.0
    assert r.bounce_rate == pytest.approx(0.4)


def test_upper_median_of_four_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "n long")
    assert df.agg(marts.upper_median("n")).first()[0] == 3.0
    assert df.agg(F.median("n")).first()[0] == 2.5


def test_referrer_daily(frames):
    _, prep, _ = frames
    rows = marts.referrer_daily(prep, SAMPLE_DAY, SAMPLE_DAY).collect()
    assert len(rows) == 6
    assert max((r.traffic_share, r.referrer) for r in rows) == (pytest.approx(4 / 13), "(direct)")
    assert sum(r.traffic_share for r in rows) == pytest.approx(1.0)


def test_user_cohorts_daily(frames):
    _, prep, _ = frames
    r = marts.user_cohorts_daily(prep, SAMPLE_DAY, SAMPLE_DAY).collect()[0]
    assert (r.new_users, r.returning_users, r.heavy_users, r.medium_users, r.light_users) == (4, 0, 1, 2, 1)
    assert r.new_users + r.returning_users == r.heavy_users + r.medium_users + r.light_users


def test_session_metrics_5m(frames):
    _, prep, _ = frames
    rows = prepare.session_metrics_5m(prep).collect()
    assert len(rows) == 8
    first = min((r for r in rows if r.session_id == "ana-1"), key=lambda r: r.window_start)
    assert (first.events_count, first.uniq_pages, first.clicks, first.views) == (4, 2, 1, 2)


def test_device_distribution(frames):
    _, prep, _ = frames
    rows = {r.device_type: r.events for r in dashboards.device_distribution(prep, SAMPLE_AS_OF.date()).collect()}
    assert rows == {"Desktop": 4, "Mobile": 2, "Tablet": 7}


def test_click_grid(frames):
    _, prep, _ = frames
    cells = {(r.x_bucket, r.y_bucket): r.clicks for r in dashboards.click_grid(prep, SAMPLE_AS_OF.date()).collect()}
    assert cells == {(300, 50): 1, (50, 800): 2}


def test_active_users_laws(frames):
    _, prep, _ = frames
    r = dashboards.active_users(prep, SAMPLE_AS_OF.date()).collect()
    assert [(x.day, x.dau, x.wau, x.mau) for x in r] == [(SAMPLE_DAY, 4, 4, 4)]


def test_rolling_users_count_earlier_days(spark):
    from tests.sample import raw_row

    utc = dt.timezone.utc
    rows = [raw_row(i, dt.datetime(2026, 1, d, 12, tzinfo=utc), u, f"s{u}{d}", "view", "/", "")
            for i, (d, u) in enumerate([(1, "a"), (5, "b"), (8, "a"), (20, "c"), (25, "a"), (30, "d")])]
    prep = prepare.prepare_events(validate.valid_events(raw_frame(spark, rows)), SAMPLE_AS_OF)
    got = {r.day.day: (r.dau, r.wau, r.mau) for r in dashboards.active_users(prep, dt.date(2026, 2, 1)).collect()}
    # Hand-counted: distinct users over the trailing 7 and 30 days of each active day.
    assert got == {5: (1, 2, 2), 8: (1, 2, 2), 20: (1, 1, 3), 25: (1, 2, 3), 30: (1, 2, 4)}


def test_session_stats_and_funnel(frames):
    _, prep, _ = frames
    stats = dashboards.session_stats(prep, SAMPLE_AS_OF.date()).first().asDict()
    assert stats["sessions"] == 5
    assert {"day": SAMPLE_DAY, "views": 7, "clicks": 3, "purchases": 1}.items() <= \
        dashboards.funnel_daily(prep, SAMPLE_AS_OF.date()).first().asDict().items()
