"""Sessions, funnels, attribution, retention and page flows: DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from clickweave.functions.columns import referrer_domain
from clickweave.operators import journeys
from clickweave.plans import journey_runs
from tests.compare import assert_same, duck

NAMES = ["sessionized_metrics", "conversion_funnel", "referrer_domains", "purchase_attribution", "weekly_retention", "page_flows"]
UTC = dt.timezone.utc


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_statement(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same(getattr(journey_runs, name)(spark, folder), duck(folder), getattr(journey_runs, name.upper() + "_SQL"))


def events(spark, rows):
    """Prepared events from (user, 'day hh:mm:ss' in March 2026, type, page, referrer)."""
    made = [(u, f"{u}-s", dt.datetime.strptime(f"2026-03-{t}", "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC), k, p, r, f"{i:03}")
            for i, (u, t, k, p, r) in enumerate(rows)]
    return spark.createDataFrame(made, "user_id string, session_id string, event_time timestamp, event_type string, "
                                       "page_path string, referrer string, dedup_key string")


def result(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_a_pause_of_exactly_half_an_hour_starts_a_session(spark):
    prep = events(spark, [("u", t, "view", "/", "") for t in ("02 23:50:00", "03 00:19:59", "03 00:49:59", "03 00:50:00")])
    rows = {r["day"].day: r for r in journeys.sessionized_metrics(prep).collect()}
    assert (rows[2]["sessions"], rows[2]["avg_duration_sec"], rows[2]["client_sessions"]) == (1, 1799.0, 1)
    assert (rows[3]["sessions"], rows[3]["avg_duration_sec"]) == (1, 1.0)
    assert (rows[3]["client_sessions"], rows[3]["client_bounce_rate"]) == (0, None)


def test_funnel_follows_the_order_of_steps(spark):
    prep = events(spark, [
        ("a", "01 10:00:00", "view", "/", ""), ("a", "08 10:00:00", "click", "/", ""), ("a", "08 10:00:00", "purchase", "/", ""),
        ("b", "01 10:00:00", "purchase", "/", ""), ("b", "01 11:00:00", "view", "/", ""), ("b", "01 11:00:00", "click", "/", ""),
        ("c", "01 10:00:00", "view", "/", ""), ("c", "08 10:00:01", "click", "/", ""),
        ("d", "01 09:00:00", "click", "/", ""), ("d", "01 10:00:00", "view", "/", ""), ("d", "02 10:00:00", "view", "/", ""),
        ("d", "03 10:00:00", "click", "/", ""), ("d", "08 23:00:00", "purchase", "/", "")])
    # a is just in time, b bought too early, c clicked a second late; d's purchase serves the second entry alone.
    assert result(journeys.conversion_funnel(prep).select("day", "viewers", "clickers", "buyers")) == {
        (dt.date(2026, 3, 1), 4, 3, 1), (dt.date(2026, 3, 2), 1, 1, 1)}


def test_purchases_credit_sites_in_range(spark):
    site = "https://{}.example/x".format
    prep = events(spark, [
        ("a", "01 10:00:00", "view", "/", site("old")), ("a", "01 10:00:01", "view", "/", site("first")),
        ("a", "05 10:00:00", "view", "/", site("zeta")), ("a", "05 10:00:00", "view", "/", site("last")),
        ("a", "31 10:00:01", "purchase", "/", "/basket"), ("a", "31 10:00:01", "purchase", "/", ""),
        ("b", "05 10:00:00", "purchase", "/", site("own")), ("c", "05 10:00:00", "purchase", "/", ""),
        ("c", "05 10:00:01", "view", "/", site("late"))])
    assert result(journeys.purchase_attribution(prep)) == {
        ("first.example", 2, 0), ("last.example", 0, 2), ("own.example", 1, 1), ("(direct)", 1, 1)}


def test_empty_weeks_stay_in_the_grid(spark):
    prep = events(spark, [("a", "01 23:59:59", "view", "/", ""), ("a", "16 00:00:00", "view", "/", ""), ("b", "02 00:00:00", "view", "/", "")])
    monday = dt.date(2026, 2, 23)
    assert result(journeys.weekly_retention(prep)) == {
        (monday, 0, 1, 1, 1.0), (monday, 1, 1, 0, 0.0), (monday, 2, 1, 0, 0.0), (monday, 3, 1, 1, 1.0),
        (dt.date(2026, 3, 2), 0, 1, 1, 1.0), (dt.date(2026, 3, 2), 1, 1, 0, 0.0), (dt.date(2026, 3, 2), 2, 1, 0, 0.0)}


def test_flows_join_over_midnight_and_merge_repeats(spark):
    prep = events(spark, [("a", "01 23:00:00", "view", "/x", ""), ("a", "01 23:00:00", "view", "/y", ""), ("a", "02 01:00:00", "view", "/y", ""),
                          ("a", "02 02:00:00", "click", "/z", ""), ("a", "04 02:00:00", "view", "/x", ""), ("b", "01 00:00:00", "view", "/x", "")])
    flows = journeys.page_flows(prep)
    assert result(flows.drop("share")) == {("(entry)", "/x", 2, 2), ("/x", "/y", 1, 1), ("/y", "/x", 1, 1), ("/x", "(exit)", 2, 2)}
    assert flows.where("to_page = '(exit)'").first()["share"] == pytest.approx(2 / 3)


def test_referrer_domains(spark):
    cases = {"": "(direct)", "/a": "(internal)", "HTTPS://Shop.Example:443/a?b": "shop.example", "http://u:p@x@WWW.a.b:/": "www.a.b",
             "a/b://c": "(other)", "mail": "(other)", "http://": "(other)", "app://host#x": "host", "?http://a": "(other)", "http://É.x": "É.x"}
    df = spark.createDataFrame([(k,) for k in cases], "referrer string")
    assert {r[0]: r[1] for r in df.select("referrer", referrer_domain()).collect()} == cases
