"""Purchase forecasts: held-out accuracy, no look past the cut-off, and small inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickweave.config import shared_dir
from clickweave.operators.propensity import purchase_propensity
from clickweave.plans import journey_runs
from clickweave.plans.event_store import load_events
from tests.sample import UTC

AS_OF = dt.datetime(2026, 6, 1, tzinfo=UTC)
CUT = AS_OF - dt.timedelta(days=14)


def scores(spark, rows):
    shared_dir(spark)
    prep = spark.createDataFrame(rows, "user_id string, event_time timestamp, event_type string")
    return {r["user_id"]: (r["score"], r["bought"]) for r in purchase_propensity(prep, AS_OF).collect()}


def chance(found) -> float:
    """How often a random buyer scores above a random other user; ties count half."""
    buyers, others = [s for s, b in found if b], [s for s, b in found if not b]
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / len(buyers) / len(others)


@pytest.fixture(scope="module")
def shop():
    """Made-up users: every third buys weekly, the others only look, and do so more often."""
    rnd, rows = random.Random(5), []
    for user in range(90):
        for day in range(1, 100):
            at = AS_OF - dt.timedelta(days=day, seconds=rnd.randrange(80_000))
            if rnd.random() < (0.2 if user % 3 == 0 else 0.5):
                rows.append((f"u{user}", at, "purchase" if user % 3 == 0 else "view"))
    return rows


def test_buyers_score_higher_and_later_events_change_nothing(spark, shop):
    found = scores(spark, shop)
    assert len(found) == 90 and chance(found.values()) > 0.9
    before = scores(spark, [r for r in shop if r[1] < CUT])
    assert not any(bought for _, bought in before.values())
    assert {u: pytest.approx(s, abs=1e-9) for u, (s, _) in found.items()} == {u: s for u, (s, _) in before.items()}


def test_edges_of_the_forecast_period(spark):
    tick = dt.timedelta(microseconds=1)
    rows = [(u, CUT - tick, "view") for u in "abcd"] + [("a", CUT, "purchase"), ("b", AS_OF - tick, "purchase"), ("c", AS_OF, "purchase"),
                                                        ("new", CUT, "purchase"), ("d", CUT - tick, "purchase")]
    found = scores(spark, rows)
    assert {u: b for u, (_, b) in found.items()} == {"a": True, "b": True, "c": False, "d": False}
    assert found["d"][0] > found["a"][0] and all(0 <= s <= 1 for s, _ in found.values())
    assert scores(spark, []) == {}


def test_ranks_stored_users_about_as_well_as_their_activity(spark, sf001):
    found = {r["user_id"]: r for r in journey_runs.purchase_propensity(spark, sf001).collect()}
    past = load_events(spark, sf001, AS_OF, ["event_time", "user_id"]).prepared.where(F.col("event_time") < F.lit(CUT))
    events = {r["user_id"]: r["count"] for r in past.groupBy("user_id").count().collect()}
    assert events.keys() == found.keys() and all(0 <= r["score"] <= 1 for r in found.values())
    assert chance([(r["score"], r["bought"]) for r in found.values()]) >= chance([(events[u], r["bought"]) for u, r in found.items()]) - 0.03
