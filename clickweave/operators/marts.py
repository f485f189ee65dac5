"""The five daily marts and the choice of days a refresh recomputes.

Each mart reads prepared events of the days in ``[start_day, end_day]``; the
bounds are date literals (which prune day partitions of a stored table) or
columns such as a scalar subquery over the same input. Exact distinct counts
are planned by Spark as partial aggregates per (group, value), so a very active
user or a very long session is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import count_type, event_day, lit_day, ratio


def mart_window(prep: DataFrame, as_of: dt.datetime, backfill_days: int = 120,
                full_days_only: bool = False) -> DataFrame:
    """One row: ``start_day``, ``end_day`` and whether a refresh should ``run``.

    ``end_day`` is the date of ``as_of`` (the day before for full days only);
    ``start_day`` is the later of ``end_day - (backfill_days - 1)`` and the
    first event day. Nothing runs when there are no events or start > end.
    """
    end = as_of.date() - dt.timedelta(days=1 if full_days_only else 0)
    earliest = end - dt.timedelta(days=backfill_days - 1)
    first = prep.agg(F.min(event_day()).alias("first_day"))
    start = F.when(F.col("first_day").isNull(), F.lit(None).cast("date")).otherwise(
        F.greatest(lit_day(earliest), F.col("first_day")))
    return first.select(
        start.alias("start_day"),
        lit_day(end).alias("end_day"),
        (F.col("first_day").isNotNull() & (start <= lit_day(end))).alias("run"),
    )


def window_bounds(prep: DataFrame, as_of: dt.datetime, backfill_days: int = 120,
                  full_days_only: bool = False) -> tuple[Column, Column]:
    """The refresh window as two columns usable in a filter.

    The start is a scalar subquery over ``prep``; it is evaluated once, before
    the main query, and its input exchange is shared with the mart's own scan.
    """
    win = mart_window(prep, as_of, backfill_days, full_days_only)
    end = as_of.date() - dt.timedelta(days=1 if full_days_only else 0)
    return win.select("start_day").scalar(), lit_day(end)


def _in_range(df: DataFrame, start, end, day_col: Column | None = None) -> DataFrame:
    """Rows whose day is in ``[start, end]``; a bound of None leaves that side open."""
    day = event_day() if day_col is None else day_col
    df = df.withColumn("day", day)
    if start is not None:
        df = df.where(F.col("day") >= lit_day(start))
    if end is not None:
        df = df.where(F.col("day") <= lit_day(end))
    return df


def kpi_daily(prep: DataFrame, invalid: DataFrame, start, end) -> DataFrame:
    """Daily KPIs of prepared events plus the day's invalid-event count.

    Only days with prepared rows appear. Invalid rows are counted by their
    event day, repeats included. The invalid side is one row per day of the
    window, so it is small by construction and Spark broadcasts it.
    """
    p = (
        _in_range(prep, start, end)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
            count_type("view").alias("views"),
            count_type("click").alias("clicks"),
            count_type("purchase").alias("purchases"),
        )
    )
    inv = _in_range(invalid, start, end).groupBy("day").agg(F.count(F.lit(1)).alias("invalid_events"))
    joined = p.join(F.broadcast(inv), "day", "left").withColumn(
        "invalid_events", F.coalesce(F.col("invalid_events"), F.lit(0)).cast("bigint"))
    return joined.select(
        "day", "events", "users", "sessions", "views", "clicks", "purchases", "invalid_events",
        ratio(F.col("clicks"), F.col("views")).alias("ctr"),
        ratio(F.col("purchases"), F.col("views")).alias("conversion"),
        ratio(F.col("invalid_events"), F.col("events") + F.col("invalid_events")).alias("invalid_share"),
        ratio(F.col("events"), F.col("sessions")).alias("avg_events_per_session"),
    )


def pages_daily(prep: DataFrame, start, end) -> DataFrame:
    """Daily traffic per page path (named ``page_url``), with mean property size in characters."""
    return (
        _in_range(prep, start, end)
        .groupBy("day", F.col("page_path").alias("page_url"))
        .agg(
            count_type("view").alias("views"),
            count_type("click").alias("clicks"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
            F.avg(F.length("props_json")).alias("avg_props_size"),
        )
        .select("day", "page_url", "views", "clicks", "users", "sessions",
                ratio(F.col("clicks"), F.col("views")).alias("ctr"), "avg_props_size")
    )


def upper_median(col: str) -> Column:
    """Element ``n div 2`` (0-based) of the ascending values: 1,2,3,4 gives 3.

    A discrete percentile over the descending order picks exactly that element.
    Its state is a map of distinct values to counts, merged across tasks.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col} DESC)").cast("double")


def session_facts(prep: DataFrame) -> DataFrame:
    """Per session id (the user is ignored): first event time, rows and duration.

    Duration is whole seconds of the last event minus whole seconds of the
    first, each truncated to the second.
    """
    return prep.groupBy("session_id").agg(
        F.min("event_time").alias("first_time"),
        F.count(F.lit(1)).alias("n"),
        (F.unix_seconds(F.max("event_time")) - F.unix_seconds(F.min("event_time"))).alias("duration"),
    )


def session_quality_daily(prep: DataFrame, start, end) -> DataFrame:
    """Per first day of a session: count, mean and upper median of length and duration, bounce rate.

    Only in-range rows of a session count, so a session that began before the
    window is measured from its first row inside it.
    """
    facts = session_facts(_in_range(prep, start, end))
    return (
        facts.withColumn("day", event_day("first_time"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("n").alias("avg_events_per_session"),
            upper_median("n").alias("median_events_per_session"),
            F.avg("duration").alias("avg_duration_sec"),
            upper_median("duration").alias("median_duration_sec"),
            F.avg((F.col("n") == 1).cast("double")).alias("bounce_rate"),
        )
    )


def referrer_daily(prep: DataFrame, start, end) -> DataFrame:
    """Daily traffic per full referrer text ('' becomes '(direct)') and its share of the day.

    The day totals are one row per day of the window, joined back by
    broadcast instead of a window over all referrers of a day.
    """
    ref = F.when(F.col("referrer") == "", F.lit("(direct)")).otherwise(F.col("referrer"))
    per_ref = (
        _in_range(prep, start, end)
        .groupBy("day", ref.alias("referrer"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
            count_type("view").alias("views"),
            count_type("click").alias("clicks"),
        )
    )
    totals = per_ref.groupBy("day").agg(F.sum("events").alias("day_events"))
    return per_ref.join(F.broadcast(totals), "day").select(
        "day", "referrer", "events", "users", "sessions", "views", "clicks",
        ratio(F.col("clicks"), F.col("views")).alias("ctr"),
        ratio(F.col("events"), F.col("day_events")).alias("traffic_share"),
    )


def user_day_counts(prep: DataFrame) -> DataFrame:
    """Events per (day, user) over all history, with each user's first day.

    The first day is a window over the per-day rows of a user, which are at
    most one per day, so even the busiest user is a small partition.
    """
    from pyspark.sql import Window

    per_day = prep.groupBy(event_day().alias("day"), "user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_day.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))


def user_cohorts_daily(prep: DataFrame, start, end) -> DataFrame:
    """Per day: new and returning users (first day over all history) and activity segments."""
    ud = user_day_counts(prep).where(F.col("day").between(lit_day(start), lit_day(end)))
    return (
        ud.groupBy("day")
        .agg(
            F.count_if(F.col("first_day") == F.col("day")).alias("new_users"),
            F.count_if(F.col("first_day") < F.col("day")).alias("returning_users"),
            F.count_if(F.col("c") >= 5).alias("heavy_users"),
            F.count_if(F.col("c").between(2, 4)).alias("medium_users"),
            F.count_if(F.col("c") == 1).alias("light_users"),
        )
        .select("day", "new_users", "returning_users",
                ratio(F.col("new_users"), F.col("new_users") + F.col("returning_users")).alias("new_share"),
                "heavy_users", "medium_users", "light_users")
    )
