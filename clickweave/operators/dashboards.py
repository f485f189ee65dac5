"""Dashboard queries over prepared events, invalid events and the daily marts.

"Last N days" means event days ``>= today - N`` with no upper bound, so client
clocks that run ahead still count. Daily series are ordered by day; every top-k
breaks ties on its key, ascending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.columns import count_type, device_class, event_day, lit_day, lit_ts, ratio


def since_day(df: DataFrame, today: dt.date, days: int, day_col: str | None = None) -> DataFrame:
    """Rows whose (event) day is on or after ``today - days``."""
    day = F.col(day_col) if day_col else event_day()
    return df.where(day >= lit_day(today - dt.timedelta(days=days)))


# Daily series read from the marts.

def dau(kpi: DataFrame, today: dt.date) -> DataFrame:
    return since_day(kpi, today, 30, "day").select("day", F.col("users").alias("dau")).orderBy("day")


def ctr_by_day(kpi: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(kpi, today, 30, "day")
            .select("day", "views", "clicks", F.col("ctr").alias("click_to_view_ratio")).orderBy("day"))


def conversion_by_day(kpi: DataFrame, today: dt.date) -> DataFrame:
    """Purchases per view, as the KPI mart defines conversion."""
    return (since_day(kpi, today, 30, "day")
            .select("day", "clicks", "purchases", F.col("conversion").alias("conversion_rate")).orderBy("day"))


def invalid_by_day(kpi: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(kpi, today, 30, "day")
            .select("day", "events", "invalid_events", "invalid_share").orderBy("day"))


def session_duration_by_day(quality: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(quality, today, 30, "day")
            .select("day", "sessions", "avg_duration_sec", "median_duration_sec", "bounce_rate").orderBy("day"))


def new_vs_returning(cohorts: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(cohorts, today, 30, "day")
            .select("day", "new_users", "returning_users", "new_share").orderBy("day"))


def activity_segments(cohorts: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(cohorts, today, 30, "day")
            .select("day", "heavy_users", "medium_users", "light_users").orderBy("day"))


def ctr_by_page(pages: DataFrame, today: dt.date, top: int = 20) -> DataFrame:
    """Top paths by summed views over the last 30 days, with a ratio of sums."""
    agg = (since_day(pages, today, 30, "day").groupBy("page_url")
           .agg(F.sum("views").alias("total_views"), F.sum("clicks").alias("total_clicks")))
    return (agg.select("page_url", "total_views", "total_clicks",
                       ratio(F.col("total_clicks"), F.col("total_views")).alias("ctr"))
            .orderBy(F.desc("total_views"), F.asc("page_url")).limit(top))


def top_pages_by_views(pages: DataFrame, today: dt.date, top: int = 10) -> DataFrame:
    """Top paths by views; ``unique_users`` sums daily distinct counts."""
    agg = (since_day(pages, today, 30, "day").groupBy("page_url")
           .agg(F.sum("views").alias("total_views"), F.sum("clicks").alias("total_clicks"),
                F.sum("users").alias("unique_users")))
    return (agg.select("page_url", "total_views", "total_clicks",
                       ratio(F.col("total_clicks"), F.col("total_views")).alias("ctr"), "unique_users")
            .orderBy(F.desc("total_views"), F.asc("page_url")).limit(top))


def top_referrers(referrers: DataFrame, today: dt.date, top: int = 10) -> DataFrame:
    """Top referrers by events; '(direct)' stays since only '' is excluded."""
    agg = (since_day(referrers, today, 30, "day").where(F.col("referrer") != "")
           .groupBy("referrer")
           .agg(F.sum("events").alias("total_events"), F.sum("users").alias("unique_users"),
                F.sum("views").alias("views"), F.sum("clicks").alias("clicks"),
                F.avg("traffic_share").alias("avg_traffic_share")))
    return agg.orderBy(F.desc("total_events"), F.asc("referrer")).limit(top)


# Rolling active users.

def active_users(prep: DataFrame, today: dt.date, days: int = 30) -> DataFrame:
    """For each day ``d >= today - days`` with events: DAU, WAU over [d-6, d], MAU over [d-29, d].

    Exact distinct counts without a range join: each (user, active day)
    covers the next 7 (or 30) days; consecutive active days of a user overlap,
    so a row only adds the days not yet covered by the user's previous active
    day. Turning that into +1/-1 changes per day and a running sum over the
    days gives the number of users covering each day. Only days from
    ``today - days - 29`` onwards can reach the reported range, so older rows
    are pruned before the shuffle.
    """
    first_needed = today - dt.timedelta(days=days + 29)
    ud = (prep.select(event_day().alias("day"), "user_id")
          .where(F.col("day") >= lit_day(first_needed)).distinct())
    prev = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    ud = ud.withColumn("prev", prev)

    def first_new(n: int):
        return F.when(F.col("prev").isNull(), F.col("day")).otherwise(
            F.greatest(F.col("day"), F.date_add(F.col("prev"), n)))

    change = F.struct
    changes = ud.select(F.explode(F.array(
        change(F.col("day").alias("d"), F.lit(1).alias("dd"), F.lit(0).alias("dw"), F.lit(0).alias("dm")),
        change(first_new(7).alias("d"), F.lit(0).alias("dd"), F.lit(1).alias("dw"), F.lit(0).alias("dm")),
        change(F.date_add(F.col("day"), 7).alias("d"), F.lit(0).alias("dd"), F.lit(-1).alias("dw"), F.lit(0).alias("dm")),
        change(first_new(30).alias("d"), F.lit(0).alias("dd"), F.lit(0).alias("dw"), F.lit(1).alias("dm")),
        change(F.date_add(F.col("day"), 30).alias("d"), F.lit(0).alias("dd"), F.lit(0).alias("dw"), F.lit(-1).alias("dm")),
    )).alias("c")).select("c.*")
    per_day = changes.groupBy("d").agg(F.sum("dd").alias("dau"), F.sum("dw").alias("dw"), F.sum("dm").alias("dm"))
    # One row per calendar day: a small, bounded input for an ordered running sum.
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.select(F.col("d").alias("day"), F.col("dau").cast("bigint").alias("dau"),
                           F.sum("dw").over(running).cast("bigint").alias("wau"),
                           F.sum("dm").over(running).cast("bigint").alias("mau"))
            .where((F.col("day") >= lit_day(today - dt.timedelta(days=days))) & (F.col("dau") > 0))
            .orderBy("day"))


def wau(prep: DataFrame, today: dt.date, rolling: bool = True) -> DataFrame:
    """Rolling 7-day users per day; ``rolling=False`` gives that day's distinct users."""
    au = active_users(prep, today)
    return au.select("day", F.col("wau" if rolling else "dau").alias("wau"))


def mau(prep: DataFrame, today: dt.date, rolling: bool = True) -> DataFrame:
    """Rolling 30-day users per day; ``rolling=False`` gives that day's distinct users."""
    au = active_users(prep, today)
    return au.select("day", F.col("mau" if rolling else "dau").alias("mau"))


# Queries over prepared events.

def ctr_heatmap(prep: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(prep, today, 7)
            .groupBy(event_day().alias("day"), F.hour("event_time").alias("hour"))
            .agg(count_type("view").alias("views"), count_type("click").alias("clicks"))
            .withColumn("ctr", ratio(F.col("clicks"), F.col("views")))
            .orderBy("day", "hour"))


def funnel_daily(prep: DataFrame, today: dt.date) -> DataFrame:
    """Plain count ratios per day; no per-user ordering, so they may exceed 1."""
    return (since_day(prep, today, 30).groupBy(event_day().alias("day"))
            .agg(count_type("view").alias("views"), count_type("click").alias("clicks"),
                 count_type("purchase").alias("purchases"))
            .select("day", "views", "clicks", "purchases",
                    ratio(F.col("clicks"), F.col("views")).alias("view_to_click"),
                    ratio(F.col("purchases"), F.col("clicks")).alias("click_to_purchase"))
            .orderBy("day"))


def session_stats(prep: DataFrame, today: dt.date) -> DataFrame:
    """Session statistics from events with interpolated medians (1,2,3,4 gives 2.5)."""
    per_session = (since_day(prep, today, 30).groupBy("session_id")
                   .agg(F.min("event_time").alias("first_time"), F.count(F.lit(1)).alias("n"),
                        (F.unix_seconds(F.max("event_time")) - F.unix_seconds(F.min("event_time"))).alias("duration")))
    return (per_session.groupBy(event_day("first_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration").alias("avg_duration"),
                 F.median("duration").cast("double").alias("median_duration"),
                 F.avg((F.col("n") == 1).cast("double")).alias("bounce_rate"))
            .orderBy("day"))


def device_distribution(prep: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(prep, today, 30).groupBy(device_class().alias("device_type"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
            .orderBy(F.desc("events"), F.asc("device_type")))


def device_trend(prep: DataFrame, today: dt.date) -> DataFrame:
    return (since_day(prep, today, 14)
            .groupBy(event_day().alias("day"), device_class().alias("device_type"))
            .agg(F.count(F.lit(1)).alias("events")).orderBy("day", "device_type"))


def top_pages_by_users(prep: DataFrame, today: dt.date, top: int = 10) -> DataFrame:
    """Top full URLs by exact distinct users."""
    return (since_day(prep, today, 30).groupBy("page_url")
            .agg(F.count_distinct("user_id").alias("unique_users"), F.count(F.lit(1)).alias("total_events"),
                 count_type("view").alias("views"), count_type("click").alias("clicks"))
            .orderBy(F.desc("unique_users"), F.asc("page_url")).limit(top))


def direct_vs_referral(prep: DataFrame, today: dt.date) -> DataFrame:
    """Direct when the referrer is exactly ''; white space counts as a referrer."""
    kind = F.when(F.col("referrer") == "", F.lit("Direct")).otherwise(F.lit("Referral"))
    return (since_day(prep, today, 30).groupBy(kind.alias("traffic_type"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("session_id").alias("sessions"))
            .orderBy("traffic_type"))


def events_per_minute(prep: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per-minute counts since ``as_of - 1 hour``; empty minutes are absent."""
    return (prep.where(F.col("event_time") >= lit_ts(as_of - dt.timedelta(hours=1)))
            .groupBy(F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                 count_type("view").alias("views"), count_type("click").alias("clicks"))
            .orderBy("minute"))


def active_now(prep: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row for the last five minutes; zeros when there is no activity."""
    return (prep.where(F.col("event_time") >= lit_ts(as_of - dt.timedelta(minutes=5)))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count_distinct("session_id").alias("active_sessions"),
                 F.count(F.lit(1)).alias("events")))


def invalid_by_error(invalid: DataFrame, today: dt.date) -> DataFrame:
    """Invalid rows per arrival day and error code since midnight of ``today - 7``."""
    midnight = dt.datetime.combine(today - dt.timedelta(days=7), dt.time(0), tzinfo=dt.timezone.utc)
    return (invalid.where(F.col("received_time") >= lit_ts(midnight))
            .groupBy(event_day("received_time").alias("day"), "error_code")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc("day"), F.desc("count"), F.asc("error_code")))


def element_clicks(prep: DataFrame, today: dt.date, top: int = 20) -> DataFrame:
    """Most clicked elements over the last 7 days with users and mean position."""
    clicks = since_day(prep, today, 7).where((F.col("event_type") == "click") & (F.col("props_element_id") != ""))
    return (clicks.groupBy(F.col("props_element_id").alias("element_id"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("unique_users"),
                 F.avg("props_x").alias("avg_x"), F.avg("props_y").alias("avg_y"))
            .orderBy(F.desc("clicks"), F.asc("element_id")).limit(top))


def click_grid(prep: DataFrame, today: dt.date, cell: int = 50) -> DataFrame:
    """Clicks per ``cell``-pixel square; missing coordinates are 0 and land in cell (0, 0)."""
    clicks = since_day(prep, today, 7).where(F.col("event_type") == "click")
    bx = (F.floor(F.col("props_x") / F.lit(cell)) * F.lit(cell)).cast("bigint")
    by = (F.floor(F.col("props_y") / F.lit(cell)) * F.lit(cell)).cast("bigint")
    return (clicks.groupBy(bx.alias("x_bucket"), by.alias("y_bucket"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .orderBy(F.desc("clicks"), F.asc("x_bucket"), F.asc("y_bucket")))
