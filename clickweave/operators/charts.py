"""Metric layer: named aggregates over the marts, and the chart datasets built on it.

A chart asks for metrics over one mart, grouped by some columns, over a range
of days, with a row limit. The time range excludes today: "last 30 days" is
``[today - 30, today - 1]``. Rates are unweighted means of the daily values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import lit_day

# Named metrics per mart: output name -> (aggregate, mart column). Sums add the
# daily counts; means average the daily rates without weights.
METRICS: dict[str, dict[str, tuple[str, str]]] = {
    "kpi_daily": {
        "events": ("sum", "events"), "users": ("sum", "users"), "sessions": ("sum", "sessions"),
        "views": ("sum", "views"), "clicks": ("sum", "clicks"), "purchases": ("sum", "purchases"),
        "avg_ctr": ("avg", "ctr"), "avg_conversion": ("avg", "conversion"),
    },
    "pages_daily": {"views": ("sum", "views"), "clicks": ("sum", "clicks"), "users": ("sum", "users")},
    "session_quality_daily": {
        "sessions": ("sum", "sessions"), "avg_duration_sec": ("avg", "avg_duration_sec"),
        "bounce_rate": ("avg", "bounce_rate"), "avg_events_per_session": ("avg", "avg_events_per_session"),
    },
    "referrer_daily": {"events": ("sum", "events"), "users": ("sum", "users"), "sessions": ("sum", "sessions")},
    "user_cohorts_daily": {
        "new_users": ("sum", "new_users"), "returning_users": ("sum", "returning_users"),
        "heavy_users": ("sum", "heavy_users"), "light_users": ("sum", "light_users"),
    },
}

_AGGREGATES = {"sum": F.sum, "avg": F.avg}


def last_full_days(today: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """``[today - days, today - 1]``: the last ``days`` complete days."""
    return today - dt.timedelta(days=days), today - dt.timedelta(days=1)


def metric_query(mart: DataFrame, mart_name: str, metrics: Sequence[str | Column],
                 by: Sequence[str] = (), time_range: tuple[dt.date, dt.date] | None = None,
                 limit: int | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate named or ad-hoc metrics over a mart.

    ``metrics`` holds names from :data:`METRICS` for the mart, ad-hoc ``Column``
    aggregates, or SQL aggregate text such as ``"sum(clicks) / sum(views) AS ctr"``.
    Rows are grouped by ``by``; without an explicit order they are ordered by
    the grouping columns. ``limit`` caps the rows, as a chart's row limit does.
    """
    named = METRICS[mart_name]
    aggs = []
    for m in metrics:
        if isinstance(m, Column):
            aggs.append(m)
        elif m not in named:
            aggs.append(F.expr(m))
        else:
            kind, column = named[m]
            aggs.append(_AGGREGATES[kind](column).alias(m))
    df = mart
    if time_range is not None:
        df = df.where(F.col("day").between(lit_day(time_range[0]), lit_day(time_range[1])))
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if order_by is not None:
        out = out.orderBy(*order_by)
    elif by:
        out = out.orderBy(*by)
    if limit is not None:
        out = out.limit(limit)
    return out


def chart_dau(kpi: DataFrame, today: dt.date) -> DataFrame:
    return metric_query(kpi, "kpi_daily", ["users"], ["day"], last_full_days(today, 30), 1000) \
        .select("day", F.col("users").cast("bigint").alias("users"))


def chart_ctr(kpi: DataFrame, today: dt.date) -> DataFrame:
    return metric_query(kpi, "kpi_daily", ["avg_ctr"], ["day"], last_full_days(today, 30))


def chart_conversion(kpi: DataFrame, today: dt.date) -> DataFrame:
    return metric_query(kpi, "kpi_daily", ["avg_conversion"], ["day"], last_full_days(today, 30))


def chart_session_duration(quality: DataFrame, today: dt.date) -> DataFrame:
    return metric_query(quality, "session_quality_daily", ["avg_duration_sec"], ["day"],
                        last_full_days(today, 30))


def chart_top_pages(pages: DataFrame, today: dt.date) -> DataFrame:
    return metric_query(pages, "pages_daily", ["views", "clicks"], ["page_url"], last_full_days(today, 30), 10,
                        order_by=[F.desc("views"), F.asc("page_url")]) \
        .select("page_url", F.col("views").cast("bigint").alias("views"), F.col("clicks").cast("bigint").alias("clicks"))


def chart_traffic_sources(referrers: DataFrame, today: dt.date) -> DataFrame:
    """The 10 largest referrers by events; the chart sets no order, so the largest are taken."""
    return metric_query(referrers, "referrer_daily", ["events"], ["referrer"], last_full_days(today, 30), 10,
                        order_by=[F.desc("events"), F.asc("referrer")]) \
        .select("referrer", F.col("events").cast("bigint").alias("events"))


def chart_new_vs_returning(cohorts: DataFrame, today: dt.date) -> DataFrame:
    return metric_query(cohorts, "user_cohorts_daily", ["new_users", "returning_users"], ["day"],
                        last_full_days(today, 30)) \
        .select("day", F.col("new_users").cast("bigint").alias("new_users"),
                F.col("returning_users").cast("bigint").alias("returning_users"))


def chart_bounce_rate(quality: DataFrame, today: dt.date) -> DataFrame:
    """One number: the mean daily bounce rate of the last 7 full days (NULL without rows)."""
    return metric_query(quality, "session_quality_daily", ["bounce_rate"], (), last_full_days(today, 7))
