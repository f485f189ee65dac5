"""Data-quality, health and inspection queries over the event tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.columns import event_day, lit_day, lit_ts


def table_profile(raw: DataFrame, prep: DataFrame, invalid: DataFrame) -> DataFrame:
    """Rows, distinct users and sessions ('' counts), and time range per table; rows only for invalid."""

    def profile(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("session_id").alias("unique_sessions"),
            F.min("event_time").alias("min_date"), F.max("event_time").alias("max_date"))

    inv = invalid.agg(
        F.lit("invalid_events").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
        F.lit(None).cast("bigint").alias("unique_users"), F.lit(None).cast("bigint").alias("unique_sessions"),
        F.lit(None).cast("timestamp").alias("min_date"), F.lit(None).cast("timestamp").alias("max_date"))
    return profile(raw, "raw_events").unionByName(profile(prep, "prepared_events")).unionByName(inv)


def value_share(prep: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Count and percent of total (2 decimals, half to even) per value, by count descending.

    The total is a scalar subquery over the groups' counts rather than a window over
    all groups, so a column with millions of values is not gathered into one task, and
    both read the same shuffled groups.
    """
    out = name or col
    counts = prep.groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.agg(F.sum("cnt").alias("total")).scalar()
    return (counts.withColumn("percent", F.bround(F.lit(100.0) * F.col("cnt") / total, 2))
            .orderBy(F.desc("cnt"), F.asc(out)))


def event_type_share(prep: DataFrame) -> DataFrame:
    return value_share(prep, "event_type")


def device_id_share(prep: DataFrame) -> DataFrame:
    """Share per stored ``device_id`` text, which mixes ids, 'unknown' and device types."""
    return value_share(prep, "device_id", "device")


def top_urls_by_events(prep: DataFrame, top: int = 10) -> DataFrame:
    return (prep.groupBy("page_url").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
            .orderBy(F.desc("events"), F.asc("page_url")).limit(top))


def top_referrers_by_events(prep: DataFrame, top: int = 10) -> DataFrame:
    return (prep.where(F.col("referrer") != "").groupBy("referrer")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
            .orderBy(F.desc("events"), F.asc("referrer")).limit(top))


def top_error_codes(invalid: DataFrame, top: int = 10) -> DataFrame:
    return (invalid.groupBy("error_code").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("error_code")).limit(top))


def daily_volume(prep: DataFrame, today: dt.date, days: int = 7) -> DataFrame:
    """Events, users and sessions per day since ``today - days``, newest first."""
    return (prep.where(event_day() >= lit_day(today - dt.timedelta(days=days)))
            .groupBy(event_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("session_id").alias("sessions"))
            .orderBy(F.desc("day")))


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count of each mart, 0 when empty."""
    frames = [df.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows")) for name, df in marts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def freshness(raw: DataFrame, prep: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest arrival in raw events and latest event in prepared events, with age in seconds."""
    now = F.unix_seconds(lit_ts(as_of))

    def latest(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.agg(F.max(col).alias("last_event")).select(
            F.lit(name).alias("source"), "last_event",
            (now - F.unix_seconds(F.col("last_event"))).alias("seconds_ago"))

    return latest(raw, "raw_events", "received_time").unionByName(latest(prep, "prepared_events", "event_time"))


def ingest_rate(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows received in the last five minutes and the rate per second."""
    recent = raw.where(F.col("received_time") >= lit_ts(as_of - dt.timedelta(minutes=5)))
    return recent.agg(F.count(F.lit(1)).alias("events_5min")).withColumn(
        "events_per_sec", F.bround(F.col("events_5min") / F.lit(300.0), 2))


def invalid_percent_today(raw: DataFrame, invalid: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Invalid rows as a percent of raw rows received since midnight; NULL when none arrived.

    Both tables' rows of the day are tagged and counted in one aggregation.
    """
    midnight = lit_ts(dt.datetime.combine(as_of.date(), dt.time(0), tzinfo=dt.timezone.utc))
    tagged = (raw.where(F.col("received_time") >= midnight).select(F.lit(False).alias("is_invalid"))
              .unionByName(invalid.where(F.col("received_time") >= midnight).select(F.lit(True).alias("is_invalid"))))
    counts = tagged.agg(F.count_if(F.col("is_invalid")).alias("invalid_today"),
                        F.count_if(~F.col("is_invalid")).alias("total_today"))
    return counts.select(
        "invalid_today", "total_today",
        F.when(F.col("total_today") > 0,
               F.bround(F.lit(100.0) * F.col("invalid_today") / F.col("total_today"), 2)).alias("invalid_percent"))


def recent_csv_check(raw: DataFrame, as_of: dt.datetime, minutes: int = 30) -> DataFrame:
    """CSV rows received strictly after ``as_of - 30 minutes``: count and latest times."""
    recent = raw.where((F.col("source") == "csv")
                       & (F.col("received_time") > lit_ts(as_of - dt.timedelta(minutes=minutes))))
    return recent.agg(F.count(F.lit(1)).alias("count"), F.max("event_time").alias("max_event_time"),
                      F.max("received_time").alias("max_received_time"))


def newest_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the greatest ``order_col``, newest first, with their ``rank``.

    A top-k: each task keeps its own best ``n`` and only those meet in one
    place, so the final window ranks at most ``n`` rows.
    """
    top = df.orderBy(F.desc(order_col)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(order_col))).cast("int"))


def latest_rows(raw: DataFrame, prep: DataFrame, invalid: DataFrame, kpi: DataFrame, n: int = 5) -> DataFrame:
    """Newest ``n`` rows of raw, prepared, invalid and KPI tables, ranked by their time."""

    def newest(df: DataFrame, name: str, time_col, user, etype) -> DataFrame:
        slim = df.select(time_col.alias("row_time"), user.alias("user_id"), etype.alias("event_type"))
        return newest_rows(slim, "row_time", n).select(
            F.lit(name).alias("table_name"), "rank", "row_time", "user_id", "event_type")

    none = F.lit(None).cast("string")
    parts = [
        newest(raw, "raw", F.col("received_time"), F.col("user_id"), F.col("event_type")),
        newest(prep, "prepared", F.col("event_time"), F.col("user_id"), F.col("event_type")),
        newest(invalid, "invalid", F.col("received_time"), F.col("user_id"), F.col("event_type")),
        newest(kpi, "kpi", F.col("day").cast("timestamp"), none, none),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_session_trace(prep: DataFrame) -> DataFrame:
    """Events of the session owning the newest prepared event, oldest first.

    The owning session is a top-1 pick (ties to the greatest session id); the
    one-row key is broadcast into a semi join over the events.
    """
    newest = prep.orderBy(F.desc("event_time"), F.desc("session_id")).limit(1).select("session_id")
    trace = prep.join(F.broadcast(newest), "session_id", "left_semi")
    return trace.select("event_time", "event_type", "page_url",
                        F.col("props_element_id").alias("element_id")).orderBy("event_time")


# Tables of the event store that a size report covers.
STORE_TABLES = ["raw_events", "event_requests", "stream_messages", "csv_objects", "ingested_objects",
                "request_log", "etl_state"]


def readable_size(col) -> "F.Column":
    """Bytes as text in binary units with two decimals, e.g. '1.50 MiB'."""
    b = F.col(col).cast("double")
    units = [(1024.0 ** 4, "TiB"), (1024.0 ** 3, "GiB"), (1024.0 ** 2, "MiB"), (1024.0, "KiB")]
    out = F.format_string("%.2f B", b)
    for size, unit in reversed(units):
        out = F.when(b >= F.lit(size), F.format_string(f"%.2f {unit}", b / F.lit(size))).otherwise(out)
    return out


def table_sizes(spark, tables_dir: str, names=STORE_TABLES) -> DataFrame:
    """Rows and stored bytes per table, read from each table's files.

    Bytes come from the file metadata of the scan, counted once per file; rows
    are counted in the same pass, so a table is read once.
    """
    import os

    frames = []
    for name in names:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if "://" not in path and not os.path.exists(path):
            continue
        files = (spark.read.parquet(path)
                 .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
                 .groupBy("file", "size").agg(F.count(F.lit(1)).alias("rows")))
        frames.append(files.agg(F.lit(name).alias("table_name"), F.sum("rows").cast("bigint").alias("rows"),
                                F.sum("size").cast("bigint").alias("bytes")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("size", readable_size("bytes"))


def source_quality_daily(raw: DataFrame, valid: DataFrame, prep: DataFrame) -> DataFrame:
    """Per arrival day and source channel: deliveries, rejected rows and removed redeliveries.

    ``raw_rows`` counts deliveries received that day; ``invalid_rows`` those
    failing the table-level check; ``redeliveries`` the valid rows that
    deduplication removed (valid rows minus prepared rows of that arrival day
    and source, where a prepared row's arrival day is that of its kept copy).
    Three one-pass aggregates are joined on (day, source), which has one row per
    day and channel.
    """
    keys = [event_day("received_time").alias("day"), F.col("source")]
    r = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows"))
    v = valid.groupBy(event_day("cleaned_time").alias("day"), "source").agg(F.count(F.lit(1)).alias("valid_rows"))
    p = prep.groupBy(event_day("cleaned_time").alias("day"), "source").agg(F.count(F.lit(1)).alias("prepared_rows"))
    out = r.join(v, ["day", "source"], "left").join(p, ["day", "source"], "left").fillna(0)
    return out.select(
        "day", "source", "raw_rows",
        (F.col("raw_rows") - F.col("valid_rows")).alias("invalid_rows"),
        (F.col("valid_rows") - F.col("prepared_rows")).alias("redeliveries"),
        F.when(F.col("raw_rows") == 0, F.lit(0.0))
        .otherwise((F.col("raw_rows") - F.col("valid_rows")) / F.col("raw_rows")).alias("invalid_share"),
    ).orderBy("day", "source")


# Arrival delay classes (upper bounds in seconds), from near real time to the
# 100-day backfill horizon; a negative delay means the client clock runs ahead.
DELAY_BUCKETS = [("0_negative", 0), ("1_under_1m", 60), ("2_under_1h", 3600), ("3_under_1d", 86400),
                 ("4_under_7d", 7 * 86400), ("5_under_30d", 30 * 86400), ("6_under_100d", 100 * 86400)]


def arrival_delay_profile(raw: DataFrame) -> DataFrame:
    """How late deliveries arrive, per source: counts per delay class and their share.

    Delay is arrival time minus event time in whole seconds. The profile shows
    how long a stream would have to wait (its watermark) to drop no event.
    """
    delay = F.unix_seconds(F.col("received_time")) - F.unix_seconds(F.col("event_time"))
    bucket = F.when(delay < 0, F.lit(DELAY_BUCKETS[0][0]))
    for name, bound in DELAY_BUCKETS[1:]:
        bucket = bucket.when(delay < bound, F.lit(name))
    bucket = bucket.otherwise(F.lit("7_100d_or_more"))
    counts = raw.groupBy("source", bucket.alias("delay_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(delay).alias("max_delay_sec"))
    # At most eight rows per channel are left here, so the window costs no second scan and is never large.
    of_source = F.sum("rows").over(Window.partitionBy("source"))
    return (counts.select("source", "delay_class", "rows", (F.col("rows") / of_source).alias("share"), "max_delay_sec")
            .orderBy("source", "delay_class"))
