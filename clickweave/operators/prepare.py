"""Preparation: delivery identity, latest-wins deduplication, enrichment and
five-minute session metrics.

The only shuffle of preparation is the deduplication on ``dedup_key``. It is a
grouped ``max`` over a struct led by the version, which Spark aggregates
partially on the map side, so a key delivered many times (or one hot key) is
reduced to one row per map task before the exchange.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import (
    count_type,
    is_allowed_type,
    lit_ts,
    page_path,
    page_query,
    props_fields_of,
    props_object,
)
from clickweave.schemas import PREPARED_COLUMNS

SESSION_METRIC_COUNTS = ["events_count", "clicks", "views", "purchases", "logins", "signups", "logouts", "uniq_pages"]
SESSION_METRIC_KEYS = ["window_start", "session_id", "user_id"]


def dedup_key() -> Column:
    """Delivery identity by channel.

    HTTP rows carry their event id; stream rows their topic, partition and
    offset; CSV rows their file and row number. A redelivery repeats this
    identity, while two distinct events with equal content do not share it.
    """
    kafka = F.concat_ws(":", F.col("source_topic"), F.col("source_partition").cast("string"),
                        F.col("source_offset").cast("string"))
    csv = F.concat_ws(":", F.col("source_object"), F.col("source_row_number").cast("string"))
    return (F.when(F.col("source") == "kafka", kafka)
            .when(F.col("source") == "csv", csv)
            .otherwise(F.col("event_id")))


def with_dedup_key(df: DataFrame) -> DataFrame:
    return df.withColumn("dedup_key", dedup_key())


def split_page_url(df: DataFrame, url: str = "page_url") -> DataFrame:
    """``page_path`` before the first '?', ``page_query`` after it (host and fragment kept)."""
    return df.withColumn("page_path", page_path(url)).withColumn("page_query", page_query(url))


def extract_props(df: DataFrame, props: str = "props_json") -> DataFrame:
    """Typed ``props_event_title``, ``props_element_id``, ``props_x``, ``props_y``.

    The text is parsed once into a VARIANT column that the four fields read;
    because four expressions use it, the optimizer keeps it as one computed
    column instead of repeating the parse in each.
    """
    parsed = df.withColumn("__props", props_object(props))
    return parsed.withColumns(props_fields_of(F.col("__props"))).drop("__props")


def latest_wins(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the one with the greatest ``version``.

    Ties on the version are broken by the remaining columns, so the pick is
    deterministic. The struct ``max`` is combined map-side before the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.max(F.struct(F.col(version).alias("__version"), *[F.col(c) for c in others])).alias("__row")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(
        *keys,
        F.col("__row.__version").alias(version),
        *[F.col(f"__row.{c}").alias(c) for c in others],
    ).select(*df.columns)


def incremental_slice(df: DataFrame, ts_col: str, last_ts: dt.datetime | Column,
                      as_of: dt.datetime, delay_seconds: int = 10) -> DataFrame:
    """Rows with ``last_ts < ts_col <= as_of - delay``.

    The delay leaves room for rows still being written at the upper edge.
    """
    upper = as_of - dt.timedelta(seconds=delay_seconds)
    low = last_ts if isinstance(last_ts, Column) else lit_ts(last_ts)
    return df.where((F.col(ts_col) > low) & (F.col(ts_col) <= lit_ts(upper)))


# Columns each enrichment is derived from.
DERIVED_FROM = {"page_path": "page_url", "page_query": "page_url", "props_event_title": "props_json",
                "props_element_id": "props_json", "props_x": "props_json", "props_y": "props_json"}


def deciding_deliveries(valid: DataFrame, since: dt.datetime) -> DataFrame:
    """Valid rows that decide which events from ``since`` on survive the deduplication.

    The latest delivery of an event wins. So whatever arrived before the first delivery
    with an event time in the range can replace none of them. That arrival time is a
    scalar subquery over two columns, and the filter on it reaches the scan: a query over
    the last minutes does not shuffle, and mostly does not read, the history before.
    """
    always = lit_ts(dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc))
    first = (valid.where(F.col("event_time") >= lit_ts(since))
             .agg(F.min(F.coalesce(F.col("cleaned_time"), always)).alias("first")).scalar())
    return valid.where((F.col("cleaned_time") >= first) | F.col("cleaned_time").isNull())


def prepare_events(valid: DataFrame, prepared_time: dt.datetime, columns: Sequence[str] | None = None,
                   since: dt.datetime | None = None) -> DataFrame:
    """Deduplicate valid events by delivery identity and enrich them.

    One row per ``dedup_key``, the latest ``cleaned_time`` winning. Paths and
    typed properties are computed after the deduplication, so the JSON is parsed
    once per surviving row. ``prepared_time`` is the processing instant of the
    run, which versions the row in the prepared table.

    ``columns`` names the prepared columns a consumer needs; only those (and
    what they derive from) are read and carried through the shuffle. Between
    deliveries tied on ``cleaned_time`` the greatest ``event_id`` wins, then the
    greatest carried columns, so the pick is deterministic either way.

    With ``since``, only events from that time on are returned, the same ones as in a
    preparation of everything; ``columns`` must then include ``event_time``.
    """
    if since is not None:
        recent = prepare_events(deciding_deliveries(valid, since), prepared_time, columns)
        return recent.where(F.col("event_time") >= lit_ts(since))
    checked = with_dedup_key(valid.where(is_allowed_type("event_type")))
    if columns is None:
        wanted = list(PREPARED_COLUMNS)
    else:
        wanted = [c for c in PREPARED_COLUMNS if c in set(columns) | {"dedup_key", "cleaned_time", "event_id"}]
    bases = {DERIVED_FROM.get(c, c) for c in wanted}
    carried = [c for c in checked.columns if c in bases and c != "dedup_key"]
    deduped = latest_wins(checked.select("dedup_key", *carried), ["dedup_key"], "cleaned_time")
    out = deduped.withColumn("prepared_time", lit_ts(prepared_time))
    if "page_url" in carried:
        out = split_page_url(out)
    if "props_json" in carried:
        out = extract_props(out)
    return out.select(*[c for c in wanted if c in out.columns])


def window_start_5m(col: str = "event_time") -> Column:
    """Start of the five-minute window of a timestamp, in whole seconds."""
    secs = F.unix_seconds(F.col(col))
    return F.timestamp_seconds(F.floor(secs / F.lit(300)) * F.lit(300))


def session_metrics_5m(prep: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per five-minute window, session and user: counts by type and distinct paths.

    ``extra_keys`` splits the rows further, e.g. by source, to build partial
    rows for an additive table. The single distinct count is planned as a
    two-phase aggregate keyed by the group and the path, so it is also combined
    map-side.
    """
    return (
        prep.withColumn("window_start", window_start_5m())
        .groupBy(*extra_keys, *SESSION_METRIC_KEYS)
        .agg(
            F.count(F.lit(1)).alias("events_count"),
            count_type("click").alias("clicks"),
            count_type("view").alias("views"),
            count_type("purchase").alias("purchases"),
            count_type("login").alias("logins"),
            count_type("signup").alias("signups"),
            count_type("logout").alias("logouts"),
            F.count_distinct("page_path").alias("uniq_pages"),
        )
    )


def merge_additive(partials: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add up partial aggregates that share a key, as an additive table does on merge."""
    return partials.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
