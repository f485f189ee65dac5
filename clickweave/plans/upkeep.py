"""Jobs that look after stored events: masked copies for sharing, and repair of rejected events."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import DEFAULT_AS_OF, as_utc, prepare_session
from clickweave.functions.columns import is_allowed_type, normalize_event_type, referrer_domain
from clickweave.operators.prepare import prepare_events, with_dedup_key
from clickweave.operators.validate import valid_events
from clickweave.plans.event_store import EVENT_CTES, load_events
from clickweave.plans.jobs import merge_into_prepared, new_store, refresh_marts, store_events
from clickweave.schemas import INVALID_COLUMNS, RAW_COLUMNS
from clickweave.sinks.store import EventStore, write_table
from clickweave.sources.tables import read_table

# Masked copies.

HMAC_BLOCK = 64  # bytes of a SHA-256 block
DEMO_SECRET = "change me"


def keyed_pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text as lower-case hex: always the same for one secret, and no use without it.

    A plain hash would not do, as all ids can be tried out.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HMAC_BLOCK else key).ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    inside = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, inside), 256)


def network_of(ip: Column) -> Column:
    """An IPv4 address with its last number replaced by 0; '' for anything else."""
    number = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return F.when(ip.rlike(rf"\A{number}(\.{number}){{3}}\z"), F.regexp_replace(ip, r"[0-9]+\z", "0")).otherwise("")


def mask_events(prep: DataFrame, secret: str) -> DataFrame:
    """Prepared events without personal data, in which users and sessions can still be counted."""
    return prep.select(
        "event_time", "event_type", keyed_pseudonym(F.col("user_id"), secret).alias("user_key"),
        keyed_pseudonym(F.col("session_id"), secret).alias("session_key"), "page_path",
        referrer_domain().alias("referrer_domain"), network_of(F.col("ip")).alias("ip_prefix"))


def masked_events(spark: SparkSession, tables_dir: str, secret: str = DEMO_SECRET, as_of=DEFAULT_AS_OF,
                  store: EventStore | None = None) -> DataFrame:
    """Write a masked copy of the prepared events by day, and return it read back.

    Whoever shares the copy must pass a secret of their own, and keep it: it links later copies
    to this one.
    """
    columns = ["event_time", "event_type", "user_id", "session_id", "page_path", "referrer", "ip"]
    prep = load_events(spark, tables_dir, as_of, columns).prepared
    store = store or new_store(spark, "masked_events")
    masked = mask_events(prep, secret)
    write_table(masked.withColumn("day", F.to_date("event_time")), "masked_events", store)
    return store.read("masked_events").select(*masked.columns)


# Repair of rejected events.

def is_repairable() -> Column:
    """Whether the spelling of its type is the only fault of a rejected row."""
    return ((F.col("user_id") != "") & (F.col("session_id") != "") & (F.col("page_url") != "")
            & is_allowed_type(normalize_event_type("event_type")))


def repaired(invalid: DataFrame) -> DataFrame:
    """Repairable rows with their proper type; `sent_type` keeps the other."""
    return (invalid.where(is_repairable()).withColumn("sent_type", F.col("event_type"))
            .withColumn("event_type", normalize_event_type("event_type")))


def newest_unknown(rows: DataFrame, prepared: DataFrame) -> DataFrame:
    """The latest delivery of each repaired event that the prepared events do not hold."""
    newest = with_dedup_key(rows).groupBy("dedup_key").agg(F.max_by(
        F.struct(*rows.columns), F.struct("received_time", "event_id", "sent_type")).alias("row")).select("dedup_key", "row.*")
    return newest.join(prepared.select("dedup_key"), "dedup_key", "left_anti")


def recover_events(store: EventStore, as_of: dt.datetime) -> DataFrame:
    """Move repairable rows from the invalid to the prepared table and refresh the marts.

    Returns the recovered rows. They are written down first, in a table of their own, and leave
    the invalid table last. So a run that died is simply repeated, and a second run finds nothing.
    """
    invalid = store.read("invalid_events")
    found = newest_unknown(repaired(invalid.drop("day")), store.read_current("prepared_events"))
    name = f"repair {store.next_version('invalid_events') >> 32}"
    store.append(found.withColumn("day", F.to_date("event_time")), "recovered_events", name)
    recovered = store.read_batch("recovered_events", name).drop("day")
    merge_into_prepared(store, prepare_events(valid_events(recovered.select(*RAW_COLUMNS)), as_of))
    # All deliveries of a recovered event leave; those of events that were known before stay, with their reasons.
    keys = recovered.select("dedup_key", F.lit(True).alias("recovered"))
    marked = with_dedup_key(invalid).join(keys, "dedup_key", "left").withColumn(
        "leaves", F.coalesce(F.col("recovered") & is_repairable(), F.lit(False)))
    days = marked.where("leaves").select("day").distinct().checkpoint()
    if not days.isEmpty():
        rest = marked.where("NOT leaves").join(F.broadcast(days), "day", "left_semi")
        store.replace_days(rest.select(*INVALID_COLUMNS, "day"), "invalid_events", days)
    refresh_marts(store, as_of)
    return recovered


def recover_invalid_events(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: EventStore | None = None) -> DataFrame:
    """Repair rejected events whose type is merely spelled differently, and return them to the prepared events."""
    prepare_session(spark)
    as_of = as_utc(as_of)
    if store is None:
        store = new_store(spark, "recover_invalid_events")
        write_table(read_table(spark, tables_dir, "raw_events"), "raw_events", store)
        store_events(store, store.read("raw_events").drop("day"), as_of)
    return recover_events(store, as_of).select(
        "dedup_key", "event_time", "received_time", "user_id", "session_id", "sent_type", "event_type", "page_url")


# Events that a repair recovers, in DuckDB. The tables leave open which of two deliveries of one time counts.
RECOVER_INVALID_EVENTS_SQL = EVENT_CTES + """,
typed AS (
  SELECT *, translate(event_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low,
         CASE source WHEN 'kafka' THEN concat_ws(':', source_topic, source_partition, source_offset)
                     WHEN 'csv' THEN concat_ws(':', source_object, source_row_number) ELSE event_id END AS dedup_key
  FROM invalid WHERE user_id <> '' AND session_id <> '' AND page_url <> ''
),
named AS (
  SELECT *, CASE WHEN low IN ('page_view', 'pageview', 'view_page') THEN 'view'
                 WHEN low IN ('sign_up', 'register', 'registration') THEN 'signup'
                 WHEN low = 'sign_in' THEN 'login' WHEN low = 'sign_out' THEN 'logout' ELSE low END AS kind
  FROM typed
)
SELECT dedup_key, event_time, received_time, user_id, session_id, event_type AS sent_type, kind AS event_type, page_url
FROM named WHERE kind IN ('click', 'view', 'purchase', 'signup', 'login', 'logout')
  AND dedup_key NOT IN (SELECT dedup_key FROM prepared)
QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY received_time DESC, event_id DESC, event_type DESC) = 1
"""
