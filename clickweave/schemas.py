"""Column lists and fixed values of the event tables.

No stored column is nullable: missing text is '' and missing lineage numbers
take the defaults below.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 20 columns of raw_events, in table order.
RAW_COLUMNS = [
    "event_id", "event_time", "received_time", "user_id", "session_id", "device_id",
    "event_type", "page_url", "referrer", "user_agent", "ip", "props_json", "source",
    "source_topic", "source_partition", "source_offset", "source_object",
    "source_row_number", "raw_payload", "ingest_run_id",
]

RAW_SCHEMA = StructType(
    [StructField("event_id", StringType(), False),
     StructField("event_time", TimestampType(), False),
     StructField("received_time", TimestampType(), False)]
    + [StructField(c, StringType(), False) for c in
       ["user_id", "session_id", "device_id", "event_type", "page_url", "referrer",
        "user_agent", "ip", "props_json", "source", "source_topic"]]
    + [StructField("source_partition", IntegerType(), False),
       StructField("source_offset", LongType(), False),
       StructField("source_object", StringType(), False),
       StructField("source_row_number", LongType(), False),
       StructField("raw_payload", StringType(), False),
       StructField("ingest_run_id", StringType(), False)]
)

# Defaults for columns a channel does not fill.
RAW_DEFAULTS = {
    "source": "http",
    "source_topic": "",
    "source_partition": -1,
    "source_offset": -1,
    "source_object": "",
    "source_row_number": 0,
    "ingest_run_id": "",
}

# valid_events: raw without received_time and raw_payload, plus cleaned_time.
VALID_COLUMNS = [c for c in RAW_COLUMNS if c not in ("received_time", "raw_payload")] + ["cleaned_time"]

# invalid_events: raw plus the error columns.
INVALID_COLUMNS = RAW_COLUMNS + ["error_code", "error_message"]

# prepared_events: valid plus delivery identity, version and enrichments.
PREPARED_COLUMNS = VALID_COLUMNS + [
    "dedup_key", "prepared_time", "page_path", "page_query",
    "props_event_title", "props_element_id", "props_x", "props_y",
]

# Event types a stored event may carry (exact, case-sensitive).
ALLOWED_EVENT_TYPES = ["click", "view", "purchase", "signup", "login", "logout"]

# Error code given to rows rejected by the table-level check.
VALIDATION_ERROR_CODE = "VALIDATION_FAILED"

# Mart names, in refresh order.
MART_NAMES = ["kpi_daily", "pages_daily", "session_quality_daily", "referrer_daily", "user_cohorts_daily"]

# The 15 columns of a contract CSV file, in file order.
CSV_COLUMNS = [
    "event_id", "event_type", "created_at", "received_at", "session_id", "user_id", "ip",
    "url", "referrer", "device_type", "user_agent", "element_id", "element_type",
    "element_text", "payload_json",
]

# Keys an HTTP event object may carry; any other key rejects the event.
HTTP_ALLOWED_KEYS = [
    "event_id", "event_type", "type", "created_at", "received_at", "session_id", "user_id",
    "ip", "url", "page_url", "referrer", "device_type", "user_agent", "payload",
    "props_json", "payload_json", "device_id",
]

# Cursor names of the pipelines that keep one.
PIPELINE_PREPARE = "prepare_events"
PIPELINE_MARTS = "analytics_marts"
