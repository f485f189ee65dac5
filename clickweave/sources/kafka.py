"""Stream channel: messages with one JSON event each, to raw rows.

The message frame is ``value, topic, partition, offset, timestamp`` as a
message source delivers it. The same mapping serves a batch read of stored
messages and a streaming read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.columns import is_whole_json, name_uuid, parse_event_time
from clickweave.schemas import RAW_COLUMNS

# Keys read from a message, each as text; objects keep their compact JSON text.
MESSAGE_FIELDS = ["type", "url", "event_type", "page_url", "session_id", "user_id", "device_id", "device_type",
                  "referrer", "ip", "created_at", "received_at", "user_agent", "props", "props_json", "payload"]
MESSAGE_STRUCT = "struct<" + ",".join(f"`{f}`:string" for f in MESSAGE_FIELDS) + ">"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_event_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      schema=None, path: str | None = None) -> DataFrame:
    """A streaming read of messages.

    With ``fmt="kafka"`` the options name the brokers and topic; the value is
    cast to text. Any other format reads stored message frames (for example
    Parquet files with the same columns) as a file stream.
    """
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        df = reader.load()
        return df.select(F.col("value").cast("string").alias("value"), F.col("key").cast("string").alias("key"),
                         "topic", "partition", "offset", "timestamp")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def kafka_to_raw(messages: DataFrame, payload_fallback: bool = True) -> DataFrame:
    """Raw rows for messages whose value is a JSON object; other values give no row.

    Event time is ``created_at`` parsed best-effort, else the message time.
    Properties come from ``props``, else the text of ``props_json``, else
    ``payload`` (producers send their properties there; ``payload_fallback=False``
    ignores it), else '{}'. Types are kept as sent. The event id is derived from
    topic, partition and offset, so a re-read gives the same id.
    """
    is_object = F.json_object_keys(F.col("value")).isNotNull() & is_whole_json(F.col("value"))
    parsed = messages.where(is_object).withColumn("m", F.from_json("value", MESSAGE_STRUCT, _JSON_OPTIONS))
    m = F.col("m")

    def txt(name: str) -> Column:
        return F.coalesce(m[name], F.lit(""))

    ts = F.date_trunc("millisecond", F.col("timestamp"))
    return parsed.select(
        name_uuid(F.lit("kafka"), F.col("topic"), F.col("partition"), F.col("offset")).alias("event_id"),
        F.coalesce(parse_event_time(m["created_at"]), ts).alias("event_time"),
        ts.alias("received_time"),
        txt("user_id").alias("user_id"),
        txt("session_id").alias("session_id"),
        txt("device_id").alias("device_id"),
        txt("type").alias("event_type"),
        txt("url").alias("page_url"),
        txt("referrer").alias("referrer"),
        txt("user_agent").alias("user_agent"),
        txt("ip").alias("ip"),
        F.coalesce(m["props"], m["props_json"], m["payload"] if payload_fallback else F.lit(None),
                   F.lit("{}")).alias("props_json"),
        F.lit("kafka").alias("source"),
        F.col("topic").alias("source_topic"),
        F.col("partition").cast("int").alias("source_partition"),
        F.col("offset").cast("bigint").alias("source_offset"),
        F.lit("").alias("source_object"),
        F.lit(0).cast("bigint").alias("source_row_number"),
        F.col("value").alias("raw_payload"),
        F.lit("").alias("ingest_run_id"),
    ).select(*RAW_COLUMNS)
