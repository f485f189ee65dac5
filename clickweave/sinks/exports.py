"""Exports of raw events in the inbound formats: contract CSV files and JSON messages.

Both round-trip through the readers of this package: exported CSV files load
through the CSV channel, and exported messages (single or batched in arrays)
are accepted by the HTTP and stream readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import new_run_dir
from clickweave.functions.columns import iso_millis, props_fields
from clickweave.schemas import CSV_COLUMNS


def contract_csv_rows(raw: DataFrame) -> DataFrame:
    """The 15 contract CSV columns of raw events, all text."""
    return raw.select(
        F.col("event_id"), F.col("event_type"),
        iso_millis("event_time").alias("created_at"), iso_millis("received_time").alias("received_at"),
        F.col("session_id"), F.col("user_id"), F.col("ip"), F.col("page_url").alias("url"),
        F.col("referrer"), F.col("device_id").alias("device_type"), F.col("user_agent"),
        props_fields("props_json")["props_element_id"].alias("element_id"),
        F.lit("").alias("element_type"), F.lit("").alias("element_text"),
        F.col("props_json").alias("payload_json"),
    ).select(*CSV_COLUMNS)


def export_contract_csv(raw: DataFrame, path: str, rows_per_file: int = 20000) -> None:
    """Write contract CSV files with a header each and at most ``rows_per_file`` records.

    Fields holding a comma, quote, CR or LF are quoted with quotes doubled;
    white space is kept as is and empty text stays empty.
    """
    (contract_csv_rows(raw).write.mode("errorifexists")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("nullValue", "").option("lineSep", "\n")
     .option("maxRecordsPerFile", rows_per_file)
     .csv(path))


def _json_value(text: Column) -> Column:
    """``text`` as JSON when it parses, else ``text`` as a JSON string.

    Valid JSON is embedded as written (key order kept); its line breaks can only
    be white space between tokens, so they become spaces and every message
    stays on one line.
    """
    as_string = F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r'^\{"v":(.*)\}$', 1)
    return F.when(F.try_parse_json(text).isNotNull(), F.regexp_replace(text, "[\r\n]", " ")).otherwise(as_string)


def event_messages(raw: DataFrame) -> DataFrame:
    """One JSON message per raw event: ``event_id, message``.

    The keys are those the event producers send: type and event_type, url and
    page_url, session, user, device id and type, referrer, IP, ISO times, user
    agent, and the properties embedded as JSON (as text when they do not parse).
    """
    head = F.to_json(F.struct(
        F.col("event_type").alias("type"), F.col("event_type").alias("event_type"),
        F.col("page_url").alias("url"), F.col("page_url").alias("page_url"),
        F.col("session_id"), F.col("user_id"), F.col("device_id"), F.col("device_id").alias("device_type"),
        F.col("referrer"), F.col("ip"),
        iso_millis("event_time").alias("created_at"), iso_millis("received_time").alias("received_at"),
        F.col("user_agent"),
    ))
    message = F.concat(F.expr("substr(__head, 1, length(__head) - 1)"), F.lit(',"payload":'),
                       _json_value(F.col("props_json")), F.lit("}"))
    return raw.withColumn("__head", head).select("event_id", message.alias("message"))


def batch_messages(messages: DataFrame, batch_size: int) -> DataFrame:
    """Group messages into JSON arrays of at most ``batch_size``, in event id order.

    The messages are dealt into ranges of event ids once and stored with the number
    of their range. Positions come from the stored numbers plus one small row per
    range, so no step gathers all rows into one task, and a later re-run of a task
    cannot deal them differently.
    """
    path = f"{new_run_dir(messages.sparkSession, 'message-order')}/ranges"
    ranges = messages.repartitionByRange("event_id").withColumn("pid", F.spark_partition_id())
    ranges.write.parquet(path)
    stored = messages.sparkSession.read.schema(ranges.schema).parquet(path)
    order = Window.partitionBy("pid").orderBy("event_id", "message")
    local = stored.withColumn("rn", F.row_number().over(order) - 1)
    counts = local.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.withColumn("offset", F.sum("n").over(Window.orderBy("pid")) - F.col("n"))
    positioned = local.join(F.broadcast(offsets.select("pid", "offset")), "pid").withColumn(
        "idx", F.col("offset") + F.col("rn"))
    grouped = positioned.groupBy((F.col("idx") / F.lit(batch_size)).cast("bigint").alias("batch")).agg(
        F.sort_array(F.collect_list(F.struct("idx", "message"))).alias("items"))
    return grouped.select("batch", F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["message"]), ","),
                                            F.lit("]")).alias("body"))


def export_event_json(raw: DataFrame, path: str, batch_size: int | None = None) -> DataFrame:
    """Write one message per line (or one array of messages per line); return the single messages."""
    messages = event_messages(raw)
    if batch_size:
        lines = batch_messages(messages, batch_size).select(F.col("body").alias("value"))
    else:
        lines = messages.select(F.col("message").alias("value"))
    lines.write.mode("errorifexists").text(path)
    return messages
