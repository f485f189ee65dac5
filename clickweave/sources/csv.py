"""CSV channel: contract CSV files in an object store, a ledger of loaded files, raw rows.

A listing holds one row per stored object (``object_key, etag, size,
last_modified`` and, for the files to load, ``content``), as the ``binaryFile``
source or an object-store inventory provides it. New event files are those
under the event prefix that the ledger has not recorded for this source and
bucket; a changed ETag does not cause a reload.

A CSV file with quoted multi-line fields cannot be split, so one task parses
one file. Parsing is a small per-file step in ``mapInPandas`` (Python's csv
module, which handles doubled quotes, CRLF and quoted line breaks); Spark
spreads the files over tasks, and all mapping to raw rows is built-in
expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickweave.functions.columns import UUID_PATTERN, lit_ts, name_uuid, parse_event_time
from clickweave.schemas import CSV_COLUMNS, RAW_COLUMNS

EVENT_FILE_PREFIX = "events_contract_v1_"
EVENT_FILE_SUFFIX = ".csv"

PARSED_SCHEMA = StructType(
    [StructField("object_key", StringType(), False), StructField("source_row_number", LongType(), False)]
    + [StructField(c, StringType(), True) for c in CSV_COLUMNS]
)

_BATCH_ROWS = 10_000


def list_objects(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """List the files under ``root`` as an object listing (keys relative to ``root``).

    The ETag stands in as the quoted MD5 of the content, which is what an
    object store reports for a single-part upload.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    prefix = root.rstrip("/") + "/"
    key = F.regexp_replace(F.regexp_replace(F.col("path"), "^file:", ""), "^" + _regex_quote(prefix), "")
    cols = [key.alias("object_key"), F.concat(F.lit('"'), F.md5("content"), F.lit('"')).alias("etag"),
            F.col("length").alias("size"), F.col("modificationTime").alias("last_modified")]
    if with_content:
        cols.append(F.decode(F.col("content"), "UTF-8").alias("content"))
    return files.select(*cols)


def _regex_quote(s: str) -> str:
    import re

    return re.escape(s)


def discover_new_files(listing: DataFrame, ledger: DataFrame, source: str = "s3", bucket: str = "events-landing",
                       prefix: str = EVENT_FILE_PREFIX) -> DataFrame:
    """Event files of the listing that the ledger has not recorded for this source and bucket.

    Keys must start with ``prefix`` and end with '.csv' (case-sensitive).
    Repeated ledger rows change nothing (anti join), rows of other buckets do
    not count, and a changed ETag still counts as loaded.
    """
    loaded = ledger.where((F.col("source") == source) & (F.col("bucket") == bucket)).select("object_key")
    candidates = listing.where(F.col("object_key").startswith(prefix) & F.col("object_key").endswith(EVENT_FILE_SUFFIX))
    return candidates.join(loaded, "object_key", "left_anti")


def _file_parser(columns: list[str], batch_rows: int):
    """The per-file CSV parse run by ``mapInPandas``.

    Built as a closure so that it is shipped to the Python workers by value,
    with the column list it needs, and does not require this package there.
    """

    def parse(batches):
        import csv
        import io

        import pandas as pd

        csv.field_size_limit(2**31 - 1)
        names = ["object_key", "source_row_number"] + columns
        for batch in batches:
            for key, content in zip(batch["object_key"], batch["content"]):
                if content is None:
                    continue
                out: list[list] = []
                places = None
                n = 0
                for rec in csv.reader(io.StringIO(content, newline="")):
                    if not rec:
                        continue
                    if places is None:
                        header = [name.strip().lstrip("\ufeff") for name in rec]
                        places = [header.index(c) if c in header else len(header) for c in columns]
                        continue
                    if len(rec) > len(header):
                        rec[len(header) - 1:] = [",".join(rec[len(header) - 1:])]
                    rec += [""] * (len(header) + 1 - len(rec))
                    out.append([key, n] + [rec[at] or None for at in places])
                    n += 1
                    if len(out) >= batch_rows:
                        yield pd.DataFrame(out, columns=names)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=names)

    return parse


def read_contract_csv(files: DataFrame) -> DataFrame:
    """Records of contract CSV files, tagged with file key and 0-based record number.

    ``files`` has ``object_key`` and ``content``. Columns are found by their names in
    the header, in any order; a column that the header lacks is NULL, as are empty
    fields. Blank lines are not records. Fields beyond the header come from unquoted
    commas in the last column and are put back there.
    """
    # Spread the files over tasks by key: parsing is the costly step, and a
    # listing often arrives as few partitions holding many files.
    spread = files.select("object_key", "content").repartition("object_key")
    return spread.mapInPandas(_file_parser(list(CSV_COLUMNS), _BATCH_ROWS), PARSED_SCHEMA)


def csv_to_raw(records: DataFrame, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Raw rows for CSV records.

    A UUID ``event_id`` is kept (lower-cased); otherwise the id is derived from
    file and record number, so a rerun gives the same id. Missing or bad times
    fall back to ``as_of``. The device type stands in the device column, and the
    three element columns survive only inside ``raw_payload``.
    """
    now = lit_ts(as_of)

    def txt(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    given_id = F.col("event_id")
    event_id = F.when(given_id.rlike(UUID_PATTERN), F.lower(given_id)).otherwise(
        name_uuid(F.lit("csv"), F.col("object_key"), F.col("source_row_number")))
    payload = F.to_json(F.struct(*[txt(c).alias(c) for c in CSV_COLUMNS]))
    return records.select(
        event_id.alias("event_id"),
        F.coalesce(parse_event_time("created_at"), now).alias("event_time"),
        F.coalesce(parse_event_time("received_at"), now).alias("received_time"),
        txt("user_id").alias("user_id"),
        txt("session_id").alias("session_id"),
        txt("device_type").alias("device_id"),
        txt("event_type").alias("event_type"),
        txt("url").alias("page_url"),
        txt("referrer").alias("referrer"),
        txt("user_agent").alias("user_agent"),
        txt("ip").alias("ip"),
        F.coalesce(F.col("payload_json"), F.lit("{}")).alias("props_json"),
        F.lit("csv").alias("source"),
        F.lit("").alias("source_topic"),
        F.lit(-1).cast("int").alias("source_partition"),
        F.lit(-1).cast("bigint").alias("source_offset"),
        F.col("object_key").alias("source_object"),
        F.col("source_row_number").cast("bigint").alias("source_row_number"),
        payload.alias("raw_payload"),
        F.lit(run_id).alias("ingest_run_id"),
    ).select(*RAW_COLUMNS)


def default_run_id(as_of: dt.datetime) -> str:
    """Load run id of a CSV load at ``as_of``."""
    return "csv_load__" + as_of.strftime("%Y-%m-%dT%H:%M:%SZ")


def ledger_rows(new_files: DataFrame, source: str, bucket: str, as_of: dt.datetime) -> DataFrame:
    """Ledger entries for loaded files, stamped in whole seconds."""
    return new_files.select(F.lit(source).alias("source"), F.lit(bucket).alias("bucket"), "object_key", "etag",
                            F.date_trunc("second", lit_ts(as_of)).alias("ingested_at"))
