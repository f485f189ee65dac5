"""The event store: Parquet tables under one root folder, partitioned by day.

Every write adds files under ``day=D/version=V`` and then one manifest row per day. An
append adds to what the day holds; a rewrite replaces it, also by nothing. Readers take,
per day, the newest rewrite and the appends after it. The manifest comes last, so a write
is all-or-nothing: a job that dies before it leaves no visible change, and its retry has a
version of its own.

The library deletes no files. Those of replaced versions are left to the storage's
lifecycle rules. Files are clustered by day with a rebalance (adaptive execution splits a
day holding a large share of the rows over several tasks) and sorted by time within each
file, so scans of a time range skip most row groups.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.columns import event_day

# Columns each table is sorted by within a day, and the time column its day comes from.
TABLE_LAYOUT = {
    "raw_events": ("event_time", ["event_time", "user_id", "session_id"]),
    "valid_events": ("event_time", ["event_time", "user_id", "session_id"]),
    "invalid_events": ("received_time", ["received_time", "error_code"]),
    "prepared_events": ("event_time", ["event_time", "user_id", "session_id"]),
    "session_metrics_5m": ("window_start", ["window_start", "session_id", "user_id"]),
}


MANIFEST = "day date, version bigint, rows bigint, replaces boolean, batch string"


class EventStore:
    """Tables of one deployment under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def has_table(self, table: str) -> bool:
        """Whether ``table`` has been written (possibly with no rows)."""
        schemas = os.path.join(self.root, "_schemas", table)
        if "://" in schemas:
            try:
                self.spark.read.parquet(schemas).schema
                return True
            except AnalysisException:
                return False
        return os.path.isdir(schemas)

    def _with_day(self, df: DataFrame, table: str) -> DataFrame:
        return df if "day" in df.columns else df.withColumn("day", event_day(TABLE_LAYOUT[table][0]))

    def _layout(self, df: DataFrame, table: str, clustered: bool = False) -> DataFrame:
        """Cluster rows by day and sort them by time within each file.

        The rebalance hint clusters rows by day and lets adaptive execution
        split a day that holds a large share of the rows over several tasks
        and pack small days together, so files come out neither skewed nor
        tiny, without a sampling pass over the input. Rows that are ``clustered``, since
        they come from a stored table with the same days, are not shuffled again.
        """
        sort_cols = TABLE_LAYOUT.get(table, (None, []))[1]
        df = self._with_day(df, table)
        order = ["day"] + [c for c in sort_cols if c in df.columns]
        return (df if clustered else df.hint("rebalance", "day")).sortWithinPartitions(*order)

    def append(self, df: DataFrame, table: str, batch: str | None = None) -> None:
        """Add rows to their days. A named ``batch`` that is already in the table is not added again."""
        if batch is not None and self.has_versions(table):
            if not self._manifest(table).where(F.col("batch") == batch).isEmpty():
                return
        self._commit(df, table, None, batch)

    def _remember_schema(self, table: str, df: DataFrame) -> None:
        """Record a table's schema, so that a table whose writes were all empty still reads.

        On a file system path the schema is a small JSON file; on object storage
        it is written through Spark.
        """
        p = os.path.join(self.root, "_schemas", table)
        if "://" not in p:
            if not os.path.isdir(p):
                os.makedirs(p, exist_ok=True)
                with open(os.path.join(p, "schema.json"), "w", encoding="utf-8") as fh:
                    fh.write(df.schema.json())
            return
        if not self.has_table(table):
            self.spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1) \
                .write.mode("append").parquet(p)

    def _stored_schema(self, table: str):
        from pyspark.sql.types import StructType

        p = os.path.join(self.root, "_schemas", table)
        if "://" not in p:
            with open(os.path.join(p, "schema.json"), encoding="utf-8") as fh:
                return StructType.fromJson(json.loads(fh.read()))
        return StructType.fromJson(json.loads(self.spark.read.parquet(p).first()["schema"]))

    def _read_files(self, table: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], self._stored_schema(table))

    def _written_days(self, table: str, version: int) -> DataFrame:
        """The day of each row that one write added. Only its own folders are listed, not those of earlier writes."""
        folders = os.path.join(self.path(table), "day=*", f"version={version}")
        try:
            return (self.spark.read.schema("day date, version bigint").option("basePath", self.path(table))
                    .parquet(folders).select("day"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "day date")

    def read(self, table: str) -> DataFrame:
        """Current rows of a table; none if it was never written."""
        return self.read_current(table) if self.has_versions(table) else self._read_files(table).drop("version")

    def _manifest_path(self, table: str) -> str:
        return os.path.join(self.root, "_manifest", table)

    def _manifest(self, table: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST).parquet(self._manifest_path(table))

    def has_versions(self, table: str) -> bool:
        """Whether a write to ``table`` has been committed."""
        p = self._manifest_path(table)
        if "://" not in p:
            return os.path.isdir(p)
        try:
            self.spark.read.parquet(p).schema
            return True
        except AnalysisException:
            return False

    def next_version(self, table: str) -> int:
        """A version above all committed ones, different for every attempt.

        The upper half counts writes; the lower half is drawn anew each time. So
        the files of an attempt that died before its manifest row never mix with
        those of the retry.
        """
        newest = 0
        if self.has_versions(table):
            newest = self._manifest(table).agg(F.max("version")).first()[0] or 0
        return ((newest >> 32) + 1 << 32) | uuid.uuid4().int & 0xFFFFFFFF

    def replace_days(self, df: DataFrame, table: str, days: DataFrame, clustered: bool = False) -> DataFrame:
        """Make ``df`` the content of the given days; days without rows become empty.

        ``days`` has one ``day`` column listing every day being replaced. Returns
        the manifest rows written, with ``day`` and ``rows``.
        """
        return self._commit(df, table, days, clustered=clustered)

    def merge_days(self, df: DataFrame, table: str, rewritten: DataFrame | None) -> DataFrame:
        """Make ``df`` the content of the ``rewritten`` days and add its other rows to theirs, in one write.

        Returns the manifest rows written, one per changed day.
        """
        return self._commit(df, table, rewritten, others_replaced=False)

    def _commit(self, df: DataFrame, table: str, days: DataFrame | None, batch: str | None = None,
                others_replaced: bool = True, clustered: bool = False) -> DataFrame:
        """Write rows under a new version, then its manifest rows; ``days`` are replaced, else added to."""
        version = self.next_version(table)
        laid = self._layout(df, table, clustered).withColumn("version", F.lit(version).cast("bigint"))
        self._remember_schema(table, laid)
        laid.write.mode("append").partitionBy("day", "version").parquet(self.path(table), compression="zstd")
        # A persisted frame (a small mart) is counted in memory, not re-listed from storage.
        written = self._with_day(df, table) if df.is_cached else self._written_days(table, version)
        counts = written.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                            F.lit(days is not None and others_replaced).alias("replaces"))
        if days is not None:
            counts = counts.union(days.select("day", F.lit(0), F.lit(True)))
        manifest = counts.groupBy("day").agg(F.sum("rows").alias("rows"), F.max("replaces").alias("replaces")).select(
            "day", F.lit(version).cast("bigint").alias("version"), "rows", "replaces",
            F.lit(batch).cast("string").alias("batch"))
        manifest.coalesce(1).write.mode("append").parquet(self._manifest_path(table))
        return self._manifest(table).where(F.col("version") == version)

    def current_versions(self, table: str) -> DataFrame:
        """The versions that make up each day: its newest rewrite and all appends after it."""
        start = F.max(F.when(F.col("replaces"), F.col("version"))).over(Window.partitionBy("day"))
        return (self._manifest(table).withColumn("start", F.coalesce(start, F.lit(0)))
                .where("version >= start AND rows > 0").select("day", "version"))

    def read_current(self, table: str) -> DataFrame:
        """Rows of the current versions.

        The manifest is joined on the partition columns. While it is small, Spark
        broadcasts it and reads only the current folders.
        """
        if not self.has_versions(table):
            raise FileNotFoundError(f"table {table} has no committed versions under {self.root}")
        rows, current = self._read_files(table), self.current_versions(table)
        same = (rows["version"] == current["version"]) & rows["day"].eqNullSafe(current["day"])
        return rows.join(current, same, "left_semi").drop("version")

    def read_batch(self, table: str, batch: str) -> DataFrame:
        """Rows that a named append added; none if it added none."""
        version = self._manifest(table).where(F.col("batch") == batch).agg(F.max("version")).first()[0]
        return self._read_files(table).where(F.col("version") == F.lit(version or 0)).drop("version")

    def row_count(self, table: str, batch: str | None = None) -> int:
        """Rows that a table now has, or that a named append added, by the manifest alone."""
        manifest = self._manifest(table)
        counted = manifest.join(self.current_versions(table), ["day", "version"], "left_semi") if batch is None \
            else manifest.where(F.col("batch") == batch)
        return counted.agg(F.sum("rows")).first()[0] or 0

    # Cursors and ledger.

    def read_cursors(self) -> DataFrame:
        """Latest ``last_ts`` per pipeline."""
        m = self.spark.read.parquet(os.path.join(self.root, "etl_state"))
        newest = F.row_number().over(Window.partitionBy("pipeline").orderBy(F.desc("seq")))
        return m.withColumn("_n", newest).where(F.col("_n") == 1).select("pipeline", "last_ts")

    def init_cursors(self, etl_state: DataFrame) -> None:
        """Seed the cursor table from an existing state table, unless the store has cursors."""
        if self.has_plain("etl_state"):
            return
        (etl_state.select("pipeline", "last_ts", F.lit(0).cast("bigint").alias("seq"))
         .coalesce(1).write.mode("append").parquet(os.path.join(self.root, "etl_state")))

    def cursor(self, pipeline: str) -> dt.datetime:
        """End of the last processed slice of ``pipeline``; the epoch when it never ran."""
        if not self.has_plain("etl_state"):
            return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        rows = self.read_cursors().where(F.col("pipeline") == pipeline).collect()
        if not rows or rows[0]["last_ts"] is None:
            return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        ts = rows[0]["last_ts"]
        return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)

    def set_cursor(self, pipeline: str, last_ts: dt.datetime) -> None:
        """Move the cursor; written only after the slice's tables are committed."""
        p = os.path.join(self.root, "etl_state")
        seq = 1
        if self.has_plain("etl_state"):
            seq = (self.spark.read.parquet(p).agg(F.max("seq")).first()[0] or 0) + 1
        rec = self.spark.createDataFrame([(pipeline, last_ts, seq)], "pipeline string, last_ts timestamp, seq bigint")
        rec.coalesce(1).write.mode("append").parquet(p)

    def has_plain(self, table: str) -> bool:
        try:
            return bool(self.spark.read.parquet(self.path(table)).columns)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    def init_plain(self, df: DataFrame, table: str) -> None:
        """Start an unpartitioned table from existing rows, unless the store has it."""
        if not self.has_plain(table):
            df.write.parquet(self.path(table))

    def append_plain(self, df: DataFrame, table: str) -> None:
        """Append a small unpartitioned table (for example the file ledger)."""
        df.coalesce(1).write.mode("append").parquet(self.path(table))

    def read_plain(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


def day_list(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Distinct days touched by ``df``."""
    return df.select(event_day(time_col).alias("day")).distinct()


def days_between(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end]``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def write_table(df: DataFrame, name: str, store: EventStore, days: DataFrame | None = None, clustered: bool = False) -> None:
    """Make ``df`` the whole content of its days (or the given ``days``) in table ``name``.

    Writing the same rows again changes nothing.
    """
    if days is None:
        days = df.select("day").distinct() if "day" in df.columns \
            else day_list(df, TABLE_LAYOUT.get(name, ("event_time", []))[0])
    store.replace_days(df, name, days, clustered)
