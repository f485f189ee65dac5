"""Exact deduplication of documents as a stream with lasting state.

The state holds one entry per distinct text and is never expired: the text's digest, the
identifier of the row that stays, the place of its content in the inbox, and how many rows
share it. It lives on disk (RocksDB) with a checkpoint in the shared folder, so it may
outgrow memory and survives lost executors. All built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.config import new_run_dir
from clickweave.llm.storage import stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    # Else each partition of the state reserves several MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
BROADCAST_ROWS = 1_000_000  # of two numbers each: some 32 MB


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """All rows of `docs` with the group of equal texts that each belongs to.

    Texts are equal when identical byte for byte; a missing text counts as empty. Of equal
    texts the row with the largest id stays (a missing id is smallest; of rows that repeat
    both id and text, one stays). Returns the columns of `docs`, then `keep_id`,
    `group_size`, `kept` and `digest`, which replace columns of the same names. Texts that
    share a digest are compared in full, so a weak digest costs time, never a wrong group.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "exact-dedup")
    names = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept", "digest")]
    landing = docs.select(F.struct(*names).alias("doc"), digest(F.coalesce(text_col, F.lit(""))).alias("digest"),
                          F.monotonically_increasing_id().alias("place"))
    landing.write.parquet(f"{folder}/inbox")
    inbox = spark.read.schema(landing.schema).parquet(f"{folder}/inbox")
    arrivals = (spark.readStream.schema(landing.schema).option("maxFilesPerTrigger", files_per_batch)
                .parquet(f"{folder}/inbox").select("digest", F.struct(F.col("doc")[id_col].alias("id"), "place").alias("row")))
    # Stored, so that nothing stands between the join and the shuffle of a widely copied text,
    # which adaptive execution can then split.
    groups = stored(_keep_state(arrivals, folder), "dedup-groups")

    rows = inbox.join(groups, "digest")
    strays = _texts_unlike_their_keeper(inbox, rows, text_col)
    if not strays.isEmpty():
        rows = _split_groups(inbox, rows, strays, id_col, text_col)
    return rows.select("doc.*", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
                       (F.col("place") == F.col("keep.place")).alias("kept"), "digest")


def _keep_state(arrivals: DataFrame, folder: str) -> DataFrame:
    """Run the stream over all arrivals and return the state: `digest`, `keep`, `size`.

    Each micro-batch writes the entries it changed under its own number, so a batch that is
    run again after a failure replaces its own output.
    """
    spark = arrivals.sparkSession
    state = arrivals.groupBy("digest").agg(F.max("row").alias("keep"), F.count(F.lit(1)).alias("size"))

    def write(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/state/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (state.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
         .option("checkpointLocation", f"{folder}/checkpoint").start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    changes = spark.read.schema(state.schema.add("batch", "integer")).parquet(f"{folder}/state")
    return (changes.groupBy("digest").agg(F.max_by(F.struct("keep", "size"), "batch").alias("last"))
            .select("digest", "last.keep", "last.size"))


def _texts_unlike_their_keeper(inbox: DataFrame, rows: DataFrame, text_col: str) -> DataFrame:
    """Places whose full text differs from that of the row kept for their digest."""
    hits = stored(rows.where("size > 1").select("place", F.col("keep.place").alias("keeper")), "dedup-hits")
    if hits.count() <= BROADCAST_ROWS:
        hits = F.broadcast(hits)
    texts = inbox.select("place", F.coalesce(F.col("doc")[text_col], F.lit("")).alias("content")).join(hits, "place")
    kept = texts.where("place = keeper").select("keeper", F.col("content").alias("kept_content"))
    pairs = texts.where("place != keeper").join(kept, "keeper")
    return stored(pairs.where("content != kept_content").select("place"), "dedup-strays")


def _split_groups(inbox: DataFrame, rows: DataFrame, strays: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Give texts that merely share a digest with their keeper groups of their own."""
    content = F.coalesce(F.col("doc")[text_col], F.lit("")).alias("content")
    apart = inbox.join(strays, "place").select("place", "digest", content, F.struct(
        F.col("doc")[id_col].alias("id"), "place").alias("row"))
    own = apart.groupBy("digest", "content").agg(F.max("row").alias("own_keep"), F.count(F.lit(1)).alias("own_size"))
    placed = apart.join(own, ["digest", "content"]).select("place", "own_keep", "own_size")
    lost = apart.groupBy("digest").agg(F.count(F.lit(1)).alias("lost"))
    return (rows.join(lost, "digest", "left").join(placed, "place", "left")
            .withColumn("size", F.coalesce("own_size", F.col("size") - F.coalesce("lost", F.lit(0))))
            .withColumn("keep", F.coalesce("own_keep", "keep")))
