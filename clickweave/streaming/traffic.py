"""Watching how many events each channel delivers a day, as they arrive.

Spark keeps the count of each channel and day as the state of the stream. After every
micro-batch all days are judged again, since late files may change old ones; this is one row
per channel and day, however many events there are. The verdicts go to a folder with the
batch's number. A batch repeated after a failure overwrites its own folder, so no alert is
lost or raised twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DAYS = 7  # that a day is compared with
VERDICTS = "source string, day date, received long, expected double, alert string, batch long"


def judge_days(counts: DataFrame) -> DataFrame:
    """Each channel's days against the mean of the seven before, from `source`, `day` and `received`.

    All channels are judged on the same days, from the eighth on which any was seen to the
    last; days without a row count as zero, so a silent channel shows. `alert` is "drop" for
    less than half of the expected number, "surge" for more than twice as many, or null.
    """
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    silent = counts.select("source").distinct().select("source", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("received"))
    daily = counts.where("day IS NOT NULL").unionByName(silent).groupBy("source", "day").agg(F.sum("received").alias("received"))
    before = F.sum("received").over(Window.partitionBy("source").orderBy("day").rowsBetween(-DAYS, -1))
    alert = F.when(F.col("received") * 2 * DAYS < F.col("before"), "drop").when(F.col("received") * DAYS > F.col("before") * 2, "surge")
    return (daily.withColumn("before", before).where(F.col("day") >= F.date_add(first, DAYS))
            .select("source", "day", "received", (F.col("before") / DAYS).alias("expected"), alert.alias("alert")))


def watch_traffic(raw_stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Judge the channels' days after each micro-batch of raw events; `folder` holds verdicts and checkpoint."""

    def judge(counts: DataFrame, batch_id: int) -> None:
        counts = counts.persist()
        judge_days(counts).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "verdicts", f"batch={batch_id}"))
        counts.unpersist()

    counts = raw_stream.groupBy("source", F.to_date("received_time").alias("day")).agg(F.count("*").alias("received"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(judge)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 minutes")
    return writer.start()


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that hold after the last micro-batch."""
    verdicts = spark.read.schema(VERDICTS).parquet(os.path.join(folder, "verdicts"))
    latest = verdicts.agg(F.max("batch")).scalar()
    return verdicts.where((F.col("batch") == latest) & F.col("alert").isNotNull()).drop("batch")
