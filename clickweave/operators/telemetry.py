"""Request telemetry computed from a request log ``(ts, method, path, status, duration_seconds)``.

The service counts requests and observes their latency in a cumulative
histogram; the dashboards read request rates, error rates and quantiles
estimated from the buckets. Here the same numbers come from the log itself,
exactly, in one pass per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds (seconds) of the latency histogram buckets; the last is +Infinity.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf")]

GROUP = ["method", "path", "status"]


def interval_start(seconds: int, ts: str = "ts") -> Column:
    """Start of the epoch-aligned tumbling interval holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds)) * F.lit(seconds))


def _bucket_counts() -> list[Column]:
    """Cumulative counts: one conditional count per bound, all in one pass."""
    return [F.count_if(F.col("duration_seconds") <= F.lit(b)).alias(f"le_{i}")
            for i, b in enumerate(LATENCY_BOUNDS)]


def request_totals(log: DataFrame) -> DataFrame:
    """Requests and summed duration per method, path and status."""
    return log.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("requests"),
                                   F.sum("duration_seconds").alias("duration_sum"))


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative ``duration <= le`` counts per group and bound; zero buckets omitted."""
    wide = log.groupBy(*GROUP).agg(*_bucket_counts())
    pairs = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"le_{i}").alias("cnt"))
                      for i, b in enumerate(LATENCY_BOUNDS)])
    return (wide.select(*GROUP, F.explode(pairs).alias("b"))
            .select(*GROUP, "b.le", "b.cnt").where(F.col("cnt") > 0))


def request_rate(log: DataFrame, interval: int = 60) -> DataFrame:
    """Requests per second per interval: in total, by path and by status.

    Each request is counted under three (dimension, value) keys in one
    aggregation, which Spark combines map-side.
    """
    keys = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("path").alias("dimension"), F.col("path").alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.col("status").cast("string").alias("value")),
    )
    return (log.select(interval_start(interval).alias("interval_start"), F.explode(keys).alias("k"))
            .groupBy("interval_start", "k.dimension", "k.value")
            .agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("rate", F.col("requests") / F.lit(float(interval))))


def latency_quantiles(log: DataFrame, interval: int = 300, quantiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """p50, p95 and p99 per interval estimated from the cumulative buckets.

    For rank ``q * total`` take the first bound whose count reaches it and
    interpolate linearly from the previous bound (0 for the first); a rank
    that only the +Infinity bucket reaches gives the largest finite bound.
    """
    wide = log.groupBy(interval_start(interval).alias("interval_start")).agg(*_bucket_counts())
    counts = F.array(*[F.col(f"le_{i}").cast("double") for i in range(len(LATENCY_BOUNDS))])
    bounds = F.array(*[F.lit(b) for b in LATENCY_BOUNDS])
    last_finite = LATENCY_BOUNDS[-2]
    cols = []
    n = len(LATENCY_BOUNDS)
    for q in quantiles:
        total = F.col(f"le_{n - 1}").cast("double")
        rank = total * F.lit(q)
        idx = F.array_position(F.transform(counts, lambda c: c >= rank), True).cast("int")
        b = F.element_at(bounds, idx)
        cb = F.element_at(counts, idx)
        a = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at(bounds, F.greatest(idx - 1, F.lit(1))))
        ca = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at(counts, F.greatest(idx - 1, F.lit(1))))
        value = F.when(idx == n, F.lit(last_finite)).otherwise(a + (b - a) * (rank - ca) / (cb - ca))
        cols.append(value.alias(f"p{int(round(q * 100))}"))
    return wide.select("interval_start", *cols)


def error_rates(log: DataFrame, interval: int = 60) -> DataFrame:
    """4xx and 5xx responses per interval and per second."""
    return (log.groupBy(interval_start(interval).alias("interval_start"))
            .agg(F.count_if(F.col("status").between(400, 499)).alias("errors_4xx"),
                 F.count_if(F.col("status").between(500, 599)).alias("errors_5xx"))
            .withColumn("rate_4xx", F.col("errors_4xx") / F.lit(float(interval)))
            .withColumn("rate_5xx", F.col("errors_5xx") / F.lit(float(interval))))
