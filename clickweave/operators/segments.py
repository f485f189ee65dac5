"""Groups of users with similar behaviour, found by k-means."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import count_type, event_day

MEASURES = ["events", "purchases", "active_days", "idle_days"]
SEEDS = range(1, 6)  # the best of several starts, as a single one may end in a poor grouping


def user_measures(prep: DataFrame, today: dt.date) -> DataFrame:
    """How much each user did, on how many days, and how long ago the last of them was."""
    per_day = prep.groupBy("user_id", event_day().alias("day")).agg(F.count("*").alias("n"), count_type("purchase").alias("bought"))
    idle = F.greatest(F.datediff(F.lit(today), F.max("day")), F.lit(0))
    return per_day.groupBy("user_id").agg(
        F.sum("n").alias("events"), F.sum("bought").alias("purchases"), F.count("*").alias("active_days"), idle.alias("idle_days"))


def user_segments(prep: DataFrame, today: dt.date, segments: int = 5) -> DataFrame:
    """Each user's measures and `segment`; users with equal measures share one.

    Measures are compared on a logarithmic scale, each in standard deviations from its mean.
    The grouping is learnt from the distinct combinations of measures, weighted by their users.
    """
    users = user_measures(prep, today).checkpoint()
    combinations = users.groupBy(*MEASURES).agg(F.count("*").cast("double").alias("users")).checkpoint()
    distinct = combinations.count()
    if distinct <= segments:
        own = [F.when(F.expr(" AND ".join(f"{m} = {v}" for m, v in zip(MEASURES, r))), k)
               for k, r in enumerate(sorted(tuple(r) for r in combinations.select(*MEASURES).collect()))]
        return users.withColumn("segment", F.coalesce(*own, F.lit(0)))
    logs = {m: F.log1p(m) for m in MEASURES}
    spread = users.agg(*(f(c).alias(f"{n}_{m}") for m, c in logs.items() for n, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    # Equal values may have a deviation just above zero, from rounding.
    scaled = [((c - spread[f"mean_{m}"]) / spread[f"sd_{m}"] if spread[f"sd_{m}"] > 1e-9 else F.lit(0.0)).alias(f"scaled_{m}")
              for m, c in logs.items()]
    gather = VectorAssembler(inputCols=[f"scaled_{m}" for m in MEASURES], outputCol="features")
    points = gather.transform(combinations.select("users", *scaled)).checkpoint()
    # Of few points, the parallel start may choose fewer centres than wanted, which fails.
    start = "random" if distinct < 100 else "k-means||"
    models = [KMeans(k=segments, seed=s, initMode=start, maxIter=200, tol=1e-6, weightCol="users", predictionCol="segment").fit(points)
              for s in SEEDS]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(gather.transform(users.select("*", *scaled))).select("user_id", *MEASURES, "segment")
