"""Which users will buy soon, learnt from what came of earlier behaviour.

Time is cut into periods of 14 days, counted back from the moment of the forecast. Seen from
the start of an earlier period, its purchases are known: each user then gives an example of
past behaviour and outcome. The model learns from these and scores behaviour up to now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import lit_ts

PERIOD = dt.timedelta(days=14)
EXAMPLES = 4  # earlier periods whose purchases are learnt from
FEATURES = ["events", "recent_events", "purchases", "recent_purchases", "active_periods", "idle_periods"]


def behaviour(prep: DataFrame, cut: dt.datetime) -> DataFrame:
    """One row per user and `ago`: what the user did until `ago` periods before `cut`, and whether they `bought` in the period after.

    Events are counted per user and period first, so the repetition for each moment
    concerns few rows. Users without any event before a moment have no row for it.
    """
    length = int(PERIOD.total_seconds()) * 1_000_000
    # 0 is the period that begins at `cut`, 1 the one before it, and so on.
    period = F.floor((F.unix_micros(lit_ts(cut)) - F.unix_micros("event_time") - 1) / F.lit(length)).cast("int") + 1
    periods = (prep.groupBy("user_id", period.alias("period"))
               .agg(F.count("*").alias("n"), F.count_if(F.col("event_type") == "purchase").alias("bought")).where("period >= 0"))
    seen = periods.withColumn("ago", F.explode(F.sequence(F.lit(0), F.least("period", F.lit(EXAMPLES)))))
    before, recent = F.col("period") > F.col("ago"), F.col("period") == F.col("ago") + 1

    def total(column, rows):
        return F.log1p(F.sum(F.when(rows, F.col(column)).otherwise(0)))

    return seen.groupBy("user_id", "ago").agg(
        total("n", before).alias("events"), total("n", recent).alias("recent_events"),
        total("bought", before).alias("purchases"), total("bought", recent).alias("recent_purchases"),
        F.log1p(F.count_if(before)).alias("active_periods"),
        F.log1p(F.min(F.when(before, F.col("period") - F.col("ago")))).alias("idle_periods"),
        F.max((F.col("period") == F.col("ago")) & (F.col("bought") > 0)).alias("bought")).where("events > 0")


def purchase_propensity(prep: DataFrame, as_of: dt.datetime) -> DataFrame:
    """`score` from 0 to 1 for each user known 14 days before `as_of`, and whether they `bought` since.

    Scores rest on nothing later than that moment. Without any earlier example to learn from,
    more active users score higher.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(behaviour(prep, as_of - PERIOD)).checkpoint()
    examples, users = rows.where("ago > 0").withColumn("label", F.col("bought").cast("double")), rows.where("ago = 0")
    if examples.isEmpty():
        return users.select("user_id", (F.col("events") / (F.col("events") + 1)).alias("score"), "bought")
    model = LogisticRegression(regParam=0.01).fit(examples)
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("score"), "bought")
