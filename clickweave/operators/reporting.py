"""Reports for decisions: results of experiments, and how figures change after they were first given."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickweave.functions.columns import event_day, is_allowed_type
from clickweave.operators.prepare import with_dedup_key

AGES = (1, 7, 30)


# Experiments.

def variant_of(user: Column, experiment: str) -> Column:
    """The variant that a user sees: half of all users by a hash, dealt anew for each experiment."""
    return F.when(F.substring(F.sha2(F.concat(F.lit(f"{experiment}:"), user), 256), 1, 1) < "8", "a").otherwise("b")


@F.udf(DoubleType())
def two_sided(z):
    """Chance of a standard normal value at least as far from zero."""
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def experiment_results(prep: DataFrame, experiment: str) -> DataFrame:
    """Users and buyers of variants 'a' and 'b', with a two-proportion z-test on row 'b'.

    Both rows are always there. Without users a variant has no conversion, and there is no test;
    nor is there one if everybody or nobody buys.
    """
    users = prep.groupBy("user_id").agg(F.max((F.col("event_type") == "purchase").cast("int")).alias("bought")).withColumn(
        "variant", variant_of(F.col("user_id"), experiment))

    def number(variant: str, value: Column | int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("variant") == variant, value)), F.lit(0))

    bought = F.col("bought").cast("long")
    both = users.agg(number("a", 1).alias("users_a"), number("b", 1).alias("users_b"),
                     number("a", bought).alias("buyers_a"), number("b", bought).alias("buyers_b"))
    rate_a, rate_b = F.try_divide("buyers_a", "users_a"), F.try_divide("buyers_b", "users_b")
    p = F.try_divide(F.expr("buyers_a + buyers_b"), F.expr("users_a + users_b"))
    error = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1), "users_a") + F.try_divide(F.lit(1), "users_b")))
    tested = both.select("*", rate_a.alias("rate_a"), rate_b.alias("rate_b"), (rate_b - rate_a).alias("difference")).withColumn(
        "p_value", two_sided(F.try_divide("difference", error)))
    none = F.lit(None).cast("double")
    names = "variant", "users", "buyers", "conversion", "difference", "p_value"

    def row(*values: Column | str) -> Column:
        return F.struct(*((F.col(v) if isinstance(v, str) else v).alias(n) for v, n in zip(values, names)))

    return tested.select(F.inline(F.array(row(F.lit("a"), "users_a", "buyers_a", "rate_a", none, none),
                                          row(F.lit("b"), "users_b", "buyers_b", "rate_b", "difference", "p_value"))))


# Restated figures.

def restated_kpis(valid: DataFrame, as_of: dt.datetime, ages: tuple[int, ...] = AGES) -> DataFrame:
    """Each day's figures as they were known some days later, beside the count known in the end.

    What was known at a midnight are the latest deliveries before it. So of each event only the
    last delivery of every arrival day matters: it counts at each midnight after its own day, up
    to the next arrival day. No day is prepared again for each moment.
    """
    picked = ["event_id", "event_time", "user_id", "event_type"]
    daily = with_dedup_key(valid.where(is_allowed_type("event_type"))).groupBy("dedup_key", event_day("cleaned_time").alias("arrived")).agg(
        F.max(F.struct("cleaned_time", *picked)).alias("row"))
    known = daily.select("arrived", F.lead("arrived").over(Window.partitionBy("dedup_key").orderBy("arrived")).alias("replaced"),
                         event_day("row.event_time").alias("day"), "row.user_id", "row.event_type")
    final = known.where("replaced IS NULL").groupBy("day").agg(F.count("*").alias("final_events"))
    moment = F.date_add("day", F.col("age_days"))
    aged = F.explode(F.array(*map(F.lit, ages))).alias("age_days")
    then = known.select("*", aged).where((F.col("arrived") < moment) & (F.col("replaced").isNull() | (F.col("replaced") >= moment)))
    figures = then.groupBy("day", "age_days").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    grid = final.select("*", aged).where(moment <= F.lit(as_of.date()))
    return grid.join(figures, ["day", "age_days"], "left").select(
        "day", "age_days", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "users", "purchases")), "final_events",
        (F.coalesce("events", F.lit(0)) / F.col("final_events")).alias("known_share"))
