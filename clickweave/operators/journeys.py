"""What users do over time: sessions, funnels, attribution, retention and page flows.

All of these follow a user's events in order. One user may have a large share of all events,
which a plain window over the user would put into one task. So the time line of a user, or of
a visit, is cut into days: events are ordered within a day, and a second, small window over
one row for each day carries over what reaches from one day into another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.columns import count_type, event_day, ratio, referrer_domain
from clickweave.operators.marts import session_facts, upper_median

DIRECT, INTERNAL = "(direct)", "(internal)"
ENTRY, EXIT = "(entry)", "(exit)"
MICROS = 1_000_000
SO_FAR = Window.unboundedPreceding, Window.currentRow


def _micros(column: str = "event_time") -> Column:
    return F.unix_micros(F.col(column))


# Sessions by inactivity.

def inactivity_sessions(prep: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions of each user: a pause of `gap` or more starts a new one, whatever the session id.

    Events in one slot of length `gap` are never that far apart, so each slot becomes one row
    with its first and last event, combined before the shuffle. Only slots are then put in
    order: a busy user has at most 48 a day, however many events.
    """
    micros = int(gap.total_seconds() * MICROS)
    slots = prep.groupBy("user_id", F.floor(_micros() / micros).alias("slot")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = _micros("first_time") - F.lag(_micros("last_time")).over(in_order)
    starts = slots.withColumn("starts", F.coalesce((pause >= micros).cast("int"), F.lit(1)))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_time").alias("first_time"), F.sum("n").alias("n"),
        (F.unix_seconds(F.max("last_time")) - F.unix_seconds(F.min("first_time"))).alias("duration"))


def sessionized_metrics(prep: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Daily quality of sessions cut by inactivity, beside the sessions that the clients report.

    A session belongs to the day of its first event. Days on which only one kind starts have no
    measures of the other.
    """
    own = inactivity_sessions(prep, gap).groupBy(event_day("first_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("n").alias("avg_events_per_session"),
        upper_median("n").alias("median_events_per_session"), F.avg("duration").alias("avg_duration_sec"),
        upper_median("duration").alias("median_duration_sec"), F.avg((F.col("n") == 1).cast("double")).alias("bounce_rate"))
    clients = session_facts(prep).groupBy(event_day("first_time").alias("day")).agg(
        F.count(F.lit(1)).alias("client_sessions"), F.avg("duration").alias("client_avg_duration_sec"),
        F.avg((F.col("n") == 1).cast("double")).alias("client_bounce_rate"))
    return own.join(clients, "day", "full").select(
        "day", F.coalesce("sessions", F.lit(0)).alias("sessions"), "avg_events_per_session", "median_events_per_session",
        "avg_duration_sec", "median_duration_sec", "bounce_rate",
        F.coalesce("client_sessions", F.lit(0)).alias("client_sessions"), "client_avg_duration_sec", "client_bounce_rate")


# Conversion funnel.

def conversion_funnel(prep: DataFrame, within: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Users by day of entry: who saw something, then clicked, then bought, each within `within` of the entry.

    The entry is a user's first view of a day. What follows it is found by the order of events,
    without pairing entries with clicks and purchases. The earliest click leaves the most room
    for a purchase after it, so it alone decides.
    """
    day = event_day().alias("day")
    steps = prep.where("event_type IN ('view', 'click', 'purchase')").select("user_id", day, "event_time", "event_type")
    # From the latest event back. At one time, a click follows a view and a purchase follows a click.
    backwards = Window.partitionBy("user_id", "day").orderBy(F.desc("event_time"), F.expr(
        "CASE event_type WHEN 'purchase' THEN 0 WHEN 'click' THEN 1 ELSE 2 END")).rowsBetween(*SO_FAR)

    def when_type(kind: str, value: str | Column) -> Column:
        return F.when(F.col("event_type") == kind, F.col(value) if isinstance(value, str) else value)

    ordered = steps.withColumn("purchase", F.last(when_type("purchase", "event_time"), ignorenulls=True).over(backwards))
    click = F.struct(F.col("event_time").alias("at"), "purchase")
    ordered = ordered.withColumn("click", F.last(when_type("click", click), ignorenulls=True).over(backwards))
    days = ordered.groupBy("user_id", "day").agg(
        F.min(when_type("view", "event_time")).alias("entry"),
        F.min_by("click", when_type("view", "event_time")).alias("click"),
        F.min(when_type("click", click)).alias("first_click"),
        F.min(when_type("purchase", "event_time")).alias("first_purchase"))
    later = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)

    def completed(name: str) -> Column:
        """A click with the purchase after it, which may be on a later day."""
        c = F.col(name)
        return F.when(c.isNotNull(), F.struct(c["at"].alias("at"), F.coalesce(c["purchase"], "later_purchase").alias("purchase")))

    days = days.withColumn("later_purchase", F.last("first_purchase", ignorenulls=True).over(later))
    days = days.withColumn("next_click", F.last(completed("first_click"), ignorenulls=True).over(later))
    entries = days.where("entry IS NOT NULL").select("day", "entry", F.coalesce(completed("click"), "next_click").alias("click"))
    limit = F.col("entry") + F.expr(f"INTERVAL {int(within.total_seconds())} SECOND")
    clicked = F.col("click.at") <= limit
    return entries.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(clicked).alias("clickers"),
        F.count_if(clicked & (F.col("click.purchase") <= limit)).alias("buyers")).select(
        "*", ratio(F.col("clickers"), F.col("viewers")).alias("view_to_click"),
        ratio(F.col("buyers"), F.col("clickers")).alias("click_to_purchase"))


# Referring sites.

def referrer_domains(prep: DataFrame) -> DataFrame:
    """Daily traffic per referring host, merging the many referrer texts of one site."""
    domains = prep.groupBy(event_day().alias("day"), referrer_domain().alias("domain")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"), count_type("view").alias("views"), count_type("click").alias("clicks"))
    days = domains.groupBy("day").agg(F.sum("events").alias("all_events"))
    return domains.join(days, "day").select(
        "day", "domain", "events", "users", "sessions", "views", "clicks", ratio(F.col("clicks"), F.col("views")).alias("ctr"),
        ratio(F.col("events"), F.col("all_events")).alias("traffic_share"))


def _nearest_touch(lines: DataFrame, ahead: bool) -> DataFrame:
    """Add to each row the nearest `touch` of its user at or before `at`, or with `ahead` at or after it.

    A touch is a struct that begins with its time, and at most one stands at any time.
    """
    lines = lines.withColumn("piece", F.floor(F.col("at") / (86_400 * MICROS)))
    order, edge = (F.desc, F.min) if ahead else (F.asc, F.max)
    within = Window.partitionBy("user_id", "piece").orderBy(order("at"), F.col("touch").isNull()).rowsBetween(*SO_FAR)
    before = Window.partitionBy("user_id").orderBy(order("piece")).rowsBetween(Window.unboundedPreceding, -1)
    carried = lines.groupBy("user_id", "piece").agg(edge("touch").alias("edge")).select(
        "user_id", "piece", F.last("edge", ignorenulls=True).over(before).alias("carried"))
    near = lines.withColumn("near", F.last("touch", ignorenulls=True).over(within))
    return near.join(carried, ["user_id", "piece"]).withColumn("near", F.coalesce("near", "carried"))


def purchase_attribution(prep: DataFrame, within: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Purchases credited to the first and to the last site that brought the user within `within` before them.

    The last touch is the nearest one before a purchase; the first is the nearest one after the
    beginning of its range. So both are found by order, without joining purchases with touches.
    Among touches of a user at one time, the first domain in ascending order counts.
    """
    reach, domain, at = int(within.total_seconds() * MICROS), referrer_domain(), _micros().alias("at")
    touches = prep.select("user_id", at, domain.alias("domain")).where(~F.col("domain").isin(DIRECT, INTERNAL)).groupBy(
        "user_id", "at").agg(F.min("domain").alias("domain")).select("user_id", "at", F.struct("at", "domain").alias("touch"))
    purchases = prep.where("event_type = 'purchase'").groupBy("user_id", at).agg(F.count(F.lit(1)).alias("purchases"))

    def credited(begin: Column, ahead: bool, name: str) -> DataFrame:
        probes = purchases.select("user_id", begin.alias("at"), "purchases")
        found = _nearest_touch(touches.unionByName(probes, allowMissingColumns=True), ahead).where("purchases IS NOT NULL")
        in_range = F.abs(F.col("near.at") - F.col("at")) <= reach
        site = F.when(in_range, F.col("near.domain")).otherwise(DIRECT)
        return found.groupBy(F.coalesce(site, F.lit(DIRECT)).alias("domain")).agg(F.sum("purchases").alias(name))

    first, last = credited(F.col("at") - reach, True, "first_touch"), credited(F.col("at"), False, "last_touch")
    return first.join(last, "domain", "full").select(
        "domain", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("first_touch", "last_touch")))


# Retention.

def weekly_retention(prep: DataFrame) -> DataFrame:
    """How many users of each weekly cohort come back in each later week, also where no one does.

    Weeks start on Monday. A user belongs to the week of their first event. The grid has one row
    for each pair of weeks, so it stays small whatever the number of users.
    """
    week = F.to_date(F.date_trunc("week", F.col("event_time")))
    active = prep.select("user_id", week.alias("week")).distinct()
    # At most one row a week for each user.
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    came = cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")).agg(
        F.count(F.lit(1)).alias("active_users"))
    last = active.agg(F.max("week")).scalar()
    sizes = came.where("week_number = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), (F.datediff(last, "cohort_week") / 7).cast("int"))).alias("week_number"))
    return grid.join(came, ["cohort_week", "week_number"], "left").select(
        "cohort_week", "week_number", "cohort_users", F.coalesce("active_users", F.lit(0)).alias("active_users"),
        ratio(F.coalesce("active_users", F.lit(0)), F.col("cohort_users")).alias("retention"))


# Page flows.

def page_flows(prep: DataFrame) -> DataFrame:
    """Steps between pages within visits, with where visits begin and end.

    A visit is all views of one user in one session, in order of time. Repeated views of a page
    count as one.
    """
    visit = ["user_id", "session_id"]
    views = prep.where("event_type = 'view'").select(
        *visit, event_day().alias("day"), F.struct("event_time", "dedup_key").alias("place"), "page_path")

    def step(before: str, after: str | Column) -> Column:
        return F.struct(F.col(before).alias("from_page"), F.col(after).alias("to_page") if isinstance(after, str) else after.alias("to_page"))

    in_day = views.withColumn("before", F.lag("page_path").over(Window.partitionBy(*visit, "day").orderBy("place")))
    inner = in_day.where("before != page_path").select(*visit, step("before", "page_path").alias("step"))
    days = views.groupBy(*visit, "day").agg(F.min_by("page_path", "place").alias("first"), F.max_by("page_path", "place").alias("last"))
    by_day = Window.partitionBy(*visit).orderBy("day")
    edges = days.select(*visit, "first", "last", F.coalesce(F.lag("last").over(by_day), F.lit(ENTRY)).alias("before"),
                        F.lead("day").over(by_day).isNull().alias("ends"))
    over_days = edges.select(*visit, F.explode(F.array_compact(F.array(
        F.when(F.col("before") != F.col("first"), step("before", "first")),
        F.when(F.col("ends"), step("last", F.lit(EXIT)))))).alias("step"))
    per_visit = inner.unionByName(over_days).groupBy(*visit, "step").agg(F.count(F.lit(1)).alias("n"))
    flows = per_visit.groupBy("step").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("visits")).select("step.*", "steps", "visits")
    leaving = flows.groupBy("from_page").agg(F.sum("steps").alias("all_steps"))
    return flows.join(leaving, "from_page").select(
        "from_page", "to_page", "steps", "visits", ratio(F.col("steps"), F.col("all_steps")).alias("share"))
