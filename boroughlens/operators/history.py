"""How requests and disruptions develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X


def request_history(bronze: DataFrame) -> DataFrame:
    """The states of every 311 request and from when to when each was known.

    ``bronze`` is conformed rows plus ``fetched_at``; a request's rows of one
    fetch are copies.  Fetches in a row with the same status and times are one
    state; a state that comes back counts anew.
    """
    versions = bronze.dropDuplicates(["unique_key", "fetched_at"]).select(
        "unique_key", F.col("fetched_at").cast("timestamp").alias("valid_from"),
        F.struct(X.upper_strip("status").alias("status"), F.col("created_date").alias("created_ts"), F.col("closed_date").alias("closed_ts")).alias("state"),
    )
    w = Window.partitionBy("unique_key").orderBy("valid_from")
    changed = versions.withColumn("before", F.lag("state").over(w)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "unique_key", F.row_number().over(w).cast("bigint").alias("version_number"), "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"), F.lead("valid_from").over(w).isNull().alias("is_current"), "state.*",
    )


def daily_backlog(fact: DataFrame) -> DataFrame:
    """Opened, closed and still open requests per day, borough and complaint type.

    Requests closed before they were created are left out.  The count of open
    requests only changes on days with an event, so each event day is stretched
    up to the next one as long as requests are open.
    """
    rows = fact.where("complaint_created_date IS NOT NULL").select(
        "borough", "complaint_type", F.col("complaint_created_date").alias("opened"), F.to_date("closed_ts").alias("closed")
    ).where("closed IS NULL OR closed >= opened")
    last = rows.agg(F.max("opened")).scalar()
    changes = F.array(F.struct(F.col("opened").alias("day"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                      F.struct(F.col("closed").alias("day"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    events = (
        rows.select("borough", "complaint_type", F.inline(changes)).where(F.col("day") <= last)
        .groupBy("borough", "complaint_type", "day").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    )
    w = Window.partitionBy("borough", "complaint_type").orderBy("day")
    until = F.coalesce(F.date_sub(F.col("next"), 1), last)
    spread = (
        events.withColumn("open_count", F.sum(F.col("up") - F.col("down")).over(w)).withColumn("next", F.lead("day").over(w))
        .withColumn("first", F.col("day"))
        .withColumn("day", F.explode(F.sequence("first", F.when(F.col("open_count") > 0, until).otherwise(F.col("first")))))
    )
    on_first = F.col("day") == F.col("first")
    return spread.select(
        "day", "borough", "complaint_type",
        F.when(on_first, F.col("up")).otherwise(0).alias("opened_count"), F.when(on_first, F.col("down")).otherwise(0).alias("closed_count"), "open_count",
    )


def route_disruption_hours(routed: DataFrame) -> DataFrame:
    """Hours of each day that a route was under an active alert of each type.

    ``routed`` has a row per alert, period and route.  An open period ends with
    the snapshot that shows it.  Periods are cut at midnight; within a day, each
    adds only the time after the latest end before it.
    """
    start, end = F.col("active_start_ts"), F.coalesce("active_end_ts", "snapshot_ts")
    periods = routed.select("mode", "route_id", "alert_type", "alert_id", start.alias("start"), end.alias("end")).where("end > start").distinct()
    by_day = periods.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))))
    cut = by_day.withColumn("start", F.greatest("start", F.col("day").cast("timestamp"))).withColumn("end", F.least("end", F.date_add("day", 1).cast("timestamp")))
    keys = ["mode", "route_id", "alert_type", "day"]
    alerts = cut.groupBy(*keys).agg(F.countDistinct("alert_id").alias("alert_count"))
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.unix_micros("end") - F.unix_micros(F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start"))))
    hours = (
        cut.select(*keys, "start", "end").distinct().withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy(*keys).agg((F.sum("fresh") / 3.6e9).alias("disrupted_hours"))
    )
    return hours.join(alerts, keys).select(*keys, "disrupted_hours", "alert_count")
