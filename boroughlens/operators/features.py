"""Model features: hourly crime-risk rows and 311 resolution-time rows.

The crime-risk grid is dates x boroughs x 24 hours.  Its size depends on the
date span and the number of boroughs, not on the event volume: events are
aggregated per (date, borough, hour) first, then joined to the grid.
Trailing history uses range windows over the dense daily grid, partitioned
by borough, which equals a range join that excludes the current day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X

WARM_UP_DAYS = 30
HISTORY_WINDOWS = (7, 14, 30)
SEVERITY_WINDOW = 14
EVAL_DAYS = 30
SPAN_FOR_TIME_SPLIT = 60
HASH_SPLIT_MOD = 5
MAX_RESOLUTION_HOURS = 24 * 90
RESOLUTION_EVAL_DAYS = 60

FEATURE_COLUMNS = [
    "feature_date", "borough", "hour", "day_of_week", "month", "is_weekend", "incident_count", "crime_pressure_score",
    "felony_count", "misdemeanor_count", "violation_count", "felony_share", "misdemeanor_share", "recent_7d_incidents",
    "recent_14d_incidents", "recent_30d_incidents", "recent_14d_severity_score", "total_population", "poverty_rate",
    "renter_share", "bachelors_or_higher_share", "approx_median_household_income", "approx_median_gross_rent",
]
RISK_INPUTS = [
    "borough", "hour", "day_of_week", "month", "is_weekend", "recent_7d_incidents", "recent_14d_incidents",
    "recent_30d_incidents", "recent_14d_severity_score", "total_population", "poverty_rate", "renter_share",
    "bachelors_or_higher_share", "approx_median_household_income", "approx_median_gross_rent",
]


def severity(law_category: Column) -> Column:
    """3 per felony, 2 per misdemeanor, 1 for anything else (NULL included)."""
    return F.when(law_category == "FELONY", 3).when(law_category == "MISDEMEANOR", 2).otherwise(1)


def hourly_severity(fact: DataFrame) -> DataFrame:
    law = F.col("law_category")
    return fact.where(F.col("complaint_hour").isNotNull()).groupBy(
        F.col("complaint_date").alias("feature_date"), "borough", F.col("complaint_hour").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.sum(severity(law)).cast("bigint").alias("severity_score"),
        F.count_if(law == "FELONY").alias("felony_count"),
        F.count_if(law == "MISDEMEANOR").alias("misdemeanor_count"),
        F.count_if(law == "VIOLATION").alias("violation_count"),
    )


def daily_severity(fact: DataFrame) -> DataFrame:
    return fact.groupBy("complaint_date", "borough").agg(
        F.count(F.lit(1)).alias("daily_incidents"),
        F.sum(severity(F.col("law_category"))).cast("bigint").alias("daily_severity_score"),
    )


def date_bounds(daily: DataFrame) -> tuple:
    """Earliest and latest day of the daily aggregate (one small job; two values)."""
    row = daily.agg(F.min("complaint_date").alias("lo"), F.max("complaint_date").alias("hi")).first()
    return row["lo"], row["hi"]


def _day_borough_grid(daily: DataFrame, lo, hi) -> DataFrame:
    """Every calendar day in [lo, hi] x boroughs with events.

    Each borough row expands to its days with ``sequence`` over literal
    bounds, so the grid is built without a join and without re-running the
    aggregate for the bounds.
    """
    boroughs = daily.select("borough").distinct()
    if lo is None or hi is None or lo > hi:
        return boroughs.select(F.lit(None).cast("date").alias("feature_date"), "borough").limit(0)
    return boroughs.select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("feature_date"), "borough")


def rolling_crime_history(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Per borough and day: incidents in the previous 7, 14 and 30 days and
    severity in the previous 14, excluding the day itself; zero-filled.

    ``daily`` is the result of ``daily_severity``; it is read several times, so
    a caller with a costly fact stores it first.  Days run over its whole range (optionally bounded by start and
    end).  The dense grid is small (days x boroughs), so the range windows,
    partitioned by borough, hold a few thousand rows per task whatever the
    event volume.
    """
    lo, hi = date_bounds(daily)
    if start is not None and lo is not None:
        lo = max(lo, start)
    if end is not None and hi is not None:
        hi = min(hi, end)
    return _history(daily, lo, hi)


def _history(daily: DataFrame, lo, hi) -> DataFrame:
    days = daily.withColumnRenamed("complaint_date", "feature_date")
    grid = _day_borough_grid(daily, lo, hi)
    dense = grid.join(days, ["feature_date", "borough"], "left").select(
        "feature_date", "borough",
        F.coalesce("daily_incidents", F.lit(0)).alias("n"),
        F.coalesce("daily_severity_score", F.lit(0)).alias("s"),
        F.unix_date("feature_date").alias("_d"),
    )
    w = Window.partitionBy("borough").orderBy("_d")
    cols = [
        F.sum("n").over(w.rangeBetween(-k, -1)).alias(f"recent_{k}d_incidents") for k in HISTORY_WINDOWS
    ] + [F.sum("s").over(w.rangeBetween(-SEVERITY_WINDOW, -1)).alias("recent_14d_severity_score")]
    out = dense.select("feature_date", "borough", *cols)
    return out.select(
        "feature_date", "borough",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns[2:]],
    )


def crime_risk_features(fact: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Dense hourly crime-risk rows after a 30-day warm-up (23 columns)."""
    hourly = hourly_severity(fact)
    daily = daily_severity(fact)
    lo, hi = date_bounds(daily)
    history = _history(daily, lo, hi)
    first = lo if lo is not None else dt.date(9000, 1, 1)
    grid = history.select("feature_date", "borough").where(
        F.col("feature_date") >= F.date_add(F.lit(first), WARM_UP_DAYS)
    ).select("feature_date", "borough", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("hour"))
    joined = (
        grid.join(hourly, ["feature_date", "borough", "hour"], "left")
        .join(history, ["feature_date", "borough"], "left")
        .join(boroughs, "borough", "left")  # one row per borough name
    )
    dow = F.dayofweek("feature_date").cast("bigint")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    inc = z("incident_count")
    return joined.select(
        "feature_date", "borough", "hour",
        dow.alias("day_of_week"),
        F.month("feature_date").cast("bigint").alias("month"),
        dow.isin(1, 7).alias("is_weekend"),
        inc.alias("incident_count"),
        z("severity_score").alias("crime_pressure_score"),
        z("felony_count").alias("felony_count"),
        z("misdemeanor_count").alias("misdemeanor_count"),
        z("violation_count").alias("violation_count"),
        X.safe_div(z("felony_count"), inc).alias("felony_share"),
        X.safe_div(z("misdemeanor_count"), inc).alias("misdemeanor_share"),
        "recent_7d_incidents", "recent_14d_incidents", "recent_30d_incidents", "recent_14d_severity_score",
        "total_population", "poverty_rate", "renter_share", "bachelors_or_higher_share",
        "approx_median_household_income", "approx_median_gross_rent",
    )


def risk_split(features: DataFrame) -> DataFrame:
    """Training / evaluation split: the last 31 dates when the span is at least
    60 days, else a stable hash of date, borough and hour mod 5."""
    lo = features.agg(F.min("feature_date")).scalar()
    hi = features.agg(F.max("feature_date")).scalar()
    by_time = F.col("feature_date") >= F.date_sub(hi, EVAL_DAYS)
    key = F.concat_ws("|", F.date_format("feature_date", "yyyy-MM-dd"), F.col("borough"), F.col("hour").cast("string"))
    by_hash = F.pmod(X.stable_hash(key), F.lit(HASH_SPLIT_MOD)) == 0
    return features.select(
        "feature_date", "borough", "hour",
        F.when(F.datediff(hi, lo) >= SPAN_FOR_TIME_SPLIT, by_time).otherwise(by_hash).alias("is_eval"),
        *[c for c in features.columns if c not in ("feature_date", "borough", "hour")],
    )


def risk_training_summary(features: DataFrame, now: dt.datetime) -> DataFrame:
    return features.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.min("feature_date").alias("training_start_date"),
        F.max("feature_date").alias("training_end_date"),
    ).select(
        F.lit("crime_risk_rf_model").alias("model_name"),
        F.lit("RANDOM_FOREST_REGRESSOR").alias("model_type"),
        X.utc(now).alias("trained_at"),
        "training_rows", "training_start_date", "training_end_date",
    )


def resolution_features(fact: DataFrame) -> DataFrame:
    h = F.col("resolution_hours")
    return fact.where((h >= 0) & (h < MAX_RESOLUTION_HOURS)).select(
        "unique_key", "complaint_created_date",
        F.month("created_ts").cast("bigint").alias("created_month"),
        F.dayofweek("created_ts").cast("bigint").alias("created_day_of_week"),
        "borough", "complaint_type", "agency", "resolution_hours",
    )


def resolution_split(features: DataFrame, today: dt.date) -> DataFrame:
    return features.select(
        "*", (F.col("complaint_created_date") >= F.date_sub(F.lit(today), RESOLUTION_EVAL_DAYS)).alias("is_eval")
    )


def resolution_placeholder(features: DataFrame) -> DataFrame:
    return features.select(
        "unique_key", "complaint_created_date", "borough", "complaint_type", "agency",
        F.col("resolution_hours").alias("actual_resolution_hours"),
        F.col("resolution_hours").cast("double").alias("predicted_resolution_hours"),
    )


def fastest_resolutions(predictions: DataFrame, n: int = 25) -> DataFrame:
    return (
        predictions.groupBy("borough", "complaint_type")
        .agg(F.avg("predicted_resolution_hours").alias("predicted_resolution_hours"))
        .orderBy(
            F.col("predicted_resolution_hours").asc_nulls_last(), F.col("borough").asc_nulls_first(),
            F.col("complaint_type").asc_nulls_first(),
        )
        .limit(n)
    )


def latest_feature_rows(features: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested (borough, hour), the feature row at the borough's latest date."""
    latest = features.groupBy("borough").agg(F.max("feature_date").alias("latest_day"))
    req = requests.select("borough", "hour").distinct()
    rows = features.select(
        F.col("feature_date").alias("latest_day"), "borough", "hour", "recent_7d_incidents", "recent_14d_incidents",
        "recent_30d_incidents", "recent_14d_severity_score", "total_population", "poverty_rate",
    )
    return req.join(latest, "borough", "inner").join(rows, ["borough", "hour", "latest_day"], "inner").select(
        "borough", "hour", "latest_day", "recent_7d_incidents", "recent_14d_incidents", "recent_30d_incidents",
        "recent_14d_severity_score", "total_population", "poverty_rate",
    )


def recent_top_offenses(fact: DataFrame, features: DataFrame, top: int = 3, days: int = 14) -> DataFrame:
    """Top offenses per borough in the ``days`` ending on its latest feature date."""
    latest = features.groupBy("borough").agg(F.max("feature_date").alias("_l"))
    rows = fact.where(F.col("offense_description").isNotNull()).join(latest, "borough", "inner").where(
        (F.col("complaint_date") >= F.date_sub("_l", days - 1)) & (F.col("complaint_date") <= F.col("_l"))
    )
    counts = rows.groupBy("borough", "offense_description").agg(F.count(F.lit(1)).alias("crime_count"))
    w = Window.partitionBy("borough").orderBy(F.col("crime_count").desc(), "offense_description")
    return counts.withColumn("offense_rank", F.row_number().over(w).cast("bigint")).where(
        F.col("offense_rank") <= top
    ).select("borough", "offense_rank", "offense_description", "crime_count")
