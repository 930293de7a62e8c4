"""311 complaint marts and reports over the complaint fact.

Dashboard reports take an inclusive date window; filters run on the stored
day column, so a day-partitioned fact is pruned to the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X


def complaint_volume_by_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("complaint_created_date", "borough", "complaint_type").agg(
        F.count(F.lit(1)).alias("complaint_count")
    )


def dim_building(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("bbl").isNotNull()).select("bbl", "bin").distinct()


def dim_complaint_type(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("complaint_type").isNotNull()).select("complaint_type").distinct()


def dim_geo(fact: DataFrame) -> DataFrame:
    return fact.select("borough", "incident_zip").distinct()


def data_range(df: DataFrame, day_col: str) -> DataFrame:
    """One row: earliest and latest day and the row count."""
    return df.agg(
        F.min(day_col).alias("min_day"), F.max(day_col).alias("max_day"), F.count(F.lit(1)).alias("row_count")
    )


def complaint_data_range(fact: DataFrame, bronze: DataFrame) -> DataFrame:
    """Range of the cleaned fact, or of raw bronze rows when the fact is empty.

    Both ranges are single rows, so the choice needs no probe beforehand.
    """
    ranges = [
        (0, "gold", data_range(fact, "complaint_created_date")),
        (1, "bronze", data_range(bronze.select(F.to_date("created_date").alias("day")), "day")),
    ]
    rows = [r.select(F.lit(order).alias("_order"), F.lit(source).alias("source"), "*") for order, source, r in ranges]
    first = rows[0].unionByName(rows[1]).orderBy(F.col("row_count") == 0, "_order").limit(1)
    return first.withColumn("source", F.when(F.col("row_count") > 0, F.col("source")).otherwise("none")).drop("_order")


def complaints_with_fallback(fact: DataFrame, bronze: DataFrame, start, end) -> DataFrame:
    """Complaint rows of an inclusive window from the fact, or from raw bronze
    (neither cleaned nor deduplicated) when the fact has none in the window."""
    X.check_window(start, end)
    gold = X.day_filter(fact, "complaint_created_date", start, end).select(
        F.lit("gold").alias("source"),
        F.col("complaint_created_date").alias("day"),
        "borough", "complaint_type", "resolution_hours",
    )
    if not gold.isEmpty():
        return gold
    raw = bronze.select(
        F.lit("bronze").alias("source"),
        F.to_date("created_date").alias("day"),
        "borough", "complaint_type",
        F.lit(None).cast("bigint").alias("resolution_hours"),
    )
    return X.day_filter(raw, "day", start, end)


def complaint_window_count(served: DataFrame) -> DataFrame:
    counted = served.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"))
    none = served.sparkSession.createDataFrame([("none", 0)], "source string, row_count bigint")
    # At most one served source: keep it, else the 'none' row.
    return counted.unionByName(none).orderBy(F.col("row_count").desc(), F.col("source")).limit(1)


def complaints_by_borough(served: DataFrame) -> DataFrame:
    return (
        served.where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(F.col("complaint_count").desc(), F.col("borough"))
    )


def complaints_daily(served: DataFrame) -> DataFrame:
    return served.groupBy("day").agg(F.count(F.lit(1)).alias("complaint_count")).orderBy("day")


def top_complaint_types(served: DataFrame, n: int = 8) -> DataFrame:
    if not 1 <= n <= 25:
        raise ValueError("n must be in 1..25")
    return (
        served.where(F.col("complaint_type").isNotNull())
        .groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(F.col("complaint_count").desc(), F.col("complaint_type"))
        .limit(n)
    )


def complaint_trend(fact: DataFrame, borough: str, start, end) -> DataFrame:
    X.check_window(start, end)
    b = X.norm_borough_param(borough, strip_it=False)
    rows = X.day_filter(fact, "complaint_created_date", start, end).where(F.col("borough") == b)
    return (
        rows.groupBy("complaint_created_date", "complaint_type")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy("complaint_created_date", F.col("complaint_type").asc_nulls_first())
    )


def compare_boroughs(fact: DataFrame, left: str, right: str) -> DataFrame:
    names = [X.norm_borough_param(left, strip_it=False), X.norm_borough_param(right, strip_it=False)]
    return (
        fact.where(F.col("borough").isin(names))
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("complaints"), F.avg("resolution_hours").alias("avg_resolution_hours"))
        .orderBy("borough")
    )


def building_lookup(fact: DataFrame, address: str, n: int = 50) -> DataFrame:
    if address is None or len(address) < 3:
        raise ValueError("address must have at least 3 characters")
    rows = fact.where(F.lower("incident_address") == address.lower())
    return (
        rows.groupBy("incident_address", "borough", "complaint_type")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(
            F.col("complaint_count").desc(), F.col("incident_address").asc_nulls_first(),
            F.col("borough").asc_nulls_first(), F.col("complaint_type").asc_nulls_first(),
        )
        .limit(n)
    )


def busiest_boroughs(fact: DataFrame, n: int = 20) -> DataFrame:
    if not 1 <= n <= 100:
        raise ValueError("n must be in 1..100")
    return (
        fact.groupBy("borough")
        .agg(F.count(F.lit(1)).alias("complaints"))
        .orderBy(F.col("complaints").desc(), F.col("borough"))
        .limit(n)
    )


def complaint_overview(served: DataFrame, n_types: int = 8) -> DataFrame:
    """The 311 dashboard bundle as one long table: one row per metric entry.

    ``section`` names the part (total, by_borough, daily, top_types); ``label``
    is the source, borough, day or type; ``value`` the count.  Without rows the
    total is 0 from the source 'none'.  One pass over the served rows counts
    all sections.
    """
    if not 1 <= n_types <= 25:
        raise ValueError("n_types must be in 1..25")
    counts = X.totals_by(served, total=["source"], by_borough=["borough"], daily=["day"], top_types=["complaint_type"])
    entries = counts.where("level <> 'all'").select(
        F.col("level").alias("section"), F.coalesce("source", "borough", F.col("day").cast("string"), "complaint_type").alias("label"), F.col("n").alias("value")
    ).where("label IS NOT NULL OR section = 'daily'")
    none = served.sparkSession.createDataFrame([("total", "none", 0)], "section string, label string, value bigint")
    place = F.row_number().over(Window.partitionBy("section").orderBy(F.col("value").desc(), "label"))
    most = F.when(F.col("section") == "total", 1).when(F.col("section") == "top_types", n_types)
    ranked = entries.unionByName(none).withColumn("_place", place)
    return ranked.where(most.isNull() | (F.col("_place") <= most)).drop("_place")
