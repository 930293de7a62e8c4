"""Declared data checks: not-NULL columns and unique keys of published tables.

Each table is scanned once: all of its not-NULL checks are counted in one
aggregate, and a uniqueness check is a grouped count (partial aggregation
before the shuffle) that keeps only keys seen more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Columns of the published tables that must not be NULL.
REQUIRED = {
    "clean_service_requests": ("unique_key", "complaint_created_date"),
    "street_signals": ("unique_key", "signal_date", "signal_category"),
    "clean_transit_alerts": ("alert_id", "snapshot_date", "borough_hint"),
    "clean_crime_events": ("complaint_id", "complaint_date"),
    "clean_census_tracts": ("tract_geoid",),
    "clean_tract_crosswalk": ("tract_geoid", "nta_code"),
    "nta_demographics": ("nta_code",),
    "avoidability_scores": ("borough", "avoidability_score"),
    "crime_risk_features": ("feature_date", "borough", "hour", "crime_pressure_score"),
    "predict_latest_risk": ("predicted_crime_pressure_score",),
}


def check_not_null(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """``tables`` maps a table name to (frame, columns that must not be NULL)."""
    parts = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in cols])).alias("s")
        ).select(F.lit(name).alias("table_name"), "s.column_name", "s.null_count")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "null_count", (F.col("null_count") == 0).alias("passed"))


def check_unique(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``tables`` maps a table name to (frame, key column).  Lists non-NULL keys
    seen more than once; no rows means every check passed."""
    parts = []
    for name, (df, key) in tables.items():
        dupes = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(dupes.select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "key_value", "occurrences"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, key_value string, occurrences bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
