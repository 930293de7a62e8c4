"""An index from keys to days, for tables that are partitioned by day.

A late update names a record by its key, but the record's earlier versions may
lie on any day.  The index keeps every (key, day) pair ever stored, in buckets
by key, so an update reads the buckets of its own keys and then only their days.
Pairs are added before the table changes and never removed: after a failure the
index may name a day too many, but never one too few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boroughlens.sources import sinks

BUCKETS = 256


def _bucket(key: str = "key"):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def pairs(keys: DataFrame, path: str) -> DataFrame | None:
    """The stored pairs of the given keys (one column), or None without an index at ``path``.

    Only the buckets of these keys are read; their list has at most BUCKETS numbers.
    """
    stored = sinks.stored_table(keys.sparkSession, path)
    if stored is None:
        return None
    keys = keys.toDF("key").distinct()
    buckets = [r[0] for r in keys.select(_bucket()).distinct().collect()]
    return stored.where(F.col("bucket").isin(buckets)).join(keys, "key", "left_semi").select("key", "day")


def remember(rows: DataFrame, path: str) -> None:
    """Add the pairs of ``rows`` (key, day) that the index lacks."""
    rows = rows.toDF("key", "day").distinct()
    known = pairs(rows.select("key"), path)
    if known is not None:
        known = known.toDF("known_key", "known_day")
        rows = rows.join(known, (F.col("key") == F.col("known_key")) & F.col("day").eqNullSafe(F.col("known_day")), "left_anti")
    rows.withColumn("bucket", _bucket()).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


def days(keys: DataFrame, path: str) -> list:
    """The days on which rows of these keys may lie; as many as the calendar has at most."""
    known = pairs(keys, path)
    return [] if known is None else [r[0] for r in known.select("day").distinct().collect()]


def on_days(column: str, days: list) -> Column:
    """Whether a day column is in a list of days, which may hold NULL."""
    return F.coalesce(F.col(column).isin([d for d in days if d is not None]), F.lit(None in days))
