"""Cleaned facts that follow their raw tables without being rebuilt.

When days of a raw table are reloaded, only the keys whose stored rows changed
can change the fact.  Their versions are read from the days that the key index
names, cleaned again, and compared with the fact's own rows; days on which
nothing differs keep their files.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens.operators import crime, silver
from boroughlens.plans import tables as T
from boroughlens.sources import key_days, sinks


class Fact(NamedTuple):
    name: str
    table: str
    raw_key: str
    key: str
    day: str
    clean: Callable[[DataFrame], DataFrame]
    cluster: tuple[str, ...]
    #: Tables of daily figures kept beside the fact, and how each follows from its rows.
    daily: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = ()

    def path(self, root: str) -> str:
        return os.path.join(root, self.table)

    def index(self, root: str) -> str:
        return os.path.join(root, f"{self.table}_key_days")


COMPLAINTS = Fact("complaint_fact", T.COMPLAINT_FACT, "unique_key", "unique_key", "complaint_created_date", silver.clean_service_requests, ("borough", "complaint_type"))
CRIMES = Fact("crime_fact", T.CRIME_FACT, "cmplnt_num", "complaint_id", "complaint_date", silver.clean_crime_events, ("borough", "law_category"),
              ((T.CRIME_COUNTS, crime.day_counts), (T.CRIME_MAP_POINTS, crime.day_map_points)))
CHANGES = "day date, added_count bigint, removed_count bigint, changed_count bigint, row_count bigint"


def build(fact: Fact, raw: DataFrame, root: str) -> None:
    """Write the whole fact and the index of the raw rows (their day is in the column ``day``)."""
    key_days.remember(raw.select(fact.raw_key, "day"), fact.index(root))
    sinks.replace_partitioned(fact.clean(raw.drop("day")), fact.path(root), fact.day, fact.cluster)
    for table, summarise in fact.daily:
        sinks.replace_partitioned(summarise(sinks.read_table(raw.sparkSession, fact.path(root))), os.path.join(root, table), fact.day)


def state(fact: Fact, raw: DataFrame) -> DataFrame:
    """A short summary of each key's raw rows, stored so that it outlives a reload of their days."""
    row = F.xxhash64(*[c for c in raw.columns if c not in ("day", "last_run")]).cast("decimal(38,0)")
    return sinks.land(raw.groupBy(F.col(fact.raw_key).alias("key")).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("rows")), "key_state")


def follow(fact: Fact, raw: DataFrame, reloaded: Column, before: DataFrame, root: str) -> DataFrame:
    """Bring the fact up to date after the raw days for which ``reloaded`` holds were replaced.

    ``before`` is the ``state`` of those days' rows before the reload.  Returns
    one row per day of the fact that changed: keys added, removed and changed,
    and the rows it has now.
    """
    spark = raw.sparkSession
    new = raw.where(reloaded)
    after = state(fact, new)
    moved = before.join(after, "key", "full").where(~before["n"].eqNullSafe(after["n"]) | ~before["rows"].eqNullSafe(after["rows"]))
    changed = sinks.land(moved.select("key"), "changed_keys")
    own = changed.withColumnRenamed("key", fact.raw_key)
    key_days.remember(new.join(own, fact.raw_key, "left_semi").select(fact.raw_key, "day"), fact.index(root))
    days = key_days.days(changed, fact.index(root))
    stored = sinks.read_table(spark, fact.path(root))
    rebuilt = fact.clean(raw.where(key_days.on_days("day", days)).join(own, fact.raw_key, "left_semi").drop("day", "last_run")).select(*stored.columns)
    held = stored.where(key_days.on_days(fact.day, days)).join(changed.withColumnRenamed("key", fact.key), fact.key, "left_semi")
    old, now = (t.select(F.col(fact.key).alias("key"), F.struct("*").alias(name)) for t, name in ((held, "old"), (rebuilt, "now")))
    differing = sinks.land(old.join(now, "key", "full").where(~F.col("old").eqNullSafe(F.col("now"))), "differing_rows")
    ends = differing.select("key", F.col(f"old.{fact.day}").alias("was"), F.col(f"now.{fact.day}").alias("is"), F.col("old").isNotNull().alias("had"), F.col("now").isNotNull().alias("has"))
    stays = F.col("had") & F.col("has") & F.col("was").eqNullSafe(F.col("is"))
    counts = (
        ends.select(F.explode(F.when(stays, F.array(F.struct(F.col("is").alias("day"), F.lit("changed").alias("how")))).otherwise(F.filter(F.array(
            F.when(F.col("had"), F.struct(F.col("was").alias("day"), F.lit("removed").alias("how"))),
            F.when(F.col("has"), F.struct(F.col("is").alias("day"), F.lit("added").alias("how"))),
        ), lambda e: e.isNotNull()))).alias("e"))
        .groupBy("e.day").agg(*[F.count_if(F.col("e.how") == how).alias(f"{how}_count") for how in ("added", "removed", "changed")])
    )
    touched = [r["day"] for r in counts.select("day").collect()]
    if not touched:
        return spark.createDataFrame([], CHANGES)
    kept = stored.where(key_days.on_days(fact.day, touched)).join(differing.select(F.col("key").alias(fact.key)), fact.key, "left_anti")
    rows = sinks.rewrite_days(kept.unionByName(differing.where("now IS NOT NULL").select("now.*")), fact.path(root), fact.day, touched, fact.cluster)
    for table, summarise in fact.daily:
        sinks.rewrite_days(summarise(rows), os.path.join(root, table), fact.day, touched)
    sizes = rows.groupBy(F.col(fact.day).alias("of")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(sizes, F.col("day").eqNullSafe(F.col("of")), "left").select("day", "added_count", "removed_count", "changed_count", F.coalesce("row_count", F.lit(0)).alias("row_count"))
