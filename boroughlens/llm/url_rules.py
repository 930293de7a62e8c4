"""Allow and block rules over hosts and paths, as a sort-merge range join.

A host is written with its labels reversed, so a domain and its subdomains
share a beginning.  Under such a scope, each rule covers an interval of sorted
paths, and intervals are nested or apart.  A sweep over the sorted paths then
finds the last rule that began; with it comes the stack of the rules around it,
of which those that have not ended are the ones that hold.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.llm.storage import listed

#: Addresses under one scope that a single task sweeps.
SWEPT = 1_000_000


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, in ASCII lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the rules of its scope whose path begins its own, shortest first."""
    begins = rules.select("scope", "path", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"))
    outer = rules.select("scope", F.col("path").alias("outer"), "host", "action")
    return (
        begins.select("scope", "path", F.expr("left(path, n)").alias("outer"))
        .join(outer, ["scope", "outer"])
        .groupBy("scope", "path")
        .agg(F.sort_array(F.collect_list(F.struct(F.length("outer").alias("n"), F.col("outer").alias("path"), "host", "action"))).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` as a column ``row`` with host, path, rule and verdict.

    `rules` has rows (action, host, path).  A rule fits its host and all
    subdomains if the address's path begins with the rule's; the longest host
    and path wins, and among equal rules ``block``.  Without a fitting rule,
    `rule` is null and the verdict is `default`.  An address that is null or
    has no ``://`` has an empty host and path, which no rule fits.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = listed(spark, rules, "action", "host", "path")
    rules = (
        rules.groupBy("host", "path").agg(F.max("action").alias("action")).where("host <> ''")
        .withColumn("labels", F.size(_labels(F.col("host"))))
        .withColumn("scope", F.array_join(_labels(F.col("host")), "."))
    )
    deepest = rules.agg(F.coalesce(F.max("labels"), F.lit(0))).scalar()
    parsed = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    depths = F.when(deepest > 0, F.sequence(F.lit(1), F.least(F.size(_labels(F.col("host"))), deepest)))
    addresses = (
        parsed.select("host", "path").where("host <> ''").distinct()
        .withColumn("depth", F.explode(depths))
        .select("host", "path", F.array_join(F.slice(_labels(F.col("host")), 1, F.col("depth")), ".").alias("scope"))
        .join(rules.select("scope").distinct(), "scope", "left_semi")
    )
    splits = addresses.groupBy("scope").count().select("scope", F.expr(f"1 + count div {SWEPT}").alias("splits"))
    opened = (
        _stacks(rules).join(splits, "scope").withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)))
        .select("scope", "split", "path", F.lit(0).alias("kind"), "stack", F.lit(None).cast("string").alias("host"))
    )
    asked = addresses.join(splits, "scope").select(
        "scope", F.pmod(F.xxhash64("host", "path"), F.col("splits")).alias("split"), "path", F.lit(1).alias("kind"), F.lit(None).alias("stack"), "host"
    )
    sweep = Window.partitionBy("scope", "split").orderBy("path", "kind").rowsBetween(Window.unboundedPreceding, 0)
    holds = F.filter(F.last("stack", ignorenulls=True).over(sweep), lambda r: F.startswith(F.col("path"), r["path"]))
    found = (
        opened.unionByName(asked)
        .withColumn("best", F.try_element_at(holds, F.lit(-1)))
        .where("kind = 1 AND best IS NOT NULL")
        .withColumn("rule", F.concat("best.host", "best.path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), F.length("best.host"), F.col("rule"), F.col("best.action").alias("action"))).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
    return parsed.join(found, ["host", "path"], "left").select("row", "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict"))
