"""News headlines: filters, borough tags, deduplication, feed merging and the
ticker digest.

Items are keyed by (doc_id, position).  Per-document work is partitioned by
document, and the only cross-document step, finding the latest secondary
fetch at or before each primary fetch, is an as-of lookup done with a
per-day window plus a carry-forward over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X
from boroughlens.functions import lookups as L
from boroughlens.functions.text import html_unescape

MIN_PRIMARY_TITLE = 12
MIN_PRIMARY_ITEMS = 3
TICKER_PREFIX = "LATEST: "
TICKER_SEPARATOR = " · "
# Stand-in ticker used when a fetch yields no headlines.
FALLBACK_TICKER = "LATEST: City news is loading · LATEST: Check back shortly for updates"


def _any_term(text: Column, terms: list[str]) -> Column:
    cond = None
    for t in terms:
        c = text.contains(t)
        cond = c if cond is None else (cond | c)
    return cond


def filter_headlines(items: DataFrame) -> DataFrame:
    """Long-enough primary titles; secondary items naming the city and public safety."""
    title = X.collapse_space(html_unescape("title"))
    rows = items.select("*", title.alias("_title"))
    hay = F.lower(F.concat_ws(" ", F.col("_title"), F.col("description")))
    primary = (F.col("feed") == "primary") & (F.length("_title") >= MIN_PRIMARY_TITLE)
    secondary = (
        (F.col("feed") == "secondary") & (F.col("_title") != "")
        & _any_term(hay, L.CITY_TERMS) & _any_term(hay, L.SAFETY_TERMS)
    )
    return rows.where(primary | secondary).select(
        "doc_id", "position", "feed", F.col("_title").alias("title"), "description", "url", "published_at", "source",
    )


def headline_borough(kept: DataFrame) -> Column:
    text = F.lower(
        F.when(F.col("feed") == "primary", F.col("title")).otherwise(F.concat_ws(" ", F.col("title"), F.col("description")))
    )
    out = None
    for borough, terms in L.HEADLINE_BOROUGH_RULES:
        cond = _any_term(text, terms)
        out = F.when(cond, borough) if out is None else out.when(cond, borough)
    return out.otherwise("NYC")


def tag_headline_borough(kept: DataFrame) -> DataFrame:
    return kept.select("doc_id", "position", headline_borough(kept).alias("borough"))


def dedupe_headlines(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """First occurrence per lower-cased, trimmed title: primary before
    secondary, then by fetch time, document and position."""
    fetched = docs.select("doc_id", "fetched_at")
    rows = kept.select("*", headline_borough(kept).alias("borough"), F.lower(X.strip("title")).alias("title_key")).join(
        fetched, "doc_id"
    )
    first = X.latest_per_key(
        rows,
        ["title_key"],
        [(F.col("feed") != "primary"), F.col("fetched_at").asc_nulls_last(), F.col("doc_id"), F.col("position")],
    )
    return first.select("title_key", "title", "url", "published_at", "borough", "source", "doc_id", "position")


def latest_secondary_fetch(docs: DataFrame) -> DataFrame:
    """For every primary document, the latest secondary document fetched at or
    before it (ties by larger doc_id).

    Within a day a window partitioned by day carries the last secondary fetch
    forward; primaries with none earlier that day take the last secondary of
    an earlier day, found by a carry-forward over one row per day.
    """
    d = docs.select("doc_id", "feed", "fetched_at", F.to_date("fetched_at").alias("_day"))
    # Secondary before primary at equal times, so "at or before" includes ties.
    order = [F.col("fetched_at"), (F.col("feed") == "primary").cast("int"), F.col("doc_id")]
    in_day = Window.partitionBy("_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sec = F.when(F.col("feed") == "secondary", F.struct("fetched_at", "doc_id"))
    marked = d.select("*", F.last(sec, ignorenulls=True).over(in_day).alias("_same_day"))
    # One row per fetch day: the day's last secondary fetch, carried forward to
    # later days.  Its size is the number of calendar days, not of documents.
    days = d.groupBy("_day").agg(
        F.max(F.when(F.col("feed") == "secondary", F.struct("fetched_at", "doc_id"))).alias("_last")
    )
    carry = days.select(
        "_day",
        F.last("_last", ignorenulls=True)
        .over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    out = marked.where(F.col("feed") == "primary").join(carry, "_day", "left")
    chosen = F.coalesce(F.col("_same_day"), F.col("_before"))
    return out.select(F.col("doc_id").alias("fetch_doc_id"), "fetched_at", chosen["doc_id"].alias("secondary_doc_id"))


def merge_feeds(kept: DataFrame, docs: DataFrame, n: int = 12) -> DataFrame:
    n = max(3, min(25, n))
    by_pos = Window.partitionBy("doc_id").orderBy("position")
    prim = (
        kept.where((F.col("feed") == "primary") & (F.col("position") < 4 * n))
        .withColumn("_k", F.row_number().over(by_pos))
        .where(F.col("_k") <= 2 * n)
    )
    sec = (
        kept.where((F.col("feed") == "secondary") & (F.col("position") < 2 * n))
        .withColumn("_k", F.row_number().over(by_pos))
        .where(F.col("_k") <= n)
    )
    primaries = latest_secondary_fetch(docs)
    counts = prim.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    need = primaries.join(counts.withColumnRenamed("doc_id", "fetch_doc_id"), "fetch_doc_id", "left").where(
        F.coalesce("_n", F.lit(0)) < MIN_PRIMARY_ITEMS
    )
    p_rows = prim.select(
        F.col("doc_id").alias("fetch_doc_id"), F.lit(0).alias("_src"), "position", F.lit("primary").alias("source"), "title", "url"
    )
    s_rows = need.join(
        sec.select(F.col("doc_id").alias("secondary_doc_id"), "position", "title", "url"), "secondary_doc_id"
    ).select("fetch_doc_id", F.lit(1).alias("_src"), "position", F.lit("secondary").alias("source"), "title", "url")
    both = p_rows.unionByName(s_rows)
    w = Window.partitionBy("fetch_doc_id").orderBy("_src", "position")
    return both.select(
        "fetch_doc_id", F.row_number().over(w).cast("bigint").alias("rank"), "source", "title", "url"
    )


def headline_digest(merged: DataFrame, docs: DataFrame, n: int = 12) -> DataFrame:
    """Per primary fetch: up to ``n`` distinct titles joined into a ticker line."""
    n = max(3, min(25, n))
    key = F.lower(X.strip("title"))
    w_key = Window.partitionBy("fetch_doc_id", "_key").orderBy("rank")
    distinct = merged.select("*", key.alias("_key")).withColumn("_first", F.row_number().over(w_key) == 1).where("_first")
    w = Window.partitionBy("fetch_doc_id").orderBy("rank")
    kept = distinct.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= n)
    per_doc = kept.groupBy("fetch_doc_id").agg(
        F.count(F.lit(1)).alias("headline_count"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "title"))), lambda s: F.concat(F.lit(TICKER_PREFIX), s["title"])),
            TICKER_SEPARATOR,
        ).alias("ticker_text"),
        F.max((F.col("source") == "primary").cast("int")).alias("_p"),
        F.max((F.col("source") == "secondary").cast("int")).alias("_s"),
    )
    source = (
        F.when((F.col("_p") == 1) & (F.col("_s") == 1), "primary+secondary")
        .when(F.col("_p") == 1, "primary")
        .when(F.col("_s") == 1, "secondary")
    )
    primaries = docs.where(F.col("feed") == "primary").select(F.col("doc_id").alias("fetch_doc_id"))
    out = primaries.join(per_doc, "fetch_doc_id", "left")
    return out.select(
        "fetch_doc_id",
        F.coalesce(source, F.lit("static-fallback")).alias("source"),
        F.coalesce("headline_count", F.lit(0)).cast("bigint").alias("headline_count"),
        F.coalesce("ticker_text", F.lit(FALLBACK_TICKER)).alias("ticker_text"),
    )
