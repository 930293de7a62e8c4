"""Headline operators against brute-force Python versions, and models against
data with a planted signal."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from boroughlens.operators import features, headlines, models
from boroughlens.plans import jobs
from boroughlens.sources import feeds


def _rss(items):
    body = "".join(
        f"<item><title>{t}</title><description>{d}</description><link> {u} </link><pubDate>Wed, 10 Jan 2024 05:10:47 +0000</pubDate></item>"
        for t, d, u in items
    )
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>x</title>{body}</channel></rss>'


def _docs(spark):
    # Made-up feed documents for the test.
    docs = [
        (1, "secondary", dt.datetime(2024, 1, 1, 8), _rss([("Police arrest in Brooklyn", "NYC crime desk", "s1"), ("Weather", "sunny", "s2")])),
        (2, "primary", dt.datetime(2024, 1, 1, 9), _rss([("Short", "", "p1"), ("A long enough &amp;amp; title", "", "p2")])),
        (3, "primary", dt.datetime(2024, 1, 2, 9), _rss([("Another long title here", "", "p3"), ("Second long title here", "", "p4"),
                                                        ("Third long title  here\n", "", "p5")])),
        (4, "secondary", dt.datetime(2024, 1, 3, 7), _rss([("Subway theft in Queens", "new york police", "s3")])),
        (5, "primary", dt.datetime(2024, 1, 3, 7), _rss([("tiny", "", "p6")])),
        (6, "primary", dt.datetime(2023, 12, 31), _rss([])),
        (7, "primary", dt.datetime(2024, 1, 2, 10), _rss([("tiny", "", "p7")])),
        (8, "secondary", dt.datetime(2024, 1, 2, 11), _rss([("NYC police note", "crime", "s4")])),
    ]
    return spark.createDataFrame(docs, "doc_id bigint, feed string, fetched_at timestamp, xml string")


def test_parse_and_filter(spark):
    items = feeds.parse_rss(_docs(spark))
    assert items.count() == 11
    kept = headlines.filter_headlines(items)
    got = sorted((r.doc_id, r.position, r.title) for r in kept.collect())
    assert got == [
        (1, 0, "Police arrest in Brooklyn"), (2, 1, "A long enough & title"), (3, 0, "Another long title here"),
        (3, 1, "Second long title here"), (3, 2, "Third long title here"), (4, 0, "Subway theft in Queens"),
        (8, 0, "NYC police note"),
    ]
    tags = {(r.doc_id, r.position): r.borough for r in headlines.tag_headline_borough(kept).collect()}
    assert tags[(1, 0)] == "Brooklyn" and tags[(4, 0)] == "Queens" and tags[(2, 1)] == "NYC"


def test_merge_feeds_matches_brute_force(spark):
    docs = _docs(spark)
    kept = headlines.filter_headlines(feeds.parse_rss(docs))
    got = sorted((r.fetch_doc_id, r.rank, r.source, r.title) for r in headlines.merge_feeds(kept, docs, 12).collect())
    meta = {r.doc_id: (r.feed, r.fetched_at) for r in docs.collect()}
    rows = kept.collect()
    expected = []
    for pid, (feed, ts) in meta.items():
        if feed != "primary":
            continue
        prim = sorted((r.position, r.title) for r in rows if r.doc_id == pid and r.position < 48)[:24]
        out = [("primary", t) for _, t in prim]
        if len(prim) < 3:
            secs = [(t2, d) for d, (f2, t2) in meta.items() if f2 == "secondary" and t2 <= ts]
            if secs:
                sid = max(secs)[1]
                out += [("secondary", t) for _, t in sorted((r.position, r.title) for r in rows if r.doc_id == sid and r.position < 24)[:12]]
        expected += [(pid, i + 1, s, t) for i, (s, t) in enumerate(out)]
    assert got == sorted(expected)
    digest = {r.fetch_doc_id: (r.source, r.headline_count) for r in headlines.headline_digest(headlines.merge_feeds(kept, docs), docs).collect()}
    # Doc 7 has no secondary fetch earlier that day, so it takes doc 1 from the day before.
    assert digest == {2: ("primary+secondary", 2), 3: ("primary", 3), 5: ("secondary", 1), 6: ("static-fallback", 0),
                      7: ("secondary", 1)}


def test_dedupe_prefers_primary(spark):
    docs = _docs(spark)
    kept = headlines.filter_headlines(feeds.parse_rss(docs)).unionByName(
        headlines.filter_headlines(feeds.parse_rss(docs)).where("doc_id = 3").withColumn("doc_id", F.lit(99).cast("bigint"))
    )
    extra = docs.where("doc_id = 3").withColumn("doc_id", F.lit(99).cast("bigint"))
    out = headlines.dedupe_headlines(kept, docs.unionByName(extra))
    assert out.count() == 7 and out.where("doc_id = 99 OR source IS NULL").count() == 0


def test_risk_forest_beats_the_mean(spark):
    rnd = random.Random(7)
    rows = []
    d0 = dt.date(2024, 1, 1)
    for day in range(40):
        for b in ("BRONX", "QUEENS"):
            for h in range(24):
                label = (10 if b == "BRONX" else 2) + (5 if h >= 20 else 0) + rnd.randint(0, 1)
                rows.append((d0 + dt.timedelta(days=day), b, h, label, day % 7 + 1, 1, False, 3, 6, 12, 9, None, 0.2, 0.5, 0.3, 5e4, 1500.0))
    cols = ["feature_date", "borough", "hour", "crime_pressure_score", "day_of_week", "month", "is_weekend",
            "recent_7d_incidents", "recent_14d_incidents", "recent_30d_incidents", "recent_14d_severity_score",
            "total_population", "poverty_rate", "renter_share", "bachelors_or_higher_share",
            "approx_median_household_income", "approx_median_gross_rent"]
    schema = ("feature_date date, borough string, hour bigint, crime_pressure_score bigint, day_of_week bigint, month bigint, "
              "is_weekend boolean, recent_7d_incidents bigint, recent_14d_incidents bigint, recent_30d_incidents bigint, "
              "recent_14d_severity_score bigint, total_population double, poverty_rate double, renter_share double, "
              "bachelors_or_higher_share double, approx_median_household_income double, approx_median_gross_rent double")
    feats = spark.createDataFrame(rows, schema).select(*cols)
    split = features.risk_split(feats)
    model = models.train_risk_model(split)
    report = models.risk_model_report(model, split).first()
    assert report.eval_rows + report.train_rows == len(rows)
    assert report.eval_rmse is not None and report.eval_rmse < report.baseline_rmse
    preds = models.predict_latest_risk(model, feats)
    assert preds.count() == 48 and preds.where("predicted_crime_pressure_score IS NULL").count() == 0


def test_risk_forest_ignores_how_its_table_is_stored(spark, scratch, monkeypatch):
    monkeypatch.setattr(models, "RISK_TREES", 3)
    rows = spark.range(4800).select(
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") / 48).cast("int")).alias("feature_date"),
        F.when(F.col("id") % 2 == 0, "BRONX").otherwise("QUEENS").alias("borough"), F.expr("id div 2 % 24").alias("hour"),
        F.expr("pmod(xxhash64(id), 9)").alias("crime_pressure_score"), F.lit(False).alias("is_weekend"),
        *[F.expr(f"pmod(xxhash64(id, '{c}'), 50)").alias(c) for c in models.RISK_NUMERIC if c != "hour"],
    )
    reports = []
    for files in (1, 40):
        jobs.write_risk_model(rows.repartition(files), f"{scratch}/{files}", jobs.NOW)
        reports.append(spark.read.parquet(f"{scratch}/{files}/report").first())
    assert reports[0] == reports[1]


def test_resolution_trees_grow_from_rows_with_equal_inputs(spark, monkeypatch):
    sizes, fit = [], models.in_few_tasks
    monkeypatch.setattr(models, "in_few_tasks", lambda rows, *key: sizes.append(rows.count()) or fit(rows, *key))
    split = spark.range(20_000).select(
        F.col("id").cast("string").alias("unique_key"), F.lit(dt.date(2025, 1, 1)).alias("complaint_created_date"), F.lit(1).alias("created_month"),
        (F.col("id") % 7).alias("created_day_of_week"), F.lit("BRONX").alias("borough"), F.expr("concat('type ', id % 10)").alias("complaint_type"),
        F.lit(None).cast("string").alias("agency"), F.expr("id % 10 * 20 + id % 7 + pmod(xxhash64(id), 5)").alias("resolution_hours"), F.lit(False).alias("is_eval"),
    )
    scored = models.predict_resolution(models.train_resolution_model(split), split)
    assert sizes == [70]
    means = scored.groupBy("complaint_type").agg(F.avg("actual_resolution_hours").alias("is"), F.avg("predicted_resolution_hours").alias("guess")).collect()
    assert all(r["guess"] == pytest.approx(r["is"], abs=1) for r in means)


def test_backtest_never_looks_ahead(spark):
    draw, first = random.Random(3), dt.date(2025, 1, 1)
    columns = "unique_key string, complaint_created_date date, created_month bigint, created_day_of_week bigint, borough string, complaint_type string, agency string, resolution_hours bigint"

    def row(i, day, hours=None):
        kind = draw.choice("AB")
        return (str(i), first + dt.timedelta(days=day), 1, 1, "BRONX", kind if day < 170 else kind + "new", None, hours or {"A": 10, "B": 90}[kind] + draw.randrange(5))

    rows = [row(i, draw.randrange(200)) for i in range(1500)] + [row(-1, 199)]
    got = models.resolution_backtest(spark.createDataFrame(rows, columns), folds=4, days=60).collect()
    assert [(r.window_start - first).days for r in got] == [140, 80, 20, -40]
    for r in got:
        past = [x[7] for x in rows if x[1] < r.window_start]
        window = [x[7] for x in rows if r.window_start <= x[1] <= r.window_end]
        assert (r.train_rows, r.eval_rows) == (len(past), len(window))
        if past:
            mean = sum(past) / len(past)
            assert r.baseline_rmse == pytest.approx((sum((x - mean) ** 2 for x in window) / len(window)) ** 0.5)
    assert got[3].eval_rmse is None and got[1].eval_rmse < 5 < got[1].baseline_rmse
    later = [(*x[:7], 1000) if x[1] >= got[1].window_start + dt.timedelta(days=60) else x for x in rows]
    assert models.resolution_backtest(spark.createDataFrame(later, columns), folds=4, days=60).collect()[1:] == got[1:]
    assert models.resolution_backtest(spark.createDataFrame([], columns)).count() == 0


def test_resolution_times_of_thousands_of_types(spark, scratch):
    # Made-up requests: each of 10,000 complaint types takes its own time; some types come after training only.
    columns = "unique_key string, complaint_created_date date, created_month bigint, created_day_of_week bigint, borough string, complaint_type string, agency string, resolution_hours bigint, is_eval boolean"
    day = dt.date(2025, 1, 1)
    rows = [(f"{i}-{k}", day, 1, 1 + k, "BRONX", f"type {i}", None, i % 100, False) for i in range(10_000) for k in range(3)]
    rows += [(f"e{i}", day, 1, 1, "BRONX", f"type {i}", "new", i % 100, True) for i in range(0, 10_000, 50)]
    rows += [(f"u{i}", day, 1, 1, None, f"unseen {i}", None, 50, True) for i in range(20)]
    split = spark.createDataFrame(rows, columns)
    model = models.train_resolution_model(split)
    report = models.resolution_model_report(model, split).first()
    assert (report.train_rows, report.eval_rows) == (30_000, 220) and report.eval_mae < report.baseline_mae / 2
    stored = models.load_model(models.save_model(model, f"{scratch}/model"))
    unseen = [r.predicted_resolution_hours for r in models.predict_resolution(stored, split.where("complaint_type LIKE 'unseen%'")).collect()]
    assert len(unseen) == 20 and all(25 < guess < 75 for guess in unseen)
