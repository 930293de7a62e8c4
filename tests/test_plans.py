"""Physical-plan checks: partial deduplication before the shuffle, no
cartesian products, Python only where HTML is decoded, and day filters that
reach the partitioned scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boroughlens.operators import silver
from boroughlens.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["crime_by_borough", "complaints_by_borough", "street_category_scores", "hourly_severity"])
def test_dedupe_limits_before_the_shuffle(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("name", [
    "crime_rate_per_100k", "crime_risk_features", "rolling_crime_history", "avoidability_rankings", "density_heatmap",
    "map_summary", "merge_feeds", "scenario_behaviour_points", "latest_feature_rows",
])
def test_no_cartesian_products(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("name", [
    "crime_rate_per_100k", "clean_service_requests", "street_rollup", "crime_risk_features", "resolve_scenarios",
    "nta_demographics", "daily_crime_trend",
])
def test_no_python_in_plain_jobs(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_python_only_decodes_html(spark, small_dir):
    assert "ArrowEvalPython" in plan(jobs.filter_headlines(spark, small_dir))


def test_window_filter_prunes_day_partitions(spark, small_dir):
    fact = jobs.clean_crime_events(spark, small_dir)
    p = plan(fact.where(F.col("complaint_date").between(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2025, 3, 31)))))
    assert "PartitionFilters: [isnotnull(complaint_date" in p and "2025-01-01" in p.split("PartitionFilters")[1]


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(jobs.crime_by_borough(spark, small_dir))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "ofns_desc" not in schema and "cmplnt_num" in schema


@pytest.mark.parametrize("name, table", [
    ("headline_metrics", "police_complaints"), ("filing_mix", "police_complaints"), ("complaint_overview", "service_requests"),
])
def test_several_figures_share_one_pass(spark, small_dir, name, table):
    assert plan(getattr(jobs, name)(spark, small_dir)).count(f"{table}.parquet") == 1


def test_crime_history_reads_stored_daily_totals(spark, small_dir):
    p = plan(jobs.rolling_crime_history(spark, small_dir))
    assert "police_complaints" not in p and "WindowGroupLimit" not in p


def test_checks_clean_each_table_once(spark, small_dir, monkeypatch):
    """Borough scores stand on the tables that are checked, and are not made from the raw ones again."""
    calls = []
    for name in ("street_signals", "clean_crime_events", "clean_transit_alerts"):
        clean = getattr(silver, name)
        monkeypatch.setattr(silver, name, lambda *args, name=name, clean=clean: calls.append(name) or clean(*args))
    jobs.check_unique(spark, small_dir)
    assert sorted(calls) == ["clean_crime_events", "clean_transit_alerts", "street_signals"]


def test_crimes_near_signals_read_stored_signals(spark, small_dir):
    """Signals are needed twice: for their places, and for the rows that get the counts."""
    assert not [f for f in jobs.crime_near_signals(spark, small_dir).inputFiles() if "service_requests" in f]
