"""Reports answered from published tables equal those from the raw ones."""

import datetime as dt
import os

import pytest

from boroughlens.operators import quality
from boroughlens.plans import jobs
from boroughlens.sources import sinks
from compare import spark_rows

REPORTS = [
    jobs.complaint_data_range, jobs.complaint_window_count, jobs.complaints_by_borough, jobs.complaints_daily, jobs.top_complaint_types,
    jobs.complaint_overview, jobs.crime_by_borough, jobs.street_category_scores, jobs.street_rollup, jobs.transit_rollup,
    jobs.avoidability_rankings, jobs.area_advice, jobs.crime_rate_per_100k,
    jobs.crime_data_range, jobs.crime_window_count, jobs.crime_by_law_category, jobs.density_heatmap, jobs.hourly_profile, jobs.daily_crime_trend,
    jobs.top_offenses, jobs.filing_mix, jobs.headline_metrics, jobs.sample_map_points,
]


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    names = jobs.publish(spark, small_dir, root)
    assert all(sinks.stored_table(spark, os.path.join(root, name)) is not None for name in names)
    return root


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_reports_over_published_tables(spark, small_dir, published, report):
    assert spark_rows(report(spark, published)) == spark_rows(report(spark, small_dir))


def test_counting_reports_read_the_stored_counts_of_their_days(spark, published):
    report = jobs.crime_by_borough(spark, published, dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    files = report.inputFiles()
    assert files and all("/crime_day_counts/" in f for f in files)
    assert "PartitionFilters: [isnotnull(complaint_date" in report._jdf.queryExecution().executedPlan().toString()


def test_map_samples_read_the_stored_points_of_their_days(spark, small_dir, published):
    window = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
    for args in ((*window, None, 40), (*window, "queens", 7)):
        served = jobs.sample_map_points(spark, published, *args)
        assert all("/crime_day_map_points/" in f for f in served.inputFiles())
        assert served.count() and spark_rows(served) == spark_rows(jobs.sample_map_points(spark, small_dir, *args))


def test_risk_is_served_from_the_published_model(spark, published):
    rows = jobs.predict_latest_risk(spark, published).collect()
    stored = sinks.read_table(spark, os.path.join(published, "latest_risk_predictions"))
    assert len(rows) == 120 and {r.predicted_crime_pressure_score for r in rows} == {r.predicted_crime_pressure_score for r in stored.collect()}
    assert jobs.top_features(spark, published).count() == 5
    spread = {(r.borough, r.hour): r for r in jobs.risk_prediction_intervals(spark, published).collect()}
    narrow = {(r.borough, r.hour): r for r in jobs.risk_prediction_intervals(spark, published, 0.5).collect()}
    assert len(spread) == 120
    for r in rows:
        s, n = spread[r.borough, r.hour], narrow[r.borough, r.hour]
        assert s.predicted_crime_pressure_score == pytest.approx(r.predicted_crime_pressure_score) and s.tree_count == 80
        assert s.min_score <= s.lower_score <= n.lower_score <= n.upper_score <= s.upper_score <= s.max_score
        assert s.min_score <= s.predicted_crime_pressure_score <= s.max_score and s.tree_stddev >= 0


def test_checks_over_published_tables(spark, published):
    checks = jobs.check_not_null(spark, published)
    got = {(r.table_name, r.column_name): (r.null_count, r.passed) for r in checks.collect()}
    assert set(got) == {(name, column) for name, columns in quality.REQUIRED.items() for column in columns}
    assert all(passed == (n == 0) for n, passed in got.values())
    files = {f.split(f"{published}/")[-1].split("/")[0] for f in checks.inputFiles()}
    assert files == {"null_counts", "complaints", "crime_events", "crime_risk_features"}
    for name in ("street_signals", "clean_transit_alerts", "nta_demographics", "avoidability_scores"):
        table = sinks.read_table(spark, os.path.join(published, name))
        assert all(got[name, c][0] == table.where(f"{c} IS NULL").count() for c in quality.REQUIRED[name])
    assert jobs.check_unique(spark, published).count() == 0


def test_borough_reports(spark, small_dir, published):
    got = {(r.report, r.borough): r.value for r in jobs.borough_reports(spark, published).collect()}
    assert {b: v for (name, b), v in got.items() if name == "crimes"} == {r.borough: r.crime_count for r in jobs.crime_by_borough(spark, small_dir).collect()}
    assert {name for name, _ in got} == {"complaints", "crimes", "street", "transit", "avoidability"}
