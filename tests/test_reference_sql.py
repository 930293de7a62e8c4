"""Every query with reference SQL returns exactly the rows the SQL states,
on the smallest tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

import compare
from boroughlens.operators import features_sql as FS
from boroughlens.operators import marts_sql as MS
from boroughlens.operators import silver_sql as SS
from boroughlens.plans import jobs

CASES = [
    ("clean_crime_events", SS.CLEAN_CRIME_EVENTS_SQL),
    ("clean_service_requests", SS.CLEAN_SERVICE_REQUESTS_SQL),
    ("clean_census_tracts", SS.CLEAN_CENSUS_TRACTS_SQL),
    ("clean_tract_crosswalk", SS.CLEAN_TRACT_CROSSWALK_SQL),
    ("ingest_census_tracts", SS.INGEST_CENSUS_TRACTS_SQL),
    ("ingest_tract_crosswalk", SS.INGEST_TRACT_CROSSWALK_SQL),
    ("ingest_service_requests", FS.INGEST_SERVICE_REQUESTS_SQL),
    ("ingest_police_complaints", FS.INGEST_POLICE_COMPLAINTS_SQL),
    ("street_signals", FS.STREET_SIGNALS_SQL),
    ("nta_demographics", MS.NTA_DEMOGRAPHICS_SQL),
    ("borough_demographics", MS.BOROUGH_DEMOGRAPHICS_SQL),
    ("borough_income_rent", MS.BOROUGH_INCOME_RENT_SQL),
    ("list_nta", MS.LIST_NTA_SQL),
    ("richest_nta", MS.RICHEST_NTA_SQL),
    ("complaint_volume_by_day", MS.COMPLAINT_VOLUME_BY_DAY_SQL),
    ("dim_building", MS.DIM_BUILDING_SQL),
    ("dim_complaint_type", MS.DIM_COMPLAINT_TYPE_SQL),
    ("dim_geo", MS.DIM_GEO_SQL),
    ("complaint_data_range", MS.COMPLAINT_DATA_RANGE_SQL),
    ("complaints_with_fallback", MS.COMPLAINTS_WITH_FALLBACK_SQL),
    ("complaint_window_count", MS.COMPLAINT_WINDOW_COUNT_SQL),
    ("complaints_by_borough", MS.COMPLAINTS_BY_BOROUGH_SQL),
    ("complaints_daily", MS.COMPLAINTS_DAILY_SQL),
    ("top_complaint_types", MS.TOP_COMPLAINT_TYPES_SQL),
    ("complaint_trend", MS.COMPLAINT_TREND_SQL),
    ("compare_boroughs", MS.COMPARE_BOROUGHS_SQL),
    ("building_lookup", MS.BUILDING_LOOKUP_SQL),
    ("busiest_boroughs", MS.BUSIEST_BOROUGHS_SQL),
    ("crime_by_borough_day", MS.CRIME_BY_BOROUGH_DAY_SQL),
    ("crime_by_hour", MS.CRIME_BY_HOUR_SQL),
    ("offense_counts", MS.OFFENSE_COUNTS_SQL),
    ("borough_law_counts", MS.BOROUGH_LAW_COUNTS_SQL),
    ("top_offense_names", MS.TOP_OFFENSE_NAMES_SQL),
    ("crime_data_range", MS.CRIME_DATA_RANGE_SQL),
    ("crime_window_count", MS.CRIME_WINDOW_COUNT_SQL),
    ("crime_by_borough", MS.CRIME_BY_BOROUGH_SQL),
    ("crime_by_law_category", MS.CRIME_BY_LAW_CATEGORY_SQL),
    ("weekday_hour_density", MS.WEEKDAY_HOUR_DENSITY_SQL),
    ("hourly_profile", MS.HOURLY_PROFILE_SQL),
    ("daily_offense_ranks", MS.DAILY_OFFENSE_RANKS_SQL),
    ("daily_crime_trend", MS.DAILY_CRIME_TREND_SQL),
    ("top_offenses", MS.TOP_OFFENSES_SQL),
    ("crime_rate_per_100k", MS.CRIME_RATE_PER_100K_SQL),
    ("sample_map_points", MS.SAMPLE_MAP_POINTS_SQL),
    ("latest_window", MS.LATEST_WINDOW_SQL),
    ("offense_family", MS.OFFENSE_FAMILY_SQL),
    ("density_heatmap", MS.DENSITY_HEATMAP_SQL),
    ("filing_mix", MS.FILING_MIX_SQL),
    ("hourly_severity", FS.HOURLY_SEVERITY_SQL),
    ("daily_severity", FS.DAILY_SEVERITY_SQL),
    ("rolling_crime_history", FS.ROLLING_CRIME_HISTORY_SQL),
    ("crime_risk_features", FS.CRIME_RISK_FEATURES_SQL),
    ("risk_split", FS.RISK_SPLIT_SQL),
    ("risk_training_summary", FS.RISK_TRAINING_SUMMARY_SQL),
    ("recent_top_offenses", FS.RECENT_TOP_OFFENSES_SQL),
    ("resolution_features", FS.RESOLUTION_FEATURES_SQL),
    ("resolution_split", FS.RESOLUTION_SPLIT_SQL),
    ("resolution_placeholder", FS.RESOLUTION_PLACEHOLDER_SQL),
    ("fastest_resolutions", FS.FASTEST_RESOLUTIONS_SQL),
    ("street_category_scores", FS.STREET_CATEGORY_SCORES_SQL),
    ("crime_pressure_scores", FS.CRIME_PRESSURE_SCORES_SQL),
    ("resolve_scenarios", FS.RESOLVE_SCENARIOS_SQL),
    ("scenario_behaviour_points", FS.SCENARIO_BEHAVIOUR_POINTS_SQL),
    ("scenario_comfort_points", FS.SCENARIO_COMFORT_POINTS_SQL),
    ("restate_late_service_requests", FS.RESTATE_LATE_SERVICE_REQUESTS_SQL),
    ("street_rollup", FS.STREET_ROLLUP_SQL),
    ("street_rollup_flat", FS.STREET_ROLLUP_FLAT_SQL),
    ("latest_feature_rows", FS.LATEST_FEATURE_ROWS_SQL),
    ("map_summary", MS.MAP_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, sql):
    con = compare.duck(small_dir)
    result = getattr(jobs, name)(spark, small_dir)
    problem = compare.diff(result, con, sql)
    assert problem is None, problem


ODD_CASES = [c for c in CASES if c[0] in {
    "clean_crime_events", "clean_service_requests", "street_signals", "nta_demographics", "borough_demographics",
    "crime_by_borough", "daily_crime_trend", "top_offenses", "rolling_crime_history", "street_category_scores",
    "crime_pressure_scores", "resolve_scenarios", "ingest_census_tracts", "complaint_volume_by_day",
}]


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    con = compare.duck(odd_dir)
    result = getattr(jobs, name)(spark, odd_dir)
    problem = compare.diff(result, con, sql)
    assert problem is None, problem
