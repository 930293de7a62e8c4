"""Runnable jobs: one function per published query.

Each job takes a Spark session and a folder of raw tables and returns a
DataFrame.  Parameters default to a full-history run: date windows cover
every event, and the clock (``now`` / ``today``) is fixed so results are
repeatable.  Jobs whose contract includes writing a table write it under a
fresh run folder in the storage root (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens import session
from boroughlens.functions import exprs as X
from boroughlens.operators import (
    avoidability, complaints, crime, demographics, features, headlines, history, models, nearby, quality, scenarios, silver,
)
from boroughlens.plans import facts
from boroughlens.plans import tables as T
from boroughlens.sources import batches, conform, feeds, sinks

from boroughlens.params import COMPARE_BOROUGHS, INGEST_END, INGEST_START, NOW, TODAY, TREND_BOROUGH, WINDOW_END, WINDOW_START

# Ingest: typed bronze tables.


def ingest_service_requests(spark: SparkSession, sf_dir: str, start: dt.date = INGEST_START, end: dt.date = INGEST_END,
                            table: str | None = None) -> DataFrame:
    """Land 311 records created in [start, end) as a day-partitioned bronze table.

    ``table`` is the path of a lasting table, whose other days stay; by default
    the run gets a table of its own.
    """
    batch = conform.service_request_window(T.raw(spark, sf_dir, "service_requests"), start, end)
    path = table or os.path.join(session.new_run_dir(spark, "bronze_311"), "service_requests")
    sinks.replace_days(batch.withColumn("created_day", F.to_date("created_date")), path, "created_day", ("borough", "complaint_type"))
    return sinks.read_table(spark, path).drop("created_day").select(*[c for c, _ in conform.SERVICE_REQUEST_COLUMNS])


def ingest_police_complaints(spark: SparkSession, sf_dir: str, source: str = "historic",
                             start: dt.date = INGEST_START, end: dt.date = INGEST_END, table: str | None = None) -> DataFrame:
    """Land one complaint extract for [start, end) in ``table``, replacing that whole range."""
    session.prepare(spark)
    batch = conform.police_complaint_window(T.raw(spark, sf_dir, "police_complaints"), source, start, end)
    path = table or os.path.join(session.new_run_dir(spark, "bronze_crime"), "police_complaints")
    day = batch.withColumn("occurrence_day", F.to_date("cmplnt_fr_dt"))
    sinks.replace_range(spark, day, path, "occurrence_day", start, end, ("boro_nm", "law_cat_cd"))
    cols = [c for c, _ in conform.POLICE_COMPLAINT_COLUMNS]
    stored = sinks.stored_table(spark, path)
    return (batch.limit(0) if stored is None else stored).select(*cols)


def ingest_census_tracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode census matrices and truncate-and-reload the census table."""
    path = os.path.join(session.new_run_dir(spark, "bronze_census"), "census_tracts")
    sinks.replace_table(T.census_bronze(spark, sf_dir), path, ("county_fips", "tract"))
    return sinks.read_table(spark, path)


def ingest_tract_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the crosswalk to its 14 text columns and truncate-and-load it."""
    path = os.path.join(session.new_run_dir(spark, "bronze_crosswalk"), "tract_crosswalk")
    sinks.replace_table(T.crosswalk_bronze(spark, sf_dir), path, ("ntacode", "geoid"))
    return sinks.read_table(spark, path)


def ingest_transit_alerts(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Flatten alert feeds; each snapshot day of ``table`` is replaced whole, and emptied if its feeds have no alerts."""
    from boroughlens.sources.feeds import ALERT_BRONZE_COLUMNS

    rows = T.alerts_bronze(spark, sf_dir).withColumn("snapshot_day", F.to_date("snapshot_ts"))
    path = table or os.path.join(session.new_run_dir(spark, "bronze_alerts"), "transit_alerts")
    days = T.raw(spark, sf_dir, "alert_feeds").select(F.to_date("snapshot_ts").alias("snapshot_day"))
    sinks.replace_days(rows, path, "snapshot_day", ("mode", "alert_id"), days)
    return sinks.read_table(spark, path).select(*ALERT_BRONZE_COLUMNS)


def parse_news_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per RSS item of every fetched document: cleaned title, description, link, source and UTC publication time."""
    return T.news_items(spark, sf_dir)


def restate_late_service_requests(spark: SparkSession, sf_dir: str, start: dt.date = dt.date(2024, 1, 1),
                                  end: dt.date = dt.date(2026, 5, 2), today: dt.date = TODAY,
                                  run_time: dt.datetime = NOW, lookback_days: int = 7,
                                  previous_run_time: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Daily 311 reload restating [min(start, today - lookback), end).

    The table first holds an earlier run's load (records fetched before
    ``previous_run_time``); the restatement then replaces every day of the
    range with the records fetched before ``run_time``.
    """
    raw = T.raw(spark, sf_dir, "service_requests")
    path = os.path.join(session.new_run_dir(spark, "bronze_311_restate"), "service_requests")
    earlier = raw.where(F.col("fetched_at") < X.utc(previous_run_time))
    sinks.replace_days(
        conform.service_request_window(earlier, INGEST_START, end).withColumn("created_day", F.to_date("created_date")),
        path, "created_day",
    )
    restate_days(raw, path, start, end, today, run_time, lookback_days)
    lo = min(start, today - dt.timedelta(days=lookback_days))
    out = sinks.read_table(spark, path)
    return out.where((F.col("created_day") >= F.lit(lo)) & (F.col("created_day") < F.lit(end))).select(
        "unique_key", "created_date", "closed_date", "complaint_type", "status", "borough"
    )


def restate_days(raw: DataFrame, path: str, start: dt.date, end: dt.date, today: dt.date,
                 run_time: dt.datetime, lookback_days: int = 7) -> None:
    """Reload every created day of [min(start, today - lookback), end) in one write."""
    lo = min(start, today - dt.timedelta(days=lookback_days))
    fetched = raw.where(F.col("fetched_at") < X.utc(run_time))
    batch = conform.service_request_window(fetched, lo, end).withColumn("created_day", F.to_date("created_date"))
    sinks.replace_days(batch, path, "created_day")


def load_fetched_batches(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Backfill a raw 311 table with every fetched batch, each exactly once, and report what each one brought."""
    return batches.report(batches.load(T.raw(spark, sf_dir, "service_requests"), root or session.new_run_dir(spark, "batches")))


def convert_property_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Property-lot CSV to Parquet with lower-cased column names; returns the row count."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(csv_path)
    out = df.toDF(*[c.lower() for c in df.columns])
    out.write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path).agg(F.count(F.lit(1)).alias("row_count"))


# Silver tables.


def clean_crime_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime event fact, one row per complaint; written partitioned by day and clustered by borough, law category and offense."""
    fact = T.crime_fact(spark, sf_dir)
    path = os.path.join(session.new_run_dir(spark, "crime_fact"), "crime_events")
    sinks.write_partitioned(fact, path, "complaint_date", ("borough", "law_category", "offense_description"))
    return sinks.read_table(spark, path).select(*fact.columns)


def clean_service_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """311 complaint fact, one row per request (its newest version); written partitioned by created day."""
    fact = T.complaint_fact(spark, sf_dir)
    path = os.path.join(session.new_run_dir(spark, "complaint_fact"), "complaints")
    sinks.write_partitioned(fact, path, "complaint_created_date", ("borough", "complaint_type"))
    return sinks.read_table(spark, path).select(*fact.columns)


def street_signals(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """311 requests classified into six street-signal categories with weight, open flag and age; written by day."""
    sig = T.street_signals(spark, sf_dir, now)
    path = os.path.join(session.new_run_dir(spark, "street_signals"), "street_signals")
    sinks.write_partitioned(sig, path, "signal_date", ("borough", "signal_category"))
    return sinks.read_table(spark, path).select(*sig.columns)


def clean_transit_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert rows per snapshot day, alert, route and hinted borough with a weight, newest update kept; written by day."""
    alerts = T.transit_alerts(spark, sf_dir)
    path = os.path.join(session.new_run_dir(spark, "transit_alerts"), "transit_alerts")
    sinks.write_partitioned(alerts, path, "snapshot_date", ("borough_hint", "mode"))
    return sinks.read_table(spark, path).select(*alerts.columns)


def clean_census_tracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded census tracts with padded codes and negative money sentinels turned into NULL."""
    return T.census_tracts(spark, sf_dir)


def clean_tract_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tract-to-neighbourhood crosswalk renamed and padded; borough names kept as given."""
    return T.crosswalk(spark, sf_dir)


# Gold marts.


def complaint_volume_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned 311 complaints per created day, borough and type."""
    return complaints.complaint_volume_by_day(T.complaint_fact(spark, sf_dir))


def dim_building(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (bbl, bin) pairs named by 311 complaints."""
    return complaints.dim_building(T.complaint_fact(spark, sf_dir))


def dim_complaint_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct cleaned 311 complaint types."""
    return complaints.dim_complaint_type(T.complaint_fact(spark, sf_dir))


def dim_geo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (borough, ZIP) pairs of 311 complaints, NULL ZIP kept."""
    return complaints.dim_geo(T.complaint_fact(spark, sf_dir))


def crime_by_borough_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime events per day, borough, law category and offense."""
    return crime.crime_by_borough_day(T.crime_fact(spark, sf_dir))


def crime_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime events per hour of day, borough and law category."""
    return crime.crime_by_hour(T.crime_fact(spark, sf_dir))


def offense_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime events per offense, law category and borough over all time."""
    return crime.offense_counts(T.crime_fact(spark, sf_dir))


def borough_law_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime events per borough and law category, largest first."""
    return crime.borough_law_counts(T.crime_fact(spark, sf_dir))


def top_offense_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 25 most frequent offense descriptions of all time."""
    return crime.top_offense_names(T.crime_fact(spark, sf_dir))


def nta_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Census tracts joined to neighbourhoods and aggregated per neighbourhood: sums, weighted means and shares."""
    return T.nta(spark, sf_dir)


def borough_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbourhood demographics rolled up per upper-cased borough name."""
    return T.boroughs(spark, sf_dir)


def borough_income_rent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population-weighted income and rent per borough, rounded to whole dollars, empty neighbourhoods skipped."""
    return demographics.borough_income_rent(T.nta(spark, sf_dir))


def list_nta(spark: SparkSession, sf_dir: str, n: int = 500) -> DataFrame:
    """Neighbourhood demographic rows ordered by borough and name, up to n."""
    return demographics.list_nta(T.nta(spark, sf_dir), n)


def richest_nta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 25 neighbourhoods with the highest weighted household income."""
    return demographics.richest_nta(T.nta(spark, sf_dir))


# 311 reports.


def complaint_data_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last complaint day and row count, from the fact or else from raw rows, naming the source."""
    return complaints.complaint_data_range(T.complaint_fact(spark, sf_dir), T.bronze_requests(spark, sf_dir))


def complaints_with_fallback(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Complaint rows of an inclusive window from the fact, or raw rows when the fact has none there."""
    return complaints.complaints_with_fallback(T.complaint_fact(spark, sf_dir), T.bronze_requests(spark, sf_dir), start, end)


def complaint_window_count(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Number of complaint rows served for an inclusive window, with the serving source."""
    return complaints.complaint_window_count(complaints_with_fallback(spark, sf_dir, start, end))


def complaints_by_borough(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Served complaints per borough in a window, largest first."""
    return complaints.complaints_by_borough(complaints_with_fallback(spark, sf_dir, start, end))


def complaints_daily(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Served complaints per day in a window, oldest first, without gap filling."""
    return complaints.complaints_daily(complaints_with_fallback(spark, sf_dir, start, end))


def top_complaint_types(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, n: int = 8) -> DataFrame:
    """The n most frequent complaint types in a window."""
    return complaints.top_complaint_types(complaints_with_fallback(spark, sf_dir, start, end), n)


def complaint_overview(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """The 311 dashboard bundle for a window as (section, label, value) rows."""
    served = complaints_with_fallback(spark, sf_dir, start, end)
    return complaints.complaint_overview(served)


def complaint_trend(spark: SparkSession, sf_dir: str, borough: str = TREND_BOROUGH, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One borough's complaints per day and type in a window."""
    return complaints.complaint_trend(T.complaint_fact(spark, sf_dir), borough, start, end)


def compare_boroughs(spark: SparkSession, sf_dir: str, left: str = COMPARE_BOROUGHS[0], right: str = COMPARE_BOROUGHS[1]) -> DataFrame:
    """Complaint count and mean resolution hours of two boroughs over all time."""
    return complaints.compare_boroughs(T.complaint_fact(spark, sf_dir), left, right)


def building_lookup(spark: SparkSession, sf_dir: str, address: str | None = None) -> DataFrame:
    """Counts for one address; by default the address with the most complaints."""
    fact = T.complaint_fact(spark, sf_dir)
    if address is None:
        top = (
            fact.where(F.length("incident_address") >= 3)
            .groupBy("incident_address").count()
            .orderBy(F.col("count").desc(), "incident_address").first()
        )
        address = top[0] if top else "---"
    return complaints.building_lookup(fact, address)


def busiest_boroughs(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """Boroughs by all-time complaint count, top n."""
    return complaints.busiest_boroughs(T.complaint_fact(spark, sf_dir), n)


def request_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The states of every 311 request and from when to when each was known; written as a table."""
    path = os.path.join(session.new_run_dir(spark, "request_history"), "request_history")
    sinks.replace_table(history.request_history(T.bronze_requests(spark, sf_dir)), path)
    return sinks.read_table(spark, path)


def daily_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Opened, closed and still open 311 requests per day, borough and complaint type."""
    return history.daily_backlog(T.complaint_fact(spark, sf_dir))


def route_disruption_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours of each day that a transit route was under an alert of each type, overlaps counted once."""
    return history.route_disruption_hours(silver.transit_alert_rows(T.alerts_bronze(spark, sf_dir), spark))


# Crime reports.


def crime_data_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last event day and event count of the crime fact."""
    return crime.crime_data_range(T.crime_counts(spark, sf_dir))


def _window(spark, sf_dir, start, end, borough=None) -> DataFrame:
    return crime.crime_in_window(T.crime_fact(spark, sf_dir), start, end, borough)


def _counts(spark, sf_dir, start, end, borough=None) -> DataFrame:
    """What a report that only counts reads of a window."""
    return crime.crime_in_window(T.crime_counts(spark, sf_dir), start, end, borough)


def crime_window_count(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Crime events in an inclusive window, optionally for one borough."""
    return crime.crime_window_count(_counts(spark, sf_dir, start, end, borough))


def crime_by_borough(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Crime events per borough in a window, largest first."""
    return crime.crime_by_borough(_counts(spark, sf_dir, start, end, borough))


def crime_by_law_category(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Crime events per law category in a window, largest first."""
    return crime.crime_by_law_category(_counts(spark, sf_dir, start, end, borough))


def weekday_hour_density(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Crime events per weekday (Sunday = 1) and hour in a window, sparse."""
    return crime.weekday_hour_density(_counts(spark, sf_dir, start, end, borough))


def hourly_profile(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Crime events per hour and law category in a window, all boroughs."""
    return crime.hourly_profile(_counts(spark, sf_dir, start, end))


def daily_offense_ranks(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Offenses ranked by events within each day of a window."""
    return crime.daily_offense_ranks(_counts(spark, sf_dir, start, end, borough))


def daily_crime_trend(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Daily crime totals in a window with each day's five leading offenses."""
    return crime.daily_crime_trend(_counts(spark, sf_dir, start, end, borough))


def top_offenses(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None, n: int = 10) -> DataFrame:
    """The n most frequent offense labels with law category in a window."""
    return crime.top_offenses(_window(spark, sf_dir, start, end, borough), n)


def crime_rate_per_100k(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Crime events per 100,000 residents by borough in a window, highest first."""
    return crime.crime_rate_per_100k(_counts(spark, sf_dir, start, end, borough), T.boroughs(spark, sf_dir))


def sample_map_points(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None, n: int = 1500) -> DataFrame:
    """Repeatable sample of up to n geocoded events in a window, by stable id hash."""
    return crime.sample_map_points(crime.crime_in_window(T.crime_map_points(spark, sf_dir), start, end, borough), n)


def latest_window(spark: SparkSession, sf_dir: str, today: dt.date = TODAY, days: int = 90) -> DataFrame:
    """Default dashboard window: the latest 90 days of data not after today, and the latest day."""
    return crime.latest_window(T.crime_fact(spark, sf_dir), today, days)


def crime_overview(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """The crime dashboard bundle for a window as (section, label, value) rows, with a latest-day top-offense overlay."""
    # Every section reads the window's rows: deduplicate once and store them for this run.
    path = os.path.join(session.new_run_dir(spark, "crime_overview"), "window")
    sinks.replace_table(crime.crime_in_window(T.crime_fact(spark, sf_dir), start, end, borough), path)
    rows = sinks.read_table(spark, path)
    last = rows.agg(F.max("complaint_date")).first()[0]
    latest_rows = rows.where(F.col("complaint_date") == F.lit(last)) if last else rows.limit(0)
    return crime.crime_overview(rows, T.boroughs(spark, sf_dir), latest_rows)


def offense_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offense family of every crime event, by keywords in its description."""
    return crime.offense_families(T.crime_fact(spark, sf_dir))


def map_points(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
               n: int = 1500, severities=("FELONY", "MISDEMEANOR", "VIOLATION"), focus: str | None = None) -> DataFrame:
    """Sampled map points of chosen law categories (and optional borough) with family and record and map links."""
    return crime.map_points(sample_map_points(spark, sf_dir, start, end, None, n), severities, focus)


def map_summary(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                n: int = 1500, severities=("FELONY", "MISDEMEANOR", "VIOLATION"), focus: str | None = None) -> DataFrame:
    """Map points per offense family including zeros, the leading family and the felony count."""
    return crime.map_summary(map_points(spark, sf_dir, start, end, n, severities, focus))


def density_heatmap(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Dense 7 x 24 weekday-by-hour grid with intensity against the busiest cell."""
    return crime.density_heatmap(weekday_hour_density(spark, sf_dir, start, end, borough))


def filing_mix(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Share of window crime by borough, else by law category, else one all-events slice."""
    return crime.filing_mix(_counts(spark, sf_dir, start, end, borough))


def headline_metrics(spark: SparkSession, sf_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, borough: str | None = None) -> DataFrame:
    """Headline figures of a crime window: lead offense with fallbacks, top borough, highest rate and peak cell."""
    return crime.headline_metrics(_counts(spark, sf_dir, start, end, borough), T.boroughs(spark, sf_dir))


# Avoidability.


def street_category_scores(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Per borough and signal category over the 28 days ending on the latest signal day: counts, spike, open ratio, score."""
    return avoidability.street_category_scores(T.street_signals(spark, sf_dir, now), _latest_signal_day(spark, sf_dir, now))


def street_rollup(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Street scores rolled up per borough with the capped street score and ordered category options."""
    return avoidability.street_rollup(street_category_scores(spark, sf_dir, now))


def street_rollup_flat(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The ordered street-signal options as one row per (borough, option_rank)."""
    return avoidability.street_rollup_flat(street_rollup(spark, sf_dir, now))


def transit_alert_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct alerts, routes and rows per snapshot day, mode and alert weight."""
    return silver.transit_alert_weights(T.transit_alerts(spark, sf_dir))


def crime_pressure_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per borough over the 90 days ending on the latest crime day: counts and the two pressure scores."""
    return avoidability.crime_pressure_scores(T.crime_fact(spark, sf_dir))


def transit_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hinted borough on the latest alert day: distinct alerts and routes, capped transit score, top alert."""
    return avoidability.transit_rollup(T.transit_alerts(spark, sf_dir), _latest_alert_day(spark, sf_dir))


def _latest_signal_day(spark: SparkSession, sf_dir: str, now: dt.datetime):
    return avoidability.latest_day(T.signal_days(spark, sf_dir, now), "signal_date")


def _latest_alert_day(spark: SparkSession, sf_dir: str):
    return avoidability.latest_day(T.alert_days(spark, sf_dir), "snapshot_date")


def _avoidability(spark: SparkSession, sf_dir: str, now: dt.datetime) -> DataFrame:
    """The borough scores: those of the last refresh if the folder has them."""
    stored = T.stored(spark, sf_dir, T.SCORES)
    if stored is not None:
        return stored
    signals = T.street_signals(spark, sf_dir, now)
    latest = _latest_signal_day(spark, sf_dir, now)
    street = avoidability.street_rollup(avoidability.street_category_scores(signals, latest))
    return avoidability.avoidability_scores(street, crime_pressure_scores(spark, sf_dir), transit_rollup(spark, sf_dir), latest)


def avoidability_scores(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Borough avoidability index; replaces the borough score table."""
    scores = _avoidability(spark, sf_dir, now)
    path = os.path.join(session.new_run_dir(spark, "avoidability"), "avoidability_area_latest")
    sinks.replace_table(scores, path, ("borough",))
    return sinks.read_table(spark, path).select(*scores.columns)


def avoidability_rankings(spark: SparkSession, sf_dir: str, n: int = 10, borough: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Top n boroughs by avoidability score, optionally one borough."""
    return avoidability.avoidability_rankings(_avoidability(spark, sf_dir, now), n, borough)


def area_advice(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Per borough: caption, stamp and advice line shown beside the avoidability rankings."""
    return avoidability.area_advice(_avoidability(spark, sf_dir, now))


def crime_near_signals(spark: SparkSession, sf_dir: str, radius_m: float = 250, days: int = 30, now: dt.datetime = NOW) -> DataFrame:
    """Crimes close to each located street signal in the weeks after it was reported.

    The signals are read twice, so the needed columns are stored first.
    """
    signals = sinks.land(T.street_signals(spark, sf_dir, now).select(*nearby.SIGNAL_COLUMNS), "located_signals")
    return nearby.crime_near_signals(signals, T.crime_fact(spark, sf_dir), radius_m, days)


# Features and models.


def hourly_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, borough and hour: events, severity score and counts per law category."""
    return features.hourly_severity(T.crime_fact(spark, sf_dir))


def daily_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day and borough: events and severity score."""
    return features.daily_severity(T.crime_fact(spark, sf_dir))


def rolling_crime_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per borough and day: incidents in the previous 7, 14 and 30 days and severity in the previous 14.

    The daily totals are written first, so the fact is built once.
    """
    path = session.new_run_dir(spark, "daily_severity")
    features.daily_severity(T.crime_fact(spark, sf_dir)).write.parquet(path)
    return features.rolling_crime_history(spark.read.parquet(path))


# Paths of feature tables and models written by this process, by kind, folder and version of the input files.
_WRITTEN: dict[tuple, str] = {}
RISK_INPUTS = ("police_complaints", "acs_responses", "tract_crosswalk")


def _written_once(spark: SparkSession, kind: str, sf_dir: str, inputs: tuple[str, ...], write) -> str:
    """The folder that ``write`` filled from these inputs; it runs again as soon as a file of theirs changes."""
    key = (kind, sf_dir, T.input_version(spark, sf_dir, *inputs))
    if key not in _WRITTEN:
        path = session.new_run_dir(spark, kind)
        write(path)
        _WRITTEN[key] = path
    return _WRITTEN[key]


def write_risk_features(fact: DataFrame, boroughs: DataFrame, path: str) -> None:
    """Write the hourly feature table by day.  The fact feeds three aggregates:
    its four columns are kept while the table is written, then released."""
    narrow = fact.select("complaint_date", "borough", "complaint_hour", "law_category").persist()
    try:
        # Every feature day holds boroughs x 24 rows, so days are uniform.
        sinks.write_partitioned(
            features.crime_risk_features(narrow, boroughs), path, "feature_date", ("borough", "hour"),
            uniform_tasks=session.parallelism(fact.sparkSession),
        )
    finally:
        narrow.unpersist()


def _feature_table(spark: SparkSession, sf_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """The feature table of the last refresh, or else of the present input files, partitioned by date.

    ``fact`` is the crime fact of these files, if the caller has it already.
    """
    stored = T.stored(spark, sf_dir, T.RISK_FEATURES)
    if stored is not None:
        return stored.select(*features.FEATURE_COLUMNS)
    path = _written_once(spark, "features", sf_dir, RISK_INPUTS, lambda p: write_risk_features(T.crime_fact(spark, sf_dir) if fact is None else fact, T.boroughs(spark, sf_dir), p))
    return spark.read.parquet(path).select(*features.FEATURE_COLUMNS)


def crime_risk_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hourly crime-risk feature table (written partitioned by day) after a 30-day warm-up."""
    return _feature_table(spark, sf_dir)


def risk_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training or evaluation flag of each hourly feature row."""
    return features.risk_split(_feature_table(spark, sf_dir)).select("feature_date", "borough", "hour", "is_eval")


def risk_training_summary(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Name, type, time, row count and date range of a crime-risk training run."""
    return features.risk_training_summary(_feature_table(spark, sf_dir), now)


def write_risk_model(rows: DataFrame, path: str, now: dt.datetime) -> None:
    """Train the crime-risk forest on a feature table; write it with its holdout report and training summary."""
    # Fitting reads the rows several times (indexer, fills, bins, report).
    split = models.in_few_tasks(features.risk_split(rows), "feature_date", "borough", "hour").persist()
    try:
        model = models.train_risk_model(split)
        models.save_model(model, os.path.join(path, "model"))
        models.risk_model_report(model, split).write.mode("overwrite").parquet(os.path.join(path, "report"))
        features.risk_training_summary(rows, now).write.mode("overwrite").parquet(os.path.join(path, "summary"))
    finally:
        split.unpersist()


def _risk_model(spark: SparkSession, sf_dir: str) -> str:
    """The folder of the last refresh's forest, or else of one for the present input files."""
    if T.stored(spark, os.path.join(sf_dir, T.RISK_MODEL), "report") is not None:
        return os.path.join(sf_dir, T.RISK_MODEL)
    return _written_once(spark, "risk_model", sf_dir, RISK_INPUTS, lambda p: write_risk_model(_feature_table(spark, sf_dir), p, NOW))


def train_crime_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit (and save) the crime-pressure forest; report holdout RMSE against a mean-label baseline."""
    return spark.read.parquet(os.path.join(_risk_model(spark, sf_dir), "report"))


def _predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = models.load_model(os.path.join(_risk_model(spark, sf_dir), "model"))
    return models.predict_latest_risk(model, _feature_table(spark, sf_dir))


def predict_latest_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every borough and hour of the latest date; replaces the prediction table."""
    preds = _predictions(spark, sf_dir)
    path = os.path.join(session.new_run_dir(spark, "predictions"), "predictions_crime_risk_latest")
    sinks.replace_table(preds, path, ("borough", "hour"))
    return sinks.read_table(spark, path).select("feature_date", "borough", "hour", "recent_14d_incidents", "predicted_crime_pressure_score")


def risk_prediction_intervals(spark: SparkSession, sf_dir: str, level: float = 0.9) -> DataFrame:
    """Spread of the forest's trees for every borough and hour of the latest date."""
    model = models.load_model(os.path.join(_risk_model(spark, sf_dir), "model"))
    return models.risk_prediction_intervals(model, _feature_table(spark, sf_dir), level)


def risk_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model input: split count, total and mean gain and mean cover, from the saved forest."""
    return models.risk_feature_importance(spark, os.path.join(_risk_model(spark, sf_dir), "model"))


def top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five model inputs with the highest mean gain."""
    return models.top_features(risk_feature_importance(spark, sf_dir))


def resolution_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolved 311 complaints with plausible resolution hours and their model inputs."""
    return features.resolution_features(T.complaint_fact(spark, sf_dir))


def resolution_split(spark: SparkSession, sf_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Evaluation flag of each resolution feature row: created in the 60 days before today."""
    return features.resolution_split(resolution_features(spark, sf_dir), today).select("unique_key", "is_eval")


def _resolution_model(spark: SparkSession, sf_dir: str, today: dt.date) -> str:
    """The folder of the resolution-time model for the present input files."""
    def write(path: str) -> None:
        split = features.resolution_split(resolution_features(spark, sf_dir), today).persist()
        try:
            model = models.train_resolution_model(split)
            models.save_model(model, os.path.join(path, "model"))
            models.resolution_model_report(model, split).write.parquet(os.path.join(path, "report"))
        finally:
            split.unpersist()

    return _written_once(spark, f"resolution_model_{today}", sf_dir, ("service_requests",), write)


def train_resolution_model(spark: SparkSession, sf_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Fit (and save) the resolution-time boosted trees; report holdout MAE against a median baseline."""
    return spark.read.parquet(os.path.join(_resolution_model(spark, sf_dir, today), "report"))


def predict_resolution(spark: SparkSession, sf_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Actual and predicted resolution hours per complaint; written as the prediction table."""
    model = models.load_model(os.path.join(_resolution_model(spark, sf_dir, today), "model"))
    preds = models.predict_resolution(model, resolution_features(spark, sf_dir))
    path = os.path.join(session.new_run_dir(spark, "predictions"), "predictions_resolution_time")
    sinks.replace_table(preds, path, ("borough", "complaint_type"))
    return sinks.read_table(spark, path)


def resolution_backtest(spark: SparkSession, sf_dir: str, folds: int = 5) -> DataFrame:
    """Error of the resolution-time model over windows of 60 days, each predicted from earlier requests only."""
    return models.resolution_backtest(resolution_features(spark, sf_dir), folds)


def resolution_placeholder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Placeholder predictions equal to the actual resolution hours."""
    return features.resolution_placeholder(resolution_features(spark, sf_dir))


def fastest_resolutions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 25 borough and type pairs with the lowest mean predicted resolution hours."""
    return features.fastest_resolutions(resolution_placeholder(spark, sf_dir))


# Scenarios.


def resolve_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scenario choices with defaults filled, location resolved to a borough and time bucket to an hour."""
    return scenarios.resolve_scenarios(T.scenarios(spark, sf_dir))


def scenario_behaviour_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Points of the six behaviour choices of each scenario and their sum."""
    return scenarios.behaviour_points(resolve_scenarios(spark, sf_dir))


def scenario_comfort_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time-of-day and witness points and route weight of each scenario."""
    return scenarios.comfort_points(resolve_scenarios(spark, sf_dir))


def latest_feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For requested (borough, hour) pairs, the feature row at the borough's latest feature date."""
    return features.latest_feature_rows(_feature_table(spark, sf_dir), resolve_scenarios(spark, sf_dir))


def recent_top_offenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top three offenses per borough in the 14 days ending on its latest feature date."""
    return features.recent_top_offenses(T.crime_fact(spark, sf_dir), _feature_table(spark, sf_dir))


def attach_top_offenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest risk predictions with each borough's recent top offenses nested."""
    preds = _predictions(spark, sf_dir)
    nested = _nested_top_offenses(spark, sf_dir)
    empty = F.array().cast("array<struct<offense_description:string,crime_count:bigint>>")
    return preds.join(nested, "borough", "left").select(
        "borough", "hour", F.col("feature_date").alias("latest_day"), "predicted_crime_pressure_score",
        F.coalesce("top_offenses", empty).alias("top_offenses"),
    )


def _nested_top_offenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    top = recent_top_offenses(spark, sf_dir)
    return top.groupBy("borough").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("offense_rank", "offense_description", "crime_count"))),
            lambda s: F.struct(s["offense_description"].alias("offense_description"), s["crime_count"].alias("crime_count")),
        ).alias("top_offenses")
    )


def scenario_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw points of each scenario from model pressure, recent incidents, route, behaviour and comfort."""
    resolved = resolve_scenarios(spark, sf_dir)
    recent = features.latest_feature_rows(_feature_table(spark, sf_dir), resolved)
    return scenarios.scenario_points(resolved, _predictions(spark, sf_dir), recent)


def scenario_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each scenario's raw points rescaled to a 1..99 risk score and banded."""
    return scenarios.risk_scores(scenario_points(spark, sf_dir), scenarios.calibration_bounds(spark))


def scenario_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict and persona of each scored scenario, by its risk band."""
    return scenarios.scenario_verdicts(scenario_risk_scores(spark, sf_dir))


def explain_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Receipt lines ordered by size, a headline, recent top offenses and top model inputs per scenario."""
    points = scenario_points(spark, sf_dir)
    scores = scenarios.risk_scores(points, scenarios.calibration_bounds(spark))
    return scenarios.explain_scenarios(
        points, scores, resolve_scenarios(spark, sf_dir), _nested_top_offenses(spark, sf_dir), top_features(spark, sf_dir)
    )


# Headlines.


def filter_headlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable headlines: long primary titles and secondary items naming the city and public safety."""
    return T.kept_headlines(spark, sf_dir).select("doc_id", "position", "feed", "title", "url", "published_at")


def tag_headline_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Borough each kept headline mentions first, else the whole city."""
    return headlines.tag_headline_borough(T.kept_headlines(spark, sf_dir))


def dedupe_headlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First occurrence of each headline title, compared lower-cased and trimmed."""
    return headlines.dedupe_headlines(T.kept_headlines(spark, sf_dir), T.news_docs(spark, sf_dir))


def merge_feeds(spark: SparkSession, sf_dir: str, n: int = 12) -> DataFrame:
    """Per primary fetch its headlines, plus the latest secondary fetch's when it has fewer than three."""
    return headlines.merge_feeds(T.kept_headlines(spark, sf_dir), T.news_docs(spark, sf_dir), n)


def headline_digest(spark: SparkSession, sf_dir: str, n: int = 12) -> DataFrame:
    """Per primary fetch, the first n distinct headlines joined into a ticker line."""
    return headlines.headline_digest(merge_feeds(spark, sf_dir, n), T.news_docs(spark, sf_dir), n)


# Checks.

# What the checks, the borough scores and the risk features read of the crime fact.
CHECKED_CRIME_COLUMNS = ("complaint_id", "complaint_date", "borough", "complaint_hour", "law_category")


def _borough_scores(signals: DataFrame, fact: DataFrame, alerts: DataFrame) -> DataFrame:
    """The avoidability scores of cleaned signals, crimes and alerts, which are each read more than once."""
    return avoidability.avoidability_scores(
        avoidability.street_rollup(avoidability.street_category_scores(signals)), avoidability.crime_pressure_scores(fact),
        avoidability.transit_rollup(alerts), avoidability.latest_day(signals, "signal_date"),
    )


def _published(spark: SparkSession, sf_dir: str, now: dt.datetime) -> dict[str, DataFrame]:
    """The cleaned tables and what is built on them.  Those that a refresh did not store are stored here, so each is derived once."""
    def once(table: str, derive) -> DataFrame:
        stored = T.stored(spark, sf_dir, table)
        return sinks.land(derive(), table) if stored is None else stored

    signals = once(T.STREET_SIGNALS, lambda: T.street_signals(spark, sf_dir, now))
    alerts = once(T.TRANSIT_ALERTS, lambda: T.transit_alerts(spark, sf_dir))
    fact = once(T.CRIME_FACT, lambda: T.crime_fact(spark, sf_dir).select(*CHECKED_CRIME_COLUMNS))
    scores = T.stored(spark, sf_dir, T.SCORES)
    return {
        "clean_service_requests": T.complaint_fact(spark, sf_dir),
        "street_signals": signals,
        "clean_transit_alerts": alerts,
        "clean_crime_events": fact,
        "clean_census_tracts": T.census_tracts(spark, sf_dir),
        "clean_tract_crosswalk": T.crosswalk(spark, sf_dir),
        "nta_demographics": T.nta(spark, sf_dir),
        "avoidability_scores": _borough_scores(signals, fact, alerts) if scores is None else scores,
    }


def check_not_null(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The declared not-NULL checks of the published tables with their NULL counts.

    What a refresh counted while it wrote its tables is not counted again.
    """
    published = _published(spark, sf_dir, now)
    tables = {
        **{name: lambda df=df: df for name, df in published.items()},
        "crime_risk_features": lambda: _feature_table(spark, sf_dir, published["clean_crime_events"]),
        "predict_latest_risk": lambda: _predictions(spark, sf_dir),
    }
    known = T.stored(spark, sf_dir, T.NULL_COUNTS)
    counted = set() if known is None else {r[0] for r in known.select("table_name").distinct().collect()}
    fresh = quality.check_not_null({name: (tables[name](), columns) for name, columns in quality.REQUIRED.items() if name not in counted})
    return fresh if known is None else fresh.unionByName(known.withColumn("passed", F.col("null_count") == 0))


def check_unique(spark: SparkSession, sf_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Every non-NULL key value seen more than once in the declared unique keys."""
    t = _published(spark, sf_dir, now)
    return quality.check_unique(spark, {
        "clean_service_requests": (t["clean_service_requests"], "unique_key"),
        "street_signals": (t["street_signals"], "unique_key"),
        "clean_crime_events": (t["clean_crime_events"], "complaint_id"),
        "clean_census_tracts": (t["clean_census_tracts"], "tract_geoid"),
        "clean_tract_crosswalk": (t["clean_tract_crosswalk"], "tract_geoid"),
        "nta_demographics": (t["nta_demographics"], "nta_code"),
        "avoidability_scores": (t["avoidability_scores"], "borough"),
    })


# The daily job.


def refresh_marts(spark: SparkSession, sources: str, root: str, requests: DataFrame, alerts: DataFrame, today: dt.date, now: dt.datetime) -> list[str]:
    """Rebuild everything that stands on the two facts in ``root``: signals, alerts, demographics, borough scores,
    risk features, models and predictions.

    Signals and alerts come from the given raw rows, the census tables from the
    folder ``sources``.  Returns the names of the written tables.  All reports
    run over ``root``.
    """
    written: list[str] = []
    nulls: list[tuple[str, str, int]] = []

    def put(name: str, df: DataFrame, day_col: str | None = None, cluster=(), check: str | None = None) -> DataFrame:
        path, check = os.path.join(root, name), check or name
        required = quality.REQUIRED.get(check, ())
        if day_col:
            # The whole table is rebuilt: days without rows must go as well.
            found = sinks.replace_partitioned(df, path, day_col, cluster, required)
        else:
            found = sinks.replace_table(df, path, cluster, required)
        nulls.extend((check, column, n) for column, n in found.items())
        written.append(name)
        return sinks.read_table(spark, path)

    fact, complaint_fact = (sinks.read_table(spark, f.path(root)) for f in (facts.CRIMES, facts.COMPLAINTS))
    signals = put(T.STREET_SIGNALS, silver.street_signals(requests, now), "signal_date", ("borough", "signal_category"))
    clean_alerts = put(T.TRANSIT_ALERTS, silver.clean_transit_alerts(alerts, spark), "snapshot_date", ("borough_hint",))
    tracts, crosswalk = put(T.TRACTS, T.census_tracts(spark, sources)), put(T.CROSSWALK, T.crosswalk(spark, sources))
    nta = demographics.nta_demographics(tracts, crosswalk)
    boroughs = demographics.borough_demographics(put(T.NTA, nta))
    put(T.SCORES, _borough_scores(signals, fact, clean_alerts))
    write_risk_features(fact, boroughs, os.path.join(root, T.RISK_FEATURES))
    written.append(T.RISK_FEATURES)
    rows = sinks.read_table(spark, os.path.join(root, T.RISK_FEATURES))
    write_risk_model(rows, os.path.join(root, T.RISK_MODEL), now)
    put("latest_risk_predictions", models.predict_latest_risk(models.load_model(os.path.join(root, T.RISK_MODEL, "model")), rows), check="predict_latest_risk")
    resolved = features.resolution_features(complaint_fact)
    model = models.train_resolution_model(features.resolution_split(resolved, today))
    models.save_model(model, os.path.join(session.new_run_dir(spark, "resolution_model"), "model"))
    put("predictions_resolution_time", models.predict_resolution(model, resolved), cluster=("borough", "complaint_type"))
    put(T.NULL_COUNTS, spark.createDataFrame(nulls, "table_name string, column_name string, null_count bigint"))
    return written


def publish(spark: SparkSession, sf_dir: str, root: str, today: dt.date = TODAY, now: dt.datetime = NOW) -> list[str]:
    """Land the three daily sources whole under ``root`` and build everything on them; returns the names of the tables."""
    session.prepare(spark)
    raw = {
        T.RAW_REQUESTS: (T.bronze_requests(spark, sf_dir), "created_date"),
        "bronze_police_complaints": (T.bronze_crime(spark, sf_dir), "cmplnt_fr_dt"),
        "bronze_transit_alerts": (T.alerts_bronze(spark, sf_dir), "snapshot_ts"),
    }
    stored = []
    for name, (rows, time) in raw.items():
        sinks.replace_partitioned(rows.withColumn("day", F.to_date(time)), os.path.join(root, name), "day")
        stored.append(sinks.read_table(spark, os.path.join(root, name)))
    requests, reports, alerts = stored
    facts.build(facts.COMPLAINTS, requests, root)
    facts.build(facts.CRIMES, reports, root)
    return [*raw, T.CRIME_FACT, T.CRIME_COUNTS, T.CRIME_MAP_POINTS, T.COMPLAINT_FACT, *refresh_marts(spark, sf_dir, root, requests.drop("day"), alerts.drop("day"), today, now)]


def daily_refresh(spark: SparkSession, sf_dir: str, today: dt.date = TODAY, now: dt.datetime = NOW) -> DataFrame:
    """A first load, end to end: land the three daily sources whole and build everything on them.

    Returns one row per written table with its row count.  Later days are
    cheaper with ``incremental_refresh``.
    """
    root = session.new_run_dir(spark, "daily_refresh")
    counts = [(name, sinks.read_table(spark, os.path.join(root, name)).count()) for name in publish(spark, sf_dir, root, today, now)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def borough_reports(spark: SparkSession, root: str) -> DataFrame:
    """The borough figures that the dashboard serves, one row per report and borough, from the tables in ``root`` alone."""
    served = {
        "complaints": (complaints_by_borough(spark, root), "complaint_count"),
        "crimes": (crime_by_borough(spark, root), "crime_count"),
        "street": (street_rollup(spark, root), "street_signal_score"),
        "transit": (transit_rollup(spark, root), "transit_chaos_score"),
        "avoidability": (_avoidability(spark, root, NOW), "raw_avoidability"),
    }
    rows = [df.select(F.lit(name).alias("report"), "borough", F.col(value).cast("bigint").alias("value")) for name, (df, value) in served.items()]
    return reduce(DataFrame.union, rows)


def published_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all tables, then answer the borough reports from them, without the raw ones."""
    root = session.new_run_dir(spark, "published")
    publish(spark, sf_dir, root)
    return borough_reports(spark, root)


def _run_days(spark: SparkSession, sf_dir: str, first: dt.date | None, last: dt.date | None, lookback_days: int, root: str) -> tuple[dt.date, list[DataFrame]]:
    """Daily runs from ``first`` to ``last`` over the lasting tables in ``root``; returns the last day and what each run changed in the facts."""
    session.prepare(spark)
    requests, reports, feeds_ = (T.raw(spark, sf_dir, name) for name in ("service_requests", "police_complaints", "alert_feeds"))
    if last is None:
        last = feeds_.agg(F.to_date(F.max("snapshot_ts"))).first()[0] or TODAY
    first = first or last - dt.timedelta(days=1)
    if first > last:
        raise ValueError("first must not be after last")
    paths = {name: os.path.join(root, f"bronze_{name}") for name in ("service_requests", "police_complaints", "transit_alerts")}
    kept, day = ("fetched_at",), dt.timedelta(days=1)

    def stamped(rows: DataFrame, time: str, run: dt.date | None) -> DataFrame:
        return rows.withColumn("last_run", F.lit(run).cast("date")).withColumn("day", F.to_date(time))

    def known(rows: DataFrame, until: dt.date, fetched: str = "fetched_at") -> DataFrame:
        return rows.where(F.col(fetched).cast("timestamp") < X.utc(dt.datetime.combine(until, dt.time())))

    if sinks.stored_table(spark, paths["service_requests"]) is None:
        starts = {
            "service_requests": (conform.conform_service_requests(known(requests, first), keep=kept), "created_date"),
            "police_complaints": (conform.conform_police_complaints(known(reports, first), keep=kept), "cmplnt_fr_dt"),
            "transit_alerts": (feeds.flatten_alerts(known(feeds_, first, "snapshot_ts")), "snapshot_ts"),
        }
        for name, (rows, time) in starts.items():
            sinks.write_partitioned(stamped(rows, time, None).where(F.col("day") < F.lit(first)), paths[name], "day")
    for fact, name in ((facts.COMPLAINTS, "service_requests"), (facts.CRIMES, "police_complaints")):
        if sinks.stored_table(spark, fact.path(root)) is None:
            facts.build(fact, sinks.read_table(spark, paths[name]).drop("last_run"), root)

    def reload(fact: facts.Fact, name: str, start: dt.date, run: dt.date, replace) -> DataFrame:
        """Replace the days from ``start`` up to the run's own day, and let the fact follow."""
        days = (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(run))
        before = facts.state(fact, sinks.read_table(spark, paths[name]).where(days))
        replace()
        changes = facts.follow(fact, sinks.read_table(spark, paths[name]), days, before, root)
        return changes.select(F.lit(run).alias("run_date"), F.lit(fact.name).alias("table_name"), "*")

    changes, run = [], first
    while run <= last:
        seen, start = run + day, run - lookback_days * day
        batch = stamped(conform.service_request_window(known(requests, seen), start, run, keep=kept), "created_date", run)
        changes.append(reload(facts.COMPLAINTS, "service_requests", start, run, lambda: sinks.replace_days(batch, paths["service_requests"], "day")))
        # Replacing a range reads its batch several times, so the one day of rows is stored first.
        batch = sinks.land(stamped(conform.police_complaint_window(known(reports, seen), "ytd", run - day, run, keep=kept), "cmplnt_fr_dt", run), "police_batch")
        changes.append(reload(facts.CRIMES, "police_complaints", run - day, run, lambda: sinks.replace_range(spark, batch, paths["police_complaints"], "day", run - day, run)))
        own = known(feeds_, seen, "snapshot_ts").where(F.to_date("snapshot_ts") == F.lit(run))
        batch = sinks.land(stamped(feeds.flatten_alerts(own), "snapshot_ts", run), "alert_batch")
        sinks.replace_days(batch, paths["transit_alerts"], "day", days=own.select(F.to_date("snapshot_ts")))
        run = seen
    return last, changes


def incremental_refresh(spark: SparkSession, sf_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                        lookback_days: int = 7, root: str | None = None) -> DataFrame:
    """Daily runs from ``first`` to ``last`` over lasting tables.

    The tables start with what was fetched before ``first``.  Each run sees what
    was fetched up to the end of its day and reloads seven created days of 311
    requests, the day before of police complaints and its own day of transit
    alerts; other days keep their rows.  The two facts follow each run, and days
    of theirs on which nothing changes keep their files.  After the last run,
    everything built on them is refreshed.  By default the two latest alert days
    are run.

    Returns rows per table and stored day, with the run that replaced the day.
    """
    root = root or session.new_run_dir(spark, "incremental")
    last, _ = _run_days(spark, sf_dir, first, last, lookback_days, root)
    stored = {name: sinks.read_table(spark, os.path.join(root, f"bronze_{name}")) for name in ("service_requests", "police_complaints", "transit_alerts")}
    now = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    refresh_marts(spark, sf_dir, root, *(stored[name].drop("day", "last_run") for name in ("service_requests", "transit_alerts")), last, now)
    days = [t.groupBy("day").agg(F.count("*").alias("row_count"), F.max("last_run").alias("last_run")).select(F.lit(name).alias("table_name"), "*") for name, t in stored.items()]
    return reduce(DataFrame.union, days)


def refresh_changes(spark: SparkSession, sf_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                    lookback_days: int = 7, root: str | None = None) -> DataFrame:
    """What each daily run of ``incremental_refresh`` changes in the complaint and crime facts.

    One row per run, fact and day with a change: keys that came to the day, left
    it, or stayed with other values, and the rows that the day has afterwards.
    """
    return reduce(DataFrame.union, _run_days(spark, sf_dir, first, last, lookback_days, root or session.new_run_dir(spark, "incremental"))[1])
