"""Derived tables shared by the jobs, built lazily from a folder of raw tables.

A folder holds one Parquet file or directory per raw source table
(``service_requests``, ``police_complaints``, ``alert_feeds``,
``acs_responses``, ``tract_crosswalk``, ``news_feeds``, ``risk_scenarios``).
Every function returns an unmaterialised DataFrame, so Catalyst prunes
columns and pushes filters down to the scans.

The folder of a refresh (``jobs.refresh_marts``) holds the cleaned facts as
well, partitioned by day.  Where a folder has them, they are read instead of
being derived again, so a report over a window reads that window's days only.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens import session
from boroughlens.operators import demographics, features, headlines, silver
from boroughlens.sources import conform, feeds, sinks


# Tables that a refresh keeps in its folder.
CRIME_FACT = "crime_events"
COMPLAINT_FACT = "complaints"
CRIME_COUNTS = "crime_day_counts"
CRIME_MAP_POINTS = "crime_day_map_points"
STREET_SIGNALS = "street_signals"
TRANSIT_ALERTS = "clean_transit_alerts"
TRACTS = "clean_census_tracts"
CROSSWALK = "clean_tract_crosswalk"
NTA = "nta_demographics"
RAW_REQUESTS = "bronze_service_requests"
SCORES = "avoidability_scores"
NULL_COUNTS = "null_counts"
RISK_FEATURES = "crime_risk_features"
RISK_MODEL = "crime_risk_model"


def input_version(spark: SparkSession, folder: str, *names: str) -> int:
    """A number that changes when files of these raw tables come, go or change.  Files are listed, not opened."""
    total = 0
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(_raw_path(folder, name))
        state = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
        total = total * 31 + (files.agg(F.sum(state)).first()[0] or 0)
    return int(total)


def _raw_path(folder: str, name: str) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in folder else os.path.join(folder, name)


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(_raw_path(folder, name))


def bronze_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched 311 record, typed, with its fetch time."""
    return _stored_or(
        spark, folder, RAW_REQUESTS, lambda: conform.conform_service_requests(raw(spark, folder, "service_requests"), keep=("fetched_at",))
    )


def bronze_crime(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return conform.conform_police_complaints(raw(spark, folder, "police_complaints"), keep=("fetched_at",))


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A table that a refresh left in ``folder``, if there is one."""
    session.prepare(spark)
    return sinks.stored_table(spark, os.path.join(folder, name))


def _stored_or(spark: SparkSession, folder: str, name: str, derive) -> DataFrame:
    found = stored(spark, folder, name)
    return derive() if found is None else found


def crime_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_or(spark, folder, CRIME_FACT, lambda: _crime_fact(spark, folder))


def crime_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily counts of the crime fact, or the fact itself: reports that only count take either."""
    return _stored_or(spark, folder, CRIME_COUNTS, lambda: crime_fact(spark, folder))


def crime_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stored map points of each day, or the fact itself: a map sample takes either."""
    return _stored_or(spark, folder, CRIME_MAP_POINTS, lambda: crime_fact(spark, folder))


def _crime_fact(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_crime_events(bronze_crime(spark, folder))


def complaint_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_or(spark, folder, COMPLAINT_FACT, lambda: silver.clean_service_requests(bronze_requests(spark, folder)))


def street_signals(spark: SparkSession, folder: str, now: dt.datetime) -> DataFrame:
    return _stored_or(spark, folder, STREET_SIGNALS, lambda: silver.street_signals(bronze_requests(spark, folder), now))


def signal_days(spark: SparkSession, folder: str, now: dt.datetime) -> DataFrame:
    """Rows whose latest ``signal_date`` is that of the street signals.

    Each request keeps its newest created version, so without a stored table
    the versions tell the day, and no shuffle is needed to find it.
    """
    return _stored_or(spark, folder, STREET_SIGNALS, lambda: silver.street_signal_versions(bronze_requests(spark, folder), now))


def alert_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose latest ``snapshot_date`` is that of the cleaned alerts: without a stored table, those before deduplication."""
    return _stored_or(
        spark, folder, TRANSIT_ALERTS, lambda: silver.transit_alert_rows(alerts_bronze(spark, folder), spark).where(F.col("alert_id").isNotNull())
    )


def alerts_bronze(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return feeds.flatten_alerts(raw(spark, folder, "alert_feeds"))


def transit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_or(spark, folder, TRANSIT_ALERTS, lambda: silver.clean_transit_alerts(alerts_bronze(spark, folder), spark))


def census_bronze(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return feeds.decode_census(raw(spark, folder, "acs_responses"))


def census_tracts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_or(spark, folder, TRACTS, lambda: silver.clean_census_tracts(census_bronze(spark, folder)))


def crosswalk_bronze(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return conform.conform_crosswalk(raw(spark, folder, "tract_crosswalk"))


def crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_or(spark, folder, CROSSWALK, lambda: silver.clean_tract_crosswalk(crosswalk_bronze(spark, folder)))


def nta(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_or(spark, folder, NTA, lambda: demographics.nta_demographics(census_tracts(spark, folder), crosswalk(spark, folder)))


def boroughs(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.borough_demographics(nta(spark, folder))


def news_items(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return feeds.parse_rss(raw(spark, folder, "news_feeds"))


def news_docs(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder, "news_feeds").select("doc_id", "feed", "fetched_at")


def kept_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return headlines.filter_headlines(news_items(spark, folder))


def scenarios(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return raw(spark, folder, "risk_scenarios")
