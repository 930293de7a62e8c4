"""Silver layer: cleaned, located and deduplicated facts.

In every builder the row filters run before the deduplication, so a newer
version that fails a filter never hides an older one that passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X
from boroughlens.functions import lookups as L

# Borough text that means "unknown" in police data.
CRIME_BOROUGH_NULLS = ["", "(NULL)", "NULL", "N/A", "UNKNOWN"]
# Borough values that drop a 311 request from the street signals.
SIGNAL_BOROUGH_DROPS = ["UNKNOWN", "UNSPECIFIED", "N/A", "(NULL)", "NULL"]
# Bounding box of the city.
NYC_LAT = (40.45, 40.95)
NYC_LON = (-74.30, -73.65)
# Statuses that close a street signal.
CLOSED_STATUSES = ["CLOSED", "CANCELLED"]


def _start_ts(day_col: str, time_col: str):
    day = F.date_format(F.col(day_col), "yyyy-MM-dd")
    valid = F.col(time_col).rlike(X.TIME_OF_DAY_PATTERN)
    with_time = F.try_to_timestamp(F.concat(day, F.lit(" "), F.col(time_col)), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(F.col(day_col).isNotNull(), F.when(valid, with_time).otherwise(F.date_trunc("day", F.col(day_col))))


def clean_crime_events(bronze: DataFrame) -> DataFrame:
    """Crime event fact: one row per complaint with typed times, upper-cased text,
    calendar parts and a coordinate check.

    ``bronze`` is conformed police complaint rows plus ``fetched_at``.  Rows
    without a start time, a borough or in-city coordinates are dropped first;
    then per complaint the latest report wins, then the latest start, then the
    latest fetch.
    """
    borough = X.upper_strip("boro_nm")
    typed = bronze.select(
        F.col("cmplnt_num").alias("complaint_id"),
        "source_dataset",
        _start_ts("cmplnt_fr_dt", "cmplnt_fr_tm").alias("complaint_start_ts"),
        _start_ts("cmplnt_to_dt", "cmplnt_to_tm").alias("complaint_end_ts"),
        F.col("rpt_dt").alias("reported_ts"),
        F.col("addr_pct_cd").alias("precinct"),
        F.col("ky_cd").alias("offense_code"),
        X.clean_label("ofns_desc").alias("offense_description"),
        F.col("pd_cd").alias("internal_classification_code"),
        X.clean_label("pd_desc").alias("internal_classification_description"),
        X.clean_label("crm_atpt_cptd_cd").alias("attempt_completed"),
        X.clean_label("law_cat_cd").alias("law_category"),
        F.when(~borough.isin(CRIME_BOROUGH_NULLS), borough).alias("borough"),
        X.clean_label("loc_of_occur_desc").alias("occurrence_location"),
        X.clean_label("prem_typ_desc").alias("premise_type"),
        X.clean_label("juris_desc").alias("jurisdiction"),
        X.clean_label("parks_nm").alias("park_name"),
        X.clean_label("hadevelopt").alias("housing_development"),
        X.clean_label("housing_psa").alias("housing_psa"),
        F.col("x_coord_cd").alias("x_coord"),
        F.col("y_coord_cd").alias("y_coord"),
        "latitude",
        "longitude",
        X.clean_label("patrol_boro").alias("patrol_borough"),
        X.clean_label("station_name").alias("station_name"),
        X.clean_label("transit_district").alias("transit_district"),
        "fetched_at",
    )
    start = F.col("complaint_start_ts")
    located = typed.select(
        "*",
        F.to_date(start).alias("complaint_date"),
        F.year(start).cast("bigint").alias("complaint_year"),
        F.month(start).cast("bigint").alias("complaint_month"),
        F.dayofweek(start).cast("bigint").alias("complaint_day_of_week"),
        F.hour(start).cast("bigint").alias("complaint_hour"),
        F.coalesce(
            F.col("latitude").between(*NYC_LAT) & F.col("longitude").between(*NYC_LON), F.lit(False)
        ).alias("has_valid_nyc_coordinates"),
    ).where(start.isNotNull() & F.col("borough").isNotNull() & F.col("has_valid_nyc_coordinates"))
    latest = X.latest_per_key(
        located,
        ["complaint_id"],
        [F.col("reported_ts").desc_nulls_last(), start.desc_nulls_last(), F.col("fetched_at").desc_nulls_last()],
    )
    return latest.drop("fetched_at")


def clean_service_requests(bronze: DataFrame) -> DataFrame:
    """Complaint fact: one row per 311 request, its newest version.

    The newest version has the latest created time (NULL counts as oldest),
    ties broken by the latest fetch.  No request is dropped otherwise.
    """
    newest = X.latest_per_key(
        bronze,
        ["unique_key"],
        [F.col("created_date").desc_nulls_last(), F.col("fetched_at").desc_nulls_last()],
    )
    return newest.select(
        "unique_key",
        F.to_date("created_date").alias("complaint_created_date"),
        F.col("created_date").alias("created_ts"),
        F.col("closed_date").alias("closed_ts"),
        X.upper_strip("agency").alias("agency"),
        X.upper_strip("complaint_type").alias("complaint_type"),
        F.coalesce(X.upper_strip("borough"), F.lit("UNKNOWN")).alias("borough"),
        "bbl",
        F.lit(None).cast("string").alias("bin"),
        "latitude",
        "longitude",
        "incident_zip",
        "incident_address",
        X.whole_hours_between("created_date", "closed_date").alias("resolution_hours"),
    )


def signal_category(type_col):
    """Street-signal category and weight of an upper-cased complaint type."""
    cat = None
    weight = None
    for name, w, rule, terms in L.SIGNAL_RULES:
        cond = None
        for t in terms:
            c = type_col.contains(t) if rule == "contains" else (type_col == t)
            cond = c if cond is None else (cond | c)
        cat = F.when(cond, F.lit(name)) if cat is None else cat.when(cond, F.lit(name))
        weight = F.when(cond, F.lit(w)) if weight is None else weight.when(cond, F.lit(w))
    return cat, weight


def street_signal_versions(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Signal rows of every version that has a created time, a category and a
    known borough (versions not yet collapsed; ``fetched_at`` kept)."""
    ctype = F.coalesce(X.upper_strip("complaint_type"), F.lit("UNKNOWN"))
    cat, weight = signal_category(ctype)
    borough = F.coalesce(X.upper_strip("borough"), F.lit("UNKNOWN"))
    status = F.coalesce(X.upper_strip("status"), F.lit("UNKNOWN"))
    rows = bronze.where(F.col("created_date").isNotNull()).select(
        "unique_key",
        F.to_date("created_date").alias("signal_date"),
        F.col("created_date").alias("created_ts"),
        F.col("closed_date").alias("closed_ts"),
        borough.alias("borough"),
        "incident_zip",
        ctype.alias("complaint_type"),
        F.coalesce(X.upper_strip("descriptor"), F.lit("")).alias("descriptor"),
        status.alias("status"),
        cat.alias("signal_category"),
        weight.alias("signal_weight"),
        "latitude",
        "longitude",
        X.whole_hours_between(
            F.col("created_date"), F.coalesce(F.col("closed_date"), X.utc(now))
        ).alias("age_hours"),
        (~status.isin(CLOSED_STATUSES)).alias("is_open"),
        "fetched_at",
    ).where(F.col("signal_category").isNotNull() & ~F.col("borough").isin(SIGNAL_BOROUGH_DROPS))
    return rows


def signal_order() -> list:
    """Newest version first: latest created time, then latest fetch."""
    return [F.col("created_ts").desc_nulls_last(), F.col("fetched_at").desc_nulls_last()]


def street_signals(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Classify 311 requests into six street-signal categories; one row per request.

    ``bronze`` is conformed 311 rows plus ``fetched_at``.  Rows need a created
    time, a category and a known borough; then the newest version per request
    wins.  ``age_hours`` runs to the closing time or, if open, to ``now``.
    """
    newest = X.latest_per_key(street_signal_versions(bronze, now), ["unique_key"], signal_order())
    return newest.drop("fetched_at")


def transit_alert_rows(bronze: DataFrame, spark: SparkSession) -> DataFrame:
    """Alert rows expanded per route and hinted borough, weighted, before the
    per-key deduplication (whose key includes the snapshot day, so these rows
    cover exactly the days of the cleaned table)."""
    typed = bronze.where(F.col("alert_id").isNotNull()).select(
        "*",
        F.to_date("snapshot_ts").alias("snapshot_date"),
        F.when(X.strip("alert_type") == "", F.lit("Service Alert")).otherwise(X.strip("alert_type")).alias("_type"),
        F.explode(F.split(F.coalesce(F.col("route_ids"), F.lit("")), ",")).alias("_part"),
    )
    part = X.strip("_part")
    route = F.when((F.col("mode") == "subway") & part.rlike(r"^[0-9]+X$"), F.regexp_replace(part, "X$", "")).otherwise(part)
    routes = typed.select("*", route.alias("route_id")).where(F.col("route_id") != "")
    key = F.when(F.col("mode") == "bus", F.regexp_extract(F.upper("route_id"), r"^([A-Z]+)", 1)).otherwise(F.col("route_id"))
    lookup = F.broadcast(L.route_borough_table(spark))  # fixed 66 rows
    hinted = (
        routes.select("*", key.alias("route_key"))
        .join(lookup.withColumnRenamed("borough", "_hint"), ["mode", "route_key"], "left")
        .select("*", F.coalesce("_hint", F.lit("NYC")).alias("borough_hint"))
    )
    t = F.lower("_type")
    h = F.lower("header_text")
    weight = (
        F.when(t.contains("delay"), 8)
        .when(t.contains("planned"), 3)
        .when(t.contains("service change"), 6)
        .when(h.contains("suspended") | h.contains("no train") | h.contains("no bus"), 10)
        .otherwise(5)
    )
    return hinted.select(
        "snapshot_ts", "snapshot_date", "feed_timestamp", "mode", "alert_id",
        F.col("_type").alias("alert_type"), "header_text", "route_ids", "route_id", "borough_hint",
        weight.cast("bigint").alias("alert_weight"),
        "active_start_ts", "active_end_ts", "created_at_ts", "updated_at_ts", "informed_entity_count",
    )


def clean_transit_alerts(bronze: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per snapshot day, mode, alert, route and hinted borough.

    Subway routes fan out to every borough they serve; bus routes map by their
    leading letters; anything unmatched is hinted ``NYC``.  Per key the newest
    update wins (NULL last), then the newest snapshot.
    """
    out = transit_alert_rows(bronze, spark)
    return X.latest_per_key(
        out,
        ["snapshot_date", "mode", "alert_id", "route_id", "borough_hint"],
        [
            F.col("updated_at_ts").desc_nulls_last(), F.col("snapshot_ts").desc_nulls_last(),
            F.col("active_start_ts").desc_nulls_last(), F.col("active_end_ts").desc_nulls_last(),
        ],
    )


MONEY_COLUMNS = ["median_household_income", "median_household_income_moe", "per_capita_income", "median_gross_rent"]


def clean_census_tracts(bronze: DataFrame) -> DataFrame:
    """Pad codes and turn negative money sentinels into NULL; one row per tract row."""
    cols = []
    for c in bronze.columns:
        if c == "county_fips":
            cols.append(F.lpad("county_fips", 3, "0").alias(c))
        elif c == "tract":
            cols.append(F.lpad("tract", 6, "0").alias(c))
        elif c == "geoid":
            cols.append(F.col("geoid").alias("tract_geoid"))
        elif c in MONEY_COLUMNS:
            cols.append(F.when(F.col(c) >= 0, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return bronze.select(*cols)


def clean_tract_crosswalk(bronze: DataFrame) -> DataFrame:
    """Rename and pad the crosswalk; borough names stay exactly as given."""
    return bronze.select(
        F.col("geoid").alias("tract_geoid"),
        F.lpad("countyfips", 3, "0").alias("county_fips"),
        F.col("borocode").alias("borough_code"),
        F.col("boroname").alias("borough"),
        "boroct2020",
        F.lpad("ct2020", 6, "0").alias("tract_2020"),
        F.col("ctlabel").alias("tract_label"),
        F.col("ntacode").alias("nta_code"),
        F.col("ntatype").alias("nta_type"),
        F.col("ntaname").alias("nta_name"),
        F.col("ntaabbrev").alias("nta_abbrev"),
        F.col("cdtacode").alias("cdta_code"),
        F.col("cdtatype").alias("cdta_type"),
        F.col("cdtaname").alias("cdta_name"),
    )


def transit_alert_weights(alerts: DataFrame) -> DataFrame:
    """Per snapshot day, mode and alert weight: distinct alerts, routes and
    rows of the cleaned alert table (a compact view of the weighting)."""
    return alerts.groupBy("snapshot_date", "mode", "alert_weight").agg(
        F.countDistinct("alert_id").alias("alert_count"),
        F.countDistinct("route_id").alias("route_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
