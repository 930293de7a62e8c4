"""Hand-worked edge cases for the cleaning, scoring and feature operators.

Inputs are small invented rows built here, in the all-text form the source
API sends.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boroughlens.operators import avoidability, crime, features, scenarios, silver
from boroughlens.sources import conform, feeds

SR_COLS = [c for c, _ in conform.SERVICE_REQUEST_COLUMNS] + ["fetched_at"]
PC_COLS = [c for c, _ in conform.POLICE_COMPLAINT_COLUMNS] + ["fetched_at"]
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def raw_requests(spark, rows):
    schema = ", ".join(f"{c} string" for c in SR_COLS[:-1]) + ", fetched_at timestamp"
    full = [tuple(r.get(c) for c in SR_COLS[:-1]) + (r.get("fetched_at", T0),) for r in rows]
    return spark.createDataFrame(full, schema)


def raw_crime(spark, rows):
    schema = ", ".join(f"{c} string" for c in PC_COLS[:-1]) + ", fetched_at timestamp"
    base = {"source_dataset": "historic", "rpt_dt": "2024-03-01T00:00:00.000", "boro_nm": "BROOKLYN",
            "latitude": "40.7", "longitude": "-73.9", "cmplnt_fr_dt": "2024-03-01T00:00:00.000"}
    full = [tuple({**base, **r}.get(c) for c in PC_COLS[:-1]) + (r.get("fetched_at", T0),) for r in rows]
    return spark.createDataFrame(full, schema)


def crime_fact(spark, rows):
    return silver.clean_crime_events(conform.conform_police_complaints(raw_crime(spark, rows), keep=("fetched_at",)))


def test_bad_time_becomes_midnight(spark):
    rows = crime_fact(spark, [
        {"cmplnt_num": "1", "cmplnt_fr_tm": "(null)"},
        {"cmplnt_num": "2", "cmplnt_fr_tm": "24:00:00"},
        {"cmplnt_num": "3", "cmplnt_fr_tm": "07:08:09"},
    ]).orderBy("complaint_id").collect()
    assert [r.complaint_start_ts for r in rows] == [
        dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 7, 8, 9)
    ]
    assert rows[2].complaint_hour == 7 and rows[0].complaint_day_of_week == 6  # a Friday


def test_latitude_bounds_and_null(spark):
    rows = crime_fact(spark, [
        {"cmplnt_num": "a", "latitude": "40.45"},
        {"cmplnt_num": "b", "latitude": "40.449"},
        {"cmplnt_num": "c", "latitude": None},
    ])
    assert [r.complaint_id for r in rows.collect()] == ["a"]


def test_newer_report_with_bad_coordinates_loses(spark):
    rows = crime_fact(spark, [
        {"cmplnt_num": "9", "rpt_dt": "2024-03-02T00:00:00.000", "latitude": "0", "longitude": "0", "law_cat_cd": "FELONY"},
        {"cmplnt_num": "9", "rpt_dt": "2024-03-01T00:00:00.000", "law_cat_cd": " misdemeanor "},
    ]).collect()
    assert len(rows) == 1 and rows[0].law_category == "MISDEMEANOR"


def test_null_borough_tokens(spark):
    rows = crime_fact(spark, [{"cmplnt_num": str(i), "boro_nm": b, "ofns_desc": "(null)"}
                              for i, b in enumerate(["(null)", "", "UNKNOWN", " n/a ", None, " queens\t"])]).collect()
    assert [(r.borough, r.offense_description) for r in rows] == [("QUEENS", "(NULL)")]


def test_resolution_hours_truncate(spark):
    fact = silver.clean_service_requests(conform.conform_service_requests(raw_requests(spark, [
        {"unique_key": "1", "created_date": "2024-01-01T00:59:00.000", "closed_date": "2024-01-01T01:01:00.000"},
        {"unique_key": "2", "created_date": "2024-01-01T03:30:00.000", "closed_date": "2024-01-01T01:00:00.000"},
        {"unique_key": "3", "created_date": "not a date", "closed_date": "2024-01-01T01:00:00.000", "borough": None},
    ]), keep=("fetched_at",)))
    got = {r.unique_key: (r.resolution_hours, r.borough) for r in fact.collect()}
    assert got == {"1": (0, "UNKNOWN"), "2": (-2, "UNKNOWN"), "3": (None, "UNKNOWN")}


def test_newest_311_version_wins_and_null_created_is_oldest(spark):
    fact = silver.clean_service_requests(conform.conform_service_requests(raw_requests(spark, [
        {"unique_key": "7", "created_date": None, "status": "x", "fetched_at": dt.datetime(2024, 5, 1)},
        {"unique_key": "7", "created_date": "2024-01-01T00:00:00.000", "agency": " nypd", "fetched_at": dt.datetime(2024, 1, 2)},
        {"unique_key": "7", "created_date": "2024-01-01T00:00:00.000", "agency": "dot ", "fetched_at": dt.datetime(2024, 1, 3)},
    ]), keep=("fetched_at",))).collect()
    assert len(fact) == 1 and fact[0].agency == "DOT"


def test_noise_signal_with_null_status_is_open(spark):
    now = dt.datetime(2024, 1, 2, 0, 0)
    sig = silver.street_signals(conform.conform_service_requests(raw_requests(spark, [
        {"unique_key": "1", "created_date": "2024-01-01T10:00:00.000", "complaint_type": "Noise - Street/Sidewalk",
         "borough": "brooklyn", "status": None},
        {"unique_key": "2", "created_date": "2024-01-01T10:00:00.000", "complaint_type": "HEAT/HOT WATER", "borough": "BRONX"},
        {"unique_key": "3", "created_date": "2024-01-01T10:00:00.000", "complaint_type": "Rodent", "borough": "Unspecified"},
    ]), keep=("fetched_at",)), now).collect()
    assert len(sig) == 1
    s = sig[0]
    assert (s.signal_category, s.signal_weight, s.is_open, s.status, s.age_hours) == ("noise", 1.35, True, "UNKNOWN", 14)


def test_sentinel_income_is_dropped_from_weighted_mean(spark):
    from boroughlens.operators import demographics

    cols = ["acs_year", "state_fips", "county_fips", "county_name", "tract", "tract_geoid", "name"] + [c for _, c in __import__("boroughlens.functions.lookups", fromlist=["x"]).ACS_VARIABLES]
    base = {c: None for c in cols}
    t1 = {**base, "acs_year": 2023, "tract_geoid": "1", "total_population": 100.0, "median_household_income": 50000.0}
    t2 = {**base, "acs_year": 2023, "tract_geoid": "2", "total_population": 100.0, "median_household_income": -666666666.0}
    schema = "acs_year bigint, " + ", ".join(f"{c} string" for c in cols[1:7]) + ", " + ", ".join(f"{c} double" for c in cols[7:])
    census = silver.clean_census_tracts(
        spark.createDataFrame([tuple(t[c] for c in cols) for t in (t1, t2)], schema).withColumnRenamed("tract_geoid", "geoid")
    )
    xw = spark.createDataFrame([("1", "N1", "n", "Bronx"), ("2", "N1", "n", "Bronx")], "tract_geoid string, nta_code string, nta_name string, borough string")
    nta = demographics.nta_demographics(census, xw).first()
    assert nta.approx_median_household_income == 25000.0 and nta.tract_count == 2


ALERT_JSON = (  # made-up feed payload for the test
    '{"header": {"timestamp": "1704067200"}, "entity": [{"id": "e1", "alert": {'
    '"informed_entity": [{"route_id": "B"}, {"route_id": "A"}, {"route_id": "A"}, {"route_id": ""}],'
    '"header_text": {"translation": [{"text": "<b>x</b>", "language": "en-html"}, {"text": "  Trains &amp; buses suspended  ", "language": "en"}]},'
    '"transit_realtime.mercury_alert": {"alert_type": "Planned Work", "created_at": "", "updated_at": "1704067300"}}}]}'
)


def test_alert_without_period_flattens_to_one_row(spark):
    df = spark.createDataFrame([(1, "subway", dt.datetime(2024, 1, 1, 1), ALERT_JSON)], "feed_id bigint, mode string, snapshot_ts timestamp, payload string")
    rows = feeds.flatten_alerts(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.route_ids, r.informed_entity_count, r.header_text, r.active_start_ts, r.created_at_ts) == ("A,B", 4, "Trains & buses suspended", None, None)
    assert r.feed_timestamp == dt.datetime(2024, 1, 1) and r.updated_at_ts == dt.datetime(2024, 1, 1, 0, 1, 40)
    clean = silver.clean_transit_alerts(feeds.flatten_alerts(df), spark).collect()
    # Planned work weighs 3 even though the header says suspended.
    assert {c.alert_weight for c in clean} == {3}


def test_route_borough_hints(spark):
    rows = [
        ("subway", "6X"), ("subway", "FX"), ("bus", "Bx12"), ("bus", "BXM1"), ("bus", " "), ("subway", "6x"),
    ]
    bronze = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), None, m, f"a{i}", "Delays", "h", r, "", None, None, None, None, 1) for i, (m, r) in enumerate(rows)],
        "snapshot_ts timestamp, feed_timestamp timestamp, mode string, alert_id string, alert_type string, header_text string, "
        "route_ids string, agency_ids string, active_start_ts timestamp, active_end_ts timestamp, created_at_ts timestamp, "
        "updated_at_ts timestamp, informed_entity_count bigint",
    )
    got = sorted((r.alert_id, r.route_id, r.borough_hint) for r in silver.clean_transit_alerts(bronze, spark).collect())
    assert got == [
        ("a0", "6", "BRONX"), ("a0", "6", "MANHATTAN"), ("a1", "FX", "NYC"), ("a2", "Bx12", "BRONX"),
        ("a3", "BXM1", "NYC"), ("a5", "6x", "NYC"),
    ]


def test_route_table_has_66_rows(spark):
    from boroughlens.functions.lookups import route_borough_table

    t = route_borough_table(spark)
    assert t.count() == 66 and t.where("mode = 'subway'").count() == 58
    assert t.select("mode", "route_key", "borough").distinct().count() == 66


def test_street_category_score_example(spark):
    d = dt.date(2024, 2, 28)
    rows = []
    for i in range(28):
        day = d if i < 2 else d - dt.timedelta(days=1 + i % 27)
        rows.append((str(i), day, dt.datetime.combine(day, dt.time(12)), "QUEENS", "noise", 1.35, i < 7, "NOISE", "", "11101"))
    sig = spark.createDataFrame(rows, "unique_key string, signal_date date, created_ts timestamp, borough string, signal_category string, "
                                      "signal_weight double, is_open boolean, complaint_type string, descriptor string, incident_zip string")
    r = avoidability.street_category_scores(sig).first()
    assert r.spike_ratio == 2.0 and r.latest_count == 2 and r.category_score == 17


def _scores(spark, raws):
    street = spark.createDataFrame(
        [(b, 0, 0, 0.0, 0.0, r, []) for b, r in raws],
        "borough string, street_signal_count_24h bigint, street_signal_count_7d bigint, avg_spike_ratio double, open_ratio double, "
        "street_signal_score bigint, signal_options array<struct<category:string,latest_count:bigint,spike_ratio:double,score:bigint,"
        "complaint_type:string,descriptor:string,incident_zip:string>>",
    )
    crime = spark.createDataFrame([], "borough string, crime_count_90d bigint, late_night_crime_count_90d bigint, latest_crime_day date, "
                                      "crime_pressure_score bigint, late_night_pressure_score bigint")
    transit = spark.createDataFrame([], "borough string, latest_mta_day date, transit_alert_count bigint, subway_alert_count bigint, "
                                        "bus_alert_count bigint, affected_route_count bigint, transit_chaos_score bigint")
    return {r.borough: r.avoidability_score for r in avoidability.avoidability_scores(street, crime, transit, F.lit(dt.date(2024, 1, 1))).collect()}


def test_rescale_to_38_96(spark):
    assert _scores(spark, [("A", 10), ("B", 20), ("C", 30)]) == {"A": 38, "B": 67, "C": 96}


def test_equal_raw_scores_fall_back_to_hash(spark):
    got = _scores(spark, [("BRONX", 5), ("QUEENS", 5)])
    assert all(58 <= v <= 66 for v in got.values())


def _fact_days(spark, days):
    return spark.createDataFrame(
        [(str(i), d, "QUEENS", "FELONY", 12) for i, d in enumerate(days)],
        "complaint_id string, complaint_date date, borough string, law_category string, complaint_hour bigint",
    )


def test_history_excludes_the_day_itself(spark):
    d = dt.date(2024, 1, 10)
    fact = _fact_days(spark, [d, d + dt.timedelta(days=20)])
    hist = {r.feature_date: r.recent_7d_incidents for r in features.rolling_crime_history(features.daily_severity(fact)).collect()}
    assert hist[d] == 0
    assert all(hist[d + dt.timedelta(days=k)] == 1 for k in range(1, 8))
    assert hist[d + dt.timedelta(days=8)] == 0


def test_warm_up_drops_first_30_days(spark):
    boroughs = spark.createDataFrame([], "borough string, total_population double, poverty_rate double, renter_share double, "
                                         "bachelors_or_higher_share double, approx_median_household_income double, approx_median_gross_rent double")
    d0 = dt.date(2024, 1, 1)
    f30 = features.crime_risk_features(_fact_days(spark, [d0, d0 + dt.timedelta(days=29)]), boroughs)
    f31 = features.crime_risk_features(_fact_days(spark, [d0, d0 + dt.timedelta(days=30)]), boroughs)
    assert f30.count() == 0 and f31.count() == 24


def test_resolution_hour_bounds(spark):
    fact = spark.createDataFrame(
        [(str(h), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), "B", "T", "A", h) for h in (-1, 0, 2159, 2160)],
        "unique_key string, complaint_created_date date, created_ts timestamp, borough string, complaint_type string, agency string, resolution_hours bigint",
    )
    assert sorted(r.resolution_hours for r in features.resolution_features(fact).collect()) == [0, 2159]


def test_calibration_bounds(spark):
    b = scenarios.calibration_bounds(spark).first()
    assert (b.swing_min, b.swing_max, b.raw_min, b.raw_max) == (-67, 103, -64, 159)


def test_calibration_bounds_equal_brute_force():
    from itertools import product

    from boroughlens.functions import lookups as L

    def witness(env, mov, grp):
        w = L.WITNESS_ENVIRONMENT.get(env, 0) + L.WITNESS_MOVEMENT.get(mov, 0) + L.WITNESS_GROUP.get(grp, 0)
        w += L.CROWD_POINTS if env == "crowded-chaos" and grp in L.CROWD_GROUPS else 0
        w += L.LONELY_POINTS if env == "sketchy-quiet" and grp in L.SOLO_GROUPS else 0
        return w

    lo, hi = 10**9, -10**9
    for a, aw, ap, e, g, c, m, t in product(L.ACTIVITY_POINTS, L.AWARENESS_POINTS, L.APPEARANCE_POINTS, L.ENVIRONMENT_POINTS,
                                            L.GROUP_POINTS, L.CHAOS_POINTS, L.ROUTE_POINTS, L.TIME_POINTS):
        v = (L.ACTIVITY_POINTS[a] + L.AWARENESS_POINTS[aw] + L.APPEARANCE_POINTS[ap] + L.ENVIRONMENT_POINTS[e]
             + L.GROUP_POINTS[g] + L.CHAOS_POINTS[c] + L.TIME_POINTS[t] + witness(e, m, g))
        lo, hi = min(lo, v), max(hi, v)
    assert (lo, hi) == (-67, 103)


def test_default_scenario_worked_example(spark):
    sc = spark.createDataFrame([(1,) + (None,) * 9], "scenario_id bigint, " + ", ".join(f"{c} string" for c in scenarios.CHOICES))
    resolved = scenarios.resolve_scenarios(sc)
    r = resolved.first()
    assert (r.borough, r.hour) == ("MANHATTAN", 23)
    preds = spark.createDataFrame([("MANHATTAN", 23, 6.0)], "borough string, hour bigint, predicted_crime_pressure_score double")
    recent = spark.createDataFrame([("MANHATTAN", 23, 4000)], "borough string, hour bigint, recent_14d_incidents bigint")
    pts = scenarios.scenario_points(resolved, preds, recent)
    p = pts.first()
    assert (p.baseline_points, p.area_points, p.route_points, p.behaviour_points, p.comfort_points, p.raw_points) == (20, 11, 2, -12, -9, 12)
    s = scenarios.risk_scores(pts, scenarios.calibration_bounds(spark)).first()
    assert (s.risk_score, s.risk_band) == (34, "LOW")


def test_location_slugs(spark):
    sc = spark.createDataFrame(
        [(i, loc) + (None,) * 8 for i, loc in enumerate([" Long Island City ", "long_island_city", "Hoboken", "", "MOTT-HAVEN"])],
        "scenario_id bigint, " + ", ".join(f"{c} string" for c in scenarios.CHOICES),
    )
    got = [r.borough for r in scenarios.resolve_scenarios(sc).orderBy("scenario_id").collect()]
    assert got == ["QUEENS", "QUEENS", "MANHATTAN", "MANHATTAN", "BRONX"]


@pytest.mark.parametrize("text,expected", [
    ("Wed, 10 Jan 2024 05:10:47 +0000", dt.datetime(2024, 1, 10, 5, 10, 47)),
    ("Thu, 11 Jan 2024 04:41:22 GMT", dt.datetime(2024, 1, 11, 4, 41, 22)),
    ("11 Jan 2024 04:41 -0500", dt.datetime(2024, 1, 11, 9, 41, 0)),
    ("Mon, 8 Jan 2024 19:52:51 EST", dt.datetime(2024, 1, 9, 0, 52, 51)),
    ("yesterday", None),
    (None, None),
])
def test_rfc2822_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(feeds.parse_rfc2822("t").alias("v")).first().v
    assert got == expected


def test_latest_window_of_an_empty_fact_is_null(spark):
    from boroughlens.operators import crime

    rows = _fact_days(spark, [dt.date(2026, 1, 1)]).limit(0)
    assert list(crime.latest_window(rows, dt.date(2026, 5, 2)).first()) == [None, None, None]


@pytest.mark.parametrize("rows, expected", [
    ([("BRONX", "FELONY"), ("BRONX", None), ("QUEENS", "FELONY"), (None, "FELONY")], [("borough", "BRONX", 2), ("borough", "QUEENS", 1)]),
    ([(None, "FELONY"), (None, " FELONY"), (None, " "), (None, None)], [("law_category", "FELONY", 2)]),
    ([(None, ""), (None, None)], [("all", "All events", 2)]),
    ([], []),
])
def test_filing_mix_falls_back_by_kind(spark, rows, expected):
    got = crime.filing_mix(spark.createDataFrame(rows, "borough string, law_category string")).collect()
    assert [(r.slice_kind, r.slice_name, r.crimes) for r in got] == expected
    assert not got or sum(r.share for r in got) == pytest.approx(1)
