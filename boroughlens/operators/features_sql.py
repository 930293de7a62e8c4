"""Reference SQL (DuckDB dialect) for the feature tables, the street-signal
and crime-pressure scores, the scenario points and the bronze ingest tables,
at the default run parameters.

The trailing-history columns are stated as a range join over the daily
counts (the events of the previous N days, the day itself excluded), the
form the Spark window rewrite must equal.
"""

from __future__ import annotations

from boroughlens import params as P
from boroughlens.functions import lookups as L
from boroughlens.operators.marts_sql import NTA_CTE
from boroughlens.operators.silver_sql import (
    BRONZE_311_COLUMNS, BRONZE_CRIME_COLUMNS, COMPLAINT_FACT_CTE, CRIME_FACT_CTE, signal_cte, stable_hash,
)

NOW = P.NOW.isoformat(sep=" ")
SEVERITY = "CASE law_category WHEN 'FELONY' THEN 3 WHEN 'MISDEMEANOR' THEN 2 ELSE 1 END"

HOURLY_CTE = f"""
hourly AS (
  SELECT complaint_date AS feature_date, borough, complaint_hour AS hour, count(*) AS incident_count,
    CAST(sum({SEVERITY}) AS BIGINT) AS severity_score,
    count(*) FILTER (WHERE law_category = 'FELONY') AS felony_count,
    count(*) FILTER (WHERE law_category = 'MISDEMEANOR') AS misdemeanor_count,
    count(*) FILTER (WHERE law_category = 'VIOLATION') AS violation_count
  FROM crime WHERE complaint_hour IS NOT NULL GROUP BY ALL),
daily AS (
  SELECT complaint_date, borough, count(*) AS daily_incidents, CAST(sum({SEVERITY}) AS BIGINT) AS daily_severity_score
  FROM crime GROUP BY ALL),
grid AS (
  SELECT CAST(d AS DATE) AS feature_date, b.borough
  FROM (SELECT DISTINCT borough FROM crime) b,
       (SELECT min(complaint_date) AS lo, max(complaint_date) AS hi FROM crime) r,
       generate_series(r.lo, r.hi, INTERVAL 1 DAY) t(d)),
history AS (
  SELECT g.feature_date, g.borough,
    CAST(coalesce(sum(d.daily_incidents) FILTER (WHERE d.complaint_date >= g.feature_date - 7), 0) AS BIGINT) AS recent_7d_incidents,
    CAST(coalesce(sum(d.daily_incidents) FILTER (WHERE d.complaint_date >= g.feature_date - 14), 0) AS BIGINT) AS recent_14d_incidents,
    CAST(coalesce(sum(d.daily_incidents), 0) AS BIGINT) AS recent_30d_incidents,
    CAST(coalesce(sum(d.daily_severity_score) FILTER (WHERE d.complaint_date >= g.feature_date - 14), 0) AS BIGINT) AS recent_14d_severity_score
  FROM grid g LEFT JOIN daily d
    ON d.borough = g.borough AND d.complaint_date >= g.feature_date - 30 AND d.complaint_date <= g.feature_date - 1
  GROUP BY g.feature_date, g.borough)"""

FEATURES_CTE = f"""{CRIME_FACT_CTE}, {NTA_CTE}, {HOURLY_CTE},
feature_grid AS (
  SELECT h.feature_date, h.borough, CAST(hr AS BIGINT) AS hour
  FROM history h, range(0, 24) t(hr)
  WHERE h.feature_date >= (SELECT min(complaint_date) FROM crime) + 30),
features AS (
  SELECT g.feature_date, g.borough, g.hour,
    CAST(dayofweek(g.feature_date) + 1 AS BIGINT) AS day_of_week,
    CAST(month(g.feature_date) AS BIGINT) AS month,
    dayofweek(g.feature_date) IN (0, 6) AS is_weekend,
    CAST(coalesce(x.incident_count, 0) AS BIGINT) AS incident_count,
    CAST(coalesce(x.severity_score, 0) AS BIGINT) AS crime_pressure_score,
    CAST(coalesce(x.felony_count, 0) AS BIGINT) AS felony_count,
    CAST(coalesce(x.misdemeanor_count, 0) AS BIGINT) AS misdemeanor_count,
    CAST(coalesce(x.violation_count, 0) AS BIGINT) AS violation_count,
    x.felony_count / nullif(x.incident_count, 0)::DOUBLE AS felony_share,
    x.misdemeanor_count / nullif(x.incident_count, 0)::DOUBLE AS misdemeanor_share,
    h.recent_7d_incidents, h.recent_14d_incidents, h.recent_30d_incidents, h.recent_14d_severity_score,
    b.total_population, b.poverty_rate, b.renter_share, b.bachelors_or_higher_share,
    b.approx_median_household_income, b.approx_median_gross_rent
  FROM feature_grid g
  LEFT JOIN hourly x ON x.feature_date = g.feature_date AND x.borough = g.borough AND x.hour = g.hour
  LEFT JOIN history h ON h.feature_date = g.feature_date AND h.borough = g.borough
  LEFT JOIN boroughs b ON b.borough = g.borough)"""

HOURLY_SEVERITY_SQL = f"WITH {CRIME_FACT_CTE}, {HOURLY_CTE}\nSELECT * FROM hourly"
DAILY_SEVERITY_SQL = f"WITH {CRIME_FACT_CTE}, {HOURLY_CTE}\nSELECT * FROM daily"
ROLLING_CRIME_HISTORY_SQL = f"WITH {CRIME_FACT_CTE}, {HOURLY_CTE}\nSELECT * FROM history"
CRIME_RISK_FEATURES_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM features"
RISK_SPLIT_SQL = f"""WITH {FEATURES_CTE},
r AS (SELECT min(feature_date) AS lo, max(feature_date) AS hi FROM features)
SELECT feature_date, borough, hour,
  CASE WHEN (SELECT hi - lo FROM r) >= 60 THEN feature_date >= (SELECT hi FROM r) - 30
    ELSE {stable_hash("strftime(feature_date, '%Y-%m-%d') || '|' || borough || '|' || CAST(hour AS VARCHAR)")} % 5 = 0 END AS is_eval
FROM features"""
RISK_TRAINING_SUMMARY_SQL = f"""WITH {FEATURES_CTE}
SELECT 'crime_risk_rf_model' AS model_name, 'RANDOM_FOREST_REGRESSOR' AS model_type, TIMESTAMP '{NOW}' AS trained_at,
  count(*) AS training_rows, min(feature_date) AS training_start_date, max(feature_date) AS training_end_date
FROM features"""
RECENT_TOP_OFFENSES_SQL = f"""WITH {FEATURES_CTE},
latest AS (SELECT borough, max(feature_date) AS l FROM features GROUP BY borough),
counts AS (
  SELECT c.borough, c.offense_description, count(*) AS crime_count
  FROM crime c JOIN latest USING (borough)
  WHERE c.offense_description IS NOT NULL AND c.complaint_date BETWEEN latest.l - 13 AND latest.l
  GROUP BY ALL)
SELECT borough, offense_rank, offense_description, crime_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY crime_count DESC, offense_description) AS BIGINT) AS offense_rank
  FROM counts) WHERE offense_rank <= 3"""

RESOLUTION_CTE = f"""{COMPLAINT_FACT_CTE},
res AS (
  SELECT unique_key, complaint_created_date, CAST(month(created_ts) AS BIGINT) AS created_month,
    CAST(dayofweek(created_ts) + 1 AS BIGINT) AS created_day_of_week, borough, complaint_type, agency, resolution_hours
  FROM complaints WHERE resolution_hours >= 0 AND resolution_hours < 2160)"""
RESOLUTION_FEATURES_SQL = f"WITH {RESOLUTION_CTE}\nSELECT * FROM res"
RESOLUTION_SPLIT_SQL = f"""WITH {RESOLUTION_CTE}
SELECT unique_key, complaint_created_date >= DATE '{P.TODAY.isoformat()}' - 60 AS is_eval FROM res"""
RESOLUTION_PLACEHOLDER_SQL = f"""WITH {RESOLUTION_CTE}
SELECT unique_key, complaint_created_date, borough, complaint_type, agency, resolution_hours AS actual_resolution_hours,
  CAST(resolution_hours AS DOUBLE) AS predicted_resolution_hours FROM res"""
FASTEST_RESOLUTIONS_SQL = f"""WITH {RESOLUTION_CTE}
SELECT borough, complaint_type, avg(CAST(resolution_hours AS DOUBLE)) AS predicted_resolution_hours FROM res GROUP BY ALL
ORDER BY predicted_resolution_hours NULLS LAST, borough NULLS FIRST, complaint_type NULLS FIRST LIMIT 25"""

# Street signals and their scores.
SIGNALS = f"WITH {COMPLAINT_FACT_CTE}, {signal_cte(NOW)}"
STREET_SIGNALS_SQL = f"""{SIGNALS}
SELECT unique_key, signal_date, created_ts, closed_ts, borough, incident_zip, complaint_type, descriptor, status,
  signal_category, signal_weight, latitude, longitude, age_hours, is_open FROM signals"""
CATEGORY_CTE = f"""{COMPLAINT_FACT_CTE}, {signal_cte(NOW)},
d AS (SELECT max(signal_date) AS d FROM signals),
win AS (SELECT s.*, d.d FROM signals s, d WHERE s.signal_date >= d.d - 27),
cats AS (
  SELECT borough, signal_category,
    count(*) FILTER (WHERE signal_date = d) AS latest_count,
    count(*) FILTER (WHERE signal_date >= d - 6) AS count_7d,
    count(*) / 28.0::DOUBLE AS avg_daily_28d,
    count(*) FILTER (WHERE is_open) / count(*)::DOUBLE AS open_ratio,
    count(*) FILTER (WHERE signal_date = d) * max(signal_weight) AS weighted_latest_count,
    count(*) FILTER (WHERE signal_date = d) / (count(*) / 28.0::DOUBLE) AS spike_ratio,
    arg_max_null(complaint_type, struct_pack(a := signal_date, b := created_ts, c := unique_key)) AS latest_complaint_type,
    arg_max_null(descriptor, struct_pack(a := signal_date, b := created_ts, c := unique_key)) AS latest_descriptor,
    arg_max_null(incident_zip, struct_pack(a := signal_date, b := created_ts, c := unique_key)) AS latest_incident_zip
  FROM win GROUP BY borough, signal_category),
scored AS (
  SELECT *, CAST(least(50, round(1.8 * weighted_latest_count + least(18.0, 5 * spike_ratio) + 10 * open_ratio)) AS BIGINT) AS category_score
  FROM cats)"""
STREET_CATEGORY_SCORES_SQL = f"""WITH {CATEGORY_CTE}
SELECT borough, signal_category, latest_count, count_7d, avg_daily_28d, open_ratio, weighted_latest_count, spike_ratio,
  category_score, latest_complaint_type, latest_descriptor, latest_incident_zip FROM scored"""
CRIME_PRESSURE_SCORES_SQL = f"""WITH {CRIME_FACT_CTE},
c AS (SELECT max(complaint_date) AS c FROM crime),
g AS (
  SELECT borough, count(*) AS crime_count_90d,
    count(*) FILTER (WHERE complaint_hour IN (20, 21, 22, 23, 0, 1, 2, 3)) AS late_night_crime_count_90d,
    any_value(c.c) AS latest_crime_day
  FROM crime, c WHERE complaint_date >= c.c - 89 GROUP BY borough)
SELECT borough, crime_count_90d, late_night_crime_count_90d, latest_crime_day,
  CAST(round(28.0 * crime_count_90d / max(crime_count_90d) OVER ()) AS BIGINT) AS crime_pressure_score,
  CAST(round(10.0 * late_night_crime_count_90d / crime_count_90d) AS BIGINT) AS late_night_pressure_score
FROM g"""

# Bronze ingest tables at the default windows.
INGEST_SERVICE_REQUESTS_SQL = f"""SELECT * FROM (SELECT {BRONZE_311_COLUMNS} FROM service_requests)
WHERE created_date >= TIMESTAMP '{P.INGEST_START.isoformat()} 00:00:00' AND created_date < TIMESTAMP '{P.INGEST_END.isoformat()} 00:00:00'"""
INGEST_POLICE_COMPLAINTS_SQL = f"""SELECT * FROM (SELECT {BRONZE_CRIME_COLUMNS} FROM police_complaints WHERE source_dataset = 'historic')
WHERE cmplnt_fr_dt >= TIMESTAMP '{P.INGEST_START.isoformat()} 00:00:00' AND cmplnt_fr_dt < TIMESTAMP '{P.INGEST_END.isoformat()} 00:00:00'"""


def _map_case(col: str, mapping: dict, default) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v!r}" if isinstance(v, str) else f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    d = f"'{default}'" if isinstance(default, str) else str(default)
    return f"CASE {col} {whens} ELSE {d} END"


_FILLED = ", ".join(f"coalesce({c}, '{v}') AS {c}" for c, v in L.SCENARIO_DEFAULTS.items())
_SLUG = r"regexp_replace(lower(regexp_replace(location, '^\s+|\s+$', '', 'g')), '[ _]', '-', 'g')"
RESOLVED_CTE = f"""
filled AS (SELECT scenario_id, {_FILLED} FROM risk_scenarios),
resolved AS (
  SELECT scenario_id, {_map_case(_SLUG, L.location_map(), L.DEFAULT_LOCATION_BOROUGH)} AS borough,
    CAST({_map_case('time_range', L.TIME_RANGE_HOURS, L.DEFAULT_HOUR)} AS BIGINT) AS hour,
    location, time_range, activity, awareness, appearance, movement, environment, group_context, chaos
  FROM filled)"""
RESOLVE_SCENARIOS_SQL = f"WITH {RESOLVED_CTE}\nSELECT * FROM resolved"
_BEH = [
    ("activity_points", L.ACTIVITY_POINTS, "activity"), ("awareness_points", L.AWARENESS_POINTS, "awareness"),
    ("appearance_points", L.APPEARANCE_POINTS, "appearance"), ("environment_points", L.ENVIRONMENT_POINTS, "environment"),
    ("group_points", L.GROUP_POINTS, "group_context"), ("chaos_points", L.CHAOS_POINTS, "chaos"),
]
SCENARIO_BEHAVIOUR_POINTS_SQL = f"""WITH {RESOLVED_CTE},
p AS (SELECT scenario_id, {', '.join(f'CAST({_map_case(c, m, 0)} AS BIGINT) AS {n}' for n, m, c in _BEH)} FROM resolved)
SELECT *, CAST({' + '.join(n for n, _, _ in _BEH)} AS BIGINT) AS behaviour_points FROM p"""
_WITNESS = (
    f"{_map_case('environment', L.WITNESS_ENVIRONMENT, 0)} + {_map_case('movement', L.WITNESS_MOVEMENT, 0)} + "
    f"{_map_case('group_context', L.WITNESS_GROUP, 0)} + "
    f"CASE WHEN environment = 'crowded-chaos' AND group_context IN ({', '.join(repr(g) for g in L.CROWD_GROUPS)}) THEN {L.CROWD_POINTS} ELSE 0 END + "
    f"CASE WHEN environment = 'sketchy-quiet' AND group_context IN ({', '.join(repr(g) for g in L.SOLO_GROUPS)}) THEN {L.LONELY_POINTS} ELSE 0 END"
)
SCENARIO_COMFORT_POINTS_SQL = f"""WITH {RESOLVED_CTE},
p AS (SELECT scenario_id, CAST({_map_case('time_range', L.TIME_POINTS, 0)} AS BIGINT) AS time_points,
  CAST({_WITNESS} AS BIGINT) AS witness_points, CAST({_map_case('movement', L.ROUTE_POINTS, 0)} AS BIGINT) AS route_points
  FROM resolved)
SELECT scenario_id, time_points, witness_points, CAST(time_points + witness_points AS BIGINT) AS comfort_points, route_points FROM p"""

# 311 restatement at the default run: every version fetched before the run
# time whose created day lies in the restated range.
RESTATE_LATE_SERVICE_REQUESTS_SQL = f"""SELECT unique_key, created_date, closed_date, complaint_type, status, borough
FROM (SELECT {BRONZE_311_COLUMNS}, fetched_at FROM service_requests)
WHERE fetched_at < TIMESTAMP '{NOW}' AND created_date >= TIMESTAMP '2024-01-01 00:00:00'
  AND created_date < TIMESTAMP '2026-05-02 00:00:00'"""

STREET_ROLLUP_SQL = f"""WITH {CATEGORY_CTE}
SELECT borough, CAST(sum(latest_count) AS BIGINT) AS street_signal_count_24h,
  CAST(sum(count_7d) AS BIGINT) AS street_signal_count_7d,
  round(avg(spike_ratio) * 100) / 100 AS avg_spike_ratio, round(avg(open_ratio) * 100) / 100 AS open_ratio,
  CAST(least(45, round(sum(category_score))) AS BIGINT) AS street_signal_score,
  list(struct_pack(category := signal_category, latest_count := latest_count,
    spike_ratio := round(spike_ratio * 100) / 100, score := category_score, complaint_type := latest_complaint_type,
    descriptor := latest_descriptor, incident_zip := latest_incident_zip)
    ORDER BY category_score DESC, latest_count DESC, signal_category) AS signal_options
FROM scored GROUP BY borough"""

LATEST_FEATURE_ROWS_SQL = f"""WITH {FEATURES_CTE}, {RESOLVED_CTE},
req AS (SELECT DISTINCT borough, hour FROM resolved),
latest AS (SELECT borough, max(feature_date) AS latest_day FROM features GROUP BY borough)
SELECT r.borough, r.hour, l.latest_day, f.recent_7d_incidents, f.recent_14d_incidents, f.recent_30d_incidents,
  f.recent_14d_severity_score, f.total_population, f.poverty_rate
FROM req r JOIN latest l USING (borough)
JOIN features f ON f.borough = r.borough AND f.hour = r.hour AND f.feature_date = l.latest_day"""

STREET_ROLLUP_FLAT_SQL = f"""WITH {CATEGORY_CTE},
roll AS (SELECT borough, CAST(least(45, round(sum(category_score))) AS BIGINT) AS street_signal_score FROM scored GROUP BY borough)
SELECT s.borough,
  CAST(row_number() OVER (PARTITION BY s.borough ORDER BY category_score DESC, latest_count DESC, signal_category) AS BIGINT) AS option_rank,
  signal_category, latest_count, round(spike_ratio * 100) / 100 AS spike_ratio, category_score, r.street_signal_score
FROM scored s JOIN roll r USING (borough)"""
