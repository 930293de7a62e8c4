"""Reference SQL (DuckDB dialect) for the bronze and silver tables.

Each constant reads the raw source tables by name and states what the
matching Spark builder returns; the tests run both and compare.  The CTE
fragments are shared by the reference SQL of the marts and reports.
"""

from __future__ import annotations


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def upper_strip(x: str) -> str:
    return f"upper({strip(x)})"


def clean_label(x: str) -> str:
    return f"nullif({upper_strip(x)}, '')"


def parse_ts(x: str) -> str:
    return rf"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?') THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) END"


def parse_long(x: str) -> str:
    return rf"CASE WHEN regexp_full_match({x}, '-?\d{{1,18}}') THEN try_cast({x} AS BIGINT) END"


def parse_double(x: str) -> str:
    return f"try_cast({x} AS DOUBLE)"


def stable_hash(x: str) -> str:
    return f"('0x' || substr(md5(CAST({x} AS VARCHAR)), 1, 15))::BIGINT"


BRONZE_311_COLUMNS = f"""
    unique_key, {parse_ts('created_date')} AS created_date, {parse_ts('closed_date')} AS closed_date,
    agency, agency_name, complaint_type, descriptor, location_type, incident_zip, incident_address, street_name,
    cross_street_1, cross_street_2, address_type, city, status, resolution_description,
    {parse_ts('resolution_action_updated_date')} AS resolution_action_updated_date, community_board,
    {parse_long('council_district')} AS council_district, bbl, borough,
    {parse_double('latitude')} AS latitude, {parse_double('longitude')} AS longitude, open_data_channel_type"""

BRONZE_CRIME_COLUMNS = f"""
    source_dataset, cmplnt_num, {parse_ts('cmplnt_fr_dt')} AS cmplnt_fr_dt, cmplnt_fr_tm,
    {parse_ts('cmplnt_to_dt')} AS cmplnt_to_dt, cmplnt_to_tm, {parse_long('addr_pct_cd')} AS addr_pct_cd,
    {parse_ts('rpt_dt')} AS rpt_dt, {parse_long('ky_cd')} AS ky_cd, ofns_desc, {parse_long('pd_cd')} AS pd_cd, pd_desc,
    crm_atpt_cptd_cd, law_cat_cd, boro_nm, loc_of_occur_desc, prem_typ_desc, juris_desc, parks_nm, hadevelopt,
    housing_psa, {parse_double('x_coord_cd')} AS x_coord_cd, {parse_double('y_coord_cd')} AS y_coord_cd,
    {parse_double('latitude')} AS latitude, {parse_double('longitude')} AS longitude, patrol_boro, station_name,
    transit_district"""

def moment(day: str, time: str) -> str:
    """A day with its time of day; midnight if the time is missing or invalid."""
    valid = rf"regexp_full_match({time}, '([01]\d|2[0-3])(:[0-5]\d){{2}}')"
    return f"(CAST({parse_ts(day)} AS DATE) + coalesce(CASE WHEN {valid} THEN try_cast({time} AS TIME) END, TIME '00:00:00'))"


def rank(*times: str) -> str:
    """A list that is larger for later times, the first of them counting most."""
    return "[" + ", ".join(f"coalesce(epoch_us({t}), -9e18::BIGINT)" for t in times) + "]"


# Cleaned label of the fact -> field of the complaint record.
CRIME_LABELS = {
    "offense_description": "ofns_desc", "internal_classification_description": "pd_desc", "attempt_completed": "crm_atpt_cptd_cd",
    "law_category": "law_cat_cd", "occurrence_location": "loc_of_occur_desc", "premise_type": "prem_typ_desc", "jurisdiction": "juris_desc",
    "park_name": "parks_nm", "housing_development": "hadevelopt", "housing_psa": "housing_psa", "patrol_borough": "patrol_boro",
    "station_name": "station_name", "transit_district": "transit_district",
}
CRIME_NUMBERS = {"precinct": "addr_pct_cd", "offense_code": "ky_cd", "internal_classification_code": "pd_cd"}
CRIME_PLACES = {"x_coord": "x_coord_cd", "y_coord": "y_coord_cd", "latitude": "latitude", "longitude": "longitude"}

# The newest located report of each complaint.
CRIME_FACT_CTE = f"""
reports AS (
  SELECT cmplnt_num AS complaint_id, source_dataset, fetched_at, {moment('cmplnt_fr_dt', 'cmplnt_fr_tm')} AS complaint_start_ts,
    {moment('cmplnt_to_dt', 'cmplnt_to_tm')} AS complaint_end_ts, {parse_ts('rpt_dt')} AS reported_ts, {clean_label('boro_nm')} AS borough,
    {", ".join(f"{clean_label(field)} AS {name}" for name, field in CRIME_LABELS.items())},
    {", ".join(f"{parse_long(field)} AS {name}" for name, field in CRIME_NUMBERS.items())},
    {", ".join(f"{parse_double(field)} AS {name}" for name, field in CRIME_PLACES.items())}
  FROM police_complaints),
newest_report AS (
  SELECT arg_max(r, {rank('r.reported_ts', 'r.complaint_start_ts', 'r.fetched_at')}) AS r FROM reports r
  WHERE r.latitude BETWEEN 40.45 AND 40.95 AND r.longitude BETWEEN -74.30 AND -73.65
    AND r.complaint_start_ts IS NOT NULL AND r.borough NOT IN ('(NULL)', 'NULL', 'N/A', 'UNKNOWN')
  GROUP BY r.complaint_id),
crime AS (
  SELECT r.*, true AS has_valid_nyc_coordinates, CAST(r.complaint_start_ts AS DATE) AS complaint_date,
    {", ".join(f"CAST(date_part('{part}', r.complaint_start_ts) AS BIGINT) AS complaint_{part}" for part in ("year", "month", "hour"))},
    CAST(1 + date_part('dow', r.complaint_start_ts) AS BIGINT) AS complaint_day_of_week
  FROM newest_report)"""

CRIME_COLUMNS = """complaint_id, source_dataset, complaint_start_ts, complaint_end_ts, reported_ts, precinct,
  offense_code, offense_description, internal_classification_code, internal_classification_description,
  attempt_completed, law_category, borough, occurrence_location, premise_type, jurisdiction, park_name,
  housing_development, housing_psa, x_coord, y_coord, latitude, longitude, patrol_borough, station_name,
  transit_district, complaint_date, complaint_year, complaint_month, complaint_day_of_week, complaint_hour,
  has_valid_nyc_coordinates"""

# CTE: 311 bronze rows with fetch time, and the deduplicated complaint fact.
COMPLAINT_FACT_CTE = f"""
sr_bronze AS (SELECT {BRONZE_311_COLUMNS}, fetched_at FROM service_requests),
complaints AS (
  SELECT unique_key, CAST(created_date AS DATE) AS complaint_created_date, created_date AS created_ts,
    closed_date AS closed_ts, {upper_strip('agency')} AS agency, {upper_strip('complaint_type')} AS complaint_type,
    coalesce({upper_strip('borough')}, 'UNKNOWN') AS borough, bbl, CAST(NULL AS VARCHAR) AS bin, latitude, longitude,
    incident_zip, incident_address, date_sub('hour', created_date, closed_date) AS resolution_hours
  FROM sr_bronze
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY created_date DESC NULLS LAST, fetched_at DESC NULLS LAST) = 1)"""


# Kinds of street signals in order of precedence: category, weight, pattern of the complaint type.
SIGNAL_KINDS = (
    ("noise", 1.35, "NOISE"),
    ("parking", 1.1, "^(ILLEGAL PARKING|BLOCKED DRIVEWAY|DERELICT VEHICLE)$"),
    ("lights_and_signals", 1.25, "STREET LIGHT|TRAFFIC SIGNAL"),
    ("grime", 1.0, "^(DIRTY CONDITION|UNSANITARY CONDITION|RODENT)$"),
    ("street_condition", 1.05, "STREET CONDITION|SIDEWALK"),
    ("public_space", 1.2, "HOMELESS"),
)


def signal_cte(now: str) -> str:
    """The newest version of each request that is a street signal; reads sr_bronze."""
    kinds = ", ".join(f"({i}, '{name}', {weight}::DOUBLE, '{pattern}')" for i, (name, weight, pattern) in enumerate(SIGNAL_KINDS))
    return f"""
kinds(precedence, signal_category, signal_weight, pattern) AS (VALUES {kinds}),
signals AS (
  SELECT unique_key, created_date::DATE AS signal_date, created_date AS created_ts, closed_date AS closed_ts, place AS borough, incident_zip,
    label AS complaint_type, ifnull({upper_strip('descriptor')}, '') AS descriptor, state AS status, signal_category, signal_weight, latitude, longitude,
    date_sub('hour', created_date, ifnull(closed_date, TIMESTAMP '{now}')) AS age_hours, state NOT IN ('CLOSED', 'CANCELLED') AS is_open
  FROM (SELECT *, ifnull({upper_strip('complaint_type')}, 'UNKNOWN') AS label, {upper_strip('borough')} AS place,
    ifnull({upper_strip('status')}, 'UNKNOWN') AS state FROM sr_bronze) JOIN kinds ON regexp_matches(label, pattern)
  WHERE created_date IS NOT NULL AND place NOT IN ('UNKNOWN', 'UNSPECIFIED', 'N/A', '(NULL)', 'NULL')
  QUALIFY 1 = row_number() OVER (PARTITION BY unique_key ORDER BY {rank('created_date', 'fetched_at')} DESC, precedence))"""


CENSUS_CTE = f"""
acs_rows AS (
  SELECT acs_year, county_fips, CAST(body AS JSON)::VARCHAR[][] AS m FROM acs_responses),
acs_tracts AS (
  SELECT acs_year, county_fips, m[1] AS header, unnest(m[2:]) AS r FROM acs_rows),
census_bronze AS (
  SELECT CAST(acs_year AS BIGINT) AS acs_year, '36' AS state_fips, county_fips,
    CASE county_fips WHEN '005' THEN 'Bronx' WHEN '047' THEN 'Brooklyn' WHEN '061' THEN 'Manhattan'
      WHEN '081' THEN 'Queens' WHEN '085' THEN 'Staten Island' END AS county_name,
    r[list_position(header, 'tract')] AS tract,
    '36' || county_fips || r[list_position(header, 'tract')] AS geoid,
    r[list_position(header, 'NAME')] AS name,
    {', '.join(f"try_cast(r[list_position(header, '{code}')] AS DOUBLE) AS {col}" for code, col in [
        ("B01003_001E", "total_population"), ("B19013_001E", "median_household_income"),
        ("B19013_001M", "median_household_income_moe"), ("B19301_001E", "per_capita_income"),
        ("B25064_001E", "median_gross_rent"), ("B17001_002E", "poverty_count"), ("B02001_002E", "white_alone"),
        ("B02001_003E", "black_alone"), ("B02001_005E", "asian_alone"), ("B03003_003E", "hispanic_or_latino"),
        ("B25003_002E", "owner_occupied_units"), ("B25003_003E", "renter_occupied_units"),
        ("B15003_001E", "education_pop_25_plus"), ("B15003_022E", "bachelors_degree"),
        ("B15003_023E", "masters_degree"), ("B15003_024E", "professional_degree"), ("B15003_025E", "doctorate_degree"),
    ])}
  FROM acs_tracts),
census AS (
  SELECT acs_year, state_fips, lpad(county_fips, 3, '0') AS county_fips, county_name, lpad(tract, 6, '0') AS tract,
    geoid AS tract_geoid, name, total_population,
    CASE WHEN median_household_income >= 0 THEN median_household_income END AS median_household_income,
    CASE WHEN median_household_income_moe >= 0 THEN median_household_income_moe END AS median_household_income_moe,
    CASE WHEN per_capita_income >= 0 THEN per_capita_income END AS per_capita_income,
    CASE WHEN median_gross_rent >= 0 THEN median_gross_rent END AS median_gross_rent,
    poverty_count, white_alone, black_alone, asian_alone, hispanic_or_latino, owner_occupied_units,
    renter_occupied_units, education_pop_25_plus, bachelors_degree, masters_degree, professional_degree,
    doctorate_degree
  FROM census_bronze)"""

CROSSWALK_CTE = """
crosswalk AS (
  SELECT geoid AS tract_geoid, lpad(countyfips, 3, '0') AS county_fips, borocode AS borough_code, boroname AS borough,
    boroct2020, lpad(ct2020, 6, '0') AS tract_2020, ctlabel AS tract_label, ntacode AS nta_code, ntatype AS nta_type,
    ntaname AS nta_name, ntaabbrev AS nta_abbrev, cdtacode AS cdta_code, cdtatype AS cdta_type, cdtaname AS cdta_name
  FROM tract_crosswalk)"""

CLEAN_CRIME_EVENTS_SQL = f"WITH {CRIME_FACT_CTE}\nSELECT {CRIME_COLUMNS} FROM crime"
CLEAN_SERVICE_REQUESTS_SQL = f"WITH {COMPLAINT_FACT_CTE}\nSELECT * FROM complaints"
CLEAN_CENSUS_TRACTS_SQL = f"WITH {CENSUS_CTE}\nSELECT * FROM census"
CLEAN_TRACT_CROSSWALK_SQL = f"WITH {CROSSWALK_CTE}\nSELECT * FROM crosswalk"
INGEST_CENSUS_TRACTS_SQL = f"WITH {CENSUS_CTE}\nSELECT * FROM census_bronze"
INGEST_TRACT_CROSSWALK_SQL = """SELECT geoid, countyfips, borocode, boroname, boroct2020, ct2020, ctlabel, ntacode,
  ntatype, ntaname, ntaabbrev, cdtacode, cdtatype, cdtaname FROM tract_crosswalk"""
