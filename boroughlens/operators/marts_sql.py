"""Reference SQL (DuckDB dialect) for the 311 and crime marts, the dashboard
reports and the demographic tables, at the default run parameters."""

from __future__ import annotations

from boroughlens import params as P
from boroughlens.operators.silver_sql import (
    BRONZE_311_COLUMNS, CENSUS_CTE, COMPLAINT_FACT_CTE, CRIME_FACT_CTE, CROSSWALK_CTE, stable_hash, strip,
)

WS, WE = P.WINDOW_START.isoformat(), P.WINDOW_END.isoformat()
IN_WINDOW = f"complaint_date BETWEEN DATE '{WS}' AND DATE '{WE}'"

CRIME = f"WITH {CRIME_FACT_CTE}"
COMPLAINTS = f"WITH {COMPLAINT_FACT_CTE}"

NTA_CTE = f"""{CENSUS_CTE},
{CROSSWALK_CTE},
tracts AS (
  SELECT c.*, x.nta_code, x.nta_name, x.borough FROM census c JOIN crosswalk x ON c.tract_geoid = x.tract_geoid),
nta_sums AS (
  SELECT nta_code, min(nta_name) AS nta_name, min(borough) AS borough, max(acs_year) AS acs_year,
    count(DISTINCT tract_geoid) AS tract_count,
    sum(total_population) AS total_population, sum(poverty_count) AS poverty_count, sum(white_alone) AS white_alone,
    sum(black_alone) AS black_alone, sum(asian_alone) AS asian_alone, sum(hispanic_or_latino) AS hispanic_or_latino,
    sum(owner_occupied_units) AS owner_occupied_units, sum(renter_occupied_units) AS renter_occupied_units,
    sum(education_pop_25_plus) AS education_pop_25_plus,
    sum(bachelors_degree + masters_degree + professional_degree + doctorate_degree) AS bachelors_or_higher_count,
    sum(median_household_income * nullif(total_population, 0)) AS w_inc,
    sum(per_capita_income * nullif(total_population, 0)) AS w_pci,
    sum(median_gross_rent * nullif(total_population, 0)) AS w_rent,
    sum(nullif(total_population, 0)) AS w
  FROM tracts GROUP BY nta_code),
nta AS (
  SELECT nta_code, nta_name, borough, acs_year, tract_count, total_population, poverty_count, white_alone,
    black_alone, asian_alone, hispanic_or_latino, owner_occupied_units, renter_occupied_units, education_pop_25_plus,
    bachelors_or_higher_count,
    w_inc / nullif(w, 0) AS approx_median_household_income,
    w_pci / nullif(w, 0) AS approx_per_capita_income,
    w_rent / nullif(w, 0) AS approx_median_gross_rent,
    poverty_count / nullif(total_population, 0) AS poverty_rate,
    white_alone / nullif(total_population, 0) AS white_alone_share,
    black_alone / nullif(total_population, 0) AS black_alone_share,
    asian_alone / nullif(total_population, 0) AS asian_alone_share,
    hispanic_or_latino / nullif(total_population, 0) AS hispanic_or_latino_share,
    renter_occupied_units / nullif(owner_occupied_units + renter_occupied_units, 0) AS renter_share,
    bachelors_or_higher_count / nullif(education_pop_25_plus, 0) AS bachelors_or_higher_share
  FROM nta_sums),
boroughs AS (
  SELECT upper(borough) AS borough, sum(total_population) AS total_population,
    sum(poverty_count) / nullif(sum(total_population), 0) AS poverty_rate,
    sum(renter_occupied_units) / nullif(sum(renter_occupied_units + owner_occupied_units), 0) AS renter_share,
    sum(bachelors_or_higher_count) / nullif(sum(education_pop_25_plus), 0) AS bachelors_or_higher_share,
    sum(approx_median_household_income * total_population) / nullif(sum(total_population), 0) AS approx_median_household_income,
    sum(approx_median_gross_rent * renter_occupied_units) / nullif(sum(renter_occupied_units), 0) AS approx_median_gross_rent
  FROM nta WHERE borough IS NOT NULL GROUP BY upper(borough))"""

NTA_DEMOGRAPHICS_SQL = f"WITH {NTA_CTE}\nSELECT * FROM nta"
BOROUGH_DEMOGRAPHICS_SQL = f"WITH {NTA_CTE}\nSELECT * FROM boroughs"
BOROUGH_INCOME_RENT_SQL = f"""WITH {NTA_CTE}
SELECT borough,
  CAST(floor(sum(coalesce(approx_median_household_income, 0) * coalesce(total_population, 0)) / sum(coalesce(total_population, 0)) + 0.5) AS BIGINT) AS median_income,
  CAST(floor(sum(coalesce(approx_median_gross_rent, 0) * coalesce(total_population, 0)) / sum(coalesce(total_population, 0)) + 0.5) AS BIGINT) AS median_rent
FROM nta WHERE borough IS NOT NULL AND borough <> '' AND coalesce(total_population, 0) > 0 GROUP BY borough"""
LIST_NTA_SQL = f"""WITH {NTA_CTE}
SELECT nta_code, nta_name, borough, acs_year, tract_count, total_population, approx_median_household_income,
  approx_per_capita_income, approx_median_gross_rent, poverty_rate, renter_share, bachelors_or_higher_share,
  white_alone_share, black_alone_share, asian_alone_share, hispanic_or_latino_share
FROM nta ORDER BY borough NULLS FIRST, nta_name NULLS FIRST, nta_code NULLS FIRST LIMIT 500"""
RICHEST_NTA_SQL = f"""WITH {NTA_CTE}
SELECT nta_code, nta_name, borough, approx_median_household_income, total_population, tract_count
FROM nta ORDER BY approx_median_household_income DESC NULLS LAST, nta_code NULLS FIRST LIMIT 25"""

# 311 marts and reports.
COMPLAINT_VOLUME_BY_DAY_SQL = f"""{COMPLAINTS}
SELECT complaint_created_date, borough, complaint_type, count(*) AS complaint_count FROM complaints GROUP BY ALL"""
DIM_BUILDING_SQL = f"{COMPLAINTS}\nSELECT DISTINCT bbl, bin FROM complaints WHERE bbl IS NOT NULL"
DIM_COMPLAINT_TYPE_SQL = f"{COMPLAINTS}\nSELECT DISTINCT complaint_type FROM complaints WHERE complaint_type IS NOT NULL"
DIM_GEO_SQL = f"{COMPLAINTS}\nSELECT DISTINCT borough, incident_zip FROM complaints"
COMPLAINT_DATA_RANGE_SQL = f"""{COMPLAINTS}
SELECT 'gold' AS source, min(complaint_created_date) AS min_day, max(complaint_created_date) AS max_day,
  count(*) AS row_count FROM complaints"""
SERVED_CTE = f"""{COMPLAINT_FACT_CTE},
served AS (
  SELECT 'gold' AS source, complaint_created_date AS day, borough, complaint_type, resolution_hours
  FROM complaints WHERE complaint_created_date BETWEEN DATE '{WS}' AND DATE '{WE}')"""
COMPLAINTS_WITH_FALLBACK_SQL = f"WITH {SERVED_CTE}\nSELECT * FROM served"
COMPLAINT_WINDOW_COUNT_SQL = f"WITH {SERVED_CTE}\nSELECT 'gold' AS source, count(*) AS row_count FROM served"
COMPLAINTS_BY_BOROUGH_SQL = f"""WITH {SERVED_CTE}
SELECT borough, count(*) AS complaint_count FROM served WHERE borough IS NOT NULL GROUP BY borough
ORDER BY complaint_count DESC, borough"""
COMPLAINTS_DAILY_SQL = f"WITH {SERVED_CTE}\nSELECT day, count(*) AS complaint_count FROM served GROUP BY day ORDER BY day"
TOP_COMPLAINT_TYPES_SQL = f"""WITH {SERVED_CTE}
SELECT complaint_type, count(*) AS complaint_count FROM served WHERE complaint_type IS NOT NULL GROUP BY complaint_type
ORDER BY complaint_count DESC, complaint_type LIMIT 8"""
COMPLAINT_TREND_SQL = f"""{COMPLAINTS}
SELECT complaint_created_date, complaint_type, count(*) AS complaint_count FROM complaints
WHERE borough = '{P.TREND_BOROUGH}' AND complaint_created_date BETWEEN DATE '{WS}' AND DATE '{WE}'
GROUP BY ALL ORDER BY complaint_created_date, complaint_type NULLS FIRST"""
COMPARE_BOROUGHS_SQL = f"""{COMPLAINTS}
SELECT borough, count(*) AS complaints, avg(resolution_hours) AS avg_resolution_hours FROM complaints
WHERE borough IN ('{P.COMPARE_BOROUGHS[0]}', '{P.COMPARE_BOROUGHS[1]}') GROUP BY borough ORDER BY borough"""
BUILDING_LOOKUP_SQL = f"""{COMPLAINTS},
top_address AS (
  SELECT incident_address AS a FROM complaints WHERE length(incident_address) >= 3
  GROUP BY incident_address ORDER BY count(*) DESC, incident_address LIMIT 1)
SELECT incident_address, borough, complaint_type, count(*) AS complaint_count FROM complaints
WHERE lower(incident_address) = lower((SELECT a FROM top_address))
GROUP BY ALL ORDER BY complaint_count DESC, incident_address NULLS FIRST, borough NULLS FIRST, complaint_type NULLS FIRST
LIMIT 50"""
BUSIEST_BOROUGHS_SQL = f"""{COMPLAINTS}
SELECT borough, count(*) AS complaints FROM complaints GROUP BY borough ORDER BY complaints DESC, borough LIMIT 20"""

# Crime marts.
CRIME_BY_BOROUGH_DAY_SQL = f"""{CRIME}
SELECT complaint_date, borough, law_category, offense_description, count(*) AS crime_count FROM crime GROUP BY ALL"""
CRIME_BY_HOUR_SQL = f"""{CRIME}
SELECT complaint_hour, borough, law_category, count(*) AS crime_count FROM crime WHERE complaint_hour IS NOT NULL GROUP BY ALL"""
OFFENSE_COUNTS_SQL = f"""{CRIME}
SELECT offense_description, law_category, borough, count(*) AS crime_count FROM crime GROUP BY ALL"""
BOROUGH_LAW_COUNTS_SQL = f"""{CRIME}
SELECT borough, law_category, count(*) AS events FROM crime GROUP BY ALL
ORDER BY events DESC, borough NULLS FIRST, law_category NULLS FIRST"""
TOP_OFFENSE_NAMES_SQL = f"""{CRIME}
SELECT offense_description, count(*) AS events FROM crime GROUP BY ALL ORDER BY events DESC, offense_description NULLS FIRST LIMIT 25"""

# Crime reports over the default window.
W = f"{CRIME}, w AS (SELECT * FROM crime WHERE {IN_WINDOW})"
CRIME_DATA_RANGE_SQL = f"""{CRIME}
SELECT min(complaint_date) AS min_day, max(complaint_date) AS max_day, count(*) AS row_count FROM crime"""
CRIME_WINDOW_COUNT_SQL = f"{W}\nSELECT count(*) AS row_count FROM w"
CRIME_BY_BOROUGH_SQL = f"{W}\nSELECT borough, count(*) AS crime_count FROM w GROUP BY borough ORDER BY crime_count DESC, borough"
CRIME_BY_LAW_CATEGORY_SQL = f"""{W}
SELECT law_category, count(*) AS crime_count FROM w WHERE law_category IS NOT NULL GROUP BY law_category
ORDER BY crime_count DESC, law_category"""
WEEKDAY_HOUR_DENSITY_SQL = f"""{W}
SELECT complaint_day_of_week AS day_of_week, complaint_hour AS hour, count(*) AS crime_count FROM w GROUP BY ALL ORDER BY 1, 2"""
HOURLY_PROFILE_SQL = f"""{W}
SELECT complaint_hour, law_category, count(*) AS crime_count FROM w GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
RANKS = f"""{W},
ranks AS (
  SELECT complaint_date AS day, offense_description, count(*) AS crime_count,
    CAST(row_number() OVER (PARTITION BY complaint_date ORDER BY count(*) DESC, offense_description) AS BIGINT) AS offense_rank
  FROM w WHERE offense_description IS NOT NULL GROUP BY complaint_date, offense_description)"""
DAILY_OFFENSE_RANKS_SQL = f"{RANKS}\nSELECT * FROM ranks"
DAILY_CRIME_TREND_SQL = f"""{RANKS},
totals AS (SELECT complaint_date AS day, count(*) AS crime_count FROM w GROUP BY 1),
nested AS (
  SELECT day, list({{'offense_description': offense_description, 'crime_count': crime_count}} ORDER BY offense_rank) AS top_offenses
  FROM ranks WHERE offense_rank <= 5 GROUP BY day)
SELECT t.day, t.crime_count, coalesce(n.top_offenses, []) AS top_offenses FROM totals t LEFT JOIN nested n USING (day)
ORDER BY t.day"""


def _nonblank(c: str) -> str:
    return f"CASE WHEN {strip(c)} <> '' THEN {c} END"


TOP_OFFENSES_SQL = f"""{W}
SELECT coalesce({_nonblank('offense_description')}, {_nonblank('internal_classification_description')},
    {_nonblank('law_category')}, 'UNSPECIFIED') AS offense_description, law_category, count(*) AS crime_count
FROM w GROUP BY ALL ORDER BY crime_count DESC, offense_description, law_category NULLS FIRST LIMIT 10"""
CRIME_RATE_PER_100K_SQL = f"""WITH {CRIME_FACT_CTE}, {NTA_CTE},
w AS (SELECT * FROM crime WHERE {IN_WINDOW}),
counts AS (SELECT borough, count(*) AS crime_count FROM w GROUP BY borough)
SELECT b.borough, total_population, poverty_rate, renter_share, bachelors_or_higher_share,
  approx_median_household_income, approx_median_gross_rent, crime_count,
  crime_count * 100000.0 / nullif(total_population, 0) AS crime_rate_per_100k
FROM counts c JOIN boroughs b ON c.borough = b.borough ORDER BY crime_rate_per_100k DESC NULLS LAST, b.borough"""
SAMPLE_MAP_POINTS_SQL = f"""{W}
SELECT complaint_id, source_dataset, complaint_date, borough, law_category, offense_description, premise_type,
  latitude, longitude
FROM w WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY {stable_hash('complaint_id')}, complaint_id LIMIT 1500"""
LATEST_WINDOW_SQL = f"""{CRIME},
r AS (SELECT min(complaint_date) AS lo, max(complaint_date) AS hi FROM crime)
SELECT greatest(CAST(least(hi, DATE '{P.TODAY.isoformat()}') - INTERVAL 89 DAY AS DATE), lo) AS start_date,
  least(hi, DATE '{P.TODAY.isoformat()}') AS end_date, hi AS latest_day FROM r"""
OFFENSE_FAMILY_SQL = f"""{CRIME},
o AS (SELECT complaint_id, upper(coalesce(offense_description, '')) AS o FROM crime)
SELECT complaint_id,
  CASE WHEN contains(o, 'ROBBERY') THEN 'ROBBERY'
    WHEN contains(o, 'FORGERY') OR contains(o, 'FRAUD') THEN 'FORGERY'
    WHEN contains(o, 'LARCENY') OR contains(o, 'THEFT') OR contains(o, 'BURGLARY') OR contains(o, 'STOLEN') THEN 'THEFT'
    WHEN contains(o, 'ASSAULT') THEN 'ASSAULT'
    WHEN contains(o, 'DRUG') OR contains(o, 'CONTROLLED SUBSTANCE') THEN 'DRUGS'
    ELSE 'OTHER' END AS offense_family
FROM o"""
DENSITY_HEATMAP_SQL = f"""{W},
d AS (SELECT complaint_day_of_week AS day_of_week, complaint_hour AS hour, count(*) AS n FROM w GROUP BY ALL),
g AS (SELECT CAST(dw AS BIGINT) AS day_of_week, CAST(h AS BIGINT) AS hour FROM range(1, 8) t(dw), range(0, 24) u(h)),
f AS (SELECT g.day_of_week, g.hour, CAST(coalesce(d.n, 0) AS BIGINT) AS crime_count FROM g LEFT JOIN d USING (day_of_week, hour))
SELECT day_of_week, hour, crime_count, crime_count / greatest(max(crime_count) OVER (), 1)::DOUBLE AS intensity
FROM f ORDER BY 1, 2"""
FILING_MIX_SQL = f"""{W},
s AS (
  SELECT 0 AS k, 'borough' AS slice_kind, borough AS slice_name, count(*) AS crimes FROM w WHERE borough IS NOT NULL GROUP BY borough
  UNION ALL
  SELECT 1, 'law_category', {strip('law_category')}, count(*) FROM w WHERE {strip('law_category')} <> '' GROUP BY {strip('law_category')}
  UNION ALL
  SELECT 2, 'all', 'All events', count(*) FROM w),
p AS (SELECT * FROM s WHERE crimes > 0),
c AS (SELECT * FROM p WHERE k = (SELECT min(k) FROM p))
SELECT slice_kind, slice_name, crimes, crimes / sum(crimes) OVER ()::DOUBLE AS share FROM c
ORDER BY crimes DESC, slice_name"""

MAP_SUMMARY_SQL = f"""{W},
sample AS (
  SELECT complaint_id, law_category, upper(coalesce(offense_description, '')) AS o FROM w
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  ORDER BY {stable_hash('complaint_id')}, complaint_id LIMIT 1500),
pts AS (
  SELECT law_category,
    CASE WHEN contains(o, 'ROBBERY') THEN 'ROBBERY'
      WHEN contains(o, 'FORGERY') OR contains(o, 'FRAUD') THEN 'FORGERY'
      WHEN contains(o, 'LARCENY') OR contains(o, 'THEFT') OR contains(o, 'BURGLARY') OR contains(o, 'STOLEN') THEN 'THEFT'
      WHEN contains(o, 'ASSAULT') THEN 'ASSAULT'
      WHEN contains(o, 'DRUG') OR contains(o, 'CONTROLLED SUBSTANCE') THEN 'DRUGS'
      ELSE 'OTHER' END AS offense_family
  FROM sample WHERE upper(law_category) IN ('FELONY', 'MISDEMEANOR', 'VIOLATION')),
fams AS (SELECT * FROM (VALUES (0, 'ROBBERY'), (1, 'THEFT'), (2, 'FORGERY'), (3, 'ASSAULT'), (4, 'DRUGS'), (5, 'OTHER')) t(k, offense_family)),
counts AS (
  SELECT f.k, f.offense_family, CAST(count(p.offense_family) AS BIGINT) AS point_count
  FROM fams f LEFT JOIN pts p USING (offense_family) GROUP BY f.k, f.offense_family)
SELECT offense_family, point_count,
  row_number() OVER (ORDER BY point_count DESC, k) = 1 AS is_top,
  (SELECT CAST(count(*) AS BIGINT) FROM pts WHERE law_category = 'FELONY') AS felony_count
FROM counts ORDER BY k"""
