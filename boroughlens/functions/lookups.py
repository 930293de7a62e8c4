"""Fixed lookup values: route-to-borough tables, street-signal rules,
risk-calculator weights and place names.

They are stated in their natural order.  Small tables become literal maps or
broadcast DataFrames, whose size is fixed by the tables below.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOROUGHS = ["BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND"]

# Census county FIPS codes of the five boroughs and their county names.
COUNTY_NAMES = {"005": "Bronx", "047": "Brooklyn", "061": "Manhattan", "081": "Queens", "085": "Staten Island"}

# Census variable codes and the columns they fill.
ACS_VARIABLES = [
    ("B01003_001E", "total_population"),
    ("B19013_001E", "median_household_income"),
    ("B19013_001M", "median_household_income_moe"),
    ("B19301_001E", "per_capita_income"),
    ("B25064_001E", "median_gross_rent"),
    ("B17001_002E", "poverty_count"),
    ("B02001_002E", "white_alone"),
    ("B02001_003E", "black_alone"),
    ("B02001_005E", "asian_alone"),
    ("B03003_003E", "hispanic_or_latino"),
    ("B25003_002E", "owner_occupied_units"),
    ("B25003_003E", "renter_occupied_units"),
    ("B15003_001E", "education_pop_25_plus"),
    ("B15003_022E", "bachelors_degree"),
    ("B15003_023E", "masters_degree"),
    ("B15003_024E", "professional_degree"),
    ("B15003_025E", "doctorate_degree"),
]

# Subway routes serving each borough (route ids are case-sensitive).
SUBWAY_ROUTE_BOROUGHS = {
    "MANHATTAN": "A B C D E F L M N Q R W 1 2 3 4 5 6 7 S GS",
    "BROOKLYN": "A B C D F G J L M N Q R Z 2 3 4 5 FS",
    "QUEENS": "A E F G J M N R W Z 7",
    "BRONX": "B D 2 4 5 6",
    "STATEN ISLAND": "SI SIR",
}

# Bus route letter prefixes and their boroughs.
BUS_PREFIX_BOROUGHS = [
    ("B", "BROOKLYN"),
    ("BX", "BRONX"),
    ("Q", "QUEENS"),
    ("S", "STATEN ISLAND"),
    ("M", "MANHATTAN"),
    ("BM", "MANHATTAN"),
    ("QM", "MANHATTAN"),
    ("SIM", "MANHATTAN"),
]

# Street-signal categories: (category, weight, rule, upper-cased terms).
# "contains" matches a substring, "is" the whole type.  First match wins.
SIGNAL_RULES = [
    ("noise", 1.35, "contains", ["NOISE"]),
    ("parking", 1.1, "is", ["ILLEGAL PARKING", "BLOCKED DRIVEWAY", "DERELICT VEHICLE"]),
    ("lights_and_signals", 1.25, "contains", ["STREET LIGHT", "TRAFFIC SIGNAL"]),
    ("grime", 1.0, "is", ["DIRTY CONDITION", "UNSANITARY CONDITION", "RODENT"]),
    ("street_condition", 1.05, "contains", ["STREET CONDITION", "SIDEWALK"]),
    ("public_space", 1.2, "contains", ["HOMELESS"]),
]

# Offense families for map points: (family, substrings), first match wins.
OFFENSE_FAMILY_RULES = [
    ("ROBBERY", ["ROBBERY"]),
    ("FORGERY", ["FORGERY", "FRAUD"]),
    ("THEFT", ["LARCENY", "THEFT", "BURGLARY", "STOLEN"]),
    ("ASSAULT", ["ASSAULT"]),
    ("DRUGS", ["DRUG", "CONTROLLED SUBSTANCE"]),
]
# Display order of the families; ties for the top family go to the earlier one.
OFFENSE_FAMILY_ORDER = ["ROBBERY", "THEFT", "FORGERY", "ASSAULT", "DRUGS", "OTHER"]

# Risk calculator defaults for a missing choice.
SCENARIO_DEFAULTS = {
    "location": "SOHO",
    "time_range": "late-night-decisions",
    "activity": "just-walking",
    "awareness": "casually-alert",
    "appearance": "low-key-local",
    "movement": "busy-avenue",
    "environment": "bright-busy",
    "group_context": "with-a-friend",
    "chaos": "responsible-citizen",
}

# Neighbourhood slugs by borough; any other slug is treated as Manhattan.
LOCATION_BOROUGHS = {
    "MANHATTAN": [
        "soho", "lower-manhattan", "lower-east-side", "east-village", "greenwich-village", "chelsea",
        "midtown", "upper-east-side", "upper-west-side", "harlem", "washington-heights",
    ],
    "BROOKLYN": [
        "williamsburg", "brooklyn", "bushwick", "bed-stuy", "park-slope", "sunset-park", "coney-island",
        "red-hook", "dumbo",
    ],
    "QUEENS": ["queens", "astoria", "long-island-city", "flushing", "jackson-heights", "elmhurst", "ridgewood", "jamaica"],
    "BRONX": ["bronx", "fordham", "mott-haven", "highbridge"],
    "STATEN ISLAND": ["staten-island", "tottenville"],
}
DEFAULT_LOCATION_BOROUGH = "MANHATTAN"

# Time buckets and the hour each one stands for; unknown buckets use 23.
TIME_RANGE_HOURS = {
    "sun-still-doing-its-job": 14,
    "after-work-wander": 18,
    "late-night-decisions": 23,
    "you-should-probably-be-home": 2,
}
DEFAULT_HOUR = 23

# Behaviour points per choice.
ACTIVITY_POINTS = {
    "just-walking": 0, "walking-texting": 8, "headphones-on": 9, "post-drinks-confidence": 13,
    "lost-pretending": 10, "tourist-mode": 11, "rideshare-wait": 7, "late-night-food-run": 8,
    "camera-out": 12, "shopping-bags": 9, "dog-walking": 4, "commute-rush": 6, "date-night-stroll": 3,
}
AWARENESS_POINTS = {
    "head-on-swivel": -8, "casually-alert": 0, "vibing-not-observing": 11, "main-character-energy": 17,
    "wired-but-tired": 8,
}
APPEARANCE_POINTS = {
    "corporate-clean": 2, "low-key-local": -3, "standing-out": 6, "rob-me-outfit": 14, "tourist-lanyard": 12,
}
ENVIRONMENT_POINTS = {
    "bright-busy": -5, "rainy-empty": 8, "sketchy-quiet": 12, "crowded-chaos": 5, "construction-canyon": 10,
}
GROUP_POINTS = {
    "solo-mission": 6, "with-a-friend": 0, "group-energy": -6, "lone-wolf-2am": 17, "pair-outing": 1,
    "tour-squad": -7,
}
CHAOS_POINTS = {
    "responsible-citizen": -4, "little-reckless": 4, "bad-decisions-pending": 10, "lets-see-what-happens": 16,
}
# Comfort: time-of-day points.
TIME_POINTS = {
    "sun-still-doing-its-job": -22, "after-work-wander": -12, "late-night-decisions": 3,
    "you-should-probably-be-home": 9,
}
# Route weight of each movement choice.
ROUTE_POINTS = {
    "subway-platform": 8, "side-street": 7, "busy-avenue": 2, "transit-hub": 9, "tourist-zone": 10,
    "waterfront-walk": 7, "park-cut-through": 6,
}
# Witness adjustments.
WITNESS_ENVIRONMENT = {"bright-busy": -7}
WITNESS_MOVEMENT = {"busy-avenue": -5, "transit-hub": -3}
WITNESS_GROUP = {"group-energy": -6, "tour-squad": -6}
CROWD_GROUPS = ["with-a-friend", "pair-outing", "group-energy", "tour-squad"]
CROWD_POINTS = -9
SOLO_GROUPS = ["solo-mission", "lone-wolf-2am"]
LONELY_POINTS = 5

# Scenario score constants.
BASELINE_FACTOR, BASELINE_MIN, BASELINE_MAX = 3.35, 1, 34
AREA_FACTOR, AREA_MAX = 0.92, 7
RECENT_PER_POINT, RECENT_MAX = 720, 5

# Headline filters: terms that mark a city story and a public-safety story.
CITY_TERMS = ["nyc", "new york", "manhattan", "brooklyn", "queens", "bronx", "staten island"]
SAFETY_TERMS = ["crime", "nypd", "police", "arrest", "robbery", "theft", "assault", "shooting", "subway", "public safety"]
# Borough tags for headlines: (borough, lower-case terms), first match wins.
HEADLINE_BOROUGH_RULES = [
    ("Brooklyn", ["brooklyn"]),
    ("Queens", ["queens"]),
    ("Bronx", ["bronx"]),
    ("Staten Island", ["staten island"]),
    ("Manhattan", ["manhattan", "new york city", "nyc"]),
]
FEED_SOURCES = {"primary": "Metro Wire", "secondary": "Borough Desk"}


def literal_map(mapping: dict) -> Column:
    """A literal map column; stays inside generated code."""
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: Column, default=None) -> Column:
    value = F.try_element_at(literal_map(mapping), key)
    return value if default is None else F.coalesce(value, F.lit(default))


def route_borough_table(spark: SparkSession) -> DataFrame:
    """One row per (mode, route_key, borough): 58 subway and 8 bus rows."""
    rows = [
        ("subway", route, borough)
        for borough, routes in SUBWAY_ROUTE_BOROUGHS.items()
        for route in routes.split()
    ]
    rows += [("bus", prefix, borough) for prefix, borough in BUS_PREFIX_BOROUGHS]
    return spark.createDataFrame(rows, "mode string, route_key string, borough string")


def location_map() -> dict:
    return {slug: borough for borough, slugs in LOCATION_BOROUGHS.items() for slug in slugs}
