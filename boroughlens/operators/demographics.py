"""Neighbourhood (NTA) and borough demographics from census tracts.

The census and crosswalk tables hold one row per city tract (a few thousand
rows, fixed by geography), so their join is a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X

SUM_COLUMNS = [
    "total_population", "poverty_count", "white_alone", "black_alone", "asian_alone", "hispanic_or_latino",
    "owner_occupied_units", "renter_occupied_units", "education_pop_25_plus",
]
WEIGHTED = [
    ("median_household_income", "approx_median_household_income"),
    ("per_capita_income", "approx_per_capita_income"),
    ("median_gross_rent", "approx_median_gross_rent"),
]
SHARES = [
    ("poverty_rate", "poverty_count", "total_population"),
    ("white_alone_share", "white_alone", "total_population"),
    ("black_alone_share", "black_alone", "total_population"),
    ("asian_alone_share", "asian_alone", "total_population"),
    ("hispanic_or_latino_share", "hispanic_or_latino", "total_population"),
]
BOROUGH_MEASURES = [
    "total_population", "poverty_rate", "renter_share", "bachelors_or_higher_share",
    "approx_median_household_income", "approx_median_gross_rent",
]


def nta_demographics(census: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per NTA: sums, population-weighted means and shares over its tracts.

    Unmatched tracts vanish (inner join).  Weighted means use population with
    0 as NULL as the weight; tracts with a NULL measure still count in the
    denominator.
    """
    xw = crosswalk.select("tract_geoid", "nta_code", "nta_name", "borough")
    tracts = census.join(xw, "tract_geoid", "inner")
    weight = F.when(F.col("total_population") != 0, F.col("total_population"))
    degrees = F.col("bachelors_degree") + F.col("masters_degree") + F.col("professional_degree") + F.col("doctorate_degree")
    agg = tracts.groupBy("nta_code").agg(
        F.min("nta_name").alias("nta_name"),
        F.min("borough").alias("borough"),
        F.max("acs_year").alias("acs_year"),
        F.countDistinct("tract_geoid").alias("tract_count"),
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
        F.sum(degrees).alias("bachelors_or_higher_count"),
        *[F.sum(F.col(src) * weight).alias(f"_w_{dst}") for src, dst in WEIGHTED],
        F.sum(weight).alias("_weight"),
    )
    return agg.select(
        "nta_code", "nta_name", "borough", "acs_year", "tract_count",
        *SUM_COLUMNS, "bachelors_or_higher_count",
        *[X.safe_div(f"_w_{dst}", "_weight").alias(dst) for _, dst in WEIGHTED],
        *[X.safe_div(num, den).alias(name) for name, num, den in SHARES],
        X.safe_div("renter_occupied_units", F.col("owner_occupied_units") + F.col("renter_occupied_units")).alias("renter_share"),
        X.safe_div("bachelors_or_higher_count", "education_pop_25_plus").alias("bachelors_or_higher_share"),
    )


def borough_demographics(nta: DataFrame) -> DataFrame:
    """Roll NTA rows up to upper-cased borough names (not trimmed).

    Income is weighted by population, rent by renter-occupied units.
    """
    g = nta.where(F.col("borough").isNotNull()).groupBy(F.upper("borough").alias("borough")).agg(
        F.sum("total_population").alias("total_population"),
        F.sum("poverty_count").alias("_poverty"),
        F.sum("renter_occupied_units").alias("_renters"),
        F.sum(F.col("renter_occupied_units") + F.col("owner_occupied_units")).alias("_units"),
        F.sum("bachelors_or_higher_count").alias("_degrees"),
        F.sum("education_pop_25_plus").alias("_adults"),
        F.sum(F.col("approx_median_household_income") * F.col("total_population")).alias("_income_w"),
        F.sum(F.col("approx_median_gross_rent") * F.col("renter_occupied_units")).alias("_rent_w"),
    )
    return g.select(
        "borough",
        "total_population",
        X.safe_div("_poverty", "total_population").alias("poverty_rate"),
        X.safe_div("_renters", "_units").alias("renter_share"),
        X.safe_div("_degrees", "_adults").alias("bachelors_or_higher_share"),
        X.safe_div("_income_w", "total_population").alias("approx_median_household_income"),
        X.safe_div("_rent_w", "_renters").alias("approx_median_gross_rent"),
    )


def borough_income_rent(nta: DataFrame) -> DataFrame:
    """Chart variant: population-weighted income and rent per borough as given,
    skipping empty neighbourhoods, rounded half up to whole dollars."""
    pop = F.coalesce(F.col("total_population"), F.lit(0.0))
    rows = nta.where(F.col("borough").isNotNull() & (F.col("borough") != "") & (pop > 0))
    g = rows.groupBy("borough").agg(
        F.sum(F.coalesce("approx_median_household_income", F.lit(0.0)) * pop).alias("_inc"),
        F.sum(F.coalesce("approx_median_gross_rent", F.lit(0.0)) * pop).alias("_rent"),
        F.sum(pop).alias("_pop"),
    )
    return g.select(
        "borough",
        F.floor(F.col("_inc") / F.col("_pop") + 0.5).cast("bigint").alias("median_income"),
        F.floor(F.col("_rent") / F.col("_pop") + 0.5).cast("bigint").alias("median_rent"),
    )


def list_nta(nta: DataFrame, n: int = 500) -> DataFrame:
    if not 1 <= n <= 500:
        raise ValueError("n must be in 1..500")
    cols = [
        "nta_code", "nta_name", "borough", "acs_year", "tract_count", "total_population",
        "approx_median_household_income", "approx_per_capita_income", "approx_median_gross_rent", "poverty_rate",
        "renter_share", "bachelors_or_higher_share", "white_alone_share", "black_alone_share", "asian_alone_share",
        "hispanic_or_latino_share",
    ]
    return nta.select(*cols).orderBy(
        F.col("borough").asc_nulls_first(), F.col("nta_name").asc_nulls_first(), F.col("nta_code").asc_nulls_first()
    ).limit(n)


def richest_nta(nta: DataFrame, n: int = 25) -> DataFrame:
    return nta.select(
        "nta_code", "nta_name", "borough", "approx_median_household_income", "total_population", "tract_count"
    ).orderBy(F.col("approx_median_household_income").desc_nulls_last(), F.col("nta_code").asc_nulls_first()).limit(n)
