"""Crime marts, dashboard reports and map operators over the crime event fact.

Reports take an inclusive window ``(start, end)`` and an optional borough,
upper-cased and trimmed.  Small per-borough or per-cell results use
unpartitioned windows only where the input has a fixed small bound
(boroughs, 7 x 24 cells, six families).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X
from boroughlens.functions import lookups as L


def crime_in_window(fact: DataFrame, start, end, borough: str | None = None) -> DataFrame:
    X.check_window(start, end)
    rows = X.day_filter(fact, "complaint_date", start, end)
    b = X.norm_borough_param(borough)
    return rows.where(F.col("borough") == b) if b is not None else rows


def _count(rows: DataFrame, name: str = "crime_count") -> Column:
    return X.row_total(rows).alias(name)


#: What the counting reports group by, besides the day.
COUNTED_BY = ("borough", "law_category", "offense_description", "complaint_day_of_week", "complaint_hour")


def day_counts(fact: DataFrame) -> DataFrame:
    """Events per day and the columns that most reports group by; such reports give the same over these rows as over the fact."""
    return fact.groupBy("complaint_date", *COUNTED_BY).agg(F.count(F.lit(1)).alias("event_count"))


# All-time marts.


def crime_by_borough_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("complaint_date", "borough", "law_category", "offense_description").agg(_count(fact))


def crime_by_hour(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("complaint_hour").isNotNull()).groupBy("complaint_hour", "borough", "law_category").agg(_count(fact))


def offense_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("offense_description", "law_category", "borough").agg(_count(fact))


def borough_law_counts(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("borough", "law_category")
        .agg(_count(fact, "events"))
        .orderBy(F.col("events").desc(), F.col("borough").asc_nulls_first(), F.col("law_category").asc_nulls_first())
    )


def top_offense_names(fact: DataFrame, n: int = 25) -> DataFrame:
    return (
        fact.groupBy("offense_description")
        .agg(_count(fact, "events"))
        .orderBy(F.col("events").desc(), F.col("offense_description").asc_nulls_first())
        .limit(n)
    )


# Window reports.


def crime_data_range(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("complaint_date").alias("min_day"), F.max("complaint_date").alias("max_day"), _count(fact, "row_count"))


def latest_window(fact: DataFrame, today: dt.date, days: int = 90) -> DataFrame:
    """Default dashboard window: the latest ``days`` of data not after ``today``."""
    r = crime_data_range(fact)
    end = F.when(F.col("max_day").isNotNull(), F.least(F.col("max_day"), F.lit(today)))
    return r.select(
        F.when(end.isNotNull(), F.greatest(F.date_sub(end, days - 1), F.col("min_day"))).alias("start_date"),
        end.alias("end_date"),
        F.col("max_day").alias("latest_day"),
    )


def crime_window_count(rows: DataFrame) -> DataFrame:
    return rows.agg(_count(rows, "row_count"))


def crime_by_borough(rows: DataFrame) -> DataFrame:
    return rows.groupBy("borough").agg(_count(rows)).orderBy(F.col("crime_count").desc(), F.col("borough"))


def crime_by_law_category(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("law_category").isNotNull())
        .groupBy("law_category")
        .agg(_count(rows))
        .orderBy(F.col("crime_count").desc(), F.col("law_category"))
    )


def weekday_hour_density(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(F.col("complaint_day_of_week").alias("day_of_week"), F.col("complaint_hour").alias("hour"))
        .agg(_count(rows))
        .orderBy("day_of_week", "hour")
    )


def hourly_profile(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("complaint_hour", "law_category")
        .agg(_count(rows))
        .orderBy(F.col("complaint_hour").asc_nulls_first(), F.col("law_category").asc_nulls_first())
    )


def daily_offense_ranks(rows: DataFrame) -> DataFrame:
    counts = (
        rows.where(F.col("offense_description").isNotNull())
        .groupBy(F.col("complaint_date").alias("day"), "offense_description")
        .agg(_count(rows))
    )
    w = Window.partitionBy("day").orderBy(F.col("crime_count").desc(), F.col("offense_description"))
    return counts.withColumn("offense_rank", F.row_number().over(w).cast("bigint"))


def daily_crime_trend(rows: DataFrame, top: int = 5) -> DataFrame:
    totals = rows.groupBy(F.col("complaint_date").alias("day")).agg(_count(rows))
    ranked = daily_offense_ranks(rows).where(F.col("offense_rank") <= top)
    nested = ranked.groupBy("day").agg(
        F.array_sort(F.collect_list(F.struct("offense_rank", "offense_description", "crime_count"))).alias("_top")
    )
    offenses = F.transform(
        F.coalesce(F.col("_top"), F.array().cast(nested.schema["_top"].dataType)),
        lambda s: F.struct(s["offense_description"].alias("offense_description"), s["crime_count"].alias("crime_count")),
    )
    return totals.join(nested, "day", "left").select("day", "crime_count", offenses.alias("top_offenses")).orderBy("day")


def offense_label() -> Column:
    """First non-blank of offense, internal class and law category, else UNSPECIFIED."""
    def nonblank(c):
        return F.when(X.strip(c) != "", F.col(c))
    return F.coalesce(
        nonblank("offense_description"), nonblank("internal_classification_description"), nonblank("law_category"),
        F.lit("UNSPECIFIED"),
    )


def top_offenses(rows: DataFrame, n: int = 10) -> DataFrame:
    if not 1 <= n <= 25:
        raise ValueError("n must be in 1..25")
    return (
        rows.groupBy(offense_label().alias("offense_description"), "law_category")
        .agg(_count(rows))
        .orderBy(F.col("crime_count").desc(), F.col("offense_description"), F.col("law_category").asc_nulls_first())
        .limit(n)
    )


def crime_rate_per_100k(rows: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Window crime counts per borough over resident population.

    ``boroughs`` holds one row per borough name (a handful), so it is
    broadcast; the event side is aggregated before the join.
    """
    counts = rows.groupBy("borough").agg(_count(rows))
    joined = counts.join(boroughs, "borough", "inner")
    rate = X.safe_div(F.col("crime_count") * F.lit(100000.0), "total_population")
    return joined.select(
        "borough", "total_population", "poverty_rate", "renter_share", "bachelors_or_higher_share",
        "approx_median_household_income", "approx_median_gross_rent", "crime_count",
        rate.alias("crime_rate_per_100k"),
    ).orderBy(F.col("crime_rate_per_100k").desc_nulls_last(), F.col("borough"))


#: The most events that a map shows.
MAX_MAP_POINTS = 5000


def _hashed_points(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "complaint_id", "source_dataset", "complaint_date", "borough", "law_category", "offense_description",
        "premise_type", "latitude", "longitude", X.stable_hash("complaint_id").alias("_h"),
    )


def day_map_points(fact: DataFrame) -> DataFrame:
    """The geocoded events of each day and borough that a map sample can hold.

    Samples merge: the smallest hashes of a window are among the smallest of its
    days, so ``sample_map_points`` gives the same over these rows as over the fact.
    """
    order = Window.partitionBy("complaint_date", "borough").orderBy("_h", "complaint_id")
    return _hashed_points(fact).withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= MAX_MAP_POINTS).drop("_h", "_r")


def sample_map_points(rows: DataFrame, n: int = 1500) -> DataFrame:
    """The ``n`` geocoded events with the smallest stable id hash.

    Each task keeps its own best ``n`` rows before they are merged.
    """
    if not 1 <= n <= MAX_MAP_POINTS:
        raise ValueError(f"n must be in 1..{MAX_MAP_POINTS}")
    return _hashed_points(rows).orderBy("_h", "complaint_id").limit(n).drop("_h")


def offense_family(offense: Column) -> Column:
    o = F.upper(F.coalesce(offense, F.lit("")))
    out = None
    for family, terms in L.OFFENSE_FAMILY_RULES:
        cond = None
        for t in terms:
            c = o.contains(t)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(family)) if out is None else out.when(cond, F.lit(family))
    return out.otherwise(F.lit("OTHER"))


def offense_families(fact: DataFrame) -> DataFrame:
    return fact.select("complaint_id", offense_family(F.col("offense_description")).alias("offense_family"))


# Public open-data record pages of the two complaint extracts.
RECORD_URLS = {
    "historic": "https://data.cityofnewyork.us/resource/qgea-i56i.json?cmplnt_num=",
    "ytd": "https://data.cityofnewyork.us/resource/5uac-w243.json?cmplnt_num=",
}
MAP_URL = "https://www.openstreetmap.org/search?query="
STREET_VIEW_URL = "https://www.google.com/maps/@?api=1&map_action=pano&viewpoint="


def _encode(c: Column) -> Column:
    return F.replace(F.url_encode(c), F.lit("+"), F.lit("%20"))


def map_points(sample: DataFrame, severities=("FELONY", "MISDEMEANOR", "VIOLATION"), focus: str | None = None) -> DataFrame:
    focus_b = X.norm_borough_param(focus)
    rows = sample.where(F.upper("law_category").isin([s.upper() for s in severities]))
    if focus_b in L.BOROUGHS:
        rows = rows.where(F.upper("borough") == focus_b)
    where = _encode(F.concat_ws(",", F.col("latitude").cast("string"), F.col("longitude").cast("string")))
    record = F.concat(
        L.lookup(RECORD_URLS, F.col("source_dataset"), RECORD_URLS["historic"]), _encode(F.col("complaint_id"))
    )
    return rows.select(
        "complaint_id", "borough", "law_category", "latitude", "longitude",
        offense_family(F.col("offense_description")).alias("offense_family"),
        record.alias("record_url"),
        F.concat(F.lit(MAP_URL), where).alias("map_url"),
        F.concat(F.lit(STREET_VIEW_URL), where).alias("street_view_url"),
    )


def _family_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(L.OFFENSE_FAMILY_ORDER)), "family_order int, offense_family string"
    )


def map_summary(points: DataFrame) -> DataFrame:
    """Six rows, one per family in display order, zero-filled."""
    spark = points.sparkSession
    counts = points.groupBy("offense_family").agg(
        F.count(F.lit(1)).alias("point_count"), F.count_if(F.col("law_category") == "FELONY").alias("_felonies")
    )
    fams = F.broadcast(_family_table(spark))  # fixed six rows
    filled = fams.join(counts, "offense_family", "left").select(
        "family_order", "offense_family",
        F.coalesce("point_count", F.lit(0)).cast("bigint").alias("point_count"),
        F.coalesce("_felonies", F.lit(0)).cast("bigint").alias("_felonies"),
    )
    # Six rows: unpartitioned windows are cheap here.
    w = Window.orderBy(F.col("point_count").desc(), "family_order")
    return (
        filled.withColumn("is_top", F.row_number().over(w) == 1)
        .withColumn("felony_count", F.sum("_felonies").over(Window.partitionBy()).cast("bigint"))
        .orderBy("family_order")
        .select("offense_family", "point_count", "is_top", "felony_count")
    )


def density_heatmap(density: DataFrame) -> DataFrame:
    """Dense 7 x 24 grid with counts and intensity against the busiest cell."""
    spark = density.sparkSession
    grid = spark.range(0, 7 * 24).select(
        (F.col("id") / 24).cast("bigint").alias("day_of_week") + 1, (F.col("id") % 24).alias("hour")
    ).toDF("day_of_week", "hour")  # fixed 168 cells
    filled = F.broadcast(grid).join(density, ["day_of_week", "hour"], "left").select(
        "day_of_week", "hour", F.coalesce("crime_count", F.lit(0)).cast("bigint").alias("crime_count")
    )
    peak = F.max("crime_count").over(Window.partitionBy())
    return filled.select(
        "*", (F.col("crime_count") / F.greatest(peak, F.lit(1)).cast("double")).alias("intensity")
    ).orderBy("day_of_week", "hour")


def filing_mix(rows: DataFrame) -> DataFrame:
    """Share of window crime by borough, else by law category, else one slice."""
    named = rows.select("borough", X.strip("law_category").alias("law_category"))
    slices = X.totals_by(named, borough=["borough"], law_category=["law_category"]).select(
        F.col("level").alias("slice_kind"),
        F.when(F.col("level") == "all", "All events").otherwise(F.coalesce("borough", "law_category")).alias("slice_name"),
        F.col("n").alias("crimes"),
    ).where(F.col("slice_name").isNotNull() & ((F.col("slice_kind") != "law_category") | (F.col("slice_name") != "")))
    # At most a handful of slices, so these windows are cheap.
    order = F.array_position(F.array(*map(F.lit, ("borough", "law_category", "all"))), F.col("slice_kind"))
    ranked = slices.withColumn("_kind", order)
    chosen = ranked.withColumn("_first", F.min("_kind").over(Window.partitionBy())).where(F.col("_kind") == F.col("_first"))
    share = F.col("crimes") / F.sum("crimes").over(Window.partitionBy()).cast("double")
    return chosen.select("slice_kind", "slice_name", "crimes", share.alias("share")).orderBy(
        F.col("crimes").desc(), "slice_name"
    )


# Offense labels that say nothing about the offense.
JUNK_LABELS = ["", "(NULL)", "NULL", "N/A", "UNKNOWN", "UNSPECIFIED", "OTHER"]
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def headline_metrics(rows: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Headline figures of a crime window as one row.

    The lead offense skips junk labels and falls back to the leading law
    category, then the busiest borough, then the plain total.  Of equal counts
    or rates the first by name (or by weekday and hour) leads, as in the
    reports that list them.
    """
    totals = X.totals_by(
        rows, offense=["offense_description"], law=["law_category"], borough=["borough"], cell=["complaint_day_of_week", "complaint_hour"]
    ).join(boroughs.select("borough", "total_population"), "borough", "left")
    rated = totals.withColumn("rate", F.when(F.col("level") == "borough", X.safe_div(F.col("n") * F.lit(100000.0), "total_population")))

    def lead(level: str, value: str, *names: str, where: Column = F.lit(True)) -> Column:
        order = F.when((F.col("level") == level) & where & F.col(value).isNotNull(), F.struct(-F.col(value), *names))
        return F.min_by(F.struct(*names, value), order)

    named = ~F.coalesce(X.upper_strip("offense_description"), F.lit("")).isin(JUNK_LABELS)
    one = rated.agg(
        F.coalesce(F.max(F.when(F.col("level") == "all", F.col("n"))), F.lit(0)).alias("total_crimes"),
        lead("offense", "n", "offense_description", where=named).alias("o"),
        lead("law", "n", "law_category", where=F.col("law_category").isNotNull()).alias("l"),
        lead("borough", "n", "borough").alias("b"),
        lead("borough", "rate", "borough").alias("r"),
        lead("cell", "n", "complaint_day_of_week", "complaint_hour").alias("c"),
    )
    weekday = F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("c.complaint_day_of_week").cast("int") - 1)
    return one.select(
        "total_crimes",
        F.coalesce("o.offense_description", "l.law_category", "b.borough", F.lit("All events")).alias("lead_offense"),
        F.coalesce("o.n", "l.n", "b.n", "total_crimes").alias("lead_offense_count"),
        F.col("b.borough").alias("top_borough"),
        F.col("b.n").alias("top_borough_count"),
        F.col("r.borough").alias("highest_rate_borough"),
        F.col("r.rate").alias("highest_rate_per_100k"),
        weekday.alias("peak_weekday"),
        F.col("c.complaint_hour").alias("peak_hour"),
        F.col("c.n").alias("peak_cell_count"),
    )


def crime_overview(rows: DataFrame, boroughs: DataFrame, latest_day_rows: DataFrame, n_top: int = 10, n_points: int = 1500) -> DataFrame:
    """The crime dashboard bundle as one long table of (section, label, value).

    Sections: total, by_borough, by_law_category, daily, top_offenses (or the
    latest day's top offenses when that day has any), density, rate_per_100k
    and map_sample (complaint ids of the sample, value = 1).
    """
    def sect(df, name, label, value):
        return df.select(F.lit(name).alias("section"), F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"))

    total = sect(crime_window_count(rows).select(F.lit("events").alias("l"), "row_count"), "total", "l", "row_count")
    latest_top = top_offenses(latest_day_rows, n_top)
    use_latest = not latest_top.isEmpty()
    top = latest_top if use_latest else top_offenses(rows, n_top)
    top_label = F.concat_ws(" | ", "offense_description", F.coalesce("law_category", F.lit("")))
    parts = [
        total,
        sect(crime_by_borough(rows), "by_borough", "borough", "crime_count"),
        sect(crime_by_law_category(rows), "by_law_category", "law_category", "crime_count"),
        sect(daily_crime_trend(rows).select("day", "crime_count"), "daily", "day", "crime_count"),
        sect(top.select(top_label.alias("l"), "crime_count"), "latest_day_top_offenses" if use_latest else "top_offenses", "l", "crime_count"),
        sect(weekday_hour_density(rows).select(F.concat_ws("-", "day_of_week", "hour").alias("l"), "crime_count"), "density", "l", "crime_count"),
        sect(crime_rate_per_100k(rows, boroughs), "rate_per_100k", "borough", "crime_rate_per_100k"),
        sect(sample_map_points(rows, n_points).select("complaint_id", F.lit(1).alias("v")), "map_sample", "complaint_id", "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
