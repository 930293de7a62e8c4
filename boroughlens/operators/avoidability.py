"""Borough avoidability index: street signals, crime pressure and transit alerts.

Each source has its own latest day: street signals use the 28 days ending on
the latest signal day, crime the 90 days ending on the latest event day and
transit the latest alert snapshot day.  Each latest day is an uncorrelated
scalar subquery, evaluated once before the scan, so the day filter applies
to the stored day column and prunes its partitions.

Every intermediate result has one row per borough (or per borough and
signal category), so the unpartitioned windows used for min / max scaling
run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X

STREET_WINDOW_DAYS = 28
CRIME_WINDOW_DAYS = 90
LATE_NIGHT_HOURS = [20, 21, 22, 23, 0, 1, 2, 3]

# Avoidability bands: (lowest score, label), highest first.
BANDS = [(82, "I would avoid"), (62, "Questionable vibes"), (38, "Keep it moving")]
LOWEST_BAND = "Probably fine"
SCORE_LO, SCORE_SPAN = 38, 58
TIE_BASE, TIE_SPREAD = 58, 9

# Rotation index of the featured street signal per borough.
FEATURE_ROTATION = {"BROOKLYN": 0, "MANHATTAN": 1, "QUEENS": 2, "BRONX": 3, "STATEN ISLAND": 4}


def latest_day(df: DataFrame, day_col: str):
    """The table's latest day as an uncorrelated scalar subquery column."""
    return df.agg(F.max(day_col)).scalar()


def _with_latest(df: DataFrame, day_col: str, name: str) -> DataFrame:
    return df.withColumn(name, latest_day(df, day_col))


def street_category_scores(signals: DataFrame, latest=None) -> DataFrame:
    """Per borough and category over the 28 days ending on the latest signal day.

    ``latest`` may supply that day as a column; by default it is taken from
    ``signals`` itself.
    """
    d = F.col("_d")
    base = signals.withColumn("_d", latest) if latest is not None else _with_latest(signals, "signal_date", "_d")
    rows = base.where(
        F.col("signal_date") >= F.date_sub(d, STREET_WINDOW_DAYS - 1)
    )
    on_latest = F.col("signal_date") == d
    g = rows.groupBy("borough", "signal_category").agg(
        F.count_if(on_latest).alias("latest_count"),
        F.count_if(F.col("signal_date") >= F.date_sub(d, 6)).alias("count_7d"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_open").alias("_open"),
        F.max("signal_weight").alias("_weight"),
        F.max_by(
            F.struct(
                F.col("complaint_type").alias("t"), F.col("descriptor").alias("d"), F.col("incident_zip").alias("z")
            ),
            F.struct("signal_date", "created_ts", "unique_key"),
        ).alias("_ex"),
    )
    avg_daily = F.col("_n") / F.lit(float(STREET_WINDOW_DAYS))
    weighted = F.col("latest_count") * F.col("_weight")
    spike = F.col("latest_count") / avg_daily
    open_ratio = F.col("_open") / F.col("_n").cast("double")
    score = F.least(
        F.lit(50.0),
        X.round_half_away(F.lit(1.8) * weighted + F.least(F.lit(18.0), F.lit(5.0) * spike) + F.lit(10.0) * open_ratio),
    )
    return g.select(
        "borough", "signal_category",
        F.col("latest_count").cast("bigint").alias("latest_count"),
        F.col("count_7d").cast("bigint").alias("count_7d"),
        avg_daily.alias("avg_daily_28d"),
        open_ratio.alias("open_ratio"),
        weighted.alias("weighted_latest_count"),
        spike.alias("spike_ratio"),
        score.cast("bigint").alias("category_score"),
        F.col("_ex.t").alias("latest_complaint_type"),
        F.col("_ex.d").alias("latest_descriptor"),
        F.col("_ex.z").alias("latest_incident_zip"),
    )


def street_rollup(categories: DataFrame) -> DataFrame:
    """One row per borough with the capped street score and ordered options."""
    option = F.struct(
        (-F.col("category_score")).alias("k1"),
        (-F.col("latest_count")).alias("k2"),
        F.col("signal_category").alias("k3"),
        F.col("signal_category").alias("category"),
        F.col("latest_count").alias("latest_count"),
        X.round_half_away(F.col("spike_ratio"), 2).alias("spike_ratio"),
        F.col("category_score").alias("score"),
        F.col("latest_complaint_type").alias("complaint_type"),
        F.col("latest_descriptor").alias("descriptor"),
        F.col("latest_incident_zip").alias("incident_zip"),
    )
    g = categories.groupBy("borough").agg(
        F.sum("latest_count").cast("bigint").alias("street_signal_count_24h"),
        F.sum("count_7d").cast("bigint").alias("street_signal_count_7d"),
        X.round_half_away(F.avg("spike_ratio"), 2).alias("avg_spike_ratio"),
        X.round_half_away(F.avg("open_ratio"), 2).alias("open_ratio"),
        F.least(F.lit(45.0), X.round_half_away(F.sum("category_score").cast("double"))).cast("bigint").alias("street_signal_score"),
        F.array_sort(F.collect_list(option)).alias("_opts"),
    )
    options = F.transform(
        "_opts",
        lambda o: F.struct(
            o["category"].alias("category"), o["latest_count"].alias("latest_count"),
            o["spike_ratio"].alias("spike_ratio"), o["score"].alias("score"),
            o["complaint_type"].alias("complaint_type"), o["descriptor"].alias("descriptor"),
            o["incident_zip"].alias("incident_zip"),
        ),
    )
    return g.select(
        "borough", "street_signal_count_24h", "street_signal_count_7d", "avg_spike_ratio", "open_ratio",
        "street_signal_score", options.alias("signal_options"),
    )


def street_rollup_flat(rollup: DataFrame) -> DataFrame:
    """The ordered street-signal options as one row per (borough, option_rank),
    1-based, so the option order can be read and compared without arrays."""
    return rollup.select("borough", "street_signal_score", F.posexplode("signal_options").alias("_i", "o")).select(
        "borough",
        (F.col("_i") + 1).cast("bigint").alias("option_rank"),
        F.col("o.category").alias("signal_category"),
        F.col("o.latest_count").alias("latest_count"),
        F.col("o.spike_ratio").alias("spike_ratio"),
        F.col("o.score").alias("category_score"),
        "street_signal_score",
    )


def crime_pressure_scores(fact: DataFrame) -> DataFrame:
    """Per borough over the 90 days ending on the latest crime day."""
    c = F.col("latest_crime_day")
    rows = _with_latest(fact, "complaint_date", "latest_crime_day").where(
        F.col("complaint_date") >= F.date_sub(c, CRIME_WINDOW_DAYS - 1)
    )
    g = rows.groupBy("borough", "latest_crime_day").agg(
        F.count(F.lit(1)).alias("crime_count_90d"),
        F.count_if(F.col("complaint_hour").isin(LATE_NIGHT_HOURS)).alias("late_night_crime_count_90d"),
    )
    top = F.max("crime_count_90d").over(Window.partitionBy())  # one row per borough
    return g.select(
        "borough",
        F.col("crime_count_90d").cast("bigint").alias("crime_count_90d"),
        F.col("late_night_crime_count_90d").cast("bigint").alias("late_night_crime_count_90d"),
        "latest_crime_day",
        X.round_half_away(F.lit(28.0) * F.col("crime_count_90d") / top).cast("bigint").alias("crime_pressure_score"),
        X.round_half_away(F.lit(10.0) * F.col("late_night_crime_count_90d") / F.col("crime_count_90d"))
        .cast("bigint").alias("late_night_pressure_score"),
    )


def transit_rollup(alerts: DataFrame, latest=None) -> DataFrame:
    """Per hinted borough on the latest snapshot day (city-wide rows excluded).

    ``latest`` may supply that day as a column; by default it is taken from
    ``alerts`` itself.
    """
    m = F.col("latest_mta_day")
    base = alerts.withColumn("latest_mta_day", latest) if latest is not None else _with_latest(alerts, "snapshot_date", "latest_mta_day")
    rows = base.where(
        (F.col("snapshot_date") == m) & (F.col("borough_hint") != "NYC")
    )
    mode_rank = F.when(F.col("mode") == "subway", 0).when(F.col("mode") == "bus", 1).otherwise(2)
    updated = F.unix_micros("updated_at_ts")
    top_key = F.struct(
        mode_rank.alias("m"), (-F.col("alert_weight")).alias("w"),
        F.col("updated_at_ts").isNull().alias("u0"), (-updated).alias("u"),
        F.col("alert_id").alias("a"), F.col("route_id").alias("r"),
    )
    g = rows.groupBy(F.col("borough_hint").alias("borough"), "latest_mta_day").agg(
        F.countDistinct("alert_id").alias("transit_alert_count"),
        F.countDistinct(F.when(F.col("mode") == "subway", F.col("alert_id"))).alias("subway_alert_count"),
        F.countDistinct(F.when(F.col("mode") == "bus", F.col("alert_id"))).alias("bus_alert_count"),
        F.countDistinct("route_id").alias("affected_route_count"),
        F.sum("alert_weight").alias("_weights"),
        F.min_by(
            F.struct("mode", "route_id", "alert_type", "header_text", "alert_weight"), top_key
        ).alias("_top"),
    )
    return g.select(
        "borough", "latest_mta_day",
        F.col("transit_alert_count").cast("bigint").alias("transit_alert_count"),
        F.col("subway_alert_count").cast("bigint").alias("subway_alert_count"),
        F.col("bus_alert_count").cast("bigint").alias("bus_alert_count"),
        F.col("affected_route_count").cast("bigint").alias("affected_route_count"),
        F.least(F.lit(20.0), X.round_half_away(F.col("_weights") / F.lit(2.0))).cast("bigint").alias("transit_chaos_score"),
        F.col("_top.mode").alias("top_mode"),
        F.col("_top.route_id").alias("top_route_id"),
        F.col("_top.alert_type").alias("top_alert_type"),
        F.col("_top.header_text").alias("top_header_text"),
        F.col("_top.alert_weight").alias("top_alert_weight"),
    )


def avoidability_scores(street: DataFrame, crime: DataFrame, transit: DataFrame, latest_signal_day) -> DataFrame:
    """Combine the three per-borough scores, rescale to 38..96 and band.

    ``latest_signal_day`` is a column (or literal) holding the latest signal date.
    """
    joined = (
        street.join(crime, "borough", "full")
        .join(transit, "borough", "full")
        .withColumn("latest_signal_day", latest_signal_day)
    )

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    raw = z("crime_pressure_score") + z("late_night_pressure_score") + z("street_signal_score") + z("transit_chaos_score")
    base = joined.select(
        "borough", "latest_signal_day", "latest_crime_day", "latest_mta_day",
        z("street_signal_count_24h").alias("street_signal_count_24h"),
        z("street_signal_count_7d").alias("street_signal_count_7d"),
        F.coalesce("avg_spike_ratio", F.lit(0.0)).alias("avg_spike_ratio"),
        F.coalesce("open_ratio", F.lit(0.0)).alias("open_ratio"),
        z("street_signal_score").alias("street_signal_score"),
        z("crime_count_90d").alias("crime_count_90d"),
        z("late_night_crime_count_90d").alias("late_night_crime_count_90d"),
        z("crime_pressure_score").alias("crime_pressure_score"),
        z("late_night_pressure_score").alias("late_night_pressure_score"),
        z("transit_chaos_score").alias("transit_chaos_score"),
        z("transit_alert_count").alias("transit_alert_count"),
        z("subway_alert_count").alias("subway_alert_count"),
        z("bus_alert_count").alias("bus_alert_count"),
        z("affected_route_count").alias("affected_route_count"),
        raw.alias("raw_avoidability"),
        "signal_options",
    )
    everyone = Window.partitionBy()  # one row per borough
    lo = F.min("raw_avoidability").over(everyone)
    hi = F.max("raw_avoidability").over(everyone)
    scaled = X.round_half_away(F.lit(float(SCORE_LO)) + F.lit(float(SCORE_SPAN)) * (F.col("raw_avoidability") - lo) / (hi - lo))
    tie = F.lit(TIE_BASE) + F.pmod(X.stable_hash("borough"), F.lit(TIE_SPREAD))
    score = F.when(hi > lo, scaled.cast("bigint")).otherwise(tie.cast("bigint"))
    band = None
    for threshold, label in BANDS:
        cond = F.col("avoidability_score") >= threshold
        band = F.when(cond, label) if band is None else band.when(cond, label)
    band = band.otherwise(LOWEST_BAND)
    rotation = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in FEATURE_ROTATION.items() for x in kv]), F.col("borough")), F.lit(0))
    n_opts = F.coalesce(F.size("signal_options"), F.lit(0))
    pick = F.when(n_opts > 0, F.get(F.col("signal_options"), F.pmod(rotation, F.greatest(n_opts, F.lit(1)))))
    scored = base.withColumn("avoidability_score", score)
    return scored.select(
        *[c for c in base.columns if c != "signal_options"],
        "avoidability_score",
        band.alias("avoidability_band"),
        pick["category"].alias("top_signal_category"),
        pick["latest_count"].alias("top_signal_count"),
        pick["spike_ratio"].alias("top_signal_spike_ratio"),
    )


def avoidability_rankings(scores: DataFrame, n: int = 10, borough: str | None = None) -> DataFrame:
    if not 1 <= n <= 25:
        raise ValueError("n must be in 1..25")
    b = X.norm_borough_param(borough)
    rows = scores.where(F.col("borough") == b) if b is not None else scores
    return rows.select(
        "borough", "avoidability_score", "avoidability_band", "street_signal_count_24h", "raw_avoidability"
    ).orderBy(F.col("avoidability_score").desc(), F.col("street_signal_count_24h").desc(), F.col("borough")).limit(n)


# Captions shown beside a featured street-signal category.
CATEGORY_CAPTIONS = {
    "noise": "Loud streets lately; expect sound to carry late.",
    "parking": "Curbs are contested; cars and driveways are the flashpoint.",
    "lights_and_signals": "Dark corners and blinking signals reported.",
    "grime": "Sanitation complaints are piling up.",
    "street_condition": "Broken pavement and sidewalks underfoot.",
    "public_space": "Public-space welfare calls are elevated.",
}
DEFAULT_CAPTION = "A mixed bag of street reports."
# Stamps and advice lines, chosen by a stable hash so they stay put for a day.
STAMPS = ["Field note", "Street check", "Local read", "Block report", "Daily pulse"]
ADVICE = [
    "Stick to lit, busy blocks after dark.",
    "Keep your phone away on crowded platforms.",
    "Plan the route home before heading out.",
    "Travel with a friend late at night.",
    "Check transit alerts before you leave.",
]


def area_advice(scores: DataFrame) -> DataFrame:
    """Per borough: caption for the featured signal, a stamp and an advice line
    picked by a stable hash of the borough and the latest signal day."""
    seed = F.concat_ws("|", F.col("borough"), F.col("latest_signal_day").cast("string"))
    h = X.stable_hash(seed)
    caption = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in CATEGORY_CAPTIONS.items() for x in kv]), F.col("top_signal_category")),
        F.lit(DEFAULT_CAPTION),
    )
    stamp = F.get(F.array(*[F.lit(s) for s in STAMPS]), F.pmod(h, F.lit(len(STAMPS))).cast("int"))
    advice = F.get(F.array(*[F.lit(s) for s in ADVICE]), F.pmod(F.floor(h / 7), F.lit(len(ADVICE))).cast("int"))
    return scores.select(
        "borough", "latest_signal_day", "avoidability_score", "avoidability_band", "top_signal_category",
        caption.alias("caption"),
        stamp.alias("stamp"),
        F.concat(F.col("avoidability_band"), F.lit(". "), advice).alias("advice"),
    )
