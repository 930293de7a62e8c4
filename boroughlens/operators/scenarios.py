"""Risk-calculator scoring over a table of submitted scenarios.

Every choice maps to points through literal maps, which stay in generated
code.  The model inputs (one prediction per borough and hour, a fixed 120
rows for five boroughs) are broadcast to the scenario table, so scoring a
scenario table of any size needs no shuffle of that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X
from boroughlens.functions import lookups as L

CHOICES = ["location", "time_range", "activity", "awareness", "appearance", "movement", "environment", "group_context", "chaos"]
SCORE_MIN, SCORE_MAX = 1, 99
# Risk bands: (score below, band), lowest first; anything higher is VERY HIGH.
RISK_BANDS = [(40, "LOW"), (64, "MEDIUM"), (86, "HIGH")]
TOP_BAND = "VERY HIGH"
# Largest number of (borough, hour) predictions broadcast to the scenario table.
MAX_BROADCAST_PREDICTIONS = 100_000


def resolve_scenarios(scenarios: DataFrame) -> DataFrame:
    """Fill defaults, then resolve the location slug to a borough and the time bucket to an hour."""
    filled = scenarios.select(
        "scenario_id",
        *[F.coalesce(F.col(c), F.lit(L.SCENARIO_DEFAULTS[c])).alias(c) for c in CHOICES],
    )
    slug = F.regexp_replace(F.lower(X.strip("location")), "[ _]", "-")
    borough = L.lookup(L.location_map(), slug, L.DEFAULT_LOCATION_BOROUGH)
    hour = L.lookup(L.TIME_RANGE_HOURS, F.col("time_range"), L.DEFAULT_HOUR).cast("bigint")
    return filled.select("scenario_id", borough.alias("borough"), hour.alias("hour"), *CHOICES)


def _points(mapping: dict, c: str) -> Column:
    return L.lookup(mapping, F.col(c), 0).cast("bigint")


def behaviour_points(resolved: DataFrame) -> DataFrame:
    parts = [
        ("activity_points", L.ACTIVITY_POINTS, "activity"),
        ("awareness_points", L.AWARENESS_POINTS, "awareness"),
        ("appearance_points", L.APPEARANCE_POINTS, "appearance"),
        ("environment_points", L.ENVIRONMENT_POINTS, "environment"),
        ("group_points", L.GROUP_POINTS, "group_context"),
        ("chaos_points", L.CHAOS_POINTS, "chaos"),
    ]
    cols = [_points(m, c).alias(name) for name, m, c in parts]
    total = sum((_points(m, c) for _, m, c in parts), F.lit(0)).cast("bigint")
    return resolved.select("scenario_id", *cols, total.alias("behaviour_points"))


def witness_points(environment: Column, movement: Column, group: Column) -> Column:
    pts = (
        L.lookup(L.WITNESS_ENVIRONMENT, environment, 0)
        + L.lookup(L.WITNESS_MOVEMENT, movement, 0)
        + L.lookup(L.WITNESS_GROUP, group, 0)
        + F.when((environment == "crowded-chaos") & group.isin(L.CROWD_GROUPS), L.CROWD_POINTS).otherwise(0)
        + F.when((environment == "sketchy-quiet") & group.isin(L.SOLO_GROUPS), L.LONELY_POINTS).otherwise(0)
    )
    return pts.cast("bigint")


def comfort_points(resolved: DataFrame) -> DataFrame:
    time_pts = _points(L.TIME_POINTS, "time_range")
    witness = witness_points(F.col("environment"), F.col("movement"), F.col("group_context"))
    return resolved.select(
        "scenario_id",
        time_pts.alias("time_points"),
        witness.alias("witness_points"),
        (time_pts + witness).cast("bigint").alias("comfort_points"),
        _points(L.ROUTE_POINTS, "movement").alias("route_points"),
    )


def calibration_bounds(spark: SparkSession) -> DataFrame:
    """Smallest and largest raw total over every combination of options.

    Only environment, group and movement interact (through the witness
    terms), so their 5 x 6 x 7 combinations are enumerated; every other
    choice adds independently and contributes its own min and max.  The
    result equals a scan of all 1,092,000 combinations.
    """
    # Interacting choices: the 5 x 6 x 7 = 210 combinations of three fixed
    # option lists, enumerated with explode.
    def opts(name, mapping):
        return F.array(*[F.struct(F.lit(k).alias("k"), F.lit(int(v)).alias("v")) for k, v in mapping.items()])

    combos = (
        spark.range(1)
        .select(F.explode(opts("environment", L.ENVIRONMENT_POINTS)).alias("e"))
        .select("e", F.explode(opts("group_context", L.GROUP_POINTS)).alias("g"))
        .select("e", "g", F.explode(opts("movement", L.ROUTE_POINTS)).alias("m"))
    )
    inter = combos.select(
        (F.col("e.v") + F.col("g.v") + witness_points(F.col("e.k"), F.col("m.k"), F.col("g.k"))).alias("v")
    ).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    independent = [L.ACTIVITY_POINTS, L.AWARENESS_POINTS, L.APPEARANCE_POINTS, L.CHAOS_POINTS, L.TIME_POINTS]
    lo_rest = sum(min(m.values()) for m in independent)
    hi_rest = sum(max(m.values()) for m in independent)
    stack_lo = L.BASELINE_MIN + 0 + 0 + min(L.ROUTE_POINTS.values())
    stack_hi = L.BASELINE_MAX + L.AREA_MAX + L.RECENT_MAX + max(L.ROUTE_POINTS.values())
    swing_min = (F.col("lo") + F.lit(lo_rest)).cast("bigint")
    swing_max = (F.col("hi") + F.lit(hi_rest)).cast("bigint")
    return inter.select(
        swing_min.alias("swing_min"), swing_max.alias("swing_max"),
        (swing_min + F.lit(stack_lo)).alias("raw_min"), (swing_max + F.lit(stack_hi)).alias("raw_max"),
    )


def _broadcast_checked(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; else leave the join to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def scenario_points(resolved: DataFrame, predictions: DataFrame, recent: DataFrame) -> DataFrame:
    """Raw points per scenario, in one projection of ``resolved`` after a
    broadcast join, so a large scenario table is read once and never shuffled.

    ``predictions``: (borough, hour, predicted_crime_pressure_score), one row
    per borough and hour.  ``recent``: (borough, hour, recent_14d_incidents).
    Missing values count as 0.
    """
    model = predictions.select("borough", "hour", F.col("predicted_crime_pressure_score").alias("_p")).join(
        recent.select("borough", "hour", F.col("recent_14d_incidents").alias("_r")), ["borough", "hour"], "full"
    )
    inputs = _broadcast_checked(model, MAX_BROADCAST_PREDICTIONS)
    rows = resolved.join(inputs, ["borough", "hour"], "left")
    p = F.coalesce(F.col("_p"), F.lit(0.0))
    r = F.coalesce(F.col("_r"), F.lit(0))
    baseline = F.greatest(F.lit(L.BASELINE_MIN), F.least(F.lit(L.BASELINE_MAX), X.round_half_even(F.lit(L.BASELINE_FACTOR) * p).cast("bigint")))
    area = F.least(F.lit(L.AREA_MAX), X.round_half_even(F.lit(L.AREA_FACTOR) * p).cast("bigint")) + F.least(
        F.lit(L.RECENT_MAX), F.floor(r / F.lit(L.RECENT_PER_POINT)).cast("bigint")
    )
    behaviour = sum(
        (_points(m, c) for m, c in [
            (L.ACTIVITY_POINTS, "activity"), (L.AWARENESS_POINTS, "awareness"), (L.APPEARANCE_POINTS, "appearance"),
            (L.ENVIRONMENT_POINTS, "environment"), (L.GROUP_POINTS, "group_context"), (L.CHAOS_POINTS, "chaos"),
        ]),
        F.lit(0),
    )
    comfort = _points(L.TIME_POINTS, "time_range") + witness_points(F.col("environment"), F.col("movement"), F.col("group_context"))
    route = _points(L.ROUTE_POINTS, "movement")
    out = rows.select(
        "scenario_id",
        p.alias("predicted_pressure"),
        baseline.cast("bigint").alias("baseline_points"),
        area.cast("bigint").alias("area_points"),
        route.alias("route_points"),
        behaviour.cast("bigint").alias("behaviour_points"),
        comfort.cast("bigint").alias("comfort_points"),
    )
    return out.select(
        "*",
        (F.col("baseline_points") + F.col("area_points") + F.col("route_points") + F.col("behaviour_points")
         + F.col("comfort_points")).cast("bigint").alias("raw_points"),
    )


def risk_scores(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rescale raw points to 1..99 and band them.  ``bounds`` is one row."""
    b = bounds.first()
    lo, hi = int(b["raw_min"]), int(b["raw_max"])
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("raw_points") - F.lit(lo)) / F.lit(float(hi - lo))))
    score = F.least(F.lit(SCORE_MAX), F.greatest(F.lit(SCORE_MIN), X.round_half_even(F.lit(1.0) + F.lit(98.0) * t).cast("bigint")))
    band = None
    for below, label in RISK_BANDS:
        cond = F.col("risk_score") < below
        band = F.when(cond, label) if band is None else band.when(cond, label)
    band = band.otherwise(TOP_BAND)
    return points.select("scenario_id", "raw_points", score.cast("bigint").alias("risk_score")).select(
        "*", band.alias("risk_band")
    )


# Receipt line labels, in their fixed position order.
RECEIPT_LINES = [
    ("baseline_points", "Model crime pressure"),
    ("area_points", "Area and recent incidents"),
    ("route_points", "Route choice"),
    ("behaviour_points", "Behaviour choices"),
    ("comfort_points", "Time of day and witnesses"),
]
HEADLINES = [
    ("solo", "Going solo is the biggest lever here."),
    ("awareness", "Tuning in to your surroundings would help most."),
    ("late", "The hour is doing most of the damage."),
    ("default", "A fairly ordinary outing; stay alert."),
]


# What each risk band tells the asker: verdict and persona.
BAND_VERDICTS = {
    "LOW": ("You're chilling", "Daytime Bubble"),
    "MEDIUM": ("Keep your head up", "Busy but Watchful"),
    "HIGH": ("Eyes up. Phone down.", "Classic NYC Chaos"),
    "VERY HIGH": ("Respectfully... go home", "Late Night Gamble Zone"),
}


def scenario_verdicts(scores: DataFrame) -> DataFrame:
    """Scored scenarios with the verdict and persona of their risk band."""
    said = [F.element_at(F.create_map(*(F.lit(x) for band, pair in BAND_VERDICTS.items() for x in (band, pair[i]))), F.col("risk_band")) for i in (0, 1)]
    return scores.select("scenario_id", "risk_score", "risk_band", said[0].alias("verdict"), said[1].alias("persona"))


def explain_scenarios(points: DataFrame, scores: DataFrame, resolved: DataFrame, top_offenses: DataFrame, features: DataFrame) -> DataFrame:
    """Receipt lines ordered by absolute points (stable by position), a
    headline, the borough's recent top offenses and the model's top features.

    ``top_offenses`` has one array per borough and ``features`` holds at
    most five rows, so both are broadcast.
    """
    lines = F.array(*[
        F.struct(F.lit(-1).alias("_k"), F.lit(i).alias("position"), F.lit(label).alias("label"), F.col(c).alias("points"))
        for i, (c, label) in enumerate(RECEIPT_LINES)
    ])
    keyed = F.transform(lines, lambda s: s.withField("_k", -F.abs(s["points"])))
    ordered = F.transform(
        F.array_sort(keyed), lambda s: F.struct(s["label"].alias("label"), s["points"].alias("points"))
    )
    low_awareness = F.col("awareness").isin("vibing-not-observing", "main-character-energy", "wired-but-tired")
    late = F.col("time_range").isin("late-night-decisions", "you-should-probably-be-home")
    headline = (
        F.when(F.col("group_context").isin(L.SOLO_GROUPS), HEADLINES[0][1])
        .when(low_awareness, HEADLINES[1][1])
        .when(late, HEADLINES[2][1])
        .otherwise(HEADLINES[3][1])
    )
    feats = features.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("gain")).alias("k"), F.col("feature").alias("f")))),
            lambda s: s["f"],
        )
    ).scalar()
    rows = (
        points.join(scores.select("scenario_id", "risk_score", "risk_band"), "scenario_id")
        .join(resolved.select("scenario_id", "borough", "awareness", "time_range", "group_context"), "scenario_id")
        .join(top_offenses, "borough", "left")
        .withColumn("top_features", feats)
    )
    return rows.select(
        "scenario_id", "borough", "raw_points", "risk_score", "risk_band",
        ordered.alias("receipt"),
        headline.alias("headline"),
        F.coalesce("top_offenses", F.array().cast("array<struct<offense_description:string,crime_count:bigint>>")).alias("top_offenses"),
        "top_features",
    )
