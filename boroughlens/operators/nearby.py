"""Crimes close to street signals, in place and time.

Places are put into grid cells twice as wide as the search radius, and days
into blocks half as long as the search time.  A signal lies in one cell and
block; a crime is copied to those within its reach, two along each side and
three in time.  Events and
signals at the same spot and day are counted together before they meet: a busy
building costs one row a day, however many records it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boroughlens.operators.avoidability import LATE_NIGHT_HOURS
from boroughlens.operators.silver import NYC_LAT, NYC_LON

EARTH_RADIUS_M = 6_371_000
SIGNAL_COLUMNS = ("unique_key", "signal_date", "borough", "signal_category", "latitude", "longitude")


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def reach(radius_m: float) -> tuple[float, float]:
    """Degrees of latitude and longitude within which all points of the city lie that are closer than the radius."""
    high = math.degrees(max(radius_m, 1.0) / EARTH_RADIUS_M) * 1.001
    return high, high / math.cos(math.radians(NYC_LAT[1] + high))


def crime_near_signals(signals: DataFrame, events: DataFrame, radius_m: float = 250, days: int = 30) -> DataFrame:
    """Per located street signal, the crimes within ``radius_m`` from its day up to ``days`` days later.

    Signals without coordinates inside the city are left out; those without a
    crime nearby have zeros.  ``late_night_crime_count`` counts events from 20 to
    4 o'clock.
    """
    if radius_m < 0 or days < 0:
        raise ValueError("radius and days must not be negative")
    located = signals.where(F.col("latitude").between(*NYC_LAT) & F.col("longitude").between(*NYC_LON))
    high, wide = reach(radius_m)
    axes = {"row": ("latitude", high, 2 * high), "column": ("longitude", wide, 2 * wide)}
    block = lambda day: F.floor(F.unix_date(day) / (days // 2 + 1))
    crimes = events.groupBy("latitude", "longitude", F.col("complaint_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("complaint_hour").isin(LATE_NIGHT_HOURS)).alias("late")
    ).withColumn("block", F.explode(F.sequence(block(F.date_sub("day", days)), block(F.col("day")))))
    for name, (place, far, size) in axes.items():
        crimes = crimes.withColumn(name, F.explode(F.sequence(F.floor((F.col(place) - far) / size), F.floor((F.col(place) + far) / size))))
    spots = located.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "signal_date").distinct().select(
        "*", F.floor(F.col("lat") / axes["row"][2]).alias("row"), F.floor(F.col("lon") / axes["column"][2]).alias("column"), block("signal_date").alias("block"),
    )
    near = spots.join(crimes, ["row", "column", "block"]).where(
        F.col("day").between(F.col("signal_date"), F.date_add("signal_date", days))
        & (F.abs(F.col("lat") - F.col("latitude")) <= high) & (F.abs(F.col("lon") - F.col("longitude")) <= wide)
        & (distance_m(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= radius_m)
    )
    counts = near.groupBy(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "signal_date").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    return located.join(counts, ["latitude", "longitude", "signal_date"], "left").select(
        "unique_key", "signal_date", "borough", "signal_category",
        F.coalesce("n", F.lit(0)).alias("crime_count"), F.coalesce("late", F.lit(0)).alias("late_night_crime_count"),
    )
