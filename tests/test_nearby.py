"""Crimes near street signals, against distances between all pairs of a small made-up table."""

import datetime as dt
import math
import random

import pytest

from boroughlens.operators import nearby


def metres(a, b):
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * nearby.EARTH_RADIUS_M * math.asin(math.sqrt(h))


@pytest.mark.parametrize("radius, days", [(250, 30), (0, 0), (900, 3)])
def test_counts_equal_all_pairs(spark, radius, days):
    draw = random.Random(radius)
    start = dt.date(2026, 1, 1)
    spots = [(40.9499 - draw.random() * 0.01, -73.9 + draw.random() * 0.01) for _ in range(40)]
    place = lambda: (40.7, -73.9) if draw.random() < 0.3 else draw.choice(spots)  # one corner holds a third of all rows
    signals = [(str(i), start + dt.timedelta(days=draw.randrange(40)), "BRONX", "noise", *place()) for i in range(150)]
    signals += [("out", start, "BRONX", "noise", 39.0, -73.9), ("none", start, "BRONX", "noise", None, None)]
    events = [(start + dt.timedelta(days=draw.randrange(60)), draw.randrange(24), *place()) for _ in range(400)]
    got = nearby.crime_near_signals(
        spark.createDataFrame(signals, "unique_key string, signal_date date, borough string, signal_category string, latitude double, longitude double"),
        spark.createDataFrame(events, "complaint_date date, complaint_hour bigint, latitude double, longitude double"), radius, days,
    )
    want = {}
    for key, day, _, _, *spot in signals[:150]:
        near = [hour for when, hour, *where in events if 0 <= (when - day).days <= days and metres(spot, where) <= radius]
        want[key] = (len(near), sum(h >= 20 or h < 4 for h in near))
    assert {r.unique_key: (r.crime_count, r.late_night_crime_count) for r in got.collect()} == want
    assert any(n for n, _ in want.values())
