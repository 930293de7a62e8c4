"""Queries without reference SQL, checked against plain-Python versions over
the smallest tables: feed parsing, alert flattening, roll-ups and scores."""

from __future__ import annotations

import datetime as dt
import email.utils
import html
import json
import math
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from boroughlens.functions import lookups as L
from boroughlens.plans import jobs
from boroughlens.plans import tables as T


def _collapse(s):
    return re.sub(r"\s+", " ", s).strip() if s else ""


def test_parse_news_items_matches_element_tree(spark, small_dir):
    docs = T.raw(spark, small_dir, "news_feeds").collect()
    expected = []
    for d in docs:
        channel = ET.fromstring(d.xml).find("channel")
        for pos, item in enumerate(channel.findall("item")):
            def text(tag):
                el = item.find(tag)
                return None if el is None else (el.text or "")
            pub = text("pubDate")
            try:
                ts = email.utils.parsedate_to_datetime(pub).astimezone(dt.timezone.utc).replace(tzinfo=None) if pub else None
            except (TypeError, ValueError):
                ts = None
            expected.append((d.doc_id, pos, _collapse(text("title")), _collapse(text("description")),
                             (text("link") or "").strip(), ts, pub))
    got = [(r.doc_id, r.position, r.title, r.description, r.url, r.published_at, r.published_raw)
           for r in jobs.parse_news_items(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _flatten_alerts(rows):
    out = []
    for r in rows:
        p = json.loads(r.payload)
        header_ts = p.get("header", {}).get("timestamp")

        def ts(v):
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(v)) if v and re.fullmatch(r"-?\d+", v) else None

        for e in p.get("entity") or []:
            a = e.get("alert") or {}
            merc = a.get("transit_realtime.mercury_alert") or {}
            trans = (a.get("header_text") or {}).get("translation") or []
            en = [t for t in trans if t.get("language") == "en"]
            head = (en[0].get("text") if en else (trans[0].get("text") if trans else "")) or ""
            informed = a.get("informed_entity") or []
            routes = ",".join(sorted({x.get("route_id") for x in informed if x.get("route_id")}))
            agencies = ",".join(sorted({x.get("agency_id") for x in informed if x.get("agency_id")}))
            periods = a.get("active_period") or [{}]
            for per in periods:
                out.append((r.snapshot_ts, ts(header_ts), r.mode, e.get("id") or "", merc.get("alert_type") or "Service Alert",
                            html.unescape(head).strip(), routes, agencies, ts(per.get("start")), ts(per.get("end")),
                            ts(merc.get("created_at")), ts(merc.get("updated_at")), len(informed)))
    return out


def test_ingest_transit_alerts_matches_python(spark, small_dir):
    expected = _flatten_alerts(T.raw(spark, small_dir, "alert_feeds").collect())
    got = [tuple(r) for r in jobs.ingest_transit_alerts(spark, small_dir).collect()]
    assert Counter(got) == Counter(expected)


def test_transit_rollup_matches_python(spark, small_dir):
    alerts = jobs.clean_transit_alerts(spark, small_dir).collect()
    m = max(a.snapshot_date for a in alerts)
    rows = [a for a in alerts if a.snapshot_date == m and a.borough_hint != "NYC"]
    by = defaultdict(list)
    for a in rows:
        by[a.borough_hint].append(a)
    got = {r.borough: r for r in jobs.transit_rollup(spark, small_dir).collect()}
    assert set(got) == set(by)
    for b, rs in by.items():
        g = got[b]
        assert g.transit_alert_count == len({a.alert_id for a in rs})
        assert g.subway_alert_count == len({a.alert_id for a in rs if a.mode == "subway"})
        assert g.affected_route_count == len({a.route_id for a in rs})
        half = sum(a.alert_weight for a in rs) / 2
        assert g.transit_chaos_score == min(20, math.floor(half + 0.5))
        rank = {"subway": 0, "bus": 1}
        best = min(rs, key=lambda a: (rank.get(a.mode, 2), -a.alert_weight, a.updated_at_ts is None,
                                      -(a.updated_at_ts.timestamp() if a.updated_at_ts else 0), a.alert_id, a.route_id))
        assert (g.top_mode, g.top_alert_weight) == (best.mode, best.alert_weight)


def test_street_rollup_and_scores_match_python(spark, small_dir):
    cats = jobs.street_category_scores(spark, small_dir).collect()
    roll = {r.borough: r for r in jobs.street_rollup(spark, small_dir).collect()}
    by = defaultdict(list)
    for c in cats:
        by[c.borough].append(c)

    def r2(x):
        return math.floor(abs(x) * 100 + 0.5) / 100 * (1 if x >= 0 else -1)

    for b, cs in by.items():
        r = roll[b]
        assert r.street_signal_count_24h == sum(c.latest_count for c in cs)
        assert r.street_signal_score == min(45, sum(c.category_score for c in cs))
        assert r.open_ratio == pytest.approx(r2(sum(c.open_ratio for c in cs) / len(cs)))
        order = sorted(cs, key=lambda c: (-c.category_score, -c.latest_count, c.signal_category))
        assert [o.category for o in r.signal_options] == [c.signal_category for c in order]


def test_avoidability_scores_match_components(spark, small_dir):
    scores = jobs.avoidability_scores(spark, small_dir).collect()
    raws = [s.raw_avoidability for s in scores]
    lo, hi = min(raws), max(raws)
    for s in scores:
        assert s.raw_avoidability == s.crime_pressure_score + s.late_night_pressure_score + s.street_signal_score + s.transit_chaos_score
        if hi > lo:
            assert s.avoidability_score == math.floor(38 + 58 * (s.raw_avoidability - lo) / (hi - lo) + 0.5)
        band = "I would avoid" if s.avoidability_score >= 82 else "Questionable vibes" if s.avoidability_score >= 62 else "Keep it moving" if s.avoidability_score >= 38 else "Probably fine"
        assert s.avoidability_band == band
    ranked = jobs.avoidability_rankings(spark, small_dir, n=3).collect()
    order = sorted(scores, key=lambda s: (-s.avoidability_score, -s.street_signal_count_24h, s.borough))[:3]
    assert [r.borough for r in ranked] == [o.borough for o in order]


def test_map_summary_matches_points(spark, small_dir):
    pts = jobs.map_points(spark, small_dir).collect()
    summary = jobs.map_summary(spark, small_dir).collect()
    counts = Counter(p.offense_family for p in pts)
    assert [s.offense_family for s in summary] == L.OFFENSE_FAMILY_ORDER
    assert [s.point_count for s in summary] == [counts.get(f, 0) for f in L.OFFENSE_FAMILY_ORDER]
    top = max(L.OFFENSE_FAMILY_ORDER, key=lambda f: (counts.get(f, 0), -L.OFFENSE_FAMILY_ORDER.index(f)))
    assert [s.offense_family for s in summary if s.is_top] == [top]
    assert {s.felony_count for s in summary} == {sum(1 for p in pts if p.law_category == "FELONY")}
    assert all(p.complaint_id in p.record_url and f"{p.latitude}%2C{p.longitude}" in p.map_url for p in pts)


def test_crime_overview_sections_agree(spark, small_dir):
    rows = jobs.crime_overview(spark, small_dir).collect()
    sec = defaultdict(dict)
    for r in rows:
        sec[r.section][r.label] = r.value
    by_borough = {r.borough: r.crime_count for r in jobs.crime_by_borough(spark, small_dir).collect()}
    assert sec["by_borough"] == {k: float(v) for k, v in by_borough.items()}
    assert sec["total"]["events"] == sum(by_borough.values())
    assert sum(sec["daily"].values()) == sec["total"]["events"]
    assert len(sec["map_sample"]) == min(1500, sec["total"]["events"])


def test_checks_report_planted_problems(spark):
    from boroughlens.operators import quality

    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", 3)], "k string, v int")
    nn = {(r.column_name, r.null_count, r.passed) for r in quality.check_not_null({"t": (df, ["k", "v"])}).collect()}
    assert nn == {("k", 1, False), ("v", 1, False)}
    dup = [(r.key_value, r.occurrences) for r in quality.check_unique(spark, {"t": (df, "k")}).collect()]
    assert dup == [("a", 2)]


def test_scenario_scores_match_python(spark, small_dir):
    points = {r.scenario_id: r for r in jobs.scenario_points(spark, small_dir).collect()}
    scores = {r.scenario_id: r for r in jobs.scenario_risk_scores(spark, small_dir).collect()}
    assert set(points) == set(scores)
    for sid, p in points.items():
        assert p.raw_points == p.baseline_points + p.area_points + p.route_points + p.behaviour_points + p.comfort_points
        assert 1 <= p.baseline_points <= 34
        t = min(1.0, max(0.0, (p.raw_points + 64) / 223))
        assert scores[sid].risk_score == min(99, max(1, round(1 + 98 * t)))


def test_transit_alert_weights_match_python(spark, small_dir):
    alerts = jobs.clean_transit_alerts(spark, small_dir).collect()
    groups = defaultdict(list)
    for a in alerts:
        groups[(a.snapshot_date, a.mode, a.alert_weight)].append(a)
    got = {(r.snapshot_date, r.mode, r.alert_weight): (r.alert_count, r.route_count, r.row_count)
           for r in jobs.transit_alert_weights(spark, small_dir).collect()}
    assert got == {k: (len({a.alert_id for a in v}), len({a.route_id for a in v}), len(v)) for k, v in groups.items()}


def test_receipts_add_up_to_raw_points(spark, small_dir):
    rows = jobs.explain_scenarios(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert sum(line.points for line in r.receipt) == r.raw_points
        sizes = [abs(line.points) for line in r.receipt]
        assert sizes == sorted(sizes, reverse=True)
        assert len(r.top_features) == 5


def test_results_ignore_input_order_and_partitioning(spark, small_dir):
    from boroughlens.operators import silver

    bronze = T.bronze_crime(spark, small_dir)
    a = silver.clean_crime_events(bronze).collect()
    b = silver.clean_crime_events(bronze.repartition(7).sortWithinPartitions("fetched_at", ascending=False)).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def _first(counts: Counter):
    """The largest count; of equal ones the first by name."""
    return min(((-n, name) for name, n in counts.items()), default=(0, None))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_headline_metrics_match_plain_counts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    events = T.crime_fact(spark, folder).collect()
    people = {r.borough: r.total_population for r in T.boroughs(spark, folder).collect()}
    junk = {"", "(NULL)", "NULL", "N/A", "UNKNOWN", "UNSPECIFIED", "OTHER"}
    offense = _first(Counter(e.offense_description for e in events if (e.offense_description or "").strip().upper() not in junk))
    boroughs = Counter(e.borough for e in events)
    busiest = _first(boroughs)
    rate = min((-n * 100000.0 / people[b], b) for b, n in boroughs.items() if people.get(b))
    peak = _first(Counter((e.complaint_day_of_week, e.complaint_hour) for e in events))
    got = jobs.headline_metrics(spark, folder).first()
    assert (got.total_crimes, got.lead_offense, got.lead_offense_count) == (len(events), offense[1], -offense[0])
    assert (got.top_borough, got.top_borough_count, got.highest_rate_borough) == (busiest[1], -busiest[0], rate[1])
    assert got.highest_rate_per_100k == pytest.approx(-rate[0])
    days = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    assert (got.peak_weekday, got.peak_hour, got.peak_cell_count) == (days[peak[1][0] - 1], peak[1][1], -peak[0])


def test_headline_metrics_of_an_empty_window(spark, small_dir):
    got = jobs.headline_metrics(spark, small_dir, dt.date(1900, 1, 1), dt.date(1900, 1, 2)).first()
    assert (got.total_crimes, got.lead_offense, got.lead_offense_count, got.top_borough, got.peak_hour) == (0, "All events", 0, None, None)


def test_complaint_overview_matches_plain_counts(spark, small_dir):
    rows = T.complaint_fact(spark, small_dir).where("complaint_created_date IS NOT NULL").collect()
    got = defaultdict(dict)
    for r in jobs.complaint_overview(spark, small_dir).collect():
        got[r.section][r.label] = r.value
    assert got["total"] == {"gold": len(rows)}
    assert got["by_borough"] == Counter(r.borough for r in rows)
    assert got["daily"] == Counter(str(r.complaint_created_date) for r in rows)
    types = Counter(r.complaint_type for r in rows)
    assert got["top_types"] and all(types[name] == n for name, n in got["top_types"].items())
    assert sorted(got["top_types"].values()) == sorted(types.values())[-len(got["top_types"]):]


def test_complaint_overview_of_an_empty_window(spark, small_dir):
    day = dt.date(1900, 1, 1)
    assert [tuple(r) for r in jobs.complaint_overview(spark, small_dir, day, day).collect()] == [("total", "none", 0)]


def test_area_advice_covers_every_ranked_borough(spark, small_dir):
    advice = jobs.area_advice(spark, small_dir).collect()
    ranked = {r.borough for r in jobs.avoidability_scores(spark, small_dir).collect()}
    assert len(advice) == len(ranked) and {r.borough for r in advice} == ranked
    assert all(value for r in advice for value in r if isinstance(value, str))


def test_predictions_carry_the_recent_offenses_of_their_borough(spark, small_dir, monkeypatch):
    made_up = spark.createDataFrame(
        [("BROOKLYN", 3, dt.date(2026, 5, 1), 1.5), ("NOWHERE", 3, dt.date(2026, 5, 1), 0.5)],
        "borough string, hour bigint, feature_date date, predicted_crime_pressure_score double",
    )
    monkeypatch.setattr(jobs, "_predictions", lambda *args: made_up)
    got = {r.borough: [tuple(o) for o in r.top_offenses] for r in jobs.attach_top_offenses(spark, small_dir).collect()}
    recent = [r for r in jobs.recent_top_offenses(spark, small_dir).collect() if r.borough == "BROOKLYN"]
    assert got["NOWHERE"] == [] and len(got["BROOKLYN"]) == len(recent)
    assert set(got["BROOKLYN"]) == {(r.offense_description, r.crime_count) for r in recent}
