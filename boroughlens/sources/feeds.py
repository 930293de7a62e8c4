"""Decoders for nested payloads: census response matrices, realtime transit
alert feeds and RSS news documents.

Each payload is parsed with a declared schema by Spark's JSON or XML reader
functions and flattened with ``explode``; nothing is parsed in Python except
HTML entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X
from boroughlens.functions import lookups as L
from boroughlens.functions.text import html_unescape_strip

ALERT_FEED_SCHEMA = """
header STRUCT<timestamp: STRING>,
entity ARRAY<STRUCT<id: STRING, alert: STRUCT<
  active_period: ARRAY<STRUCT<start: STRING, `end`: STRING>>,
  informed_entity: ARRAY<STRUCT<agency_id: STRING, route_id: STRING, stop_id: STRING>>,
  header_text: STRUCT<translation: ARRAY<STRUCT<text: STRING, language: STRING>>>,
  `transit_realtime.mercury_alert`: STRUCT<alert_type: STRING, created_at: STRING, updated_at: STRING>>>>
"""

RSS_SCHEMA = (
    "channel STRUCT<title: STRING, item: ARRAY<STRUCT<title: STRING, description: STRING, "
    "link: STRING, pubDate: STRING>>>"
)

ALERT_BRONZE_COLUMNS = [
    "snapshot_ts", "feed_timestamp", "mode", "alert_id", "alert_type", "header_text", "route_ids",
    "agency_ids", "active_start_ts", "active_end_ts", "created_at_ts", "updated_at_ts", "informed_entity_count",
]


def decode_census(responses: DataFrame) -> DataFrame:
    """One typed bronze row per tract row of every census response matrix.

    The first row of each matrix names the columns; later rows are matched to
    it by position, so the column order of a response does not matter.
    """
    m = responses.select(
        F.col("acs_year").cast("bigint").alias("acs_year"),
        F.col("county_fips").cast("string").alias("county_fips"),
        F.from_json("body", "array<array<string>>").alias("m"),
    )
    rows = m.select(
        "acs_year", "county_fips",
        F.col("m")[0].alias("header"),
        F.posexplode("m").alias("position", "row"),
    ).where("position > 0")

    def field(name: str):
        return F.get(F.col("row"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)

    county_names = L.lookup(L.COUNTY_NAMES, F.col("county_fips"))
    return rows.select(
        "acs_year",
        F.lit("36").alias("state_fips"),
        "county_fips",
        county_names.alias("county_name"),
        field("tract").alias("tract"),
        F.concat(F.lit("36"), F.col("county_fips"), field("tract")).alias("geoid"),
        field("NAME").alias("name"),
        *[X.parse_double(field(code)).alias(col) for code, col in L.ACS_VARIABLES],
    )


def flatten_alerts(feeds: DataFrame) -> DataFrame:
    """One bronze row per alert entity and active period of every feed snapshot.

    An entity without active periods still gives one row, with NULL period
    times.  Route and agency ids become sorted, distinct, comma-joined lists.
    """
    parsed = feeds.select(
        F.col("snapshot_ts").cast("timestamp").alias("snapshot_ts"),
        "mode",
        F.from_json("payload", ALERT_FEED_SCHEMA).alias("p"),
    )
    entities = parsed.select(
        "snapshot_ts", "mode",
        X.epoch_seconds_ts(F.col("p.header.timestamp")).alias("feed_timestamp"),
        F.explode("p.entity").alias("e"),
    )
    alert = F.col("e.alert")
    mercury = alert.getField("transit_realtime.mercury_alert")
    translations = alert.getField("header_text").getField("translation")
    english = F.filter(translations, lambda t: t["language"] == "en")
    header = F.coalesce(F.get(english, 0)["text"], F.get(translations, 0)["text"], F.lit(""))
    informed = F.coalesce(alert.getField("informed_entity"), F.array())

    def id_list(field: str):
        ids = F.filter(F.transform(informed, lambda x: x[field]), lambda v: v.isNotNull() & (v != ""))
        return F.array_join(F.array_sort(F.array_distinct(ids)), ",")

    alert_type = mercury.getField("alert_type")
    flat = entities.select(
        "snapshot_ts", "feed_timestamp", "mode",
        F.coalesce(F.col("e.id"), F.lit("")).alias("alert_id"),
        F.when(alert_type.isNull() | (alert_type == ""), F.lit("Service Alert")).otherwise(alert_type).alias("alert_type"),
        header.alias("header_raw"),
        id_list("route_id").alias("route_ids"),
        id_list("agency_id").alias("agency_ids"),
        F.explode_outer(alert.getField("active_period")).alias("period"),
        X.epoch_seconds_ts(mercury.getField("created_at")).alias("created_at_ts"),
        X.epoch_seconds_ts(mercury.getField("updated_at")).alias("updated_at_ts"),
        F.size(informed).cast("bigint").alias("informed_entity_count"),
    )
    return flat.select(
        "snapshot_ts", "feed_timestamp", "mode", "alert_id", "alert_type",
        html_unescape_strip("header_raw").alias("header_text"),
        "route_ids", "agency_ids",
        X.epoch_seconds_ts(F.col("period.start")).alias("active_start_ts"),
        X.epoch_seconds_ts(F.col("period.end")).alias("active_end_ts"),
        "created_at_ts", "updated_at_ts", "informed_entity_count",
    )


# Named US time zones that RSS dates may use, as UTC offsets.
_RFC2822_ZONES = {
    "GMT": "+0000", "UT": "+0000", "UTC": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700",
}
_RFC2822 = (
    r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?\s*([+-]\d{4}|[A-Za-z]{1,3})?\s*$"
)


def parse_rfc2822(c) -> "F.Column":
    """RFC 2822 date-time text to a UTC timestamp; NULL when unparsable."""
    v = X.col_(c)
    ok = v.rlike(_RFC2822)

    def part(i):
        return F.regexp_extract(v, _RFC2822, i)

    zone_text = F.upper(part(7))
    offset = F.when(zone_text == "", F.lit("+0000")).when(zone_text.rlike(r"^[+-]\d{4}$"), zone_text).otherwise(
        L.lookup(_RFC2822_ZONES, zone_text)
    )
    seconds = F.when(part(6) == "", F.lit("00")).otherwise(part(6))
    text = F.concat_ws(
        " ",
        F.lpad(part(1), 2, "0"), F.initcap(part(2)), part(3),
        F.concat_ws(":", F.lpad(part(4), 2, "0"), part(5), seconds),
        offset,
    )
    return F.when(ok & offset.isNotNull(), F.try_to_timestamp(text, F.lit("dd MMM yyyy HH:mm:ss xx")))


def parse_rss(docs: DataFrame) -> DataFrame:
    """One row per channel item of every RSS document, with cleaned text."""
    items = docs.select(
        "doc_id", "feed",
        F.posexplode(F.from_xml("xml", RSS_SCHEMA).getField("channel").getField("item")).alias("position", "item"),
    )
    it = F.col("item")
    source = L.lookup(L.FEED_SOURCES, F.col("feed"))
    return items.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "feed",
        F.col("position").cast("bigint").alias("position"),
        F.coalesce(X.collapse_space(it["title"]), F.lit("")).alias("title"),
        F.coalesce(X.collapse_space(it["description"]), F.lit("")).alias("description"),
        F.coalesce(X.strip(it["link"]), F.lit("")).alias("url"),
        source.alias("source"),
        parse_rfc2822(it["pubDate"]).alias("published_at"),
        it["pubDate"].alias("published_raw"),
    )
