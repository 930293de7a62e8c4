"""Typed bronze rows from raw, all-text source records.

Records arrive as text, exactly as the open-data API sends them.  Conforming
keeps a fixed column list (absent columns become NULL, extra ones are
dropped) and parses values leniently: anything unparsable becomes NULL
instead of failing the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X

# 311 bronze columns in source order, with their parse rule.
SERVICE_REQUEST_COLUMNS = [
    ("unique_key", "text"), ("created_date", "ts"), ("closed_date", "ts"), ("agency", "text"),
    ("agency_name", "text"), ("complaint_type", "text"), ("descriptor", "text"), ("location_type", "text"),
    ("incident_zip", "text"), ("incident_address", "text"), ("street_name", "text"),
    ("cross_street_1", "text"), ("cross_street_2", "text"), ("address_type", "text"), ("city", "text"),
    ("status", "text"), ("resolution_description", "text"), ("resolution_action_updated_date", "ts"),
    ("community_board", "text"), ("council_district", "long"), ("bbl", "text"), ("borough", "text"),
    ("latitude", "double"), ("longitude", "double"), ("open_data_channel_type", "text"),
]

# Police complaint bronze columns in source order, with their parse rule.
POLICE_COMPLAINT_COLUMNS = [
    ("source_dataset", "text"), ("cmplnt_num", "text"), ("cmplnt_fr_dt", "ts"), ("cmplnt_fr_tm", "text"),
    ("cmplnt_to_dt", "ts"), ("cmplnt_to_tm", "text"), ("addr_pct_cd", "long"), ("rpt_dt", "ts"),
    ("ky_cd", "long"), ("ofns_desc", "text"), ("pd_cd", "long"), ("pd_desc", "text"),
    ("crm_atpt_cptd_cd", "text"), ("law_cat_cd", "text"), ("boro_nm", "text"), ("loc_of_occur_desc", "text"),
    ("prem_typ_desc", "text"), ("juris_desc", "text"), ("parks_nm", "text"), ("hadevelopt", "text"),
    ("housing_psa", "text"), ("x_coord_cd", "double"), ("y_coord_cd", "double"), ("latitude", "double"),
    ("longitude", "double"), ("patrol_boro", "text"), ("station_name", "text"), ("transit_district", "text"),
]

# Crosswalk columns, all text.
CROSSWALK_COLUMNS = [
    "geoid", "countyfips", "borocode", "boroname", "boroct2020", "ct2020", "ctlabel", "ntacode", "ntatype",
    "ntaname", "ntaabbrev", "cdtacode", "cdtatype", "cdtaname",
]

CRIME_SOURCES = ("historic", "ytd")


def _typed(df: DataFrame, name: str, rule: str):
    present = name in df.columns
    src = F.col(name).cast("string") if present else F.lit(None).cast("string")
    if rule == "text":
        out = src
    elif rule == "ts":
        out = X.parse_source_ts(src)
    elif rule == "long":
        out = X.parse_whole_number(src)
    elif rule == "double":
        out = X.parse_double(src)
    else:
        raise ValueError(rule)
    return out.alias(name)


def conform(df: DataFrame, columns: list[tuple[str, str]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Fixed-schema, lenient projection; ``keep`` carries extra columns through."""
    extra = [F.col(c).cast("timestamp").alias(c) if c == "fetched_at" else F.col(c) for c in keep]
    return df.select(*[_typed(df, n, r) for n, r in columns], *extra)


def conform_service_requests(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All raw 311 records as typed bronze rows (25 columns in source order)."""
    return conform(raw, SERVICE_REQUEST_COLUMNS, keep)


def conform_police_complaints(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All raw police complaint records as typed bronze rows (28 columns)."""
    return conform(raw, POLICE_COMPLAINT_COLUMNS, keep)


def conform_crosswalk(raw: DataFrame) -> DataFrame:
    """The 14 crosswalk columns as text, exactly as given."""
    return conform(raw, [(c, "text") for c in CROSSWALK_COLUMNS])


def service_request_window(raw: DataFrame, start: dt.date, end: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed 311 rows created in the half-open window [start, end)."""
    if not start < end:
        raise ValueError("an ingest window needs start < end")
    typed = conform_service_requests(raw, keep=keep)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    return typed.where((F.col("created_date") >= X.utc(lo)) & (F.col("created_date") < X.utc(hi)))


def police_complaint_window(raw: DataFrame, source: str, start: dt.date, end: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed police complaint rows of one extract whose occurrence lies in [start, end)."""
    if source not in CRIME_SOURCES:
        raise ValueError(f"unknown crime source {source!r}; expected one of {CRIME_SOURCES}")
    if not start < end:
        raise ValueError("an ingest window needs start < end")
    typed = conform_police_complaints(raw.where(F.col("source_dataset") == source), keep=keep)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    return typed.where((F.col("cmplnt_fr_dt") >= X.utc(lo)) & (F.col("cmplnt_fr_dt") < X.utc(hi)))


# Columns of the 311 bronze view, with an always-NULL building id.
BRONZE_311_VIEW = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "descriptor",
    "incident_zip", "incident_address", "borough", "bbl", "bin", "latitude", "longitude",
]


def bronze_311_view(typed: DataFrame) -> DataFrame:
    """The 311 bronze projection read by the silver builders (typed rows in)."""
    return typed.select(
        *[F.lit(None).cast("string").alias(c) if c == "bin" else F.col(c) for c in BRONZE_311_VIEW]
    )


def read_pages(spark, path: str, columns: list[str], ts_col: str | None = None, start: dt.date | None = None,
               end: dt.date | None = None) -> DataFrame:
    """Landed API pages (JSON arrays of records, any field may be absent) as
    all-text rows, optionally only records whose ``ts_col`` lies in [start, end).

    The declared all-string schema avoids inference over the whole landing
    folder and keeps leading zeros of codes.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    if ts_col is None:
        return df
    if start is None or end is None or not start < end:
        raise ValueError("a page window needs start < end")
    ts = X.parse_source_ts(F.col(ts_col))
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    return df.where((ts >= X.utc(lo)) & (ts < X.utc(hi)))


def union_pages(frames: list[DataFrame]) -> DataFrame:
    """Stack batches whose columns and types differ: every column as text,
    columns a batch lacks filled with NULL."""
    if not frames:
        raise ValueError("no batches to stack")
    as_text = [f.select(*[F.col(c).cast("string").alias(c) for c in f.columns]) for f in frames]
    out = as_text[0]
    for f in as_text[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
