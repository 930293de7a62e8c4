"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Outer white space of every kind: tabs and line breaks as well as spaces.
_OUTER_SPACE = " \t\n\x0b\f\r"

# Timestamp text as the open-data API sends it, e.g. 2024-01-01T13:05:00.000.
SOURCE_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# A valid time of day, 00:00:00 to 23:59:59.
TIME_OF_DAY_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove outer white space of every kind (Spark's trim keeps tabs unless it is told to take them)."""
    return F.btrim(col_(c), F.lit(_OUTER_SPACE))


def upper_strip(c: str | Column) -> Column:
    return F.upper(strip(c))


def clean_label(c: str | Column) -> Column:
    """Upper-cased, stripped text with '' turned into NULL."""
    v = upper_strip(c)
    return F.when(v != "", v)


def collapse_space(c: str | Column) -> Column:
    """Runs of white space, line breaks included, become one space; ends trimmed."""
    return strip(F.regexp_replace(col_(c), r"\s+", " "))


def parse_source_ts(c: str | Column) -> Column:
    """Lenient parse of API timestamp text; anything else becomes NULL."""
    v = col_(c)
    return F.when(v.rlike(SOURCE_TS_PATTERN), F.try_to_timestamp(v))


def parse_whole_number(c: str | Column) -> Column:
    """Integer text to BIGINT; anything else (N/A, decimals, blanks) becomes NULL."""
    v = col_(c)
    return F.when(v.rlike(r"^-?\d{1,18}$"), v.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    return col_(c).try_cast("double")


def epoch_seconds_ts(c: str | Column) -> Column:
    """Epoch-second text to a UTC timestamp; empty or non-numeric gives NULL."""
    v = col_(c)
    return F.when(v.rlike(r"^-?\d{1,12}$"), F.timestamp_seconds(v.cast("bigint")))


def whole_hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", col_(start), col_(end)).cast("bigint")


def stable_hash(c: str | Column) -> Column:
    """Non-negative 60-bit hash: the first 15 hex digits of the MD5 of the text.

    Repeatable across runs and engines (the same value is easy to compute in
    any SQL dialect), unlike Spark's own hash functions.
    """
    return F.conv(F.substring(F.md5(col_(c).cast("string")), 1, 15), 16, 10).cast("bigint")


def round_half_away(c: str | Column, places: int = 0) -> Column:
    """Round half away from zero.  Two-place rounding scales by 100 first, so the
    result matches decimal rounding of the scaled value."""
    if places == 0:
        return F.round(col_(c), 0)
    scale = 10.0 ** places
    return F.round(col_(c) * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c: str | Column) -> Column:
    return F.bround(col_(c), 0)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL denominator."""
    d = col_(den).cast("double")
    return F.when(d != 0, col_(num).cast("double") / d)


def utc(moment: dt.datetime) -> Column:
    """A zone-less UTC time as a timestamp, whatever the zone of the machine that plans the query."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp")


def day_filter(df: DataFrame, day_col: str, start, end) -> DataFrame:
    """Inclusive date window; filters on the stored day column so partitions prune."""
    return df.where((F.col(day_col) >= F.lit(start)) & (F.col(day_col) <= F.lit(end)))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated versions of a hot key are cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def row_total(rows: DataFrame) -> Column:
    """Number of rows, or of the rows counted in ``event_count`` where the table holds stored counts."""
    return F.coalesce(F.sum("event_count"), F.lit(0)) if "event_count" in rows.columns else F.count(F.lit(1))


def totals_by(rows: DataFrame, **levels: list[str]) -> DataFrame:
    """Row counts ``n`` by several sets of columns, named in ``level``, from one pass over the rows.

    The rows are counted by all the columns first, so only those counts are
    grouped again.  Columns outside a level's own set are NULL in its rows.
    """
    keys = list(dict.fromkeys(k for own in levels.values() for k in own))
    level = F.coalesce(*[F.when(F.grouping(own[0]) == 0, name) for name, own in levels.items()], F.lit("all"))
    cells = rows.groupBy(*keys).agg(row_total(rows).alias("_cell"))
    return cells.groupingSets([*levels.values(), []], *keys).agg(level.alias("level"), F.sum("_cell").alias("n"))


def check_window(start, end) -> None:
    if start is None or end is None:
        raise ValueError("start and end are required")
    if start > end:
        raise ValueError(f"start {start} is after end {end}")


def norm_borough_param(borough: str | None, strip_it: bool = True) -> str | None:
    if borough is None:
        return None
    b = borough.strip() if strip_it else borough
    return b.upper()
