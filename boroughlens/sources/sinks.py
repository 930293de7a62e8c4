"""Table writers: day-partitioned Parquet tables with idempotent reloads.

Every writer goes through Spark's Parquet writer; replacing a day means
overwriting that day's partition, never deleting files by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boroughlens import session


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever stored there.

    Any other failure to read is raised: taking it for a missing table would
    overwrite what is stored.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _empty_days(days: DataFrame, like: DataFrame, path: str, day_col: str) -> None:
    """Overwrite the given day partitions with no rows; one entry per day."""
    empty = like.limit(0).drop(day_col)
    for row in days.collect():
        empty.write.mode("overwrite").parquet(f"{path}/{day_col}={row[0].isoformat()}")


def write_partitioned(df: DataFrame, path: str, day_col: str, cluster_by: tuple[str, ...] = (), mode: str = "overwrite",
                      uniform_tasks: int | None = None) -> None:
    """Write ``df`` partitioned by ``day_col``, rows sorted by the cluster
    columns so Parquet min/max statistics skip row groups.

    The rows are rebalanced by day before the write: adaptive execution splits
    a day that holds a large share of the rows over several tasks (and files)
    and merges small days, so neither a hot day nor a long tail of quiet days
    decides the task sizes.  With dynamic partition overwrite, ``overwrite``
    replaces only the days present in ``df``.

    ``uniform_tasks`` is for tables whose days all hold the same, bounded
    number of rows (a dense grid): a plain hash repartition into that many
    tasks cannot be skewed there and writes the many small days in parallel.
    """
    spread = df.repartition(uniform_tasks, day_col) if uniform_tasks else df.hint("rebalance", day_col)
    (
        spread
        .sortWithinPartitions(day_col, *cluster_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, day_col: str, cluster_by: tuple[str, ...] = (), days: DataFrame | None = None) -> None:
    """Idempotent reload: each day present in ``df`` is replaced whole; other days
    keep what they had.  ``days`` (one column) names further days that were
    reloaded: those without rows in ``df`` are emptied."""
    write_partitioned(df, path, day_col, cluster_by, mode="overwrite")
    stored = None if days is None else stored_table(df.sparkSession, path)
    if stored is not None:
        gone = days.toDF(day_col).distinct().join(df.select(day_col).distinct(), day_col, "left_anti")
        _empty_days(stored.select(day_col).distinct().join(gone, day_col, "left_semi"), df, path, day_col)


def land(df: DataFrame, label: str) -> DataFrame:
    """Store intermediate rows in the shared folder and return them from there: the plan starts anew."""
    path = session.new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rewrite_days(df: DataFrame, path: str, day_col: str, days: list, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the listed day partitions by ``df``, which may be made from their present rows; a day without rows is emptied.

    Returns the new rows, from where they were stored before the table was touched.
    """
    rows = land(df, "rewritten_days")
    write_partitioned(rows, path, day_col, cluster_by)
    present = {r[0] for r in rows.select(day_col).distinct().collect()}
    for day in days:
        if day not in present:
            label = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
            rows.limit(0).drop(day_col).write.mode("overwrite").parquet(f"{path}/{day_col}={label}")
    return rows


def _watch_nulls(df: DataFrame, required: tuple[str, ...]) -> tuple[DataFrame, Observation | None]:
    """``df`` with a count of the NULLs in ``required`` that fills while the rows are written.

    The rows must not be shuffled afterwards: only tasks that write count once
    even if they are run again.
    """
    if not required:
        return df, None
    seen = Observation()
    return df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in required]), seen


def _nulls(seen: Observation | None, required: tuple[str, ...]) -> dict[str, int]:
    found = seen.get if seen else {}
    return {c: found.get(c) or 0 for c in required}


def replace_partitioned(df: DataFrame, path: str, day_col: str, cluster_by: tuple[str, ...] = (), required: tuple[str, ...] = ()) -> dict[str, int]:
    """Replace a whole day-partitioned table; days that ``df`` lacks go.

    Returns how many NULLs were written to each column of ``required``.
    """
    rows, seen = _watch_nulls(df.hint("rebalance", day_col), required)
    (
        rows.sortWithinPartitions(day_col, *cluster_by)
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day_col).parquet(path)
    )
    return _nulls(seen, required)


def replace_range(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    day_col: str,
    start: dt.date,
    end: dt.date,
    cluster_by: tuple[str, ...] = (),
) -> None:
    """Replace the half-open day range [start, end) with ``df``.

    Days of the range that ``df`` lacks are emptied too: their partitions are
    overwritten with no rows.  An empty ``df`` leaves the table unchanged, as
    an empty extract means "nothing fetched", not "nothing happened".
    """
    if df.isEmpty():
        return
    replace_days(df, path, day_col, cluster_by)
    stored = stored_table(spark, path)
    if stored is None:
        return
    new_days = df.select(day_col).distinct()
    stale = (
        stored.select(day_col)
        .where((F.col(day_col) >= F.lit(start)) & (F.col(day_col) < F.lit(end)))
        .distinct()
        .join(new_days, day_col, "left_anti")
    )
    _empty_days(stale, df, path, day_col)


def replace_table(df: DataFrame, path: str, cluster_by: tuple[str, ...] = (), required: tuple[str, ...] = ()) -> dict[str, int]:
    """Truncate and load.  Returns how many NULLs were written to each column of ``required``."""
    rows, seen = _watch_nulls(df, required)
    out = rows.sortWithinPartitions(*cluster_by) if cluster_by else rows
    out.write.mode("overwrite").parquet(path)
    return _nulls(seen, required)


def append_table(df: DataFrame, path: str, day_col: str, cluster_by: tuple[str, ...] = ()) -> None:
    write_partitioned(df, path, day_col, cluster_by, mode="append")


def land_parquet(df: DataFrame, root: str, keys: list[str]) -> None:
    """Land an extract under ``key=value`` folders, replacing the same folders
    (day; source and range; year; vintage) and leaving the others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(root)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
