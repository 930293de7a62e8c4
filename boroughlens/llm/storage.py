"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens import session


def land(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and return the written rows.

    Later stages read files that every executor sees, so a lost executor costs
    no earlier work, and the plan starts anew.
    """
    path = session.new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def lent(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `land`, but the rows are given up at the end of the block: what needs them has to be stored by then."""
    path = session.new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    df.sparkSession.range(0).write.mode("overwrite").parquet(path)


def listed(spark: SparkSession, rows: Iterable[tuple], *names: str) -> DataFrame:
    """A few given rows as a table of SQL literals, which needs no Python worker."""
    made = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*made)))
