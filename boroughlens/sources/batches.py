"""Fetched batches of 311 records, landed and appended to one raw table exactly once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boroughlens.sources import conform, sinks

LATE_DAYS = 7


def load(raw: DataFrame, root: str) -> DataFrame:
    """Land every batch of ``raw`` under ``root`` and append those that the table there lacks; returns the table.

    A batch is what was fetched on one UTC day.  Each lands in a folder of its
    own, as text and as complete as it came; columns that a batch lacks are NULL
    in the table, which is partitioned by created day.  Rows are neither replaced
    nor deduplicated.  The append is one commit of Spark's writer, so after a
    stop the next call finds a batch either whole or not at all.
    """
    spark = raw.sparkSession
    landing, path = os.path.join(root, "landing"), os.path.join(root, "service_requests")
    table = sinks.stored_table(spark, path)
    batches = raw.withColumn("batch_day", F.to_date("fetched_at"))
    if table is not None:
        # One row for each day of the calendar at most.
        batches = batches.join(F.broadcast(table.select("batch_day").distinct()), "batch_day", "left_anti")
    if not batches.isEmpty():
        sinks.land_parquet(batches.hint("rebalance", "batch_day"), landing, ["batch_day"])
        fields = [T.StructField(name, T.StringType()) for name, _ in conform.SERVICE_REQUEST_COLUMNS]
        schema = T.StructType([*fields, T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("batch_day", T.DateType())])
        landed = spark.read.schema(schema).parquet(landing)
        if table is not None:
            landed = landed.join(F.broadcast(table.select("batch_day").distinct()), "batch_day", "left_anti")
        typed = conform.conform_service_requests(landed, keep=("fetched_at", "batch_day"))
        sinks.append_table(typed.withColumn("created_day", F.to_date("created_date")), path, "created_day")
    return sinks.read_table(spark, path)


def report(table: DataFrame) -> DataFrame:
    """Per batch: its rows, requests seen for the first time and before, rows created over a week earlier, and the table's size after it."""
    late = F.date_diff("batch_day", F.to_date("created_date")) > LATE_DAYS
    per_key = table.groupBy("unique_key", "batch_day").agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"))
    first = F.min("batch_day").over(Window.partitionBy("unique_key")) == F.col("batch_day")
    batches = per_key.withColumn("first", first).groupBy("batch_day").agg(
        F.sum("rows").alias("landed_rows"), F.count_if("first").alias("new_requests"), F.count_if(~F.col("first")).alias("known_requests"),
        F.sum("late").alias("late_rows"),
    )
    # One row for each batch: as many as the calendar has days.
    return batches.withColumn("table_rows", F.sum("landed_rows").over(Window.orderBy("batch_day")))
