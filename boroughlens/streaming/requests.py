"""Structured Streaming jobs over arriving 311 record files.

Files of fetched records land in a folder; each job reads them as a stream
with a declared all-text schema, checkpoints its progress, and writes every
micro-batch through ``foreachBatch`` in a way that is safe to replay: a
restarted query re-runs at most the last batch, and re-running a batch
leaves the same tables.

* ``run_interval_counts`` remembers in the streaming state which requests each
  five-minute interval has had, and writes how many new ones a batch brings.
  No watermark is used, so late records still count.
* ``run_complaint_fact`` and ``run_street_signals`` upsert by ``unique_key``:
  for the keys of a batch they pick the newest version among the stored row
  and the new rows, and rewrite only the day partitions those keys touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boroughlens.functions import exprs as X
from boroughlens.operators import silver
from boroughlens.sources import conform, key_days, sinks

RAW_REQUEST_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name, _ in conform.SERVICE_REQUEST_COLUMNS]
    + [T.StructField("fetched_at", T.TimestampNTZType())]
)
INTERVAL = "5 minutes"
# How a job runs: every five minutes until stopped, or once over what has landed.
PRODUCTION_TRIGGER = {"processingTime": INTERVAL}
CATCH_UP = {"availableNow": True}
# Streaming state that may outgrow an executor's memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_request_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Five-minute interval counts.


def new_interval_requests(records: DataFrame) -> DataFrame:
    """Each (interval, request) pair of a stream once, however often and in whatever batches the request is fetched."""
    typed = conform.conform_service_requests(records)
    created = typed.where(F.col("created_date").isNotNull())
    return created.select(F.window("created_date", INTERVAL).start.alias("interval_start"), "unique_key").dropDuplicates()


def run_interval_counts(spark: SparkSession, landing: str, counts_path: str, checkpoint: str,
                        trigger: dict = PRODUCTION_TRIGGER, max_files_per_trigger: int | None = None) -> None:
    """Stream landed records into a table of the requests that each batch adds to an interval.

    The pairs seen so far are kept on disk by the state store.  A replayed
    batch starts from the state before it and overwrites its own ``batch_id``
    partition, so it neither loses nor repeats a request.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("interval_start").agg(F.count(F.lit(1)).alias("added_count")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counts_path)

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    _run(new_interval_requests(read_request_stream(spark, landing, max_files_per_trigger)), handle, checkpoint, trigger)


def interval_counts(added: DataFrame) -> DataFrame:
    """Distinct requests per five-minute created interval, from what each batch added."""
    return (
        added.groupBy("interval_start")
        .agg(F.sum("added_count").alias("request_count"))
        .select(
            "interval_start",
            (F.col("interval_start") + F.expr(f"INTERVAL {INTERVAL}")).alias("interval_end"),
            "request_count",
        )
    )


# Upsert by key with day-partition rewrites.


def _upsert_by_key(spark: SparkSession, batch_rows: DataFrame, path: str, key: str, day_col: str, order) -> None:
    """Merge ``batch_rows`` into the day-partitioned table at ``path``.

    For every key in the batch the newest version (under ``order``) of the
    stored row and the new rows wins.  The index beside the table names the
    days on which the batch's keys lie; only those days are read and rewritten.
    """
    index = f"{path.rstrip('/')}_key_days"
    current = sinks.stored_table(spark, path)
    if current is None:
        winners = X.latest_per_key(batch_rows, [key], order)
        key_days.remember(winners.select(key, day_col), index)
        sinks.write_partitioned(winners, path, day_col)
        return
    current = current.select(*batch_rows.columns)
    if sinks.stored_table(spark, index) is None:
        key_days.remember(current.select(key, day_col), index)
    key_days.remember(batch_rows.select(key, day_col), index)
    keys = batch_rows.select(key).distinct()
    held = current.where(key_days.on_days(day_col, key_days.days(keys, index))).join(keys, key, "left_semi")
    winners = sinks.land(X.latest_per_key(held.unionByName(batch_rows), [key], order), "newest_versions")
    # The days that one micro-batch touches: a short list.
    touched = [r[0] for r in held.select(day_col).union(winners.select(day_col)).distinct().collect()]
    if touched:
        others = current.where(key_days.on_days(day_col, touched)).join(keys, key, "left_anti")
        sinks.rewrite_days(others.unionByName(winners), path, day_col, touched)


STREAM_FACT_COLUMNS = [
    "unique_key", "complaint_created_date", "created_ts", "closed_ts", "agency", "complaint_type", "borough",
    "resolution_hours",
]


def _fact_versions(batch: DataFrame) -> DataFrame:
    """Cleaned rows of every version in the batch (not yet collapsed), with their fetch time."""
    typed = conform.conform_service_requests(batch, keep=("fetched_at",))
    return typed.select(
        "unique_key",
        F.to_date("created_date").alias("complaint_created_date"),
        F.col("created_date").alias("created_ts"),
        F.col("closed_date").alias("closed_ts"),
        X.upper_strip("agency").alias("agency"),
        X.upper_strip("complaint_type").alias("complaint_type"),
        F.coalesce(X.upper_strip("borough"), F.lit("UNKNOWN")).alias("borough"),
        X.whole_hours_between("created_date", "closed_date").alias("resolution_hours"),
        "fetched_at",
    )




def run_complaint_fact(spark: SparkSession, landing: str, fact_path: str, checkpoint: str,
                       trigger: dict = PRODUCTION_TRIGGER, max_files_per_trigger: int | None = None) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _upsert_by_key(spark, _fact_versions(batch), fact_path, "unique_key", "complaint_created_date", silver.signal_order())

    _run(read_request_stream(spark, landing, max_files_per_trigger), handle, checkpoint, trigger)


def read_complaint_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*STREAM_FACT_COLUMNS)


SIGNAL_COLUMNS = ["unique_key", "signal_date", "borough", "signal_category", "status", "is_open", "age_hours"]


def _signal_versions(batch: DataFrame, now: dt.datetime) -> DataFrame:
    typed = conform.conform_service_requests(batch, keep=("fetched_at",))
    return silver.street_signal_versions(typed, now).select(*SIGNAL_COLUMNS, "created_ts", "fetched_at")


def run_street_signals(spark: SparkSession, landing: str, table_path: str, checkpoint: str, now: dt.datetime,
                       trigger: dict = PRODUCTION_TRIGGER, max_files_per_trigger: int | None = None) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _upsert_by_key(spark, _signal_versions(batch, now), table_path, "unique_key", "signal_date", silver.signal_order())

    _run(read_request_stream(spark, landing, max_files_per_trigger), handle, checkpoint, trigger)


def read_street_signals(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SIGNAL_COLUMNS)
