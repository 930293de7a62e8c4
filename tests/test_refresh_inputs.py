"""Ingest of days that lost their alerts, clocks in other zones, and storage failures."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boroughlens.functions import exprs as X
from boroughlens.plans import facts, jobs
from boroughlens.sources import sinks


def test_a_reloaded_day_without_alerts_is_emptied(spark, scratch):
    table, folder = os.path.join(scratch, "table"), os.path.join(scratch, "raw")
    # Made-up feeds: the second load of the same day has no entities.
    for entities in ('[{"id": "a", "alert": {}}]', "[]"):
        spark.createDataFrame([(1, "bus", '{"header": {"timestamp": "1"}, "entity": %s}' % entities)], "feed_id long, mode string, payload string").withColumn(
            "snapshot_ts", F.lit("2026-01-05 10:00:00").cast("timestamp_ntz")
        ).write.mode("overwrite").parquet(os.path.join(folder, "alert_feeds.parquet"))
        left = jobs.ingest_transit_alerts(spark, folder, table=table).count()
        assert left == (entities != "[]")


def test_clock_values_are_utc_in_any_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = spark.range(1).select(X.utc(dt.datetime(2026, 1, 1)).cast("long")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == 1767225600


def test_only_a_missing_path_counts_as_no_table(spark, scratch):
    assert sinks.stored_table(spark, os.path.join(scratch, "none")) is None
    # Made up for the test: a file that is no table must not pass for a missing one.
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="broken"):
        sinks.stored_table(spark, broken)


def test_source_times_are_parsed_as_they_are(spark):
    texts = ["2024-01-01T13:05:00.000", "2024-02-30T00:00:00", "2024-01-01 13:05:00", "T", "", None]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(X.parse_source_ts("t").cast("string").alias("t"))
    assert [r.t for r in parsed.collect()] == ["2024-01-01 13:05:00"] + [None] * 5
    # Rewriting each text first took longer than parsing it.
    assert "replace" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_a_daily_run_reads_its_police_reports_from_the_stored_batch(spark, scratch, monkeypatch):
    root, folder, day = os.path.join(scratch, "tables"), os.path.join(scratch, "raw"), dt.date(2026, 1, 5)
    # Made-up records: one known before the run and one fetched on its day, and alert feeds without alerts.
    for name, columns, *records in (
        ("service_requests", "unique_key string, created_date string", ("1", "2026-01-02T10:00:00.000"), ("2", "2026-01-04T10:00:00.000")),
        ("police_complaints", "source_dataset string, cmplnt_num string, cmplnt_fr_dt string", ("ytd", "1", "2026-01-02T00:00:00.000"), ("ytd", "2", "2026-01-04T00:00:00.000")),
        ("alert_feeds", "mode string, payload string", *[("bus", '{"header": {"timestamp": "1"}, "entity": []}')] * 2),
    ):
        time = "snapshot_ts" if name == "alert_feeds" else "fetched_at"
        records = [(*record, fetched) for record, fetched in zip(records, ("2026-01-03 10:00:00", "2026-01-05 10:00:00"))]
        rows = spark.createDataFrame(records, f"{columns}, {time} string").withColumn(time, F.col(time).cast("timestamp_ntz"))
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    monkeypatch.setattr(facts, "build", lambda *a: None)
    monkeypatch.setattr(facts, "state", lambda *a: None)
    monkeypatch.setattr(facts, "follow", lambda *a: spark.createDataFrame([], facts.CHANGES))
    read, replace = [], sinks.replace_range

    def watched(spark, df, *more):
        read.extend(df.inputFiles())
        replace(spark, df, *more)

    monkeypatch.setattr(sinks, "replace_range", watched)
    jobs._run_days(spark, folder, day, day, 7, root)
    assert read and not any(folder in path for path in read)
    assert sinks.read_table(spark, os.path.join(root, "bronze_police_complaints")).count() == 2
