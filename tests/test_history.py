"""Request states over time, the backlog of open requests, disruption hours and daily runs over lasting tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from boroughlens.operators import history
from boroughlens.plans import jobs
from boroughlens.plans import tables as T


def test_request_history_counts_a_returning_state_anew(spark):
    rows = [("1", "Open", 1), ("1", " open", 2), ("1", "Closed", 3), ("1", "Closed", 3), ("1", "Open", 4), ("2", None, 1)]
    df = spark.createDataFrame(rows, "unique_key string, status string, n int").select(
        "unique_key", "status", F.lit(None).cast("timestamp").alias("created_date"), F.lit(None).cast("timestamp").alias("closed_date"),
        F.timestamp_seconds(F.col("n") * 3600).alias("fetched_at"),
    )
    got = {(r.unique_key, r.version_number): (r.status, r.is_current) for r in history.request_history(df).collect()}
    assert got == {("1", 1): ("OPEN", False), ("1", 2): ("CLOSED", False), ("1", 3): ("OPEN", True), ("2", 1): (None, True)}


def test_backlog_equals_a_count_for_each_day(spark, small_dir):
    fact = T.complaint_fact(spark, small_dir)
    rows = [(r.borough, r.complaint_type, r.complaint_created_date, r.closed_ts and r.closed_ts.date()) for r in fact.collect() if r.complaint_created_date]
    rows = [r for r in rows if r[3] is None or r[3] >= r[2]]
    last, want = max(r[2] for r in rows), {}
    for borough, kind, opened, closed in rows:
        want.setdefault((opened, borough, kind), [0, 0, 0])[0] += 1
        if closed and closed <= last:
            want.setdefault((closed, borough, kind), [0, 0, 0])[1] += 1
        day = opened
        while day <= last and (closed is None or day < closed):
            want.setdefault((day, borough, kind), [0, 0, 0])[2] += 1
            day += dt.timedelta(days=1)
    got = {(r.day, r.borough, r.complaint_type): [r.opened_count, r.closed_count, r.open_count] for r in jobs.daily_backlog(spark, small_dir).collect()}
    assert got == want


def test_overlapping_and_repeated_alerts_count_once(spark):
    rows = [("a", 22, 26), ("a", 22, 26), ("b", 23, 25), ("b", 30, 31), ("c", 40, 40), ("d", None, 5)]
    hour = lambda c: F.timestamp_seconds(F.col(c) * 3600)
    df = spark.createDataFrame(rows, "alert_id string, s int, e int").select(
        F.lit("bus").alias("mode"), F.lit("B1").alias("route_id"), F.lit("Delays").alias("alert_type"), "alert_id",
        hour("s").alias("active_start_ts"), hour("e").alias("active_end_ts"), hour("e").alias("snapshot_ts"),
    )
    got = {r.day.day: (r.disrupted_hours, r.alert_count) for r in history.route_disruption_hours(df).collect()}
    assert got == {1: (2.0, 2), 2: (3.0, 2)}


def test_reports_read_only_the_days_of_stored_facts(spark, small_dir, scratch):
    jobs.sinks.write_partitioned(T.crime_fact(spark, small_dir), os.path.join(scratch, T.CRIME_FACT), "complaint_date")
    start, end = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    report = jobs.crime_by_borough(spark, scratch, start, end)
    assert "PartitionFilters: [isnotnull(complaint_date" in report._jdf.queryExecution().executedPlan().toString()
    assert report.collect() == jobs.crime_by_borough(spark, small_dir, start, end).collect()


def test_reports_see_new_files(spark, small_dir, scratch):
    folder = os.path.join(scratch, "raw")
    for name in ("service_requests", "police_complaints"):
        raw = T.raw(spark, small_dir, name)
        raw.write.parquet(os.path.join(folder, f"{name}.parquet"))
    queries = [jobs.complaint_window_count, jobs.complaint_data_range]
    before = [q(spark, folder).first().row_count for q in queries]
    version = T.input_version(spark, folder, "service_requests")
    fresh = T.raw(spark, small_dir, "service_requests").withColumn("unique_key", F.concat(F.lit("9"), "unique_key"))
    fresh.write.mode("append").parquet(os.path.join(folder, "service_requests.parquet"))
    assert [q(spark, folder).first().row_count for q in queries] == [2 * n for n in before]
    assert T.input_version(spark, folder, "service_requests") != version


def test_daily_runs_reload_only_their_days(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "refresh_marts", lambda *args: [])  # the tables built on them have their own tests
    last = dt.date(2026, 4, 20)
    root = os.path.join(scratch, "lasting")
    rows = {(r.table_name, r.day): (r.row_count, r.last_run) for r in jobs.incremental_refresh(spark, small_dir, last - dt.timedelta(days=1), last, root=root).collect()}
    touched = {day for (name, day), (_, run) in rows.items() if name == "service_requests" and run}
    assert touched and min(touched) >= last - dt.timedelta(days=8) and max(touched) < last
    assert any(run is None for _, run in rows.values())
    again = {(r.table_name, r.day): (r.row_count, r.last_run) for r in jobs.incremental_refresh(spark, small_dir, last, last, root=root).collect()}
    assert again == rows
