"""Table writers reload idempotently; streaming jobs equal batch results and
survive a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from boroughlens.operators import silver
from boroughlens.sources import conform, sinks
from boroughlens.streaming import requests as S

from test_edge_cases import raw_requests


def _days(spark, days, tag):
    return spark.createDataFrame([(d, f"{tag}{i}") for i, d in enumerate(days)], "day date, v string")


def test_replace_range_empties_missing_days(spark, scratch):
    path = os.path.join(scratch, "t")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    outside = dt.date(2024, 2, 1)
    sinks.replace_days(_days(spark, [d1, d2, d3, outside], "old"), path, "day")
    batch = _days(spark, [d1, d2], "new")
    for _ in range(2):  # a rerun gives the same table
        sinks.replace_range(spark, batch, path, "day", d1, dt.date(2024, 1, 4))
        got = sorted((r.day, r.v) for r in spark.read.parquet(path).collect())
        assert got == [(d1, "new0"), (d2, "new1"), (outside, "old3")]


def test_replace_range_with_empty_batch_keeps_table(spark, scratch):
    path = os.path.join(scratch, "t")
    d1 = dt.date(2024, 1, 1)
    sinks.replace_days(_days(spark, [d1], "old"), path, "day")
    sinks.replace_range(spark, _days(spark, [d1], "x").limit(0), path, "day", d1, dt.date(2024, 1, 2))
    assert [r.v for r in spark.read.parquet(path).collect()] == ["old0"]


def test_replace_days_keeps_window_days_without_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    sinks.replace_days(_days(spark, [d1, d2], "old"), path, "day")
    sinks.replace_days(_days(spark, [d1], "new"), path, "day")
    sinks.replace_days(_days(spark, [d1], "new"), path, "day")
    assert sorted((r.day, r.v) for r in spark.read.parquet(path).collect()) == [(d1, "new0"), (d2, "old1")]


def test_nulls_are_counted_while_writing(spark, scratch):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(day, None), (day, "a"), (None, None), (day, "b")], "day date, v string")
    path = os.path.join(scratch, "t")
    for df, want in ((rows, {"v": 2, "day": 1}), (rows.limit(0), {"v": 0, "day": 0}), (rows.where("false"), {"v": 0, "day": 0})):
        assert sinks.replace_table(df, path, ("v",), ("v", "day")) == want
        assert sinks.replace_partitioned(df, f"{path}_days", "day", ("v",), ("v", "day")) == want
    assert sinks.replace_table(rows, path) == {} and sinks.read_table(spark, path).count() == 4


def _versions(spark):
    # Made-up 311 versions: key 1 changes status and moves day; key 2 repeats exactly.
    f = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    return raw_requests(spark, [
        {"unique_key": "1", "created_date": "2024-01-01T10:00:00.000", "complaint_type": "Noise", "borough": "QUEENS", "status": "Open", "fetched_at": f[0]},
        {"unique_key": "2", "created_date": "2024-01-01T10:02:00.000", "complaint_type": "Rodent", "borough": "BRONX", "status": "Open", "fetched_at": f[1]},
        {"unique_key": "2", "created_date": "2024-01-01T10:02:00.000", "complaint_type": "Rodent", "borough": "BRONX", "status": "Open", "fetched_at": f[1]},
        {"unique_key": "1", "created_date": "2024-01-02T10:00:00.000", "complaint_type": "Noise", "borough": "QUEENS", "status": "Closed",
         "closed_date": "2024-01-02T12:00:00.000", "fetched_at": f[2]},
        {"unique_key": "3", "created_date": None, "complaint_type": "Noise", "borough": "QUEENS", "fetched_at": f[3]},
        {"unique_key": "4", "created_date": "2024-01-01T10:07:00.000", "complaint_type": "HEAT", "borough": None, "fetched_at": f[4]},
    ])


def _land(spark, df, landing, n):
    for i in range(n):
        part = df.where(F.hour("fetched_at") % n == i)
        part.coalesce(1).write.mode("append").parquet(landing)


def test_streams_equal_batch_across_restart(spark, scratch):
    now = dt.datetime(2024, 2, 1)
    raw = _versions(spark)
    landing = os.path.join(scratch, "landing")
    fact, sig, pairs = (os.path.join(scratch, x) for x in ("fact", "sig", "pairs"))
    first = raw.where(F.hour("fetched_at") < 2)
    rest = raw.where(F.hour("fetched_at") >= 2)
    for stage in (first, rest):  # land, run, stop; land more, restart from the checkpoint
        stage.coalesce(1).write.mode("append").parquet(landing)
        S.run_complaint_fact(spark, landing, fact, os.path.join(scratch, "ck_fact"), S.CATCH_UP, max_files_per_trigger=1)
        S.run_street_signals(spark, landing, sig, os.path.join(scratch, "ck_sig"), now, S.CATCH_UP, max_files_per_trigger=1)
        S.run_interval_counts(spark, landing, pairs, os.path.join(scratch, "ck_pairs"), S.CATCH_UP, max_files_per_trigger=1)
    bronze = conform.conform_service_requests(raw, keep=("fetched_at",))
    batch_fact = silver.clean_service_requests(bronze).select(*S.STREAM_FACT_COLUMNS)
    got_fact = S.read_complaint_fact(spark, fact)
    assert sorted(got_fact.collect()) == sorted(batch_fact.collect())
    assert got_fact.where("unique_key = '1'").first().complaint_created_date == dt.date(2024, 1, 2)
    batch_sig = silver.street_signals(bronze, now).select(*S.SIGNAL_COLUMNS)
    assert sorted(S.read_street_signals(spark, sig).collect()) == sorted(batch_sig.collect())
    counts = {r.interval_start: r.request_count for r in S.interval_counts(spark.read.parquet(pairs)).collect()}
    assert counts == {
        dt.datetime(2024, 1, 1, 10, 0): 2, dt.datetime(2024, 1, 1, 10, 5): 1, dt.datetime(2024, 1, 2, 10, 0): 1,
    }
