"""Source scans: landed JSON pages, page stacking, bronze projections and
extract landing.  The records here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from boroughlens.sources import conform, sinks


def test_read_pages_half_open_window_and_missing_fields(spark, scratch):
    pages = os.path.join(scratch, "pages")
    os.makedirs(pages)
    recs = [
        {"unique_key": "1", "created_date": "2024-01-01T00:00:00.000", "borough": "BROOKLYN", "extra": 5},
        {"unique_key": "2", "created_date": "2024-01-01T23:59:59.999"},
        {"unique_key": "3", "created_date": "2024-01-02T00:00:00.000"},
        {"unique_key": "4", "created_date": "yesterday"},
        {"unique_key": "5"},
    ]
    with open(os.path.join(pages, "page-0.json"), "w") as f:
        json.dump(recs[:3], f)
    with open(os.path.join(pages, "page-1.json"), "w") as f:
        json.dump(recs[3:], f)
    cols = [c for c, _ in conform.SERVICE_REQUEST_COLUMNS]
    rows = conform.read_pages(spark, pages, cols, "created_date", dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert sorted(r.unique_key for r in rows.collect()) == ["1", "2"]
    typed = conform.conform_service_requests(rows)
    assert typed.columns == cols and typed.where("unique_key = '2'").first().borough is None


def test_union_pages_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "unique_key bigint, borough string")
    b = spark.createDataFrame([("2", 3.5)], "unique_key string, latitude double")
    got = sorted(tuple(r) for r in conform.union_pages([a, b]).collect())
    assert got == [("1", "x", None), ("2", None, "3.5")]


def test_bronze_311_view_has_null_bin(spark):
    raw = spark.createDataFrame([("1", "2024-01-01T00:00:00.000")], "unique_key string, created_date string")
    view = conform.bronze_311_view(conform.conform_service_requests(raw))
    assert view.columns == conform.BRONZE_311_VIEW
    r = view.first()
    assert r.bin is None and r.created_date == dt.datetime(2024, 1, 1)


def test_land_parquet_replaces_only_its_folders(spark, scratch):
    root = os.path.join(scratch, "lake")
    first = spark.createDataFrame([("historic", 2024, "a"), ("ytd", 2024, "b")], "source string, year int, v string")
    sinks.land_parquet(first, root, ["source", "year"])
    sinks.land_parquet(spark.createDataFrame([("ytd", 2024, "c")], "source string, year int, v string"), root, ["source", "year"])
    assert sorted((r.source, r.v) for r in spark.read.parquet(root).collect()) == [("historic", "a"), ("ytd", "c")]
