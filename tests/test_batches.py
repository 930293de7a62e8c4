"""Fetched batches are appended exactly once, whatever columns they have."""

import os

from pyspark.sql import functions as F

from boroughlens.plans import tables as T
from boroughlens.sources import batches


def test_batches_load_once(spark, odd_dir, scratch):
    raw = T.raw(spark, odd_dir, "service_requests").where("fetched_at < '2024-02-15'").withColumn("day", F.to_date("fetched_at"))
    first = raw.where("day < '2024-01-20'").drop("day", "agency", "bbl")  # an early extract without two columns
    for part in (first, first, raw.drop("day"), raw.drop("day")):
        table = batches.load(part, scratch)
        assert table.count() == part.count()
    assert table.where("batch_day < '2024-01-20' AND agency IS NOT NULL").isEmpty() and not table.where("agency IS NOT NULL").isEmpty()
    seen, total, want = set(), 0, {}
    rows = sorted((r.batch_day, r.unique_key, r.created_date) for r in table.collect() if r.created_date) + [(r.batch_day, r.unique_key, None) for r in table.where("created_date IS NULL").collect()]
    for day in sorted({r[0] for r in rows}):
        own = [r for r in rows if r[0] == day]
        keys = {r[1] for r in own}
        total += len(own)
        want[day] = (len(own), len(keys - seen), len(keys & seen), sum(r[2] is not None and (day - r[2].date()).days > 7 for r in own), total)
        seen |= keys
    assert {r[0]: tuple(r)[1:] for r in batches.report(table).collect()} == want
    landed = os.path.join(scratch, "landing")
    assert {f"batch_day={day}" for day in want} == {d for d in os.listdir(landed) if "=" in d}
