"""Facts that follow their raw tables: equal to a rebuild, with untouched days left alone."""

import datetime as dt
import os

from pyspark.sql import functions as F

from boroughlens.plans import facts, jobs
from boroughlens.plans import tables as T
from boroughlens.sources import key_days, sinks
from compare import spark_rows

LAST = dt.date(2026, 4, 20)


def files(path: str) -> dict:
    """Data files of each day partition."""
    return {day: sorted(f for f in os.listdir(os.path.join(path, day)) if f.endswith(".parquet")) for day in os.listdir(path) if "=" in day}


def rebuilt(spark, fact, root):
    name = {"complaint_fact": "bronze_service_requests", "crime_fact": "bronze_police_complaints"}[fact.name]
    return fact.clean(sinks.read_table(spark, os.path.join(root, name)).drop("day", "last_run"))


def by_key(fact, rows):
    return {r[fact.key]: r.asDict() for r in rows.collect()}


def test_facts_equal_a_rebuild_after_each_run(spark, odd_dir, scratch):
    root = os.path.join(scratch, "tables")
    before, seen = None, 0
    for run in (LAST - dt.timedelta(days=6), LAST, LAST):
        kept = {f.name: files(f.path(root)) for f in (facts.COMPLAINTS, facts.CRIMES)} if before else None
        changes = jobs.refresh_changes(spark, odd_dir, run, run, root=root).collect()
        now = {}
        for fact in (facts.COMPLAINTS, facts.CRIMES):
            now[fact.name] = by_key(fact, sinks.read_table(spark, fact.path(root)))
            assert now[fact.name] == by_key(fact, rebuilt(spark, fact, root))
        for table, summarise in facts.CRIMES.daily:
            daily = sinks.read_table(spark, os.path.join(root, table))
            assert spark_rows(daily) == spark_rows(summarise(sinks.read_table(spark, facts.CRIMES.path(root))).select(*daily.columns))
        if before:
            want = {}
            for fact in (facts.COMPLAINTS, facts.CRIMES):
                old, new = before[fact.name], now[fact.name]
                for key in old.keys() | new.keys():
                    was, is_ = old.get(key), new.get(key)
                    if was == is_:
                        continue
                    days = (was and was[fact.day], is_ and is_[fact.day])
                    moves = [(days[0], 2)] if was and is_ and days[0] == days[1] else [(d, i) for d, i, r in ((days[1], 0, is_), (days[0], 1, was)) if r]
                    for day, how in moves:
                        want.setdefault((fact.name, day), [0, 0, 0, sum(r[fact.day] == day for r in new.values())])[how] += 1
                touched = {f"{fact.day}={day}" for name, day in want if name == fact.name}
                after = files(fact.path(root))
                assert all(after[day] == names for day, names in kept[fact.name].items() if day not in touched)
            got = {(r.table_name, r.day): [r.added_count, r.removed_count, r.changed_count, r.row_count] for r in changes}
            assert got == want
            seen += len(want)
        before = now
    assert seen and not changes  # the last run repeats the one before


def test_a_key_that_moves_to_another_day_leaves_the_old_one(spark, scratch):
    # Made-up requests: the second version of key 1 is created on another day, which then loses it again.
    columns = "unique_key string, created_date timestamp, closed_date timestamp, agency string, complaint_type string, borough string, bbl string, latitude double, longitude double, incident_zip string, incident_address string, fetched_at timestamp, day date"
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    row = lambda key, day, hour: (key, at(day, hour), None, "A", "T", "QUEENS", None, None, None, None, None, at(9, hour), at(day, 0).date())
    raw = os.path.join(scratch, "raw")

    def load(rows):
        sinks.replace_days(spark.createDataFrame(rows, columns), raw, "day", days=spark.createDataFrame([(at(5, 0).date(),)], "day date"))
        return sinks.read_table(spark, raw)

    facts.build(facts.COMPLAINTS, load([row("1", 3, 1), row("2", 3, 1)]), scratch)
    reloaded = F.col("day") == F.lit(at(5, 0).date())
    results = []
    for rows in ([row("1", 5, 2)], []):
        before = facts.state(facts.COMPLAINTS, sinks.read_table(spark, raw).where(reloaded))
        changes = facts.follow(facts.COMPLAINTS, load(rows), reloaded, before, scratch)
        results.append({r.day.day: tuple(r)[1:] for r in changes.collect()})
    assert results == [{3: (0, 1, 0, 1), 5: (1, 0, 0, 1)}, {3: (1, 0, 0, 2), 5: (0, 1, 0, 0)}]


def test_the_index_reads_only_the_buckets_of_its_keys(spark, scratch):
    path = os.path.join(scratch, "index")
    day = dt.date(2026, 1, 1)
    rows = [(str(i), day + dt.timedelta(days=i % 7)) for i in range(2000)] + [("0", None), ("0", day)]
    key_days.remember(spark.createDataFrame(rows, "k string, d date"), path)
    key_days.remember(spark.createDataFrame(rows[:50] + [("0", day + dt.timedelta(days=99))], "k string, d date"), path)
    assert spark.read.parquet(path).count() == 2002
    one = spark.createDataFrame([("0",)], "k string")
    assert set(key_days.days(one, path)) == {day, None, day + dt.timedelta(days=99)}
    found = key_days.pairs(one, path)
    found.collect()
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().executedPlan().toString()
    assert key_days.days(one.where("false"), path) == [] and key_days.days(one, path + "_none") == []
