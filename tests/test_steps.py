"""Single pipeline steps over small tables. All polls, prices and times are made up."""

from __future__ import annotations

import os
from collections import Counter

from quotemill.plans import facts, steps
from quotemill.plans.ingest import ingest
from quotemill.plans.snapshots import write_daily_csv
from quotemill.schemas import FACT_COLUMNS, SNAPSHOT_COLUMNS
from quotemill.session import full_location
from quotemill.sinks.zones import object_key, object_name
from tests import builders as b

BODY = '[{"id": "alpha", "symbol": "alp", "current_price": 1.5, "market_cap": 2, "total_volume": 3}]'
FIRST_DAY, NEXT_DAY = 5, 24 * 60 + 1


def test_fact_scan_returns_the_seven_columns_by_name(spark, scratch):
    rows = [("alpha", "alp", 1.0, 2.0, 3.0, b.wall(0), b.wall(9)), (None, None, None, None, None, None, None)]
    stored = b.facts(spark, rows).selectExpr("1 AS note", *[f"`{c}`" for c in reversed(FACT_COLUMNS)])
    b.write_tables(scratch, market_facts=stored)
    got = steps.fact_table_scan(spark, scratch)
    assert got.columns == list(FACT_COLUMNS)
    assert Counter(map(tuple, got.collect())) == Counter(rows)


def test_preview_shows_input_rows_no_more_often_than_they_occur(spark, scratch):
    rows = [("alpha", "alp", 1.0, 2.0, 3.0, b.at(0), b.at(9))] * 2 + [(f"c{i}", "c", None, None, None, None, None) for i in range(5)]
    for name, kept in (("seven", rows), ("two", rows[:2]), ("none", [])):
        root = b.write_tables(f"{scratch}/{name}", staged_quotes=b.staged(spark, kept))
        want = Counter(map(tuple, facts._staged(spark, root).collect()))
        got = Counter(map(tuple, facts.preview_rows(spark, root).collect()))
        assert got.total() == min(5, len(kept)) and got <= want


def test_snapshot_stamps_are_day_instant_and_source(spark, scratch):
    log = b.polls(spark, [b.poll("a", NEXT_DAY - 1.5, BODY), b.poll("b", NEXT_DAY, "[]"), b.poll("c", 1, None, status=500), b.poll("d", 2, "{")])
    root = b.write_tables(scratch, poll_log=log)
    got = {r.poll_id[-1]: (str(r.snapshot_date), r.ingestion_timestamp, r.source) for r in steps.stamp_snapshot(spark, root, "hub").collect()}
    assert got == {
        "a": ("2024-03-01", "2024-03-01T23:59:30.000000+00:00", "hub"),
        "b": ("2024-03-02", "2024-03-02T00:01:00.000000+00:00", "hub"),
    }


def test_batch_names_are_those_that_the_writers_use(spark, scratch):
    log = b.polls(spark, [b.poll("a b~*/é", FIRST_DAY, BODY), b.poll("c", NEXT_DAY, BODY), b.poll("d", 3, None, status=500), b.poll("e", 4, "no json")])
    root = b.write_tables(scratch, poll_log=log)
    names = steps.batch_names(spark, root).collect()
    ingest(log, f"{scratch}/raw")
    written = {
        os.path.relpath(os.path.join(folder, file), f"{scratch}/raw")
        for folder, _, files in os.walk(f"{scratch}/raw") for file in files if file.endswith(".json")
    }
    assert {r.object_key for r in names} == written and len(names) == 2

    snapshots = steps.snapshot_project(spark, root).select(*SNAPSHOT_COLUMNS)
    write_daily_csv(snapshots, f"{scratch}/csv")
    assert {r.csv_folder for r in names} == {f for f in os.listdir(f"{scratch}/csv") if f.startswith("day=")}


def test_object_keys_quote_every_character_like_the_writer(spark):
    ids = [chr(c) for c in range(32, 127)] + ["é", "日", "a+b c"]
    rows = spark.createDataFrame([(i, "2024-03-01") for i in ids], "poll_id string, day string")
    got = {r.poll_id: r.key for r in rows.select("poll_id", object_key("poll_id", "day").alias("key")).collect()}
    assert got == {i: f"day=2024-03-01/{object_name(i)}" for i in ids}


def test_plain_paths_lie_on_the_clusters_storage():
    assert full_location("/work/raw", "hdfs://names:8020/") == "hdfs://names:8020/work/raw"
    assert full_location("/work/raw", "file:///") == "/work/raw"
    assert full_location("s3://bucket/raw", "hdfs://names:8020") == "s3://bucket/raw"
    assert full_location("file:/work/raw", "hdfs://names:8020") == "file:/work/raw"
