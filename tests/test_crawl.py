"""Crawls of the raw zone. All responses are made up."""

from __future__ import annotations

from pyspark.sql import types as T

from quotemill.plans import catalog, steps
from quotemill.plans.ingest import ingest, raw_root_for
from quotemill.sinks.zones import landed_manifest, object_name
from tests.builders import poll, polls, write_tables

DAY = 24 * 60


def test_crawl_reads_only_days_with_new_objects(spark, scratch):
    raw = f"{scratch}/raw"
    first = poll("a", 0, '[{"id": "alpha", "price": 1, "roi": null, "note": null, "tags": []}]')
    log = polls(spark, [first])
    ingest(log, raw)
    assert catalog.crawl(spark, raw).simpleString() == (
        "struct<id:string,note:string,price:bigint,roi:string,tags:array<string>>")

    # Were this object opened again, its field would show up.
    with open(f"{raw}/day=2024-03-01/{object_name(first[0])}", "w") as f:
        f.write('{"opened": 1}')
    assert "opened" not in catalog.crawl(spark, raw).names

    log = log.unionByName(polls(spark, [
        poll("b", DAY, '[{"id": "alpha", "price": 1.5, "roi": {"times": 2}, "tags": [3], "rank": 1}]')]))
    ingest(log, raw)
    assert catalog.crawl(spark, raw).simpleString() == (
        "struct<id:string,note:string,price:double,rank:bigint,roi:struct<times:bigint>,tags:array<bigint>>")


def test_merged_schema_equals_one_inference(spark, scratch):
    bodies = [
        '[{"a": 1, "b": {"x": null, "y": 1}, "c": null, "ID": 1}]',
        '[{"a": "one", "b": {"x": 2.5}, "id": true}]',
        '{"b": {"x": 1, "z": []}, "c": [{"k": null}]}',
        '[{"c": [{"k": "v"}, {"l": 12345678901234567890}]}]',
        "[]",
    ]
    raw = f"{scratch}/raw"
    for last in range(1, len(bodies) + 1):
        ingest(polls(spark, [poll(str(n), n * DAY, body) for n, body in enumerate(bodies[:last])]), raw)
        assert catalog.crawl(spark, raw) == catalog.infer_schema(spark, raw)


def test_values_that_do_not_fit_together_become_text():
    assert catalog.merge_types(T.LongType(), T.BooleanType()) == T.StringType()
    assert catalog.merge_types(T.ArrayType(T.LongType()), T.StructType([])) == T.StringType()


def busy_day(spark, scratch):
    """A poll log with several polls on each of two days."""
    quote = '{"id": "alpha", "symbol": "a", "current_price": 1.5, "market_cap": 2, "total_volume": 3}'
    rows = [poll(f"{d}{n}", d * DAY + n, f"[{quote}, {quote}]") for d in range(2) for n in range(20)]
    return write_tables(scratch, poll_log=polls(spark, rows))


def files_of_raw_table(spark):
    return len(spark.table(f"{catalog.DATABASE}.{catalog.TABLE_PREFIX}{catalog.RAW_TABLE}").inputFiles())


def test_raw_table_does_not_list_a_file_per_poll(spark, scratch):
    root = busy_day(spark, scratch)
    assert catalog.catalog_crawl_register(spark, root).first().row_count == 80
    assert files_of_raw_table(spark) == 1


def test_registering_twice_lists_a_file_per_day(spark, scratch):
    assert steps.catalog_register(spark, busy_day(spark, scratch)).count() == 1
    assert files_of_raw_table(spark) == 1


def test_schema_is_inferred_from_a_file_per_day(spark, scratch):
    root = busy_day(spark, scratch)
    assert {r.column for r in catalog.crawl_schema(spark, root).collect()} == {"id", "symbol", "current_price", "market_cap", "total_volume"}
    assert len(spark.read.text(f"{raw_root_for(spark, root)}/{catalog.BODIES}").inputFiles()) == 1


def test_market_pipeline_registers_a_file_per_day(spark, scratch):
    assert steps.market_pipeline(spark, busy_day(spark, scratch)).count() == 80
    assert files_of_raw_table(spark) == 1


def test_files_do_not_grow_with_the_length_of_the_history(spark, scratch):
    log = polls(spark, [poll(str(n), n * DAY, '[{"id": "alpha"}]') for n in range(60)])
    assert catalog.catalog_crawl_register(spark, write_tables(scratch, poll_log=log)).first().row_count == 60
    assert files_of_raw_table(spark) == 1
    raw = raw_root_for(spark, scratch)
    assert len(landed_manifest(spark, raw).inputFiles()) < 10


def test_a_crawl_that_died_is_repeated_without_double_bodies(spark, scratch):
    raw = f"{scratch}/raw"
    ingest(polls(spark, [poll("a", 0, '[{"id": "alpha"}]')]), raw)
    catalog.copy_bodies(landed_manifest(spark, raw), raw, 0)  # and no note of it
    catalog.crawl(spark, raw)
    ingest(polls(spark, [poll("b", DAY, '[{"id": "beta"}]')]), raw)
    catalog.crawl(spark, raw)
    bodies = spark.read.option("recursiveFileLookup", "true").text(f"{raw}/{catalog.BODIES}")
    assert sorted(r.value for r in bodies.collect()) == ['[{"id": "alpha"}]', '[{"id": "beta"}]']


def broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_a_second_crawl_sends_no_poll_ids_through_the_driver(spark, scratch, monkeypatch):
    raw, looked_at = f"{scratch}/raw", []
    ingest(polls(spark, [poll("a", 0, '[{"id": "alpha"}]')]), raw)
    catalog.crawl(spark, raw)
    frame = type(spark.range(1))
    is_empty = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda df: looked_at.append(df) or is_empty(df))
    catalog.crawl(spark, raw)
    assert [broadcasts(df) for df in looked_at] == [0]
