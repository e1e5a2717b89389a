"""Poll-log monitoring against hand-computed expectations on built logs."""

from __future__ import annotations
from quotemill.plans import objects
from tests.builders import T0, at, poll, polls, write_tables

# Made-up responses.
A = '[{"id":"alpha","current_price":1.0}]'
AB = '[{"id":"alpha","current_price":1.0},{"id":"beta","current_price":2.0}]'
ODD = '[{"id":"alpha","current_price":1},{"id":"alpha","current_price":1.1},{"id":"delta","current_price":3},{"ID":"x"}]'


def _root(spark, scratch, rows, **more):
    return write_tables(scratch, poll_log=polls(spark, rows), **more)


def test_listing_queries(spark, scratch):
    listing = spark.createDataFrame([
        ("edge-01/raw/market_data_2024-03-01-00-00-00.json", 300, T0, '"e1"'),
        ("edge-01/market_data_2024-03-01-01-00-00.json", 200, T0, '"e2"'),
        ("edge-01/raw/market_data_2024-03-02-00-00-00.json", 0, T0, '"e3"'),
        ("edge-01/processed/fact_market_data/part-0.parquet", 10, T0, '"e4"'),
        ("edge-01/processed/fact_market_data/sub/part-1.parquet", 10, T0, '"e5"'),
        ("edge-01/processed/fact_market_data/.part-0.parquet.crc", 10, T0, '"e6"'),
        ("edge-01/processed/fact_market_data/_SUCCESS", 0, T0, '"e7"'),
        ("edge-01/processed/fact_market_data/backup.PARQUET", 10, T0, '"e8"'),
        ("edge-01/processed/other/part-9.parquet", 10, T0, '"e9"'),
        ("edge-01/snapshots/day.csv", 10, T0, '"ea"'),
        ("edge-01/tmp/", 0, T0, '"eb"'),
        ("edge-01/notes.txt", 5, T0, '"ec"'),
    ], "key string, size bigint, last_modified timestamp, etag string")
    rows = [poll("a", 0, A), poll("b", 60, A), poll("c", 60 * 24, A)]
    root = _root(spark, scratch, rows, object_listing=listing)
    zones = {r.key.split("/", 1)[1]: r.zone for r in objects.file_inventory(spark, root).collect()}
    assert zones["raw/market_data_2024-03-01-00-00-00.json"] == "raw"
    assert zones["market_data_2024-03-01-01-00-00.json"] == "raw"
    assert zones["processed/fact_market_data/part-0.parquet"] == "processed"
    assert zones["snapshots/day.csv"] == "snapshots" and zones["notes.txt"] == "other"
    assert "tmp/" not in zones and "raw/market_data_2024-03-02-00-00-00.json" not in zones
    keys = sorted(r.key.split("/", 1)[1] for r in objects.parquet_prefix_scan(spark, root).collect())
    assert keys == ["processed/fact_market_data/part-0.parquet", "processed/fact_market_data/sub/part-1.parquet"]
    rec = {(r.day.isoformat()): (r.logged, r.listed, r.difference) for r in objects.count_reconcile(spark, root).collect()}
    assert rec == {"2024-03-01": (2, 2, 0), "2024-03-02": (1, 0, 1)}
