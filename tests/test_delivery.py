"""The quote poller's file transport, and registering what has landed."""

from __future__ import annotations

import datetime as dt
import os

from quotemill.plans.catalog import register_zone
from quotemill.sources.market_poll import fetch_chunks, register, watchlist_chunks

TS = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_data_source_chunks_and_file_transport(spark, scratch):
    # A made-up stored response served instead of the provider.
    path = os.path.join(scratch, "response.json")
    with open(path, "w") as f:
        f.write('[{"id":"alpha","current_price":1.5}]')
    register(spark)
    df = (spark.read.format("market_quotes").option("ids", "alpha,beta,gamma,delta,epsilon")
          .option("chunk_size", "2").option("endpoint", f"file://{path}").load())
    rows = sorted(df.collect(), key=lambda r: r.chunk)
    assert [r.requested_ids for r in rows] == [["alpha", "beta"], ["gamma", "delta"], ["epsilon"]]
    assert all(r.http_status == 200 and r.body.startswith("[") for r in rows)
    missing = (spark.read.format("market_quotes").option("ids", "alpha")
               .option("endpoint", f"file://{scratch}/nothing.json").load().first())
    assert missing.http_status is None and missing.body is None and missing.error


def test_watchlist_chunks_and_fetch(spark, scratch):
    path = os.path.join(scratch, "response.json")
    with open(path, "w") as f:
        f.write("[]")
    wl = spark.createDataFrame([
        ("edge-01", "main", f"coin{i}", "usd", i, TS, None if i != 3 else TS) for i in range(7)
    ] + [("edge-01", "main", "coin0", "usd", 0, TS, None)],
        "collector string, lane string, asset_id string, vs_currency string, position int, added_at timestamp, removed_at timestamp")
    chunks = watchlist_chunks(wl, chunk_size=4)
    got = sorted((r.chunk, r.requested_ids) for r in chunks.collect())
    assert got == [(0, ["coin0", "coin1", "coin2", "coin4"]), (1, ["coin5", "coin6"])]
    fetched = fetch_chunks(chunks, f"file://{path}").collect()
    assert len(fetched) == 2 and all(r.http_status == 200 and r.body == "[]" for r in fetched)
    assert fetch_chunks(chunks, f"file://{path}", tasks=5).rdd.getNumPartitions() == 5


def test_polling_stream_lands_responses(spark, scratch):
    # A made-up stored response served instead of the provider.
    path = os.path.join(scratch, "response.json")
    with open(path, "w") as f:
        f.write('[{"id":"alpha","current_price":1.5}]')
    register(spark)
    stream = (spark.readStream.format("market_quotes").option("ids", "alpha,beta,gamma")
              .option("chunk_size", "2").option("interval", "1").option("endpoint", f"file://{path}").load())
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
         .trigger(processingTime="1 second").start(f"{scratch}/out"))
    try:
        q.awaitTermination(6)
    finally:
        q.stop()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() >= 2 and got.count() % 2 == 0
    assert got.where("http_status != 200").count() == 0


def test_new_field_appears_when_a_zone_is_registered_again(spark, scratch):
    # Made-up responses.
    zone, columns = os.path.join(scratch, "zone"), []
    os.mkdir(zone)
    for n, body in enumerate(['{"id":"a"}', '{"id":"b","rank":1}', '{"id":"c"}']):
        with open(os.path.join(zone, f"{n}.json"), "w") as f:
            f.write(body)
        table = spark.table(register_zone(spark, "rerun_db", "raw", zone))
        columns.append(table.columns)
        assert table.count() == n + 1
    assert columns == [["id"], ["id", "rank"], ["id", "rank"]]
