"""Polling joined to landing, with a made-up provider."""

from __future__ import annotations

import json

from quotemill.plans.live import landed_prices, poll_and_land
from quotemill.sinks.zones import read_raw_zone

WATCHLIST = "collector string, lane string, asset_id string, vs_currency string, position int, added_at timestamp, removed_at timestamp"


def test_every_request_lands_or_fails_alone(spark, scratch):
    rows = [("a", "main", f"coin{i}", "usd", i, None, None) for i in range(7)]
    rows += [("a", "main", "coin0", "usd", 0, None, None), ("b", "main", "coin1", "usd", 0, None, None), ("c", "fast", "none", "usd", 0, None, None)]
    watchlist = spark.createDataFrame(rows, WATCHLIST)

    def answer(endpoint, ids, vs_currency, timeout):
        if endpoint == "host/b":
            return 503, "busy", "503"
        return 200, json.dumps([{"id": i, "current_price": float(i[4:]), "extra": [1]} for i in ids if i[4:].isdigit() and i != "coin3"]), None

    raw = f"{scratch}/raw"
    requests = poll_and_land(watchlist, "host/{collector}", raw, chunk_size=3, transport=answer)
    found = {(r.collector, r.asset_id): r for r in landed_prices(requests, raw).collect()}
    assert len(found) == 9 and requests.count() == 5
    assert {r.poll_id for r in requests.collect()} == {r.poll_id for r in found.values()}
    assert all(found["a", f"coin{i}"].price_usd == (None if i == 3 else float(i)) for i in range(7))
    assert (found["b", "coin1"].status, found["b", "coin1"].price_usd) == (500, None) and found["b", "coin1"].error
    assert (found["c", "none"].status, found["c", "none"].error) == (200, None)
    objects = read_raw_zone(spark, raw).collect()
    assert len(objects) == 4 and sum('"extra": [1]' in o.body for o in objects) == 3

    again = poll_and_land(watchlist, "host/{collector}", raw, chunk_size=3, transport=answer)
    assert not {r.poll_id for r in again.collect()} & {r.poll_id for r in requests.collect()}
    assert read_raw_zone(spark, raw).count() == 8
