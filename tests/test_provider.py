"""The typed provider history and the report on format changes. All bodies are made up."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

from quotemill.plans import provider
from quotemill.plans.ingest import ingest
from tests.builders import at, poll, polls

ODD = """[
  {"id": "alpha", "symbol": "NaN", "current_price": NaN, "market_cap": "NaN", "market_cap_rank": 3,
   "high_24h": 12, "last_updated": "2024-03-01T02:00:00+02:00", "roi": {"times": 1.5, "currency": "btc", "percentage": "9"},
   "ID": 1, "zeta": null},
  7, null, [1],
  {"id": 42, "market_cap_rank": 3.5, "name": true, "roi": [], "last_updated": "soon", "id": 42},
  {}
]"""


def log_of(spark):
    odd = poll("a", 0, ODD)
    return polls(spark, [
        odd, odd,
        poll("b", 5, "[]"),
        poll("c", 10, '{"error": "slow down", "id": "x"}'),
        poll("d", 1500, '[{"id": "alpha", "market_cap_rank": 99999999999999999999}]'),
        poll("e", 20, '[{"id": "cut"'),
        poll("f", 25, '[{"id": "late"}] tail'),
        poll("g", 30, '[{"id": "refused"}]', status=500),
        poll("h", 35, '[{"id": null, "price": "1"}]', collector="edge-02"),
    ])


def test_history_keeps_every_object_with_types(spark, scratch):
    log = log_of(spark)
    ingest(log, f"{scratch}/raw")
    rows = {(r["poll_id"][-1], r["element_index"]): r for r in provider.compact(log, f"{scratch}/raw", f"{scratch}/out").collect()}
    assert set(rows) == {("a", 0), ("a", 4), ("a", 5), ("c", 0), ("d", 0), ("h", 0)}
    first = rows["a", 0]
    assert (first["id"], first["symbol"], first["market_cap"], first["market_cap_rank"]) == ("alpha", "NaN", None, 3)
    assert math.isnan(first["current_price"]) and first["high_24h"] == 12.0
    assert first["last_updated"] == dt.datetime(2024, 3, 1)
    assert first["roi"].asDict() == {"times": 1.5, "currency": "btc", "percentage": None}
    assert first["unknown_keys"] == ["ID", "zeta"]
    second = rows["a", 4]
    assert (second["id"], second["market_cap_rank"], second["name"], second["roi"], second["last_updated"]) == (
        "42", None, None, None, None)
    assert rows["a", 5]["unknown_keys"] == [] and rows["a", 5]["id"] is None
    assert rows["c", 0]["unknown_keys"] == ["error"]
    assert rows["d", 0]["market_cap_rank"] is None and rows["d", 0]["day"] == dt.date(2024, 3, 2)


def test_only_changed_days_are_written_again(spark, scratch):
    log = log_of(spark)
    raw, out = f"{scratch}/raw", f"{scratch}/out"

    def files():
        got = collections.defaultdict(set)
        for row in provider.compact(log, raw, out).selectExpr("day", "_metadata.file_path AS file").distinct().collect():
            got[str(row["day"])].add(row["file"])
        return got

    ingest(log, raw)
    before = files()
    assert files() == before
    log = log.unionByName(polls(spark, [poll("z", 40, '[{"id": "new"}]')]))
    ingest(log, raw)
    after = files()
    assert after["2024-03-02"] == before["2024-03-02"]
    assert not after["2024-03-01"] & before["2024-03-01"]
    assert provider.compact(log, raw, out).count() == 7


def test_history_of_nothing_is_empty(spark, scratch):
    log = polls(spark, [])
    ingest(log, f"{scratch}/raw")
    assert provider.compact(log, f"{scratch}/raw", f"{scratch}/out").count() == 0


def plain_types(log):
    """The report by a plain loop over the distinct polls."""
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    elements = collections.defaultdict(list)
    for row in {r["poll_id"]: r for r in log.collect()}.values():
        try:
            body = json.loads(row["body"]) if row["http_status"] == 200 and row["body"] else None
        except ValueError:
            continue
        if isinstance(body, list):
            elements[row["collector"]] += [(row["poll_ts"], e) for e in body if isinstance(e, dict)]
    found = collections.defaultdict(list)
    for collector, items in elements.items():
        for field in {name for _, e in items for name in e}:
            for when, e in items:
                found[collector, field, names[type(e[field])] if field in e else "absent"].append(when)
    return {key: (len(times), min(times), max(times)) for key, times in found.items()}


def report(df):
    return {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in df.collect()}


def test_field_types_equal_a_plain_loop(spark, sf0001):
    made_up = log_of(spark)
    result = report(provider.field_types(made_up))
    assert result == plain_types(made_up)
    assert result["edge-01", "id", "absent"][0] == 1
    assert result["edge-01", "market_cap", "string"] == (1, at(0).replace(tzinfo=None), at(0).replace(tzinfo=None))
    stored = spark.read.parquet(f"{sf0001}/poll_log.parquet")
    assert report(provider.field_types(stored)) == plain_types(stored)
