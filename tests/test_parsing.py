"""Reading and parsing raw response bodies."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from quotemill.functions import json_body as jb
from quotemill.functions.timestamps import parse_iso_instant, states_non_utc
from quotemill.plans.staging import scan_raw_bodies, stage_polls
from tests.builders import poll, polls

# Made-up provider responses, including deliberately broken ones.
GOOD = ('[{"id":"alpha","symbol":"alp","current_price":41000,"market_cap":820000000000,'
        '"total_volume":9100000000,"extra":{"rank":1}},'
        '{"id":"beta","symbol":"bet","current_price":12.75,"market_cap":null,"total_volume":5300000}]')
ODD = '[{"id":7,"current_price":"12.5","market_cap":{"usd":1}},{"id":"","current_price":NaN},{"ID":"q","current_price":1}]'
PRETTY = '[\n  {\n    "id": "gamma",\n    "current_price": 3\n  }\n]'
TRUNCATED = '[{"id":"alpha","current_price":1'
ERROR_OBJECT = '{"status":{"error_code":429,"error_message":"slow down"}}'
HTML = "<html><body>502</body></html>"


def _log(spark):
    return polls(spark, [
        poll("a", 0, GOOD),
        poll("a", 0, GOOD),          # the same attempt logged twice
        poll("b", 10, ODD),
        poll("c", 20, "[]"),
        poll("d", 30, PRETTY),
        poll("e", 40, TRUNCATED),
        poll("f", 50, ERROR_OBJECT),
        poll("g", 60, HTML, status=502),
        poll("h", 70, None, status=None, error="timeout"),
    ])


def test_body_kinds(spark):
    df = spark.createDataFrame([(b,) for b in [GOOD, "[]", PRETTY, TRUNCATED, ERROR_OBJECT, HTML, None]], "body string")
    kinds = [r[0] for r in df.select(jb.body_kind("body")).collect()]
    assert kinds == ["array", "array", "array", "invalid", "object", "invalid", "missing"]


def test_raw_scan_rows_per_body(spark):
    rows = scan_raw_bodies(_log(spark)).collect()
    by_poll = {}
    for r in rows:
        by_poll.setdefault(r.poll_id.rsplit("-", 1)[1], []).append(r)
    # arrays give one row per element, [] none, objects and invalid text one row
    assert {k: len(v) for k, v in by_poll.items()} == {"a": 2, "b": 3, "d": 1, "e": 1, "f": 1}
    assert all(r.id is None and r.current_price is None for r in by_poll["e"] + by_poll["f"])
    alpha = [r for r in by_poll["a"] if r.id == "alpha"][0]
    assert alpha.current_price == 41000.0 and alpha.market_cap == 820000000000.0
    odd = sorted(by_poll["b"], key=lambda r: str(r.id))
    assert odd[0].id == "" and math.isnan(odd[0].current_price)
    assert odd[1].id == "7" and odd[1].current_price is None and odd[1].market_cap is None
    assert odd[2].id is None and odd[2].current_price == 1.0


def test_stage_keeps_elements_with_an_id(spark):
    staged = stage_polls(_log(spark), run_ts="2024-06-01T00:00:00Z", keep=["poll_id"]).collect()
    ids = sorted(r.coin_id for r in staged)
    # the error object is landed but has no id; truncated and failed bodies are not landed
    assert ids == ["", "7", "alpha", "beta", "gamma"]
    assert {r.load_date for r in staged} == {dt.datetime(2024, 6, 1)}


def test_iso_timestamps(spark):
    cases = {
        "2025-03-04T07:06:07+02:00": dt.datetime(2025, 3, 4, 5, 6, 7),
        "2025-03-04T07:06:07.123456Z": dt.datetime(2025, 3, 4, 7, 6, 7, 123456),
        "2025-03-04": dt.datetime(2025, 3, 4),
        "not-a-time": None,
        "": None,
        "2025-02-30": None,
        "03/04/2025": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_iso_instant("t").alias("p")).collect()}
    assert got == cases
    flags = {r.t: r.f for r in df.select("t", states_non_utc("t").alias("f")).collect()}
    assert flags["2025-03-04T07:06:07+02:00"] is True
    assert flags["2025-03-04T07:06:07.123456Z"] is False


def test_element_fields_distinguish_absent_and_null(spark):
    df = spark.createDataFrame([('{"a":null,"b":1}',)], "e string")
    r = df.select(jb.element_fields("e").alias("m")).select(
        F.map_contains_key("m", "a").alias("has_a"), F.map_contains_key("m", "c").alias("has_c")
    ).first()
    assert r.has_a is True and r.has_c is False


def test_only_string_or_number_ids_count(spark):
    # Made-up elements with ids of every JSON type.
    body = ('[{"id":true},{"id":{"a":1}},{"id":[1]},{"id":"true"},{"id":"{x}"},{"id":7},{"id":null},'
            '{"id":"alpha","roi":{"id":{"b":2}}}]')
    log = polls(spark, [poll("a", 0, body)])
    got = sorted(str(r.id) for r in scan_raw_bodies(log).collect())
    assert got == sorted(["None", "None", "None", "true", "{x}", "7", "None", "alpha"])
    staged = sorted(r.coin_id for r in stage_polls(log, run_ts="2024-06-01T00:00:00Z").collect())
    assert staged == ["7", "alpha", "true", "{x}"]


def test_strict_json_bodies(spark):
    # Made-up bodies that a lenient parser would accept.
    df = spark.createDataFrame(
        [("[{'id':'a'}]",), ('[{"id":"a"}] trailing',), ('[{"id":"a"}]\n',), ('{"a":1} x',), ('{"a":1}  ',)], "body string"
    )
    assert [r[0] for r in df.select(jb.body_kind("body")).collect()] == ["invalid", "invalid", "array", "invalid", "object"]
