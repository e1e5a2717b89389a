"""Small built cases of values that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from quotemill.functions import json_body, timestamps
from quotemill.plans import market, staging, steps
from quotemill.plans.loading import load_facts
from quotemill.sinks.facts import create_fact_table
from tests import builders
from tests.builders import staged

TS = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_text_behind_a_json_value_makes_a_body_invalid(spark):
    # Made-up response bodies, some deliberately corrupted.
    bodies = {'[{"id":"a"}] [{"id":"b"}]': "invalid", '[{"id":"a"}]\n': "array", "[]": "array", '{"a":1} {"b":2}': "invalid", '{"a":1}': "object", '[{"id"': "invalid"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.kind for r in df.select("body", json_body.body_kind("body").alias("kind")).collect()} == bodies


def test_offsets_may_be_hours_only(spark):
    df = spark.createDataFrame([("2024-03-01T12:00:00+02",), ("2024-03-01T12:00:00+00",), ("2024-03-01",)], "t string")
    rows = df.select(timestamps.parse_iso_instant("t").cast("long").alias("s"), timestamps.states_non_utc("t").alias("other")).collect()
    assert [r.other for r in rows] == [True, False, False]
    assert rows[1].s - rows[0].s == 7200


def test_fit_of_constant_series(spark):
    points = [("flat", float(x), 0.1) for x in range(12)] + [("still", 0.3, float(y)) for y in range(12)]
    rows = market._ols(spark.createDataFrame(points, "k string, x double, y double"), "k", 10).collect()
    assert [(r.k, r.r2) for r in rows] == [("flat", None)]


def test_failed_overwrite_keeps_the_old_rows(spark):
    name = "default.facts_kept"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_fact_table(spark, name)
    good = staged(spark, [("a", "sym", 1.0, 1.0, 1.0, TS, TS)])
    assert load_facts(good, name, "overwrite").first().status == "loaded"
    too_long = staged(spark, [("b", "s" * 51, 1.0, 1.0, 1.0, TS, TS)])
    assert load_facts(too_long, name, "overwrite").first().status == "failed"
    assert [r.coin_id for r in spark.table(name).collect()] == ["a"]
    assert load_facts(good, name, "overwrite").first().status == "loaded"
    assert spark.table(name).count() == 1


def test_quoted_measures_are_text(spark, scratch):
    # Made-up response bodies.
    log = builders.polls(spark, [
        builders.poll("x", 0, '[{"id":"a","current_price":NaN,"market_cap":"NaN","total_volume":"Infinity"}]'),
        builders.poll("y", 1, '{"id":"NaN","current_price":"NaN","market_cap":NaN,"total_volume":2}'),
    ])
    rows = {r.id: r for r in staging.scan_raw_bodies(log).collect()}
    assert str(rows["a"].current_price) == "nan" and rows["a"].market_cap is rows["a"].total_volume is None
    assert rows["NaN"].current_price is None and str(rows["NaN"].market_cap) == "nan" and rows["NaN"].total_volume == 2
    builders.write_tables(scratch, poll_log=log)
    assert '"current_price":NaN,"market_cap":null' in steps.payload_json(spark, scratch).first().json
