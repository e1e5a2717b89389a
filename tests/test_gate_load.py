"""The null-measure gate and the load job's outcomes."""

from __future__ import annotations

import datetime as dt
import uuid

from quotemill.plans.facts import gate_report
from quotemill.plans.loading import load_facts
from quotemill.sinks.facts import create_fact_table
from tests.builders import staged

NAN = float("nan")
TS = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _target(spark, scratch):
    name = f"default.facts_{uuid.uuid4().hex[:8]}"
    assert create_fact_table(spark, name, f"{scratch}/facts")
    return name


def _status(df):
    r = df.first()
    return r.status, r.exit_code, r.rows_loaded, list(r.failed_columns)


def test_gate_counts_nan_as_missing(spark):
    df = staged(spark, [("a", "x", NAN, None, 1.0, TS, TS), ("b", "y", None, 5.0, 2.0, TS, TS)])
    rows = {r.column_name: (r.rows, r.present, r.passed) for r in gate_report(df).collect()}
    assert rows == {"price_usd": (2, 0, False), "market_cap_usd": (2, 1, True), "volume_24h_usd": (2, 2, True)}


def test_empty_input_is_success(spark, scratch):
    target = _target(spark, scratch)
    assert _status(load_facts(staged(spark, []), target)) == ("empty", 0, 0, [])
    assert spark.table(target).count() == 0


def test_rejected_load_leaves_target_unchanged(spark, scratch):
    target = _target(spark, scratch)
    load_facts(staged(spark, [("a", "x", 1.0, 2.0, 3.0, TS, TS)]), target)
    bad = staged(spark, [("b", "y", 1.0, NAN, None, TS, TS), ("c", "z", 2.0, None, None, TS, TS)])
    assert _status(load_facts(bad, target)) == ("rejected", 1, 0, ["market_cap_usd", "volume_24h_usd"])
    assert spark.table(target).count() == 1


def test_one_value_per_column_is_enough_and_nan_is_stored_as_null(spark, scratch):
    target = _target(spark, scratch)
    rows = [("a", "x", 1.0, None, NAN, TS, None), ("b", "y", NAN, 2.0, None, None, TS), ("c", "z", None, None, 3.0, TS, TS)]
    assert _status(load_facts(staged(spark, rows), target)) == ("loaded", 0, 3, [])
    got = {r.coin_id: r for r in spark.table(target).collect()}
    assert got["a"].volume_24h_usd is None and got["b"].price_usd is None
    assert got["a"].source_timestamp == dt.datetime(2024, 3, 1, 12, 0) and got["a"].load_date is None


def test_append_twice_doubles_and_overwrite_replaces(spark, scratch):
    target = _target(spark, scratch)
    df = staged(spark, [(f"id{i}", "s", float(i + 1), 1.0, 1.0, TS, TS) for i in range(1001)])
    assert _status(load_facts(df, target))[2] == 1001
    load_facts(df, target)
    assert spark.table(target).count() == 2002
    load_facts(df, target, mode="overwrite")
    assert spark.table(target).count() == 1001


def test_missing_measure_and_extra_column_and_long_symbol_fail(spark, scratch):
    target = _target(spark, scratch)
    no_cap = staged(spark, [("a", "x", 1.0, 2.0, 3.0, TS, TS)]).drop("market_cap_usd")
    assert _status(load_facts(no_cap, target))[:2] == ("rejected", 1)
    extra = staged(spark, [("a", "x", 1.0, 2.0, 3.0, TS, TS)]).selectExpr("*", "1 AS rank")
    assert _status(load_facts(extra, target))[:2] == ("failed", 1)
    long_symbol = staged(spark, [("a", "s" * 51, 1.0, 2.0, 3.0, TS, TS)])
    assert _status(load_facts(long_symbol, target))[:2] == ("failed", 1)
    assert spark.table(target).count() == 0


def test_columns_match_by_name_and_missing_time_loads_null(spark, scratch):
    target = _target(spark, scratch)
    df = staged(spark, [("a", "x", 1.0, 2.0, 3.0, TS, TS)]).select(
        "volume_24h_usd", "price_usd", "coin_symbol", "coin_id", "market_cap_usd", "source_timestamp"
    )
    assert _status(load_facts(df, target))[0] == "loaded"
    r = spark.table(target).first()
    assert (r.coin_id, r.price_usd, r.volume_24h_usd, r.load_date) == ("a", 1.0, 3.0, None)
