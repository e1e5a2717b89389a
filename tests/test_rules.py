"""Behaviour pinned by the pipeline's rules: ordering, empty inputs, failures,
batch sizes, and independence from time zone and partitioning."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from quotemill.operators.topk import latest_loaded
from quotemill.plans import facts, market
from quotemill.plans.loading import load_facts, load_folder
from quotemill.sinks.facts import create_fact_table
from tests.builders import facts as fact_rows
from tests.builders import staged

NAN = float("nan")
TS = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_latest_rows_null_first_then_tie_break(spark):
    t1, t2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    rows = [
        ("b", "x", 1.0, 1.0, 1.0, t1, t2),
        ("a", "x", NAN, 1.0, 1.0, t1, t2),
        ("a", "x", 5.0, 1.0, 1.0, t1, t2),
        ("z", "x", 1.0, 1.0, 1.0, None, t2),
        ("c", "x", 1.0, 1.0, 1.0, t2, t2),
        ("n", "x", 1.0, 1.0, 1.0, t1, None),
        ("o", "x", 1.0, 1.0, 1.0, t2, t1),
    ]
    got = [(r.coin_id, r.price_usd) for r in latest_loaded(fact_rows(spark, rows), 5).collect()]
    assert got[0] == ("n", 1.0) and got[1] == ("c", 1.0)
    assert got[2] == ("a", 5.0) and got[3][0] == "a" and got[3][1] != got[3][1]
    assert got[4] == ("b", 1.0)


def test_latest_rows_fails_when_the_table_is_missing(spark, scratch):
    with pytest.raises(Exception):
        facts.latest_rows(spark, f"{scratch}/nowhere").collect()


def _target(spark, scratch):
    name = f"default.rules_{uuid.uuid4().hex[:8]}"
    create_fact_table(spark, name, f"{scratch}/facts")
    return name


def test_folder_with_only_a_marker_or_no_folder_is_empty(spark, scratch):
    target = _target(spark, scratch)
    os.makedirs(f"{scratch}/processed")
    open(f"{scratch}/processed/_SUCCESS", "w").close()
    for folder in (f"{scratch}/processed", f"{scratch}/absent"):
        r = load_folder(spark, folder, target).first()
        assert (r.status, r.exit_code, r.rows_loaded) == ("empty", 0, 0)


def test_folder_load_reads_nested_parquet(spark, scratch):
    target = _target(spark, scratch)
    staged(spark, [("a", "x", 1.0, 2.0, 3.0, TS, TS)]).write.parquet(f"{scratch}/p/fact_market_data/run=1")
    staged(spark, [("b", "y", 1.0, 2.0, 3.0, TS, TS)]).write.parquet(f"{scratch}/p/fact_market_data/run=2")
    r = load_folder(spark, f"{scratch}/p", target).first()
    assert (r.status, r.rows_loaded) == ("loaded", 2)


@pytest.mark.parametrize("n", [999, 1000, 1001, 2500])
def test_loaded_count_equals_input(spark, scratch, n):
    target = _target(spark, scratch)
    df = staged(spark, [(f"id{i}", "s", 1.0, 1.0, 1.0, TS, TS) for i in range(n)])
    assert load_facts(df, target).first().rows_loaded == n
    assert spark.table(target).count() == n


def test_results_do_not_depend_on_time_zone_or_partitions(spark, sf001):
    base = sorted(map(tuple, market.ohlc_hourly(spark, sf001).collect()))
    before = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(tuple, market.ohlc_hourly(spark, sf001).collect())) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before[0])
        spark.conf.set("spark.sql.shuffle.partitions", before[1])
