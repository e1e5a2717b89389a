"""Restating the published mart and the index fund. All quotes are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quotemill.plans import mart
from quotemill.plans.facts import merge_staged
from quotemill.plans.market import asset_daily_mart
from tests.builders import at, facts, staged, wall, write_tables

DAY = 24 * 60


def quotes(rng, n, time):
    rows = []
    for _ in range(n):
        price = rng.choice([None, float("nan"), 1.0, 2.0, 3.5])
        rows.append((rng.choice("abcd"), "s", price, rng.choice([None, 0.0, 5.0, 9.0]), rng.choice([None, 1.0, 4.0]), time(rng.randrange(12) * DAY + rng.randrange(3) * 60), None))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_restating_equals_a_full_rebuild(spark, scratch, seed):
    rng = random.Random(seed)
    old = facts(spark, [*quotes(rng, 60, wall), ("e", "s", 1.0, 1.0, 1.0, wall(20 * DAY), None)])
    late = staged(spark, [*quotes(rng, 12, at), ("e", "s", None, 1.0, 1.0, at(20 * DAY), None), ("a", "s", 1.0, 1.0, 1.0, None, None)])
    before = asset_daily_mart(spark, write_tables(f"{scratch}/before", market_facts=old))
    full = asset_daily_mart(spark, write_tables(f"{scratch}/after", market_facts=merge_staged(old, late)))
    name = f"default.mart_{scratch.rpartition('-')[2]}".lower()
    mart.publish_mart(before, name, f"{scratch}/mart")
    report = {(r.coin_id, r.day): r for r in mart.restate(name, old, late, f"{scratch}/new").collect()}
    columns = ["coin_id", "day", *mart.FIGURES]

    def rows(df):
        return {(r.coin_id, r.day): tuple(r) for r in df.select(columns).collect()}

    then, now = rows(before), rows(full)
    assert rows(spark.table(name)) == now
    assert {k for k in then.keys() | now.keys() if then.get(k) != now.get(k)} == set(report)
    gone = report["e", wall(20 * DAY).date()]  # the day's only quote lost its price
    assert (gone.change, gone.close, gone.changed) == ("removed", 1.0, [])
    for key, row in report.items():
        if row.change == "restated":
            assert row.changed == [f for f, a, b in zip(mart.FIGURES, then[key][2:], now[key][2:]) if a != b]


def test_the_fund_keeps_its_units_between_rebalancings(spark):
    def d(month, day):
        return dt.date(2024, month, day)

    rows = [  # asset, day, close, cap, rank
        ("a", d(3, 30), 10.0, 300.0, 1), ("b", d(3, 30), 5.0, 100.0, 2), ("c", d(3, 30), 1.0, 50.0, 3), ("d", d(3, 29), 1.0, None, None),
        ("a", d(3, 31), 20.0, 600.0, 1),
        ("b", d(4, 2), 10.0, None, None),  # no ranked asset, so no rebalancing yet
        ("a", d(4, 3), 20.0, 100.0, 2), ("c", d(4, 3), 2.0, 300.0, 1),
        ("c", d(4, 5), 4.0, 300.0, 1),
    ]
    table = spark.createDataFrame(rows, "coin_id string, day date, close double, day_cap double, cap_rank int")
    found = [tuple(r) for r in mart.index_fund(table, size=2).orderBy("day").collect()]
    assert found == [
        (d(3, 30), 1000.0, True, ["a", "b"]),
        (d(3, 31), 1750.0, False, ["a", "b"]),  # 75 units of a, 50 of b
        (d(4, 2), 2000.0, False, ["a", "b"]),
        (d(4, 3), 2000.0, True, ["a", "c"]),
        (d(4, 5), 3500.0, False, ["a", "c"]),  # 25 units of a, 750 of c
    ]
