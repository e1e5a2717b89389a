"""Audit samples of the fact table. All quotes are made up."""

from __future__ import annotations

import collections

from quotemill.plans import market
from tests.builders import facts, wall


def quote(coin: str, price: float):
    return (coin, coin, price, 1.0, 1.0, wall(0), wall(60))


def test_each_copy_of_a_row_has_its_own_chance(spark):
    # 100 assets, each with six equal rows and six that differ: a draw of one
    # takes an equal row half of the time, and never all or none of them.
    rows = [quote(f"c{n}", price) for n in range(100) for price in [0.5] * 6 + [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]]
    table = facts(spark, rows)
    one = market.sample_quotes(table, seed=3, per_stratum=1).collect()
    assert len(one) == 100
    assert 30 <= sum(r["price_usd"] == 0.5 for r in one) <= 70
    five = market.sample_quotes(table, seed=3, per_stratum=5).collect()
    copies = collections.Counter(r["coin_id"] for r in five if r["price_usd"] == 0.5)
    assert len(five) == 500 and len(set(copies.values())) > 2
    assert sorted(five) == sorted(market.sample_quotes(table.repartition(7), seed=3, per_stratum=5).collect())


def test_copies_beyond_a_block_are_kept(spark):
    table = facts(spark, [quote("c", 1.0)]).crossJoin(spark.range(10_003)).drop("id")
    assert market.sample_quotes(table, seed=1, per_stratum=20_000).count() == 10_003
    assert market.sample_quotes(table.limit(0), seed=1, per_stratum=5).count() == 0
