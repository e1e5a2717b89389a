"""Conversion at the rate known at poll time, and the consensus price. All values are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from quotemill.plans import currencies
from tests.builders import at, poll, polls

RATES = "currency string, rate_date date, usd_per_unit double, published_at timestamp"
DAY = 24 * 60


def body(**prices):
    return json.dumps([{"id": i, "symbol": i, "current_price": p, "market_cap": None, "total_volume": 10.0} for i, p in prices.items()])


def test_only_rates_published_before_the_poll_count(spark, scratch):
    def d(n):
        return (at(0) + dt.timedelta(days=n)).date()

    rates = [
        ("eur", d(0), 1.1, at(900)), ("EUR", d(0), 1.2, at(3000)),  # corrected later
        ("eur", d(1), 1.3, at(DAY + 900)), ("eur", d(1), None, at(DAY + 901)), ("gbp", d(5), 2.0, at(5 * DAY)),
    ]
    made = [(800, None), (900, 1.1), (DAY + 899, 1.1), (DAY + 900, 1.3), (3001, 1.3), (90 * DAY, 1.3)]
    log = [poll(f"e{n}", n, body(alpha=10.0, beta=None), currency="Eur") for n, _ in made]
    log += [poll("u", 800, body(alpha=10.0)), poll("g", 800, body(alpha=10.0), currency="gbp")]
    folder = f"{scratch}/zone"
    rows = currencies.stage_in_dollars(polls(spark, log + log[:2]), spark.createDataFrame(rates, RATES), f"{folder}/p", f"{folder}/q").collect()
    got = {(r.poll_id.rpartition("-")[2], r.coin_id): (r.rate, r.price_usd, r.volume_24h_usd) for r in rows}
    want = {(f"e{n}", c): (rate, rate * 10.0 if c == "alpha" else None, rate * 10.0) for n, rate in made if rate for c in ("alpha", "beta")}
    assert got == want | {("u", "alpha"): (1.0, 10.0, 10.0)} and len(rows) == len(got)
    aside = spark.read.parquet(f"{folder}/q").collect()
    assert sorted((r.poll_id.rpartition("-")[2], r.price_usd) for r in aside if r.price_usd) == [("e800", 10.0), ("g", 10.0)]


def test_rates_equal_a_search_over_all_versions(spark):
    rng = random.Random(4)
    rates = [(rng.choice(["eur", "jpy"]), (at(0) + dt.timedelta(days=rng.randrange(9))).date(), rng.choice([1.0, 2.0, 3.0, float("nan"), -1.0]), at(rng.randrange(9) * 720)) for _ in range(60)]
    log = [poll(str(i), rng.randrange(10 * DAY), "[]", currency=rng.choice(["eur", "jpy", "usd", "chf"])) for i in range(150)]
    found = {r.poll_id: r.rate for r in currencies.with_rates(polls(spark, log), spark.createDataFrame(rates, RATES)).collect()}
    for row in log:
        known = [(d, at_, x) for c, d, x, at_ in rates if c == row[4] and x > 0 and at_ <= row[3]]
        assert found[row[0]] == (1.0 if row[4] == "usd" else max(known)[2] if known else None)


def test_one_collector_cannot_move_the_price(spark):
    hour = [("alpha", c, at(m), p, 5.0, v) for c, m, p, v in [
        ("a", 1, 10.0, 1.0), ("b", 2, 10.2, 3.0), ("b", 50, 10.4, 3.0), ("c", 3, 1000.0, float("nan")), ("c", 4, float("nan"), 1.0),
    ]]
    rows = [*hour, ("alpha", "a", at(61), 11.0, 0.0, -1.0), ("", "a", at(1), 1.0, 1.0, 1.0), (None, "a", at(1), 1.0, 1.0, 1.0)]
    schema = "coin_id string, collector string, poll_ts timestamp, price_usd double, market_cap_usd double, volume_24h_usd double"
    first, second = sorted(currencies.consensus(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r.hour)
    assert (first.collectors, first.price_usd, first.market_cap_usd, first.volume_24h_usd, first.deviating) == (3, (10.2 + 10.4) / 2, 5.0, 2.0, ["c"])
    assert (second.collectors, second.price_usd, second.market_cap_usd, second.volume_24h_usd, second.deviating) == (1, 11.0, None, None, [])
