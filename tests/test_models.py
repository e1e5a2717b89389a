"""Correlations, components and the direction model against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from quotemill.plans.models import connected_components, correlations, fit_direction_model


def _returns(n_assets=13, n_days=60, seed=5):
    rnd = random.Random(seed)
    start = dt.date(2024, 3, 1)
    base = [rnd.gauss(0, 0.02) for _ in range(n_days)]
    rows = []
    for a in range(n_assets):
        for d in range(n_days):
            if rnd.random() < 0.15:
                continue  # gaps: not every asset has a return every day
            r = base[d] if a % 3 == 0 else rnd.gauss(0, 0.02)
            if a == 12:
                r = 0.0  # a flat series has no variance and pairs with it are left out
            rows.append((f"coin-{a:02d}", start + dt.timedelta(days=d), r))
    return rows


def _brute(rows, min_days=20):
    series = {}
    for c, d, r in rows:
        series.setdefault(c, {})[d] = r
    out = {}
    coins = sorted(series)
    for i, a in enumerate(coins):
        for b in coins[i + 1:]:
            days = sorted(set(series[a]) & set(series[b]))
            if len(days) < min_days:
                continue
            x = np.array([series[a][d] for d in days])
            y = np.array([series[b][d] for d in days])
            if x.var() == 0 or y.var() == 0:
                continue
            out[(a, b)] = (len(days), float(np.corrcoef(x, y)[0, 1]))
    return out


def test_tiled_correlations_match_brute_force(spark):
    rows = _returns()
    df = spark.createDataFrame(rows, "coin_id string, day date, log_return double")
    got = {(r.coin_a, r.coin_b): (r.days, r.correlation)
           for r in correlations(df, days_per_block=9, assets_per_tile=4).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert math.isclose(got[k][1], want[k][1], rel_tol=1e-9, abs_tol=1e-9)


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "e"), ("g", "h"), ("h", "i"), ("i", "j"), ("j", "k")]
    nodes = sorted({n for e in edges for n in e} | {"z", "lonely"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert {r.node: r.label for r in got.collect()} == want


def test_direction_model_learns_a_predictable_pattern(spark):
    # Made-up returns that alternate in sign, so the next return is predictable.
    start = dt.date(2024, 1, 1)
    rows = []
    for a in range(6):
        for d in range(120):
            sign = 1 if d % 2 == 0 else -1
            rows.append((f"c{a}", start + dt.timedelta(days=d), sign * (0.01 + 0.001 * a), sign * 0.01,
                         -sign * 0.01, 0.0))
    feats = spark.createDataFrame(rows, "coin_id string, day date, r0 double, r1 double, r2 double, vol_change double")
    from pyspark.sql import Window
    w = Window.partitionBy("coin_id").orderBy("day")
    feats = feats.withColumn("next_return", F.lead("r0").over(w))
    scored = fit_direction_model(feats)
    test = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    acc = test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert test.count() > 50 and acc > 0.95
