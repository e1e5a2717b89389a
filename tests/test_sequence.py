"""Skew-safe sequences agree with plain per-key windows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.operators.sequence import block_window, prefix_sum, with_lookback


def _rows(n_hot=500, n_cold=40, seed=3):
    rnd = random.Random(seed)
    start = dt.date(2024, 3, 1)
    rows = []
    for key, n in (("hot", n_hot), ("cold", n_cold), ("single", 1)):
        for i in range(n):
            rows.append((key, start + dt.timedelta(days=i // 37), i, rnd.choice([1.0, 1.0, 2.0, 3.5])))
    return rows


def test_prefix_positions_and_running_sums(spark):
    df = spark.createDataFrame(_rows(), "k string, day date, t int, v double")
    got = prefix_sum(df, "k", "day", ["t"], name="pos")
    got = prefix_sum(got, "k", "day", ["t"], value=F.col("v"), name="run").collect()
    pdf = pd.DataFrame(_rows(), columns=["k", "day", "t", "v"]).sort_values(["k", "t"])
    pdf["pos"] = pdf.groupby("k").cumcount() + 1
    pdf["run"] = pdf.groupby("k")["v"].cumsum()
    want = {(r.k, r.t): (r.pos, r.run) for r in pdf.itertuples()}
    assert {(r.k, r.t): (r.pos, r.run) for r in got} == want


def test_lookback_with_small_blocks_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, day date, t int, v double")
    df = prefix_sum(df, "k", "day", ["t"], name="pos")
    width = 5
    lb = with_lookback(df, "k", "pos", width, block=7)
    w = block_window("k", "pos").rowsBetween(-width, -1)
    got = lb.select("k", "t", "_halo", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("n"),
                    F.lag("v").over(block_window("k", "pos")).alias("prev")).where(~F.col("_halo"))
    plain = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.sum("v").over(plain.rowsBetween(-width, -1)).alias("s"),
                     F.count("v").over(plain.rowsBetween(-width, -1)).alias("n"),
                     F.lag("v").over(plain).alias("prev"))
    assert sorted(got.drop("_halo").collect()) == sorted(want.collect())


def test_previous_row_across_buckets_matches_plain_lag(spark):
    from quotemill.operators.sequence import with_previous

    df = spark.createDataFrame(_rows(), "k string, day date, t int, v double")
    got = with_previous(df, "k", "day", ["t"], ["t", "v"]).select("k", "t", "prev_t", "prev_v")
    plain = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("t").over(plain).alias("prev_t"), F.lag("v").over(plain).alias("prev_v"))
    assert sorted(got.collect()) == sorted(want.collect())
