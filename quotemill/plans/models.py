"""Cross-asset models: correlations, correlation clusters, risk clusters and a
next-day direction classifier.

Pairwise correlation needs, for every asset pair, sums over the days both
assets have a return. Rather than joining each day's returns with themselves
(every pair of assets, day by day), days are cut into blocks and assets into
tiles; each (day block, tile pair) is one task that forms the partial sums of
all its pairs at once as small matrix products (numpy), and the partial sums
are then added up per pair. Memory per task is bounded by the block and tile
sizes, not by the number of days or assets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators import quotes as qt
from quotemill.session import read_table, shared_dir, ship_code, use_utc

PAIR_SUMS_SCHEMA = (
    "coin_a string, coin_b string, n long, sa double, sb double, saa double, sbb double, sab double"
)


def _log_returns(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    d = qt.daily_returns(qt.quotes(read_table(spark, root, "market_facts")))
    return d.where(F.col("prev_day").isNotNull()).select("coin_id", "day", "log_return")


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial sums for every asset pair (a < b) of one (day block, tile pair)."""
    if pdf.empty:
        return pd.DataFrame(columns=["coin_a", "coin_b", "n", "sa", "sb", "saa", "sbb", "sab"])
    coins = np.array(sorted(pdf["coin_id"].unique()))
    days = np.array(sorted(pdf["day"].unique()))
    ci = np.searchsorted(coins, pdf["coin_id"].to_numpy())
    di = np.searchsorted(days, pdf["day"].to_numpy())
    m = np.zeros((len(days), len(coins)))
    r = np.zeros((len(days), len(coins)))
    m[di, ci] = 1.0
    r[di, ci] = pdf["log_return"].to_numpy()
    n = m.T @ m
    s = r.T @ m          # s[a, b] = sum of a's returns on days b also has one
    ss = (r * r).T @ m
    sab = r.T @ r
    tiles = pdf[["coin_id", "_tile"]].drop_duplicates().set_index("coin_id")["_tile"]
    tile_of = tiles.reindex(coins).to_numpy()
    ta, tb = pdf["_ta"].iloc[0], pdf["_tb"].iloc[0]
    a_idx, b_idx = np.nonzero(np.triu(n, k=1) > 0)
    keep = ((tile_of[a_idx] == ta) & (tile_of[b_idx] == tb)) | ((tile_of[a_idx] == tb) & (tile_of[b_idx] == ta))
    if ta == tb:
        keep = (tile_of[a_idx] == ta) & (tile_of[b_idx] == ta)
    a_idx, b_idx = a_idx[keep], b_idx[keep]
    return pd.DataFrame({
        "coin_a": coins[a_idx],
        "coin_b": coins[b_idx],
        "n": n[a_idx, b_idx].astype("int64"),
        "sa": s[a_idx, b_idx],
        "sb": s[b_idx, a_idx],
        "saa": ss[a_idx, b_idx],
        "sbb": ss[b_idx, a_idx],
        "sab": sab[a_idx, b_idx],
    })


def correlations(returns: DataFrame, min_days: int = 20, days_per_block: int = 31,
                 assets_per_tile: int = 512) -> DataFrame:
    """Pearson correlation of every asset pair over the days both have a return.

    ``returns`` is (coin_id, day, log_return). Assets are spread over tiles by
    hash; each row goes to the tile pairs that include its tile.
    """
    ship_code(returns.sparkSession)
    # Daily returns are small (assets x days); materialise them once in the
    # shared checkpoint folder so counting assets does not rerun the pipeline.
    returns = materialise(returns)
    n_assets = returns.select("coin_id").distinct().count()
    tiles = max(1, math.ceil(n_assets / assets_per_tile))
    r = returns.withColumn("_tile", F.pmod(F.xxhash64("coin_id"), F.lit(tiles)).cast("int")).withColumn(
        "_dblock", F.floor(F.unix_date("day") / days_per_block)
    )
    spread = r.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "*",
        F.least("_tile", "_other").alias("_ta"),
        F.greatest("_tile", "_other").alias("_tb"),
    ).drop("_other")
    partial = spread.groupBy("_dblock", "_ta", "_tb").applyInPandas(_pair_sums, PAIR_SUMS_SCHEMA)
    sums = partial.groupBy("coin_a", "coin_b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    return sums.where((F.col("n") >= min_days) & (va > 0) & (vb > 0)).select(
        "coin_a", "coin_b", F.col("n").cast("int").alias("days"), (cov / F.sqrt(va * vb)).alias("correlation")
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write a small intermediate table to the shared checkpoint folder and
    read it back, cutting the lineage (survives executor loss, unlike a cache)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/quotemill/checkpoints")
    return df.checkpoint(eager=True)


def pairwise_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily log returns for every asset pair with at least 20 common days."""
    return correlations(_log_returns(spark, root))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    Min-label propagation: each round every node takes the smallest label among
    itself and its neighbours, until no label changes. Each round is one join
    and one aggregate, checkpointed to the shared checkpoint folder so the
    lineage stays one round long and a lost executor costs one round.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    labels = materialise(nodes.select(F.col("node"), F.col("node").alias("label")))
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label").alias("offer")
        )
        new = labels.join(offered, "node", "left").groupBy("node", "label").agg(
            F.min("offer").alias("offer")
        ).select("node", F.least("label", F.coalesce("offer", "label")).alias("new_label"), "label").checkpoint()
        changed = new.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = new.select("node", F.col("new_label").alias("label"))
        if changed == 0:
            return labels


def correlation_clusters(spark: SparkSession, root: str, min_days: int = 20, threshold: float = 0.8) -> DataFrame:
    """Connected groups of assets linked by correlation >= ``threshold`` over at
    least ``min_days`` common return days; cluster = smallest member id."""
    r = materialise(_log_returns(spark, root))
    nodes = r.select(F.col("coin_id").alias("node")).distinct()
    linked = correlations(r, min_days).where(F.col("correlation") >= threshold)
    links = materialise(linked.select(F.col("coin_a").alias("a"), F.col("coin_b").alias("b")))
    labels = connected_components(nodes, links)
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return labels.select(
        F.col("node").alias("coin_id"), F.col("label").alias("cluster"), size.alias("size")
    )


# -- risk clusters -----------------------------------------------------------------

def risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: volatility and mean of daily log returns, log of mean daily cap."""
    use_utc(spark)
    q = qt.quotes(read_table(spark, root, "market_facts"))
    d = qt.daily_returns(q)
    caps = qt.day_cap(q).groupBy("coin_id").agg(F.log(F.avg("day_cap")).alias("log_cap"))
    rets = d.groupBy("coin_id").agg(
        F.stddev_samp("log_return").alias("volatility"),
        F.avg("log_return").alias("mean_return"),
    )
    return rets.join(caps, "coin_id", "left")


def asset_kmeans(spark: SparkSession, root: str, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means over standardised (volatility, mean return, size); missing
    features take the median, so every asset gets a cluster."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    feats = materialise(risk_features(spark, root))
    cols = ["volatility", "mean_return", "log_cap"]
    imputed = [f"{c}_i" for c in cols]
    pipe = Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "coin_id", F.col("cluster").cast("int").alias("cluster"), *cols
    )


# -- next-day direction ----------------------------------------------------------

def direction_features(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day: the last three daily log returns and the log volume
    change, with the label 'next daily return is positive'."""
    use_utc(spark)
    q = qt.quotes(read_table(spark, root, "market_facts"))
    d = qt.daily_returns(q).select("coin_id", "day", "log_return")
    v = qt.day_volume(q, positive=True)
    w = qt.per_asset_days()
    j = d.join(v, ["coin_id", "day"], "left").withColumn(
        "vol_change", F.log(F.col("day_volume") / F.lag("day_volume").over(w))
    )
    return j.select(
        "coin_id", "day",
        F.col("log_return").alias("r0"),
        F.lag("log_return", 1).over(w).alias("r1"),
        F.lag("log_return", 2).over(w).alias("r2"),
        "vol_change",
        F.lead("log_return").over(w).alias("next_return"),
    ).where(F.col("r0").isNotNull() & F.col("r1").isNotNull() & F.col("r2").isNotNull())


def fit_direction_model(features: DataFrame, train_fraction: float = 0.8):
    """Train logistic regression on the earliest ``train_fraction`` of days
    (a time split, so no future leaks into training) and score every row."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, VectorAssembler

    labelled = materialise(features.withColumn(
        "label", F.when(F.col("next_return").isNotNull(), (F.col("next_return") > 0).cast("double"))
    ))
    bounds = labelled.agg(F.min(F.unix_date("day")).alias("lo"), F.max(F.unix_date("day")).alias("hi")).first()
    cut = bounds["lo"] + int((bounds["hi"] - bounds["lo"]) * train_fraction) if bounds["lo"] is not None else 0
    split = F.when(F.unix_date("day") <= cut, "train").otherwise("test")
    labelled = labelled.withColumn("split", split)
    pipe = Pipeline(stages=[
        Imputer(inputCols=["vol_change"], outputCols=["vol_change_i"], strategy="median"),
        VectorAssembler(inputCols=["r0", "r1", "r2", "vol_change_i"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = labelled.where((F.col("split") == "train") & F.col("label").isNotNull())
    return pipe.fit(train).transform(labelled)


def next_return_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day: predicted probability that the next daily return is
    positive, the prediction, the actual outcome when known, and the split."""
    from pyspark.ml.functions import vector_to_array

    scored = fit_direction_model(direction_features(spark, root))
    return scored.select(
        "coin_id", "day",
        vector_to_array("probability")[1].alias("probability_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        F.when(F.col("label").isNotNull(), F.col("label") == 1.0).alias("actual_up"),
        "split",
    )
