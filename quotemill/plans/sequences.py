"""Quote-to-quote analytics: returns, spikes, frozen prices and an hourly grid.

These follow each asset's quotes in time order. Positions are numbered per
(asset, hour) and offset by running counts of earlier hours, and windows run
over fixed-size blocks of positions (``operators.sequence``), so no single
task has to hold a whole asset's history or even a whole day of a hot asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators import quotes as qt
from quotemill.operators.sequence import block_window, prefix_sum, with_lookback, with_previous
from quotemill.session import read_table, use_utc


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return qt.quotes(read_table(spark, root, "market_facts"))


def _points_with_previous(q: DataFrame) -> DataFrame:
    """Price points (mean price per asset and source time) with the previous
    point's time and price."""
    pts = prefix_sum(qt.with_hour(qt.price_points(q)), "coin_id", "hour", ["source_timestamp"], name="pos")
    lb = with_lookback(pts.select("coin_id", "pos", "source_timestamp", "price"), "coin_id", "pos", 1)
    w = block_window("coin_id", "pos")
    return lb.select(
        "coin_id", "pos", "source_timestamp", "price", "_halo",
        F.lag("source_timestamp").over(w).alias("prev_timestamp"),
        F.lag("price").over(w).alias("prev_price"),
    ).where(~F.col("_halo")).drop("_halo")


def poll_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's return from one quote time to the next."""
    pts = qt.with_hour(qt.price_points(_quotes(spark, root)))
    p = with_previous(pts, "coin_id", "hour", ["source_timestamp"], ["source_timestamp", "price"])
    p = p.withColumnRenamed("prev_source_timestamp", "prev_timestamp").where(F.col("prev_timestamp").isNotNull())
    return p.select(
        "coin_id", "source_timestamp", "prev_timestamp", "price",
        (F.col("price") / F.col("prev_price") - 1).alias("simple_return"),
        F.log(F.col("price") / F.col("prev_price")).alias("log_return"),
    )


def price_spikes(spark: SparkSession, root: str, window: int = 48, threshold: float = 6.0) -> DataFrame:
    """Log returns more than ``threshold`` sample standard deviations from the
    mean of the asset's previous ``window`` returns (full windows only)."""
    p = _points_with_previous(_quotes(spark, root)).where(F.col("prev_timestamp").isNotNull())
    r = p.select(
        "coin_id", "source_timestamp",
        (F.col("pos") - 1).alias("rpos"),
        F.log(F.col("price") / F.col("prev_price")).alias("log_return"),
    )
    lb = with_lookback(r, "coin_id", "rpos", window)
    w = block_window("coin_id", "rpos").rowsBetween(-window, -1)
    s = lb.select(
        "coin_id", "source_timestamp", "log_return", "_halo",
        F.count("log_return").over(w).alias("n"),
        F.avg("log_return").over(w).alias("window_mean"),
        F.stddev_samp("log_return").over(w).alias("window_std"),
    ).where(~F.col("_halo") & (F.col("n") == window) & (F.col("window_std") > 0))
    s = s.withColumn("z", (F.col("log_return") - F.col("window_mean")) / F.col("window_std"))
    return s.where(F.abs("z") > threshold).select(
        "coin_id", "source_timestamp", "log_return", "window_mean", "window_std", "z"
    )


def stale_quotes(spark: SparkSession, root: str, min_run: int = 3) -> DataFrame:
    """Runs of at least ``min_run`` consecutive quotes of an asset with exactly
    the same price (quotes ordered by time, then price)."""
    q = qt.with_hour(_quotes(spark, root))
    order = ["source_timestamp", "price_usd", "market_cap_usd", "volume_24h_usd", "coin_symbol"]
    flagged = with_previous(q, "coin_id", "hour", order, ["price_usd"])
    starts = flagged.withColumn(
        "start", (F.col("prev_price_usd").isNull() | (F.col("prev_price_usd") != F.col("price_usd"))).cast("int")
    )
    runs = prefix_sum(starts, "coin_id", "hour", order, value=F.col("start"), name="run")
    g = runs.groupBy("coin_id", "run").agg(
        F.min("source_timestamp").alias("run_start"),
        F.max("source_timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("quotes"),
        F.first("price_usd").alias("price_usd"),
    )
    return g.where(F.col("quotes") >= min_run).select("coin_id", "run_start", "run_end", "quotes", "price_usd")


def forward_fill_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's price on every whole hour between its first and last quote,
    carried forward from the latest quote at or before the hour.

    Quotes are reduced to one row per asset and hour (the hour's last point)
    before the fill, so the fill window runs over hours, whose number per asset
    is set by the calendar rather than by how often the asset is quoted.
    """
    q = qt.with_hour(_quotes(spark, root))
    pts = qt.with_hour(qt.price_points(q))
    last_in_hour = pts.groupBy("coin_id", "day", "hour").agg(
        F.max_by(F.struct("source_timestamp", "price"), "source_timestamp").alias("last")
    )
    on_the_hour = pts.where(F.col("source_timestamp") == F.col("hour")).select(
        "coin_id", F.col("hour").alias("grid_ts"), F.struct("source_timestamp", "price").alias("exact")
    )
    carry = last_in_hour.select(
        "coin_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("grid_ts"), F.col("last").alias("carry")
    )
    span = pts.groupBy("coin_id").agg(
        F.min("source_timestamp").alias("first"), F.max("source_timestamp").alias("last_ts")
    )
    first_hour = F.date_trunc("hour", "first").cast("timestamp_ntz")
    start = F.when(first_hour == F.col("first"), first_hour).otherwise(first_hour + F.expr("INTERVAL 1 HOUR"))
    end = F.date_trunc("hour", "last_ts").cast("timestamp_ntz")
    grid = span.where(start <= end).select(
        "coin_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("grid_ts")
    )
    g = grid.join(carry, ["coin_id", "grid_ts"], "left").join(on_the_hour, ["coin_id", "grid_ts"], "left")
    w = Window.partitionBy("coin_id").orderBy("grid_ts").rowsBetween(Window.unboundedPreceding, 0)
    filled = g.withColumn("carried", F.last("carry", ignorenulls=True).over(w))
    v = F.coalesce(F.col("exact"), F.col("carried"))
    return filled.select(
        "coin_id", "grid_ts",
        v["price"].alias("price"),
        v["source_timestamp"].alias("as_of"),
        ((F.unix_micros(F.col("grid_ts").cast("timestamp"))
          - F.unix_micros(v["source_timestamp"].cast("timestamp"))) / F.lit(1_000_000.0)).alias("age_seconds"),
    )
