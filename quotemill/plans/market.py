"""Market analytics over the fact table: candles, returns, volatility, caps.

Every function takes ``(spark, root)``, reads ``market_facts`` below ``root``
and returns a DataFrame. They build on ``operators.quotes``: one shuffle by
(asset, day) to de-duplicate quotes and reduce them to daily or hourly
values, then small per-asset windows over those daily values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import is_number, is_positive
from quotemill.operators import quotes as qt
from quotemill.session import read_table, ship_code, use_utc


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return qt.quotes(read_table(spark, root, "market_facts"))


def _candles(points: DataFrame, by: list[str]) -> DataFrame:
    return points.groupBy(*by).agg(
        F.min_by("price", "source_timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("price", "source_timestamp").alias("close"),
        F.sum("n").alias("quotes"),
    )


def ohlc_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles per asset: open and close are the mean price at the
    hour's first and last source time; high, low and quote count."""
    pts = qt.with_hour(qt.price_points(_quotes(spark, root)))
    return _candles(pts, ["coin_id", "day", "hour"]).select(
        "coin_id", "hour", "open", "high", "low", "close", "quotes"
    )


def ohlc_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles per asset for UTC days."""
    pts = qt.price_points(_quotes(spark, root))
    return _candles(pts, qt.BUCKET).select(
        "coin_id", "day", "open", "high", "low", "close", "quotes"
    )


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close returns against the asset's latest earlier day with a close."""
    d = qt.daily_returns(_quotes(spark, root))
    return d.where(F.col("prev_day").isNotNull()).select(
        "coin_id", "day", "close", "prev_day", "simple_return", "log_return"
    )


def moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day simple moving average of daily closes; missing days are skipped."""
    d = qt.daily_close(_quotes(spark, root)).withColumn("dn", qt.day_number("day"))
    w = Window.partitionBy("coin_id").orderBy("dn").rangeBetween(-6, 0)
    return d.select(
        "coin_id",
        "day",
        "close",
        F.count("close").over(w).cast("int").alias("days_in_window"),
        F.avg("close").over(w).alias("sma_7"),
    )


def _log_returns(spark: SparkSession, root: str) -> DataFrame:
    d = qt.daily_returns(_quotes(spark, root))
    return d.where(F.col("prev_day").isNotNull()).select("coin_id", "day", "log_return")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day rolling sample volatility of daily log returns, and annualised."""
    r = _log_returns(spark, root).withColumn("dn", qt.day_number("day"))
    w = Window.partitionBy("coin_id").orderBy("dn").rangeBetween(-29, 0)
    out = r.select(
        "coin_id",
        "day",
        F.count("log_return").over(w).cast("int").alias("returns_in_window"),
        F.stddev_samp("log_return").over(w).alias("volatility"),
    )
    return out.where(F.col("returns_in_window") >= 2).withColumn(
        "annualised", F.col("volatility") * F.lit(math.sqrt(365.0))
    )


EWMA_DECAY = 0.94


def _ewma_group(pdf):
    pdf = pdf.sort_values("day")
    r2 = pdf["log_return"] ** 2
    var = r2.ewm(alpha=1.0 - EWMA_DECAY, adjust=False).mean()
    return pdf.assign(ewma_vol=var ** 0.5)[["coin_id", "day", "log_return", "ewma_vol"]]


def ewma_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially weighted volatility, v_1 = r_1^2, v_t = 0.94 v_(t-1) + 0.06 r_t^2.

    The recursion is sequential per asset, so it runs as a grouped pandas
    function over each asset's daily return series (one row per day, bounded
    by the calendar, not by the number of quotes).
    """
    r = _log_returns(spark, root)
    ship_code(spark)
    return r.groupBy("coin_id").applyInPandas(
        _ewma_group, "coin_id string, day date, log_return double, ewma_vol double"
    )


def vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted mean price per asset and day over quotes with a positive volume."""
    q = _quotes(spark, root).where(is_positive("volume_24h_usd"))
    return q.groupBy(*qt.BUCKET).agg(
        (F.sum(F.col("price_usd") * F.col("volume_24h_usd")) / F.sum("volume_24h_usd")).alias("vwap"),
        F.count(F.lit(1)).alias("quotes"),
    ).select("coin_id", "day", "vwap", "quotes")


def market_dominance(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's share of the day's total market cap at the daily close."""
    caps = qt.day_cap(_quotes(spark, root))
    total = F.sum("day_cap").over(Window.partitionBy("day"))
    return caps.select(
        "day", "coin_id", F.col("day_cap").alias("market_cap"), (F.col("day_cap") / total).alias("share")
    )


def top_movers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each day's top ``n`` gainers ('up') and losers ('down') by close-to-close return."""
    r = qt.daily_returns(_quotes(spark, root)).where(F.col("prev_day").isNotNull())
    up = Window.partitionBy("day").orderBy(F.col("simple_return").desc(), "coin_id")
    down = Window.partitionBy("day").orderBy(F.col("simple_return").asc(), "coin_id")
    ranked = r.select(
        "day",
        "coin_id",
        "simple_return",
        F.row_number().over(up).alias("up"),
        F.row_number().over(down).alias("down"),
    )
    stacked = ranked.select(
        "day",
        "coin_id",
        "simple_return",
        F.explode(F.array(
            F.struct(F.lit("up").alias("direction"), F.col("up").alias("rank")),
            F.struct(F.lit("down").alias("direction"), F.col("down").alias("rank")),
        )).alias("d"),
    )
    return stacked.where(F.col("d.rank") <= n).select(
        "day", F.col("d.direction").alias("direction"), F.col("d.rank").cast("int").alias("rank"),
        "coin_id", "simple_return",
    )


def _ranked_caps(q: DataFrame) -> DataFrame:
    caps = qt.day_cap(q)
    w = Window.partitionBy("day").orderBy(F.col("day_cap").desc(), F.col("coin_id").asc())
    return caps.withColumn("rank", F.row_number().over(w).cast("int"))


def cap_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Daily rank by closing cap and the move since the asset's previous ranked day."""
    r = _ranked_caps(_quotes(spark, root))
    prev = F.lag("rank").over(qt.per_asset_days())
    return r.select(
        "day", "coin_id", F.col("day_cap").alias("market_cap"), "rank", prev.alias("prev_rank")
    ).withColumn("rank_change", (F.col("prev_rank") - F.col("rank")).cast("int"))


def market_cap_index(spark: SparkSession, root: str, base: float = 1000.0) -> DataFrame:
    """Hourly total market cap over assets with a cap that hour, and an index
    level of ``base`` at the first hour."""
    q = qt.with_hour(_quotes(spark, root))
    caps = qt.last_mean(q, "market_cap_usd", "cap", is_positive("market_cap_usd"),
                        by=["coin_id", "day", "hour"])
    hourly = caps.groupBy("hour").agg(
        F.count(F.lit(1)).alias("assets"), F.sum("cap").alias("total_cap")
    )
    # The base is one row (the earliest hour's total); joining it on a
    # constant key broadcasts exactly that row.
    first = hourly.agg(F.min_by("total_cap", "hour").alias("base_cap")).withColumn("_k", F.lit(1))
    return (
        hourly.withColumn("_k", F.lit(1))
        .join(F.broadcast(first), "_k")
        .select(
            "hour", "assets", "total_cap",
            (F.lit(base) * F.col("total_cap") / F.col("base_cap")).alias("index_level"),
        )
    )


def implied_supply_changes(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Implied circulating supply (cap / price) at the daily close, flagged when
    it moves more than ``threshold`` from the previous day with a supply."""
    q = _quotes(spark, root)
    sup = qt.last_mean(
        q, F.col("market_cap_usd") / F.col("price_usd"), "supply", is_positive("market_cap_usd")
    ).drop("supply_at")
    d = qt.with_previous_day(sup, "supply", "prev_supply")
    d = d.withColumn("change_ratio", F.col("supply") / F.col("prev_supply") - 1)
    return d.where(F.col("prev_day").isNotNull() & (F.abs("change_ratio") > threshold)).select(
        "coin_id", "day", "supply", "prev_day", "prev_supply", "change_ratio"
    )


def volume_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of the reported 24-hour volume at the daily close."""
    v = qt.day_volume(_quotes(spark, root))
    d = qt.with_previous_day(v, "day_volume", "prev_volume")
    return d.select(
        "coin_id",
        "day",
        F.col("day_volume").alias("volume"),
        "prev_volume",
        F.when(F.col("prev_volume") != 0, F.col("day_volume") / F.col("prev_volume") - 1).alias(
            "change_ratio"
        ),
    )


def daily_figures(q: DataFrame) -> DataFrame:
    """(coin_id, day, close, day_cap, day_volume, quotes) of the asset-days in ``q``."""
    counts = q.groupBy(*qt.BUCKET).agg(F.count(F.lit(1)).alias("quotes"))
    return (
        qt.daily_close(q).join(counts, qt.BUCKET)
        .join(qt.day_cap(q), qt.BUCKET, "left")
        .join(qt.day_volume(q), qt.BUCKET, "left")
        .select("coin_id", "day", "close", "day_cap", "day_volume", "quotes")
    )


def asset_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-asset mart: close, return, cap, volume, quote count and cap rank."""
    q = _quotes(spark, root)
    closes = qt.daily_returns(q).select("coin_id", "day", "close", "simple_return")
    counts = q.groupBy(*qt.BUCKET).agg(F.count(F.lit(1)).alias("quotes"))
    caps = _ranked_caps(q).select("coin_id", "day", "day_cap", F.col("rank").alias("cap_rank"))
    vols = qt.day_volume(q)
    return (
        closes.join(counts, qt.BUCKET)
        .join(caps, qt.BUCKET, "left")
        .join(vols, qt.BUCKET, "left")
        .select("coin_id", "day", "close", "simple_return", "day_cap", "day_volume", "quotes", "cap_rank")
    )


def latest_quote_per_asset(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's most recent quote; ties broken by greatest cap (NULLs last),
    then price, then volume (NULLs last).

    A ``max`` of a struct is an ordinary aggregate with a map-side partial
    step, so a hot asset is reduced before the shuffle.
    """
    use_utc(spark)
    facts = read_table(spark, root, "market_facts").where(qt.quote_filter())
    best = facts.groupBy("coin_id").agg(
        F.max(F.struct("source_timestamp", "market_cap_usd", "price_usd", "volume_24h_usd")).alias("b")
    )
    return best.select(
        "coin_id", "b.source_timestamp", "b.price_usd", "b.market_cap_usd", "b.volume_24h_usd"
    )


def duplicate_elements(spark: SparkSession, root: str) -> DataFrame:
    """Assets quoted more than once, with different values, at one source time."""
    q = _quotes(spark, root)
    g = q.groupBy(*qt.BUCKET, "source_timestamp").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
    )
    return g.where(F.col("versions") >= 2).select(
        "coin_id", "source_timestamp", "versions", "min_price", "max_price"
    )


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's first and last quote, number of quotes and of days quoted."""
    q = _quotes(spark, root)
    per_day = q.groupBy(*qt.BUCKET).agg(
        F.min("source_timestamp").alias("first_seen"),
        F.max("source_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return per_day.groupBy("coin_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("quotes").alias("quotes"),
        F.count(F.lit(1)).alias("days"),
    )


def price_trend_fit(spark: SparkSession, root: str, min_days: int = 10) -> DataFrame:
    """Least-squares fit of ln(close) on days since the asset's first close.

    The fit is closed form, so it is one aggregate of sums per asset; x is
    centred on the asset's first day, which keeps the sums well conditioned.
    """
    d = qt.daily_close(_quotes(spark, root))
    first = F.min("day").over(Window.partitionBy("coin_id"))
    pts = d.select(
        "coin_id",
        F.datediff("day", first).cast("double").alias("x"),
        F.log("close").alias("y"),
    )
    return _ols(pts, "coin_id", min_days).select(
        "coin_id",
        F.col("n").cast("int").alias("days"),
        F.col("b").alias("slope_per_day"),
        F.col("a").alias("intercept"),
        "r2",
        (F.exp("b") - 1).alias("growth_per_day"),
    )


def _ols(pts: DataFrame, key: str, min_n: int) -> DataFrame:
    """Per-key ordinary least squares of y on x from centred sums."""
    g = pts.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("x") < F.max("x")).alias("x_varies"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    ).where((F.col("n") >= min_n) & F.col("x_varies"))
    c = pts.join(g, key).select(
        key, "n", "mx", "my", "y_varies",
        (F.col("x") - F.col("mx")).alias("dx"),
        (F.col("y") - F.col("my")).alias("dy"),
    )
    s = c.groupBy(key, "n", "mx", "my", "y_varies").agg(
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    b = F.col("sxy") / F.col("sxx")
    a = F.col("my") - b * F.col("mx")
    rss = F.col("syy") - b * F.col("sxy")
    return s.select(
        key, "n", a.alias("a"), b.alias("b"),
        F.when(F.col("y_varies"), 1 - rss / F.col("syy")).alias("r2"),
        "mx", "my",
    )


def volume_forecast_model(spark: SparkSession, root: str, min_pairs: int = 10) -> DataFrame:
    """First-order autoregression of log daily volume per asset and a one-day forecast."""
    v = qt.day_volume(_quotes(spark, root), positive=True)
    w = qt.per_asset_days()
    pairs = v.select(
        "coin_id",
        "day",
        F.lag("day").over(w).alias("pday"),
        F.log(F.lag("day_volume").over(w)).alias("x"),
        F.log("day_volume").alias("y"),
    ).where(F.datediff("day", "pday") == 1)
    fit = _ols(pairs, "coin_id", min_pairs)
    last = v.groupBy("coin_id").agg(F.max_by("day_volume", "day").alias("last_volume"))
    return fit.join(last, "coin_id").select(
        "coin_id",
        F.col("n").cast("int").alias("n"),
        "a",
        "b",
        "r2",
        F.exp(F.col("a") + F.col("b") * F.log("last_volume")).alias("forecast"),
    )


def approx_distinct_assets(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct assets quoted per UTC day (HyperLogLog++, ~1% error)."""
    use_utc(spark)
    f = read_table(spark, root, "market_facts").where(
        (F.col("coin_id") != "") & F.col("source_timestamp").isNotNull()
    )
    return f.groupBy(F.to_date("source_timestamp").alias("day")).agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("assets")
    )


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per asset and day
    (duplicates count); rank error at most 1/accuracy."""
    use_utc(spark)
    f = read_table(spark, root, "market_facts").where(qt.quote_filter())
    g = f.groupBy("coin_id", F.to_date("source_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.percentile_approx("price_usd", [0.05, 0.5, 0.95], accuracy).alias("p"),
    )
    return g.select(
        "coin_id", "day", "quotes",
        F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"),
    )


#: Copies of a row are numbered in blocks of this size, so no task builds a long array.
COPY_BLOCK = 10_000


def sample_quotes(facts: DataFrame, seed: int, per_stratum: int) -> DataFrame:
    """Up to ``per_stratum`` rows per asset and UTC day, drawn uniformly without
    replacement. Equal rows are numbered, and a hash of the row, its number and
    the seed decides, so each copy has its own chance and the same seed gives the
    same sample however the input is partitioned."""
    cols = facts.columns
    counted = facts.where((F.col("coin_id") != "") & F.col("source_timestamp").isNotNull()).groupBy(*cols).agg(
        F.count("*").alias("_n")
    )
    first = F.col("_block") * COPY_BLOCK
    rows = (
        counted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPY_BLOCK))))
        .withColumn("_copy", F.explode(F.sequence(first, F.least(F.col("_n"), first + COPY_BLOCK) - 1)))
        .withColumn("_day", F.to_date("source_timestamp"))
    )
    w = Window.partitionBy("coin_id", "_day").orderBy(F.xxhash64(F.lit(seed), "_copy", *cols), "_copy", *cols)
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_stratum).select(*cols)


def stratified_quote_sample(spark: SparkSession, root: str, seed: int = 7, per_stratum: int = 5) -> DataFrame:
    """A reproducible audit sample of the fact table, up to five rows per asset and day."""
    use_utc(spark)
    return sample_quotes(read_table(spark, root, "market_facts"), seed, per_stratum)


def measure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, NaNs, zeros, negatives and value range of the three measures."""
    use_utc(spark)
    f = read_table(spark, root, "market_facts")
    aggs = []
    for c in ("price_usd", "market_cap_usd", "volume_24h_usd"):
        x = F.col(c)
        num = F.when(is_number(x), x)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(x.isNull()).alias("nulls"),
            F.count_if(F.isnan(x)).alias("nans"),
            F.count_if(x == 0).alias("zeros"),
            F.count_if(x < 0).alias("negatives"),
            F.min(num).alias("min_value"),
            F.max(num).alias("max_value"),
            F.avg(num).alias("mean_value"),
        ).alias(c))
    one = f.agg(*aggs)
    return one.select(F.explode(F.array("price_usd", "market_cap_usd", "volume_24h_usd")).alias("m")).select("m.*")
