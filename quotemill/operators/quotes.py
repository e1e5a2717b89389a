"""Quotes: the de-duplicated price observations of the fact table.

Repeated full reloads put the same quote in the fact table several times with
different ``load_date`` values. Most analytics therefore work on *quotes*:
distinct rows ignoring ``load_date`` (NULL equals NULL, NaN equals NaN, as
Spark groups), with a non-empty ``coin_id``, a ``source_timestamp`` and a
positive numeric price.

Partitioning. ``quotes`` shuffles once, by ``(coin_id, source_timestamp)``:
one group per asset and instant, so even an asset holding a large share of all
rows is spread evenly. The de-duplication and the per-timestamp means group on
keys that contain both columns, so they reuse that partitioning. Hourly and
daily reductions (``last_mean``, candles, counts) use aggregates with a
map-side partial step (``max_by``, ``min_by``, ``min``, ``max``, ``sum``), so
each task sends at most one row per asset and period to the next shuffle.
Later per-asset windows run on the daily tables, whose size is bounded by
assets x calendar days, not by the number of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import is_number, is_positive

QUOTE_COLUMNS = [
    "coin_id",
    "coin_symbol",
    "price_usd",
    "market_cap_usd",
    "volume_24h_usd",
    "source_timestamp",
]
BUCKET = ["coin_id", "day"]


def quote_filter() -> Column:
    return (
        (F.col("coin_id") != "")
        & F.col("source_timestamp").isNotNull()
        & is_positive("price_usd")
    )


def quotes(facts: DataFrame) -> DataFrame:
    """Distinct valid quotes with ``day`` (UTC date), hash-partitioned by
    (coin_id, source_timestamp)."""
    q = (
        facts.where(quote_filter())
        .select(*QUOTE_COLUMNS)
        .withColumn("day", F.to_date("source_timestamp"))
    )
    return q.repartition("coin_id", "source_timestamp").dropDuplicates([*QUOTE_COLUMNS, "day"])


def with_hour(q: DataFrame) -> DataFrame:
    return q.withColumn("hour", F.date_trunc("hour", "source_timestamp").cast("timestamp_ntz"))


def price_points(q: DataFrame) -> DataFrame:
    """One row per asset and source time: mean price there and quote count."""
    return q.groupBy(*BUCKET, "source_timestamp").agg(
        F.avg("price_usd").alias("price"),
        F.count(F.lit(1)).alias("n"),
        F.min("price_usd").alias("low"),
        F.max("price_usd").alias("high"),
    )


def last_mean(
    q: DataFrame,
    value: Column | str,
    name: str,
    where: Column | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Per bucket (default asset and day): the mean of ``value`` over the rows
    at the bucket's last ``source_timestamp`` among rows passing ``where``."""
    by = by or BUCKET
    v = F.col(value) if isinstance(value, str) else value
    rows = q if where is None else q.where(where)
    at_time = rows.groupBy(*by, "source_timestamp").agg(F.avg(v).alias("_v"))
    return at_time.groupBy(*by).agg(
        F.max_by("_v", "source_timestamp").alias(name),
        F.max("source_timestamp").alias(f"{name}_at"),
    )


def daily_close(q: DataFrame) -> DataFrame:
    """(coin_id, day, close): mean price at the asset's last source time of the day."""
    return last_mean(q, "price_usd", "close").drop("close_at")


def day_cap(q: DataFrame) -> DataFrame:
    """(coin_id, day, day_cap) over quotes with a positive numeric cap."""
    return last_mean(q, "market_cap_usd", "day_cap", is_positive("market_cap_usd")).drop("day_cap_at")


def day_volume(q: DataFrame, positive: bool = False) -> DataFrame:
    """(coin_id, day, day_volume) over quotes whose volume is a number
    (positive numbers only when ``positive``)."""
    pred = is_positive("volume_24h_usd") if positive else is_number("volume_24h_usd")
    return last_mean(q, "volume_24h_usd", "day_volume", pred).drop("day_volume_at")


def per_asset_days() -> Window:
    return Window.partitionBy("coin_id").orderBy("day")


def with_previous_day(daily: DataFrame, value: str, prev_value: str, prev_day: str = "prev_day") -> DataFrame:
    """Add the asset's previous day (latest earlier day present) and its value."""
    w = per_asset_days()
    return daily.withColumn(prev_day, F.lag("day").over(w)).withColumn(
        prev_value, F.lag(value).over(w)
    )


def daily_returns(q: DataFrame) -> DataFrame:
    """(coin_id, day, close, prev_day, prev_close, simple_return, log_return);
    returns are NULL on the asset's first day with a close."""
    d = with_previous_day(daily_close(q), "close", "prev_close")
    return d.withColumn("simple_return", F.col("close") / F.col("prev_close") - 1).withColumn(
        "log_return", F.log(F.col("close") / F.col("prev_close"))
    )


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    return F.unix_date(F.col(day) if isinstance(day, str) else day)
