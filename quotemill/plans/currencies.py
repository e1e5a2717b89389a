"""Staging of quotes in several currencies, and one price from several collectors.

A rate counts from the moment it was published, so staging a poll again later gives
the same prices, also when a rate was corrected in the meantime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import is_number, is_positive
from quotemill.plans.staging import stage_polls
from quotemill.schemas import MEASURES
from quotemill.session import read_table, use_utc, work_dir
from quotemill.sinks.zones import overwrite_parquet

BASE_CURRENCY = "usd"
#: A collector whose price is further from the median than this share of it deviates.
TOLERANCE = 0.05


def rates_by_day(rates: DataFrame, until) -> DataFrame:
    """The rate in force at every moment up to ``until``.

    One row per ``currency``, ``day`` and rate in force on that day: ``since``,
    ``before`` (null: still in force) and ``rate``. In force is the latest
    ``rate_date`` published so far, in its latest version.
    """
    usable = rates.where(is_positive("usd_per_unit")).select(
        F.lower("currency").alias("currency"), "published_at", F.struct("rate_date", "published_at", "usd_per_unit").alias("version")
    )
    # The best version of one moment first, then the best of all moments so far.
    usable = usable.where(F.col("published_at").isNotNull()).groupBy("currency", "published_at").agg(F.max("version").alias("version"))
    moments = Window.partitionBy("currency").orderBy("published_at")
    known = usable.select(
        "currency", F.col("published_at").alias("since"), F.lead("published_at").over(moments).alias("before"),
        F.max("version").over(moments)["usd_per_unit"].alias("rate"),
    ).where(F.col("since") <= F.lit(until))
    last = F.least(F.coalesce("before", F.lit(until)), F.lit(until))
    return known.select("*", F.explode(F.sequence(F.to_date("since"), F.to_date(last))).alias("day"))


def with_rates(log: DataFrame, rates: DataFrame) -> DataFrame:
    """``log`` with ``rate``: dollars for one unit of the poll's currency, as known when
    it was polled. It is 1 for dollars and null where no rate was known.

    The join is on currency and day, and only polls in other currencies take part.
    """
    currency = F.lower("vs_currency")
    other = log.where(currency != BASE_CURRENCY)
    until = other.agg(F.max("poll_ts").alias("until")).first()["until"]
    base = log.where(currency == BASE_CURRENCY).withColumn("rate", F.lit(1.0))
    if until is None:
        return base.unionByName(log.where(~F.coalesce(currency == BASE_CURRENCY, F.lit(False))).withColumn("rate", F.lit(None).cast("double")))
    r = rates_by_day(rates, until).select(F.col("currency").alias("_currency"), "day", "since", "before", F.col("rate").alias("_rate"))
    in_force = (
        (currency == F.col("_currency")) & (F.to_date("poll_ts") == F.col("day"))
        & (F.col("since") <= F.col("poll_ts")) & (F.col("before").isNull() | (F.col("poll_ts") < F.col("before")))
    )
    foreign = log.where(~F.coalesce(currency == BASE_CURRENCY, F.lit(False)))
    return base.unionByName(foreign.join(r, in_force, "left").select(*log.columns, F.col("_rate").alias("rate")))


def converted(staged: DataFrame) -> DataFrame:
    """Measures times ``rate``; NULL and NaN stay."""
    return staged.withColumns({m: F.col(m) * F.col("rate") for m in MEASURES})


def stage_in_dollars(log: DataFrame, rates: DataFrame, processed: str, quarantine: str, run_ts=None, keep: list[str] | None = None) -> DataFrame:
    """Full refresh of the processed zone ``processed`` with all measures in dollars.

    Quotes in a currency without a known rate go to ``quarantine`` as they were
    polled, with the currency and the reason. Returns what the processed zone holds.
    """
    polls = with_rates(log, rates)
    keep = keep or ["poll_id", "rate"]
    unknown = stage_polls(polls.where("rate IS NULL"), run_ts, ["poll_id", "vs_currency", "poll_ts"])
    overwrite_parquet(unknown.withColumn("reason", F.lit("no exchange rate was known at poll time")), quarantine)
    overwrite_parquet(converted(stage_polls(polls.where("rate IS NOT NULL"), run_ts, keep)), processed)
    return log.sparkSession.read.parquet(processed)


def multi_currency_stage(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """The processed zone in dollars, whatever currency was polled."""
    use_utc(spark)
    folder = folder or work_dir(spark, "multi_currency_stage")
    staged = stage_in_dollars(
        read_table(spark, root, "poll_log"), read_table(spark, root, "fx_rates"), f"{folder}/processed", f"{folder}/quarantine", run_ts
    )
    return staged.select("poll_id", "coin_id", "coin_symbol", *MEASURES, "source_timestamp", "load_date", "rate")


def median(values) -> F.Column:
    """The middle of an array of numbers, or the mean of the middle two; NULL if empty."""
    ordered = F.array_sort(values)
    size = F.size(ordered)
    return F.when(size > 0, (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2)


def consensus(quotes: DataFrame) -> DataFrame:
    """One price per asset and hour from the quotes of all collectors.

    ``quotes`` are staged rows in dollars with ``collector`` and ``poll_ts``. Each
    collector counts once, with its mean of the hour, so neither a collector that
    polls more often nor a wrong one moves the median far. ``deviating`` names
    collectors whose price is more than ``TOLERANCE`` away from it.
    """
    cap, volume = F.col("market_cap_usd"), F.col("volume_24h_usd")
    means = (
        quotes.where((F.col("coin_id") != "") & is_positive("price_usd"))
        .groupBy("coin_id", F.date_trunc("hour", "poll_ts").alias("hour"), "collector")
        .agg(
            F.avg("price_usd").alias("price"),
            F.avg(F.when(is_positive(cap), cap)).alias("cap"),
            F.avg(F.when(is_number(volume) & (volume >= 0), volume)).alias("volume"),
        )
    )
    hours = means.groupBy("coin_id", "hour").agg(
        F.count("*").alias("collectors"), F.collect_list(F.struct("collector", "price")).alias("each"),
        F.collect_list("cap").alias("caps"), F.collect_list("volume").alias("volumes"),
    ).withColumn("price_usd", median(F.col("each.price")))
    far = F.filter("each", lambda one: F.abs(one["price"] - F.col("price_usd")) > TOLERANCE * F.col("price_usd"))
    return hours.select(
        "coin_id", "hour", "collectors", "price_usd", median(F.col("caps")).alias("market_cap_usd"),
        median(F.col("volumes")).alias("volume_24h_usd"), F.array_sort(far["collector"]).alias("deviating"),
    )


def consensus_price_feed(spark: SparkSession, root: str) -> DataFrame:
    """Hourly dollar prices on which the collectors and their relays agree."""
    use_utc(spark)
    columns = ["poll_id", "collector", "poll_ts", "vs_currency", "http_status", "body"]
    rates, quotes = read_table(spark, root, "fx_rates"), None
    for table in ("poll_log", "relay_polls"):  # apart, as a poll id is unique only within its table
        polls = with_rates(read_table(spark, root, table).select(columns), rates).where("rate IS NOT NULL")
        staged = converted(stage_polls(polls, keep=["poll_id", "collector", "poll_ts", "rate"]))
        quotes = staged if quotes is None else quotes.unionByName(staged)
    return consensus(quotes)
