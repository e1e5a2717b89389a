"""The published daily mart: refreshing it after late quotes, and an index fund on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators import quotes as qt
from quotemill.plans.facts import merge_staged
from quotemill.plans.market import asset_daily_mart, daily_figures
from quotemill.session import read_table, use_utc, work_dir
from quotemill.sinks.daily import DAY, point_to
from quotemill.sinks.facts import to_fact_rows

FIGURES = ("close", "simple_return", "day_cap", "day_volume", "quotes", "cap_rank")
MART_DDL = (
    "coin_id STRING, close DOUBLE, simple_return DOUBLE, day_cap DOUBLE, day_volume DOUBLE, quotes BIGINT, cap_rank INT, day DATE"
)
#: Figures closer than this are equal, relative to their size; returns as they are.
PRECISION = 1e-9


def publish_mart(mart: DataFrame, name: str, location: str) -> None:
    """Create the mart table ``name`` below ``location``, one folder per day."""
    mart.sparkSession.sql(f"CREATE TABLE {name} ({MART_DDL}) USING parquet PARTITIONED BY (day) LOCATION '{location}'")
    mart.select("coin_id", *FIGURES, "day").repartition("day").write.insertInto(name)


def refreshed(mart: DataFrame, facts: DataFrame, staged: DataFrame) -> DataFrame:
    """The mart as a full rebuild would give it after ``staged`` is merged into ``facts``.

    Only quotes of asset-days with staged quotes are read again. Returns and ranks,
    which other asset-days take part in, are derived anew from the daily figures.
    """
    times = to_fact_rows(staged).where(F.col("source_timestamp").isNotNull())
    touched = times.select("coin_id", F.to_date("source_timestamp").alias("day")).distinct()
    affected = facts.withColumn("day", F.to_date("source_timestamp")).join(touched, ["coin_id", "day"], "left_semi").drop("day")
    again = daily_figures(qt.quotes(merge_staged(affected, staged)))
    same = mart.join(touched, ["coin_id", "day"], "left_anti").select(again.columns)
    daily = qt.with_previous_day(same.unionByName(again), "close", "prev_close")
    ranks = Window.partitionBy("day", F.col("day_cap").isNull()).orderBy(F.desc("day_cap"), "coin_id")
    return daily.select(
        "coin_id", "day", "close", (F.col("close") / F.col("prev_close") - 1).alias("simple_return"), "day_cap", "day_volume", "quotes",
        F.when(F.col("day_cap").isNotNull(), F.row_number().over(ranks)).cast("int").alias("cap_rank"),
    )


def differs(figure: str) -> Column:
    old, new = F.col(f"old.{figure}"), F.col(f"new.{figure}")
    size = F.lit(1.0) if figure == "simple_return" else F.greatest(F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= PRECISION * size, F.lit(False)))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Asset-days whose figures differ between two versions of the mart: 'added',
    'removed' or 'restated' with the names of the ``changed`` figures."""
    both = before.alias("old").join(after.alias("new"), ["coin_id", "day"], "full")
    change = F.when(F.col("old.close").isNull(), "added").when(F.col("new.close").isNull(), "removed").otherwise("restated")
    names = F.array_compact(F.array(*(F.when(differs(f), F.lit(f)) for f in FIGURES)))
    none = F.array().cast("array<string>")
    rows = both.select(
        "coin_id", "day", change.alias("change"), F.when(change == "restated", names).otherwise(none).alias("changed"),
        *(F.when(change == "removed", F.col(f"old.{f}")).otherwise(F.col(f"new.{f}")).alias(f) for f in FIGURES),
    )
    return rows.where((F.col("change") != "restated") | (F.size("changed") > 0))


def restate(name: str, facts: DataFrame, staged: DataFrame, folder: str) -> DataFrame:
    """Bring the published mart ``name`` up to date after ``staged`` was merged into
    ``facts``, and return the ``changes``.

    Days with a change are written to ``folder``, which must be new, and then replace
    the published ones; all others stay as they are.
    """
    spark = facts.sparkSession
    after = f"{folder}/after"
    refreshed(spark.table(name), facts, staged).write.parquet(after)
    changes(spark.table(name), spark.read.parquet(after)).write.parquet(f"{folder}/changes")
    report = spark.read.parquet(f"{folder}/changes")
    days = [row.day for row in report.select(DAY).distinct().collect()]
    new = spark.read.parquet(after).join(report.select(DAY).distinct(), DAY, "left_semi")
    new.select("coin_id", *FIGURES, DAY).repartition(DAY).write.partitionBy(DAY).parquet(f"{folder}/days")
    left = {row.day for row in new.select(DAY).distinct().collect()}
    for day in days:
        point_to(spark, name, day, f"{folder}/days/{DAY}={day}" if day in left else None)
    return report


def mart_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mart of the fact table, merge the processed zone and restate it."""
    use_utc(spark)
    folder = work_dir(spark, "mart_restatement")
    name = f"default.asset_daily_mart_{folder.rpartition('/')[2]}"
    publish_mart(asset_daily_mart(spark, root), name, f"{folder}/mart")
    return restate(name, read_table(spark, root, "market_facts"), read_table(spark, root, "staged_quotes"), f"{folder}/restated")


def index_fund(mart: DataFrame, size: int = 10, start_level: float = 1000.0) -> DataFrame:
    """Daily level and holdings of a fund of the ``size`` largest assets.

    It is rebalanced by market cap on each month's first day with ranked assets.
    Between two such days its growth depends on its holdings alone, so all months are
    valued at once and then chained. A day without a quote keeps an asset's last close.
    """
    ranked = mart.where("cap_rank IS NOT NULL").groupBy(F.trunc("day", "month").alias("month")).agg(F.min("day").alias("since"))
    periods = ranked.select("since", F.lead("since").over(Window.orderBy("since")).alias("until"))  # one row a month
    held = mart.where(F.col("cap_rank") <= size).join(periods, F.col("day") == F.col("since"))
    share = F.col("day_cap") / F.sum("day_cap").over(Window.partitionBy("since"))
    held = held.select("since", "until", "coin_id", (share / F.col("close")).alias("units"), F.col("close").alias("first_close"))
    days = mart.select("day").distinct()
    grid = held.join(days, (F.col("day") > F.col("since")) & (F.col("until").isNull() | (F.col("day") <= F.col("until"))))
    last = F.last("close", True).over(Window.partitionBy("since", "coin_id").orderBy("day"))
    closes = grid.join(mart.select("coin_id", "day", "close"), ["coin_id", "day"], "left").withColumn("last", F.coalesce(last, "first_close"))
    growth = closes.groupBy("since", "until", "day").agg(F.sum(F.col("units") * F.col("last")).alias("growth"))
    whole = periods.join(growth.where("day = until").select("since", "growth"), "since", "left")
    earlier = Window.orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    levels = whole.select("since", (F.lit(start_level) * F.coalesce(F.product("growth").over(earlier), F.lit(1.0))).alias("base"))
    members = held.groupBy("since").agg(F.array_sort(F.collect_list("coin_id")).alias("members"))
    valued = growth.join(levels, "since").select("day", "since", "until", (F.col("base") * F.col("growth")).alias("level"))
    start = levels.orderBy("since").limit(1).select(F.col("since").alias("day"), "since", F.lit(None).cast("date").alias("until"), F.col("base").alias("level"))
    rows = valued.unionByName(start).withColumn("rebalanced", F.col("day").eqNullSafe(F.col("until")) | (F.col("day") == F.col("since")))
    holding = rows.withColumn("since", F.when(F.col("rebalanced"), F.col("day")).otherwise(F.col("since")))
    return holding.join(members, "since").select("day", "level", "rebalanced", "members")


def top_ten_index_backtest(spark: SparkSession, root: str) -> DataFrame:
    """A fund of the ten largest assets over the whole fact table."""
    return index_fund(asset_daily_mart(spark, root))
