"""Replacing the fact table day by day. All quotes are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotemill.plans import backfill as bf
from quotemill.sinks import daily
from quotemill.sinks.facts import create_fact_table, write_table
from tests.builders import at, facts, staged, wall

DAY = 24 * 60


def day(n: int) -> dt.date:
    return wall(n * DAY).date()


@pytest.fixture
def table(spark, scratch):
    name = f"default.by_day_{scratch.rpartition('-')[2].replace('-', '_')}".lower()
    old = [("a", "a", 1.0, 1.0, 1.0, wall(n * DAY + m), None) for n in range(4) for m in (0, 10, 20, 30)]
    daily.create_daily_table(facts(spark, [*old, ("a", "a", 9.0, 1.0, 1.0, None, None)]), name, f"{scratch}/facts")
    return name


def rows_of(spark, table):
    return sorted((str(r.source_timestamp), r.coin_symbol, r.price_usd) for r in spark.table(table).collect())


def test_days_load_alone_and_reruns_change_nothing(spark, table, scratch):
    nan = float("nan")
    rows = [
        ("a", "new", 2.0, 1.0, nan, at(10), None), ("a", "new", 3.0, 1.0, 1.0, at(20), None),  # replaces two of four
        ("a", "x" * 51, 2.0, 1.0, 1.0, at(DAY), None),
        ("a", "new", nan, None, 1.0, at(2 * DAY), None), ("a", "new", None, None, 1.0, at(2 * DAY + 5), None),
        ("b", "new", 5.0, 1.0, 1.0, at(9 * DAY), None), ("b", "new", 5.0, 1.0, 1.0, at(9 * DAY), None),  # a day of its own, twice
        ("c", "new", 5.0, 1.0, 1.0, None, None),
    ]
    before = rows_of(spark, table)
    for run in range(2):
        report = {r.day: r for r in bf.backfill(staged(spark, rows), table, f"{scratch}/quarantine{run}").collect()}
        assert {d: r.status for d, r in report.items()} == {day(0): "loaded", day(1): "failed", day(2): "rejected", day(9): "loaded"}
        assert (report[day(0)].old_rows, report[day(0)].staged_rows, report[day(0)].rows_after) == (4, 2, 4)
        assert (report[day(9)].old_rows, report[day(9)].rows_after) == (2 * run, 2)
        assert report[day(2)].failed_columns == ["price_usd", "market_cap_usd"] and "coin_symbol" in report[day(1)].error
        assert report[day(0)].error is None and spark.read.parquet(f"{scratch}/quarantine{run}").count() == 1
        after = rows_of(spark, table)
        kept = [r for r in after if r[1] != "new"]
        assert len(after) == len(before) + 2 and kept == [r for r in before if r[0] not in (str(wall(10)), str(wall(20)))]
    assert spark.table(table).where(F.isnan("volume_24h_usd")).count() == 0


def test_a_day_that_fails_in_the_last_step_keeps_its_rows(spark, table, scratch, monkeypatch):
    before = rows_of(spark, table)

    def fails(*_):
        raise OSError("the catalog can't be reached")

    monkeypatch.setattr(daily, "days_in", fails)
    rows = [("a", "new", 2.0, 1.0, 1.0, at(10), None)]
    report = bf.backfill(staged(spark, rows), table, f"{scratch}/quarantine").collect()
    assert [(r.status, r.error) for r in report] == [("failed", "the catalog can't be reached")]
    assert rows_of(spark, table) == before


def test_nothing_staged(spark, table, scratch):
    assert bf.backfill(staged(spark, []), table, f"{scratch}/quarantine").count() == 0


def test_an_overwrite_that_fails_keeps_the_old_rows(spark, scratch):
    name = f"default.whole_{scratch.rpartition('-')[2]}".lower()
    create_fact_table(spark, name, f"{scratch}/whole")
    write_table(facts(spark, [("a", "a", 1.0, 1.0, 1.0, wall(0), None)]), name, "overwrite")
    with pytest.raises(Exception, match="lost"):
        write_table(spark.table(name).withColumn("price_usd", F.raise_error(F.lit("lost")).cast("double")), name, "overwrite")
    assert rows_of(spark, name) == [(str(wall(0)), "a", 1.0)]
    write_table(spark.table(name).withColumn("price_usd", F.lit(2.0)), name, "overwrite")  # from the rows it replaces
    assert rows_of(spark, name) == [(str(wall(0)), "a", 2.0)]


def test_a_busy_hour_is_written_by_several_tasks(spark, scratch):
    key, name = "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"default.busy_{scratch.rpartition('-')[2]}".lower()
    rows = spark.range(0, 40000, 1, 8).select(
        F.lit("a").alias("coin_id"), F.lit("a").alias("coin_symbol"), F.rand(1).alias("price_usd"), F.rand(2).alias("market_cap_usd"),
        F.rand(3).alias("volume_24h_usd"), F.lit(wall(5)).cast("timestamp_ntz").alias("source_timestamp"), F.lit(None).cast("timestamp_ntz").alias("load_date"))
    before = spark.conf.get(key)
    spark.conf.set(key, "100k")
    try:
        daily.create_daily_table(rows, name, f"{scratch}/busy")
    finally:
        spark.conf.set(key, before)
    assert len(spark.table(name).inputFiles()) > 1 and spark.table(name).count() == 40000
