"""Physical plans have the shape the library relies on at scale."""

from __future__ import annotations

import re

from quotemill.plans import facts, market
from quotemill.plans.staging import stage_polls
from quotemill.session import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(text: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)


def test_quote_analytics_shuffle_by_instant_then_partial_daily(spark, sf001):
    text = formatted(market.ohlc_daily(spark, sf001))
    parts = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert len(parts) == 2
    assert parts[0].startswith("coin_id") and "source_timestamp" in parts[0]
    assert "day" in parts[1]
    tree = text.split("\n\n", 1)[0]
    # the daily exchange sits on a partial aggregate, so it carries one row per asset-day per task
    assert re.search(r"Exchange \(\d+\)\n\s*\+- HashAggregate", tree)
    scan = re.search(r"\(\d+\) Scan parquet[^\n]*\n(.*?)\n\n", text, re.S).group(1)
    assert "load_date" not in scan.split("ReadSchema:")[1]
    assert "IsNotNull(source_timestamp)" in scan and "GreaterThan(price_usd,0.0)" in scan


def test_latest_rows_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(facts.latest_rows(spark, sf001))


def test_staging_has_one_shuffle_and_no_python(spark, sf001):
    text = formatted(stage_polls(read_table(spark, sf001, "poll_log"), run_ts="2024-06-01T00:00:00Z"))
    assert len(exchange_inputs(text)) == 1
    assert "EvalPython" not in text and "PythonUDF" not in text
