"""Small inputs built by the tests. All names, prices and bodies are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

POLL_SCHEMA = (
    "poll_id string, collector string, lane string, poll_ts timestamp, vs_currency string, "
    "requested_ids array<string>, http_status int, error string, body string, landed_at timestamp"
)
FACT_SCHEMA = (
    "coin_id string, coin_symbol string, price_usd double, market_cap_usd double, "
    "volume_24h_usd double, source_timestamp timestamp_ntz, load_date timestamp_ntz"
)
STAGED_SCHEMA = (
    "coin_id string, coin_symbol string, price_usd double, market_cap_usd double, "
    "volume_24h_usd double, source_timestamp timestamp, load_date timestamp"
)

T0 = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def wall(minutes: float) -> dt.datetime:
    return at(minutes).replace(tzinfo=None)


def poll(pid: str, minutes: float, body: str | None, status: int | None = 200, collector: str = "edge-01",
         lane: str = "main", requested=("alpha", "beta"), currency: str = "usd", landed_after: float | None = 0.02,
         error: str | None = None):
    ts = at(minutes)
    stamp = ts.strftime("%Y-%m-%d-%H-%M-%S")
    landed = ts + dt.timedelta(minutes=landed_after) if (landed_after is not None and status == 200) else None
    return (f"{collector}-{lane[0]}-{stamp}-{pid}", collector, lane, ts, currency, list(requested), status,
            error if status != 200 else None, body, landed)


def polls(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, POLL_SCHEMA)


def facts(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FACT_SCHEMA)


def staged(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def write_tables(root: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
