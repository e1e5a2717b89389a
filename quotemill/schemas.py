"""Schemas of the raw zone, the daily snapshot and the fact table."""

from __future__ import annotations

from pyspark.sql import types as T

# The six raw fields the stage step reads from each response element.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
    ]
)
RAW_FIELDS = [f.name for f in RAW_SCHEMA.fields]

MEASURES = ["price_usd", "market_cap_usd", "volume_24h_usd"]
TIME_COLUMNS = ["source_timestamp", "load_date"]
FACT_COLUMNS = ["coin_id", "coin_symbol", *MEASURES, *TIME_COLUMNS]

# Processed zone: both times are instants (timestamp).
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("coin_symbol", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_24h_usd", T.DoubleType()),
        T.StructField("source_timestamp", T.TimestampType()),
        T.StructField("load_date", T.TimestampType()),
    ]
)

# Fact table: both times are UTC wall times (timestamp_ntz).
FACT_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("coin_symbol", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_24h_usd", T.DoubleType()),
        T.StructField("source_timestamp", T.TimestampNTZType()),
        T.StructField("load_date", T.TimestampNTZType()),
    ]
)

# Fact table definition with text bounds, as created by the DDL step.
FACT_DEFINITION = [
    ("coin_id", "varchar(255)"),
    ("coin_symbol", "varchar(50)"),
    ("price_usd", "double"),
    ("market_cap_usd", "double"),
    ("volume_24h_usd", "double"),
    ("source_timestamp", "timestamp_ntz"),
    ("load_date", "timestamp_ntz"),
]
FACT_DDL = (
    "coin_id VARCHAR(255), coin_symbol VARCHAR(50), price_usd DOUBLE, "
    "market_cap_usd DOUBLE, volume_24h_usd DOUBLE, "
    "source_timestamp TIMESTAMP_NTZ, load_date TIMESTAMP_NTZ"
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_24h_usd", T.DoubleType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# Tag the snapshot extractor writes into its ``source`` column.
SNAPSHOT_SOURCE = "quotehub"
