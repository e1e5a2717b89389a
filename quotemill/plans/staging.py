"""Raw scan and staging jobs: poll responses to the processed zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import stage as st
from quotemill.session import read_table, use_utc, work_dir
from quotemill.sinks.zones import overwrite_parquet
from quotemill.sources import polls as pl

RAW_SCAN_COLUMNS = [
    "poll_id",
    "id",
    "symbol",
    "ingestion_timestamp",
    "current_price",
    "market_cap",
    "total_volume",
]


def scan_raw_bodies(poll_log: DataFrame) -> DataFrame:
    """Every stored status-200 body read with the fixed six-field raw schema.

    An array gives one row per element, [] none, an object one row, and text
    that is not JSON one all-NULL row; nothing is filtered.
    """
    stored = poll_log.where("http_status = 200 AND body IS NOT NULL")
    polls = pl.classified_polls(stored, ["body", "elements"])
    return st.raw_records(polls, ["poll_id"]).select(*RAW_SCAN_COLUMNS)


def raw_json_scan(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scan_raw_bodies(read_table(spark, root, "poll_log"))


def landable_records(poll_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw records of the polls the ingest job lands (status 200, one JSON value)."""
    keep = keep or ["poll_id"]
    polls = pl.landable_polls(poll_log, [*[c for c in keep if c != "poll_id"], "body", "elements"])
    return st.raw_records(polls, keep)


def stage_polls(poll_log: DataFrame, run_ts=None, keep: list[str] | None = None) -> DataFrame:
    """Staged rows for every landable poll of ``poll_log``."""
    keep = keep or []
    return st.stage(landable_records(poll_log, ["poll_id", *[k for k in keep if k != "poll_id"]]), run_ts, keep)


def stage_job(spark: SparkSession, root: str, run_ts=None, processed: str | None = None) -> DataFrame:
    """Full refresh of the processed zone from the landed responses.

    Reads every landable body with the fixed raw schema, renames, types,
    stamps one ``load_date`` for the run, drops rows without an id, replaces
    the processed zone as Parquet and returns what was written.
    """
    use_utc(spark)
    processed = processed or f"{work_dir(spark, 'stage_job')}/processed"
    staged = stage_polls(read_table(spark, root, "poll_log"), run_ts)
    overwrite_parquet(staged, processed)
    return spark.read.parquet(processed)
