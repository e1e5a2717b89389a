"""Ingest: land every successful poll response in the raw zone.

Each status-200 body that is one JSON value becomes its own raw object named
by its poll id; everything else is reported as a failure and lands nothing.
Reruns land nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.plans.snapshots import stable_run
from quotemill.session import read_table, use_utc, work_dir
from quotemill.sinks.zones import land_bodies, landed_manifest, not_among
from quotemill.sources import polls as pl


def ingest(log: DataFrame, raw_root: str) -> DataFrame:
    """Land the storable responses of ``log`` under ``raw_root`` and return one
    status row per attempt: 200 with the object location when the response is
    stored, else 500 with the error text.

    Bodies of polls that landed before are neither read nor parsed again.
    """
    spark = log.sparkSession
    new = not_among(log, landed_manifest(spark, raw_root))
    storable = pl.landable_polls(new, ["poll_ts", "body"])
    landed = land_bodies(storable.select("poll_id", F.to_date("poll_ts").alias("day"), "body"), raw_root)

    attempts = pl.distinct_polls(log.select("poll_id", "http_status", "error", F.col("body").isNull().alias("empty")))
    reason = (
        F.when(F.col("http_status").isNull(), F.coalesce("error", F.lit("request timed out")))
        .when(F.col("http_status") != 200,
              F.coalesce("error", F.concat(F.lit("http status "), F.col("http_status").cast("string"))))
        .when(F.col("empty"), F.lit("empty response body"))
        .otherwise(F.lit("response body is not valid JSON"))
    )
    stored = F.col("location").isNotNull()
    return attempts.join(landed, "poll_id", "left").select(
        F.when(stored, 200).otherwise(500).cast("int").alias("status"),
        "poll_id", "location", F.when(~stored, reason).alias("error"),
    )


def raw_root_for(spark: SparkSession, root: str) -> str:
    """The raw zone of the pipeline fed from the tables in ``root``."""
    return f"{work_dir(spark, 'pipeline', stable_run(root))}/landing"


def ingest_job(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every successful response of the poll log; one status row per attempt."""
    use_utc(spark)
    return ingest(read_table(spark, root, "poll_log"), raw_root or raw_root_for(spark, root))
