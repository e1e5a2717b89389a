"""Object-store listings: manifests, processed-zone file choice, landing counts.

Two forms are offered. The ``*_listing`` functions work on a listing table of
``(key, size, last_modified, etag)`` rows, as an object store reports it. The
``scan_*`` functions list a real folder with Spark's own file sources, so the
listing itself is distributed and the files are never opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import read_table, use_utc

RAW_KEY = r"^([^/]+)/(raw/)?market_data_(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})\.json$"
DEFAULT_PROCESSED_PREFIX = "processed/fact_market_data/"


def collector_of(key: Column) -> Column:
    return F.substring_index(key, "/", 1)


def zone_of(key: Column) -> Column:
    """'raw', 'processed', 'snapshots' or 'other' from an object key."""
    return (
        F.when(key.rlike(r"^[^/]+/(raw/)?market_data_.*\.json$"), "raw")
        .when(key.rlike(r"^[^/]+/processed/"), "processed")
        .when(key.rlike(r"^[^/]+/snapshots/"), "snapshots")
        .otherwise("other")
    )


def inventory(listing: DataFrame) -> DataFrame:
    """Non-empty objects (folder markers left out) with collector and zone."""
    key = F.col("key")
    return listing.where((F.col("size") > 0) & ~key.endswith("/")).select(
        "key", collector_of(key).alias("collector"), zone_of(key).alias("zone"), "size", "last_modified"
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return inventory(read_table(spark, root, "object_listing"))


def select_parquet(listing: DataFrame, prefix: str = DEFAULT_PROCESSED_PREFIX) -> DataFrame:
    """Objects below ``<collector>/<prefix>`` at any depth whose key ends in
    '.parquet' (case-sensitive): markers, _SUCCESS, .crc, .tmp and upper-case
    backups drop out. No match gives no rows."""
    key = F.col("key")
    start = F.concat(collector_of(key), F.lit("/"), F.lit(prefix))
    return listing.where(key.startswith(start) & key.endswith(".parquet")).select("key", "size")


def parquet_prefix_scan(spark: SparkSession, root: str, prefix: str = DEFAULT_PROCESSED_PREFIX) -> DataFrame:
    use_utc(spark)
    return select_parquet(read_table(spark, root, "object_listing"), prefix)


def raw_landings(listing: DataFrame) -> DataFrame:
    """Raw-zone objects with size > 0 as (collector, day) from the key's stamp."""
    key = F.col("key")
    stamp = F.regexp_extract(key, RAW_KEY, 3)
    return listing.where(key.rlike(RAW_KEY) & (F.col("size") > 0)).select(
        F.regexp_extract(key, RAW_KEY, 1).alias("collector"),
        F.to_date(F.substring(stamp, 1, 10)).alias("day"),
    )


def count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Polls the log says landed against raw objects the store lists, per
    collector and day."""
    use_utc(spark)
    log = read_table(spark, root, "poll_log")
    logged = (
        log.where(F.col("landed_at").isNotNull())
        .select("poll_id", "collector", F.to_date("poll_ts").alias("day"))
        .dropDuplicates(["poll_id"])
        .groupBy("collector", "day")
        .agg(F.count(F.lit(1)).alias("logged"))
    )
    listed = raw_landings(read_table(spark, root, "object_listing")).groupBy("collector", "day").agg(
        F.count(F.lit(1)).alias("listed")
    )
    j = logged.join(listed, ["collector", "day"], "full")
    return j.select(
        "collector",
        "day",
        F.coalesce("logged", F.lit(0)).cast("bigint").alias("logged"),
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
    ).withColumn("difference", F.col("logged") - F.col("listed"))


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every non-empty file below ``folder`` as (path, length); the
    contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )


def scan_parquet_prefix(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read every '.parquet' file below ``folder`` at any depth, merging
    schemas; ``None`` when there is nothing to read."""
    try:
        return (
            spark.read.option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .option("mergeSchema", "true")
            .parquet(folder)
        )
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise
