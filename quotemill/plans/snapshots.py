"""Daily snapshot extracts: CSV files per UTC day, reruns and reconciliation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemill.functions import json_body as jb
from quotemill.functions.measures import is_positive
from quotemill.functions.timestamps import iso_micros_text, parse_iso_instant, to_wall_time
from quotemill.operators import quotes as qt
from quotemill.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, SNAPSHOT_SOURCE
from quotemill.session import read_table, use_utc, work_dir
from quotemill.sources import polls as pl

CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\r\n",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, only an unquoted empty cell is NULL; a quoted "" stays an empty
# string. The parser hands back ``nullValue`` for unquoted empty cells, so it is
# set to a character that never occurs in the files.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def stable_run(root: str) -> str:
    """A run folder name fixed for one input folder, so reruns find their output."""
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def latest_runs(snapshots: DataFrame) -> DataFrame:
    """For each snapshot_date and asset, the row of that day's latest run
    (by the instant of ingestion_timestamp); remaining ties go to the first row
    by price, cap, volume and symbol ascending, NULLs last."""
    s = snapshots.where(F.col("coin_id").isNotNull()).withColumn(
        "_at", parse_iso_instant("ingestion_timestamp")
    )
    w = Window.partitionBy("snapshot_date", "coin_id").orderBy(
        F.col("_at").desc_nulls_last(),
        F.col("price_usd").asc_nulls_last(),
        F.col("market_cap_usd").asc_nulls_last(),
        F.col("volume_24h_usd").asc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
    )
    return s.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*SNAPSHOT_COLUMNS)


def daily_snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return latest_runs(read_table(spark, root, "daily_snapshots"))


def reconcile_with_facts(snapshots: DataFrame, facts: DataFrame, window_seconds: int = 1800) -> DataFrame:
    """Match each kept snapshot row to the same asset's fact quote nearest in
    time within ``window_seconds`` (ties: earlier time, then lower price).

    Range join as an equi-join on (asset, time bucket): a match of a snapshot
    in bucket b lies in bucket b - 1, b or b + 1.
    """
    width = window_seconds * 1_000_000
    snap = latest_runs(snapshots).where(is_positive("price_usd")).select(
        "snapshot_date", "coin_id", F.col("price_usd").alias("snapshot_price"),
        to_wall_time(parse_iso_instant("ingestion_timestamp")).alias("at"),
    )
    snap = snap.withColumn("_b", F.floor(F.unix_micros(F.col("at").cast("timestamp")) / width))
    quotes = qt.quotes(facts).select(
        "coin_id", "source_timestamp", "price_usd",
        F.floor(F.unix_micros(F.col("source_timestamp").cast("timestamp")) / width).alias("_b"),
    )
    probes = snap.select("snapshot_date", "coin_id", "at",
                         F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_b"))
    diff = (F.unix_micros(F.col("source_timestamp").cast("timestamp"))
            - F.unix_micros(F.col("at").cast("timestamp"))) / F.lit(1_000_000.0)
    cand = probes.join(quotes, ["coin_id", "_b"]).withColumn("d", diff).where(F.abs("d") <= window_seconds)
    best = cand.groupBy("snapshot_date", "coin_id").agg(
        F.min(F.struct(F.abs("d").alias("ad"), "source_timestamp", "price_usd", "d")).alias("m")
    )
    out = snap.join(best, ["snapshot_date", "coin_id"], "left")
    return out.select(
        "snapshot_date", "coin_id", "snapshot_price",
        F.col("m.price_usd").alias("fact_price"),
        F.col("m.d").alias("seconds_apart"),
        (F.col("snapshot_price") / F.col("m.price_usd") - 1).alias("diff_ratio"),
    )


def snapshot_fact_reconcile(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reconcile_with_facts(read_table(spark, root, "daily_snapshots"), read_table(spark, root, "market_facts"))


# -- CSV writer ------------------------------------------------------------------

def write_daily_csv(rows: DataFrame, folder: str, extra_partitions: list[str] | None = None) -> None:
    """Write snapshot rows as headed CSV, one folder per UTC day (``day=...``),
    replacing only the day folders present in ``rows``. Each day folder gets
    one file. Empty input writes nothing."""
    parts = [*(extra_partitions or []), "day"]
    out = rows.withColumn("day", F.col("snapshot_date"))
    out = out.repartition(*parts).sortWithinPartitions(*parts, *(["_order"] if "_order" in rows.columns else []))
    if "_order" in out.columns:
        out = out.drop("_order")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(*parts)
        .csv(folder)
    )


def read_daily_csv(spark: SparkSession, folder: str, extra_partitions: list[str] | None = None) -> DataFrame:
    """Read the CSV folders back with the fixed eight-column schema."""
    extra = extra_partitions or []
    schema = T.StructType(
        [*SNAPSHOT_SCHEMA.fields, *[T.StructField(p, T.StringType()) for p in extra], T.StructField("day", T.StringType())]
    )
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(folder)
    return df.select(*extra, *SNAPSHOT_COLUMNS)


def daily_csv_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every snapshot row as daily CSV and return what reads back."""
    use_utc(spark)
    folder = folder or f"{work_dir(spark, 'daily_csv_snapshot', stable_run(root))}/snapshots"
    write_daily_csv(read_table(spark, root, "daily_snapshots").select(*SNAPSHOT_COLUMNS), folder)
    return read_daily_csv(spark, folder)


# -- snapshot extractor ------------------------------------------------------------

REQUIRED_KEYS = ["id", "symbol", "current_price", "market_cap", "total_volume"]


def _number(key: str):
    """A field as double: JSON numbers and numeric text convert, anything else is NULL."""
    return F.element_at("f", F.lit(key)).try_cast("double")


def snapshot_records(log: DataFrame, source: str = SNAPSHOT_SOURCE) -> DataFrame:
    """Flat snapshot records of main-lane successful polls; runs with an element
    lacking a required key, and empty runs, yield nothing."""
    p = pl.array_polls(log, ["collector", "lane", "poll_ts", "elements"]).where(F.col("lane") == "main")
    e = pl.array_elements(p, ["poll_id", "collector", "poll_ts"]).withColumn(
        "f", jb.element_fields("element")
    )
    has_keys = F.coalesce(
        F.forall(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), lambda k: F.map_contains_key(F.col("f"), k)),
        F.lit(False),
    )
    e = e.withColumn("complete", has_keys)
    broken = e.groupBy("poll_id").agg(F.bool_and("complete").alias("run_ok"))
    rec = e.join(broken.where("run_ok"), "poll_id", "left_semi").select(
        "collector", "poll_id", "poll_ts", "element_index",
        F.element_at("f", F.lit("id")).alias("coin_id"),
        F.element_at("f", F.lit("symbol")).alias("symbol"),
        _number("current_price").alias("price_usd"),
        _number("market_cap").alias("market_cap_usd"),
        _number("total_volume").alias("volume_24h_usd"),
        F.to_date("poll_ts").alias("snapshot_date"),
        iso_micros_text("poll_ts").alias("ingestion_timestamp"),
        F.lit(source).alias("source"),
    )
    return rec


def latest_run_per_day(records: DataFrame) -> DataFrame:
    """Records of each collector-day's latest run (greatest poll time)."""
    last = records.groupBy("collector", "snapshot_date").agg(
        F.max_by("poll_id", "poll_ts").alias("poll_id")
    )
    return records.join(last, ["collector", "snapshot_date", "poll_id"], "left_semi")


def snapshot_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Main-lane poll responses to daily CSV snapshots per collector and UTC day,
    keeping each day's latest run; returns the rows read back."""
    use_utc(spark)
    folder = folder or f"{work_dir(spark, 'snapshot_job', stable_run(root))}/snapshots"
    rec = latest_run_per_day(snapshot_records(read_table(spark, root, "poll_log")))
    rows = rec.select("collector", *SNAPSHOT_COLUMNS, F.col("element_index").alias("_order"))
    write_daily_csv(rows, folder, ["collector"])
    return read_daily_csv(spark, folder, ["collector"])
