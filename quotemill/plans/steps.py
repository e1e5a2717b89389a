"""Single pipeline steps, each runnable on its own over the given tables.

The jobs in ``staging``, ``ingest``, ``loading`` and ``pipeline`` chain these
steps; exposing them one by one lets a data team rerun or inspect any step,
for example to see what the rename alone produces, or to check a sink's
behaviour on rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions import json_body as jb
from quotemill.functions.timestamps import iso_micros_text
from quotemill.operators import stage as st
from quotemill.plans.catalog import DATABASE, TABLE_PREFIX, register_raw_zone
from quotemill.plans.ingest import ingest, raw_root_for
from quotemill.plans.pipeline import raw_to_fact_refresh
from quotemill.plans.snapshots import snapshot_records
from quotemill.plans.staging import landable_records, stage_polls
from quotemill.schemas import FACT_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_SOURCE
from quotemill.session import read_table, use_utc, work_dir
from quotemill.sinks.facts import create_fact_table as define_fact_table
from quotemill.sinks.facts import coerce_time, to_fact_rows, write_table
from quotemill.sinks.zones import object_key, overwrite_parquet, read_raw_zone
from quotemill.sources import polls as pl


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "poll_log")


# -- sources and sinks ---------------------------------------------------------

def fact_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """All columns of the fact table, by name."""
    use_utc(spark)
    return read_table(spark, root, "market_facts").select(*FACT_COLUMNS)


def raw_json_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every storable response as its own raw object and read the raw zone
    back as (poll_id, body)."""
    log = _log(spark, root)
    raw_root = raw_root_for(spark, root)
    ingest(log, raw_root)
    return read_raw_zone(spark, raw_root)


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace the processed zone twice with the same staged rows; what reads
    back is one copy, not two."""
    folder = f"{work_dir(spark, 'parquet_overwrite')}/processed"
    staged = stage_polls(_log(spark, root), run_ts="2024-06-01T00:00:00Z")
    overwrite_parquet(staged, folder)
    overwrite_parquet(staged, folder)
    return spark.read.parquet(folder)


def batched_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the processed zone to a fresh fact table twice, by column name;
    the table then holds every row twice."""
    use_utc(spark)
    run = uuid.uuid4().hex[:12]
    name = f"default.batched_append_{run}"
    define_fact_table(spark, name, f"{work_dir(spark, 'batched_append', run)}/facts")
    rows = to_fact_rows(read_table(spark, root, "staged_quotes"))
    write_table(rows, name, "append")
    write_table(rows, name, "append")
    return spark.table(name)


def catalog_register(spark: SparkSession, root: str) -> DataFrame:
    """Create the catalog database (once) and register the raw zone in it under
    the table prefix; list the database's tables with their locations."""
    log = _log(spark, root)
    raw_root = raw_root_for(spark, root)
    ingest(log, raw_root)
    name = register_raw_zone(spark, raw_root)
    register_raw_zone(spark, raw_root)
    return spark.sql(f"SHOW TABLES IN {DATABASE}").where(F.col("tableName").startswith(TABLE_PREFIX)).select(
        F.col("namespace").alias("database"), F.col("tableName").alias("table_name")
    ).where(F.concat_ws(".", "database", "table_name") == name)


def create_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the typed fact table unless it exists (twice: the second is a
    no-op), fill it with the given fact rows and return it."""
    use_utc(spark)
    run = uuid.uuid4().hex[:12]
    name = f"default.fact_market_data_{run}"
    location = f"{work_dir(spark, 'create_fact_table', run)}/facts"
    define_fact_table(spark, name, location)
    define_fact_table(spark, name, location)
    write_table(to_fact_rows(read_table(spark, root, "market_facts")), name, "append")
    return spark.table(name)


def market_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """The documented flow from API responses to the queryable fact table."""
    return raw_to_fact_refresh(spark, root)


# -- staging steps ---------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return landable_records(_log(spark, root), ["poll_id"])


def stage_rename(spark: SparkSession, root: str) -> DataFrame:
    """Raw fields under warehouse names, before any typing."""
    return st.stage_rename(_raw(spark, root))


def cast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return st.cast_metrics(st.stage_rename(_raw(spark, root)))


def parse_source_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return st.parse_source_timestamp(st.stage_rename(_raw(spark, root)))


def stamp_load_date(spark: SparkSession, root: str, run_ts="2024-06-01T00:00:00Z") -> DataFrame:
    return st.stamp_load_date(st.stage_rename(_raw(spark, root)), run_ts)


def drop_null_key(spark: SparkSession, root: str) -> DataFrame:
    return st.drop_null_key(st.stage_rename(_raw(spark, root)))


# -- snapshot steps ---------------------------------------------------------------

def snapshot_project(spark: SparkSession, root: str) -> DataFrame:
    """Flat snapshot records (five fields picked, four renamed, stamped) of every
    complete main-lane run, before the per-day selection."""
    return snapshot_records(_log(spark, root)).select("collector", "poll_id", "element_index", *SNAPSHOT_COLUMNS)


def stamp_snapshot(spark: SparkSession, root: str, source: str = SNAPSHOT_SOURCE) -> DataFrame:
    """Per successful poll: the UTC day, the instant as ISO text and the source tag."""
    p = pl.array_polls(_log(spark, root), ["poll_ts", "elements"])
    return p.select(
        "poll_id",
        F.to_date("poll_ts").alias("snapshot_date"),
        iso_micros_text("poll_ts").alias("ingestion_timestamp"),
        F.lit(source).alias("source"),
    )


def batch_names(spark: SparkSession, root: str) -> DataFrame:
    """Where the output of each storable response goes: its object below the raw
    zone, and the folder of its day among the daily CSV snapshots."""
    polls = pl.landable_polls(_log(spark, root), ["poll_ts"]).withColumn("day", F.to_date("poll_ts"))
    day_folder = F.concat(F.lit("day="), F.col("day").cast("string"))
    return polls.select("poll_id", object_key("poll_id", "day").alias("object_key"), day_folder.alias("csv_folder"))


def payload_json(spark: SparkSession, root: str) -> DataFrame:
    """Decode each successful body into records with the raw schema and encode
    them again as a one-line JSON array (nulls written), in the same pass."""
    p = pl.array_polls(_log(spark, root), ["elements"])
    records = F.transform("elements", jb.parse_element)
    text = F.to_json(records, {"ignoreNullFields": "false"})
    measures = "current_price|market_cap|total_volume"
    return p.select(
        "poll_id",
        F.size("elements").alias("elements"),
        # Spark quotes numbers that are not finite.
        F.regexp_replace(text, rf'(?<!\\)"({measures})":"(NaN|-?Infinity)"', '"$1":$2').alias("json"),
    )


# -- loading steps ---------------------------------------------------------------

def coerce_timestamps_utc(spark: SparkSession, root: str) -> DataFrame:
    """Processed-zone times as UTC wall time (text parsed, instants shifted)."""
    s = read_table(spark, root, "staged_quotes")
    use_utc(spark)
    return s.select(*[c for c in s.columns if c not in ("source_timestamp", "load_date")],
                    coerce_time(s, "source_timestamp"), coerce_time(s, "load_date"))


def missing_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Processed-zone rows as the fact table stores them (NaN measures as NULL)."""
    use_utc(spark)
    return to_fact_rows(read_table(spark, root, "staged_quotes"))


def empty_guard(spark: SparkSession, root: str) -> DataFrame:
    """Whether the processed zone has any row (empty input is success with
    nothing to do)."""
    use_utc(spark)
    rows = read_table(spark, root, "staged_quotes").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select("rows", (F.col("rows") == 0).alias("empty"))


def load_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of rows a load of the processed zone reports."""
    use_utc(spark)
    s = read_table(spark, root, "staged_quotes")
    return s.agg(F.count(F.lit(1)).alias("rows_loaded"))
