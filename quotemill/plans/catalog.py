"""Catalog: infer the raw zone's schema and register it as a queryable table.

Schema inference is Spark's own JSON inference, a distributed pass over the
landed files; only the resulting schema (a handful of fields) reaches the
driver. A crawl of the raw zone reads the objects that no crawl has read yet and
merges their schema with what earlier crawls found.

The raw zone holds one small object per poll, and a table over them would make
the driver list them all for every query. So a crawl also copies the bodies it
reads into a few large files, one body a line, and the external table is defined
over these. Registering it again, or dropping the definition, never
touches the landed files.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemill.plans.ingest import ingest, raw_root_for
from quotemill.session import read_table, shared_dir, use_utc
from quotemill.sinks.zones import landed_manifest, landed_objects, not_among, read_or_none

DATABASE = "crypto_db"
DATABASE_COMMENT = "Crypto market data landed from the quote provider"
TABLE_PREFIX = "raw_"
RAW_TABLE = "market_data"
# Zone folders are read recursively (one object per poll, in day folders) and
# only data objects are picked up; the table has no partition columns.
ZONE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
#: What each crawl of the raw zone read: a row per poll, and one with the schema.
CRAWLS = "_crawls"
#: The bodies of all crawled objects, one a line, in a folder per crawl.
BODIES = "_crawled_bodies"
BODY_OPTIONS = {"pathGlobFilter": "*.txt"}


def infer_schema(spark: SparkSession, raw_root: str | list[str], fmt: str = "json", **options: str) -> T.StructType:
    """Schema inferred from every file under ``raw_root`` (JSON, CSV or Parquet).

    Inference runs with case-sensitive names so that keys differing only in
    case (``id`` and ``ID``) are reported as the separate fields they are."""
    reader = spark.read.option("samplingRatio", "1.0").options(**ZONE_OPTIONS | options)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    before = spark.conf.get("spark.sql.caseSensitive", "false")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        return reader.format(fmt).load(raw_root).schema
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def open_nulls(kind: T.DataType, known: T.DataType | None) -> T.DataType:
    """``kind`` with the parts that ``known`` lacks, as they were always null,
    typed as void. Spark reports them as strings, which later values may not be."""
    if isinstance(kind, T.StructType):
        types = {f.name: f.dataType for f in known.fields} if isinstance(known, T.StructType) else {}
        return T.StructType([T.StructField(f.name, open_nulls(f.dataType, types.get(f.name))) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(open_nulls(kind.elementType, getattr(known, "elementType", None)))
    return T.NullType() if known is None else kind


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds values of both: numbers widen to double, objects unite
    their fields, and values that don't fit together become text."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        types = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            types[f.name] = merge_types(types.get(f.name, T.NullType()), f.dataType)
        return T.StructType([T.StructField(name, types[name]) for name in sorted(types)])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_types(a.elementType, b.elementType))
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    return T.StringType()


def close_nulls(kind: T.DataType) -> T.DataType:
    """Void parts as strings, since files can't be read with a void column."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, close_nulls(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(close_nulls(kind.elementType))
    return T.StringType() if isinstance(kind, T.NullType) else kind


def copy_bodies(polls: DataFrame, raw_root: str, crawl_number: int) -> str:
    """Write the bodies of ``polls`` as large files and return their folder. What a
    crawl of this number left there when it died is replaced."""
    folder = f"{raw_root}/{BODIES}/crawl={crawl_number}"
    bodies = landed_objects(polls, raw_root).hint("rebalance", "poll_id").select("body")
    bodies.write.mode("overwrite").text(folder)
    return folder


def crawl(spark: SparkSession, raw_root: str) -> T.StructType:
    """The raw zone's schema. Only objects landed since the last crawl are read;
    their schema is noted beside the zone, and all noted ones are merged."""
    place = f"{raw_root}/{CRAWLS}"
    noted, polls, crawls = read_or_none(spark, place), landed_manifest(spark, raw_root), {}
    if noted is not None:
        polls = not_among(polls, noted)
        crawls = {row["schema"]: row["count"] for row in noted.where("schema IS NOT NULL").groupBy("schema").count().collect()}
    if not polls.isEmpty():
        folder = copy_bodies(polls, raw_root, sum(crawls.values()))
        known = infer_schema(spark, folder, dropFieldIfAllNull="true", **BODY_OPTIONS)
        found = open_nulls(infer_schema(spark, folder, **BODY_OPTIONS), known).json()
        note = spark.createDataFrame([(None, found)], "poll_id string, schema string")
        note.unionByName(polls.select("poll_id"), allowMissingColumns=True).write.mode("append").parquet(place)
        crawls[found] = 1
    schemas = [T.StructType.fromJson(json.loads(schema)) for schema in crawls]
    return close_nulls(reduce(merge_types, schemas, T.StructType([])))


def case_safe(schema: T.StructType) -> T.StructType:
    """One field per case-folded name (keys such as ``id`` and ``ID`` clash when
    the session resolves names case-insensitively); the lower-case spelling
    wins, otherwise the first."""
    chosen: dict[str, T.StructField] = {}
    for f in schema.fields:
        key = f.name.lower()
        if key not in chosen or (f.name == key and chosen[key].name != key):
            chosen[key] = f
    return T.StructType([chosen[f.name.lower()] for f in schema.fields if chosen[f.name.lower()] is f])


def schema_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A schema as rows (table, column, type)."""
    rows = [(table, f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "table string, column string, type string")


def ensure_database(spark: SparkSession, name: str = DATABASE, comment: str = DATABASE_COMMENT) -> None:
    """Create the database with its description, only if absent, in shared storage."""
    location = f"{shared_dir(spark)}/quotemill/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} COMMENT '{comment}' LOCATION '{location}'")


def register_zone(
    spark: SparkSession, database: str, table: str, path: str, fmt: str = "json", schema: T.StructType | None = None,
    **options: str,
) -> str:
    """Register an external table over ``path`` with the given schema, or else that of
    the files that are there now. Run again, it changes the table only if its place
    or schema did."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    schema = schema or infer_schema(spark, path, fmt, **options)
    if spark.conf.get("spark.sql.caseSensitive", "false") != "true":
        schema = case_safe(schema)
    if spark.catalog.tableExists(name):
        loc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
        current = loc[0]["data_type"].rstrip("/") if loc else ""
        same_place = current.replace("file:", "") == path.replace("file:", "").rstrip("/")
        if same_place and spark.table(name).schema.simpleString() == schema.simpleString():
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **ZONE_OPTIONS | options)
    return name


def register_raw_zone(spark: SparkSession, raw_root: str) -> str:
    """Crawl the raw zone and register it as ``crypto_db.raw_market_data``."""
    schema = crawl(spark, raw_root)
    return register_zone(spark, DATABASE, f"{TABLE_PREFIX}{RAW_TABLE}", f"{raw_root}/{BODIES}", schema=schema, **BODY_OPTIONS)


def crawl_schema(spark: SparkSession, root: str) -> DataFrame:
    """Land the poll log, infer the raw zone's schema, return it as rows."""
    use_utc(spark)
    raw_root = raw_root_for(spark, root)
    ingest(read_table(spark, root, "poll_log"), raw_root)
    return schema_rows(spark, f"{TABLE_PREFIX}{RAW_TABLE}", crawl(spark, raw_root))


def catalog_crawl_register(spark: SparkSession, root: str) -> DataFrame:
    """Register the landed raw zone as ``crypto_db.raw_market_data`` and report
    the rows a full scan of it returns."""
    use_utc(spark)
    raw_root = raw_root_for(spark, root)
    ingest(read_table(spark, root, "poll_log"), raw_root)
    name = register_raw_zone(spark, raw_root)
    return spark.table(name).groupBy().count().select(
        F.lit(DATABASE).alias("database"),
        F.lit(f"{TABLE_PREFIX}{RAW_TABLE}").alias("table_name"),
        F.col("count").alias("row_count"),
    )
