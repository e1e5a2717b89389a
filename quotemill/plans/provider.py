"""What the provider sends: a typed history of every field, and format changes.

Bodies are parsed into ``variant`` values, which keep each value's JSON type: a
quoted number stays text, and the bare ``NaN`` token is a number. A key that is
repeated in an object counts once, with its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions import json_body as jb
from quotemill.functions.timestamps import parse_iso_instant
from quotemill.plans.ingest import ingest, raw_root_for
from quotemill.plans.snapshots import stable_run
from quotemill.session import read_table, use_utc, work_dir
from quotemill.sinks.zones import changed_days, landed_manifest, read_or_none
from quotemill.sources import polls as pl

ROI_FIELDS = {"times": "double", "currency": "string", "percentage": "double"}
#: The provider's fields and their types in the history.
FIELDS = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "current_price": "double",
    "market_cap": "double",
    "market_cap_rank": "bigint",
    "total_volume": "double",
    "high_24h": "double",
    "low_24h": "double",
    "price_change_percentage_24h": "double",
    "circulating_supply": "double",
    "last_updated": "timestamp",
    "ingestion_timestamp": "timestamp",
    "roi": "struct<" + ",".join(f"{name}:{kind}" for name, kind in ROI_FIELDS.items()) + ">",
}
HISTORY_SCHEMA = ", ".join(
    ["poll_id string", "collector string", "poll_ts timestamp", "day date", "element_index int"]
    + [f"{name} {kind}" for name, kind in FIELDS.items()]
    + ["unknown_keys array<string>"]
)
HISTORY_COLUMNS = ["poll_id", "collector", "poll_ts", "day", "element_index", *FIELDS, "unknown_keys"]


def accept_repeated_keys(spark: SparkSession) -> None:
    """Without this setting, one repeated key makes a whole body unreadable."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_type(value: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def object_fields(value: Column) -> Column:
    """The fields of a JSON object by name; NULL for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def typed(value: Column, kind: str) -> Column:
    """The value as a history column's type, or NULL when its JSON type doesn't fit."""
    if kind == "string":
        return F.when(json_type(value).isin("string", "number"), F.try_variant_get(value, "$", "string"))
    if kind == "double":
        return F.when(json_type(value) == "number", F.try_variant_get(value, "$", "double"))
    if kind == "bigint":
        return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    if kind == "timestamp":
        return parse_iso_instant(typed(value, "string"))
    fields = object_fields(value)
    return F.when(
        fields.isNotNull(),
        F.struct(*[typed(fields[name], inner).alias(name) for name, inner in ROI_FIELDS.items()]),
    )


def typed_history(bodies: DataFrame) -> DataFrame:
    """One row per JSON object in ``bodies`` (poll_id, collector, poll_ts, body):
    each object of an array, or a body that is one object."""
    value = jb.parse_json(F.concat(F.lit('{"value":'), F.col("body"), F.lit("}")), "struct<value:variant>")["value"]
    elements = F.coalesce(F.try_variant_get("value", "$", "array<variant>"), F.array("value"))
    keep = ["poll_id", "collector", "poll_ts"]
    objects = (
        bodies.select(*keep, value.alias("value"))
        .select(*keep, F.posexplode(elements).alias("element_index", "element"))
        .select(*keep, "element_index", object_fields(F.col("element")).alias("fields"))
        .where(F.col("fields").isNotNull())
    )
    fields = F.col("fields")
    unknown = F.array_except(F.map_keys(fields), F.array(*[F.lit(name) for name in FIELDS]))
    return objects.select(
        *keep,
        F.to_date("poll_ts").alias("day"),
        "element_index",
        *[typed(fields[name], kind).alias(name) for name, kind in FIELDS.items()],
        F.array_sort(unknown).alias("unknown_keys"),
    )


def compact(log: DataFrame, raw_root: str, out: str) -> DataFrame:
    """Bring the typed history in ``out`` up to date with the raw zone and return it.

    Days whose number of landed polls has changed are written anew, each as a
    few large files; other days aren't read. The counts are noted after the
    history is written, so a run that dies in between is simply repeated.
    """
    spark = log.sparkSession
    accept_repeated_keys(spark)
    noted = read_or_none(spark, f"{out}/compacted")
    days = changed_days(spark, raw_root, noted)
    if days or noted is None:
        names = [row["day"] for row in days]
        polls = pl.distinct_polls(log, ["poll_id", "collector", "poll_ts"]).where(F.to_date("poll_ts").isin(names))
        landed = landed_manifest(spark, raw_root).where(F.col("day").isin([str(day) for day in names]))
        bodies = landed.select("poll_id", "body").join(polls, "poll_id")
        (
            typed_history(bodies)
            .hint("rebalance", "day")
            .sortWithinPartitions("day", "id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{out}/history")
        )
        spark.createDataFrame(days, "day date, polls bigint").coalesce(1).write.mode("append").parquet(f"{out}/compacted")
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/history").select(*HISTORY_COLUMNS)


def provider_history(spark: SparkSession, root: str) -> DataFrame:
    """Land the poll log, then compact the raw zone into a typed history by day,
    so that analysts need not parse JSON."""
    use_utc(spark)
    log = read_table(spark, root, "poll_log")
    raw_root = raw_root_for(spark, root)
    ingest(log, raw_root)
    return compact(log, raw_root, f"{work_dir(spark, 'pipeline', stable_run(root))}/provider_history")


def field_types(log: DataFrame) -> DataFrame:
    """How often each collector received each field with each JSON type, and when
    first and last. ``absent`` counts elements without a field that other
    elements of the collector have.

    Elements are first counted by format (their fields with types). A provider
    uses few formats, so only the first count touches every element.
    """
    accept_repeated_keys(log.sparkSession)
    objects = F.filter("elements", lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    formats = F.transform(
        objects,
        lambda v: F.array_sort(
            F.transform(
                F.map_entries(object_fields(v)),
                lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")),
            )
        ),
    )
    polls = (
        log.where("http_status = 200")
        .select("poll_id", "collector", "poll_ts", jb.whole_value("body", "]", "array<variant>").alias("elements"))
        .select("poll_id", "collector", "poll_ts", formats.alias("formats"))
        .dropDuplicates(["poll_id"])
    )
    counted = (
        polls.select("collector", "poll_ts", F.explode("formats").alias("format"))
        .groupBy("collector", "format")
        .agg(F.count("*").alias("elements"), F.min("poll_ts").alias("first_poll"), F.max("poll_ts").alias("last_poll"))
    )
    known = F.array_distinct(F.flatten(F.collect_set("format.field").over(Window.partitionBy("collector"))))
    missing = F.transform(
        F.array_except("known", "format.field"),
        lambda f: F.struct(f.alias("field"), F.lit("absent").alias("json_type")),
    )
    return (
        counted.withColumn("known", known)
        .withColumn("entry", F.explode(F.concat("format", missing)))
        .groupBy("collector", "entry.field", "entry.json_type")
        .agg(
            F.sum("elements").alias("elements"),
            F.min("first_poll").alias("first_poll"),
            F.max("last_poll").alias("last_poll"),
        )
    )


def field_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Trace how the provider's response format changes, per collector."""
    use_utc(spark)
    return field_types(read_table(spark, root, "poll_log"))
