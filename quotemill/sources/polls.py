"""Readers over the poll log: one row per poll attempt with its response.

The log may hold the same attempt more than once (identical copies). Every
reader here keeps one row per ``poll_id``. The body is classified (array,
object, invalid, missing) *before* the de-duplication, so the shuffle that
removes copies carries only the columns a query needs; ``dropDuplicates``
plans as a hash aggregate with a map-side partial step, so a poll repeated
many times collapses before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import json_body as jb

def classify(poll_log: DataFrame) -> DataFrame:
    """Add ``elements`` (array elements as text, parsed once), ``kind`` (body
    shape) and ``ok`` (status 200 with a JSON array)."""
    body = F.col("body")
    kind = (
        F.when(body.isNull(), F.lit(jb.MISSING))
        .when(F.col("elements").isNotNull(), F.lit(jb.ARRAY))
        .when(jb.body_object(body).isNotNull(), F.lit(jb.OBJECT))
        .otherwise(F.lit(jb.INVALID))
    )
    return (
        poll_log.withColumn("elements", jb.body_elements(body))
        .withColumn("kind", kind)
        .withColumn("ok", (F.col("http_status") == 200) & (F.col("kind") == jb.ARRAY))
    )


def distinct_polls(poll_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per poll_id, optionally narrowed to ``columns`` first."""
    df = poll_log if columns is None else poll_log.select(*columns)
    return df.dropDuplicates(["poll_id"])


def classified_polls(poll_log: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct polls with ``kind`` and ``ok``, keeping only ``columns``."""
    keep = list(dict.fromkeys(["poll_id", *columns, "kind", "ok"]))
    return distinct_polls(classify(poll_log).select(*keep))


def landable_polls(poll_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Polls whose response is stored: status 200 and the body is one JSON value
    (an array or an object; pretty-printed and NaN allowed)."""
    columns = columns or ["collector", "lane", "poll_ts", "vs_currency", "body"]
    polls = classified_polls(poll_log.where("http_status = 200"), list(dict.fromkeys([*columns, "http_status", "body"])))
    return polls.where(F.col("kind").isin(jb.ARRAY, jb.OBJECT))


def array_polls(poll_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Successful polls: status 200 with a body that is a JSON array ([] included)."""
    columns = columns or ["collector", "lane", "poll_ts", "elements"]
    polls = classified_polls(poll_log.where("http_status = 200"), list(dict.fromkeys([*columns, "http_status"])))
    return polls.where(F.col("ok"))


def array_elements(polls: DataFrame, keep: list[str]) -> DataFrame:
    """Explode ``elements`` of ``polls`` into (keep..., element_index, element)."""
    return polls.select(
        *keep,
        F.posexplode("elements").alias("element_index", "element"),
    )
