"""Staging: raw response elements to typed processed-zone rows.

Each step is a ``DataFrame -> DataFrame`` function so jobs chain them with
``DataFrame.transform`` and the whole chain compiles into one projection and
one filter (no shuffle). The steps, in order:

1. ``raw_records``      split bodies into records with the six raw fields
2. ``stage_rename``     raw names to warehouse names
3. ``cast_metrics``     measures to double (lenient)
4. ``parse_source_timestamp``  ISO text to an instant, NULL if unparseable
5. ``stamp_load_date``  one run time on every row
6. ``drop_null_key``    remove rows without an asset id
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import json_body as jb
from quotemill.functions.timestamps import parse_iso_instant, poll_stamp_instant
from quotemill.schemas import FACT_COLUMNS, RAW_FIELDS

RENAMES = [
    ("id", "coin_id"),
    ("symbol", "coin_symbol"),
    ("current_price", "price_usd"),
    ("market_cap", "market_cap_usd"),
    ("total_volume", "volume_24h_usd"),
    ("ingestion_timestamp", "source_timestamp"),
]


def resolve_run_ts(run_ts: dt.datetime | str | None = None) -> dt.datetime:
    """The run time as an aware UTC datetime; ``None`` means now (bound once)."""
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts.replace("Z", "+00:00"))
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc)


def record_units(kind: Column, elements: Column, body: Column) -> Column:
    """Records a JSON reader makes of one body: each array element, an object
    as one record, and an unparseable body as one empty record."""
    return (
        F.when(kind == jb.ARRAY, elements)
        .when(kind == jb.OBJECT, F.array(jb.keep_quoted(body)))
        .otherwise(F.array(F.lit(None).cast("string")))
    )


def raw_records(polls: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each poll's body, with the six raw fields.

    ``polls`` needs ``kind``, ``elements`` and ``body`` (see
    ``sources.polls.classify``). [] yields no row.
    """
    units = record_units(F.col("kind"), F.col("elements"), F.col("body"))
    exploded = polls.select(*keep, F.posexplode(units).alias("element_index", "element"))
    parsed = jb.parse_element(F.col("element"))
    fields = [
        (jb.scalar_id(F.col("element"), parsed[f]) if f == "id" else parsed[f]).alias(f) for f in RAW_FIELDS
    ]
    return exploded.select(*keep, "element_index", *fields)


def stage_rename(raw: DataFrame) -> DataFrame:
    """Map the raw fields to warehouse names; other columns pass through."""
    renames = dict(RENAMES)
    return raw.select(
        *[F.col(c).alias(renames[c]) if c in renames else F.col(c) for c in raw.columns]
    )


def cast_metrics(df: DataFrame) -> DataFrame:
    """Measures as double; text that is not a number becomes NULL."""
    return df.withColumns(
        {c: F.col(c).try_cast("double") for c in ("price_usd", "market_cap_usd", "volume_24h_usd")}
    )


def parse_source_timestamp(df: DataFrame) -> DataFrame:
    """ISO 8601 text (date or date-time, optional fraction and offset) to an
    instant in UTC; absent or unparseable text becomes NULL."""
    return df.withColumn("source_timestamp", parse_iso_instant(F.col("source_timestamp")))


def stamp_load_date(df: DataFrame, run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """The same ``load_date`` on every row of a run. A Column (such as
    ``current_timestamp()`` in a stream, the micro-batch time) is used as is."""
    if isinstance(run_ts, Column):
        return df.withColumn("load_date", run_ts.cast("timestamp"))
    return df.withColumn("load_date", F.lit(resolve_run_ts(run_ts)).cast("timestamp"))


def fill_source_time(raw: DataFrame) -> DataFrame:
    """An absent or NULL source time is taken from the poll time encoded in the
    poll id (to the second); unparseable text stays NULL."""
    ts = F.col("ingestion_timestamp")
    stamp = F.date_format(poll_stamp_instant("poll_id"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return raw.withColumn("ingestion_timestamp", F.when(ts.isNull(), stamp).otherwise(ts))


def drop_null_key(df: DataFrame) -> DataFrame:
    """Drop rows without an asset id; empty ids, NULL measures and duplicates stay."""
    return df.where(F.col("coin_id").isNotNull())


def stage(raw: DataFrame, run_ts=None, keep: list[str] | None = None) -> DataFrame:
    """The full staging chain over raw records; returns ``keep`` + fact columns."""
    keep = keep or []
    return (
        raw.transform(stage_rename)
        .transform(cast_metrics)
        .transform(parse_source_timestamp)
        .transform(stamp_load_date, run_ts)
        .transform(drop_null_key)
        .select(*keep, *FACT_COLUMNS)
    )
