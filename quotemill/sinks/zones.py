"""Writers and readers for the raw and processed zones.

Raw zone: one object per landed poll, ``<raw_root>/day=<UTC day>/<poll_id>.json``,
holding the response body on one line. Spark's file writers cannot name an
output file after a row, so the objects are written from the executors with
pyarrow's filesystem layer (local disk, HDFS or an object store, whatever the
URI names), each to a temporary name and then renamed, so a retried task
rewrites the same object with the same content.

A manifest (``<raw_root>/_landed_polls``, Parquet) records what landed: poll id,
day, object location and the body itself. Its files aren't split by day, so their
number follows the size of the bodies, not the length of the history. A run lands only polls
missing from the manifest and appends its rows in the same pass that writes the
objects, so a rerun never lands a poll twice and a run that died half-way is
completed by the next one. Because it holds the bodies, the manifest doubles as
a columnar landing log: full-refresh staging reads it (large Parquet files)
instead of opening every small object, while the objects stay the raw zone of
record for crawlers and other readers, which find them through the manifest.

Processed zone: Parquet, replaced as a whole by a full refresh or appended to
by an incremental run.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotemill.session import filesystem_for, located, ship_code

MANIFEST = "_landed_polls"
#: Manifest of the polls that a stream landed. A stream's sink keeps a log of its
#: files, and readers of such a folder see no others, so it has its own.
STREAM_MANIFEST = "_landed_polls_stream"
MANIFEST_SCHEMA = "poll_id string, location string, day string, body string"
#: Objects whose text a task holds at a time.
OBJECTS_AT_ONCE = 500


def one_line(body) -> F.Column:
    """A JSON value on one line. JSON strings cannot hold raw line breaks, so
    the breaks between tokens can be replaced by blanks without changing the
    value. Most bodies have none and are passed on as they are."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(b.contains("\n") | b.contains("\r"), F.regexp_replace(b, r"[\r\n]+", " ")).otherwise(b)


def object_name(poll_id: str) -> str:
    """File name of a poll's object: the poll id, form-encoded, plus '.json'."""
    return urllib.parse.quote_plus(poll_id, safe="*") + ".json"


def object_key(poll_id: str, day: str) -> F.Column:
    """Where the object of column ``poll_id`` lies below the raw zone: the folder of
    its ``day`` and the name that ``object_name`` gives it."""
    name = F.replace(F.url_encode(poll_id), F.lit("%7E"), F.lit("~"))
    return F.concat(F.lit("day="), F.col(day).cast("string"), F.lit("/"), name, F.lit(".json"))


def landed_manifest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Polls recorded as landed in ``raw_root``, by batch jobs or streams (empty
    when nothing landed). A poll that both landed is listed once."""
    batch = read_or_none(spark, f"{raw_root}/{MANIFEST}")
    stream = read_or_none(spark, f"{raw_root}/{STREAM_MANIFEST}")
    if batch is None and stream is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    if batch is None or stream is None:
        return stream if batch is None else batch
    return batch.unionByName(not_among(stream, batch))


def not_among(polls: DataFrame, done: DataFrame) -> DataFrame:
    """``polls`` whose id isn't in ``done``. Poll ids take so little room in Parquet that
    Spark would take a long list of them for a small one and send it through the driver
    to every executor, so the join is asked to shuffle."""
    return polls.join(done.select("poll_id").hint("merge"), "poll_id", "left_anti")


def changed_days(spark: SparkSession, raw_root: str, noted: DataFrame | None) -> list[Row]:
    """Days whose number of landed polls isn't among the ``(day, polls)`` rows of
    ``noted``: at most one row per calendar day. The raw zone only grows, so an
    equal count means that nothing was added."""
    landed = landed_manifest(spark, raw_root).groupBy(F.col("day").cast("date").alias("day"))
    counts = landed.agg(F.count("*").alias("polls"))
    return (counts if noted is None else counts.join(noted, ["day", "polls"], "left_anti")).collect()


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files in ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_objects(spark: SparkSession, raw_root: str):
    """A ``mapInPandas`` function writing each ``(poll_id, day, body)`` row as
    its object and returning the manifest rows."""
    raw_root = located(spark, raw_root)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_for(raw_root)
        made: set[str] = set()
        for pdf in batches:
            locations = []
            for pid, day, body in zip(pdf["poll_id"], pdf["day"], pdf["body"]):
                folder = f"{base}/day={day}"
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                final = f"{folder}/{object_name(pid)}"
                tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(body.encode("utf-8"))
                filesystem.move(tmp, final)
                locations.append(f"{raw_root}/day={day}/{object_name(pid)}")
            yield pd.DataFrame(
                {"poll_id": pdf["poll_id"], "location": locations, "day": pdf["day"], "body": pdf["body"]}
            )

    return run


def land_bodies(bodies: DataFrame, raw_root: str) -> DataFrame:
    """Land ``(poll_id, day, body)`` rows, one object per poll, below
    ``raw_root``. The caller leaves out the polls that are in the manifest, best
    before it reads their bodies. Returns the whole manifest."""
    spark = bodies.sparkSession
    ship_code(spark)
    new = bodies.select(
        "poll_id", F.col("day").cast("string").alias("day"), one_line("body").alias("body")
    )
    landed = new.mapInPandas(write_objects(spark, raw_root), MANIFEST_SCHEMA)
    landed.write.mode("append").parquet(f"{raw_root}/{MANIFEST}")
    return landed_manifest(spark, raw_root).select("poll_id", "location")


def read_landing_log(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed bodies as ``(poll_id, body)`` from the manifest (one row per
    landed poll), the columnar twin of ``read_raw_zone``."""
    return landed_manifest(spark, raw_root).select("poll_id", "body")


def open_objects(raw_root: str):
    """A ``mapInPandas`` function opening the object of each ``(poll_id, day)`` row
    and returning its text as ``body``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_for(raw_root)
        for pdf in batches:
            for start in range(0, len(pdf), OBJECTS_AT_ONCE):
                part, bodies = pdf.iloc[start:start + OBJECTS_AT_ONCE], []
                for pid, day in zip(part["poll_id"], part["day"]):
                    with filesystem.open_input_stream(f"{base}/day={day}/{object_name(pid)}") as f:
                        bodies.append(f.read().decode("utf-8"))
                yield part.assign(body=bodies)

    return run


def landed_objects(polls: DataFrame, raw_root: str) -> DataFrame:
    """The objects of ``polls``, rows of the manifest, as ``(poll_id, day, body)``.

    The executors open them. A file source would list every object on the driver."""
    spark = polls.sparkSession
    ship_code(spark)
    opened = open_objects(located(spark, raw_root))
    return polls.select("poll_id", "day").mapInPandas(opened, "poll_id string, day string, body string")


def read_raw_zone(spark: SparkSession, raw_root: str, days: list[str] | None = None) -> DataFrame:
    """Bodies of the landed objects as ``(poll_id, body)``, of all days or of ``days``
    (``yyyy-mm-dd``), one row per object."""
    landed = landed_manifest(spark, raw_root)
    if days is not None:
        landed = landed.where(F.col("day").isin(days))
    return landed_objects(landed, raw_root).select("poll_id", "body")


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole processed zone."""
    df.write.mode("overwrite").parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
