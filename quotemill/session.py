"""Session settings and the shared work area.

Jobs that write (landing, staging, loading, streaming checkpoints) put their
output under the folder named by ``spark.checkpoint.dir``. On a cluster that
folder is shared storage, so a lost executor or a restarted driver finds the
same files. The library never invents a machine-local folder: when the setting
is missing it stops and says so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC (all day and hour buckets are UTC) and enable AQE."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    return value.rstrip("/")


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    run = run or uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/quotemill/{job}/{run}"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def full_location(location: str, default: str) -> str:
    """``location`` with the file system that Spark takes it from: a plain path
    lies on ``default`` (``fs.defaultFS``), not on the disk of whoever opens it."""
    if not location.startswith("/") or default.startswith("file:"):
        return location
    return default.rstrip("/") + location


def located(spark: SparkSession, location: str) -> str:
    """``location`` for writers outside Spark, on the session's own storage."""
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    return full_location(location, settings.get("fs.defaultFS", "file:///"))


def filesystem_for(location: str):
    """A pyarrow filesystem and path for a folder given as a plain path, a
    ``file:`` URI (with or without ``//``) or any other URI pyarrow knows
    (``hdfs://``, ``s3://``, ``gs://``, ...)."""
    from pyarrow import fs

    if "://" in location and not location.startswith("file://"):
        return fs.FileSystem.from_uri(location)
    path = location
    if path.startswith("file://"):
        path = path[len("file://"):]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return fs.LocalFileSystem(), path


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Pandas functions (``mapInPandas``, ``applyInPandas``, streaming state) run
    in Python workers that import this package. When it is not installed on
    the executors, it is zipped into the shared folder and added with
    ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import io
    import os
    import zipfile

    import quotemill

    pkg = os.path.dirname(quotemill.__file__)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = located(spark, f"{shared_dir(spark)}/quotemill/code/{app}/quotemill.zip")
    filesystem, path = filesystem_for(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
