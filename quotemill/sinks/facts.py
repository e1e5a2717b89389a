"""The fact table: definition, gated append or overwrite, JDBC delivery.

The table is a Spark catalog table over Parquet with the bounded text types
of its definition (``VARCHAR(255)`` id, ``VARCHAR(50)`` symbol), so Spark
rejects over-long values on write. The same rows can be delivered to a
relational database with ``write_jdbc``; Spark's JDBC writer commits per
partition, so a failed JDBC load is not atomic, exactly like a batched insert
loop.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.measures import nan_to_null
from quotemill.functions.timestamps import parse_iso_instant, to_wall_time
from quotemill.schemas import FACT_COLUMNS, FACT_DDL, MEASURES, TIME_COLUMNS

log = logging.getLogger(__name__)

STATUS_SCHEMA = "status string, exit_code int, rows_loaded bigint, failed_columns array<string>"


def create_fact_table(spark: SparkSession, name: str, location: str | None = None) -> bool:
    """Create the typed seven-column table unless it exists; False on error."""
    where = f" LOCATION '{location}'" if location else ""
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({FACT_DDL}) USING parquet{where}")
        return True
    except Exception:
        log.exception("table %s can't be created", name)
        return False


def coerce_time(df: DataFrame, name: str) -> F.Column:
    """A time column as UTC wall time, whatever its type: text is parsed (bad
    values become NULL), instants are shifted to UTC, zoneless values are taken
    as UTC already."""
    if name not in df.columns:
        return F.lit(None).cast("timestamp_ntz").alias(name)
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype == "string":
        return to_wall_time(parse_iso_instant(c)).alias(name)
    if dtype == "timestamp_ntz":
        return c.alias(name)
    return to_wall_time(c.cast("timestamp")).alias(name)


def to_fact_rows(df: DataFrame) -> DataFrame:
    """Rows as the fact table stores them: by name, NaN measures as NULL, times
    as UTC wall time, a missing time column as NULL."""
    cols = []
    for c in FACT_COLUMNS:
        if c in TIME_COLUMNS:
            cols.append(coerce_time(df, c))
        elif c in MEASURES:
            cols.append(nan_to_null(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def write_table(rows: DataFrame, name: str, mode: str = "append") -> None:
    """Append (or overwrite) ``rows`` into the catalog table ``name`` by column name.

    An overwrite writes the rows to a folder of their own and then points the table
    to it, so the old rows stay readable until the new ones are complete, whatever
    fails. The old folder stays for readers that started earlier.
    """
    spark = rows.sparkSession
    rows = rows.select(*spark.table(name).columns)
    if mode != "overwrite":
        rows.write.insertInto(name)
        return
    incoming = f"{name}_{uuid.uuid4().hex[:12]}"
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{place.rstrip('/')}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {incoming} LIKE {name} USING parquet LOCATION '{folder}'")
    try:
        rows.write.insertInto(incoming)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    finally:
        spark.sql(f"DROP TABLE {incoming}")


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batchsize: int = 1000,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> None:
    """Deliver rows to a JDBC table in batches of ``batchsize`` statements;
    ``num_partitions`` caps concurrent connections."""
    w = rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()


def status_row(spark: SparkSession, status: str, code: int, rows: int, failed: list[str]) -> DataFrame:
    return spark.createDataFrame([(status, code, rows, failed)], STATUS_SCHEMA)
