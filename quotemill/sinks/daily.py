"""A fact table by UTC day whose days are replaced one at a time.

The catalog holds the folder of every day. New rows of a day are written to a folder
of their own, and only when they are complete does the catalog point to it. Readers
see the old rows until then, and a load that dies leaves them in place. Folders that
no day points to any more stay for readers that started earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.schemas import FACT_COLUMNS, FACT_DDL, FACT_DEFINITION
from quotemill.sinks.facts import to_fact_rows

DAY = "day"


def create_daily_table(facts: DataFrame, name: str, location: str) -> None:
    """Create the table ``name`` below ``location`` and fill it with ``facts``. Rows
    without a source time have no day."""
    spark = facts.sparkSession
    spark.sql(f"CREATE TABLE {name} ({FACT_DDL}, {DAY} DATE) USING parquet PARTITIONED BY ({DAY}) LOCATION '{location}'")
    rows = to_fact_rows(facts).withColumn(DAY, F.to_date("source_timestamp"))
    rows.hint("rebalance", DAY).write.insertInto(name)


def fitting(rows: DataFrame) -> DataFrame:
    """``rows`` as they are, but computing them fails on text that is too long for the table."""
    columns = []
    for name, kind in FACT_DEFINITION:
        column = F.col(name)
        if kind.startswith("varchar"):
            most = int(kind[8:-1])
            problem = F.concat(F.lit(f"{name} has "), F.length(name).cast("string"), F.lit(f" characters, {most} at most fit"))
            column = F.when(F.length(name) > most, F.raise_error(problem).cast("string")).otherwise(column)
        columns.append(column.alias(name))
    return rows.select(columns)


def days_in(spark: SparkSession, name: str) -> set[str]:
    return {row.partition.partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def replace_day(rows: DataFrame, name: str, day: dt.date, folder: str) -> None:
    """Make ``rows`` the only rows of ``day``. ``folder`` must be new."""
    fitting(rows.select(FACT_COLUMNS)).write.parquet(folder)
    point_to(rows.sparkSession, name, day, folder)


def point_to(spark: SparkSession, name: str, day: dt.date, folder: str | None) -> None:
    """Let the files in ``folder`` be all rows of ``day``; without a folder it has none."""
    part, known = f"PARTITION ({DAY}='{day}')", str(day) in days_in(spark, name)
    if folder is None:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
    elif known:
        spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{folder}'")
    else:
        spark.sql(f"ALTER TABLE {name} ADD {part} LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
