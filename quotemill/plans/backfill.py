"""Backfill of the fact table, one UTC day at a time.

Every day is a load of its own: it is checked, written and switched over alone, so a
bad day keeps its old rows and the days around it still load. Running a backfill
again replaces what it loaded before.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.functions.measures import is_number
from quotemill.schemas import MEASURES
from quotemill.session import work_dir
from quotemill.sinks.daily import DAY, replace_day
from quotemill.sinks.facts import to_fact_rows

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "day date, status string, old_rows bigint, staged_rows bigint, rows_after bigint, failed_columns array<string>, error string"
)


def rows_by_day(table: DataFrame) -> dict:
    return {row[DAY]: row["count"] for row in table.groupBy(DAY).count().collect()}


def backfill(staged: DataFrame, name: str, quarantine: str, days_at_once: int = 4) -> DataFrame:
    """Load the days of ``staged`` into the table ``name`` (see ``sinks.daily``).

    A day's staged rows replace the table's rows from their first to their last
    source time. Rows without a source time are appended to ``quarantine``. Returns
    one row per staged day: ``status`` is 'rejected' if a measure (``failed_columns``)
    has no value on that day, 'failed' if its rows couldn't be written, with the
    ``error``, and 'loaded' otherwise; ``old_rows`` and ``rows_after`` count the day's
    rows in the table. An empty ``staged`` gives no rows.
    """
    spark = staged.sparkSession
    rows = to_fact_rows(staged).withColumn(DAY, F.to_date("source_timestamp"))
    rows.where(F.col(DAY).isNull()).drop(DAY).write.mode("append").parquet(quarantine)
    folder = work_dir(spark, "backfill")
    # Staged rows are read by day from here on.
    rows.where(F.col(DAY).isNotNull()).hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{folder}/staged")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/staged")
    days = rows.groupBy(DAY).agg(
        F.count("*").alias("staged_rows"), F.min("source_timestamp").alias("first"), F.max("source_timestamp").alias("last"),
        *(F.count_if(is_number(m)).alias(m) for m in MEASURES),
    ).orderBy(DAY).collect()
    before = rows_by_day(spark.table(name))

    def load(day: Row) -> tuple[str, list[str], str | None]:
        missing = [m for m in MEASURES if not day[m]]
        if missing:
            return "rejected", missing, f"no value in {', '.join(missing)}"
        try:
            inside = F.col("source_timestamp").between(F.lit(day["first"]), F.lit(day["last"]))
            old = spark.table(name).where((F.col(DAY) == F.lit(day[DAY])) & ~inside).drop(DAY)
            new = rows.where(F.col(DAY) == F.lit(day[DAY])).drop(DAY)
            replace_day(old.unionByName(new), name, day[DAY], f"{folder}/{DAY}={day[DAY]}")
        except Exception as problem:  # whatever it is, the other days must still load
            log.exception("day %s can't be loaded into %s", day[DAY], name)
            return "failed", [], str(problem).splitlines()[0]
        return "loaded", [], None

    with ThreadPoolExecutor(days_at_once) as pool:
        results = list(pool.map(load, days))
    after = rows_by_day(spark.table(name))
    return spark.createDataFrame(
        [
            (day[DAY], status, before.get(day[DAY], 0), day["staged_rows"], after.get(day[DAY], 0), missing, error)
            for day, (status, missing, error) in zip(days, results)
        ],
        REPORT_SCHEMA,
    )
