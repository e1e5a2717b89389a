"""Load job: gate the processed zone, then append it to the fact table.

The gate is one aggregate (row count and real values per measure) that
returns three small rows to the driver; only when it passes is the target
touched. The row count reported as loaded is the gate's count of the same
input, not a counter observed during the write.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.facts import gate_report
from quotemill.plans.objects import scan_parquet_prefix
from quotemill.schemas import MEASURES
from quotemill.sinks.facts import status_row, to_fact_rows, write_table

log = logging.getLogger(__name__)


def load_facts(
    staged: DataFrame | None,
    target: str,
    mode: str = "append",
    writer: Callable[[DataFrame, str, str], None] | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Gate ``staged`` and write it into the table ``target``.

    Returns one row ``(status, exit_code, rows_loaded, failed_columns)``:
    'empty' (0), 'rejected' (1), 'loaded' (0) or 'failed' (1).
    """
    spark = spark or staged.sparkSession
    if staged is None:
        return status_row(spark, "empty", 0, 0, [])
    report = {r["column_name"]: r for r in gate_report(staged).collect()}
    rows = int(next(iter(report.values()))["rows"])
    if rows == 0:
        return status_row(spark, "empty", 0, 0, [])
    failed = [m for m in MEASURES if not report[m]["passed"]]
    if failed:
        return status_row(spark, "rejected", 1, 0, failed)
    write = writer or write_table
    try:
        target_cols = set(spark.table(target).columns) if writer is None else None
        extra = [c for c in staged.columns if target_cols is not None and c not in target_cols]
        if extra:
            raise ValueError(f"target {target} has no column(s) {extra}")
        write(to_fact_rows(staged), target, mode)
    except Exception:
        log.exception("load into %s failed", target)
        return status_row(spark, "failed", 1, 0, [])
    return status_row(spark, "loaded", 0, rows, [])


def load_folder(spark: SparkSession, folder: str, target: str, mode: str = "append") -> DataFrame:
    """Load every '.parquet' file below ``folder`` (any depth, schemas merged).
    A missing folder, or one without data files, is an empty load."""
    return load_facts(scan_parquet_prefix(spark, folder), target, mode, spark=spark)
