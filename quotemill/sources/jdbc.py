"""Reading the fact table from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_facts(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: str | None = None, upper: str | None = None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """The fact table from a relational database, read in ``num_partitions``
    ranges of ``partition_column`` so the scan is spread over executors; both
    time columns come back as UTC wall time."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("preferTimestampNTZ", "true")
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()
