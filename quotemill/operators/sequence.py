"""Per-key sequences without one task per key.

A window partitioned by asset puts all of an asset's rows in one task. When a
single asset holds a large share of the data that task becomes the job. The
helpers here keep sequence semantics (position, previous row, the last ``w``
rows, running sums) while partitioning by (key, bucket):

1. ``prefix_sum`` — a running sum in order: each (key, bucket) sums locally;
   bucket totals (one row per bucket, small) get a running sum per key; the
   two are added. Positions are the running sum of 1.
2. ``with_lookback`` — rows are cut into fixed blocks of ``block`` positions;
   each block also receives a copy of the last ``width`` rows of the block
   before it (the halo), so a window over the previous ``width`` rows sees
   exactly the rows it would over the whole sequence. Blocks are bounded in
   size, so no task holds more than ``block + width`` rows of one key.

Buckets must be ordered consistently with the sequence order (for example a
UTC day for rows ordered by time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 8192


def prefix_sum(
    df: DataFrame,
    key: str,
    bucket: str,
    order: list[Column | str],
    value: Column | None = None,
    name: str = "_pos",
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` (default 1) over each key's rows
    in (bucket, order) order, including the current row."""
    v = F.lit(1) if value is None else value
    local_w = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_v", v).withColumn("_local", F.sum("_v").over(local_w))
    totals = local.groupBy(key, bucket).agg(F.sum("_v").alias("_total"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [key, bucket])
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_v", "_local", "_offset")
    )


def with_lookback(
    df: DataFrame,
    key: str,
    pos: str,
    width: int,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Rows keyed by (key, ``_block``) with the previous ``width`` rows copied in
    as halo rows (``_halo`` true). Apply a window partitioned by (key,
    ``_block``) ordered by ``pos``, then drop the halo rows."""
    block = max(block, width)
    base = df.withColumn("_block", F.floor((F.col(pos) - 1) / block)).withColumn("_halo", F.lit(False))
    tail = base.where(((F.col(pos) - 1) % block) >= block - width).withColumn(
        "_block", F.col("_block") + 1
    ).withColumn("_halo", F.lit(True))
    return base.unionByName(tail)


def block_window(key: str, pos: str) -> Window:
    return Window.partitionBy(key, "_block").orderBy(pos)


def with_previous(
    df: DataFrame,
    key: str,
    bucket: str,
    order: list[str],
    cols: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``cols`` (in ``order`` within each key) without a
    window over the whole key: a lag inside each (key, bucket), and for the
    first row of a bucket the last row of the key's latest earlier bucket,
    taken from a per-bucket summary (one row per bucket, combined map-side)."""
    w = Window.partitionBy(key, bucket).orderBy(*order)
    local = df.withColumn("_first", F.row_number().over(w) == 1)
    for c in cols:
        local = local.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    last = df.groupBy(key, bucket).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    )
    prev_bucket = last.select(
        key, bucket, F.lag("_last").over(Window.partitionBy(key).orderBy(bucket)).alias("_prev_bucket")
    )
    out = local.join(prev_bucket, [key, bucket])
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}", F.when(F.col("_first"), F.col(f"_prev_bucket.{c}")).otherwise(F.col(f"{prefix}{c}"))
        )
    return out.drop("_first", "_prev_bucket")
