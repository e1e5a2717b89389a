"""Ordered limits over the fact table.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task keeps
its own top n and only those reach the final merge, so the cost is one scan
and no full sort or shuffle of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.schemas import FACT_COLUMNS


def latest_loaded(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the greatest ``load_date``, NULLs first, then
    newest ``source_timestamp`` (NULLs last), then the other columns
    ascending with NULLs first; NaN sorts above every number."""
    order = [
        F.col("load_date").desc_nulls_first(),
        F.col("source_timestamp").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in
          ("coin_id", "coin_symbol", "price_usd", "market_cap_usd", "volume_24h_usd")],
    ]
    return facts.select(*FACT_COLUMNS).orderBy(*order).limit(n)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)
