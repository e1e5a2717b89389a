"""Even, stable placement of documents on shards by a permutation-filled table.

Every shard has its own order of preference over the slots of a table whose size
is a prime. The shards take turns, and each claims the first slot in its order
that is still free, until the table is full. A document's hash names a slot, and
the slot names the shard. Shards get equal numbers of slots (give or take one
turn), and adding or removing a shard moves few documents between the others.

The table depends only on the shards' names and weights, never on the data. It
has ``table_size`` rows, so it is broadcast and a placement is one lookup.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import read_table

#: A prime well above the number of shards; slots per shard decide how even it gets.
TABLE_SIZE = 65_537


def lookup_table(weights: Mapping[str, int], table_size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot. A shard of weight 2 claims two slots per turn.
    ``table_size`` must be a prime."""
    if not weights or sum(weights.values()) > table_size or min(weights.values()) < 1:
        raise ValueError("give at least one shard, weights from 1, and a table with room for a turn")
    if any(table_size % d == 0 for d in range(2, int(table_size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    claimed: list[str | None] = [None] * table_size
    preference = {
        shard: (zlib.crc32(f"offset {shard}".encode()) % table_size, zlib.crc32(f"skip {shard}".encode()) % (table_size - 1) + 1)
        for shard in sorted(weights)
    }
    free = table_size
    while free:
        for shard, (slot, skip) in preference.items():
            for _ in range(min(weights[shard], free)):
                while claimed[slot] is not None:
                    slot = (slot + skip) % table_size
                claimed[slot] = shard
                free -= 1
            preference[shard] = slot, skip
    return claimed


def place(docs: DataFrame, weights: Mapping[str, int], table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id``, ``slot`` and ``shard`` of every row of ``docs``.

    Placement depends on ``doc_id`` alone, so a source or a group of copies that
    holds much of the corpus is still spread evenly, and repeated rows go to the
    same shard. Rows whose ``doc_id`` is null are spread by their text.
    """
    spark = docs.sparkSession
    shards = F.from_json(F.lit(json.dumps(lookup_table(weights, table_size))), "array<string>")
    table = spark.range(1).select(F.posexplode(shards).alias("slot", "shard"))
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    slotted = docs.select("doc_id", F.pmod(key, F.lit(table_size)).cast("int").alias("slot"))
    return slotted.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def documents_by_shard(spark: SparkSession, root: str, n_shards: int = 64) -> DataFrame:
    """Place every document on one of ``n_shards`` equal shards."""
    shards = {f"shard-{i:03d}": 1 for i in range(n_shards)}
    return place(read_table(spark, root, "documents"), shards)
