"""Benchmark decontamination by size-partitioned MinHash containment search.

A benchmark item leaks into a document when the document contains at least three
quarters of the item's five-word shingles. The document may be a thousand times
longer, so their Jaccard similarity says little; containment is estimated from
the item's side instead. Each item is sketched by its shingles with the smallest
hashes, and the share of the sketch found in a document estimates the share of
the item. Items are partitioned by size: the partition sets the sketch size, the
number of sketch hits that a true leak misses at most once in a million, and
which documents are long enough. All candidates are then checked on full sets.
An item of fewer than five words is a single run, found wherever a document has
these words in a row.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import small_side, stored
from quotemill.session import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
#: Chance that an item contained at exactly the threshold gets too few sketch hits.
MISS = 1e-6
#: Smallest number of shingles of each size partition, with its sketch size.
PARTITIONS = {1: 16, 17: 24, 65: 32, 257: 48}


def words_of(text: Column) -> Column:
    """Runs of letters and digits in ``text``, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingle_hashes(text: Column, short: Sequence[int] = ()) -> Column:
    """Distinct hashes of the runs of five words in ``text``. A shorter text is one
    run; null and texts without words have none. Runs of the lengths ``short``, all
    below five, are added."""

    def short_runs(w: Column, length: int) -> Column:
        found = F.transform(
            F.sequence(F.lit(0), F.size(w) - length),
            lambda i: F.xxhash64(F.array_join(F.slice(w, i + 1, length), " ")),
        )
        return F.when(F.size(w) >= length, found).otherwise(F.array().cast("array<bigint>"))

    def runs(w: Column) -> Column:
        long = F.transform(
            F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]),
        )
        own = (
            F.when(F.size(w) >= SHINGLE_WORDS, F.array_distinct(long))
            .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
            .otherwise(F.array().cast("array<bigint>"))
        )
        return F.array_distinct(F.concat(own, *[short_runs(w, n) for n in short])) if short else own

    # A one-element transform evaluates the words once for all their uses.
    return F.coalesce(F.transform(F.array(words_of(text)), runs)[0], F.array().cast("array<bigint>"))


def least_hits(sketch: int) -> int:
    """Hits in a sketch that an item contained at the threshold falls short of
    with a chance of at most ``MISS``."""
    below, hits = 0.0, 0
    while True:
        below += comb(sketch, hits) * CONTAINMENT**hits * (1 - CONTAINMENT) ** (sketch - hits)
        if below > MISS:
            return max(1, hits)
        hits += 1


def item_sketches(items: DataFrame) -> DataFrame:
    """One row per sketch hash of each item, with what its size partition asks for."""
    size = F.size("item_shingles")
    sketch, hits = F.lit(None).cast("int"), F.lit(None).cast("int")
    for least, n in PARTITIONS.items():
        sketch = F.when(size >= least, n).otherwise(sketch)
        hits = F.when(size >= least, F.when(size <= n, F.ceil(size * CONTAINMENT)).otherwise(least_hits(n))).otherwise(hits)
    return items.select(
        "item_id",
        hits.alias("least_hits"),
        F.ceil(size * CONTAINMENT).alias("least_shingles"),
        F.explode(F.slice(F.array_sort("item_shingles"), 1, sketch)).alias("shingle"),
    )


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment`` (0.75 to 1), one row per pair. Null and empty texts match
    nothing; repeated documents or items are reported once per pair of ids. Rows
    without an id are not reported. Other columns are not looked at.
    """
    items = stored(
        benchmark.select("item_id", shingle_hashes(F.col("text")).alias("item_shingles"), F.size(words_of(F.col("text"))).alias("words"))
        .where("item_id IS NOT NULL AND size(item_shingles) > 0")
        .dropDuplicates(["item_id"])
    )
    short = sorted(r["words"] for r in items.where(F.col("words") < SHINGLE_WORDS).select("words").distinct().collect())
    shingled = docs.where("doc_id IS NOT NULL").select("doc_id", shingle_hashes(F.col("text"), short).alias("shingles"))
    candidates = stored(
        shingled.select("doc_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
        .join(small_side(stored(item_sketches(items))), "shingle")
        .where("n_shingles >= least_shingles")
        .groupBy("doc_id", "item_id", "least_hits")
        .agg(F.count("*").alias("hits"))
        .where("hits >= least_hits")
        .select("doc_id", "item_id")
    )
    documents = small_side(stored(candidates.select("doc_id").distinct()))
    shared = F.size(F.array_intersect("item_shingles", "shingles"))
    return (
        docs.select("doc_id", "text")
        .join(documents, "doc_id", "left_semi")
        .select("doc_id", shingle_hashes(F.col("text"), short).alias("shingles"))
        .join(candidates, "doc_id")
        .join(items, "item_id")
        .select("doc_id", "item_id", F.size("item_shingles").alias("item_shingles"), shared.alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= CONTAINMENT)
        .groupBy("doc_id", "item_id")
        .agg(*[F.max(c).alias(c) for c in ("item_shingles", "shared_shingles", "containment")])
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    leaked = stored(leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct())
    return docs.join(small_side(leaked), docs["doc_id"] == F.col("leaked_id"), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
