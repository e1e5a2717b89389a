"""Exact duplicates by counting quotient filters.

Texts are equal when they are identical after replacing each run of white space
by one space. Every partition builds a counting quotient filter of its text
fingerprints: the high bits (quotient) name a block, the low bits (remainders)
are kept sorted with their counts. Filters of the same block merge without loss
by adding the counts of equal remainders. Only fingerprints counted more than
once go on to verification over all bytes of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import map_batches, small_side, stored
from quotemill.session import read_table

SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Fingerprints that one merged filter block holds on average at most.
BLOCK_FINGERPRINTS = 500_000


def merged_counts(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with the sum of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return values[first], np.add.reduceat(counts, first) if len(first) else counts[:0]


def partition_filter(quotient_bits: int):
    """A function that turns a partition's fingerprints into filter blocks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = merged_counts(np.r_[values, new], np.r_[counts, np.ones(len(new), np.int64)])
        shift = np.uint64(64 - quotient_bits)
        quotients = values >> shift
        remainders = values & ((np.uint64(1) << shift) - np.uint64(1))
        first = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]][: len(quotients)])
        bounds = np.r_[first, len(quotients)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(quotients[first].astype(np.int64)),
                pa.array([remainders[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            ],
            ["quotient", "remainders", "counts"],
        )

    return build


def repeated_in_block(quotient_bits: int):
    """A function that merges the filters of one block and returns the
    fingerprints counted more than once."""

    def merge(block: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = merged_counts(
            np.frombuffer(b"".join(block["remainders"]), np.uint64),
            np.frombuffer(b"".join(block["counts"]), np.int64),
        )
        high = np.uint64(int(block["quotient"].iloc[0]) << (64 - quotient_bits))
        return pd.DataFrame({"fingerprint": (remainders[counts > 1] | high).view(np.int64)})

    return merge


def repeated_fingerprints(hashed: DataFrame) -> DataFrame:
    """Column ``fingerprint`` of a stored ``hashed``: the values that occur more than once."""
    quotient_bits = max(6, (hashed.count() // BLOCK_FINGERPRINTS).bit_length())
    filters = map_batches(
        hashed.select("fingerprint"), partition_filter(quotient_bits), "quotient long, remainders binary, counts binary"
    )
    return filters.groupBy("quotient").applyInPandas(repeated_in_block(quotient_bits), "fingerprint long")


def single_spaced() -> Column:
    """``text`` with one space for each run of white space; null counts as empty."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " ")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents with equal texts.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256`` of
    the text with single spaces. A null text counts as empty, and empty texts
    equal each other. Repeated rows of one ``doc_id`` count as copies and are
    all marked as kept. Other columns of ``docs`` are not looked at.
    """
    hashed = stored(
        docs.select("doc_id", single_spaced().alias("text")).select(
            "doc_id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256")
        )
    )
    groups = (
        hashed.join(repeated_fingerprints(hashed), "fingerprint", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return hashed.join(small_side(stored(groups)), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text together, so different texts stay
    even if they share a ``doc_id`` or have none.
    """
    copies = stored(exact_copies(docs).select("doc_id", "kept", F.unhex("text_sha256").alias("digest")))
    dropped = stored(copies.where("NOT kept").select(F.col("doc_id").alias("dropped_id"), F.col("digest").alias("dropped")).distinct())
    rows = docs.select("doc_id", F.unhex(F.sha2(single_spaced(), 256)).alias("digest"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("digest") == F.col("dropped"))
    left = rows.join(small_side(dropped), same, "left_anti")
    repeated_rows = copies.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
    return (left if repeated_rows.isEmpty() else left.dropDuplicates(["doc_id", "digest"])).select("row.*")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_copies(read_table(spark, root, "documents"))
