"""Near-duplicates by MinHash with sequential Bayesian verification.

Documents are compared as sets of five-word shingles and linked at a Jaccard
similarity of 0.75. Equal sets are one set from the start, so exact copies cost
nothing further. Sets that agree on a band of their MinHash signature are
candidates. Signatures are compared batch by batch, and a pair is dropped as soon
as the posterior chance that it reaches the threshold falls below ``MISS``. The
survivors are verified on their full sets.

A bucket with many sets isn't expanded into all its pairs. Its members are first
compared with the bucket's smallest member. Only sets that are then still in
another component than most of their bucket are compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import SPACES, byte_classes, map_batches, mix, row_blocks, shingles, small_side, stored, utf8, word_hashes
from quotemill.llm.components import components
from quotemill.session import read_table

SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
#: Numbers of hashes after which a comparison of signatures may stop, and bits kept
#: of each hash.
COMPARED, BITS = (64, 128, 256, 640), 4
#: Posterior chance of reaching the threshold below which a pair is dropped.
MISS = 1e-6

MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, COMPARED[-1], np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingle_set: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of the set under each of the first ``hashes`` functions."""
    least = np.full(hashes, np.iinfo(np.uint64).max)
    for at in range(0, len(shingle_set), 1024):
        np.minimum(least, (shingle_set[at : at + 1024] * MULTIPLIERS[:hashes, None]).min(axis=1), out=least)
    return least >> np.uint64(32)


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The shingle set of each row of a batch with a column ``text``."""
    data, offsets = utf8(batch.column("text"))
    for first, last in row_blocks(offsets):
        words, bounds = word_hashes(data, offsets[first : last + 1], byte_classes(SPACES))
        for a, b in zip(bounds, bounds[1:]):
            yield shingles(words[a:b])


def packed(signatures: np.ndarray) -> np.ndarray:
    """The lowest bits of all hashes: for every 64 hashes, ``BITS`` integers that
    hold one bit of each."""
    planes = [np.packbits((signatures >> np.uint64(bit)).astype(np.uint8) & 1, axis=1).view(np.int64) for bit in range(BITS)]
    return np.stack(planes, axis=2).reshape(len(signatures), -1)


def lists(table: np.ndarray) -> pa.Array:
    """A list column with the rows of a table of 64-bit integers."""
    return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel().view(np.int64)), table.shape[1]).cast(pa.list_(pa.int64()))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and band keys of each row's shingle set."""
    for batch in batches:
        sizes, prints, signatures = [], [], []
        for own in shingle_sets(batch):
            sizes.append(len(own))
            prints.append((mix(own + np.uint64(1)).sum() ^ np.uint64(len(own))) if len(own) else 0)
            signatures.append(minhashes(own, BANDS * BAND_ROWS))
        signatures = np.array(signatures, np.uint64).reshape(-1, BANDS * BAND_ROWS)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sizes), axis=0)
        for row in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + signatures[:, row::BAND_ROWS])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64)), lists(keys)],
            ["doc_id", "n_shingles", "fingerprint", "bands"],
        )


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full shingle set and packed signature of each row."""
    for batch in batches:
        sets = list(shingle_sets(batch))
        signatures = np.array([minhashes(own, COMPARED[-1]) for own in sets], np.uint64).reshape(-1, COMPARED[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64())), lists(packed(signatures))],
            ["id", "shingles", "sig"],
        )


def most_mismatches(compared: int) -> int:
    """Most differing hashes among ``compared`` with which a pair may still be
    similar: the posterior chance, from an even prior, is at least ``MISS``."""
    similarity = np.linspace(0.0005, 0.9995, 1000)
    agree = (1 + (2**BITS - 1) * similarity) / 2**BITS
    for differing in range(compared, -1, -1):
        likelihood = (compared - differing) * np.log(agree) + differing * np.log1p(-agree)
        posterior = np.exp(likelihood - likelihood.max())
        if posterior[similarity >= SIMILARITY_PERCENT / 100].sum() >= MISS * posterior.sum():
            return differing
    return 0


def may_be_similar(a: str, b: str) -> Column:
    """Whether the sets ``a`` and ``b`` (columns ``<name>_n`` and ``<name>_sig``)
    pass the comparison of sizes and then of one signature batch after the other."""
    checks = [F.least(f"{a}_n", f"{b}_n") * 100 >= F.greatest(f"{a}_n", f"{b}_n") * SIMILARITY_PERCENT]
    differing, done = F.lit(0), 0
    for compared in COMPARED:
        for word in range(done // 64, compared // 64):
            planes = [F.col(f"{a}_sig")[i].bitwiseXOR(F.col(f"{b}_sig")[i]) for i in range(word * BITS, (word + 1) * BITS)]
            differing = differing + F.bit_count(reduce(Column.bitwiseOR, planes))
        checks.append(differing <= most_mismatches(compared))
        done = compared
    return reduce(lambda x, y: x & y, checks)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return (
        pairs.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")
        .where(shared * 100 >= union * SIMILARITY_PERCENT).select("a", "b")
    )


def labelled(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``ids`` with ``component`` by ``links``; an id without links is its own."""
    found = components(links).withColumnRenamed("vertex", "id")
    return ids.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def set_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets (``id``, ``bands``) that connect all similar ones, directly
    or through others, and no more than these."""
    banded = sets.select("id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("id").alias("center"), F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(crowded.select("band", "center"), "band"))
    involved = stored(members.select("id").distinct())
    texts = docs.select("doc_id", "text").join(small_side(involved), F.col("doc_id") == F.col("id"), "left_semi")
    signed = stored(map_batches(texts, sign, "id long, shingles array<long>, sig array<long>").dropDuplicates(["id"]))
    full = signed.select("id", "shingles")
    signed = signed.select("id", F.size("shingles").alias("n"), "sig")

    a, b = signed.toDF("a", "a_n", "a_sig"), signed.toDF("b", "b_n", "b_sig")
    stars = stored(
        members.where("id > center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
        .join(a, "a").join(b, "b").where(may_be_similar("a", "b")).select("a", "b")
    )
    links = stored(similar(stars.groupBy("a").agg(F.min("b").alias("b")), full))
    above = links.join(links.toDF("b", "c"), "b", "left").select("a", F.coalesce("c", "b").alias("top"))
    open_stars = (  # those whose ends don't meet within two links
        stars.join(above.toDF("a", "a_top"), "a", "left").join(above.toDF("b", "b_top"), "b", "left")
        .where("coalesce(a_top, a) <> coalesce(b_top, b)").select("a", "b")
    )
    links = stored(links.union(similar(open_stars, full)))

    component = stored(labelled(involved, links))
    placed = members.select("id", "band").join(component, "id")
    split = (
        placed.groupBy("band", "component").count().groupBy("band")
        .agg(F.max_by("component", F.struct("count", "component")).alias("home"), F.count("*").alias("parts")).where("parts > 1")
    )
    placed = placed.join(split.select("band", "home"), "band").join(signed, "id").join(sets, "id")
    one = placed.select("band", "home", *[F.col(c).alias(f"a{s}") for c, s in SUFFIXES.items()]).where("a_component <> home")
    other = placed.select(F.col("band").alias("b_band"), *[F.col(c).alias(f"b{s}") for c, s in SUFFIXES.items()])
    apart = (F.col("a_component") != F.col("b_component")) & ((F.col("b_component") == F.col("home")) | (F.col("a") > F.col("b")))
    first_shared = F.array_min(F.array_intersect("a_bands", "b_bands")) == F.col("band")  # so a pair comes up once
    rest = one.join(other, (F.col("band") == F.col("b_band")) & apart & may_be_similar("a", "b") & first_shared)
    rest = rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    found = component.where("id <> component").select("id", "component")
    return found.union(similar(rest.join(stars, ["a", "b"], "left_anti"), full))


SUFFIXES = {"id": "", "component": "_component", "n": "_n", "sig": "_sig", "bands": "_bands"}


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by similar texts.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest ``doc_id`` that it reaches) and ``kept``
    (whether that is its own). Texts of fewer than five words are one shingle;
    null texts and those without words have none and link with nothing. Repeated
    rows get equal results. Rows without a ``doc_id`` link with nothing. Other
    columns are not looked at.
    """
    described = stored(
        map_batches(
            docs.select("doc_id", "text"), describe,
            "doc_id long, n_shingles long, fingerprint long, bands array<long>",
        )
    )
    equal = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("set_id"))
    equal = stored(equal)
    sets = stored(
        described.join(equal.select("set_id"), F.col("doc_id") == F.col("set_id"), "left_semi").dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("id"), "bands")
    )
    reached = components(set_links(docs, sets))
    groups = equal.join(reached.withColumnRenamed("vertex", "set_id"), "set_id", "left").select(
        "fingerprint", "n_shingles", F.coalesce("component", "set_id").alias("component_id")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.select("doc_id", "n_shingles", "fingerprint").join(groups, ["fingerprint", "n_shingles"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, that of the
    smallest ``doc_id``. Rows without words or without a ``doc_id`` stay."""
    dropped = stored(near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct())
    return docs.join(small_side(dropped), docs["doc_id"] == F.col("dropped_id"), "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
