"""Resampling of a corpus towards a target distribution, by importance weights.

Texts are bags of hashed word runs: each run's CRC-32 modulo the number of buckets.
A bucket that is commoner in the target than in the corpus raises a text's weight.
Noise on the weights (Gumbel) turns "the highest scores" into a random draw without
replacement in which a text's chance follows its weight.

Hashing is most of the work, and few words make up most of a text. A first pass
counts words and neighbouring pairs in every task, forgetting rare ones, and the
commonest ones become the head: tasks get the CRC state behind each head word and
the bucket of each head pair. All other runs are hashed directly. Both ways give the
same buckets, so the head decides on speed alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import map_batches, row_blocks, stored, utf8
from quotemill.session import read_table

BUCKETS = 10_000
#: Runs that make up one in so many words or pairs are common, so there can't be more of them.
HEAD_WORDS = 50_000
HEAD_PAIRS = 50_000
#: Words or pairs that a task counts at once; beyond it, it forgets the rarest.
COUNTED = 200_000
#: Bytes of text whose words are held at once, unless one text is longer.
BLOCK_BYTES = 1 << 19
#: Smallest and largest values of a uniform 32-bit number's place in (0, 1).
HASH_RANGE = 2.0**32

#: A-Z become a-z, and every other ASCII character but letters and digits a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def word_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Parts of the batches with the words of each of their texts."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for first, last in row_blocks(offsets, BLOCK_BYTES):
            start = int(offsets[first])
            block = data[start : int(offsets[last])].tobytes().translate(WORD_BYTES)
            bounds = (offsets[first : last + 1] - start).tolist()
            yield batch.slice(first, last - first), [block[a:b].split() for a, b in zip(bounds, bounds[1:])]


def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs (with a space) that a task finds often, and roughly how often;
    the number of all words and of all pairs stands without a ``run``."""
    words: Counter[bytes] = Counter()
    pairs: Counter[tuple[bytes, bytes]] = Counter()
    n_words = n_pairs = 0
    for _, lists in word_lists(batches):
        for text in lists:
            n_words, n_pairs = n_words + len(text), n_pairs + max(0, len(text) - 1)
            words.update(text)
            pairs.update(zip(text, text[1:]))
        for counts in (words, pairs):
            least = 1
            while len(counts) > COUNTED:
                for run in [run for run, n in counts.items() if n <= least]:
                    del counts[run]
                least *= 2
    for counts, all_runs, most, joined in ((words, n_words, HEAD_WORDS, False), (pairs, n_pairs, HEAD_PAIRS, True)):
        common = [(b" ".join(run) if joined else run, n) for run, n in counts.items() if n * most >= all_runs]
        yield pa.RecordBatch.from_arrays(
            [pa.array([run for run, _ in common] + [None], pa.binary()), pa.array([n for _, n in common] + [all_runs], pa.int64()),
             pa.array([joined] * (len(common) + 1))],
            ["run", "n", "pair"],
        )


class WordBuckets(dict):
    """Buckets of common words; others are hashed."""

    def __init__(self, words: Iterable[bytes], buckets: int):
        super().__init__((word, crc32(word) % buckets) for word in words)
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        return crc32(word) % self.buckets


class Head:
    """Buckets of common words and pairs, and CRC states behind common words."""

    def __init__(self, runs: Iterable[bytes], buckets: int = BUCKETS):
        self.buckets = buckets
        runs = list(runs)
        self.word_buckets = WordBuckets((run for run in runs if b" " not in run), buckets)
        self.states = {word: crc32(word + b" ") for word in self.word_buckets}
        self.pairs = {tuple(run.split(b" ")): crc32(run) % buckets for run in runs if b" " in run}

    def features(self, words: list[bytes]) -> np.ndarray:
        """Buckets of all words and pairs of one text."""
        if not words:
            return np.zeros(0, np.int64)
        buckets, states, pairs = self.buckets, self.states.get, self.pairs.get
        single = map(self.word_buckets.__getitem__, words)
        double = (
            b if (b := pairs(pair)) is not None
            else (crc32(pair[1], state) if (state := states(pair[0])) is not None else crc32(b" ".join(pair))) % buckets
            for pair in zip(words, words[1:])
        )
        return np.fromiter(chain(single, double), np.int64, 2 * len(words) - 1)


def common_runs(docs: DataFrame) -> list[bytes]:
    """Words and pairs that make up one in ``HEAD_WORDS`` and ``HEAD_PAIRS`` of all."""
    counts = map_batches(docs.select("text"), count_frequent, "run binary, n long, pair boolean")
    counts = stored(counts.groupBy("pair", "run").agg(F.sum("n").alias("n")))
    totals = {row.pair: row.n for row in counts.where("run IS NULL").collect()}
    most = F.when(F.col("pair"), HEAD_PAIRS).otherwise(HEAD_WORDS)
    share = F.when(F.col("pair"), totals.get(True, 0)).otherwise(totals.get(False, 0))
    return [bytes(row.run) for row in counts.where(F.col("run").isNotNull() & (F.col("n") * most >= share)).select("run").collect()]


def bucket_totals(docs: DataFrame, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(head.buckets, np.int64)
        for _, lists in word_lists(batches):
            for words in lists:
                totals += np.bincount(head.features(words), minlength=head.buckets)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["bucket", "n"])

    totals = np.zeros(head.buckets, np.int64)
    for row in map_batches(docs.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of a bucket's smoothed shares in target and corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def weighed(docs: DataFrame, head: Head, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean gain) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lists in word_lists(batches):
            sums = [int(gains[head.features(words)].sum()) for words in lists]
            sizes = [len(words) for words in lists]
            features = [max(0, 2 * n - 1) for n in sizes]
            weights = [total // n if n else 0 for total, n in zip(sums, features)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, features, weights))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return map_batches(docs.select("doc_id", "text"), weigh, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the texts with ``least_words`` words, by importance for ``target``.

    Both tables need a column ``text``. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_features`` (words and pairs), ``weight``, ``score``
    (weight with noise from ``seed`` and ``doc_id``) and ``rank``, from 1 for the
    highest score; ties go to the smaller ``doc_id``, and texts that weren't drawn
    have no rank. Null texts have no words, and texts without words weigh 0. Rows
    without a ``doc_id`` share one noise value and come last among equal scores.
    Repeated rows are drawn one by one. An empty target still gives weights, as
    counts are smoothed. Other columns are not looked at.
    """
    head = Head(common_runs(docs))
    rows = stored(weighed(docs, head, bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    place = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / HASH_RANGE
    scored = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(place))))
    # Sorted ranges get consecutive numbers, so no task sees more than its range.
    enough = F.col("n_words") >= least_words
    order = [enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id")]
    numbered = stored(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    )
    part, place = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(enough).alias("enough")).orderBy("part").collect()
    drawn = sum(row.enough for row in sizes) * percent // 100
    before, starts = 0, []
    for row in sizes:
        starts.append((row.part, before))
        before += row.n
    offsets = docs.sparkSession.createDataFrame(starts, "part int, before long")
    rank = F.col("before") + place + 1
    return numbered.withColumn("part", part.cast("int")).join(F.broadcast(offsets), "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    return resampled(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("n_words")
