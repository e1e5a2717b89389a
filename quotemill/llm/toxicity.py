"""Toxicity scores by FTRL-proximal logistic regression.

Texts become sets of hashed words, word pairs and skip-pairs (two words with one
or two others between them). Training gives each feature its own learning rate,
and the L1 penalty leaves only features with evidence, so the model is a short
list of weights that travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import byte_classes, fold, map_batches, mix, row_blocks, utf8, word_hashes
from quotemill.llm.ftrl import FtrlProximal, softmax, temperature
from quotemill.session import read_table

#: Hashed features have 2**BUCKET_BITS buckets.
BUCKET_BITS = 22
#: L1 penalty of the weights, and passes over the sampled texts.
L1, EPOCHS = 4.0, 3
#: A text moves a feature by at most 1 in each pass, so features in fewer of the
#: sampled texts can't get past the L1 penalty and are left out.
LEAST_TEXTS = int(L1 // EPOCHS) + 1
#: Labelled texts of each class that the model is fitted on, on average at most.
SAMPLE_PER_CLASS = 3_000
#: ASCII characters that end a word: all but letters, digits and the apostrophe.
SEPARATORS = bytes(b for b in range(128) if not (chr(b).isalnum() or chr(b) == "'"))
#: Words between the two words of a pair.
SKIPS = (0, 1, 2)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all rows, and the row of each."""
    words, bounds = word_hashes(data, offsets, byte_classes(SEPARATORS))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    found, rows = [words], [row]
    for skip in SKIPS:
        step = skip + 1
        same = row[step:] == row[:-step] if len(row) > step else np.zeros(0, bool)
        pair = words[: len(same)] * np.uint64(2 * skip + 3) + mix(words[step : step + len(same)])
        found.append(mix(pair)[same])
        rows.append(row[: len(same)][same])
    return (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(rows)


def feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct feature buckets of each labelled text, as packed 32-bit integers."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        packed = [
            np.unique(features(data, offsets[i : i + 2])[0]).astype(np.int32).tobytes() for i in range(len(offsets) - 1)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())], ["doc_id", "label", "features"]
        )


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature buckets with their weights, and the bias, from ``labels``
    (``doc_id``, ``label`` 0 or 1).

    Fitted on about ``per_class`` labelled texts of each class, drawn by a hash of
    ``doc_id``. The penalties make scores too cautious, so a trial fit on four fifths
    of the sample finds the temperature that suits the last fifth. The bias then makes
    up for the classes' different sampling rates, so that scores follow their shares
    among all labels. Without labels of both classes there are no weights, and every
    text scores the share of class 1.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return np.zeros(0, np.int64), np.zeros(0), 20.0 if sizes.get(1) else -20.0
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_000)) / 1_000_000
    rates = [min(1.0, per_class / sizes[label]) for label in (0, 1)]
    share = F.when(F.col("label") == 1, rates[1]).otherwise(rates[0])
    sampled = docs.select("doc_id", "text").join(F.broadcast(labels.where(draw < share)), "doc_id")
    found = map_batches(sampled, feature_sets, "doc_id long, label int, features binary").toArrow().sort_by("doc_id")
    sets = [np.frombuffer(packed.as_buffer(), np.int32) for packed in found["features"]]
    texts = np.bincount(np.concatenate([np.zeros(0, np.int32), *sets]), minlength=1 << BUCKET_BITS)
    known = np.flatnonzero(texts >= LEAST_TEXTS)
    rows = []
    for label, buckets in zip(found["label"].to_pylist(), sets):
        place = np.searchsorted(known, buckets[texts[buckets] >= LEAST_TEXTS])
        rows.append((place, np.ones(len(place)), label))

    def fit(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        fitted = FtrlProximal(len(known), 2, alpha=1.0, l1=L1, l2=0.1).fit(rows, EPOCHS).weights()
        return fitted[:, 1] - fitted[:, 0]

    weights = fit(rows)
    if len(rows) >= 50:
        tune, trial = rows[::5], fit([r for i, r in enumerate(rows) if i % 5])
        totals = np.array([trial[place].sum() + trial[-1] for place, *_ in tune])
        weights /= temperature(np.c_[np.zeros(len(tune)), totals], np.array([label for *_, label in tune]))
    used = np.flatnonzero(weights[:-1])
    return known[used], weights[used], float(weights[-1] - np.log(rates[1] / rates[0]))


def scored(docs: DataFrame, buckets: np.ndarray, weights: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text. Null and
    empty texts get the score of a text without known features."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[buckets] = weights
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            total = np.full(batch.num_rows, bias)
            for first, last in row_blocks(offsets):
                found, rows = features(data, offsets[first : last + 1])
                matters = table[found] != 0
                pairs = np.unique(rows[matters] << BUCKET_BITS | found[matters])
                np.add.at(total, first + (pairs >> BUCKET_BITS), table[pairs & ((1 << BUCKET_BITS) - 1)])
            likely = softmax(np.c_[np.zeros(len(total)), total])[:, 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(likely)], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of a fifth of them."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").cast("int").alias("label"))
    return scored(docs, *train(docs, labels.where(fold(5) != 0))).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
