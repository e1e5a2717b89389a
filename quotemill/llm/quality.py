"""Quality scores by kernel ridge regression on document statistics.

Each text is described by a few statistics. Random Fourier features of the
standardised statistics approximate a Gaussian kernel, so a linear fit on them is
a smooth non-linear score. Every partition sums its part of the normal equations
over its labelled rows, and the sums are all that the ridge fit needs. Isotonic
regression then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import SPACES, byte_classes, fold, map_batches, row_blocks, stored, utf8, word_hashes
from quotemill.session import read_table

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "upper", "digits", "punctuation", "symbols", "non_ascii",
    "line_breaks", "distinct_words", "top_word", "distinct_pairs", "distinct_lines", "log_line_words",
)
#: Number of random Fourier features.
FOURIER = 192
#: Width of the Gaussian kernel, in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1e-3
#: Scores are calibrated on this many equal steps.
STEPS = 400


def byte_shares(data: np.ndarray, offsets: np.ndarray, members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    start = int(offsets[0])
    sums = np.r_[0, np.cumsum(table[data[start : int(offsets[-1])]])]
    return np.diff(sums[offsets - start]) / np.maximum(np.diff(offsets), 1)


def repetition(items: np.ndarray) -> tuple[float, float]:
    """Share of distinct items, and share of the most frequent one."""
    if len(items) == 0:
        return 1.0, 0.0
    counts = np.unique(items, return_counts=True)[1]
    return len(counts) / len(items), counts.max() / len(items)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text."""
    sizes = np.diff(offsets)
    words, word_bounds = word_hashes(data, offsets, byte_classes(SPACES))
    lines, line_bounds = word_hashes(data, offsets, byte_classes(b"\n", lower=False))
    n_words, n_lines = np.diff(word_bounds), np.diff(line_bounds)
    spaces = byte_shares(data, offsets, SPACES)
    repeats = []
    for i in range(len(sizes)):
        own = words[word_bounds[i] : word_bounds[i + 1]]
        distinct, top = repetition(own)
        pairs, _ = repetition(own[1:] * np.uint64(3) + own[:-1])
        repeats.append((distinct, top, pairs, repetition(lines[line_bounds[i] : line_bounds[i + 1]])[0]))
    repeats = np.array(repeats).reshape(-1, 4)
    return np.column_stack([
        np.log1p(sizes), np.log1p(n_words), np.minimum(sizes * (1 - spaces) / np.maximum(n_words, 1), 40),
        byte_shares(data, offsets, bytes(range(65, 91))), byte_shares(data, offsets, b"0123456789"),
        byte_shares(data, offsets, b".,;:!?'\"()-"), byte_shares(data, offsets, b"#$%&*+/<=>@[\\]^_`{|}~"),
        byte_shares(data, offsets, bytes(range(128, 256))), byte_shares(data, offsets, b"\n"),
        repeats, np.log1p(n_words / np.maximum(n_lines, 1)),
    ])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every row's whole text; null counts as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            parts = [text_statistics(data, offsets[a : b + 1]) for a, b in row_blocks(offsets)]
            table = np.concatenate([np.zeros((0, len(STATISTICS))), *parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, table.T.copy())], names=["doc_id", *STATISTICS]
            )

    schema = "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)
    return map_batches(docs.select("doc_id", "text"), describe, schema)


class QualityModel:
    """Standardised statistics to Fourier features to a calibrated score."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        random = np.random.default_rng(7)
        self.directions = random.normal(0, 1 / WIDTH, (len(STATISTICS), FOURIER))
        self.phases = random.uniform(0, 2 * np.pi, FOURIER)
        self.weights = np.zeros(FOURIER + 1)
        self.levels = np.full(STEPS, 0.5)

    def fourier(self, batch: pa.RecordBatch) -> np.ndarray:
        table = np.column_stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS])
        standard = np.clip((table - self.mean) / self.deviation, -8, 8)
        return np.c_[np.sqrt(2 / FOURIER) * np.cos(standard @ self.directions + self.phases), np.ones(len(table))]

    def step(self, batch: pa.RecordBatch) -> np.ndarray:
        """Calibration step of each row's ridge score; scores run from about 0 to 1."""
        raw = self.fourier(batch) @ self.weights
        return np.clip((raw + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(np.int64)


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing rates closest to ``positives / totals``; steps without rows
    take the rate of the step below, or of the first step with rows."""
    blocks: list[list[float]] = []
    for i, (p, n) in enumerate(zip(positives, totals)):
        if n:
            blocks.append([i, p, n])
            while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
                _, p, n = blocks.pop()
                blocks[-1][1] += p
                blocks[-1][2] += n
    if not blocks:
        return np.full(len(totals), 0.5)
    starts = np.array([b[0] for b in blocks])
    rates = np.array([b[1] / b[2] for b in blocks])
    return rates[np.maximum(np.searchsorted(starts, np.arange(len(totals)), "right") - 1, 0)]


def train(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all rows of ``labels`` (``doc_id``, ``label`` 0 or 1).

    Means and deviations come from all rows of ``statistics``. Four fifths of the
    labelled rows, by a hash of ``doc_id``, make the normal equations; the rest
    calibrate. Without labels every score is 0.5.
    """
    moments = statistics.agg(
        *[F.avg(s).alias(f"mean_{s}") for s in STATISTICS], *[F.stddev_pop(s).alias(f"dev_{s}") for s in STATISTICS]
    ).first()
    model = QualityModel(
        np.array([moments[f"mean_{s}"] or 0.0 for s in STATISTICS]), np.array([moments[f"dev_{s}"] or 0.0 for s in STATISTICS])
    )
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    labelled = stored(statistics.join(labels, "doc_id"))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOURIER + 1, FOURIER + 2))
        for batch in batches:
            table = model.fourier(batch)
            sums += table.T @ np.c_[table, batch.column("label").to_numpy(zero_copy_only=False)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "part"])

    cells = (
        map_batches(labelled.where(~calibrates), normal_equations, "cell long, part double")
        .groupBy("cell").agg(F.sum("part").alias("total")).toPandas()
    )
    sums = np.zeros((FOURIER + 1) * (FOURIER + 2))
    sums[cells["cell"]] = cells["total"]
    sums = sums.reshape(FOURIER + 1, FOURIER + 2)
    rows = max(sums[-1, -2], 1.0)
    model.weights = np.linalg.solve(sums[:, :-1] / rows + RIDGE / FOURIER * np.eye(FOURIER + 1), sums[:, -1] / rows)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.step(batch)), batch.column("label")], ["step", "label"])

    counted = (
        map_batches(labelled.where(calibrates), steps, "step long, label int")
        .groupBy("step").agg(F.sum("label").alias("positives"), F.count("*").alias("total")).toPandas()
    )
    positives, totals = np.zeros(STEPS), np.zeros(STEPS)
    positives[counted["step"]], totals[counted["step"]] = counted["positives"], counted["total"]
    model.levels = isotonic(positives, totals)
    return model


def scored(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``statistics``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.levels[model.step(batch)])], ["doc_id", "score"]
            )

    return map_batches(statistics, score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that saw no label of a quarter of them."""
    statistics = stored(with_statistics(read_table(spark, root, "documents")))
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    return scored(statistics, train(statistics, labels.where(fold(4) != 2))).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
