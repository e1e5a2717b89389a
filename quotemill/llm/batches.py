"""Shared helpers: Arrow batches of text, word hashes, checkpoints, checked broadcasts.

Python tasks receive documents as Arrow batches and work on their UTF-8 bytes
with numpy, a few megabytes at a time, so the memory of a task does not depend
on how many documents it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import shared_dir, ship_code

#: Rows in one Arrow batch; documents are large, so batches are short.
BATCH_ROWS = 500
#: Bytes of text that numpy works on at once.
PIECE_BYTES = 1 << 19
#: A side with at most this many narrow rows may be broadcast.
BROADCAST_ROWS = 1_000_000

SPACES = b" \t\n\x0b\x0c\r"

#: Spark's setting for deleting a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with short batches and this package on the executors. A
    task gives Arrow's free memory back at its end, as Spark keeps its process."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    ship_code(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that no
    later step depends on an executor that may be lost.

    Its shuffle files are deleted once it is written. Spark would keep them until the
    driver collects its garbage, and a job of many steps would fill the disks."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # the setting counts when a DataFrame is made
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored ``df`` for broadcast if it has at most ``limit`` rows;
    beyond that Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def fold(modulus: int):
    """Fold number of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the bounds of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets if len(column) else np.zeros(1, np.int64)


def row_blocks(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``limit`` bytes each."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def larger_batches(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``least_bytes``, for work that gains from more rows at once."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) >= least_bytes:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def byte_classes(separators: bytes, lower: bool = True) -> np.ndarray:
    """Lookup table of the 256 bytes: 0 for a separator, else a value above 0;
    with ``lower`` A-Z count as a-z."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


_POWERS: dict[str, np.ndarray] = {}
_BASE = 0x9E3779B97F4A7C15


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the bounds of each row's words.

    A word is a longest run of bytes that ``table`` does not map to 0; words end
    where their row ends.
    """
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at, end, piece = int(offsets[0]), int(offsets[-1]), PIECE_BYTES
    while at < end:
        stop = min(at + piece, end)
        values = table[data[at:stop]]
        if stop < end:  # go on behind the last word that surely ended
            gaps = np.flatnonzero(values == 0)
            row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            whole = max(row, at + int(gaps[-1]) + 1 if len(gaps) else at)
            if whole <= at:
                piece *= 2
                continue
            stop, values = whole, values[: whole - at]
        word = np.zeros(len(values) + 2, bool)
        word[1:-1] = values > 0
        first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        inner = offsets[np.searchsorted(offsets, at, "left") : np.searchsorted(offsets, stop, "left")] - at
        first[inner] = word[1:-1][inner]
        inner = inner[inner > 0] - 1
        last[inner] = word[1:-1][inner]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = powers(len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        starts.append(s + at)
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        at, piece = stop, PIECE_BYTES
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text; a shorter
    text is one run, a text without words has none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mix(total + words[i : len(words) - size + 1 + i])
    return np.unique(total)
