"""Removal of passages that repeat anywhere in the corpus, by a sparse suffix array.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts somewhere
else. Such a string starts two suffixes with a long common prefix, so sorting all
suffixes would find it, but the suffixes of a corpus are as many as its bytes.
Only some are kept: in every ``LENGTH`` bytes, the ``TOKEN``-byte string with the
smallest hash is the anchor. Equal strings have equal anchors, so suffixes are
compared only where their anchors, the leading tokens, are equal:

1. Runs of neighbouring starts with one anchor are recorded with hashes of the
   anchor and of all bytes that the run spans. Equal spans repeat as a whole.
2. Spans that differ but share an anchor are range-partitioned by it, with sampled
   splitters. Each bucket sorts the suffixes of its spans and compares neighbours.
   Equal anchors never lie on both sides of a splitter.
3. An anchor in very many different spans would make a bucket too large. Its
   suffixes are spread by their first ``LENGTH`` bytes instead and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import map_batches, mix, powers, row_blocks, small_side, stored, utf8
from quotemill.session import read_table

LENGTH = 400
TOKEN = 100
#: Starts of which one row handles at most so many at once.
PIECE_STARTS = 1 << 20
#: Different spans of one anchor that one task compares; beyond it they are spread.
CROWD = 5_000
#: Spans whose suffixes a bucket sorts at once, cut between anchors.
SORTED_SPANS = 20_000
#: Rows without a ``doc_id`` get one below this from their text while they are compared.
LEAST_ID = -(1 << 62)


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(back[:last], ahead[width - 1 : width - 1 + last])


def anchored_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: row, first start in it, number of starts, and
    hashes of the anchor and of the spanned bytes. ``offsets`` bound the rows."""
    data, bounds = data[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = running_sums(data)
    tokens = np.arange(len(data) - TOKEN + 1)
    places = np.uint64((1 << 22) - 1)
    values = hashes(sums, tokens, tokens + TOKEN)
    anchor = (smallest_in_windows(values & ~places | tokens.astype(np.uint64), LENGTH - TOKEN + 1) & places).astype(np.int64)
    sizes = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    start = np.repeat(bounds[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    anchor = anchor[start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])][: len(start)])
    count = np.diff(np.r_[new, len(start)])
    first = start[new]
    return row[new], first - bounds[row[new]], count, values[anchor[new]], hashes(sums, first, first + count + LENGTH - 1)


def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, last in row_blocks(offsets, PIECE_STARTS):
            # Only a single row can be longer than a piece; its pieces overlap.
            for at in range(0, max(1, int(offsets[last] - offsets[first]) if last == first + 1 else 1), PIECE_STARTS):
                bounds = offsets[first : last + 1]
                if last == first + 1:
                    bounds = np.array([bounds[0] + at, min(bounds[0] + at + PIECE_STARTS + LENGTH - 1, bounds[1])])
                row, start, count, anchor, span = anchored_spans(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + row]), pa.array(start + at), pa.array(count), pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64))],
                    ["doc_id", "start", "starts", "anchor", "span"],
                )


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted spans of each text."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = text.as_py().encode("utf-8", "replace")
            spans = pa.array(wanted.values).flatten()
            anchor, span, start, starts = (s.to_numpy(zero_copy_only=False) for s in spans)
            cut = [data[a : a + n + LENGTH - 1] for a, n in zip(start, starts)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(span), pa.array(cut, pa.binary())], ["anchor", "span", "bytes"])


def suffix_hashes(cut: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of at least ``LENGTH`` bytes of the spans ``cut``: number of the
    span, place in it, and hash of the first ``LENGTH`` bytes."""
    sizes = np.array([len(c) for c in cut], np.int64)
    counts = sizes - LENGTH + 1
    sums = running_sums(np.frombuffer(b"".join(cut), np.uint8))
    span = np.repeat(np.arange(len(cut)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (np.cumsum(sizes) - sizes)[span] + place
    return span, place, hashes(sums, start, start + LENGTH)


def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For spans in the order of their anchors: first and last start of a string that
    another suffix of the bucket starts with, too."""
    waiting: list[pa.RecordBatch] = []

    def compared(table: pa.Table) -> pa.RecordBatch:
        span, place, prefix = suffix_hashes(table["bytes"].to_pylist())
        order = np.argsort(prefix)
        equal = prefix[order[1:]] == prefix[order[:-1]]
        repeats = np.zeros(len(prefix), bool)
        repeats[order[1:][equal]] = repeats[order[:-1][equal]] = True
        span, place = span[repeats], place[repeats]
        new = np.flatnonzero(np.r_[True, span[1:] != span[:-1]][: len(span)])
        last = np.r_[new[1:], len(span)][: len(new)] - 1
        return pa.RecordBatch.from_arrays(
            [table["span"].combine_chunks().take(pa.array(span[new])), pa.array(place[new]), pa.array(place[last])],
            ["span", "first", "last"],
        )

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= SORTED_SPANS:
            table = pa.Table.from_batches(waiting).combine_chunks()
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if whole:
                yield compared(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def spread_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each suffix of the spans."""
    for batch in batches:
        span, place, prefix = suffix_hashes(batch.column("bytes").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("span").take(pa.array(span)), pa.array(place), pa.array(prefix.view(np.int64))], ["span", "place", "prefix"]
        )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of byte ranges that repeat; they may overlap.
    ``docs`` has the columns ``doc_id`` and ``text``, neither of them null."""
    spans = stored(map_batches(docs, find_spans, "doc_id long, start long, starts long, anchor long, span long"))
    distinct = spans.groupBy("anchor", "span", "starts").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("at"))
    distinct = stored(distinct.where("copies > 1").union(  # anchors of one lone span can't repeat
        distinct.where("copies = 1").join(spans.groupBy("anchor").count().where("count > 1"), "anchor", "left_semi").select(distinct.columns)
    ))
    crowds = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = stored(
        distinct.join(crowds, "anchor").groupBy(F.col("at.doc_id").alias("wanted_id"), (F.col("variants") > CROWD).alias("crowded"))
        .agg(F.collect_list(F.struct("anchor", "span", F.col("at.start").alias("start"), "starts")).alias("wanted"))
    )
    ids = small_side(stored(wanted.select("wanted_id").distinct()))
    cut = docs.join(ids, F.col("doc_id") == F.col("wanted_id"), "left_semi").join(wanted, F.col("doc_id") == F.col("wanted_id"))
    cut_schema = "anchor long, span long, bytes binary"
    some = map_batches(cut.where("NOT crowded").select("text", "wanted"), cut_spans, cut_schema)
    many = map_batches(cut.where("crowded").select("text", "wanted"), cut_spans, cut_schema)
    partly = map_batches(
        some.repartitionByRange("anchor").sortWithinPartitions("anchor"), compare_suffixes, "span long, first long, last long"
    )
    suffixes = map_batches(many, spread_suffixes, "span long, place long, prefix long")
    again = suffixes.groupBy("prefix").count().where("count > 1")
    crowded = suffixes.join(again, "prefix", "left_semi").groupBy("span").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    wholly = distinct.where("copies > 1").select("span", F.lit(0).cast("long").alias("first"), (F.col("starts") - 1).alias("last"))
    found = partly.union(crowded).union(wholly).groupBy("span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.join(small_side(stored(found)), "span").select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("stop")
    )


def without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated ranges: what went, and the hash of what stays."""
    for batch in batches:
        rows = []
        for text, starts, stops in zip(*(batch.column(c) for c in ("text", "starts", "stops"))):
            data = text.as_py().encode("utf-8", "replace")
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, starts.values.to_numpy(), 1)
            np.add.at(steps, stops.values.to_numpy(), -1)
            gone = np.cumsum(steps[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((int(gone.sum()), spans, hashlib.sha256(rest).hexdigest(), rest))
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", "n_removed", "n_spans", "kept_sha256", "kept_bytes"]
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without passages that repeat in the corpus.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` of the UTF-8
    text, ``n_removed`` bytes in ``n_spans`` maximal runs, ``kept_sha256`` and
    ``kept_bytes``, the remaining bytes joined. Null texts count as empty, and
    texts shorter than ``LENGTH`` bytes stay whole. Matches never cross documents.
    A cut may fall inside a character, so the rest is bytes, not text. Repeated
    rows are copies of each other, and rows without a ``doc_id`` take part like others.
    """
    text = F.coalesce("text", F.lit(""))
    own = F.xxhash64(text).bitwiseAND(-LEAST_ID - 1) + F.lit(2 * LEAST_ID)
    docs = docs.select(F.coalesce("doc_id", own).alias("doc_id"), text.alias("text"))
    ranges = stored(
        repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    )
    ids = small_side(stored(ranges.select("doc_id")))
    changed = map_batches(
        docs.join(ids, "doc_id", "left_semi").join(ranges, "doc_id"), without_ranges,
        "doc_id long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary",
    )
    same = docs.join(ids, "doc_id", "left_anti").select(
        "doc_id", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), F.encode("text", "UTF-8").alias("kept_bytes"),
    )
    return changed.union(same).select(
        F.when(F.col("doc_id") >= LEAST_ID, F.col("doc_id")).alias("doc_id"), (F.col("n_removed") + F.length("kept_bytes")).alias("n_bytes"), "n_removed", "n_spans", "kept_sha256", "kept_bytes"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus."""
    return without_repeats(read_table(spark, root, "documents")).drop("kept_bytes")
