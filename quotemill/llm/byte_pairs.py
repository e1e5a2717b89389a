"""Byte-level BPE encoding and decoding with a rank queue.

The split pattern cuts texts into pre-tokens, and each distinct one is encoded once
and remembered. All new pre-tokens of a block are encoded together. They start as
single bytes in one linked list. Every pair of neighbours that the vocabulary joins
waits in the bucket of its rank, and a two-level bitmap marks the ranks that have
waiting pairs. The first set bit gives the next merges at once, however many or long
the pre-tokens are. Pairs that an earlier merge has changed are left in their buckets
and skipped when they come up.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import larger_batches, map_batches, row_blocks, utf8
from quotemill.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers, signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{sign}+|\s+(?!\S)|\s+"
#: Pre-tokens that a task remembers, and the longest one that it does.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 200
#: Characters beyond which a text is taken in parts of so many pre-tokens.
LONG_TEXT = 1 << 20
PART_TOKENS = 200_000
#: Bytes of text whose new pre-tokens are encoded together.
BLOCK_BYTES = 1 << 21
#: A rank's low bits are its place in a block of the bitmap.
BLOCK_BITS = 9


def newer_characters(kind: str) -> str:
    """Characters that the ``regex`` module counts as ``kind`` (L or N), but the
    tokenizer library, whose Unicode tables are older, doesn't."""
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    known = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}", mergeable_ranks=single, special_tokens={})
    letters = set(bytes(known.encode_ordinary(every)).decode())
    return "".join(sorted(set(regex.findall(rf"\p{{{kind}}}", every)) - letters))


class RankTable:
    """The ranks of a vocabulary file: one base64 string and its rank per line."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = SPLIT.format(letter=r"\p{L}", number=r"\p{N}", sign=r"[^\s\p{L}\p{N}]")
        letters, numbers = newer_characters("L"), newer_characters("N")
        self.careful_split = "(?V1)" + SPLIT.format(
            letter=rf"[\p{{L}}--[{letters}]]", number=rf"[\p{{N}}--[{numbers}]]", sign=rf"[^\s[[\p{{L}}\p{{N}}]--[{letters}{numbers}]]]"
        )
        #: Texts whose UTF-8 bytes are all smaller need no careful splitting.
        self.careful_from = min(letters + numbers, default="\U0010ffff").encode()[0]

        pairs = [bytes([a, b]) for a in range(256) for b in range(256)]
        self.pair_ranks = np.array([self.ranks.get(pair, -1) for pair in pairs], np.int32)
        self.byte_ranks = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ranks of each of the non-empty ``pieces``, as bytes of 32-bit numbers.

        In each piece the leftmost of the pairs with the smallest rank is joined, until
        no pair is left.
        """
        rank_of, text = self.ranks.get, b"".join(pieces)
        data = np.frombuffer(text, np.uint8)
        bounds = np.cumsum([0, *map(len, pieces)])
        ends = bounds.tolist()
        starts = np.zeros(len(text) + 1, np.uint8)
        starts[bounds] = 1
        starts = starts.tobytes()
        joins = np.full(len(text), -1, np.int32)
        joins[:-1] = self.pair_ranks[data[:-1].astype(np.int32) * 256 + data[1:]]
        joins[bounds[1:] - 1] = -1
        waits, ids = joins.tolist(), self.byte_ranks[data].tolist()
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text)))

        buckets: dict[int, list[int]] = {}
        some, blocks = 0, [0] * ((len(self.tokens) >> BLOCK_BITS) + 1)
        in_block = (1 << BLOCK_BITS) - 1

        def mark(rank: int) -> None:
            nonlocal some
            blocks[rank >> BLOCK_BITS] |= 1 << (rank & in_block)
            some |= 1 << (rank >> BLOCK_BITS)

        order = np.argsort(joins, kind="stable")
        order = order[np.searchsorted(joins[order], 0) :]
        for group in np.split(order, np.flatnonzero(np.diff(joins[order])) + 1):
            if len(group):
                rank = int(joins[group[0]])
                buckets[rank] = group.tolist()
                mark(rank)

        while some:
            block = (some & -some).bit_length() - 1
            marks = blocks[block]
            rank = (block << BLOCK_BITS) + (marks & -marks).bit_length() - 1
            blocks[block] = marks & (marks - 1)
            if not blocks[block]:
                some &= some - 1
            later, skip_to = [], 0
            for at in sorted(buckets.pop(rank)):
                if waits[at] != rank:
                    continue
                if at < skip_to:
                    later.append(at)
                    continue
                gone = after[at]
                end = after[gone]
                after[at], before[end], ids[at], ids[gone], waits[gone] = end, at, rank, -1, -1
                waits[at] = -1
                changed = [] if starts[end] else [(at, after[end])]
                if not starts[at]:
                    changed.append((before[at], end))
                for first, last in changed:
                    new = waits[first] = rank_of(text[first:last], -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(first)
                        else:
                            buckets[new] = [first]
                            mark(new)
                        if new <= rank:  # it comes before the piece's other pairs of this rank
                            skip_to = ends[bisect_right(ends, at)]
            if later:
                if rank in buckets:
                    buckets[rank] += later
                else:
                    buckets[rank] = later
                    mark(rank)

        found = np.array(ids, np.int32)
        alive = found >= 0
        cuts = (np.r_[0, np.cumsum(alive)][bounds] * 4).tolist()
        flat = found[alive].tobytes()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Encoder:
    """Encodes pre-tokens and remembers the latest ones."""

    def __init__(self, table: RankTable):
        self.table = table
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts given as pre-tokens, as bytes of 32-bit numbers."""
        used = set().union(*texts)
        new = list(used - self.known.keys())
        spelled = [piece.encode("utf-8", "replace") for piece in new]
        whole = [self.table.ranks.get(piece) for piece in spelled]
        self.known.update((piece, np.int32(rank).tobytes()) for piece, rank in zip(new, whole) if rank is not None)
        parts = [n for n, rank in enumerate(whole) if rank is None]
        if parts:
            self.known.update(zip([new[n] for n in parts], self.table.merge([spelled[n] for n in parts])))
        found = [b"".join(map(self.known.__getitem__, text)) for text in texts]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]
        if len(self.known) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in used if piece in self.known}
        return found


def load_ranks(rank_file: str | None = None) -> RankTable:
    return RankTable(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def encoder(table: RankTable):
    """A function from Arrow batches of ``doc_id``, ``text`` to ``doc_id``, ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Encoder(table)
        quick, careful = regex.compile(table.split), regex.compile(table.careful_split)
        for batch in larger_batches(batches, BLOCK_BYTES):
            data, offsets = utf8(batch.column("text"))
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                part = batch.slice(first, last - first)
                block = data[int(offsets[first]) : int(offsets[last])]
                split = careful if len(block) and block.max() >= table.careful_from else quick
                texts = [text or "" for text in part.column("text").to_pylist()]
                if len(texts) == 1 and len(texts[0]) > LONG_TEXT:
                    pieces = (found.group() for found in split.finditer(texts[0]))
                    ids = [b"".join(known.encode([some])[0] for some in iter(lambda: list(islice(pieces, PART_TOKENS)), []))]
                else:
                    ids = known.encode([split.findall(text) for text in texts])
                bounds = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return encode


def decoder(table: RankTable):
    """A function that adds ``bytes`` to Arrow batches of ``doc_id``, ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [table.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], ["doc_id", "ids", "bytes"])

    return decode


def encoded(docs: DataFrame, table: RankTable) -> DataFrame:
    """``doc_id`` and ``ids`` (ranks) of the whole text of every row of ``docs``.

    Null and empty texts have no ids. Names of special tokens are ordinary text.
    Repeated rows get equal results, and other columns are not looked at.
    """
    return map_batches(docs.select("doc_id", "text"), encoder(table), "doc_id long, ids array<int>")


def decoded(rows: DataFrame, table: RankTable) -> DataFrame:
    """``rows`` (``doc_id``, ``ids``) with the added column ``bytes``; null ids give
    none. Ids cut out of a longer text can start or end inside a character."""
    return map_batches(rows.select("doc_id", "ids"), decoder(table), "doc_id long, ids array<int>, bytes binary")


def round_trip(docs: DataFrame, table: RankTable) -> DataFrame:
    """``doc_id``, ``ids`` and the ``bytes`` they decode to, for every row of
    ``docs``. Both ways run in one pass."""
    encode, decode = encoder(table), decoder(table)
    return map_batches(
        docs.select("doc_id", "text"), lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, bytes binary"
    )


def document_byte_pairs(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of the BPE ids of every document, and the digest of the
    bytes that they decode to."""
    return round_trip(read_table(spark, root, "documents"), load_ranks(rank_file)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
