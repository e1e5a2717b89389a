"""SentencePiece encoding and decoding over a lattice of pieces.

Texts fall into words (a run of spaces with the characters up to the next space),
and each distinct word of a batch is encoded once. All its substrings of bounded
length are matched with the piece table by hash, which gives the lattice: which
piece, if any, spans which characters. A path through the lattice is then folded
for all words together. The models in use are of the BPE kind, so the path is the
one that BPE takes: from single characters, the best-ranked edge that joins two
neighbours is taken until none is left. Characters without a piece become bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import larger_batches, map_batches, powers, row_blocks, utf8
from quotemill.session import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NONE = np.int32(-1)
UNRANKED = np.int32(2**31 - 1)
#: Bytes of text whose distinct words are encoded together.
BLOCK_BYTES = 1 << 20


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of consecutive ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of ``codes``."""
    sums = running_sums(codes)
    return (sums[ends] - sums[starts]) * powers(len(codes) + 1)[1][starts] * SPREAD


#: Spreads hashes over their high bits; a single character's hash is a small number.
SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def running_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes) + 1)[0][: len(codes)], out=sums[1:])
    return sums


def character_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PieceTable:
    """The pieces of a model file, ready to be matched by hash."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        text = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in text]
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("pieces that go on behind a space aren't supported")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.longest = max(map(len, pieces))
        codes = character_codes("".join(pieces))
        ends = np.cumsum([len(p) for p in pieces])
        hashes = range_hashes(codes, np.r_[0, ends[:-1]], ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(text, np.int32)[order]
        self.rank = np.full(len(ids), UNRANKED)
        self.rank[text] = np.argsort(np.argsort([-model.get_score(i) for i in text], kind="stable"))
        self.bytes = [b""] * len(ids)
        for i, piece in zip(text, pieces):
            self.bytes[i] = piece.encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.first = np.full(1 << 20, NONE)
        self.first[(self.hashes >> np.uint64(44))[::-1]] = np.arange(len(order), dtype=np.int32)[::-1]
        self.hashes = np.append(self.hashes, ~self.hashes[-1])

    def match(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes; ``NONE`` where there is no such piece."""
        found = np.full(len(hashes), NONE)
        at = self.first[hashes >> np.uint64(44)]
        left = np.flatnonzero(at >= 0)
        at = at[left]
        while len(left):  # the few pieces whose hashes start alike stand in a row
            same = self.hashes[at] == hashes[left]
            found[left[same]] = self.ids[at[same]]
            more = ~same & (self.hashes[at + 1] >> np.uint64(44) == hashes[left] >> np.uint64(44))
            left, at = left[more], at[more] + 1
        return found

    def lattice(self, codes: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """``[n, i]``: the piece of the ``n + 1`` characters from ``i`` on, within its word."""
        edges = np.full((self.longest, len(codes)), NONE, np.int32)
        sums, down = running_sums(codes), powers(len(codes) + 1)[1]
        starts = np.arange(len(codes))
        for n in range(self.longest):
            starts = starts[starts + n < word_ends[starts]]
            if not len(starts):
                break
            edges[n, starts] = self.match((sums[starts + n + 1] - sums[starts]) * down[starts] * SPREAD)
        return edges

    def encode_words(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words that stand one behind the other, and their number per word."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        edges = self.lattice(codes, np.cumsum(sizes)[word])
        start, size = np.arange(len(codes)), np.ones(len(codes), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(start):
            joined = size[:-1] + size[1:]
            fits = (word[:-1] == word[1:]) & (joined <= self.longest)
            piece = np.where(fits, edges[np.minimum(joined, self.longest) - 1, start[:-1]], NONE)
            rank = np.append(np.where(piece >= 0, self.rank[piece], UNRANKED), UNRANKED)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            live = best < UNRANKED
            done.append((start[~live], size[~live]))
            # Of equal edges that overlap, every second one is taken, from the left.
            take = live & (rank == best)
            since = np.arange(len(take)) - np.maximum.accumulate(np.where(take, -1, np.arange(len(take))))
            take &= since % 2 == 1
            behind = np.r_[False, take[:-1]]
            size[take] += size[np.flatnonzero(take) + 1]
            stay = live & ~behind
            start, size, word = start[stay], size[stay], word[stay]
        start, size = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (list(zip(*done)) or ((), ())))
        order = np.argsort(start)
        start, size = start[order], size[order]
        ids = edges[size - 1, start]
        owner = np.searchsorted(np.cumsum(sizes), start, "right")
        bare = np.flatnonzero(ids == NONE)
        if len(bare):
            distinct, which = np.unique(codes[start[bare]], return_inverse=True)
            spelled = [chr(c).encode("utf-8", "replace") for c in distinct]
            table = np.array([list(s.ljust(4, b"\0")) for s in spelled])
            repeats = np.ones(len(ids), np.int64)
            repeats[bare] = np.array([len(s) for s in spelled])[which]
            nth = ragged(np.zeros(len(ids), np.int64), repeats)
            row = np.full(len(ids), -1)
            row[bare] = which
            source = np.repeat(row, repeats)
            ids, owner = np.repeat(ids, repeats), np.repeat(owner, repeats)
            ids[source >= 0] = self.byte_ids[table[source[source >= 0], nth[source >= 0]]]
        return ids, np.bincount(owner, minlength=len(sizes))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and their number per text."""
        spaced = [f" {t}" if t else "" for t in texts]
        codes = character_codes("".join(spaced))
        bounds = np.cumsum([0, *map(len, spaced)])
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = codes == 32
        begins = space & ~np.r_[False, space[:-1]]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.r_[starts[1:], len(codes)]
        _, first, which = np.unique(range_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        ids, counts = self.encode_words(codes[ragged(starts[first], sizes)], sizes)
        at = np.cumsum(counts) - counts
        total = np.r_[0, np.cumsum(counts[which])]
        return ids[ragged(at[which], counts[which])], np.diff(total[np.searchsorted(starts, bounds)])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def load_pieces(model_file: str | None = None) -> PieceTable:
    return PieceTable(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoder(pieces: PieceTable):
    """A function from Arrow batches of ``doc_id``, ``text`` to ``doc_id``, ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in larger_batches(batches, BLOCK_BYTES):
            offsets = utf8(batch.column("text"))[1]
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                part = batch.slice(first, last - first)
                ids, counts = pieces.encode([t or "" for t in part.column("text").to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return encode


def decoder(pieces: PieceTable):
    """A function that adds ``text`` to Arrow batches of ``doc_id``, ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pieces.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return decode


def encoded(docs: DataFrame, pieces: PieceTable) -> DataFrame:
    """``doc_id`` and ``ids`` (piece ids) of the whole text of every row of
    ``docs``. Null and empty texts have no ids. Repeated rows get equal results,
    and other columns are not looked at."""
    return map_batches(docs.select("doc_id", "text"), encoder(pieces), "doc_id long, ids array<int>")


def decoded(rows: DataFrame, pieces: PieceTable) -> DataFrame:
    """``rows`` (``doc_id``, ``ids``) with the added column ``text``; null ids give
    an empty text."""
    return map_batches(rows.select("doc_id", "ids"), decoder(pieces), "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, pieces: PieceTable) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids`` and ``decoded_sha256`` of every row of
    ``docs``: its piece ids and the SHA-256 of the text that they decode to. Both
    ways run in one pass."""
    encode, decode = encoder(pieces), decoder(pieces)
    both = map_batches(
        docs.select("doc_id", "text"), lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, text string"
    )
    return both.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, with the SHA-256 of the text they decode to."""
    return round_trip(read_table(spark, root, "documents"), load_pieces(model_file))
