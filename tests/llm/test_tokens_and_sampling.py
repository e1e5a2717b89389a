"""Byte-pair tokens against the tokenizer library, and resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import numpy as np
import pytest

from quotemill.llm import byte_pairs, resampling

SCHEMA = "doc_id long, text string, ids string, score string, part string"
ODD = [None, "", " \n\t ", "one", "a" * 5000, "é" * 3000, "x" * 400 + " " * 700, "日本語 🎉 it's we'LL\r\n\n 12½", "<|endoftext|>"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in texts], SCHEMA)


def test_byte_pairs_equal_the_library(spark):
    import tiktoken

    ranks = byte_pairs.load_ranks()
    library = tiktoken.Encoding("own", pat_str=ranks.split, mergeable_ranks=ranks.ranks, special_tokens={})
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("ab eé'st\n1日🎉՘₏\U0003d06b\x1c", k=rng.randrange(400))) for _ in range(200)]
    texts.append(" ".join("".join(rng.choices("etaoin", k=7)) for _ in range(160_000)))  # over a megabyte
    rows = byte_pairs.decoded(byte_pairs.encoded(table(spark, enumerate(texts)), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.bytes) == text.encode()


def test_one_long_run_of_letters(spark):
    """A pre-token of 200,000 bytes takes as many steps as it has merges."""
    ranks = byte_pairs.load_ranks()
    ids = np.frombuffer(ranks.merge([b"ab" * 100_000])[0], np.int32)
    assert ranks.decode(ids) == b"ab" * 100_000


def drawn(texts, target, percent, least_words, seed):
    """All weights and scores, one feature at a time."""
    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m.group().lower(), (text or "").encode()))
        return len(words), [crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]

    corpus, wanted = [0] * 10_000, [0] * 10_000
    for counts, some in ((corpus, texts), (wanted, target)):
        for _, text in some:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(corpus, wanted)]
    rows = []
    for i, text in texts:
        words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        place = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(place)))))
    best = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(best[: len(best) * percent // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


def test_resampling_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(resampling, "HEAD_WORDS", 20)
    monkeypatch.setattr(resampling, "HEAD_PAIRS", 10)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdE-é1", k=5)) for _ in range(200)]
    made = [(i, " ".join(rng.choices(vocabulary[: 100 + i % 2 * 100], k=rng.randrange(1, 60)))) for i in range(400)]
    texts = made + [(1000 + i, t) for i, t in enumerate(ODD)]
    target = [(i, " ".join(vocabulary[120:150])) for i in range(3)] + [(9, None)]
    rows = resampling.resampled(table(spark, texts), table(spark, target), 30, 10, 11).collect()
    assert {tuple(r) for r in rows} == drawn(texts, target, 30, 10, 11)


def test_texts_like_the_target_are_drawn_more_often(spark):
    texts = [(i, ("red green blue " if i % 2 else "one two three ") * 10) for i in range(600)]
    target = table(spark, [(i, "red green blue " * 50) for i in range(20)])
    rows = resampling.resampled(table(spark, texts), target).where("rank IS NOT NULL").collect()
    assert len(rows) == 150 and sum(r.doc_id % 2 for r in rows) > 130


def test_rows_without_or_with_shared_ids(spark):
    texts = [(None, "a b c " * 9), (None, "a b c " * 9), (4, "a b c " * 9), (4, "a b c " * 9)]
    rows = resampling.resampled(table(spark, texts), table(spark, []), 50).collect()
    assert len(rows) == 4 and sorted(r.rank for r in rows if r.rank) == [1, 2]


@pytest.mark.parametrize("operator", [
    lambda docs: byte_pairs.round_trip(docs, byte_pairs.load_ranks()), lambda docs: resampling.resampled(docs, docs),
])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0
