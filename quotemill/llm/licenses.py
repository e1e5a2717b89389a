"""Licence scan with a positional index of rare words.

Every licence notice has a mandatory key phrase. The index holds, for the rarest
words of each key phrase, their positions in it; how rare a word is comes from
counts over all documents. A file's occurrences of indexed words are looked up,
and postings of one notice that agree on where the phrase would start are
intersected. What is left is verified word by word, so no place is missed and
none is guessed. The score says how much of the notice follows the phrase.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import map_batches
from quotemill.session import read_table

#: Words are runs of these bytes after lower-casing A-Z: digits, a-z and all non-ASCII.
WORD_BYTES = bytes(b if chr(b).isdigit() or chr(b).islower() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
#: Rarest words of a key phrase that are indexed.
RARE_WORDS = 3


class Notice(NamedTuple):
    label: str
    text: str  # starts with the key phrase
    key_words: int
    base: bool = False  # a plain mention by name


#: Names of common licences, and sentences from their texts or from the notices that
#: files carry. A key phrase is long enough to tell a licence from similar ones.
NOTICES = (
    Notice("mit", "mit license", 2, True),
    Notice("apache", "apache license", 2, True),
    Notice("gpl", "general public license", 3, True),
    Notice("lgpl", "lesser general public license", 4),
    Notice("agpl", "affero general public license", 4),
    Notice("mpl", "mozilla public license", 3),
    Notice("epl", "eclipse public license", 3),
    Notice("bsd", "bsd license", 2),
    Notice("isc", "isc license", 2),
    Notice("cc", "creative commons", 2),
    Notice("cc-by", "cc by", 2),
    Notice("cc-by-nc", "cc by nc", 3),
    Notice("cc-by-sa", "cc by sa", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 11),
    Notice("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", 13),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", 12),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", 17),
    Notice("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", 18),
    Notice("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", 18),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", 14),
    Notice("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", 17),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", 19),
    Notice("cc0", "has waived all copyright and related or neighboring rights to", 9),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 8),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 8),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 6),
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(WORD_BYTES).split()


def key_phrase(notice: Notice) -> list[bytes]:
    return split_words(notice.text)[: notice.key_words]


class Index(NamedTuple):
    postings: Mapping[bytes, list[tuple[int, int]]]  # word to (notice number, position in its key phrase)
    rarest: frozenset[bytes]  # one word of each notice; a text without any of them has no notice


def build_index(frequencies: Mapping[bytes, int]) -> Index:
    """Index of the rarest words of all key phrases."""
    postings, rarest = defaultdict(list), set()
    for n, notice in enumerate(NOTICES):
        key = key_phrase(notice)
        places = sorted(range(len(key)), key=lambda p: (frequencies.get(key[p], 0), p))[:RARE_WORDS]
        rarest.add(key[places[0]])
        for place in places:
            postings[key[place]].append((n, place))
    return Index(dict(postings), frozenset(rarest))


def document_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of a key phrase occurs, over all of ``docs``."""
    vocabulary = {word for notice in NOTICES for word in key_phrase(notice)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(vocabulary.intersection(split_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.binary()), "texts": pa.array(list(found.values()), pa.int64())})

    counted = map_batches(docs.select("text"), count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    return {bytes(row["word"]): row["texts"] for row in counted.collect()}


class Found(NamedTuple):
    notice: Notice
    start: int  # in words, from 0
    match: float  # share of the notice's words that stand where they should


def find_notices(words: list[bytes], index: Index) -> list[Found]:
    """All places where a notice's key phrase stands."""
    if index.rarest.isdisjoint(words):
        return []
    agreeing: Counter[tuple[int, int]] = Counter()
    for at, word in enumerate(words):
        for n, place in index.postings.get(word, ()):
            agreeing[n, at - place] += 1
    found = []
    for (n, start), hits in agreeing.items():
        key = key_phrase(NOTICES[n])
        if start >= 0 and hits == min(RARE_WORDS, len(key)) and words[start : start + len(key)] == key:
            expected = split_words(NOTICES[n].text)
            same = sum(a == b for a, b in zip(expected, words[start : start + len(expected)]))
            found.append(Found(NOTICES[n], start, same / len(expected)))
    return found


def licences(docs: DataFrame) -> DataFrame:
    """Licence notices in the whole text of every row of ``docs``.

    Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``:
    number, smallest and largest start of the plain mentions (null if none);
    ``base_labels`` from these alone and ``labels`` from all notices, both
    distinct, sorted and comma-joined (empty if none); ``score``, the best match
    from 0 to 1. A null text counts as empty. Repeated rows get equal results.
    """
    index = build_index(document_frequencies(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                found = find_notices(words, index)
                base = [f for f in found if f.notice.base]
                rows.append((
                    len(words), len(base),
                    min((f.start for f in base), default=None), max((f.start for f in base), default=None),
                    ",".join(sorted({f.notice.label for f in base})), ",".join(sorted({f.notice.label for f in found})),
                    max((f.match for f in found), default=0.0),
                ))
            columns = zip(COLUMNS, zip(*rows)) if rows else ((c, []) for c in COLUMNS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, COLUMNS[name]) for name, values in columns)], names=["doc_id", *COLUMNS]
            )

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_batches(docs.select("doc_id", "text"), scan, schema)


COLUMNS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
}


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return licences(read_table(spark, root, "documents"))
