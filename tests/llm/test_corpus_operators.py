"""Corpus operators on small made-up texts, with brute-force versions and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm import decontamination, exact_dedup, language_id, licenses, near_dedup, pieces, quality, repeated_passages, sharding, toxicity
from quotemill.llm.batches import stored

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, shingle string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def table(spark, texts):
    """Documents with null columns and column names that the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, "x", None) for i, t in texts], SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "ONE"), (905, "é" * 3000), (906, "a" * 5000), (907, "!?"), (907, "!?")]


def corpus():
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    return [(1, " ".join(base)), (2, "  ".join(base)), (3, " ".join(near)), (4, " ".join(words(2, 120))), *ODD]


def test_exact_copies(spark):
    rows = exact_dedup.exact_copies(table(spark, corpus())).collect()
    single = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in corpus()}
    assert len(rows) == len(corpus())
    for r in rows:
        same = [i for i, t in corpus() if single[i] == single[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(single[r.doc_id].encode()).hexdigest()
    left = exact_dedup.drop_exact_copies(table(spark, corpus()))
    assert left.count() == len(set(single.values())) and left.columns == table(spark, []).columns


def test_every_distinct_text_stays_without_or_with_shared_ids(spark):
    texts = [(None, "a b"), (None, "c d"), (None, "c  d"), (None, "e f"), (5, "e f"), (7, "g"), (7, "h"), (7, "h"), (8, "g")]
    left = exact_dedup.drop_exact_copies(table(spark, texts))
    found = sorted((r.doc_id or 0, " ".join(r.text.split())) for r in left.collect())
    assert found == [(0, "a b"), (0, "c d"), (5, "e f"), (7, "g"), (7, "h")]


def test_near_duplicates_equal_brute_force(spark):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, corpus())).collect()}
    assert [rows[i].component_id for i in (1, 2, 3, 4)] == [1, 1, 1, 4]
    assert rows[1].n_shingles == 116 and rows[903].n_shingles == 1 and rows[900].n_shingles == 0
    assert rows[904].component_id == 903 and not rows[904].kept
    assert rows[901].component_id == 901 and rows[902].kept


def test_repeated_passages_equal_brute_force(spark):
    passage = " ".join(words(3, 90))
    texts = [*corpus(), (10, " ".join(words(4, 50)) + passage), (11, passage + " ".join(words(5, 50)))]
    texts = [t for t in texts if t[0] != 907]
    data = {i: (t or "").encode() for i, t in texts}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for a in range(len(d) - 399):
            seen[d[a : a + 400]] = seen.get(d[a : a + 400], 0) + 1
    for r in repeated_passages.without_repeats(table(spark, texts)).collect():
        d = data[r.doc_id]
        gone = {b for a in range(len(d) - 399) if seen[d[a : a + 400]] > 1 for b in range(a, a + 400)}
        kept = bytes(c for k, c in enumerate(d) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.kept_bytes) == (len(d), len(gone), kept)


def test_passages_shared_with_rows_without_an_id(spark):
    passage, own = " ".join(words(3, 90)), " ".join(words(4, 90))
    rows = repeated_passages.without_repeats(table(spark, [(None, "x" + passage), (1, "y" + passage), (None, own), (None, None)])).collect()
    left = sorted((r.doc_id or 0, r.n_removed, bytes(r.kept_bytes)) for r in rows)
    assert left == sorted([(0, len(passage), b"x"), (1, len(passage), b"y"), (0, 0, own.encode()), (0, 0, b"")])


def test_leaks(spark):
    item = " ".join(words(6, 40))
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, " ".join(words(7, 30)))], "item_id long, text string")
    texts = [*corpus(), (20, " ".join(words(8, 4000)) + ". " + item.upper() + "! " + " ".join(words(9, 90))), (21, item[: len(item) // 2])]
    found = decontamination.leaks(table(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(20, 1, 1.0)]
    assert decontamination.drop_leaks(table(spark, texts), benchmark).count() == len(texts) - 1


def test_short_items_are_found_inside_longer_texts(spark):
    benchmark = spark.createDataFrame([(1, "Blue whale"), (2, "one"), (3, "a b c d")], "item_id long, text string")
    texts = [(1, "There the blue, WHALE sang for one hour"), (2, "blue big whale"), (3, "whale one"), (4, "x a b c d"), (5, "Blue whale!"), (6, None)]
    found = decontamination.leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 2), (3, 2), (4, 3), (5, 1)]


def test_pieces_round_trip_and_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = [*corpus(), (30, "The  quick\n\nfox 日本 🎉 <s> aaaaaaa")]
    rows = pieces.decoded(pieces.encoded(table(spark, texts), pieces.load_pieces()), pieces.load_pieces()).collect()
    expected = {i: t or "" for i, t in texts}
    for r in rows:
        assert r.text == expected[r.doc_id] and r.ids == library.encode(expected[r.doc_id])


def test_licences(spark):
    texts = [*ODD, (1, "Under the MIT License, or the mit-license; GNU General Public License."), (2, "mit and license")]
    rows = {r.doc_id: r for r in licenses.licences(table(spark, texts)).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (12, 3, 2, 9, "gpl,mit")
    assert (rows[2].n_base, rows[2].first_word, rows[2].labels) == (0, None, "") and rows[900].n_words == 0


def test_licences_equal_brute_force(spark):
    """Texts made of whole, cut and overlapping notices, so that many come close."""
    rng = random.Random(5)
    notices = [n.text.split() for n in licenses.NOTICES]
    texts = []
    for i in range(300):
        parts = [p[rng.choice([0, 0, 0, 1]) : rng.choice([len(p), len(p), 2, 9])] for p in rng.choices(notices, k=rng.randrange(5))]
        texts.append((i, " ".join(w for p in parts for w in [*p, *rng.choices(["the", "mit", "license", "é"], k=rng.randrange(3))])))
    for r in licenses.licences(table(spark, texts)).collect():
        own = texts[r.doc_id][1].split()
        places = [
            (n, at) for n in licenses.NOTICES for at in range(len(own))
            if own[at : at + n.key_words] == n.text.split()[: n.key_words]
        ]
        base = [at for n, at in places if n.base]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(base), min(base, default=None), max(base, default=None))
        assert r.labels == ",".join(sorted({n.label for n, _ in places}))
        assert r.base_labels == ",".join(sorted({n.label for n, _ in places if n.base}))


def test_texts_above_a_megabyte(spark):
    """Longer than every block in which texts are worked on."""
    from sentencepiece import SentencePieceProcessor

    long = words(12, 230_000)
    docs = table(spark, [(1, " ".join(long)), (2, " ".join(["changed", *long[1:]])), (3, " ".join(long[:1000]))])
    sets = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert sets[1].n_shingles == len({tuple(long[i : i + 5]) for i in range(len(long) - 4)})
    assert [sets[i].component_id for i in (1, 2, 3)] == [1, 1, 3]
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    ids = pieces.encoded(docs.where("doc_id = 1"), pieces.load_pieces()).first().ids
    assert ids == library.encode(" ".join(long))
    counts, piece = language_id.ngram_counts(" ".join(long)), language_id.PIECE_CHARACTERS
    assert len(" ".join(long)) > piece and counts.sum() == 3 * (len(" ".join(long)) + 1) - 3


def test_shards_are_even_and_stable():
    before = sharding.lookup_table({f"s{i}": 1 for i in range(10)}, 10_007)
    after = sharding.lookup_table({f"s{i}": 1 for i in range(9)}, 10_007)
    assert {before.count(s) for s in set(before)} == {1000, 1001}
    assert sum(a != b and b != "s9" for a, b in zip(after, before)) < 0.1 * 10_007


def test_every_document_gets_a_shard(spark):
    rows = sharding.place(table(spark, corpus()), {"a": 1, "b": 2}).collect()
    assert len(rows) == len(corpus()) and {r.shard for r in rows} <= {"a", "b"}


def test_classifiers_learn_from_few_rows(spark):
    docs = [(i, " ".join(words(i, 30)) + (" vile" if i % 2 else " kind")) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity.scored(table(spark, docs + ODD), *toxicity.train(table(spark, docs), labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(150, 200)) and 0 <= scores[900] <= 1
    docs = [(i, " ".join(w.upper() if i % 2 else w for w in words(i, 30))) for i in range(200)]
    statistics = quality.with_statistics(table(spark, docs + ODD))
    scores = {r.doc_id: r.score for r in quality.scored(statistics, quality.train(statistics, labels)).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(150, 200)) and 0 <= scores[900] <= 1


def test_languages(spark):
    made = [(i, " ".join(words(i, 20)) if i % 2 else " ".join(words(i, 20)).translate({97: 120, 98: 121}), "ab" if i % 2 else "xy") for i in range(120)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 100"))
    found = {r.doc_id: r for r in language_id.predicted(docs.unionByName(table(spark, ODD), allowMissingColumns=True), model).collect()}
    assert all(found[i].lang_pred == ("ab" if i % 2 else "xy") for i in range(100, 120))
    assert found[900].lang_pred == found[907].lang_pred == language_id.UNDETERMINED


def test_training_gives_the_memory_of_its_sample_back(spark, monkeypatch):
    pool, held = pa.default_memory_pool(), []
    before = pool.bytes_allocated()

    class Pool:
        def release_unused(self):
            held.append(pool.bytes_allocated())

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    made = [(i, ("ein Haus", "une maison")[i % 2], ("de", "fr")[i % 2]) for i in range(60)]
    language_id.train(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    assert held and held[-1] <= before


def test_texts_stay_when_no_language_is_known(spark, sf0001):
    texts = [*corpus(), (30, "日本"), (31, "12 34")]
    left = corpus_pipeline.known_language(spark, table(spark, texts), sf0001)
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, t in texts if any(map(str.isalpha, t or "")))


def test_rare_toxic_words_are_learned(spark):
    docs = table(spark, [(i, " ".join(words(i, 20)) + (" vile" if i < 2 else "")) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i < 2)) for i in range(200)], "doc_id long, label int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.scored(table(spark, [(1, "so vile"), (2, "so kind")]), *model).collect()}
    assert scores[1] > scores[2]


def test_scores_follow_the_shares_of_all_labels(spark):
    """Texts that say nothing about their class score its share, also when the sample is balanced."""
    made = [(i, " ".join(words(i, 20)), "ab" if i % 10 else "xy") for i in range(1000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id long, label int")
    scores = [r.score for r in toxicity.scored(docs, *toxicity.train(docs, labels, per_class=100)).collect()]
    assert 0.03 < sum(scores) / 1000 < 0.25
    found = language_id.predicted(docs, language_id.train(docs, per_language=100)).collect()
    likely = [r.lang_score if r.lang_pred == "ab" else 1 - r.lang_score for r in found]
    assert 0.75 < sum(likely) / 1000 < 0.97


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_copies, near_dedup.near_duplicates, repeated_passages.without_repeats, licenses.licences, quality.with_statistics,
])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_empty_tables_with_other_inputs(spark):
    none = table(spark, [])
    benchmark = spark.createDataFrame([(1, "some item")], "item_id long, text string")
    assert language_id.predicted(none, language_id.train(none)).count() == 0
    assert decontamination.leaks(none, benchmark).count() == decontamination.leaks(table(spark, ODD), benchmark.limit(0)).count() == 0
    assert pieces.round_trip(none, pieces.load_pieces()).count() == 0
    assert sharding.place(none, {"a": 1}).count() == 0
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert toxicity.scored(none, *toxicity.train(none, labels)).count() == 0


def test_the_whole_pipeline(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert len({r.doc_id for r in rows}) == len(rows) and 0.5 * len(docs) < len(rows) < len(docs)
    assert all(r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest() for r in rows)
    assert len({" ".join(docs[r.doc_id].split()) for r in rows}) == len(rows)


def shuffle_files(spark):
    """Shuffle files that a local session holds on its disk."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles())
    return {f.getName() for f in files if f.getName().startswith("shuffle_")}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count())
    for _ in range(50):  # Spark deletes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert sorted(map(tuple, rows.collect())) == [(i, 143 if i < 6 else 142) for i in range(7)]
