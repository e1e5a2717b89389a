"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams (one to three
characters). Document frequencies come from all training texts. The model is
trained by follow-the-regularised-leader with an elastic-net penalty on a bounded
sample of labelled texts, and a temperature fitted on sampled texts that it was
not trained on turns its outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import fold, map_batches
from quotemill.llm.ftrl import FtrlProximal, softmax, temperature
from quotemill.session import read_table

#: Buckets of hashed character n-grams.
BUCKETS = 1 << 14
#: Labelled texts per language that the model is fitted on, on average at most.
SAMPLE_PER_LANGUAGE = 1_000
UNDETERMINED = "und"
#: Characters of a text that are hashed at once.
PIECE_CHARACTERS = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed n-grams of one to three characters, for the whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text}"
    for at in range(0, len(text), PIECE_CHARACTERS):
        again = min(at, 2)  # characters of the piece before, for n-grams that reach back into it
        piece = text[at - again : at + PIECE_CHARACTERS].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(31) + one[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + one[2:]
        for hashes in (one[again:], two[again // 2 :] * np.uint32(0xC2B2AE35), three * np.uint32(0x27D4EB2F)):
            counts += np.bincount(hashes >> np.uint32(32 - 14), minlength=BUCKETS)
    return counts


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition: in how many texts each n-gram occurs; bucket -1 counts the texts."""
    texts, found = 0, np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            found += ngram_counts(text.as_py() or "") > 0
            texts += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, BUCKETS)), pa.array(np.r_[texts, found])], ["bucket", "texts"]
    )


class LanguageModel:
    """A trained model; small enough to travel with the tasks."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf = languages, idf.astype(np.float32)
        self.weights = np.zeros((BUCKETS + 1, max(1, len(languages))), np.float32)
        self.temperature = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and TF-IDF values of a text, scaled to length 1."""
        counts = ngram_counts(text)
        buckets = np.flatnonzero(counts)
        values = np.log1p(counts[buckets]) * self.idf[buckets]
        return buckets, values / max(float(np.sqrt(values @ values)), 1e-9)

    def logits(self, text: str) -> np.ndarray:
        buckets, values = self.vector(text)
        return values @ self.weights[buckets] + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        likely = softmax(self.logits(text) / self.temperature)
        best = int(likely.argmax())
        return self.languages[best], float(likely[best])


VECTORS = "doc_id long, lang string, buckets array<long>, tfidf array<double>"


def vectors(model: LanguageModel):
    """A function from Arrow batches of labelled texts to their TF-IDF vectors, which
    have at most ``BUCKETS`` entries however long a text is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.vector(text.as_py()) for text in batch.column("text")]
            buckets = pa.array([b for b, _ in found], pa.list_(pa.int64()))
            tfidf = pa.array([v for _, v in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), buckets, tfidf], ["doc_id", "lang", "buckets", "tfidf"]
            )

    return run


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``.

    Document frequencies count every row; the weights are fitted on about
    ``per_language`` rows of each language, drawn by a hash of ``doc_id``. The biases
    then make up for the languages' different sampling rates, so that scores follow
    their shares among all labelled rows. Rows without text or language carry no label.
    """
    frequencies = (
        map_batches(docs.select("text"), document_frequencies, "bucket long, texts long")
        .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas().set_index("bucket")["texts"]
    )
    frequencies = frequencies.reindex(range(-1, BUCKETS), fill_value=0).to_numpy()
    idf = np.log((1 + frequencies[0]) / (1 + frequencies[1:])) + 1

    labelled = docs.where("lang IS NOT NULL AND length(text) > 0")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    model = LanguageModel(sorted(sizes), idf)
    if not sizes:
        return model
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    rates = {language: min(1.0, per_language / sizes[language]) for language in model.languages}
    share = F.lit(0.0)
    for language, rate in rates.items():
        share = F.when(F.col("lang") == language, rate).otherwise(share)
    drawn = labelled.where(draw < share).select("doc_id", "text", "lang")
    fit(model, rates, map_batches(drawn, vectors(model), VECTORS).toArrow())
    pa.default_memory_pool().release_unused()  # Arrow would keep the memory of the sample
    return model


def fit(model: LanguageModel, rates: dict[str, float], sample: pa.Table) -> None:
    """Set the weights and the temperature of ``model`` by the vectors in ``sample``,
    which holds the share ``rates`` of each language's rows."""
    sample = sample.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    rows = [
        (buckets.values.to_numpy(), values.values.to_numpy(), model.languages.index(language.as_py()))
        for buckets, values, language in zip(sample["buckets"], sample["tfidf"], sample["lang"])
    ]
    tune = rows[::5] if len(rows) >= 50 else []
    learn = [r for i, r in enumerate(rows) if i % 5] if tune else rows
    fitted = FtrlProximal(BUCKETS, len(model.languages), alpha=0.5, l1=0.02, l2=0.1).fit(learn, epochs=4)
    model.weights = fitted.weights().astype(np.float32)
    logits = np.array([v @ model.weights[b] + model.weights[-1] for b, v, _ in tune])
    model.temperature = temperature(logits, np.array([label for *_, label in tune], int))
    model.weights[-1] -= model.temperature * np.log(list(rates.values()))


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the added columns ``lang_pred`` and ``lang_score`` (0 to 1).

    The prediction is ``und`` with score 0 for a null text or one without a
    letter. Columns of ``docs`` by those names are replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"],
            )

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return map_batches(docs, predict, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that never saw a fifth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold(5) == 0
    model = train(docs.where(~held_out))
    return predicted(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )
