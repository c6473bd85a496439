"""Language identification by sparse logistic regression on character n-grams.

A text's features are its TF-IDF weighted character n-grams, hashed to a fixed number of
dimensions.  Document frequencies and label counts come from all labelled texts; the
weights are fitted on a bounded sample by follow-the-regularised-leader with L1 and L2
penalties, which leaves most of them at zero.  A temperature fitted on sample rows that
the training did not see turns the scores into calibrated probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.tables import by_batches, table, with_columns

DIMENSIONS = 1 << 15
LONGEST_NGRAM = 3
#: Labelled texts per language that the weights are fitted on, at most.
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"

_SALT = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 12
_LETTERS = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool,
                       sys.maxunicode + 1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(dimension, count) of the text's n-grams of one to three characters."""
    points = _code_points(f" {text.lower()} ").astype(np.uint64)
    total = np.zeros(DIMENSIONS, np.int64)
    key = np.zeros(len(points), np.uint64)
    for n in range(min(LONGEST_NGRAM, len(points))):
        key = key[:len(points) - n] + (points[n:] + np.uint64(n + 1)) * _SALT[n]
        total += np.bincount(((key * _SPREAD) >> np.uint64(49)).astype(np.int64),
                             minlength=DIMENSIONS)
    found = np.flatnonzero(total)
    return found, total[found]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(dimension, weight) with logarithmic counts, scaled to unit length."""
    found, counts = ngram_counts(text)
    weights = (1 + np.log(counts)) * idf[found]
    norm = np.sqrt(weights @ weights)
    return found, weights / norm if norm else weights


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.001, epochs: int = 2,
             ) -> np.ndarray:
    """Weights (dimension x class) from rows of (dimensions, values, class)."""
    z = np.zeros((DIMENSIONS, classes))
    n = np.zeros((DIMENSIONS, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 10, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
            for t in tried]
    return float(tried[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); 'und' and 0 for a text without a letter."""
        if not text or not self.languages or not _LETTERS[_code_points(text)].any():
            return UNDETERMINED, 0.0
        at, x = tf_idf(text, self.idf)
        p = softmax(x @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(DIMENSIONS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            seen[ngram_counts(text.as_py())[0]] += 1
    parts = seen.reshape(-1, _SLICE)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])],
        names=["part", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()),
         pa.array([c.tobytes() for c in total.values()], pa.binary())],
        names=["part", "counts"])


def _features(idf: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tf_idf(t.as_py(), idf) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([a.astype(np.uint16).tobytes() for a, _ in found], pa.binary()),
                pa.array([x.astype(np.float32).tobytes() for _, x in found], pa.binary()),
            ], names=["lang", "at", "x"])
    return run


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages of `labelled` (doc_id, text, lang); rows with a null text
    or language do not count.  Without any row it knows no language."""
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    parts = (rows.select("text").transform(by_batches, _document_frequencies, "part int, counts binary")
             .repartition("part").transform(by_batches, _summed, "part int, counts binary").collect())
    seen = np.zeros((DIMENSIONS // _SLICE, _SLICE), np.int64)
    for part, own in parts:  # DIMENSIONS numbers in all
        seen[part] = np.frombuffer(own, np.int64)
    total = sum(counts.values())
    idf = np.log((1 + total) / (1 + seen.ravel())) + 1
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], idf, np.zeros((DIMENSIONS, 0)), 1.0)
    # a little over the wanted share by hash, then exactly the first per language
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30))
    share = F.create_map(*[x for lang, n in counts.items() for x in (
        F.lit(lang), F.lit(int(min(1.0, 1.3 * per_language / n + 50 / n) * (1 << 30))))])
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    sample = (rows.withColumn("draw", draw).where(F.col("draw") <= share[F.col("lang")])
              .withColumn("place", first).where(F.col("place") <= per_language)
              .orderBy("draw", "doc_id")
              .select("lang", "text").transform(by_batches, _features(idf), "lang string, at binary, x binary")
              .collect())  # at most per_language rows for each language
    fitted = [(np.frombuffer(r["at"], np.uint16).astype(np.int64),
               np.frombuffer(r["x"], np.float32).astype(float), languages.index(r["lang"]))
              for r in sample]
    held = fitted[::5] if len(fitted) >= 50 else []
    weights = fit_ftrl([r for i, r in enumerate(fitted) if not held or i % 5], len(languages))
    scores = np.array([x @ weights[at] for at, x, _ in held]).reshape(len(held), len(languages))
    return LanguageModel(languages, idf, weights.astype(np.float32),
                         fit_temperature(scores, np.array([c for *_, c in held], int)))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch.column(0).field("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=["row", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` plus lang_pred and score, read from the text alone.

    A text that is null, empty or has no letter gets 'und' and 0.  Equal texts get equal
    results; an empty table gives an empty result; input columns named like the added
    ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed number of dimensions
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = T.StructType(rows.schema.fields + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return with_columns(docs, rows.transform(by_batches, _predict(shared), schema), ["lang_pred", "score"])


def held_out() -> Column:
    """Rows that no model learns from: a quarter, by the checksum of their doc_id."""
    return F.coalesce(
        F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2,
        F.lit(False))


def languages_report(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """`docs` without the rows whose language cannot be told: no letter, or a probability
    below `least`.  Where no language is labelled, only texts without letters go."""
    model = fit(docs.select("doc_id", "text", "lang").where(~held_out()))
    whole = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"))
    if not model.languages:
        return whole.where(F.col("text").rlike(r"\p{L}")).select("whole.*")
    return identify(whole, model).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("whole.*")
