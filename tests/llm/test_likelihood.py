"""Lattice scores against all segmentations of a word, and corpus counts against Python."""

import functools
import math
import os
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("keyfold.llm")

from pyspark.sql import functions as F

from keyfold.llm import likelihood

#: Made-up texts, with nulls, blanks, marks of the vocabulary itself and a very long word.
TEXTS = ["The cat sat", "the CAT  ran\tÉtude", None, "", " \n", "▁odd ▁▁ \U0001F600 \0 x",
         "ab" * 40_000, "the cat sat", "unseen wordings here"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_a_word_sums_all_its_segmentations(path):
    with open(path, "rb") as f:
        model = f.read()
    _, pieces, single, longest = likelihood.vocabulary(model)
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(32_001)))
    lattice = likelihood.Lattice(model, weights)

    def summed(word):
        text = "▁" + word

        @functools.cache
        def rest(at):
            if at == len(text):
                return 1.0
            total = 0.0
            for end in range(at + 1, min(len(text), at + longest) + 1):
                piece = text[at:end]
                if "▁" not in piece[at == 0:] and piece in pieces:
                    total += math.exp(weights[pieces[piece]]) * rest(end)
            if text[at] not in pieces or (at and text[at] == "▁"):
                spelt = sum(weights[single[b]] for b in text[at].encode())
                total += math.exp(spelt) * rest(at + 1)
            return total

        return math.log(rest(0))

    for word in ["the", "internationally", "x", "é\U0001F600z", "a▁the", "▁", "\0", "don't."]:
        assert lattice.score(word) == pytest.approx(summed(word), rel=1e-9)
    assert math.isfinite(lattice.score("ab" * 40_000))


@pytest.mark.parametrize("common", [0, 1 << 17])
def test_scores_match_plain_counts(spark, path, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    found = {r["doc_id"]: r for r in likelihood.text_scores(df, F.col("doc_id") >= 7, path).collect()}
    words = [likelihood.words((t or "").encode()) for t in TEXTS]
    counts = Counter(w for own in words[:7] for w in own)
    total, distinct = sum(counts.values()) + 7, len(counts) + 1
    chance = lambda c: math.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))
    assert len(found) == len(TEXTS)
    for i, own in enumerate(words):
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i >= 7, len(own) + 1, total)
        assert r["n_known"] == sum(w in counts for w in own) + 1
        assert r["base_score"] == pytest.approx(sum(chance(counts[w]) for w in own) + chance(7))
        assert r["score"] < 0
    assert found[7]["score"] == pytest.approx(found[0]["score"])
    assert found[7]["score"] > found[8]["score"]


def test_no_training_text_and_no_text(spark, path):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    only = likelihood.text_scores(df, F.lit(True), path).first()
    assert (only["n_tokens"], only["n_known"], only["train_tokens"]) == (3, 0, 0)
    assert likelihood.text_scores(df.limit(0), F.lit(True), path).count() == 0
