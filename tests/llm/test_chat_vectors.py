"""Conversations, embeddings and components against plain restatements."""

import hashlib

import numpy as np
import pytest

pytest.importorskip("keyfold.llm")

from keyfold.llm import chat, embeddings
from keyfold.llm.components import components

#: Made up: chat turns with control strings, escapes and empty texts.
TEXTS = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>", "<\\\\|x|> [\\INST]", "", "a\nb", "é\U0001F600"]


def test_escaping_is_reversible_and_hides_controls():
    for text in TEXTS:
        assert chat.unescape(chat.escape(text)) == text
        assert chat.parse(chat.render("us\\er\n", text)) == ("us\\er\n", text)
        for control in ("</s>", "[INST]", "[/INST]", "<|end|>"):
            assert control not in chat.escape(text)


def test_log_folds_to_final_messages(spark):
    events = [  # made up, out of order
        (1, 1, 2, "assistant", "delta", " there"), (1, 0, 0, "user", "delta", "hey"),
        (1, 1, 0, "assistant", "delta", "wrong"), (1, 1, 1, "assistant", "regenerate", "hello"),
        (1, 0, 1, "user", "edit", "hi"), (2, 0, 0, None, "delta", None),
    ]
    df = spark.createDataFrame(
        events, "conv_id long, message int, seq int, role string, event string, text string")
    turns = chat.format_conversations(df)
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1]["turns_sha256"] == digest("user\nhi\nassistant\nhello there\n")
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (11, digest("hello there"))
    assert found[2]["turns_sha256"] == digest("\n\n") and found[2]["n_turns"] == 1
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, None)]
    found = components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("block_rows", [1000, 60])
def test_vectors_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = [(base[i % 30] + rng.normal(size=16) * 0.15).astype(np.float32) for i in range(200)]
    vectors += [vectors[3]] * 4 + [vectors[5] * np.float32(1e-30), vectors[5] * np.float32(1e18)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    alone = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16,
             [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(alone)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.9
    root = np.arange(len(link))
    for _ in range(len(link)):
        root = np.array([root[row].min() for row in link])
    want = {i: (link[i].sum() - 1, root[i], root[i] == i) for i in range(len(link))}
    want |= {1000 + i: (0, 1000 + i, True) for i in range(len(alone))}
    found = embeddings.near_duplicate_vectors(df, block_rows=block_rows).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(rows)


def test_codes_bound_their_products():
    rng = np.random.default_rng(2)
    u = rng.normal(size=(300, 64))
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    codes, scale, norm, lost = embeddings.quantised(u)
    coded = (codes * scale[:, None]) @ (codes * scale[:, None]).T
    assert (np.abs(u @ u.T - coded) <= lost[:, None] * norm + lost + 1e-12).all()
