"""Byte-pair encoding and decoding with a merge queue.

A word's symbols form a doubly linked list.  A priority queue holds the adjacent pairs
that can merge, by merge rank and then position; an entry whose symbols have changed
since it was queued is stale and skipped.  Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import by_batches, table
from keyfold.llm.wordpieces import (PieceEncoder, Remembered, encoded_batches, gather,
                                    joined)

WORD_END = "</w>"
#: Memory of a worker for the pieces, and for the words, that it has encoded.
MOST_BYTES = 32 << 20
SLICE_BYTES = 1 << 19
DECODED_ROWS = 512
#: How a text without white space splits into words, digits and signs.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """A printable character for every byte: itself where it is printable Latin-1, else
    the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeQueueBpe:
    """Encodes words by the merges of a tokenizer file, given as text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ids = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): i
                     for i, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        self.at_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
            + ")") if self.special else None
        strings = {**{i: s for s, i in self.ids.items()},
                   **{i: s for s, i in self.special.items()}}
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]

    def word(self, word: str) -> list[int]:
        """Ids of one pre-token."""
        symbols: list[str | None] = [self.letters[b] for b in word.encode("utf-8")]
        n = len(symbols)
        symbols[-1] += WORD_END
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, queue = self.rank, []

        def offer(left: int, right: int) -> None:
            pair = (symbols[left], symbols[right])
            if (r := rank.get(pair)) is not None:
                heapq.heappush(queue, (r, left, *pair))

        for i in range(n - 1):
            offer(i, i + 1)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right == n or symbols[right] != b:
                continue
            symbols[left], symbols[right] = a + b, None
            after[left] = beyond = after[right]
            if beyond < n:
                before[beyond] = left
                offer(left, beyond)
            if before[left] >= 0:
                offer(before[left], left)
        return [self.ids[s] for s in symbols if s is not None]

    def piece(self, text: str) -> list[int]:
        """Ids of any text: special tokens as they stand, the rest in composed form and
        lower case, split into pre-tokens."""
        out: list[int] = []
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            # letter by letter: a sigma keeps one form wherever it stands
            low = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            for word in PRE_TOKENS.findall(low):
                out += self.word(word)
        return out

    def encoder(self) -> PieceEncoder:
        words = Remembered(lambda new: joined([self.word(w) for w in new]), MOST_BYTES)
        return PieceEncoder(words.encode, self.piece, MOST_BYTES)

    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """The strings of all ids end to end, a space after each, and where each ends."""
        strings = [s.encode("utf-8") + b" " for s in self.strings]
        return (np.frombuffer(b"".join(strings), np.uint8),
                np.concatenate([[0], np.cumsum([len(s) for s in strings])]))


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> tuple[PieceEncoder, tuple[np.ndarray, np.ndarray]]:
    bpe = MergeQueueBpe(vocabulary)
    return bpe.encoder(), bpe.written()


@functools.lru_cache(maxsize=1)
def _strings(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    return MergeQueueBpe(vocabulary).written()


def _texts(strings: tuple[np.ndarray, np.ndarray], ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The decoded text of every list of ids; `ends` closes the lists."""
    letters, stops = gather(*strings, ids)
    cuts = np.concatenate([[0], stops])[np.concatenate([[0], ends])].tolist()
    written = letters.tobytes()
    return pa.array([written[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])],
                    pa.binary()).cast(pa.string())


def _encode(vocabulary, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, strings = _encoder(vocabulary.value)
        for rows, ids, ends in encoded_batches(batches, encoder, SLICE_BYTES):
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.view(np.int32)))
            out = {"doc_id": rows.column("doc_id"), "ids": lists}
            if decoded:
                out["decoded"] = _texts(strings, ids, ends)
            yield pa.RecordBatch.from_pydict(out)
    return run


def _decode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _strings(vocabulary.value)
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(at, DECODED_ROWS)
                lists = rows.column("ids")
                sizes = np.asarray(pa.compute.list_value_length(lists).fill_null(0), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, _texts(strings, np.asarray(lists.flatten(), np.int64),
                                           np.cumsum(sizes))],
                    names=[*rows.schema.names, "decoded"])
    return run


def _broadcast(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())  # a file of fixed size


def encode(docs: DataFrame, vocabulary_path: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids array<int>) of every row of `docs` (doc_id, text).

    With `decoded` the ids are also decoded again, by the same worker, into a column of
    that name.  A null or empty text has no ids; white space is not encoded; repeated rows
    are encoded each; other columns are left out."""
    return docs.select("doc_id", "text").transform(
        by_batches, _encode(_broadcast(docs, vocabulary_path), decoded),
        "doc_id long, ids array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """`encoded` (doc_id, ids) plus decoded: the ids' vocabulary strings joined by a space,
    as the vocabulary names no other way; no ids give an empty text."""
    return encoded.select("doc_id", "ids").transform(
        by_batches, _decode(_broadcast(encoded, vocabulary_path)),
        "doc_id long, ids array<int>, decoded string")


def encoding_report(spark, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = encode(table(spark, data_dir, "documents"), path, decoded=True)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
