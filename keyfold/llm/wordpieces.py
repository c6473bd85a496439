"""Token ids of whole texts under a byte-level BPE vocabulary with word ends.

Such a vocabulary never joins tokens across white space, so a text's ids are those of
its space-separated pieces in order.  Corpora repeat their pieces: each worker encodes a
piece once and then looks it up, until what it remembers reaches a fixed size in bytes.
How a word is encoded is a parameter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa

from keyfold.llm.tables import binary, slices

#: Memory for remembered pieces or words after which a worker starts afresh, and what an
#: entry takes beside its text.
MOST_BYTES = 48 << 20
ENTRY_BYTES = 160
#: Texts are encoded in slices of this many bytes.
SLICE_BYTES = 2 << 20

#: Lines with a lower-case Latin word, then ASCII signs other than the apostrophe: pieces of
#: this form always split between the word and the signs.  Other lines are matched whole.
_PLAIN = re.compile(r"^(?:([a-zß-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)|(.+))$", re.MULTILINE)

#: Ids of many texts end to end, and the end of each text's ids.
Encoded = tuple[np.ndarray, np.ndarray]


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, key: Hashable) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


class Remembered:
    """The ids of every key met so far; new ones are encoded a batch at a time."""

    def __init__(self, encode: Callable[[list], Encoded], most: int = MOST_BYTES):
        self.encode_new, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.values, self.used = np.empty(1 << 16, np.uint32), 0
        self.ends = np.zeros(1 << 12, np.int64)  # ends[i + 1] closes the ids of key i
        self.held = 0

    def _learn(self) -> None:
        first, new = len(self.numbers) - len(self.numbers.new), self.numbers.new
        ids, ends = self.encode_new(new)
        if self.used + len(ids) > len(self.values):
            self.values = np.resize(self.values, max(self.used + len(ids), 3 * len(self.values) // 2))
        if len(self.numbers) + 1 > len(self.ends):
            self.ends = np.resize(self.ends, 3 * len(self.numbers) // 2 + 1)
        self.values[self.used:self.used + len(ids)] = ids
        self.ends[first + 1:first + 1 + len(new)] = self.used + ends
        self.used += len(ids)
        self.held += ENTRY_BYTES * len(new) + sum(map(len, new)) + 4 * len(ids)
        self.numbers.new = []

    def encode(self, keys: list) -> Encoded:
        if self.held > self.most:
            self._forget()
        which = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        if self.numbers.new:
            self._learn()
        return gather(self.values, self.ends, which)


def gather(values: np.ndarray, ends: np.ndarray, which: np.ndarray):
    """The chosen lists end to end, and the end of each in the result."""
    begin = ends[which]
    size = ends[which + 1] - begin
    stops = np.cumsum(size)
    total = int(stops[-1]) if len(stops) else 0
    return values[np.repeat(begin - stops + size, size) + np.arange(total)], stops


def joined(lists: list[list[int]]) -> Encoded:
    """Lists of ids end to end."""
    ends = np.cumsum([len(ids) for ids in lists], dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.fromiter((i for ids in lists for i in ids), np.uint32, total), ends


class PieceEncoder:
    """encode_words: ids of many words, each known to be a single pre-token;
    encode_piece: ids of any text without ASCII white space."""

    def __init__(self, encode_words: Callable[[list[str]], Encoded],
                 encode_piece: Callable[[str], list[int]], most: int = MOST_BYTES):
        self.encode_words, self.encode_piece = encode_words, encode_piece
        self.pieces = Remembered(self._encode_pieces, most)

    def _encode_pieces(self, pieces: list[bytes]) -> Encoded:
        lines = _PLAIN.findall(b"\n".join(pieces).decode("utf-8", "replace").lower())
        words, counts, others = [], np.ones(len(pieces), np.int64), []
        for i, (word, signs, other) in enumerate(lines):
            if other:
                others.append(i)
                counts[i] = 0
                continue
            words.append(word)
            if signs:
                words.append(signs)
                counts[i] = 2
        ids, word_ends = self.encode_words(words)
        ends = np.concatenate([[0], word_ends])[np.cumsum(counts)]
        if not others:
            return ids, ends
        own, own_ends = joined([self.encode_piece(pieces[i].decode("utf-8", "replace"))
                                for i in others])
        sizes = np.diff(ends, prepend=0)
        sizes[others] = np.diff(own_ends, prepend=0)
        other = np.zeros(len(pieces), bool)
        other[others] = True
        from_others = np.repeat(other, sizes)
        out = np.empty(len(from_others), np.uint32)
        out[from_others], out[~from_others] = own, ids
        return out, np.cumsum(sizes)

    def encode(self, texts: list[bytes]) -> Encoded:
        """All ids of the texts end to end, and the end of each text's ids."""
        found: list[bytes] = []
        counts = []
        for text in texts:
            own = text.split()
            counts.append(len(own))
            found += own
        ids, stops = self.pieces.encode(found)
        return ids, np.concatenate([[0], stops])[np.cumsum(counts, dtype=np.int64)]


def encoded_batches(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder,
                    slice_bytes: int = SLICE_BYTES):
    """(rows of a slice, ids, ends) for the `text` column of each batch, by slices."""
    for batch in batches:
        texts = binary(batch.column("text"))
        for start, own in slices(texts, slice_bytes):
            yield (batch.slice(start, len(own)), *encoder.encode(own))
