"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the
longest as fit, then one for each set bit of the rest.  Every piece is a sequence of its
own, so no sequence crosses documents and none needs padding.  Sequences of one length
form a bucket, from which a trainer draws batches of equal shape.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import by_batches, table
from keyfold.llm.wordpieces import Encoded, PieceEncoder, encoded_batches
from keyfold.session import work_dir

END_OF_DOCUMENT = 1
WORDS_PER_CALL = 500
#: Memory of a worker for pieces that it has encoded.
MOST_BYTES = 128 << 20


@functools.lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> PieceEncoder:
    """An encoder that takes its ids from the tokenizers library.

    `vocabulary` is the text of a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    whole = Tokenizer.from_str(vocabulary)
    whole.no_truncation()
    whole.no_padding()
    words_only = Tokenizer(whole.model)
    words_only.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    closes = np.zeros(whole.get_vocab_size() + 1, bool)
    for token, i in whole.get_vocab(with_added_tokens=False).items():
        closes[i] = token.endswith("</w>")

    def encode_words(words: list[str]) -> Encoded:
        found = []
        for at in range(0, len(words), WORDS_PER_CALL):
            own = words_only.encode_batch_fast(
                [" ".join(words[at:at + WORDS_PER_CALL])], add_special_tokens=False)
            found.append(np.array(own[0].ids, np.uint32))
        ids = np.concatenate(found) if found else np.empty(0, np.uint32)
        return ids, np.flatnonzero(closes[ids]) + 1

    return PieceEncoder(
        encode_words, lambda piece: whole.encode(piece, add_special_tokens=False).ids, MOST_BYTES)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, falling, that add up to `tokens`; none is over `longest`."""
    out = [longest] * (tokens // longest)
    rest = tokens % longest
    return out + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _pack(vocabulary, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        encoder = library_encoder(vocabulary.value)
        for rows, ids, ends in encoded_batches(batches, encoder):
            # room for the closing id after each document's own
            stream = np.insert(ids, ends, END_OF_DOCUMENT).astype("<u4")
            sizes = np.diff(ends, prepend=0) + 1
            cuts = [piece_lengths(int(n), longest) for n in sizes]
            length = np.array([n for own in cuts for n in own], np.int64)
            owner = np.repeat(np.arange(len(cuts)), [len(own) for own in cuts])
            stops = np.cumsum(length)
            start = stops - length - (np.cumsum(sizes) - sizes)[owner]
            tokens = pa.Array.from_buffers(pa.large_binary(), len(length), [
                None, pa.py_buffer(np.concatenate([[0], stops * 4]).astype(np.int64)),
                pa.py_buffer(stream)])
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").take(pa.array(owner)), pa.array(start),
                pa.array(length), tokens.cast(pa.binary()), pa.array(sizes[owner]),
                pa.array(sequence + np.arange(len(length))),
                pa.array(np.zeros(len(length), np.int64)),
            ], names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id",
                      "offset"])
            sequence += len(length)
    return run


def pack(docs: DataFrame, vocabulary_path: str, longest: int = 2048) -> DataFrame:
    """One row per piece of every document (doc_id, text).

    tokens holds the piece's ids as little-endian unsigned 32-bit numbers; start is how
    many of the document's ids come before it; sequence_id is unique and offset 0, as
    each piece is a whole sequence.  A null or empty text still has its closing id and
    gives one piece.  An empty table gives no piece.  Other columns are left out."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())  # a file of fixed size
    return docs.select("doc_id", F.col("text")).transform(by_batches, 
        _pack(vocabulary, longest),
        "doc_id long, start long, length long, tokens binary, doc_tokens long, "
        "sequence_id long, offset long")


def bucketed(pieces: DataFrame, path: str | None = None) -> DataFrame:
    """The sequences, written with one folder for each length and read back.

    A trainer that wants batches of one shape reads one folder.  Without `path` they go to
    a new folder of the shared work folder."""
    path = path or work_dir(pieces.sparkSession, "sequences")
    pieces.write.partitionBy("length").parquet(path)
    others = pieces.drop("length").schema.add("length", pieces.schema["length"].dataType)
    return pieces.sparkSession.read.schema(others).parquet(path).select(*pieces.columns)


def packed_report(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where every token of every document went, piece by piece."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_report(bucketed(pack(table(spark, data_dir, "documents"), path)))
