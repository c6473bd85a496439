"""Scoring texts with a subword lattice: the probability of a text over all segmentations.

A text is its words in order and one end mark.  A word can be cut into the pieces of an
existing vocabulary in many ways; its probability is the sum over all of them, taken by a
forward recursion in log space.  Pieces don't cross words, so a text's log probability is the
sum over its words, and each distinct word is scored once for the whole corpus.

The pieces come from a vocabulary file; their probabilities are counted over the training
texts.  A plain word model (add-0.1 smoothing) is scored beside the lattice as a baseline.

Word counts stay a distributed table.  Only the scores of the most common words, a fixed
number of short words, are sent to all workers; all other words meet their scores in a join.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import binary, by_batches, saved, slices, table

#: Words whose scores every worker gets, and the bytes that such a word may have.
COMMON_WORDS = 1 << 17
COMMON_BYTES = 32
#: Distinct words that a worker counts before it passes them on.
MOST_COUNTED = 1 << 19
#: Distinct words that one task scores, about.
TASK_WORDS = 1 << 18
SMOOTHING = 0.1
START = "▁"
#: Stands for a mark inside a word; no UTF-8 text holds it.
INNER_MARK = "\ud800"
WORDS_PER_CALL = 4096


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case; ASCII white space parts them."""
    return text.lower().split()


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes):
    """(processor, piece ids by text, ids of the 256 single bytes, longest piece)."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    size = processor.vocab_size()
    pieces, single = {}, [0] * 256
    for i in range(size):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            single[int(piece[3:5], 16)] = i
        elif not (processor.is_control(i) or processor.is_unknown(i) or START in piece[1:]):
            pieces[piece] = i
    return processor, pieces, single, max(map(len, pieces))


class Lattice:
    """log10 probabilities of words, given those of the vocabulary's pieces."""

    def __init__(self, model: bytes, log_probabilities: np.ndarray):
        _, pieces, self.single, self.longest = vocabulary(model)
        self.single = [float(log_probabilities[i]) for i in self.single]
        # every beginning of a piece leads on; those that are no piece have no weight
        self.ahead: dict[str, float | None] = {}
        for piece, i in pieces.items():
            for end in range(1, len(piece)):
                self.ahead.setdefault(piece[:end], None)
            self.ahead[piece] = float(log_probabilities[i])

    def score(self, word: str) -> float:
        """Natural log of the summed probability of all ways to cut the word."""
        text = START + word.replace(START, INNER_MARK)  # a literal mark is spelt in bytes
        ahead, room = self.ahead, self.longest + 1
        reached: list[list[float]] = [[] for _ in range(room)]  # by end, a ring
        total = 0.0
        for begin in range(len(text)):
            if begin:
                here = reached[begin % room]
                if len(here) == 1:
                    total = here[0]
                else:
                    top = max(here)
                    total = top + math.log(sum([math.exp(x - top) for x in here]))
                here.clear()
            own = ahead.get(text[begin])
            if own is None:
                char = START if text[begin] == INNER_MARK else text[begin]
                own = sum([self.single[b] for b in char.encode("utf-8", "replace")])
            reached[(begin + 1) % room].append(total + own)
            if text[begin] not in ahead:
                continue
            for end in range(begin + 2, min(begin + self.longest, len(text)) + 1):
                piece = text[begin:end]
                if piece not in ahead:
                    break
                weight = ahead[piece]
                if weight is not None:
                    reached[end % room].append(total + weight)
        last = reached[len(text) % room]
        top = max(last)
        return top + math.log(sum(math.exp(x - top) for x in last))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts -> (word, all its occurrences, those in training texts)."""
    every, trained = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        found = list(every)
        out = pa.RecordBatch.from_arrays(
            [pa.array(found, pa.binary()), pa.array([every[w] for w in found], pa.int64()),
             pa.array([trained[w] for w in found], pa.int64())],
            names=["word", "everywhere", "trained"])
        every.clear()
        trained.clear()
        return out

    for batch in batches:
        texts, training = binary(batch.column("text")), batch.column("training").to_pylist()
        for start, own in slices(texts):
            for text, used in zip(own, training[start:start + len(own)]):
                found = words(text)
                every.update(found)
                if used:
                    trained.update(found)
            if len(every) > MOST_COUNTED:
                yield flush()
    yield flush()


def _piece_counts(model):
    """(word, trained) -> how often the vocabulary's own segmentation uses each piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, *_ = vocabulary(model.value)
        totals = np.zeros(processor.vocab_size())
        for batch in batches:
            counts = np.asarray(batch.column("trained"))
            texts = batch.column("word").to_pylist()
            for at in range(0, len(texts), WORDS_PER_CALL):
                own = processor.encode(
                    [w.decode("utf-8", "replace") for w in texts[at:at + WORDS_PER_CALL]],
                    num_threads=1)
                sizes = [len(ids) for ids in own]
                ids = np.fromiter((i for one in own for i in one), np.int64, sum(sizes))
                totals += np.bincount(ids, np.repeat(counts[at:at + WORDS_PER_CALL], sizes),
                                      len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[used].astype(np.int64))], names=["piece", "uses"])
    return run


def _score_words(model, log_probabilities):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model.value, log_probabilities.value)
        for batch in batches:
            scores = [lattice.score(w.decode("utf-8", "replace")) / math.log(10)
                      for w in batch.column("word").to_pylist()]
            yield batch.append_column("lattice", pa.array(scores, pa.float64()))
    return run


def _score_texts(common):
    """Texts -> their tokens and what the common words add, with all other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = binary(batch.column("text"))
            for start, own in slices(texts):
                out = []
                for text in own:
                    found = words(text)
                    seen = base = lattice = 0
                    others = []
                    for word, n in Counter(found).items():
                        score = known.get(word)
                        if score is None:
                            others.append({"word": word, "n": n})
                        else:
                            seen += n * score[0]
                            base += n * score[1]
                            lattice += n * score[2]
                    out.append((row, len(found), seen, float(base), float(lattice), others))
                    row += 1
                ids, tokens, seen, base, lattice, others = zip(*out)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids), batch.column("doc_id").slice(start, len(own)),
                    batch.column("held_out").slice(start, len(own)),
                    pa.array(tokens, pa.int64()), pa.array(seen, pa.int64()), pa.array(base),
                    pa.array(lattice),
                    pa.array(others, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))),
                ], names=["row", "doc_id", "held_out", "words", "known", "base", "lattice", "others"])
    return run


def text_scores(docs: DataFrame, held_out: Column, model_path: str) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per document.

    Tokens are a text's words and one end mark; rows where `held_out` isn't true train both
    models.  n_known counts the tokens that the training texts hold, train_tokens all of
    theirs.  base_score is the plain word model's log10 probability, score the lattice's.

    A null text is an empty one: only its end mark is scored.  Characters outside the
    vocabulary are spelt in bytes, so every word has a probability.  Equal doc_ids stay
    separate rows.  Without any training text all words are unknown and all pieces equally
    likely.  An empty table gives an empty result; other columns are left out."""
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())  # a file of fixed size
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = saved(
        rows.select("text", (~F.col("held_out")).alias("training"))
        .transform(by_batches, _count, "word binary, everywhere long, trained long")
        .groupBy("word").agg(F.sum("everywhere").alias("everywhere"), F.sum("trained").alias("trained")),
        "words")
    texts = rows.agg(F.count_if(~F.col("held_out"))).first()[0]
    found, distinct, total = counted.agg(
        F.count(F.lit(1)), F.count_if(F.col("trained") > 0), F.coalesce(F.sum("trained"), F.lit(0))).first()
    distinct, total = distinct + (texts > 0), total + texts  # with the end mark
    tasks = max(spark.sparkContext.defaultParallelism, found // TASK_WORDS)
    counted = counted.repartition(tasks, "word")  # scoring words takes longer than reading them
    uses = counted.where("trained > 0").select("word", "trained").transform(
        by_batches, _piece_counts(model), "piece long, uses long")
    size = vocabulary(model.value)[0].vocab_size()
    counts = np.zeros(size + 1)
    counts[size] = texts
    for piece, n in uses.groupBy("piece").agg(F.sum("uses")).collect():  # one row per piece
        counts[piece] = n
    weights = np.log((counts + SMOOTHING) / (counts.sum() + SMOOTHING * len(counts)))
    base = lambda n: F.log10((n + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    scored = saved(
        counted.transform(by_batches, _score_words(model, spark.sparkContext.broadcast(weights)),
                          "word binary, everywhere long, trained long, lattice double")
        .select("word", "everywhere", (F.col("trained") > 0).cast("long").alias("known"),
                base(F.col("trained")).alias("base"), "lattice"),
        "word-scores")
    common = spark.sparkContext.broadcast({
        bytes(r[0]): r[1:] for r in scored.where(F.octet_length("word") <= COMMON_BYTES)
        .orderBy(F.desc("everywhere"), "word").limit(COMMON_WORDS)
        .select("word", "known", "base", "lattice").collect()})
    started = saved(
        rows.transform(
            by_batches, _score_texts(common),
            f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
            "words long, known long, base double, lattice double, "
            "others array<struct<word:binary,n:long>>"),
        "text-scores")
    rest = started.select("row", F.inline("others")).join(
        scored.select("word", "known", "base", "lattice"), "word").select(
        "row", *[(F.col("n") * F.col(c)).alias(c) for c in ("known", "base", "lattice")])
    ends = weights[size] / math.log(10)
    whole = started.drop("others").unionByName(rest, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        *[F.sum(c).alias(c) for c in ("words", "known", "base", "lattice")])
    return whole.select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(texts > 0)).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + base(F.lit(texts))).alias("base_score"),
        (F.col("lattice") + F.lit(float(ends))).alias("score"))


def document_scores(spark, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How likely every document is, learnt from nine tenths of them."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return text_scores(table(spark, data_dir, "documents"), tenth, path)
