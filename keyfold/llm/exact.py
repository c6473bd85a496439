"""Exact duplicates through an extendible-hash index kept in shared files.

Every row gets a slot in the index.  Rows of one Arrow batch with equal texts share one
entry, and a task that meets a repeated text again refers to its first entry instead of
sending the text once more.  The index's directory has one bucket at first and doubles as
long as a bucket that can still split holds more entries than its capacity.  Owner tasks
each take a range of neighbouring buckets, read its entries in hash order, chain those of
equal hash and compare their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.tables import binary, bundled, by_batches, saved, unbundled, with_columns

BUCKET_ENTRIES = 8192
#: Neighbouring buckets that one owner task takes, as a power of two.
OWNER_BITS = 2
#: Bytes of repeated texts that a task remembers.
REMEMBERED_BYTES = 16 << 20

ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def normalised(text: bytes) -> bytes:
    """The text with A-Z, and only these, in lower case."""
    return text.lower()


def text_hash(digest: bytes) -> int:
    """The 63-bit hash by which the index finds a text."""
    return int.from_bytes(digest[:8], "big") >> 1


def bucket(bits: int) -> Column:
    """The directory cell of an entry, by the leading `bits` of its hash."""
    return F.shiftright("hash", 63 - bits)


def directory_bits(entries: DataFrame, capacity: int) -> int:
    """How often the directory doubles until no bucket holds more than `capacity` entries.

    Entries of one hash can't be told apart by further bits, so their bucket stays as it
    is; nor does the directory grow beyond one cell for each entry."""
    total, bits = entries.count(), 0
    while total > capacity << bits:  # some bucket is overfull whatever the hashes are
        bits += 1
    while total > 1 << bits:
        full = entries.groupBy(bucket(bits)).agg(
            F.count(F.lit(1)).alias("n"), (F.min("hash") < F.max("hash")).alias("splits")
        ).where((F.col("n") > capacity) & F.col("splits"))
        if full.isEmpty():
            break
        bits += 1
    return bits


def _slots(hasher: Callable[[bytes], int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uid = TaskContext.get().partitionId() << 33
        known: dict[bytes, tuple[int, bytes]] = {}  # first entries of texts that repeat
        held = 0
        for batch in batches:
            row = batch.column(0)
            texts = binary(row.field("text")).to_pylist()
            ids = row.field("doc_id").to_pylist()
            seen: dict[bytes, list] = {}
            out = []
            for text, doc in zip(texts, ids):
                digest = hashlib.sha256(normalised(text or b"")).digest()
                rank = (doc is not None, doc or 0, uid)
                # equal digests in one batch are equal texts only if their bytes agree,
                # which the owner task checks for whole entries; within a batch a clash
                # of two digests would show as different lengths or bytes here
                entry = seen.get(digest)
                if entry is None:
                    entry = seen[digest] = [uid, 0, rank, text or b""]
                elif normalised(entry[3]) != normalised(text or b""):
                    entry = [uid, 0, rank, text or b""]
                entry[1] += 1
                entry[2] = max(entry[2], rank)
                out.append((uid, entry, digest, hasher(digest)))
                uid += 1
            heads = [u == e[0] for u, e, _, _ in out]
            first: dict[int, int] = {}
            for digest, (entry, copies, _, text) in seen.items():
                if digest in known:
                    if normalised(known[digest][1]) == normalised(text):
                        first[entry] = known[digest][0]
                elif copies > 1 and held + len(text) <= REMEMBERED_BYTES:
                    known[digest] = entry, text
                    held += len(text)
            yield pa.RecordBatch.from_arrays([
                row,
                pa.array([u for u, *_ in out], pa.int64()),
                pa.array([e[0] for _, e, *_ in out], pa.int64()),
                pa.array([d.hex() for _, _, d, _ in out], pa.string()),
                pa.array([h for *_, h in out], pa.int64()),
                pa.array([e[1] if x else None for x, (_, e, *_) in zip(heads, out)], pa.int64()),
                pa.array([e[2][1] if x and e[2][0] else None
                          for x, (_, e, *_) in zip(heads, out)], pa.int64()),
                pa.array([e[2][2] if x else None for x, (_, e, *_) in zip(heads, out)],
                         pa.int64()),
                pa.array([first.get(u) for u, *_ in out], pa.int64()),
            ], names=["row", "uid", "entry", "text_sha256", "hash", "copies", "best_id",
                      "best_uid", "same_as"])
    return run


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries in hash order -> (entry, keep_id, keep_uid, group_size).

    Entries that refer to another one follow those with a text."""
    chain: list[list] = []  # of the current hash: [text, total, best rank, entries]
    places: dict[int, list] = {}  # entries of the current hash in the chain
    current = None
    done: list[tuple] = []

    def close() -> None:
        for _, total, (known, doc, uid), entries in chain:
            done.extend((e, doc if known else None, uid, total) for e in entries)

    def flush() -> pa.RecordBatch:
        cols = list(zip(*done)) or [[]] * 4
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols],
                                          names=["entry", "keep_id", "keep_uid", "group_size"])

    for batch in batches:
        texts = binary(batch.column(2))
        cols = [batch.column(i).to_pylist() for i in (0, 1, 3, 4, 5, 6)]
        for i, (h, entry, copies, doc, uid, same_as) in enumerate(zip(*cols)):
            if h != current:
                close()
                chain, places, current = [], {}, h
            rank = (doc is not None, doc or 0, uid)
            if same_as is None:
                text = normalised(texts[i].as_py() or b"")
                link = next((x for x in chain if x[0] == text), None)
            else:
                link = places[same_as]
            if link is None:
                places[entry] = [text, copies, rank, [entry]]
                chain.append(places[entry])
            else:
                places[entry] = link
                link[1] += copies
                link[2] = max(link[2], rank)
                link[3].append(entry)
        yield flush()
    close()
    yield flush()


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES,
                     hasher: Callable[[bytes], int] = text_hash) -> DataFrame:
    """`docs` (doc_id, text, any others) with the group of equal texts of every row.

    Adds keep_id (doc_id of the row that stays: the largest), group_size, kept and
    text_sha256.  Texts are equal when they agree after lower-casing A-Z; a null text is
    an empty one.  Of rows that also share their doc_id one stays.  A null doc_id ranks
    below all others; keep_id is null where a whole group has none.  An empty table
    gives an empty result.  An input column with the name of an added one is replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = T.StructType(rows.schema.fields + T._parse_datatype_string(
        "uid long, entry long, text_sha256 string, hash long, copies long, best_id long, "
        "best_uid long, same_as long").fields)
    index = saved(rows.transform(by_batches, _slots(hasher), schema), "text-index")
    entries = index.where("copies is not null")
    bits = max(0, directory_bits(entries, capacity) - OWNER_BITS)
    groups = (
        entries.select(
            "hash", "entry", F.when(F.col("same_as").isNull(), F.col("row.text")).alias("text"),
            "copies", "best_id", "best_uid", "same_as")
        .repartitionById(1 << bits, bucket(bits).cast("int"))
        .sortWithinPartitions("hash", F.asc_nulls_first("same_as"))
        .transform(by_batches, _resolve, "entry long, keep_id long, keep_uid long, group_size long")
    )
    out = index.join(groups, "entry").withColumn("kept", F.col("uid") == F.col("keep_uid"))
    return with_columns(docs, out, ADDED)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of equal texts, and its columns as they were."""
    marked = exact_duplicates(bundled(docs, "doc_id", "text"))
    return unbundled(marked.where("kept"), docs, "doc_id", "text")


def duplicate_report(spark, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    from keyfold.llm.tables import table

    return exact_duplicates(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *ADDED)
