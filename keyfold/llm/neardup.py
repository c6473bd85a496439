"""Documents whose sets of word shingles are similar, by several global token orders.

Two sets of Jaccard similarity t differ in a bounded number of shingles.  The shingle
universe is therefore cut into more parts than that bound, so that two similar sets
agree completely in some part that is not empty.  In that part they have the same first
token under every global order, so the first tokens under all orders together make the
part's key: only documents that pass every order's prefix filter in one part meet.  A
set too small or uneven for this rule also sends its plain prefix under one order.
Similar sets agree in many parts, chance meetings in few: documents that meet compare one
byte for each part, and those that agree in too few parts go separate ways.

Documents that agree form clusters.  Each cluster is verified in tiles of bounded size:
pairs must share prefix tokens of the whole sets under every order before their exact
overlap is counted.  Tiles report a spanning forest of the links, never all pairs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import components
from keyfold.llm.tables import binary, by_batches, saved, slices, table

ORDERS = 3
#: Shingles that the documents of one tile hold together, about.
TILE_SHINGLES = 1 << 20
#: Documents with one key whose parts are compared pair by pair; more than these stay
#: together unseen, for the tiles to tell apart.
MOST_COMPARED = 4096

_ODD = np.random.default_rng(11).integers(1 << 62, 1 << 63, 80, dtype=np.uint64) | np.uint64(1)
_BYTES = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray, order: int = 0) -> np.ndarray:
    """A fixed random-looking permutation of the 64-bit numbers, another for each order."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[-1 - order]
    x = (x ^ (x >> np.uint64(29))) * _ODD[-20 - order]
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    out[1:] = _BASE
    return np.multiply.accumulate(out)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `words` words; a shorter text is one
    run, a text without words has none.  A-Z count as a-z; words end at ASCII blanks."""
    raw = np.frombuffer(text, np.uint8)
    solid = ~_BLANK[raw]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    start, stop = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    # each word's hash is a polynomial in its bytes, counted from its own start
    place = np.arange(len(raw)) - np.repeat(
        np.concatenate([[0], start]), np.diff(np.concatenate([[0], start, [len(raw)]])))
    longest = int(place.max()) + 1
    values = _BYTES[raw] * _powers(max(12, longest.bit_length()))[place]
    values[~solid] = 0
    hashes = mixed(np.add.reduceat(values, start) + (stop - start).astype(np.uint64))
    if len(hashes) < words:
        run = (hashes * _ODD[:len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes))
    else:
        n = len(hashes) - words + 1
        run = sum(hashes[i:i + n] * _ODD[i] for i in range(words))
    return np.unique(mixed(run))


def prefix_length(size, percent: int):
    """Tokens by which, under any order, a set must meet all sets similar to it."""
    return size - -(-percent * size // 100) + 1


def prefix(tokens: np.ndarray, percent: int, order: int) -> np.ndarray:
    keys = mixed(tokens, order)
    n = int(prefix_length(len(keys), percent))
    return np.partition(keys, n - 1)[:n]


def _class_lows() -> np.ndarray:
    """Set sizes at which the size classes begin, each about a quarter above the last."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(max(lows[-1] + 1, lows[-1] * 5 // 4))
    return np.array(lows)


#: Class c holds the sizes from _LOWS[c] to below _LOWS[c + 1]; there are fewer than 256.
_LOWS = _class_lows()


def part_bounds(size_class: int, percent: int) -> tuple[int, int]:
    """(parts, parts in which similar sets agree at least) for sets of a class."""
    differ = 2 * (int(_LOWS[size_class + 1]) - 1) * (100 - percent) // (100 + percent)
    parts = differ + 1 + differ // 4
    return parts, parts - differ


def part_keys(tokens: np.ndarray, percent: int) -> list[tuple[int, np.ndarray, bytes]]:
    """(class, keys, a byte for each part) for every size class that the larger set of a
    similar pair can be in; a key's lowest byte is the class.

    Any two sets with 100 * |both| >= percent * |either| share a key in the class of the
    larger one, and there agree in as many bytes as part_bounds says."""
    size, out = len(tokens), []
    orders = [mixed(tokens, o) for o in range(1, ORDERS)]
    whole = mixed(tokens, ORDERS)
    number = int(np.searchsorted(_LOWS, size, side="right")) - 1
    while _LOWS[number] <= 100 * size // percent:
        parts, agreeing = part_bounds(number, percent)
        # tokens are sorted, so the ones of a part stand together
        part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begin = np.flatnonzero(np.diff(part, prepend=np.uint64(parts + 1)))
        key = tokens[begin] + part[begin] * _ODD[40]
        for i, keys in enumerate(orders):
            key = mixed(key) + np.minimum.reduceat(keys, begin) * _ODD[41 + i]
        content = np.zeros(parts, np.uint8)
        content[part[begin].astype(np.int64)] = np.add.reduceat(whole, begin) >> np.uint64(56)
        if parts - len(begin) >= agreeing:
            # all agreeing parts may be empty, in the other set too
            key = np.concatenate([key, prefix(tokens, percent, 0)])
        key = (key & ~np.uint64(255)) | np.uint64(number)
        out.append((number, key.view(np.int64), content.tobytes()))
        number += 1
    return out


def _marks(words: int):
    """(doc_id, text) -> the size of each text's set and two sums that tell sets apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(binary(batch.column(1))):
                sets = [shingles(text, words) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     *(pa.array(own, pa.int64()) for own in (
                         [len(s) for s in sets],
                         [int(s.sum().view(np.int64)) for s in sets],
                         [int(mixed(s).sum().view(np.int64)) for s in sets]))],
                    names=["doc_id", "n_shingles", "sum_a", "sum_b"])
    return run


def _keys(words: int, percent: int):
    """(doc_id, text) -> (key, node)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(binary(batch.column(1))):
                found = [[keys for _, keys, _ in part_keys(tokens, percent)] if len(tokens) else []
                         for tokens in (shingles(text, words) for text in texts)]
                node = np.repeat(np.asarray(batch.column(0))[start:start + len(texts)],
                                 [sum(map(len, own)) for own in found])
                flat = [keys for own in found for keys in own] or [np.empty(0, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(flat)), pa.array(node)], names=["key", "node"])
    return run


def _contents(words: int, percent: int):
    """(doc_id, text) -> (node, class, content)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for start, texts in slices(binary(batch.column(1))):
                rows = [(doc, number, content)
                        for doc, text in zip(ids[start:], texts)
                        if len(tokens := shingles(text, words))
                        for number, _, content in part_keys(tokens, percent)]
                cols = list(zip(*rows)) or [[]] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int64(), pa.binary()))],
                    names=["node", "class", "content"])
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, node) sorted by key -> (company, class, node, first) of the rows whose
    key another row has too.

    Keys that the same nodes share give one company, so similar documents meet once and
    not once for each key.  Nodes with a key that too many share come with the first of
    them instead."""
    held = np.empty((0, 2), np.int64)  # rows of the last key, until all of them are known
    crowd, first = None, 0  # a key that too many share, and its first node
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, np.stack([np.asarray(c) for c in batch.columns], axis=1)])
        if not len(held):
            continue
        key, node = held.T
        begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(begin, append=len(held))
        company = np.add.reduceat(mixed(node.view(np.uint64) + np.uint64(1)), begin).view(np.int64)
        firsts = node[begin]
        if key[0] == crowd:
            firsts[0] = first
        crowded = (size > MOST_COMPARED) | (key[begin] == crowd)
        done = np.ones(len(begin), bool)
        if batch is not None and not crowded[-1]:
            done[-1] = False
        if crowded[-1]:
            crowd, first = int(key[-1]), int(firsts[-1])
        give = np.repeat(done & (crowded | (size > 1)), size)
        alone = ~np.repeat(crowded, size)[give]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(alone, np.repeat(company, size)[give], 0)),
             pa.array(key[give] & 255), pa.array(node[give]),
             pa.array(np.repeat(firsts, size)[give], mask=alone)],
            names=["key", "class", "node", "first"])
        held = held[np.repeat(~done, size)]


def agreeing(contents: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Links that connect all rows connected by agreeing in at least `least` columns.

    A row is compared only with rows that no link has reached yet."""
    links: list[tuple[int, int]] = []
    left = np.arange(len(contents))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            row = reached.pop()
            near = (contents[left] == contents[row]).sum(axis=1) >= least
            found, left = left[near].tolist(), left[~near]
            links += [(row, i) for i in found]
            reached += found
    return links


def _agreements(percent: int):
    """(key, class, node, content) sorted by key -> links among nodes that may be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        current, nodes, contents = None, [], []

        def close() -> None:
            if len(nodes) < 2:
                return
            least = part_bounds(current[1], percent)[1]
            table = np.frombuffer(b"".join(contents), np.uint8).reshape(len(nodes), -1)
            if len(nodes) == 2:
                if (table[0] == table[1]).sum() >= least:
                    found.append((nodes[0], nodes[1]))
                return
            found.extend((nodes[i], nodes[j]) for i, j in agreeing(table, least))

        for batch in batches:
            for key, size, node, content in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, size) != current:
                    close()
                    current, nodes, contents = (key, size), [], []
                nodes.append(node)
                contents.append(content)
            yield _edges(found)
        close()
        yield _edges(found)
    return run


def forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by similarity, as positions in `sets`."""
    m = len(sets)
    size = np.array([len(s) for s in sets])
    filters = [_postings([prefix(s, percent, o) for s in sets]) for o in range(ORDERS)]
    tokens, members = None, None
    root = list(range(m))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(1, m):
        near = 100 * np.minimum(size[:i], size[i]) >= percent * np.maximum(size[:i], size[i])
        for at, lists in filters:
            if near.any():
                near &= _shared(at[i], lists, m)[:i] > 0
        if not near.any():
            continue
        if tokens is None:
            tokens, members = _postings(sets)
        both = _shared(tokens[i], members, m)[:i]
        for j in np.flatnonzero(near & (100 * both >= percent * (size[:i] + size[i] - both))):
            a, b = find(i), find(int(j))
            if a != b:
                root[a] = b
                links.append((i, int(j)))
    return links


def _postings(sets: list[np.ndarray]):
    """(each set's tokens that others have too, as numbers; (members, ends) by number)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[number] > 1
    rank = np.cumsum(count > 1) - 1
    number, owner = rank[number[common]], owner[common]
    order = np.argsort(number, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(number, minlength=0))]).astype(np.int64)
    cuts = np.searchsorted(owner, np.arange(1, len(sets)))
    return np.split(number, cuts), (owner[order], ends)


def _shared(tokens: np.ndarray, lists, m: int) -> np.ndarray:
    """How many of the tokens each set has."""
    from keyfold.llm.wordpieces import gather

    if not len(tokens):
        return np.zeros(m, np.int64)
    return np.bincount(gather(*lists, tokens)[0], minlength=m)


def _verified(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets = None, [], []
        found: list[tuple] = []

        def close() -> None:
            if len(ids) > 1:
                found.extend((ids[i], ids[j]) for i, j in forest(sets, percent))

        for batch in batches:
            texts = binary(batch.column(4))
            for i, (*own, doc) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:4]))):
                if own != tile:
                    close()
                    tile, ids, sets = own, [], []
                ids.append(doc)
                sets.append(shingles(texts[i].as_py() or b"", words))
            yield _edges(found)
        close()
        yield _edges(found)
    return run


def _edges(found: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*found)) or [[], []]
    found.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols], names=["a", "b"])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs` (doc_id, text).

    Two documents link when 100 * |shingles of both| >= percent * |shingles of either|;
    component_id is the smallest doc_id reachable by links.  Texts without words have no
    shingles and link with nothing.  A null doc_id links with nothing and has itself,
    null, as component.  Rows that share a doc_id count as one document with the links of
    each.  An empty table gives an empty result; other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    marked = saved(docs.transform(
        by_batches, _marks(words), "doc_id long, n_shingles long, sum_a long, sum_b long"), "sets")
    same = ["n_shingles", "sum_a", "sum_b"]
    # one node for each distinct set: its smallest doc_id
    nodes = marked.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"))
    met = saved(
        docs.join(nodes, "doc_id", "left_semi")
        .transform(by_batches, _keys(words, percent), "key long, node long")
        .repartition("key").sortWithinPartitions("key")
        .transform(by_batches, _meetings, "key long, class long, node long, first long")
        .distinct(), "meetings")
    compared = met.where("first is null")
    contents = docs.join(
        compared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"
    ).transform(by_batches, _contents(words, percent), "node long, class long, content binary")
    agreements = (
        compared.join(contents, ["node", "class"]).select("key", "class", "node", "content")
        .repartition("key").sortWithinPartitions("key", "class", "node")
        .transform(by_batches, _agreements(percent), "a long, b long")
        .unionByName(met.where("first is not null").select(
            F.col("first").alias("a"), F.col("node").alias("b")))
    )
    clusters = saved(components(agreements).withColumnRenamed("id", "doc_id"), "clusters")
    sizes = marked.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    blocks = clusters.join(sizes, "doc_id").groupBy("component").agg(
        F.ceil(F.sum("n") * 2 / F.lit(tile_shingles)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")),
        lambda b: F.struct(F.least(b, "own").alias("i"), F.greatest(b, "own").alias("j")))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    tiles = (
        clusters.join(blocks, "component").withColumn("own", own)
        .withColumn("tile", F.explode(F.when(F.col("blocks") > 1, others).otherwise(alone)))
        .select("component", "tile.i", "tile.j", "doc_id")
    )
    links = (
        tiles.join(docs, "doc_id").select("component", "i", "j", "doc_id", "text")
        .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "doc_id")
        .transform(by_batches, _verified(words, percent), "a long, b long")
    )
    linked = components(links)
    groups = marked.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    groups = groups.join(linked, F.col("first") == F.col("id"), "left").where(
        "copies > 1 or component is not null").select(
        *same, F.coalesce("component", "first").alias("component"))
    return marked.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with the smallest doc_id of each group of similar texts, columns as they were."""
    gone = near_duplicates(docs, words, percent).where("component_id <> doc_id").select(
        "doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, percent=90)
