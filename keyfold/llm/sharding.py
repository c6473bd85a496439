"""Assigning rows to shards by weighted draws down a tree of regions, racks and shards.

At each level every child of the chosen node draws an exponential variate from the hash
of the row's key and the child's name, divided by the child's weight; the smallest draw
wins.  Other children's draws do not depend on a changed weight, so rows move only into
or out of subtrees whose weight changed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.tables import by_batches, saved, table

#: (region, rack, shard number, weight)
Leaf = tuple[str, str, int, float]

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


def even_tree(shards: int) -> list[Leaf]:
    """Shards of equal weight, filled rack by rack and region by region.

    When all regions are full (a multiple of 8), the next shard opens a new region, so
    growing by it moves rows into that shard only."""
    rack = [s // SHARDS_PER_RACK for s in range(shards)]
    return [(f"region{r // RACKS_PER_REGION}", f"rack{r}", s, 1.0) for s, r in enumerate(rack)]


def assign(key: Column, tree: Sequence[Leaf]) -> Column:
    """The shard number that `key` falls to."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for region, rack, shard, weight in tree:
        if weight <= 0:
            raise ValueError(f"shard {shard} has no positive weight")
        path = ["", region, f"{region}/{rack}", str(shard)]
        for level, parent, child in zip(levels, path, path[1:]):
            children = level.setdefault(parent, {})
            children[child] = children.get(child, 0.0) + weight
    node: Column = F.lit("")
    for level in levels:
        children = F.create_map(*[
            x for parent, own in level.items() for x in (
                F.lit(parent),
                F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight"))
                          for c, w in own.items()]))
        ])

        def draw(child: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
            return -F.log((bits + F.lit(0.5)) * F.lit(2.0**-53)) / child["weight"]

        node = F.array_min(F.transform(
            F.element_at(children, node),
            lambda c: F.struct(draw(c).alias("draw"), c["name"].alias("name"))))["name"]
    return node.cast("int")


def _count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each shard within this task, from 0."""
    part = TaskContext.get().partitionId()
    counts: dict[int, int] = {}
    for batch in batches:
        shard = np.asarray(batch.column("shard"))
        local = np.empty(len(shard), dtype=np.int64)
        for s in np.unique(shard):
            own = np.flatnonzero(shard == s)
            local[own] = np.arange(len(own)) + counts.get(s, 0)
            counts[s] = counts.get(s, 0) + len(own)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(shard), part, np.int32)), pa.array(local)],
            names=[*batch.schema.names, "part", "local"])


def number_slots(rows: DataFrame) -> DataFrame:
    """`rows` (with shard) plus slot: their position in the shard, gapless from 0.

    Each task numbers its own rows; the counts per task and shard, a small table, give
    where each task's rows begin.  No shard is ever gathered in one task."""
    placed = saved(rows.transform(by_batches, 
        _count_per_shard, f"{_ddl(rows)}, part int, local long"), "shard-slots")
    ahead = Window.partitionBy("shard").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("begin"))
    return placed.join(starts, ["shard", "part"]).withColumn(
        "slot", F.col("begin") + F.col("local")).drop("part", "local", "begin")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per document: size, text_crc32, law, shard, slot and the shard with one more.

    doc_id and the number of shards decide the shard; equal ids share one, and a null id
    counts as a key of its own.  A null text has no bytes.  size is the text's UTF-8
    bytes plus 1.  An empty table gives an empty result."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        assign(F.col("doc_id"), even_tree(shards)).alias("shard"),
        assign(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"),
    )
    return number_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark, data_dir: str) -> DataFrame:
    """Every document's place among 16 shards, and where one more shard would put it."""
    return shard_documents(table(spark, data_dir, "documents"))
