"""Flattening nested business attributes and merging them into one keyed map.

A nested object becomes its leaves.  A leaf at the top keeps its key lower-cased; a
nested leaf is named by its immediate parent's key and its own, lower-cased and joined
by '_' (so A.B.C gives 'b_c').  Arrays, scalars and nulls are leaves; empty objects
vanish.  When several leaves share a flat key, the leaf whose full path (keys joined
by '.') is greatest by code point wins.

The recursion is a fold that opens one level of objects per step until none is left, so
objects of any depth flatten in one projection that also runs on streams.

Each step is a separate projection over a named column, so every array is built once
and later steps refer to it by name instead of repeating its expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.cache import cached
from keyfold.functions.jsonval import as_map

ORIGINS = ("attributes", "hours", "categories")

_LEAF = "array<struct<flat_key:string,path:string,value:variant>>"


def _node(path: Column, parent: Column, key: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), parent.alias("parent"), key.alias("key"), value.alias("value")
    )


def _expand(nodes: Column) -> Column:
    def step(n: Column) -> Column:
        inner = as_map(n["value"])
        children = F.transform(
            F.map_entries(inner),
            lambda c: _node(
                F.concat(n["path"], F.lit("."), c["key"]), n["key"], c["key"], c["value"]
            ),
        )
        return F.when(inner.isNotNull(), children).otherwise(F.array(n))

    return F.flatten(F.transform(nodes, step))


def leaves(obj: Column) -> Column:
    """All leaves of a JSON object as array<struct<flat_key, path, value VARIANT>>.

    NULL, JSON null or a non-object gives an empty array.  Not yet de-duplicated.
    """
    top = F.coalesce(as_map(obj), F.create_map().cast("map<string,variant>"))
    nodes = F.transform(
        F.map_entries(top),
        lambda e: _node(e["key"], F.lit(None).cast("string"), e["key"], e["value"]),
    )
    is_open = lambda n: as_map(n["value"]).isNotNull()
    # an object nests no deeper than the number of braces in its text
    levels = F.coalesce(F.size(F.split(F.to_json(obj), r"\{")), F.lit(1))
    nodes = F.aggregate(
        F.sequence(F.lit(1), F.greatest(levels, F.lit(1))), nodes,
        lambda acc, _: F.when(F.exists(acc, is_open), _expand(acc)).otherwise(acc),
    )
    return F.transform(
        nodes,
        lambda n: F.struct(
            F.when(n["parent"].isNull(), F.lower(n["key"]))
            .otherwise(F.concat(F.lower(n["parent"]), F.lit("_"), F.lower(n["key"])))
            .alias("flat_key"),
            n["path"].alias("path"),
            n["value"].alias("value"),
        ),
    )


def _compare(a: Column, b: Column) -> Column:
    return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))


def _keep_last_per_key(df: DataFrame, sorted_col: str, out: str, item_type: str) -> DataFrame:
    """From an array sorted by flat_key, keep the last element of each flat_key run.

    A fold over the array: each element replaces the accumulator's last element when
    they share a flat key, else it is appended.  The input is referenced once.
    """

    def step(acc: Column, x: Column) -> Column:
        n = F.size(acc)
        same = (n > 0) & (F.element_at(acc, -1)["flat_key"] == x["flat_key"])
        return F.when(same, F.concat(F.slice(acc, 1, n - 1), F.array(x))).otherwise(
            F.concat(acc, F.array(x))
        )

    fold = cached(
        ("keep_last", sorted_col, item_type),
        lambda: F.aggregate(F.col(sorted_col), F.array().cast(item_type), step),
    )
    return df.withColumn(out, fold)


def with_flat_leaves(df: DataFrame, obj: Column, out: str) -> DataFrame:
    """Add `out`: de-duplicated leaves of `obj`, sorted by flat key."""

    def cmp(a: Column, b: Column) -> Column:
        k = _compare(a["flat_key"], b["flat_key"])
        return F.when(k != 0, k).otherwise(_compare(a["path"], b["path"]))

    src, tmp = f"__{out}_src", f"__{out}_sorted"
    df = df.withColumn(src, obj)
    sort = cached(
        ("sorted_leaves", src),
        lambda: F.array_sort(leaves(F.col(src)), cmp),
    )
    df = df.withColumn(tmp, sort)
    return _keep_last_per_key(df, tmp, out, _LEAF).drop(src, tmp)


def with_merged_entries(df: DataFrame, attributes: Column, hours: Column,
                        categories_text: Column, out: str) -> DataFrame:
    """Add `out`: merged flattened attributes, flattened hours and joined categories.

    array<struct<flat_key, value VARIANT, origin>> sorted by flat_key, one entry per
    key; on a shared key hours beat attributes and categories beat both.
    """
    a, h, m = f"__{out}_attrs", f"__{out}_hours", f"__{out}_sorted"
    df = with_flat_leaves(df, attributes, a)
    df = with_flat_leaves(df, hours, h)

    def tag(items: Column, rank: int) -> Column:
        return F.transform(
            items,
            lambda x: F.struct(
                x["flat_key"].alias("flat_key"),
                F.lit(rank).alias("rank"),
                x["value"].alias("value"),
            ),
        )

    def cat(text: Column) -> Column:
        return F.array(
            F.struct(
                F.lit("categories").alias("flat_key"),
                F.lit(2).alias("rank"),
                text.cast("variant").alias("value"),
            )
        )

    def cmp(x: Column, y: Column) -> Column:
        k = _compare(x["flat_key"], y["flat_key"])
        return F.when(k != 0, k).otherwise(_compare(x["rank"], y["rank"]))

    df = df.withColumn(f"__{out}_cats", categories_text)
    merge = cached(
        ("merge_sorted", a, h, out),
        lambda: F.array_sort(
            F.concat(tag(F.col(a), 0), tag(F.col(h), 1), cat(F.col(f"__{out}_cats"))), cmp
        ),
    )
    df = df.withColumn(m, merge)
    df = _keep_last_per_key(
        df, m, m + "_kept", "array<struct<flat_key:string,rank:int,value:variant>>"
    )
    origins = F.array(*[F.lit(o) for o in ORIGINS])
    named = cached(
        ("merge_named", m),
        lambda: F.transform(
            F.col(m + "_kept"),
            lambda x: F.struct(
                x["flat_key"].alias("flat_key"),
                x["value"].alias("value"),
                F.element_at(origins, x["rank"] + 1).alias("origin"),
            ),
        ),
    )
    df = df.withColumn(out, named)
    return df.drop(a, h, m, m + "_kept", f"__{out}_cats")


def entries_to_map(entries: Column) -> Column:
    """map<flat_key, VARIANT> from de-duplicated entries."""
    return F.map_from_entries(
        F.transform(entries, lambda x: F.struct(x["flat_key"].alias("k"), x["value"].alias("v")))
    )
