"""Entity projections: checked JSON documents in, rows of the entity's table out.

Each normaliser takes the output of `validate.check` (valid rows only) and returns the
table columns, in table order, after the position columns named by `keep`.  All six are
narrow projections (check-ins add one generator), so they need no shuffle and run
unchanged on batch DataFrames and on streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.functions import jsonval as J
from keyfold.functions.cache import cached
from keyfold.functions.ids import uuid_from
from keyfold.operators.validate import DOC, MERGED_MAP, categories_text

POSITION = ("archive", "member_no", "record_no")


def _get(name: str, spark_type: str) -> Column:
    return F.try_variant_get(J.member(F.col(DOC), name), "$", spark_type)


def _lit(value: object, spark_type: str) -> Column:
    return F.lit(value).cast(spark_type)


def _scalar(spec: S.EntitySpec, name: str, spark_type: str) -> Column:
    col = _get(name, spark_type)
    if name in spec.defaults:
        col = F.coalesce(col, _lit(spec.defaults[name], spark_type))
    return col.alias(name)


def join_list(arr: Column) -> Column:
    """Array joined with ',' in order, nulls written 'null'; '' when absent or null."""
    return F.coalesce(F.array_join(arr.cast("array<string>"), ",", "null"), F.lit(""))


def _promoted(p: S.Promoted, spark_type: str) -> Column:
    v = F.try_element_at(F.col(MERGED_MAP), F.lit(p.flat_key))
    value = F.try_variant_get(v, "$", spark_type)
    if p.default is None:
        return value.alias(p.flat_key)
    if p.null_default:
        return F.coalesce(value, _lit(p.default, spark_type)).alias(p.flat_key)
    return F.when(v.isNull(), _lit(p.default, spark_type)).otherwise(value).alias(p.flat_key)


def photos(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    s = S.PHOTOS
    return df.select(*keep, *[_scalar(s, c, t) for c, t in s.columns])


def review(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    s = S.REVIEW
    return df.select(*keep, *[_scalar(s, c, t) for c, t in s.columns])


def tip(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    s = S.TIP
    cols = [
        uuid_from(F.lit("tip"), *[F.col(k) for k in keep]).alias("tip_id")
        if c == "tip_id" else _scalar(s, c, t)
        for c, t in s.columns
    ]
    return df.select(*keep, *cols)


def user(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    s = S.USER
    cols = []
    for c, t in s.columns:
        if c == "friends":
            cols.append(join_list(_get("friends", "array<string>")).alias(c))
        elif c == "elite":
            cols.append(join_list(_get("elite", "array<bigint>")).alias(c))
        else:
            cols.append(_scalar(s, c, t))
    return df.select(*keep, *cols)


def checkin_leaves(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """One row per (day, hour) leaf of each document's time map; nothing is summed."""
    time = _get("time", "map<string,map<string,bigint>>")
    slots = F.flatten(
        F.transform(
            F.filter(F.map_entries(time), lambda d: d["value"].isNotNull()),
            lambda d: F.transform(
                F.map_entries(d["value"]),
                lambda h: F.struct(
                    d["key"].alias("day"), h["key"].alias("hour"), h["value"].alias("amount")
                ),
            ),
        )
    )
    return df.select(
        *keep, _get("business_id", "string").alias("business_id"),
        F.inline(slots),
    )


def checkin(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    leaves = checkin_leaves(df, keep)
    return leaves.select(
        *keep,
        uuid_from(F.lit("checkin"), *[F.col(k) for k in keep], F.col("day"), F.col("hour"))
        .alias("checkin_id"),
        "business_id", "day", "hour", "amount",
    )


def business(df: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    return df.select(*keep, *cached(("business_columns",), _business_columns))


def _business_columns() -> list[Column]:
    s = S.BUSINESS
    promoted = {p.flat_key: p for p in S.PROMOTED + S.DAY_COLUMNS}
    cols = []
    for c, t in s.columns:
        if c in promoted:
            cols.append(_promoted(promoted[c], t))
        elif c == "categories":
            cols.append(categories_text(F.col(DOC)).alias(c))
        else:
            cols.append(_scalar(s, c, t))
    return cols


NORMALIZERS = {
    "business": business, "user": user, "review": review, "tip": tip,
    "checkin": checkin, "photos": photos,
}


def normalize(df: DataFrame, entity: str, keep: Sequence[str] = POSITION) -> DataFrame:
    """Rows of `entity`'s table from checked records of that entity (valid ones only)."""
    rows = df.where((F.col("entity") == entity) & F.col("valid"))
    return NORMALIZERS[entity](rows, tuple(keep))
