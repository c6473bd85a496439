"""Keyed upsert: one row per primary key, a later write replacing an earlier one whole.

"Later" is an explicit ordering given as columns (for archive loads: load order, then
member, then record), fixed before any shuffle so that the winner never depends on
task timing.  The winner is chosen with row_number() = 1 over the full primary key;
Spark plans that as a WindowGroupLimit, which keeps one row per key inside every map
task before the shuffle, so a key repeated in a huge number of copies is collapsed
map-side and never reaches one reducer whole.  Keys themselves are near-unique (the
whole primary key, not just its partition column), so the shuffle is not skewed by
hot businesses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold import specs as S

SEP = "\u001f"


def key_text(entity: str) -> Column:
    """The primary key values joined in key order with U+001F (integers in decimal)."""
    return F.concat_ws(SEP, *[F.col(k).cast("string") for k in S.SPECS[entity].key])


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row that is last by `order` (all ascending) for every `key`."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def row_digest(entity: str) -> Column:
    """A digest of a row's values, generated ids excluded: 32 bytes that are the same only for
    equal rows (NaN equals NaN, and 0.0 equals -0.0), to compare rows without moving them."""
    s = S.SPECS[entity]
    kinds = dict(s.columns)
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kinds[c] == "double" else F.col(c)
              for c in s.compared_columns]  # -0.0 + 0.0 is 0.0
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def row_bytes(entity: str) -> Column:
    """Logical size of a row: UTF-8 bytes of non-NULL strings, 8 per non-NULL number,
    1 per non-NULL boolean (generated ids included)."""
    parts = []
    for c, t in S.SPECS[entity].columns:
        if t == "string":
            parts.append(F.coalesce(F.octet_length(F.col(c)), F.lit(0)))
        elif t in ("bigint", "double"):
            parts.append(F.when(F.col(c).isNotNull(), F.lit(8)).otherwise(F.lit(0)))
        elif t == "boolean":
            parts.append(F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


def clock_micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, in any session time zone."""
    return (
        F.datediff(time, F.lit("1970-01-01").cast("date")) * F.lit(86_400_000_000)
        + (F.hour(time) * 60 + F.minute(time)).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), time) * F.lit(1_000_000)).cast("bigint")
    ).cast("bigint")
