"""Refusing bad records: a valid / bad split with a reason instead of a failed load.

The reason is the first that applies:

* 'malformed' - the text is not exactly one strict JSON object;
* 'missing'   - a required field is absent or JSON null;
* 'type'      - a declared field holds a JSON kind other than its declared one, or a
  promoted business attribute (booleans, the price range, wifi, opening times) holds
  something other than its boolean, integer or string, or null.

Undeclared keys are ignored.  Records of all entities are checked in one pass over one
DataFrame: the text is parsed once, and each entity's checks are chosen by its name.
`on_error='fail'` stops the job on the first bad record instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.functions import jsonval as J
from keyfold.functions.cache import cached
from keyfold.functions.flatten import (
    entries_to_map,
    with_merged_entries,
)

DOC = "_doc"
MERGED = "_merged"  # business only: merged attribute / hours / categories entries
MERGED_MAP = "_merged_map"

MALFORMED, MISSING, TYPE = "malformed", "missing", "type"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _missing(spec: S.EntitySpec) -> Column:
    doc = F.col(DOC)
    return _any([~J.present(J.member(doc, f)) for f in spec.required])


def _wrong_type(spec: S.EntitySpec) -> Column:
    doc = F.col(DOC)
    conds = []
    for f, kind in spec.fields:
        v = J.member(doc, f)
        conds.append(J.present(v) & ~J.kind_ok(v, kind))
    if spec.name == "business":
        conds.append(F.exists(F.col(MERGED), _promoted_wrong))
    return _any(conds)


def _promoted_wrong(entry: Column) -> Column:
    """A merged-map entry that is a promoted key holding the wrong JSON kind."""
    v = entry["value"]
    wrong = F.lit(False)
    for p in S.PROMOTED + S.DAY_COLUMNS:
        wrong = F.when(entry["flat_key"] == p.flat_key, J.present(v) & ~J.kind_ok(v, p.kind)) \
            .otherwise(wrong)
    return wrong


def categories_text(doc: Column) -> Column:
    """Business categories joined with ',' in order ('' when absent, null or empty)."""
    cats = F.try_variant_get(J.member(doc, "categories"), "$", "array<string>")
    return F.coalesce(F.array_join(cats, ",", "null"), F.lit(""))


def parse(df: DataFrame, json_col: str = "json", entity_col: str = "entity") -> DataFrame:
    """Add the parsed document, and for businesses the merged attribute entries."""
    parsed = df.withColumn("_wrapped", J.wrap_array(F.col(json_col)))
    parsed = parsed.withColumn("_parsed", J.single_object(F.col(json_col), F.col("_wrapped")))
    parsed = parsed.withColumn(DOC, F.col("_parsed.doc")).withColumn(
        "_single_object", F.col("_parsed.ok")
    ).drop("_parsed", "_wrapped")
    is_business = F.col(entity_col) == "business"
    doc = F.col(DOC)
    parsed = with_merged_entries(
        parsed,
        F.when(is_business, J.member(doc, "attributes")),
        F.when(is_business, J.member(doc, "hours")),
        categories_text(doc),
        MERGED,
    )
    return parsed.withColumn(
        MERGED, F.when(is_business, F.col(MERGED))
    ).withColumn(MERGED_MAP, cached(("merged_map", MERGED), lambda: entries_to_map(F.col(MERGED))))


def reason(entity_col: str = "entity") -> Column:
    """The refusal reason of a parsed record, NULL when it is valid."""
    return cached(("reason", entity_col), lambda: _reason(entity_col))


def _reason(entity_col: str) -> Column:
    ent = F.col(entity_col)
    missing = F.lit(False)
    wrong = F.lit(False)
    for name in reversed(S.ENTITIES):
        s = S.SPECS[name]
        missing = F.when(ent == name, _missing(s)).otherwise(missing)
        wrong = F.when(ent == name, _wrong_type(s)).otherwise(wrong)
    return (
        F.when(~F.col("_single_object"), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING))
        .when(wrong, F.lit(TYPE))
    )


def check(df: DataFrame, json_col: str = "json", entity_col: str = "entity",
          on_error: str = "quarantine") -> DataFrame:
    """Parse and check records of the six entities; adds `reason` and `valid`.

    on_error='quarantine' keeps bad rows with their reason; 'fail' raises on the first
    bad record, naming its reason.  Of a repeated key the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    out = parse(df, json_col, entity_col).withColumn("reason", reason(entity_col))
    out = out.withColumn("valid", F.col("reason").isNull())
    # Results leave through a generator: filters on `valid` or `reason` then stay above
    # it instead of being inlined into (and multiplying) the parse expressions below.
    out = out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))
    if on_error == "fail":
        out = out.withColumn(
            "valid",
            F.when(
                F.col("valid"), F.lit(True)
            ).otherwise(
                F.raise_error(F.concat(F.lit("bad record: "), F.col("reason")))
            ),
        )
    return out
