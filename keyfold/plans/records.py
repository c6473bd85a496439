"""Jobs over the records of archive members: framing, entities, validation, transforms.

Every job reads the raw tables from `data_dir` and returns a DataFrame; nothing is
collected.  Records are cut from dump_lines by `keyfold.sources.framing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.functions import jsonval as J
from keyfold.functions.flatten import with_flat_leaves, with_merged_entries
from keyfold.functions.text import entity_from_path as _entity_from_path
from keyfold.functions.text import is_known_entity
from keyfold.operators import normalize as N
from keyfold.operators.validate import DOC, MERGED, categories_text, parse
from keyfold.plans import inputs as I
from keyfold.session import materialized
from keyfold.sources.framing import line_defects, terminator_counts

MEMBER = ["archive", "member_no"]
POSITION = ["archive", "member_no", "record_no"]


# --- framing -----------------------------------------------------------------------


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every member, tagged with its entity and position."""
    return I.dump_records(spark, data_dir).select(
        "archive", "member_no", "member", "record_no", "entity", "json"
    )


def record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pieces with whether they ended at '}' plus terminator and span lines."""
    return I.dump_records(spark, data_dir).select(
        "archive", "member_no", "record_no", F.col("json").alias("piece"), "complete",
        "spans_lines",
    )


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file member: records ended by "}" plus LF, and by "}" plus CR LF (an
    unfinished tail counts in neither)."""
    files = I.table(spark, data_dir, "dump_members").where(F.col("kind") == "file")
    counts = terminator_counts(I.table(spark, data_dir, "dump_lines"))
    return files.join(counts, MEMBER, "left").select(
        "archive", "member_no", "member",
        F.coalesce("lf_records", F.lit(0)).cast("bigint").alias("lf_records"),
        F.coalesce("crlf_records", F.lit(0)).cast("bigint").alias("crlf_records"),
    )


def _labelled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = I.table(spark, data_dir, "dump_members")
    entity = _entity_from_path(F.col("member"))
    return members.select(
        "archive", "member_no", "member", "kind", "size_bytes",
        entity.alias("entity"), is_known_entity(entity).alias("known"),
    )


def entity_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive member labelled with the entity its file name names."""
    return _labelled_members(spark, data_dir).select(
        "archive", "member_no", "member", "kind", "entity", "known"
    )


def member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member with its entity, size, line count and record count."""
    lines = line_defects(I.table(spark, data_dir, "dump_lines")).select(*MEMBER, "lines")
    records = I.dump_records(spark, data_dir).groupBy(*MEMBER).agg(
        F.count(F.lit(1)).alias("records")
    )
    return (
        _labelled_members(spark, data_dir)
        .join(lines, MEMBER, "left")
        .join(records, MEMBER, "left")
        .select(
            "archive", "member_no", "member", "kind", "entity", "known",
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        )
    )


def framing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: the framing defects that change how records are cut."""
    defects = line_defects(I.table(spark, data_dir, "dump_lines"))
    pieces = I.dump_records(spark, data_dir).groupBy(*MEMBER).agg(
        F.max_by(
            ~F.col("complete") & ~F.col("json").endswith("}"), F.col("record_no")
        ).alias("unfinished_tail"),
        F.count_if("spans_lines").alias("broken_records"),
    )
    return defects.join(pieces, MEMBER, "left").select(
        "archive", "member_no",
        F.col("crlf_lines").cast("bigint").alias("crlf_lines"),
        F.col("blank_lines").cast("bigint").alias("blank_lines"),
        "unterminated_last",
        F.coalesce("unfinished_tail", F.lit(False)).alias("unfinished_tail"),
        F.coalesce("broken_records", F.lit(0)).cast("bigint").alias("broken_records"),
    )


# --- validation --------------------------------------------------------------------


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the six entities split into valid and bad, with the reason."""
    return I.checked_dump(spark, data_dir).select(*POSITION, "entity", "valid", "reason")


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip records parsed into their declared typed fields, before any default."""
    tips = I.checked_dump(spark, data_dir, "tip")
    ok = F.col("valid")

    def field(name: str, t: str):
        v = F.try_variant_get(J.member(F.col(DOC), name), "$", t)
        return F.when(ok, v).alias(name)

    return tips.select(
        *POSITION, field("text", "string"), field("date", "string"),
        field("likes", "bigint"), field("business_id", "string"),
        field("user_id", "string"), (~ok).alias("corrupt"),
    )


def refused_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines without a tag or with a record that the checks refuse."""
    def refused(lines: DataFrame, entity, reason) -> DataFrame:
        return lines.select(
            F.lit("feed").alias("source"), F.lit(None).cast("string").alias("archive"),
            F.lit(None).cast("int").alias("member_no"), F.col("seq_no").alias("record_no"),
            entity.alias("entity"), reason.alias("reason"), F.col("line").alias("raw"))

    untagged = I.untagged_feed(spark, data_dir).where(F.col("tag").isNull())
    bad = I.checked_feed(spark, data_dir).where(~F.col("valid"))
    return refused(untagged, F.lit(""), F.lit("untagged")).unionByName(
        refused(bad, F.col("entity"), F.col("reason")))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused record of the dump and of the feed, with its reason and raw text."""
    dump = I.checked_dump(spark, data_dir).where(~F.col("valid")).select(
        F.lit("dump").alias("source"), "archive", "member_no", "record_no", "entity",
        "reason", F.col("json").alias("raw"),
    )
    return dump.unionByName(refused_feed_lines(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refused records, written once per input as a table of their own."""
    key = I.input_key(spark, data_dir, "dump_lines", "feed_lines")
    return materialized(spark, quarantine_rows(spark, data_dir), f"quarantine-{key}")


def reject_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused records counted by source, entity and reason."""
    return quarantine_rows(spark, data_dir).groupBy("source", "entity", "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def unknown_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records under names that are not one of the six entities, which loads drop."""
    dump = (
        I.dump_records(spark, data_dir)
        .where(~is_known_entity(F.col("entity")))
        .groupBy(F.col("entity").alias("name"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit("dump").alias("source"), "name", "records")
    )
    feed = (
        I.untagged_feed(spark, data_dir)
        .where(F.col("tag").isNotNull() & ~is_known_entity(F.col("tag")))
        .groupBy(F.col("tag").alias("name"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit("feed").alias("source"), "name", "records")
    )
    return dump.unionByName(feed)


def unexpected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys that an entity's declared schema does not know."""
    # only what is one object has a document; the checks of its fields play no part
    dump = parse(I.dump_records(spark, data_dir).where(is_known_entity(F.col("entity")))).select(
        F.lit("dump").alias("source"), "entity", DOC
    )
    feed = parse(I.routed_feed(spark, data_dir), json_col="payload").select(
        F.lit("feed").alias("source"), "entity", DOC
    )
    declared = F.lit(None).cast("array<string>")
    for name in S.ENTITIES:
        declared = F.when(
            F.col("entity") == name, F.array(*[F.lit(f) for f in S.SPECS[name].field_names])
        ).otherwise(declared)
    keys = dump.unionByName(feed).select(
        "source", "entity",
        F.explode(F.array_distinct(J.top_level_keys(F.col(DOC)))).alias("field"),
        declared.alias("_declared"),
    )
    return (
        keys.where(~F.array_contains(F.col("_declared"), F.col("field")))
        .groupBy("source", "entity", "field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


# --- transforms ----------------------------------------------------------------------


def _valid(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return I.checked_dump(spark, data_dir, entity).where(F.col("valid"))


def join_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's friends and elite years as comma-joined text, with list lengths."""
    users = _valid(spark, data_dir, "user")
    friends = F.try_variant_get(J.member(F.col(DOC), "friends"), "$", "array<string>")
    elite = F.try_variant_get(J.member(F.col(DOC), "elite"), "$", "array<bigint>")
    return users.select(
        *POSITION,
        F.try_variant_get(J.member(F.col(DOC), "user_id"), "$", "string").alias("user_id"),
        N.join_list(friends).alias("friends"), N.join_list(elite).alias("elite"),
        F.coalesce(F.size(friends), F.lit(0)).cast("bigint").alias("n_friends"),
        F.coalesce(F.size(elite), F.lit(0)).cast("bigint").alias("n_elite"),
    )


def _business_id() -> Column:
    return F.try_variant_get(J.member(F.col(DOC), "business_id"), "$", "string")


def flatten_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat attribute keys of every valid business record, with compact JSON values."""
    biz = _valid(spark, data_dir, "business")
    biz = biz.withColumn("_written", J.parse_with_number_text(F.col("json")))
    biz = with_flat_leaves(biz, J.member(F.col("_written"), "attributes"), "_flat")
    return biz.select(*POSITION, _business_id().alias("business_id"),
                      F.explode("_flat").alias("_leaf")).select(
        *POSITION, "business_id", F.col("_leaf.flat_key").alias("flat_key"),
        J.to_json_text(F.col("_leaf.value")).alias("value_json"),
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_rows(spark, data_dir)


def merge_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged attributes, hours and categories of each business, one row per key."""
    biz = _valid(spark, data_dir, "business").withColumn(
        "_written", J.parse_with_number_text(F.col("json")))
    biz = with_merged_entries(
        biz.drop(MERGED), J.member(F.col("_written"), "attributes"),
        J.member(F.col("_written"), "hours"), categories_text(F.col(DOC)), MERGED)
    return biz.select(*POSITION, _business_id().alias("business_id"),
                      F.explode(MERGED).alias("_e")).select(
        *POSITION, "business_id", F.col("_e.flat_key").alias("flat_key"),
        J.to_json_text(F.col("_e.value")).alias("value_json"),
        F.col("_e.origin").alias("origin"),
    )


def map_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen promoted keys of each business's merged map as typed columns."""
    rows = N.business(_valid(spark, data_dir, "business"))
    promoted = [p.flat_key for p in S.PROMOTED]
    return rows.select(*POSITION, "business_id", *promoted, "categories", *S.DAYS)


def explode_nested_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day, hour and count of each valid check-in document."""
    return N.checkin_leaves(_valid(spark, data_dir, "checkin"))


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated id of every normalised tip and check-in row."""
    tips = N.normalize(I.checked_dump(spark, data_dir, "tip"), "tip").select(
        *POSITION, F.lit("tip").alias("entity"), F.lit("").alias("day"),
        F.lit("").alias("hour"), F.col("tip_id").alias("surrogate"),
    )
    checkins = N.normalize(I.checked_dump(spark, data_dir, "checkin"), "checkin").select(
        *POSITION, F.lit("checkin").alias("entity"), "day", "hour",
        F.col("checkin_id").alias("surrogate"),
    )
    return tips.unionByName(checkins)


def _normalized(entity: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return I.entity_rows(spark, data_dir, entity)

    job.__name__ = f"normalize_{entity}"
    job.__doc__ = f"Rows of the {entity} table from every valid {entity} record, before collapsing."
    return job


normalize_photos = _normalized("photos")
normalize_review = _normalized("review")
normalize_tip = _normalized("tip")
normalize_user = _normalized("user")
normalize_checkin = _normalized("checkin")
normalize_business = _normalized("business")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per defaulted output column: valid records that received the sentinel."""
    frames = []
    for entity in ("tip", "user", "business"):
        s = S.SPECS[entity]
        rows = I.checked_dump(spark, data_dir, entity).where(F.col("valid"))
        out = N.NORMALIZERS[entity](rows, keep=[DOC, "_merged_map"])
        sums = []
        for c, t in s.columns:
            if c not in s.defaults:
                continue
            if c in {p.flat_key for p in S.PROMOTED + S.DAY_COLUMNS}:
                src = F.try_element_at(F.col("_merged_map"), F.lit(c))
            else:
                src = J.member(F.col(DOC), c)
            lacked = ~J.present(src)
            got = F.col(c).eqNullSafe(F.lit(s.defaults[c]).cast(t))
            sums.append(F.count_if(lacked & got).alias(c))
        agg = out.agg(*sums)
        frames.append(
            agg.select(
                F.lit(entity).alias("entity"),
                F.explode(
                    F.array(*[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("defaulted"))
                        for c in agg.columns
                    ])
                ).alias("_d"),
            ).select("entity", "_d.column_name", F.col("_d.defaulted").cast("bigint").alias("defaulted"))
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# --- expected-result SQL (DuckDB) for tests of the jobs above-----------------------------

# Entity of every archive member: base name less one trailing '.json', case kept.
ENTITY_FROM_PATH_SQL = r"""
SELECT archive, member_no, member, kind,
       regexp_replace(regexp_extract(member, '[^/]*$'), '\.json$', '') AS entity,
       regexp_replace(regexp_extract(member, '[^/]*$'), '\.json$', '')
           IN ('business', 'user', 'review', 'tip', 'checkin', 'photos') AS known
FROM dump_members
"""

# '}'+LF and '}'+CR+LF line ends per file member (zero for empty members).
RECORD_COUNT_SQL = r"""
SELECT m.archive, m.member_no, m.member,
       CAST(COUNT(l.text) FILTER (WHERE suffix(l.text, '}' || chr(10))) AS BIGINT)
           AS lf_records,
       CAST(COUNT(l.text) FILTER (WHERE suffix(l.text, '}' || chr(13) || chr(10))) AS BIGINT)
           AS crlf_records
FROM dump_members m
LEFT JOIN dump_lines l ON l.archive = m.archive AND l.member_no = m.member_no
WHERE m.kind = 'file'
GROUP BY m.archive, m.member_no, m.member
"""

# Records of every member: the member text (lines joined in line_no order) cut after
# each '}' followed by LF or CR LF (terminator dropped), pieces trimmed of
# U+0000-U+0020, empty ones dropped, numbered from 1.  U+E000 marks the cuts.
RECORDS_CTE = r"""
WITH members AS (
    SELECT archive, member_no, any_value(member) AS member,
           string_agg(text, '' ORDER BY line_no) AS body
    FROM dump_lines GROUP BY archive, member_no
), cut AS (
    SELECT archive, member_no, member,
           string_split(regexp_replace(body, '\}\r?\n', '}' || chr(57344), 'g'),
                        chr(57344)) AS parts
    FROM members
), pieces AS (
    SELECT archive, member_no, member, unnest(parts) AS raw,
           unnest(range(1, len(parts) + 1)) AS idx, len(parts) AS n
    FROM cut
), kept AS (
    SELECT archive, member_no, member, idx < n AS complete,
           regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS json, idx
    FROM pieces
), records AS (
    SELECT archive, member_no, member,
           CAST(row_number() OVER (PARTITION BY archive, member_no ORDER BY idx) AS BIGINT)
               AS record_no,
           regexp_replace(regexp_extract(member, '[^/]*$'), '\.json$', '') AS entity,
           json, complete, strpos(json, chr(10)) > 0 AS spans_lines
    FROM kept WHERE json <> ''
)
"""

JSONL_SCAN_SQL = RECORDS_CTE + """
SELECT archive, member_no, member, record_no, entity, json FROM records
"""

RECORD_SPLIT_SQL = RECORDS_CTE + """
SELECT archive, member_no, record_no, json AS piece, complete, spans_lines FROM records
"""

MEMBER_INVENTORY_SQL = RECORDS_CTE + r"""
SELECT m.archive, m.member_no, m.member, m.kind,
       regexp_replace(regexp_extract(m.member, '[^/]*$'), '\.json$', '') AS entity,
       regexp_replace(regexp_extract(m.member, '[^/]*$'), '\.json$', '')
           IN ('business', 'user', 'review', 'tip', 'checkin', 'photos') AS known,
       CAST(m.size_bytes AS BIGINT) AS size_bytes,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS lines,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS records
FROM dump_members m
LEFT JOIN (SELECT archive, member_no, COUNT(*) AS n FROM dump_lines
           GROUP BY archive, member_no) l USING (archive, member_no)
LEFT JOIN (SELECT archive, member_no, COUNT(*) AS n FROM records
           GROUP BY archive, member_no) r USING (archive, member_no)
"""

FRAMING_ANOMALIES_SQL = RECORDS_CTE + r"""
SELECT l.archive, l.member_no,
       CAST(COUNT(*) FILTER (WHERE suffix(l.text, chr(13) || chr(10))) AS BIGINT) AS crlf_lines,
       CAST(COUNT(*) FILTER (WHERE regexp_matches(l.text, '^[\x00-\x20]*$')) AS BIGINT)
           AS blank_lines,
       NOT suffix(arg_max(l.text, l.line_no), chr(10)) AS unterminated_last,
       COALESCE(any_value(r.unfinished_tail), false) AS unfinished_tail,
       CAST(COALESCE(any_value(r.broken), 0) AS BIGINT) AS broken_records
FROM dump_lines l
LEFT JOIN (SELECT archive, member_no,
                  arg_max(NOT complete AND NOT suffix(json, '}'), record_no) AS unfinished_tail,
                  COUNT(*) FILTER (WHERE spans_lines) AS broken
           FROM records GROUP BY archive, member_no) r
       ON r.archive = l.archive AND r.member_no = l.member_no
GROUP BY l.archive, l.member_no
"""
