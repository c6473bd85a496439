"""Cutting member texts into records, distributed over lines.

A member's text is cut just after every '}' that is directly followed by LF or CRLF;
the terminator is dropped, a final piece without terminator is kept, every piece is
trimmed of U+0000-U+0020 and dropped if then empty, and kept pieces are numbered from
1 per member.

Input is a DataFrame of physical lines, each with its terminator: (archive, member_no,
member, line_no, text).  Since LF only ends lines, a cut falls exactly after a line
whose text ends in '}\\n' or '}\\r\\n', so each piece is a run of consecutive lines.

Nothing here is ever grouped by whole member: one member may hold a large share of all
lines.  Lines are hash-partitioned by (archive, member_no, block), where a block is a
fixed range of `block_lines` line numbers, and windows run inside a block only.  What a
block needs from earlier blocks (the last cut, the last non-blank line, the number of cuts
so far) comes from plain aggregates of the lines, one row per block, and joins the block's
lines as a row of its own before the first.  So the text is shuffled once, however many
blocks there are; only lines of records that span lines, which are rare, are shuffled again
to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.text import entity_from_path, is_blank, strip_controls

DEFAULT_BLOCK_LINES = 1 << 16

_CUT = r"\}\r?\n\z"

MEMBER = ["archive", "member_no"]
BLOCK = MEMBER + ["blk"]


def _carry(flags: DataFrame, block_lines: int) -> DataFrame:
    """One row per block, placed before its first line: last cut, last non-blank line and
    number of cuts of all earlier blocks, and the member's last line."""
    summary = flags.groupBy(*BLOCK).agg(
        F.max("cut_line").alias("cut_line"), F.max("text_line").alias("text_line"),
        F.sum("cuts").alias("cuts"), F.max("line_no").alias("last_line"))
    before = Window.partitionBy(*MEMBER).orderBy("blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*MEMBER)
    return summary.select(
        *BLOCK,
        (F.col("blk") * block_lines).alias("line_no"),
        F.max("cut_line").over(before).alias("cut_line"),
        F.max("text_line").over(before).alias("text_line"),
        F.sum("cuts").over(before).alias("cuts"),
        F.max("last_line").over(whole).alias("member_last"),
    )


def line_pieces(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Annotate every line with the piece it belongs to and the record it ends.

    Adds piece_start (first line of its piece), is_end (line closes its piece), cut
    (line ends in '}' plus terminator), kept_end (closes a piece that survives
    trimming) and record_no (on kept_end lines).
    """
    cut = F.col("text").rlike(_CUT)
    flags = lines.select(
        "archive", "member_no", "member", "line_no", "text",
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint").alias("blk"),
        F.when(cut, F.col("line_no")).alias("cut_line"),
        F.when(~is_blank(F.col("text")), F.col("line_no")).alias("text_line"),
        cut.cast("long").alias("cuts"),
    )
    rows = flags.unionByName(_carry(flags, block_lines), allowMissingColumns=True)

    w = Window.partitionBy(*BLOCK).orderBy("line_no")
    upto_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = w.rowsBetween(Window.unboundedPreceding, 0)
    cut = F.col("cuts") == 1
    is_end = cut | (F.col("line_no") == F.col("last"))
    # a cut line holds a brace, so only a member's unfinished end can be blank
    kept_end = cut | (is_end & (F.col("last_text") > F.col("last_cut")))
    return rows.select(
        "archive", "member_no", "member", "line_no", "text", "cuts",
        F.coalesce(F.max("cut_line").over(upto_prev), F.lit(0)).alias("last_cut"),
        F.coalesce(F.max("text_line").over(upto_here), F.lit(0)).alias("last_text"),
        F.sum("cuts").over(upto_here).alias("number"),
        F.max("member_last").over(upto_here).alias("last"),
    ).where(F.col("text").isNotNull()).select(
        "archive", "member_no", "member", "line_no", "text", cut.alias("cut"),
        (F.col("last_cut") + 1).alias("piece_start"), is_end.alias("is_end"),
        kept_end.alias("kept_end"),
        F.when(kept_end, F.col("number") + (~cut).cast("long")).alias("record_no"),
    )


def split_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Kept pieces of every member: one row per record.

    Columns: archive, member_no, member, record_no, entity, json (the trimmed piece),
    complete (ended at '}' plus terminator) and spans_lines (trimmed piece still holds
    a line feed).
    """
    ann = line_pieces(lines, block_lines)
    single_line = F.col("is_end") & (F.col("piece_start") == F.col("line_no"))

    singles = ann.where(single_line & F.col("kept_end")).select(
        "archive", "member_no", "member", "record_no",
        F.col("text").alias("raw"), F.col("cut").alias("complete"),
    )
    multi = (
        ann.where(~single_line)
        .groupBy("archive", "member_no", "member", "piece_start")
        .agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                    lambda x: x["text"],
                ),
                "",
            ).alias("raw"),
            F.max(F.when(F.col("kept_end"), F.col("record_no"))).alias("record_no"),
            F.max(F.when(F.col("is_end"), F.col("cut"))).alias("complete"),
        )
        .where(F.col("record_no").isNotNull())
        .drop("piece_start")
    )
    pieces = singles.unionByName(multi.select(singles.columns))
    trimmed = strip_controls(F.col("raw"))
    return pieces.select(
        "archive", "member_no", "member", "record_no",
        entity_from_path(F.col("member")).alias("entity"),
        trimmed.alias("json"),
        "complete",
        (F.instr(trimmed, "\n") > 0).alias("spans_lines"),
    )


def terminator_counts(lines: DataFrame) -> DataFrame:
    """Per member: occurrences of "}" followed by LF, and of "}" followed by CR LF."""
    return lines.groupBy(*MEMBER).agg(
        F.count_if(F.col("text").rlike(r"\}\n\z")).alias("lf_records"),
        F.count_if(F.col("text").rlike(r"\}\r\n\z")).alias("crlf_records"),
    )


def line_defects(lines: DataFrame) -> DataFrame:
    """Per member: CRLF lines, blank lines and whether the last line lacks a terminator."""
    return lines.groupBy(*MEMBER).agg(
        F.count_if(F.col("text").endswith("\r\n")).alias("crlf_lines"),
        F.count_if(is_blank(F.col("text"))).alias("blank_lines"),
        (~F.max_by(F.col("text").endswith("\n"), F.col("line_no"))).alias("unterminated_last"),
        F.count(F.lit(1)).alias("lines"),
    )
