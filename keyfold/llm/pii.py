"""Personal data in texts: exact patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  These
seeds then teach lexical patterns: the two words before them.  Patterns and the mentions
they introduce form a graph on which confidence spreads: a pattern is as good as its
mentions, a mention as good as its patterns.  Mentions of no known form that follow good
patterns are found as well.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import bundled, saved, table, unbundled

ROUNDS = 3
#: A pattern counts from this many different values of one kind on, and is trusted where
#: at least this share of what it introduces is of that kind.
LEAST_SUPPORT = 5
LEAST_CONFIDENCE = 0.8
CONTEXT_CHARS = 80


@dataclass(frozen=True)
class Kind:
    name: str
    gate: str  # what a text must hold to be searched
    pattern: str
    valid: str | None = None  # a form that found values must have, digits alone for Luhn
    digits: tuple[int, int] | None = None


_LOCAL = r"[A-Za-z0-9._%+-]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A match starts where its first run of characters starts, or where the last match
# ended; runs never give characters back.  So long runs are read once.
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"[0-9]\.[0-9]",
         r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    # the whole chain of digits must have 16 to 19
    Kind("card", "[0-9][ -]?[0-9]",
         r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", digits=(8, 15)),
)
# Neighbouring words with digits are one mention, up to punctuation or the end of the line;
# so is the bank code in letters that follows the first group of an account number.
_NUMBER = r"[^\s@0-9]*+[0-9][^\s@]*+(?!\S)"
_BANK = rf"(?<=(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}})[ \t]++[A-Z]{{4}}(?=[ \t]++{_NUMBER})"
_MENTION = (rf"(?<!\S)(?:{_NUMBER}(?:{_BANK})?+(?:(?<![.,;:!?])[ \t]++(?:[-–/][ \t]++)?+{_NUMBER})*+"
            r"|[^\s0-9@]*+[0-9@]\S*+)")
_EDGE = r"[^\p{L}\p{N}]"
#: What comes before a mention's first letter or digit, but for the bracket of an area code.
_LEAD = rf"^(?:(?!\([0-9]++\)[ \t/.-]*+[0-9]){_EDGE})++"
_TAIL = rf"(?<!{_EDGE}){_EDGE}++$"


def _luhn(value: Column) -> Column:
    """Whether the digits of `value` pass the Luhn check."""
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), "").cast("array<int>"))
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    weighted = F.transform(digits, lambda d, i: F.when(i % 2 == 1, twice(d)).otherwise(d))
    return F.aggregate(weighted, F.lit(0), lambda a, d: a + d) % 10 == 0


_CHUNK = 200


def _pieces(text: Column, pattern: str) -> Column:
    """array<struct<value, before>>: the matches, each with the text since the last one."""
    both = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        F.split(text, pattern))
    return F.filter(both.cast("array<struct<value:string,before:string>>"),
                    lambda p: p["value"].isNotNull())


_PLACED = "array<struct<start:int,end:int,value:string,before:string>>"
_SPANS = "array<struct<kind:int,start:int,end:int,value:string,before:string>>"


def _placed(pieces: str) -> Column:
    """The matches of a column of pieces with their positions and the text before them.

    Positions add up in chunks, so many matches do not copy ever longer arrays."""
    size = lambda p: F.length(p["before"]) + F.length(p["value"])
    last = lambda *texts: F.right(F.concat(*texts), F.lit(CONTEXT_CHARS))

    def chunk(c: Column) -> Column:
        begin = F.aggregate(F.slice(pieces, 1, c * _CHUNK), F.lit(0), lambda a, p: a + size(p))
        # a match has a character at least, so no more of them reach into the context
        near = F.least(c * _CHUNK, F.lit(CONTEXT_CHARS))
        past = F.array_join(F.transform(F.slice(pieces, c * _CHUNK - near + 1, near),
                                        lambda p: last(p["before"], p["value"])), "")
        return F.aggregate(
            F.slice(pieces, c * _CHUNK + 1, _CHUNK),
            F.struct(begin.alias("at"), past.alias("past"), F.array().cast(_PLACED).alias("out")),
            lambda a, p: F.struct(
                (a["at"] + size(p)).alias("at"),
                last(a["past"], p["before"], p["value"]).alias("past"),
                F.concat(a["out"], F.array(F.struct(
                    (a["at"] + F.length(p["before"])).alias("start"),
                    (a["at"] + size(p)).alias("end"),
                    p["value"].alias("value"),
                    last(a["past"], p["before"]).alias("before")))).alias("out")),
            lambda a: a["out"])

    return F.when(F.size(pieces) > 0, F.flatten(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / _CHUNK).cast("int")), chunk)))


def _valid(pieces: str, kind: Kind, number: int) -> Column:
    """Valid matches of one kind: array of (kind, start, end, value, text before)."""
    spans = _placed(pieces)
    if kind.valid:
        spans = F.filter(spans, lambda s: s["value"].rlike(kind.valid))
    if kind.name == "card":
        spans = F.filter(spans, lambda s: _luhn(s["value"]))
    if kind.digits:
        least, most = kind.digits
        count = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
        spans = F.filter(spans, lambda s: count(s).between(least, most))
    named = F.transform(spans, lambda s: F.struct(
        F.lit(number).alias("kind"), s["start"], s["end"], s["value"], s["before"]))
    return F.coalesce(named, F.array()).cast(_SPANS)


def _cue(before: Column) -> Column:
    """The last two words before a mention, in lower case; null where there are fewer."""
    cue = F.regexp_extract(F.lower(before), r"(\S+)\s+(\S+)\s*$", 0)
    return F.when(F.length(cue) > 0, F.regexp_replace(F.trim(cue), r"\s+", " "))


def seeds(docs: DataFrame, carried: list[str]) -> DataFrame:
    """`carried` columns of `docs` plus base (valid matches, by kind and start) and
    mentions (other runs of words with digits, and words with an at sign)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # each array is a column of its own before anything refers to it, so it is built once
    found = docs.withColumns({
        **{f"pieces_{k.name}": F.when(text.rlike(k.gate), _pieces(text, k.pattern))
           for k in KINDS},
        "words": F.when(text.rlike("[0-9@]"), _pieces(text, _MENTION)),
    }).withColumn("base", F.concat(
        *[_valid(f"pieces_{k.name}", k, i) for i, k in enumerate(KINDS)]))
    # a run ends before the first word that belongs to a valid match
    taken = lambda s: F.array_min(F.transform(
        F.filter("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        lambda b: F.greatest(b["start"] - s["start"], F.lit(0))))
    words = F.transform(_placed("words"), lambda s: F.struct(
        s["start"], F.when(taken(s).isNull(), s["value"]).otherwise(F.regexp_replace(
            F.left(s["value"], taken(s)), r"(?<!\S)\S++$", "")).alias("value"), s["before"]))
    lead = lambda s: F.length(F.regexp_extract(s["value"], _LEAD, 0))
    tail = lambda s: F.length(F.regexp_extract(s["value"], _TAIL, 0))
    trimmed = F.transform(words, lambda s: F.struct(
        (s["start"] + lead(s)).alias("start"),
        (s["start"] + F.length(s["value"]) - tail(s)).alias("end"),
        F.regexp_replace(s["value"], f"{_LEAD}|{_TAIL}", "").alias("value"), s["before"]))
    free = F.filter(trimmed, lambda s: F.length(s["value"]) > 5)
    mentions = F.transform(free, lambda s: F.struct(
        F.lit(None).cast("int").alias("kind"), s["start"], s["end"], s["value"], s["before"]))
    return found.select(*carried, "base",
                        F.coalesce(mentions, F.array()).cast(_SPANS).alias("mentions"))


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS, support: int = LEAST_SUPPORT,
                     confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """(cue, kind) of the patterns that introduce personal data of one kind.

    `mentions` has cue, value and kind (null where the form is unknown).  A known value
    belongs to its kind for certain; an unknown one as much as its patterns on average."""
    graph = saved(mentions.where("cue is not null").groupBy("cue", "value").agg(
        F.min("kind").alias("known")), "cue-graph")
    kinds = graph.where("known is not null").groupBy("cue", F.col("known").alias("kind")).agg(
        F.count(F.lit(1)).alias("support")).where(F.col("support") >= support)
    # only mentions that some supported pattern introduces can change anything
    edges = graph.join(kinds, "cue").withColumn(
        "belief", F.when(F.col("known").isNotNull(), (F.col("known") == F.col("kind")).cast("double"))
        .otherwise(F.lit(0.5)))
    for _ in range(rounds):
        patterns = edges.groupBy("cue", "kind").agg(F.avg("belief").alias("trust"))
        values = edges.where("known is null").select("cue", "kind", "value").join(
            patterns, ["cue", "kind"]).groupBy("value", "kind").agg(F.avg("trust").alias("own"))
        edges = saved(edges.join(values, ["value", "kind"], "left").withColumn(
            "belief", F.when(F.col("known").isNull(), F.col("own")).otherwise(F.col("belief"))
        ).drop("own"), "cue-graph")
    return edges.groupBy("cue", "kind").agg(F.avg("belief").alias("trust")).where(
        F.col("trust") >= confidence).select("cue", "kind")


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, support: int = LEAST_SUPPORT,
                       confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """`docs` (text and any others) plus spans: array of (kind, start, end, value, found).

    Positions count code points, the end is exclusive; kind is a position in KINDS; found
    is true for spans found by context.  Spans are ordered by kind, then start.  A null or
    empty text has none; equal texts have equal spans; an empty table gives an empty
    result; an input column named spans is replaced."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    rows = saved(seeds(whole.withColumn("uid", F.monotonically_increasing_id()), ["uid", "row"]),
                 "personal-data")
    mentions = rows.select("uid", F.explode(F.concat("base", "mentions")).alias("m")).select(
        "uid", "m", _cue(F.col("m.before")).alias("cue"), "m.value", "m.kind")
    patterns = trusted_patterns(mentions, rounds, support, confidence)
    added = mentions.where("kind is null").drop("kind").join(patterns, "cue").groupBy("uid").agg(
        F.collect_set(F.struct("kind", "m.start", "m.end", "value", F.lit(True).alias("found")))
        .alias("added"))  # of one document
    own = F.transform("base", lambda s: F.struct(
        s["kind"], s["start"], s["end"], s["value"], F.lit(False).alias("found")))
    spans = F.when(F.col("added").isNull(), own).otherwise(
        F.array_sort(F.concat(own, F.coalesce("added", F.array()))))
    return rows.join(added, "uid", "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "spans"],
        spans.alias("spans"))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with each span of its texts replaced by its kind in brackets; of spans that
    overlap, the first, and of those the longest, names the whole.  Texts without spans,
    null ones too, and all other columns stay as they are."""
    found = find_personal_data(bundled(docs, "text"))
    names = F.array(*[F.lit(f"[{k.name.upper()}]") for k in KINDS])
    order = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"], (-s["end"]).alias("last"), s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(a: Column, s: Column) -> Column:
        end = F.greatest(-s["last"], a["at"])
        piece = F.concat(F.substring("text", a["at"] + 1, s["start"] - a["at"]),
                         F.get(names, s["kind"]))
        return F.struct(end.alias("at"), F.concat(
            a["out"], F.when(s["start"] < a["at"], F.lit("")).otherwise(piece)).alias("out"))

    clean = F.aggregate(order, begin, add, lambda a: F.concat(
        a["out"], F.substring("text", a["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return unbundled(found.withColumn("text", text), docs, "text")


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: ~s["found"])
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: (s["kind"] == i) & ~s["found"])).cast("long")
          .alias(f"n_{k.name}") for i, k in enumerate(KINDS)],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
