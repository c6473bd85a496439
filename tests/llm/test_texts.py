"""Operators on document texts against plain restatements of what they compute."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("keyfold.llm")

from keyfold.llm import bpe, exact, html_text, language, neardup, packing, pii, sharding

DOCS = "doc_id long, text string, keep_id string"
#: Made-up rows: nulls, blanks, repeats, ties of doc_id, a long text, control characters.
ROWS = [
    (1, "Same Text", "a"), (2, "same text", "b"), (3, "SAME TEXT", None), (3, "same text", "c"),
    (4, None, None), (5, "", "d"), (6, " \t\n", "e"), (7, "É same", "f"), (8, "é same", "g"),
    (None, "same text", "h"), (None, "alone", "i"),
    (9, "word " * 30_000 + "it's <|endoftext|> 12 Ünï \x1c x́ İΣ Σ", "j"),
    (10, "mail a.b@c.example.org, ip 10.0.0.256 or 10.1.2.3; card 4111 1111 1111 1111 "
         "tel +1 (555) 010-9999 \U0001F600 x@y.zz", "k"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("hasher", [exact.text_hash, lambda digest: digest[0] & 1])
def test_exact_duplicates_chain_colliding_hashes(docs, hasher):
    groups = defaultdict(list)
    for doc, text, _ in ROWS:
        groups[lowered(text)].append(-1 if doc is None else doc)
    found = exact.exact_duplicates(docs, capacity=2, hasher=hasher).collect()
    assert len(found) == len(ROWS)
    for r in found:
        own = groups[lowered(r["text"])]
        assert r["group_size"] == len(own)
        assert r["keep_id"] == (max(own) if max(own) >= 0 else None)
        assert r["text_sha256"] == hashlib.sha256(lowered(r["text"]).encode()).hexdigest()
    assert sum(r["kept"] for r in found) == len(groups)


def test_the_directory_doubles_while_a_bucket_is_overfull(spark):
    def bits(hashes, capacity):
        return exact.directory_bits(spark.createDataFrame([(h << 53,) for h in hashes], "hash long"),
                                    capacity)

    assert [bits(range(0, 1024, 4), c) for c in (256, 255, 64, 8)] == [0, 1, 2, 5]
    assert bits([0, 1, 512, 768], 2) == 1 and bits([0, 300, 301, 768], 2) == 2
    assert bits([7] * 50, 8) == 3  # equal hashes stay together
    assert bits([], 8) == 0


@pytest.mark.parametrize("remembered", [0, 40, 1 << 20])
def test_texts_repeated_over_batches_are_sent_once(spark, monkeypatch, remembered):
    monkeypatch.setattr(exact, "REMEMBERED_BYTES", remembered)
    rows = [(i, ["Common", None, "common", f"text {i // 3}", ""][i % 5]) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "16")
    try:
        found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact.exact_duplicates(df).collect()}
    finally:
        spark.conf.set(batch, before)
    groups = defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    assert found == {i: (max(own), len(own)) for own in groups.values() for i in own}


def test_dropping_exact_duplicates_keeps_columns(docs):
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["keep_id"]) for r in kept.collect()} >= {(5, "d"), (7, "f"), (8, "g")}


def brute_components(rows, words, percent):
    sets = {}
    for doc, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        n = len(w) - words + 1
        sets[doc] = {tuple(w)} if 0 < len(w) < words else {tuple(w[i:i + words]) for i in range(n)}
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


@pytest.mark.parametrize("words, percent, tile", [(3, 90, 1 << 20), (5, 80, 1 << 20), (3, 90, 400)])
def test_near_duplicates_match_brute_force(spark, words, percent, tile):
    rng = np.random.default_rng(5)
    rows = [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "one two")]
    for group in range(12):
        base = [f"w{x}" for x in rng.integers(0, 300, rng.choice([4, 12, 60, 200]))]
        for copy in range(8):
            own = list(base)
            for _ in range(copy % 5):
                own[rng.integers(len(own))] = f"v{rng.integers(40)}"
            rows.append((group * 10 + copy, " ".join(own)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in neardup.near_duplicates(df, words, percent, tile).collect()}
    assert got == brute_components(rows, words, percent)


@pytest.mark.parametrize("rows_per_batch", [1, 2, 5, 100])
def test_meetings_keep_every_company_once_joined(monkeypatch, rows_per_batch):
    monkeypatch.setattr(neardup, "MOST_COMPARED", 3)
    keys = {256: [1, 2], 512: [3], 768: [2, 1], 1024: [5, 6, 7, 8, 9], 1280: [4, 1, 2], 1536: [9]}
    rows = [(key, node) for key, nodes in keys.items() for node in nodes]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + rows_per_batch])],
                                          names=["key", "node"])
               for i in range(0, len(rows), rows_per_batch)]
    out = {tuple(r.values()) for b in neardup._meetings(iter(batches)) for r in b.to_pylist()}
    companies = {}
    for company, _, node, first in out:
        companies.setdefault((company, first), set()).add(node)
    # the two keys of nodes 1 and 2 give one company; too many nodes stay with their first
    assert sorted(map(sorted, (n for (_, f), n in companies.items() if f is None))) == [
        [1, 2], [1, 2, 4]]
    assert set().union(*(n for (_, f), n in companies.items() if f == 5)) == {5, 6, 7, 8, 9}
    assert len(companies) == 3


def test_near_duplicates_of_odd_rows(docs, spark):
    found = neardup.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    assert {r["component_id"] for r in found if r["doc_id"] in (1, 2, 3)} == {1}
    assert all(r["component_id"] is None for r in found if r["doc_id"] is None)
    assert neardup.drop_near_duplicates(docs).columns == docs.columns
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_own_encoding_equals_the_library(docs, vocabulary, small_dir, spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    for rows in (docs, spark.read.parquet(f"{small_dir}/documents.parquet")):
        both = bpe.decode(bpe.encode(rows, vocabulary), vocabulary).collect()
        texts = defaultdict(list)
        for r in rows.select("doc_id", "text").collect():
            ids = library.encode(r["text"] or "", add_special_tokens=False).ids
            texts[r["doc_id"]].append((ids, library.decode(ids, skip_special_tokens=False)))
        for r in both:
            assert (r["ids"], r["decoded"]) in texts[r["doc_id"]]


def test_packed_pieces_tile_each_document(vocabulary, small_dir, spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    rows = rows.unionByName(spark.createDataFrame([(-1, None), (-2, "")], rows.schema))
    buckets = packing.bucketed(packing.pack(rows, vocabulary), str(tmp_path / "buckets"))
    pieces = buckets.collect()
    folders = {p.name for p in (tmp_path / "buckets").iterdir() if p.is_dir()}
    assert folders == {f"length={p['length']}" for p in pieces}
    own = defaultdict(list)
    for p in pieces:
        own[p["doc_id"]].append(p)
        assert p["length"] & (p["length"] - 1) == 0 and p["length"] <= 2048 and p["offset"] == 0
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for doc, text in rows.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        got = []
        for p in sorted(own[doc], key=lambda p: p["start"]):
            assert p["start"] == len(got) and p["doc_tokens"] == len(ids)
            got += np.frombuffer(p["tokens"], "<u4").tolist()
        assert got == ids


def test_pieces_keep_their_ids_after_a_worker_starts_afresh(vocabulary, small_dir, spark):
    with open(vocabulary, encoding="utf-8") as f:
        own = bpe.MergeQueueBpe(f.read())
    texts = [(r["text"] or "").encode() for r in spark.read.parquet(
        f"{small_dir}/documents.parquet").select("text").limit(60).collect()]
    whole, ends = own.encoder().encode(texts)
    short = own.encoder()
    short.pieces.most = 1000
    parts = [short.encode([t])[0].tolist() for t in texts]
    assert [i for p in parts for i in p] == whole.tolist()
    assert np.cumsum([len(p) for p in parts]).tolist() == ends.tolist()


def test_language_of_held_out_texts(small_dir, spark):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null")
    model = language.fit(rows.where(~language.held_out()))
    test = rows.where(language.held_out()).where(r"text rlike '\\p{L}'")
    found = language.identify(test, model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.3


def test_language_of_odd_rows(docs, spark):
    empty = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(docs, empty).collect()} == {"und"}
    same = docs.selectExpr("doc_id", "text", "'xx' lang")
    found = language.identify(docs, language.fit(same)).collect()
    assert {r["lang_pred"] for r in found if not (r["text"] or "").strip()} == {"und"}
    assert {r["lang_pred"] for r in found if (r["text"] or "").strip()} == {"xx"}
    assert language.keep_identified(docs.selectExpr("*", "string(null) lang")).count() == 10


def base_spans(text):
    """The four kinds as plain patterns, left to right, failing matches dropped."""
    def luhn(v):
        d = [int(c) for c in v if c.isdigit()][::-1]
        return sum(d[::2] + [x * 2 - 9 * (x > 4) for x in d[1::2]]) % 10 == 0
    digits = lambda v: sum(c in "0123456789" for c in v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= digits(v) <= 19 and luhn(v)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= digits(v) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items()
            for m in re.finditer(p, text or "") if ok(m[0])]


def spans_of(rows):
    names = [k.name for k in pii.KINDS]
    return {(r["doc_id"], r["text"]): [(names[s["kind"]], s["start"], s["end"])
                                       for s in r["spans"] if not s["found"]] for r in rows}


def test_personal_data_matches_plain_patterns(docs, spark, small_dir):
    # made-up strings of the characters that the patterns are about
    rng = np.random.default_rng(9)
    alphabet = list("0123456789" * 2 + "..--  @@++a%_()é")
    made = [(i, "".join(rng.choice(alphabet, rng.integers(1, 90)))) for i in range(1500)]
    made += [(9001, "5.4.3.2." * 300), (9002, "4111111111111111 " * 450),
             (9003, "a@b" + ".c" * 50_000), (9004, "1 " * 50_000)]
    rows = [docs.select("doc_id", "text"), spark.createDataFrame(made, "doc_id long, text string"),
            spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")]
    for df in rows:
        for (_, text), spans in spans_of(pii.find_personal_data(df).collect()).items():
            assert spans == base_spans(text)


def test_patterns_of_known_identifiers_find_unknown_ones(spark):
    # made-up texts: a cue that introduces phone numbers, and one that introduces anything
    rows = [(i, f"please ring me: +1 555 010-{1000 + i} and see page a{i}23456 now") for i in range(20)]
    rows += [(50, "please ring me: 0105-550-199 today"), (51, "and see page +1 555 010-4444 now")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["spans"] if s["found"]]
             for r in pii.find_personal_data(df).collect()}
    assert found.pop(50) == ["0105-550-199"]
    assert not any(found.values())
    clean = {r["doc_id"]: r["text"] for r in pii.redact(df).collect()}
    assert clean[50] == "please ring me: [PHONE] today"
    assert clean[3] == "please ring me: [PHONE] and see page a323456 now"


def test_identifiers_written_with_blanks_are_found_whole(spark):
    # made-up texts and numbers, after a cue that introduces phone numbers
    rows = [(i, f"please ring me: +1 555 010-{1000 + i} and line 2: +1 555 020-{1000 + i}")
            for i in range(40)]
    after = {"0105 550 199 today": "0105 550 199", "(212) 555-0147, 24 hours": "(212) 555-0147",
             "(0105 / 550 199) now": "0105 / 550 199", "0105-550-199.": "0105-550-199",
             "DE00 3704 0044 0532 0130 00 or so": "DE00 3704 0044 0532 0130 00",
             "GB00 NWBK 6016 1331 9268 19": "GB00 NWBK 6016 1331 9268 19",
             "0105 550 198 a1@b.example": "0105 550 198", "0105x 550x 10.1.2.3": "0105x 550x"}
    rows += [(100 + i, f"please ring me: {text}") for i, text in enumerate(after)]
    rows += [(200, "5 " * 700 + "x, line 2: 0105 550 197"), (201, "a 5, " * 400 + "ring me: 0105 550 197")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(s["value"], r["text"][s["start"]:s["end"]]) for s in r["spans"] if s["found"]]
             for r in pii.find_personal_data(df).collect()}
    want = [*after.values(), "0105 550 197", "0105 550 197"]
    assert [v for _, v in sorted(found.items()) if v] == [[(w, w)] for w in want]
    clean = {r["doc_id"]: r["text"] for r in pii.redact(df).collect()}
    assert clean[101] == "please ring me: [PHONE], 24 hours"


def test_redaction_keeps_other_rows_and_columns(docs):
    clean = pii.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(ROWS)
    assert {r["text"] for r in clean.where("doc_id in (4, 5, 7)").collect()} == {None, "", "É same"}


def test_shards_number_their_rows_without_gaps(docs):
    found = sharding.shard_documents(docs).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert 0 <= r["shard"] < 16 and r["grown_shard"] in (r["shard"], 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {(len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in ROWS}
    assert {(r["size"], r["text_crc32"]) for r in found} == sizes


def test_weights_move_rows_only_where_they_change(spark):
    tree = [("a", "r1", 0, 1.0), ("a", "r2", 1, 2.0), ("b", "r3", 2, 1.0), ("b", "r3", 3, 1.0)]
    heavier = [*tree[:3], ("b", "r3", 3, 3.0)]
    rows = spark.range(20_000).select(
        sharding.assign(sharding.F.col("id"), tree).alias("before"),
        sharding.assign(sharding.F.col("id"), heavier).alias("after"))
    moved = {(r["before"], r["after"]): r["count"]
             for r in rows.groupBy("before", "after").count().collect()}
    assert {k for k in moved if k[0] != k[1]} <= {(0, 2), (0, 3), (1, 2), (1, 3), (2, 3)}
    share = sum(n for (b, _), n in moved.items() if b == 1) / 20_000
    assert abs(share - 0.4) < 0.02


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("a<!-- b -->c", "ac"), ("<p>a<p>b", "a\n\nb"),
    ("<head><title>t</title>x<b>y</b>", "xy"), ("<ul><li>a<li>b</ul>", "- a\n- b"),
    ("<table><tr><td>a<td>b<tr><td>ccc<td>d</table>", "a    b\nccc  d"),
    ("<div hidden>x</div><div style='display: none'>y</div>z", "z"),
    ("a&lt;b &copy; <br>c", "a<b ©\nc"), ("<script>if (a</b) x</script>y", "y"),
    ("1 < 2 <a href='>'>l</a>", "1 < 2 l"), ("<div>" * 30_000 + "deep", "deep"),
    ("<a title=it's>Hello</a> don't <b>go</b>", "Hello don't go"),
    ('<a href="x"">one</a> "two" <b class="y">three</b> "four"', 'one "two" three "four"'),
    ("<a title=5'hidden>a</a> <a b=c='>d</a> 'e'", "a d 'e'"),
    ("<a title = 'x>y' hidden>b</a><i / style=display:none>c</i>d", "d"),
    ("a<xmp><b>1 &lt;  2</b>\n3</xmp>b", "a\n\n<b>1 &lt;  2</b>\n3\n\nb"),
    # formulas and the labels of drawings
    ("let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be", "let x=2 be"),
    ("<svg><title>t</title><path d='M0'/>no<text>one</text><g><text>t<tspan>wo</tspan></text></g>"
     "<defs><text>no</text></defs></svg>three", "one two three"),
    # visible parts of hidden elements, and hidden ones of visible elements
    ("a<div style='visibility:hidden'>b<i style='visibility: visible'>c</i>d</div>e", "a\nc\ne"),
    ("<div style='display:none'>b<i style='display:block;visibility:visible'>c</i></div>e", "e"),
    ("<p hidden style='display:block'>a</p><p hidden>b</p>", "a"),
    # rules of the page's own style sheets
    ("<style>/* .a{} */ .x, p.y#z {color: red; display:none} @media print {b {display:none}}"
     " @media screen { i {visibility:hidden} } @font-face{src:x}</style>"
     "<b>a</b><b class='w x'>b</b><i>c</i><p class=y>d</p><p class=y id=z>e</p>", "a\n\nd"),
    ("<p class=n>a</p><p class=n id=s>b</p><style>#s{display:block}.n{display:none}div p{display:none}",
     "b"),
    ("<style>.n{display:none!important}</style><b class=n style='display:inline'>a</b>b", "b"),
    # cells over several columns or rows, and long ones
    ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>eee<td>f<tr><td>g<td><td>h</table>",
     "ab      c\nd  eee  f\ng       h"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    (f"<table><tr><td>a<td>b<tr><td>{'w' * 70}<td>c<td>d</table>",
     "a" + " " * 61 + "b\n" + "w" * 70 + "\n" + " " * 62 + "c  d"),
])
def test_page_text(page, text):
    assert html_text.page_text(page) == text
