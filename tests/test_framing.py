"""Record framing over lines, against a plain restatement of the rule."""

import duckdb
import pytest
from brute import frame, entity_of

from keyfold.sources.framing import split_records

MEMBERS = {
    # (archive, member_no, member): text of the member
    ("a.tar.gz", 1, "export/business.json"): '{"a": 1}\n{"b": 2}\r\n\n\n{"c": "é"}',
    ("a.tar.gz", 2, "export/tip.json"): '{"x": "broken\nline"}\n  \n{"y": 1}\n{"unfinished": ',
    ("a.tar.gz", 3, "export/README.txt"): "Prose line one.\nLine two.\n",
    ("a.tar.gz", 4, "export/user.json"): '{"u": "}"}\r\n}\n{"v": 1}\r\r\n{"w": 2}\r\n',
    ("a.tar.gz", 5, "export/tip.json.bak"): "\n\n",
    ("b.tar.gz", 1, "x/Photos.json"): '{"p": 1}\n' * 20,
}


def _lines(spark, members):
    rows = []
    for (archive, member_no, member), text in members.items():
        parts = text.splitlines(keepends=True)
        # splitlines also cuts at a lone CR; rebuild physical lines on LF only
        physical, cur = [], ""
        for p in parts:
            cur += p
            if cur.endswith("\n"):
                physical.append(cur)
                cur = ""
        if cur:
            physical.append(cur)
        for i, line in enumerate(physical, start=1):
            rows.append((archive, member_no, member, i, line))
    return spark.createDataFrame(
        rows, "archive string, member_no int, member string, line_no bigint, text string"
    )


def _expected(members):
    out = set()
    for (archive, member_no, member), text in members.items():
        for n, (piece, complete) in enumerate(frame(text), start=1):
            out.add((archive, member_no, n, entity_of(member), piece, complete, "\n" in piece))
    return out


def _got(df):
    return {
        (r.archive, r.member_no, r.record_no, r.entity, r.json, r.complete, r.spans_lines)
        for r in df.collect()
    }


def test_split_matches_rule(spark):
    lines = _lines(spark, MEMBERS)
    assert _got(split_records(lines)) == _expected(MEMBERS)


def test_split_across_tiny_blocks(spark):
    lines = _lines(spark, MEMBERS)
    assert _got(split_records(lines, block_lines=2)) == _expected(MEMBERS)
    assert _got(split_records(lines, block_lines=1)) == _expected(MEMBERS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}/dump_lines.parquet"
    lines = spark.read.parquet(path)
    df = duckdb.sql(
        f"select archive, member_no, member, line_no, text from "
        f"'{path}' order by archive, member_no, line_no"
    ).df()
    members = {}
    for (a, m, name), g in df.groupby(["archive", "member_no", "member"], sort=True):
        members[(a, int(m), name)] = "".join(g.text)
    assert _got(split_records(lines, block_lines=16)) == _expected(members)
