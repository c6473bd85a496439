"""Archive and extracted-file readers on small inputs written by the test."""

import io
import os
import tarfile

import pytest
from brute import entity_of, frame

from keyfold.sources.archives import read_archives
from keyfold.sources.extracted import read_extracted

# Made-up member bodies for the test: CRLF, blank lines, a record broken by a raw
# newline, multi-byte text and an unfinished tail.
BODIES = {
    "export/review.json": "".join(
        f'{{"review_id": "r{i}", "text": "café {"x" * (i % 7)}"}}\n' for i in range(300)
    ) + '{"review_id": "broken\nline"}\n\n{"unfinished": ',
    "export/tip.json": '{"a": 1}\r\n{"b": "中文"}\r\n',
    "export/README.txt": "Plain prose.\nNo records here.\n",
}


def _expected(archive, names):
    out = set()
    for member_no, name in names:
        for n, (piece, _) in enumerate(frame(BODIES[name]), start=1):
            out.add((archive, member_no, name, n, entity_of(name), piece))
    return out


def _got(df):
    return {(r.archive, r.member_no, r.member, r.record_no, r.entity, r.json)
            for r in df.collect()}


def _tar(path, truncate=False):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        d = tarfile.TarInfo("export")
        d.type = tarfile.DIRTYPE
        tar.addfile(d)
        for name, body in BODIES.items():
            data = body.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    data = buf.getvalue()
    with open(path, "wb") as f:
        f.write(data[: len(data) // 2] if truncate else data)


def test_archive_reader(spark, tmp_path):
    _tar(tmp_path / "x_2026-01-01.tar.gz")
    got = _got(read_archives(spark, str(tmp_path / "*.tar.gz")))
    names = [(i + 1, n) for i, n in enumerate(BODIES)]
    assert got == _expected("x_2026-01-01.tar.gz", names)


def test_truncated_archive_fails(spark, tmp_path):
    _tar(tmp_path / "bad.tar.gz", truncate=True)
    with pytest.raises(Exception):
        read_archives(spark, str(tmp_path / "bad.tar.gz")).collect()


def test_extracted_reader_across_splits(spark, tmp_path):
    root = tmp_path / "extracted"
    for name, body in BODIES.items():
        path = root / "arc.tar.gz" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(body.encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = _got(read_extracted(spark, str(root)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    names = sorted(BODIES)
    # without a listing, members are numbered by path order within the archive
    assert got == _expected("arc.tar.gz", [(i, n) for i, n in enumerate(names)])


def test_extracted_reader_finds_members_with_unusual_names(spark, tmp_path):
    names = ["a b/tip.json", "c+d/tip.json", "e%20f/tip.json", "é/tip.json",
             "_g/tip.json", "_g/.h/n/tip.json", "_g/.h/_tip.json", ".i [x]{1}/tip.json",
             "n/_tip.json", "n/.n%20 +tip.json", "_a=b/_c=d.json", "_tip.json", "n/t._COPYING_"]
    for name in names:
        path = tmp_path / "arc.tar.gz" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text('{"a": 1}\n')
    listing = spark.createDataFrame(
        [("arc.tar.gz", name, i) for i, name in enumerate(names)],
        "archive string, member string, member_no int")
    got = read_extracted(spark, str(tmp_path), listing).collect()
    assert sorted((r.member_no, r.member) for r in got) == list(enumerate(names))
