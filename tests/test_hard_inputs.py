"""Inputs that are deep, repeated, cut short or end in odd characters."""

import gzip
import io
import json
import tarfile

import pytest
from pyspark.sql import functions as F

from keyfold.functions.text import is_blank, strip_controls
from keyfold.operators.validate import MERGED, check
from keyfold.plans.job import run_loads
from keyfold.sources.archives import UnreadableArchive, archive_records, read_archives
from keyfold.tables import TableStore


def nested(levels):
    value = "leaf"
    for level in range(levels, 0, -1):
        value = {f"K{level}": value}
    return value


@pytest.mark.parametrize("levels", [1, 2, 13, 200])
def test_objects_of_any_depth_flatten_beside_other_records(spark, levels):
    deep = json.dumps({"business_id": "b1", "name": "n", "attributes": nested(levels)})
    tip = json.dumps({"business_id": "b1", "user_id": "u1"})
    rows = check(spark.createDataFrame(
        [("business", deep), ("tip", tip)], "entity string, json string"))
    found = {r["entity"]: r for r in rows.select(
        "entity", "valid", F.col(f"{MERGED}.flat_key").alias("keys")).collect()}
    assert found["tip"]["valid"] and found["business"]["valid"]
    want = "k1" if levels == 1 else f"k{levels - 1}_k{levels}"
    assert sorted(found["business"]["keys"]) == sorted(["categories", want])


def test_last_of_repeated_keys_counts(spark):
    text = '{"business_id": "b", "user_id": "u", "text": "first", "text": "last"}'
    row = check(spark.createDataFrame([("tip", text)], "entity string, json string")).select(
        "valid", F.to_json("_doc").alias("doc")).first()
    assert row["valid"] and json.loads(row["doc"])["text"] == "last"


def test_every_cut_of_an_archive_raises(tmp_path):
    body = b'{"a": 1}\n{"a": 2}\n'
    plain = io.BytesIO()
    with tarfile.open(fileobj=plain, mode="w") as tar:
        for name in ("x/tip.json", "x/user.json"):
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    whole = gzip.compress(plain.getvalue())
    path = tmp_path / "a.tar.gz"
    path.write_bytes(whole)
    assert len(list(archive_records(str(path)))) == 4
    for cut in range(len(whole)):
        path.write_bytes(whole[:cut])
        with pytest.raises(UnreadableArchive):
            list(archive_records(str(path)))
    for cut in range(0, 2560, 512):  # a whole gzip stream of a cut archive
        path.write_bytes(gzip.compress(plain.getvalue()[:cut]))
        with pytest.raises(UnreadableArchive):
            list(archive_records(str(path)))
    path.write_bytes(whole[:-8] + b"\0\0\0\0" + whole[-4:])  # wrong checksum
    with pytest.raises(UnreadableArchive):
        list(archive_records(str(path)))


def test_only_controls_are_trimmed(spark):
    row = spark.createDataFrame([(" a \u2028", "\u2028")], "x string, y string").select(
        strip_controls(F.col("x")), is_blank(F.col("y"))).first()
    assert tuple(row) == ("a \u2028", False)


def test_loads_go_on_after_an_unreadable_archive(spark, tmp_path):
    body = b'{"user_id": "u", "business_id": "b"}\n'
    for name in "abc":
        with tarfile.open(tmp_path / name, mode="w:gz") as tar:
            info = tarfile.TarInfo("tip.json")
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    (tmp_path / "b").write_bytes((tmp_path / "b").read_bytes()[:60])
    runs = spark.createDataFrame(
        [(i, name, i == 0) for i, name in enumerate("abc")],
        "load_id long, archive string, update_schema boolean").withColumn(
        "started_at", F.lit("2020-01-01").cast("timestamp"))
    report = run_loads(spark, TableStore(spark, str(tmp_path / "store")), runs, runs,
                       lambda name: read_archives(spark, str(tmp_path / name)))
    found = [(r["load_id"], r["status"], r["read"]) for r in report.where(
        "table_name = 'tip'").orderBy("load_id").collect()]
    assert found == [(0, "loaded", 1), (1, "unreadable_archive", 0), (2, "loaded", 1)]
