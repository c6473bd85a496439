"""Stored tables after crashes, compaction and undone loads; archives that land; influence."""

import datetime as dt
import io
import itertools
import math
import os
import re
import tarfile

import numpy as np
import pytest
from brute import frame
from pyspark.sql import functions as F
from test_load_sequence import A, B, RUNS, _t, _users, _write

from keyfold import specs as S
from keyfold.operators.upsert import latest_per_key, row_digest
from keyfold.plans import job, loads
from keyfold.plans.network import influence
from keyfold.sources import archives, framing
from keyfold.streaming.archives import dated_store, follow, surviving_records
from keyfold.tables import ORDER, TableStore

RESET = (6, B[0], _t(6), True)


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def write_archive(path, users, member="export/user.json"):
    body = "".join(f'{{"user_id": "{u}", "name": "{n}"}}\n' for u, n in users).encode()
    with tarfile.open(path, mode="w:gz") as tar:
        info = tarfile.TarInfo(member)
        info.size = len(body)
        tar.addfile(info, io.BytesIO(body))


def test_compacted_tables_are_read_without_a_shuffle(spark, tmp_path):
    store, _ = job.load_all(spark, _write(tmp_path, RUNS))
    store.compact()
    assert "Exchange" not in plan_of(store.read("user"))
    assert _users(store.read("user")) == [("u1", "a1"), ("u2", "a2")]
    assert _users(spark.table(store.table_name("user"))) == [] != _users(store.publish()["user"])
    records = spark.createDataFrame(
        [(B[0], 1, "user.json", 1, "user", '{"user_id": "u1", "name": "later"}')], archives.RECORD_SCHEMA)
    epoch, last = store.state()
    job.load_one(spark, store, {"load_id": 9, "archive": B[0]}, last + 1, epoch, records)
    want = [("u1", "later"), ("u2", "a2")]
    assert _users(store.read("user")) == want  # from the compacted rows and the new ones
    assert _users(store.read("user", as_of_load=last)) == [("u1", "a1"), ("u2", "a2")]
    assert _users(store.publish()["user"]) == want == _users(spark.table(store.table_name("user")))


def test_tables_exist_as_declared_before_any_load(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(RuntimeError):
        store.require_tables()
    store.prepare()
    store.require_tables()
    assert {t: rows.count() for t, rows in store.publish().items()} == dict.fromkeys(job.S.ENTITIES, 0)
    assert "'primary_key' = 'user_id, business_id'" in spark.sql(
        f"SHOW CREATE TABLE {store.table_name('tip')}").first()[0]


@pytest.mark.parametrize("step", ["log_run", "commit"])
def test_a_crash_around_the_commit_leaves_one_load(spark, tmp_path, monkeypatch, step):
    folder = _write(tmp_path, [RUNS[0], RESET])
    real, calls = getattr(TableStore, step), itertools.count()

    def crashing(self, *args):
        n = next(calls)
        if n == 1 and step == "commit":
            raise RuntimeError("made-up crash")
        real(self, *args)
        if n == 1:
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(TableStore, step, crashing)
    with pytest.raises(RuntimeError, match="made-up"):
        job.load_all(spark, folder)
    store, report = job.load_all(spark, folder)
    assert sorted(r["load_id"] for r in store.journal().collect()) == [1, 6]
    assert report.where("table_name = 'user'").count() == 2
    actions = {r["load_id"]: r["action"] for r in job.prepare_tables(spark, folder).collect()}
    assert actions == {1: "created", 6: "recreated"}


def test_undone_loads_leave_the_tables_of_the_others(spark, tmp_path):
    store, _ = job.load_all(spark, _write(tmp_path, [*RUNS, RESET]))
    numbers = {r["load_id"]: r["_load"] for r in store.journal().collect()}
    assert _users(store.read("user")) == [("u1", "b1")]

    def undo(load_id):
        changes = job.undone_changes(store, numbers[load_id]).collect()
        return {(r["key_text"], r["change"], r["load_id"]) for r in changes}

    # taking the reset back brings the rows before it back
    assert undo(6) == {("u1", "restored", 5), ("u2", "restored", 5)}
    store.compact()
    assert _users(store.read("user")) == [("u1", "a1"), ("u2", "a2")]
    undo(5)
    assert _users(store.read("user")) == [("u1", "b1"), ("u2", "a2")]
    undo(1)  # the first load created the tables
    assert _users(store.read("user")) == [("u1", "b1")]
    undo(2)
    assert _users(store.read("user")) == []


def test_tables_are_compared_without_moving_their_rows(spark, tmp_path, capsys):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(9).select(*[F.col("id").cast(t).alias(c) for c, t in S.USER.columns],
                                 F.col("id").alias("_pos1"), F.col("id").alias("_pos2"))
    store.write_rows("user", rows, 1, 1, "a")
    store.commit((1, 1, 1, "a", "", "load", "loaded"))
    versions = store.versions("user")
    assert versions.count() == 9
    versions.explain(mode="formatted")
    widths = re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert widths == ["5"]  # the key, its place in the loads and a digest


def test_digests_differ_just_where_rows_do(spark):
    def digest(name, stars):
        row = spark.range(1).select(*[
            {"name": F.lit(name), "average_stars": F.lit(stars)}.get(c, F.lit(None)).cast(t).alias(c)
            for c, t in S.USER.columns])
        return bytes(row.select(row_digest("user")).first()[0])

    assert digest("a", 0.0) == digest("a", -0.0) and digest("a", math.nan) == digest("a", math.nan)
    others = [(None, 0.0), ("null", 0.0), ("", 0.0), ("NaN", None), (None, math.nan), (None, None), ("a", 5e-324)]
    assert len({digest(*x) for x in [*others, ("a", 0.0)]}) == len(others) + 1


def test_every_archive_has_a_task_of_its_own(spark, tmp_path):
    for i in range(16):
        write_archive(tmp_path / f"{i}.tar.gz", [(f"u{i}", "n")] * (i + 1))
    found = archives.read_archives(spark, str(tmp_path / "*.tar.gz"))
    tasks = found.selectExpr("archive", "spark_partition_id() task").distinct().collect()
    assert len(tasks) == len({r["task"] for r in tasks}) == 16


@pytest.mark.parametrize("size", range(1, 9))
def test_records_are_cut_alike_whatever_the_chunks(monkeypatch, size):
    monkeypatch.setattr(archives, "CHUNK_BYTES", size)
    text = '{"é": 1}\r\n{"b": "}\n"}\n\r\n } \n}\r{}\r\n\n{"c'
    found = [r[-1] for r in archives.member_records(io.BytesIO(text.encode()), "a", 0, "tip.json")]
    assert found == [piece for piece, _ in frame(text)]


def test_member_texts_are_shuffled_once(spark):
    lines = spark.range(1, 4000).selectExpr(
        "'a' archive", "1 member_no", "'tip.json' member", "id line_no",
        "if(id % 50 = 0, '{\n', '{}\n') text")
    plan = plan_of(framing.split_records(lines, block_lines=100))
    final = plan.split("Initial Plan")[0].splitlines()
    shuffles = [x for x in final if "Exchange hashpartitioning" in x and "ReusedExchange" not in x]
    # the lines, one row for each block, and the lines of records that span lines
    assert len(shuffles) == 3 and sum("ReusedExchange" in x for x in final) == 1


def test_the_newest_export_wins_in_whatever_order_archives_land(spark, tmp_path):
    order = (2, 3, 1, 0)
    exports = [("x_2026-01-01_b.tar.gz", [("u1", "old"), ("u2", "old")]),
               ("x_2026-02-01_a.tar.gz", [("u1", "a"), ("u1", "a2")]),
               ("x_2026-02-01_b.tar.gz", [("u1", "b")]),
               ("z_2026-99-99.tar.gz", [("u1", "no date"), ("u3", "no date")])]
    landing = tmp_path / "landing"
    landing.mkdir()
    store = dated_store(spark, str(tmp_path / "store"))
    for part in (order[:3], order[3:], order[:1]):  # the last archive lands again
        for i in part:
            write_archive(landing / exports[i][0], exports[i][1])
        follow(spark, str(landing), store, str(tmp_path / "checkpoint"), per_batch=2).awaitTermination()
    assert _users(store.read("user")) == [("u1", "b"), ("u2", "old"), ("u3", "no date")]
    assert {(r["key_text"], r["archive"]) for r in surviving_records(store).collect()} == {
        ("u1", exports[2][0]), ("u2", exports[0][0]), ("u3", exports[3][0])}
    assert store.log("user").count() == 7


def test_influence_solves_its_equation(spark):
    rng = np.random.default_rng(8)
    n = 60
    friends = {f"u{i}": [f"u{j}" for j in rng.integers(0, n + 9, rng.integers(0, 9))] for i in range(n)}
    friends["u3"] = ["u3", "", "u4", "u4"]
    rows = [(u, ",".join(own)) for u, own in friends.items()] + [("alone", None)]
    found = {r["user_id"]: r for r in influence(
        spark.createDataFrame(rows, "user_id string, friends string")).collect()}
    names = [u for u, _ in rows]
    links = np.array([[v in friends.get(u, ()) and u != v for u in names] for v in names], float)
    out = links.sum(axis=0)
    moves = np.where(out > 0, links / np.maximum(out, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    assert [found[u]["influence"] for u in names] == pytest.approx(list(want), rel=1e-3)
    assert [(found[u]["links_out"], found[u]["links_in"]) for u in names] == list(
        zip(out, links.sum(axis=1)))
    assert influence(spark.createDataFrame([], "user_id string, friends string")).count() == 0


def test_many_requests_are_written_together(spark, tmp_path, monkeypatch):
    runs = [RUNS[0]] + [(10 + i, (A, B)[i % 2][0], dt.datetime(2026, 4, 1 + i), i == 5) for i in range(12)]
    writes = []
    real = TableStore.write_loads
    monkeypatch.setattr(TableStore, "write_loads", lambda *args: (writes.append(1), real(*args)))
    folder = _write(tmp_path, runs)
    store, report = job.load_all(spark, folder)
    assert len(writes) == 1
    assert {r["load_id"]: r["_load"] for r in store.journal().collect()} == {
        r[0]: i for i, r in enumerate(runs, start=1)}
    want = loads.load_report(spark, folder).select(*report.columns)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, want.collect()))


def test_files_and_commits_do_not_grow_with_the_loads(spark, tmp_path):
    runs = [RUNS[0]] + [(10 + i, (A, B)[i % 2][0], dt.datetime(2026, 4, 1 + i), False) for i in range(19)]
    store, _ = job.load_all(spark, _write(tmp_path, runs))
    assert store.journal().count() == len(runs)
    assert len(store.journal().inputFiles()) == 1
    assert len(spark.read.parquet(store.root + "/user").inputFiles()) < len(runs)
    assert _users(store.read("user")) == [("u1", "a1" if runs[-1][1] == A[0] else "b1"), ("u2", "a2")]
