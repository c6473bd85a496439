"""A hand-built load sequence: resets, refused requests, backfills and replacements."""

import datetime as dt

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyfold.operators.upsert import clock_micros
from keyfold.plans import analysis, checks, job, loads, reports

# Made-up export records for the test.
A = ["export_2026-01-01_a.tar.gz", {"u1": "a1", "u2": "a2"}]
B = ["export_2026-02-01_b.tar.gz", {"u1": "b1"}]


def _write(folder, runs, feed=()):
    lines, members = [], []
    for archive, users in (A, B):
        members.append((archive, 0, "export/", "dir", 0, dt.datetime(2026, 1, 1)))
        body = [f'{{"user_id": "{u}", "name": "{n}"}}\n' for u, n in users.items()]
        members.append((archive, 1, "export/user.json", "file", sum(len(b) for b in body),
                        dt.datetime(2026, 1, 1)))
        for i, text in enumerate(body, start=1):
            lines.append((archive, 1, "export/user.json", i, text))
    tables = {
        "dump_lines": (lines, [("archive", pa.string()), ("member_no", pa.int32()),
                               ("member", pa.string()), ("line_no", pa.int64()),
                               ("text", pa.string())]),
        "dump_members": (members, [("archive", pa.string()), ("member_no", pa.int32()),
                                   ("member", pa.string()), ("kind", pa.string()),
                                   ("size_bytes", pa.int64()),
                                   ("modified_at", pa.timestamp("us"))]),
        "load_runs": (runs, [("load_id", pa.int64()), ("archive", pa.string()),
                             ("started_at", pa.timestamp("us")),
                             ("update_schema", pa.bool_())]),
        "feed_lines": (list(feed), [("seq_no", pa.int64()), ("arrived_at", pa.timestamp("us")),
                            ("line", pa.string())]),
    }
    for name, (rows, fields) in tables.items():
        schema = pa.schema(fields)
        df = pd.DataFrame(rows, columns=[f[0] for f in fields])
        pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False),
                       folder / f"{name}.parquet")
    return str(folder)


def _t(day):
    return dt.datetime(2026, 3, day)


RUNS = [
    (1, A[0], _t(1), True),
    (2, B[0], _t(2), False),
    (3, "", _t(3), True),                       # refused: must not reset the tables
    (4, "export_2026-03-01_c.tar.gz", _t(4), True),  # missing: must not reset either
    (5, A[0], _t(5), False),                    # backfill of the older export
]


@pytest.fixture
def sequence(tmp_path):
    return _write(tmp_path, RUNS)


def _users(df):
    return sorted((r.user_id, r.name) for r in df.collect())


def test_final_table_and_report(spark, sequence):
    want = [("u1", "a1"), ("u2", "a2")]
    assert _users(loads.final_table(spark, sequence, "user")) == want
    store, report = job.load_all(spark, sequence)
    assert _users(store.read("user")) == want
    user_rows = {r.load_id: (r.status, r.rows_after)
                 for r in report.where("table_name = 'user'").collect()}
    assert user_rows == {1: ("loaded", 2), 2: ("loaded", 2), 3: ("refused_empty_path", 2),
                         4: ("missing_archive", 2), 5: ("loaded", 2)}


def test_load_changes_and_backfill(spark, sequence):
    changes = {(r.load_id, r.new_keys, r.replaced, r.unchanged, r.rows_after)
               for r in loads.load_changes(spark, sequence).where("table_name = 'user'").collect()}
    assert changes == {(1, 2, 0, 0, 2), (2, 0, 1, 0, 2), (5, 0, 1, 1, 2)}
    rolled = {(r.key_text, r.kept_archive, r.newest_archive)
              for r in reports.backfill_regressions(spark, sequence).collect()}
    assert rolled == {("u1", A[0], B[0])}


def test_reset_in_the_middle(spark, tmp_path):
    folder = _write(tmp_path, RUNS + [(6, B[0], _t(6), True)])
    assert _users(loads.final_table(spark, folder, "user")) == [("u1", "b1")]
    store, _ = job.load_all(spark, folder)
    assert _users(store.read("user")) == [("u1", "b1")]


def test_tables_are_prepared_before_each_load(spark, tmp_path):
    folder = _write(tmp_path, RUNS + [(6, B[0], _t(6), True)])
    found = {r.load_id: (r.action, r.rows_dropped, r.rows_left)
             for r in job.prepare_tables(spark, folder).where("table_name = 'user'").collect()}
    assert found == {1: ("created", 0, 0), 2: ("kept", 0, 2), 3: ("none", 0, 2),
                     4: ("none", 0, 2), 5: ("kept", 0, 2), 6: ("recreated", 2, 0)}


def test_clock_micros_ignores_the_session_time_zone(spark):
    times = spark.sql("""SELECT * FROM VALUES
        (TIMESTAMP_NTZ'2026-03-29 02:30:00.000001', 1774751400000001L),
        (TIMESTAMP_NTZ'2026-03-29 23:59:59.999999', 1774828799999999L),
        (TIMESTAMP_NTZ'1969-12-31 23:59:59', -1000000L) AS t(at, micros)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert all(r[0] == r[1] for r in times.select(clock_micros(times["at"]), "micros").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_definitions_count_nulls_and_defaults(spark, sequence):
    rows = {(r.table_name, r.column_name): tuple(r)[2:]
            for r in checks.table_definitions(spark, sequence).collect()}
    assert len(rows) == 75
    assert rows["user", "user_id"] == ("STRING", 1, 2, 0, 0)
    assert rows["user", "average_stars"] == ("DOUBLE", None, 2, 0, 2)
    assert rows["review", "business_id"] == ("STRING", 2, 0, 0, 0)


def test_throughput_leaves_refused_runs_without_a_time(spark, sequence):
    store, _ = job.load_all(spark, sequence)
    runs, members = (spark.read.parquet(f"{sequence}/{t}.parquet")
                     for t in ("load_runs", "dump_members"))
    rows = {r.load_id: r for r in job.throughput(store, runs, members).collect()}
    assert [rows[i].records for i in range(1, 6)] == [2, 1, 0, 0, 2]
    assert rows[1].size_bytes == rows[5].size_bytes > 0 == rows[3].size_bytes
    assert rows[1].seconds > 0 and rows[4].seconds is None and rows[4].bytes_per_second is None


def test_profiles_and_details_agree_with_the_tables(spark, small_dir):
    table = {e: loads.final_table(spark, small_dir, e).toPandas()
             for e in ("business", "review", "tip", "checkin", "photos", "user")}
    profile = analysis.business_profile(spark, small_dir).toPandas().set_index("business_id")
    assert profile.index.is_unique
    for entity, column in (("review", "reviews"), ("tip", "tips"), ("photos", "photos")):
        want = table[entity].groupby("business_id").size()
        assert profile[column].to_dict() == want.reindex(profile.index, fill_value=0).to_dict()
    amounts = table["checkin"].groupby("business_id").amount.sum()
    assert profile.checkins.to_dict() == amounts.reindex(profile.index, fill_value=0).to_dict()
    details = analysis.review_details(spark, small_dir).toPandas()
    assert sorted(details.review_id) == sorted(table["review"].review_id)
    names = dict(zip(table["user"].user_id, table["user"].name))
    assert [n or None for n in details.user_name] == [names.get(u) for u in details.user_id]


def test_history_has_one_period_for_each_change(spark, tmp_path, monkeypatch):
    day = dt.date
    rows = spark.createDataFrame(
        # one business changes and changes back; the last record of an export stands
        [("x_2026-01-01", 1, 1, "b", "old"), ("x_2026-02-01", 1, 1, "b", "old"),
         ("x_2026-03-01", 1, 1, "b", "old"), ("x_2026-03-01", 1, 2, "b", "new"),
         ("x_2026-04-01", 1, 1, "b", "old"), ("x_2026-13-01", 1, 1, "b", "no date")],
        "archive string, member_no int, record_no long, business_id string, name string")
    for column, kind in analysis.S.BUSINESS.columns[2:]:
        rows = rows.selectExpr("*", f"CAST(NULL AS {kind}) AS {column}")
    monkeypatch.setattr(analysis.I, "entity_rows", lambda *_: rows)
    found = analysis.business_history(spark, str(tmp_path))
    assert sorted((r.valid_from, r.valid_to, r.name) for r in found.collect()) == [
        (day(2026, 1, 1), day(2026, 3, 1), "old"), (day(2026, 3, 1), day(2026, 4, 1), "new"),
        (day(2026, 4, 1), None, "old")]
