"""Several archives carried by one line stream, each into tables of its own."""

from keyfold.sources.archives import RECORD_SCHEMA
from keyfold.streaming import feed


def test_archives_share_a_stream_but_no_rows(spark, tmp_path):
    # Made-up records: both archives hold u1, the first of them twice.
    user = '{"user_id": "%s", "name": "%s"}'
    records = spark.createDataFrame(
        [("a", 1, "user.json", 1, "user", user % ("u1", "old")),
         ("a", 2, "user.json", 1, "user", user % ("u1", "new")),
         ("b", 1, "user.json", 1, "user", user % ("u1", "b")),
         ("b", 1, "user.json", 2, "user", user % ("u2", "b")),
         ("b", 3, "Users.json", 1, "Users", user % ("u3", "no table"))], RECORD_SCHEMA)
    feed.land_archives(records, str(tmp_path / "landing"))
    store = feed.archive_store(spark, str(tmp_path / "tables"))
    feed.ingest_archives(spark, str(tmp_path / "landing"), store, str(tmp_path / "checkpoint"))
    assert store.journal().count() == 1  # one micro-batch for both
    assert {tuple(r) for r in feed.archive_positions(store).collect()} == {
        ("a", "user", "u1", 2, 1), ("b", "user", "u1", 1, 1), ("b", "user", "u2", 1, 2)}
