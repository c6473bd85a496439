"""Following a folder in which export archives land, the newest export winning.

Every archive that lands is loaded once into the six keyed tables, a few per micro-batch,
also after a restart: Spark's checkpoint remembers the archives, and the store's journal the
micro-batches.  Which row of a key stands is decided by the archives' own dates and names,
not by when they landed, so order, batches and restarts never change the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold import specs as S
from keyfold.operators.upsert import key_text
from keyfold.plans.job import load_one
from keyfold.plans.loads import union_all
from keyfold.plans.reports import export_date
from keyfold.sources.archives import landed_archives, listed_archives
from keyfold.streaming.feed import start, stream_load_number
from keyfold.tables import TableStore

POSITIONS = "_exported int, _archive string, _pos1 bigint, _pos2 bigint"


def dated_store(spark: SparkSession, root: str) -> TableStore:
    """A store whose latest row is that of the newest export, then of the greatest archive
    name; archives without a date in their name are the oldest."""
    return TableStore(spark, root, positions=POSITIONS,
                      order=("_exported", "_archive", "_pos1", "_pos2"))


def follow(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
           per_batch: int = 8, keep_on: bool = False) -> StreamingQuery:
    """Load the archives of `folder` that were not loaded yet into a `dated_store`, and with
    `keep_on` those that land later.  An unreadable archive fails the query."""
    store.prepare()
    load_no, epoch = stream_load_number(store, checkpoint)
    source = f"stream:{checkpoint}"
    exported = F.coalesce(F.unix_date(export_date(F.col("archive"))), F.lit(-(1 << 31)))
    positions = {"_exported": exported, "_archive": F.col("archive"),
                 "_pos1": F.col("member_no").cast("bigint"), "_pos2": F.col("record_no")}

    def write(batch: DataFrame, batch_id: int) -> None:
        done = (F.col("source") == source) & (F.col("load_id") == batch_id)
        if store.journal().where(done).isEmpty():
            load_one(spark, store, {"load_id": batch_id, "archive": source}, load_no, epoch,
                     listed_archives(spark, batch), positions=positions)

    return start(spark, landed_archives(spark, folder, per_batch), write, checkpoint, keep_on)


def surviving_records(store: TableStore) -> DataFrame:
    """The archive, member and record from which every stored row comes."""
    return union_all([
        store.read_with_order(e).select(
            F.lit(e).alias("table_name"), key_text(e).alias("key_text"),
            F.col("_archive").alias("archive"), F.col("_pos1").cast("int").alias("member_no"),
            F.col("_pos2").alias("record_no")) for e in S.ENTITIES])
