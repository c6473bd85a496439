"""The streaming job: tagged lines landing in a folder, loaded into six keyed tables.

Lines ('entity:{json}', usually from a sender) land as files in a folder.  A Structured
Streaming query reads new files as micro-batches (bounded by maxFilesPerTrigger) and a
`foreachBatch` function, run once per micro-batch, untags and routes the lines,
checks them, and writes all six tables, the quarantine and the unknown-tag counts into
the table store (see `keyfold.tables`), then commits the batch in the store's journal.

Exactly-once effect: every micro-batch writes into fresh attempt folders and becomes
visible only with its journal row.  After a crash - even between two of the six table
writes - Spark replays the uncommitted batch from its checkpoint under the same batch
id; the replay writes new attempts and commits them, and the half-written attempt of
the failed run stays invisible.  Rows carry their stream position as ordering columns
(arrival time and sequence number by default), so the last write per key is decided by
data, not by how lines fall into batches, and a replayed batch writes identical rows.
The stream's load number is kept in the journal, fixed for the life of one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold import specs as S
from keyfold.functions.text import is_known_entity, untag
from keyfold.operators import normalize as N
from keyfold.operators.upsert import clock_micros, key_text, latest_per_key
from keyfold.operators.validate import check
from keyfold.tables import TableStore

FEED_SCHEMA = "seq_no bigint, arrived_at timestamp_ntz, line string"


def feed_source(spark: SparkSession, landing_dir: str, schema: str = FEED_SCHEMA,
                max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """New files in `landing_dir` as a stream of lines, a bounded number per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .format(fmt)
        .load(landing_dir)
    )


def stream_load_number(store: TableStore, checkpoint: str) -> tuple[int, int]:
    """(load number, epoch) of the stream behind `checkpoint`, fixed once assigned."""
    j = store.journal().where(F.col("source") == f"stream:{checkpoint}")
    row = j.select("_load", "_epoch").orderBy("_load").first()
    if row is not None:
        return int(row["_load"]), int(row["_epoch"])
    epoch, last = store.state()
    return last + 1, max(epoch, 1)


def batch_writer(store: TableStore, checkpoint: str,
                 order: Sequence[str] = ("arrived_at", "seq_no"),
                 position: str = "seq_no",
                 on_error: str = "quarantine", keep: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function: route, check and write all six tables per batch.

    `order` names the two columns that order lines in the stream; `position` is the
    column kept as the record position (and seeds the generated ids).  The columns `keep`
    of the lines are stored with the rows, under their names after an underscore.
    """
    load_no, epoch = stream_load_number(store, checkpoint)

    def pos(c: str) -> Column:
        col = F.col(c)
        return clock_micros(col) if c == "arrived_at" else col.cast("bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(
            "*", untag(F.col("line")).alias("_t")
        ).select("*", F.col("_t.tag").alias("tag"), F.col("_t.payload").alias("payload")) \
            .drop("_t")
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        checked = None
        try:
            routed = lines.where(is_known_entity(F.col("tag"))).withColumnRenamed("tag", "entity")
            checked = check(routed, json_col="payload", on_error=on_error)
            checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
            attempt = store.new_attempt()
            held = tuple(dict.fromkeys([position, *order, *keep]))
            outputs = {
                entity: N.normalize(checked, entity, keep=held).select(
                    *S.SPECS[entity].column_names,
                    pos(order[0]).alias("_pos1"), pos(order[1]).alias("_pos2"),
                    *[F.col(c).alias(f"_{c}") for c in keep],
                )
                for entity in S.ENTITIES
            }
            bad = checked.where(~F.col("valid")).select(
                F.lit("feed").alias("source"), F.col(position).alias("record_no"), "entity",
                "reason", F.col("line").alias("raw"),
            )
            untagged = lines.where(F.col("tag").isNull()).select(
                F.lit("feed").alias("source"), F.col(position).alias("record_no"),
                F.lit("").alias("entity"), F.lit("untagged").alias("reason"),
                F.col("line").alias("raw"),
            )
            outputs["_quarantine"] = bad.unionByName(untagged)
            outputs["_unknown"] = lines.where(
                F.col("tag").isNotNull() & ~is_known_entity(F.col("tag"))
            ).groupBy(F.col("tag").alias("name")).agg(F.count(F.lit(1)).alias("records"))
            store.write_all(outputs, epoch, load_no, attempt)
            store.commit((batch_id, load_no, epoch, attempt, f"stream:{checkpoint}", "load",
                          "batch"))
        finally:
            lines.unpersist()
            if checked is not None:
                checked.unpersist()

    return write


def start(spark: SparkSession, source: DataFrame,
          writer: Callable[[DataFrame, int], None], checkpoint: str,
          follow: bool = False) -> StreamingQuery:
    """Run the writer on every micro-batch.  follow=False drains what is available and
    stops; follow=True keeps following new files with a one-second trigger."""
    w = source.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime="1 second") if follow else w.trigger(availableNow=True)
    return w.start()


def ingest(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
           schema: str = FEED_SCHEMA, order: Sequence[str] = ("arrived_at", "seq_no"),
           position: str = "seq_no", max_files_per_trigger: int = 1,
           keep: Sequence[str] = ()) -> None:
    """Drain the landing folder into the store and stop at the end of the input."""
    source = feed_source(spark, landing_dir, schema, max_files_per_trigger)
    writer = batch_writer(store, checkpoint, order, position, keep=keep)
    query = start(spark, source, writer, checkpoint)
    query.awaitTermination()


def surviving_positions(store: TableStore) -> DataFrame:
    """Per table and surviving key: key text and the position of the surviving line."""
    frames = []
    for e in S.ENTITIES:
        frames.append(store.read_with_order(e).select(
            F.lit(e).alias("table_name"), key_text(e).alias("key_text"),
            F.col("_pos1"), F.col("_pos2"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- archives as line streams -----------------------------------------------------------

#: Files of about the size of a write task that one micro-batch takes for each core.
FILES_PER_CORE = 2


def land_archives(records: DataFrame, landing_dir: str) -> None:
    """Land the records of archives as tagged lines, in the order of archive and record."""
    line = F.concat("entity", F.lit(":"), "json").alias("line")
    records.where(is_known_entity(F.col("entity"))).select(
        "archive", "member_no", "record_no", line,
    ).orderBy("archive", "member_no", "record_no").write.parquet(landing_dir)


def archive_store(spark: SparkSession, root: str) -> TableStore:
    """A store whose rows say from which archive they come."""
    return TableStore(spark, root, positions="_pos1 bigint, _pos2 bigint, _archive string")


def ingest_archives(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str) -> None:
    """Drain landed archives into an `archive_store`.  One stream carries all of them, as
    micro-batches cost the same for small archives as for large ones."""
    ingest(spark, landing_dir, store, checkpoint,
           schema="archive string, member_no int, record_no bigint, line string",
           order=("member_no", "record_no"), position="record_no", keep=("archive",),
           max_files_per_trigger=FILES_PER_CORE * spark.sparkContext.defaultParallelism)


def archive_positions(store: TableStore) -> DataFrame:
    """Per archive, table and key that survives when each archive has tables of its own: key
    text and the position of the surviving record."""
    return reduce(DataFrame.unionByName, [
        latest_per_key(store.log(e), ("_archive", *S.SPECS[e].key), store.order).select(
            F.col("_archive").alias("archive"), F.lit(e).alias("table_name"),
            key_text(e).alias("key_text"), F.col("_pos1").cast("int").alias("member_no"),
            F.col("_pos2").alias("record_no"))
        for e in S.ENTITIES])
