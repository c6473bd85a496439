"""The load job: each requested archive in turn, loaded into six keyed tables.

For every load request, in (started_at, load_id) order:

1. refuse an empty archive path, and fail a run whose archive is missing or unreadable
   (the error is recorded in the report; later runs still run);
2. with update_schema, start a new table epoch (the tables read as empty again);
3. read the archive once, check every record of the six entities, and persist the
   checked records for the run;
4. write each entity's normalised rows, the quarantined records and the counts of
   unknown entities under fresh attempts of the store;
5. commit the run in the store's journal, which makes all of it visible at once, with the
   report of what it did.

Steps 3 to 5 take many runs at a time where the reader can give several archives at once,
as their Spark jobs cost the same for one run as for many.  Every row is written under the
number of its run, so the tables come out as if the runs had gone one by one.  Runs written
together are committed together, up to the next that recreates the tables.

A run already committed (same load_id) is skipped when the job is restarted, so a job
that died half-way resumes where it stopped and re-running a finished job changes
nothing.  Before a run writes, the six tables exist in the catalog as declared.  The control loop runs over the load requests only; every record-level step
is a distributed Spark job.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.functions.text import is_known_entity
from keyfold.operators import normalize as N
from keyfold.operators.upsert import key_text
from keyfold.operators.validate import check
from keyfold.plans.loads import union_all
from keyfold.session import work_dir
from keyfold.sources.archives import UnreadableArchive
from keyfold.tables import TableStore

LOG = logging.getLogger(__name__)
#: Load requests whose records are read, checked and written together.
TOGETHER = 64
#: Records of a member that stay in one task when archives are spread over all cores.
SPREAD = 4096
#: Unknown names that the log shows; the store keeps all of them.
UNKNOWN_SHOWN = 20


class RefusedLoad(Exception):
    """A load request that cannot run: no archive path, or no such archive."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def ordered_requests(load_runs: DataFrame) -> list:
    """The load requests in run order (a small control table, read on the driver)."""
    cols = ["load_id", "archive", "started_at", "update_schema"]
    return load_runs.select(*cols).orderBy("started_at", "load_id").collect()


def load_one(spark: SparkSession, store: TableStore, request, load_no: int, epoch: int,
             records: DataFrame, on_error: str = "quarantine",
             report: Callable[[dict, str], None] | None = None,
             positions: dict[str, Column] | None = None) -> None:
    """Load the records of an archive, or of several, into the store and commit.

    `positions` are the store's position columns, from archive, member_no and record_no.
    `report` gets (read, refused) of each entity and the attempt just before the commit.

    One task reads an archive, so its records are spread over all cores first.  The
    archive is read once: its records are kept (memory, then disk) for the run, and
    the checked records of the six entities likewise, while the six tables, the
    quarantine and the unknown-entity counts are written from them."""
    records = records.repartition(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    checked = check(records.where(is_known_entity(F.col("entity"))), on_error=on_error)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    attempt = store.new_attempt()
    try:
        # before the writes: an unreadable archive fails here, in one job
        counts = {r["entity"]: (r["read"], r["bad"]) for r in _counted(checked, "entity").collect()}
        outputs = {t: rows if t == "_quarantine" else rows.drop("archive")
                   for t, rows in _outputs(records, checked, positions or _places()).items()}
        outputs["_unknown"] = outputs["_unknown"].groupBy("name").agg(F.sum("records").alias("records"))
        store.write_all(outputs, epoch, load_no, attempt)
        if report is not None:
            report(counts, attempt)
        store.commit((request["load_id"], load_no, epoch, attempt, request["archive"],
                      "load", "loaded"))
    finally:
        checked.unpersist()
        records.unpersist()


def _places() -> dict[str, Column]:
    return {"_pos1": F.col("member_no").cast("bigint"), "_pos2": F.col("record_no")}


def _counted(checked: DataFrame, *by: str) -> DataFrame:
    """Records read and refused."""
    return checked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("read"), F.count_if(~F.col("valid")).alias("bad"))


def _outputs(records: DataFrame, checked: DataFrame, positions: dict[str, Column]) -> dict[str, DataFrame]:
    """What loads write, by table, each row with its archive: rows of the six entities,
    refused records and counts of unknown names."""
    outputs = {
        entity: N.normalize(checked, entity).select(
            "archive", *S.SPECS[entity].column_names, *[c.alias(n) for n, c in positions.items()])
        for entity in S.ENTITIES
    }
    outputs["_quarantine"] = checked.where(~F.col("valid")).select(
        F.lit("dump").alias("source"), "archive", "member_no", "record_no", "entity",
        "reason", F.col("json").alias("raw"),
    )
    outputs["_unknown"] = records.where(~is_known_entity(F.col("entity"))).groupBy(
        "archive", F.col("entity").alias("name")).agg(F.count(F.lit(1)).alias("records"))
    return outputs


@dataclass
class Load:
    """A load request that can run, with its place in the store."""

    run: int
    load_id: int
    archive: str
    number: int
    epoch: int
    action: str
    attempt: str


def load_together(spark: SparkSession, store: TableStore, loads: Sequence[Load], records: DataFrame,
                  on_error: str = "quarantine", stored: bool = False) -> dict[tuple[str, str], tuple[int, int]]:
    """Write the rows of several loads, each under an attempt of its own, without committing them.
    Returns the records read and refused by (archive, entity).

    `records` holds each archive once, also if several loads want it.  `stored` says that they
    come from a table; otherwise they are spread over all cores and kept, so that no archive is
    read twice."""
    if not stored:
        records = records.repartition(
            spark.sparkContext.defaultParallelism * min(4, len(loads)), "archive", "member_no",
            F.floor(F.col("record_no") / SPREAD)).persist(StorageLevel.MEMORY_AND_DISK)
    checked = check(records.where(is_known_entity(F.col("entity"))), on_error=on_error)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    marks = F.broadcast(spark.createDataFrame(  # one row per load
        [(x.archive, x.epoch, x.number, x.attempt) for x in loads],
        "archive string, _epoch bigint, _load bigint, _attempt string"))
    try:
        # before the writes: an unreadable archive fails here, in one job
        counts = {(r["archive"], r["entity"]): (r["read"], r["bad"])
                  for r in _counted(checked, "archive", "entity").collect()}
        store.write_loads({
            t: rows.join(marks, "archive") if t == "_quarantine" else rows.join(marks, "archive").drop("archive")
            for t, rows in _outputs(records, checked, _places()).items()}, [x.attempt for x in loads])
        return counts
    finally:
        checked.unpersist()
        if not stored:
            records.unpersist()


def run_loads(spark: SparkSession, store: TableStore, load_runs: DataFrame,
              known_archives: DataFrame, read_archive: Callable[[str], DataFrame] | None = None,
              on_error: str = "quarantine",
              read_together: Callable[[list[str]], DataFrame] | None = None,
              stored: bool = False) -> DataFrame:
    """Run every load request in order; returns the per-run, per-table report.

    `read_archive(name)` returns the records of one archive (archive, member_no,
    member, record_no, entity, json); `known_archives` lists the archives that exist.
    `read_together(names)` returns those of several archives, `archive` holding the names as
    requested; requests are then loaded many at a time (see `load_together` for `stored`).
    """
    known = {r["archive"] for r in known_archives.select("archive").distinct().collect()}
    finished = {r["load_id"] for r in store.runs().select("load_id").distinct().collect()}
    requests = ordered_requests(load_runs)
    waiting = [(run, r) for run, r in enumerate(requests, start=1) if r["load_id"] not in finished]
    size = TOGETHER if read_together else 1
    read = read_together or (lambda names: read_archive(names[0]))
    for start in range(0, len(waiting), size):
        _run_some(spark, store, waiting[start:start + size], known, read, on_error, stored)
    new = [int(r["load_id"]) for _, r in waiting]
    unknown = store.unknown_names().where(F.col("load_id").isin(new)) if new else None
    for row in unknown.orderBy("load_id", F.desc("records")).limit(UNKNOWN_SHOWN).collect() if new else ():
        LOG.warning("load %s: left out %s records of %r, which is no table",
                    row["load_id"], row["records"], row["name"])
    return run_report(store).select(
        "load_id", "table_name", "status", "read", "bad", "rows_after")


def _run_some(spark: SparkSession, store: TableStore, requests: list[tuple], known: set[str],
              read: Callable[[list[str]], DataFrame], on_error: str, stored: bool) -> None:
    """Run some load requests (run, request) that follow each other."""
    epoch, number = store.state()
    begun = time.perf_counter()
    plan: list[Load | tuple] = []  # loads, and report rows of requests that cannot run
    for run, request in requests:
        load_id, archive = int(request["load_id"]), request["archive"]
        try:
            if archive == "":
                raise RefusedLoad("refused_empty_path", f"load {load_id}: empty archive path")
            if archive not in known:
                raise RefusedLoad("missing_archive", f"load {load_id}: no archive {archive!r}")
        except RefusedLoad as refused:
            plan.append((run, load_id, refused, epoch, number))
            continue
        fresh = request["update_schema"] or epoch == 0
        action = "kept" if not fresh else "recreated" if epoch else "created"
        epoch, number = epoch + fresh, number + 1
        plan.append(Load(run, load_id, archive, number, epoch, action, store.new_attempt()))
    loads = [x for x in plan if isinstance(x, Load)]
    counts = {}
    if loads:
        store.prepare(reset=any(x.action != "kept" for x in loads))
        try:
            counts = load_together(spark, store, loads, read(sorted({x.archive for x in loads})),
                                   on_error, stored)
        except Exception as error:
            # the reader's exception arrives inside the failed Spark job's message
            if UnreadableArchive.__name__ not in str(error):
                raise
            if len(requests) > 1:  # the others load without it
                half = len(requests) // 2
                for part in (requests[:half], requests[half:]):
                    _run_some(spark, store, part, known, read, on_error, stored)
                return
            LOG.error("load %s: unreadable archive %r", loads[0].load_id, loads[0].archive)
            epoch, number = store.state()
            store.log_run([(loads[0].run, loads[0].load_id, e, "unreadable_archive", "none", 0, 0,
                            epoch, number, None, None) for e in S.ENTITIES])
            return
    seconds = time.perf_counter() - begun
    records = {x.number: 1 + sum(counts.get((x.archive, e), (0, 0))[0] for e in S.ENTITIES) for x in loads}
    rows: list[tuple] = []
    commits: list[tuple] = []

    def finish() -> None:
        if rows:
            store.log_run(rows)
        if commits:
            store.commit(*commits)

    for x in plan:
        if not isinstance(x, Load):
            run, load_id, refused, epoch, number = x
            LOG.error("refused load request: %s", refused)
            rows += [(run, load_id, e, refused.status, "none", 0, 0, epoch, number, None, None)
                     for e in S.ENTITIES]
            continue
        if x.action != "kept" and commits:
            finish()
            rows, commits = [], []
        # loads written together share their time by their records
        share = seconds * records[x.number] / sum(records.values())
        rows += [(x.run, x.load_id, e, "loaded", x.action, *counts.get((x.archive, e), (0, 0)), x.epoch,
                  x.number, share, x.attempt) for e in S.ENTITIES]
        commits.append((x.load_id, x.number, x.epoch, x.attempt, x.archive, "load", "loaded"))
    finish()


def run_report(store: TableStore) -> DataFrame:
    """The store's runs, with each table's row count after each of them (rows_after).

    A table holds one row per key, so its size is the number of keys that the loads of
    its epoch have brought so far."""
    runs, new = store.runs().alias("r"), store.new_keys().alias("n")
    so_far = (
        (F.col("r.table_name") == F.col("n.table_name"))
        & (F.col("r._epoch") == F.col("n._epoch")) & (F.col("n._load") <= F.col("r._load"))
    )
    columns = [F.col(f"r.{c}") for c in runs.columns]
    return runs.join(new, so_far, "left").groupBy(*columns).agg(
        F.coalesce(F.sum("new_keys"), F.lit(0)).alias("rows_after"))


def store_for(spark: SparkSession, data_dir: str, name: str = "loads") -> TableStore:
    """The store of loads from one input folder, kept below the shared work root so
    that later jobs read the same committed tables instead of loading again.  Replaced
    input tables get a store of their own."""
    from keyfold.plans import inputs as I

    key = I.input_key(spark, data_dir, "dump_lines", "dump_members", "load_runs")
    return TableStore(spark, work_dir(spark, f"{name}-{key}", unique=False))


# --- jobs over the input folder --------------------------------------------------------


def dump_reader(spark: SparkSession, data_dir: str) -> Callable[[list[str]], DataFrame]:
    """Records of archives from the extracted lines (dump_lines): the input's framed
    records table, read with the archive filter pushed into the Parquet scan."""
    from keyfold.plans import inputs as I

    def read(archives: list[str]) -> DataFrame:
        return I.dump_records(spark, data_dir).where(F.col("archive").isin(archives)).select(
            "archive", "member_no", "member", "record_no", "entity", "json"
        )

    return read


def load_all(spark: SparkSession, data_dir: str, store: TableStore | None = None,
             read_archive: Callable[[str], DataFrame] | None = None,
             read_together: Callable[[list[str]], DataFrame] | None = None,
             stored: bool = False) -> tuple[TableStore, DataFrame]:
    """Run (or resume) every load request of `data_dir`; returns the store and report.

    The records come from one of the readers that `run_loads` takes, or from dump_lines."""
    from keyfold.plans import inputs as I

    store = store or store_for(spark, data_dir)
    if read_archive is None and read_together is None:
        read_together, stored = dump_reader(spark, data_dir), True
    report = run_loads(
        spark, store, I.table(spark, data_dir, "load_runs"),
        I.table(spark, data_dir, "dump_members"), read_archive,
        read_together=read_together, stored=stored,
    )
    return store, report


def loaded_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table after every load request; the other five are not read."""
    store, _ = load_all(spark, data_dir)
    return store.read(table)


def load_business_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business table after every load request, written by the load job."""
    return loaded_table(spark, data_dir, "business")


def load_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after every load request, written by the load job."""
    return loaded_table(spark, data_dir, "user")


def load_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table after every load request, written by the load job."""
    return loaded_table(spark, data_dir, "review")


def load_tip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tip table after every load request, written by the load job."""
    return loaded_table(spark, data_dir, "tip")


def load_checkin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkin table after every load request, written by the load job."""
    return loaded_table(spark, data_dir, "checkin")


def load_photos_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The photos table after every load request, written by the load job."""
    return loaded_table(spark, data_dir, "photos")


def prepare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load request did to each table before it wrote: created it, emptied it
    on request or kept it, with the rows this dropped and left."""
    store, _ = load_all(spark, data_dir)
    before = F.coalesce(
        F.lag("rows_after").over(Window.partitionBy("table_name").orderBy("run")), F.lit(0))
    emptied = F.col("action") == "recreated"
    return run_report(store).withColumn("before", before).select(
        "load_id", "table_name", "action",
        F.when(emptied, F.col("before")).otherwise(0).alias("rows_dropped"),
        F.when(emptied, 0).otherwise(F.col("before")).alias("rows_left"))


def throughput(store: TableStore, load_runs: DataFrame, members: DataFrame) -> DataFrame:
    """Records and uncompressed bytes per second of each load request, from the time that
    the job itself measured; a refused request has no time."""
    runs = store.runs().groupBy("load_id", "status", "seconds").agg(F.sum("read").alias("records"))
    sizes = members.where(F.col("kind") == "file").groupBy("archive").agg(
        F.sum("size_bytes").alias("bytes"))
    out = load_runs.select("load_id", "archive").join(runs, "load_id").join(
        sizes, "archive", "left")
    size = F.when(F.col("status") == "loaded", F.coalesce("bytes", F.lit(0))).otherwise(0)
    return out.select(
        "load_id", "archive", "status", "records", size.alias("size_bytes"), "seconds",
        (F.col("records") / F.col("seconds")).alias("records_per_second"),
        (size / F.col("seconds")).alias("bytes_per_second"))


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each table's surviving rows to its catalog table, clustered by partition key and
    sorted by primary key, and count what is read back: rows and distinct partition keys."""
    store, _ = load_all(spark, data_dir)
    return union_all([
        rows.agg(F.lit(e).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(S.SPECS[e].partition_key).alias("partition_keys"))
        for e, rows in store.publish().items()])


def reload_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, rerun the last run that loaded an archive, compare the tables."""
    from keyfold.plans.reports import reload_changes

    store, _ = load_all(spark, data_dir, store_for(spark, data_dir, "reload"))
    epoch, last_load = store.state()
    before = {e: store.versions(e, as_of_load=last_load) for e in S.ENTITIES}
    last = max(store.live(), key=lambda r: r["_load"], default=None)
    if last is not None:
        again = Load(0, last["load_id"], last["source"], last_load + 1, epoch, "kept", store.new_attempt())
        load_together(spark, store, [again], dump_reader(spark, data_dir)([again.archive]), stored=True)
        store.commit((again.load_id, again.number, epoch, again.attempt, again.archive, "load", "loaded"))
    after = {e: store.versions(e) for e in S.ENTITIES}
    return reload_changes(before, after)


def undone_changes(store: TableStore, load_no: int) -> DataFrame:
    """What taking back a load changes in the tables: a row for every key whose stored row
    differs, with the load that wrote the row that stands afterwards."""
    store.undo(load_no)
    loads = store.spark.createDataFrame(  # one row per load
        sorted({(r["_load"], r["load_id"]) for r in store.live()}), "_load bigint, load_id bigint")
    frames = []
    for e in S.ENTITIES:
        s = S.SPECS[e]
        before = store.versions(e, undone=False).select(*s.key, F.col("version").alias("_before"))
        after = store.versions(e).withColumnRenamed("version", "_after")
        gone = F.col("_after").isNull()
        frames.append(
            before.join(after, list(s.key), "full")
            .where(~F.col("_before").eqNullSafe(F.col("_after")))
            .join(loads, "_load", "left")
            .select(F.lit(e).alias("table_name"), key_text(e).alias("key_text"),
                    F.when(gone, "removed").otherwise("restored").alias("change"), "load_id"))
    return union_all(frames)


def undo_load(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Run all load requests in tables of their own, take one load back (the last one, unless
    `load_id` names another) and list what this changed."""
    store, _ = load_all(spark, data_dir, store_for(spark, data_dir, "undo"))
    loads = [r for r in store.live(undone=False) if load_id in (None, r["load_id"])]
    # without any load there is nothing to take back, and no number 0
    return undone_changes(store, max((r["_load"] for r in loads), default=0))
