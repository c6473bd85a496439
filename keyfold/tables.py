"""Keyed tables on Parquet: an append-only log per table, read as latest-row-per-key.

Parquet cannot update rows in place, so a keyed table is stored as the rows every load
wrote, each with its load, and read through a view that keeps the last row of each
primary key.  Layout below the store root:

    <table>/part-*.parquet                                 rows of all loads, with _epoch, _load
                                                           and _attempt
    _quarantine, _unknown, _sketches/part-*.parquet        refused records, unknown names and
                                                           key sketches, likewise
    _runs/part-*.parquet                                   what each request did
    _journal/part-*.parquet                                one row per committed load
    compact-<table>/_attempt=A/part-*.parquet              latest rows after some load
    _sizes/_attempt=A/part-*.parquet                       their partition sizes
    _snapshots/part-*.parquet                              one row per finished compaction

A load writes its rows under a fresh attempt and becomes visible only when its
journal row is appended, so a load that dies half-way leaves nothing behind that a
reader would see, and a retry simply writes another attempt.  Recreating the tables
(update_schema) starts a new epoch: readers only see loads since the last reset.  Taking
a load back appends a row that hides it.  No file is ever rewritten or deleted, which keeps
every step safe to repeat and makes the store's state depend only on the journal.

Loads share files, so that there are as many as the rows need, however many loads wrote them.
The journal has one row per load, so it is read on the driver, and of a table only the
rows of its live loads are read.  Each row also carries its ordering columns (_load, _pos1,
_pos2), assigned before any shuffle, so "the last write" is decided by data, never by task
timing.  `compact` writes the latest rows once; reads then scan them as they are, and
together with later loads only if there are any.

`prepare` declares the six tables in Spark's catalog, with their columns and keys, and
`publish` points them at the compacted rows.  The format is a parameter; Parquet is the
default.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyfold import specs as S
from keyfold.operators.upsert import latest_per_key, row_bytes, row_digest

ORDER = ("_load", "_pos1", "_pos2")
JOURNAL_SCHEMA = (
    "load_id bigint, _load bigint, _epoch bigint, _attempt string, source string, "
    "kind string, status string, committed_at timestamp"
)


RUNS_SCHEMA = (
    "run int, load_id bigint, table_name string, status string, action string, "
    "read bigint, bad bigint, _epoch bigint, _load bigint, seconds double, _attempt string"
)
SNAPSHOT_SCHEMA = "_epoch bigint, _load bigint, _attempt string, undone bigint"
SIZES_SCHEMA = "table_name string, partition_key string, bytes bigint, rows bigint"
SKETCH_SCHEMA = "table_name string, sketch binary"
#: 2^14 registers: the standard error of an estimate is below 1 %.
SKETCH_BITS = 14
UNDO = "undo"


def clustered(rows: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """Rows with one partition key side by side, sorted by the primary key.  Adaptive
    execution gives the rows of a hot key several tasks."""
    return rows.hint("rebalance", F.col(spec.partition_key)).sortWithinPartitions(*spec.key)


def key_sketches(tables: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """A mergeable sketch of the partition keys of each table's rows, for each value of `by`."""
    return reduce(DataFrame.unionByName, [
        rows.groupBy(*by).agg(F.hll_sketch_agg(S.SPECS[t].partition_key, SKETCH_BITS).alias("sketch"))
        .select(F.lit(t).alias("table_name"), "sketch", *by) for t, rows in tables.items()])


def partition_sizes(table: str, rows: DataFrame) -> DataFrame:
    """Logical bytes and rows of every partition key of a table."""
    return rows.groupBy(F.col(S.SPECS[table].partition_key).cast("string").alias("partition_key")).agg(
        F.sum(row_bytes(table)).cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("rows"),
    ).select(F.lit(table).alias("table_name"), "*")


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    fmt: str = "parquet"
    #: Columns beside _load that say where a row comes from, and what decides the last write.
    positions: str = "_pos1 bigint, _pos2 bigint"
    order: tuple[str, ...] = ORDER

    # --- paths ---------------------------------------------------------------------

    def _path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    # --- journal ---------------------------------------------------------------------

    def journal(self) -> DataFrame:
        """Committed loads (empty before the first load)."""
        try:
            return self.spark.read.format(self.fmt).load(self._path("_journal"))
        except AnalysisException:
            return self.spark.createDataFrame([], JOURNAL_SCHEMA)

    def _loads(self, undone: bool = True) -> list:
        """Journal rows of all loads in order, less those taken back unless undone=False."""
        rows = self.journal().collect()  # one row per load
        hidden = {r["_load"] for r in rows if r["kind"] == UNDO} if undone else ()
        return sorted((r for r in rows if r["kind"] != UNDO and r["_load"] not in hidden),
                      key=lambda r: (r["_load"], r["_attempt"]))

    def state(self) -> tuple[int, int]:
        """(current epoch, last load number); (0, 0) when empty."""
        last = self.journal().agg(F.max("_load")).first()[0]
        return max((r["_epoch"] for r in self._loads()), default=0), last or 0

    def live(self, as_of_load: int | None = None, kinds: tuple[str, ...] = ("load",),
             undone: bool = True) -> list:
        """Journal rows of the loads that make up the tables: all since the last reset.

        A load resets the tables when it begins an epoch.  Taking a reset back brings the
        rows of the epoch before it back."""
        began: dict[int, int] = {}
        for r in self._loads(undone=False):
            began.setdefault(r["_epoch"], r["_load"])
        rows = [r for r in self._loads(undone) if as_of_load is None or r["_load"] <= as_of_load]
        first = max((r["_load"] for r in rows if began[r["_epoch"]] == r["_load"]), default=0)
        return [r for r in rows if r["_load"] >= first and r["kind"] in kinds]

    def undo(self, load_no: int) -> None:
        """Take one load back: the tables read as if it had never run."""
        self.commit((0, load_no, 0, self.new_attempt(), "", UNDO, "undone"))

    def commit(self, *loads: tuple) -> None:
        """Make loads visible, all at once.  Each is given as (load_id, number, epoch, attempt,
        source, kind, status)."""
        rows = self.spark.createDataFrame(
            loads,
            "load_id bigint, _load bigint, _epoch bigint, _attempt string, source string, "
            "kind string, status string",
        ).withColumn("committed_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").format(self.fmt).save(self._path("_journal"))

    # --- writes ----------------------------------------------------------------------

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def write_rows(self, table: str, rows: DataFrame, epoch: int, load_no: int,
                   attempt: str) -> None:
        """Add one load's rows to a table, clustered as `clustered` says."""
        spec = S.SPECS.get(table)
        out = rows
        if spec is not None:
            out = clustered(rows, spec)
        self._append(table, out.withColumns({
            "_epoch": F.lit(epoch).cast("bigint"), "_load": F.lit(load_no).cast("bigint"),
            "_attempt": F.lit(attempt)}))

    def _append(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("append").format(self.fmt).save(self._path(table))

    def write_all(self, outputs: dict[str, DataFrame], epoch: int, load_no: int,
                  attempt: str) -> None:
        """Write several tables of one load as concurrent Spark jobs, with a sketch of the
        partition keys of those that are keyed tables.

        The writes are independent (each reads the same persisted input), so they run
        side by side instead of one after another.  The load is committed only after all
        have finished, and any failure is raised."""
        keyed = {t: rows for t, rows in outputs.items() if t in S.SPECS}
        if keyed:
            outputs = {**outputs, "_sketches": key_sketches(keyed)}
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            futures = [
                pool.submit(self.write_rows, name, df, epoch, load_no, attempt)
                for name, df in outputs.items()
            ]
            for f in futures:
                f.result()

    def write_loads(self, outputs: dict[str, DataFrame], attempts: list[str]) -> None:
        """Write several tables of many loads as concurrent Spark jobs, like `write_all`.  The
        columns _epoch, _load and _attempt say to which load a row belongs."""
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            list(pool.map(self._append, outputs, outputs.values()))
        # from the written rows, which are cheaper to read than to make again
        written = {t: self._read_attempts(t, S.ddl(t), attempts) for t in outputs if t in S.SPECS}
        self._append("_sketches", key_sketches(written, ["_epoch", "_load", "_attempt"]))

    # --- reads -----------------------------------------------------------------------

    def _read_loads(self, table: str, schema: str, loads: list) -> DataFrame:
        """Rows that the given loads wrote."""
        return self._read_attempts(table, schema, [r["_attempt"] for r in loads])

    def _read_attempts(self, table: str, schema: str, attempts: list[str]) -> DataFrame:
        schema += ", _epoch bigint, _load bigint, _attempt string"
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(self.fmt).load(self._path(table)).where(
            F.col("_attempt").isin(attempts))

    def log(self, table: str, as_of_load: int | None = None,
            kinds: tuple[str, ...] = ("load",), undone: bool = True) -> DataFrame:
        """Committed rows since the last reset, with their ordering columns.

        as_of_load reads the table as it stood after that load number; kinds names the
        kinds of load to read: 'load' for archives, 'feed' for the feed applied later;
        undone=False reads it as if no load had been taken back."""
        return self._read_loads(table, f"{S.ddl(table)}, {self.positions}",
                                self.live(as_of_load, kinds, undone))

    def read(self, table: str, as_of_load: int | None = None,
             kinds: tuple[str, ...] = ("load",)) -> DataFrame:
        """The table as users see it: the last row of every primary key."""
        return self.read_with_order(table, as_of_load, kinds).select(*S.SPECS[table].column_names)

    def read_with_order(self, table: str, as_of_load: int | None = None,
                        kinds: tuple[str, ...] = ("load",)) -> DataFrame:
        """The latest row of every key with its ordering columns, from the compacted rows
        and the loads after them."""
        key = S.SPECS[table].key
        found = self.snapshot() if kinds == ("load",) else None
        if found is None or as_of_load is not None and as_of_load < found["_load"]:
            return latest_per_key(self.log(table, as_of_load, kinds), key, self.order)
        rows = self._compacted(table, found)
        later = [r for r in self.live(as_of_load, kinds) if r["_load"] > found["_load"]]
        if not later:
            return rows
        newer = self._read_loads(table, f"{S.ddl(table)}, {self.positions}", later)
        return latest_per_key(rows.unionByName(newer.select(*rows.columns)), key, self.order)

    def versions(self, table: str, as_of_load: int | None = None, undone: bool = True) -> DataFrame:
        """Key, load and digest (`version`) of the row that stands for every primary key, to
        compare two states of a table without moving its rows."""
        key = S.SPECS[table].key
        rows = self.log(table, as_of_load, undone=undone).select(
            *key, *self.order, row_digest(table).alias("version"))
        return latest_per_key(rows, key, self.order).select(*key, "_load", "version")

    # --- compaction --------------------------------------------------------------------

    def _undone(self) -> int:
        return self.journal().where(F.col("kind") == UNDO).count()

    def snapshot(self):
        """The newest compaction that still holds (no reset or undoing since), or None."""
        try:
            found = self.spark.read.schema(SNAPSHOT_SCHEMA).format(self.fmt).load(
                self._path("_snapshots")).collect()  # one row per compaction
        except AnalysisException:
            return None
        live = self.live()
        undone = self._undone()
        fit = [r for r in found if live and r["undone"] == undone
               and live[0]["_load"] <= r["_load"] <= live[-1]["_load"]]
        return max(fit, key=lambda r: (r["_load"], r["_attempt"]), default=None)

    def _compacted(self, table: str, snapshot) -> DataFrame:
        path = f"{self._path(f'compact-{table}')}/_attempt={snapshot['_attempt']}"
        schema = f"{S.ddl(table)}, _load bigint, {self.positions}"
        return self.spark.read.schema(schema).format(self.fmt).load(path)

    def compact(self) -> None:
        """Write the latest row of every key and the sizes of all partitions, unless this
        was done since the last load."""
        live, found = self.live(), self.snapshot()
        if not live or found is not None and found["_load"] == live[-1]["_load"]:
            return
        attempt = self.new_attempt()
        mark = {"_attempt": attempt}

        def write(table: str) -> None:
            places = [c.split()[0] for c in self.positions.split(",")]
            rows = self.read_with_order(table).select(*S.SPECS[table].column_names, "_load", *places)
            clustered(rows, S.SPECS[table]).write.format(self.fmt).save(
                f"{self._path(f'compact-{table}')}/_attempt={attempt}")

        with ThreadPoolExecutor(max_workers=len(S.ENTITIES)) as pool:
            list(pool.map(write, S.ENTITIES))
        reduce(DataFrame.unionByName, [
            partition_sizes(t, self._compacted(t, mark)) for t in S.ENTITIES
        ]).write.format(self.fmt).save(f"{self._path('_sizes')}/_attempt={attempt}")
        self.spark.createDataFrame(
            [(live[-1]["_epoch"], live[-1]["_load"], attempt, self._undone())], SNAPSHOT_SCHEMA,
        ).coalesce(1).write.mode("append").format(self.fmt).save(self._path("_snapshots"))

    def sizes(self) -> DataFrame:
        """(table_name, partition_key, bytes, rows) of the compacted tables."""
        self.compact()
        found = self.snapshot()
        if found is None:
            return self.spark.createDataFrame([], SIZES_SCHEMA)
        return self.spark.read.schema(SIZES_SCHEMA).format(self.fmt).load(
            f"{self._path('_sizes')}/_attempt={found['_attempt']}")

    def estimated_keys(self) -> DataFrame:
        """(table_name, estimate): distinct partition keys, from the loads' sketches alone."""
        names = self.spark.createDataFrame([(t,) for t in S.ENTITIES], "table_name string")
        merged = self._read_loads("_sketches", SKETCH_SCHEMA, self.live()).groupBy("table_name").agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate"))
        return names.join(merged, "table_name", "left").fillna(0.0, ["estimate"])

    def unknown_names(self) -> DataFrame:
        """(load_id, name, records): records under names that are no table, by load."""
        rows = self.live()
        loads = self.spark.createDataFrame(
            [(r["load_id"], r["_attempt"]) for r in rows], "load_id bigint, _attempt string")
        return self._read_loads("_unknown", "name string, records bigint", rows).join(
            F.broadcast(loads), "_attempt").groupBy("load_id", "name").agg(  # one row per load
            F.sum("records").alias("records"))

    # --- catalog -----------------------------------------------------------------------

    @property
    def namespace(self) -> str:
        """The store's namespace in the session's catalog."""
        return f"keyfold_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"

    def table_name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def prepare(self, reset: bool = False) -> None:
        """Create the namespace and the tables that are missing, with their declared columns
        and keys; with `reset`, drop and recreate all six.  A new table is empty."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")
        for t in S.ENTITIES:
            spec = S.SPECS[t]
            if reset:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(t)}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table_name(t)} ({S.ddl(t)}) USING {self.fmt} "
                f"LOCATION '{self._path(f'compact-{t}')}/_attempt=none' "
                f"TBLPROPERTIES ('primary_key' = '{', '.join(spec.key)}')")

    def publish(self) -> dict[str, DataFrame]:
        """Compact the tables, point those of the catalog at the result and return them."""
        self.compact()
        self.prepare()
        found = self.snapshot()
        where = found["_attempt"] if found is not None else "none"
        for t in S.ENTITIES:
            self.spark.sql(f"ALTER TABLE {self.table_name(t)} SET LOCATION "
                           f"'{self._path(f'compact-{t}')}/_attempt={where}'")
            self.spark.catalog.refreshTable(self.table_name(t))
        return {t: self.spark.table(self.table_name(t)) for t in S.ENTITIES}

    def require_tables(self) -> None:
        """Fail unless the catalog has all six tables."""
        missing = [t for t in S.ENTITIES if not self.spark.catalog.tableExists(self.table_name(t))]
        if missing:
            raise RuntimeError(f"tables missing from {self.namespace}: {', '.join(missing)}")

    # --- runs --------------------------------------------------------------------------

    def log_run(self, rows: list[tuple]) -> None:
        """Keep what one load request did to each table, in the columns of RUNS_SCHEMA.

        Rows that name an attempt count once that attempt is committed, so a request and
        its load become visible together."""
        self.spark.createDataFrame(rows, RUNS_SCHEMA).coalesce(1).write.mode(
            "append").format(self.fmt).save(self._path("_runs"))

    def runs(self) -> DataFrame:
        """The rows of all finished requests; a restarted job skips these requests."""
        try:
            rows = self.spark.read.schema(RUNS_SCHEMA).format(self.fmt).load(self._path("_runs"))
        except AnalysisException:
            return self.spark.createDataFrame([], RUNS_SCHEMA)
        committed = [r["_attempt"] for r in self._loads(undone=False)]
        return rows.where(F.col("_attempt").isNull() | F.col("_attempt").isin(committed))

    def new_keys(self) -> DataFrame:
        """(table_name, _epoch, _load, new_keys): keys that each load was the first of its
        epoch to write.  Each table's log is read once, however many loads there are."""
        loads = [r for r in self._loads(undone=False) if r["kind"] == "load"]
        return reduce(DataFrame.unionByName, [
            self._read_loads(t, S.ddl(t), loads)
            .groupBy("_epoch", *S.SPECS[t].key).agg(F.min("_load").alias("_load"))
            .groupBy("_epoch", "_load").agg(F.count(F.lit(1)).alias("new_keys"))
            .withColumn("table_name", F.lit(t)) for t in S.ENTITIES])
