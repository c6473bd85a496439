"""The load sequence as declarative plans: final tables and what each load did.

Loads apply in run order; a run with update_schema empties all six tables first; a
refused run changes nothing.  Per table and primary key the surviving row is the last
by (run order, member_no, record_no) among runs after the last reset, and it replaces
earlier rows whole.  These plans compute the outcome in one pass over all runs; the
job in `keyfold.plans.job` performs the same loads one run at a time into stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.operators.upsert import key_text, latest_per_key, row_digest
from keyfold.plans import inputs as I

ORDER = ("seq", "member_no", "record_no")


@I.reused
def surviving_rows(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Rows that survive all loads, with their load and position columns."""
    rows = I.loaded_rows(spark, data_dir, entity).where(F.col("epoch") == F.col("final_epoch"))
    return latest_per_key(rows, S.SPECS[entity].key, ORDER)


@I.reused
def final_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Final content of one table: table columns only, one row per primary key."""
    return surviving_rows(spark, data_dir, entity).select(*S.SPECS[entity].column_names)


def final_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {e: final_table(spark, data_dir, e) for e in S.ENTITIES}


def per_table() -> Column:
    """One output row per table name (a generator over the six names)."""
    return F.explode(F.array(*[F.lit(e) for e in S.ENTITIES])).alias("table_name")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per surviving key of every table, naming the row that survived."""
    return union_all([
        surviving_rows(spark, data_dir, e).select(
            F.lit(e).alias("table_name"), key_text(e).alias("key_text"),
            "load_id", "archive", "member_no", "record_no",
        )
        for e in S.ENTITIES
    ])


def refused_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests that cannot run: an empty path or an archive that does not exist."""
    plan = I.load_plan(spark, data_dir).where(F.col("status") != I.LOADED)
    return plan.select(
        "load_id", "archive", F.col("started_at").cast("timestamp_ntz").alias("started_at"),
        F.when(F.col("status") == I.REFUSED_EMPTY, F.lit("empty_path"))
        .otherwise(F.lit("missing_archive")).alias("reason"),
    )


def _run_changes(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Per loaded run: keys it wrote that were new, replaced or unchanged."""
    key = S.SPECS[entity].key
    # keys and digests are shuffled, not the rows
    rows = I.loaded_rows(spark, data_dir, entity).select(
        *key, "epoch", "seq", "member_no", "record_no", row_digest(entity).alias("_row"))
    written = latest_per_key(rows, (*key, "seq"), ("member_no", "record_no"))
    prev = Window.partitionBy(*key, "epoch").orderBy("seq")
    written = written.withColumn("_prev", F.lag("_row").over(prev))
    same = F.col("_row") == F.col("_prev")
    return written.groupBy("seq").agg(
        F.count_if(F.col("_prev").isNull()).alias("new_keys"),
        F.count_if(F.col("_prev").isNotNull() & ~same).alias("replaced"),
        F.count_if(F.col("_prev").isNotNull() & same).alias("unchanged"),
    ).withColumn("table_name", F.lit(entity))


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each loading run changed in each table, and the table's size after it."""
    runs = I.load_plan(spark, data_dir).where(F.col("status") == I.LOADED)
    grid = runs.select("load_id", "seq", "epoch", per_table())
    changes = union_all([_run_changes(spark, data_dir, e) for e in S.ENTITIES])
    out = grid.join(changes, ["seq", "table_name"], "left").fillna(
        0, ["new_keys", "replaced", "unchanged"]
    )
    upto = Window.partitionBy("table_name", "epoch").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return out.select(
        "load_id", "table_name", "new_keys", "replaced", "unchanged",
        F.sum("new_keys").over(upto).cast("bigint").alias("rows_after"),
    )


def _load_report(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """Per run and table: status, records read and refused, table size after the run."""
    plan = I.load_plan(spark, data_dir)
    grid = plan.select("load_id", "archive", "seq", "status", per_table())
    counts = records.groupBy("archive", F.col("entity").alias("table_name")).agg(
        F.count(F.lit(1)).alias("read"), F.count_if(~F.col("valid")).alias("bad")
    )
    changes = load_changes(spark, data_dir).select("load_id", "table_name", "rows_after")
    out = (
        grid.join(counts, ["archive", "table_name"], "left")
        .join(changes, ["load_id", "table_name"], "left")
    )
    loaded = F.col("status") == I.LOADED
    carry = Window.partitionBy("table_name").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return out.select(
        "load_id", "table_name", "status",
        F.when(loaded, F.coalesce("read", F.lit(0))).otherwise(0).cast("bigint").alias("read"),
        F.when(loaded, F.coalesce("bad", F.lit(0))).otherwise(0).cast("bigint").alias("bad"),
        F.coalesce(F.last("rows_after", ignorenulls=True).over(carry), F.lit(0))
        .cast("bigint").alias("rows_after"),
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load job's per-run report computed from the dump's records."""
    return _load_report(spark, data_dir, I.checked_dump(spark, data_dir))


# --- expected-result SQL (DuckDB) for tests of the jobs above-----------------------------

# Load requests that cannot run: an empty path, or an archive no listing names.
REFUSED_LOAD_RUNS_SQL = r"""
SELECT load_id, archive, CAST(started_at AS TIMESTAMP) AS started_at,
       CASE WHEN archive = '' THEN 'empty_path' ELSE 'missing_archive' END AS reason
FROM load_runs
WHERE archive = '' OR archive NOT IN (SELECT archive FROM dump_members)
"""
