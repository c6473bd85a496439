"""Load checks over the six keyed tables: existence, previews, counts and partition sizes.

The checks of rows take a mapping of table name to DataFrame (the stored tables, or the
final tables of a load plan), so the same code checks any loaded state.  A partition is the
set of rows sharing the first key column's value; its logical size is the sum of its rows'
sizes (UTF-8 bytes of strings, 8 per number, 1 per boolean).  The store keeps the sizes of
all partitions beside its compacted tables, and the checks of sizes read only those.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold import specs as S
from keyfold.operators.upsert import key_text
from keyfold.plans import loads as L
from keyfold.tables import TableStore

PREVIEW_ROWS = 30
TOP_PARTITIONS = 10
QUANTILES = (0.5, 0.9, 0.99)


def _each(tables: Mapping[str, DataFrame], build) -> DataFrame:
    return L.union_all([build(name, df) for name, df in tables.items()])


def preview(tables: Mapping[str, DataFrame], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of each table in primary-key order, ranked from 1."""

    def build(name: str, df: DataFrame) -> DataFrame:
        key = S.SPECS[name].key
        top = df.select(*key).orderBy(*key).limit(n)
        w = Window.partitionBy(F.lit(name)).orderBy(*key)
        return top.select(
            F.lit(name).alias("table_name"),
            F.row_number().over(w).cast("int").alias("rank"),
            key_text(name).alias("key_text"),
        )

    return _each(tables, build)


def id_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null ids of every table."""

    def build(name: str, df: DataFrame) -> DataFrame:
        idc = S.SPECS[name].id_column
        return df.agg(F.count(idc).alias("non_null")).select(
            F.lit(name).alias("table_name"), F.lit(idc).alias("id_column"), "non_null"
        )

    return _each(tables, build)


def _every_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in S.ENTITIES], "table_name string")


def size_stats(sizes: DataFrame) -> DataFrame:
    """Rows, partition keys and min, max and mean partition bytes per table, from the sizes
    of its partitions (table_name, partition_key, bytes, rows)."""
    found = sizes.groupBy("table_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("partition_keys"),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("bytes").cast("double").alias("mean_bytes"),
    )
    return _every_table(sizes.sparkSession).join(found, "table_name", "left").fillna(
        0, ["rows", "partition_keys"])


def size_quantiles(sizes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile partition bytes per table."""
    found = sizes.groupBy("table_name").agg(
        F.percentile_approx("bytes", list(QUANTILES), accuracy).alias("v"))
    return found.select("table_name", F.inline(F.arrays_zip(
        F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("v").alias("bytes")))).select(
        "table_name", "q", F.col("bytes").cast("bigint").alias("bytes"))


def largest(sizes: DataFrame, n: int = TOP_PARTITIONS) -> DataFrame:
    """The n largest partitions of each table (ties by partition key ascending)."""
    order = Window.partitionBy("table_name").orderBy(F.desc("bytes"), "partition_key")
    return sizes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "table_name", "rank", "partition_key", "bytes", "rows")


def definitions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type and place in the primary key of every column, and how many of the table's
    rows hold NULL or the column's default there."""

    def build(name: str, df: DataFrame) -> DataFrame:
        spec = S.SPECS[name]

        def described(column):
            c, kind = column.name, column.dataType
            default = F.lit(0).cast("bigint")
            if c in spec.defaults:
                default = F.count_if(F.col(c).eqNullSafe(F.lit(spec.defaults[c]).cast(kind)))
            place = spec.key.index(c) + 1 if c in spec.key else None
            return F.struct(
                F.lit(c).alias("column_name"),
                F.lit(kind.simpleString().upper()).alias("data_type"),
                F.lit(place).cast("int").alias("key_position"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(c).isNull()).alias("nulls"),
                default.alias("defaults"))

        found = df.agg(F.array(*[described(f) for f in df.schema]).alias("columns"))
        return found.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return _each(tables, build)


# --- jobs over the tables written by the load job ---------------------------------------


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    from keyfold.plans.job import load_all

    return load_all(spark, data_dir)[0]


def _loaded(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    store = _store(spark, data_dir)
    tables = store.publish()
    store.require_tables()
    return tables


def table_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of each catalog table in key order (fails if a table is missing);
    prints the tables' definitions."""
    store = _store(spark, data_dir)
    tables = store.publish()
    store.require_tables()
    for name in tables:
        print(spark.sql(f"SHOW CREATE TABLE {store.table_name(name)}").first()[0])
    return preview(tables)


def table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the stored tables (fails if one is missing)."""
    return definitions(_loaded(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null ids of every stored table."""
    return id_counts(_loaded(spark, data_dir))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition keys of every stored table and how large they are."""
    return size_stats(_store(spark, data_dir).sizes())


def approx_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many partition keys every table has; reads the loads' sketches only."""
    return _store(spark, data_dir).estimated_keys()


def partition_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and large partition sizes of every stored table."""
    return size_quantiles(_store(spark, data_dir).sizes())


def largest_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest partitions of every stored table."""
    return largest(_store(spark, data_dir).sizes())
