"""Session helpers: the shared work folder and a local session for tests and tools."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: spark.checkpoint.dir.

    Jobs that cut lineage or stage tables write below it, never to a machine-local
    temporary folder, so that the files survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        # A local session without a shared folder: one process is the whole cluster,
        # so a fresh scratch folder of this run serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder below the shared work root, new for each call unless unique=False."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{work_root(spark)}/{name}{suffix}"


def local_session(cores: int = 8, app: str = "keyfold", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A name that changes when a file or folder at one of the paths is replaced: from
    full path, size, number of files and time, as the file system that holds it says."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        parts.append(fs.makeQualified(p).toString())
        if fs.exists(p):
            held = fs.getContentSummary(p)
            parts.append(f"{held.getLength()}:{held.getFileCount()}:"
                         f"{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


def materialized(spark: SparkSession, df: DataFrame, name: str, schema: str | None = None,
                 sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` once as a Parquet table named `name` below the shared work root and
    read it back; later calls (and other jobs) read the written table.

    The table is written to a fresh folder and renamed into place, so a job that dies
    half-way leaves nothing a reader would take for the table.  Writing cuts the plan's
    lineage: a lost executor recomputes from the written files, not from the raw input.
    """
    path = f"{work_root(spark)}/{name}"
    if not exists(spark, f"{path}/_SUCCESS"):
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(tmp)
        fs, src = _fs(spark, tmp)
        _, dst = _fs(spark, path)
        if not fs.rename(src, dst) and not exists(spark, f"{path}/_SUCCESS"):
            raise RuntimeError(f"could not publish {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
