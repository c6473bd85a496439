"""Reading extracted JSON-lines members with Spark's splittable text source.

Members of an export are files below `root/<archive>/<member path>`.  Spark splits
large files across tasks; each line keeps its file, the offset of its split and its
position in the task (monotonically_increasing_id, consecutive within a split).  The
exact line number is restored from a small per-split table: the number of lines before
each split (an exclusive running sum over the splits of a file) plus the position
within the split.  No step groups a whole file, so one huge member is still spread
over many tasks.  The lines are then framed exactly like archive members.

Spark's file sources pass over names that start with an underscore or a dot.  Folders
with such names are read as roots of their own, and files from copies with other names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.session import _fs, work_dir
from keyfold.sources.framing import split_records


def _passed_over(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Folders and files below root, relative to it, whose own names Spark passes over."""
    skips = spark.sparkContext._jvm.org.apache.spark.util.HadoopFSUtils.shouldFilterOutPathName
    folders, files, walk = [], [], [""]
    while walk:
        at = walk.pop()
        fs, folder = _fs(spark, f"{root}/{at}" if at else root)
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            path = f"{at}/{name}" if at else name
            if status.isDirectory():
                walk.append(path)
            if (name[0] in "_." or name.endswith("_")) and skips(name):
                (folders if status.isDirectory() else files).append(path)
    return folders, files


def _copied(spark: SparkSession, root: str, files: list[str]) -> str:
    """A new folder with copies of the files, an 'n' before each part of their paths and
    after the last, as Spark passes over some endings too."""
    copies = work_dir(spark, "extracted-names")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    copy = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
    for path in files:
        fs, source = _fs(spark, f"{root}/{path}")
        to, target = _fs(spark, f"{copies}/{re.sub('(^|/)', r'\1n', path)}n")
        if not copy(fs, source, to, target, False, conf):
            raise OSError(f"could not copy {root}/{path}")
    return copies


def _raw_lines(spark: SparkSession, base: str, roots: list[str]) -> DataFrame:
    """Lines of the files below `roots`: path below base, start of the split, order, text."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(roots)
    # the path comes percent-encoded, with a plus sign as itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, r"^file:(//)?", "")
    return raw.select(
        F.substring(path, len(re.sub("^file:(//)?", "", base)) + 2, 1 << 30).alias("rel"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("mono"),
        F.concat(F.col("value"), F.lit("\n")).alias("text"),
    )


def extracted_lines(spark: SparkSession, root: str, manifest: DataFrame | None = None,
                    archive: str | None = None) -> DataFrame:
    """Physical lines (archive, member_no, member, line_no, text with '\\n') of every
    file below root.  With `archive`, root is that one archive's folder; otherwise each
    folder directly below root is an archive.  member_no comes from `manifest`
    (archive, member_no, member) when given, else from the members' order by path
    within their archive."""
    base = root.rstrip("/")
    folders, files = _passed_over(spark, base)
    plain = [re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{base}/{path}") for path in folders]
    raw = _raw_lines(spark, base, [base, *plain])
    if files:
        copies = _copied(spark, base, files)
        raw = raw.unionByName(_raw_lines(spark, copies, [copies]).withColumn(
            "rel", F.regexp_replace("rel", r"(^|/)n|n\z", "$1")))
    rel = F.col("rel")
    if archive is None:
        arc = F.substring_index(rel, "/", 1)
        member = F.regexp_extract(rel, r"^[^/]*/(.*)$", 1)
    else:
        arc, member = F.lit(archive), rel
    lines = raw.select(
        arc.alias("archive"),
        member.alias("member"),
        "split", "mono", "text",
    )
    splits = lines.groupBy("archive", "member", "split").agg(
        F.min("mono").alias("first"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy("archive", "member").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "archive", "member", "split", "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
    )
    numbered = lines.join(splits, ["archive", "member", "split"]).select(
        "archive", "member",
        (F.col("offset") + F.col("mono") - F.col("first") + 1).cast("bigint").alias("line_no"),
        "text",
    )
    if manifest is not None:
        ids = manifest.select("archive", "member", "member_no")
    else:
        files = numbered.select("archive", "member").distinct()
        ids = files.withColumn(
            "member_no",
            (F.dense_rank().over(Window.partitionBy("archive").orderBy("member")) - 1)
            .cast("int"),
        )
    return numbered.join(ids, ["archive", "member"]).select(
        "archive", "member_no", "member", "line_no", "text"
    )


def read_extracted(spark: SparkSession, root: str, manifest: DataFrame | None = None,
                   archive: str | None = None) -> DataFrame:
    """Records of every extracted member below root, as from the archives."""
    return split_records(extracted_lines(spark, root, manifest, archive))
