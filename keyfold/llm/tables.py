"""Reading input tables and writing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import pathlib
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import work_dir

#: Texts are handled in slices of about this many bytes, whatever the batch size.
SLICE_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder of the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and values that
    a second run would number differently stay as they were written."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, added: DataFrame, names: list[str]) -> DataFrame:
    """`row.*` of `added` plus its columns `names`; an input column that has the name of
    an added one gives way to it."""
    taken = {n.lower() for n in names}
    kept = [c for c in df.columns if c.lower() not in taken]
    return added.select(*[F.col("row")[c].alias(c) for c in kept], *names)


def bundled(docs: DataFrame, *apart: str) -> DataFrame:
    """The columns `apart`, and all others in one struct where no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in apart]
    return docs.select(*apart, F.struct(F.lit(True).alias("-"), *others).alias("others"))


def unbundled(df: DataFrame, docs: DataFrame, *apart: str) -> DataFrame:
    """The columns of `docs` again."""
    return df.select(*[
        F.col(c) if c in apart else F.col("others")[c].alias(c) for c in docs.columns])


_SHIPPED: set[str] = set()


def by_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema) -> DataFrame:
    """df.mapInArrow, after sending this package to the executors once per application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = pathlib.Path(__file__).parents[1]
        archive = pathlib.Path(tempfile.mkdtemp(prefix="run-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in package.rglob("*.py"):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _SHIPPED.add(context.applicationId)
    return df.mapInArrow(run, schema)


def binary(column: pa.Array) -> pa.Array:
    """A string column as UTF-8 bytes."""
    return column.cast(pa.large_binary())


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive slices of a large_binary column, each of about `most` bytes, as
    (position of the first text, texts with null as b'')."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0))
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop
