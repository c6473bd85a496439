"""Writing records as one gzip tar archive, compressed by all tasks.

A gzip file may consist of several compressed pieces, one after the other.  So every task
compresses its own records into pieces, one for each member, and reports their sizes.  A last
task then puts the tar headers between them and copies the compressed bytes into the archive,
a few at a time.  One file has one writer; that copy is all it does.

Pieces get new names in every attempt, and only those that a finished task reports are used,
so lost executors and repeated tasks do no harm.  The archive appears under its name when it is
whole.
"""

from __future__ import annotations

import gzip
import re
import sys
import tarfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from keyfold.session import work_dir

# Executors' workers need only the standard library, pyarrow and pyspark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_BYTES = 1 << 22


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path there."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)


def _compress(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = _place(folder)
        files.create_dir(at)
        opened = {}  # member -> its stream, compressor, path and size
        for batch in batches:
            for member, record in zip(batch.column("member").to_pylist(), batch.column("json").to_pylist()):
                if member not in opened:
                    path = f"{at}/{uuid.uuid4().hex}.gz"
                    raw = files.open_output_stream(path, compression=None)
                    opened[member] = [raw, gzip.GzipFile(fileobj=raw, mode="wb"), path, 0]
                line = record.encode() + b"\n"
                opened[member][1].write(line)
                opened[member][3] += len(line)
        for raw, zipped, _, _ in opened.values():
            zipped.close()
            raw.close()
        yield pa.RecordBatch.from_pydict({
            "member": pa.array(list(opened), pa.string()),
            "path": pa.array([o[2] for o in opened.values()], pa.string()),
            "size": pa.array([o[3] for o in opened.values()], pa.int64())})

    return pieces


def _join(folder: str, path: str, members: Sequence[str]) -> Callable:
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {m: [] for m in members}
        for batch in batches:
            for piece in batch.to_pylist():
                found[piece["member"]].append((piece["path"], piece["size"]))
        source, _ = _place(folder)
        files, target = _place(path)
        files.create_dir(target.rpartition("/")[0])
        unfinished = f"{target}.{uuid.uuid4().hex}"
        written = 0
        with files.open_output_stream(unfinished, compression=None) as out:
            for member, pieces in found.items():
                info = tarfile.TarInfo(member)
                info.size, info.mtime = sum(size for _, size in pieces), int(time.time())
                head = info.tobuf(tarfile.PAX_FORMAT)
                out.write(gzip.compress(head))
                for piece, _ in pieces:
                    with source.open_input_stream(piece, compression=None) as stream:
                        while chunk := stream.read(COPY_BYTES):
                            out.write(chunk)
                gap = -info.size % tarfile.BLOCKSIZE
                out.write(gzip.compress(bytes(gap)))
                written += len(head) + info.size + gap
            end = 2 * tarfile.BLOCKSIZE
            out.write(gzip.compress(bytes(end + -(written + end) % tarfile.RECORDSIZE)))
        files.move(unfinished, target)
        yield pa.RecordBatch.from_pydict({"bytes": pa.array([written], pa.int64())})

    return archive


def write_archive(records: DataFrame, path: str, members: Sequence[str]) -> None:
    """Write `records` (member, json) as the gzip tar archive `path`, a line for each record.

    The archive holds `members` in this order; one without records is empty.  Neither column is
    null, every member is among `members`, and the lines of a member come in any order."""
    spark = records.sparkSession
    folder = work_dir(spark, "archive-pieces")
    # a row for each task and member, not for each record
    pieces = records.select("member", "json").mapInArrow(
        _compress(folder), "member string, path string, size bigint").collect()
    listed = spark.createDataFrame(pieces, "member string, path string, size bigint")
    listed.repartition(1).mapInArrow(_join(folder, path, list(members)), "bytes bigint").collect()
