"""Reading gzip tar archives of JSON-lines members on executors, without extracting.

Every archive is placed in a partition of its own, so each has its own task, and streams
through `tarfile` in stream mode (archives larger than 2 GiB are fine).  `landed_archives` gives the archives that land in a folder as
a stream; Spark's checkpoint remembers which were read.  Members are cut into records as they stream: after every '}' followed by
LF or CRLF, with the final unterminated piece kept, pieces trimmed of U+0000-U+0020 and
empty ones dropped.  Bytes are decoded incrementally, so a character split across read
chunks is never damaged.  Records leave the task in bounded Arrow batches.

A gzip stream cannot be split; the records are then free to be repartitioned for the parsing and loading that follow.  An unreadable or truncated
archive raises in its task and fails the job; nothing hangs or is silently skipped.
"""

from __future__ import annotations

import codecs
import gzip
import os
import re
import sys
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The reader runs in executors' Python workers; it only needs the standard library and
# pyarrow, so it travels with the job by value and the package need not be installed
# on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = (
    "archive string, member_no int, member string, record_no bigint, entity string, "
    "json string"
)
_ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member_no", pa.int32()), ("member", pa.string()),
    ("record_no", pa.int64()), ("entity", pa.string()), ("json", pa.string()),
])
_CUT = re.compile(r"\}\r?\n")
_BLANKS = "".join(chr(i) for i in range(33))
CHUNK_BYTES = 1 << 22
BATCH_ROWS = 4096


def _entity(member: str) -> str:
    base = member.rsplit("/", 1)[-1]
    return base[:-5] if base.endswith(".json") else base


def _local(path: str):
    """Open a file URI for streaming reads (local paths and file: URIs; other schemes
    go through pyarrow's filesystem layer)."""
    if path.startswith("file:"):
        return open(re.sub(r"^file:(//)?", "", path), "rb")
    if "://" not in path:
        return open(path, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def member_records(stream, archive: str, member_no: int, member: str) -> Iterator[tuple]:
    """Cut one member's byte stream into (archive, member_no, member, record_no, entity,
    json) tuples."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    entity = _entity(member)
    parts: list[str] = []  # of the record that is still open, searched for its end already
    n = 0
    held = ""
    while True:
        chunk = stream.read(CHUNK_BYTES)
        final = not chunk
        text = held + decoder.decode(chunk, final=final)
        # a cut may begin in the last two characters
        keep = 0 if final else 2
        start = 0
        for m in _CUT.finditer(text):
            piece = "".join([*parts, text[start:m.start() + 1]]).strip(_BLANKS)
            parts.clear()
            start = m.end()
            if piece:
                n += 1
                yield (archive, member_no, member, n, entity, piece)
        end = max(start, len(text) - keep)
        parts.append(text[start:end])
        held = text[end:]
        if final:
            break
    piece = "".join(parts).strip(_BLANKS)
    if piece:
        n += 1
        yield (archive, member_no, member, n, entity, piece)


class UnreadableArchive(Exception):
    """An archive that is damaged, cut short or no archive at all."""


class _Ending:
    """A stream that remembers its last bytes, to tell a whole archive from a cut one."""

    MARK = bytes(1024)  # two empty blocks end a tar archive

    def __init__(self, stream):
        self.stream, self.last = stream, b""

    def read(self, size: int = -1) -> bytes:
        chunk = self.stream.read(size)
        self.last = (self.last + chunk)[-len(self.MARK):] if len(chunk) < 1024 else chunk[-1024:]
        return chunk

    def finish(self) -> None:
        """Read to the end, which checks the checksum; raise if the archive is cut."""
        while self.read(CHUNK_BYTES):
            pass
        if self.last != self.MARK:
            raise tarfile.ReadError("the archive has no end mark")


def archive_records(path: str) -> Iterator[tuple]:
    """Every record of every file member of one gzip tar archive, in archive order."""
    try:
        yield from _whole_archive(path)
    except (EOFError, gzip.BadGzipFile, tarfile.TarError, zlib.error, UnicodeDecodeError) as error:
        raise UnreadableArchive(f"{path}: {error}") from error


def _whole_archive(path: str) -> Iterator[tuple]:
    archive = os.path.basename(re.sub(r"^file:(//)?", "", path))
    with _local(path) as raw, gzip.GzipFile(fileobj=raw) as plain:
        stream = _Ending(plain)
        tar = tarfile.open(fileobj=stream, mode="r|")
        for member_no, info in enumerate(tar):
            if not info.isfile():
                continue
            body = tar.extractfile(info)
            yield from member_records(body, archive, member_no, info.name)
        stream.finish()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows: list[tuple] = []
            for record in archive_records(path):
                rows.append(record)
                if len(rows) >= BATCH_ROWS:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)


def read_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of every archive matched by `paths` (files or globs), one task each."""
    return listed_archives(spark, spark.read.format("binaryFile").load(paths))


def listed_archives(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Records of the archives whose `path` is in a listing, one task each.

    The driver reads the paths only, one row per archive."""
    found = sorted(r["path"] for r in listing.select("path").collect())
    places = spark.createDataFrame(list(enumerate(found)), "place int, path string")
    return places.repartitionById(max(1, len(found)), F.col("place")).select("path").mapInArrow(
        _scan, RECORD_SCHEMA)


def landed_archives(spark: SparkSession, folder: str, per_batch: int = 8) -> DataFrame:
    """The paths of archives that land in `folder`, as a stream that gives each path once.

    An archive that lands late counts however old its file is."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "*.tar.gz").option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", per_batch).load(folder).select("path"))
