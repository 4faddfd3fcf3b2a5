"""Whole text files as a Spark data source, for batch and streaming reads.

``read_files`` reads a folder once.  ``stream_files`` follows it: a file is
read when it appears and again whenever it is written anew under its old name,
which Spark's own file source does not notice.

Files of any size are cut into parts that end after white space, so that no
word and no UTF-8 character is torn, and the parts of a file, put together in
order, are the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = pa.schema({
    "path": pa.string(),
    "modified": pa.timestamp("us", "UTC"),
    "length": pa.int64(),
    "part": pa.int32(),
    "parts": pa.int32(),
    "content": pa.binary(),
})
#: White space of every tokenizer that is a single byte in UTF-8.
SPACE = b" \t\n\r\f"
#: How far past a border to look for white space at a time, and folders listed at once.
LOOK_AHEAD, LISTERS = 1 << 16, 16


@dataclass(frozen=True)
class FileVersion:
    """A file below the folder as it was when it was listed; times are nanoseconds since 1970."""

    path: str
    time: int
    size: int


@dataclass
class Slices(InputPartition):
    """What one task reads: (file, part, parts, first byte, end) for each part."""

    slices: list[tuple[FileVersion, int, int, int, int]]


def list_files(folder: str) -> Iterator[FileVersion]:
    """Every file below ``folder``; only one level of folders is in memory at a time."""
    fs, root = pafs.FileSystem.from_uri(folder)

    def look(place: str) -> list[pafs.FileInfo]:
        # A folder can be gone by the time that it is listed.
        return fs.get_file_info(pafs.FileSelector(place, allow_not_found=True))

    with ThreadPoolExecutor(LISTERS) as pool:
        level = [root]
        while level:
            below = []
            for found in pool.map(look, level):
                for info in found:
                    if info.type == pafs.FileType.Directory:
                        below.append(info.path)
                    elif info.is_file:
                        yield FileVersion(info.path[len(root.rstrip("/")) + 1 :], info.mtime_ns, info.size)
            level = below


def cut_after_space(file: pa.NativeFile, border: int, size: int) -> int:
    """The first place from ``border`` on that is not inside a word."""
    if border <= 0 or border >= size:
        return min(max(border, 0), size)
    at = border - 1
    while at < size:
        file.seek(at)
        ahead = file.read(LOOK_AHEAD)
        found = [place for place in (ahead.find(space) for space in (bytes([s]) for s in SPACE)) if place >= 0]
        if found:
            return at + min(found) + 1
        at += len(ahead)
        if not ahead:
            break
    return size


def plan(files: list[FileVersion], part_bytes: int) -> list[Slices]:
    """Tasks of about ``part_bytes`` each: long files in several parts, short ones together."""
    tasks, room = [], 0
    for file in files:
        parts = max(1, -(-file.size // part_bytes))
        for part in range(parts):
            end = min(file.size, (part + 1) * part_bytes)
            cost = end - part * part_bytes + LOOK_AHEAD  # opening a file costs time, too
            if cost > room:
                tasks.append(Slices([]))
                room = part_bytes + LOOK_AHEAD
            tasks[-1].slices.append((file, part, parts, part * part_bytes, end))
            room -= cost
    return tasks


def read_slices(folder: str, slices: Slices) -> Iterator[pa.RecordBatch]:
    """One row per part.  A file that was replaced or removed since it was listed gives none."""
    fs, root = pafs.FileSystem.from_uri(folder)
    for version, part, parts, first, end in slices.slices:
        path = f"{root.rstrip('/')}/{version.path}"
        try:
            with fs.open_input_file(path) as file:
                first, end = (cut_after_space(file, border, version.size) for border in (first, end))
                file.seek(first)
                content = file.read(end - first)
        except FileNotFoundError:
            continue
        now = fs.get_file_info(path)
        if (now.mtime_ns, now.size) == (version.time, version.size):
            row = [version.path, version.time // 1000, version.size, part, parts, content]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, SCHEMA.types)], schema=SCHEMA)


class _Once(DataSourceReader):
    def __init__(self, folder: str, part_bytes: int) -> None:
        self.folder, self.part_bytes = folder, part_bytes

    def partitions(self) -> list[Slices]:
        return plan(list(list_files(self.folder)), self.part_bytes)

    def read(self, partition: Slices) -> Iterator[pa.RecordBatch]:
        return read_slices(self.folder, partition)


class _Changes(DataSourceStreamReader):
    """Files in the order of their modification times.

    An offset is the time up to which files were read, with the path and size
    of each file of exactly that time, so that another one of the same time
    still counts as new.  It stays small however many files and batches there were.
    """

    def __init__(self, folder: str, part_bytes: int) -> None:
        self.folder, self.part_bytes = folder, part_bytes

    def initialOffset(self) -> dict:
        return {"time": -1, "files": []}

    def latestOffset(self) -> dict:
        time, files = -1, []
        for file in list_files(self.folder):
            if file.time > time:
                time, files = file.time, []
            if file.time == time:
                files.append([file.path, file.size])
        return {"time": time, "files": sorted(files)}

    def partitions(self, start: dict, end: dict) -> list[Slices]:
        before, until = ({tuple(f) for f in offset["files"]} for offset in (start, end))

        def is_new(file: FileVersion) -> bool:
            known = file.time < start["time"] or (file.time == start["time"] and (file.path, file.size) in before)
            return not known and (file.time < end["time"] or (file.time == end["time"] and (file.path, file.size) in until))

        return plan([file for file in list_files(self.folder) if is_new(file)], self.part_bytes)

    def read(self, partition: Slices) -> Iterator[pa.RecordBatch]:
        return read_slices(self.folder, partition)

    def commit(self, end: dict) -> None:
        """Nothing to do: files stay where they are."""


class TextFiles(DataSource):
    """Spark data source ``text_files`` with the options ``path`` and ``part_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "text_files"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def _arguments(self) -> tuple[str, int]:
        return self.options["path"], int(self.options["part_bytes"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Once(*self._arguments())

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _Changes(*self._arguments())


def read_files(spark: SparkSession, folder: str, part_bytes: int = 64 << 20) -> DataFrame:
    """Every file below ``folder`` (an absolute path or a URI), in parts of about ``part_bytes``.

    Columns: ``path`` (below ``folder``), ``modified``, ``length`` (of the whole
    file), ``part`` (from 0), ``parts`` and ``content``.  Empty files have one empty part.  A
    run without any white space stays in one part, however long it is.
    """
    spark.dataSource.register(TextFiles)
    return spark.read.format("text_files").options(path=folder, part_bytes=part_bytes).load()


def stream_files(spark: SparkSession, folder: str, part_bytes: int = 64 << 20) -> DataFrame:
    """The files of ``read_files`` as a stream: each file when it appears and whenever it is written again.

    Of several writes between two looks at the folder only the last is seen.
    Removals are not reported.  A file that is replaced while it is read gives
    some parts or none, and comes again with the next batch; use only files of
    which all ``parts`` are there.
    """
    spark.dataSource.register(TextFiles)
    return spark.readStream.format("text_files").options(path=folder, part_bytes=part_bytes).load()
