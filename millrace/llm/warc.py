"""Web archives as seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent frames, each holding some whole
WARC records, followed by a seek table in a skippable frame (the layout of the
public Zstandard seekable format), so ordinary tools can read it from start to
end and readers that know the table can jump.  An index maps each record to its
bundle, frame and place inside the frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir, scratch_dir, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Uncompressed records that one task reads back.
READ_BYTES = 32 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "bundle string, frame int, at int, length int"
INDEX_TYPES = [pa.string(), pa.int32(), pa.int32(), pa.int32()]


def _header(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode()


def format_record(
    record_id: object, url: str | None, payload: str | None, digest: str, refers_to: object, revisit: bool, date: str
) -> bytes:
    """One WARC record with an HTTP response; a revisit leaves out the payload."""
    body = (payload or "").encode()
    http = b"HTTP/1.1 200 OK\r\n" + _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(body))]
    )
    block = http + b"\r\n" + (b"" if revisit else body)
    lines: list[tuple[str, object]] = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:record:{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if url is not None:
        safe = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
        lines.append(("WARC-Target-URI", safe))
    if revisit:
        lines += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:record:{refers_to}>")]
    lines.append(("Content-Length", len(block)))
    return b"WARC/1.1\r\n" + _header(lines) + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Type, identifiers, payload size and digest of a record; a response's digest is computed anew."""

    def fields(head: bytes) -> dict[str, str]:
        lines = head.decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines)

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, body = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    revisit = warc["WARC-Type"] == "revisit"
    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return {
        "record_type": warc["WARC-Type"],
        "payload_bytes": int(fields(http)["Content-Length"]),
        "payload_digest": digest,
        "refers_to": warc["WARC-Refers-To"][12:-1] if revisit else None,
        "payload": None if revisit else body.decode(),
    }


class BundleWriter:
    """Writes records into frames of one file and appends the seek table when closed."""

    def __init__(self, path: str) -> None:
        self.path = path
        fs, self.place = pafs.FileSystem.from_uri(path)
        self.out = fs.open_output_stream(self.place, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written = 0
        self.open = bytearray()

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Append a record; returns its frame, its place in the frame and its length."""
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._end_frame()
        at = len(self.open)
        self.open += record
        return len(self.frames), at, len(record)

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.open)))
        self.written += len(packed)
        self.open.clear()

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str) -> None:
        fs, place = pafs.FileSystem.from_uri(path)
        self.file = fs.open_input_file(place)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, length in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, length))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, length = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=length)


def write_bundles(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    smallest_revisit: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per row under ``folder`` and return the index.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest id is stored whole and the others refer to it.  Null
    payloads are empty, and rows repeating the smallest id are all stored
    whole.  ``folder`` is a URI that all executors reach; by default a new
    folder in the checkpoint folder.  ``date`` stands in for the capture time.

    The index (``id_col``, ``bundle``, ``frame``, ``at``, ``length``) is stored
    before it is returned.  A task that is run again writes new files under
    other names, and only the files of the finished attempt are in the index.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    folder = folder or scratch_dir(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    store, place = pafs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)

    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("bytes"),
        payload.alias("payload"),
    )
    first = (
        rows.where(F.col("bytes") >= smallest_revisit)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    rows = rows.join(stored(first), "digest", "left").select(
        "id", "url", "payload", "digest", "first", F.coalesce(F.col("id") != F.col("first"), F.lit(False)).alias("revisit")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        try:
            for batch in batches:
                index = []
                for values in zip(*(column.to_pylist() for column in batch.columns)):
                    record_id, url, body, digest, first_id, revisit = values
                    if bundle is None or bundle.written > BUNDLE_BYTES:
                        if bundle is not None:
                            bundle.close()
                        bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                    record = format_record(record_id, url, body, digest, first_id, revisit, date)
                    index.append((bundle.path, *bundle.add(record)))
                if index:
                    columns = [pa.array(c, t) for c, t in zip(zip(*index), INDEX_TYPES)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), *columns], [id_col, "bundle", "frame", "at", "length"]
                    )
        finally:
            if bundle is not None:
                bundle.close()

    id_type = pages.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(write, f"`{id_col}` {id_type}, {INDEX_SCHEMA}").checkpoint()


def read_bundles(index: DataFrame, id_col: str = "page_id", with_payload: bool = False) -> DataFrame:
    """Read the indexed records back, each frame once.

    Returns ``id_col``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (null unless a revisit) and, if asked for, ``payload``.
    """
    id_type = index.schema[id_col].dataType.simpleString()
    columns = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = f"`{id_col}` {id_type}, payload_bytes long, payload_digest string, record_type string, refers_to string"
    if with_payload:
        columns.append("payload")
        schema += ", payload string"
    rows = index.select(F.col(id_col).alias("id"), "bundle", "frame", "at", "length")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, path, number, data = None, None, None, b""
        for batch in batches:
            found = []
            for _, bundle, frame, at, length in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle != path:
                    reader, path, number = BundleReader(bundle), bundle, None
                if frame != number:
                    data, number = reader.frame(frame), frame
                record = parse_record(data[at : at + length])
                found.append({name: record[name] for name in columns})
            table = pa.Table.from_pylist(found, pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in columns]))
            for part in table.combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays([batch.column(0), *part.columns], [id_col, *columns])

    # The index is small but the records are not, so their size decides on the number of tasks.
    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(1, -(-size // READ_BYTES))
    ordered = rows.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "at")
    return ordered.mapInArrow(read, schema).withColumn("refers_to", F.col("refers_to").cast(id_type))
