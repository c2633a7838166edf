"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed by themselves.  A seek
table at the end of each bundle (the published seekable format: a skippable
frame that any decompressor passes over) gives the size of every frame, and the
index maps a record to its frame and its place within it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import materialize, work_path

#: Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20
#: Smaller payloads are stored again instead of referred to.
SMALLEST_SHARED = 1000

#: Numbers of the seekable format: skippable frame, and the end of its table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, path string, frame int, offset long, length long"
INDEX_SCHEMA = pa.schema([("page_id", pa.int64()), ("path", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page: dict, date: str) -> bytes:
    """One WARC record: the response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page["page_id"]),
        "WARC-Date": date,
        # A line break would end the header early.
        "WARC-Target-URI": "".join((page["url"] or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head["WARC-Refers-To"] = record_name(page["refers_to"])
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        size = int(head["Content-Length"])
        yield head, data[start : start + size]
        at = start + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for frames of these compressed and plain sizes."""
    table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(table)) + table


class Bundle:
    """Reads single frames of a bundle that is open for ``seek`` and ``read``."""

    def __init__(self, file, size: int):
        self.file = file
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable bundle")
        file.seek(size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", file.read(8 * count)):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, plain = self.frames[k]
        self.file.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=plain)


def open_bundle(path: str) -> Bundle:
    store, name = fs.FileSystem.from_uri(path)
    return Bundle(store.open_input_file(name), store.get_file_info(name).size)


def read_record(path: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record, by its row of the index; only its frame is decompressed."""
    return next(parse_records(open_bundle(path).frame(frame)[offset : offset + length]))


def with_references(pages: DataFrame) -> DataFrame:
    """Add ``payload``, its size and SHA-1, and ``refers_to``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id holds the payload and the others refer to it.  Only ids and
    digests are compared; the pages themselves are shuffled once, by id, so
    thousands of copies of a page do not meet in one task.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.length("payload").cast("long"))
    shared = pages.where(F.col("payload_bytes") >= SMALLEST_SHARED).select("page_id", "payload_digest").distinct()
    holders = shared.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    holders = holders.where("n > 1").drop("n")
    revisits = shared.join(holders, "payload_digest").where("page_id < refers_to")
    return pages.join(revisits, ["page_id", "payload_digest"], "left")


def write_archive(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Store each page as a WARC record; returns the stored index of all records.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload, and a page without an id never refers to another.  Bundles go to
    ``folder`` (a new one in the shared folder unless given).  A task that runs
    again writes bundles of other names, and only those in the index count.
    """
    folder = folder or work_path(pages.sparkSession, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        path, packer = f"{folder}/{name}", zstandard.ZstdCompressor(level=3)
        frames: list[tuple[int, int]] = []
        records: list[bytes] = []
        rows: list[dict] = []
        size = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:

            def close_frame() -> pa.RecordBatch:
                packed = packer.compress(b"".join(records))
                out.write(packed)
                frames.append((len(packed), size))
                return pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)

            for batch in batches:
                for k in range(batch.num_rows):
                    page = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                    data = record(page, date)
                    records.append(data)
                    rows.append({"page_id": page["page_id"], "path": path, "frame": len(frames), "offset": size, "length": len(data)})
                    size += len(data)
                    if size >= FRAME_BYTES:
                        yield close_frame()
                        records, rows, size = [], [], 0
            if records:
                yield close_frame()
            out.write(seek_table(frames))

    return materialize(with_references(pages).mapInArrow(write, INDEX), "warc-index")


def read_archive(index: DataFrame) -> DataFrame:
    """One row per record of the bundles in ``index``: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest are those of the payload that was read.  A revisit has none,
    so its headers tell them.
    """

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                bundle = open_bundle(path)
                for k in range(len(bundle.frames)):
                    rows = []
                    for head, block in parse_records(bundle.frame(k)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        if head["WARC-Type"] == "revisit":
                            size = int(http.decode().rpartition("Content-Length: ")[2])
                            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((number(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], number(head.get("WARC-Refers-To"))))
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    return index.select("path").distinct().mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
