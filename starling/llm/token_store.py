"""Token ids in files that give any token without decoding the others.

An id is split into bytes, low byte first, and the bytes of one level lie
together.  A bitmap beside each level marks the ids that go on in the next one;
their place there is the number of marks before them, which a directory of
counts gives without reading the bitmap from its start.  So a token costs one
look-up per byte, whatever the size of the file.

A file holds whole documents, in order:

    magic, JSON header length (8 bytes), JSON header, sections

The header has the offset and length of every section, counted from its own
end: ``doc_ids`` and ``starts`` (int64; the first token of each document, and
the end), and for each level ``bytes``, ``marks`` and ``ranks``.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm.common import Memo
from starling.session import materialize, work_path

MAGIC = b"TOKENDAC"
#: Marks that one entry of a rank directory covers.
BLOCK = 512
#: A file is closed at the end of the document that reaches this many tokens.
FILE_TOKENS = 8_000_000
KEPT_WORDS = 900_000

MANIFEST = "part int, file int, path string, n_docs long, n_tokens long"


class WordTokenizer:
    """Token ids of whole texts by a lower-casing ``tokenizers`` file in which no
    token crosses white space, so that a word that comes again need not be encoded again."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = Memo(self.encode_word, KEPT_WORDS)

    def encode_word(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null text."""
        raw = (text or "").encode()
        # The file lower-cases all but special tokens, so fewer different words are left.
        return b"".join(map(self.words.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def pack(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """The file of some documents.  A null document id is stored as the least int64."""
    least = np.iinfo("i8").min
    lengths = [len(d) for d in documents]
    sections = {
        "doc_ids": np.array([least if i is None else i for i in doc_ids], "<i8"),
        "starts": np.concatenate([[0], np.cumsum(lengths)]).astype("<i8"),
    }
    rest, level = np.concatenate([np.zeros(0, "<u4"), *documents]), 0
    while len(rest) or not level:
        goes_on = rest > 255
        marks = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(goes_on, np.arange(0, len(goes_on), BLOCK), dtype="<i8") if len(rest) else np.zeros(0, "<i8")
        sections |= {
            f"bytes{level}": rest.astype("u1"),
            f"marks{level}": marks,
            f"ranks{level}": np.concatenate([[0], np.cumsum(blocks)]).astype("<i8"),
        }
        rest, level = rest[goes_on] >> 8, level + 1
    at, places = 0, {}
    for name, values in sections.items():
        places[name] = [at, values.nbytes]
        at += values.nbytes
    header = json.dumps({"levels": level, "sections": places}).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, *[v.tobytes() for v in sections.values()]])


class TokenFile:
    """Reads a packed file from anything with ``seek`` and ``read``."""

    def __init__(self, file):
        self.file = file
        file.seek(0)
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(file.read(8), "little")
        header = json.loads(file.read(size))
        self.levels, self.sections, self.base = header["levels"], header["sections"], len(MAGIC) + 8 + size

    def read(self, section: str, kind: str, first: int = 0, count: int | None = None) -> np.ndarray:
        at, size = self.sections[section]
        width = np.dtype(kind).itemsize
        self.file.seek(self.base + at + first * width)
        return np.frombuffer(self.file.read(size - first * width if count is None else count * width), kind)

    def token(self, i: int) -> int:
        """Token ``i`` of the file, by one look-up in each level it reaches."""
        value = 0
        for level in range(self.levels):
            value |= int(self.read(f"bytes{level}", "u1", i, 1)[0]) << 8 * level
            block = i // BLOCK
            marks = np.unpackbits(self.read(f"marks{level}", "u1", block * BLOCK // 8, i // 8 - block * BLOCK // 8 + 1), bitorder="little")
            if not marks[i % BLOCK]:
                break
            i = int(self.read(f"ranks{level}", "<i8", block, 1)[0]) + int(marks[: i % BLOCK].sum())
        return value

    def tokens(self) -> np.ndarray:
        """All ids of the file (uint32)."""
        ids = self.read("bytes0", "u1").astype("<u4")
        at = np.arange(len(ids))
        for level in range(1, self.levels):
            marks = np.unpackbits(self.read(f"marks{level - 1}", "u1"), bitorder="little", count=len(at))
            at = at[marks.astype(bool)]
            ids[at] |= self.read(f"bytes{level}", "u1").astype("<u4") << np.uint32(8 * level)
        return ids

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, first token and ids of every document."""
        starts, ids, least = self.read("starts", "<i8").tolist(), self.tokens(), np.iinfo("i8").min
        for doc, a, b in zip(self.read("doc_ids", "<i8").tolist(), starts, starts[1:]):
            yield None if doc == least else doc, a, ids[a:b]


def write_tokens(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> DataFrame:
    """Encode every text, end it with ``end_id``, and store the ids in ascending order of ``id_col``.

    Writes token files into ``folder`` (a new one in the shared folder unless
    given) and returns the stored list of them.  A task that runs again writes
    files of other names; only files on the list count.  Rows without an id
    come first; rows of the same id follow each other, ordered by text.
    """
    folder = folder or work_path(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, files = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        doc_ids, documents, size = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{path}/tokens-{part:05d}-{files:05d}-{uuid.uuid4().hex[:8]}"
            with store.open_output_stream(name) as f:
                f.write(pack(doc_ids, documents))
            row = {"part": part, "file": files, "path": f"{folder}/{name.rpartition('/')[2]}", "n_docs": len(doc_ids), "n_tokens": size}
            return pa.RecordBatch.from_pylist([row], manifest_schema())

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(words.encode(text.as_py()) + end, "<u4")
                doc_ids.append(doc)
                documents.append(ids)
                size += len(ids)
                if size >= FILE_TOKENS:
                    yield close()
                    doc_ids, documents, size, files = [], [], 0, files + 1
        if doc_ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-files")


def manifest_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the listed token files: ``doc_id``; ``start``, the
    ids of all documents before it; ``n_tokens``; and ``ids_crc32`` over its ids
    as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as f:
                    docs = [(d, row["before"] + a, len(ids), zlib.crc32(ids.tobytes())) for d, a, ids in TokenFile(f).documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*docs)], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # One row per file: the only thing that passes a single task.
    before = F.sum("n_tokens").over(Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    spread = listed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
