"""Token ids in binary files whose documents can be read one by one.

Layout of a file: one zstandard frame per document (its ids as little-endian
unsigned 32-bit integers), a skippable frame with the documents' ids, and a
skippable frame with the seek table: for every document frame its compressed
size, its size and the low 32 bits of the XXH64 of its content, then the number of
frames, one descriptor byte with the checksum bit, and a closing magic
number. This is zstandard's seekable format, so other readers of it can
decompress the files too.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.store import stored
from tidepool.llm.tokens import encoded, packed_ids, shared_encoder
from tidepool.session import work_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
NO_DOC_ID = np.iinfo(np.int64).min
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = 9


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable(data: bytes) -> bytes:
    return np.array([SKIPPABLE, len(data)], "<u4").tobytes() + data


def write_documents(out: io.IOBase, documents: Iterable[tuple[int | None, bytes]], level: int = 3) -> tuple[int, int]:
    """Write documents (id, packed token ids) to an open file; returns how many
    documents and tokens it holds."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=level).compress
    ids, entries, size = [], [], 0
    for doc_id, data in documents:
        frame = compress(data)
        out.write(frame)
        ids.append(NO_DOC_ID if doc_id is None else doc_id)
        entries.append((len(frame), len(data), _checksum(data)))
        size += len(data)
    out.write(_skippable(np.array(ids, "<i8").tobytes()))
    out.write(_skippable(np.array(entries, ENTRY).tobytes() + np.array([len(ids)], "<u4").tobytes()
                         + b"\x80" + np.array([SEEKABLE], "<u4").tobytes()))
    return len(ids), size // 4


class TokenFile:
    """Random access to a file of ``write_documents``."""

    def __init__(self, file):
        self.file, size = file, file.seek(0, io.SEEK_END)
        file.seek(size - FOOTER)
        footer = file.read(FOOTER)
        if int.from_bytes(footer[5:], "little") != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        n = int.from_bytes(footer[:4], "little")
        table = size - FOOTER - n * ENTRY.itemsize
        file.seek(table - 8 - 8 * n)
        tail = file.read(8 * n + 8 + n * ENTRY.itemsize)
        self.doc_ids = np.frombuffer(tail[:8 * n], "<i8")
        self.entries = np.frombuffer(tail[8 * n + 8:], ENTRY)
        self.starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]

    def read(self, k: int) -> bytes:
        """The packed token ids of document ``k``; nothing else is decompressed."""
        import zstandard

        self.file.seek(int(self.starts[k]))
        data = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.entries["packed"][k])))
        if _checksum(data) != self.entries["checksum"][k]:
            raise ValueError(f"document frame {k} is damaged")
        return data


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      files: int | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files in ascending doc_id order.

    Every document ends with ``end_id``; null text is empty text. Documents
    without a doc_id come first. ``folder`` must be reachable from every executor
    (a path or a URI that pyarrow can open) and defaults to a new one under
    ``spark.checkpoint.dir``; ``files`` defaults to the shuffle partitions.

    Returns the list of finished files: ``part``, ``path``, ``documents``,
    ``tokens`` and ``start`` (tokens in earlier files). A task that runs again
    writes a new file, and only files on the list count.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "token-files")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            ids = encoded(batch.column(1), encoder, end_id)
            yield from zip(batch.column(0).to_pylist(), map(packed_ids, ids), strict=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{base}/{name}") as out:
            count, tokens = write_documents(out, documents(batches))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                                          "documents": [count], "tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    written = stored(ordered.mapInArrow(write, "part int, path string, documents long, tokens long"), "token-file-list")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files that ``write_token_files`` listed: ``doc_id``,
    ``start`` (tokens of all documents before it) and ``ids`` (packed)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    yield from _documents(TokenFile(file), start)

    parts = max(1, files.count())
    return files.select("path", "start").repartitionByRange(parts, "start").mapInArrow(
        read, "doc_id long, start long, ids binary")


def _documents(file: TokenFile, start: int, portion: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    sizes = file.entries["size"].astype(np.int64)
    starts = start + (np.cumsum(sizes) - sizes) // 4
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // portion)) + 1), len(sizes)]
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        ids = file.doc_ids[first:last]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == NO_DOC_ID), pa.array(starts[first:last]),
             pa.array([file.read(k) for k in range(first, last)], pa.binary())], ["doc_id", "start", "ids"])
