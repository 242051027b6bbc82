"""Token ids in files from which single documents can be read.

A file is a sequence of independent zstandard frames, one for each document, then
a skippable frame with the document ids, then the seek table of the zstandard
seekable format: for each frame its compressed size, its size and a checksum (the
low 32 bits of XXH64 of the content). Any zstandard reader can decompress such a
file; a reader that knows the table fetches only the frames it wants.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder, slices
from eventide.llm.storage import store

# Constants of the format: magic numbers of the two skippable frames and of the
# seek table's footer, and the flag that entries hold checksums.
INDEX_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_FOOTER = struct.Struct("<IBI")
_HEADER = struct.Struct("<II")
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
# Stands for a null document id in the index.
_NO_ID = -(1 << 63)


def _check(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class Writer:
    """Writes documents to a binary stream; ``close`` adds the index and the seek table."""

    def __init__(self, stream, level: int = 3):
        self._stream = stream
        self._packer = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._packer.compress(ids)
        self._stream.write(frame)
        self._entries.append((len(frame), len(ids), _check(ids)))
        self._ids.append(_NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        index = np.array(self._ids, "<i8").tobytes()
        self._stream.write(_HEADER.pack(INDEX_MAGIC, len(index)) + index)
        entries = [*self._entries, (len(index) + _HEADER.size, 0, _check(b""))]
        table = np.array(entries, _ENTRY).tobytes()
        self._stream.write(_HEADER.pack(TABLE_MAGIC, len(table) + _FOOTER.size) + table
                           + _FOOTER.pack(len(entries), HAS_CHECKSUMS, FOOTER_MAGIC))
        self._stream.close()


class Reader:
    """Reads documents of one file by their place in it."""

    def __init__(self, file):
        self._file, end = file, file.size()
        frames, _, magic = _FOOTER.unpack(self._at(end - _FOOTER.size, _FOOTER.size))
        if magic != FOOTER_MAGIC:
            raise ValueError("the file has no seek table")
        size = frames * _ENTRY.itemsize
        table = np.frombuffer(self._at(end - _FOOTER.size - size, size), _ENTRY)
        self._starts = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
        self.entries = table[:-1]
        index = self._at(int(self._starts[-1]), int(table["packed"][-1]))[_HEADER.size:]
        self.doc_ids = [None if i == _NO_ID else i for i in np.frombuffer(index, "<i8").tolist()]
        self._unpacker = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def document(self, place: int) -> bytes:
        """The ids of one document; only its own frame is read and decompressed."""
        entry = self.entries[place]
        frame = self._at(int(self._starts[place]), int(entry["packed"]))
        ids = self._unpacker.decompress(frame, max_output_size=int(entry["size"]))
        if _check(ids) != entry["check"]:
            raise ValueError(f"document {self.doc_ids[place]} is damaged")
        return ids


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and write them in ascending id order, nulls first.

    One file per partition of the sort, named so that a repeated task never meets
    the file of an earlier attempt. Returns the list of the files, which alone
    says what belongs to the data: ``part``, ``path``, ``documents``, ``tokens``
    and ``start``, the tokens in the files before. A null or empty text has the
    end id alone; an empty table gives no files. ``folder`` must be shared by all
    executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        writer, path, documents, tokens = None, "", 0, 0
        for batch in batches:
            for rows in slices(batch, 1):
                if writer is None:
                    path = f"{folder}/{part:08d}-{uuid.uuid4().hex}.zst"
                    system, name = pafs.FileSystem.from_uri(path)
                    system.create_dir(name.rpartition("/")[0])
                    writer = Writer(system.open_output_stream(name, compression=None))
                ids = encoder(vocabulary).encode(rows.column(1), end_id)
                for doc_id, own in zip(rows.column(0).to_pylist(), ids.to_pylist()):
                    writer.add(doc_id, own)
                    documents += 1
                    tokens += len(own) // 4
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "documents": documents, "tokens": tokens}])

    files = store(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                  .orderBy(F.col("id").asc_nulls_first())
                  .mapInArrow(run, "part long, path string, documents long, tokens long"),
                  "token-files")
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row per file
    return files.withColumn("start", before)


def read_token_files(files: DataFrame, wanted: Iterable[int] | None = None) -> DataFrame:
    """The documents of the listed files, or only those with the ``wanted`` ids.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    chosen = None if wanted is None else frozenset(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = pafs.FileSystem.from_uri(row["path"])
                with system.open_input_file(name) as file:
                    reader, start, out, size = Reader(file), row["start"], [], 0
                    for place, doc_id in enumerate(reader.doc_ids):
                        n = int(reader.entries["size"][place]) // 4
                        if chosen is None or doc_id in chosen:
                            out.append((doc_id, start, n, reader.document(place)))
                            size += n
                        start += n
                        if size > 1 << 20:
                            yield _rows(out)
                            out, size = [], 0
                    if out:
                        yield _rows(out)

    count = max(1, files.count())
    return files.repartition(count).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                           ["doc_id", "start", "n_tokens", "ids"])
