"""Token ids of documents in seekable Zstandard files.

A file is a run of independent Zstandard frames: one for the ids of each
document and a last one for the doc_ids.  A skippable frame after them is the
seek table: the compressed and plain size and the
checksum of every frame, in the public seekable format, so any Zstandard tool
can unpack the file and a reader can fetch single documents.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialise, scratch_path
from .encoding import IDS, library_encoder
from .frames import read_table, small_batches, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
LEVEL = 1
#: Stands for a missing doc_id.
NO_ID = -1 << 63

#: Magic numbers of the seekable format: the skippable frame and the table's last field.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Writes frames to an open file and, at the end, their seek table."""

    def __init__(self, sink) -> None:
        self._sink = sink
        self._packer = zstandard.ZstdCompressor(level=LEVEL)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        packed = self._packer.compress(content)
        self._sink.write(packed)
        checksum = xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
        self._entries.append((len(packed), len(content), checksum))

    def finish(self) -> None:
        table = np.array(self._entries, ENTRY).tobytes()
        table += FOOTER.pack(len(self._entries), WITH_CHECKSUMS, SEEKABLE)
        self._sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads chosen frames of an open file and checks them."""

    def __init__(self, source) -> None:
        self._source = source
        source.seek(source.size() - FOOTER.size)
        frames, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(source.size() - FOOTER.size - frames * ENTRY.itemsize)
        self._entries = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self._starts = np.cumsum(self._entries["packed"], dtype=np.int64) - self._entries["packed"]
        self._unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, frame: int) -> bytes:
        self._source.seek(int(self._starts[frame]))
        packed, plain, checksum = self._entries[frame].tolist()
        content = self._unpacker.decompress(self._source.read(packed), max_output_size=plain)
        if len(content) != plain or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return content


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` in ascending id order into files under ``folder``.

    Returns the list of files (file, part, tokens).  Each text, null ones as
    empty, is followed by ``end_id``.  Rows without an id come first; rows that
    share an id are ordered by their text.  A repeated task writes a new file,
    and only the files in the list count.  ``folder`` must be reachable from
    every executor through pyarrow's file systems.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.array([end_id], IDS).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, ids, tokens = f"{root}/{uuid.uuid4().hex}.zst", [], 0
        with store.open_output_stream(name, compression=None) as sink:
            frames = FrameWriter(sink)
            for batch in small_batches(batches):
                ids += batch.column(0).to_pylist()
                for text in batch.column(1).to_pylist():
                    content = encoder.encode(text) + end
                    tokens += len(content) // IDS.itemsize
                    frames.add(content)
            frames.add(np.array([NO_ID if i is None else i for i in ids], "<i8").tobytes())
            frames.finish()
        yield pa.RecordBatch.from_pydict(
            {"file": [name], "part": [TaskContext.get().partitionId()], "tokens": [tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialise(ordered.mapInArrow(write, "file string, part long, tokens long"),
                       "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in ``files``, a list by ``write_token_files``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit numbers.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("start", F.coalesce(before, F.lit(0))).select("file", "start")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(batch.column(i).to_pylist() for i in range(2))):
                with store.open_input_file(name) as source:
                    frames = FrameReader(source)
                    ids = np.frombuffer(frames.read(len(frames) - 1), "<i8").tolist()
                    for at in range(0, len(ids), 256):
                        found = [frames.read(i) for i in range(at, min(at + 256, len(ids)))]
                        ends = start + np.cumsum([len(x) // IDS.itemsize for x in found])
                        starts, start = [start, *ends[:-1].tolist()], int(ends[-1])
                        yield pa.RecordBatch.from_pydict(
                            {"doc_id": [None if i == NO_ID else i for i in ids[at:at + 256]],
                             "start": starts, "ids": found},
                            pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                                       ("ids", pa.binary())]))

    return (placed.repartition(max(1, files.count()), "file")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def read_documents(file: str, folder: str, wanted: set[int]) -> dict[int, np.ndarray]:
    """The ids of the ``wanted`` documents of one file; only their frames are unpacked."""
    store, _ = fs.FileSystem.from_uri(folder)
    with store.open_input_file(file) as source:
        frames = FrameReader(source)
        ids = np.frombuffer(frames.read(len(frames) - 1), "<i8").tolist()
        return {i: np.frombuffer(frames.read(n), IDS) for n, i in enumerate(ids) if i in wanted}


def token_files_of_documents(spark: SparkSession, tables: str,
                             tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in the token files written for the table."""
    folder = scratch_path(spark, "token-files")
    files = write_token_files(read_table(spark, tables, "documents"), folder,
                              tokenizer or tokenizer_file(TOKENIZER))
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / IDS.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
