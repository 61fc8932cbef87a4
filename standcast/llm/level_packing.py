"""Packing documents into short training windows as they arrive, with hardly any padding.

Every task packs the documents it reads, in one pass.  It tracks how many windows
are open at each fill level, and puts a document where the sum of the squares of
these numbers grows least.  That keeps windows spread over all levels, so that
one with a fitting gap is nearly always open.

The last documents of a task are kept back until then and cut to fill what is
still open.  Windows whose length is a power of two need no padding, so the very
last tokens go to a few such windows, and nothing is padded at all.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import IDS, library_encoder
from .frames import read_table, small_batches, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
WINDOW_TOKENS = 1024
#: Open windows have room for at most so many tokens, and documents with as many are kept back.
RESERVE_TOKENS = 1 << 18

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])


class OpenWindows:
    """The windows of one task that still have room, by the number of tokens they hold."""

    def __init__(self, size: int = WINDOW_TOKENS, reserve: int = RESERVE_TOKENS) -> None:
        self.size, self.reserve = size, reserve
        self.opened = 0
        #: Tokens that fit into all open windows together.
        self.room = 0
        self._windows: list[list[int]] = [[] for _ in range(size)]
        #: Tokens missing at the start of the last windows, which are shorter.
        self._skipped: dict[int, int] = {}
        #: How the sum of squares changes when a window leaves or reaches a level.
        self._leave = np.r_[0, np.full(size, np.inf)]
        self._reach = np.r_[np.ones(size), 0]

    def place(self, length: int, to_come: int) -> Iterator[tuple[int, int, int]]:
        """(window, offset, length) of the pieces of a document of ``length`` tokens.

        ``to_come`` tokens of later documents are certain to follow.  While they
        can fill all open windows, a document that fits a window stays whole.
        """
        while length:
            piece = min(length, self.size)
            level = self._least_squares(piece)
            room = self.room - piece + (0 if level else self.size)
            if room > min(to_come, self.reserve):
                if not self.room:
                    self._open_last(length + to_come)
                level, piece = self._gap(length)
            window = self._put(level, piece)
            yield window, level - self._skipped.get(window, 0), piece
            length -= piece

    def _least_squares(self, length: int) -> int:
        change = self._leave[:self.size - length + 1] + self._reach[length:]
        return len(change) - 1 - int(change[::-1].argmin())

    def _gap(self, length: int) -> tuple[int, int]:
        """The emptiest open window that ``length`` tokens can fill, or else the fullest one."""
        levels = np.flatnonzero(np.isfinite(self._leave[1:])) + 1
        fitting = levels[self.size - levels <= length]
        level = int(fitting[0] if len(fitting) else levels[-1])
        return level, min(length, self.size - level)

    def _open_last(self, tokens: int) -> None:
        """Open a window for most of the last ``tokens``, as long as the power of two below them.

        It counts as filled up to the level that leaves so much room.
        """
        length = 1 << (tokens.bit_length() - 1)
        self._skipped[self.opened] = self.size - length
        self._windows[self.size - length].append(self.opened)
        self._count(self.size - length)
        self.opened += 1
        self.room += length

    def _put(self, level: int, length: int) -> int:
        if level:
            window = self._windows[level].pop()
            self._count(level)
        else:
            window = self.opened
            self.opened += 1
            self.room += self.size
        self.room -= length
        if level + length < self.size:
            self._windows[level + length].append(window)
            self._count(level + length)
        return window

    def _count(self, level: int) -> None:
        count = len(self._windows[level])
        self._leave[level] = 1 - 2 * count if count else np.inf
        self._reach[level] = 1 + 2 * count


def pack_windows(docs: DataFrame, tokenizer: str, end_id: int = END_ID, size: int = WINDOW_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of every piece.

    Null texts count as empty and have the end id alone.  Rows without a doc_id
    and repeated rows are packed like any other.  Documents of ``size`` tokens or
    more fill windows of their own first.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.array([end_id], IDS).tobytes()
        windows, first = OpenWindows(size), TaskContext.get().partitionId() << 40
        waiting: deque[tuple[int, bytes]] = deque()
        to_come = 0

        def place_next() -> Iterator[tuple]:
            nonlocal to_come
            doc_id, ids = waiting.popleft()
            tokens, start = len(ids) // IDS.itemsize, 0
            to_come -= tokens
            for window, offset, length in windows.place(tokens, to_come):
                piece = ids[start * IDS.itemsize:(start + length) * IDS.itemsize]
                yield doc_id, start, length, piece, tokens, first + window, offset
                start += length

        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.append((doc_id, encoder.encode(text) + end))
                to_come += len(waiting[-1][1]) // IDS.itemsize
                while to_come - len(waiting[0][1]) // IDS.itemsize >= windows.reserve:
                    rows += place_next()
            yield _pieces(rows)
        while waiting:
            yield _pieces([piece for _ in range(min(512, len(waiting))) for piece in place_next()])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in PIECES]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def windows_of_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """The place and checksum of every piece of every document in the training windows."""
    packed = pack_windows(read_table(spark, tables, "documents"), tokenizer or tokenizer_file(TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
