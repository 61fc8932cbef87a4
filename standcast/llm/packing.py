"""Packing documents into training sequences of a fixed length.

Documents become token pieces no longer than a sequence.  How they share
sequences is planned on the histogram of their lengths alone, which is as large
as a sequence is long: patterns of a few lengths that fill a sequence are
enumerated, non-negative least squares fits how often each should repeat, and
rounding leaves a rest that goes piece by piece into the tightest gap.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialise
from .encoding import IDS, library_encoder
from .frames import read_table, small_batches, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
#: Patterns hold at most so many documents, whose lengths count in so many steps of a sequence.
PATTERN_DOCS = 3
PATTERN_STEPS = 128


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID,
                 size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids, task, turn): the token pieces of every document.

    ``turn`` numbers the pieces of one length that one ``task`` has made.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.array([end_id], IDS).tobytes()
        task, turns, step = TaskContext.get().partitionId(), Counter(), size * IDS.itemsize
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                for number, at in enumerate(range(0, len(ids), step)):
                    piece = ids[at:at + step]
                    length = len(piece) // IDS.itemsize
                    rows.append((doc_id, number, number * size, length, piece, task, turns[length]))
                    turns[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind.type) for column, kind in zip(zip(*rows), PIECES)],
                schema=PIECES)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, "
                                "task long, turn long")


PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary()), ("task", pa.int64()),
                    ("turn", pa.int64())])


def length_patterns(steps: int, docs: int, usable: set[int]) -> list[tuple[int, ...]]:
    """All falling tuples of at most ``docs`` usable lengths that sum to ``steps``."""
    if docs == 1:
        return [(steps,)] if steps in usable else []
    found = [(steps,)] if steps in usable else []
    for first in range(steps - 1, 0, -1):
        if first in usable:
            found += [(first, *rest) for rest in length_patterns(
                steps - first, docs - 1, {u for u in usable if u <= first})]
    return found


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |columns @ x - target|, by the active-set method."""
    x = np.zeros(columns.shape[1])
    free = np.zeros(len(x), dtype=bool)
    for _ in range(3 * len(target)):
        slope = columns.T @ (target - columns @ x)
        slope[free] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-9 * max(1.0, np.abs(target).max()):
            break
        free[best] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(columns[:, free], target, rcond=None)[0]
            low = free & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


class PackingPlan:
    """Where the n-th piece of each length goes, for a histogram of lengths."""

    def __init__(self, histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> None:
        self.size = size
        self.sequences = 0
        self._left = dict(sorted(histogram.items()))
        self._next = dict.fromkeys(histogram, 0)
        #: (length, first turn, first sequence, offset) of runs of pieces in a row of sequences.
        self._runs: list[tuple[int, int, int, int]] = []
        #: For each number of free tokens, the (first sequence, sequences) that have it.
        self._gaps: dict[int, list[tuple[int, int]]] = {}
        self._has_gap = 0
        self._pack_patterns()
        self._pack_rest()
        runs = np.array(sorted(self._runs), dtype=np.int64).reshape(-1, 4)
        self._keys = runs[:, 0] << 40 | runs[:, 1]
        self._starts, self._offsets = runs[:, 2], runs[:, 3]

    def _open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def _leave(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            self._gaps.setdefault(gap, []).append((first, count))
            self._has_gap |= 1 << gap

    def _put(self, length: int, gap: int, first: int, count: int) -> None:
        self._runs.append((length, self._next[length], first, self.size - gap))
        self._next[length] += count
        self._left[length] -= count

    def _pack_patterns(self) -> None:
        width = -(-self.size // PATTERN_STEPS)
        bins: dict[int, list[int]] = {}
        for length in self._left:
            bins.setdefault(-(-length // width), []).append(length)
        steps = self.size // width
        patterns = length_patterns(steps, PATTERN_DOCS, set(bins))
        if not patterns:
            return
        columns = np.zeros((steps, len(patterns)))
        for number, pattern in enumerate(patterns):
            for part in pattern:
                columns[part - 1, number] += 1
        target = np.array([sum(self._left[n] for n in bins.get(b, [])) for b in range(1, steps + 1)],
                          dtype=float)
        repeats = np.floor(non_negative_least_squares(columns, target) + 1e-6).astype(int)
        for number in np.argsort(-repeats, kind="stable"):
            # A pattern repeats only as often as all its documents are still there.
            times = min(repeats[number], (target[columns[:, number] > 0]
                                          // columns[columns[:, number] > 0, number]).min())
            if times < 1:
                continue
            target -= times * columns[:, number]
            groups = [(self.size, *self._open(int(times)))]
            # The two shortest documents of a pattern are left to the search for the tightest gap.
            for part in patterns[number][:-2] or patterns[number][:1]:
                groups = [g for group in groups for g in self._fill(bins[part], *group)]
            for gap, first, count in groups:
                self._leave(gap, first, count)

    def _fill(self, lengths: list[int], gap: int, first: int, count: int) -> Iterator[tuple]:
        """Put a piece of the longest of ``lengths`` left into each of ``count`` sequences."""
        for length in reversed(lengths):
            if some := min(count, self._left[length]):
                self._put(length, gap, first, some)
                yield gap - length, first, some
                first, count = first + some, count - some
        if count:
            yield gap, first, count

    def _pack_rest(self) -> None:
        for length in reversed(self._left):
            while self._left[length]:
                fitting = self._has_gap >> length
                if not fitting:
                    self._leave(self.size, *self._open(self._left[length] // (self.size // length) + 1))
                    continue
                gap = length + (fitting & -fitting).bit_length() - 1
                first, count = self._gaps[gap].pop()
                some = min(count, self._left[length])
                self._put(length, gap, first, some)
                self._leave(gap, first + some, count - some)
                self._leave(gap - length, first, some)
                if not self._gaps[gap]:
                    self._has_gap &= ~(1 << gap)

    def place(self, length: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of the ``turn``-th piece of each length."""
        key = length << 40 | turn
        run = np.searchsorted(self._keys, key, side="right") - 1
        return self._starts[run] + key - self._keys[run], self._offsets[run]


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` by ``token_pieces``, written once, with their sequence_id and offset.

    Pieces of one length take turns across tasks, so no task gathers them.
    """
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("made"))
    earlier = F.sum("made").over(Window.partitionBy("length").orderBy("task")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    turns = made.select(F.col("length").alias("of_length"), F.col("task").alias("of_task"),
                        F.coalesce(earlier, F.lit(0)).alias("earlier"))
    plan = PackingPlan({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()},
                       size)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, turn: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), turn.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    turned = pieces.join(turns, (pieces["length"] == turns["of_length"])
                         & (pieces["task"] == turns["of_task"]))
    placed = turned.withColumn("placed", place("length", F.col("earlier") + F.col("turn")))
    return placed.select(*[pieces[c] for c in pieces.columns if c not in ("task", "turn")],
                         "placed.sequence_id", "placed.offset")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``docs`` with their ids, checksum and place in the sequences.

    Null texts count as empty and have the end id alone.  Rows without a doc_id
    and repeated rows are packed like any other.
    """
    pieces = token_pieces(docs, tokenizer, size=size).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(materialise(pieces, "token-pieces"), size)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    packed = pack_documents(read_table(spark, tables, "documents"),
                            tokenizer or tokenizer_file(TOKENIZER))
    return packed.drop("ids")


def pack_for_training(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token pieces of the documents, ids included, with their place in the sequences."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))
