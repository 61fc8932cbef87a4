"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked if at most ``max_bits`` of
them differ.  Cutting a fingerprint into 32 segments of two bits and counting
the ones in each maps it to a point with 32 coordinates from 0 to 2.  The
Manhattan distance of two points is never more than the number of differing
bits.  So if two fingerprints are linked, then in one half of the coordinates
their points are at most ``max_bits // 2`` apart: half points are the cells of
a grid, each fingerprint is listed in its own cell and visits those nearby, and
only fingerprints that meet in a cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise
from .components import connected_components
from .frames import read_table, small_batches

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
HASH_BLOCK = 1 << 16
#: The lower bit of each two-bit segment of a half, and all bits of a half.
LOW_BITS = 0x55555555
HALF = 0xFFFFFFFF
#: Cells of up to this many fingerprints are compared pair by pair, all cells at once.
NEAR_PLACES = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 if it has no word.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle.  A bit is 1 if more than half of the
    shingles' XXH64 values, repeats included, have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), HASH_BLOCK):
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + HASH_BLOCK], ends[at:at + HASH_BLOCK])])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; a null text counts as empty."""

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, bits long")


def grid_cells(prints: DataFrame) -> DataFrame:
    """(half, cell, bits): the cells in which each distinct fingerprint is listed.

    Every fingerprint is listed in its own cell of either half.  Points one
    step apart differ in the parity of their sum, so only those with an odd sum
    visit the cells one step away, where one of the 16 counts differs by one.
    """
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.col("bits").bitwiseAND(F.lit(HALF)).alias("part")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("bits", 32).alias("part")))
    counts = (F.col("part").bitwiseAND(F.lit(LOW_BITS))
              + F.shiftright("part", 1).bitwiseAND(F.lit(LOW_BITS)))
    listed = prints.select("bits", F.inline(halves)).select(
        "half", "bits", F.bit_count("part").alias("ones"), counts.alias("cell"))
    around = F.expr("""concat(array(cell),
        transform(filter(sequence(0, 15), i -> ones % 2 = 1 and (shiftright(cell, 2 * i) & 3) < 2),
                  i -> cell + shiftleft(1L, 2 * i)),
        transform(filter(sequence(0, 15), i -> ones % 2 = 1 and (shiftright(cell, 2 * i) & 3) > 0),
                  i -> cell - shiftleft(1L, 2 * i)))""")
    return listed.select("half", F.explode(around).alias("cell"), "bits")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): pairs of distinct fingerprints that connect all those within ``max_bits``.

    Not every linked pair is listed, but any two linked fingerprints are
    connected through listed pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds links of at most 3 differing bits")

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            if batch.num_rows:
                half, cell, bits = (np.concatenate([t, batch.column(i).to_numpy()])
                                    for i, t in enumerate(tail))
                done = len(bits) - np.count_nonzero((half == half[-1]) & (cell == cell[-1]))
                tail = [half[done:], cell[done:], bits[done:]]
                yield _links_by_cell(half[:done], cell[:done], bits[:done], max_bits)
        yield _links_by_cell(*tail, max_bits)

    cells = grid_cells(prints).repartition("half", "cell").sortWithinPartitions("half", "cell")
    return cells.mapInArrow(of_batches, "a long, b long").distinct()


def _links_by_cell(half: np.ndarray, cell: np.ndarray, bits: np.ndarray,
                   max_bits: int) -> pa.RecordBatch:
    """Links within each cell of rows sorted by cell."""
    bits = bits.view(np.uint64)
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    if len(bits):
        first = np.flatnonzero(np.r_[True, (half[1:] != half[:-1]) | (cell[1:] != cell[:-1])])
        sizes = np.diff(np.r_[first, len(bits)])
        room = np.repeat(first + sizes, sizes) - np.arange(len(bits))
        room[np.repeat(sizes, sizes) > NEAR_PLACES] = 0
        for gap in range(1, NEAR_PLACES):
            at = np.flatnonzero(room > gap)
            at = at[np.bitwise_count(bits[at] ^ bits[at + gap]) <= max_bits]
            a.append(bits[at])
            b.append(bits[at + gap])
        for start, size in zip(first[sizes > NEAR_PLACES], sizes[sizes > NEAR_PLACES]):
            for found in _walk(bits[start:start + size], max_bits):
                a.append(np.full(len(found) - 1, found[0], np.uint64))
                b.append(found[1:])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])


def _walk(bits: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Each fingerprint of a cell with those first found from it, itself in front.

    Walks from fingerprint to fingerprint and drops those found, so a dense
    group of near copies costs a link for each member and not for each pair.
    """
    left = bits
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                todo.extend(found)
                yield np.concatenate([[at], found]).astype(np.uint64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hex digits.  ``component_id`` is the smallest id
    among all documents that links reach, the row itself included.  Texts that
    are null or have no word share fingerprint zero and are linked like others.
    Rows without an id take part, but their id is never a component's unless it
    has no other.  Repeated rows are linked to each other.
    """
    rows = materialise(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = materialise(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "prints")
    grouped = connected_components(links(prints, max_bits))
    grouped = prints.join(grouped, prints.bits == grouped.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each group stays.

    Of rows that share a doc_id any one stays.  Documents without a doc_id stay
    only if their whole group has none.
    """
    groups = near_duplicates(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    kept = kept.distinct().withColumnRenamed("doc_id", "kept_id")
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    without_id = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return found.withColumn("_without_id", without_id).dropDuplicates(["doc_id", "_without_id"]).drop("_without_id")
