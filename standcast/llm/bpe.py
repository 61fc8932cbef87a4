"""Byte-level BPE encoding and decoding from a public file of token ranks.

Text is split by the tokenizer's pattern.  A part that is a token itself is
found in one probe of a minimal perfect hash over the vocabulary.  Any other
part starts as a linked list of its bytes, and a heap hands out the neighbours
whose joined bytes have the lowest rank until none can be joined.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import IDS, WordEncoder
from .frames import read_table, small_batches, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How text is split before merging; it belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Vocabulary entries for each bucket of the perfect hash.
BUCKET = 2


class PerfectHash:
    """Maps each of n distinct keys to a place of its own from 0 to n - 1.

    Keys fall into small buckets, which are placed in order of size.  A bucket
    of several keys gets the first seed that sends all of them to free places;
    one of a single key notes a free place itself.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.buckets = max(1, self.size // BUCKET)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        for number, value in enumerate(hashes):
            members[value % self.buckets].append(number)
        self.seeds = [0] * self.buckets
        owner: list[int | None] = [None] * self.size
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        for bucket in (b for b in order if len(members[b]) > 1):
            own, seed = [hashes[i] for i in members[bucket]], 0
            while len({p for v in own if owner[p := self._place(v, seed)] is None}) < len(own):
                seed += 1
            self.seeds[bucket] = seed
            for number in members[bucket]:
                owner[self._place(hashes[number], seed)] = number
        free = (place for place, number in enumerate(owner[:]) if number is None)
        for bucket in (b for b in order if len(members[b]) == 1):
            place = next(free)
            self.seeds[bucket], owner[place] = -1 - place, members[bucket][0]
        self.numbers = owner
        self.keys = [keys[number] for number in owner]

    def _place(self, value: int, seed: int) -> int:
        if seed < 0:
            return -1 - seed
        mixed = (value ^ seed * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93
        return (mixed >> 32 & 0xFFFFFFFF) % self.size

    def find(self, key: bytes) -> int | None:
        """The key's number in the list it was built from; None for any other key."""
        value = xxhash.xxh3_64_intdigest(key)
        place = self._place(value, self.seeds[value % self.buckets])
        return self.numbers[place] if self.keys[place] == key else None


class BytePairs:
    """Encodes and decodes with the tokens and ranks of one file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        listed = list(self.ranks)
        self._whole = PerfectHash(listed)
        self._listed_ranks = [self.ranks[token] for token in listed]
        self._split = regex.compile(PATTERN).findall

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return [i for part in self._split(text) for i in self.encode_part(part)]

    def encode_part(self, part: str) -> list[int]:
        """The ids of one part of a text as the pattern splits it."""
        raw = part.encode("utf-8", "replace")
        number = self._whole.find(raw)
        return self.merge(raw) if number is None else [self._listed_ranks[number]]

    def merge(self, raw: bytes) -> list[int]:
        """Join neighbouring parts, lowest rank and then leftmost first, and return their ids."""
        rank_of, size = self.ranks.get, len(raw)
        after = list(range(1, size + 1))
        before = list(range(-1, size))
        heap = [(rank, at, at + 2) for at in range(size - 1)
                if (rank := rank_of(raw[at:at + 2])) is not None]
        heapify(heap)
        while heap:
            _, at, end = heappop(heap)
            middle = after[at]
            if middle >= size or middle < 0 or after[middle] != end:
                continue
            after[at], after[middle] = end, -1
            if end < size:
                before[end] = at
                joined = rank_of(raw[at:after[end]])
                if joined is not None:
                    heappush(heap, (joined, at, after[end]))
            left = before[at]
            if left >= 0:
                joined = rank_of(raw[left:end])
                if joined is not None:
                    heappush(heap, (joined, left, end))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[raw[at:after[at]]])
            at = after[at]
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(path: str) -> tuple[BytePairs, WordEncoder]:
    pairs = BytePairs(path)
    return pairs, WordEncoder(pairs.encode, pairs.encode_part, spaces=True)


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row; a null text has no ids.  ids are 32-bit little-endian."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _coder(ranks)
        for batch in small_batches(batches):
            ids = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column ``decoded``: the bytes the ids stand for."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = _coder(ranks)
        for batch in small_batches(batches):
            texts = [pairs.decode(np.frombuffer(ids or b"", IDS).tolist())
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())],
                names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, decoded binary")


def round_trip_of_documents(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes decoded from them."""
    ranks = ranks or tokenizer_file(RANKS)
    coded = decode_ids(encode_texts(read_table(spark, tables, "documents"), ranks), ranks)
    return coded.select("doc_id",
                        (F.octet_length("ids") / IDS.itemsize).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
