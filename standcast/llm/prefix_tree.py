"""The tree of beginnings that conversations share.

A node is a sequence of first turns, and its members are the conversations that
begin with it.  Conversations are sorted by their turns and cut into shards, and
each shard gets a ternary search tree of its own: siblings form a binary tree,
and inserting the middle conversation of every range first keeps it balanced.

Only the nodes on the way to a shard's first and last conversation can go on in
other shards.  There are few of them; they carry sums that can be added up once
what neighbouring shards both counted is taken off.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise

#: A shard ends after so many turns; a longer conversation is a shard of its own.
SHARD_TURNS = 200_000
#: A turn in a path: a hash of its role and text, and the text's length.
HASH_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = HASH_BYTES + LENGTH_BYTES

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256"]
#: One row for every node of a shard's tree.  Nodes that may go on elsewhere have a key.
SHARD_NODES = pa.schema(
    [(name, pa.int64()) for name in NODE[:-1]]
    + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
       ("shard", pa.int64()), ("ends", pa.string()), ("to_first", pa.bool_()), ("to_last", pa.bool_()),
       ("is_last", pa.bool_()), ("text_bytes", pa.int64()), ("path_bytes", pa.int64())])
SHARD_NODES_DDL = (", ".join(f"{name} long" for name in NODE[:-1])
                   + ", ends_sha256 string, key binary, parent_key binary, shard long, ends string, "
                     "to_first boolean, to_last boolean, is_last boolean, text_bytes long, path_bytes long")


class TernaryTree:
    """Sequences of numbers; node 0 is the empty one, and a node comes after its parent."""

    def __init__(self) -> None:
        self.code, self.parent, self.depth = array("q", [-1]), array("q", [-1]), array("q", [0])
        self._lower, self._higher, self._child = array("q", [0]), array("q", [0]), array("q", [0])

    def __len__(self) -> int:
        return len(self.code)

    def insert(self, codes: Iterable[int]) -> int:
        """Add a sequence and return its last node."""
        at = 0
        for code in codes:
            links, of = self._child, at
            while (node := links[of]) and self.code[node] != code:
                links, of = (self._lower if code < self.code[node] else self._higher), node
            if not node:
                node = links[of] = len(self.code)
                self.code.append(code)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                for empty in (self._lower, self._higher, self._child):
                    empty.append(0)
            at = node
        return at

    def way_to(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        way = [node]
        while way[-1]:
            way.append(self.parent[way[-1]])
        return way[::-1]


def middle_first(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of every range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: int, conv_ids: list[int], paths: list[bytes]) -> pa.RecordBatch:
    """The SHARD_NODES of conversations in ascending order of path and id."""
    starts = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    turns = [[paths[i][at:at + TURN_BYTES] for at in range(0, len(paths[i]), TURN_BYTES)] for i in starts]
    known = sorted({turn for path in turns for turn in path})
    codes = {turn: code for code, turn in enumerate(known)}
    tree, ends = TernaryTree(), {}
    for i in middle_first(len(starts)):
        last = tree.insert(map(codes.__getitem__, turns[i]))
        ends[last] = conv_ids[starts[i]:(*starts[1:], len(paths))[i]]

    size = len(tree)
    text = [0] + [int.from_bytes(known[code][HASH_BYTES:], "big") for code in tree.code[1:]]
    first = [ends[n][0] if n in ends else None for n in range(size)]
    members = [len(ends.get(n, ())) for n in range(size)]
    children, leaves, spoken, distinct = [0] * size, [0] * size, [0] * size, list(text)
    for n in range(size - 1, -1, -1):  # every node after all of its children
        leaves[n] = leaves[n] or 1
        spoken[n] += members[n] * text[n]
        if n:
            up = tree.parent[n]
            first[up] = first[n] if first[up] is None else min(first[up], first[n])
            members[up] += members[n]
            children[up] += 1
            leaves[up] += leaves[n]
            spoken[up] += spoken[n]
            distinct[up] += distinct[n]

    ways = [tree.way_to(tree.insert(map(codes.__getitem__, turns[i]))) for i in (0, -1)]
    keys, path_bytes = {}, {}
    for way in ways:
        digest, total = hashlib.sha256(), 0
        for n in way:
            if n:
                digest.update(known[tree.code[n]])
            total += text[n]
            keys[n], path_bytes[n] = digest.digest(), total
    to_first, to_last = map(set, ways)
    rows = []
    for n in range(size):
        up = tree.parent[n]
        ids = ",".join(map(str, ends.get(n, ())))
        shared = n in keys
        rows.append((first[n], tree.depth[n], first[up] if n else None, members[n], children[n], leaves[n],
                     spoken[n] - distinct[n], None if shared else hashlib.sha256(ids.encode()).hexdigest(),
                     keys.get(n), keys.get(up), shard, ids if shared else None, n in to_first, n in to_last,
                     n == ways[1][-1], text[n], path_bytes.get(n)))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SHARD_NODES)],
                                      schema=SHARD_NODES)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): the turns of every conversation, 20 bytes each, in their order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.concat(F.left(said, F.lit(2 * HASH_BYTES)),
                    F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role, turn.alias("hex")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["hex"], "")).alias("path"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the tree of ``turns`` (conv_id, turn, role, text), the empty beginning included.

    Turns go by number, null first, and turns of one number by role and then by a
    hash.  Null roles and texts count as empty, and rows without a conv_id belong
    to no conversation.  ``conversations`` (conv_id) may add some without turns.
    Without conversations there are no nodes.

    A node has the smallest conv_id of its members and of its parent's, its
    depth, the numbers of members, children and childless nodes below it, the
    bytes of text that the subtree saves when every node is stored once, and a
    hash of the conv_ids that end in it.  A task holds the 20 bytes of each turn
    of the longest conversation, but never its texts.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        paths = ids.join(paths, "conv_id", "full").withColumn("path", F.coalesce("path", F.lit(b"")))

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, conv_ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for conv_id, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                conv_ids.append(conv_id)
                held.append(path)
                size += 1 + len(path) // TURN_BYTES
                if size >= shard_turns:
                    yield shard_nodes(shard, conv_ids, held)
                    shard, conv_ids, held, size = shard + 1, [], [], 0
        if held:
            yield shard_nodes(shard, conv_ids, held)

    # The id splits conversations that are all alike over several shards.
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = materialise(ordered.mapInArrow(grow, SHARD_NODES_DDL), "shard-trees")
    shared = materialise(_merge_shared(nodes.where("key is not null")), "shared-nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    inner = nodes.where("key is null")
    below_shared = inner.where("parent_key is not null").select(*NODE, "parent_key").unionByName(
        shared.select(*NODE, "parent_key")).join(parents, "parent_key", "left")
    return inner.where("parent_key is null").select(*NODE).unionByName(
        below_shared.withColumn("parent_conv_id", F.col("_parent")).select(*NODE))


def _merge_shared(parts: DataFrame) -> DataFrame:
    """One row for each key of ``parts``, the nodes that may lie in several shards."""
    span = parts.groupBy("key").agg(F.min("shard").alias("from_shard"), F.max("shard").alias("to_shard"))
    placed = parts.join(span, "key")
    # An earlier shard has the first nodes on the way to this shard's first conversation,
    # and the last conversation's node is no leaf of its own if it goes on in a later one.
    before = (placed.where("to_first and from_shard < shard").groupBy("shard")
              .agg(F.max("depth").alias("seen_depth"), F.max("path_bytes").alias("seen_bytes")))
    after = placed.where("is_last and to_shard > shard").select("shard", F.lit(1).alias("goes_on"))
    counted = parts.join(before, "shard", "left").join(after, "shard", "left").selectExpr(
        "*", "if(to_first and depth < seen_depth, 1, 0) as twice_children",
        "if(to_last, coalesce(goes_on, 0), 0) as twice_leaves",
        "if(to_first and depth <= seen_depth, seen_bytes - path_bytes + text_bytes, 0) as twice_bytes")
    merged = counted.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent_key").alias("parent_key"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.col("twice_children")).alias("n_children"),
        F.sum(F.col("n_leaves") - F.col("twice_leaves")).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.col("twice_bytes")).alias("saved_tokens"))
    ends = parts.where("ends != ''").select("key", "shard", "ends")
    hashes = (ends.repartition("key").sortWithinPartitions("key", "shard")
              .mapInArrow(_hash_ends, "ended_key binary, ends_sha256 string"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return (merged.join(hashes, merged["key"] == hashes["ended_key"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))
            .withColumn("parent_conv_id", F.lit(None).cast("long")).select(*NODE, "key", "parent_key"))


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of all ``ends`` of a key, comma-joined; rows are sorted by key and shard."""
    schema = pa.schema([("ended_key", pa.binary()), ("ends_sha256", pa.string())])
    key, digest = None, None
    for batch in batches:
        done = []
        for of, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if of == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append({"ended_key": key, "ends_sha256": digest.hexdigest()})
                key, digest = of, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if key is not None:
        yield pa.RecordBatch.from_pylist([{"ended_key": key, "ends_sha256": digest.hexdigest()}], schema)
