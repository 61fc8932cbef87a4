"""The prefix tree against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from standcast.llm.prefix_tree import middle_first, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def made_up_turns() -> list[tuple]:
    """Made-up chat turns: shared beginnings, copies, a long chat, nulls and repeated rows."""
    rng = random.Random(5)
    rows = []
    for conv in range(400):
        for turn in range(rng.choice([1, 2, 2, 3, 5])):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], "é" * rng.randrange(4), "x"))
    for conv in range(1000, 1150):  # all alike
        rows += [(conv, 0, "user", "hello", "x"), (conv, 1, "assistant", "hi", "x")]
    for conv in range(2000, 2004):  # alike for most of their length
        rows += [(conv, turn, "user", "go on", "x") for turn in range(120 + conv % 2)]
    return rows + rows[:3] + [(3000, None, None, None, "x"), (3000, 1, "user", "", "x"), (None, 0, "user", "a", "x")]


def plain_tree(turns: list[tuple], without_turns: list[int]) -> set[tuple]:
    chats: dict[int, list] = {conv: [] for conv in without_turns}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            chats.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv, said in chats.items():
        path = tuple(t[1:] for t in sorted(said))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children = dict.fromkeys(members, 0)
    leaves, saved = dict(children), dict(children)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    paths = {conv: tuple(t[1:] for t in sorted(said)) for conv, said in chats.items()}
    found = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == path)
        found.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                   children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_turns", [1, 7, 300, 200_000])
def test_tree_equals_all_beginnings(spark, shard_turns):
    turns = made_up_turns()
    frame = spark.createDataFrame(turns, TURNS)
    more = spark.createDataFrame([(7,), (5000,), (5001,), (5001,), (None,)], "conv_id long")
    found = [tuple(r) for r in prefix_tree(frame, more, shard_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(turns, [5000, 5001])


def test_tree_of_no_or_turnless_conversations(spark):
    frame = spark.createDataFrame([], TURNS)
    assert prefix_tree(frame).count() == 0
    one = prefix_tree(frame, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in one] == [(4, 0, None, 1, 0, 1, 0)]
    assert sorted(middle_first(9)) == list(range(9)) and next(middle_first(9)) == 4
