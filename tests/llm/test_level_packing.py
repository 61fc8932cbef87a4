"""Window packing: nothing lost, nothing padded, few documents cut."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from standcast.llm import level_packing
from standcast.llm.encoding import library_encoder

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing near old river".split()


def lengths(kind: str) -> list[int]:
    """Made-up document lengths, in tokens."""
    rng = random.Random(6)
    return {"mixed": [int(rng.lognormvariate(5.5, 1.2)) + 1 for _ in range(8000)],
            "same": [600] * 5000, "tiny": [1] * 3000, "full": [1024, 2048, 5000], "one": [777],
            "few": [600, 600, 600], "none": []}[kind]


@pytest.mark.parametrize("kind", ["mixed", "same", "tiny", "full", "one", "few", "none"])
def test_windows_are_gapless_and_never_padded(kind):
    windows, sizes = level_packing.OpenWindows(reserve=1 << 15), lengths(kind)
    filled, whole, to_come = {}, 0, sum(sizes)
    for length in sizes:
        to_come -= length
        pieces = list(windows.place(length, to_come))
        assert sum(piece for *_, piece in pieces) == length
        whole += len(pieces) == -(-length // 1024)
        for window, offset, piece in pieces:
            assert piece > 0 and offset == filled.get(window, 0)
            filled[window] = offset + piece
    assert all(n == 1024 or n & (n - 1) == 0 for n in filled.values())
    assert len(filled) <= sum(sizes) / 1024 + 12
    if kind == "mixed":
        assert whole > 0.97 * len(sizes)


def test_packed_pieces_hold_every_id(spark):
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.choice([1, 90, 700, 2500])))) for i in range(200)]
    docs += [docs[3], (None, "no id"), (900, None), (901, ""), (902, " \n\t "), (903, "x y " * 50_000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], level_packing.TOKENIZER)
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, length int")
    found = level_packing.pack_windows(frame.repartition(3), path).toPandas()
    encoder = library_encoder(path)
    want = sorted((i or -1, encoder.encode(t) + bytes(4)) for i, t in docs if i != 3)
    got = [(int(i) if i == i else -1, b"".join(rows.sort_values("start")["ids"]))
           for i, rows in found[found.doc_id != 3].groupby("doc_id", dropna=False)]
    assert sorted((i or -1, ids) for i, ids in got) == want
    assert found[found.doc_id == 3].length.sum() == 2 * len(encoder.encode(docs[3][1]) + bytes(4)) // 4
    assert (found["doc_tokens"] >= found["start"] + found["length"]).all()
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ordered["offset"] == ends - ordered["length"]).all()
    full = found.groupby("sequence_id")["length"].sum().to_numpy()
    assert ((full & (full - 1)) == 0).all() and full.max() == 1024
    assert len(full) <= np.ceil(found["length"].sum() / 1024) + 3 * 10
    assert level_packing.pack_windows(frame.limit(0), path).count() == 0
