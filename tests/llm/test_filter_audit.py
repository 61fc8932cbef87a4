"""The filter audit against running every order of filters document by document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from standcast.llm.filter_audit import audit_filters

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing near old river".split()


def made_up_documents() -> list[tuple]:
    """Made-up texts that fail every mix of filters, with nulls, copies and repeated rows."""
    rng = random.Random(4)
    rows = []
    for i in range(300):
        words = [w + str(rng.randrange(99)) for w in rng.choices(WORDS, k=rng.choice([3, 199, 200, 260]))]
        if rng.random() < 0.3:
            words = words[:20] * (len(words) // 20 or 1)
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        if rng.random() < 0.3:
            words[0] = "#"
        rows.append((i, rng.choice(" \t\n").join(words), rng.choice(["en", "de", "", None])))
    rows += [(i + 1000, rows[rng.randrange(9)][1], "de") for i in range(60)]
    return rows + [rows[5], (2000, None, None), (2001, "", "en"), (None, rows[0][1], "en"),
                   (2002, "\x1c é 日本 ", "x"), (2003, "a " * 100_000, "en")]


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    smallest: dict[str, int] = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    parts: dict[str, list] = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and smallest[text] < doc_id}
        parts.setdefault(lang or "", []).append(({k for k in fails if fails[k]}, *labels.get(doc_id, (0, 0))))
    rows = set()
    for part, found in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = found
            for step, name in enumerate(order, 1):
                out = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                shapley[name] += len(out)
                steps.append((name, part, order, step, len(left), len(out),
                              sum(name in x[0] for x in found) - len(out),
                              sum(x[0] == {name} for x in found),
                              sum(x[1] == 1 for x in out), sum(x[2] == 1 for x in out)))
        rows |= {(*row[1:], shapley[row[0]]) for row in steps}
    return rows


def test_audit_equals_running_all_orders(spark):
    docs = made_up_documents()
    labels = {i: (i % 3 % 2, int(i % 5 == 0)) for i in range(0, 1100, 2)}
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, part int")
    marks = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()] + [(None, 1, 1, "x"), (1, None, None, "x")],
                                  "doc_id long, quality int, toxic int, part string")
    found = [tuple(r) for r in audit_filters(frame, marks).collect()]
    assert len(found) == len(set(found)) == 600 * len({d[2] or "" for d in docs})
    assert set(found) == plain_audit(docs, labels)
    assert audit_filters(frame.limit(0), marks).count() == 0
