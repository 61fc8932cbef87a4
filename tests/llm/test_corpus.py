"""The pipeline's stages, and operators against brute-force versions on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import xxhash

import corpus_pipeline
from standcast.llm import language, neighbours, packing, quality, rules, simhash

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing near old river".split()
DOCS = "doc_id long, text string"


def odd_texts() -> list[str | None]:
    """Made-up texts with repeated lines and words, odd white space and symbols."""
    rng = random.Random(9)
    texts = [None, "", " \t\n ", "One", "Two words", "\x0bA\x0cb\x1cc\n\nA\r\n A", "é É 日本 | É", "a " * 30_000]
    return texts + [rng.choice(" \n\t").join(rng.choice(WORDS[:6]) + rng.choice(["", "#", "."])
                                             for _ in range(rng.randrange(60))) for _ in range(60)]


def plain_fingerprint(text: str | None) -> str:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_equal_plain_version(spark):
    texts = odd_texts()
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_text_counts_equal_plain_version(spark):
    texts = odd_texts()
    found = rules.text_counts(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {
        i: plain_counts(t) for i, t in enumerate(texts)}


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{sf001}/labels.parquet").to_pylist()}
    found = quality.quality_of_documents(spark, sf001).where("held_out").collect()
    marked = [(r.predicted, labels[r.doc_id]) for r in found if labels.get(r.doc_id) is not None]
    assert len(marked) > 50 and sum(a == b for a, b in marked) >= 0.93 * len(marked)


def test_language_of_held_out_documents(spark, sf001):
    langs = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{sf001}/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    found = language.language_of_documents(spark, sf001).where("held_out and lang_pred != 'und'").collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in found) >= 0.98 * len(found) > 0


def test_repeated_query_vectors_give_different_neighbours(spark):
    rows = [(i, [float(i % 7), 1.0, float(i)]) for i in range(60)]
    frame = spark.createDataFrame(rows + rows[:3] + rows[50:51] + [(7, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    queries = neighbours.usable_vectors(frame, "vec_id", "embedding").where("vec_id % 50 = 0")
    found = neighbours.nearest_vectors(frame, queries).collect()
    for query in (0, 50):
        ids = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert len(ids) == len(set(ids)) == 5


def test_one_row_of_each_document_stays(spark):
    text = " ".join(WORDS * 3)
    rows = [(5, text, 1), (5, text, 1), (6, text, 2), (7, "something else entirely", 3), (None, "x y z q", 4), (None, "no id either", 5)]
    kept = simhash.keep_one_of_each(spark, spark.createDataFrame(rows, DOCS + ", more int"), "").collect()
    assert sorted((r.doc_id or 0, r.more) for r in kept) == [(0, 4), (0, 5), (5, 1), (7, 3)]


def test_pipeline_keeps_good_documents_and_packs_them_whole(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, sf001).toPandas()
    assert 100 < packed.doc_id.nunique() < docs.count()
    whole = packed.groupby("doc_id").agg({"start": "max", "length": "sum", "piece": "count"})
    assert (whole["length"] > whole["start"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS


def test_stages_without_documents_or_labels(spark, sf001, scratch_dir):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    docs.limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    labels.limit(0).write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
    assert quality.quality_of_documents(spark, scratch_dir).count() == 0
    assert language.language_of_documents(spark, scratch_dir).count() == 0
    few = docs.limit(20)
    assert quality.keep_good_quality(spark, few, scratch_dir).count() == 20
