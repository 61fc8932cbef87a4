"""Text, page and vector operators against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest

from standcast.llm import (bpe, encoding, language, main_text, neighbours, packing, quality, rules,
                           simhash, token_files, warc)

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing near old river".split()
DOCS = "doc_id long, text string"


def text(seed: int, n: int = 80) -> str:
    """Made-up text of ``n`` words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Made-up documents with nulls, blanks, repeated rows and a very long text."""
    return [(1, text(1)), (2, None), (3, ""), (4, " \t\n "), (None, text(5)), (6, text(1)), (6, text(1)),
            (7, "word"), (8, text(8, 30_000)), (9, "x" * 200_000), (10, "a  b\n\nc\td é 日本 "),
            (11, "1234 %% it's"), (12, text(1) + " end")]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def key(value):
    return -1 if value is None else value


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(300)]
    for seed in prints[:40]:  # chains of neighbours, some 3 bits apart and some 4
        for step in range(4):
            for _ in range(rng.choice([1, 2, 3, 4])):
                seed ^= 1 << rng.randrange(64)
            prints.append(seed)
    dense = rng.getrandbits(64)
    prints += [dense ^ 1 << a ^ 1 << b for a in range(16) for b in range(a)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    frame = spark.createDataFrame([(p,) for p in signed], "bits long")
    found = {r.node: r.root for r in simhash.connected_components(simhash.links(frame)).collect()}
    values = np.array(signed, np.int64).view(np.uint64)
    root = {}
    for start in signed:
        todo = [start] if start not in root else []
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = start
                near = np.bitwise_count(values ^ np.int64(at).view(np.uint64)) <= 3
                todo += [signed[i] for i in np.flatnonzero(near)]
    assert {p: found.get(p, p) for p in signed} == root


def test_near_duplicates_of_odd_rows(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(odd_rows())
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].fingerprint == "0" * 16 and by_id[4].component_id == 2
    assert by_id[6].component_id == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 7} and kept.columns == docs.columns


def test_rule_counts_and_learnt_rule(spark, docs):
    found = {key(r.doc_id): r for r in rules.text_counts(docs).collect()}
    assert found[2].n_words == found[3].n_words == found[4].n_words == 0
    small = spark.createDataFrame([(1, "a b c x a b c\n\nq\nq\n q # |"), (2, "a a a a")], DOCS)
    one, two = sorted(rules.text_counts(small).collect(), key=lambda r: r.doc_id)
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (12, 12, 2, 1, 6)
    assert two.n_repeat_words == 4
    rows = [(i, text(i) + (" #" * 60 if i % 4 == 0 else "")) for i in range(400)]
    counts = rules.text_counts(spark.createDataFrame(rows, DOCS)).selectExpr("*", "doc_id % 4 = 0 as bad")
    learnt = rules.learn_rules(counts)
    assert learnt and counts.where(~rules.verdict(learnt)).where("not bad").count() == 0
    assert counts.where(rules.verdict(learnt)).where("bad").count() == 0
    assert rules.learn_rules(counts.limit(0)) == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_library(name):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer(name))
    library.encode_special_tokens = True
    encoder = encoding.library_encoder(tokenizer(name))
    for _, content in odd_rows() + [(0, t) for t in (" a", "a ", "\na", "a \nb", "ΣΑΣ", "a\x1cb", "<|endoftext|>")]:
        want = library.encode(content or "", add_special_tokens=False).ids
        assert encoder.encode(content) == np.array(want, "<u4").tobytes()


def test_token_files_round_trip(spark, docs, scratch_dir):
    path = tokenizer(token_files.TOKENIZER)
    files = token_files.write_token_files(docs, f"{scratch_dir}/tokens", path)
    rows = token_files.read_token_files(files, scratch_dir).orderBy("start").collect()
    encoder, at = encoding.library_encoder(path), 0
    for row, (doc_id, content) in zip(rows, sorted(odd_rows(), key=lambda r: (key(r[0]), r[1] or ""))):
        assert (row.doc_id, row.start) == (doc_id, at)
        assert bytes(row.ids) == encoder.encode(content) + b"\2\0\0\0"
        at += len(row.ids) // 4
    some = [token_files.read_documents(r.file, scratch_dir, {7}) for r in files.collect()]
    assert [ids.tolist()[-1] for part in some for ids in part.values()] == [2]


def test_language_of_unseen_text(spark):
    german = "der die und nicht schön über welche straße während kein".split()
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(german if i % 2 else WORDS, k=30)), "de" if i % 2 else "en")
            for i in range(200)]
    frame = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.fit_languages(frame.where("doc_id < 150"), tokenizer(language.VOCABULARY))
    names, scores = language.Classifier(model).classify([r[1] for r in rows[150:]] + [None, "12 !", "x" * 10_000])
    assert names[:50] == [r[2] for r in rows[150:]] and names[50:52] == ["und", "und"]
    assert ((0 <= scores) & (scores <= 1)).all()
    assert language.Classifier(language.fit_languages(frame.limit(0), tokenizer(language.VOCABULARY))).classify(
        ["any words"]) == (["und"], [0])


def test_forward_pass_sums_all_segmentations():
    """The word is made of the vocabulary's longest pieces and has well over 40 bytes."""
    vocabulary = language.Vocabulary(tokenizer(language.VOCABULARY))
    with open(tokenizer(language.VOCABULARY), "rb") as lines:
        assert len(set(vocabulary.pieces)) >= sum(1 for line in lines if line.strip()) - 1
    probability = np.random.default_rng(1).random((len(vocabulary), 2))
    model = language.LanguageModel(["a", "b"], vocabulary, probability / probability.sum(axis=0))
    number = {p: i for i, p in enumerate(vocabulary.pieces)}
    words = ["quick", "действительно" * 3 + "возможность", "x" * 3000, "ありがとうございます", "a"]
    words = sorted((w.encode() for w in words), key=len)
    steps: list = []
    found = language.log_probabilities(words, model, steps)
    assert max(length for _, length, *_ in steps) > 20
    for word, got in zip(words, found):
        for lang in range(2):
            total = [Fraction(1)]
            for end in range(1, len(word) + 2):
                pieces = ((b" " + word)[start:end] for start in range(max(0, end - 40), end))
                total.append(sum(total[end - len(p)] * Fraction(model.probability[number[p], lang])
                                 for p in pieces if p in number).limit_denominator(10 ** 400) if len(word) < 200
                             else Fraction(0))
            if len(word) < 200:
                want = math.log(total[-1].numerator) - math.log(total[-1].denominator)
                assert got[lang] == pytest.approx(want)
    assert np.isfinite(found).all()
    counts = language._expected_counts(words, np.ones((len(words), 2)), model)
    spelled = sum(np.array([len(p) for p in vocabulary.pieces]) @ counts)
    assert spelled == pytest.approx(2 * sum(len(w) + 1 for w in words))


def test_language_of_few_words_beside_a_large_one(spark):
    """The words are made up: 160,000 different ones in one language, three in the other."""
    letters = str.maketrans("0123456789", "abcdefghij")
    many = " ".join(str(i).translate(letters) for i in range(160_000))
    frame = spark.createDataFrame([(1, many, "aa"), (2, "zyx wvu tsr", "zz")], DOCS + ", lang string")
    model = language.fit_languages(frame, tokenizer(language.VOCABULARY))
    assert model.languages == ["aa", "zz"]
    assert language.Classifier(model).classify(["wvu zyx", "abc jih"])[0] == ["zz", "aa"]


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p>one\n two<br>three<p>four<script>var a='</p>';</script><div class='comments'>no</div>"
            "</article><footer>f</footer>")
    plain = [f"<div>shared words on every page of this host</div><p>page{i} {text(i, 12)}</p>" for i in range(3)]
    rows = [(1, "http://a/1", page), (2, None, None), (3, "http://a/2", "")] + [
        (10 + i, f"http://b/{i}", html) for i, html in enumerate(plain)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\none two three\nfour" and found[2] == found[3] == ""
    assert all(found[10 + i] == f"page{i} {text(i, 12)}" for i in range(3))


def test_main_text_keeps_copies_and_shared_phrases(spark):
    """The pages are made up: two copies, one phrase in two articles, one long notice."""
    phrase, notice = "a phrase of seven words in both", text(90, 30)
    articles = [f"{text(i, 15)} {phrase} {text(50 + i, 15)}" for i in range(2)] + [text(7, 40)] * 2
    rows = [(i, f"http://c/{i}", f"<p>{article}</p>") for i, article in enumerate(articles)]
    rows += [(10 + i, f"http://d/{i}", f"<p>{text(20 + i, 9)} {notice}</p>") for i in range(2)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == articles
    assert [found[10 + i] for i in range(2)] == [text(20 + i, 9) for i in range(2)]


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)))]
    rows += [(2000 + i, rows[0][1]) for i in range(400)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = neighbours.usable_vectors(frame, "vec_id", "embedding").where("vec_id % 50 = 0")
    found = neighbours.nearest_vectors(frame, queries, shard_vectors=500).toPandas()
    units = neighbours.unit_rows(np.array([r[1] for r in rows[:1900]]))
    ids = np.array([r[0] for r in rows[:1900]])
    hits = 0
    for query, group in found.groupby("query_id"):
        order = np.lexsort((ids, -np.round(units @ units[list(ids).index(query)], 12)))
        want = [i for i in ids[order] if i != query][:5]
        hits += len(set(want) & set(group["vec_id"]))
        assert group.sort_values("rank")["rank"].tolist() == [1, 2, 3, 4, 5]
    assert hits >= 0.95 * len(found)
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == [2000, 2001, 2002, 2003, 2004]


def test_quality_learns_without_bad_examples():
    good = np.array([quality.text_features(text(i, 100)) for i in range(300)])
    bad = np.array([quality.text_features(text(i, 100).replace(" ", "%% ")) for i in range(100)])
    model = quality.fit_positive_unlabelled(good[:150], np.r_[good[150:], bad[:50]], 0.75)
    assert (model.score(good) >= 0.7).mean() > 0.95 and (model.score(bad) < 0.7).mean() > 0.95
    assert 0 <= model.score(np.array([quality.text_features(None)]))[0] <= 1


def test_packing_is_gapless_and_tight(spark, docs):
    packed = packing.pack_documents(docs, tokenizer(packing.TOKENIZER), size=512).toPandas()
    packed = packed.sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (packed["offset"] == before).all() and (packed["offset"] + packed["length"]).max() <= 512
    rng = random.Random(2)
    histogram = {n: rng.randrange(1, 40) for n in range(1, 4097, 7)}
    plan = packing.PackingPlan(histogram)
    assert plan.sequences <= 1.05 * sum(n * c for n, c in histogram.items()) / 4096
    assert packing.PackingPlan({}).sequences == 0


def test_byte_pairs_equal_tiktoken(spark, docs):
    import tiktoken
    path = tokenizer(bpe.RANKS)
    pairs = bpe.BytePairs(path)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs.where("doc_id != 9"), path), path).collect()
    want = sorted((key(i), np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                  for i, t in odd_rows() if i is not None and i != 9)
    assert sorted((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in rows) == want


def test_archives_round_trip(spark, scratch_dir):
    long_page = "".join(f"<p>{i}" for i in range(20_000))
    rows = [(3, "http://a/ b", "x" * 150), (1, None, "x" * 150), (2, "http://a", "x" * 150), (4, "u", None),
            (5, "u", "short"), (6, "u", "short"), (7, "u", long_page), (7, "u", long_page), (8, "u", long_page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages, f"{scratch_dir}/warc", segment_bytes=1000)
    found = warc.reassemble(files, scratch_dir).collect()
    got = sorted((int(r.origin.split(":")[2]), r.kind, r.refers_to and int(r.refers_to.split(":")[2]), r.digest)
                 for r in found)
    digest = [hashlib.sha256((h or "").encode()).hexdigest() for _, _, h in rows]
    assert got == sorted([(3, "revisit", 1, digest[0]), (1, "response", None, digest[0]),
                          (2, "revisit", 1, digest[0]), (4, "response", None, digest[3]),
                          (5, "response", None, digest[4]), (6, "response", None, digest[4]),
                          (7, "response", None, digest[6]), (7, "response", None, digest[6]),
                          (8, "revisit", 7, digest[6])], key=lambda r: (r[0], r[1]))
