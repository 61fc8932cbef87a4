"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum, over every way to cut the word
into pieces, of the product of their probabilities; a forward pass along the
word computes that sum.  A text's language is the one that makes its words
likeliest.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise
from .frames import read_table, small_batches, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
#: Pieces of up to 8 bytes fit one 64-bit key.  Longer ones are found by their last 8 bytes.
KEY_BYTES = 8
#: The forward pass takes words together whose bytes, each as long as the longest, are this many.
BYTES_AT_ONCE = 400_000
#: Pieces are looked up for so many ends of all words at a time.
ENDS_AT_ONCE = 20_000
#: After so many bytes of a word its probability is scaled back to 1; values are kept below a limit.
SCALED_AFTER, HIGHEST = 8, 1e250
#: The model learns from about so many documents of each language.
SAMPLE_DOCS = 800
#: A document's hash is one of so many draws, which is exact for any number of documents.
DRAWS = 1 << 53
TRAINING_ROUNDS = 3
TRAINED_AT_ONCE = 5_000
#: Expected counts are added up as multiples of one over this, so that their order doesn't matter.
COUNT_STEPS = 2 ** 20
#: Words remembered by a worker; when full, it starts anew.
REMEMBERED_WORDS = 200_000
#: Documents whose language is less certain than this are rejected by the filter.
MIN_SCORE = 0.5

#: ASCII characters that are no letters, apart from white space.
NO_LETTERS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


class Vocabulary:
    """All pieces of a tokenizer's file and all single bytes, by number."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
        pieces |= {bytes([b]) for b in range(1, 256)}
        pieces = sorted((p for p in pieces if p[0]), key=lambda p: (len(p) > KEY_BYTES, p.rjust(KEY_BYTES, b"\0")))
        short = [int.from_bytes(p, "big") for p in pieces if len(p) <= KEY_BYTES]
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        self.keys = np.array(short, np.uint64)
        #: Longer pieces and their numbers by their last bytes.
        self.by_end: dict[int, list[tuple[bytes, int]]] = {}
        for number, piece in enumerate(pieces[len(short):], len(short)):
            self.by_end.setdefault(int.from_bytes(piece[-KEY_BYTES:], "big"), []).append((piece, number))
        self.ends = np.array(sorted(self.by_end), np.uint64)

    def __len__(self) -> int:
        return len(self.pieces)


@dataclass
class LanguageModel:
    """For each piece of a vocabulary and each language, a probability."""

    languages: list[str]
    vocabulary: Vocabulary
    probability: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text without ASCII digits and symbols; none if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return []
    return text.lower().encode("utf-8", "ignore").translate(None, NO_LETTERS + b"\0").split()


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted ``keys``, and where."""
    at = np.searchsorted(keys, wanted)
    known = keys[np.minimum(at, len(keys) - 1)] == wanted if len(keys) else np.zeros(len(wanted), bool)
    return known, at


def _pieces(words: list[bytes], vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, list[tuple]]]:
    """For each end: (end, rows of words that reach it, [(length, rows with such a piece, piece numbers)])."""
    longest = max(map(len, words)) + 1
    spaced = [b" " + w for w in words]
    before = b"\0" * (KEY_BYTES * len(words))
    letters = np.frombuffer(b"".join([w.ljust(longest, b"\0") for w in spaced]), np.uint8)
    letters = np.concatenate([np.frombuffer(before, np.uint8).reshape(KEY_BYTES, len(words)),
                              letters.reshape(len(words), longest).T]).astype(np.uint64)
    block = max(1, ENDS_AT_ONCE // len(words))
    for first in range(1, longest + 1, block):
        ends = np.arange(first, min(first + block, longest + 1))
        reached = letters[ends + KEY_BYTES - 1] > 0
        key, found = np.zeros(reached.shape, np.uint64), []
        for length in range(1, KEY_BYTES + 1):
            key |= letters[ends + KEY_BYTES - length] << np.uint64(8 * (length - 1))
            known, at = _find(vocabulary.keys, key)
            known &= reached & (ends >= length)[:, None]
            end, row = np.nonzero(known)
            found.append((length, np.searchsorted(end, np.arange(len(ends) + 1)).tolist(), row, at[known]))
        longer: dict[int, dict[int, list[tuple[int, int]]]] = {}
        near = _find(vocabulary.ends, key)[0] & reached & (ends > KEY_BYTES)[:, None]
        for i, row in np.argwhere(near).tolist():
            for piece, number in vocabulary.by_end[int(key[i, row])]:
                if spaced[row].endswith(piece, 0, first + i):
                    longer.setdefault(i, {}).setdefault(len(piece), []).append((row, number))
        for i, end in enumerate(ends.tolist()):
            pieces = [(length, row[cuts[i]:cuts[i + 1]], at[cuts[i]:cuts[i + 1]])
                      for length, cuts, row, at in found if cuts[i] < cuts[i + 1]]
            pieces += [(length, *np.array(pairs).T) for length, pairs in longer.get(i, {}).items()]
            yield end, np.flatnonzero(reached[i]), pieces


def _alike(words: list[bytes]) -> Iterator[slice]:
    """Slices of ``words``, which are sorted by length, that the forward pass can take together."""
    start = 0
    for i, word in enumerate(words):
        if i > start and (i + 1 - start) * (len(word) + 1) > BYTES_AT_ONCE:
            yield slice(start, i)
            start = i
    if words:
        yield slice(start, len(words))


def log_probabilities(words: list[bytes], model: LanguageModel, steps: list | None = None) -> np.ndarray:
    """The log-probability of each word in each language, over all segmentations.

    Only the values of the last bytes are kept, as many as a piece can have, and
    scaled on the way, so words may have any length.  ``steps`` receives every
    (end, length, rows, piece numbers, share): how likely a word that has a cut
    at ``end`` has this piece before it.
    """
    ends = np.array([len(w) + 1 for w in words])
    kept = min(model.vocabulary.longest, int(ends.max())) + 1
    forward = np.zeros((kept, len(words), len(model.languages)))
    forward[0] = 1
    scale, total = np.zeros(forward.shape[1:]), np.zeros(forward.shape[1:])
    for end, rows, found in _pieces(words, model.vocabulary):
        now = forward[end % kept]
        now[:] = 0
        parts = [forward[(end - length) % kept, having] * model.probability[piece]
                 for length, having, piece in found]
        for (_, having, _), part in zip(found, parts):
            now[having] += part
        if steps is not None:
            steps += [(end, length, having, piece, part / now[having])
                      for (length, having, piece), part in zip(found, parts)]
        last = rows[ends[rows] == end]
        total[last] = np.log(now[last]) + scale[last]
        if end % SCALED_AFTER == 0 and end < ends.max():
            reached = now[rows]
            scale[rows] += np.log(reached)
            forward[:, rows] = np.minimum(forward[:, rows] / reached, HIGHEST)
    return total


def _expected_counts(words: list[bytes], weight: np.ndarray, model: LanguageModel) -> np.ndarray:
    """How often each piece is used in each language, in expectation over all segmentations."""
    steps: list[tuple] = []
    log_probabilities(words, model, steps)
    cut = np.zeros((max(map(len, words)) + 2, len(words), len(model.languages)))
    cut[[len(w) + 1 for w in words], np.arange(len(words))] = weight
    counts = np.zeros_like(model.probability)
    for end, length, rows, piece, share in reversed(steps):
        used = cut[end, rows] * share
        cut[end - length, rows] += used
        for i in range(counts.shape[1]):
            counts[:, i] += np.bincount(piece, used[:, i], len(counts))
    return counts


def fit_languages(labelled: DataFrame, vocabulary: str, lang_col: str = "lang",
                  text_col: str = "text", id_col: str = "doc_id",
                  sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn the piece probabilities of each language from labelled documents.

    About ``sample_docs`` documents of each language are drawn by a hash of
    their id.  Expectation-maximisation fits the probabilities to all their
    words: executors sum the expected counts, and only those of whole pieces
    reach the driver.  Rows whose language or text is null teach nothing, and
    without any other the model knows no language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).cast("string").alias("text"),
                           F.xxhash64(id_col).alias("draw")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    known = Vocabulary(vocabulary)
    if not sizes:
        return LanguageModel([], known, np.zeros((len(known), 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(DRAWS, math.ceil(DRAWS * sample_docs / n)))])
    drawn = rows.where(F.pmod("draw", F.lit(DRAWS)) < share[F.col("lang")])

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.setdefault(lang, Counter()).update(words_of(text))
            found = [(lang, w, n) for lang, words in counts.items() for w, n in words.items()]
            yield pa.RecordBatch.from_pydict(
                {"lang": [x[0] for x in found], "word": [x[1] for x in found],
                 "n": [x[2] for x in found]},
                pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]))

    counted = (drawn.select("lang", "text").mapInArrow(count_words, "lang string, word binary, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    words = materialise(
        counted.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism, "word")
        .sortWithinPartitions(F.length("word"), "word"), "language-words")
    languages = sorted(r[0] for r in words.select(F.explode(F.map_keys("n"))).distinct().collect())
    model = LanguageModel(languages, known, np.full((len(known), len(languages)), 1 / len(known)))
    if not languages:
        return model
    weighted = words.select("word", F.array(*[F.coalesce(F.col("n")[lang], F.lit(0))
                                              for lang in languages]).alias("weights"))
    for _ in range(TRAINING_ROUNDS):
        counts = np.full_like(model.probability, 0.1)
        used = (weighted.mapInArrow(_count_pieces(model), "piece long, lang long, n long")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        counts[used["piece"], used["lang"]] += used["n"] / COUNT_STEPS
        model = LanguageModel(languages, known, counts / counts.sum(axis=0))
    return model


def _count_pieces(model: LanguageModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of (word, weights) to the expected counts (piece, lang, n)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(model.probability)
        for batch in small_batches(batches, TRAINED_AT_ONCE):
            words, weights = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=float)
            for some in _alike(words):
                counts += _expected_counts(words[some], weights[some], model)
        steps = np.rint(counts * COUNT_STEPS).astype(np.int64)
        piece, lang = np.nonzero(steps)
        yield pa.RecordBatch.from_pydict({"piece": piece, "lang": lang, "n": steps[piece, lang]})

    return count


class Classifier:
    """Scores texts and remembers the words it has seen."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.known: dict[bytes, int] = {}
        self.scores: list[np.ndarray] = []

    def _learn(self, words: set[bytes]) -> None:
        new = sorted(words.difference(self.known), key=len)
        for some in _alike(new):
            part = new[some]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.scores.append(log_probabilities(part, self.model))
        if len(self.scores) > 1:
            self.scores = [np.concatenate(self.scores)]

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability.

        Languages are equally likely beforehand.  A text that is null or has no
        letter is ``und`` with score 0; ties go to the first language by name.
        """
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        split = [words_of(t) for t in texts]
        full = [i for i, words in enumerate(split) if words]
        if not full or not self.model.languages:
            return names, scores
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.scores = {}, []
        self._learn(set().union(*split))
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        starts = np.cumsum([0] + [len(split[i]) for i in full])[:-1]
        total = np.add.reduceat(self.scores[0][rows], starts, axis=0)
        best = total.argmax(axis=1)
        scores[full] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        for i, lang in zip(full, best):
            names[i] = self.model.languages[lang]
        return names, scores


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> F.Column:
    """A column (lang, score) for the texts of ``docs``."""
    classifier = Classifier(model)

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            found = [classifier.classify(texts.iloc[i:i + 512].tolist())
                     for i in range(0, len(texts), 512)]
            yield pd.DataFrame({"lang": [x for names, _ in found for x in names],
                                "score": np.concatenate([s for _, s in found] or [np.zeros(0)])})

    return predict(docs[text_col].cast("string"))


def is_held_out(id_col: str = "doc_id") -> F.Column:
    """True for the third of all documents that language models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def language_of_documents(spark: SparkSession, tables: str,
                          vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(is_held_out(), F.lit(False))
    model = fit_languages(docs.where(~held_out), vocabulary or tokenizer_file(VOCABULARY))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        predict_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents whose language can be told; texts without letters or too mixed go.

    If no document has a language to learn from, all stay.
    """
    model = fit_languages(docs.where(~F.coalesce(is_held_out(), F.lit(False))),
                          tokenizer_file(VOCABULARY))
    if not model.languages:
        return docs
    found = predict_language(docs, model)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= MIN_SCORE))
