"""Text quality from trusted good documents and unlabelled web text.

The classifier never sees a bad example.  It minimises the non-negative
unbiased risk: the loss on the trusted positives, weighted by the class prior,
plus the loss of calling unlabelled text negative, less the share of that loss
which the positives hidden in it explain.  That difference estimates a loss, so
it is kept from turning negative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read_table

#: Bounds of the training data: trusted positives and unlabelled documents.
SAMPLE_POSITIVES = 4000
SAMPLE_UNLABELLED = 8000
#: A document's hash is one of so many draws, which is exact for any number of documents.
DRAWS = 1 << 53
GOOD_FROM = 0.7
#: Each feature is cut at these quantiles of the unlabelled text.
CUTS = np.r_[0.02, 0.05, np.linspace(0.1, 0.9, 9), 0.93, 0.95, 0.97, 0.98, 0.99]
ROUNDS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3

MARKS = b"#*$%&|<>=+~^_\\{}[]@/"
CALLS = b"!?"
STOPS = b".,;:'\"()-"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

FEATURES = ("log_words", "word_length", "marks", "calls", "stops", "digits", "capitals",
            "distinct_words", "longest_word", "repeats_next", "distinct_lines", "line_words")


def text_features(text: str | None) -> list[float]:
    """Shares and lengths that describe how a text is written, in the order of FEATURES."""
    raw = (text or "").encode("utf-8", "ignore")
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    size = len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    shares = [(size - len(raw.translate(None, kind))) / size
              for kind in (MARKS, CALLS, STOPS, DIGITS, CAPITALS)]
    return [np.log(n), size / n, *shares, len(set(words)) / n ** 0.9,
            np.log(max(map(len, words))), sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(lines)) / len(lines), np.log(n / len(lines))]


@dataclass
class QualityModel:
    """Cut points of each feature and a weight for every interval between them."""

    cuts: np.ndarray
    weights: np.ndarray

    def encode(self, features: np.ndarray) -> np.ndarray:
        """One 0/1 column for each feature and cut that the feature exceeds, and a constant."""
        above = features[:, :, None] > self.cuts[None]
        return np.c_[above.reshape(len(features), -1), np.ones(len(features))].astype(np.float32)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.encode(features) @ self.weights, -30, 30)))


UNTRAINED = QualityModel(np.zeros((len(FEATURES), 0)), np.zeros(1))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray,
                            prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model by gradient descent."""
    model = QualityModel(np.quantile(unlabelled, CUTS, axis=0).T, np.zeros(0))
    good, mixed = model.encode(positive), model.encode(unlabelled)
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, ROUNDS + 1):
        of_good, of_mixed = good @ weights, mixed @ weights
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (of_good, of_mixed))
        hidden = (np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean())
        of_negatives = mixed.T @ p_mixed / len(mixed) - prior * (good.T @ p_good) / len(good)
        if hidden < 0:
            gradient = -of_negatives
        else:
            gradient = prior * (good.T @ (p_good - 1)) / len(good) + of_negatives
        gradient = gradient + WEIGHT_DECAY * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights = weights - LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    model.weights = weights
    return model


def features_of(text: F.Column) -> F.Column:
    """A column with the features of each text."""

    @F.pandas_udf("array<double>")
    def features(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([text_features(t) for t in texts], dtype=object)

    return features(text)


def is_held_out(id_col: str = "doc_id") -> F.Column:
    """True for the quarter of all documents whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_positives: int = SAMPLE_POSITIVES,
                sample_unlabelled: int = SAMPLE_UNLABELLED) -> QualityModel:
    """Learn from documents (doc_id, text) and trusted labels (doc_id, quality).

    The class prior is the share of good documents among the labelled ones.
    About ``sample_positives`` good and ``sample_unlabelled`` other documents,
    drawn by a hash of their id, reach the driver as a dozen numbers each.
    Without a good document to learn from, every text scores one half.
    """
    labels = labels.where("doc_id is not null and quality is not null")
    marked, good = labels.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    if not good:
        return UNTRAINED
    positive = labels.where((F.col("quality") == 1) & _drawn(good, sample_positives))
    positive = positive.select(F.col("doc_id").alias("good_id")).distinct()
    seen = docs.join(F.broadcast(positive), docs["doc_id"] == F.col("good_id"), "left").select(
        "text", F.col("good_id").isNotNull().alias("good"),
        F.coalesce(_drawn(docs.count(), sample_unlabelled), F.lit(False)).alias("mixed"))
    rows = (seen.where("good or mixed")
            .select("good", "mixed", features_of(F.col("text")).alias("features")).toPandas())
    is_good, mixed = rows["good"].to_numpy(bool), rows["mixed"].to_numpy(bool)
    if not is_good.any() or not mixed.any():
        return UNTRAINED
    features = np.array(rows["features"].tolist(), dtype=float)
    return fit_positive_unlabelled(features[is_good], features[mixed], good / marked)


def _drawn(rows: int, wanted: int) -> F.Column:
    """True for about ``wanted`` of ``rows`` rows, by a hash of doc_id."""
    return F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(DRAWS)) < math.ceil(
        DRAWS * min(1, wanted / max(rows, 1)))


def quality_score(model: QualityModel, text: F.Column) -> F.Column:
    """A column with the score of each text, from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            features = np.array([text_features(t) for t in texts], dtype=float)
            yield pd.Series(model.score(features.reshape(len(texts), len(FEATURES))))

    return score(text.cast("string"))


def _trained(docs: DataFrame, tables: str) -> QualityModel:
    labels = read_table(docs.sparkSession, tables, "labels").select("doc_id", "quality")
    return fit_quality(docs.where(~is_held_out()).select("doc_id", F.col("text").cast("string")),
                       labels.where(~is_held_out()))


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", is_held_out().alias("held_out"),
                         quality_score(_trained(docs, tables), docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents whose quality score reaches the threshold; all, if there was nothing to learn from."""
    model = _trained(docs, tables)
    return docs if model is UNTRAINED else docs.where(quality_score(model, docs["text"]) >= GOOD_FROM)
