"""What each text filter removes, for every order in which filters can run.

Which documents a chain of filters keeps depends only on the set of filters that
have run.  So documents are counted once by the set of filters they fail, and a
walk over all sets in Gray-code order, which switches one filter at a time,
gives the survivors of each set.  The figures of any step of any order are then
differences between two sets.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise
from .frames import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKS = "[#$%&*|]"
#: Short texts, repetitive ones, many capitals, marks, and copies of an earlier document.
FILTERS = "ABCDE"
COPIES = FILTERS.index("E")

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """For each filter that needs the text alone, whether the text fails it."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words, distinct = (F.size(w).cast("long") for w in (words, F.array_distinct(words)))
    n_chars = F.length(text).cast("long")
    capitals = n_chars - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [n_words < MIN_WORDS,
            100 * distinct < MIN_DISTINCT_PERCENT * n_words,
            100 * capitals > MAX_CAPITAL_PERCENT * n_chars,
            text.rlike(MARKS)]


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for ``docs`` (doc_id, text, lang): bit i of ``failed`` is filter i.

    Null texts count as empty and null languages as the part "".  A document is a
    copy if a smaller doc_id has the same text, whatever its language.  Rows
    without a doc_id are never copies, nor are rows that share the smallest one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"))
    bits = sum((fails.cast("int") * (1 << i) for i, fails in enumerate(text_failures(F.col("text")))),
               F.lit(0))
    rows = materialise(read.select("doc_id", "part", bits.alias("failed"),
                                   F.unhex(F.sha2("text", 256)).alias("digest")), "filter-rows")
    # Written, so that the join below can split the rows of a very common text.
    first = materialise(rows.groupBy(F.col("digest").alias("shared"))
                        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
                        .where("copies > 1").drop("copies"), "shared-texts")
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int")
    return (rows.join(first, rows["digest"] == first["shared"], "left")
            .select("doc_id", "part", (F.col("failed") + copy * (1 << COPIES)).alias("failed")))


def survivors_by_filters(failed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of ``counts`` that remain after each set of filters.

    ``failed`` has the filters that each row of ``counts`` fails, as bits, and
    the result a row for each set of filters.
    """
    active = np.zeros(len(failed), dtype=int)
    left = counts.sum(axis=0)
    states = np.zeros((1 << len(FILTERS), counts.shape[1]), dtype=np.int64)
    states[0] = left
    running = 0
    for step in range(1, len(states)):
        switched = step & -step
        running ^= switched
        hit = (failed & switched) > 0
        if running & switched:
            left = left - counts[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            left = left + counts[hit & (active == 0)].sum(axis=0)
        states[running] = left
    return states


def audit_part(part: str, failed: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """The AUDIT rows of one part; ``counts`` has all, good and toxic documents."""
    states = survivors_by_filters(failed, counts)
    fails = [int(counts[(failed >> i & 1) > 0, 0].sum()) for i in range(len(FILTERS))]
    alone = [int(counts[failed == 1 << i, 0].sum()) for i in range(len(FILTERS))]
    rows, shapley = [], [0] * len(FILTERS)
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, good, toxic = (states[before] - states[after]).tolist()
            shapley[i] += removed
            rows.append((part, "".join(FILTERS[k] for k in order), step, int(states[after, 0]), removed,
                         fails[i] - removed, alone[i], good, toxic, i))
            before = after
    return pd.DataFrame([(*row[:-1], shapley[row[-1]]) for row in rows],
                        columns=[field.split()[0] for field in AUDIT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """AUDIT rows for ``docs`` and ``labels`` (doc_id, quality, toxic); none without documents.

    For every language, order and step: documents kept and removed, documents
    that fail the step's filter but were removed earlier or fail no other filter,
    removed documents labelled as good or toxic, and what the filter removes
    summed over all orders.  Of several labels for a document, any that says
    good or toxic counts.
    """
    marks = (labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("labelled"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    rows = failed_filters(docs)
    cells = (rows.join(marks, rows["doc_id"] == marks["labelled"], "left").groupBy("part", "failed")
             .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    def audit(found: pd.DataFrame) -> pd.DataFrame:
        return audit_part(found["part"].iloc[0], found["failed"].to_numpy(),
                          found[["docs", "good", "toxic"]].to_numpy(dtype=np.int64))

    return cells.groupBy("part").applyInPandas(audit, AUDIT)


def filter_audit_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all filters over the table ``documents``."""
    return audit_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
