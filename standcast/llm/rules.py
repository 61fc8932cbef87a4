"""Quality rules for documents: fixed limits and a decision list learnt from labels.

Everything here is DataFrame functions.  Each text is reduced once to a few
counts.  Sequential covering then learns rules that reject documents: a rule
grows threshold by threshold towards labelled bad documents, is pruned on others
that it has not seen, and takes the documents it covers out of the next rule's
sight.  The result is an ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise
from .frames import read_table

WHITE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: What the learnt conditions compare, computed from the counts.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}
#: Thresholds tried for each feature: these quantiles of the labelled documents.
QUANTILES = [0.01, 0.02, 0.05, *[x / 20 for x in range(2, 19)], 0.95, 0.98, 0.99]
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must be right about this share of the unseen documents that it rejects.
MIN_PRECISION = 0.9


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts for every row of ``docs``; a null text has no words.

    ``n_repeat_words`` counts the words that lie in a window of three words found
    at least twice in the text.  Windows are told apart by a 64-bit hash.
    """
    parts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "text",
        F.array_remove(F.split("text", WHITE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_chars("[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        _count_chars(r"\p{Lu}").alias("n_capitals"),
        F.expr("""if(size(words) < 3, array(), transform(sequence(1, size(words) - 2),
                  i -> xxhash64(words[i - 1], words[i], words[i + 1])))""").alias("windows"))
    placed = windows.withColumn("windows", F.expr("""
        if(size(array_distinct(windows)) = size(windows), array(),
           sort_array(transform(windows, (h, i) -> struct(h, i))))"""))
    repeated = placed.withColumn("windows", F.expr("""
        filter(windows, (x, i) -> (i > 0 and windows[i - 1].h = x.h)
                               or (i < size(windows) - 1 and windows[i + 1].h = x.h)).i"""))
    covered = "size(array_distinct(flatten(transform(windows, i -> array(i, i + 1, i + 2)))))"
    return repeated.withColumn("n_repeat_words", F.expr(covered).cast("long")).drop("windows")


def _count_chars(pattern: str) -> Column:
    return (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")


@dataclass(frozen=True)
class Condition:
    """``feature`` lies above (or not above) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


def _all(rule: tuple[Condition, ...]) -> Column:
    return F.expr(" and ".join(f"({c})" for c in rule) or "true")


def learn_rules(labelled: DataFrame, max_rules: int = MAX_RULES,
                max_conditions: int = MAX_CONDITIONS) -> list[tuple[Condition, ...]]:
    """Rules that reject bad documents, from counts with a boolean column ``bad``.

    Two thirds of the rows grow the rules and one third prunes them.  Only
    counts for each feature and threshold reach the driver.  Learning ends when
    no new rule is right often enough, or after ``max_rules``, which have up to
    ``max_conditions`` each.
    """
    cuts = labelled.agg(*[F.percentile_approx(F.expr(f"double({e})"), QUANTILES, 10_000).alias(f)
                          for f, e in FEATURES.items()]).first()
    if cuts is None or cuts[0] is None:
        return []
    cuts = {feature: _between(sorted(set(cuts[feature]))) for feature in FEATURES}
    seen = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) > 0
    rules: list[tuple[Condition, ...]] = []
    rest = labelled
    while len(rules) < max_rules:
        rule = _prune(rest.where(~seen), _grow(rest.where(seen), cuts, max_conditions))
        if not rule:
            break
        rules.append(rule)
        rest = rest.where(~_all(rule))
    return rules


def _between(values: list[float]) -> list[float]:
    """The rising values with a few more in each gap, where classes may part cleanly."""
    gaps = [a + (b - a) * share for a, b in zip(values, values[1:]) for share in (0, 0.1, 0.25, 0.5)]
    return [*gaps, *values[-1:]]


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> tuple[Condition, ...]:
    """Add the condition with the largest information gain until only bad rows are left."""
    rule: tuple[Condition, ...] = ()
    while len(rule) < max_conditions:
        step = F.array(*[F.struct(F.lit(f).alias("feature"), _passed(e, cuts[f]).alias("step"))
                         for f, e in FEATURES.items()])
        table = (rows.where(_all(rule)).select("bad", F.inline(step)).groupBy("feature", "step")
                 .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
                 .collect())
        own = [r for r in table if r["feature"] == "n_words"]
        bad, good = sum(r["bad"] for r in own), sum(r["good"] for r in own)
        if not bad or not good:
            break
        best, gain = None, 1e-9
        for feature, thresholds in cuts.items():
            for number, threshold in enumerate(thresholds):
                upper = [r for r in table if r["feature"] == feature and r["step"] > number]
                p, n = sum(r["bad"] for r in upper), sum(r["good"] for r in upper)
                for above, p, n in ((True, p, n), (False, bad - p, good - n)):
                    found = p and p * (math.log(p / (p + n)) - math.log(bad / (bad + good)))
                    # Of equally good thresholds, the one furthest from the documents kept.
                    if found > gain or above and best and found == gain:
                        best, gain = Condition(feature, above, float(threshold)), found
        if best is None:
            break
        rule += (best,)
    return rule


def _passed(value: str, thresholds: list[float]) -> Column:
    """How many of the rising thresholds a value exceeds."""
    return F.expr(f"size(filter(array({', '.join(f'{t!r}D' for t in thresholds)}), t -> t < {value}))")


def _prune(rows: DataFrame, rule: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """The shortest beginning of the rule that is most right on unseen rows, if right enough."""
    if not rule:
        return ()
    heads = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.struct(F.count_if(_all(h) & F.col("bad")), F.count_if(_all(h)))
                        for h in heads]).first()
    worth = [(bad - (all_ - bad)) / all_ if all_ and bad >= MIN_PRECISION * all_ else -1.0
             for bad, all_ in counts]
    best = max(worth)
    return heads[worth.index(best)] if best > 0 else ()


def verdict(rules: list[tuple[Condition, ...]]) -> Column:
    """The decision list: false at the first rule that holds, otherwise true."""
    if not rules:
        return F.lit(True)
    cases = " ".join(f"when {' and '.join(f'({c})' for c in rule)} then false" for rule in rules)
    return F.expr(f"case {cases} else true end")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document, whether it breaks a fixed limit, and whether it is kept."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    counts = materialise(text_counts(read_table(spark, tables, "documents"))
                         .withColumn("base_failed", failed), "text-counts")
    labels = read_table(spark, tables, "labels").where("quality is not null").select(
        F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).alias("bad"))
    labelled = counts.where("not base_failed").join(labels, F.expr("doc_id = labelled_id"))
    rules = learn_rules(materialise(labelled.drop("labelled_id"), "labelled-counts"))
    return counts.withColumn("kept", ~F.col("base_failed") & verdict(rules))
