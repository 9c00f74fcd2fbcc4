"""Quality classifier: a sparse ensemble of rules over text statistics.

A small random forest is fitted on labelled documents.  Every path from a root to a node is a
rule, a conjunction of comparisons.  A logistic regression with an L1 penalty weighs the rules
and drops most of them, and what is left becomes one column expression, so every document is
scored by built-in functions.  The fit uses a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import stored
from reelflow.llm.quality_rules import text_counts

# Labelled documents that the fit may use, taken in order of a hash of their keys.
MAX_LABELLED = 20_000
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.002, 7

STATISTICS = ["words", "word_length", "symbols", "duplicate_lines", "repeated_windows", "distinct_words",
              "adjacent_repeats", "upper_case", "bars"]

Rule = tuple[tuple[str, str, float], ...]


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Struct `row` of every document with the STATISTICS of its whole text; an empty text has zeros."""
    adjacent = F.size(F.filter("hashes", lambda h, i: h.eqNullSafe(F.get(F.col("hashes"), i - 1))))
    counts = text_counts(docs, text, n_distinct=F.size(F.array_distinct("hashes")), n_adjacent=adjacent,
                         n_upper=F.length(F.regexp_replace("body", r"\P{Lu}+", "")),
                         n_bars=F.length(F.regexp_replace("body", r"[^|]+", "")))
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    return counts.select(
        "row", F.col("n_words").cast("double").alias("words"), per_word("word_chars").alias("word_length"),
        per_word("n_symbols").alias("symbols"), per_word("n_dup_lines").alias("duplicate_lines"),
        per_word("n_repeat_words").alias("repeated_windows"), per_word("n_distinct").alias("distinct_words"),
        per_word("n_adjacent").alias("adjacent_repeats"),
        (F.col("n_upper") / F.greatest("word_chars", F.lit(1))).alias("upper_case"), per_word("n_bars").alias("bars"))


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The paths of a tree, from its printed form: indented lines such as `If (feature 2 <= 0.5)`."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            while path and path[-1][0] >= len(m[1]):
                path.pop()
            path.append((len(m[1]), (names[int(m[2])], m[3], float(m[4]))))
            rules.add(tuple(sorted({step for _, step in path})))
    return rules


def holds(rule: Rule) -> Column:
    """1.0 where every comparison of the rule holds, else 0.0."""
    every = F.lit(True)
    for name, sign, bound in rule:
        every &= F.col(name) <= bound if sign == "<=" else F.col(name) > bound
    return every.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; `base` is the log odds where none holds."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of a good text, over the STATISTICS columns."""
        odds = F.lit(self.base)
        for rule, weight in self.weights.items():
            odds += holds(rule) * F.lit(weight)
        return 1 / (1 + F.exp(-odds))


def lasso(fired: np.ndarray, good: np.ndarray, share: np.ndarray, penalty: float = PENALTY,
          steps: int = 5000) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty, by accelerated proximal gradient.

    `share` weighs the rows and sums to 1.  The intercept bears no penalty.
    """
    x = np.column_stack([np.ones(len(fired)), fired])
    rate = 4 / np.linalg.eigvalsh((x * share[:, None]).T @ x)[-1]
    shrink = rate * penalty * (np.arange(x.shape[1]) > 0)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        moved = ahead - rate * (x.T @ (share * (1 / (1 + np.exp(-x @ ahead)) - good)))
        last, weights = weights, np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead = weights + step / (step + 3) * (weights - last)
        if np.abs(weights - last).max() < 1e-7:
            break
    return float(weights[0]), weights[1:]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_labelled: int = MAX_LABELLED) -> RuleModel:
    """Learn rules from at most `max_labelled` rows of `labels(key, label)`, joined with their texts.

    A key labelled both ways counts as bad.  With one class only, or none, every text gets the
    same score: the share of good labels, smoothed.
    """
    chosen = stored(labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
                    .groupBy(F.col(key).alias("labelled")).agg(F.min(label).cast("double").alias("good"))
                    .orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = texts.join(F.broadcast(chosen), F.col("key") == F.col("labelled"))  # bounded by max_labelled
    rows = stored(statistics(known).select("row.good", *STATISTICS).repartition(8))
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleModel(math.log(share / (1 - share)), {})
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="good", numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, STATISTICS) for t in forest.trees)))
    names = [f"r{i}" for i in range(len(rules))]
    # Texts under the same rules are one weighted row, of which there are at most max_labelled.
    fired = (rows.select("good", *(holds(r).alias(name) for name, r in zip(names, rules, strict=True)))
             .groupBy("good", *names).agg(F.count(F.lit(1)).alias("texts")).orderBy("good", *names).toPandas())
    base, weights = lasso(fired[names].to_numpy(), fired["good"].to_numpy(), fired["texts"].to_numpy() / n)
    return RuleModel(base, {r: float(w) for r, w in zip(rules, weights, strict=True) if w})
