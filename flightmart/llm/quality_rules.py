"""Score text quality with a sparse ensemble of rules.

Trees fitted to statistics of labelled texts give conjunctive rules, one for each path from the
root. A logistic regression with an L1 penalty weighs the rules and drops most of them. What is
left is compiled to one Spark column, so scoring is a map without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One rule: the bounds ``(above, at most)`` of the statistics it tests.
Rule = tuple[tuple[str, float, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; a null text counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    count = F.size(words)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    return {
        "characters": F.char_length(text).cast("double"),
        "word_length": F.char_length(text) / count,
        "different_words": F.size(F.array_distinct(words)) / count,
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "stops": share(r"[.,]"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]"),
        "lines": share(r"\n"),
    }


def with_statistics(docs: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` and ``stats``, a struct of the text's statistics."""
    stats = F.struct(*(c.cast("double").alias(n) for n, c in statistics(F.col(text)).items()))
    return docs.select(*(c.alias(n) for n, c in keep.items()), stats.alias("stats"))


def _holds(rule: Rule) -> Column:
    """Whether a row's statistics meet a rule."""
    found = F.lit(True)
    for name, above, most in rule:
        value = F.col(f"stats.{name}")
        found = found & (value > above if above > -math.inf else F.lit(True))
        found = found & (value <= most if most < math.inf else F.lit(True))
    return found


@dataclass
class RuleModel:
    """Weighted rules and their intercept."""

    rules: list[tuple[float, Rule]]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, for rows with ``stats``."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], bounds: dict[str, tuple[float, float]]) -> list[Rule]:
    """The rules of all nodes below a tree's node."""
    here = [tuple((n, *b) for n, b in sorted(bounds.items()))] if bounds else []
    if "Leaf" in node.getClass().getSimpleName():
        return here
    split = node.split()
    name, cut = names[split.featureIndex()], split.threshold()
    above, most = bounds.get(name, (-math.inf, math.inf))
    return (here + _paths(node.leftChild(), names, bounds | {name: (above, min(most, cut))})
            + _paths(node.rightChild(), names, bounds | {name: (max(above, cut), most)}))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", max_labels: int = 10_000) -> RuleModel:
    """Fit the rules to documents labelled 1 (good) or 0.

    Of more than ``max_labels`` labels, that many are drawn by a hash of their key. Null labels
    and labels without a document are skipped. With labels of one kind only, or none, every
    text scores that kind's share.
    """
    drawn = (labels.select(F.col(key).alias("k"), F.col(label).cast("double").alias("label"))
             .where(F.col("k").isNotNull() & F.col("label").isNotNull())
             .orderBy(F.xxhash64("k")).limit(max_labels))
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(
        F.broadcast(drawn), "k")  # at most max_labels rows
    rows = with_statistics(rows, "text", {"label": F.col("label")}).checkpoint()
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleModel([], 20.0 * (2 * next(iter(seen), 0.5) - 1))
    names = rows.schema["stats"].dataType.names
    features = VectorAssembler(inputCols=names, outputCol="features").transform(
        rows.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=12, maxDepth=3, seed=7).fit(features)
    rules = sorted({rule for tree in forest.trees
                    for rule in _paths(tree._java_obj.rootNode(), names, {})})
    tested = rows.select("label", *(_holds(r).cast("double").alias(f"r{i}")
                                    for i, r in enumerate(rules)))
    tested = VectorAssembler(inputCols=tested.columns[1:], outputCol="features").transform(
        tested).select("label", "features")
    fit = LogisticRegression(regParam=0.002, elasticNetParam=1.0, standardization=False,
                             maxIter=100).fit(tested)
    return RuleModel([(float(w), rule) for w, rule in zip(fit.coefficients, rules) if w],
                     float(fit.intercept))


def score_documents(docs: DataFrame, model: RuleModel, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: the key and its score from 0 to 1. Empty texts are scored too."""
    return with_statistics(docs, text, {key: F.col(key)}).select(
        key, model.score().alias("score"))


def keep_good(docs: DataFrame, model: RuleModel, text: str = "text", least: float = 0.3
              ) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    rows = with_statistics(docs, text, {"row": F.struct(*map(F.col, docs.columns))})
    # A filter would be moved below the statistics and compute them anew for every rule; it
    # cannot pass a generator.
    rows = rows.select("row", F.explode(F.array("stats")).alias("stats"))
    return rows.where(model.score() >= least).select("row.*")
