"""A quality classifier made of a few readable rules.

Shallow decision trees are grown on text statistics of labelled documents. Every
path from a root to a node is a rule, a conjunction of bounds on statistics. A
lasso-penalised logistic regression keeps the rules that matter, and these are
compiled into one Spark column expression that scores any document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm.common import sample, stored

# The rules are learned from about this many labelled documents.
LABELLED_ROWS = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.001

STATISTICS = ("log_length", "upper_share", "mark_share", "digit_share", "word_length", "distinct_share", "repeat_share", "line_length")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the statistics of the whole text in ``text``; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.greatest(F.length(body), F.lit(1))
    count = lambda pattern: F.regexp_count(body, F.lit(pattern))
    words = F.col("_words")
    statistics = (
        F.log1p(F.length(body)),
        count(r"\p{Lu}") / n,
        count(r"[^\p{L}\p{N}\s.,]") / n,
        count("[0-9]") / n,
        n / F.size(words),
        F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))) / F.size(words),
        n / (count("\n") + 1),
    )
    # Generated as one row for each document: Spark moves a filter on a score below
    # plain columns, and would then work out the statistics anew for every rule.
    row = F.array(F.struct(*(c.alias(name) for c, name in zip(statistics, STATISTICS, strict=True))))
    return docs.withColumn("_words", F.split(body, r"\s+")).select(*(F.col(f"`{c}`") for c in docs.columns if c not in STATISTICS), F.inline(row))


# A rule is a tuple of bounds: (statistic, is it an upper bound, value).
Rule = tuple[tuple[str, bool, float], ...]


def tree_rules(description: str, names: tuple[str, ...] = STATISTICS) -> list[Rule]:
    """The rules of the trees that a fitted forest's ``toDebugString`` describes."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, bool, float]] = []
    root = 0
    for line in description.splitlines():
        indent = len(line) - len(line.lstrip())
        if found := re.match(r" *(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [*path[: indent - root], (names[int(found[1])], found[2] == "<=", float(found[3]))]
            rules[_shortest(path)] = None
        elif "Tree " in line:
            root, path = indent + 2, []
    return list(rules)


def _shortest(path: list[tuple[str, bool, float]]) -> Rule:
    """The tightest bound of each kind, in a fixed order."""
    tight: dict[tuple[str, bool], float] = {}
    for name, upper, value in path:
        old = tight.get((name, upper), value)
        tight[name, upper] = min(old, value) if upper else max(old, value)
    return tuple(sorted((name, upper, value) for (name, upper), value in tight.items()))


def holds(rule: Rule) -> Column:
    """The rule as a condition on the statistics' columns."""
    condition = F.lit(True)
    for name, upper, value in rule:
        condition = condition & (F.col(name) <= value if upper else F.col(name) > value)
    return condition


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``probability`` is the chance of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def learn_rules(documents: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id", text: str = "text", rows: int = LABELLED_ROWS) -> RuleModel:
    """Learns the chance that ``label`` is 1 from about ``rows`` labelled documents.

    Rows with a null id or label are left out, and so are ids with both labels.
    Where all labels are alike, the model is a constant.
    """
    known = (
        labels.select(F.col(id_column).alias("doc_id"), F.col(label).cast("double").alias("label"))
        .where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other").select("doc_id", "label")
    )
    # At most about LABELLED_ROWS pairs of numbers, so the texts need no shuffle.
    known = F.broadcast(sample(known, ["doc_id"], rows))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).join(known, "doc_id")
    table = stored(with_statistics(texts).select("label", *STATISTICS))
    shares = {r["label"]: r["count"] for r in table.groupBy("label").count().collect()}
    if len(shares) < 2:
        return RuleModel(0.0 if not shares else (5.0 if 1.0 in shares else -5.0), {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=7).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(5.0 if shares.get(1.0, 0) > shares.get(0.0, 0) else -5.0, {})
    hits = table.select("label", array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features"))
    fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60, standardization=False).fit(stored(hits))
    kept = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleModel(float(fitted.intercept), kept)
