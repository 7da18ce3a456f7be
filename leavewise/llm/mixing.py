"""Mixing a corpus to target weights of its domains.

A document belongs to every domain a little: a classifier trained on a labelled
table gives the posterior of each domain. Rates, the expected number of times each
document is used, are then fitted by projected gradient descent so that the
expected tokens of every domain meet their targets. Each step is one aggregation
over the documents.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm.common import sample, stored

# The classifier learns from about this many labelled documents.
LABELLED_ROWS = 20_000
FEATURES = 1 << 12
# A text counts as this many words of evidence, so that long texts keep soft posteriors.
EVIDENCE_WORDS = 4.0
# Descent ends once every domain's total is within this share of its target. It gives up
# after this many steps, or when no total moves by the second share, and logs what is missing.
STEPS = 40
TOLERANCE = 5e-3
STILL = 1e-4

log = logging.getLogger(__name__)


def words(text: str) -> Column:
    """Lower-cased words of a text between white space; none for null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")


@dataclass(frozen=True)
class DomainModel:
    """Posterior of each of ``domains`` for lists of words."""

    domains: list[str]
    stages: PipelineModel

    def posteriors(self, df: DataFrame, word_column: str, output: str) -> DataFrame:
        """Adds the array of posteriors, in the order of ``domains``; without words it is the prior."""
        bayes = self.stages.stages[-1]
        prior = [float(p) for p in bayes.pi]
        scored = self.stages.transform(df.withColumnRenamed(word_column, "_words"))
        raw = vector_to_array("_raw")
        scores = F.array(*((raw[k] - p) * EVIDENCE_WORDS + p for k, p in enumerate(prior)))
        odds = F.transform(F.col("_scores"), lambda s: F.exp(s - F.array_max("_scores")))
        total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
        return (
            scored.withColumn("_scores", scores)
            .withColumn("_odds", odds)
            .withColumn("_total", total)
            .withColumn(output, F.transform("_odds", lambda x: x / F.col("_total")))
            .drop("_counts", "_shares", "_raw", "_chances", "_guess", "_scores", "_odds", "_total")
            .withColumnRenamed("_words", word_column)
        )


def learn_domains(labelled: DataFrame, text: str = "text", domain: str = "domain", rows: int = LABELLED_ROWS) -> DomainModel:
    """Fits naive Bayes on hashed words of about ``rows`` rows with a text and a domain."""
    known = labelled.select(F.col(text).alias("text"), F.col(domain).cast("string").alias("domain")).where("text IS NOT NULL AND domain IS NOT NULL")
    known = sample(known, ["text"], rows)
    domains = [r["domain"] for r in known.select("domain").distinct().orderBy("domain").collect()]
    if not domains:
        raise ValueError("the labelled table has no row with a text and a domain")
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    stages = Pipeline(
        stages=[
            HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES),
            Normalizer(inputCol="_counts", outputCol="_shares", p=1.0),
            NaiveBayes(featuresCol="_shares", labelCol="label", smoothing=0.01, rawPredictionCol="_raw", probabilityCol="_chances", predictionCol="_guess"),
        ]
    )
    return DomainModel(domains, stages.fit(known.select(words("text").alias("_words"), number.cast("double").alias("label"))))


def fit_rates(docs: DataFrame, domains: list[str], weights: dict[str, float], least: float = 0.0) -> DataFrame:
    """Adds ``rate`` to rows that have ``n_tokens`` and ``posteriors``.

    The targets are the smallest totals in proportion to ``weights`` for which no
    domain with a weight has to be thinned out. ``least`` is the lowest rate
    allowed: 0 lets documents go unused, 1 uses each at least once. Domains
    without a weight have target 0. Rows without tokens get the rate 1, as they
    change no total.
    """
    width = range(len(domains))
    part = lambda k: F.col("n_tokens") * F.col("posteriors")[k]
    totals = lambda df: [float(x or 0) for x in df.agg(*(F.sum(F.col("rate") * part(k)) for k in width)).first()]
    rated = docs.withColumn("rate", F.lit(1.0))
    mass = totals(rated)
    share = [max(0.0, weights.get(d, 0.0)) for d in domains]
    budget = max((m / s for m, s in zip(mass, share) if s > 0), default=0.0)
    target = [s * budget for s in share]
    now = mass
    met = lambda: all(abs(n - t) <= TOLERANCE * (t or budget) for n, t in zip(now, target))
    for _ in range(STEPS):
        if met():
            break
        # Residuals relative to each domain's own tokens, so that small domains
        # converge as fast as large ones.
        residual = [(n - t) / m if m else 0.0 for n, t, m in zip(now, target, mass)]
        slope = sum((F.col("posteriors")[k] * r for k, r in enumerate(residual)), F.lit(0.0))
        rated = rated.withColumn("rate", F.greatest(F.lit(float(least)), F.col("rate") - slope))
        before, now = now, totals(rated)
        if all(abs(n - b) <= STILL * m for n, b, m in zip(now, before, mass)):
            break
    if not met():
        log.warning("domains miss their targets by these shares: %s", {d: round(n / t - 1, 4) if t else n for d, n, t in zip(domains, now, target)})
    return rated.withColumn("rate", F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(1.0))


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fitted rate of every document.

    Returns, for each row of ``docs``: id, ``text_key`` (hash of the text),
    ``n_tokens`` (words), ``posteriors`` (a map from domain to posterior), ``rate``
    and ``copies``, the whole number of uses that the rate means: its fraction is
    settled by a hash of id and text, so reruns agree. Repeated rows and null ids
    are documents of their own; null and empty texts have no tokens and are kept
    once. An empty table gives an empty result.
    """
    if docs.isEmpty():
        return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("n_tokens", "long"), ("posteriors", "map<string,double>"), ("rate", "double"), ("copies", "int"))))
    model = learn_domains(labelled)
    split = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), words(text).alias("words"))
    scored = model.posteriors(split, "words", "posteriors")
    narrow = stored(scored.select("doc_id", "text_key", F.size("words").cast("long").alias("n_tokens"), "posteriors"))
    rated = fit_rates(narrow, model.domains, weights, least)
    chance = F.pmod(F.xxhash64("doc_id", "text_key", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    names = F.array(*map(F.lit, model.domains))
    return rated.select(
        "doc_id", "text_key", "n_tokens", F.map_from_arrays(names, "posteriors").alias("posteriors"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def repeat_to_mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as its fitted rate says and at least once."""
    rates = mix(docs, labelled, weights, 1.0, id_column, text).select(F.struct("doc_id", "text_key").alias("_of"), F.col("copies").alias("_copies"))
    rows = docs.withColumn("_text_key", F.xxhash64(text))
    same = rows[id_column].eqNullSafe(F.col("_of.doc_id")) & (F.col("_text_key") == F.col("_of.text_key"))
    joined = rows.join(rates.dropDuplicates(["_of"]), same)
    return joined.withColumn("_use", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_text_key", "_of", "_copies", "_use")
