"""The corpus pipeline and its stages, on made-up rows and on the small tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leavewise.llm.common import read
from leavewise.llm.language import identify_languages, learn_languages
from leavewise.llm.mixing import TOLERANCE, mix
from leavewise.llm.packing import best_fit

RUSSIAN = "Это выдуманный текст на русском языке, которого нет среди размеченных документов. " * 5
CLASHING = ("score", "word_length", "lang_pred", "known_share", "rate", "copies", "n_shingles", "_words", "component_id")


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, small):
    """The documents with a text in another script, null and empty ones, a repeated row and clashing columns."""
    given = read(spark, small, "documents")
    odd = [(-1, RUSSIAN, None), (-2, None, "en"), (-3, "", "en"), (-4, "½ ² 12", None)]
    extra = spark.createDataFrame(odd, "doc_id long, text string, lang string").select(
        "doc_id", "text", "lang", F.lit("a").alias("source"), F.length("text").cast("long").alias("n_chars"))
    return given.union(extra).union(given.limit(1)).withColumns({c: F.lit("own") for c in CLASHING}).cache()


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_all_columns_and_accept_empty_tables(spark, small, docs, stage):
    kept = stage(spark, docs, small)
    assert kept.columns == docs.columns
    assert kept.count() > 100 and kept.select(*CLASHING).distinct().collect() == [("own",) * len(CLASHING)]
    assert stage(spark, docs.limit(0), small).count() == 0


def test_texts_in_unknown_scripts_are_dropped(spark, small, docs):
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, small).select("doc_id").collect()}
    assert not kept & {-1, -2, -3, -4}
    letters = read(spark, small, "documents").where(F.col("text").rlike(r"\p{L}"))
    assert kept == {r["doc_id"] for r in letters.select("doc_id").collect()}


def test_each_language_is_predicted_once(spark, small):
    kept = corpus_pipeline.keep_known_languages(spark, read(spark, small, "documents"), small)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_only_letters_count_as_language(spark, small):
    texts = ["½ ²", "Ⅷ ①", "12 _", "é", "x²"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    model = learn_languages(read(spark, small, "documents"), most_words=None, most_grams=None)
    found = {r["n"]: r["lang_pred"] for r in identify_languages(rows, model).collect()}
    assert [found[n] == "und" for n in range(len(texts))] == [True, True, True, False, False]


def test_domains_meet_their_targets_although_no_document_is_dropped(spark, small):
    docs, weights = read(spark, small, "documents"), {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}
    rated = mix(docs, docs.select("text", F.col("lang").alias("domain")), weights, least=1.0)
    *parts, least = rated.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posteriors")[k]) for k in weights), F.min("rate")).first()
    assert least >= 1
    for part, weight in zip(parts, weights.values()):
        assert part / sum(parts) == pytest.approx(weight, rel=3 * TOLERANCE)


def test_every_document_goes_to_the_tightest_compatible_bin():
    draw = random.Random(5)
    for _ in range(50):
        capacity = draw.randint(5, 70)
        items = [(draw.randint(1, capacity), draw.choice([0, 1, 2, 4]), draw.choice([0, 0, 1, 2])) for _ in range(60)]
        bins: list[list] = []  # room left, sources, copies
        for (length, source, copies), (number, offset) in zip(items, best_fit(items, capacity)):
            fitting = [b[0] for b in bins if b[0] >= length and not b[1] & source and not b[2] & copies]
            if number == len(bins):
                assert not fitting
                bins.append([capacity, 0, 0])
            else:
                assert bins[number][0] == min(fitting) and not bins[number][1] & source and not bins[number][2] & copies
            assert offset == capacity - bins[number][0]
            bins[number] = [bins[number][0] - length, bins[number][1] | source, bins[number][2] | copies]


def test_pipeline_packs_what_its_stages_keep(spark, small):
    packed = corpus_pipeline.run(spark, small)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    given = {r["doc_id"] for r in read(spark, small, "documents").select("doc_id").collect()}
    assert ids <= given and len(ids) > len(given) / 2
    assert packed.groupBy("bin").agg(F.sum("piece_length").alias("n")).where("bin IS NOT NULL AND n > 2048").count() == 0
