"""A training corpus from raw documents: identify, filter, deduplicate, mix, pack.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept, and the corpus folder. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm.common import read, stored
from leavewise.llm.jobs import COPY_PERCENT, COPY_WORDS, LANGUAGE_WEIGHTS, QUALITY_THRESHOLD, pack_distinct_documents
from leavewise.llm.language import UNKNOWN, identify_languages, learn_languages
from leavewise.llm.mixing import repeat_to_mix
from leavewise.llm.quality_rules import learn_rules, with_statistics
from leavewise.llm.shingle_join import one_per_group

# Documents in a learned language know nearly all their words, at least in parts.
KNOWN_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language and fills in missing languages.

    These are null texts, texts without a letter and texts of which hardly any word is
    known even in parts, as in a script that no labelled document uses. All columns
    and repeated rows are kept; an empty table stays empty.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text")
    judged = identify_languages(rows, learn_languages(docs))
    known = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("known_share") >= KNOWN_SHARE))
    filled = F.coalesce("_row.lang", "lang_pred").alias("lang")
    return known.select(*(filled if c == "lang" else F.col(f"_row.`{c}`") for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject.

    Null and empty texts are judged as empty ones. All columns and repeated rows are kept.
    """
    model = learn_rules(docs, read(spark, sf_dir, "labels"), "quality")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text")
    return with_statistics(rows).where(model.probability() >= QUALITY_THRESHOLD).select("_row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the smallest id.

    Of repeated rows one is kept. Texts without words are copies of nothing else.
    """
    return one_per_group(docs, words=COPY_WORDS, percent=COPY_PERCENT)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of languages that are below their target weight; none is dropped."""
    return repeat_to_mix(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents in training sequences of 2,048 tokens.

    Each row is a piece of a document; texts without tokens have one piece outside the
    sequences. Repeated rows are documents of their own.
    """
    # Near copies are gone by now; mixing has only repeated whole texts.
    return pack_distinct_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("language mixture", mix_languages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each one's result is stored."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
