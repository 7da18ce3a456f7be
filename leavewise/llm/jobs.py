"""The corpus operators applied to whole tables of a corpus folder.

Each function takes the session and the folder that holds ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm.common import fold, read, shared_folder, stored
from leavewise.llm.decontamination import find_passages
from leavewise.llm.language import identify_languages, learn_languages
from leavewise.llm.lexical_search import rank_documents
from leavewise.llm.maxscore import top_products
from leavewise.llm.mixing import mix
from leavewise.llm.neighbours import nearest
from leavewise.llm.packing import pack
from leavewise.llm.quality_rules import learn_rules, with_statistics
from leavewise.llm.sharding import shard_by_size
from leavewise.llm.shingle_join import link_documents
from leavewise.llm.token_files import default_tokenizer, read_token_table, token_count, write_token_table
from leavewise.llm.url_filter import judge_urls

SHARDS = 24
# Share of training tokens wanted in each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}
# Hosts and paths that crawled pages are taken from or not; the longest rule wins.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Near copies share this percentage of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80
# Documents are kept if they are at least this likely to be good.
QUALITY_THRESHOLD = 0.3


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies of a text together."""
    placed = shard_by_size(read(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that languages reach their target weights."""
    docs = read(spark, root, "documents")
    return mix(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS, least=1.0)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    listed = F.create_map(*(F.lit(part) for rule in URL_RULES.items() for part in rule))
    rules = spark.range(1).select(F.explode(listed).alias("rule", "verdict"))
    return judge_urls(read(spark, root, "pages"), rules)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, root, "documents")
    model = learn_rules(docs.where(fold("doc_id", 5) != 0), read(spark, root, "labels"), "quality")
    scored = with_statistics(docs.select("doc_id", "text")).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.probability().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return link_documents(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def vector_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector."""
    return top_products(read(spark, root, "embeddings"), every=50, k=5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return nearest(read(spark, root, "embeddings"), every=20, k=20)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token ids and returns what the files hold per document."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_table(read(spark, root, "documents"), path, default_tokenizer())
    return read_token_table(spark, path)


def pack_distinct_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents in sequences of 2,048 tokens without copies or repeated sources.

    For documents without near copies: only repeats of the same text are kept apart.
    """
    tokens = token_count("text", tokenizer or default_tokenizer())
    # Stored, as packing counts the rows before it reads them.
    return pack(stored(docs.select("doc_id", "source", tokens.alias("n_tokens"), F.xxhash64("text").alias("same_text"))), "n_tokens", copies="same_text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of 2,048 words, without near copies or repeated sources in one."""
    docs = read(spark, root, "documents")
    linked = link_documents(docs, words=COPY_WORDS, percent=COPY_PERCENT)
    groups = linked.select(F.col("doc_id").alias("of_id"), "text_key", "n_words", "group_key").dropDuplicates(["of_id", "text_key"])
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("same_text"))
    same = rows["doc_id"].cast("long").eqNullSafe(groups["of_id"]) & rows["same_text"].eqNullSafe(groups["text_key"])
    # Stored, as packing counts the rows before it reads them.
    return pack(stored(rows.join(groups, same, "left").select("doc_id", "source", "n_words", "group_key")), "n_words", copies="group_key")


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its terms."""
    return rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), k=20)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, in runs of ten words or more.

    ``items_sha256`` is the hash of the found items' ids, sorted as text and joined
    with commas, so that two runs can be compared without listing them.
    """
    found = find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
