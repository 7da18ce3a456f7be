"""Removing benchmark passages from training documents.

Every run of a fixed number of words in a benchmark item is an n-gram that no
document should contain. The hashes of all n-grams form a set that every task
holds. Documents are scanned window by window; windows whose hash is in the set are
compared word by word, and the words that they cover can then be cut out, or the
whole document dropped.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm.common import stored

WORDS = 10
# Up to this many hashes (about 100 MB) are sent to every task; more are joined by a shuffle.
MOST_HASHES = 2_000_000
# Documents with at least this share of benchmark words are dropped whole.
DROP_SHARE = 0.5

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def word_list(text: str) -> Column:
    """Words of a text, A-Z lower-cased: runs of ASCII letters, digits and all non-ASCII characters."""
    # Without other characters, lower() changes A-Z only, and is faster.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), f"[{_SEPARATORS}]+"), "")


def _split(texts: DataFrame) -> DataFrame:
    """Rows with a ``text``, which gives way to its ``words``."""
    # The list is generated as one row: as a plain column, Spark would split the text
    # anew for every use of a word.
    return texts.select(*(c for c in texts.columns if c != "text"), F.explode(F.array(word_list("text"))).alias("words"))


def _places(length: Column) -> Column:
    """All windows of ``length`` words as numbers: the length in the high half, the first word in the low one."""
    first = F.shiftleft(length.cast("long"), 32)
    return F.when(F.size("words") >= length, F.sequence(first, first + F.size("words") - length)).otherwise(F.array().cast("array<bigint>"))


def _window(words: int) -> tuple[Column, Column, Column]:
    """First word, length and hash of the window that the column ``place`` stands for."""
    at, length = F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int"), F.shiftright("place", 32).cast("int")
    return at, length, F.xxhash64(*(F.when(length > i, F.get("words", at + i)) for i in range(words)))


def find_passages(docs: DataFrame, items: DataFrame, words: int = WORDS, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document holds of the benchmark ``items``.

    An item's n-grams are its runs of ``words`` words; an item with fewer words is one
    n-gram. Returns, for each row of ``docs``: id, ``text_key`` (hash of the text),
    ``n_words``, ``spans`` (``first`` and ``last`` word of every run of hit words, from
    0), ``n_hit`` and ``items``, the ids of the items found. Null and empty texts have
    no words; an item with a null id is found but not named. Repeated rows each have
    their row; equal items count once. Empty tables give no rows, or none that is hit.
    Other columns are ignored.
    """
    listed = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).distinct()
    cut = _split(listed).where("size(words) > 0").withColumn("place", F.explode(_places(F.least(F.size("words"), F.lit(words)))))
    at, length, key = _window(words)
    grams = stored(cut.select(key.alias("key"), length.alias("length"), F.slice("words", at + 1, length).alias("gram"), "item").groupBy("key", "length", "gram").agg(F.collect_set("item").alias("items")))
    known = grams.groupBy("key").agg(F.lit(True).alias("known"))
    used = [r["length"] for r in grams.select("length").distinct().collect()]  # at most ``words`` numbers
    if grams.count() <= MOST_HASHES:
        known = F.broadcast(known)

    rows = _split(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")))
    # Place 0, a window without words, stands for the document itself and is always kept.
    windows = rows.withColumn("place", F.explode(F.concat(F.array(F.lit(0).cast("long")), *(_places(F.lit(n)) for n in used)))).withColumn("key", key)
    itself = F.col("place") == 0
    kept = windows.join(known, "key", "left").where(itself | F.col("known"))
    marks = stored(kept.select("row", "doc_id", "text_key", F.size("words").alias("n_words"), at.alias("at"), length.alias("length"), F.when(~itself, F.slice("words", at + 1, length)).alias("gram"), itself.alias("itself")))

    found = marks.where("NOT itself").join(grams.select("gram", "items"), "gram")
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1)))))
    hits = found.groupBy("row").agg(covered.alias("hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    edge = lambda step: F.filter("hit", lambda w, i: ~F.get("hit", i + step).eqNullSafe(w + step))
    joined = marks.where("itself").select("row", "doc_id", "text_key", "n_words").join(hits, "row", "left")
    return joined.select(
        "doc_id", "text_key", "n_words",
        F.coalesce(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last")), F.array()).alias("spans"),
        F.coalesce(F.size("hit"), F.lit(0)).alias("n_hit"), F.coalesce("items", F.array()).alias("items"),
    )


def remove_passages(docs: DataFrame, items: DataFrame, words: int = WORDS, drop_share: float = DROP_SHARE, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the benchmark's passages.

    Documents of which at least ``drop_share`` is hit are dropped. Others lose the hit
    words and what stands before each of them. Documents without hits, null texts
    included, stay as they are, and so do all other columns and repeated rows.
    """
    leaks = find_passages(docs, items, words, id_column, text).where("n_hit > 0")
    leaks = leaks.select(F.struct("doc_id", "text_key").alias("_of"), F.struct("n_hit", "n_words", "spans").alias("_leak")).dropDuplicates(["_of"])
    same = docs[id_column].eqNullSafe(F.col("_of.doc_id")) & (F.xxhash64(docs[text]) == F.col("_of.text_key"))
    joined = docs.join(leaks, same, "left").where(F.col("_leak").isNull() | (F.col("_leak.n_hit") < drop_share * F.col("_leak.n_words")))
    # Every piece but perhaps the last ends with a word, so pieces are numbered like words.
    pieces = F.split(F.col(text), f"(?<=[^{_SEPARATORS}])(?=[{_SEPARATORS}])")
    left = F.filter(pieces, lambda p, i: ~F.exists("_leak.spans", lambda s: i.between(s["first"], s["last"])))
    return joined.withColumn(text, F.when(F.col("_leak").isNull(), F.col(text)).otherwise(F.array_join(left, ""))).drop("_of", "_leak")
