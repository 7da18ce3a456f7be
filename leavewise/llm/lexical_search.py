"""Exact ranked search of documents for short texts, by dense matrix products.

Documents become columns of term impacts and items rows of term weights. Items are
taken in small tiles, each with the few terms that its items hold, and multiplied
with a tile of documents at a time. All numbers are integers, and the terms of a tile
are split so that no sum in a product reaches 2^53: float64 then adds them exactly,
in any order, and equal scores are truly equal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.common import stored
from leavewise.llm.vectors import best

# Items searched in one pass over the documents hold about this many terms together.
TERMS_PER_PASS = 1_000_000
ITEMS_PER_TILE = 32
# Numbers in one tile of impacts (8 bytes each).
TILE_CELLS = 4_000_000
EXACT = 1 << 53
# No impact reaches this: 10^9 tf / (1000 tf + 12 m) is below 10^6.
MOST_IMPACT = 1_000_000

# ASCII other than letters and digits separates terms; A-Z count as a-z.
_SIGNS = bytes(c for c in range(128) if not chr(c).isalnum())
_PLAIN = bytes.maketrans(_SIGNS, b" " * len(_SIGNS)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, in order."""
    return text.translate(_PLAIN).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def _count(places: dict[bytes, int]):
    """Counts each document's terms, and how often it holds those in ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, counts, ends = [], [], [], [0]
            for text in batch.column(1).cast(pa.binary()):
                found = terms(text.as_py())
                own = Counter(map(places.get, found))
                own.pop(None, None)
                lengths.append(len(found))
                held.extend(own.keys())
                counts.extend(own.values())
                ends.append(len(held))
            lists = lambda x: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), lists(held), lists(counts)], ["doc_id", "n_terms", "held", "counts"])

    return run


class ItemTile:
    """Some items' weights of the terms that they hold, and their best documents so far."""

    def __init__(self, items: list[tuple[int, Counter]], weights: np.ndarray, k: int):
        self.numbers, self.k = [n for n, _ in items], k
        self.terms = np.array(sorted({t for _, own in items for t in own}), np.int64)
        at = {t: i for i, t in enumerate(self.terms.tolist())}
        self.weights = np.zeros((len(items), len(self.terms)))
        for row, (_, own) in zip(self.weights, items):
            for t, n in own.items():
                row[at[t]] = n * weights[t]
        # Terms are multiplied in runs whose sums stay below 2^53 for every item.
        most, self.cuts = 0, [0]
        for i, weight in enumerate(self.weights.max(axis=0, initial=0).tolist()):
            most += weight * MOST_IMPACT
            if most >= EXACT:
                self.cuts.append(i)
                most = weight * MOST_IMPACT
        self.cuts.append(len(self.terms))
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]

    def search(self, impacts: np.ndarray, ids: np.ndarray) -> None:
        """Takes in documents, given the impacts of all terms (rows) on them (columns)."""
        own = impacts[self.terms]
        scores = np.zeros((len(self.numbers), len(ids)), np.int64)
        for a, b in zip(self.cuts, self.cuts[1:]):
            scores += (self.weights[:, a:b] @ own[a:b]).astype(np.int64)
        for i, row in enumerate(scores):
            old_ids, old = self.found[i]
            # A document that equals the last of the best may still have a smaller id.
            near = np.flatnonzero(row >= max(1, old[-1] if len(old) == self.k else 1))
            if len(near):
                all_ids, all_scores = np.append(old_ids, ids[near]), np.append(old, row[near])
                top = best(all_scores, all_ids, self.k)
                self.found[i] = all_ids[top], all_scores[top]


def _score(items: list[Counter], weights: np.ndarray, documents: int, all_terms: int, k: int):
    """Finds the best documents of each task for all items of a pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = list(enumerate(items))
        tiles = [ItemTile(numbered[i : i + ITEMS_PER_TILE], weights, k) for i in range(0, len(items), ITEMS_PER_TILE)]
        width = max(1, TILE_CELLS // max(1, len(weights)))
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                part = batch.slice(start, width)
                ids, lengths = part.column(0).to_numpy(zero_copy_only=False), part.column(1).to_numpy()
                held, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(part.column(2)).to_numpy())
                size = 75 + 25 * lengths * documents // all_terms
                impacts = np.zeros((len(weights), len(ids)))
                impacts[held, owner] = 1_000_000_000 * tf // (1000 * tf + 12 * size[owner])
                for tile in tiles:
                    tile.search(impacts, ids)
        rows = [(n, d, s) for tile in tiles for n, found in zip(tile.numbers, tile.found) for d, s in zip(*found)]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return run


def _top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """One pass: ``items`` are rows with ``number`` and ``text``."""
    spark = docs.sparkSession
    own = [Counter(terms(r["text"].encode())) for r in items]
    places = {t: i for i, t in enumerate(dict.fromkeys(t for c in own for t in c))}
    counted = stored(docs.mapInArrow(_count(places), "doc_id long, n_terms long, held array<int>, counts array<int>"))
    documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("held").alias("t")).groupBy("t").count().collect())  # a number for each term of the pass
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(places))], float)
    numbered = [Counter({places[t]: n for t, n in c.items()}) for c in own]
    relevant = counted.where("doc_id IS NOT NULL AND size(held) > 0")
    found = relevant.mapInArrow(_score(numbered, weights, documents, all_terms, k), "item long, doc_id long, score long")
    # Ranked in parts first, so that no task merges what all others found for an item.
    found = _top(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["item", "part"], k)
    numbers = spark.createDataFrame([(i, r["number"]) for i, r in enumerate(items)], "item long, number long")
    return _top(found, ["item"], k).join(F.broadcast(numbers), "item").select("number", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents of ``docs`` with the highest scores above 0 for each item.

    A document's score is the sum, over the item's terms with repeats, of the term's
    weight times a share that grows with its count in the document and shrinks with
    the document's length. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores are ranked by ascending id. Null and empty texts have no
    terms and are never found. A document with a null id counts in the statistics, but
    is not ranked; repeated rows are documents of their own. Repeated items count
    once; of items with one id and several texts, each text is ranked by itself.
    Empty tables give an empty result, and other columns are ignored.

    Documents are read once for every ``TERMS_PER_PASS`` terms of the items.
    """
    listed = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    listed = stored(listed.withColumn("number", F.monotonically_increasing_id()))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = listed.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = int(size) // (5 * TERMS_PER_PASS) + 1
    found = None
    for i in range(passes):
        some = listed.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == i).select("number", "text").collect()
        part = _search(rows, some, k)
        found = part if found is None else found.union(part)
    return found.join(listed.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
