"""Searching a set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 2_048
VECTORS_PER_BLOCK = 16_384

# Takes query matrix, query ids, vector matrix, vector ids (ascending) and k; returns
# for each query the positions of its best vectors in the block and their scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def usable(vector_id: str, vector: str) -> Column:
    """Whether a row has an id and a vector of finite numbers only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector_id).isNotNull() & F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(True))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def exact(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole-numbered ``queries`` and ``vectors`` in a type that adds their products exactly.

    float64 does so while no sum can reach 2^53; larger numbers become Python's own.
    """
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if most < 1 << 53:
        return queries, vectors
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries), whole(vectors)


def search_blocks(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """The ``k`` best rows of ``vectors`` (``vec_id``, ``vector``) for each query among them.

    Queries and vectors are dealt to blocks of fixed size by a hash of their ids, and
    every pair of blocks is searched in one task; the best of all blocks are merged
    per query, ties going to the smaller id. Vectors are sent once for every
    ``QUERIES_PER_BLOCK`` queries. Of repeated ids one vector, the least, takes part.
    A query is never its own result.
    """
    single = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sizes = single.agg(F.count("*"), F.count_if(is_query)).first()
    query_blocks, vector_blocks = sizes[1] // QUERIES_PER_BLOCK + 1, sizes[0] // VECTORS_PER_BLOCK + 1
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = single.where(is_query).withColumn("q", block(query_blocks, 1)).withColumn("v", every(vector_blocks))
    stock = single.withColumn("v", block(vector_blocks, 2)).withColumn("q", every(query_blocks))

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(held):
            held = held.sort_values("vec_id", ignore_index=True)
            width = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
            ids, query_ids = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            found = search(matrix(asked["vector"], width), query_ids, matrix(held["vector"], width), ids, k)
            columns["query_id"] = np.repeat(query_ids, [len(at) for at, _ in found])
            columns["vec_id"] = ids[np.concatenate([at for at, _ in found])]
            columns["score"] = np.concatenate([scores for _, scores in found])
        return pd.DataFrame(columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64" if score_type == "double" else "int64"})

    found = queries.groupBy("q", "v").cogroup(stock.groupBy("q", "v")).applyInPandas(run, f"query_id long, vec_id long, score {score_type}")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties going to the smaller id."""
    if scores.dtype == object:  # from ``exact``
        scores = scores.astype(np.int64)
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
