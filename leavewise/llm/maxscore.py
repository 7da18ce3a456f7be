"""Exact top-k search by inner product with MaxScore.

Each dimension of a quantised vector is a term, with two posting lists: vectors with
a positive and with a negative impact. A query's terms are ordered by the most they
can add to a score. Terms whose bounds together cannot reach the score of the
k-th best so far are non-essential: a vector in no essential list is never looked at,
and the others are probed term by term only while they can still compete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.vectors import best, exact, search_blocks, usable

# Vectors scored together before the score to beat is raised.
STEP = 2_048
# Terms probed before vectors that can no longer compete are dropped.
PROBES = 8


def search_postings(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and exact scores of its ``k`` best vectors, ids ascending."""
    queries, vectors = exact(queries, vectors)
    parts = [vectors[i : i + STEP] for i in range(0, len(vectors), STEP)]
    highest = [np.maximum(p.max(axis=0), 0) for p in parts]
    lowest = [np.minimum(p.min(axis=0), 0) for p in parts]
    by_term = [np.ascontiguousarray(p.T) for p in parts]
    out = []
    for query, query_id in zip(queries, query_ids):
        at, scores = np.empty(0, np.int64), np.empty(0)
        for number, lists in enumerate(by_term):
            bounds = np.maximum(query * highest[number], query * lowest[number])
            order = np.argsort(-bounds, kind="stable")
            # rest[i]: the most that terms from the i-th on can add.
            rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
            beat = scores[-1] if len(scores) == k else -np.inf
            essential = int(np.argmax(rest < beat)) if (rest < beat).any() else len(order)
            if not essential:
                continue
            alive, reached, done = None, None, 0
            while done < len(order):
                upto = min(len(order), max(done + PROBES, essential if alive is None else 0))
                terms = order[done:upto]
                if alive is None:
                    values = lists[terms]
                    reached = query[terms] @ values
                    alive = np.arange(lists.shape[1])
                    if essential < len(order):
                        alive = np.flatnonzero((((values[:essential] > 0) & (query[terms[:essential], None] > 0)) | ((values[:essential] < 0) & (query[terms[:essential], None] < 0))).any(axis=0))
                        reached = reached[alive]
                else:
                    reached = reached + query[terms] @ lists[terms[:, None], alive]
                done = upto
                if beat > -np.inf:
                    competing = reached + rest[done] >= beat
                    alive, reached = alive[competing], reached[competing]
                    if not len(alive):
                        break
            alive = alive + number * STEP
            other = ids[alive] != query_id
            at, scores = np.append(at, alive[other]), np.append(scores, reached[other])
            top = best(scores, at, k)
            at, scores = at[top], scores[top]
        out.append((at, scores))
    return out


def top_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products for rows whose id is divisible by ``every``.

    Components become ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with fewer than
    ``k`` other rows gets them all. Rows with a null id or vector, or with a null or
    non-finite component, take no part. Of repeated ids one vector counts.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(id_column, vector)).select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("vector"))
    return search_blocks(rows, F.col("vec_id") % every == 0, k, search_postings, "long")
