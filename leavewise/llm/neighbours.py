"""Approximate nearest neighbours by collision counting.

Every vector is projected on a number of random lines, and each line keeps its
projections in a sorted array. A query opens a window around its own projection on
every line. Vectors found in the windows of enough lines collide with the query and
are verified exactly. While too few have been verified, all windows are widened
(virtual rehashing). Vectors of very different lengths are searched apart, as one long
vector would otherwise hide the differences among the others.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.vectors import best, search_blocks, usable

LINES = 64
# Share of the lines on which a vector has to collide.
THRESHOLD = 0.75
# Windows widen until this share of a block, and at least this many per result, is verified.
VERIFIED_SHARE = 0.07
VERIFIED_PER_RESULT = 10
# Half a first window, in standard deviations of a line, and its growth at each step.
FIRST_WINDOW = 1.6
WIDENING = 1.1
# Vectors are searched together if their lengths differ by less than this factor.
LENGTH_RATIO = 1.25


def search_lengths(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and inner products of the nearest vectors found.

    Every group of vectors of similar length has windows of its own, and the best of
    all groups are merged. Groups so small that windows would end up holding them whole
    are verified together.
    """
    largest = np.abs(vectors).max(axis=1)
    lengths = np.log(largest) + np.log(((vectors / largest[:, None]) ** 2).sum(axis=1)) / 2
    group = ((lengths.max() - lengths) / np.log(LENGTH_RATIO)).astype(int)
    _, group, sizes = np.unique(group, return_inverse=True, return_counts=True)
    large = sizes >= VERIFIED_PER_RESULT * k
    members = [np.flatnonzero(group == g) for g in np.flatnonzero(large)]
    found = [search_windows(queries, query_ids, vectors[at], ids[at], k) for at in members]
    if not large.all():
        at = np.flatnonzero(~large[group])
        few, few_ids = vectors[at], ids[at]
        members.append(at)
        found.append([verify(query, few, few_ids, np.flatnonzero(few_ids != query_id), k) for query, query_id in zip(queries, query_ids)])
    out = []
    for per_group in zip(*found):
        at = np.concatenate([own[places] for own, (places, _) in zip(members, per_group)])
        scores = np.concatenate([scores for _, scores in per_group])
        top = best(scores, ids[at], k)
        out.append((at[top], scores[top]))
    return out


def verify(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, found: np.ndarray, k: int, room: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the positions ``found`` and their exact scores; ``room`` holds the copied rows."""
    rows = np.take(vectors, found, axis=0, out=None if room is None else room[: len(found)], mode="clip")
    # einsum adds in one fixed order, so a pair's score does not depend on its block.
    scores = np.einsum("ij,j->i", rows, query)
    top = best(scores, ids[found], k)
    return found[top], scores[top]


def search_windows(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The search of :func:`search_lengths` in one group of vectors."""
    # One more component makes all norms equal, so the largest product is the nearest.
    # Scaled numbers have squares within the range of doubles.
    scaled = vectors / np.abs(vectors).max()
    asked = queries / np.abs(queries).max(axis=1)[:, None]
    squares = (scaled**2).sum(axis=1)
    filled = np.column_stack((scaled, np.sqrt(np.maximum(squares.max() - squares, 0))))
    lines = np.random.default_rng(3).standard_normal((LINES, filled.shape[1]))
    projected = filled @ lines.T
    order = np.argsort(projected, axis=0, kind="stable").T
    ranked = np.take_along_axis(projected.T, order, axis=1)
    # Place of every vector in each sorted array: a window is a range of places.
    places = np.empty(order.shape, np.uint16 if len(vectors) < 1 << 16 else np.uint32)
    np.put_along_axis(places, order, np.arange(len(vectors), dtype=places.dtype)[None, :], axis=1)
    spread = projected.std(axis=0) + 1e-12
    norms = np.sqrt((asked**2).sum(axis=1))
    centres = (asked * (np.sqrt(squares.max()) / norms)[:, None]) @ lines[:, :-1].T

    @lru_cache(maxsize=None)
    def windows(step: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of all queries begin and end on each line, ``step`` times widened."""
        half = spread * FIRST_WINDOW * WIDENING**step
        edge = lambda side, x: np.array([np.searchsorted(r, c, side) for r, c in zip(ranked, x.T)]).T
        return edge("left", centres - half), edge("right", centres + half)

    enough = min(len(vectors), int(VERIFIED_SHARE * len(vectors)) + VERIFIED_PER_RESULT * k)
    needed = int(np.ceil(THRESHOLD * LINES))
    shifted, inside, taken = np.empty_like(places), np.empty(places.shape, bool), np.empty_like(vectors)
    out = []
    for number, (query, query_id) in enumerate(zip(queries, query_ids)):
        for step in count():
            low, high = (edge[number] for edge in windows(step))
            # Places below the window wrap around and compare as large numbers.
            np.subtract(places, low.astype(places.dtype)[:, None], out=shifted)
            np.less(shifted, (high - low).astype(places.dtype)[:, None], out=inside)
            found = np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= needed)
            if len(found) >= enough or (low == 0).all() and (high == len(vectors)).all():
                break
        out.append(verify(query, vectors, ids, found[ids[found] != query_id], k, taken))
    return out


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for rows whose id is divisible by ``every``.

    Nearness is the inner product in double precision. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a query
    with fewer than ``k`` other rows gets them all. Rows with a null id, a null or zero
    vector, or a null or non-finite component take no part. Of repeated ids one
    vector counts.
    """
    zero = ~F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable(id_column, vector)).where(~zero).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    )
    return search_blocks(rows, F.col("vec_id") % every == 0, k, search_lengths, "double")
