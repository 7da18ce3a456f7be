"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Each block of vectors is kept in a multiway hyperplane tree. A node has a number of
split points, and every vector belongs to the subtree of the nearest one. For each
split point the node stores the range of its distances to the members of every
subtree. The vectors wanted lie in an annulus around the anchor, between the distances
that the highest and the lowest score allowed stand for; a subtree is passed over if
some split point's range shows that none of its members can be there. Leaves are
searched exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.common import stored
from leavewise.llm.vectors import QUERIES_PER_BLOCK, VECTORS_PER_BLOCK, best, exact, matrix, usable

SPLIT_POINTS = 16
LEAF = 1_024
# Share of the largest distance by which bounds are widened against rounding.
SLACK = 1e-6


@dataclass
class Node:
    """An inner node of the tree; a leaf is a range of positions instead."""

    points: np.ndarray  # split points, one a row
    nearest: np.ndarray  # nearest[i, j], farthest[i, j]: from split point i to members of subtree j
    farthest: np.ndarray
    subtrees: list[Node | slice]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def grow(points: np.ndarray, members: np.ndarray, order: list[int], seed: int = 1) -> Node | slice:
    """The tree of the rows ``members`` of ``points``; appends them to ``order``, leaf by leaf."""

    def leaf() -> slice:
        order.extend(members.tolist())
        return slice(len(order) - len(members), len(order))

    if len(members) <= LEAF:
        return leaf()
    # Split points far from each other, out of a few random members.
    drawn = points[np.random.default_rng(seed).choice(members, 3 * SPLIT_POINTS, replace=False)]
    apart = _distances(drawn, drawn)
    chosen = [0]
    while len(chosen) < SPLIT_POINTS:
        chosen.append(int(apart[chosen].min(axis=0).argmax()))
    split = drawn[chosen]
    distances = _distances(points[members], split)
    own = distances.argmin(axis=1)
    groups = [own == j for j in np.unique(own)]
    if len(groups) == 1:  # copies of one vector
        return leaf()
    return Node(
        split, np.array([distances[g].min(axis=0) for g in groups]).T, np.array([distances[g].max(axis=0) for g in groups]).T,
        [grow(points, members[g], order, seed + 1) for g in groups],
    )


class VectorTree:
    """Vectors with labels, searched for the highest inner products within a window of scores."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        # One more component makes all vectors equally long, so that an inner product
        # fixes a distance.
        plain = vectors.astype(float)
        squares = (plain**2).sum(axis=1)
        self.square = squares.max()
        order: list[int] = []
        self.root = grow(np.column_stack((plain, np.sqrt(np.maximum(self.square - squares, 0)))), np.arange(len(ids)), order)
        self.vectors, self.labels, self.ids = vectors[order], labels[order], ids[order]

    def search(self, query: np.ndarray, query_id: int, label: int, same: bool, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best with a score from ``low`` to ``high``.

        Only vectors with ``label``, or only others, take part; never ``query_id``.
        """
        point = np.append(query.astype(float), 0.0)[None, :]
        reach = float((point**2).sum()) + self.square
        slack = SLACK * (reach**0.5 + 1)
        radius = lambda score: max(0.0, reach - 2 * float(score)) ** 0.5 if abs(score) != np.inf else (0.0 if score > 0 else np.inf)
        inner, outer = radius(high) - slack, radius(low) + slack
        at, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        left: list[tuple[float, Node | slice]] = [(0.0, self.root)]
        while left:
            least, node = left.pop()
            if least > outer:
                continue
            if isinstance(node, Node):
                own = _distances(node.points, point)
                nearest = np.maximum(node.nearest - own, own - node.farthest).max(axis=0)
                farthest = (node.farthest + own).min(axis=0)
                open_ones = np.flatnonzero((nearest <= outer) & (farthest >= inner))
                # The nearest is searched first, which narrows the annulus for the others.
                left.extend((nearest[j], node.subtrees[j]) for j in open_ones[np.argsort(-nearest[open_ones], kind="stable")])
                continue
            found = self.vectors[node] @ query
            fitting = ((self.labels[node] == label) == same) & (self.ids[node] != query_id) & (found >= low) & (found <= high)
            at, scores = np.append(at, node.start + np.flatnonzero(fitting)), np.append(scores, found[fitting])
            top = best(scores, self.ids[at], k)
            at, scores = at[top], scores[top]
            if len(at) == k:
                low = scores[-1]
                outer = radius(low) + slack
        return self.ids[at], scores


def _search(asked: pd.DataFrame, held: pd.DataFrame, k: int, percent: int | None) -> pd.DataFrame:
    """Searches one block of vectors for one block of anchors.

    Without ``percent``, for vectors of an anchor's label. Otherwise for others, once
    for each of the anchor's positives, whose scores are the upper ends of the windows.
    """
    rows = []
    if len(asked) and len(held):
        width = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
        queries, vectors = exact(matrix(asked["vector"], width), matrix(held["vector"], width))
        tree = VectorTree(vectors, held["label"].to_numpy(), held["vec_id"].to_numpy())
        for query, row in zip(queries, asked.itertuples()):
            find = partial(tree.search, query, row.vec_id, row.label, percent is None)
            if percent is None:
                windows = [(-1, 0, find(-np.inf, np.inf, k))]
            else:
                windows = [(of, high, find(-(-percent * high // 100), high, k)) for of, high in zip(row.positives.tolist(), row.scores.tolist())]
            rows.extend((row.vec_id, of, high, found_id, int(s)) for of, high, found in windows for found_id, s in zip(*found))
    return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"], dtype="int64")


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    Components become ``floor(scale * x)``, and a score is the integer inner product
    with the anchor. An anchor's positives are the ``positives`` best other rows of
    its label. For each of them, the ``negatives`` best rows of other labels are
    returned that score no more than it and at least ``percent`` % of it: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Equal scores are ranked by ascending id. ``is_anchor`` is a
    condition on ``vec_id``.

    Rows with a null id, label or vector, or with a null or non-finite component, take
    no part. Of repeated ids one row counts, the least; shorter vectors are filled
    with zeros; an empty table gives an empty result; other columns are ignored.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(id_column, vector) & F.col(label).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.struct(whole.alias("vector"), F.col(label).cast("long").alias("label")).alias("row")
    )
    single = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.vector", "row.label"))
    sizes = single.agg(F.count("*"), F.count_if(is_anchor)).first()
    anchor_blocks, vector_blocks = sizes[1] // QUERIES_PER_BLOCK + 1, sizes[0] // VECTORS_PER_BLOCK + 1
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stock = single.withColumn("v", block(vector_blocks, 2)).withColumn("a", every(anchor_blocks))

    def search(anchors: DataFrame, k: int, percent: int | None) -> DataFrame:
        asked = anchors.withColumn("a", block(anchor_blocks, 1)).withColumn("v", every(vector_blocks))
        asked = asked.toDF(*asked.columns)  # columns of its own, apart from those of ``stock``
        found = asked.groupBy("a", "v").cogroup(stock.groupBy("a", "v")).applyInPandas(
            lambda left, right: _search(left, right, k, percent), "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
        )
        best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    anchors = single.where(is_anchor)
    own = search(anchors, positives, None).groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
    with_positives = anchors.join(own, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "vector", "label", F.col("found.vec_id").alias("positives"), F.col("found.score").alias("scores")
    )
    return search(with_positives, negatives, percent).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
