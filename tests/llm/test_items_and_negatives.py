"""Benchmark passages, ranked lexical search and hard negatives against brute force, with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leavewise.llm.decontamination import find_passages, remove_passages
from leavewise.llm.hard_negatives import VectorTree, mine_negatives
from leavewise.llm.lexical_search import EXACT, ItemTile, rank_documents
from leavewise.llm.maxscore import top_products


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def find_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents and benchmark items; some documents hold passages of items."""
    draw = random.Random(3)
    words = ["Alpha", "beta", "É", "ß9", "gamma", "the", "of", "x"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([25, 12, 10, 9, 3, 1])] + [(6, ""), (7, None), (8, "?!"), (None, "Some benchmark text without any number at all, ten words long."), (0, None)]
    docs = [(i, text(draw.randint(0, 60))) for i in range(40)]
    docs += [(40 + i, f"({text(7)}{(t or '').upper() if i % 2 else t} end.") for i, (_, t) in enumerate(items)]
    docs += [(90, None), (91, ""), (92, "\U0001F600 the \U0001F600"), (93, "word " * 20_000 + items[0][1]), (None, items[1][1]), docs[41], docs[41], (94, "İ of Kelvin ﬁ")]
    return docs, items


def test_passages_match_brute_force(spark, corpus):
    docs, items = corpus
    clashing = ("row", "words", "place", "key", "items", "gram", "hit", "item", "known")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in clashing})
    listed = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("words", F.lit(1))
    grams: dict[tuple, set] = {}
    for item_id, text in items:
        found = find_words(text)
        n = min(10, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            grams.setdefault(tuple(found[i : i + n]), set()).add(item_id)
    want = []
    for doc_id, text in docs:
        found, hit, named = find_words(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(found) - n + 1):
                if own := grams.get(tuple(found[i : i + n])):
                    hit |= set(range(i, i + n))
                    named |= own - {None}
        want.append((doc_id is None, doc_id or 0, len(found), sorted(hit), sorted(named)))
    got = [
        (r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], [w for s in sorted(r["spans"]) for w in range(s["first"], s["last"] + 1)], sorted(r["items"]))
        for r in find_passages(table, listed).collect()
    ]
    assert sorted(got) == sorted(want) and any(w[3] for w in want)
    assert find_passages(table.limit(0), listed).count() == 0
    assert find_passages(table, listed.limit(0)).where("n_hit > 0").count() == 0


def test_passages_are_cut_out_and_full_documents_dropped(spark):
    passage = "One two, three four five six seven eight nine ten eleven."
    rows = [(1, f"Before it ({passage}) and after it, there is more of the text than of the item."), (2, passage), (3, "Clean: one two three."), (4, None), (3, "Clean: one two three.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    items = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    left = remove_passages(docs, items)
    assert left.columns == docs.columns
    texts = sorted((r["doc_id"], r["text"]) for r in left.collect())
    assert texts == [(1, "Before it.) and after it, there is more of the text than of the item."), (3, rows[2][1]), (3, rows[2][1]), (4, None)]


def test_ranked_documents_match_brute_force(spark, corpus):
    docs, items = corpus
    items = [i for i in items if i[0] is not None]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counts = [(d, Counter(find(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    want = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            size = 75 + 25 * own.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 12 * size)) for t in find(text) if t in own)
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        want += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"held": F.lit(1), "score": F.lit("x")})
    listed = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("number", F.lit(1))
    assert sorted(map(tuple, rank_documents(table, listed).collect())) == sorted(want)
    assert rank_documents(table.limit(0), listed).count() == rank_documents(table, listed.limit(0)).count() == 0


def test_large_weights_are_added_exactly():
    weights = np.full(40, 3e9)
    tile = ItemTile([(0, Counter(range(40)))], weights, 3)
    assert len(tile.cuts) > 2 and 40 * 3e9 * 999_999 > EXACT
    tile.search(np.full((40, 5), 999_999.0), np.array([4, 3, 2, 1, 0]))
    tile.search(np.full((40, 1), 999_999.0), np.array([-1]))
    assert [x.tolist() for x in tile.found[0]] == [[-1, 0, 1], [40 * 3 * 10**9 * 999_999] * 3]


def negatives(rows: list[tuple], every: int) -> list[tuple]:
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label = {i: n for i, _, n in rows}
    found = []
    for a in (i for i in whole if i % every == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            fitting = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fitting[:5], 1)]
    return found


def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((6, 8))
    rows = [(i, [float(x) for x in (centres[i % 6] + draw.standard_normal(8) / 4).astype("float32")], int(draw.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(40)]  # ties
    odd = [rows[5], (None, [1.0], 1), (400, None, 1), (500, [1.0], None), (600, [1.0, None], 1), (700, [float("nan")], 1), (800, [float("inf")], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumns({"row": F.lit(1), "score": F.lit(2)})
    want = negatives(rows, 20)
    assert want and sorted(map(tuple, mine_negatives(table, F.col("vec_id") % 20 == 0).collect())) == sorted(want)
    assert mine_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_tree_passes_over_subtrees_and_misses_nothing():
    draw = np.random.default_rng(9)
    vectors = np.floor(256 * (draw.standard_normal((40, 12))[draw.integers(0, 40, 6_000)] * draw.uniform(0.5, 2, (6_000, 1)) + draw.standard_normal((6_000, 12)) / 50))
    tree = VectorTree(vectors, np.arange(6_000) % 2, np.arange(6_000))
    for q in range(0, 6_000, 500):
        scores = vectors @ vectors[q]
        high = int(np.sort(scores)[-900])
        low = -(-80 * high // 100)
        fitting = [i for i in np.lexsort((np.arange(6_000), -scores)) if i % 2 == 1 and low <= scores[i] <= high]
        ids, found = tree.search(vectors[q], q, 1, True, low, high, 5)
        assert ids.tolist() == fitting[:5] and found.tolist() == scores[fitting[:5]].tolist()


def test_products_above_the_range_of_doubles_are_exact(spark):
    rows = [(i, [float(2**21 + i), 2.0**20 + i * i]) for i in range(60)]
    whole = {i: [int(256 * x) for x in v] for i, v in rows}
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    for r in found:
        assert r["score"] == sum(x * y for x, y in zip(whole[r["query_id"]], whole[r["vec_id"]])) > 2**53
