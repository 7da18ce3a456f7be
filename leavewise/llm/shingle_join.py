"""Linking documents whose sets of word n-grams overlap strongly.

The join looks for documents that occur often enough in the inverted lists of
another document's n-grams (a T-occurrence search):

1. Every text becomes a set of hashed n-grams. Equal sets are joined at once.
2. The short inverted lists are searched on the cluster. Each set shows only its first
   n-grams in an order that is the same for all sets; linked sets have a number of
   these in common. The lists of the n-grams shown are read from the shortest on, and
   only so many of each set's that two linked sets must meet in one. Long lists, such
   as those of a licence text that many documents carry, are hardly ever read.
3. Sets that meet are gathered in blocks, and each block is searched exactly with
   DivideSkip: short lists are merged with a heap, long ones probed by bisection.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby, pairwise
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.common import likely_in, stored
from leavewise.operators.components import connected_components

WORDS = 4
PERCENT = 85
# Linked sets have at least this percentage of their n-grams in common among those shown.
# A higher one shuffles more n-grams, but lets fewer sets meet by chance.
COMMON_PERCENT = 10
# A block with more sets or n-grams than this is searched in pairs of parts.
PART_SETS = 1_000
PART_SHINGLES = 1_000_000

TEXTS_AT_ONCE = 32
_SLICE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x2545F4914F6CDD1B)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Value of each byte (A-Z as a-z), white space, powers of the base and of its inverse."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    values[space] = 0
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    powers = lambda x: np.concatenate(([np.uint64(1)], np.cumprod(np.full(_SLICE, x, np.uint64))))
    return values, space, powers(_BASE), powers(inverse)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where it begins; A-Z count as a-z, words end at ASCII white space."""
    values, is_space, powers, inverses = _tables()
    data, found, begins, start = np.frombuffer(text, np.uint8), [], [], 0
    while start < len(data):
        part = data[start : start + _SLICE]
        if start + len(part) < len(data):
            spaces = np.flatnonzero(is_space[part])
            if not len(spaces):  # one word longer than a slice
                end = start + _SLICE + int(np.argmax(np.append(is_space[data[start + _SLICE :]], True)))
                total = np.uint64(0)
                for at in range(start, end, _SLICE):
                    piece = values[data[at : min(at + _SLICE, end)]]
                    total = _mix(np.array([total + (piece * powers[: len(piece)]).sum(dtype=np.uint64)]))[0]
                found.append(np.array([total], np.uint64))
                begins.append(np.array([start]))
                start = end
                continue
            part = part[: spaces[-1] + 1]
        space = is_space[part]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(values[part] * powers[: len(part)], dtype=np.uint64)))
        found.append(_mix((sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]]))
        begins.append(edges[::2] + start)
        start += len(part)
    return np.concatenate([*found, np.empty(0, np.uint64)]), np.concatenate([*begins, np.empty(0, np.int64)])


def _ngrams(hashed: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    total = np.full(max(len(hashed) - size + 1, 0), np.uint64(size))
    for i in range(size if len(total) else 0):
        total = _mix(total + hashed[i : len(total) + i])
    return total.view(np.int64)


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, its number of words and the result of :func:`shingles`.

    Texts are hashed some at a time, as most are short.
    """
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        bodies = [(t or "").encode("utf-8", "surrogatepass") for t in texts[start : start + TEXTS_AT_ONCE]]
        hashed, begins = word_hashes(b" ".join(bodies))
        cuts = np.searchsorted(begins, np.cumsum([0, *(len(b) + 1 for b in bodies)])).tolist()
        runs = _ngrams(hashed, words)
        for low, high in pairwise(cuts):
            n = high - low
            found = np.sort(runs[low : high - words + 1] if n >= words else _ngrams(hashed[low:high], n) if n else runs[:0])
            yield n, found[np.append(True, found[1:] != found[:-1])] if n else found


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; of a shorter text, one for all its words."""
    return next(shingle_sets([text], words))[1]


def _arrow_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def _shown(found: np.ndarray, percent: int) -> np.ndarray:
    """What a set shows to the cluster-wide search: its first n-grams in order of their hashes.

    Linked sets of n and m n-grams, m the smaller, have ``percent`` % of n in common. All
    but ``(100 - percent)`` % of either set are therefore common ones, and the first k
    common ones stand within that many places plus k. Both sets show at least the first
    ``COMMON_PERCENT * m // 100 + 1``.
    """
    n = len(found)
    return found[: n * (100 - percent) // 100 + n * COMMON_PERCENT // 100 + 1]


def _sets(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                counts, found = zip(*shingle_sets(part.column(1).to_pylist(), words))
                keys = [int(_mix(f.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) if len(f) else None for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counts, pa.int64()), pa.array([len(f) for f in found], pa.int64()), pa.array(keys, pa.int64()), _arrow_lists([_shown(f, percent) for f in found])],
                    ["doc_id", "text_key", "n_words", "n_shingles", "set_key", "shown"],
                )

    return run


def divide_skip(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that tie each set of a block to the first of all sets that it is linked with.

    For each set, the longest inverted lists are put aside. The others are merged
    with a heap, and sets that occur in them often enough are probed in the long
    lists. A pair already tied by other links is not looked at again, and the largest
    group needs no search of its own: whoever is linked with it will find it.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    names, grams = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(n), sizes)
    order = np.lexsort((owners, grams))
    places, owners = grams[order] * n + owners[order], owners[order]
    begins = np.searchsorted(places, np.arange(len(names) + 1) * n)
    own = np.split(grams, np.cumsum(sizes)[:-1])
    group = np.arange(n)
    searched = np.zeros(n, bool)
    while True:
        members = np.bincount(group, minlength=n)
        largest = members.argmax()
        left = np.flatnonzero(~searched & ((group != largest) | (members[largest] == 1)))
        if not len(left) or members[largest] == n:
            first = np.full(n, n)
            np.minimum.at(first, group, np.arange(n))
            return [(i, f) for i, f in enumerate(first[group].tolist()) if i != f]
        q = left[0]
        searched[q] = True
        mine = own[q]
        lengths = begins[mine + 1] - begins[mine]
        mine = mine[np.argsort(lengths, kind="stable")]
        needed = -(-percent * len(mine) // 100)
        long = min(needed - 1, int(needed / (0.0085 * log2(lengths.max() + 1) + 1)))
        short = [owners[begins[g] : begins[g + 1]].tolist() for g in mine[: len(mine) - long] if begins[g + 1] - begins[g] > 1]
        counts = [(s, sum(1 for _ in same)) for s, same in groupby(merge(*short))]
        found = np.array([c for c in counts if c[1] >= needed - long and group[c[0]] != group[q]], np.int64).reshape(-1, 2)
        if not len(found):
            continue
        others, overlap = found.T
        if long:
            probes = mine[len(mine) - long :, None] * n + others
            at = np.minimum(np.searchsorted(places, probes), len(places) - 1)
            overlap = overlap + (places[at] == probes).sum(axis=0)
        for other in others[100 * overlap >= percent * (len(mine) + sizes[others] - overlap)]:
            if group[other] != group[q]:
                group[group == group[other]] = group[q]


def _search_block(words: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        # One text of each set, the smallest key first, so that links lead to it.
        texts = dict(sorted(zip(block["set_key"].to_pylist(), block["text"].to_pylist())))
        keys = list(texts)
        links = divide_skip([found for _, found in shingle_sets(list(texts.values()), words)], percent)
        return pa.table({"a": pa.array([keys[i] for i, _ in links], pa.int64()), "b": pa.array([keys[j] for _, j in links], pa.int64())})

    return run


def link_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns, for each row of ``docs``: id, ``text_key`` (hash of the text),
    ``n_words``, ``n_shingles``, ``component_id``, the smallest id reachable by links, and
    ``group_key``, which names the group also where no row of it has an id. A text
    without words has no n-grams, is linked with nothing and has a null ``group_key``;
    repeated rows and copies are linked; a row with a null id has a null component
    unless it is linked with other ids. An empty table gives an empty result; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    schema = "doc_id long, text_key long, n_words long, n_shingles long, set_key long, shown array<long>"
    sets = stored(texts.mapInArrow(_sets(words, percent), schema))

    # The inverted lists that more than one distinct set is in, and each set's shortest.
    distinct = sets.where("set_key IS NOT NULL").select("set_key", "n_shingles", "shown").dropDuplicates(["set_key"])
    smallest = F.floor((F.col("n_shingles") * percent + 99) / 100)  # n-grams of the smallest set that can be linked
    least = (F.floor(smallest * COMMON_PERCENT / 100) + 1).cast("int")
    postings = distinct.select("set_key", least.alias("least"), F.explode("shown").alias("gram"))
    shared = postings.withColumn("length", F.count("*").over(Window.partitionBy("gram"))).where("length > 1")
    of_set = Window.partitionBy("set_key")
    short = (
        shared.withColumn("n_shared", F.count("*").over(of_set))
        .where("n_shared >= least")
        .withColumn("place", F.row_number().over(of_set.orderBy("length", "gram")))
        .where("place <= n_shared - least + 1")
        .select("gram", "set_key")
    )
    first = F.first("set_key").over(Window.partitionBy("gram").orderBy("set_key"))
    meetings = short.select(first.alias("a"), F.col("set_key").alias("b")).where("a != b").distinct()
    blocks = connected_components(meetings).select(F.col("node").alias("set_key"), F.col("component").alias("block"))

    # One text of each set in a block, in every pair of parts that its part is in.
    one_of = sets.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.first("n_shingles").alias("n"))
    members = blocks.join(one_of, "set_key")
    parts = F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n") / PART_SHINGLES)).cast("int")
    wanted = stored(
        members.join(members.groupBy("block").agg(parts.alias("parts")), "block")
        .withColumn("part", F.pmod(F.xxhash64("set_key", F.lit(3)), F.col("parts")).cast("int"))
        .select("set_key", "block", "parts", "part", "one.doc_id", "one.text_key")
    )
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    gathered = (
        likely_in(texts, wanted, ["doc_id", "text_key"]).join(wanted, same)
        .select("set_key", "block", "parts", "part", "text", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
        .where("other != part OR parts = 1")
        .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "set_key", "text")
    )
    links = gathered.groupBy("block", "low", "high").applyInArrow(_search_block(words, percent), "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("set_key"), "component")

    least = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    joined = least.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(lowest, "component").select("set_key", "component_id", F.col("component").alias("group_key"))
    return sets.join(named, "set_key", "left").select("doc_id", "text_key", "n_words", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_key")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group of linked documents.

    ``words`` and ``percent`` say what is linked, as in ``link_documents``. All columns
    are kept. Of repeated rows one stays; of a group without any id one text stays.
    """
    linked = link_documents(docs, id_column, text, words, percent)
    alone = F.when(F.col("component_id").isNull(), F.coalesce("group_key", "text_key"))
    chosen = linked.groupBy("component_id", alone.alias("alone")).agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("_first")).select(F.struct("_first.doc_id", "_first.text_key").alias("_one"))
    # As one column, the key serves the join and the removal of repeats with a single shuffle of the texts.
    rows = docs.withColumn("_one", F.struct(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key")))
    return rows.join(chosen, "_one", "left_semi").dropDuplicates(["_one"]).drop("_one")
