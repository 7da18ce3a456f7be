"""Cutting a corpus into shards of nearly equal size.

Documents are ordered by a hash of their text and gathered in atomic groups that
a shard boundary never splits, so all copies of a text share a shard. The
smallest capacity with which the groups fit into the wanted number of
contiguous shards is found by binary search, each guess being checked greedily.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.common import stored

# Atomic groups: texts that share the first 16 bits of their hash. Their sizes
# (at most 65,536 numbers, whatever the corpus) are all that the search needs.
GROUP_BITS = 16
# Rows numbered together by one window partition.
ROWS_PER_CELL = 50_000


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Least capacity with which ``sizes``, kept in order, fit into ``shards`` shards."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            start = bisect_right(ends, ends[start] + capacity) - 1
        return start == len(sizes)

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard but the first, no shard being above the smallest capacity.

    Many cuts respect that capacity. Each shard here ends as near as possible to an
    even share of what is left, so one huge group does not empty the others.
    """
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    earliest = [len(sizes)]  # from where on k more shards are enough
    for _ in range(shards):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        aim = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        after = min(bisect_left(ends, aim), len(sizes))
        near = after - 1 if after > start and aim - ends[after - 1] < ends[after] - aim else after
        full = bisect_right(ends, ends[start] + capacity) - 1
        start = min(max(near, earliest[left], start), full)
        cuts.append(start)
    return cuts


def shard_by_size(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Puts every row into one of ``shards`` shards of nearly equal bytes.

    A row's size is the UTF-8 length of its text (0 for null) plus 8 for its id.
    Returns id, size, ``text_crc32`` (null for a null text), ``shard`` and ``slot``,
    the row's place in its shard, from 0 without gaps. Null texts count as copies
    of each other; repeated rows and null ids each keep their own slot; an empty
    table gives an empty result. Other columns are ignored.
    """
    rows = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8).alias("size"),
            F.crc32(F.col(text)).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("text_group"),
        )
    )
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("text_group").collect()
    cuts = cut_points([g["size"] for g in groups], shards)
    firsts = [groups[c]["text_group"] if c < len(groups) else 1 << GROUP_BITS for c in cuts]
    counts = [sum(g["n"] for g in groups[a:b]) for a, b in zip([0, *cuts], [*cuts, len(groups)])]

    shard = sum(((F.col("text_group") >= first).cast("int") for first in firsts), F.lit(0))
    cells = max(counts) // ROWS_PER_CELL + 1
    placed = rows.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).alias("cell")
    )
    in_order = Window.partitionBy("shard").orderBy("cell")
    before = (
        placed.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", (F.sum("count").over(in_order) - F.col("count")).alias("before"))
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(in_cell) - 1)
        .join(before, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
