"""Packing documents into training sequences of fixed length.

Best fit with conflicts: a document goes into the open bin that it fills most
tightly, unless the bin already holds a document of the same source or of the same
group of copies; then the next tightest bin is tried, and so on. Bins are ordered by
the room left and carry bitmaps of their sources and groups of copies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = 2_048
# Documents packed together in one task, each task having a random share of all sources.
ROWS_PER_TASK = 20_000


def best_fit(items: Iterable[tuple[int, int, int]], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item (length, source bit, copy-group bit), in order.

    Bits are powers of two, or 0 for what conflicts with nothing.
    """
    # By room left: bins with the same bitmaps together, as they accept the same items.
    open_bins: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some open bin has exactly r units left
    places, bins = [], 0
    for length, source, copies in items:
        left, key = rooms >> length << length, None
        while left:
            room = (left & -left).bit_length() - 1
            key = next((k for k in open_bins[room] if not (k[0] & source or k[1] & copies)), None)
            if key is not None:
                break
            left &= left - 1
        if key is not None:
            same = open_bins[room][key]
            number = same.pop()
            if not same:
                del open_bins[room][key]
                if not open_bins[room]:
                    rooms ^= 1 << room
        else:
            room, key, number = capacity, (0, 0), bins
            bins += 1
        places.append((number, capacity - room))
        if room > length:
            open_bins[room - length].setdefault((key[0] | source, key[1] | copies), []).append(number)
            rooms |= 1 << room - length
    return places


def _bits(values: pd.Series, shared_only: bool) -> list[int]:
    """A power of two for each distinct value; 0 for null, and for values seen once if asked."""
    counts = Counter(v for v in values if not pd.isna(v))
    bits = {v: 1 << i for i, v in enumerate(v for v, n in counts.items() if n > 1 or not shared_only)}
    return [bits.get(v, 0) if not pd.isna(v) else 0 for v in values]


def pack(docs: DataFrame, length: str, source: str = "source", copies: str | None = None, id_column: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Places every document of ``docs`` in bins of ``capacity`` units.

    ``length`` names the column with a document's units and ``copies`` one that equal
    or nearly equal documents share. A document longer than a bin is cut: its full
    pieces fill bins of their own. Returns ``bin`` (long), ``offset`` in the bin,
    ``doc_id``, ``piece``, ``piece_start`` and ``piece_length``, a row for each piece.
    Null or zero lengths take no room and have one piece of length 0 in bin null.
    Null sources and copy groups conflict with nothing; repeated rows are documents
    of their own; an empty table gives an empty result.
    """
    group = F.col(copies) if copies else F.lit(None).cast("long")
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"),
        F.col(source).cast("string").alias("source"), F.xxhash64(group).alias("copies_key"), group.isNull().alias("single"),
    ).withColumn("copies", F.when(~F.col("single"), F.col("copies_key"))).drop("copies_key", "single")
    tasks = rows.count() // ROWS_PER_TASK + 1

    def run(part: pd.DataFrame) -> pd.DataFrame:
        # Longest rests first, which leaves the fewest gaps.
        part = part.assign(rest=part["length"] % capacity, full=part["length"] // capacity)
        part = part.sort_values(["rest", "doc_id", "length", "source", "copies"], ascending=[False, True, True, True, True], ignore_index=True)
        rests = part[part["rest"] > 0]
        placed = best_fit(zip(rests["rest"].tolist(), _bits(rests["source"], False), _bits(rests["copies"], True)), capacity)
        bins = 1 + max((b for b, _ in placed), default=-1)
        out = [(b, o, d, f, f * capacity, r) for (b, o), d, f, r in zip(placed, rests["doc_id"], rests["full"], rests["rest"], strict=True)]
        for doc_id, full in zip(part["doc_id"], part["full"].tolist()):
            out.extend((bins + i, 0, doc_id, i, i * capacity, capacity) for i in range(full))
            bins += full
        out.extend((None, 0, d, 0, 0, 0) for d in part.loc[part["length"] == 0, "doc_id"])
        table = pd.DataFrame(out, columns=["bin", "offset", "doc_id", "piece", "piece_start", "piece_length"]).astype({"bin": "Int64", "doc_id": "Int64"})
        table.insert(0, "task", part["task"].iloc[0] if len(part) else 0)
        return table

    dealt = rows.withColumn("task", F.pmod(F.xxhash64("doc_id", "length", "source", "copies"), F.lit(tasks)))
    found = dealt.groupBy("task").applyInPandas(run, "task long, bin long, offset long, doc_id long, piece long, piece_start long, piece_length long")
    # Bins are numbered within a task; the task number in the high bits makes them unique.
    return found.select((F.shiftleft("task", 32) + F.col("bin")).alias("bin"), "offset", "doc_id", "piece", "piece_start", "piece_length")
