"""Per-key ordering operators: row numbers, first and last rows, neighbours.

Person-level histories are numbered per person by date. A plain window
``row_number() OVER (PARTITION BY key ...)`` sends every row of a key to one
task, so a single placeholder id holding a large share of the rows (vacant
positions, bulk-loaded repeats) would serialise the job. The operators here
keep the work spread out:

* :func:`first_per_key` and :func:`last_per_key` are aggregations of a
  comparable struct, so Spark combines them map-side before the shuffle and a
  hot key costs no more than any other.
* :func:`running_totals` works within (key, month) and adds the totals of the
  key's earlier months, so a large key is shared out by time, at every size alike.
* :func:`number_table` numbers a whole table over a range-partitioned sort: each
  partition counts its own rows and adds the row counts of earlier partitions.
* :func:`number_rows` collapses identical rows first: a group of copies becomes one
  row with a count and is expanded again at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.folding import row_count, unfolded
from leavewise.operators.relational import null_safe_join


# Rows of a key are ordered together within spans of this many microseconds.
SPAN_MICROS = 30 * 86_400_000_000
# Copies of one row are written out this many at a time.
COPIES_AT_ONCE = 10_000


def ordered_struct(order: Sequence[str], payload: Sequence[str]) -> Column:
    """A struct whose natural ordering sorts by ``order`` ascending, nulls last.

    ``min``/``max`` of it pick the first/last row of a group in one
    aggregation; the ``payload`` fields carry the row's values.
    """
    # (is_null, value) pairs make a plain struct comparison sort ascending with
    # nulls last; payload fields only break ties between identical sort values.
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    for c in payload:
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool,
          count_as: str | None) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in payload if c not in order]
    agg = (F.max if largest else F.min)(ordered_struct(ordered, payload)).alias("_pick")
    aggs = [agg]
    if count_as:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"_pick.{c}").alias(c) for c in payload]
    if count_as:
        out.append(F.col(count_as))
    return picked.select(*out)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` ascending, nulls last.

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic. Null keys form one group.
    """
    return _pick(df, keys, order, largest=False, count_as=None)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 count_as: str | None = None) -> DataFrame:
    """The last row of each key by ``order`` ascending, nulls last.

    With ``count_as`` the group's row count is added, which is the row number
    the last row would get from :func:`number_rows`.
    """
    return _pick(df, keys, order, largest=True, count_as=count_as)


def _nulls_last(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _full_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    # Every column takes part in the order, so distinct rows never tie and a
    # recomputed partition is numbered the same way.
    return list(order) + [c for c in df.columns if c not in order and c not in keys]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, str],
    leading: Column,
) -> DataFrame:
    """Adds running sums per key: ``totals`` maps a new column to the column it sums.

    Rows are taken in ``order`` ascending with nulls last, then by all other
    columns; each sum includes the current row. ``leading`` is the first sort
    column in microseconds. Sums run within each month or so of a key, and the
    totals of the key's earlier months are added by a join. Null keys form one group.
    """
    part = [*keys, "_span"]
    spans = df.withColumn("_span", F.floor(leading.cast("double") / F.lit(float(SPAN_MICROS))).cast("long"))
    inside = Window.partitionBy(*part).orderBy(*_nulls_last(_full_order(df, keys, order))).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = spans.withColumns({name: F.sum(src).over(inside) for name, src in totals.items()})
    earlier = Window.partitionBy(*keys).orderBy(F.col("_span").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = spans.groupBy(*part).agg(*[F.sum(src).alias(f"_of_{name}") for name, src in totals.items()]).select(
        *part, *[F.coalesce(F.sum(f"_of_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals]
    )
    joined = null_safe_join(sums, before, part, "inner")
    added = {name: F.col(name) + F.col(f"_before_{name}") for name in totals}
    return joined.withColumns(added).select(*df.columns, *totals)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, leading: Column) -> DataFrame:
    """Numbers each key's rows from 1 by ``order`` ascending, nulls last.

    Rows that tie on ``order`` are ordered by the remaining columns; rows equal
    in every column are copies and take consecutive numbers. ``leading`` is the
    first sort column in microseconds. Null keys form one group.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ended = running_totals(copies, keys, order, {"_end": "_copies"}, leading)
    first = F.col("_end") - F.col("_copies") + 1
    step = F.lit(COPIES_AT_ONCE).cast("long")
    return (
        ended.withColumn("_first", F.explode(F.sequence(first, F.col("_end"), step)))
        .withColumn(name, F.explode(F.sequence(F.col("_first"), F.least(F.col("_end"), F.col("_first") + step - 1))))
        .select(*df.columns, F.col(name).cast("int").alias(name))
    )


def number_table(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Numbers all rows from 1 without gaps in ``order``, and returns them in that order.

    The sorted rows are checkpointed, so their partitions stay as they are. Rows that
    tie on ``order`` are sorted by a hash of their columns, which spreads a large
    group of ties over partitions. A folded table is sorted as it is and then unfolded.
    """
    ties = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    placed = df.orderBy(*order, ties).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row for each partition.
    before = placed.groupBy("_part").agg(F.sum(row_count(placed)).alias("_rows")).select(
        F.col("_part").alias("_of"),
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"),
    )
    rows = unfolded(placed.join(F.broadcast(before), F.col("_part") == F.col("_of")))
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("_part", "_of", "_before")]
    return rows.select((F.col("_before") + in_partition + 1).alias(name), *others)
