"""Relational building blocks shared by the jobs.

Joins here never force a broadcast of a per-person table: the planner (with
adaptive execution) picks the strategy from runtime sizes, and a skewed key is
split by adaptive skew-join handling. Only results with a size bound fixed by
construction (a single row, a capped list) are broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on same-named ``keys`` in which a missing key matches a missing key.

    The key columns of ``right`` are dropped, so the result keeps ``left``'s
    key columns (as ``join(on=[...])`` would). Spark plans ``<=>`` as an
    ordinary hash or sort-merge join key.
    """
    r = right
    renamed = {k: f"_r_{k}" for k in keys}
    r = r.withColumnsRenamed(renamed)
    conds = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    cond = reduce(lambda a, b: a & b, conds)
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*renamed.values())


def anti_join_not_in(df: DataFrame, key: str, excluded: DataFrame, excluded_key: str) -> DataFrame:
    """``WHERE key NOT IN (SELECT excluded_key FROM excluded)`` with SQL null rules.

    Under those rules a single null in the excluded set makes the test unknown
    for every row, and a null ``key`` passes only when the set is empty. The
    anti-join itself runs as an ordinary shuffled join on non-null keys; the
    null cases are settled by one scalar subquery over the excluded set
    (null when it is empty, 2 when it holds a null, else 1).
    """
    keys = excluded.select(F.col(excluded_key).alias("_k"))
    kept = df.join(keys.where(F.col("_k").isNotNull()), df[key] == F.col("_k"), "left_anti")
    state = keys.select(F.max(F.when(F.col("_k").isNull(), 2).otherwise(1))).scalar()
    return kept.where(state.isNull() | ((state == F.lit(1)) & F.col(key).isNotNull()))


def rows_at_group_min(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the smallest non-null ``col`` of their key.

    Ties all survive; a key whose values are all null keeps every row. The
    minimum is a map-side-combined aggregate joined back, so a large key does
    not need one task holding all its rows.
    """
    mins = df.groupBy(*keys).agg(F.min(col).alias("_min"))
    joined = null_safe_join(df, mins, keys, "inner")
    return joined.where(F.col("_min").isNull() | (F.col(col) == F.col("_min"))).drop("_min")


def duplicate_audit(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows whose non-null ``key`` occurs on more than one row, with that count.

    ``df`` holds no row twice, as a roster does; so whoever only counts the result
    reads nothing but the keys.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))
    return df.join(counts, key, "inner").select(*df.columns, count_name)
