"""Tables that keep several matches of a lookup as a list.

A lookup with many matches for one key repeats all other columns of the joined rows. A
*folded* table keeps one row instead, with the matches in a list column, so sorts
and shuffles move each row once. :func:`unfolded` writes out one row for each combination
of matches; it needs no shuffle and comes last.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.operators.relational import null_safe_join

# List columns of a folded table start with this.
_LIST = "_matches_of_"


def list_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(_LIST)]


def fold_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Left join that keeps the distinct matches in ``lookup`` as one list, ``name``.

    A missing key matches a missing key. A row without a match gets one match of nulls,
    as in any left join.
    """
    values = [c for c in lookup.columns if c not in keys]
    matches = lookup.groupBy(*keys).agg(F.collect_set(F.struct(*values)).alias(_LIST + name))
    none = F.array(F.struct(*(F.lit(None).cast(lookup.schema[c].dataType).alias(c) for c in values)))
    return null_safe_join(df, matches, keys, "left").withColumn(_LIST + name, F.coalesce(_LIST + name, none))


def matches(name: str) -> Column:
    """The list column that :func:`fold_join` made under ``name``."""
    return F.col(_LIST + name)


def with_matches(df: DataFrame, name: str, changed: Column) -> DataFrame:
    return df.withColumn(_LIST + name, changed)


def row_count(df: DataFrame) -> Column:
    """How many rows each row of ``df`` stands for: 1 in a table that is not folded."""
    sizes = [F.size(c).cast("long") for c in list_columns(df)]
    return reduce(lambda a, b: a * b, sizes, F.lit(1).cast("long"))


def unfolded(df: DataFrame) -> DataFrame:
    """One row for each combination of matches, their values as columns."""
    for c in list_columns(df):
        others = [F.col(f"`{o}`") for o in df.columns if o != c]
        df = df.select(*others, F.explode(c).alias(c)).select(*others, f"{c}.*")
    return df
