"""Comparisons under the report's missing-value rule.

The yearly report treats a missing number as lower than every number and equal
to another missing one (and missing text as equal to missing text). Plain SQL
comparisons return null instead, which a filter reads as false, so these
helpers spell the rule out while staying ordinary Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leavewise.functions.calendar import ColumnLike, _col


def differs(a: ColumnLike, b: ColumnLike | object) -> Column:
    """``a <> b`` where missing equals missing and differs from any value."""
    b = _col(b) if isinstance(b, (Column, str)) else F.lit(b)
    return ~_col(a).eqNullSafe(b)


def less_than(a: ColumnLike, b: ColumnLike | object) -> Column:
    """``a < b`` with missing below every value."""
    a = _col(a)
    b = _col(b) if isinstance(b, (Column, str)) else F.lit(b)
    return F.coalesce(a < b, a.isNull() & b.isNotNull())


def at_least(a: ColumnLike, b: ColumnLike | object) -> Column:
    """``a >= b`` with missing below every value and equal to missing."""
    return ~less_than(a, b)


def flag_equals(a: ColumnLike, value: object) -> Column:
    """1 when ``a`` equals ``value``, else 0 (null included)."""
    return _col(a).eqNullSafe(F.lit(value)).cast("int")
