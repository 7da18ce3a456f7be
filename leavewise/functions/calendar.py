"""Academic-calendar and date-arithmetic column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ay_fall(d: ColumnLike, start_month: int) -> Column:
    """Calendar year in which the academic year holding ``d`` began.

    The year of ``d``, less one when ``d`` falls before ``start_month``. Null for
    a null date.
    """
    d = _col(d)
    return (F.year(d) - (F.month(d) < F.lit(start_month)).cast("int")).cast("int")


def ay_label(fall_year: ColumnLike) -> Column:
    """Text label ``'<y> - <y+1>'`` of the academic year starting in ``fall_year``."""
    y = _col(fall_year)
    return F.concat(y.cast("string"), F.lit(" - "), (y + F.lit(1)).cast("string"))


def semester(d: ColumnLike, start_month: int, when_null: str | None) -> Column:
    """``'SPRING'`` before ``start_month``, else ``'FALL'``; ``when_null`` for a null date."""
    d = _col(d)
    out = F.when(F.month(d) < F.lit(start_month), F.lit("SPRING")).when(
        d.isNotNull(), F.lit("FALL")
    )
    if when_null is not None:
        out = out.otherwise(F.lit(when_null))
    return out


def add_months_keep_end(ts: ColumnLike, months: ColumnLike | int) -> Column:
    """Adds whole months to a timestamp as calendar arithmetic does in ledgers.

    A day that does not exist in the target month becomes that month's last day,
    and the last day of a month stays the last day of the month (so 2018-02-28
    plus 72 months is 2024-02-29). The time of day is kept.
    """
    ts = _col(ts)
    n = F.lit(months) if isinstance(months, int) else _col(months)
    day = F.to_date(ts)
    shifted = F.add_months(day, n)
    target = F.when(day == F.last_day(day), F.last_day(shifted)).otherwise(shifted)
    return F.timestamp_add("DAY", F.datediff(target, day), ts)


def fractional_days(begin: ColumnLike, end: ColumnLike) -> Column:
    """``end - begin`` in days, fractional for times of day, negative when reversed."""
    micros = F.timestamp_diff("MICROSECOND", _col(begin), _col(end))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def midnight(year: ColumnLike | int, month: int, day: int) -> Column:
    """Timestamp (no time zone) at midnight of the given day."""
    y = F.lit(year) if isinstance(year, int) else _col(year)
    return F.make_timestamp_ntz(y, F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0))


def micros_since_epoch(ts: ColumnLike) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp: a sortable number."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts))
