"""Leave measurement: days to years and half-year buckets.

Two bucket rules exist. A single spell uses closed intervals starting at
``k + 0.170``; a person's total starts its half buckets at ``k + 0.171`` (so
exactly 0.170 years, 62 days, is 0 as a total but 0.5 as a spell) and, above
the top bucket, rounds down to a half year instead of giving no bucket.
Both chains are generated from the bounds below rather than written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leavewise.functions.calendar import ColumnLike, _col

# Fractions of a year that open the half-year bucket, close it, and open the
# whole-year bucket; a whole-year bucket closes at the next year plus 0.170.
SPELL_HALF_OPEN = 0.170
TOTAL_HALF_OPEN = 0.171
HALF_CLOSE = 0.594
WHOLE_OPEN = 0.595
WHOLE_CLOSE = 0.170
TOP_WHOLE_YEARS = 5


def annual_rate(days: ColumnLike, days_per_year: int = 365) -> Column:
    """Days as years, rounded half away from zero to three places."""
    return F.round(_col(days) / F.lit(float(days_per_year)), 3)


def _bucket_chain(rate: Column, half_open: float, start: Column) -> Column:
    out = start
    for k in range(TOP_WHOLE_YEARS):
        half_lo, half_hi = round(k + half_open, 3), round(k + HALF_CLOSE, 3)
        whole_lo, whole_hi = round(k + WHOLE_OPEN, 3), round(k + 1 + WHOLE_CLOSE, 3)
        out = out.when(rate.between(F.lit(half_lo), F.lit(half_hi)), F.lit(k + 0.5))
        out = out.when(rate.between(F.lit(whole_lo), F.lit(whole_hi)), F.lit(float(k + 1)))
    return out


def spell_bucket(rate: ColumnLike) -> Column:
    """Half-year bucket of one spell: 0 below 0.170, null above 5.170 or for null."""
    r = _col(rate)
    start = F.when(r < F.lit(SPELL_HALF_OPEN), F.lit(0.0))
    return _bucket_chain(r, SPELL_HALF_OPEN, start).cast("double")


def total_bucket(rate: ColumnLike) -> Column:
    """Half-year bucket of a person's total leave.

    0 for a null rate or up to and including 0.170; above 5.170 the rate is
    rounded to one place and then down to a multiple of 0.5.
    """
    r = _col(rate)
    start = F.when(r.isNull() | (r <= F.lit(SPELL_HALF_OPEN)), F.lit(0.0))
    chain = _bucket_chain(r, TOTAL_HALF_OPEN, start)
    return chain.otherwise(F.floor(F.lit(2.0) * F.round(r, 1)) / F.lit(2.0)).cast("double")


MICROS_PER_DAY = 86_400_000_000


def total_days(days: Column | str) -> Column:
    """Sum of fractional days, added up in whole microseconds.

    Sums of doubles depend on the order of the rows; this one does not.
    """
    micros = F.round((F.col(days) if isinstance(days, str) else days) * F.lit(float(MICROS_PER_DAY)))
    return F.sum(micros.cast("decimal(20,0)")).cast("double") / F.lit(float(MICROS_PER_DAY))
