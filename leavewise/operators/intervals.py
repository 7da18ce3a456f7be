"""Interval questions on leave spells, answered with sweep lines instead of pairs.

Comparing every spell of an employee with every other spell grows with the
square of the employee's spells, and one placeholder id can hold a large share
of them. Both questions here are answered from running totals over the
employee's spell ends sorted in time (:func:`running_totals`), which are
parallel even for a hot key:

* how many other spells overlap a spell, and by how many days, follows from
  counts and sums of the starts before its end and the ends up to its start;
* the length of the union of an employee's spells is the sum of the times at
  which the number of open spells drops to zero, less those at which it rises
  from zero.

Times are exact microseconds held as ``DECIMAL(38,0)`` so the sums cannot
overflow or round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.functions.calendar import micros_since_epoch
from leavewise.functions.measures import MICROS_PER_DAY, total_days
from leavewise.operators.ordering import running_totals
from leavewise.operators.relational import null_safe_join
from leavewise.policy import DEFAULT_POLICY, Policy

_EXACT = "decimal(38,0)"


def _micros(c: str) -> Column:
    return micros_since_epoch(c).cast(_EXACT)


def _dated(spells: DataFrame) -> DataFrame:
    return spells.where(
        F.col("job_effective_date").isNotNull() & F.col("job_expiration_date").isNotNull()
        & (F.col("job_expiration_date") >= F.col("job_effective_date"))
    )


def overlap_counts(spells: DataFrame) -> DataFrame:
    """For every dated spell, the other spells of the employee that overlap it.

    Two spells overlap when each starts before the other ends (touching ends
    do not). ``overlap_days`` sums the overlapping lengths in fractional days.
    """
    rows = _dated(spells).select(
        "eid", "leaverecord", _micros("job_effective_date").alias("s"),
        _micros("job_expiration_date").alias("e"))
    zero = F.lit(0).cast(_EXACT)
    one = F.lit(1).cast(_EXACT)
    # kind orders events at equal times: ends (0), then queries (1), then starts (2).
    starts = rows.select("eid", F.col("s").alias("t"), F.lit(2).alias("kind"),
                         F.lit(None).cast("int").alias("leaverecord"), F.lit(None).alias("at"),
                         one.alias("ds"), F.col("s").alias("ss"), zero.alias("de"), zero.alias("se"))
    ends = rows.select("eid", F.col("e").alias("t"), F.lit(0).alias("kind"),
                       F.lit(None).cast("int").alias("leaverecord"), F.lit(None).alias("at"),
                       zero.alias("ds"), zero.alias("ss"), one.alias("de"), F.col("e").alias("se"))
    q_end = rows.select("eid", F.col("e").alias("t"), F.lit(1).alias("kind"), "leaverecord",
                        F.lit("end").alias("at"), zero.alias("ds"), zero.alias("ss"),
                        zero.alias("de"), zero.alias("se"))
    q_start = rows.select("eid", F.col("s").alias("t"), F.lit(1).alias("kind"), "leaverecord",
                          F.lit("start").alias("at"), zero.alias("ds"), zero.alias("ss"),
                          zero.alias("de"), zero.alias("se"))
    events = starts.unionByName(ends).unionByName(q_end).unionByName(q_start)
    swept = running_totals(
        events, ["eid"], ["t", "kind"],
        {"ns": "ds", "sum_s": "ss", "ne": "de", "sum_e": "se"},
        leading=F.col("t"),
    ).where(F.col("kind") == 1)
    # Area under the open-spell count up to time t.
    area = (F.col("t") * F.col("ns") - F.col("sum_s") - F.col("t") * F.col("ne") + F.col("sum_e"))
    at_end = swept.where(F.col("at") == "end").select(
        "eid", "leaverecord", F.col("ns").alias("n_starts_before_end"), area.alias("area_end"))
    at_start = swept.where(F.col("at") == "start").select(
        "eid", "leaverecord", F.col("ne").alias("n_ends_by_start"), area.alias("area_start"))
    points = (rows.where(F.col("s") == F.col("e")).groupBy("eid", "s")
              .agg(F.count(F.lit(1)).alias("z")))
    joined = null_safe_join(null_safe_join(rows, at_end, ["eid", "leaverecord"], "inner"), at_start, ["eid", "leaverecord"], "inner")
    joined = null_safe_join(joined, points, ["eid", "s"], "left")
    proper = F.col("s") < F.col("e")
    overlapping = (F.col("n_starts_before_end") - F.col("n_ends_by_start")
                   + F.when(proper, F.lit(-1)).otherwise(F.coalesce("z", F.lit(0))))
    days = (F.col("area_end") - F.col("area_start") - (F.col("e") - F.col("s")))
    return joined.select(
        "eid", "leaverecord",
        overlapping.cast("long").alias("overlapping"),
        (days.cast("double") / F.lit(float(MICROS_PER_DAY))).alias("overlap_days"),
    )


def merged_days(spells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per employee: closed spells, their summed days, and the days of their union."""
    closed = _dated(spells).where(~F.col("expire_year").eqNullSafe(F.lit(policy.open_year)))
    raw = closed.groupBy("eid").agg(
        F.count(F.lit(1)).alias("spells"), total_days("duration_days").alias("raw_days"))
    spans = closed.select("eid", _micros("job_effective_date").alias("s"),
                          _micros("job_expiration_date").alias("e")).where(F.col("s") < F.col("e"))
    # Ends sort before starts at equal times, so touching spells stay separate
    # blocks, which does not change the union's length.
    events = spans.select("eid", F.col("e").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("d")) \
        .unionByName(spans.select("eid", F.col("s").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("d")))
    swept = running_totals(events, ["eid"], ["t", "kind"], {"open_after": "d"}, leading=F.col("t"))
    edge = (F.when((F.col("kind") == 0) & (F.col("open_after") == 0), F.col("t"))
            .when((F.col("kind") == 1) & (F.col("open_after") == 1), -F.col("t")))
    union = swept.groupBy("eid").agg(F.sum(edge).alias("_u"))
    return null_safe_join(raw, union, ["eid"], "left").select(
        "eid", "spells", "raw_days",
        (F.coalesce(F.col("_u"), F.lit(0)).cast("double") / F.lit(float(MICROS_PER_DAY))).alias("merged_days"),
    )


def open_leave_end_estimate(spells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A likely return date for each open spell from comparable closed spells.

    Comparable spells are closed spells of positive length with the same job
    code and the same starting semester; the estimate adds their median length
    (an approximate percentile, kept as a bounded sketch per group) to the
    open spell's start. Where no comparable spell exists, the median over all
    closed spells of the job code is used, then the median over all closed
    spells.
    """
    is_open = (F.col("job_expiration_date").isNull()
               | F.col("expire_year").eqNullSafe(F.lit(policy.open_year)))
    closed = spells.where(~is_open & (F.col("duration_days") > 0))
    med = F.percentile_approx("duration_days", 0.5, 10_000)
    by_code_sem = closed.groupBy("job_jb_code", "semester").agg(
        med.alias("_m1"), F.count(F.lit(1)).alias("_n1"))
    by_code = closed.groupBy("job_jb_code").agg(med.alias("_m2"), F.count(F.lit(1)).alias("_n2"))
    # The overall median and count are single values: scalar subqueries.
    overall_median = closed.select(med).scalar()
    overall_count = closed.select(F.count(F.lit(1))).scalar()
    open_rows = spells.where(is_open).select(
        "eid", "leaverecord", "job_effective_date", "job_expiration_date", "job_jb_code", "semester")
    est = (open_rows.join(by_code_sem, ["job_jb_code", "semester"], "left")
           .join(by_code, ["job_jb_code"], "left")
           .withColumns({"_m3": overall_median, "_n3": overall_count}))
    median_days = F.coalesce("_m1", "_m2", "_m3")
    comparable = F.when(F.col("_m1").isNotNull(), F.col("_n1")).when(
        F.col("_m2").isNotNull(), F.col("_n2")).otherwise(F.col("_n3"))
    basis = (F.when(F.col("_m1").isNotNull(), F.lit("JOB_CODE_AND_SEMESTER"))
             .when(F.col("_m2").isNotNull(), F.lit("JOB_CODE")).when(
                 F.col("_m3").isNotNull(), F.lit("ALL_CLOSED")))
    micros = (median_days * F.lit(float(MICROS_PER_DAY))).cast("long")
    return est.select(
        "eid", "leaverecord", "job_effective_date", "job_expiration_date", "job_jb_code", "semester",
        basis.alias("basis"), comparable.cast("long").alias("comparable_spells"),
        median_days.alias("median_days"),
        F.timestamp_add("MICROSECOND", micros, F.col("job_effective_date")).alias("estimated_return"),
    )
