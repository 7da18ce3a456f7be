"""Unpaid leave: spells, the spells that count against a person, and totals.

A *spell* is one job-history row with the leave-without-pay status on a
tenure-track job code. Spells are never merged: repeated and overlapping rows
each count, exactly as the job history records them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.functions.calendar import (
    ay_fall, ay_label, fractional_days, micros_since_epoch, semester,
)
from leavewise.functions.measures import annual_rate, spell_bucket, total_bucket, total_days
from leavewise.functions.missing import at_least, differs, flag_equals
from leavewise.functions.text import normalize_text
from leavewise.operators.folding import row_count
from leavewise.operators.ordering import number_rows
from leavewise.operators.relational import null_safe_join
from leavewise.policy import DEFAULT_POLICY, Policy
from leavewise.schemas import LEAVE_SPELLS, LEAVE_SUMMARY_COLUMNS, RELEVANT_LEAVE_COLUMNS

JOB_COLUMNS = (
    "job_effective_date", "job_expiration_date", "job_position_num", "job_jb_code", "job_dept_id",
)

# Order of an employee's spells: effective date, then every other column.
SPELL_ORDER = (
    "job_effective_date", "job_expiration_date", "job_position_num", "job_dept_id", "job_jb_code",
)

def leave_spells(job_history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every tenure-track leave-without-pay row, numbered per employee and measured.

    ``duration_days`` is expiration minus effective date (fractional, possibly
    negative, no day added), ``annual_rate`` that in years to three places, and
    ``rounded_annual_rate`` its half-year bucket. The academic year for leave
    starts in August, so July counts as spring.
    """
    rows = job_history.where(
        (F.col("job_emplmnt_status_code") == F.lit(policy.leave_status))
        & F.col("job_jb_code").isin(*policy.tenure_track_codes)
    ).select(F.col("employee_id").alias("eid"), "job_emplmnt_status_code", *JOB_COLUMNS)
    numbered = number_rows(
        rows, ["eid"], SPELL_ORDER, "leaverecord",
        leading=micros_since_epoch("job_effective_date"),
    )
    start = policy.leave_year_start_month
    days = fractional_days("job_effective_date", "job_expiration_date")
    spells = numbered.withColumns({
        "effective_month": F.month("job_effective_date"),
        "effective_year": F.year("job_effective_date"),
        "expire_month": F.month("job_expiration_date"),
        "expire_year": F.year("job_expiration_date"),
        "semester": semester("job_effective_date", start, when_null="FALL"),
        "ay": ay_label(ay_fall("job_effective_date", start)),
        "duration_days": days,
    })
    spells = spells.withColumn("annual_rate", annual_rate("duration_days", policy.days_per_year))
    spells = spells.withColumn("rounded_annual_rate", spell_bucket("annual_rate"))
    return spells.select(*[F.col(f.name).cast(f.dataType) for f in LEAVE_SPELLS.fields])


def relevant_leave(spells: DataFrame, roster: DataFrame, names: DataFrame,
                   policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()) -> DataFrame:
    """Spells of roster members that count against them.

    A spell counts when it is closed (not in the open year), is not in bucket 0
    (a missing bucket counts), and starts no earlier than the calendar year in
    which the person's anchor event ended; a missing anchor end year admits
    every spell. Each spell is repeated for every name and every roster row of
    the employee; nothing is de-duplicated. The roster may be folded. ``by`` names
    further columns of it to keep, such as its year.
    """
    spells = normalize_text(spells)
    names = normalize_text(names.select(F.col("employee_id").alias("eid"), "employee_name"))
    anchors = roster.select(*by, "eid", F.col("expire_year").alias("latest_sabbatical_expire_year"),
                            row_count(roster).alias("_rows"))
    kept = spells.where(
        differs("rounded_annual_rate", 0.0) & differs("expire_year", policy.open_year)
    )
    with_anchor = null_safe_join(kept, anchors, ["eid"], "inner").where(
        at_least("effective_year", "latest_sabbatical_expire_year")
    )
    named = null_safe_join(with_anchor, names, ["eid"], "left")
    named = named.withColumn("active_leave", flag_equals("expire_year", policy.open_year))
    named = named.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))))
    return named.select(*by, *RELEVANT_LEAVE_COLUMNS)


def leave_summary(relevant: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()) -> DataFrame:
    """Total relevant leave per employee, in days, years and half-year buckets.

    The total sums every relevant row of the employee (multiplied rows
    included) and is repeated on each of the employee's distinct names.
    ``accrued_leave`` is always 1; leave never moves an eligibility date.
    """
    # One aggregation per employee: the total and the set of its names (a
    # struct keeps a missing name as a member), then one row per name.
    per = relevant.groupBy(*by, "eid").agg(
        total_days("duration_days").alias("total_days_on_leave"),
        F.collect_set(F.struct("employee_name")).alias("_names"),
    )
    summary = per.select(*by, "eid", F.explode("_names.employee_name").alias("employee_name"),
                         "total_days_on_leave")
    summary = summary.withColumn(
        "annual_rate", annual_rate("total_days_on_leave", policy.days_per_year)
    )
    summary = summary.withColumns({
        "rounded_annual_rate": total_bucket("annual_rate"),
        "accrued_leave": F.lit(1),
    })
    return summary.select(*by, *LEAVE_SUMMARY_COLUMNS)
