"""Proposing employee ids for faculty members who have none in the crosswalk.

Faculty without an employee id drop out of every report. Someone who started in the
same department at nearly the same time in both systems is probably one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.plans.quality import missing_crosswalk
from leavewise.policy import DEFAULT_POLICY, Policy


def _starts(rows: DataFrame, id_column: str, date: str, department: str) -> DataFrame:
    """``id``, its first day ``start`` and each department ``dept`` that it had on that day."""
    by_day = rows.select(F.col(id_column).alias("id"), F.to_date(date).alias("day"), department).where(
        F.col("day").isNotNull()
    ).groupBy("id", "day").agg(F.collect_set(department).alias("depts"))
    first = by_day.groupBy("id").agg(F.min("day").alias("start"), F.min_by("depts", "day").alias("depts"))
    return first.select("id", "start", F.explode("depts").alias("dept"))


def _closest(own: DataFrame, other: DataFrame, days: int) -> DataFrame:
    """For each id of ``own`` its closest ``partner``, if there is only one.

    Starts are compared by department and day, with the smallest and largest id of
    each: where these are equal at the shortest distance, the partner is single. So
    the join holds a row for each pair of nearby days, however many people started.
    """
    width = max(days, 1)
    block = F.floor(F.unix_date("start") / width)
    starts = own.select("dept", "start").distinct().withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    held = other.groupBy("dept", "start").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    held = held.withColumn("block", block).withColumnRenamed("start", "other_start")
    apart = F.abs(F.datediff("start", "other_start"))
    near = starts.join(held, ["dept", "block"]).withColumn("days_apart", apart).where(F.col("days_apart") <= days)

    def shortest(rows: DataFrame, keys: list[str]) -> DataFrame:
        at = rows.groupBy(*keys, "days_apart").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        first = F.min(F.struct("days_apart", "low", "high")).alias("first")
        return at.groupBy(*keys).agg(first).select(*keys, "first.*")

    found = shortest(own.join(shortest(near, ["dept", "start"]), ["dept", "start"]), ["id", "start"])
    return found.where(F.col("low") == F.col("high")).select("id", "start", F.col("low").alias("partner"), "days_apart")


def crosswalk_proposals(events: DataFrame, person_ids: DataFrame, job_history: DataFrame, days: int = 31,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pairs of a faculty id and an employee id that the crosswalk lacks.

    Both started in a common department at most ``days`` apart, and each is the
    other's single closest candidate. A tie for the closest means no proposal, so no
    id appears twice. Faculty start with their first appointment.
    """
    appointments = events.where(F.col("event_desc") == F.lit(policy.appointment_desc)).join(
        missing_crosswalk(events, person_ids), "fis_id", "left_semi")
    known = person_ids.select(F.col("emplid").alias("employee_id"))
    unpaired = job_history.where(F.col("employee_id") != F.lit(policy.vacant_employee)).join(known, "employee_id", "left_anti")
    faculty = _starts(appointments, "fis_id", "event_begin_date", "dept_id")
    staff = _starts(unpaired, "employee_id", "job_effective_date", "job_dept_id")
    there = _closest(faculty, staff, days).select(
        F.col("id").alias("fis_id"), F.col("partner").alias("employee_id"), F.col("start").alias("faculty_start"), "days_apart")
    back = _closest(staff, faculty, days).select(
        F.col("partner").alias("fis_id"), F.col("id").alias("employee_id"), F.col("start").alias("hr_start"))
    return there.join(back, ["fis_id", "employee_id"]).select("fis_id", "employee_id", "faculty_start", "hr_start", "days_apart")
