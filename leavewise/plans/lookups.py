"""Lookups of one snapshot year used to enrich the roster.

Text from the personnel systems is right-trimmed and blank text is treated as
missing before any comparison (see :func:`normalize_text`). With ``by=["snapshot_year"]``
a lookup covers every year of the snapshots it is given, one year apart from the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.functions.text import normalize_text
from leavewise.operators.relational import null_safe_join, rows_at_group_min
from leavewise.policy import DEFAULT_POLICY, Policy


def person_crosswalk(person_ids: DataFrame) -> DataFrame:
    """Distinct (employee id, faculty id) pairs; ids with several partners stay as they are."""
    return person_ids.select(F.col("emplid").alias("eid"), "fis_id").distinct()


def recode_department(df: DataFrame, col: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replaces retired department codes by their successors."""
    return df.replace(dict(policy.dept_recode), subset=[col])


def tenure_departments(tenure: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The department of every tenure row, retired codes replaced."""
    homes = normalize_text(tenure.select("fis_id", F.col("tenure_locus").alias("deptid")))
    return recode_department(homes, "deptid", policy)


def department_names(personnel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct spellings of each department's name."""
    return normalize_text(personnel.select(*by, "deptid", "deptname")).distinct()


def tenure_home(tenure: DataFrame, personnel: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tenure home department (retired codes replaced) and its names in the snapshot year.

    Every tenure row is kept; a department with several spellings of its name
    gives several rows. A missing locus matches departments with a missing id.
    """
    homes = tenure_departments(tenure, policy)
    joined = null_safe_join(homes, department_names(personnel), ["deptid"], "left").select("fis_id", "deptid", "deptname")
    return joined.withMetadata("deptid", {"comment": "Dept ID"})


def active_population(appointments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employees holding a main appointment that is not a retiree appointment.

    ``appointments`` is one snapshot year. Main means ``big3`` is neither 0 nor
    missing; a missing job code is not a retiree code.
    """
    appts = normalize_text(appointments.select("eid", "jobcode", "big3"))
    retiree = F.coalesce(F.col("jobcode").startswith(policy.retiree_prefix), F.lit(False))
    active = appts.where((F.col("big3") != F.lit(0)) & ~retiree)
    return active.select("eid").distinct()


def appointment_flags(appointments: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()) -> DataFrame:
    """Per employee of the year: ``active`` (1 or 0) and ``current_admin`` (1 or null).

    The two rules of :func:`active_population` and :func:`admin_flags` in one
    aggregation over the year's appointments.
    """
    appts = normalize_text(appointments.select(*by, "eid", "jobcode", "big3"))
    retiree = F.coalesce(F.col("jobcode").startswith(policy.retiree_prefix), F.lit(False))
    active = (F.col("big3") != F.lit(0)) & ~retiree
    admin = F.col("jobcode").isin(*policy.admin_codes)
    return appts.groupBy(*by, "eid").agg(
        F.coalesce(F.max(F.when(active, F.lit(1))), F.lit(0)).alias("active"),
        F.max(F.when(admin, F.lit(1))).alias("current_admin"),
    )


def admin_flags(appointments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employees with an administrative appointment, flagged 1."""
    appts = normalize_text(appointments.select("eid", "jobcode"))
    admins = appts.where(F.col("jobcode").isin(*policy.admin_codes)).select("eid").distinct()
    return admins.withColumn("current_admin", F.lit(1))


def primary_rank(appointments: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()) -> DataFrame:
    """Tenure-track appointments with the lowest order per employee; ties all kept.

    When every order of an employee is missing, all of its rows are kept.
    """
    appts = normalize_text(appointments.select(*by, "eid", "jobcode", "jobtitle", "appt_order"))
    ranks = appts.where(F.col("jobcode").isin(*policy.tenure_track_codes)).distinct()
    return rows_at_group_min(ranks, [*by, "eid"], "appt_order")


def institution_flags(personnel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (employee, institution flag) pairs; a missing flag is a value of its own."""
    return normalize_text(personnel.select(*by, "eid", "instany")).distinct()


def department_divisions(personnel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct department rows: division code, college, division and institution flag."""
    cols = [*by, "deptid", "asdiv", "collegedesc", "divisiondesc", "instany"]
    return normalize_text(personnel.select(*cols)).distinct()
