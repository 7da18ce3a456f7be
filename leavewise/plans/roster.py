"""Active roster and the published final roster of a snapshot year.

The active roster keeps extract rows of employees still active in the year,
adds name, admin flag, tenure home and the crosswalk's faculty id, and rolls
eligibility forward: anyone whose anchor's academic year began six or more
years before the snapshot year is eligible next year and may apply this year.
The final roster adds the leave flag, primary rank, college and division,
institution flag, semesters and whether the person can still apply before the
November cutoff.

Lookups are joined as SAS-style left joins: every match multiplies rows,
missing keys match each other, and identical output rows are kept once. A department may
have many names and divisions, so their matches stay in lists until the end.

Both rosters can be built for all years at once: with ``by=["snapshot_year"]`` the year
becomes a column of the result and part of every join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.functions.calendar import ay_label, midnight, semester
from leavewise.functions.missing import less_than
from leavewise.functions.text import normalize_text, proper_case
from leavewise.operators.folding import fold_join, matches, unfolded, with_matches
from leavewise.operators.relational import duplicate_audit, null_safe_join
from leavewise.plans import lookups
from leavewise.policy import DEFAULT_POLICY, Policy
from leavewise.schemas import ACTIVE_ROSTER_COLUMNS, FINAL_ROSTER_COLUMNS
from leavewise.sources.tables import Sources


def _snapshots(sources: Sources, policy: Policy, by: Sequence[str]) -> tuple[Column, DataFrame, DataFrame]:
    """The year as a column, and the appointments and personnel of that year, or of all."""
    if by:
        return F.col("snapshot_year"), sources.table("appointment_snapshots"), sources.table("personnel_snapshots")
    year = policy.snapshot_year
    return F.lit(year), sources.appointments(year), sources.personnel(year)


def active_people(extract: DataFrame, sources: Sources, policy: Policy = DEFAULT_POLICY,
                  by: Sequence[str] = ()) -> DataFrame:
    """The active roster, folded: the spellings of a department's name are a list."""
    year, appts, personnel = _snapshots(sources, policy, by)
    extract = normalize_text(extract)

    # Active employees and their admin flag come from one pass over the year's
    # appointments (one row per employee, so the inner join never multiplies).
    flags = lookups.appointment_flags(appts, policy, by).where(F.col("active") == 1).drop("active")
    rows = null_safe_join(extract, flags, ["eid"], "inner")

    names = normalize_text(sources.hr_personal.select(F.col("employee_id").alias("eid"), "employee_name"))
    rows = null_safe_join(rows, names, ["eid"], "left")
    homes = lookups.tenure_departments(sources.tenure, policy).withColumn("_home", F.lit(1))
    rows = null_safe_join(rows, homes, ["fis_id"], "left")
    crosswalk = normalize_text(lookups.person_crosswalk(sources.person_ids))
    rows = null_safe_join(rows.drop("fis_id"), crosswalk, ["eid"], "left")

    overdue = F.coalesce(year - F.col("ay_fall") >= F.lit(policy.overdue_years), F.lit(False))
    rows = rows.withColumns({
        "prior_sabbatical_flag": F.col("sabbatical"),
        "next_eligible_sabbatical_old": F.col("next_eligible_sabbatical"),
        "application_date_old": F.col("application_date"),
        "next_eligible_sabbatical_ay": F.when(overdue, ay_label(year + 1))
        .otherwise(F.col("next_eligible_sabbatical")),
        "application_ay": F.when(overdue, ay_label(year))
        .otherwise(F.col("application_date")),
        "eligible_in_current_ay": overdue.cast("int"),
    })
    # Equal rows become one; they may differ in whether there is a tenure row.
    people = rows.groupBy(*by, *(c for c in ACTIVE_ROSTER_COLUMNS if c != "deptname")).agg(
        F.max("_home").alias("_home"), F.max(F.col("_home").isNull()).alias("_homeless"))
    people = fold_join(people, lookups.department_names(personnel, by), [*by, "deptid"], "deptname")
    # People without a tenure row must not match the names of a missing department.
    nameless = F.array(F.struct(F.lit(None).cast("string").alias("deptname")))
    spellings = F.when(F.col("_home").isNull(), nameless).when(
        F.col("_homeless"), F.array_union(matches("deptname"), nameless)).otherwise(matches("deptname"))
    return with_matches(people, "deptname", spellings).drop("_home", "_homeless")


def active_roster(extract: DataFrame, sources: Sources, policy: Policy = DEFAULT_POLICY,
                  by: Sequence[str] = ()) -> DataFrame:
    """Active faculty of the extract, enriched and rolled forward to the snapshot year."""
    return unfolded(active_people(extract, sources, policy, by)).select(*by, *ACTIVE_ROSTER_COLUMNS)


def folded_roster(people: DataFrame, summary: DataFrame, sources: Sources,
                  policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()) -> DataFrame:
    """The final roster of :func:`active_people`, with names and divisions of departments as lists.

    No row that it stands for occurs twice: the people are distinct, and so are the
    matches of every lookup.
    """
    year, appts, personnel = _snapshots(sources, policy, by)

    accrued = summary.select(*by, "eid", "accrued_leave").distinct()
    divisions = lookups.department_divisions(personnel, by).select(
        *by, "deptid", "asdiv", "collegedesc", "divisiondesc")
    institution = lookups.institution_flags(personnel, by)
    rank = lookups.primary_rank(appts, policy, by).select(*by, "eid", "jobcode", "jobtitle").distinct()

    rows = null_safe_join(people, accrued, [*by, "eid"], "left")
    rows = null_safe_join(rows, institution, [*by, "eid"], "left")
    rows = null_safe_join(rows, rank, [*by, "eid"], "left")
    rows = fold_join(rows, divisions, [*by, "deptid"], "division")

    cutoff = midnight(year, policy.cutoff_month, policy.cutoff_day)
    season = semester("event_begin_date", policy.event_year_start_month, when_null=None)
    names = F.transform(matches("deptname"), lambda m: F.struct(proper_case(m["deptname"]).alias("deptname")))
    return with_matches(rows, "deptname", F.array_distinct(names)).withColumns({
        "last_sabbatical_semester": season,
        "next_sabbatical_semester": season,
        "eligible_to_apply_flag": less_than("eligible_apply_date", cutoff).cast("int"),
    })


def final_roster(people: DataFrame, summary: DataFrame, sources: Sources,
                 policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()) -> DataFrame:
    """The published roster of the snapshot year, from :func:`active_people`."""
    return unfolded(folded_roster(people, summary, sources, policy, by)).select(*by, *FINAL_ROSTER_COLUMNS)


def roster_duplicate_audit(final: DataFrame) -> DataFrame:
    """Final-roster rows of employees listed more than once, with their row count."""
    return duplicate_audit(final, "eid", "count")
