"""Entry points of the report's queries, each a function of ``(spark, root)``.

``root`` is the folder holding the source tables (``<name>.parquet`` files or
folders). Year-dependent queries take the snapshot year as ``year``.
Most functions return a lazy DataFrame over the whole tables. The two extracts are
written as CSV folders, and relevant leave, leave summary and final roster are published
as tables of their year; these functions return the rows as stored. Output goes to
``out_root``, by default a folder of the source under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.operators import intervals
from leavewise.operators.folding import unfolded
from leavewise.plans import absences, analytics, departments, eligibility, leave, lookups, matching, quality, roster
from leavewise.policy import DEFAULT_POLICY, Policy
from leavewise.schemas import ELIGIBILITY_EXTRACT, FINAL_ROSTER_COLUMNS, LEAVE_SPELLS
from leavewise.sources.extracts import hand_over, new_run, publish_table, read_published, work_folder
from leavewise.sources.tables import Sources
from leavewise.streaming import incremental

DEFAULT_YEAR = DEFAULT_POLICY.snapshot_year


def _policy(year: int) -> Policy:
    return DEFAULT_POLICY.for_year(year)


def _output(spark: SparkSession, root: str, out_root: str | None) -> str:
    """Folder of extracts and tables: its own for every source folder."""
    return out_root or os.path.join(work_folder(spark), "tables", _source_key(root))


def _source_key(root: str) -> str:
    return f"{crc32(root.rstrip('/').encode()):08x}"


# --- eligibility extract -------------------------------------------------------

def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    return eligibility.enriched_from(Sources(spark, root))


def sabbatical_history(spark: SparkSession, root: str) -> DataFrame:
    return eligibility.sabbatical_history(eligibility.enriched_from(Sources(spark, root)))


def prior_sabbatical_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return eligibility.prior_sabbatical_eligibility(eligibility.enriched_from(Sources(spark, root)))


def first_appointment_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return eligibility.first_appointment_eligibility(eligibility.enriched_from(Sources(spark, root)))


def eligibility_extract(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the eligibility extract as a CSV folder, by employee id, and reads it back."""
    order = [F.col("eid").asc_nulls_last(), F.col("fis_id").asc_nulls_last()]
    return hand_over(eligibility.eligibility_extract_of(Sources(spark, root)),
                     _output(spark, root, out_root), "eligibility_extract", ELIGIBILITY_EXTRACT, order)


# --- leave ---------------------------------------------------------------------

def spells_of(sources: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return leave.leave_spells(sources.job_history, policy)


def leave_spells(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the leave spells as a CSV folder, by employee and number, and reads them back."""
    order = [F.col("eid").asc_nulls_last(), F.col("leaverecord").asc_nulls_last()]
    return hand_over(spells_of(Sources(spark, root)),
                     _output(spark, root, out_root), "leave_spells", LEAVE_SPELLS, order)


# --- lookups of a snapshot year ------------------------------------------------

def person_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return lookups.person_crosswalk(Sources(spark, root).person_ids)


def tenure_home(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    s = Sources(spark, root)
    return lookups.tenure_home(s.tenure, s.personnel(year), _policy(year))


def active_population(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lookups.active_population(Sources(spark, root).appointments(year), _policy(year))


def admin_flags(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lookups.admin_flags(Sources(spark, root).appointments(year), _policy(year))


def primary_rank(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lookups.primary_rank(Sources(spark, root).appointments(year), _policy(year))


def institution_flags(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lookups.institution_flags(Sources(spark, root).personnel(year))


def department_divisions(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return lookups.department_divisions(Sources(spark, root).personnel(year))


# --- roster and leave of a snapshot year ---------------------------------------

def active_roster_of(sources: Sources, policy: Policy) -> DataFrame:
    extract = eligibility.eligibility_extract_of(sources, policy)
    return roster.active_roster(extract, sources, policy)


def folded_roster_of(sources: Sources, policy: Policy) -> DataFrame:
    # The active roster feeds both the leave and the final roster, so it is built once.
    people = roster.active_people(eligibility.eligibility_extract_of(sources, policy), sources, policy).checkpoint()
    relevant = leave.relevant_leave(spells_of(sources, policy), people, sources.hr_personal, policy)
    return roster.folded_roster(people, leave.leave_summary(relevant, policy), sources, policy)


def final_roster_of(sources: Sources, policy: Policy) -> DataFrame:
    return unfolded(folded_roster_of(sources, policy)).select(*FINAL_ROSTER_COLUMNS)


def active_roster(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                  out_root: str | None = None) -> DataFrame:
    """Active faculty of the year, from the eligibility extract's CSV folder."""
    return roster.active_roster(eligibility_extract(spark, root, out_root), Sources(spark, root), _policy(year))


def relevant_leave(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                   out_root: str | None = None) -> DataFrame:
    """Publishes the leave that counts in the year, from the leave spells' CSV folder."""
    sources, p = Sources(spark, root), _policy(year)
    relevant = leave.relevant_leave(leave_spells(spark, root, out_root), active_roster_of(sources, p),
                                    sources.hr_personal, p)
    return publish_table(relevant, _output(spark, root, out_root), "relevant_leave", year)


def leave_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                  out_root: str | None = None) -> DataFrame:
    """Publishes the total relevant leave of each person in the year."""
    sources, p = Sources(spark, root), _policy(year)
    relevant = leave.relevant_leave(spells_of(sources, p), active_roster_of(sources, p), sources.hr_personal, p)
    return publish_table(leave.leave_summary(relevant, p), _output(spark, root, out_root), "leave_summary", year)


def final_roster(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                 out_root: str | None = None) -> DataFrame:
    """Publishes the final roster of the year."""
    final = final_roster_of(Sources(spark, root), _policy(year))
    return publish_table(final, _output(spark, root, out_root), "final_roster", year)


def roster_duplicate_audit(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of employees listed more than once in the published roster."""
    return roster.roster_duplicate_audit(final_roster(spark, root, year))


# --- roster reports ------------------------------------------------------------

def overdue_faculty(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.overdue_faculty(final_roster_of(Sources(spark, root), _policy(year)), _policy(year))


def eligible_applicants(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.eligible_applicants(final_roster_of(Sources(spark, root), _policy(year)))


def department_eligibility_counts(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.department_eligibility_counts(final_roster_of(Sources(spark, root), _policy(year)))


def college_rollup(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.college_rollup(final_roster_of(Sources(spark, root), _policy(year)))


def eligibility_forecast(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.eligibility_forecast(final_roster_of(Sources(spark, root), _policy(year)))


def review_sample_by_college(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 20) -> DataFrame:
    return analytics.review_sample_by_college(final_roster_of(Sources(spark, root), _policy(year)), k)


def excluded_from_roster(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    s = Sources(spark, root)
    p = _policy(year)
    extract = eligibility.eligibility_extract_of(s, p)
    active = lookups.active_population(s.appointments(year), p)
    return analytics.excluded_from_roster(extract, active, s.appointments(year))


# --- checking the roster --------------------------------------------------------

def _first_run(year: int) -> str:
    """Midnight of the year's application cut-off, when the report is first run."""
    return f"{year}-{DEFAULT_POLICY.cutoff_month:02d}-{DEFAULT_POLICY.cutoff_day:02d} 00:00:00"


def department_absence_calendar(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    s = Sources(spark, root)
    return absences.department_absence_calendar(s.career_events, s.job_history, quality.person_identity_clusters(s.person_ids), _policy(year))


def first_sabbatical_wait(spark: SparkSession, root: str, at: str = _first_run(DEFAULT_YEAR)) -> DataFrame:
    return absences.first_sabbatical_wait(Sources(spark, root).career_events, at)


# --- departments ------------------------------------------------------------------

def sabbatical_plan(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return departments.sabbatical_plan(final_roster_of(Sources(spark, root), _policy(year)), _policy(year))


def retired_department_codes(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    s = Sources(spark, root)
    return departments.retired_codes(s.tenure, s.person_ids, s.personnel(year))


# --- career events ---------------------------------------------------------------

def event_academic_calendar(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_academic_calendar(Sources(spark, root).career_events)


def sabbatical_spacing(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sabbatical_spacing(sabbatical_history(spark, root))


def rank_progression_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rank_progression_intervals(Sources(spark, root).career_events)


def other_class_sabbatical_gap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.other_class_sabbatical_gap(Sources(spark, root).career_events)


def sabbatical_without_tenure(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sabbatical_without_tenure(prior_sabbatical_eligibility(spark, root))


def eligibility_as_of_load(spark: SparkSession, root: str, at: str = "2015-06-30 00:00:00") -> DataFrame:
    """The extract computed only from career events loaded by ``at``."""
    s = Sources(spark, root)
    loaded = s.career_events.where(F.col("row_loaded_at") <= F.lit(at).cast("timestamp_ntz"))
    return eligibility.eligibility_extract_of(s.with_table("career_events", loaded))


def eligibility_versions(spark: SparkSession, root: str) -> DataFrame:
    return eligibility.eligibility_versions(Sources(spark, root))


# --- job history and leave ---------------------------------------------------------

def current_job_status(spark: SparkSession, root: str, at: str = "2023-11-01 00:00:00") -> DataFrame:
    return analytics.current_job_status(Sources(spark, root).job_history, at)


def late_row_report(spark: SparkSession, root: str, lag_days: int = 180) -> DataFrame:
    return analytics.late_row_report(Sources(spark, root).job_history, lag_days)


def leave_semester_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.leave_semester_counts(spells_of(Sources(spark, root)))


def open_leave_list(spark: SparkSession, root: str) -> DataFrame:
    return analytics.open_leave_list(spells_of(Sources(spark, root)))


def long_leave_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.long_leave_exceptions(spells_of(Sources(spark, root)))


def leave_bucket_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.leave_bucket_distribution(spells_of(Sources(spark, root)))


def department_leave_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_leave_totals(spells_of(Sources(spark, root)))


def top_departments_by_leave(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_departments_by_leave(spells_of(Sources(spark, root)))


def approx_leave_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_leave_duration_quantiles(spells_of(Sources(spark, root)))


def leave_overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    return intervals.overlap_counts(spells_of(Sources(spark, root)))


def merged_leave_days(spark: SparkSession, root: str) -> DataFrame:
    return intervals.merged_days(spells_of(Sources(spark, root)))


def open_leave_end_estimate(spark: SparkSession, root: str) -> DataFrame:
    return intervals.open_leave_end_estimate(spells_of(Sources(spark, root)))


# --- snapshots ------------------------------------------------------------------------

def headcount_by_rank_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.headcount_by_rank_year(Sources(spark, root).table("appointment_snapshots"))


def department_moves(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_moves(Sources(spark, root).table("personnel_snapshots"))


def department_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_history(Sources(spark, root).table("personnel_snapshots"))


def department_name_catalog(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.department_name_catalog(Sources(spark, root).personnel(year))


def admin_years(spark: SparkSession, root: str) -> DataFrame:
    return analytics.admin_years(Sources(spark, root).table("appointment_snapshots"))


def primary_rank_ties(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.primary_rank_ties(primary_rank(spark, root, year))


def approx_faculty_per_department(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_faculty_per_department(Sources(spark, root).table("personnel_snapshots"))


# --- source data checks -----------------------------------------------------------------

def missing_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return quality.missing_crosswalk(s.career_events, s.person_ids)


def crosswalk_proposals(spark: SparkSession, root: str, days: int = 31) -> DataFrame:
    """Likely employee ids of faculty without one, for starts at most ``days`` apart."""
    s = Sources(spark, root)
    return matching.crosswalk_proposals(s.career_events, s.person_ids, s.job_history, days)


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.crosswalk_conflicts(Sources(spark, root).person_ids)


def tenure_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    return quality.tenure_multiplicity(Sources(spark, root).tenure)


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.name_conflicts(Sources(spark, root).hr_personal)


def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_source_rows(Sources(spark, root))


def source_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_null_profile(Sources(spark, root))


def person_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return quality.person_identity_clusters(Sources(spark, root).person_ids)


def job_history_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the valid and quarantined job-history rows; returns the quarantined ones."""
    out = os.path.join(_output(spark, root, out_root), "quarantine", new_run())
    checked = quality.job_history_checks(Sources(spark, root).job_history)
    return quality.split_quarantine(checked, os.path.join(out, "job_history_valid"),
                                    os.path.join(out, "job_history_quarantine"))


def career_events_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the valid and quarantined career events; returns the quarantined ones."""
    out = os.path.join(_output(spark, root, out_root), "quarantine", new_run())
    checked = quality.career_event_checks(Sources(spark, root).career_events)
    return quality.split_quarantine(checked, os.path.join(out, "career_events_valid"),
                                    os.path.join(out, "career_events_quarantine"))


# --- published report -----------------------------------------------------------------


# --- streams and incremental maintenance ------------------------------------------------

def _state(spark: SparkSession, name: str, root: str, state_root: str | None) -> str:
    """Folder of a job's state: its own for every source folder."""
    return state_root or os.path.join(work_folder(spark), "streams", _source_key(root), name)


def leave_summary_incremental_merge(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                                    state_root: str | None = None) -> DataFrame:
    return incremental.incremental_leave_summary(
        Sources(spark, root), _state(spark, f"leave_summary_merge_{year}", root, state_root), _policy(year))
