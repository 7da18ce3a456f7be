"""Reports built on the roster, the leave spells and the career events.

All are aggregations or per-key orderings expressed with built-in operators;
distinct counts ignore nulls, and null group keys form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.calendar import ay_fall, ay_label, fractional_days, micros_since_epoch, semester
from leavewise.functions.measures import annual_rate, total_days
from leavewise.functions.text import normalize_text, proper_case
from leavewise.operators.ordering import number_rows
from leavewise.operators.relational import null_safe_join
from leavewise.policy import DEFAULT_POLICY, Policy


def _not_open(policy: Policy):
    return ~F.col("expire_year").eqNullSafe(F.lit(policy.open_year))


# --- roster reports ------------------------------------------------------------

def overdue_faculty(final: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Faculty eligible this year because their anchor is six or more years back."""
    rows = final.where(F.col("eligible_in_current_ay") == 1)
    return rows.select(
        "eid", "employee_name", "deptid", "ay_fall",
        (F.lit(policy.snapshot_year) - F.col("ay_fall")).cast("int").alias("years_since_anchor"),
    ).distinct()


def eligible_applicants(final: DataFrame) -> DataFrame:
    """Faculty who may still apply before the cutoff of the snapshot year."""
    return final.where(F.col("eligible_to_apply_flag") == 1).select(
        "eid", "employee_name", "deptname", "application_ay", "eligible_apply_date"
    ).distinct()


def department_eligibility_counts(final: DataFrame) -> DataFrame:
    """Distinct faculty per tenure-home department and next eligible year."""
    return final.groupBy("deptid", "next_eligible_sabbatical_ay").agg(
        F.countDistinct("eid").alias("faculty")
    )


def college_rollup(final: DataFrame) -> DataFrame:
    """Faculty and faculty eligible now per college and division, with subtotals.

    Level 0 is (college, division), level 1 a college and level 2 the grand total;
    distinct counts are recomputed at each level. The grand total is an aggregate of
    its own, so it is there for an empty roster too.
    """
    eligible_eid = F.when(F.col("eligible_in_current_ay") == 1, F.col("eid"))
    counts = [F.countDistinct("eid").alias("faculty"), F.countDistinct(eligible_eid).alias("eligible_now")]
    level = (F.grouping("collegedesc") + F.grouping("divisiondesc")).cast("int")
    parts = final.rollup("collegedesc", "divisiondesc").agg(level.alias("grouping_level"), *counts)
    overall = final.agg(*counts).select(
        F.lit(None).cast("string").alias("collegedesc"), F.lit(None).cast("string").alias("divisiondesc"),
        F.lit(2).alias("grouping_level"), "faculty", "eligible_now")
    return parts.where("grouping_level < 2").select(*overall.columns).unionByName(overall)


def eligibility_forecast(final: DataFrame) -> DataFrame:
    """Faculty becoming eligible per academic year, with a running total.

    The running total is taken over the aggregated years, a table of one row
    per label, so the single-partition window there is bounded.
    """
    pairs = final.where(F.col("eid").isNotNull()).select("eid", "next_eligible_sabbatical_ay").distinct()
    per_year = pairs.groupBy("next_eligible_sabbatical_ay").agg(F.count(F.lit(1)).alias("faculty"))
    label = F.col("next_eligible_sabbatical_ay")
    w = Window.orderBy(label.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.when(label.isNotNull(), F.col("faculty"))).over(w)
    return per_year.withColumn(
        "cumulative_faculty", F.when(label.isNotNull(), running).cast("long")
    )


def roster_year_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Who joined, left or changed next eligible year between two final rosters."""
    def sets(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("eid").isNotNull()).groupBy("eid")
                .agg(F.array_sort(F.collect_set("next_eligible_sabbatical_ay")).alias(name)))

    joined = sets(previous, "_a").join(sets(current, "_b"), "eid", "full")
    change = (F.when(F.col("_a").isNull(), F.lit("ADDED"))
              .when(F.col("_b").isNull(), F.lit("REMOVED"))
              .when(F.col("_a") != F.col("_b"), F.lit("CHANGED")))
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "eid", "change",
        F.coalesce(F.array_join("_a", ", "), F.lit("")).alias("previous_ay"),
        F.coalesce(F.array_join("_b", ", "), F.lit("")).alias("current_ay"),
    )


def review_sample_by_college(final: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """A uniform random choice of up to ``k`` roster members per college.

    Each distinct (college, employee) pair gets a pseudo-random priority from a
    hash of the employee id and the seed; the ``k`` smallest per college are
    kept. The per-college top-k is a window limit, which Spark evaluates as a
    partial limit before the shuffle, so a large college sends only ``k`` rows
    per task.
    """
    pairs = final.where(F.col("eid").isNotNull()).select("collegedesc", "eid").distinct()
    priority = F.xxhash64(F.col("eid"), F.lit(seed))
    w = Window.partitionBy("collegedesc").orderBy(priority, F.col("eid"))
    return (pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("collegedesc", "eid"))


# --- career events --------------------------------------------------------------

def event_academic_calendar(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every career event with its academic year, fall year and semester."""
    start = policy.event_year_start_month
    fall = ay_fall("event_begin_date", start)
    return events.select(
        "fis_id", "event_desc", "event_begin_date",
        F.month("event_begin_date").alias("effective_month"),
        F.year("event_begin_date").alias("effective_year"),
        fall.alias("ay_fall"),
        ay_label(fall).alias("ay"),
        semester("event_begin_date", start, when_null=None).alias("semester"),
    )


def _with_previous(df: DataFrame, keys: list[str], order: list[str], n: str,
                   carry: list[str]) -> DataFrame:
    """Numbers rows per key and attaches columns of the previous row by a join on number - 1.

    The join on (key, number) spreads a large key over many tasks, where a
    ``lag`` window would hold it in one.
    """
    numbered = number_rows(df, keys, order, n, leading=micros_since_epoch(order[0]))
    prev = numbered.select(*keys, (F.col(n) + 1).alias(n),
                           *[F.col(c).alias(f"_prev_{c}") for c in carry])
    return numbered.join(prev, [*keys, n], "left")


def sabbatical_spacing(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Years between consecutive tenure-track sabbaticals of each faculty member."""
    dated = history.where(F.col("fis_id").isNotNull() & F.col("event_begin_date").isNotNull()).select(
        "fis_id", "event_begin_date").distinct()
    joined = _with_previous(dated, ["fis_id"], ["event_begin_date"], "sabbatical_number",
                            ["event_begin_date"])
    gap = fractional_days("_prev_event_begin_date", "event_begin_date")
    return joined.select(
        "fis_id", "event_begin_date", "sabbatical_number",
        annual_rate(gap, policy.days_per_year).alias("years_since_previous"),
    )


def rank_progression_intervals(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tenure-track appointments in date order with the previous rank and days since it."""
    appts = events.where(
        (F.col("event_desc") == F.lit(policy.appointment_desc))
        & F.col("event_jobclass").isin(*policy.tenure_track_codes)
        & F.col("fis_id").isNotNull() & F.col("event_begin_date").isNotNull()
    ).select("fis_id", "event_begin_date", "event_jobclass").distinct()
    joined = _with_previous(appts, ["fis_id"], ["event_begin_date", "event_jobclass"], "_n",
                            ["event_begin_date", "event_jobclass"])
    return joined.select(
        "fis_id", "event_begin_date", "event_jobclass",
        F.col("_prev_event_jobclass").alias("previous_jobclass"),
        fractional_days("_prev_event_begin_date", "event_begin_date").alias("days_since_previous"),
    )


def other_class_sabbatical_gap(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Faculty whose sabbaticals are all outside the tenure-track classes."""
    tt = F.col("event_jobclass").isin(*policy.tenure_track_codes)
    is_sab = F.col("event_desc") == F.lit(policy.sabbatical_desc)
    is_appt = F.col("event_desc") == F.lit(policy.appointment_desc)
    per = events.where(F.col("fis_id").isNotNull()).groupBy("fis_id").agg(
        F.count(F.when(is_sab, F.lit(1))).alias("sabbaticals"),
        F.max(F.when(is_sab & tt, F.lit(1)).otherwise(F.lit(0))).alias("_tt_sab"),
        F.max(F.when(is_appt & tt, F.lit(1)).otherwise(F.lit(0))).alias("has_tt_appointment"),
    )
    return per.where((F.col("sabbaticals") > 0) & (F.col("_tt_sab") == 0)).select(
        "fis_id", "sabbaticals", F.col("has_tt_appointment").cast("int")
    )


def sabbatical_without_tenure(prior: DataFrame) -> DataFrame:
    """Sabbatical anchors flagged pre-tenure, whose label and date disagree by a year."""
    return prior.where(F.col("pre_tenure") == 1).select(
        "fis_id", "eid", "event_begin_date", "ay_fall", "next_eligible_sabbatical", "eligible_date"
    )


# --- job history ----------------------------------------------------------------

def current_job_status(job_history: DataFrame, at: str = "2023-11-01 00:00:00") -> DataFrame:
    """The job row in force for each employee at moment ``at``.

    Latest effective date wins, then latest load time, then the smallest
    remaining columns with nulls last. The choice is one aggregation of a
    comparable struct, combined map-side, with no window.
    """
    t = F.lit(at).cast("timestamp_ntz")
    cand = job_history.where(
        (F.col("job_effective_date") <= t)
        & (F.col("job_expiration_date").isNull() | (F.col("job_expiration_date") >= t))
    )
    tie = ["job_emplmnt_status_code", "job_jb_code", "job_dept_id", "job_position_num",
           "job_expiration_date"]
    fields = [(-micros_since_epoch("job_effective_date")).alias("_e"),
              (-micros_since_epoch("row_loaded_at")).alias("_l")]
    for i, c in enumerate(tie):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    fields.append(F.col("job_effective_date").alias("job_effective_date"))
    best = cand.groupBy("employee_id").agg(F.min(F.struct(*fields)).alias("_b"))
    return best.select(
        "employee_id", "_b.job_emplmnt_status_code", "_b.job_effective_date",
        "_b.job_expiration_date", "_b.job_position_num", "_b.job_jb_code", "_b.job_dept_id",
    )


def late_row_report(job_history: DataFrame, lag_days: int = 180,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Leave rows loaded more than ``lag_days`` after they took effect."""
    lag = fractional_days("job_effective_date", "row_loaded_at")
    rows = job_history.where(F.col("job_emplmnt_status_code") == F.lit(policy.leave_status))
    rows = rows.withColumn("lag_days", lag).where(F.col("lag_days") > F.lit(float(lag_days)))
    return rows.select(
        "employee_id", "job_effective_date", "row_loaded_at", "lag_days",
        ay_label(ay_fall("job_effective_date", policy.leave_year_start_month)).alias("ay"),
    )


# --- leave spells ----------------------------------------------------------------

def leave_semester_counts(spells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Spells, employees and closed days per academic year and semester."""
    return spells.groupBy("ay", "semester").agg(
        F.count(F.lit(1)).alias("spells"),
        F.countDistinct("eid").alias("employees"),
        total_days(F.when(_not_open(policy), F.col("duration_days"))).alias("closed_days"),
    )


def open_leave_list(spells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Spells still open (open year) or without a recorded end."""
    is_open = F.col("expire_year") == F.lit(policy.open_year)
    rows = spells.where(F.col("job_expiration_date").isNull() | is_open)
    kind = F.when(F.col("job_expiration_date").isNull(), F.lit("NO_END")).otherwise(F.lit("OPEN"))
    return rows.select(
        "eid", "leaverecord", "job_effective_date", "job_expiration_date", "job_jb_code",
        "job_dept_id", "semester", "ay", kind.alias("open_kind"),
    )


def long_leave_exceptions(spells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Closed spells longer than a year; flags those beyond the top half-year bucket."""
    rows = spells.where((F.col("annual_rate") > F.lit(1.0)) & _not_open(policy))
    return rows.select(
        "eid", "leaverecord", "duration_days", "annual_rate", "rounded_annual_rate",
        F.col("rounded_annual_rate").isNull().cast("int").alias("beyond_top_bucket"),
    )


def leave_bucket_distribution(spells: DataFrame) -> DataFrame:
    """Spells, employees and days per academic year and half-year bucket."""
    return spells.groupBy("ay", "rounded_annual_rate").agg(
        F.count(F.lit(1)).alias("spells"),
        F.countDistinct("eid").alias("employees"),
        total_days("duration_days").alias("total_days"),
    )


def department_leave_totals(spells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Spells, open spells and closed days per department and academic year."""
    is_open = F.col("expire_year").eqNullSafe(F.lit(policy.open_year))
    return spells.groupBy("job_dept_id", "ay").agg(
        F.count(F.lit(1)).alias("spells"),
        F.count(F.when(is_open, F.lit(1))).alias("open_spells"),
        total_days(F.when(~is_open, F.col("duration_days"))).alias("closed_days"),
    )


def top_departments_by_leave(spells: DataFrame, n: int = 10, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ``n`` departments with most closed leave days, ties included.

    Totals are aggregated first; the ranking window then runs over one row per
    department.
    """
    totals = (spells.where(_not_open(policy)).groupBy("job_dept_id")
              .agg(total_days("duration_days").alias("total_days"))
              .where(F.col("total_days").isNotNull()))
    ranked = totals.withColumn("rank", F.rank().over(Window.orderBy(F.col("total_days").desc())))
    return ranked.where(F.col("rank") <= n).select(
        "job_dept_id", "total_days", F.col("rank").cast("int"))


def approx_leave_duration_quantiles(spells: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spell length per job code.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side.
    """
    rows = spells.where(F.col("duration_days").isNotNull())
    q = F.percentile_approx("duration_days", [0.5, 0.9, 0.99], 10_000)
    agg = rows.groupBy("job_jb_code").agg(F.count(F.lit(1)).alias("spells"), q.alias("_q"))
    return agg.select(
        "job_jb_code", "spells",
        F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days"),
    )


# --- snapshots ------------------------------------------------------------------

def headcount_by_rank_year(appointments: DataFrame) -> DataFrame:
    """Employees per snapshot year and job code, in total and with a main appointment."""
    appts = normalize_text(appointments, ["jobcode"])
    main = F.when(F.col("big3") == 1, F.col("eid"))
    return appts.groupBy("snapshot_year", "jobcode").agg(
        F.countDistinct("eid").alias("employees"),
        F.countDistinct(main).alias("main_employees"),
    )


def _department_sets(personnel: DataFrame) -> DataFrame:
    """One row per employee and snapshot year with the sorted set of its departments.

    The set is built map-side (partial aggregation), so an employee with many
    rows in a year sends one small set per task to the shuffle.
    """
    rows = normalize_text(personnel.select("eid", "snapshot_year", "deptid"), ["deptid"])
    return rows.groupBy("eid", "snapshot_year").agg(
        F.array_sort(F.collect_set("deptid")).alias("_depts"))


def department_moves(personnel: DataFrame) -> DataFrame:
    """Employees whose set of departments changed from one snapshot year to the next."""
    sets = _department_sets(personnel)
    prev = sets.select("eid", (F.col("snapshot_year") + 1).alias("snapshot_year"),
                       F.col("_depts").alias("_prev"))
    joined = sets.join(prev, ["eid", "snapshot_year"], "inner").where(F.col("_depts") != F.col("_prev"))
    return joined.select(
        "eid", F.col("snapshot_year").cast("int"),
        F.array_join("_prev", ",").alias("previous_depts"),
        F.array_join("_depts", ",").alias("current_depts"),
    )


def department_history(personnel: DataFrame) -> DataFrame:
    """Department set of each employee in every snapshot year, with the year it began.

    A stay is a run of consecutive snapshot years with the same department set;
    a different set or a missing year starts a new stay. ``since_year`` is the
    first year of the stay, ``years_in_place`` counts its years up to this one,
    and ``moved_from`` is the set held the year before the stay began (null when
    the employee was not in that year's snapshot).

    The window runs over the per-year sets, one row per employee and year, so a
    partition holds at most one row per snapshot year whatever the row counts.
    One ordered window does all the work: the start of the current stay is the
    running maximum of (year, previous set) taken at each stay's first row.
    """
    sets = _department_sets(personnel)
    w = Window.partitionBy("eid").orderBy("snapshot_year")
    prev_year = F.lag("snapshot_year").over(w)
    prev_depts = F.lag("_depts").over(w)
    follows = prev_year.eqNullSafe(F.col("snapshot_year") - 1)
    starts = ~follows | (prev_depts != F.col("_depts"))
    start = F.when(starts, F.struct(
        F.col("snapshot_year").alias("year"),
        F.when(follows, F.array_join(prev_depts, ",")).alias("depts"),
    ))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = sets.withColumn("_start", start).withColumn("_stay", F.max("_start").over(running))
    return stays.select(
        "eid",
        F.col("snapshot_year").cast("int"),
        F.array_join("_depts", ",").alias("depts"),
        F.col("_stay.year").cast("int").alias("since_year"),
        (F.col("snapshot_year") - F.col("_stay.year") + 1).cast("int").alias("years_in_place"),
        F.col("_stay.depts").alias("moved_from"),
    )


def department_name_catalog(personnel: DataFrame) -> DataFrame:
    """Department codes of a year with their raw and display names."""
    names = normalize_text(personnel.select("deptid", "deptname")).distinct()
    return names.withColumn("display_name", proper_case("deptname"))


def admin_years(appointments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each employee ever in an administrative job, the years they held one."""
    appts = normalize_text(appointments.select("eid", "jobcode", "snapshot_year"), ["jobcode"])
    admin = appts.where(F.col("jobcode").isin(*policy.admin_codes))
    return admin.groupBy("eid").agg(
        F.min("snapshot_year").cast("int").alias("first_year"),
        F.max("snapshot_year").cast("int").alias("last_year"),
        F.countDistinct("snapshot_year").alias("years"),
    )


def primary_rank_ties(ranks: DataFrame) -> DataFrame:
    """Employees whose lowest-order tenure-track appointments disagree."""
    per = ranks.groupBy("eid").agg(
        F.count(F.lit(1)).alias("ranks"),
        F.array_join(F.array_sort(F.collect_set("jobcode")), ",").alias("jobcodes"),
    )
    return per.where(F.col("ranks") >= 2)


def approx_faculty_per_department(personnel: DataFrame) -> DataFrame:
    """Distinct employees per snapshot year and department, within 5 % of the truth.

    The bound holds for every department, small ones included, where a single
    hash collision in a HyperLogLog sketch already misses it (one in 17 is
    5.9 %); a sketch per group per task is also larger than a small group's
    rows. So the count is exact, in two steps: the distinct (year, department,
    employee) triples, combined map-side and shuffled on all three columns so
    one large department is spread over many tasks, then a count per group
    over one row per triple. A department whose employee ids are all null
    counts 0.
    """
    triples = personnel.select("snapshot_year", "deptid", "eid").distinct()
    return triples.groupBy("snapshot_year", "deptid").agg(
        F.count("eid").cast("double").alias("approx_employees")
    )


def excluded_from_roster(extract: DataFrame, active: DataFrame, appointments: DataFrame) -> DataFrame:
    """Extract rows left off the active roster, with the reason."""
    ext = normalize_text(extract.select("fis_id", "eid"), ["eid"])
    out = null_safe_join(ext, active, ["eid"], "left_anti")
    seen = normalize_text(appointments.select("eid"), ["eid"]).distinct().withColumn("_seen", F.lit(1))
    out = null_safe_join(out, seen, ["eid"], "left")
    reason = (F.when(F.col("eid").isNull(), F.lit("NO_EMPLOYEE_ID"))
              .when(F.col("_seen").isNull(), F.lit("NO_APPOINTMENT"))
              .otherwise(F.lit("NOT_ACTIVE")))
    return out.select("fis_id", "eid", reason.alias("reason"))
