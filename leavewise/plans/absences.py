"""When faculty are away, and how long they wait for their first sabbatical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.calendar import ay_fall, midnight
from leavewise.policy import DEFAULT_POLICY, Policy


def _absences(events: DataFrame, job_history: DataFrame, policy: Policy) -> DataFrame:
    """Sabbaticals and unpaid leave of tenure-track faculty as dated rows of one kind of id."""
    sabbaticals = events.where(
        (F.col("event_desc") == F.lit(policy.sabbatical_desc)) & F.col("event_jobclass").isin(*policy.tenure_track_codes)
    ).select(
        F.lit("fis_id").alias("node_kind"), F.col("fis_id").cast("string").alias("node_value"), "dept_id", F.lit(0).alias("on_leave"),
        F.col("event_begin_date").alias("begin"), F.col("event_end_date").alias("end"))
    leave = job_history.where(
        (F.col("job_emplmnt_status_code") == F.lit(policy.leave_status)) & F.col("job_jb_code").isin(*policy.tenure_track_codes)
        & (F.col("employee_id") != F.lit(policy.vacant_employee))
    ).select(
        F.lit("emplid").alias("node_kind"), F.col("employee_id").alias("node_value"), F.col("job_dept_id").alias("dept_id"), F.lit(1).alias("on_leave"),
        F.col("job_effective_date").alias("begin"), F.col("job_expiration_date").alias("end"))
    return sabbaticals.unionByName(leave).where(F.col("node_value").isNotNull() & (F.col("end") >= F.col("begin")))


def department_absence_calendar(events: DataFrame, job_history: DataFrame, clusters: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """People away per department and month of the academic year that begins in the snapshot year.

    Someone is away in a month if an absence overlaps it. ``clusters`` are identity
    clusters of faculty and employee ids: all ids of one are one person, who counts once
    per department and month however many absences overlap. Rows without an id or a
    date, or with an end before the begin, are ignored.
    """
    year, first = policy.snapshot_year, policy.event_year_start_month
    months = F.array(*(midnight(year + (first + i - 1) // 12, (first + i - 1) % 12 + 1, 1) for i in range(13)))
    within = (F.col("begin") < midnight(year + 1, first, 1)) & (F.col("end") > midnight(year, first, 1))
    away = _absences(events, job_history, policy).where(within)
    touched = F.filter(
        F.transform(F.slice(months, 1, 12), lambda m, i: F.struct(m.alias("start"), F.get(months, i + 1).alias("next"))),
        lambda m: (F.col("begin") < m["next"]) & (F.col("end") > m["start"]),
    )
    monthly = away.select("node_kind", "node_value", "dept_id", "on_leave", F.explode(touched).alias("month")).select(
        "node_kind", "node_value", "dept_id", "on_leave", F.to_date("month.start").alias("month_start")).distinct()
    # An id outside the crosswalk, or paired with no faculty id, is a person of its own.
    person = F.coalesce(F.col("cluster_id").cast("string"), F.concat("node_kind", F.lit(" "), "node_value"))
    people = monthly.join(clusters.select("node_kind", "node_value", "cluster_id"), ["node_kind", "node_value"], "left")
    kinds = people.groupBy("dept_id", "month_start", person.alias("person")).agg(F.min("on_leave").alias("least"), F.max("on_leave").alias("most"))
    return kinds.groupBy("dept_id", "month_start").agg(
        F.count_if(F.col("least") == 0).alias("on_sabbatical"), F.count_if(F.col("most") == 1).alias("on_leave"), F.count(F.lit(1)).alias("away"))


def first_sabbatical_wait(events: DataFrame, at: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many academic years faculty wait for their first sabbatical, by rank at entry.

    A survival estimate as of ``at``: people who retired or are still waiting count as at
    risk until they leave. ``share_waiting`` is the estimated share of an entry class
    that has had no sabbatical after so many years.
    """
    moment = F.lit(at).cast("timestamp_ntz")
    known = events.where(F.col("fis_id").isNotNull() & (F.col("event_begin_date") <= moment)).select(
        "fis_id", "event_desc", "event_jobclass", F.col("event_begin_date").alias("begin"))
    track = F.col("event_jobclass").isin(*policy.tenure_track_codes)
    entries = known.where((F.col("event_desc") == F.lit(policy.appointment_desc)) & track).groupBy("fis_id").agg(
        F.min(F.struct("begin", "event_jobclass")).alias("_entry"))

    def earliest(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("begin")))

    later = known.where(F.col("event_desc").isin(policy.sabbatical_desc, policy.retirement_desc))
    begun, after = F.col("begin") >= F.col("_entry.begin"), F.col("begin") > F.col("_entry.begin")
    lives = entries.join(later, "fis_id", "left").groupBy("fis_id", "_entry").agg(
        earliest((F.col("event_desc") == F.lit(policy.sabbatical_desc)) & track & begun).alias("sabbatical"),
        F.coalesce(earliest((F.col("event_desc") == F.lit(policy.retirement_desc)) & after), moment).alias("left"))
    taken = F.coalesce(F.col("sabbatical") <= F.col("left"), F.lit(False))
    start = policy.event_year_start_month
    until = ay_fall(F.when(taken, F.col("sabbatical")).otherwise(F.col("left")), start)
    waits = lives.select(F.col("_entry.event_jobclass").alias("entry_jobclass"), (until - ay_fall("_entry.begin", start)).alias("years"), taken.alias("took"))
    per_wait = waits.groupBy("entry_jobclass", "years").agg(F.count_if("took").alias("taken"), F.count_if(~F.col("took")).alias("left_without"))
    # From here on, one row for each class and number of years.
    longer = Window.partitionBy("entry_jobclass").orderBy(F.desc("years"))
    so_far = Window.partitionBy("entry_jobclass").orderBy("years")
    at_risk = per_wait.withColumn("at_risk", F.sum(F.col("taken") + F.col("left_without")).over(longer))
    kept = F.collect_list(1 - F.col("taken") / F.col("at_risk")).over(so_far)
    return at_risk.select(
        "entry_jobclass", "years", "at_risk", "taken", "left_without",
        F.aggregate(kept, F.lit(1.0), lambda share, one: share * one).alias("share_waiting"))
