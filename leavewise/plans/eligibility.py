"""Sabbatical eligibility extract.

For every faculty member the extract picks one *anchor* event and projects
from it when the next sabbatical can be taken and applied for:

* the anchor is the latest tenure-track sabbatical; or, for people with no
  sabbatical event at all (in any job class), the first tenure-track
  appointment;
* the next sabbatical falls ``wait_years`` academic years after the anchor's
  academic year, one more for pre-tenure faculty; the application year is one
  year earlier;
* the eligible date is the anchor's begin plus 72 months (84 for a pre-tenure
  appointment anchor), the application date 12 months before that.

Someone whose only sabbaticals are outside the tenure-track classes gets no
row: the sabbatical branch sees only tenure-track sabbaticals, while the
appointment branch excludes anyone with a sabbatical of any class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.calendar import add_months_keep_end, ay_fall, ay_label, micros_since_epoch
from leavewise.operators.ordering import first_per_key, last_per_key, number_rows, ordered_struct
from leavewise.operators.relational import anti_join_not_in
from leavewise.policy import DEFAULT_POLICY, Policy
from leavewise.schemas import ELIGIBILITY_EXTRACT
from leavewise.sources.tables import Sources

EVENT_COLUMNS = (
    "event_begin_date", "event_end_date", "position_number", "dept_id",
    "event_jobclass", "event_desc",
)

# Sort order of a person's events: by begin date, then every other carried
# column, all ascending with nulls last.
EVENT_ORDER = (
    "event_begin_date", "eid", "event_end_date", "position_number", "dept_id",
    "event_jobclass", "pre_tenure",
)


def enriched_events(career_events: DataFrame, person_ids: DataFrame, tenure: DataFrame,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Every career event with its HR employee id and a pre-tenure flag.

    Events are left-joined to the distinct (faculty id, employee id) pairs and
    then to every tenure row of the faculty id, so both repeated pairs and
    repeated tenure rows multiply events. ``pre_tenure`` is 1 when the joined
    tenure decision is missing (no tenure row, or a pending one), else 0.
    Columns of the events named in ``carry`` are kept too.
    """
    pairs = person_ids.select("fis_id", F.col("emplid").alias("eid")).distinct()
    decisions = tenure.select("fis_id", "tenure_decision")
    events = career_events.select("fis_id", *EVENT_COLUMNS, *carry)
    joined = events.join(pairs, "fis_id", "left").join(decisions, "fis_id", "left")
    return joined.select(
        "fis_id", "eid", *EVENT_COLUMNS,
        F.col("tenure_decision").isNull().cast("int").alias("pre_tenure"), *carry,
    )


def _calendar_columns(policy: Policy) -> dict[str, Column]:
    start = policy.event_year_start_month
    fall = ay_fall("event_begin_date", start)
    return {
        "effective_month": F.month("event_begin_date"),
        "effective_year": F.year("event_begin_date"),
        "expire_month": F.month("event_end_date"),
        "expire_year": F.year("event_end_date"),
        "ay": ay_label(fall),
        "ay_fall": fall,
    }


def _tenure_track_sabbaticals(enriched: DataFrame, policy: Policy) -> DataFrame:
    return enriched.where(
        (F.col("event_desc") == F.lit(policy.sabbatical_desc))
        & F.col("event_jobclass").isin(*policy.tenure_track_codes)
    )


def sabbatical_history(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tenure-track sabbaticals numbered per faculty id by date, with calendar columns."""
    sabbaticals = _tenure_track_sabbaticals(enriched, policy)
    numbered = number_rows(
        sabbaticals, ["fis_id"], EVENT_ORDER, "record_number",
        leading=micros_since_epoch("event_begin_date"),
    )
    return numbered.withColumns(_calendar_columns(policy)).select(
        "fis_id", "eid", "record_number", "effective_month", "effective_year",
        "expire_month", "expire_year", "ay", "ay_fall", *EVENT_COLUMNS, "pre_tenure",
    )


def _projection(df: DataFrame, policy: Policy) -> DataFrame:
    """Eligible and application years and dates projected from the anchor.

    Labels move ``wait_years`` (plus one for pre-tenure) from the anchor's
    academic year. Dates move 72 months from the anchor's begin, 84 only for a
    pre-tenure appointment anchor; the application date is 12 months earlier.
    """
    fall = F.col("ay_fall")
    extra = F.col("pre_tenure") * F.lit(policy.pre_tenure_extra_years)
    next_year = fall + F.lit(policy.wait_years) + extra
    apply_year = next_year - F.lit(policy.application_lead_years)
    appointment_extra = F.when(
        F.col("sabbatical") == 0, F.lit(12 * policy.pre_tenure_extra_years) * F.col("pre_tenure")
    ).otherwise(F.lit(0))
    months = F.lit(12 * policy.wait_years) + appointment_extra
    apply_months = months - F.lit(12 * policy.application_lead_years)
    return df.withColumns({
        "next_eligible_sabbatical": ay_label(next_year),
        "application_date": ay_label(apply_year),
        "eligible_date": add_months_keep_end("event_begin_date", months),
        "eligible_apply_date": add_months_keep_end("event_begin_date", apply_months),
    })


def _extract_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ELIGIBILITY_EXTRACT.fields])


def anchors(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The anchor event of every faculty id, from one aggregation of its events.

    A single ``groupBy(fis_id)`` (combined map-side, so a faculty id with many
    events costs no more than any other) yields, per person: the last
    tenure-track sabbatical by the history's order and how many there are,
    whether there is a sabbatical of any class, and the first tenure-track
    appointment. The anchor is the last sabbatical; failing that, the first
    appointment of someone with no sabbatical at all, unless some sabbatical
    has a missing faculty id (SQL ``NOT IN`` then excludes everyone), which
    one scalar subquery settles. ``record_number`` is the sabbatical count, or 1.
    """
    tt = F.col("event_jobclass").isin(*policy.tenure_track_codes)
    is_sab = F.col("event_desc") == F.lit(policy.sabbatical_desc)
    is_appt = (F.col("event_desc") == F.lit(policy.appointment_desc)) & tt
    payload = ["eid", *EVENT_COLUMNS, "pre_tenure"]
    event = ordered_struct(EVENT_ORDER, payload)
    per = enriched.where(F.col("fis_id").isNotNull() & (is_sab | is_appt)).groupBy("fis_id").agg(
        F.max(F.when(is_sab & tt, event)).alias("_last"),
        F.count(F.when(is_sab & tt, F.lit(1))).alias("_sabbaticals"),
        F.max(is_sab.cast("int")).alias("_any_sabbatical"),
        F.min(F.when(is_appt, event)).alias("_first"),
    )
    blocked = (enriched.where(F.col("fis_id").isNull() & is_sab)
               .select((F.count(F.lit(1)) > 0).alias("_blocked")).scalar())
    use_sab = F.col("_sabbaticals") > 0
    use_appt = (F.col("_any_sabbatical") == 0) & F.col("_first").isNotNull() & ~blocked
    chosen = per.select(
        "fis_id",
        F.when(use_sab, F.col("_last")).when(use_appt, F.col("_first")).alias("_a"),
        F.when(use_sab, F.col("_sabbaticals")).otherwise(F.lit(1)).cast("int").alias("record_number"),
        F.when(use_sab, F.lit(1)).otherwise(F.lit(0)).alias("sabbatical"),
    ).where(F.col("_a").isNotNull())
    return chosen.select(
        "fis_id", "record_number", "sabbatical", *[F.col(f"_a.{c}").alias(c) for c in payload])


def _extract_from_anchors(anchor_rows: DataFrame, policy: Policy) -> DataFrame:
    dated = anchor_rows.withColumns(_calendar_columns(policy))
    projected = _projection(dated, policy)
    # An appointment anchor reports no end date (its end month and year stay).
    projected = projected.withColumn(
        "event_end_date", F.when(F.col("sabbatical") == 1, F.col("event_end_date")))
    return _extract_columns(projected)


def prior_sabbatical_eligibility(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligibility projected from each faculty member's latest tenure-track sabbatical.

    The latest sabbatical is the last row by the history's order, and its
    number is the count of the person's sabbaticals; both come from a single
    aggregation, with no window and no join back.
    """
    sabbaticals = _tenure_track_sabbaticals(enriched, policy).where(F.col("fis_id").isNotNull())
    latest = last_per_key(sabbaticals, ["fis_id"], EVENT_ORDER, count_as="record_number")
    return _extract_from_anchors(latest.withColumn("sabbatical", F.lit(1)), policy)


def first_appointment_eligibility(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligibility projected from the first tenure-track appointment of people with no sabbatical.

    Anyone with a sabbatical event of any class is excluded, under SQL
    ``NOT IN`` rules: a sabbatical with a missing faculty id excludes everyone.
    The anchor's end date is not reported, but its month and year are.
    """
    sabbatical_ids = enriched.where(F.col("event_desc") == F.lit(policy.sabbatical_desc))
    appointments = enriched.where(
        (F.col("event_desc") == F.lit(policy.appointment_desc))
        & F.col("event_jobclass").isin(*policy.tenure_track_codes)
    )
    candidates = anti_join_not_in(appointments, "fis_id", sabbatical_ids, "fis_id")
    candidates = candidates.where(F.col("fis_id").isNotNull())
    first = first_per_key(candidates, ["fis_id"], EVENT_ORDER)
    first = first.withColumns({"record_number": F.lit(1), "sabbatical": F.lit(0)})
    return _extract_from_anchors(first, policy)


def eligibility_extract_from(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Both anchor branches together: exactly one row per faculty id with an anchor.

    Built from :func:`anchors`, so the events are joined and aggregated once
    for both branches; the per-branch functions above compute one branch each.
    """
    return _extract_from_anchors(anchors(enriched, policy), policy)


def enriched_from(sources: Sources) -> DataFrame:
    return enriched_events(sources.career_events, sources.person_ids, sources.tenure)


def eligibility_extract_of(sources: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return eligibility_extract_from(enriched_from(sources), policy)


def eligibility_versions(sources: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every state of each faculty member's eligibility, with the time in which it held.

    A state follows from the career events loaded so far. It holds from
    ``known_from`` until ``known_until``, which is null for the present one. Loads
    that change nothing add no version; someone who drops out for a time has a gap.

    The events of one load become one row per person first, so the windows hold
    a row for each load that touched the person, not for each event.
    """
    tenure_track = F.col("event_jobclass").isin(*policy.tenure_track_codes)
    sabbatical = F.col("event_desc") == F.lit(policy.sabbatical_desc)
    appointment = (F.col("event_desc") == F.lit(policy.appointment_desc)) & tenure_track
    events = enriched_events(sources.career_events, sources.person_ids, sources.tenure, ["row_loaded_at"])
    event = ordered_struct(EVENT_ORDER, ["event_begin_date", "pre_tenure"])
    loads = events.where(F.col("fis_id").isNotNull() & (sabbatical | appointment)).groupBy("fis_id", "row_loaded_at").agg(
        F.max(F.when(sabbatical & tenure_track, event)).alias("last"),
        F.max(sabbatical.cast("int")).alias("any_sabbatical"),
        F.min(F.when(appointment, event)).alias("first"),
    )
    by_load = Window.partitionBy("fis_id").orderBy("row_loaded_at")
    known = loads.select(
        "fis_id", F.col("row_loaded_at").alias("known_from"), F.max("last").over(by_load).alias("last"),
        F.max("any_sabbatical").over(by_load).alias("any_sabbatical"), F.min("first").over(by_load).alias("first"),
    )
    state_of = lambda kind, anchor: F.struct(
        F.lit(kind).alias("sabbatical"), F.col(f"{anchor}.pre_tenure"), F.col(f"{anchor}.event_begin_date"))
    state = F.when(F.col("last").isNotNull(), state_of(1, "last")).when(
        (F.col("any_sabbatical") == 0) & F.col("first").isNotNull(), state_of(0, "first"))
    by_start = Window.partitionBy("fis_id").orderBy("known_from")
    states = known.select("fis_id", "known_from", state.alias("state"))
    changes = states.withColumn("before", F.lag("state").over(by_start)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = changes.withColumn("known_until", F.lead("known_from").over(by_start)).where(F.col("state").isNotNull())

    # From the first sabbatical without a faculty id on, no appointment is an anchor.
    closed = events.where(F.col("fis_id").isNull() & sabbatical).select(F.min("row_loaded_at")).scalar()
    rows = spans.select("fis_id", "known_from", "known_until", "state.*").withColumn(
        "closed", F.when(F.col("sabbatical") == 0, closed))
    rows = rows.where(F.col("closed").isNull() | (F.col("known_from") < F.col("closed"))).withColumns({
        "known_until": F.least("known_until", "closed"),
        "ay_fall": ay_fall("event_begin_date", policy.event_year_start_month),
    })
    return _projection(rows, policy).select(
        "fis_id", "known_from", "known_until", "sabbatical", "pre_tenure", "event_begin_date",
        "next_eligible_sabbatical", "application_date", "eligible_date", "eligible_apply_date",
    )
