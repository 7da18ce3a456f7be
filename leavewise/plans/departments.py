"""Reports for departments: when their people can go on sabbatical, and codes that ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.calendar import ay_label, micros_since_epoch, midnight
from leavewise.functions.text import normalize_text
from leavewise.operators.ordering import number_rows
from leavewise.operators.relational import null_safe_join
from leavewise.plans.lookups import person_crosswalk
from leavewise.policy import DEFAULT_POLICY, Policy

# A department has places for one in this many of its members each year.
MEMBERS_PER_PLACE = 7


def retired_codes(tenure: DataFrame, person_ids: DataFrame, personnel: DataFrame) -> DataFrame:
    """Tenure-home codes missing from the year's snapshot, with the department of their people.

    ``personnel`` is one snapshot year. ``successor`` is the department that most holders
    of the code have in it, the smallest on ties. A code without holders has zeros.
    """
    homes = normalize_text(tenure.select("fis_id", "tenure_locus")).where(F.col("tenure_locus").isNotNull()).distinct()
    places = normalize_text(personnel.select("eid", "deptid")).where(F.col("deptid").isNotNull()).distinct()
    retired = homes.join(places, F.col("tenure_locus") == F.col("deptid"), "left_anti")
    pairs = normalize_text(person_crosswalk(person_ids)).where(F.col("eid").isNotNull())
    holders = retired.join(pairs, "fis_id", "left").select("tenure_locus", "eid").distinct()
    placed = holders.join(places, "eid", "left")

    people = placed.groupBy("tenure_locus", "eid").agg(F.max("deptid").alias("any_dept")).groupBy("tenure_locus").agg(
        F.count("eid").alias("holders"), F.count("any_dept").alias("placed"))
    most = placed.where(F.col("deptid").isNotNull()).groupBy("tenure_locus", "deptid").agg((-F.count("eid")).alias("less")).groupBy(
        "tenure_locus").agg(F.min(F.struct("less", "deptid")).alias("most"))
    return people.join(most, "tenure_locus", "left").select(
        "tenure_locus", "holders", "placed", F.col("most.deptid").alias("successor"),
        F.coalesce(-F.col("most.less"), F.lit(0)).alias("in_successor"),
    )


def _members(final: DataFrame, policy: Policy) -> DataFrame:
    """One row per employee: department, eligible year, anchor year and the year already booked."""
    eligible = F.split("next_eligible_sabbatical_ay", " - ")[0].cast("int")
    rows = final.where(F.col("eid").isNotNull()).withColumn("eligible", eligible)
    latest_first = [f(c) for c in ("ay_fall", "eligible", "prior_sabbatical_flag") for f in (
        lambda c: F.col(c).isNull().alias(f"no_{c}"), lambda c: (-F.col(c)).alias(f"less_{c}"))]
    values = F.struct(*latest_first, F.col("deptid").isNull().alias("no_deptid"), "deptid", "eligible", "ay_fall", "prior_sabbatical_flag")
    one = rows.groupBy("eid").agg(F.min(values).alias("row")).select("eid", "row.deptid", "row.eligible", "row.ay_fall", "row.prior_sabbatical_flag")
    booked = (F.col("prior_sabbatical_flag") == 1) & (F.col("ay_fall") > policy.snapshot_year)
    return one.withColumn("booked", F.when(booked, F.col("ay_fall"))).drop("prior_sabbatical_flag")


def sabbatical_plan(final: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Gives each roster member the first academic year with a free place in their department.

    A department has places for a seventh of its members a year, less the sabbaticals
    already booked. Members queue by eligible year, anchor year and id. Someone without
    an eligible year takes no place.

    Nobody is placed one by one. Free places are numbered through the years; a member's
    place is the last one taken before their eligible year's group, plus their number in
    the group. Only sums per department and year are needed for the former.
    """
    members = _members(final, policy)
    size = members.groupBy("deptid").agg(
        F.ceil(F.count(F.lit(1)) / MEMBERS_PER_PLACE).alias("places"), F.min("eligible").alias("first_year"),
        F.greatest(F.max("eligible"), F.max("booked")).alias("last_year"),
    ).where(F.col("first_year").isNotNull())
    # After the last year with a new member or booking, this many years hold everyone.
    years = size.select("deptid", "places", "first_year", F.explode(
        F.sequence("first_year", F.col("last_year") + MEMBERS_PER_PLACE)).alias("year"))
    per_year = members.select("deptid", F.col("eligible").alias("year"), F.lit(1).alias("joining"), F.lit(0).alias("booked")).union(
        members.select("deptid", "booked", F.lit(0), F.lit(1))
    ).groupBy("deptid", "year").agg(F.sum("joining").alias("joining"), F.sum("booked").alias("booked"))
    table = null_safe_join(years, per_year, ["deptid", "year"], "left").fillna(0, ["joining", "booked"])

    so_far = Window.partitionBy("deptid").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    free = F.greatest(F.col("places") - F.col("booked"), F.lit(0))
    table = table.withColumns({
        "joined_before": F.sum("joining").over(so_far) - F.col("joining"),
        "free_until": F.sum(free).over(so_far), "free_before": F.sum(free).over(so_far) - free,
    })
    skipped = F.max(F.when(F.col("joining") > 0, F.col("free_before") - F.col("joined_before"))).over(so_far)
    table = table.withColumn("taken", F.col("joined_before") + skipped)

    # One number for each year of a department.
    ends = table.groupBy("deptid").agg(F.min("first_year").alias("first_year"), F.array_sort(F.collect_list("free_until")).alias("ends"))
    queue = number_rows(members.where(F.col("eligible").isNotNull()).select("deptid", "eid", "eligible", "ay_fall"),
                        ["deptid", "eligible"], ["ay_fall", "eid"], "number",
                        leading=micros_since_epoch(midnight("ay_fall", policy.event_year_start_month, 1)))
    taken = table.where(F.col("joining") > 0).select("deptid", F.col("year").alias("eligible"), "taken")
    placed = null_safe_join(null_safe_join(queue, taken, ["deptid", "eligible"], "inner"), ends, ["deptid"], "inner")
    place = F.col("taken") + F.col("number")
    planned = placed.withColumn("planned", F.col("first_year") + F.size(F.filter("ends", lambda end: end < place)))
    rest = members.where(F.col("eligible").isNull()).select("deptid", "eid", "eligible", F.lit(None).cast("int").alias("planned"))
    return planned.select("deptid", "eid", "eligible", "planned").union(rest).select(
        "deptid", "eid", ay_label("eligible").alias("eligible_ay"), ay_label("planned").alias("planned_ay"),
        (F.col("planned") - F.col("eligible")).alias("wait_years"),
    )
