"""Plans, statements, versions and proposals against plain recomputations of what they promise."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leavewise import queries
from leavewise.plans import departments, eligibility, extra_sql, matching
from leavewise.plans.lookups import person_crosswalk
from leavewise.schemas import SOURCE_SCHEMAS
from leavewise.sources.tables import Sources

from conftest import assert_same_rows, data_dir, duck_rows, rows_of

SCALES = ["sf0.001", "odd"]
SQL = {
    "crosswalk_proposals": extra_sql.CROSSWALK_PROPOSALS_SQL,
    "retired_department_codes": extra_sql.RETIRED_DEPARTMENT_CODES_SQL,
}


def table(spark, name: str, rows: list[dict]):
    """A source table with the given fields; the others are null."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_reports_match_their_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_rows(rows_of(getattr(queries, name)(spark, root)), duck_rows(SQL[name], root))


def test_only_single_mutual_candidates_are_proposed(spark):
    day = lambda d: datetime(2010, 9, d, 8)
    start = lambda fis_id, d, dept: {"fis_id": fis_id, "event_desc": "Appointment", "event_begin_date": day(d), "dept_id": dept}
    job = lambda eid, d, dept: {"employee_id": eid, "job_effective_date": day(d), "job_dept_id": dept}
    events = table(spark, "career_events", [
        start(1, 1, "A"), start(1, 1, "B"), start(2, 10, "C"), start(3, 12, "C"), start(4, 1, "D"), start(5, 1, None), start(6, 3, "E")])
    jobs = table(spark, "job_history", [
        # One person seen in two common departments is still a single candidate.
        job("a", 3, "A"), job("a", 3, "B"), job("a", 3, "B"),
        # As close to 2 as to 3, and two people as close to 4.
        job("c", 11, "C"), job("d1", 2, "D"), job("d2", 2, "D"),
        job("0000000000", 3, "E"), job("known", 3, "E")])
    ids = table(spark, "person_ids", [{"fis_id": 9, "emplid": "known"}, {"fis_id": 1}])
    found = matching.crosswalk_proposals(events, ids, jobs).collect()
    assert [(r.fis_id, r.employee_id, r.days_apart) for r in found] == [(1, "a", 2)]


def planned_one_by_one(members: list[tuple], year: int) -> dict:
    """The plan made by serving the queue person by person."""
    of_dept = defaultdict(list)
    for member in members:
        of_dept[member[1]].append(member)
    plan = {}
    for dept, people in of_dept.items():
        places, taken = -(-len(people) // 7), Counter()
        for _, _, _, ay_fall, sabbatical in people:
            if sabbatical == 1 and ay_fall is not None and ay_fall > year:
                taken[ay_fall] += 1
        for eid, _, eligible, ay_fall, _ in sorted((p for p in people if p[2]), key=lambda p: (p[2], p[3], p[0])):
            at = eligible
            while taken[at] >= places:
                at += 1
            taken[at] += 1
            plan[eid] = (dept, eligible, at)
        plan |= {p[0]: (dept, None, None) for p in people if not p[2]}
    return plan


def plan_of(df) -> dict:
    first = lambda label: int(label.split(" - ")[0]) if label else None
    rows = df.collect()
    assert len({r.eid for r in rows}) == len(rows)
    assert all(r.wait_years == (first(r.planned_ay) - first(r.eligible_ay) if r.eligible_ay else None) for r in rows)
    return {r.eid: (r.deptid, first(r.eligible_ay), first(r.planned_ay)) for r in rows}


def test_crowded_departments_are_planned_in_turn(spark):
    # Made-up members: many become eligible at once, and some years are booked out.
    members = [(f"e{i:03}", None if i % 3 == 0 else "D", 2024 + (i * i) % 5 * (i % 2), 2018 + i % 4, 0) for i in range(90)]
    members += [(f"b{i:03}", "D", 2031, 2025, 1) for i in range(25)] + [("x", "D", None, None, 0), ("y", "E", None, None, 1)]
    label = F.concat("e", F.lit(" - "), F.col("e") + 1)
    final = spark.createDataFrame(members, "eid string, deptid string, e int, ay_fall int, prior_sabbatical_flag int").withColumn(
        "next_eligible_sabbatical_ay", label)
    assert plan_of(departments.sabbatical_plan(final)) == planned_one_by_one(members, 2023)


@pytest.mark.parametrize("scale", SCALES)
def test_plan_serves_the_roster_in_turn(spark, scale):
    root = data_dir(scale)
    latest = {}
    down = lambda v: (v is None, -(v or 0))
    for r in queries.final_roster(spark, root).collect():
        if r.eid is not None:
            eligible = int(r.next_eligible_sabbatical_ay.split(" - ")[0]) if r.next_eligible_sabbatical_ay else None
            key = (down(r.ay_fall), down(eligible), down(r.prior_sabbatical_flag), (r.deptid is None, r.deptid or ""))
            row = (r.eid, r.deptid, eligible, r.ay_fall, r.prior_sabbatical_flag)
            latest[r.eid] = min(latest.get(r.eid, (key, row)), (key, row), key=lambda x: x[0])
    assert plan_of(queries.sabbatical_plan(spark, root)) == planned_one_by_one([row for _, row in latest.values()], 2023)


@pytest.mark.parametrize("scale", SCALES)
def test_versions_give_the_extract_of_any_moment(spark, scale):
    root = data_dir(scale)
    versions = queries.eligibility_versions(spark, root).checkpoint()
    columns = [c for c in versions.columns if not c.startswith("known_")]
    moments = sorted({r[0] for r in versions.select("known_from").union(versions.select("known_until")).collect() if r[0]})
    for moment in [moments[0], moments[len(moments) // 2], moments[-1], datetime(2100, 1, 1)]:
        at = F.lit(moment)
        held = versions.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))
        extract = queries.eligibility_as_of_load(spark, root, str(moment))
        assert_same_rows(rows_of(held.select(columns)), rows_of(extract.select(columns)))


def test_versions_drop_out_and_return(spark):
    load = lambda n: datetime(2020, 1, n)
    event = lambda fis_id, n, desc, year, code="1103": {
        "fis_id": fis_id, "event_desc": desc, "event_begin_date": datetime(year, 9, 1), "event_jobclass": code, "row_loaded_at": load(n)}
    events = [
        event(1, 1, "Appointment", 2000), event(1, 2, "Appointment", 2000), event(1, 3, "Sabbatical", 2005, "9999"),
        event(1, 5, "Sabbatical", 2004), event(1, 6, "Sabbatical", 2003), event(2, 2, "Appointment", 2001),
        event(None, 4, "Sabbatical", 2001), event(3, 4, "Appointment", 2001),
    ]
    sources = Sources(spark).with_table("career_events", table(spark, "career_events", events))
    for name in ("person_ids", "tenure"):
        sources = sources.with_table(name, table(spark, name, []))
    rows = eligibility.eligibility_versions(sources).collect()
    assert {(r.fis_id, r.known_from.day, r.known_until and r.known_until.day, r.sabbatical) for r in rows} == {
        (1, 1, 3, 0), (1, 5, None, 1), (2, 2, 4, 0)}
