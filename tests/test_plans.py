"""Physical plans stay on the JVM, avoid pairwise joins and push filters to the scan."""

from __future__ import annotations

import pytest

from leavewise import queries
from leavewise.plans import eligibility, leave, roster
from leavewise.policy import DEFAULT_POLICY
from leavewise.sources.tables import Sources

from conftest import data_dir

NO_PAIRS = [
    "enriched_events", "sabbatical_history", "eligibility_extract", "leave_spells",
    "active_roster", "relevant_leave", "leave_summary", "final_roster", "roster_duplicate_audit",
    "leave_overlap_counts", "merged_leave_days", "current_job_status", "college_rollup",
    "sabbatical_spacing", "rank_progression_intervals", "department_moves", "department_history",
    "open_leave_end_estimate", "excluded_from_roster",
]



def _relevant(s):
    return leave.relevant_leave(
        queries.spells_of(s), queries.active_roster_of(s, DEFAULT_POLICY), s.hr_personal)


# What is computed before these queries store their rows.
BEFORE_STORING = {
    "eligibility_extract": eligibility.eligibility_extract_of,
    "leave_spells": queries.spells_of,
    "active_roster": lambda s: queries.active_roster_of(s, DEFAULT_POLICY),
    "relevant_leave": _relevant,
    "leave_summary": lambda s: leave.leave_summary(_relevant(s)),
    "final_roster": lambda s: queries.final_roster_of(s, DEFAULT_POLICY),
    "roster_duplicate_audit": lambda s: roster.roster_duplicate_audit(queries.final_roster_of(s, DEFAULT_POLICY)),
}


def _computed(spark, name):
    root = data_dir("sf0.001")
    if name in BEFORE_STORING:
        return BEFORE_STORING[name](Sources(spark, root))
    return getattr(queries, name)(spark, root)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_PAIRS)
def test_no_python_and_no_pairwise_join(spark, name):
    plan = _plan(_computed(spark, name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_snapshot_year_reaches_the_scan(spark):
    plan = _plan(_computed(spark, "final_roster"))
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "snapshot_year" in line]
    assert scans
    for line in scans:
        assert "PushedFilters: [IsNotNull(snapshot_year), EqualTo(snapshot_year,2023)" in line, line


def test_leave_filter_and_columns_reach_the_scan(spark):
    plan = _plan(_computed(spark, "leave_spells"))
    scan = next(line for line in plan.splitlines() if "Scan parquet" in line)
    assert "EqualTo(job_emplmnt_status_code,L)" in scan
    assert "In(job_jb_code" in scan
    assert "row_loaded_at" not in scan.split("ReadSchema:")[1]


def test_department_history_stays(spark):
    from leavewise.plans.analytics import department_history

    rows = [
        # a stay of two years, a move, a repeated row and a padded code
        (2019, "e1", "D1"), (2020, "e1", "D1"), (2021, "e1", "D2"), (2021, "e1", "D2 "),
        # back to the old department after a missing year: a new stay without a source
        (2023, "e1", "D2"), (2024, "e1", "D1"),
        # two departments at once, then one of them; an empty and a null code
        (2020, "e2", "B"), (2020, "e2", "A"), (2021, "e2", "A"), (2022, "e2", ""), (2022, "e2", None),
    ]
    personnel = spark.createDataFrame(rows, "snapshot_year int, eid string, deptid string")
    got = {(r.eid, r.snapshot_year): (r.depts, r.since_year, r.years_in_place, r.moved_from)
           for r in department_history(personnel).collect()}
    assert got == {
        ("e1", 2019): ("D1", 2019, 1, None),
        ("e1", 2020): ("D1", 2019, 2, None),
        ("e1", 2021): ("D2", 2021, 1, "D1"),
        ("e1", 2023): ("D2", 2023, 1, None),
        ("e1", 2024): ("D1", 2024, 1, "D2"),
        ("e2", 2020): ("A,B", 2020, 1, None),
        ("e2", 2021): ("A", 2021, 1, "A,B"),
        ("e2", 2022): ("", 2022, 1, "A"),
    }


def test_department_history_shuffles_twice(spark):
    # One shuffle builds the per-year sets, one feeds the window; the window
    # reads one row per employee and year, never the raw snapshot rows.
    plan = _plan(queries.department_history(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "SinglePartition" not in plan
