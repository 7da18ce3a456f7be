"""Each query agrees with its plain-SQL statement on the test tables."""

from __future__ import annotations

import pytest

from leavewise import queries
from leavewise.plans import equivalent_sql as sql

from conftest import assert_same_rows, data_dir, duck_rows, rows_of

CASES = {
    "enriched_events": sql.ENRICHED_EVENTS_SQL,
    "sabbatical_history": sql.SABBATICAL_HISTORY_SQL,
    "prior_sabbatical_eligibility": sql.PRIOR_SABBATICAL_ELIGIBILITY_SQL,
    "first_appointment_eligibility": sql.FIRST_APPOINTMENT_ELIGIBILITY_SQL,
    "eligibility_extract": sql.ELIGIBILITY_EXTRACT_SQL,
    "leave_spells": sql.LEAVE_SPELLS_SQL,
    "person_crosswalk": sql.PERSON_CROSSWALK_SQL,
    "tenure_home": sql.TENURE_HOME_SQL,
    "active_population": sql.ACTIVE_POPULATION_SQL,
    "admin_flags": sql.ADMIN_FLAGS_SQL,
    "primary_rank": sql.PRIMARY_RANK_SQL,
    "institution_flags": sql.INSTITUTION_FLAGS_SQL,
    "department_divisions": sql.DEPARTMENT_DIVISIONS_SQL,
    "active_roster": sql.ACTIVE_ROSTER_SQL,
    "relevant_leave": sql.RELEVANT_LEAVE_SQL,
    "leave_summary": sql.LEAVE_SUMMARY_SQL,
    "final_roster": sql.FINAL_ROSTER_SQL,
    "roster_duplicate_audit": sql.ROSTER_DUPLICATE_AUDIT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    root = data_dir(scale)
    actual = rows_of(getattr(queries, name)(spark, root))
    expected = duck_rows(CASES[name], root)
    assert_same_rows(actual, expected)
