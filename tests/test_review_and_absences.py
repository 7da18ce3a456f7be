"""Lists for checking a roster and reports on absences, on made-up rows with known answers."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from leavewise import queries
from leavewise.operators.intervals import merged_days, overlap_counts
from leavewise.operators.ordering import number_table
from leavewise.plans import absences, leave
from leavewise.plans.quality import person_identity_clusters
from leavewise.schemas import SOURCE_SCHEMAS
from leavewise.sources.tables import Sources
from leavewise.streaming import incremental

from conftest import assert_same_rows, data_dir, rows_of


def table(spark, name: str, rows: list[dict]):
    """A source table with the given fields; the others are null."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def event(fis_id, desc, begin, end=None, jobclass="1103", dept="D1", loaded=None):
    return {"fis_id": fis_id, "event_desc": desc, "event_begin_date": begin, "event_end_date": end,
            "event_jobclass": jobclass, "dept_id": dept, "row_loaded_at": loaded or begin}


def job(employee_id, begin, end, status="L", code="1103", dept="D1", loaded=None):
    return {"employee_id": employee_id, "job_effective_date": begin, "job_expiration_date": end,
            "job_emplmnt_status_code": status, "job_jb_code": code, "job_dept_id": dept, "row_loaded_at": loaded}


def test_whole_table_is_numbered_in_order(spark):
    rows = [(i % 7 if i % 11 else None, "x") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    numbered = number_table(df, [F.col("a").asc_nulls_first()], "n").collect()
    assert [r["n"] for r in numbered] == list(range(1, 501))
    assert [r["a"] for r in numbered] == sorted((a for a, _ in rows), key=lambda a: (a is not None, a))
    assert number_table(df.limit(0), [F.col("a")], "n").count() == 0


def test_first_sabbatical_wait_by_hand(spark):
    day = datetime
    rows = [
        event(1, "Appointment", day(2000, 9, 1)), event(1, "Appointment", day(2003, 9, 1), jobclass="1102"), event(1, "Sabbatical", day(2006, 9, 1)),
        event(2, "Appointment", day(2000, 9, 1)), event(2, "Retirement", day(2003, 6, 30)), event(2, "Sabbatical", day(2004, 9, 1)),
        event(3, "Appointment", day(2010, 6, 30)), event(3, "Sabbatical", day(2010, 6, 1)), event(3, "Sabbatical", day(2025, 1, 1)),
        event(4, "Appointment", day(2000, 9, 1)), event(4, "Sabbatical", day(2006, 9, 1)), event(4, "Sabbatical", day(2013, 9, 1)),
        event(5, "Sabbatical", day(2001, 9, 1)), event(None, "Appointment", day(2001, 9, 1)), event(6, "Appointment", day(2001, 1, 1), jobclass="1200"),
        event(7, "Appointment", day(2001, 9, 1), jobclass="1101"), event(7, "Appointment", day(2001, 9, 1), jobclass="1102"), event(7, "sabbatical", day(2002, 1, 1)),
    ]
    events = table(spark, "career_events", rows + rows[:4])
    found = absences.first_sabbatical_wait(events, "2016-11-01 00:00:00").orderBy("entry_jobclass", "years").collect()
    assert [tuple(r) for r in found] == [
        ("1101", 15, 1, 0, 1, 1.0),
        ("1103", 2, 4, 0, 1, 1.0),
        ("1103", 6, 3, 2, 0, pytest.approx(1 / 3)),
        ("1103", 7, 1, 0, 1, pytest.approx(1 / 3)),
    ]


def test_absence_calendar_counts_people_once(spark):
    day = datetime
    events = table(spark, "career_events", [
        event(1, "Sabbatical", day(2023, 8, 15), day(2023, 10, 1)), event(1, "Sabbatical", day(2023, 8, 15), day(2023, 10, 1)),
        event(2, "Sabbatical", day(2023, 9, 30), day(2023, 9, 30, 12)), event(9, "Sabbatical", day(2023, 8, 1), None),
        event(8, "Sabbatical", day(2024, 7, 1), day(2024, 8, 1)), event(None, "Sabbatical", day(2023, 8, 1), day(2023, 9, 1)),
    ])
    history = table(spark, "job_history", [
        job("a", day(2023, 9, 1), day(2023, 9, 20)), job("b", day(2023, 9, 5), day(2023, 9, 6)), job("lone", day(2024, 6, 30), day(3999, 9, 9), dept=None),
        job("0000000000", day(2023, 9, 1), day(2023, 9, 20)), job("a", day(2023, 9, 9), day(2023, 9, 1)), job("b", day(2023, 7, 1), day(2023, 7, 1)),
    ])
    # Faculty ids 1 and 3 and employee ids a and b are one person.
    clusters = person_identity_clusters(spark.createDataFrame([(1, "a"), (3, "a"), (3, "b"), (2, None)], "fis_id long, emplid string"))
    found = {tuple(r) for r in absences.department_absence_calendar(events, history, clusters).collect()}
    assert found == {("D1", date(2023, 8, 1), 1, 0, 1), ("D1", date(2023, 9, 1), 2, 1, 2), (None, date(2024, 6, 1), 0, 1, 1)}


def test_spells_without_an_employee_are_measured(spark):
    day = datetime
    rows = [job(None, day(2020, 1, 1), day(2020, 4, 1)), job(None, day(2020, 3, 1), day(2020, 4, 1)), job("a", day(2020, 1, 1), day(2020, 1, 11))]
    spells = leave.leave_spells(table(spark, "job_history", rows))
    assert {tuple(r) for r in overlap_counts(spells).collect()} == {(None, 1, 1, 31.0), (None, 2, 1, 31.0), ("a", 1, 0, 0.0)}
    assert {tuple(r) for r in merged_days(spells).collect()} == {(None, 2, 122.0, 91.0), ("a", 1, 10.0, 10.0)}


def test_every_load_reaches_the_summary(spark, tmp_path):
    root = data_dir("sf0.001")
    sources = Sources(spark, root)
    history = sources.job_history.where(F.col("employee_id") != "0000000000")
    # Some ids with a trailing blank, some rows without an id or a load time.
    n = F.pmod(F.xxhash64(*history.columns), F.lit(10))
    history = history.withColumns({
        "employee_id": F.when(n == 0, F.concat("employee_id", F.lit(" "))).when(n > 1, F.col("employee_id")), "row_loaded_at": F.when(n != 2, F.col("row_loaded_at"))})
    sources = sources.with_table("job_history", history.checkpoint())
    active = queries.active_roster_of(sources, queries.DEFAULT_POLICY)
    want = leave.leave_summary(leave.relevant_leave(queries.spells_of(sources), active, sources.hr_personal))
    assert_same_rows(rows_of(incremental.incremental_leave_summary(sources, str(tmp_path))), rows_of(want))
