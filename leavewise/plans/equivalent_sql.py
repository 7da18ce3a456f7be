"""Plain-SQL statements of what the report's queries return.

Each constant is one self-contained SQL query over the source tables, named as
the tables are (``career_events``, ``job_history``, ...). They are written in
DuckDB's dialect, straight from the rules in the docstrings of
:mod:`leavewise.plans`, with no shared code with the Spark jobs, so that the
test suite can run both on the same files and compare the results.
"""

from __future__ import annotations

from leavewise.functions.measures import (
    HALF_CLOSE, SPELL_HALF_OPEN, TOP_WHOLE_YEARS, TOTAL_HALF_OPEN, WHOLE_CLOSE, WHOLE_OPEN,
)

TT = "('1100', '1101', '1102', '1103')"
ADMIN = "('1446', '2205', '2206', '2207', '2208', '2209', '2210', '2214')"
YEAR = 2023


def _label(y: str) -> str:
    return f"(CAST({y} AS VARCHAR) || ' - ' || CAST(({y}) + 1 AS VARCHAR))"


def _add_months(ts: str, months: str) -> str:
    d = f"CAST({ts} AS DATE)"
    target = (f"CASE WHEN {d} = last_day({d}) THEN last_day({d} + to_months({months})) "
              f"ELSE CAST({d} + to_months({months}) AS DATE) END")
    return f"({ts} + to_days(CAST(date_diff('day', {d}, {target}) AS INTEGER)))"


def _clean(c: str) -> str:
    return f"NULLIF(rtrim({c}), '')"


def _spell_bucket(r: str) -> str:
    parts = [f"WHEN {r} < {SPELL_HALF_OPEN} THEN 0.0"]
    for k in range(TOP_WHOLE_YEARS):
        parts.append(f"WHEN {r} BETWEEN {k + SPELL_HALF_OPEN:.3f} AND {k + HALF_CLOSE:.3f} THEN {k + 0.5}")
        parts.append(f"WHEN {r} BETWEEN {k + WHOLE_OPEN:.3f} AND {k + 1 + WHOLE_CLOSE:.3f} THEN {k + 1.0}")
    return "CAST(CASE " + " ".join(parts) + " END AS DOUBLE)"


def _total_bucket(r: str) -> str:
    parts = [f"WHEN {r} IS NULL OR {r} <= {SPELL_HALF_OPEN} THEN 0.0"]
    for k in range(TOP_WHOLE_YEARS):
        parts.append(f"WHEN {r} BETWEEN {k + TOTAL_HALF_OPEN:.3f} AND {k + HALF_CLOSE:.3f} THEN {k + 0.5}")
        parts.append(f"WHEN {r} BETWEEN {k + WHOLE_OPEN:.3f} AND {k + 1 + WHOLE_CLOSE:.3f} THEN {k + 1.0}")
    return ("CAST(CASE " + " ".join(parts)
            + f" ELSE floor(2 * round({r}, 1)) / 2 END AS DOUBLE)")


def _proper(c: str) -> str:
    s = f"lower({c})"
    return (f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(range(1, length({s}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR substr({s}, i - 1, 1) IN (' ', chr(9), '/', '-', '(', '.') "
            f"THEN upper(substr({s}, i, 1)) ELSE substr({s}, i, 1) END), '') END")


EVENT_ORDER = ("event_begin_date ASC NULLS LAST, eid ASC NULLS LAST, event_end_date ASC NULLS LAST, "
               "position_number ASC NULLS LAST, dept_id ASC NULLS LAST, "
               "event_jobclass ASC NULLS LAST, pre_tenure ASC NULLS LAST")

_FALL = "(year(event_begin_date) - CASE WHEN month(event_begin_date) <= 6 THEN 1 ELSE 0 END)"

CALENDAR = f"""
    CAST(month(event_begin_date) AS INTEGER) AS effective_month,
    CAST(year(event_begin_date) AS INTEGER) AS effective_year,
    CAST(month(event_end_date) AS INTEGER) AS expire_month,
    CAST(year(event_end_date) AS INTEGER) AS expire_year,
    {_label(_FALL)} AS ay,
    CAST({_FALL} AS INTEGER) AS ay_fall"""

ENRICHED_CTE = """
enriched AS (
    SELECT e.fis_id, p.emplid AS eid, e.event_begin_date, e.event_end_date, e.position_number,
           e.dept_id, e.event_jobclass, e.event_desc,
           CASE WHEN t.tenure_decision IS NULL THEN 1 ELSE 0 END AS pre_tenure
    FROM career_events e
    LEFT JOIN (SELECT DISTINCT fis_id, emplid FROM person_ids) p ON e.fis_id = p.fis_id
    LEFT JOIN tenure t ON e.fis_id = t.fis_id
)"""

ENRICHED_EVENTS_SQL = "WITH " + ENRICHED_CTE + """
SELECT fis_id, eid, event_begin_date, event_end_date, position_number, dept_id,
       event_jobclass, event_desc, CAST(pre_tenure AS INTEGER) AS pre_tenure
FROM enriched"""

SABBATICAL_CTE = ENRICHED_CTE + f""",
sab AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY fis_id ORDER BY {EVENT_ORDER}) AS INTEGER) AS record_number
    FROM enriched
    WHERE event_desc = 'Sabbatical' AND event_jobclass IN {TT}
),
history AS (
    SELECT fis_id, eid, record_number, {CALENDAR},
           event_begin_date, event_end_date, position_number, dept_id, event_jobclass, event_desc,
           CAST(pre_tenure AS INTEGER) AS pre_tenure
    FROM sab
)"""

SABBATICAL_HISTORY_SQL = "WITH " + SABBATICAL_CTE + "\nSELECT * FROM history"

_EXTRACT_TAIL = """
       event_begin_date, event_end_date, position_number, dept_id, event_jobclass, event_desc"""

PRIOR_CTE = SABBATICAL_CTE + f""",
prior AS (
    SELECT fis_id, eid, record_number, effective_month, effective_year, expire_month, expire_year,
           ay, ay_fall,
           {_label('ay_fall + 6 + pre_tenure')} AS next_eligible_sabbatical,
           {_label('ay_fall + 5 + pre_tenure')} AS application_date,
           {_add_months('event_begin_date', '72')} AS eligible_date,
           {_add_months('event_begin_date', '60')} AS eligible_apply_date,
           {_EXTRACT_TAIL}, 1 AS sabbatical, pre_tenure
    FROM history h
    WHERE fis_id IS NOT NULL
      AND record_number = (SELECT max(record_number) FROM history h2 WHERE h2.fis_id = h.fis_id)
)"""

PRIOR_SABBATICAL_ELIGIBILITY_SQL = "WITH " + PRIOR_CTE + "\nSELECT * FROM prior"

FIRST_CTE = ENRICHED_CTE + f""",
appt AS (
    SELECT *, row_number() OVER (PARTITION BY fis_id ORDER BY {EVENT_ORDER}) AS rn
    FROM enriched
    WHERE event_desc = 'Appointment' AND event_jobclass IN {TT} AND fis_id IS NOT NULL
      AND fis_id NOT IN (SELECT fis_id FROM enriched WHERE event_desc = 'Sabbatical')
),
first_appt AS (
    SELECT fis_id, eid, 1 AS record_number, {CALENDAR},
           {_label('(' + _FALL + ') + 6 + pre_tenure')} AS next_eligible_sabbatical,
           {_label('(' + _FALL + ') + 5 + pre_tenure')} AS application_date,
           {_add_months('event_begin_date', '72 + 12 * pre_tenure')} AS eligible_date,
           {_add_months('event_begin_date', '60 + 12 * pre_tenure')} AS eligible_apply_date,
           event_begin_date, CAST(NULL AS TIMESTAMP) AS event_end_date, position_number, dept_id,
           event_jobclass, event_desc, 0 AS sabbatical, pre_tenure
    FROM appt WHERE rn = 1
)"""

FIRST_APPOINTMENT_ELIGIBILITY_SQL = "WITH " + FIRST_CTE + "\nSELECT * FROM first_appt"

_FIRST_ONLY = FIRST_CTE.replace(ENRICHED_CTE + ",", "", 1)

EXTRACT_CTE = PRIOR_CTE + "," + _FIRST_ONLY + """,
extract AS (SELECT * FROM prior UNION ALL SELECT * FROM first_appt)"""

ELIGIBILITY_EXTRACT_SQL = "WITH " + EXTRACT_CTE + "\nSELECT * FROM extract"

_SPELL_ORDER = ("job_effective_date ASC NULLS LAST, job_expiration_date ASC NULLS LAST, "
                "job_position_num ASC NULLS LAST, job_dept_id ASC NULLS LAST, job_jb_code ASC NULLS LAST")
_DAYS = "((epoch_us(job_expiration_date) - epoch_us(job_effective_date)) / 86400000000.0)"
_RATE = f"round({_DAYS} / 365, 3)"
_LFALL = "(year(job_effective_date) - CASE WHEN month(job_effective_date) <= 7 THEN 1 ELSE 0 END)"

SPELLS_CTE = f"""
spells AS (
    SELECT employee_id AS eid, job_emplmnt_status_code,
           CAST(row_number() OVER (PARTITION BY employee_id ORDER BY {_SPELL_ORDER}) AS INTEGER) AS leaverecord,
           CAST(month(job_effective_date) AS INTEGER) AS effective_month,
           CAST(year(job_effective_date) AS INTEGER) AS effective_year,
           CAST(month(job_expiration_date) AS INTEGER) AS expire_month,
           CAST(year(job_expiration_date) AS INTEGER) AS expire_year,
           CASE WHEN month(job_effective_date) <= 7 THEN 'SPRING' ELSE 'FALL' END AS semester,
           {_label(_LFALL)} AS ay,
           CAST({_DAYS} AS DOUBLE) AS duration_days,
           CAST({_RATE} AS DOUBLE) AS annual_rate,
           {_spell_bucket(_RATE)} AS rounded_annual_rate,
           job_effective_date, job_expiration_date, job_position_num, job_jb_code, job_dept_id
    FROM job_history
    WHERE job_emplmnt_status_code = 'L' AND job_jb_code IN {TT}
)"""

LEAVE_SPELLS_SQL = "WITH " + SPELLS_CTE + "\nSELECT * FROM spells"


def lookups_cte(year: int = YEAR) -> str:
    return f"""
pers AS (
    SELECT {_clean('eid')} AS eid, {_clean('deptid')} AS deptid, {_clean('deptname')} AS deptname,
           {_clean('asdiv')} AS asdiv, {_clean('collegedesc')} AS collegedesc,
           {_clean('divisiondesc')} AS divisiondesc, instany
    FROM personnel_snapshots WHERE snapshot_year = {year}
),
appts AS (
    SELECT {_clean('eid')} AS eid, {_clean('jobcode')} AS jobcode, {_clean('jobtitle')} AS jobtitle,
           big3, appt_order
    FROM appointment_snapshots WHERE snapshot_year = {year}
),
active_population AS (
    SELECT DISTINCT eid FROM appts
    WHERE big3 <> 0 AND NOT coalesce(starts_with(jobcode, '16'), false)
),
admin_flags AS (SELECT DISTINCT eid, 1 AS current_admin FROM appts WHERE jobcode IN {ADMIN}),
tenure_home AS (
    SELECT t.fis_id, t.deptid, d.deptname
    FROM (SELECT fis_id, CASE WHEN {_clean('tenure_locus')} = '10255' THEN '10769'
                               ELSE {_clean('tenure_locus')} END AS deptid FROM tenure) t
    LEFT JOIN (SELECT DISTINCT deptid, deptname FROM pers) d ON t.deptid IS NOT DISTINCT FROM d.deptid
),
rank0 AS (SELECT DISTINCT eid, jobcode, jobtitle, appt_order FROM appts WHERE jobcode IN {TT}),
primary_rank AS (
    SELECT p.* FROM rank0 p
    WHERE p.appt_order IS NOT DISTINCT FROM
          (SELECT min(q.appt_order) FROM rank0 q WHERE q.eid IS NOT DISTINCT FROM p.eid)
),
institution_flags AS (SELECT DISTINCT eid, instany FROM pers),
department_divisions AS (SELECT DISTINCT deptid, asdiv, collegedesc, divisiondesc, instany FROM pers),
person_crosswalk AS (SELECT DISTINCT emplid AS eid, fis_id FROM person_ids),
names AS (SELECT {_clean('employee_id')} AS eid, {_clean('employee_name')} AS employee_name FROM hr_personal)"""


def roster_cte(year: int = YEAR) -> str:
    overdue = f"({year} - e.ay_fall >= 6)"
    return EXTRACT_CTE + "," + lookups_cte(year) + f""",
ext AS (
    SELECT fis_id, {_clean('eid')} AS eid, record_number, effective_month, effective_year,
           expire_month, expire_year, ay, ay_fall, next_eligible_sabbatical, application_date,
           eligible_date, eligible_apply_date, event_begin_date, sabbatical, pre_tenure
    FROM extract
),
active_roster AS (
    SELECT DISTINCT e.eid, x.fis_id, n.employee_name, th.deptid, th.deptname, a.current_admin,
           e.sabbatical AS prior_sabbatical_flag, e.event_begin_date, e.eligible_date,
           e.eligible_apply_date, e.effective_month, e.effective_year, e.expire_month,
           e.expire_year, e.ay, e.ay_fall,
           e.next_eligible_sabbatical AS next_eligible_sabbatical_old,
           e.application_date AS application_date_old,
           CASE WHEN {overdue} THEN {_label(str(year + 1))} ELSE e.next_eligible_sabbatical END
               AS next_eligible_sabbatical_ay,
           CASE WHEN {overdue} THEN {_label(str(year))} ELSE e.application_date END AS application_ay,
           CASE WHEN {overdue} THEN 1 ELSE 0 END AS eligible_in_current_ay,
           e.pre_tenure
    FROM ext e
    LEFT JOIN names n ON e.eid IS NOT DISTINCT FROM n.eid
    LEFT JOIN admin_flags a ON e.eid IS NOT DISTINCT FROM a.eid
    LEFT JOIN tenure_home th ON e.fis_id IS NOT DISTINCT FROM th.fis_id
    LEFT JOIN (SELECT DISTINCT {_clean('eid')} AS eid, fis_id FROM person_crosswalk) x
           ON e.eid IS NOT DISTINCT FROM x.eid
    WHERE EXISTS (SELECT 1 FROM active_population p WHERE p.eid IS NOT DISTINCT FROM e.eid)
),""" + SPELLS_CTE + f""",
relevant_leave AS (
    SELECT s.eid, n.employee_name, r.expire_year AS latest_sabbatical_expire_year,
           s.job_emplmnt_status_code, s.leaverecord, s.effective_month, s.effective_year,
           s.expire_month, s.expire_year, s.semester, s.ay, s.duration_days, s.annual_rate,
           s.rounded_annual_rate, s.job_effective_date, s.job_expiration_date,
           {_clean('s.job_position_num')} AS job_position_num, {_clean('s.job_jb_code')} AS job_jb_code,
           {_clean('s.job_dept_id')} AS job_dept_id,
           CASE WHEN s.expire_year = 3999 THEN 1 ELSE 0 END AS active_leave
    FROM (SELECT * REPLACE ({_clean('eid')} AS eid) FROM spells) s
    JOIN (SELECT eid, expire_year FROM active_roster) r ON s.eid IS NOT DISTINCT FROM r.eid
    LEFT JOIN names n ON s.eid IS NOT DISTINCT FROM n.eid
    WHERE s.rounded_annual_rate IS DISTINCT FROM 0
      AND s.expire_year IS DISTINCT FROM 3999
      AND (r.expire_year IS NULL OR (s.effective_year IS NOT NULL AND s.effective_year >= r.expire_year))
),
leave_totals AS (SELECT eid, sum(CAST(round(duration_days * 86400000000.0) AS BIGINT)) / 86400000000.0 AS total FROM relevant_leave GROUP BY eid),
leave_summary AS (
    SELECT DISTINCT r.eid, r.employee_name, t.total AS total_days_on_leave,
           CAST(round(t.total / 365, 3) AS DOUBLE) AS annual_rate,
           {_total_bucket('round(t.total / 365, 3)')} AS rounded_annual_rate,
           1 AS accrued_leave
    FROM relevant_leave r JOIN leave_totals t ON r.eid IS NOT DISTINCT FROM t.eid
),
final_roster AS (
    SELECT DISTINCT a.eid, a.fis_id, a.employee_name, l.accrued_leave, pr.jobtitle, pr.jobcode,
           a.deptid, {_proper('a.deptname')} AS deptname, dv.collegedesc, dv.asdiv, dv.divisiondesc,
           i.instany, a.current_admin, a.prior_sabbatical_flag, a.event_begin_date, a.eligible_date,
           a.eligible_apply_date, a.effective_month, a.effective_year, a.expire_month,
           a.expire_year, a.ay, a.ay_fall, a.next_eligible_sabbatical_old, a.application_date_old,
           a.next_eligible_sabbatical_ay, a.application_ay, a.eligible_in_current_ay, a.pre_tenure,
           CASE WHEN month(a.event_begin_date) <= 6 THEN 'SPRING'
                WHEN month(a.event_begin_date) >= 7 THEN 'FALL' END AS last_sabbatical_semester,
           CASE WHEN month(a.event_begin_date) <= 6 THEN 'SPRING'
                WHEN month(a.event_begin_date) >= 7 THEN 'FALL' END AS next_sabbatical_semester,
           CASE WHEN a.eligible_apply_date IS NULL
                  OR a.eligible_apply_date < TIMESTAMP '{year}-11-01 00:00:00' THEN 1 ELSE 0 END
               AS eligible_to_apply_flag
    FROM active_roster a
    LEFT JOIN (SELECT DISTINCT eid, accrued_leave FROM leave_summary) l ON a.eid IS NOT DISTINCT FROM l.eid
    LEFT JOIN (SELECT DISTINCT deptid, asdiv, collegedesc, divisiondesc FROM department_divisions) dv
           ON a.deptid IS NOT DISTINCT FROM dv.deptid
    LEFT JOIN institution_flags i ON a.eid IS NOT DISTINCT FROM i.eid
    LEFT JOIN (SELECT DISTINCT eid, jobcode, jobtitle FROM primary_rank) pr ON a.eid IS NOT DISTINCT FROM pr.eid
)"""


def _lookup_query(select: str, year: int = YEAR) -> str:
    return "WITH " + lookups_cte(year) + "\n" + select


PERSON_CROSSWALK_SQL = "SELECT DISTINCT emplid AS eid, fis_id FROM person_ids"
TENURE_HOME_SQL = _lookup_query("SELECT fis_id, deptid, deptname FROM tenure_home")
ACTIVE_POPULATION_SQL = _lookup_query("SELECT eid FROM active_population")
ADMIN_FLAGS_SQL = _lookup_query("SELECT eid, current_admin FROM admin_flags")
PRIMARY_RANK_SQL = _lookup_query("SELECT eid, jobcode, jobtitle, appt_order FROM primary_rank")
INSTITUTION_FLAGS_SQL = _lookup_query("SELECT eid, instany FROM institution_flags")
DEPARTMENT_DIVISIONS_SQL = _lookup_query("SELECT * FROM department_divisions")

ROSTER_CTE = roster_cte(YEAR)
ACTIVE_ROSTER_SQL = "WITH " + ROSTER_CTE + "\nSELECT * FROM active_roster"
RELEVANT_LEAVE_SQL = "WITH " + ROSTER_CTE + "\nSELECT * FROM relevant_leave"
LEAVE_SUMMARY_SQL = "WITH " + ROSTER_CTE + "\nSELECT * FROM leave_summary"
FINAL_ROSTER_SQL = "WITH " + ROSTER_CTE + "\nSELECT * FROM final_roster"
ROSTER_DUPLICATE_AUDIT_SQL = "WITH " + ROSTER_CTE + """,
counts AS (SELECT eid, count(*) AS count FROM final_roster WHERE eid IS NOT NULL GROUP BY eid HAVING count(*) > 1)
SELECT DISTINCT f.*, c.count FROM final_roster f JOIN counts c ON f.eid = c.eid"""
