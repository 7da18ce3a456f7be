"""Plain-SQL statements of the reports built on the roster, leave and events.

Like :mod:`leavewise.plans.equivalent_sql`, these are DuckDB queries over the
source tables written from the reports' rules, for the test suite to compare
against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql.types import StringType

from leavewise.plans.equivalent_sql import (
    ADMIN, EXTRACT_CTE, PRIOR_CTE, SABBATICAL_CTE, SPELLS_CTE, TT, YEAR, _clean, _label, _proper,
    lookups_cte, roster_cte,
)
from leavewise.schemas import SOURCE_SCHEMAS

_FINAL = "WITH " + roster_cte(YEAR)

OVERDUE_FACULTY_SQL = _FINAL + f"""
SELECT DISTINCT eid, employee_name, deptid, ay_fall, CAST({YEAR} - ay_fall AS INTEGER) AS years_since_anchor
FROM final_roster WHERE eligible_in_current_ay = 1"""

ELIGIBLE_APPLICANTS_SQL = _FINAL + """
SELECT DISTINCT eid, employee_name, deptname, application_ay, eligible_apply_date
FROM final_roster WHERE eligible_to_apply_flag = 1"""

DEPARTMENT_ELIGIBILITY_COUNTS_SQL = _FINAL + """
SELECT deptid, next_eligible_sabbatical_ay, count(DISTINCT eid) AS faculty
FROM final_roster GROUP BY deptid, next_eligible_sabbatical_ay"""

COLLEGE_ROLLUP_SQL = _FINAL + """
SELECT collegedesc, divisiondesc, 0 AS grouping_level, count(DISTINCT eid) AS faculty,
       count(DISTINCT CASE WHEN eligible_in_current_ay = 1 THEN eid END) AS eligible_now
FROM final_roster GROUP BY collegedesc, divisiondesc
UNION ALL
SELECT collegedesc, NULL, 1, count(DISTINCT eid),
       count(DISTINCT CASE WHEN eligible_in_current_ay = 1 THEN eid END)
FROM final_roster GROUP BY collegedesc
UNION ALL
SELECT NULL, NULL, 2, count(DISTINCT eid),
       count(DISTINCT CASE WHEN eligible_in_current_ay = 1 THEN eid END)
FROM final_roster"""

ELIGIBILITY_FORECAST_SQL = _FINAL + """,
pairs AS (SELECT DISTINCT eid, next_eligible_sabbatical_ay AS y FROM final_roster WHERE eid IS NOT NULL),
per AS (SELECT y, count(*) AS faculty FROM pairs GROUP BY y)
SELECT y AS next_eligible_sabbatical_ay, faculty,
       CASE WHEN y IS NOT NULL THEN (SELECT sum(p2.faculty) FROM per p2 WHERE p2.y IS NOT NULL AND p2.y <= per.y) END
           AS cumulative_faculty
FROM per"""

_FALL = "(year(event_begin_date) - CASE WHEN month(event_begin_date) <= 6 THEN 1 ELSE 0 END)"

EVENT_ACADEMIC_CALENDAR_SQL = f"""
SELECT fis_id, event_desc, event_begin_date,
       CAST(month(event_begin_date) AS INTEGER) AS effective_month,
       CAST(year(event_begin_date) AS INTEGER) AS effective_year,
       CAST({_FALL} AS INTEGER) AS ay_fall,
       {_label(_FALL)} AS ay,
       CASE WHEN month(event_begin_date) <= 6 THEN 'SPRING' WHEN month(event_begin_date) >= 7 THEN 'FALL' END
           AS semester
FROM career_events"""

OTHER_CLASS_SABBATICAL_GAP_SQL = f"""
SELECT fis_id, count(*) FILTER (WHERE event_desc = 'Sabbatical') AS sabbaticals,
       CASE WHEN count(*) FILTER (WHERE event_desc = 'Appointment' AND event_jobclass IN {TT}) > 0
            THEN 1 ELSE 0 END AS has_tt_appointment
FROM career_events WHERE fis_id IS NOT NULL
GROUP BY fis_id
HAVING count(*) FILTER (WHERE event_desc = 'Sabbatical') > 0
   AND count(*) FILTER (WHERE event_desc = 'Sabbatical' AND event_jobclass IN {TT}) = 0"""

SABBATICAL_WITHOUT_TENURE_SQL = "WITH " + PRIOR_CTE + """
SELECT fis_id, eid, event_begin_date, ay_fall, next_eligible_sabbatical, eligible_date
FROM prior WHERE pre_tenure = 1"""

SABBATICAL_SPACING_SQL = "WITH " + SABBATICAL_CTE + """,
d AS (SELECT DISTINCT fis_id, event_begin_date FROM history
      WHERE fis_id IS NOT NULL AND event_begin_date IS NOT NULL),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY fis_id ORDER BY event_begin_date) AS INTEGER) AS k,
             lag(event_begin_date) OVER (PARTITION BY fis_id ORDER BY event_begin_date) AS prev FROM d)
SELECT fis_id, event_begin_date, k AS sabbatical_number,
       round(((epoch_us(event_begin_date) - epoch_us(prev)) / 86400000000.0) / 365, 3) AS years_since_previous
FROM n"""

RANK_PROGRESSION_INTERVALS_SQL = f"""
WITH d AS (SELECT DISTINCT fis_id, event_begin_date, event_jobclass FROM career_events
           WHERE event_desc = 'Appointment' AND event_jobclass IN {TT}
             AND fis_id IS NOT NULL AND event_begin_date IS NOT NULL)
SELECT fis_id, event_begin_date, event_jobclass,
       lag(event_jobclass) OVER w AS previous_jobclass,
       (epoch_us(event_begin_date) - epoch_us(lag(event_begin_date) OVER w)) / 86400000000.0
           AS days_since_previous
FROM d WINDOW w AS (PARTITION BY fis_id ORDER BY event_begin_date, event_jobclass)"""

CURRENT_JOB_STATUS_SQL = """
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY job_effective_date DESC,
               row_loaded_at DESC, job_emplmnt_status_code NULLS LAST, job_jb_code NULLS LAST,
               job_dept_id NULLS LAST, job_position_num NULLS LAST, job_expiration_date NULLS LAST) AS rn
    FROM job_history
    WHERE job_effective_date <= TIMESTAMP '2023-11-01 00:00:00'
      AND (job_expiration_date IS NULL OR job_expiration_date >= TIMESTAMP '2023-11-01 00:00:00'))
SELECT employee_id, job_emplmnt_status_code, job_effective_date, job_expiration_date,
       job_position_num, job_jb_code, job_dept_id
FROM c WHERE rn = 1"""

_LFALL = "(year(job_effective_date) - CASE WHEN month(job_effective_date) <= 7 THEN 1 ELSE 0 END)"

LATE_ROW_REPORT_SQL = f"""
SELECT employee_id, job_effective_date, row_loaded_at,
       (epoch_us(row_loaded_at) - epoch_us(job_effective_date)) / 86400000000.0 AS lag_days,
       {_label(_LFALL)} AS ay
FROM job_history
WHERE job_emplmnt_status_code = 'L'
  AND (epoch_us(row_loaded_at) - epoch_us(job_effective_date)) / 86400000000.0 > 180"""

_SPELLS = "WITH " + SPELLS_CTE

LEAVE_SEMESTER_COUNTS_SQL = _SPELLS + """
SELECT ay, semester, count(*) AS spells, count(DISTINCT eid) AS employees,
       sum(CASE WHEN expire_year IS DISTINCT FROM 3999 THEN duration_days END) AS closed_days
FROM spells GROUP BY ay, semester"""

OPEN_LEAVE_LIST_SQL = _SPELLS + """
SELECT eid, leaverecord, job_effective_date, job_expiration_date, job_jb_code, job_dept_id, semester, ay,
       CASE WHEN job_expiration_date IS NULL THEN 'NO_END' ELSE 'OPEN' END AS open_kind
FROM spells WHERE job_expiration_date IS NULL OR expire_year = 3999"""

LONG_LEAVE_EXCEPTIONS_SQL = _SPELLS + """
SELECT eid, leaverecord, duration_days, annual_rate, rounded_annual_rate,
       CASE WHEN rounded_annual_rate IS NULL THEN 1 ELSE 0 END AS beyond_top_bucket
FROM spells WHERE annual_rate > 1.0 AND expire_year IS DISTINCT FROM 3999"""

LEAVE_BUCKET_DISTRIBUTION_SQL = _SPELLS + """
SELECT ay, rounded_annual_rate, count(*) AS spells, count(DISTINCT eid) AS employees,
       sum(duration_days) AS total_days
FROM spells GROUP BY ay, rounded_annual_rate"""

DEPARTMENT_LEAVE_TOTALS_SQL = _SPELLS + """
SELECT job_dept_id, ay, count(*) AS spells, count(*) FILTER (WHERE expire_year = 3999) AS open_spells,
       sum(CASE WHEN expire_year IS DISTINCT FROM 3999 THEN duration_days END) AS closed_days
FROM spells GROUP BY job_dept_id, ay"""

TOP_DEPARTMENTS_BY_LEAVE_SQL = _SPELLS + """,
t AS (SELECT job_dept_id, sum(duration_days) AS total_days FROM spells
      WHERE expire_year IS DISTINCT FROM 3999 GROUP BY job_dept_id HAVING sum(duration_days) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_days DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10"""

_DATED = """dated AS (SELECT * FROM spells WHERE job_effective_date IS NOT NULL
                    AND job_expiration_date IS NOT NULL AND job_expiration_date >= job_effective_date)"""

LEAVE_OVERLAP_COUNTS_SQL = _SPELLS + "," + _DATED + """
SELECT a.eid, a.leaverecord,
       count(b.leaverecord) AS overlapping,
       coalesce(sum(CASE WHEN b.leaverecord IS NOT NULL THEN
                    (epoch_us(least(a.job_expiration_date, b.job_expiration_date))
                     - epoch_us(greatest(a.job_effective_date, b.job_effective_date))) / 86400000000.0 END), 0)
           AS overlap_days
FROM dated a LEFT JOIN dated b
  ON a.eid = b.eid AND a.leaverecord <> b.leaverecord
 AND a.job_effective_date < b.job_expiration_date AND b.job_effective_date < a.job_expiration_date
GROUP BY a.eid, a.leaverecord"""

MERGED_LEAVE_DAYS_SQL = _SPELLS + "," + _DATED + """,
closed AS (SELECT * FROM dated WHERE expire_year IS DISTINCT FROM 3999),
ordered AS (
    SELECT eid, job_effective_date AS s, job_expiration_date AS e,
           max(job_expiration_date) OVER (PARTITION BY eid ORDER BY job_effective_date, job_expiration_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM closed),
flagged AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                      OVER (PARTITION BY eid ORDER BY s, e, prev_end NULLS FIRST ROWS UNBOUNDED PRECEDING) AS grp
            FROM ordered),
blocks AS (SELECT eid, grp, min(s) AS bs, max(e) AS be FROM flagged GROUP BY eid, grp),
merged AS (SELECT eid, sum(epoch_us(be) - epoch_us(bs)) / 86400000000.0 AS merged_days FROM blocks GROUP BY eid)
SELECT c.eid, count(*) AS spells, sum(CAST(round(c.duration_days * 86400000000.0) AS BIGINT)) / 86400000000.0 AS raw_days, m.merged_days
FROM closed c JOIN merged m ON c.eid = m.eid
GROUP BY c.eid, m.merged_days"""

HEADCOUNT_BY_RANK_YEAR_SQL = f"""
SELECT snapshot_year, {_clean('jobcode')} AS jobcode, count(DISTINCT eid) AS employees,
       count(DISTINCT CASE WHEN big3 = 1 THEN eid END) AS main_employees
FROM appointment_snapshots GROUP BY snapshot_year, {_clean('jobcode')}"""

DEPARTMENT_MOVES_SQL = f"""
WITH s AS (
    SELECT eid, snapshot_year,
           coalesce(array_to_string(list_sort(list_distinct(list({_clean('deptid')}))), ','), '') AS depts
    FROM personnel_snapshots GROUP BY eid, snapshot_year)
SELECT c.eid, c.snapshot_year, p.depts AS previous_depts, c.depts AS current_depts
FROM s c JOIN s p ON c.eid = p.eid AND c.snapshot_year = p.snapshot_year + 1
WHERE c.depts <> p.depts"""

DEPARTMENT_HISTORY_SQL = f"""
WITH s AS (
    SELECT eid, snapshot_year,
           coalesce(array_to_string(list_sort(list_distinct(list({_clean('deptid')}))), ','), '') AS depts
    FROM personnel_snapshots GROUP BY eid, snapshot_year),
m AS (
    SELECT *, lag(snapshot_year) OVER (PARTITION BY eid ORDER BY snapshot_year) AS py,
              lag(depts) OVER (PARTITION BY eid ORDER BY snapshot_year) AS pd
    FROM s),
r AS (
    SELECT *, CASE WHEN py IS NULL OR py <> snapshot_year - 1 OR pd <> depts THEN 1 ELSE 0 END AS starts
    FROM m),
g AS (
    SELECT *, sum(starts) OVER (PARTITION BY eid ORDER BY snapshot_year
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay
    FROM r)
SELECT eid, CAST(snapshot_year AS INTEGER) AS snapshot_year, depts,
       CAST(min(snapshot_year) OVER (PARTITION BY eid, stay) AS INTEGER) AS since_year,
       CAST(snapshot_year - min(snapshot_year) OVER (PARTITION BY eid, stay) + 1 AS INTEGER) AS years_in_place,
       max(CASE WHEN starts = 1 AND py = snapshot_year - 1 THEN pd END) OVER (PARTITION BY eid, stay) AS moved_from
FROM g"""

DEPARTMENT_NAME_CATALOG_SQL = f"""
WITH d AS (SELECT DISTINCT {_clean('deptid')} AS deptid, {_clean('deptname')} AS deptname
           FROM personnel_snapshots WHERE snapshot_year = {YEAR})
SELECT deptid, deptname, {_proper('deptname')} AS display_name FROM d"""

ADMIN_YEARS_SQL = f"""
SELECT eid, CAST(min(snapshot_year) AS INTEGER) AS first_year, CAST(max(snapshot_year) AS INTEGER) AS last_year,
       count(DISTINCT snapshot_year) AS years
FROM appointment_snapshots WHERE {_clean('jobcode')} IN {ADMIN} GROUP BY eid"""

PRIMARY_RANK_TIES_SQL = "WITH " + lookups_cte(YEAR) + """
SELECT eid, count(*) AS ranks, coalesce(string_agg(DISTINCT jobcode, ',' ORDER BY jobcode), '') AS jobcodes
FROM primary_rank GROUP BY eid HAVING count(*) >= 2"""

MISSING_CROSSWALK_SQL = """
SELECT fis_id, count(*) AS events FROM career_events
WHERE fis_id IS NOT NULL
  AND fis_id NOT IN (SELECT fis_id FROM person_ids WHERE emplid IS NOT NULL)
GROUP BY fis_id"""

CROSSWALK_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT fis_id, emplid FROM person_ids WHERE fis_id IS NOT NULL AND emplid IS NOT NULL)
SELECT 'fis_id' AS id_kind, CAST(fis_id AS VARCHAR) AS id_value, count(*) AS partners,
       string_agg(emplid, ',' ORDER BY emplid) AS partner_list
FROM p GROUP BY fis_id HAVING count(*) >= 2
UNION ALL
SELECT 'emplid', emplid, count(*), string_agg(CAST(fis_id AS VARCHAR), ',' ORDER BY fis_id)
FROM p GROUP BY emplid HAVING count(*) >= 2"""

TENURE_MULTIPLICITY_SQL = """
SELECT fis_id, count(*) AS tenure_rows,
       count(DISTINCT CASE WHEN tenure_locus = '10255' THEN '10769' ELSE tenure_locus END) AS distinct_loci
FROM tenure GROUP BY fis_id HAVING count(*) > 1"""

NAME_CONFLICTS_SQL = """
SELECT employee_id, count(DISTINCT rtrim(employee_name)) AS names
FROM hr_personal WHERE employee_name IS NOT NULL
GROUP BY employee_id HAVING count(DISTINCT rtrim(employee_name)) >= 2"""

EXCLUDED_FROM_ROSTER_SQL = "WITH " + EXTRACT_CTE + f""",
appts AS (SELECT {_clean('eid')} AS eid, {_clean('jobcode')} AS jobcode, big3
          FROM appointment_snapshots WHERE snapshot_year = {YEAR}),
active AS (SELECT DISTINCT eid FROM appts WHERE big3 <> 0 AND NOT coalesce(starts_with(jobcode, '16'), false)),
ext AS (SELECT fis_id, {_clean('eid')} AS eid FROM extract)
SELECT fis_id, eid,
       CASE WHEN eid IS NULL THEN 'NO_EMPLOYEE_ID'
            WHEN NOT EXISTS (SELECT 1 FROM appts a WHERE a.eid = ext.eid) THEN 'NO_APPOINTMENT'
            ELSE 'NOT_ACTIVE' END AS reason
FROM ext WHERE NOT EXISTS (SELECT 1 FROM active p WHERE p.eid IS NOT DISTINCT FROM ext.eid)"""

ELIGIBILITY_AS_OF_LOAD_SQL = "WITH " + EXTRACT_CTE.replace(
    "FROM career_events e", "FROM (SELECT * FROM career_events WHERE row_loaded_at <= TIMESTAMP '2015-06-30 00:00:00') e"
) + "\nSELECT * FROM extract"

JOB_HISTORY_QUARANTINE_SQL = """
SELECT *, CASE WHEN job_expiration_date IS NULL THEN 'NO_EXPIRATION'
               WHEN job_expiration_date < job_effective_date THEN 'END_BEFORE_START'
               ELSE 'NO_JOB_CODE' END AS reason
FROM job_history
WHERE job_expiration_date IS NULL OR job_expiration_date < job_effective_date
   OR job_jb_code IS NULL OR regexp_full_match(job_jb_code, '\\s*')"""

CAREER_EVENTS_QUARANTINE_SQL = """
SELECT *, CASE WHEN fis_id IS NULL THEN 'NO_FACULTY_ID'
               WHEN event_begin_date IS NULL THEN 'NO_BEGIN_DATE'
               WHEN event_end_date < event_begin_date THEN 'END_BEFORE_BEGIN'
               ELSE 'NONSTANDARD_DESC' END AS reason
FROM career_events
WHERE fis_id IS NULL OR event_begin_date IS NULL OR coalesce(event_end_date < event_begin_date, false)
   OR event_desc IS NULL
   OR event_desc NOT IN ('Appointment', 'Sabbatical', 'Tenure Review', 'Review', 'Retirement')"""

JOB_HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM job_history"


def _years_roster(years: list[int]) -> str:
    parts = [f"SELECT {y} AS report_year, * FROM ({'WITH ' + roster_cte(y)} SELECT * FROM final_roster)"
             for y in years]
    return "\nUNION ALL\n".join(parts)


SNAPSHOT_YEARS = [2021, 2022, 2023, 2024]

MULTI_YEAR_ROSTER_SQL = _years_roster(SNAPSHOT_YEARS)

ROSTER_YEAR_DIFF_SQL = f"""
WITH a AS (SELECT eid, next_eligible_sabbatical_ay AS y FROM ({'WITH ' + roster_cte(YEAR - 1)} SELECT * FROM final_roster)),
b AS (SELECT eid, next_eligible_sabbatical_ay AS y FROM ({'WITH ' + roster_cte(YEAR)} SELECT * FROM final_roster)),
sa AS (SELECT eid, coalesce(array_to_string(list_sort(list_distinct(list(y))), ', '), '') AS s FROM a
       WHERE eid IS NOT NULL GROUP BY eid),
sb AS (SELECT eid, coalesce(array_to_string(list_sort(list_distinct(list(y))), ', '), '') AS s FROM b
       WHERE eid IS NOT NULL GROUP BY eid)
SELECT coalesce(sa.eid, sb.eid) AS eid,
       CASE WHEN sa.eid IS NULL THEN 'ADDED' WHEN sb.eid IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       coalesce(sa.s, '') AS previous_ay, coalesce(sb.s, '') AS current_ay
FROM sa FULL OUTER JOIN sb ON sa.eid = sb.eid
WHERE sa.eid IS NULL OR sb.eid IS NULL OR sa.s <> sb.s"""


def _rows_and_distinct(name: str) -> str:
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows")


# Rows, distinct rows (nulls equal) and repeats of every source table.
DUPLICATE_SOURCE_ROWS_SQL = "SELECT *, rows - distinct_rows AS repeated_rows FROM (\n" + "\nUNION ALL\n".join(
    _rows_and_distinct(name) for name in SOURCE_SCHEMAS) + ")"


def _column_profile(name: str, column: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE regexp_full_match({column}, '\\s*'))" if text else "0"
    return (f"SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({column}) AS nulls, {blank} AS empty_text FROM {name}")


# Row count, nulls and blank text of every column of every source table.
SOURCE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_profile(name, f.name, isinstance(f.dataType, StringType))
    for name, schema in SOURCE_SCHEMAS.items() for f in schema.fields)

# Monthly event counts by kind; rows loaded a year or more after their month ends are dropped.
EVENT_MONTH_WINDOWS_SQL = """
WITH e AS (
    SELECT CAST(date_trunc('month', event_begin_date) AS TIMESTAMP) AS window_start, event_desc, row_loaded_at
    FROM career_events WHERE event_begin_date IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 MONTH AS window_end, event_desc,
       count(*) FILTER (WHERE row_loaded_at < window_start + INTERVAL 1 MONTH + INTERVAL 365 DAY) AS events,
       count(*) FILTER (WHERE row_loaded_at >= window_start + INTERVAL 1 MONTH + INTERVAL 365 DAY) AS dropped
FROM e GROUP BY window_start, event_desc"""

# Distinct employees per snapshot year and department, a null department forming its own group.
FACULTY_PER_DEPARTMENT_SQL = """
SELECT snapshot_year, deptid, CAST(count(DISTINCT eid) AS DOUBLE) AS approx_employees
FROM personnel_snapshots GROUP BY snapshot_year, deptid"""

# Starts in a common department at most 31 days apart, each the other's single closest.
CROSSWALK_PROPOSALS_SQL = """
WITH faculty AS (
  SELECT fis_id AS id, CAST(event_begin_date AS DATE) AS day, dept_id AS dept FROM career_events
  WHERE event_desc = 'Appointment' AND event_begin_date IS NOT NULL AND fis_id IS NOT NULL
    AND fis_id NOT IN (SELECT fis_id FROM person_ids WHERE emplid IS NOT NULL AND fis_id IS NOT NULL)
), staff AS (
  SELECT employee_id AS id, CAST(job_effective_date AS DATE) AS day, job_dept_id AS dept FROM job_history
  WHERE job_effective_date IS NOT NULL AND employee_id <> '0000000000'
    AND employee_id NOT IN (SELECT emplid FROM person_ids WHERE emplid IS NOT NULL)
), faculty_start AS (
  SELECT DISTINCT id, day, dept FROM faculty QUALIFY day = min(day) OVER (PARTITION BY id)
), staff_start AS (
  SELECT DISTINCT id, day, dept FROM staff QUALIFY day = min(day) OVER (PARTITION BY id)
), pairs AS (
  SELECT DISTINCT f.id AS fis_id, s.id AS employee_id, f.day AS faculty_start, s.day AS hr_start,
    CAST(abs(f.day - s.day) AS INTEGER) AS days_apart
  FROM faculty_start f JOIN staff_start s ON f.dept = s.dept AND abs(f.day - s.day) <= 31
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY fis_id ORDER BY days_apart) AS for_faculty,
    count(*) OVER (PARTITION BY fis_id, days_apart) AS faculty_ties,
    rank() OVER (PARTITION BY employee_id ORDER BY days_apart) AS for_staff,
    count(*) OVER (PARTITION BY employee_id, days_apart) AS staff_ties
  FROM pairs
)
SELECT fis_id, employee_id, faculty_start, hr_start, days_apart FROM ranked
WHERE for_faculty = 1 AND for_staff = 1 AND faculty_ties = 1 AND staff_ties = 1
"""

# Tenure-home codes missing from the snapshot of 2023, and where their holders are in it.
RETIRED_DEPARTMENT_CODES_SQL = """
WITH places AS (
  SELECT DISTINCT nullif(rtrim(eid), '') AS eid, nullif(rtrim(deptid), '') AS deptid
  FROM personnel_snapshots WHERE snapshot_year = 2023
), homes AS (
  SELECT DISTINCT fis_id, nullif(rtrim(tenure_locus), '') AS tenure_locus FROM tenure
), pairs AS (
  SELECT DISTINCT fis_id, nullif(rtrim(emplid), '') AS eid FROM person_ids
), holders AS (
  SELECT DISTINCT tenure_locus, eid FROM homes LEFT JOIN pairs USING (fis_id)
  WHERE tenure_locus IS NOT NULL AND tenure_locus NOT IN (SELECT deptid FROM places WHERE deptid IS NOT NULL)
), placed AS (
  SELECT tenure_locus, h.eid, deptid FROM holders h LEFT JOIN places p ON h.eid = p.eid AND deptid IS NOT NULL
), successors AS (
  SELECT tenure_locus, deptid, count(*) AS people FROM placed WHERE deptid IS NOT NULL GROUP BY tenure_locus, deptid
  QUALIFY row_number() OVER (PARTITION BY tenure_locus ORDER BY count(*) DESC, deptid) = 1
)
SELECT tenure_locus, count(DISTINCT eid) AS holders, count(DISTINCT CASE WHEN p.deptid IS NOT NULL THEN eid END) AS placed,
  any_value(s.deptid) AS successor, coalesce(any_value(s.people), 0) AS in_successor
FROM placed p LEFT JOIN successors s USING (tenure_locus) GROUP BY tenure_locus
"""
