"""Declared schemas of the source tables and of the published outputs.

Sources are always read with these schemas, never inferred, so a changed or
truncated source fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
    "DOUBLE": DoubleType(), "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """Schema from ``"name TYPE, name TYPE, ..."``; every column nullable."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {
    "career_events": _schema(
        "fis_id BIGINT, event_begin_date TIMESTAMP_NTZ, event_end_date TIMESTAMP_NTZ, "
        "position_number STRING, dept_id STRING, event_jobclass STRING, event_desc STRING, "
        "event_comment STRING, row_loaded_at TIMESTAMP_NTZ"
    ),
    "person_ids": _schema("fis_id BIGINT, emplid STRING"),
    "tenure": _schema("fis_id BIGINT, tenure_decision STRING, tenure_locus STRING"),
    "job_history": _schema(
        "employee_id STRING, job_emplmnt_status_code STRING, job_effective_date TIMESTAMP_NTZ, "
        "job_expiration_date TIMESTAMP_NTZ, job_position_num STRING, job_jb_code STRING, "
        "job_dept_id STRING, row_loaded_at TIMESTAMP_NTZ"
    ),
    "hr_personal": _schema("employee_id STRING, employee_name STRING"),
    "personnel_snapshots": _schema(
        "snapshot_year INT, eid STRING, deptid STRING, deptname STRING, asdiv STRING, "
        "collegedesc STRING, divisiondesc STRING, instany INT"
    ),
    "appointment_snapshots": _schema(
        "snapshot_year INT, eid STRING, jobcode STRING, jobtitle STRING, big3 INT, appt_order INT"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

ELIGIBILITY_EXTRACT = _schema(
    "fis_id BIGINT, eid STRING, record_number INT, effective_month INT, effective_year INT, "
    "expire_month INT, expire_year INT, ay STRING, ay_fall INT, next_eligible_sabbatical STRING, "
    "application_date STRING, eligible_date TIMESTAMP_NTZ, eligible_apply_date TIMESTAMP_NTZ, "
    "event_begin_date TIMESTAMP_NTZ, event_end_date TIMESTAMP_NTZ, position_number STRING, "
    "dept_id STRING, event_jobclass STRING, event_desc STRING, sabbatical INT, pre_tenure INT"
)

LEAVE_SPELLS = _schema(
    "eid STRING, job_emplmnt_status_code STRING, leaverecord INT, effective_month INT, "
    "effective_year INT, expire_month INT, expire_year INT, semester STRING, ay STRING, "
    "duration_days DOUBLE, annual_rate DOUBLE, rounded_annual_rate DOUBLE, "
    "job_effective_date TIMESTAMP_NTZ, job_expiration_date TIMESTAMP_NTZ, job_position_num STRING, "
    "job_jb_code STRING, job_dept_id STRING"
)

ACTIVE_ROSTER_COLUMNS: tuple[str, ...] = (
    "eid", "fis_id", "employee_name", "deptid", "deptname", "current_admin",
    "prior_sabbatical_flag", "event_begin_date", "eligible_date", "eligible_apply_date",
    "effective_month", "effective_year", "expire_month", "expire_year", "ay", "ay_fall",
    "next_eligible_sabbatical_old", "application_date_old", "next_eligible_sabbatical_ay",
    "application_ay", "eligible_in_current_ay", "pre_tenure",
)

RELEVANT_LEAVE_COLUMNS: tuple[str, ...] = (
    "eid", "employee_name", "latest_sabbatical_expire_year", "job_emplmnt_status_code",
    "leaverecord", "effective_month", "effective_year", "expire_month", "expire_year",
    "semester", "ay", "duration_days", "annual_rate", "rounded_annual_rate",
    "job_effective_date", "job_expiration_date", "job_position_num", "job_jb_code",
    "job_dept_id", "active_leave",
)

LEAVE_SUMMARY_COLUMNS: tuple[str, ...] = (
    "eid", "employee_name", "total_days_on_leave", "annual_rate", "rounded_annual_rate",
    "accrued_leave",
)

FINAL_ROSTER_COLUMNS: tuple[str, ...] = (
    "eid", "fis_id", "employee_name", "accrued_leave", "jobtitle", "jobcode", "deptid",
    "deptname", "collegedesc", "asdiv", "divisiondesc", "instany", "current_admin",
    "prior_sabbatical_flag", "event_begin_date", "eligible_date", "eligible_apply_date",
    "effective_month", "effective_year", "expire_month", "expire_year", "ay", "ay_fall",
    "next_eligible_sabbatical_old", "application_date_old", "next_eligible_sabbatical_ay",
    "application_ay", "eligible_in_current_ay", "pre_tenure", "last_sabbatical_semester",
    "next_sabbatical_semester", "eligible_to_apply_flag",
)
