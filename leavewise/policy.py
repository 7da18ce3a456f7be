"""Run parameters of the eligibility and leave report.

Every rule that a personnel office might change from one year to the next
lives here instead of inside a query, so a job is re-run for another year or
another campus by passing a different :class:`Policy`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Policy:
    # Snapshot year whose appointment and personnel tables describe "now".
    snapshot_year: int = 2023

    # Job codes of tenure-track ranks (professor, associate, assistant, instructor track).
    tenure_track_codes: tuple[str, ...] = ("1100", "1101", "1102", "1103")

    # Administrative job codes that set the current-admin flag:
    # 1446 institute director, 2205 chancellor, 2206 executive vice chancellor/VP,
    # 2207 provost, 2208 executive vice chancellor, 2209 vice chancellor,
    # 2210 associate vice chancellor, 2214 dean. Faculty director 1433 is left out.
    admin_codes: tuple[str, ...] = ("1446", "2205", "2206", "2207", "2208", "2209", "2210", "2214")

    # Job codes starting with this prefix are retiree appointments.
    retiree_prefix: str = "16"

    # Career event kinds, compared exactly.
    sabbatical_desc: str = "Sabbatical"
    appointment_desc: str = "Appointment"
    retirement_desc: str = "Retirement"
    standard_event_descs: tuple[str, ...] = (
        "Appointment", "Sabbatical", "Tenure Review", "Review", "Retirement",
    )

    # Job-history status code of leave without pay.
    leave_status: str = "L"

    # Employee id under which the job history keeps vacant positions.
    vacant_employee: str = "0000000000"

    # Retired department codes and the codes that replace them.
    dept_recode: dict[str, str] = field(default_factory=lambda: {"10255": "10769"})

    # First month of the academic year: July for career events, August for leave.
    event_year_start_month: int = 7
    leave_year_start_month: int = 8

    # Service wait after an anchor, the extra year for pre-tenure faculty and the
    # application lead time, all in academic years.
    wait_years: int = 6
    pre_tenure_extra_years: int = 1
    application_lead_years: int = 1

    # Years since the anchor's fall year from which someone is eligible now.
    overdue_years: int = 6

    # Applications are due before this month and day of the snapshot year.
    cutoff_month: int = 11
    cutoff_day: int = 1

    # Expiration year that marks a job row as still open.
    open_year: int = 3999

    # Days in a year for converting leave days to years.
    days_per_year: int = 365

    def for_year(self, year: int) -> "Policy":
        return replace(self, snapshot_year=year)


DEFAULT_POLICY = Policy()
