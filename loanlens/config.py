"""Run parameters, report profiles and the business constants the reports use.

The cohort reports share one shape; what differs between products is the
configuration below, not separate copies of the logic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RunParams:
    """One report run: the report date limits inputs, ``as_of`` reads versions.

    The retention report counts payoffs from ``payoffs_from`` to the month end
    ``payoff_lag_months`` before the report date.
    """

    report_date: dt.date = dt.date(2020, 2, 29)
    as_of: dt.datetime = dt.datetime(2020, 3, 15)
    payoffs_from: dt.date = dt.date(2018, 12, 1)
    payoff_lag_months: int = 2

    @property
    def payoffs_to(self) -> dt.date:
        months = self.report_date.year * 12 + self.report_date.month - self.payoff_lag_months
        return dt.date(months // 12, months % 12 + 1, 1) - dt.timedelta(days=1)

    def with_report_date(self, report_date: dt.date) -> "RunParams":
        return replace(self, report_date=report_date)


DEFAULT_PARAMS = RunParams()
SNAPSHOT_REPORT_PARAMS = RunParams(report_date=dt.date(2020, 1, 31))

# First month end on which month-end receivables are read.
MONTH_END_START = dt.date(2014, 12, 31)

# Direct-mail campaigns whose letters are pinned to a fixed response month.
CAMPAIGN_MONTHS_2016 = (("EXP-41", "TU-42"), dt.date(2016, 12, 31))
CAMPAIGN_MONTHS_2019 = (("EXP-90", "TU-90", "FT-90"), dt.date(2019, 1, 31))
# Mail drops whose campaign starts with this text are tests and never count.
TEST_CAMPAIGN_PREFIX = "DarwillTest"
# Letters are credited to the month of the offer date plus this many days.
MAIL_RESPONSE_DAYS = 9

# Leads: creation cut-off, excluded reject reasons, credit-pull reasons.
LEADS_CREATED_SINCE = dt.date(2018, 9, 30)
EXCLUDED_REJECT_REASONS = (
    "Cool Off",
    "Existing Python Identity",
    "Existing Identity Check in Lead Platform",
    "Bank Account Number Length",
    "Monthly Pay Amount",
    "State Check",
    "Blacklisted Routing Number",
    "Clarity/GDS error",
    "Price Point Reject",
    "Over Time Limit",
)
CREDIT_PULL_REJECT_REASONS = ("Failed Lead Purchase Model", "Leads WaterfallRules")
# Lead provider 1 and every other provider (NULL too) have these labels.
LEAD_PROVIDER_ONE_LABEL = "lead_economy"
LEAD_PROVIDER_OTHER_LABEL = "it_media"

# Status snapshot codes.
STATUS_CHARGED_OFF = 4
STATUS_CLOSED = 5
SUB_STATUS_PAID_OFF = (26, 27)
SUB_STATUS_RESCINDED = 36
SUB_STATUS_CHARGED_OFF = 39
CHARGE_OFF_DPD = 150

# Charge-offs are reported this many months before their elapsed month on book.
CHARGE_OFF_LAG_MONTHS = 2

# States that the retention report leaves out.
RETENTION_EXCLUDED_STATES = ("CA", "OH", "KS", "TN")

# Second-platform first-payment default: snapshot day and business-day shift.
FPD_SNAPSHOT_DAYS = 90
FPD_BUSINESS_DAY_SHIFT = -5


@dataclass(frozen=True)
class Profile:
    """How one cohort report reads the shared application table."""

    name: str
    product: str
    states: tuple[str, ...] | None  # None keeps every non-NULL state
    three_way_customers: bool
    named_states: tuple[str, ...]
    funding_column: str
    missing_source_other: bool
    split_refinance: bool
    round_term_months: bool
    stated_payment: bool
    mail_cutoff_days: int
    receivable_buckets: tuple[int, ...] = field(default=(0, 30, 60))


CORE = Profile(
    name="Core",
    product="Core",
    states=None,
    three_way_customers=False,
    named_states=("OH", "TX", "VA"),
    funding_column="loan_funded_date",
    missing_source_other=True,
    split_refinance=True,
    round_term_months=True,
    stated_payment=False,
    mail_cutoff_days=MAIL_RESPONSE_DAYS,
)

LOC = replace(
    CORE,
    name="LOC",
    product="LOC",
    states=("KS", "TN"),
    funding_column="loan_contract_date",
    stated_payment=True,
)

PLUS = replace(
    CORE,
    name="Plus",
    product="Plus",
    states=("CA",),
    three_way_customers=True,
    named_states=("OH", "TX"),
    missing_source_other=False,
    split_refinance=False,
    round_term_months=False,
    mail_cutoff_days=0,
    receivable_buckets=(0, 30),
)
