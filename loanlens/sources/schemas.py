"""Declared schemas of the twelve raw lending tables.

Every table is read with exactly these names and types; nothing is inferred.
Money is decimal(18,2), rates decimal(9,4), flags 0/1 ints, timestamps carry
no zone.  ``REQUIRED`` lists the columns each table promises are never NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_VERSIONS = (
    ("effective_from", TS),
    ("effective_to", TS),
    ("asserted_from", TS),
    ("asserted_to", TS),
)

APPLICATIONS = _struct(
    ("application_number", T.LongType()),
    ("lms", T.StringType()),
    ("loan_num", T.LongType()),
    ("applicant_transaction_datetime", TS),
    ("state_code", T.StringType()),
    ("previous_customer", T.StringType()),
    ("customer_type", T.StringType()),
    ("latest_campaign", T.StringType()),
    ("applied", T.IntegerType()),
    ("loan_funded", T.IntegerType()),
    ("first_payment_due", T.IntegerType()),
    ("first_payment_default", T.IntegerType()),
    ("refinance_loan_flag", T.IntegerType()),
    ("refinance_payoff_flag", T.IntegerType()),
    ("loan_contract_date", T.DateType()),
    ("loan_funded_date", T.DateType()),
    ("loan_paid_off_date", T.DateType()),
    ("loan_charge_off_date", T.DateType()),
    ("loan_term_in_days", T.IntegerType()),
    ("loan_number_of_payments", T.IntegerType()),
    ("effective_apr", RATE),
    ("loan_actual_amount", MONEY),
    ("loan_approved_amount", MONEY),
    ("payment_amount", MONEY),
    ("loan_expected_roi_adjusted", MONEY),
    ("loan_expected_npv_initial", MONEY),
    ("loan_expected_npv_adjusted", MONEY),
)

DUPLICATE_FLAGS = _struct(
    ("application_number", T.LongType()),
    ("duplicate_application_flg", T.BooleanType()),
)

LEGACY_LOANS = _struct(("id", T.LongType()), ("annualpercentrate", RATE))

SNAPSHOT_APPLICATIONS = _struct(
    ("application_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("application_datetime", TS),
    ("previous_customer", T.StringType()),
    ("state", T.StringType()),
    ("source", T.StringType()),
    ("applied", T.IntegerType()),
    ("loan_funded", T.IntegerType()),
    ("first_payment_default", T.IntegerType()),
    ("loan_funded_date", T.DateType()),
    ("loan_paid_off_date", T.DateType()),
    ("first_payment_date", T.DateType()),
    ("loan_actual_amount", MONEY),
    ("payment_amount", MONEY),
    ("loan_apr", RATE),
    ("loan_term_in_days", T.IntegerType()),
)

INSTALLMENTS = _struct(
    ("loan_id", T.LongType()),
    ("installment_number", T.IntegerType()),
    ("due_date", T.DateType()),
    ("amount_due", MONEY),
    ("amount_paid_to_period", MONEY),
)

LOAN_SNAPSHOTS = _struct(
    ("loan_id", T.LongType()),
    ("date", T.DateType()),
    ("loan_status_id", T.IntegerType()),
    ("loan_sub_status_id", T.IntegerType()),
    ("loan_status_text", T.StringType()),
    ("days_past_due", T.IntegerType()),
    ("principal_balance", MONEY),
    ("archived_at", TS),
)

RETENTION_LINKS = _struct(
    ("lms", T.StringType()),
    ("loan_num", T.LongType()),
    ("retention_lms", T.StringType()),
    ("retention_loan_num", T.LongType()),
)

DRAWS = _struct(
    ("draw_id", T.LongType()),
    ("loan_transaction_id", T.LongType()),
    ("loan_pro_loan_id", T.LongType()),
    ("draw_status_id", T.IntegerType()),
    ("draw_effective_date", T.DateType()),
    ("draw_amount", MONEY),
    ("product", T.StringType()),
    ("transaction_type", T.StringType()),
    *_VERSIONS,
)

LEADS = _struct(
    ("lead_id", T.LongType()),
    ("lead_uuid", T.StringType()),
    ("lead_provider", T.IntegerType()),
    ("lead_created_at", TS),
    ("price_point", MONEY),
    ("reject_reason", T.StringType()),
    ("purchase_decision", T.StringType()),
    ("purchase_date", TS),
    ("purchase_price", MONEY),
    ("offer_amount", MONEY),
    ("lead_status", T.StringType()),
    *_VERSIONS,
    ("parsed", _struct(("state", T.StringType()))),
    (
        "activity",
        _struct(
            ("offer_accepted", T.IntegerType()),
            ("count_clicked_marketing_url", T.IntegerType()),
            ("count_clicked_redirect_url", T.IntegerType()),
        ),
    ),
    ("url_events", T.ArrayType(T.StringType(), True)),
    ("underwriting_runs", T.ArrayType(T.LongType(), True)),
)

LEAD_APPLICATIONS = _struct(
    ("lead_id", T.LongType()),
    ("application_number", T.LongType()),
    ("campaign", T.StringType()),
    *_VERSIONS,
)

MAILINGS = _struct(
    ("offer_date", T.DateType()),
    ("campaign", T.StringType()),
    ("state", T.StringType()),
    ("mailed", T.IntegerType()),
)

BUSINESS_CALENDAR = _struct(
    ("date", T.DateType()),
    ("is_business_day", T.BooleanType()),
    ("next_business_date", T.DateType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "applications": APPLICATIONS,
    "duplicate_flags": DUPLICATE_FLAGS,
    "legacy_loans": LEGACY_LOANS,
    "mailings": MAILINGS,
    "business_calendar": BUSINESS_CALENDAR,
    "loan_snapshots": LOAN_SNAPSHOTS,
    "retention_links": RETENTION_LINKS,
    "draws": DRAWS,
    "leads": LEADS,
    "lead_applications": LEAD_APPLICATIONS,
    "snapshot_applications": SNAPSHOT_APPLICATIONS,
    "installments": INSTALLMENTS,
}

# A separate lending book that only some analyses read.
OTHER_BOOKS: dict[str, T.StructType] = {"long_term_applications": APPLICATIONS}

# Columns each table promises are never NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "applications": ("application_number", "applicant_transaction_datetime"),
    "duplicate_flags": ("application_number",),
    "legacy_loans": ("id",),
    "mailings": ("offer_date",),
    "business_calendar": ("date", "is_business_day", "next_business_date"),
    "loan_snapshots": ("loan_id", "date", "archived_at"),
    "retention_links": ("loan_num",),
    "draws": (
        "draw_id", "loan_transaction_id", "loan_pro_loan_id", "draw_status_id",
        "draw_amount", "effective_from", "asserted_from",
    ),
    "leads": (
        "lead_id", "lead_uuid", "lead_status", "price_point", "effective_from",
        "asserted_from", "url_events", "underwriting_runs",
    ),
    "lead_applications": ("lead_id", "application_number", "effective_from", "asserted_from"),
    "snapshot_applications": ("application_id", "application_datetime"),
    "installments": ("loan_id", "installment_number", "due_date", "amount_due"),
}
