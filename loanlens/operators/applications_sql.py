"""Expected-result SQL (DuckDB dialect) for the per-application rules.

Each constant is an independent statement of what the matching job returns,
over views named like the raw tables.  The tests compare the jobs with them.
"""

# Customer type, product, state group, loan type and channel of application a.
CUST_TYPE_SQL = "CASE WHEN a.previous_customer IN ('1', '2') THEN 'Previous' ELSE 'New' END"
CUST_TYPE_3WAY_SQL = (
    "CASE a.previous_customer WHEN '2' THEN 'Returning' WHEN '1' THEN 'VIP' ELSE 'New' END"
)
PRODUCT_SQL = (
    "CASE WHEN a.state_code = 'CA' THEN 'Plus' WHEN a.state_code IN ('KS', 'TN') THEN 'LOC' "
    "WHEN a.state_code IS NOT NULL THEN 'Core' END"
)
STATE_ADJ_SQL = (
    "CASE WHEN a.state_code IN ('OH', 'TX', 'VA') THEN a.state_code "
    "WHEN a.state_code IS NOT NULL THEN 'Non-CSO' END"
)
STATE_ADJ_2_SQL = (
    "CASE WHEN a.state_code IN ('OH', 'TX') THEN a.state_code "
    "WHEN a.state_code IS NOT NULL THEN 'Non-CSO' END"
)
LOAN_TYPE_SQL = "CASE WHEN a.refinance_loan_flag = 1 THEN 'refi' ELSE 'base loan' END"
SOURCE_SQL = (
    "CASE WHEN a.customer_type = 'Previous' THEN 'Other' "
    "ELSE COALESCE(right(a.customer_type, char_length(a.customer_type) - 6), 'Other') END"
)
SOURCE_PLUS_SQL = (
    "CASE WHEN a.customer_type = 'Previous' THEN 'Other' "
    "ELSE right(a.customer_type, char_length(a.customer_type) - 6) END"
)

APPLICATION_SEGMENTS_SQL = f"""
SELECT a.application_number,
       {CUST_TYPE_SQL} AS cust_type,
       {CUST_TYPE_3WAY_SQL} AS cust_type_3way,
       {PRODUCT_SQL} AS product,
       {STATE_ADJ_SQL} AS state_adj,
       {STATE_ADJ_2_SQL} AS state_adj_2,
       {LOAN_TYPE_SQL} AS loan_type,
       {SOURCE_SQL} AS source,
       {SOURCE_PLUS_SQL} AS source_plus
FROM applications a
"""

ELIGIBLE_APPLICATIONS_SQL = """
WITH profiles AS (
  SELECT 'Core' AS profile UNION ALL SELECT 'LOC' UNION ALL SELECT 'Plus'
)
SELECT p.profile, a.application_number
FROM applications a
JOIN profiles p
  ON (p.profile = 'Core' AND a.state_code IS NOT NULL)
  OR (p.profile = 'LOC' AND a.state_code IN ('KS', 'TN'))
  OR (p.profile = 'Plus' AND a.state_code = 'CA')
LEFT JOIN duplicate_flags d ON d.application_number = a.application_number
WHERE CAST(a.applicant_transaction_datetime AS DATE) <= DATE '2020-02-29'
  AND (d.duplicate_application_flg = false OR d.application_number IS NULL)
"""

APR_SQL = """CASE
    WHEN a.loan_funded = 1 AND a.lms = 'EPIC' THEN COALESCE(
        a.effective_apr,
        (SELECT l.annualpercentrate FROM legacy_loans l WHERE l.id = a.loan_num))
    WHEN a.loan_funded = 1 AND a.lms <> 'EPIC' THEN a.effective_apr
    ELSE 0 END"""

RESOLVE_APR_SQL = f"""
SELECT a.application_number, CAST({APR_SQL} AS DECIMAL(9,4)) AS loan_apr
FROM applications a
"""

# Payments x payment x 30 / term, in millionths, rounded half away from zero
# with integer arithmetic.
_PMT_MICROS = """(CAST(a.loan_number_of_payments AS HUGEINT)
        * CAST(a.payment_amount * 100 AS HUGEINT) * 300000)"""
MONTHLY_PMT_SQL = f"""CASE
    WHEN a.loan_funded = 1 AND a.loan_number_of_payments IS NOT NULL
         AND a.payment_amount IS NOT NULL AND a.loan_term_in_days IS NOT NULL
    THEN CAST(
        (CASE WHEN ({_PMT_MICROS} < 0) <> (a.loan_term_in_days < 0) THEN -1 ELSE 1 END)
        * ((2 * abs({_PMT_MICROS}) + abs(a.loan_term_in_days)) // (2 * abs(a.loan_term_in_days)))
        AS DECIMAL(38,0)) * 0.000001
    ELSE 0 END"""
MONTHLY_PMT_LOC_SQL = "CASE WHEN a.loan_funded = 1 THEN a.payment_amount ELSE 0 END"

MONTHLY_PAYMENT_SQL = f"""
SELECT a.application_number,
       CAST({MONTHLY_PMT_SQL} AS DECIMAL(38,6)) AS monthly_pmt,
       CAST({MONTHLY_PMT_LOC_SQL} AS DECIMAL(18,2)) AS monthly_pmt_loc
FROM applications a
"""

LIFECYCLE_DATES_SQL = """
SELECT a.application_number,
       CASE WHEN a.loan_funded = 1 THEN a.loan_funded_date END AS funding_date,
       CASE WHEN a.loan_funded = 1 THEN a.loan_contract_date END AS funding_date_loc,
       CASE WHEN a.loan_funded = 1 THEN a.first_payment_default END AS fpd,
       CASE WHEN a.loan_funded = 1 AND a.refinance_payoff_flag = 0 THEN a.loan_paid_off_date END AS paid_off_date,
       CASE WHEN a.loan_funded = 1 AND a.refinance_payoff_flag = 1 THEN a.loan_paid_off_date END AS refi_date,
       CASE WHEN a.loan_funded = 1 THEN a.loan_paid_off_date END AS paid_off_date_any,
       CASE WHEN a.loan_funded = 1 THEN a.loan_charge_off_date END AS charge_off_date
FROM applications a
"""

TERM_MONTHS_SQL = """
SELECT a.application_number, a.loan_term_in_days,
       CAST(CASE WHEN a.loan_term_in_days >= 0 THEN (2 * a.loan_term_in_days + 30) // 60
                 ELSE -((2 * (-a.loan_term_in_days) + 30) // 60) END AS INTEGER) AS term_months_rounded,
       CAST(a.loan_term_in_days // 30 AS INTEGER) AS term_months_truncated
FROM applications a
WHERE a.loan_funded = 1 AND a.loan_term_in_days IS NOT NULL
"""
