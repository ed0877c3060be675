"""Expected-result SQL (DuckDB dialect) for the three loan bases.

``*_CTE`` constants define a CTE named ``lb`` with every column the events
read; the ``LOAN_BASE_*_SQL`` statements select the published columns.
"""

from .applications_sql import (
    APR_SQL,
    CUST_TYPE_3WAY_SQL,
    CUST_TYPE_SQL,
    LOAN_TYPE_SQL,
    MONTHLY_PMT_LOC_SQL,
    MONTHLY_PMT_SQL,
    PRODUCT_SQL,
    SOURCE_PLUS_SQL,
    SOURCE_SQL,
    STATE_ADJ_2_SQL,
    STATE_ADJ_SQL,
)


def _loan_base_cte(report_date, funding_col, paid_off, cust, state_adj, source, pmt, states):
    return f"""lb AS (
  SELECT a.application_number, a.lms, a.loan_num,
         CAST(a.applicant_transaction_datetime AS DATE) AS application_date,
         CASE WHEN a.loan_funded = 1 THEN a.{funding_col} END AS funding_date,
         CASE WHEN a.loan_funded = 1 THEN a.first_payment_default END AS fpd,
         {paid_off} AS paid_off_date,
         CASE WHEN a.loan_funded = 1 THEN a.loan_charge_off_date END AS charge_off_date,
         CASE WHEN a.loan_funded = 1 AND a.refinance_payoff_flag = 1 THEN a.loan_paid_off_date END AS refi_date,
         a.applied, a.loan_funded,
         {cust} AS cust_type,
         {PRODUCT_SQL} AS product,
         {state_adj} AS state_adj,
         {LOAN_TYPE_SQL} AS loan_type,
         {source} AS source,
         CASE WHEN a.loan_funded = 1 THEN a.loan_actual_amount ELSE 0 END AS loan_amount,
         CASE WHEN a.loan_funded = 1 THEN a.loan_approved_amount ELSE 0 END AS line_amount,
         {APR_SQL} AS loan_apr,
         CASE WHEN a.loan_funded = 1 THEN a.loan_term_in_days ELSE 0 END AS loan_term,
         {pmt} AS monthly_pmt,
         CASE WHEN a.loan_funded = 1 THEN a.loan_expected_roi_adjusted ELSE 0 END AS loan_npv
  FROM applications a
  LEFT JOIN duplicate_flags d ON d.application_number = a.application_number
  WHERE CAST(a.applicant_transaction_datetime AS DATE) <= DATE '{report_date}'
    AND (d.duplicate_application_flg = false OR d.application_number IS NULL)
    AND {states}
)"""


_SPLIT_PAYOFF = "CASE WHEN a.loan_funded = 1 AND a.refinance_payoff_flag = 0 THEN a.loan_paid_off_date END"
_ANY_PAYOFF = "CASE WHEN a.loan_funded = 1 THEN a.loan_paid_off_date END"


def core_loan_base_cte(report_date: str = "2020-02-29", any_product: bool = False) -> str:
    states = "a.state_code IS NOT NULL" + ("" if any_product else " AND a.state_code NOT IN ('CA', 'KS', 'TN')")
    return _loan_base_cte(report_date, "loan_funded_date", _SPLIT_PAYOFF, CUST_TYPE_SQL, STATE_ADJ_SQL,
                          SOURCE_SQL, MONTHLY_PMT_SQL, states)


LOC_LOAN_BASE_CTE = _loan_base_cte(
    "2020-02-29", "loan_contract_date", _SPLIT_PAYOFF, CUST_TYPE_SQL, STATE_ADJ_SQL, SOURCE_SQL,
    MONTHLY_PMT_LOC_SQL, "a.state_code IN ('KS', 'TN')",
)
PLUS_LOAN_BASE_CTE = _loan_base_cte(
    "2020-02-29", "loan_funded_date", _ANY_PAYOFF, CUST_TYPE_3WAY_SQL, STATE_ADJ_2_SQL, SOURCE_PLUS_SQL,
    MONTHLY_PMT_SQL, "a.state_code = 'CA'",
)
CORE_LOAN_BASE_CTE = core_loan_base_cte()

LOAN_BASE_CORE_SQL = f"""
WITH {CORE_LOAN_BASE_CTE}
SELECT application_number, lms, loan_num, application_date, funding_date, fpd, paid_off_date,
       charge_off_date, refi_date, applied, loan_funded, cust_type, product, state_adj, loan_type,
       source, CAST(loan_amount AS DECIMAL(18,2)) AS loan_amount,
       CAST(loan_apr AS DECIMAL(9,4)) AS loan_apr, CAST(loan_term AS INTEGER) AS loan_term,
       CAST(monthly_pmt AS DECIMAL(38,6)) AS monthly_pmt, CAST(loan_npv AS DECIMAL(18,2)) AS loan_npv
FROM lb
"""

LOAN_BASE_LINE_OF_CREDIT_SQL = f"""
WITH {LOC_LOAN_BASE_CTE}
SELECT application_number, lms, loan_num, application_date, funding_date, fpd, paid_off_date,
       charge_off_date, refi_date, applied, loan_funded, cust_type, product, state_adj, loan_type,
       source, CAST(loan_amount AS DECIMAL(18,2)) AS initial_draw_amount,
       CAST(line_amount AS DECIMAL(18,2)) AS line_amount,
       CAST(loan_apr AS DECIMAL(9,4)) AS loan_apr, CAST(loan_term AS INTEGER) AS loan_term,
       CAST(monthly_pmt AS DECIMAL(18,2)) AS monthly_pmt, CAST(loan_npv AS DECIMAL(18,2)) AS loan_npv
FROM lb
"""

LOAN_BASE_PLUS_SQL = f"""
WITH {PLUS_LOAN_BASE_CTE}
SELECT application_number, lms, loan_num, application_date, funding_date, fpd, paid_off_date,
       charge_off_date, applied, loan_funded, cust_type, product, state_adj,
       source, CAST(loan_amount AS DECIMAL(18,2)) AS loan_amount,
       CAST(loan_apr AS DECIMAL(9,4)) AS loan_apr, CAST(loan_term AS INTEGER) AS loan_term,
       CAST(monthly_pmt AS DECIMAL(38,6)) AS monthly_pmt, CAST(loan_npv AS DECIMAL(18,2)) AS loan_npv
FROM lb
"""
