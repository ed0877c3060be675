"""Expected-result SQL (DuckDB dialect) for the cohort events and direct mail."""

from .loan_base_sql import CORE_LOAN_BASE_CTE


def elapsed_months_sql(start: str, end: str) -> str:
    """Completed months from start to end, as PostgreSQL-style ``age`` counts them."""
    return (f"CAST(date_part('year', age({end}, {start})) * 12 "
            f"+ date_part('month', age({end}, {start})) AS INTEGER)")


def calendar_months_sql(start: str, end: str) -> str:
    return (f"CAST((year({end}) - year({start})) * 12 + (month({end}) - month({start})) AS INTEGER)")


ROUNDED_TERM_MONTHS_SQL = (
    "CASE WHEN loan_term >= 0 THEN (2 * loan_term + 30) // 60 ELSE -((2 * (-loan_term) + 30) // 60) END"
)

_COHORT = """last_day(application_date) AS app_month, last_day(funding_date) AS funding_month,
       lms, loan_num, cust_type, product, loan_type, state_adj, source"""

ORIGINATION_EVENTS_SQL = f"""
WITH {CORE_LOAN_BASE_CTE}
SELECT {_COHORT}, applied, loan_funded,
       CAST(loan_amount AS DECIMAL(18,2)) AS loan_amount,
       CAST(monthly_pmt AS DECIMAL(38,6)) AS monthly_pmt,
       CAST(loan_npv AS DECIMAL(18,2)) AS loan_npv,
       CAST(loan_apr * loan_amount AS DECIMAL(28,6)) AS loan_apr,
       CAST(fpd * loan_amount AS DECIMAL(28,2)) AS loan_fpd,
       CAST({ROUNDED_TERM_MONTHS_SQL} AS INTEGER) AS loan_term_months,
       CASE WHEN funding_date IS NOT NULL THEN 1 END AS trans_month
FROM lb
"""

PAYOFF_EVENTS_SQL = f"""
WITH {CORE_LOAN_BASE_CTE}
SELECT {_COHORT}, 1 AS paid_off, {elapsed_months_sql('funding_date', 'paid_off_date')} + 1 AS trans_month
FROM lb
WHERE paid_off_date IS NOT NULL AND charge_off_date IS NULL
"""

CHARGE_OFF_EVENTS_SQL = f"""
WITH {CORE_LOAN_BASE_CTE}
SELECT {_COHORT}, 1 AS charge_off,
       {elapsed_months_sql('funding_date', 'charge_off_date')} + 1 - 2 AS trans_month
FROM lb
WHERE charge_off_date IS NOT NULL
"""

REFINANCE_EVENTS_SQL = f"""
WITH {CORE_LOAN_BASE_CTE}
SELECT {_COHORT}, 1 AS refi, {calendar_months_sql('funding_date', 'refi_date')} AS trans_month
FROM lb
WHERE refi_date IS NOT NULL
"""


def mail_letters_cte(report_date: str, cutoff_days: int, named_states: str, pin_2019: bool = True,
                     constant_product: str | None = None) -> str:
    """CTE ``ml``: letters by (app_month, product, state_adj)."""
    pinned = "WHEN campaign IN ('EXP-90', 'TU-90', 'FT-90') THEN DATE '2019-01-31'" if pin_2019 else ""
    product = (f"'{constant_product}'" if constant_product else
               "CASE WHEN state = 'CA' THEN 'Plus' WHEN state IN ('KS', 'TN') THEN 'LOC' "
               "WHEN state IS NOT NULL THEN 'Core' END")
    return f"""ml AS (
  SELECT last_day(CASE WHEN campaign IN ('EXP-41', 'TU-42') THEN DATE '2016-12-31' {pinned}
                       ELSE m.offer_date + INTERVAL 9 DAY END) AS app_month,
         {product} AS product,
         CASE WHEN state IN ({named_states}) THEN state WHEN state IS NOT NULL THEN 'Non-CSO' END AS state_adj,
         CAST(sum(mailed) AS BIGINT) AS total_letters
  FROM mailings m
  JOIN business_calendar c ON c.date = m.offer_date
  WHERE m.offer_date + INTERVAL {cutoff_days} DAY <= DATE '{report_date}'
    AND campaign IS NOT NULL AND NOT starts_with(campaign, 'DarwillTest')
  GROUP BY ALL
)"""


CORE_MAIL_CTE = mail_letters_cte("2020-02-29", 9, "'OH', 'TX', 'VA'")

MAIL_EVENTS_SQL = f"""
WITH {CORE_MAIL_CTE}
SELECT CAST(app_month AS DATE) AS app_month, CAST(NULL AS DATE) AS funding_month, 'New' AS cust_type,
       product, 'Base Loan' AS loan_type, state_adj, 'DM' AS source, total_letters,
       CAST(NULL AS INTEGER) AS trans_month
FROM ml
"""
