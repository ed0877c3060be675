"""Expected-result SQL (DuckDB dialect) for month-end receivables."""

from .events_sql import elapsed_months_sql
from .loan_base_sql import CORE_LOAN_BASE_CTE

MONTH_END_CALENDAR_SQL = """
SELECT date FROM business_calendar
WHERE date BETWEEN DATE '2014-12-31' AND DATE '2020-02-29' AND date = last_day(date)
"""

AGING_BUCKET_SQL = """CASE WHEN days_past_due = 0 THEN 0
     WHEN days_past_due BETWEEN 1 AND 300 THEN ((days_past_due + 29) // 30) * 30
     WHEN days_past_due > 300 THEN 330 END"""

AGING_BUCKETS_SQL = f"""
SELECT loan_id, date, days_past_due, CAST({AGING_BUCKET_SQL} AS INTEGER) AS aging_bucket
FROM loan_snapshots
"""


def receivable_pairs_cte(report_date: str = "2020-02-29") -> str:
    """CTE ``ar``: LP loan-base rows (from CTE ``lb``) x countable month-end snapshot rows."""
    return f"""me AS (
  SELECT date FROM business_calendar
  WHERE date BETWEEN DATE '2014-12-31' AND DATE '{report_date}' AND date = last_day(date)
), ar AS (
  SELECT l.*, s.date, s.principal_balance,
         {AGING_BUCKET_SQL.replace('days_past_due', 's.days_past_due')} AS bucket
  FROM lb l
  JOIN loan_snapshots s ON s.loan_id = l.loan_num
  JOIN me ON me.date = s.date
  WHERE l.lms = 'LP'
    AND s.loan_status_text IN ('Active', 'Closed')
    AND s.loan_sub_status_id IS NOT NULL AND s.loan_sub_status_id NOT IN (36, 39)
    AND s.days_past_due <= 60
)"""


RECEIVABLES_BY_LOAN_SQL = f"""
WITH {CORE_LOAN_BASE_CTE}, {receivable_pairs_cte()}
SELECT date, application_date, funding_date, lms, loan_num, cust_type, product, state_adj,
       loan_type, source,
       CAST(sum(CASE WHEN bucket = 0 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS current_principal,
       CAST(sum(CASE WHEN bucket = 30 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS t30dpd_principal,
       CAST(sum(CASE WHEN bucket = 60 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS t60dpd_principal,
       CAST(sum(CASE WHEN bucket <= 60 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS principal
FROM ar
GROUP BY ALL
"""

RECEIVABLE_EVENTS_SQL = f"""
WITH {CORE_LOAN_BASE_CTE}, {receivable_pairs_cte()}
SELECT last_day(application_date) AS app_month, last_day(funding_date) AS funding_month, lms, loan_num,
       cust_type, product, state_adj, loan_type, source,
       {elapsed_months_sql('funding_date', 'date')} + 1 AS trans_month,
       CAST(sum(CASE WHEN bucket = 0 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS total_current,
       CAST(sum(CASE WHEN bucket = 30 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS total_30dpd,
       CAST(sum(CASE WHEN bucket = 60 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS total_60dpd,
       CAST(sum(CASE WHEN bucket <= 60 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS total_principal_ar
FROM ar
GROUP BY ALL
"""
