"""Expected-result SQL (DuckDB dialect) for line-of-credit draws."""

from .events_sql import elapsed_months_sql
from .loan_base_sql import LOC_LOAN_BASE_CTE

AS_OF = "TIMESTAMP '2020-03-15 00:00:00'"


def current_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return (f"({p}effective_from IS NULL OR {p}effective_from <= {AS_OF}) "
            f"AND ({p}effective_to IS NULL OR {AS_OF} < {p}effective_to) "
            f"AND ({p}asserted_from IS NULL OR {p}asserted_from <= {AS_OF}) "
            f"AND ({p}asserted_to IS NULL OR {AS_OF} < {p}asserted_to)")


CURRENT_DRAWS_SQL = f"""
SELECT draw_id, loan_pro_loan_id, draw_status_id, draw_effective_date, draw_amount, product,
       transaction_type
FROM draws WHERE {current_sql()}
"""

LATER_DRAWS_CTE = f"""dr AS (
  SELECT * FROM draws
  WHERE {current_sql()}
    AND transaction_type IS NOT NULL AND transaction_type <> 'origination'
    AND draw_status_id = 2 AND draw_effective_date IS NOT NULL
)"""

DRAW_EVENTS_SQL = f"""
WITH {LOC_LOAN_BASE_CTE}, {LATER_DRAWS_CTE}
SELECT last_day(l.application_date) AS app_month, last_day(l.funding_date) AS funding_month,
       last_day(d.draw_effective_date) AS draw_month, d.loan_pro_loan_id AS loan_num, l.cust_type,
       'LOC' AS product, 'draw' AS loan_type, l.state_adj, l.source,
       CAST(sum(d.draw_amount) AS DECIMAL(38,2)) AS subsequent_draws,
       {elapsed_months_sql('last_day(l.funding_date)', 'last_day(d.draw_effective_date)')} + 1 AS trans_month
FROM dr d LEFT JOIN lb l ON d.loan_pro_loan_id = l.loan_num
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 11
"""
