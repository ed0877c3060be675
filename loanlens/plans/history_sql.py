"""Expected-result SQL (DuckDB dialect) for the report history and reconciliation.

The history is written as one full Core report per report date, stacked.
"""

import datetime as dt

from ..operators.leads_sql import LEAD_FUNNEL_CTE
from .cohort_sql import core_cohort_cte


def _month_ends(first: dt.date, last: dt.date) -> list[str]:
    out, d = [], first
    while d <= last:
        out.append(d.isoformat())
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        d = dt.date(nxt.year + (nxt.month == 12), nxt.month % 12 + 1, 1) - dt.timedelta(days=1)
    return out


def _one_date(r: str) -> str:
    return f"""SELECT DATE '{r}' AS report_date, ct.app_month, ct.funding_month, ct.cust_type, ct.product,
       ct.loan_type, ct.state_adj, ct.source, ct.trans_month, ct.total_letters, ct.total_apps, ct.total_loans,
       ct.total_amount_funded, ct.total_paid_off, ct.total_charge_off, ct.total_refi,
       ct.total_current_principal, ct.total_principal, ct.valid_looks
FROM (WITH {core_cohort_cte(r)}, {LEAD_FUNNEL_CTE}
      SELECT ct.*, lf.valid_looks, lf.lead_created_month FROM ct
      LEFT JOIN lf ON ct.app_month = lf.lead_created_month AND ct.cust_type = 'New'
        AND ct.loan_type = 'base loan' AND ct.source = 'Lead' AND ct.trans_month = 1
        AND ct.state_adj = 'Non-CSO' AND ct.funding_month = ct.app_month) ct"""


REPORT_AS_OF_HISTORY_SQL = "\nUNION ALL\n".join(
    _one_date(r) for r in _month_ends(dt.date(2019, 1, 31), dt.date(2020, 2, 29))
)

REPORT_RECONCILIATION_SQL = f"""
WITH {core_cohort_cte()}, {LEAD_FUNNEL_CTE},
rep AS (
  SELECT ct.*, lf.valid_looks FROM ct
  LEFT JOIN lf ON ct.app_month = lf.lead_created_month AND ct.cust_type = 'New'
    AND ct.loan_type = 'base loan' AND ct.source = 'Lead' AND ct.trans_month = 1
    AND ct.state_adj = 'Non-CSO' AND ct.funding_month = ct.app_month
),
landed AS (
  SELECT DISTINCT app_month FROM ct WHERE cust_type = 'New' AND loan_type = 'base loan' AND source = 'Lead'
    AND trans_month = 1 AND state_adj = 'Non-CSO' AND funding_month = app_month
),
checks AS (
  SELECT 'apps' AS check_name, (SELECT COALESCE(sum(applied), 0) FROM lb WHERE product = 'Core') AS expected,
         (SELECT COALESCE(sum(total_apps), 0) FROM rep) AS actual
  UNION ALL SELECT 'loans', (SELECT COALESCE(sum(loan_funded), 0) FROM lb WHERE product = 'Core'),
         (SELECT COALESCE(sum(total_loans), 0) FROM rep)
  UNION ALL SELECT 'balances', (SELECT COALESCE(sum(total_principal), 0) FROM ct),
         (SELECT COALESCE(sum(COALESCE(total_current_principal, 0) + COALESCE(total_30dpd_principal, 0)
                               + COALESCE(total_60dpd_principal, 0)), 0) FROM rep)
  UNION ALL SELECT 'letters', (SELECT COALESCE(sum(total_letters), 0) FROM ml WHERE product = 'Core'),
         (SELECT COALESCE(sum(total_letters), 0) FROM rep)
  UNION ALL SELECT 'funnel_rows', (SELECT count(*) FROM ct), (SELECT count(*) FROM rep)
  UNION ALL SELECT 'funnel_looks',
         (SELECT COALESCE(sum(valid_looks), 0) FROM lf WHERE lead_created_month IN (SELECT app_month FROM landed)),
         (SELECT COALESCE(sum(valid_looks), 0) FROM rep)
)
SELECT check_name, CAST(expected AS DECIMAL(38,6)) AS expected, CAST(actual AS DECIMAL(38,6)) AS actual,
       CAST(expected AS DECIMAL(38,6)) = CAST(actual AS DECIMAL(38,6)) AS ok
FROM checks
"""
