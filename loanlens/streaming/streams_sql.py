"""Expected-result SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from ..operators.draws_sql import DRAW_EVENTS_SQL
from ..operators.leads_sql import LEAD_FUNNEL_MONTHLY_SQL
from ..operators.snapshots_sql import LATEST_SNAPSHOT_CTE
from ..plans.analytics_sql import PORTFOLIO_RECEIVABLES_TREND_SQL

RESUME_SNAPSHOT_INGEST_SQL = """
SELECT last_day(date) AS month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT loan_id) AS BIGINT) AS loans
FROM loan_snapshots GROUP BY 1
"""

MERGE_MONTH_END_SNAPSHOTS_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE}
SELECT loan_id, date, loan_status_id, loan_sub_status_id, loan_status_text, days_past_due,
       principal_balance, archived_at
FROM latest WHERE date = last_day(date)
"""

STREAM_RECEIVABLES_BY_MONTH_SQL = PORTFOLIO_RECEIVABLES_TREND_SQL

STREAM_APPLICATIONS_DAILY_SQL = """
SELECT CAST(a.applicant_transaction_datetime AS DATE) AS day,
       CASE WHEN a.state_code = 'CA' THEN 'Plus' WHEN a.state_code IN ('KS', 'TN') THEN 'LOC'
            WHEN a.state_code IS NOT NULL THEN 'Core' END AS product,
       CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE a.loan_funded = 1) AS BIGINT) AS funded,
       CAST(sum(CASE WHEN a.loan_funded = 1 THEN a.loan_actual_amount END) AS DECIMAL(38,2)) AS funded_amount
FROM applications a GROUP BY 1, 2
"""

STREAM_DRAW_EVENTS_SQL = DRAW_EVENTS_SQL

LEAD_VERSION_HISTORY_SQL = """
SELECT DISTINCT lead_id, asserted_from, lead_status, purchase_decision, asserted_to,
       (effective_from IS NULL OR effective_from <= TIMESTAMP '2020-03-15')
       AND (effective_to IS NULL OR TIMESTAMP '2020-03-15' < effective_to)
       AND (asserted_from IS NULL OR asserted_from <= TIMESTAMP '2020-03-15')
       AND (asserted_to IS NULL OR TIMESTAMP '2020-03-15' < asserted_to) AS is_current
FROM leads
"""

STREAM_LEAD_FUNNEL_SQL = LEAD_FUNNEL_MONTHLY_SQL
