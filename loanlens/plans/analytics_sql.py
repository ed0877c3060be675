"""Expected-result SQL (DuckDB dialect) for the portfolio analyses."""

from ..operators.draws_sql import LATER_DRAWS_CTE, current_sql
from ..operators.events_sql import mail_letters_cte
from ..operators.events_sql import ORIGINATION_EVENTS_SQL
from ..operators.leads_sql import ELIGIBLE_LEADS_CTE, LEAD_FUNNEL_CTE
from ..operators.loan_base_sql import LOC_LOAN_BASE_CTE, core_loan_base_cte
from ..operators.platform_sql import FPD_90_CTE
from ..operators.receivables_sql import receivable_pairs_cte
from ..operators.retention_sql import REPORT_RETENTION_CTE
from .cohort_sql import REPORT_CORE_SQL, core_cohort_cte

_PRODUCT = ("CASE WHEN a.state_code = 'CA' THEN 'Plus' WHEN a.state_code IN ('KS', 'TN') THEN 'LOC' "
            "WHEN a.state_code IS NOT NULL THEN 'Core' END")
_SOURCE = ("CASE WHEN a.customer_type = 'Previous' THEN 'Other' "
           "ELSE COALESCE(right(a.customer_type, char_length(a.customer_type) - 6), 'Other') END")


def _half_up(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (both HUGEINT-safe)."""
    return (f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den})))")


VINTAGE_CURVES_SQL = f"""
WITH rc AS ({REPORT_CORE_SQL}), f AS (SELECT * FROM rc WHERE funding_month IS NOT NULL),
v AS (
  SELECT funding_month, COALESCE(sum(total_loans), 0) AS loans,
         COALESCE(sum(total_amount_funded), 0) AS funded_amount,
         greatest(max(trans_month), 1) AS horizon
  FROM f GROUP BY 1
), grid AS (
  SELECT funding_month, loans, funded_amount, unnest(range(1, horizon + 1)) AS k FROM v
)
SELECT g.funding_month, CAST(g.k AS INTEGER) AS k, CAST(g.loans AS BIGINT) AS loans,
       CAST(g.funded_amount AS DECIMAL(38,2)) AS funded_amount,
       CAST((SELECT COALESCE(sum(total_paid_off), 0) FROM f WHERE f.funding_month = g.funding_month
             AND f.trans_month <= g.k) AS BIGINT) AS cum_paid_off,
       CAST((SELECT COALESCE(sum(total_charge_off), 0) FROM f WHERE f.funding_month = g.funding_month
             AND f.trans_month <= g.k) AS BIGINT) AS cum_charge_off,
       CAST((SELECT COALESCE(sum(total_principal), 0) FROM f WHERE f.funding_month = g.funding_month
             AND f.trans_month = g.k) AS DECIMAL(38,2)) AS principal
FROM grid g
"""

MAIL_RESPONSE_SQL = f"""
WITH {mail_letters_cte('2020-02-29', 9, "'OH', 'TX', 'VA'")},
l AS (SELECT app_month, product, sum(total_letters) AS letters FROM ml GROUP BY 1, 2),
r AS (
  SELECT last_day(CAST(a.applicant_transaction_datetime AS DATE)) AS app_month, {_PRODUCT} AS product,
         count(*) AS dm_apps, count(*) FILTER (WHERE a.loan_funded = 1) AS dm_funded
  FROM applications a
  WHERE {_SOURCE} = 'DM' AND CAST(a.applicant_transaction_datetime AS DATE) <= DATE '2020-02-29'
  GROUP BY 1, 2
)
SELECT CAST(COALESCE(l.app_month, r.app_month) AS DATE) AS app_month, COALESCE(l.product, r.product) AS product,
       CAST(l.letters AS BIGINT) AS letters, CAST(COALESCE(r.dm_apps, 0) AS BIGINT) AS dm_apps,
       CAST(COALESCE(r.dm_funded, 0) AS BIGINT) AS dm_funded,
       CASE WHEN l.letters IS NULL OR l.letters = 0 THEN NULL
            ELSE CAST({_half_up('CAST(COALESCE(r.dm_apps, 0) AS HUGEINT) * 100000', 'CAST(l.letters AS HUGEINT)')}
                      AS DECIMAL(38,0)) * 0.01 END AS apps_per_thousand
FROM l FULL JOIN r ON l.app_month IS NOT DISTINCT FROM r.app_month AND l.product IS NOT DISTINCT FROM r.product
"""

PORTFOLIO_RECEIVABLES_TREND_SQL = f"""
WITH {core_loan_base_cte(any_product=True)}, {receivable_pairs_cte()}
SELECT date, product,
       CAST(sum(CASE WHEN bucket = 0 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS current_principal,
       CAST(sum(CASE WHEN bucket = 30 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS t30dpd_principal,
       CAST(sum(CASE WHEN bucket = 60 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS t60dpd_principal,
       CAST(sum(CASE WHEN bucket <= 60 THEN principal_balance ELSE 0 END) AS DECIMAL(38,2)) AS principal,
       CAST(count(DISTINCT loan_num) AS BIGINT) AS loans
FROM ar GROUP BY 1, 2
"""

TOP_CAMPAIGNS_BY_LETTERS_SQL = """
WITH y AS (
  SELECT CAST(year(offer_date) AS INTEGER) AS year, campaign, CAST(sum(mailed) AS BIGINT) AS letters
  FROM mailings WHERE campaign IS NOT NULL AND mailed IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY letters DESC, campaign ASC) AS INTEGER) AS rank
  FROM y
)
SELECT year, rank, campaign, letters FROM r WHERE rank <= 20
"""

DRAW_UTILIZATION_SQL = f"""
WITH {LOC_LOAN_BASE_CTE}, {LATER_DRAWS_CTE},
d AS (SELECT loan_pro_loan_id, sum(draw_amount) AS later FROM dr GROUP BY 1)
SELECT l.loan_num, CAST(l.line_amount AS DECIMAL(18,2)) AS line_amount,
       CAST(l.loan_amount AS DECIMAL(18,2)) AS initial_draw_amount,
       CAST(COALESCE(d.later, 0) AS DECIMAL(38,2)) AS later_draws,
       CASE WHEN l.line_amount IS NULL OR l.line_amount = 0 THEN NULL ELSE
         CAST({_half_up('CAST((l.loan_amount + COALESCE(d.later, 0)) * 100 AS HUGEINT) * 10000',
                        'CAST(l.line_amount * 100 AS HUGEINT)')} AS DECIMAL(38,0)) * 0.0001 END AS utilization
FROM lb l LEFT JOIN d ON d.loan_pro_loan_id = l.loan_num
WHERE l.loan_funded = 1 AND l.loan_num IS NOT NULL
"""

ORPHAN_DRAWS_SQL = f"""
WITH {LOC_LOAN_BASE_CTE}, {LATER_DRAWS_CTE}
SELECT d.loan_pro_loan_id, CAST(count(*) AS BIGINT) AS draws, CAST(sum(d.draw_amount) AS DECIMAL(38,2)) AS amount,
       min(d.draw_effective_date) AS first_draw, max(d.draw_effective_date) AS last_draw,
       EXISTS (SELECT 1 FROM applications a WHERE a.loan_num = d.loan_pro_loan_id) AS known_elsewhere
FROM dr d
WHERE NOT EXISTS (SELECT 1 FROM lb WHERE lb.loan_num = d.loan_pro_loan_id)
GROUP BY d.loan_pro_loan_id
"""

SEGMENT_MIX_MONTHLY_SQL = f"""
SELECT last_day(CAST(a.applicant_transaction_datetime AS DATE)) AS app_month, {_PRODUCT} AS product,
       CASE WHEN a.previous_customer IN ('1', '2') THEN 'Previous' ELSE 'New' END AS cust_type,
       {_SOURCE} AS source,
       CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE a.loan_funded = 1) AS BIGINT) AS funded,
       CAST(sum(CASE WHEN a.loan_funded = 1 THEN a.loan_actual_amount END) AS DECIMAL(38,2)) AS funded_amount
FROM applications a GROUP BY 1, 2, 3, 4
"""

LEAD_PROVIDER_FUNNEL_CTE = f"""{ELIGIBLE_LEADS_CTE}, fl AS (
  SELECT c.lead_id, max(CASE WHEN a.loan_funded = 1 THEN 1 ELSE 0 END) AS funded
  FROM lead_applications c JOIN applications a ON a.application_number = c.application_number
  WHERE {current_sql('c')}
  GROUP BY 1
), pf AS (
  SELECT CAST(last_day(el.lead_created_at) AS DATE) AS lead_created_month,
         CASE WHEN el.lead_provider = 1 THEN 'lead_economy' ELSE 'it_media' END AS lead_provider,
         CAST(count(*) AS BIGINT) AS leads,
         CAST(count(*) FILTER (WHERE el.reject_reason IN ('Failed Lead Purchase Model', 'Leads WaterfallRules')
                                     OR el.purchase_decision = 'Purchased') AS BIGINT) AS credit_pulled,
         CAST(count(*) FILTER (WHERE el.purchase_date IS NOT NULL) AS BIGINT) AS purchased,
         CAST(COALESCE(sum(fl.funded), 0) AS BIGINT) AS funded,
         CAST(COALESCE(sum(CASE WHEN el.purchase_date IS NOT NULL THEN el.purchase_price END), 0)
              AS DECIMAL(38,2)) AS spend
  FROM el LEFT JOIN fl ON fl.lead_id = el.lead_id
  GROUP BY 1, 2
)"""

LEAD_PROVIDER_FUNNEL_SQL = f"""
WITH {LEAD_PROVIDER_FUNNEL_CTE}
SELECT * FROM pf
"""

LEAD_COST_PER_FUNDED_SQL = f"""
WITH {LEAD_PROVIDER_FUNNEL_CTE}, t AS (
  SELECT lead_created_month, sum(spend) AS spend, sum(funded) AS funded FROM pf GROUP BY 1
)
SELECT lead_created_month, CAST(spend AS DECIMAL(38,2)) AS spend, CAST(funded AS BIGINT) AS funded,
       CASE WHEN funded = 0 THEN NULL ELSE
         CAST({_half_up('CAST(spend * 100 AS HUGEINT)', 'CAST(funded AS HUGEINT)')} AS DECIMAL(38,0)) * 0.01
       END AS cost_per_funded
FROM t
"""

LEAD_REJECT_REASONS_SQL = f"""
SELECT CAST(last_day(lead_created_at) AS DATE) AS lead_created_month,
       lower(regexp_replace(reject_reason, '^\\s+|\\s+$', '', 'g')) AS reason_key,
       CAST(count(*) AS BIGINT) AS leads, CAST(count(DISTINCT reject_reason) AS BIGINT) AS spellings
FROM leads
WHERE {current_sql()} AND reject_reason IS NOT NULL AND lead_created_at IS NOT NULL
GROUP BY 1, 2
"""

ATTACH_LEAD_FUNNEL_SQL = f"""
WITH {core_cohort_cte()}, {LEAD_FUNNEL_CTE}
SELECT lf.lead_created_month, lf.valid_looks,
       EXISTS (SELECT 1 FROM ct WHERE ct.app_month = lf.lead_created_month AND ct.cust_type = 'New'
               AND ct.loan_type = 'base loan' AND ct.source = 'Lead' AND ct.trans_month = 1
               AND ct.state_adj = 'Non-CSO' AND ct.funding_month = ct.app_month) AS attached
FROM lf
"""

RETENTION_CURVE_SQL = f"""
WITH {REPORT_RETENTION_CTE}, g AS (
  SELECT paid_month, cust_type, sum(total_paid_off) AS payoffs, max(max_month) AS horizon
  FROM rr WHERE paid_month IS NOT NULL GROUP BY 1, 2
), grid AS (
  SELECT paid_month, cust_type, payoffs, unnest(range(1, horizon + 1)) AS k FROM g WHERE horizon >= 1
), c AS (
  SELECT grid.*, (SELECT COALESCE(sum(total_retention), 0) FROM rr
                  WHERE rr.paid_month = grid.paid_month AND rr.cust_type = grid.cust_type
                    AND rr.retention_month BETWEEN 1 AND grid.k) AS returned
  FROM grid
)
SELECT CAST(paid_month AS DATE) AS paid_month, cust_type, CAST(k AS INTEGER) AS k,
       CAST(payoffs AS BIGINT) AS payoffs, CAST(returned AS BIGINT) AS returned,
       CAST(CAST({_half_up('CAST(returned AS HUGEINT) * 1000000', 'CAST(payoffs AS HUGEINT)')} AS DECIMAL(38,0))
            * 0.000001 AS DECIMAL(18,6)) AS share
FROM c
"""

RETENTION_BY_PRODUCT_SQL = f"""
SELECT {_PRODUCT} AS product, CAST(date_trunc('quarter', a.loan_paid_off_date) AS DATE) AS payoff_quarter,
       CAST(count(*) AS BIGINT) AS payoffs,
       CAST(count(*) FILTER (WHERE n.loan_funded_date - a.loan_paid_off_date BETWEEN -29 AND 90) AS BIGINT)
         AS returned_90
FROM applications a
JOIN retention_links r ON a.lms = r.lms AND a.loan_num = r.loan_num
LEFT JOIN applications n ON n.lms = r.retention_lms AND n.loan_num = r.retention_loan_num
                        AND n.loan_funded = 1 AND n.refinance_loan_flag = 0
WHERE a.loan_funded = 1 AND a.loan_paid_off_date IS NOT NULL
GROUP BY 1, 2
"""

REFINANCE_CHAIN_GAPS_SQL = """
SELECT a.lms, a.loan_num, a.loan_paid_off_date, n.loan_num AS next_loan_num, n.loan_funded AS next_funded,
       n.refinance_loan_flag AS next_is_refi,
       CAST(n.loan_funded_date - a.loan_paid_off_date AS INTEGER) AS gap_days
FROM applications a
JOIN retention_links r ON a.lms = r.lms AND a.loan_num = r.loan_num
JOIN applications n ON n.lms = r.retention_lms AND n.loan_num = r.retention_loan_num
WHERE a.loan_funded = 1 AND a.refinance_payoff_flag = 1 AND a.loan_paid_off_date IS NOT NULL
"""

SNAPSHOT_COVERAGE_SQL = """
WITH l AS (
  SELECT loan_id, min((loan_funded_date, loan_paid_off_date)) AS r FROM snapshot_applications
  WHERE loan_funded = 1 AND loan_id IS NOT NULL AND CAST(application_datetime AS DATE) <= DATE '2020-01-31'
  GROUP BY 1
)
SELECT l.loan_id, l.r[1] AS loan_funded_date, l.r[2] AS loan_paid_off_date,
       (SELECT max(s.date) FROM loan_snapshots s WHERE s.loan_id = l.loan_id AND s.date <= DATE '2020-01-31')
         AS last_snapshot_date
FROM l
WHERE NOT EXISTS (SELECT 1 FROM loan_snapshots s WHERE s.loan_id = l.loan_id AND s.date = DATE '2020-01-31')
"""

INSTALLMENT_DELINQUENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM installments), p AS (
  SELECT loan_id,
         count(DISTINCT installment_number) FILTER (WHERE due_date <= DATE '2020-03-15') AS due_count,
         max(amount_paid_to_period) FILTER (WHERE due_date <= DATE '2020-03-15') AS paid_to_date,
         COALESCE(sum(amount_due) FILTER (WHERE due_date <= DATE '2020-03-15'), 0) AS expected_to_date
  FROM d GROUP BY 1
)
SELECT loan_id, CAST(due_count AS BIGINT) AS due_count, CAST(paid_to_date AS DECIMAL(18,2)) AS paid_to_date,
       CAST(expected_to_date AS DECIMAL(38,2)) AS expected_to_date,
       CAST(CASE WHEN due_count = 0 THEN 0 WHEN paid_to_date IS NOT NULL
                 THEN greatest(expected_to_date - paid_to_date, 0) END AS DECIMAL(38,2)) AS shortfall
FROM p
"""

SNAPSHOT_FPD_BY_MONTH_SQL = f"""
WITH {FPD_90_CTE}
SELECT last_day(a.loan_funded_date) AS funding_month, CAST(count(*) AS BIGINT) AS loans,
       CAST(sum(f.fpd_90) AS BIGINT) AS defaults, CAST(sum(a.loan_actual_amount) AS DECIMAL(38,2)) AS amount,
       CAST(COALESCE(sum(CASE WHEN f.fpd_90 = 1 THEN a.loan_actual_amount END), 0) AS DECIMAL(38,2))
         AS default_amount
FROM snapshot_applications a JOIN fpd f ON f.loan_id = a.loan_id
WHERE a.loan_funded = 1
GROUP BY 1
"""

RESCISSION_SUMMARY_SQL = """
WITH l AS (
  SELECT loan_id, min((loan_funded_date, loan_actual_amount)) AS r FROM snapshot_applications
  WHERE loan_funded = 1 AND loan_id IS NOT NULL GROUP BY 1
), x AS (
  SELECT l.*, EXISTS (SELECT 1 FROM loan_snapshots s WHERE s.loan_id = l.loan_id AND s.loan_status_id = 5
                      AND s.loan_sub_status_id = 36) AS rescinded
  FROM l
)
SELECT last_day(r[1]) AS funding_month, CAST(count(*) AS BIGINT) AS funded_loans,
       CAST(count(*) FILTER (WHERE rescinded) AS BIGINT) AS rescinded_loans,
       CAST(sum(CASE WHEN rescinded THEN r[2] END) AS DECIMAL(38,2)) AS rescinded_amount
FROM x GROUP BY 1
"""

COHORT_AVERAGES_SQL = f"""
WITH o AS ({ORIGINATION_EVENTS_SQL})
SELECT app_month, funding_month, cust_type, loan_type, state_adj, source, count(*) AS loans,
       CAST(sum(loan_amount) AS DECIMAL(38,2)) AS amount_funded,
       CAST(sum(loan_apr) AS DOUBLE) / nullif(CAST(sum(loan_amount) FILTER (loan_apr IS NOT NULL) AS DOUBLE), 0)
         AS avg_apr,
       avg(loan_term_months) AS avg_term_months,
       CAST(sum(loan_fpd) AS DOUBLE) / nullif(CAST(sum(loan_amount) FILTER (loan_fpd IS NOT NULL) AS DOUBLE), 0)
         AS default_rate
FROM o WHERE loan_funded = 1 GROUP BY ALL
"""
