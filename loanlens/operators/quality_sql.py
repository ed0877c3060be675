"""Expected-result SQL (DuckDB dialect) for the data-quality audits."""

VALIDATE_APPLICATIONS_SQL = """
WITH g AS (
  SELECT *, count(*) AS copies FROM applications GROUP BY ALL
), r AS (
  SELECT application_number, copies, list_sort(list_filter([
    CASE WHEN chargeoff_before THEN 'chargeoff_before_funding' END,
    CASE WHEN flag_range THEN 'flag_range' END,
    CASE WHEN funded_no_date THEN 'funded_no_date' END,
    CASE WHEN paid_and_charged THEN 'paid_and_charged' END,
    CASE WHEN payoff_before THEN 'payoff_before_funding' END,
    CASE WHEN copies > 1 THEN 'repeated_row' END,
    CASE WHEN zero_term THEN 'zero_term_funded' END], lambda x: x IS NOT NULL)) AS reasons
  FROM (
    SELECT application_number, copies,
      COALESCE((applied NOT IN (0, 1)) OR (loan_funded NOT IN (0, 1)) OR (first_payment_due NOT IN (0, 1))
        OR (first_payment_default NOT IN (0, 1)) OR (refinance_loan_flag NOT IN (0, 1))
        OR (refinance_payoff_flag NOT IN (0, 1)), false) AS flag_range,
      COALESCE(loan_funded = 1 AND loan_funded_date IS NULL, false) AS funded_no_date,
      COALESCE(loan_paid_off_date < loan_funded_date, false) AS payoff_before,
      COALESCE(loan_charge_off_date < loan_funded_date, false) AS chargeoff_before,
      loan_paid_off_date IS NOT NULL AND loan_charge_off_date IS NOT NULL AS paid_and_charged,
      COALESCE(loan_funded = 1 AND loan_term_in_days = 0, false) AS zero_term
    FROM g)
)
SELECT application_number, reasons
FROM (SELECT application_number, reasons, unnest(range(copies)) AS copy FROM r WHERE len(reasons) > 0)
"""

DUPLICATE_FLAG_AUDIT_SQL = """
WITH f AS (
  SELECT application_number, count(*) AS n,
         count(*) FILTER (WHERE duplicate_application_flg) AS t,
         count(*) FILTER (WHERE NOT duplicate_application_flg) AS fa,
         count(*) FILTER (WHERE duplicate_application_flg IS NULL) AS nu
  FROM duplicate_flags GROUP BY 1
), a AS (SELECT DISTINCT application_number FROM applications)
SELECT CASE WHEN f.n IS NULL THEN 'none' WHEN f.t = f.n THEN 'true' WHEN f.fa = f.n THEN 'false'
            WHEN f.nu = f.n THEN 'null' ELSE 'mixed' END AS state,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS flag_rows,
       CAST(CASE WHEN f.n IS NULL THEN 1 ELSE f.fa END AS BIGINT) AS copies,
       CAST(count(*) AS BIGINT) AS applications
FROM a LEFT JOIN f USING (application_number)
GROUP BY 1, 2, 3
"""

TEXT_VALUE_AUDIT_SQL = """
WITH v AS (
  SELECT 'applications.state_code' AS column_name, state_code AS value FROM applications
  UNION ALL SELECT 'applications.customer_type', customer_type FROM applications
  UNION ALL SELECT 'mailings.campaign', campaign FROM mailings
  UNION ALL SELECT 'loan_snapshots.loan_status_text', loan_status_text FROM loan_snapshots
  UNION ALL SELECT 'draws.product', product FROM draws
  UNION ALL SELECT 'leads.reject_reason', reject_reason FROM leads
), c AS (
  SELECT column_name, value, count(*) AS rows,
         lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS norm
  FROM v WHERE value IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, count(*) OVER (PARTITION BY column_name, norm) AS variants,
         first_value(value) OVER (PARTITION BY column_name, norm ORDER BY rows DESC, value ASC) AS canonical
  FROM c
)
SELECT column_name, value, canonical, CAST(rows AS BIGINT) AS rows FROM k WHERE variants > 1
"""

BITEMPORAL_OVERLAPS_SQL = """
WITH v AS (
  SELECT DISTINCT 'draws' AS table_name, draw_id AS id, effective_from, effective_to, asserted_from, asserted_to,
         to_json(d) AS k FROM draws d
  UNION ALL
  SELECT DISTINCT 'leads', lead_id, effective_from, effective_to, asserted_from, asserted_to, to_json(l) FROM leads l
  UNION ALL
  SELECT DISTINCT 'lead_applications', lead_id, effective_from, effective_to, asserted_from, asserted_to, to_json(a)
  FROM lead_applications a
), pairs AS (
  SELECT x.table_name, x.id, count(*) AS n
  FROM v x JOIN v y ON x.table_name = y.table_name AND x.id = y.id AND x.k < y.k
  WHERE (x.effective_to IS NULL OR y.effective_from < x.effective_to)
    AND (y.effective_to IS NULL OR x.effective_from < y.effective_to)
    AND (x.asserted_to IS NULL OR y.asserted_from < x.asserted_to)
    AND (y.asserted_to IS NULL OR x.asserted_from < y.asserted_to)
  GROUP BY 1, 2
)
SELECT p.table_name, p.id, CAST((SELECT count(*) FROM v WHERE v.table_name = p.table_name AND v.id = p.id) AS BIGINT)
       AS versions, CAST(p.n AS BIGINT) AS overlapping_pairs
FROM pairs p
"""
