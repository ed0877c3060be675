"""Expected-result SQL (DuckDB dialect) for borrower retention."""

RETENTION_PAIRS_CTE = """returns AS (
  FROM applications
  SELECT lms AS retention_lms, loan_num AS retention_loan_num, loan_funded_date AS returned_on,
         CASE WHEN previous_customer IN ('1', '2') THEN 'Previous' WHEN previous_customer IS NOT NULL THEN 'New' END AS next_cust_type,
         true AS returned
  WHERE loan_funded = 1 AND refinance_loan_flag = 0
), pairs AS (
  FROM (FROM applications WHERE loan_paid_off_date >= '2018-12-01' AND loan_paid_off_date < '2020-01-01'
                            AND NOT list_contains(['CA', 'OH', 'KS', 'TN'], state_code))
  JOIN retention_links USING (lms, loan_num)
  LEFT JOIN returns USING (retention_lms, retention_loan_num)
  SELECT lms, loan_num, loan_paid_off_date, loan_funded,
         CAST(date_diff('day', loan_funded_date, loan_paid_off_date) AS INTEGER) AS paid_off_days,
         if(previous_customer IN ('1', '2'), 'Previous', 'New') AS cust_type,
         if(returned, retention_loan_num, NULL) AS next_loan_num,
         CAST(date_diff('day', loan_paid_off_date, returned_on) AS INTEGER) AS retention_days,
         next_cust_type
)"""

RETENTION_PAIRS_SQL = f"""
WITH {RETENTION_PAIRS_CTE}
SELECT lms, loan_num, loan_paid_off_date, paid_off_days, cust_type, next_loan_num, retention_days,
       next_cust_type
FROM pairs
"""

REPORT_RETENTION_CTE = f"""{RETENTION_PAIRS_CTE}, keyed AS (
  SELECT last_day(CASE WHEN loan_funded = 1 THEN loan_paid_off_date END) AS paid_month, *
  FROM pairs
), rr AS (
  SELECT paid_month, cust_type,
         CAST(retention_days // 30 + 1 AS INTEGER) AS retention_month,
         CAST(count(*) AS BIGINT) AS total_paid_off,
         CAST(sum(CASE WHEN next_loan_num IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_retention,
         CAST((2020 - year(paid_month)) * 12 + (2 - month(paid_month)) + 1 AS INTEGER) AS max_month
  FROM keyed
  GROUP BY 1, 2, 3, 6
)"""

REPORT_RETENTION_SQL = f"""
WITH {REPORT_RETENTION_CTE}
SELECT CAST(paid_month AS DATE) AS paid_month, cust_type, retention_month, total_paid_off, total_retention, max_month
FROM rr
ORDER BY paid_month NULLS LAST, cust_type NULLS LAST, retention_month NULLS LAST, max_month NULLS LAST
"""

BORROWER_LOAN_CHAINS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT COALESCE(lms, chr(0)) || '|' || loan_num AS src,
         COALESCE(retention_lms, chr(0)) || '|' || retention_loan_num AS dst
  FROM retention_links WHERE retention_loan_num IS NOT NULL
), loans AS (
  SELECT DISTINCT lms, loan_num, COALESCE(lms, chr(0)) || '|' || loan_num AS node FROM retention_links
), starts AS (
  SELECT * FROM loans WHERE node NOT IN (SELECT dst FROM edges)
), walk(start, node_at, path, depth) AS (
  SELECT node, node, [node], 0 FROM starts
  UNION ALL
  SELECT w.start, e.dst, list_append(w.path, e.dst), w.depth + 1
  FROM walk w JOIN edges e ON e.src = w.node_at
  WHERE NOT list_contains(w.path, e.dst)
)
SELECT s.lms, s.loan_num, CAST(count(DISTINCT w.node_at) AS BIGINT) AS chain_loans, CAST(max(w.depth) AS INTEGER) AS depth
FROM starts s JOIN walk w ON w.start = s.node
GROUP BY 1, 2
"""
