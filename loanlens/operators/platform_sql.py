"""Expected-result SQL (DuckDB dialect) for the second lending platform."""

SNAPSHOT_STATUS_FLAGS_SQL = """
SELECT loan_id,
       CASE WHEN principal_balance <= 0 AND loan_status_id = 5 AND loan_sub_status_id IN (26, 27)
            THEN 1 ELSE 0 END AS paid_off,
       CASE WHEN days_past_due >= 150 AND loan_status_id IN (4, 5) THEN 1 ELSE 0 END AS charge_off,
       CASE WHEN loan_status_id = 5 AND loan_sub_status_id = 36 THEN 1 ELSE 0 END AS rescission
FROM loan_snapshots WHERE date = DATE '2020-01-31'
"""

# The 5th business day strictly before each date, found by ranking the
# business days that precede it.
SHIFT_BUSINESS_DAYS_SQL = """
WITH bd AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM business_calendar WHERE is_business_day),
c AS (
  SELECT c.date, (SELECT count(*) FROM bd WHERE bd.date < c.date) AS before_count FROM business_calendar c
)
SELECT c.date, bd.date AS shifted_date
FROM c LEFT JOIN bd ON bd.k = c.before_count - 5 + 1
"""

FPD_90_CTE = """cut AS (
  SELECT bd.date AS cut_date FROM (
    SELECT date, row_number() OVER (ORDER BY date DESC) AS k
    FROM business_calendar WHERE is_business_day AND date < DATE '2020-03-15') bd
  WHERE bd.k = 5
), fpd AS (
  SELECT a.loan_id,
         CASE WHEN a.first_payment_date <= (SELECT cut_date FROM cut) AND a.first_payment_default = 0 THEN 0
              WHEN i4.amount_paid_to_period >= a.payment_amount THEN 0
              ELSE 1 END AS fpd_90
  FROM snapshot_applications a
  JOIN loan_snapshots s ON s.loan_id = a.loan_id AND s.date = a.first_payment_date + INTERVAL 90 DAY
  JOIN installments i1 ON i1.loan_id = a.loan_id AND i1.installment_number = 1
  JOIN installments i4 ON i4.loan_id = a.loan_id AND i4.installment_number = 4
  WHERE a.loan_id > 0
)"""

FIRST_PAYMENT_DEFAULT_90_SQL = f"""
WITH {FPD_90_CTE}
SELECT loan_id, fpd_90 FROM fpd
"""

SNAPSHOT_LOAN_BASE_CTE = f"""{FPD_90_CTE}, flags AS (
  {SNAPSHOT_STATUS_FLAGS_SQL}
), slb AS (
  SELECT a.loan_id,
         CAST(a.application_datetime AS DATE) AS application_date,
         CASE WHEN a.loan_funded = 1 AND f.rescission = 0 THEN a.loan_funded_date END AS funding_date,
         CASE WHEN a.loan_funded = 1 THEN p.fpd_90 END AS fpd,
         CASE WHEN a.loan_funded = 1 AND f.rescission = 0 THEN a.loan_paid_off_date END AS paid_off_date,
         CASE WHEN a.loan_funded = 1 AND f.rescission = 0 AND f.paid_off = 1 THEN 1 END AS paid_off,
         CASE WHEN a.loan_funded = 1 AND f.charge_off = 1 THEN 1 END AS charge_off,
         a.applied,
         CASE a.previous_customer WHEN '2' THEN 'Returning' WHEN '1' THEN 'VIP' ELSE 'New' END AS cust_type,
         'Core' AS product,
         CASE WHEN a.state IN ('OH', 'TX') THEN a.state WHEN a.state IS NOT NULL THEN 'Non-CSO' END AS state_adj,
         a.source,
         CASE WHEN f.rescission = 0 THEN a.loan_funded ELSE 0 END AS loan_funded,
         CASE WHEN a.loan_funded = 1 AND f.rescission = 0 THEN a.loan_actual_amount ELSE 0 END AS loan_amount,
         CASE WHEN a.loan_funded = 1 AND f.rescission = 0 THEN a.loan_apr ELSE 0 END AS loan_apr,
         CASE WHEN a.loan_funded = 1 AND f.rescission = 0 THEN a.loan_term_in_days ELSE 0 END AS loan_term
  FROM snapshot_applications a
  LEFT JOIN duplicate_flags d ON d.application_number = a.application_id
  LEFT JOIN fpd p ON p.loan_id = a.loan_id
  LEFT JOIN flags f ON f.loan_id = a.loan_id
  WHERE CAST(a.application_datetime AS DATE) <= DATE '2020-01-31'
    AND (d.duplicate_application_flg = false OR d.application_number IS NULL)
)"""

SNAPSHOT_LOAN_BASE_SQL = f"""
WITH {SNAPSHOT_LOAN_BASE_CTE}
SELECT loan_id, application_date, funding_date, fpd, paid_off_date, paid_off, charge_off, applied,
       cust_type, product, state_adj, source, loan_funded,
       CAST(loan_amount AS DECIMAL(18,2)) AS loan_amount, CAST(loan_apr AS DECIMAL(9,4)) AS loan_apr,
       CAST(loan_term AS INTEGER) AS loan_term
FROM slb
"""
