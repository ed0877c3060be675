"""Expected-result SQL (DuckDB dialect) for balances, outcomes and charge-off forecasts."""

from ..functions.segments import product_of_state_sql
from .applications_sql import APR_SQL, PRODUCT_SQL
from .receivables_sql import AGING_BUCKET_SQL
from .snapshots_sql import LATEST_SNAPSHOT_CTE

SERVICED_LOANS_CTE = """loans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_num ORDER BY application_number) AS rn FROM applications
    WHERE lms = 'LP' AND loan_num <> 0 AND loan_funded = 1 AND loan_funded_date IS NOT NULL)
  WHERE rn = 1 AND loan_funded_date <= DATE '2020-02-29'
)"""

# Looks up every loan's balance on every month end, and on the day before its charge-off.
RECEIVABLES_ROLL_FORWARD_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE}, {SERVICED_LOANS_CTE},
l AS (SELECT loan_num, loan_funded_date AS f, loan_charge_off_date AS c, coalesce(loan_actual_amount, 0) AS amount,
             {product_of_state_sql("state_code")} AS product FROM loans),
months AS (SELECT p.product, last_day(CAST(m AS DATE)) AS month
           FROM (SELECT product, min(date_trunc('month', f)) AS first FROM l GROUP BY 1) p,
                generate_series(p.first, TIMESTAMP '2020-02-01', INTERVAL 1 MONTH) AS s(m)),
days AS (SELECT loan_num, product, month, month AS d, 'closing' AS kind FROM l JOIN months USING (product)
         UNION ALL SELECT loan_num, l.product, month, month, 'closing' FROM l, months WHERE l.product IS NULL AND months.product IS NULL
         UNION ALL SELECT loan_num, product, last_day(c), c - 1, 'lost' FROM l WHERE c <= DATE '2020-02-29'),
balances AS (
  SELECT days.product, days.month, days.kind,
         CASE WHEN d < f OR d >= c THEN 0
              ELSE coalesce(arg_max(s.principal_balance, s.date) FILTER (WHERE s.principal_balance IS NOT NULL), amount) END AS balance
  FROM days JOIN l USING (loan_num) LEFT JOIN latest s ON s.loan_id = loan_num AND s.date BETWEEN f AND d
  GROUP BY days.product, days.month, days.kind, loan_num, d, f, c, amount),
sums AS (SELECT product, month, sum(balance) FILTER (WHERE kind = 'closing') AS closing,
                coalesce(sum(balance) FILTER (WHERE kind = 'lost'), 0) AS lost FROM balances GROUP BY 1, 2),
news AS (SELECT product, last_day(f) AS month, sum(amount) AS new FROM l GROUP BY 1, 2),
rolled AS (SELECT s.*, coalesce(n.new, 0) AS new, coalesce(lag(closing) OVER (PARTITION BY s.product ORDER BY s.month), 0) AS opening
           FROM sums s LEFT JOIN news n ON s.product IS NOT DISTINCT FROM n.product AND s.month = n.month
           WHERE closing IS NOT NULL)
SELECT month, product, CAST(opening AS DECIMAL(38,2)), CAST(new AS DECIMAL(38,2)),
       CAST(opening + new - lost - closing AS DECIMAL(38,2)), CAST(lost AS DECIMAL(38,2)), CAST(closing AS DECIMAL(38,2))
FROM rolled
"""

OUTCOME_CONFLICTS_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE}, {SERVICED_LOANS_CTE},
both_records AS (
  SELECT loan_num,
         CASE WHEN loan_charge_off_date <= DATE '2020-02-29' THEN 'charged_off'
              WHEN loan_paid_off_date <= DATE '2020-02-29' THEN 'paid_off' ELSE 'open' END AS recorded,
         CASE WHEN loan_charge_off_date <= DATE '2020-02-29' THEN loan_charge_off_date
              WHEN loan_paid_off_date <= DATE '2020-02-29' THEN loan_paid_off_date END AS recorded_date,
         CASE WHEN s.loan_id IS NULL THEN 'missing'
              WHEN loan_status_id = 5 AND loan_sub_status_id = 36 THEN 'rescinded'
              WHEN days_past_due >= 150 AND loan_status_id IN (4, 5) THEN 'charged_off'
              WHEN principal_balance <= 0 AND loan_status_id = 5 AND loan_sub_status_id IN (26, 27) THEN 'paid_off'
              ELSE 'open' END AS archived,
         principal_balance
  FROM loans LEFT JOIN latest s ON s.loan_id = loan_num AND s.date = DATE '2020-02-29')
SELECT * FROM both_records WHERE recorded <> archived
"""

# Works out the rate of every loss month from single loans.
CHARGE_OFF_FORECAST_SQL = f"""
WITH months AS (
  SELECT DISTINCT application_number, {product_of_state_sql("state_code")} AS product, last_day(loan_funded_date) AS funding_month,
         date_diff('month', loan_funded_date, DATE '2020-02-29') AS age, coalesce(loan_actual_amount, 0) AS amount,
         CASE WHEN loan_charge_off_date <= DATE '2020-02-29'
              THEN greatest(0, date_diff('month', loan_funded_date, loan_charge_off_date)) END AS lost
  FROM applications WHERE loan_funded = 1 AND loan_funded_date <= DATE '2020-02-29'),
rates AS (
  SELECT p.product, j, coalesce(sum(amount) FILTER (WHERE lost = j) / nullif(CAST(sum(amount) FILTER (WHERE age >= j) AS DOUBLE), 0), 0) AS rate
  FROM (SELECT product, max(age) AS oldest FROM months GROUP BY 1) p, generate_series(0, p.oldest) AS s(j), months m
  WHERE m.product IS NOT DISTINCT FROM p.product GROUP BY 1, 2),
cohorts AS (SELECT product, funding_month, age, sum(amount) AS funded, coalesce(sum(amount) FILTER (WHERE lost IS NOT NULL), 0) AS charged
            FROM months GROUP BY 1, 2, 3)
SELECT c.product, funding_month, CAST(age AS INT), CAST(funded AS DECIMAL(38,2)), CAST(charged AS DECIMAL(38,2)),
       CAST(charged AS DOUBLE) + CAST(funded AS DOUBLE) * coalesce(
         (SELECT sum(rate) FROM rates r WHERE r.product IS NOT DISTINCT FROM c.product AND r.j > c.age), 0)
FROM cohorts c
"""

LOAN_TAPE_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE},
newest AS (SELECT * FROM latest WHERE date <= DATE '2020-02-29' QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date DESC) = 1),
loans AS (
  SELECT a.book, application_number, loan_num, {PRODUCT_SQL} AS product, loan_funded_date, loan_actual_amount,
         CAST({APR_SQL} AS DECIMAL(9,4)) AS apr, loan_term_in_days,
         least(loan_paid_off_date, loan_charge_off_date) AS ended
  FROM (SELECT *, lms AS book FROM applications UNION ALL BY NAME SELECT *, 'long_term' AS book FROM long_term_applications) a
  WHERE loan_funded = 1
  UNION ALL
  SELECT 'second', application_id, loan_id, 'Core', loan_funded_date, loan_actual_amount, loan_apr, loan_term_in_days, NULL
  FROM snapshot_applications WHERE loan_funded = 1 AND loan_id > 0)
SELECT DISTINCT book, application_number, loan_num, product, loan_funded_date, loan_actual_amount, apr,
       loan_funded_date + loan_term_in_days, s.date, s.principal_balance, s.days_past_due, CAST({AGING_BUCKET_SQL} AS INTEGER)
FROM loans LEFT JOIN newest s ON s.loan_id = loan_num AND book IN ('LP', 'second')
WHERE loan_funded_date <= DATE '2020-02-29' AND (ended IS NULL OR ended > DATE '2020-02-29')
  AND (book IS DISTINCT FROM 'second' OR coalesce(NOT (
        (loan_status_id = 5 AND loan_sub_status_id = 36) IS TRUE OR (days_past_due >= 150 AND loan_status_id IN (4, 5)) IS TRUE
        OR (principal_balance <= 0 AND loan_status_id = 5 AND loan_sub_status_id IN (26, 27)) IS TRUE), true))
"""
