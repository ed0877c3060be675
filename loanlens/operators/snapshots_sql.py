"""Expected-result SQL (DuckDB dialect) for status-archive jobs."""

LATEST_SNAPSHOT_CTE = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY loan_id, date
      ORDER BY archived_at DESC NULLS LAST, principal_balance DESC NULLS LAST,
               days_past_due DESC NULLS LAST, loan_status_id DESC NULLS LAST,
               loan_sub_status_id DESC NULLS LAST, loan_status_text DESC NULLS LAST) AS rn
    FROM loan_snapshots WHERE loan_id <> 0)
  WHERE rn = 1
)"""

LATEST_SNAPSHOT_ROWS_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE}
SELECT loan_id, date, loan_status_id, loan_sub_status_id, loan_status_text, days_past_due,
       principal_balance, archived_at
FROM latest
"""

SNAPSHOT_KEY_CONFLICTS_SQL = """
SELECT loan_id, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (loan_status_id, loan_sub_status_id, loan_status_text, days_past_due,
                            principal_balance)) AS BIGINT) AS versions,
       CASE WHEN count(DISTINCT (loan_status_id, loan_sub_status_id, loan_status_text, days_past_due,
                                 principal_balance)) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM loan_snapshots
GROUP BY loan_id, date
HAVING count(*) > 1
"""

LATE_SNAPSHOT_ROWS_SQL = """
WITH l AS (
  SELECT loan_id, date, CAST(archived_at AS DATE) - date AS lag FROM loan_snapshots
  WHERE CAST(archived_at AS DATE) - date > 2
)
SELECT last_day(date) AS month,
       CASE WHEN lag <= 7 THEN '3-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS band,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT loan_id) AS BIGINT) AS loans,
       CAST(sum(CASE WHEN date = last_day(date) THEN 1 ELSE 0 END) AS BIGINT) AS month_end_rows
FROM l GROUP BY 1, 2
"""

DELINQUENCY_ROLL_RATES_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE}, me AS (
  SELECT loan_id, date, principal_balance,
         CASE WHEN days_past_due = 0 THEN 0
              WHEN days_past_due BETWEEN 1 AND 300 THEN ((days_past_due + 29) // 30) * 30
              WHEN days_past_due > 300 THEN 330 END AS bucket
  FROM latest WHERE date = last_day(date)
)
SELECT m.date AS month, CAST(p.bucket AS INTEGER) AS from_bucket, CAST(m.bucket AS INTEGER) AS to_bucket,
       CAST(count(*) AS BIGINT) AS loans, CAST(sum(m.principal_balance) AS DECIMAL(38,2)) AS balance
FROM me p JOIN me m ON m.loan_id = p.loan_id AND m.date = last_day(p.date + INTERVAL 1 MONTH)
GROUP BY 1, 2, 3
"""

AGING_DISTRIBUTION_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE}
SELECT date,
       CAST(CASE WHEN days_past_due = 0 THEN 0
                 WHEN days_past_due BETWEEN 1 AND 300 THEN ((days_past_due + 29) // 30) * 30
                 WHEN days_past_due > 300 THEN 330 END AS INTEGER) AS aging_bucket,
       CAST(count(*) AS BIGINT) AS loans, CAST(sum(principal_balance) AS DECIMAL(38,2)) AS principal
FROM latest WHERE date = last_day(date)
GROUP BY 1, 2
"""

# Numbers the rows of a loan and, apart from that, those of each status: their difference is constant in a run.
LOAN_STATUS_INTERVALS_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY date)
            - row_number() OVER (PARTITION BY loan_id, loan_status_id, loan_sub_status_id, loan_status_text ORDER BY date) AS run
  FROM latest),
runs AS (
  SELECT loan_id, min(date) AS valid_from, loan_status_id, loan_sub_status_id, loan_status_text,
         max(date) AS last_seen, CAST(count(*) AS BIGINT) AS snapshots
  FROM numbered GROUP BY loan_id, loan_status_id, loan_sub_status_id, loan_status_text, run)
SELECT loan_id, valid_from, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to,
       loan_status_id, loan_sub_status_id, loan_status_text, last_seen, snapshots
FROM runs
"""
