"""Expected-result SQL (DuckDB dialect) for the drift of funded loans."""

from .drift import NUMBERS, TEXTS

_TEXT_GROUPS = " UNION ALL ".join(f"SELECT month, '{c}' AS attribute, {c} AS grp FROM loans" for c in TEXTS)
_NUMBER_GROUPS = " UNION ALL ".join(
    f"""SELECT month, '{c}', CASE WHEN {c} IS NOT NULL THEN CAST((
          SELECT count(*) FROM (
            SELECT k, min(v) AS cut FROM generate_series(1, 9) AS s(k) JOIN (
              SELECT {c} AS v, count(*) OVER (ORDER BY {c}) AS upto, count(*) OVER () AS n
              FROM loans WHERE month IS NULL AND {c} IS NOT NULL) ON upto * 10 >= k * n
            GROUP BY k) WHERE cut < {c}) AS VARCHAR) END FROM loans"""
    for c in NUMBERS
)

APPLICATION_DRIFT_SQL = f"""
WITH loans AS (
  SELECT DISTINCT application_number, {', '.join(TEXTS + NUMBERS)},
         CASE WHEN loan_funded_date >= DATE '2019-07-01' THEN last_day(loan_funded_date) END AS month
  FROM applications WHERE loan_funded = 1 AND loan_funded_date <= DATE '2020-02-29'),
counts AS (SELECT month, attribute, grp, count(*) AS n FROM ({_TEXT_GROUPS} UNION ALL {_NUMBER_GROUPS}) GROUP BY ALL),
sides AS (
  SELECT m.month, attribute, grp, coalesce(sum(n) FILTER (WHERE c.month IS NULL), 0) AS base,
         coalesce(sum(n) FILTER (WHERE c.month IS NOT NULL), 0) AS new
  FROM (SELECT DISTINCT month FROM loans WHERE month IS NOT NULL) m JOIN counts c ON c.month IS NULL OR c.month = m.month
  GROUP BY ALL),
shares AS (
  SELECT month, attribute, sum(new) OVER w AS loans,
         (new + 0.5::DOUBLE) / (sum(new) OVER w + (count(*) OVER w) / 2) AS p,
         (base + 0.5::DOUBLE) / (sum(base) OVER w + (count(*) OVER w) / 2) AS q
  FROM sides WINDOW w AS (PARTITION BY month, attribute))
SELECT month, attribute, CAST(loans AS BIGINT), sum((p - q) * ln(p / q)) FROM shares GROUP BY ALL
"""
