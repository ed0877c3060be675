"""Date arithmetic of the reports.

Three month conventions coexist: elapsed months (a month completes only when
its day of month is reached), calendar months (month boundaries crossed) and
30-day months (day counts divided by 30 toward zero).

Each rule is written once as Spark SQL text (``*_sql``, taking SQL
expressions as arguments) and exposed as a Column through ``F.expr``: one
parsed expression is much cheaper to build than a tree of Column calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end_sql(e: str) -> str:
    """Last day of the month of a date or timestamp (NULL stays NULL)."""
    return f"last_day(CAST({e} AS DATE))"


def month_index_sql(e: str) -> str:
    return f"(year({e}) * 12 + month({e}))"


def calendar_months_sql(start: str, end: str) -> str:
    """Month boundaries crossed from start to end, ignoring the day."""
    return f"({month_index_sql(end)} - {month_index_sql(start)})"


def elapsed_months_sql(start: str, end: str) -> str:
    """Completed months from start to end, negative when end comes first.

    2020-01-31 to 2020-02-29 is 0 months and to 2020-03-01 is 1: a month
    completes only when end's day of month reaches start's.
    """
    m = calendar_months_sql(start, end)
    return (
        f"({m} - CASE WHEN {m} > 0 AND day({end}) < day({start}) THEN 1 ELSE 0 END"
        f" + CASE WHEN {m} < 0 AND day({end}) > day({start}) THEN 1 ELSE 0 END)"
    )


def days_between_sql(start: str, end: str) -> str:
    return f"datediff({end}, {start})"


def div_toward_zero_sql(value: str, divisor: int) -> str:
    """Integer division truncating toward zero, like SQL ``div``: -29 div 30 is 0."""
    return f"CAST(({value}) DIV {divisor} AS INT)"


def month_end(e: str) -> Column:
    return F.expr(month_end_sql(e))


def calendar_months(start: str, end: str) -> Column:
    return F.expr(calendar_months_sql(start, end))


def elapsed_months(start: str, end: str) -> Column:
    return F.expr(elapsed_months_sql(start, end))


def days_between(start: str, end: str) -> Column:
    return F.expr(days_between_sql(start, end))


def div_toward_zero(value: str, divisor: int) -> Column:
    return F.expr(div_toward_zero_sql(value, divisor))
