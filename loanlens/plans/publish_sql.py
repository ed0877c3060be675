"""Expected-result SQL (DuckDB dialect) for the publishing and loading summaries."""

from ..operators.retention_sql import REPORT_RETENTION_SQL
from ..sources.schemas import REQUIRED, SCHEMAS
from .cohort_sql import REPORT_CORE_SQL, REPORT_LINE_OF_CREDIT_SQL, REPORT_PLUS_SQL, REPORT_SNAPSHOT_SQL

_REPORT_SQL = (
    ("report_core", "2020-02-29", REPORT_CORE_SQL),
    ("report_line_of_credit", "2020-02-29", REPORT_LINE_OF_CREDIT_SQL),
    ("report_plus", "2020-02-29", REPORT_PLUS_SQL),
    ("report_snapshot", "2020-01-31", REPORT_SNAPSHOT_SQL),
    ("report_retention", "2020-02-29", REPORT_RETENTION_SQL),
)

PUBLISH_MONTHLY_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, DATE '{d}' AS report_date, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM ({sql}) AS r"
    for name, d, sql in _REPORT_SQL
)


def _summary(name: str) -> str:
    first = SCHEMAS[name].fields[0].name
    ok = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED[name])
    return (f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
            f"CAST(count(DISTINCT {first}) AS BIGINT) AS distinct_first, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {ok})) AS BIGINT) "
            f"AS repeated_rows FROM {name} WHERE {ok}")


LOAD_SOURCES_SQL = "\nUNION ALL\n".join(_summary(n) for n in SCHEMAS)
