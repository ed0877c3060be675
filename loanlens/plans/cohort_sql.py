"""Expected-result SQL (DuckDB dialect) for the cohort reports.

Each report is written the long way: one UNION ALL branch per event type
with explicit zero padding, one GROUP BY, and the funnel as a gated left join.
"""

from ..operators.draws_sql import LATER_DRAWS_CTE
from ..operators.events_sql import (
    ROUNDED_TERM_MONTHS_SQL,
    calendar_months_sql,
    elapsed_months_sql,
    mail_letters_cte,
)
from ..operators.leads_sql import LEAD_FUNNEL_CTE
from ..operators.loan_base_sql import LOC_LOAN_BASE_CTE, PLUS_LOAN_BASE_CTE, core_loan_base_cte
from ..operators.platform_sql import SNAPSHOT_LOAN_BASE_CTE
from ..operators.receivables_sql import receivable_pairs_cte

_KEYS = ("app_month", "funding_month", "draw_month", "cust_type", "product", "loan_type", "state_adj",
         "source", "trans_month")
_MEASURES = ("letters", "apps", "loans", "amount", "line", "draws", "apr_amount", "term_months", "pmt",
             "npv", "fpd_amount", "paid_off", "charge_off", "refi", "cur", "d30", "d60", "principal")
_COHORT = {
    "app_month": "last_day(application_date)",
    "funding_month": "last_day(funding_date)",
    "cust_type": "cust_type",
    "product": "product",
    "loan_type": "loan_type",
    "state_adj": "state_adj",
    "source": "source",
}


def _branch(keys: dict, measures: dict, source: str) -> str:
    cols = [f"{keys.get(k, 'NULL')} AS {k}" for k in _KEYS]
    cols += [f"{measures.get(m, '0')} AS {m}" for m in _MEASURES]
    return "SELECT " + ", ".join(cols) + f"\n  FROM {source}"


def _loan_branches(term_months: str, with_refi: bool) -> list[str]:
    orig = _branch(
        {**_COHORT, "trans_month": "CASE WHEN funding_date IS NOT NULL THEN 1 END"},
        {"apps": "applied", "loans": "loan_funded", "amount": "loan_amount", "line": "line_amount",
         "apr_amount": "loan_apr * loan_amount", "term_months": term_months, "pmt": "monthly_pmt",
         "npv": "loan_npv", "fpd_amount": "fpd * loan_amount"},
        "lb",
    )
    payoff = _branch(
        {**_COHORT, "trans_month": elapsed_months_sql("funding_date", "paid_off_date") + " + 1"},
        {"paid_off": "1"}, "lb WHERE paid_off_date IS NOT NULL AND charge_off_date IS NULL",
    )
    charge = _branch(
        {**_COHORT, "trans_month": elapsed_months_sql("funding_date", "charge_off_date") + " + 1 - 2"},
        {"charge_off": "1"}, "lb WHERE charge_off_date IS NOT NULL",
    )
    out = [orig, payoff, charge]
    if with_refi:
        out.append(_branch(
            {**_COHORT, "trans_month": calendar_months_sql("funding_date", "refi_date")},
            {"refi": "1"}, "lb WHERE refi_date IS NOT NULL",
        ))
    return out


_MAIL_BRANCH = _branch(
    {"app_month": "app_month", "cust_type": "'New'", "product": "product", "loan_type": "'Base Loan'",
     "state_adj": "state_adj", "source": "'DM'"},
    {"letters": "total_letters"}, "ml",
)


def _receivable_branch(four_buckets: bool) -> str:
    m = {"cur": "CASE WHEN bucket = 0 THEN principal_balance ELSE 0 END",
         "d30": "CASE WHEN bucket = 30 THEN principal_balance ELSE 0 END"}
    if four_buckets:
        m["d60"] = "CASE WHEN bucket = 60 THEN principal_balance ELSE 0 END"
        m["principal"] = "CASE WHEN bucket <= 60 THEN principal_balance ELSE 0 END"
    return _branch({**_COHORT, "trans_month": elapsed_months_sql("funding_date", "date") + " + 1"}, m, "ar")


_DRAW_BRANCH = _branch(
    {"app_month": "last_day(l.application_date)", "funding_month": "last_day(l.funding_date)",
     "draw_month": "last_day(d.draw_effective_date)", "cust_type": "l.cust_type", "product": "'LOC'",
     "loan_type": "'draw'", "state_adj": "l.state_adj", "source": "l.source",
     "trans_month": elapsed_months_sql("last_day(l.funding_date)", "last_day(d.draw_effective_date)") + " + 1"},
    {"draws": "d.draw_amount"}, "dr d LEFT JOIN lb l ON d.loan_pro_loan_id = l.loan_num",
)


def _rollup(keys, measures, where: str) -> str:
    sums = ", ".join(f"CAST(sum({src}) AS {t}) AS {name}" for name, src, t in measures)
    keys_sql = ", ".join(f"CAST({k} AS {'DATE' if k.endswith('month') and k != 'trans_month' else 'INTEGER' if k == 'trans_month' else 'VARCHAR'}) AS {k}" for k in keys)
    return f"SELECT {keys_sql}, {sums} FROM ev {where} GROUP BY ALL"


CORE_MEASURES = (
    ("total_letters", "letters", "BIGINT"), ("total_apps", "apps", "BIGINT"),
    ("total_loans", "loans", "BIGINT"), ("total_amount_funded", "amount", "DECIMAL(38,2)"),
    ("total_apr", "apr_amount", "DECIMAL(38,6)"), ("total_loan_term", "term_months", "BIGINT"),
    ("total_pmt", "pmt", "DECIMAL(38,6)"), ("total_npv", "npv", "DECIMAL(38,2)"),
    ("total_fpd_count", "fpd_amount", "DECIMAL(38,2)"), ("total_paid_off", "paid_off", "BIGINT"),
    ("total_charge_off", "charge_off", "BIGINT"), ("total_refi", "refi", "BIGINT"),
    ("total_current_principal", "cur", "DECIMAL(38,2)"), ("total_30dpd_principal", "d30", "DECIMAL(38,2)"),
    ("total_60dpd_principal", "d60", "DECIMAL(38,2)"), ("total_principal", "principal", "DECIMAL(38,2)"),
)
LOC_MEASURES = (
    ("total_letters", "letters", "BIGINT"), ("total_apps", "apps", "BIGINT"),
    ("total_loans", "loans", "BIGINT"), ("total_initial_draws_funded", "amount", "DECIMAL(38,2)"),
    ("subsequent_draws", "draws", "DECIMAL(38,2)"), ("total_line_approved", "line", "DECIMAL(38,2)"),
    ("total_apr", "apr_amount", "DECIMAL(38,6)"), ("total_loan_term", "term_months", "BIGINT"),
    ("total_pmt", "pmt", "DECIMAL(38,2)"), ("total_npv", "npv", "DECIMAL(38,2)"),
    ("total_fpd_count", "fpd_amount", "DECIMAL(38,2)"), ("total_paid_off", "paid_off", "BIGINT"),
    ("total_charge_off", "charge_off", "BIGINT"), ("total_refi", "refi", "BIGINT"),
    ("total_current_principal", "cur", "DECIMAL(38,2)"), ("total_30dpd_principal", "d30", "DECIMAL(38,2)"),
    ("total_60dpd_principal", "d60", "DECIMAL(38,2)"), ("total_principal", "principal", "DECIMAL(38,2)"),
)
PLUS_MEASURES = tuple(m for m in CORE_MEASURES
                      if m[0] not in ("total_refi", "total_60dpd_principal", "total_principal"))
SNAPSHOT_MEASURES = tuple(m for m in CORE_MEASURES if m[0] in (
    "total_letters", "total_apps", "total_loans", "total_amount_funded", "total_apr", "total_loan_term",
    "total_fpd_count", "total_paid_off", "total_charge_off"))

CORE_KEYS = ("app_month", "funding_month", "cust_type", "product", "loan_type", "state_adj", "source",
             "trans_month")
LOC_KEYS = ("app_month", "funding_month", "draw_month", "cust_type", "product", "loan_type", "state_adj",
            "source", "trans_month")
PLUS_KEYS = ("app_month", "funding_month", "cust_type", "product", "state_adj", "source", "trans_month")

_FUNNEL_JOIN = """LEFT JOIN lf ON ct.app_month = lf.lead_created_month AND ct.cust_type = 'New'
  AND ct.loan_type = 'base loan' AND ct.source = 'Lead' AND ct.trans_month = 1
  AND ct.state_adj = 'Non-CSO' AND ct.funding_month = ct.app_month"""


def core_events_cte(report_date: str = "2020-02-29", any_product: bool = False) -> str:
    branches = _loan_branches(ROUNDED_TERM_MONTHS_SQL, True) + [_MAIL_BRANCH, _receivable_branch(True)]
    return (f"{core_loan_base_cte(report_date, any_product)}, "
            f"{mail_letters_cte(report_date, 9, chr(39) + 'OH' + chr(39) + ', ' + chr(39) + 'TX' + chr(39) + ', ' + chr(39) + 'VA' + chr(39))}, "
            f"{receivable_pairs_cte(report_date)}, ev AS (\n  " + "\n  UNION ALL\n  ".join(branches) + "\n)")


def core_cohort_cte(report_date: str = "2020-02-29") -> str:
    """CTEs ending in ``ct``: the Core cohort rows before the funnel."""
    return f"{core_events_cte(report_date)}, ct AS ({_rollup(CORE_KEYS, CORE_MEASURES, "WHERE product = 'Core'")})"


REPORT_CORE_SQL = f"""
WITH {core_cohort_cte()}, {LEAD_FUNNEL_CTE}
SELECT ct.*, lf.lead_created_month, lf.valid_looks, lf.purchased, lf.funded_count, lf.loans_due
FROM ct {_FUNNEL_JOIN}
"""

COHORT_ROLLUP_ALL_PRODUCTS_SQL = f"""
WITH {core_events_cte(any_product=True)}
{_rollup(CORE_KEYS, CORE_MEASURES, '')}
"""

_LOC_BRANCHES = _loan_branches(ROUNDED_TERM_MONTHS_SQL, True) + [_MAIL_BRANCH, _receivable_branch(True),
                                                                 _DRAW_BRANCH]
REPORT_LINE_OF_CREDIT_SQL = f"""
WITH {LOC_LOAN_BASE_CTE}, {mail_letters_cte('2020-02-29', 9, "'OH', 'TX', 'VA'")},
{receivable_pairs_cte()}, {LATER_DRAWS_CTE}, ev AS (
  {"  UNION ALL  ".join(_LOC_BRANCHES)}
), ct AS ({_rollup(LOC_KEYS, LOC_MEASURES, "WHERE product = 'LOC'")}), {LEAD_FUNNEL_CTE}
SELECT ct.*, lf.lead_created_month, lf.valid_looks, lf.purchased, lf.funded_count, lf.loans_due
FROM ct {_FUNNEL_JOIN}
"""

_PLUS_BRANCHES = _loan_branches("loan_term // 30", False) + [_MAIL_BRANCH, _receivable_branch(False)]
REPORT_PLUS_SQL = f"""
WITH {PLUS_LOAN_BASE_CTE}, {mail_letters_cte('2020-02-29', 0, "'OH', 'TX'")},
{receivable_pairs_cte()}, ev AS (
  {"  UNION ALL  ".join(_PLUS_BRANCHES)}
), ct AS ({_rollup(PLUS_KEYS, PLUS_MEASURES, "WHERE product = 'Plus'")})
SELECT * FROM ct ORDER BY {", ".join(k + " NULLS LAST" for k in PLUS_KEYS)}
"""

_SNAPSHOT_COHORT = {k: v for k, v in _COHORT.items() if k != "loan_type"}
_SNAPSHOT_BRANCHES = [
    _branch({**_SNAPSHOT_COHORT, "trans_month": "CASE WHEN funding_date IS NOT NULL THEN 1 END"},
            {"apps": "applied", "loans": "loan_funded", "amount": "loan_amount",
             "apr_amount": "loan_apr * loan_amount", "fpd_amount": "fpd * loan_amount",
             "term_months": "loan_term // 30"}, "slb"),
    _branch({**_SNAPSHOT_COHORT, "trans_month": elapsed_months_sql("funding_date", "paid_off_date") + " + 1"},
            {"paid_off": "1"}, "slb WHERE paid_off = 1 AND charge_off IS NULL"),
    _branch(_SNAPSHOT_COHORT, {"charge_off": "1"}, "slb WHERE charge_off = 1"),
    _branch({"app_month": "app_month", "cust_type": "'New'", "product": "product",
             "state_adj": "state_adj", "source": "'DM'"}, {"letters": "total_letters"}, "ml"),
]
REPORT_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT_LOAN_BASE_CTE},
{mail_letters_cte('2020-01-31', 0, "'OH', 'TX'", pin_2019=False, constant_product='Core')}, ev AS (
  {"  UNION ALL  ".join(_SNAPSHOT_BRANCHES)}
), ct AS ({_rollup(PLUS_KEYS, SNAPSHOT_MEASURES, '')})
SELECT * FROM ct ORDER BY {", ".join(k + " NULLS LAST" for k in PLUS_KEYS)}
"""
