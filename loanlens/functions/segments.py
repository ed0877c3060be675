"""Segment classifications of applications.

All comparisons are exact: case, spaces and accents matter, and a NULL input
falls through to the documented default.  Each rule is Spark SQL text
(``*_sql``) over SQL expressions, with a Column form through ``F.expr``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Previous-customer codes of returning borrowers.
RETURNING_CODES = ("1", "2")
# Product of a state: CA loans are Plus, KS and TN lines of credit, the rest Core.
PLUS_STATES = ("CA",)
LOC_STATES = ("KS", "TN")
# Channel labels carry this many leading characters before the channel name.
CHANNEL_PREFIX_LENGTH = 6


def _in(values: Sequence[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def cust_type_two_way_sql(pc: str) -> str:
    """'Previous' for codes '1' and '2', else 'New' (NULL too)."""
    return f"CASE WHEN {pc} IN {_in(RETURNING_CODES)} THEN 'Previous' ELSE 'New' END"


def cust_type_three_way_sql(pc: str) -> str:
    """'2' is 'Returning', '1' is 'VIP', anything else 'New'."""
    return f"CASE WHEN {pc} = '2' THEN 'Returning' WHEN {pc} = '1' THEN 'VIP' ELSE 'New' END"


def cust_type_next_loan_sql(pc: str) -> str:
    """Two-way customer type that keeps NULL as NULL."""
    return f"CASE WHEN {pc} IS NULL THEN CAST(NULL AS STRING) ELSE {cust_type_two_way_sql(pc)} END"


def product_of_state_sql(state: str) -> str:
    """'Plus' for CA, 'LOC' for KS and TN, NULL for NULL, else 'Core'."""
    return (
        f"CASE WHEN {state} IN {_in(PLUS_STATES)} THEN 'Plus' WHEN {state} IN {_in(LOC_STATES)} THEN 'LOC' "
        f"WHEN {state} IS NOT NULL THEN 'Core' END"
    )


def state_group_sql(state: str, named_states: Sequence[str]) -> str:
    """Named states keep their code, other states become 'Non-CSO'."""
    return f"CASE WHEN {state} IN {_in(named_states)} THEN {state} WHEN {state} IS NOT NULL THEN 'Non-CSO' END"


def loan_type_sql(flag: str) -> str:
    return f"CASE WHEN {flag} = 1 THEN 'refi' ELSE 'base loan' END"


def strip_channel_prefix_sql(label: str) -> str:
    """The label less its first six characters.

    Shorter labels lose that many characters counted from the right instead:
    with L characters the last max(2L - 6, 0) remain, so 'Walk' gives 'lk'.
    """
    n, p = f"char_length({label})", CHANNEL_PREFIX_LENGTH
    return f"right({label}, CASE WHEN {n} >= {p} THEN {n} - {p} ELSE greatest({n} * 2 - {p}, 0) END)"


def channel_source_sql(customer_type: str, missing_is_other: bool = True) -> str:
    """Acquisition channel from the customer-type label.

    'Previous' becomes 'Other'; a missing label becomes 'Other', or stays
    NULL when ``missing_is_other`` is false.
    """
    missing = "'Other'" if missing_is_other else "CAST(NULL AS STRING)"
    return (
        f"CASE WHEN {customer_type} = 'Previous' THEN 'Other' WHEN {customer_type} IS NULL THEN {missing} "
        f"ELSE {strip_channel_prefix_sql(customer_type)} END"
    )


def cust_type_two_way(pc: str) -> Column:
    return F.expr(cust_type_two_way_sql(pc))


def cust_type_three_way(pc: str) -> Column:
    return F.expr(cust_type_three_way_sql(pc))


def cust_type_next_loan(pc: str) -> Column:
    return F.expr(cust_type_next_loan_sql(pc))


def product_of_state(state: str) -> Column:
    return F.expr(product_of_state_sql(state))


def state_group(state: str, named_states: Sequence[str]) -> Column:
    return F.expr(state_group_sql(state, named_states))


def loan_type(flag: str) -> Column:
    return F.expr(loan_type_sql(flag))


def channel_source(customer_type: str, missing_is_other: bool = True) -> Column:
    return F.expr(channel_source_sql(customer_type, missing_is_other))
