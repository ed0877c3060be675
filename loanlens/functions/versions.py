"""Bitemporal version reads.

Versioned rows carry half-open ``[from, to)`` effective and asserted ranges;
a NULL bound is open.  A version is current at an instant when both ranges
contain it: a range starting at the instant counts, one ending there does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_contains_sql(start: str, end: str, instant: str) -> str:
    """``start <= instant < end`` with NULL bounds open."""
    return f"(({start} IS NULL OR {start} <= {instant}) AND ({end} IS NULL OR {instant} < {end}))"


def current_at_sql(instant: dt.datetime, prefix: str = "") -> str:
    t = f"TIMESTAMP_NTZ '{instant.isoformat(sep=' ')}'"
    return (
        f"({range_contains_sql(prefix + 'effective_from', prefix + 'effective_to', t)}"
        f" AND {range_contains_sql(prefix + 'asserted_from', prefix + 'asserted_to', t)})"
    )


def current_at(instant: dt.datetime, prefix: str = "") -> Column:
    """Predicate: the effective and asserted ranges both contain ``instant``."""
    return F.expr(current_at_sql(instant, prefix))
