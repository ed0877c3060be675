"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_int(value: str, divisor: int) -> Column:
    """An integer value / divisor rounded half away from zero (195 / 30 is 7)."""
    return F.expr(f"CAST({half_up_quotient_sql(f'CAST({value} AS BIGINT)', str(divisor))} AS INT)")


def cents_sql(money: str) -> str:
    return f"CAST(({money}) * 100 AS BIGINT)"


def units_sql(value: str, scale: int) -> str:
    return f"CAST(({value}) * {10**scale} AS BIGINT)"


def _unit_literal(scale: int) -> str:
    """10**-scale as an exact decimal literal, e.g. 0.01BD."""
    return "1BD" if scale == 0 else f"0.{'0' * (scale - 1)}1BD"


def from_units_sql(total: str, scale: int) -> str:
    """A count of 10**-scale units as decimal(38, scale); multiplying by the unit is exact."""
    return f"CAST(CAST({total} AS DECIMAL(38,0)) * {_unit_literal(scale)} AS DECIMAL(38,{scale}))"


def half_up_quotient_sql(numerator: str, denominator: str) -> str:
    """Integer numerator / denominator rounded half away from zero (exact ``div``)."""
    n, d = numerator, denominator
    return (f"((CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({n}) + abs({d})) DIV (2 * abs({d}))))")


def cents(money: Column) -> Column:
    """A scale-2 decimal as an exact count of hundredths (bigint)."""
    return (money * F.lit(100)).cast("bigint")


def units(value: Column, scale: int) -> Column:
    """A decimal with at most ``scale`` places as an exact count of 10**-scale units."""
    return (value * F.lit(10**scale)).cast("bigint")


def from_units(total: Column, scale: int) -> Column:
    """Inverse of ``units`` for a summed count: decimal(38, scale), NULL kept.

    Sums of units are bigint; ANSI mode fails the job on overflow instead of
    wrapping, so a sum is either exact or an error.
    """
    return (total.cast("decimal(38,0)") * F.expr(_unit_literal(scale))).cast(f"decimal(38,{scale})")


def half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero, on bigints.

    For non-negative x and positive y, floor(x / y) is (x - x % y) / y; the
    division then has an exact integer result well inside double precision.
    """
    n_abs, d_abs = F.abs(numerator), F.abs(denominator)
    twice = n_abs * 2 + d_abs
    y = d_abs * 2
    q = ((twice - twice % y) / y).cast("bigint")
    return F.when((numerator < 0) != (denominator < 0), -q).otherwise(q)
