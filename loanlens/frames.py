"""Small DataFrame helpers shared by every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """Split 'a int, b decimal(38,2)' into [('a', 'int'), ('b', 'decimal(38,2)')]."""
    out, depth, token = [], 0, ""
    for ch in ddl:
        if ch == "," and depth == 0:
            out.append(token)
            token = ""
            continue
        depth += ch in "(<"
        depth -= ch in ")>"
        token += ch
    out.append(token)
    pairs = []
    for item in out:
        name, _, dtype = item.strip().partition(" ")
        pairs.append((name, dtype.strip()))
    return pairs


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project ``df`` to exactly the columns and types of ``ddl``, in order."""
    return df.selectExpr(*[f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in parse_columns(ddl)])


# Partitions over which left rows with a NULL join key are spread.
NULL_KEY_SPREAD = 1024


def left_join_spread_nulls(
    left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], spread_by: list[str]
) -> DataFrame:
    """Left equi-join that spreads left rows with a NULL key over many partitions.

    Such rows never match, but a shuffle join would hash every one of them to
    the same partition.  Each gets a spread value from a hash of the
    ``spread_by`` columns (deterministic, so recomputed tasks route rows the
    same way; a few columns, so column pruning still reaches the scans);
    matching rows carry spread 0 on both sides.
    """
    any_null = None
    for k in left_keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    spread = F.when(
        any_null, F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(NULL_KEY_SPREAD)) + 1
    ).otherwise(F.lit(0))
    lhs = left.withColumn("_null_spread", spread.cast("int"))
    rhs = right.withColumn("_null_spread_r", F.lit(0))
    cond = lhs["_null_spread"] == rhs["_null_spread_r"]
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (lhs[lk] == rhs[rk])
    return lhs.join(rhs, cond, "left").drop("_null_spread", "_null_spread_r")
