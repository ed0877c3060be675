"""How far newly funded loans have moved from those that the default model learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..frames import conform
from ..functions.dates import month_end

TEXTS = ("state_code", "previous_customer", "customer_type", "lms")
NUMBERS = ("loan_actual_amount", "loan_term_in_days", "loan_number_of_payments", "payment_amount", "effective_apr")
# Number values fall into this many groups with equal shares of the base.
GROUPS = 10


def _values(apps: DataFrame, base_before: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """One row per loan and attribute; ``month`` is NULL for the loans of the base."""
    day = F.col("loan_funded_date")
    in_base = day < F.lit(base_before)
    loans = apps.where((F.col("loan_funded") == 1) & (in_base | day.between(F.lit(first), F.lit(last)))).select(
        "application_number", F.when(~in_base, month_end("loan_funded_date")).alias("month"), *TEXTS, *NUMBERS
    ).distinct()
    attributes = [f"named_struct('attribute', '{c}', 'text', {c}, 'number', CAST(NULL AS DECIMAL(22,4)))" for c in TEXTS]
    attributes += [f"named_struct('attribute', '{c}', 'text', CAST(NULL AS STRING), 'number', CAST({c} AS DECIMAL(22,4)))"
                   for c in NUMBERS]
    return loans.selectExpr("month", f"inline(array({', '.join(attributes)}))")


def _cuts(counts: DataFrame) -> DataFrame:
    """Per attribute the exact values that split the base's known numbers into equal groups.

    Works on one row per distinct value, so its size follows the range of the
    values, not the number of loans.
    """
    known = counts.where(F.col("month").isNull() & F.col("number").isNotNull())
    upto = F.sum("n").over(Window.partitionBy("attribute").orderBy("number"))
    everything = F.sum("n").over(Window.partitionBy("attribute"))
    ranked = known.select("attribute", "number", (upto * GROUPS).alias("_upto"), everything.alias("_all"))
    cuts = [F.min(F.when(F.col("_upto") >= F.col("_all") * k, F.col("number"))) for k in range(1, GROUPS)]
    return ranked.groupBy("attribute").agg(F.array(*cuts).alias("_cuts"))


def application_drift(apps: DataFrame, base_before: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """Population stability index of each attribute, per month of funding from ``first`` to ``last``.

    Loans funded before ``base_before`` are the base.  A text is a group of its
    own, a number belongs to one of ten groups with equal shares of the base, and
    NULL is a group.  Half a loan is added to every group, so that one that is new
    or gone counts without making the index infinite.  A month without loans has
    no row; repeated application rows count once.
    """
    counts = _values(apps, base_before, first, last).groupBy("month", "attribute", "text", "number").agg(
        F.count(F.lit(1)).alias("n")
    )
    below = F.expr("CASE WHEN number IS NOT NULL THEN coalesce(size(filter(_cuts, cut -> cut < number)), 0) END")
    grouped = counts.join(F.broadcast(_cuts(counts)), "attribute", "left").groupBy(
        "month", "attribute", "text", below.alias("band")
    ).agg(F.sum("n").alias("n"))
    months = F.expr(f"transform(sequence(DATE '{first.replace(day=1)}', DATE '{last}', INTERVAL 1 MONTH), m -> last_day(m))")
    # Each month meets every group of the base, also those it has no loans in.
    sides = grouped.select(
        "attribute", "text", "band",
        F.explode(F.when(F.col("month").isNull(), months).otherwise(F.array("month"))).alias("month"),
        F.when(F.col("month").isNull(), F.col("n")).otherwise(0).alias("_base"),
        F.when(F.col("month").isNotNull(), F.col("n")).otherwise(0).alias("_new"),
    )
    pairs = sides.groupBy("month", "attribute", "text", "band").agg(F.sum("_base").alias("_base"), F.sum("_new").alias("_new"))
    whole = Window.partitionBy("month", "attribute")
    groups = F.count(F.lit(1)).over(whole)
    shares = pairs.select(
        "month", "attribute", F.sum("_new").over(whole).alias("loans"),
        ((F.col("_new") + 0.5) / (F.sum("_new").over(whole) + groups / 2)).alias("_share"),
        ((F.col("_base") + 0.5) / (F.sum("_base").over(whole) + groups / 2)).alias("_usual"),
    ).where("loans > 0")
    moved = (F.col("_share") - F.col("_usual")) * F.ln(F.col("_share") / F.col("_usual"))
    out = shares.groupBy("month", "attribute", "loans").agg(F.sum(moved).alias("drift"))
    return conform(out, "month date, attribute string, loans bigint, drift double")
