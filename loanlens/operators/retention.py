"""Borrower retention: payoffs paired with the borrower's next loan.

A payoff links to the next loan through the retention link table; both hops
are equi-joins on (servicing system, loan number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    RETENTION_EXCLUDED_STATES,
    RunParams,
)
from ..frames import conform, left_join_spread_nulls
from ..functions import segments as seg
from ..functions.dates import days_between, div_toward_zero, month_end
from ..functions.numeric import from_units, half_up_quotient


def next_loans(apps: DataFrame) -> DataFrame:
    """Funded, non-refinance loans a borrower can return with."""
    return apps.where((F.col("loan_funded") == 1) & (F.col("refinance_loan_flag") == 0)).select(
        F.col("lms").alias("_next_lms"),
        F.col("loan_num").alias("next_loan_num"),
        F.col("loan_funded_date").alias("_next_funded_date"),
        F.col("previous_customer").alias("_next_previous_customer"),
    )


def link_next_loans(payoffs: DataFrame, links: DataFrame, apps: DataFrame) -> DataFrame:
    """Payoff rows x their link rows x the matching funded, non-refinance next loans."""
    linked = payoffs.join(links, ["lms", "loan_num"], "inner")
    # Borrowers who never returned have NULL next-loan keys.
    return left_join_spread_nulls(
        linked, next_loans(apps), ["retention_lms", "retention_loan_num"], ["_next_lms", "next_loan_num"],
        ["lms", "loan_num"],
    )


def retention_pair_rows(apps: DataFrame, links: DataFrame, params: RunParams) -> DataFrame:
    """Every payoff in the retention window with its next loan, if any."""
    payoffs = apps.where(
        F.col("loan_paid_off_date").between(F.lit(params.payoffs_from), F.lit(params.payoffs_to))
        & ~F.col("state_code").isin(*RETENTION_EXCLUDED_STATES)
    )
    pairs = link_next_loans(payoffs, links, apps)
    return pairs.select(
        "lms", "loan_num", "loan_paid_off_date", "loan_funded",
        days_between("loan_funded_date", "loan_paid_off_date").alias("paid_off_days"),
        seg.cust_type_two_way("previous_customer").alias("cust_type"),
        "next_loan_num",
        days_between("loan_paid_off_date", "_next_funded_date").alias("retention_days"),
        seg.cust_type_next_loan("_next_previous_customer").alias("next_cust_type"),
    )


def retention_pairs(apps: DataFrame, links: DataFrame, params: RunParams) -> DataFrame:
    return conform(
        retention_pair_rows(apps, links, params),
        "lms string, loan_num bigint, loan_paid_off_date date, paid_off_days int, "
        "cust_type string, next_loan_num bigint, retention_days int, next_cust_type string",
    )


RETENTION_COLUMNS = (
    "paid_month date, cust_type string, retention_month int, total_paid_off bigint, "
    "total_retention bigint, max_month int"
)


def retention_reports(apps: DataFrame, links: DataFrame, runs: list[RunParams]) -> DataFrame:
    """The retention report of several runs that differ in their report date, with ``report_date``.

    Payoffs are counted once, by month; each run then takes the months of its
    own window from that small table.
    """
    if len({run.payoffs_from for run in runs}) > 1:
        raise ValueError("retention runs must count payoffs from the same day")
    widest = max(runs, key=lambda run: run.payoffs_to)
    counted = (
        retention_pair_rows(apps, links, widest)
        .groupBy(
            month_end("loan_paid_off_date").alias("_payoff_month"),
            month_end("CASE WHEN loan_funded = 1 THEN loan_paid_off_date END").alias("paid_month"),
            "cust_type",
            (div_toward_zero("retention_days", 30) + 1).alias("retention_month"),
        )
        .agg(F.count(F.lit(1)).alias("_payoffs"), F.count("next_loan_num").alias("_returned"))
    )
    dates = F.array(*[F.struct(F.lit(r.report_date).alias("report_date"), F.lit(r.payoffs_to).alias("_to")) for r in runs])
    months = (F.year("report_date") - F.year("paid_month")) * 12 + F.month("report_date") - F.month("paid_month") + 1
    out = (
        counted.select("*", F.inline(dates))
        .where("_payoff_month <= _to")
        .withColumn("max_month", months)
        .groupBy("report_date", "paid_month", "cust_type", "retention_month", "max_month")
        .agg(F.sum("_payoffs").alias("total_paid_off"), F.sum("_returned").alias("total_retention"))
    )
    order = ["report_date", "paid_month", "cust_type", "retention_month", "max_month"]
    return conform(out.orderBy(*[F.col(c).asc_nulls_last() for c in order]), "report_date date, " + RETENTION_COLUMNS)


def report_retention(apps: DataFrame, links: DataFrame, params: RunParams) -> DataFrame:
    """Payoffs and returns by payoff month, customer type and months to return."""
    return retention_reports(apps, links, [params]).drop("report_date")


def retention_curve(report: DataFrame) -> DataFrame:
    """Cumulative share of payoffs whose borrower returned within k months."""
    rows = report.where(F.col("paid_month").isNotNull())
    group = ["paid_month", "cust_type"]
    per_group = rows.groupBy(*group).agg(
        F.sum("total_paid_off").alias("payoffs"), F.max("max_month").alias("_horizon")
    )
    by_month = rows.where(F.col("retention_month") >= 1).groupBy(*group, "retention_month").agg(
        F.sum("total_retention").alias("_returned")
    )
    grid = per_group.where(F.col("_horizon") >= 1).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_horizon"))).alias("k")
    )
    joined = grid.join(by_month.withColumnRenamed("retention_month", "k"), [*group, "k"], "left")
    w = Window.partitionBy(*group).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    returned = F.sum(F.coalesce(F.col("_returned"), F.lit(0))).over(w)
    out = joined.select(*group, "k", "payoffs", returned.alias("returned"))
    share = from_units(half_up_quotient(F.col("returned") * F.lit(1_000_000), F.col("payoffs")), 6)
    return conform(
        out.withColumn("share", share),
        "paid_month date, cust_type string, k int, payoffs bigint, returned bigint, share decimal(18,6)",
    )


def retention_by_product(apps: DataFrame, links: DataFrame) -> DataFrame:
    """Returns within 90 days of payoff, by product and payoff quarter, all states."""
    payoffs = apps.where((F.col("loan_funded") == 1) & F.col("loan_paid_off_date").isNotNull())
    pairs = link_next_loans(payoffs, links, apps)
    gap = days_between("loan_paid_off_date", "_next_funded_date")
    out = pairs.groupBy(
        seg.product_of_state("state_code").alias("product"),
        F.trunc("loan_paid_off_date", "quarter").alias("payoff_quarter"),
    ).agg(
        F.count(F.lit(1)).alias("payoffs"),
        F.sum(F.when(gap.between(-29, 90), 1).otherwise(0)).alias("returned_90"),
    )
    return conform(out, "product string, payoff_quarter date, payoffs bigint, returned_90 bigint")


def refinance_chain_gaps(apps: DataFrame, links: DataFrame) -> DataFrame:
    """Refinanced loans with every linked next loan and the gap to its funding."""
    refis = apps.where(
        (F.col("loan_funded") == 1) & (F.col("refinance_payoff_flag") == 1) & F.col("loan_paid_off_date").isNotNull()
    ).select("lms", "loan_num", "loan_paid_off_date")
    linked = refis.join(links, ["lms", "loan_num"])
    nxt = apps.select(
        F.col("lms").alias("_n_lms"), F.col("loan_num").alias("next_loan_num"),
        F.col("loan_funded").alias("next_funded"), F.col("refinance_loan_flag").alias("next_is_refi"),
        F.col("loan_funded_date").alias("_n_funded"),
    )
    out = linked.join(
        nxt, (linked["retention_lms"] == nxt["_n_lms"]) & (linked["retention_loan_num"] == nxt["next_loan_num"])
    ).select(
        "lms", "loan_num", "loan_paid_off_date", "next_loan_num", "next_funded", "next_is_refi",
        days_between("loan_paid_off_date", "_n_funded").alias("gap_days"),
    )
    return conform(
        out,
        "lms string, loan_num bigint, loan_paid_off_date date, next_loan_num bigint, next_funded int, "
        "next_is_refi int, gap_days int",
    )


def _node(lms, num):
    """A loan as one comparable key; a NULL system stays distinct from every text."""
    return F.concat(F.coalesce(lms, F.lit("\u0000")), F.lit("|"), num.cast("string"))


def _between_cycles(edges: DataFrame) -> DataFrame:
    """Loans (``node``) on a cycle or between two: what is left when chains are worn away from both ends."""
    left = edges.checkpoint()
    while True:
        onward, reached = left.select(F.col("src").alias("dst")).distinct(), left.select(F.col("dst").alias("src")).distinct()
        kept = left.join(onward, "dst", "left_semi").join(reached, "src", "left_semi").select("src", "dst").checkpoint()
        if kept.count() == left.count():
            return kept.select(F.col("src").alias("node")).distinct()
        left = kept


def borrower_loan_chains(links: DataFrame) -> DataFrame:
    """Each chain start with the number of loans it reaches and its longest simple path.

    Walks advance one link per round as a join of the frontier with the link
    table.  A walk only remembers loans that it could meet again, those on
    cycles; all walks from one start that stand at the same loan with the same
    memory are one row.  Branches that meet again therefore do not multiply, and
    paths are told apart inside cycles only.  Rounds continue until no walk can
    advance, so no chain is truncated.  Each round is checkpointed: otherwise one
    task would hold the joins of several rounds in memory, and repeat them.
    """
    edges = (
        links.where(F.col("retention_loan_num").isNotNull())
        .select(_node(F.col("lms"), F.col("loan_num")).alias("src"),
                _node(F.col("retention_lms"), F.col("retention_loan_num")).alias("dst"))
        .distinct()
    )
    loans = links.select("lms", "loan_num", _node(F.col("lms"), F.col("loan_num")).alias("node")).distinct()
    starts = loans.join(edges.select(F.col("dst").alias("node")).distinct(), "node", "left_anti")
    again = _between_cycles(edges).select(F.col("node").alias("dst"), F.lit(True).alias("again"))
    steps = edges.join(again, "dst", "left").checkpoint()
    nothing = F.array().cast("array<string>")
    frontier = starts.select(F.col("node").alias("start"), F.col("node").alias("at"), nothing.alias("met"), F.lit(0).alias("depth"))
    visits = frontier.select("start", "at", "depth")
    while True:
        met = F.when(F.col("again"), F.array_sort(F.array_append("met", F.col("dst")))).otherwise(F.col("met"))
        step = frontier.join(steps, frontier["at"] == steps["src"]).where(~F.array_contains(F.col("met"), F.col("dst"))).select(
            "start", F.col("dst").alias("at"), met.alias("met"), (F.col("depth") + 1).alias("depth")
        ).distinct().checkpoint()
        if step.isEmpty():
            break
        visits = visits.unionByName(step.select("start", "at", "depth"))
        frontier = step
    per_start = visits.groupBy("start").agg(
        F.countDistinct("at").alias("chain_loans"), F.max("depth").alias("depth")
    )
    out = starts.join(per_start, starts["node"] == per_start["start"])
    return conform(out, "lms string, loan_num bigint, chain_loans bigint, depth int")
