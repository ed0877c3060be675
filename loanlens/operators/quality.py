"""Data-quality audits of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..frames import conform

FLAG_COLUMNS = (
    "applied", "loan_funded", "first_payment_due", "first_payment_default", "refinance_loan_flag",
    "refinance_payoff_flag",
)


def application_rule_checks() -> dict[str, F.Column]:
    """Lifecycle rules the reports assume; a NULL operand never breaks a rule."""
    funded = F.col("loan_funded") == 1
    bad_flag = None
    for c in FLAG_COLUMNS:
        t = F.col(c).isNotNull() & ~F.col(c).isin(0, 1)
        bad_flag = t if bad_flag is None else bad_flag | t
    return {
        "flag_range": bad_flag,
        "funded_no_date": funded & F.col("loan_funded_date").isNull(),
        "payoff_before_funding": F.col("loan_paid_off_date") < F.col("loan_funded_date"),
        "chargeoff_before_funding": F.col("loan_charge_off_date") < F.col("loan_funded_date"),
        "paid_and_charged": F.col("loan_paid_off_date").isNotNull() & F.col("loan_charge_off_date").isNotNull(),
        "zero_term_funded": funded & (F.col("loan_term_in_days") == 0),
    }


def validate_applications(apps: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the sorted names of the rules broken.

    Whole-row repeats are found by grouping on every column (partial
    aggregation absorbs hot repeats); each copy is then listed again.
    """
    cols = apps.columns
    grouped = apps.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    checks = application_rule_checks()
    checks["repeated_row"] = F.col("_copies") > 1
    flags = [F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]
    reasons = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    failing = grouped.select("application_number", "_copies", reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )
    out = failing.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return conform(out, "application_number bigint, reasons array<string>")


def duplicate_flag_audit(apps: DataFrame, flags: DataFrame) -> DataFrame:
    """How the duplicate rule treats each distinct application number, by flag state."""
    f = flags.groupBy("application_number").agg(
        F.count(F.lit(1)).alias("flag_rows"),
        F.sum(F.when(F.col("duplicate_application_flg"), 1).otherwise(0)).alias("_t"),
        F.sum(F.when(~F.col("duplicate_application_flg"), 1).otherwise(0)).alias("_f"),
        F.sum(F.when(F.col("duplicate_application_flg").isNull(), 1).otherwise(0)).alias("_n"),
    )
    numbers = apps.select("application_number").distinct()
    joined = numbers.join(f, "application_number", "left")
    n = F.coalesce(F.col("flag_rows"), F.lit(0))
    state = (
        F.when(n == 0, "none").when(F.col("_t") == n, "true").when(F.col("_f") == n, "false")
        .when(F.col("_n") == n, "null").otherwise("mixed")
    )
    copies = F.when(n == 0, F.lit(1)).otherwise(F.col("_f"))
    out = joined.groupBy(state.alias("state"), n.alias("flag_rows"), copies.alias("copies")).agg(
        F.count(F.lit(1)).alias("applications")
    )
    return conform(out, "state string, flag_rows bigint, copies bigint, applications bigint")


def normalized_text(col: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


AUDITED_COLUMNS = (
    ("applications", "state_code"),
    ("applications", "customer_type"),
    ("mailings", "campaign"),
    ("loan_snapshots", "loan_status_text"),
    ("draws", "product"),
    ("leads", "reject_reason"),
)


def text_value_audit(tables) -> DataFrame:
    """Category values that differ from another value only by case or outer white space."""
    counts = None
    for table, column in AUDITED_COLUMNS:
        df = getattr(tables, table)
        part = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("column_name", F.lit(f"{table}.{column}"))
        )
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.withColumn("_norm", normalized_text(F.col("value")))
    group = Window.partitionBy("column_name", "_norm")
    ranked = Window.partitionBy("column_name", "_norm").orderBy(F.col("rows").desc(), F.col("value").asc())
    out = (
        counts.withColumn("_variants", F.count(F.lit(1)).over(group))
        .withColumn("canonical", F.first("value").over(ranked.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_variants") > 1)
    )
    return conform(out, "column_name string, value string, canonical string, rows bigint")


# Width of the time bins of the overlap join, in days.
OVERLAP_BIN_DAYS = 90


def _bin(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(86_400_000_000 * OVERLAP_BIN_DAYS)).cast("bigint")


RANGE = ("effective_from", "effective_to", "asserted_from", "asserted_to")


def _repeated_ids(df: DataFrame, table_name: str, id_col: str) -> DataFrame:
    """Ranges of the ids with several distinct rows: how many rows have each range, and how many the id has.

    Rows are dealt out by id once; all that follows needs no other shuffle.
    """
    per_id = Window.partitionBy("id")
    return (
        df.repartition(id_col).distinct()
        .groupBy(F.col(id_col).alias("id"), *RANGE).agg(F.count(F.lit(1)).alias("rows"))
        .select("*", F.sum("rows").over(per_id).alias("versions"), F.max("effective_from").over(per_id).alias("_last_from"))
        .where(F.col("versions") > 1)
        .withColumn("table_name", F.lit(table_name))
    )


def bitemporal_overlaps(tables) -> DataFrame:
    """Versions of one id whose effective and asserted ranges both intersect.

    Only ids with several distinct rows are compared, and rows of one range
    count as one with their number.  A binned range join: every range is probed
    once, in the time bin where its effective range starts, against the ranges
    of the same id that cover that bin and come first in order, so each
    unordered pair is examined at most once and only when the two can meet.  No
    range covers bins after the latest start of its id.
    """
    ranges = (
        _repeated_ids(tables.draws, "draws", "draw_id")
        .unionByName(_repeated_ids(tables.leads, "leads", "lead_id"))
        .unionByName(_repeated_ids(tables.lead_applications, "lead_applications", "lead_id"))
    )
    first, last = _bin(F.col("effective_from")), _bin(F.col("_last_from"))
    end = _bin(F.col("effective_to") - F.expr("INTERVAL 1 MICROSECOND"))
    # least and greatest pass over NULL, the end of an open range.
    covering = ranges.withColumn("bin", F.explode(F.sequence(first, F.greatest(first, F.least(end, last)))))
    c = covering.select("table_name", "id", "bin", F.struct(*RANGE).alias("c"), F.col("rows").alias("c_rows"))
    p = ranges.select("table_name", "id", first.alias("bin"), F.struct(*RANGE).alias("p"), "rows", "versions")
    meet = " AND ".join(
        f"({a}.{kind}_to IS NULL OR {b}.{kind}_from < {a}.{kind}_to)"
        for kind in ("effective", "asserted") for a, b in (("c", "p"), ("p", "c"))
    )
    pairs = F.when(F.col("c") == F.col("p"), F.expr("rows * (rows - 1) DIV 2")).otherwise(F.col("c_rows") * F.col("rows"))
    out = (
        p.join(c, ["table_name", "id", "bin"]).where(F.col("c") <= F.col("p")).where(meet)
        .groupBy("table_name", "id", "versions").agg(F.sum(pairs).alias("overlapping_pairs"))
        .where(F.col("overlapping_pairs") > 0)
    )
    return conform(out, "table_name string, id bigint, versions bigint, overlapping_pairs bigint")
