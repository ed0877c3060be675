"""How much principal of today's loans will still be owed at later month ends.

Loans are added up by product, term and funding month, and those sums are
followed from month end to month end.  What older funding months kept from one
age to the next is what younger ones are expected to keep.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..frames import conform
from ..functions import segments as seg
from ..functions.dates import calendar_months, month_end
from ..functions.numeric import cents, from_units
from .models import TERM_BAND_DAYS
from .portfolio import serviced_loans
from .receivables import PLACEHOLDER_LOAN

# Archive rows written later than this many days after an origin were not known on it.
KNOWN_WITHIN_DAYS = 2
# Balances of like age from the whole product count beside those of one term, as much as so much principal (cents).
PRODUCT_WEIGHT = 1_000_000
COHORT = ["view", "product", "term_band", "funded"]


def _last_balances(loans: DataFrame, snapshots: DataFrame, views: dict[str, tuple[dt.date, Column]]) -> DataFrame:
    """Last known balance of every loan in every month of its archive, once per view, in one pass over the archive.

    A view is a last day and a condition that tells which archive rows it knows.
    """
    version = F.struct("archived_at", "principal_balance")
    newest = [F.max(F.when((F.col("date") <= F.lit(day)) & known, version)).alias(view) for view, (day, known) in views.items()]
    last_day = max(day for day, _ in views.values())
    days = (
        snapshots.where((F.col("loan_id") != PLACEHOLDER_LOAN) & (F.col("date") <= F.lit(last_day)))
        .repartition("loan_id").groupBy("loan_id", "date").agg(*newest)
    )
    lost = F.col("loan_charge_off_date")
    owed = loans.join(
        days, (F.col("loan_num") == F.col("loan_id")) & (F.col("date") >= F.col("loan_funded_date"))
        & (lost.isNull() | (F.col("date") < lost)),
    )

    def last(view: str) -> Column:
        balance = F.col(f"{view}.principal_balance")
        return F.max(F.when(balance.isNotNull(), F.struct("date", cents(balance).alias("balance")))).alias(view)

    monthly = owed.groupBy("loan_num", *COHORT[1:], month_end("date").alias("month")).agg(*map(last, views))
    each = F.inline(F.array(*(F.struct(F.lit(v).alias("view"), F.col(f"{v}.balance").alias("balance")) for v in views)))
    return monthly.select("loan_num", *COHORT[1:], "month", F.lit(1).alias("step"), each).where("balance IS NOT NULL")


def cohort_balances(loans: DataFrame, snapshots: DataFrame, views: dict[str, tuple[dt.date, Column]]) -> DataFrame:
    """Balance in cents of each cohort at every month end from funding to the last day of each view.

    A loan owes its amount until the archive knows a balance, and nothing once
    it is charged off.  There is one row per product, term, funding month and
    later month: a size that the calendar bounds.
    """
    alive = "loan_charge_off_date IS NULL OR loan_charge_off_date > loan_funded_date"
    each = F.explode(F.array(*(F.struct(F.lit(v).alias("view"), F.lit(day).alias("last")) for v, (day, _) in views.items())))
    viewed = loans.withColumn("_view", each).select("*", "_view.*").where("loan_funded_date <= last")
    own = viewed.where(alive)
    columns = ["loan_num", *COHORT, "month", "step", "balance"]
    funded = own.withColumns({"month": F.col("funded"), "step": F.lit(0), "balance": F.col("amount")})
    lost = own.where("loan_charge_off_date <= last").withColumns(
        {"month": month_end("loan_charge_off_date"), "step": F.lit(2), "balance": F.lit(0).cast("bigint")})
    steps = funded.select(*columns).unionByName(lost.select(*columns)).unionByName(_last_balances(loans.where(alive), snapshots, views))
    of_loan = Window.partitionBy("loan_num", "view").orderBy("month", "step")
    change = F.col("balance") - F.coalesce(F.lag("balance").over(of_loan), F.lit(0))
    changes = steps.select(*COHORT, "month", change.alias("change"))

    # Every cohort gets a row for every month, also for those without news and those that owe nothing.
    months = F.expr("explode(sequence(trunc(funded, 'month'), trunc(last, 'month'), INTERVAL 1 MONTH))").alias("month")
    every = viewed.select(*COHORT, "last").distinct().select(*COHORT, months).select(
        *COHORT, F.last_day("month").alias("month"), F.lit(0).cast("bigint").alias("change"))
    sums = changes.unionByName(every).groupBy(*COHORT, "month").agg(F.sum("change").alias("change"))
    return sums.select(
        *COHORT, "month", calendar_months("funded", "month").alias("age"),
        F.sum("change").over(Window.partitionBy(*COHORT).orderBy("month")).alias("balance"),
    )


def kept_shares(balances: DataFrame) -> DataFrame:
    """Share of its balance that a product's term keeps from one age to the next, as older cohorts did.

    Terms with little principal lean on their product.  ``kept`` is null at ages
    that no cohort has outlived.
    """
    following = F.lead("balance").over(Window.partitionBy(*COHORT).orderBy("age")).alias("later")
    pairs = balances.select(*COHORT, "age", "balance", following).where("later IS NOT NULL")
    by_term = pairs.groupBy("view", "product", "term_band", "age").agg(F.sum("balance").alias("b"), F.sum("later").alias("l"))
    product = Window.partitionBy("view", "product", "age")
    overall = F.try_divide(F.sum("l").over(product), F.sum("b").over(product))
    return by_term.withColumn("_all", overall).select(
        "view", "product", "term_band", "age",
        F.coalesce((F.col("l") + PRODUCT_WEIGHT * F.col("_all")) / (F.col("b") + PRODUCT_WEIGHT), F.lit(1.0)).alias("kept"),
    )


def principal_runoff_forecast(
    apps: DataFrame, snapshots: DataFrame, origins: list[dt.date], report_date: dt.date, months: int = 12
) -> DataFrame:
    """Principal that the loans of each origin still owe at the following month ends: forecast and actual.

    ``origins`` are month ends.  Only what was known on an origin enters its
    forecast: no later funding, payoff, charge-off or balance, and no archive
    row written more than two days after it.  ``actual`` is null after the
    report date.  At ages that no older cohort has reached, a balance is expected
    to stay.
    """
    loans = serviced_loans(apps, report_date).select(
        "loan_num", "loan_funded_date", "loan_charge_off_date", seg.product_of_state("state_code").alias("product"),
        (F.coalesce("loan_term_in_days", F.lit(0)) / TERM_BAND_DAYS).cast("int").alias("term_band"),
        month_end("loan_funded_date").alias("funded"), F.coalesce(cents(F.col("loan_actual_amount")), F.lit(0)).alias("amount"),
    )
    written_by = {o: F.lit(dt.datetime(o.year, o.month, o.day) + dt.timedelta(days=KNOWN_WITHIN_DAYS)) for o in origins}
    views = {"actual": (report_date, F.lit(True))}
    views |= {o.isoformat(): (o, F.col("archived_at") <= written_by[o]) for o in origins}
    # Read three times below; the checkpoint keeps the archive from being read as often.
    balances = cohort_balances(loans, snapshots, views).checkpoint()
    known = balances.where("view <> 'actual'")

    # From here on every table is bounded by the calendar.
    steps = F.expr(f"explode(sequence(1, {months}))").alias("ahead")
    starts = known.where("month = TRY_CAST(view AS DATE)").select(*COHORT, "age", "balance", steps)
    kept = kept_shares(known).toDF("_view", "_product", "_term", "_age", "kept")
    path = starts.withColumn("_at", F.expr("explode(sequence(age, age + ahead - 1))"))
    same = ((F.col("view") == F.col("_view")) & F.col("product").eqNullSafe(F.col("_product"))
            & (F.col("term_band") == F.col("_term")) & (F.col("_at") == F.col("_age")))
    expected = (
        path.join(kept, same, "left").groupBy(*COHORT, "ahead", "balance")
        .agg(F.product(F.coalesce("kept", F.lit(1.0))).alias("_kept"))
        .groupBy(F.col("view").try_cast("date").alias("origin"), "product", "ahead")
        .agg(F.greatest(F.sum(F.col("balance") * F.col("_kept")) / 100, F.lit(0.0)).alias("forecast"))
    )
    actual = balances.where("view = 'actual'").select(F.col("product").alias("_product"), "funded", "month", "balance")
    book = actual.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where("funded <= origin AND month >= origin")
    book = book.groupBy(F.col("origin").alias("_origin"), "_product").agg(
        F.sum(F.when(F.col("month") == F.col("origin"), F.col("balance"))).alias("opening"),
        *(F.sum(F.when(F.col("month") == F.last_day(F.add_months("origin", k)), F.col("balance"))).alias(f"_{k}")
          for k in range(1, months + 1)),
    )
    both = expected.join(book, (F.col("origin") == F.col("_origin")) & F.col("product").eqNullSafe(F.col("_product")))
    followed = F.element_at(F.array(*(f"_{k}" for k in range(1, months + 1))), F.col("ahead"))
    return conform(
        both.select(
            "origin", "product", F.last_day(F.add_months("origin", F.col("ahead"))).alias("month"),
            from_units(F.col("opening"), 2).alias("opening"), "forecast", from_units(followed, 2).alias("actual"),
        ),
        "origin date, product string, month date, opening decimal(38,2), forecast double, actual decimal(38,2)",
    )
