"""The run-off of principal: a hand-computed case, what a forecast may know, and its error on a past year."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_root
from loanlens import jobs
from loanlens.operators.runoff import principal_runoff_forecast
from loanlens.sources import Tables
from rows import table

ORIGIN, REPORT_DATE = dt.date(2019, 2, 28), dt.date(2020, 2, 29)


def loan(number, funded, **more):
    return {"application_number": number, "lms": "LP", "loan_num": number, "state_code": "TX", "loan_funded": 1,
            "loan_funded_date": funded, "loan_actual_amount": 100_000, **more}


def balance(loan, day, owed, written=None):
    return {"loan_id": loan, "date": day, "archived_at": written or dt.datetime(day.year, day.month, day.day, 9), "principal_balance": owed}


def test_younger_loans_keep_what_older_ones_kept(spark):
    """The older loan fell to a half, then to a fifth of that; the younger one, just funded, will too."""
    apps = [loan(1, dt.date(2018, 12, 3)), loan(2, ORIGIN), loan(3, dt.date(2019, 3, 1)),
            loan(4, dt.date(2018, 12, 9), state_code=None, loan_charge_off_date=dt.date(2019, 1, 5))]
    archive = [balance(1, dt.date(2019, 1, 31), 50_000), balance(1, dt.date(2019, 2, 28), 10_000),
               balance(2, dt.date(2019, 3, 31), 70_000), balance(4, dt.date(2019, 2, 1), 9),
               balance(2, ORIGIN, 80_000, dt.datetime(2019, 3, 9))]  # written too late for the forecast
    frames = table(spark, "applications", apps + apps[:2]), table(spark, "loan_snapshots", archive + archive[:3])
    found = principal_runoff_forecast(*frames, [ORIGIN], dt.date(2019, 3, 31), months=2).orderBy("product", "month").collect()
    assert [(r.product, r.month, r.opening, round(r.forecast, 6), r.actual) for r in found] == [
        (None, dt.date(2019, 3, 31), 0, 0, 0), (None, dt.date(2019, 4, 30), 0, 0, None),
        # No loan is older than the first, whose 10,000 are expected to stay.
        ("Core", dt.date(2019, 3, 31), Decimal(90_000), 60_000, Decimal(80_000)),
        ("Core", dt.date(2019, 4, 30), Decimal(90_000), 20_000, None)]


def test_no_forecast_knows_what_came_later(spark, odd_dir):
    t = Tables(spark, odd_dir)
    later = {c: F.when(F.col(c) > F.lit(ORIGIN), F.lit(dt.date(2019, 3, 5))).otherwise(F.col(c))
             for c in ("loan_paid_off_date", "loan_charge_off_date", "loan_funded_date")}
    unknown = (F.col("date") > F.lit(ORIGIN)) | (F.col("archived_at") > F.lit(dt.datetime(2019, 3, 2, 23, 59)))
    changed = t.loan_snapshots.withColumn("principal_balance", F.when(unknown, F.lit(Decimal(5))).otherwise(F.col("principal_balance")))
    found, again = ({(r.product, r.month): round(r.forecast, 4) for r in principal_runoff_forecast(a, s, [ORIGIN], REPORT_DATE).collect()}
                    for a, s in ((t.applications, t.loan_snapshots), (t.applications.withColumns(later), changed)))
    assert found == again and len(found) % 12 == 0 and found


def test_last_years_forecast_stays_close_to_what_followed(spark):
    rows = jobs.principal_runoff_forecast(spark, os.path.join(data_root(), "sf0.1")).collect()
    core = [r for r in rows if r.product == "Core" and r.origin == ORIGIN]
    assert len(core) == 12 and all(abs(r.forecast - float(r.actual)) <= 0.04 * float(r.opening) for r in core)
    assert {r.actual for r in rows if r.origin == REPORT_DATE} == {None}
    closing = {(r.product, r.month): r.closing for r in jobs.receivables_roll_forward(spark, os.path.join(data_root(), "sf0.1")).collect()}
    assert all(closing[r.product, r.origin] == r.opening for r in rows)
    assert all(closing[r.product, r.month] >= r.actual for r in rows if r.actual is not None)
