"""Status intervals and the balance bridge by hand-computed cases."""

import datetime as dt
from decimal import Decimal
from loanlens.operators.retention import borrower_loan_chains
from rows import table

REPORT_DATE = dt.date(2020, 2, 29)


def snapshot(loan, day, **more):
    return {"loan_id": loan, "date": day, "archived_at": dt.datetime(day.year, day.month, day.day, 23), **more}


def loan(number, funded, amount, **more):
    return {"application_number": number, "lms": "LP", "loan_num": number, "state_code": "TX", "loan_funded": 1,
            "loan_funded_date": funded, "loan_actual_amount": amount, **more}


def test_branches_that_meet_again_do_not_multiply(spark):
    """Thirty steps with two loans each, every one linked to both of the next: a billion paths, 61 loans."""
    def link(a, b):
        return {"lms": "LP", "loan_num": a, "retention_lms": "LP", "retention_loan_num": b}

    rows = [link(1, 2), link(1, 3)]
    rows += [link(2 * k + a, 2 * k + 2 + b) for k in range(1, 30) for a in (0, 1) for b in (0, 1)]
    # Another borrower's loans run in circles: 100, then 101 to 103, each linked to the other two.
    rows += [link(100, 101)] + [link(a, b) for a in (101, 102, 103) for b in (101, 102, 103) if a != b]
    found = borrower_loan_chains(table(spark, "retention_links", rows)).orderBy("loan_num").collect()
    assert [(r.loan_num, r.chain_loans, r.depth) for r in found] == [(1, 61, 30), (100, 4, 3)]
