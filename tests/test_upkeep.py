"""Tables that grow by small appends, and copies of the source tables."""

import datetime as dt
from collections import Counter

import pytest
from loanlens.session import run_folder
from loanlens.sources.schemas import SCHEMAS
from loanlens.streaming.upkeep import MonthlyTable, append_in_order, maintain
from rows import table

SNAPSHOTS = SCHEMAS["loan_snapshots"]


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


@pytest.fixture
def archive(spark):
    """Two months with a repeated row, a late one and a NULL balance."""
    def row(loan, day, hour):
        return {"loan_id": loan, "date": day, "archived_at": dt.datetime(2020, 2, day.day, hour), "principal_balance": None}

    january = [row(n, dt.date(2020, 1, n), n) for n in range(1, 12)]
    february = [row(n, dt.date(2020, 2, n), n) for n in range(1, 12)]
    return table(spark, "loan_snapshots", january + february + january[:1])


def test_an_empty_archive_makes_an_empty_table(spark, archive):
    kept = MonthlyTable(spark, run_folder(spark, "empty"), SNAPSHOTS)
    append_in_order(kept, archive.where("false"), "archived_at", 2)
    assert maintain(kept).count() == 0 == kept.read().count()
