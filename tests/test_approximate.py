"""Approximate jobs stay within their stated error against exact answers."""

import pandas as pd

from loanlens import jobs
from loanlens.operators.snapshots_sql import LATEST_SNAPSHOT_CTE
import oracle


def test_dpd_quantiles_within_rank_tolerance(spark, small_dir):
    got = jobs.approx_dpd_quantiles(spark, small_dir).toPandas()
    con = oracle.duckdb_connection(small_dir)
    rows = con.execute(f"""WITH {LATEST_SNAPSHOT_CTE}
        SELECT date, days_past_due FROM latest WHERE date = last_day(date) AND days_past_due IS NOT NULL""").df()
    assert len(got) == rows["date"].nunique()
    for _, r in got.iterrows():
        values = sorted(rows.loc[rows["date"] == pd.Timestamp(r["date"]), "days_past_due"])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions, (r["date"], col)
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            assert min(positions) <= hi + 1 and max(positions) >= lo - 1, (r["date"], col, positions, lo, hi)


def test_distinct_leads_within_five_percent(spark, odd_dir):
    got = {r.lead_created_month: r.distinct_leads for r in jobs.approx_distinct_leads_by_month(spark, odd_dir).collect()}
    con = oracle.duckdb_connection(odd_dir)
    exact = dict(con.execute("""SELECT CAST(last_day(lead_created_at) AS DATE), count(DISTINCT lower(lead_uuid))
        FROM leads WHERE lead_created_at IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)
    assert sum(got.values()) >= max(got.values())
