"""Streaming and merge jobs end equal to their batch definitions, also when rerun."""

import tempfile

import pytest

from pyspark.sql import DataFrameWriter

from loanlens import jobs
from loanlens.config import DEFAULT_PARAMS
from loanlens.streaming import feeds, streams_sql
from loanlens.streaming import snapshots as feeds_snapshots
from loanlens.streaming.tables import compact, read_batches
import oracle

CASES = [
    (jobs.resume_snapshot_ingest, streams_sql.RESUME_SNAPSHOT_INGEST_SQL),
    (jobs.merge_month_end_snapshots, streams_sql.MERGE_MONTH_END_SNAPSHOTS_SQL),
    (jobs.stream_receivables_by_month, streams_sql.STREAM_RECEIVABLES_BY_MONTH_SQL),
    (jobs.stream_applications_daily, streams_sql.STREAM_APPLICATIONS_DAILY_SQL),
    (jobs.stream_draw_events, streams_sql.STREAM_DRAW_EVENTS_SQL),
    (jobs.lead_version_history, streams_sql.LEAD_VERSION_HISTORY_SQL),
    (jobs.stream_lead_funnel, streams_sql.STREAM_LEAD_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_table_matches_expected_sql(spark, odd_dir, job, sql):
    con = oracle.duckdb_connection(odd_dir)
    problem = oracle.diff(job(spark, odd_dir), con, sql)
    assert problem is None, problem


@pytest.mark.parametrize("job", [c[0] for c in CASES if c[0] is not jobs.stream_lead_funnel],
                         ids=[c[0].__name__ for c in CASES if c[0] is not jobs.stream_lead_funnel])
def test_rerun_from_checkpoint_changes_nothing(spark, small_dir, job):
    run = tempfile.mkdtemp(prefix="loanlens-rerun-")
    target, checkpoint = f"{run}/table", f"{run}/checkpoint"
    first = oracle.spark_rows(job(spark, small_dir, target=target, checkpoint=checkpoint))
    again = oracle.spark_rows(job(spark, small_dir, target=target, checkpoint=checkpoint))
    assert sorted(first, key=repr) == sorted(again, key=repr)


def test_lead_funnel_stream_rerun(spark, small_dir):
    work = tempfile.mkdtemp(prefix="loanlens-funnel-")
    first = oracle.spark_rows(jobs.stream_lead_funnel(spark, small_dir, work=work))
    again = oracle.spark_rows(jobs.stream_lead_funnel(spark, small_dir, work=work))
    assert sorted(first, key=repr) == sorted(again, key=repr)


def test_draw_version_resent_as_superseded_stops_counting(spark, small_dir):
    """Two batches: a draw version arrives open, then re-sent closed; the closed copy wins."""
    import datetime as dt
    import os
    import shutil
    from decimal import Decimal

    import pyarrow as pa
    import pyarrow.parquet as pq

    from loanlens.sources.schemas import SCHEMAS

    work = tempfile.mkdtemp(prefix="loanlens-retract-")
    for name in SCHEMAS:
        if name != "draws":
            shutil.copy(os.path.join(small_dir, f"{name}.parquet"), work)
    lines = spark.read.parquet(os.path.join(small_dir, "applications.parquet")).where(
        "state_code = 'KS' AND loan_funded = 1 AND loan_num IS NOT NULL AND lms = 'LP'"
    ).select("loan_num").first()
    loan = lines[0]
    t0 = dt.datetime(2019, 1, 1)
    row = {"draw_id": 1, "loan_transaction_id": 1, "loan_pro_loan_id": loan, "draw_status_id": 2,
           "draw_effective_date": dt.date(2019, 5, 5), "draw_amount": Decimal("40.00"), "product": "LOC",
           "transaction_type": "draw", "effective_from": t0, "effective_to": None,
           "asserted_from": t0, "asserted_to": None}
    keep = dict(row, draw_id=2, loan_transaction_id=2, draw_amount=Decimal("7.00"))
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "date": pa.date32(),
                                  "decimal(18,2)": pa.decimal128(18, 2), "string": pa.string(),
                                  "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()])
                        for f in SCHEMAS["draws"].fields])
    folder = os.path.join(work, "draws.parquet")
    os.makedirs(folder)
    pq.write_table(pa.Table.from_pylist([row, keep], schema=schema), os.path.join(folder, "part-0.parquet"))
    closed = dict(row, asserted_to=dt.datetime(2019, 6, 1))
    later = os.path.join(folder, "part-1.parquet")
    pq.write_table(pa.Table.from_pylist([closed], schema=schema), later)
    os.utime(later, (os.path.getmtime(later) + 10, os.path.getmtime(later) + 10))
    run = tempfile.mkdtemp(prefix="loanlens-retract-run-")
    feeds.stream_draw_versions(spark, work, f"{run}/table", f"{run}/checkpoint", max_files=1)
    out = feeds.streamed_draw_events(spark, work, f"{run}/table", DEFAULT_PARAMS).collect()
    assert [(r.loan_num, r.subsequent_draws) for r in out] == [(loan, Decimal("7.00"))]


def _in_three_files(source_dir, table):
    """The tables with one of them split over three files, the last rows first."""
    import os
    import shutil

    import pyarrow.parquet as pq

    from loanlens.sources.schemas import SCHEMAS

    work = tempfile.mkdtemp(prefix="loanlens-parts-")
    for name in SCHEMAS:
        if name != table:
            shutil.copy(os.path.join(source_dir, f"{name}.parquet"), work)
    rows = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    os.makedirs(os.path.join(work, f"{table}.parquet"))
    third = -(-rows.num_rows // 3)
    for k in range(3):
        path = os.path.join(work, f"{table}.parquet", f"part-{k}.parquet")
        pq.write_table(rows.slice((2 - k) * third, third), path)
        os.utime(path, (1_600_000_000 + k, 1_600_000_000 + k))
    return work


STOPPED = [
    ("loan_snapshots", feeds_snapshots.merge_month_end_snapshots, {}, feeds_snapshots.merged_snapshots,
     streams_sql.MERGE_MONTH_END_SNAPSHOTS_SQL),
    ("loan_snapshots", feeds_snapshots.stream_receivables, {"params": DEFAULT_PARAMS},
     feeds_snapshots.receivables_by_month, streams_sql.STREAM_RECEIVABLES_BY_MONTH_SQL),
    ("applications", feeds.stream_applications_daily, {}, feeds.applications_daily,
     streams_sql.STREAM_APPLICATIONS_DAILY_SQL),
    ("leads", feeds.lead_version_history, {"params": DEFAULT_PARAMS}, feeds.lead_history,
     streams_sql.LEAD_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("table,stream,more,read,sql", STOPPED, ids=[c[1].__name__ for c in STOPPED])
def test_stream_stopped_while_writing_ends_equal(spark, small_dir, monkeypatch, table, stream, more, read, sql):
    work, run = _in_three_files(small_dir, table), tempfile.mkdtemp(prefix="loanlens-stopped-")
    target, checkpoint = f"{run}/table", f"{run}/checkpoint"
    write, calls = DataFrameWriter.parquet, []

    def stop_after_writing(self, path, *args, **options):
        write(self, path, *args, **options)
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_after_writing)
    with pytest.raises(Exception, match="stopped"):
        stream(spark, work, target, checkpoint, max_files=1, **more)
    stream(spark, work, target, checkpoint, max_files=1, **more)
    assert len(calls) == 4
    problem = oracle.diff(read(spark, target), oracle.duckdb_connection(small_dir), sql)
    assert problem is None, problem


def test_compacted_batches_read_the_same(spark):
    target = tempfile.mkdtemp(prefix="loanlens-compact-")
    for k in range(3):
        spark.createDataFrame([(1, k), (2, 1)], "id int, n int").write.parquet(f"{target}/batch-{k:010d}")
    total = lambda rows: rows.groupBy("id").sum("n").toDF("id", "n").selectExpr("id", "CAST(n AS INT) AS n")
    before = sorted(total(read_batches(spark, target, "id int, n int")).collect())
    compact(spark, target, "id int, n int", total)
    assert read_batches(spark, target, "id int, n int").count() == 2
    spark.createDataFrame([(1, 10)], "id int, n int").write.parquet(f"{target}/batch-{3:010d}")
    after = sorted(total(read_batches(spark, target, "id int, n int")).collect())
    assert before == [(1, 3), (2, 3)] and after == [(1, 13), (2, 3)]


def test_only_touched_months_of_the_lead_funnel_are_renewed(spark, small_dir, monkeypatch):
    """Leads arrive in two files; a stop after the second is collected loses nothing."""
    import datetime as dt
    import os
    import shutil

    from loanlens.config import DEFAULT_PARAMS
    from loanlens.streaming import feeds

    source, work = tempfile.mkdtemp(prefix="loanlens-leads-"), tempfile.mkdtemp(prefix="loanlens-funnel-")
    for name in ("applications", "lead_applications"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), source)
    leads, late = spark.read.parquet(os.path.join(small_dir, "leads.parquet")), "CAST(lead_created_at AS DATE) BETWEEN '2019-06-01' AND '2019-06-30'"
    target = os.path.join(source, "leads.parquet")
    leads.where(f"NOT coalesce({late}, false)").coalesce(1).write.parquet(target)
    first = feeds.stream_lead_funnel(spark, source, work, DEFAULT_PARAMS)
    assert len(first) > 12 and dt.date(2019, 6, 30) not in first
    assert feeds.stream_lead_funnel(spark, source, work, DEFAULT_PARAMS) == []

    leads.where(late).coalesce(1).write.mode("append").parquet(target)
    with monkeypatch.context() as stopped:
        stopped.setattr(feeds, "publish", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            feeds.stream_lead_funnel(spark, source, work, DEFAULT_PARAMS)
    assert feeds.stream_lead_funnel(spark, source, work, DEFAULT_PARAMS) == [dt.date(2019, 6, 30)]
    con = oracle.duckdb_connection(small_dir)
    assert oracle.diff(feeds.streamed_lead_funnel(spark, work), con, streams_sql.STREAM_LEAD_FUNNEL_SQL) is None
