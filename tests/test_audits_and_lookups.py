"""Audits, corrections, lookups and resumed imports against their SQL, and sessions across time ranges."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck_for, duck_rows, spark_rows
from tidemark.operators import retail as retail_ops
from tidemark.operators import windows as window_ops
from tidemark.plans import expected_sql, imports, retail, sales, topics, windows

JOBS = {
    "resumable_import_totals": imports.resumable_import_totals, "retail_output_audit": retail.retail_output_audit,
    "department_affinity": retail.department_affinity, "customer_session_lookup": windows.customer_session_lookup,
    "window_total_corrections": windows.window_total_corrections, "topic_sink_round_trip": topics.topic_sink_round_trip,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_equals_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    got = JOBS[name](spark, root)
    want = duck_rows(duck_for(root), expected_sql(name), got.columns)
    assert_same_rows(spark_rows(got, got.columns), want, list(range(len(got.columns))))


def test_sessions_join_across_time_ranges(spark):
    """Events up to the gap apart share a session wherever the ranges are cut, and no others do."""
    start = datetime(2025, 6, 2, tzinfo=timezone.utc)
    steps = [0, 10, 10, 11, 9, 10, 10.000001, 980, 10, 10, 10, 10, 2000, 5] * 20
    times, at = [], 0.0
    for step in steps:
        at = round(at + step, 6)
        times.append(at)
    df = spark.createDataFrame([("a", start + timedelta(seconds=t)) for t in times], "k string, event_ts timestamp")
    want, first, last, n = [], times[0], times[0], 0
    for t in times:
        if round(t - last, 6) > 10:
            want.append((first, last, n))
            first, n = t, 0
        last, n = t, n + 1
    want.append((first, last, n))
    got = window_ops.sessions(df, ["k"], 10, range_s=1000).collect()
    seconds = lambda x: round((x.astimezone(timezone.utc) - start).total_seconds(), 6)
    assert sorted((seconds(r.session_start), seconds(r.session_end), r.trade_count) for r in got) == want


def test_audit_reports_missing_repeated_and_unknown_rows(spark, sf_tiny):
    archive = retail_ops.masked(retail.purchases(spark, sf_tiny)).where("ts is not null").orderBy("seq").limit(10)
    seqs = [r.seq for r in archive.select("seq").collect()]
    output = spark.createDataFrame([(s,) for s in [*seqs[1:], seqs[1], -5]], "seq long")
    rows = retail_ops.audit_outputs(archive, {"patterns": output}).collect()
    assert sum(r.missing_rows for r in rows) == 1
    assert sum(r.extra_rows for r in rows) == 2
    assert [r.output_rows for r in rows if r.batch_date is None] == [1]
    assert all(r.output_rows == r.expected_rows - r.missing_rows + r.extra_rows for r in rows)


def test_a_failed_import_is_repeated_whole(spark, sf_tiny, tmp_path, monkeypatch):
    work = str(tmp_path / "import")

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(imports.jdbc, "store_mark", fail)
        with pytest.raises(OSError):
            imports.resumable_import_totals(spark, sf_tiny, work_dir=work)
    cols = ["symbol", "total_shares", "trade_count"]
    want = spark_rows(imports.imported_shares_by_symbol(spark, sf_tiny), cols)
    for _ in range(2):
        assert_same_rows(spark_rows(imports.resumable_import_totals(spark, sf_tiny, work_dir=work), cols), want, [0])


def test_topic_keeps_earlier_records(spark, sf_tiny, tmp_path):
    target = str(tmp_path / "topic")
    n = topics.topic_sink_round_trip(spark, sf_tiny, target).count()
    assert topics.topic_sink_round_trip(spark, sf_tiny, target).count() == n
    assert spark.read.parquet(target).where(F.col("rec_value").isNotNull()).count() == 2 * n


@pytest.mark.parametrize("job, columns", [
    (retail.purchase_patterns, 6), (retail.purchase_rewards, 6), (retail.large_purchases, 8),
    (retail.security_alerts, 6), (retail.department_routing, 6), (retail.running_rewards, 7),
    (retail.purchase_epoch_seconds, 2), (retail.next_workday, 2), (sales.repair_record_time, 3)])
def test_scans_read_only_what_the_job_needs(spark, sf_tiny, job, columns):
    plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("ReadSchema: struct<")[1] for line in plan.splitlines() if "ReadSchema: struct<" in line]
    assert scans and all(s.count(":") <= columns for s in scans), scans
