"""Price bars, positions, card alerts, click lift and silent symbols, against SQL and small worked cases."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck_for, duck_rows, spark_rows
from tests.test_streaming import _run_with_restart, _split_source
from tidemark.operators import signals as ops
from tidemark.plans import expected_sql, signals
from tidemark.streaming import queries, silence

START = datetime(2025, 6, 2, tzinfo=timezone.utc)
JOBS = {"price_bars": signals.price_bars, "customer_positions": signals.customer_positions,
        "card_use_alerts": signals.card_use_alerts, "trades_after_clicks": signals.trades_after_clicks,
        "silent_symbol_alerts": queries.silent_symbol_alerts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_equals_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    got = JOBS[name](spark, root)
    want = duck_rows(duck_for(root), expected_sql(name), got.columns)
    assert_same_rows(spark_rows(got, got.columns), want, [0, 1])


def test_card_alerts_are_added_once_and_hide_the_card(spark, tmp_path):
    # Card numbers are made up for the test.
    rows = [(1, "4000-1111-2222-3333", "A", 0), (2, "4000111122223333", "B", 10), (3, "4000 1111 2222 3333", "B", 15),
            (4, "4000-1111-2222-3333", "A", 36), (5, "123", "A", 36), (6, "123", "B", 37)]
    (spark.createDataFrame(rows, "seq long, card_number string, store_id string, m int")
     .withColumn("ts", F.expr("timestamp_ntz'2025-06-02 08:00:00' + make_interval(0, 0, 0, 0, 0, m)")).drop("m")
     .write.parquet(str(tmp_path / "purchases.parquet")))
    table = str(tmp_path / "alerts")
    assert [(r.seq, r.previous_seq, r.card_number) for r in signals.card_use_alerts(spark, str(tmp_path), table).collect()] == [
        (2, 1, "xxxx-xxxx-xxxx-3333")]
    assert signals.card_use_alerts(spark, str(tmp_path), table).count() == 0
    assert spark.read.parquet(table).count() == 1


def test_lift_of_clicks(spark):
    side = lambda times: spark.createDataFrame([(i, "a", START + timedelta(seconds=t)) for i, t in enumerate(times)],
                                               "seq long, symbol string, ts timestamp")
    row = ops.trades_after_clicks(side([0, 30]), side([45, 90, 200, 0]).where("seq < 3").union(
        side([0]).withColumn("symbol", F.lit("b"))), rows_per_block=1).where("symbol = 'a'").first()
    assert (row.clicks, row.trades, row.trades_after_click, row.average_delay_s, row.covered_share) == (2, 3, 2, 37.5, 0.45)
    assert abs(row.lift - 2 / 3 / 0.45) < 1e-12


def test_silence_is_noticed_while_it_lasts(spark, sf_small, tmp_path):
    """An alert is there before the symbol trades again; restarts and replayed records raise none twice."""
    folder, parts = _split_source(spark, sf_small, "trades", tmp_path)
    work, early = str(tmp_path / "job"), []

    def start(stream, **last):
        silence.silent_symbols_job(stream, work)
        early.append(silence.silent_symbols_result(spark, work).where("resumed_at is null").count())
    _run_with_restart(spark, folder, parts, "trades", start)
    assert early[0] > 0
    got = silence.silent_symbols_result(spark, work)
    want = duck_rows(duck_for(sf_small), expected_sql("silent_symbol_alerts"), got.columns)
    assert_same_rows(spark_rows(got, got.columns), want, [0, 1])
