"""Windowed trade jobs compared with their expected SQL, plus boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators import windows as ops
from tidemark.plans import windows

KEY3 = ["customer_id", "symbol", "industry"]
CASES = [
    ("assign_event_time", windows.assign_event_time, ["seq", "event_ts", "time_source"], [0]),
    ("late_trade_flags", windows.late_trade_flags,
     ["seq", "event_ts", "window_start", "window_end", "stream_time", "is_late"], [0]),
    ("tumbling_trade_counts", windows.tumbling_trade_counts, KEY3 + ["window_start", "window_end", "trade_count"],
     [0, 1, 2, 3]),
    ("hopping_trade_counts", windows.hopping_trade_counts, KEY3 + ["window_start", "window_end", "trade_count"],
     [0, 1, 2, 3]),
    ("session_trade_counts", windows.session_trade_counts, KEY3 + ["session_start", "session_end", "trade_count"],
     [0, 1, 2, 3]),
    ("customer_session_spend", windows.customer_session_spend,
     ["customer_id", "session_start", "session_end", "total_shares", "total_price", "average_price", "trade_count"],
     [0, 1]),
    ("tumbling_shares_by_symbol", windows.tumbling_shares_by_symbol,
     ["symbol", "window_start", "window_end", "total_shares", "trade_count"], [0, 1]),
    ("window_key_label", windows.window_key_label, ["symbol", "window_start", "window_end", "total_shares", "label"],
     [0, 1]),
    ("window_state_lookup", windows.window_state_lookup,
     ["symbol", "window_start", "window_end", "total_shares", "trade_count"], [0, 1]),
]


TRADE_SCHEMA = ("seq long, symbol string, sector string, industry string, shares int, share_price double, "
                "customer_id string, is_purchase boolean, ts timestamp, arrived timestamp")
T0 = dt.datetime(2025, 6, 2, 0, 0, 0)


def _trade(seq, sec, customer="c", symbol="S", shares=1, price=1.0):
    t = T0 + dt.timedelta(seconds=sec)
    return (seq, symbol, "sec", "ind", shares, price, customer, True, t, t)


def test_tumbling_boundaries(spark):
    df = spark.createDataFrame([_trade(1, 0), _trade(2, 19), _trade(3, 20)], TRADE_SCHEMA)
    got = sorted((r.window_start, r.trade_count) for r in ops.tumbling_counts(df, 20, 86400).collect())
    assert got == [(T0, 2), (T0 + dt.timedelta(seconds=20), 1)]


def test_hopping_four_windows(spark):
    df = spark.createDataFrame([_trade(1, 27)], TRADE_SCHEMA)
    got = sorted(r.window_start for r in ops.hopping_counts(df, 20, 5, 86400).collect())
    assert got == [T0 + dt.timedelta(seconds=s) for s in (10, 15, 20, 25)]


def test_sessions_gap_inclusive(spark):
    df = spark.createDataFrame([_trade(1, 0), _trade(2, 10), _trade(3, 21)], TRADE_SCHEMA)
    got = sorted((r.session_start, r.session_end, r.trade_count) for r in ops.session_counts(df, 10).collect())
    assert got == [(T0, T0 + dt.timedelta(seconds=10), 2),
                   (T0 + dt.timedelta(seconds=21), T0 + dt.timedelta(seconds=21), 1)]


def test_session_spend_weighted_average(spark):
    df = spark.createDataFrame([_trade(1, 0, shares=100, price=10.0), _trade(2, 3, shares=300, price=20.0)],
                               TRADE_SCHEMA)
    r = ops.customer_session_spend(df, 5).first()
    assert (r.total_shares, r.total_price, r.average_price) == (400, 7000.0, 17.5)


def test_late_row_dropped_after_grace(spark):
    df = spark.createDataFrame([_trade(1, 0), _trade(2, 10), _trade(3, 1), _trade(4, 8)], TRADE_SCHEMA)
    flags = {r.seq: r.is_late for r in ops.late_flags(df, 3, 2).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False}


def test_stream_time_blocks_agree(spark, sf_small):
    from tidemark.plans.trading import trades
    base = ops.with_event_time(trades(spark, sf_small))
    one = ops.with_stream_time(base)
    many = ops.with_stream_time(base, rows_per_block=700)
    assert_same_rows(spark_rows(many, ["seq", "stream_time"]), spark_rows(one, ["seq", "stream_time"]), [0])


def test_label_fraction_digits(spark):
    df = spark.createDataFrame([("A", T0, T0 + dt.timedelta(milliseconds=1500)),
                                ("B", T0 + dt.timedelta(microseconds=7), T0)],
                               "symbol string, window_start timestamp, window_end timestamp")
    got = {r.symbol: r.l for r in df.select("symbol", ops.window_label("symbol", "window_start", "window_end")
                                            .alias("l")).collect()}
    assert got == {"A": "A@2025-06-02T00:00:00Z->2025-06-02T00:00:01.500Z",
                   "B": "B@2025-06-02T00:00:00.000007Z->2025-06-02T00:00:00Z"}


def test_lookup_filters_keys_and_range(spark, sf_small, tmp_path):
    table = str(tmp_path / "win")
    written = windows.run_tumbling_shares_by_symbol(spark, sf_small, table)
    first = written.orderBy("window_start").first()
    got = windows.window_state_lookup(spark, sf_small, keys=[first.symbol, "NOPE"], start_from=first.window_start,
                                      start_to=first.window_start, window_table=table).collect()
    assert [(r.symbol, r.window_start) for r in got] == [(first.symbol, first.window_start)]
