"""Trade jobs compared with their expected SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators import trades as ops
from tidemark.plans import trading

CASES = [
    ("volume_by_symbol", trading.volume_by_symbol, ["symbol", "industry", "volume", "trade_count"], [0]),
    ("top_symbols_by_industry", trading.top_symbols_by_industry, ["industry", "rank", "symbol", "volume"], [0, 1]),
    ("top_symbols_report", trading.top_symbols_report, ["industry", "report"], [0]),
    ("industry_share_totals", trading.industry_share_totals, ["industry", "total_shares", "trade_count"], [0]),
    ("industry_share_changelog", trading.industry_share_changelog, ["seq", "industry", "shares", "total_shares"], [0]),
    ("industry_total_lookup", trading.industry_total_lookup, ["industry", "total_shares", "answer"], [0]),
    ("regroup_symbol_volumes", trading.regroup_symbol_volumes, ["industry", "total_volume", "symbol_count"], [0]),
    ("imported_top_symbols", trading.imported_top_symbols, ["industry", "rank", "symbol", "volume"], [0, 1]),
]


def test_changelog_blocks_agree_with_single_block(spark, sf_small):
    base = trading.trades(spark, sf_small)
    one = ops.industry_share_changelog(base)
    many = ops.industry_share_changelog(base, rows_per_block=500)
    cols = ["seq", "industry", "shares", "total_shares"]
    assert_same_rows(spark_rows(many, cols), spark_rows(one, cols), [0])


def test_top_n_breaks_ties_by_symbol(spark):
    rows = [(1, "a", "x", 5, None, None, None, True, None, None),
            (2, "b", "x", 5, None, None, None, True, None, None),
            (3, "c", "x", 4, None, None, None, True, None, None)]
    df = spark.createDataFrame(rows, "seq long, symbol string, industry string, shares int, sector string, "
                                     "share_price double, customer_id string, is_purchase boolean, "
                                     "ts timestamp, arrived timestamp")
    got = [(r.rank, r.symbol) for r in ops.top_symbols_by_industry(df, 2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_buy_and_sell_both_add_volume(spark):
    df = spark.createDataFrame([(1, "abc", "food", 1000), (2, "abc", "food", 500)],
                               "seq long, symbol string, industry string, shares int")
    assert ops.volume_by_symbol(df).first()["volume"] == 1500


def test_first_record_industry_even_when_null(spark):
    df = spark.createDataFrame([(1, "abc", None, 10), (2, "abc", "food", 5)],
                               "seq long, symbol string, industry string, shares int")
    row = ops.volume_by_symbol(df).first()
    assert row["industry"] is None and row["volume"] == 15


def test_report_line_format(spark):
    df = spark.createDataFrame([("food", 1, "abc", 1000), ("food", 2, "xyz", 500)],
                               "industry string, rank int, symbol string, volume long")
    assert ops.top_symbols_report(df).first()["report"] == "[food]: 1)abc:1,000 2)xyz:500 "


def test_lookup_unknown_key_answers_null(spark, sf_small):
    got = trading.industry_total_lookup(spark, sf_small, keys=["nope", "nope"]).collect()
    assert [(r.industry, r.total_shares, r.answer) for r in got] == [("nope", None, "nope:null")]


def test_lookup_reads_maintained_table(spark, sf_small, tmp_path):
    table = str(tmp_path / "totals")
    trading.run_industry_share_totals(spark, sf_small, table)
    direct = {r.industry: r.answer for r in trading.industry_total_lookup(spark, sf_small).collect()}
    via_table = {r.industry: r.answer for r in
                 trading.industry_total_lookup(spark, sf_small, totals_table=table).collect()}
    assert direct == via_table and direct
