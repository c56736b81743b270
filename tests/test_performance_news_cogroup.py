"""Performance, alerts, news and cogroup jobs against expected SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators import performance as pops
from tidemark.operators.joins import asof_latest
from tidemark.plans import cogroup, news, performance, sales

PERF = ["seq", "symbol", "share_price", "shares", "price_average", "price_change_pct", "volume_average",
        "volume_change_pct"]
CASES = [
    ("stock_performance", performance.stock_performance, PERF, [0]),
    ("trend_alerts", performance.trend_alerts, performance.ALERT_COLUMNS, [0, 1]),
    ("alerts_with_industry_news", performance.alerts_with_industry_news,
     ["symbol", "tick_end", "seq", "industry", "price_change_pct", "volume_change_pct", "news"], [0, 1]),
    ("latest_industry_news", news.latest_industry_news, ["industry", "news", "ts", "seq"], [0]),
    ("session_news_enrichment", news.session_news_enrichment,
     ["customer_id", "symbol", "industry", "session_start", "session_end", "trade_count", "news", "message"],
     [0, 1, 2, 3]),
    ("click_trade_cogroup", cogroup.click_trade_cogroup, ["symbol", "bucket_start", "bucket_end", "clicks", "trades"],
     [0, 1]),
    ("tagged_click_trade_union", cogroup.tagged_click_trade_union, ["source", "seq", "symbol", "click", "trade"],
     [0, 1]),
    ("repair_record_time", sales.repair_record_time, ["seq", "partition_id", "record_ts", "event_ts", "repaired"],
     [0]),
    ("beer_sales_routing", sales.beer_sales_routing,
     ["seq", "partition_id", "event_ts", "route", "original_currency", "currency", "total_sales_usd", "cases",
      "product_type"], [0]),
]


def _carry_brute_force(rows, n):
    out = {}
    hist = defaultdict(list)
    prev = {}
    for seq, sym, price, shares in sorted(rows):
        res = []
        for j, v in ((0, price), (1, float(shares))):
            h = hist[(sym, j)]
            h.append(v)
            k = len(h)
            if k < n:
                a = 0.0
            elif k == n:
                a = round(sum(h[-n:]) / n, 2)
            else:
                a = round(prev[(sym, j)] + (v - h[-n - 1]) / n, 2)
            prev[(sym, j)] = a
            res += [a, 0.0 if a <= 0 else round((v / a - 1) * 100, 2)]
        out[seq] = tuple(res)
    return out


def test_carry_rounding_matches_brute_force(spark, sf_small):
    from tidemark.plans.trading import trades
    base = trades(spark, sf_small).where("symbol is not null").select("seq", "symbol", "share_price", "shares")
    rows = [tuple(r) for r in base.collect()]
    want = _carry_brute_force(rows, 3)
    got = {r.seq: (r.price_average, r.price_change_pct, r.volume_average, r.volume_change_pct)
           for r in performance.stock_performance_carry_rounding(spark, sf_small).collect()}
    assert got == want


def test_carry_rounding_example(spark):
    df = spark.createDataFrame([(i, "S", p, 10) for i, p in enumerate([1.0, 1.0, 2.0, 2.0, 2.0])],
                               "seq long, symbol string, share_price double, shares int")
    got = [r.price_average for r in pops.stock_performance_carry_rounding(df, 3).orderBy("seq").collect()]
    assert got == [0.0, 0.0, 1.33, 1.66, 1.99]


@pytest.mark.parametrize("n", [3, 4])
def test_carry_rounding_across_ranges_with_steps_midway_between_cents(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.choice("SSST"), rng.randrange(0, 4000) / 1000, rng.randrange(0, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, symbol string, share_price double, shares int")
    got = {r.seq: (r.price_average, r.price_change_pct, r.volume_average, r.volume_change_pct)
           for r in pops.stock_performance_carry_rounding(df, n, rows_per_block=100).collect()}
    assert got == _carry_brute_force(rows, n)


def test_true_average_example(spark):
    df = spark.createDataFrame([(i, "S", float(p), p * 10) for i, p in enumerate([10, 20, 30, 40, 50])],
                               "seq long, symbol string, share_price double, shares int")
    got = [(r.price_average, r.price_change_pct, r.volume_change_pct)
           for r in pops.stock_performance(df, 3).orderBy("seq").collect()]
    assert got == [(0.0, 0.0, 0.0), (0.0, 0.0, 0.0), (20.0, 50.0, 50.0), (30.0, 33.33, 33.33), (40.0, 25.0, 25.0)]


def test_spike_overwritten_in_tick_gives_no_alert(spark):
    t0 = dt.datetime(2025, 6, 2)
    rows = [(i, "S", float(p), 10 * p, t0 + dt.timedelta(seconds=i)) for i, p in enumerate([10, 20, 30, 40, 50])]
    df = spark.createDataFrame(rows, "seq long, symbol string, share_price double, shares int, arrived timestamp")
    one_per_tick = pops.trend_alerts(pops.stock_performance(df, 3), 50.0, 600).collect()
    assert [r.seq for r in one_per_tick] == [2]
    one_tick = pops.trend_alerts(pops.stock_performance(df, 3), 50.0, 60_000).collect()
    assert one_tick == []


def test_news_deletion_and_ties(spark):
    t0 = dt.datetime(2025, 6, 2)
    sessions = spark.createDataFrame([("a", t0 + dt.timedelta(seconds=s)) for s in (4, 5, 25)],
                                     "industry string, session_end timestamp")
    items = spark.createDataFrame([(1, "a", "hello", t0 + dt.timedelta(seconds=5)),
                                   (2, "a", None, t0 + dt.timedelta(seconds=20))],
                                  "seq long, industry string, news string, ts timestamp")
    got = sorted((r.session_end, r["_asof"]["news"] if r["_asof"] else None)
                 for r in asof_latest(sessions, items, "industry", "session_end", "ts", "seq", ["news"]).collect())
    assert [g[1] for g in got] == [None, "hello", None]


def test_asof_blocks_agree(spark, sf_small):
    base = news.session_news_enrichment(spark, sf_small)
    from tidemark.operators import windows as wops
    from tidemark.plans.trading import trades
    from tidemark.sources.tables import read_table
    sess = wops.session_counts(trades(spark, sf_small), 10).where("industry is not null")
    items = read_table(spark, sf_small, "industry_news")
    many = asof_latest(sess, items, "industry", "session_end", "ts", "seq", ["news"], rows_per_block=97)
    cols = ["customer_id", "symbol", "industry", "session_start"]
    got = {tuple(r[c] for c in cols): r["_asof"]["news"] if r["_asof"] else None for r in many.collect()}
    want = {tuple(r[c] for c in cols): r["news"] for r in base.collect()}
    assert got == want


def test_routing_rounding_examples(spark):
    from tidemark.operators.sales import convert_and_route
    df = spark.createDataFrame([(1, 0, dt.datetime(2025, 6, 2), "EUROS", 100.0, 1, "x"),
                                (2, 0, dt.datetime(2025, 6, 2), "POUNDS", 100.0, 1, "x"),
                                (3, 0, dt.datetime(2025, 6, 2), None, 2.675, 1, "x")],
                               "seq long, partition_id int, event_ts timestamp, currency string, total_sales double, "
                               "cases int, product_type string")
    rates = spark.createDataFrame([("EUROS", 1.09), ("POUNDS", 1.2929), ("DOLLARS", 1.0)], "currency string, rate double")
    got = {r.seq: (r.route, r.total_sales_usd, r.currency) for r in convert_and_route(df, rates).collect()}
    assert got == {1: ("international", 91.74, "DOLLARS"), 2: ("international", 77.35, "DOLLARS"),
                   3: ("domestic", 2.67, "DOLLARS")}


def test_blocked_frames_agree_with_single_block(spark, sf_small):
    from tidemark.plans.trading import trades
    base = trades(spark, sf_small)
    cols = ["seq", "price_average", "price_change_pct", "volume_average", "volume_change_pct"]
    one = pops.stock_performance(base, 3)
    many = pops.stock_performance(base, 3, rows_per_block=250)
    assert_same_rows(spark_rows(many, cols), spark_rows(one, cols), [0], tol=0)
    five = pops.stock_performance(base, 5, rows_per_block=100)
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    w = Window.partitionBy("symbol").orderBy("seq").rowsBetween(-4, 0)
    plain = (base.where("symbol is not null").withColumn("_n", F.count(F.lit(1)).over(w))
             .withColumn("a", F.when(F.col("_n") >= 5, F.avg("share_price").over(w)).otherwise(0.0)))
    got = {r.seq: r.price_average for r in five.collect()}
    want = {r.seq: (round(r.a, 2) if r.a else 0.0) for r in plain.collect()}
    assert got == want
