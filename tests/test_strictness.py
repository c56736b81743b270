"""Payload, time, join and typing cases that loose parsing or pandas would let through; all rows are made up."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.approx import approx_top_by_industry
from tidemark.operators.joins import asof_latest
from tidemark.operators.keyed import KeyedLogic, keyed_stateful_map
from tidemark.operators.prefix import add_order_blocks
from tidemark.sources.topics import is_json_object, parse_import_time, parse_trade_time


def test_only_whole_json_objects(spark):
    cases = {'{"a":1}': True, ' {"a": {"b": [1]}} ': True, "{}": True, '{"a":1} trailing': False, '{"a":1}{"b":2}': False,
             "{'a':1}": False, '{"a":1},{"b":2}': False, '{"a":1}],[1': False, "[1]": False, "7": False, "": False,
             '{"a":': False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert {r.v: r.ok for r in df.select("v", F.coalesce(is_json_object("v"), F.lit(False)).alias("ok")).collect()} == cases


def test_time_texts_have_their_exact_form(spark):
    times = {"2025-06-02T10:00:00.000-0400": True, "2025-06-02T10:00:00.000Z": True, "2025-06-02T10:00:00.000-04": False,
             "2025-06-02T10:00:00.5Z": False}
    df = spark.createDataFrame([(k,) for k in times], "v string")
    assert {r.v: r.ok for r in df.select("v", parse_import_time("v").isNotNull().alias("ok")).collect()} == times
    times = {"Jun 2, 2025, 1:05:09 PM": True, "jun 02, 2025, 01:05:09 pm": False}
    df = spark.createDataFrame([(k,) for k in times], "v string")
    assert {r.v: r.ok for r in df.select("v", parse_trade_time("v").isNotNull().alias("ok")).collect()} == times


def test_news_out_of_time_order(spark):
    start = datetime(2025, 6, 2)
    news = spark.createDataFrame([(1, "i", "old", start + timedelta(seconds=20)), (2, "i", "new", start + timedelta(seconds=10))],
                                 "seq long, industry string, news string, ts timestamp")
    ends = spark.createDataFrame([("i", start + timedelta(seconds=s)) for s in (5, 15, 30)], "industry string, e timestamp")
    rows = asof_latest(ends, news, "industry", "e", "ts", "seq", ["news"]).orderBy("e").collect()
    assert [r._asof and r._asof.news for r in rows] == [None, "new", "new"]


def test_large_numbers_next_to_nulls(spark):
    class Same(KeyedLogic):
        def process(self, state, key, row):
            return [{"k": row["k"], "v": row["v"]}]

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    rows = [("a", 174882330055623601), ("a", None)]
    out = keyed_stateful_map(spark.createDataFrame(rows, schema), ["k"], ["v"], Same(), schema).collect()
    assert sorted(map(tuple, out), key=str) == sorted(rows, key=str)


def test_first_industry_counts_even_if_null_or_dropped(spark):
    rows = [(1, "N", None, 9), (2, "N", "A", 90), (3, "X", "A", 1)]
    rows += [(10 + i, f"Y{i % 9}", "A", 50) for i in range(90)] + [(200, "X", "B", 40_000)]
    trades = spark.createDataFrame(rows, "seq long, symbol string, industry string, shares int")
    top = approx_top_by_industry(trades, n=1, eps=0.25).collect()
    assert [(r.industry, r.symbol) for r in top] == [("A", "X")]


def test_one_stray_value_leaves_the_ranges_narrow(spark):
    values = spark.range(100_000, 200_000).union(spark.range(1))
    assert add_order_blocks(values, "id").select("_block").distinct().count() >= 8
