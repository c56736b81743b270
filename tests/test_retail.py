"""Retail jobs compared with their expected SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tidemark.operators import retail as ops
from tidemark.plans import expected_sql, retail

PURCHASE_SCHEMA = ("seq long, customer_id string, first_name string, last_name string, card_number string, "
                   "item string, department string, employee_id string, quantity int, price double, "
                   "ts timestamp_ntz, zip_code string, store_id string")

CASES = [
    ("purchase_patterns", retail.purchase_patterns, ["seq", "zip_code", "item", "purchase_ts", "amount"]),
    ("purchase_rewards", retail.purchase_rewards, ["seq", "customer_id", "customer_name", "purchase_total", "points"]),
    ("large_purchases", retail.large_purchases, ["seq", "customer_id", "item", "department", "quantity", "price",
                                                 "amount", "ts", "card_number"]),
    ("security_alerts", retail.security_alerts, ["seq", "employee_id", "purchase_ts", "item", "store_id",
                                                 "customer_id"]),
    ("department_routing", retail.department_routing, ["seq", "route", "department", "customer_id", "item",
                                                       "quantity", "price"]),
    ("running_rewards", retail.running_rewards, ["seq", "customer_id", "customer_name", "purchase_total", "points",
                                                 "total_points", "days_from_last_purchase"]),
    ("correlated_purchases", retail.correlated_purchases, ["beer_seq", "book_seq", "customer_id", "customer_name",
                                                           "purchase_ts1", "purchase_ts2", "items", "total_amount"]),
    ("purchase_epoch_seconds", retail.purchase_epoch_seconds, ["seq", "purchase_ts", "epoch_seconds"]),
    ("next_workday", retail.next_workday, ["seq", "purchase_date", "next_workday"]),
    ("retail_purchase_fanout", retail.retail_purchase_fanout, ops.PURCHASE_COLUMNS),
    ("customer_colocation", retail.customer_colocation, ops.PURCHASE_COLUMNS),
]


@pytest.mark.parametrize("name,fn,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_small, duck, name, fn, columns):
    got = spark_rows(fn(spark, sf_small), columns)
    want = duck_rows(duck, expected_sql(name), columns)
    assert_same_rows(got, want, [0, 1] if name == "correlated_purchases" else [0])


def _purchase(seq, customer="c1", first="Ann", last="Lee", card="1234-5678-9012-3456", item="it",
              dept="cafe", emp="0001", qty=1, price=1.0, ts=dt.datetime(2025, 6, 2, 12, 0)):
    return (seq, customer, first, last, card, item, dept, emp, qty, price, ts, "12345", "ST-1")


def test_masking_rules(spark):
    df = spark.createDataFrame([_purchase(1, card="abcde-1234-5678"), _purchase(2, card=None),
                                _purchase(3, card="12"), _purchase(4, card=" 1234 ")], PURCHASE_SCHEMA)
    got = {r.seq: r.card_number for r in ops.masked(df).collect()}
    assert got == {1: "xxxx-xxxx-xxxx-5678", 2: None, 3: "xxxx-xxxx-xxxx-xxxx", 4: "xxxx-xxxx-xxxx-234 "}


def test_minimum_is_strict(spark):
    df = spark.createDataFrame([_purchase(1, qty=1, price=100.00), _purchase(2, qty=1, price=100.01)],
                               PURCHASE_SCHEMA)
    assert [r.seq for r in ops.large_purchases(df).collect()] == [2]


def test_points_truncate_then_add(spark):
    df = spark.createDataFrame([_purchase(1, qty=1, price=1.5), _purchase(2, qty=1, price=1.5),
                                _purchase(3, qty=1, price=-3.5)], PURCHASE_SCHEMA)
    got = [(r.points, r.total_points) for r in ops.running_rewards(df).orderBy("seq").collect()]
    assert got == [(1, 1), (1, 2), (-3, -1)]


def test_running_rewards_blocks_agree(spark, sf_small):
    base = retail.purchases(spark, sf_small)
    cols = ["seq", "total_points", "days_from_last_purchase"]
    assert_same_rows(spark_rows(ops.running_rewards(base, rows_per_block=300), cols),
                     spark_rows(ops.running_rewards(base), cols), [0])


def test_days_from_last_purchase(spark):
    df = spark.createDataFrame([_purchase(1, ts=dt.datetime(2025, 6, 2, 23, 0)),
                                _purchase(2, ts=None),
                                _purchase(3, ts=dt.datetime(2025, 6, 5, 1, 0)),
                                _purchase(4, ts=dt.datetime(2025, 6, 3, 1, 0))], PURCHASE_SCHEMA)
    got = [r.days_from_last_purchase for r in ops.running_rewards(df).orderBy("seq").collect()]
    assert got == [0, 0, 0, -2]


def test_routing_first_match_and_case(spark):
    df = spark.createDataFrame([_purchase(1, dept="CAFE"), _purchase(2, dept="cafe "), _purchase(3, dept=None),
                                _purchase(4, dept="Electronics"), _purchase(5, dept="beer")], PURCHASE_SCHEMA)
    got = {r.seq: r.route for r in ops.department_routing(df).collect()}
    assert got == {1: "cafe", 4: "electronics"}


def test_pairs_inclusive_bounds(spark):
    base = dt.datetime(2025, 6, 2, 12, 0)
    rows = [_purchase(1, dept="beer", ts=base),
            _purchase(2, dept="book", ts=base - dt.timedelta(seconds=1200)),
            _purchase(3, dept="Book", ts=base + dt.timedelta(seconds=1200)),
            _purchase(4, dept="book", ts=base + dt.timedelta(seconds=1201)),
            _purchase(5, dept="book", customer="c2", ts=base)]
    got = sorted((r.beer_seq, r.book_seq) for r in ops.correlated_purchases(spark.createDataFrame(
        rows, PURCHASE_SCHEMA)).collect())
    assert got == [(1, 2), (1, 3)]


def test_colocation_writes_each_customer_to_one_file(spark, sf_small, tmp_path):
    out = str(tmp_path / "colocated")
    written = retail.run_customer_colocation(spark, sf_small, out, files=4)
    assert written.count() == retail.purchases(spark, sf_small).count()
    seen = {}
    for f in (tmp_path / "colocated").glob("*.parquet"):
        t = pq.read_table(f, columns=["customer_id", "seq"]).to_pandas()
        t = t[t.customer_id.notna()]
        for cust, grp in t.groupby("customer_id", sort=False):
            assert cust not in seen, f"customer {cust} in two files"
            seen[cust] = f
            assert list(grp.seq) == sorted(grp.seq)
    assert seen


def test_fanout_outputs_equal_their_queries(spark, sf_small, tmp_path):
    out = retail.run_retail_fanout(spark, sf_small, str(tmp_path / "fanout"))
    cols = ["seq", "customer_id", "customer_name", "purchase_total", "points"]
    assert_same_rows(spark_rows(out["rewards"], cols), spark_rows(retail.purchase_rewards(spark, sf_small), cols), [0])
    cols = ["seq", "route", "department"]
    assert_same_rows(spark_rows(out["departments"], cols),
                     spark_rows(retail.department_routing(spark, sf_small), cols), [0])
    assert out["archive"].count() == retail.retail_purchase_fanout(spark, sf_small).count()
