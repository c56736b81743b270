"""Market and security signal jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import signals as ops
from tidemark.plans.retail import append_once, purchases
from tidemark.plans.trading import trades
from tidemark.session import job_dir
from tidemark.sources.tables import distinct_records, read_table


def price_bars(spark: SparkSession, root: str, size_s: float = 60.0) -> DataFrame:
    """One-minute price bars per symbol, for charts and back-testing."""
    return ops.price_bars(trades(spark, root, ["seq", "symbol", "shares", "share_price", "ts", "arrived"]), size_s)


def customer_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's holdings, their value at the latest price and the profit so far."""
    return ops.customer_positions(trades(spark, root, ["seq", "customer_id", "symbol", "shares", "share_price", "is_purchase"]))


def card_use_alerts(spark: SparkSession, root: str, table_dir: str | None = None, window_minutes: float = 20.0) -> DataFrame:
    """Add alerts on cards used in two stores within ``window_minutes`` to the alert table, each once however
    often the job runs; return those added."""
    found = ops.cards_used_apart(purchases(spark, root, ["seq", "card_number", "ts", "store_id"]), window_minutes)
    return append_once(found, table_dir or job_dir(spark, "card-use-alerts"))


def trades_after_clicks(spark: SparkSession, root: str, window_s: float = 60.0) -> DataFrame:
    """Whether a symbol's trades follow views of its page more often than chance would have it."""
    columns = ["seq", "symbol", "ts"]
    return ops.trades_after_clicks(distinct_records(read_table(spark, root, "page_clicks"), columns),
                                   trades(spark, root, columns), window_s)
