"""Trend-monitor jobs: moving averages, alerts, and alerts with industry news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import performance as ops
from tidemark.operators.joins import asof_latest
from tidemark.operators.prefix import order_bounds
from tidemark.plans.trading import seq_bounds, trades
from tidemark.session import publish
from tidemark.sources.tables import read_table

PERFORMANCE_INPUT = ["seq", "symbol", "industry", "share_price", "shares", "arrived"]

ALERT_COLUMNS = ["symbol", "tick_end", "seq", "share_price", "shares", "price_average", "price_change_pct",
                 "volume_average", "volume_change_pct"]


def stock_performance(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each trade with its symbol's moving averages of price and volume and the distance from each."""
    return ops.stock_performance(trades(spark, root, PERFORMANCE_INPUT), n,
                                 bounds=seq_bounds(spark, root)).select(*ops.PERFORMANCE_COLUMNS)


def stock_performance_carry_rounding(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Moving averages as the alert job keeps them, rounding carried from one average to the next."""
    return ops.stock_performance_carry_rounding(trades(spark, root, PERFORMANCE_INPUT), n,
                                                bounds=seq_bounds(spark, root)).select(*ops.PERFORMANCE_COLUMNS)


def _alerts(spark: SparkSession, root: str, n: int, threshold: float, interval_ms: int) -> DataFrame:
    perf = ops.stock_performance(trades(spark, root, PERFORMANCE_INPUT), n, bounds=seq_bounds(spark, root))
    return ops.trend_alerts(perf.select(*ops.PERFORMANCE_COLUMNS, "industry", "arrived"),
                            threshold, interval_ms)


def trend_alerts(spark: SparkSession, root: str, n: int = 3, threshold: float = 50.0,
                 interval_ms: int = 600) -> DataFrame:
    """Symbols whose latest price or volume at a check tick is far off its moving average."""
    return _alerts(spark, root, n, threshold, interval_ms).select(*ALERT_COLUMNS)


def run_trend_alerts(spark: SparkSession, root: str, out_dir: str | None = None, n: int = 3, threshold: float = 50.0,
                     interval_ms: int = 600) -> DataFrame:
    """Write the alerts to the performance output folder; return them."""
    return publish(trend_alerts(spark, root, n, threshold, interval_ms), out_dir, "trend-alerts")


def alerts_with_industry_news(spark: SparkSession, root: str) -> DataFrame:
    """Trend alerts with the news of the symbol's industry current at the alert's tick."""
    alerts = _alerts(spark, root, 3, 50.0, 600)
    news = read_table(spark, root, "industry_news")
    times = read_table(spark, root, "trades").select(F.unix_micros("arrived").alias("t")).unionByName(
        news.select(F.unix_micros("ts").alias("t")))
    joined = asof_latest(alerts, news, "industry", "tick_end", "ts", "seq", ["news"], bounds=order_bounds(times))
    return joined.select("symbol", "tick_end", "seq", "industry", "price_change_pct", "volume_change_pct",
                         F.col("_asof.news").alias("news"))
