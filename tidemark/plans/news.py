"""Industry news: the current-news table and sessions enriched with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import windows as wops
from tidemark.operators.joins import asof_latest
from tidemark.operators.prefix import order_bounds
from tidemark.plans.trading import trades
from tidemark.session import publish
from tidemark.sources.tables import read_table
from tidemark.sources.topics import latest_by_key


def latest_industry_news(spark: SparkSession, root: str) -> DataFrame:
    """Current news per industry: the latest record wins and a null news record deletes the key."""
    news = read_table(spark, root, "industry_news")
    latest = latest_by_key(news, "industry", "seq", ["news", "ts"])
    return latest.where(F.col("news").isNotNull()).select("industry", "news", "ts", "seq")


def session_message(customer, symbol, count, news):
    """``Customer: c, Symbol: s - Purchased: n`` and the news on the next line; nulls written 'null'."""
    def text(c):
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(F.lit("Customer: "), text(customer), F.lit(", Symbol: "), text(symbol),
                    F.lit(" - Purchased: "), text(count), F.lit("\n\tNews: "), text(news), F.lit("\n"))


def enrich_sessions(sessions: DataFrame, news: DataFrame, bounds=None) -> DataFrame:
    """Attach to each finished session the news of its industry current at the session's end."""
    kept = sessions.where(F.col("industry").isNotNull())
    joined = asof_latest(kept, news, "industry", "session_end", "ts", "seq", ["news"], bounds=bounds)
    out = joined.withColumn("news", F.col("_asof.news")).drop("_asof")
    return out.withColumn("message", session_message(F.col("customer_id"), F.col("symbol"),
                                                     F.col("trade_count"), F.col("news")))


def session_news_enrichment(spark: SparkSession, root: str, gap_s: float = 10.0) -> DataFrame:
    """Trade sessions per customer, symbol and industry with the industry news current at their end."""
    sessions = wops.session_counts(trades(spark, root, ["seq", "customer_id", "symbol", "industry", "ts", "arrived"]),
                                   gap_s)
    news = read_table(spark, root, "industry_news")
    raw = read_table(spark, root, "trades")
    times = raw.select(F.unix_micros(F.coalesce("ts", "arrived")).alias("t")).unionByName(
        news.select(F.unix_micros("ts").alias("t")))
    out = enrich_sessions(sessions, news, order_bounds(times))
    return out.select("customer_id", "symbol", "industry", "session_start", "session_end", "trade_count",
                      "news", "message")


def run_session_news_enrichment(spark: SparkSession, root: str, out_dir: str | None = None, gap_s: float = 10.0) -> DataFrame:
    """Write the enriched messages to the output folder; return them."""
    return publish(session_news_enrichment(spark, root, gap_s), out_dir, "session-news")
