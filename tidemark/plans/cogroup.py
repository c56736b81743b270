"""Click and trade cogroups, and their tagged union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import cogroup_buckets, tagged_union
from tidemark.plans.trading import trades
from tidemark.session import job_dir, publish
from tidemark.sources import topics
from tidemark.sources.tables import distinct_records, read_table

CLICK_FIELDS = ["seq", "ts", "page_link"]
TRADE_FIELDS = ["seq", "ts", "shares", "share_price", "customer_id", "is_purchase"]


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """The page-click table, one row per record."""
    return distinct_records(read_table(spark, root, "page_clicks"))


def click_trade_cogroup(spark: SparkSession, root: str, interval_s: float = 3.0) -> DataFrame:
    """Each symbol's clicks and trades per time bucket, as two lists in rising seq."""
    return cogroup_buckets(clicks(spark, root), trades(spark, root, ["symbol", *TRADE_FIELDS]), "symbol", "ts", interval_s,
                           CLICK_FIELDS, TRADE_FIELDS, "clicks", "trades")


def run_click_trade_cogroup(spark: SparkSession, root: str, out_dir: str | None = None, interval_s: float = 3.0) -> DataFrame:
    """Write the cogrouped lists to the output folder; return them."""
    return publish(click_trade_cogroup(spark, root, interval_s), out_dir, "cogroups")


def tagged_click_trade_union(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and trades merged into one keyed stream, each row carrying one of them."""
    return tagged_union(clicks(spark, root), trades(spark, root, ["symbol", *TRADE_FIELDS]), "symbol", "click", "trade",
                        ["ts", "page_link"], TRADE_FIELDS[1:], "click", "trade")


def topic_click_trade_cogroup(spark: SparkSession, root: str, interval_s: float = 3.0) -> DataFrame:
    """Cogroup clicks and trades per record key straight from the raw topics."""
    records = read_table(spark, root, "topic_records")
    click_rows, _ = topics.decode_clicks(topics.topic(records, "click-events"))
    trade_rows, _ = topics.decode_trades(topics.topic(records, "stock-transactions"))
    return cogroup_buckets(click_rows, trade_rows, "rec_key", "ts", interval_s, CLICK_FIELDS, TRADE_FIELDS,
                           "clicks", "trades")


def run_topic_click_trade_cogroup(spark: SparkSession, root: str, out_dir: str | None = None,
                                  interval_s: float = 3.0) -> DataFrame:
    """Write the cogrouped lists as typed records (Parquet), quarantining unreadable payloads."""
    out_dir = out_dir or job_dir(spark, "topic-cogroups")
    records = read_table(spark, root, "topic_records")
    click_rows, bad_clicks = topics.decode_clicks(topics.topic(records, "click-events"))
    trade_rows, bad_trades = topics.decode_trades(topics.topic(records, "stock-transactions"))
    bad_clicks.unionByName(bad_trades).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    cogroup_buckets(click_rows, trade_rows, "rec_key", "ts", interval_s, CLICK_FIELDS, TRADE_FIELDS,
                    "clicks", "trades").write.mode("overwrite").parquet(f"{out_dir}/cogroups")
    return spark.read.parquet(f"{out_dir}/cogroups")
