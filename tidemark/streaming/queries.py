"""Streaming jobs run over a folder of landing tables until everything present is processed.

Each function streams a landing table (a Parquet file or folder) into its job
under a fresh folder of the shared working folder and returns the job's
maintained result. Jobs take records in seq order, which the files of a folder
need not have. A table small enough for one micro-batch is streamed as it is;
a larger one is first put in order and arrives part by part, the job going on
from its checkpoint each time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.prefix import order_bounds
from tidemark.session import job_dir
from tidemark.sources.tables import read_table, read_table_stream, stored_bytes, table_path
from tidemark.streaming import jobs, rankings, silence

#: Bytes of a landing table in one micro-batch. Every batch has a fixed cost, so small files share one; what a job must
#: hold until event time has passed a batch stays bounded.
BATCH_BYTES = 256 << 20


def _feed(spark: SparkSession, root: str, names: list[str], job: Callable[..., object]) -> None:
    """Call ``job(*streams, end_of_input)`` for each part of the tables ``names``, in seq order."""
    parts = math.ceil(max(stored_bytes(spark, table_path(root, name)) for name in names) / BATCH_BYTES)
    if parts <= 1:
        job(*[read_table_stream(spark, table_path(root, name), name) for name in names], True)
        return
    landing = {name: job_dir(spark, f"{name}-in-order") for name in names}
    edges = {name: order_bounds(read_table(spark, root, name).select("seq"))[0] for name in names}
    for i in range(parts):
        for name in names:
            rows, cuts = read_table(spark, root, name), edges[name]
            if i > 0:
                rows = rows.where(F.col("seq") > cuts[i * (len(cuts) - 1) // parts])
            if i < parts - 1:
                rows = rows.where(F.col("seq") <= cuts[(i + 1) * (len(cuts) - 1) // parts])
            rows.write.mode("append").parquet(landing[name])
        job(*[read_table_stream(spark, landing[name], name) for name in names], i == parts - 1)


def industry_totals_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "industry-totals")
    _feed(spark, root, ["trades"], lambda trades, _: jobs.industry_totals_job(trades, work))
    return jobs.industry_totals_result(spark, work)


def top_symbols_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "top-symbols")
    _feed(spark, root, ["trades"], lambda trades, _: jobs.top_symbols_job(trades, work))
    return jobs.top_symbols_result(spark, work)


def latest_ticker_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "latest-ticker")
    _feed(spark, root, ["topic_records"], lambda topic_records, _: jobs.latest_ticker_job(topic_records, work))
    return jobs.latest_ticker_result(spark, work)


def running_rewards_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "running-rewards")
    _feed(spark, root, ["purchases"], lambda purchases, _: jobs.running_rewards_keyed_job(purchases, work))
    return jobs.running_rewards_result(spark, work)


def beer_sales_routing_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "beer-sales")
    rates = read_table(spark, root, "currency_rates")
    _feed(spark, root, ["beer_shipments"], lambda shipments, _: jobs.beer_sales_routing_job(shipments, rates, work))
    return jobs.beer_sales_routing_result(spark, work)


def tumbling_shares_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "tumbling-shares")
    _feed(spark, root, ["trades"], lambda trades, _: jobs.tumbling_shares_job(trades, work))
    return jobs.tumbling_shares_result(spark, work)


def retail_fanout_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "retail-fanout")
    _feed(spark, root, ["purchases"], lambda purchases, _: jobs.retail_fanout_keyed_job(purchases, work))
    return jobs.retail_fanout_result(spark, work)


def session_counts_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "session-counts")
    _feed(spark, root, ["trades"], lambda trades, last: jobs.session_counts_job(trades, work, end_of_input=last))
    return jobs.session_counts_result(spark, work)


def correlated_purchases_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "correlated-purchases")
    _feed(spark, root, ["purchases"], lambda purchases, _: jobs.correlated_purchases_job(purchases, work))
    return jobs.correlated_purchases_result(spark, work)


def click_trade_cogroup_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "click-trade-cogroup")
    _feed(spark, root, ["page_clicks", "trades"],
          lambda clicks, trades, last: jobs.click_trade_cogroup_job(clicks, trades, work, end_of_input=last))
    return jobs.click_trade_cogroup_result(spark, work)


def trend_alerts_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "trend-alerts")
    _feed(spark, root, ["trades"], lambda trades, last: jobs.trend_alerts_job(trades, work, end_of_input=last))
    return jobs.trend_alerts_result(spark, work)


def session_news_streaming(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "session-news")
    news = read_table_stream(spark, table_path(root, "industry_news"), "industry_news")
    _feed(spark, root, ["trades"], lambda trades, last: jobs.session_news_job(trades, news, work, end_of_input=last))
    return jobs.session_news_result(spark, work)


def topic_replay(spark: SparkSession, root: str, topic: str = "stock-transactions",
                 start: str = "earliest") -> DataFrame:
    """Replay one topic from the earliest (or latest) position with stored read positions."""
    work = job_dir(spark, "topic-replay")
    existing = read_table(spark, root, "topic_records") if start == "latest" else None
    _feed(spark, root, ["topic_records"],
          lambda records, _: jobs.topic_replay_job(records, work, topic, start, existing))
    return jobs.topic_replay_result(spark, work)


def live_ranking_reports(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each industry's last published top-``n`` line, kept right as symbols change, move and are deleted."""
    work = job_dir(spark, "ranking-reports")
    _feed(spark, root, ["topic_records"], lambda records, _: rankings.ranking_reports_job(records, work, n))
    return rankings.ranking_reports_result(spark, work)


def silent_symbol_alerts(spark: SparkSession, root: str, limit_s: float = 1800.0) -> DataFrame:
    """Symbols that sent no trade for ``limit_s``, noticed while they were silent."""
    work = job_dir(spark, "silent-symbols")
    _feed(spark, root, ["trades"], lambda trades, _: silence.silent_symbols_job(trades, work, limit_s))
    return silence.silent_symbols_result(spark, work)
