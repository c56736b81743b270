"""Streaming jobs over split, replayed input with a restart agree with their batch queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tidemark.operators.retail import masked
from tidemark.plans import retail, sales, topics, trading, windows
from tidemark.sources.tables import read_table, read_table_stream
from tidemark.plans import expected_sql
from tidemark.streaming import jobs, rankings


def _split_source(spark, root, name, tmp_path, pieces=4):
    """Write the table as seq-ordered files, then a file replaying copies of earlier rows."""
    table = read_table(spark, root, name)
    bounds = table.approxQuantile("seq", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    folder = tmp_path / f"{name}-in"
    parts = []
    for i in range(pieces):
        part = table
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        parts.append(part.orderBy("seq"))
    replay = table.where(F.col("seq") <= bounds[0]).sample(fraction=0.2, seed=7).orderBy("seq")
    return str(folder), parts + [replay]


def _run_with_restart(spark, folder, parts, name, start_job, **last):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.mode("append").parquet(folder)
    start_job(read_table_stream(spark, folder, name, max_files_per_trigger=1))
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(folder)
    start_job(read_table_stream(spark, folder, name, max_files_per_trigger=1), **last)


def test_industry_totals(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "trades", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "trades", lambda s: jobs.industry_totals_job(s, work))
    cols = ["industry", "total_shares", "trade_count"]
    assert_same_rows(spark_rows(jobs.industry_totals_result(spark, work), cols),
                     spark_rows(trading.industry_share_totals(spark, sf_small), cols), [0])


def test_top_symbols(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "trades", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "trades", lambda s: jobs.top_symbols_job(s, work))
    cols = ["industry", "rank", "symbol", "volume"]
    assert_same_rows(spark_rows(jobs.top_symbols_result(spark, work), cols),
                     spark_rows(trading.top_symbols_by_industry(spark, sf_small), cols), [0, 1])


def test_latest_ticker(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "topic_records", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "topic_records", lambda s: jobs.latest_ticker_job(s, work))
    cols = ["symbol", "price", "seq"]
    assert_same_rows(spark_rows(jobs.latest_ticker_result(spark, work), cols),
                     spark_rows(topics.latest_ticker_prices(spark, sf_small), cols), [0])


def test_running_rewards(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "purchases", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "purchases", lambda s: jobs.running_rewards_job(s, work))
    cols = ["seq", "customer_id", "customer_name", "purchase_total", "points", "total_points",
            "days_from_last_purchase"]
    assert_same_rows(spark_rows(jobs.running_rewards_result(spark, work), cols),
                     spark_rows(retail.running_rewards(spark, sf_small), cols), [0])


def test_beer_sales(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "beer_shipments", tmp_path)
    work = str(tmp_path / "job")
    rates = read_table(spark, sf_small, "currency_rates")
    _run_with_restart(spark, folder, parts, "beer_shipments", lambda s: jobs.beer_sales_routing_job(s, rates, work))
    cols = ["seq", "partition_id", "event_ts", "route", "original_currency", "currency", "total_sales_usd", "cases",
            "product_type"]
    assert_same_rows(spark_rows(jobs.beer_sales_routing_result(spark, work), cols),
                     spark_rows(sales.beer_sales_routing(spark, sf_small), cols), [0])


def test_tumbling_shares(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "trades", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "trades", lambda s: jobs.tumbling_shares_job(s, work))
    cols = ["symbol", "window_start", "window_end", "total_shares", "trade_count"]
    assert_same_rows(spark_rows(jobs.tumbling_shares_result(spark, work), cols),
                     spark_rows(windows.tumbling_shares_by_symbol(spark, sf_small), cols), [0, 1])


def test_retail_fanout(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "purchases", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "purchases", lambda s: jobs.retail_fanout_job(s, work))
    cols = ["seq", "card_number", "customer_id"]
    assert_same_rows(spark_rows(jobs.retail_fanout_result(spark, work), cols),
                     spark_rows(retail.retail_purchase_fanout(spark, sf_small), cols), [0])
    alert_cols = ["seq", "employee_id", "item"]
    assert_same_rows(spark_rows(jobs.retail_fanout_result(spark, work, "security_alerts"), alert_cols),
                     spark_rows(retail.security_alerts(spark, sf_small), alert_cols), [0])
    reward_cols = ["seq", "total_points", "days_from_last_purchase"]
    assert_same_rows(spark_rows(jobs.retail_fanout_result(spark, work, "rewards"), reward_cols),
                     spark_rows(retail.running_rewards(spark, sf_small), reward_cols), [0])


def test_session_counts(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "trades", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "trades", lambda s, **last: jobs.session_counts_job(s, work, **last),
                      end_of_input=True)
    cols = ["customer_id", "symbol", "industry", "session_start", "session_end", "trade_count"]
    assert_same_rows(spark_rows(jobs.session_counts_result(spark, work), cols),
                     spark_rows(windows.session_trade_counts(spark, sf_small), cols), [0, 1, 2, 3])


def test_correlated_purchases(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "purchases", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "purchases", lambda s: jobs.correlated_purchases_job(s, work))
    cols = ["beer_seq", "book_seq", "customer_id", "customer_name", "purchase_ts1", "purchase_ts2", "items",
            "total_amount"]
    assert_same_rows(spark_rows(jobs.correlated_purchases_result(spark, work), cols),
                     spark_rows(retail.correlated_purchases(spark, sf_small), cols), [0, 1])


def test_click_trade_cogroup(spark, sf_small, tmp_path):
    from tidemark.plans import cogroup
    work = str(tmp_path / "job")
    sources = [(name, *_split_source(spark, sf_small, name, tmp_path)) for name in ("page_clicks", "trades")]
    for pieces, last in ((slice(2), {}), (slice(2, None), {"end_of_input": True})):
        for _, folder, parts in sources:
            for part in parts[pieces]:
                part.coalesce(1).write.mode("append").parquet(folder)
        jobs.click_trade_cogroup_job(*[read_table_stream(spark, folder, name, 1) for name, folder, _ in sources], work, **last)
    cols = ["symbol", "bucket_start", "bucket_end", "clicks", "trades"]
    assert_same_rows(spark_rows(jobs.click_trade_cogroup_result(spark, work), cols),
                     spark_rows(cogroup.click_trade_cogroup(spark, sf_small), cols), [0, 1])


def test_trend_alerts(spark, sf_small, tmp_path):
    from tidemark.plans import performance
    folder, parts = _split_source(spark, sf_small, "trades", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "trades", lambda s, **last: jobs.trend_alerts_job(s, work, **last),
                      end_of_input=True)
    assert_same_rows(spark_rows(jobs.trend_alerts_result(spark, work), performance.ALERT_COLUMNS),
                     spark_rows(performance.trend_alerts(spark, sf_small), performance.ALERT_COLUMNS), [0, 2])


def test_trend_alert_comes_without_another_trade(spark, tmp_path):
    """Made-up trades: S jumps and falls silent, and only O trades on."""
    rows = [(i, f"2025-06-02 00:00:{i:02}", "S", 10.0, 5) for i in range(1, 4)] + [
        (4, "2025-06-02 00:00:04", "S", 90.0, 5), (5, "2025-06-02 00:05:00", "O", 10.0, 5)]
    work, src = str(tmp_path / "job"), str(tmp_path / "in")
    made = spark.createDataFrame(rows, "seq long, at string, symbol string, share_price double, shares int")
    made.withColumn("arrived", F.to_timestamp("at")).drop("at").coalesce(1).write.parquet(src)
    jobs.trend_alerts_job(read_table_stream(spark, src, "trades"), work)
    assert [(r.symbol, r.seq, r.price_average) for r in jobs.trend_alerts_result(spark, work).collect()] == [("S", 4, 36.67)]


def test_session_news(spark, sf_small, tmp_path):
    from tidemark.plans import news
    work = str(tmp_path / "job")
    folder, parts = _split_source(spark, sf_small, "trades", tmp_path)
    reached = parts[1].agg(F.max("arrived")).first()[0]
    table, news_folder = read_table(spark, sf_small, "industry_news"), str(tmp_path / "news")

    def start(trades, **last):
        # The news keeps pace with the trades: what was sent during the first half comes with it.
        table.where((F.col("ts") > reached) if last else (F.col("ts") <= reached)).write.mode("append").parquet(news_folder)
        jobs.session_news_job(trades, read_table_stream(spark, news_folder, "industry_news"), work, **last)
    _run_with_restart(spark, folder, parts, "trades", start, end_of_input=True)
    cols = ["customer_id", "symbol", "industry", "session_start", "session_end", "trade_count", "news", "message"]
    assert_same_rows(spark_rows(jobs.session_news_result(spark, work), cols),
                     spark_rows(news.session_news_enrichment(spark, sf_small), cols), [0, 1, 2, 3])


def test_running_rewards_keyed_state(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "purchases", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "purchases", lambda s: jobs.running_rewards_keyed_job(s, work))
    cols = ["seq", "customer_id", "customer_name", "purchase_total", "points", "total_points",
            "days_from_last_purchase"]
    assert_same_rows(spark_rows(jobs.running_rewards_result(spark, work), cols),
                     spark_rows(retail.running_rewards(spark, sf_small), cols), [0])


def test_topic_replay_resumes_and_starts_latest(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "topic_records", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "topic_records",
                      lambda s: jobs.topic_replay_job(s, work, "stock-transactions"))
    cols = ["seq", "partition_id", "rec_offset", "rec_key", "rec_value", "rec_ts"]
    got = spark_rows(jobs.topic_replay_result(spark, work), cols)
    assert_same_rows(got, spark_rows(topics.topic_replay(spark, sf_small), cols), [0])

    latest_work = str(tmp_path / "latest")
    jobs.topic_replay_job(read_table_stream(spark, folder, "topic_records", 1), latest_work, "stock-transactions",
                          start="latest", existing=spark.read.parquet(folder))
    assert jobs.topic_replay_result(spark, latest_work).count() == 0
    # A record appended after the first start is delivered; this one is made up for the test.
    extra = spark.createDataFrame([(10**18, "stock-transactions", 0, 10**9, "K", "{}", None)],
                                  "seq long, topic string, partition_id int, rec_offset long, rec_key string, "
                                  "rec_value string, rec_ts timestamp")
    extra.write.mode("append").parquet(folder)
    jobs.topic_replay_job(read_table_stream(spark, folder, "topic_records", 1), latest_work, "stock-transactions",
                          start="latest", existing=spark.read.parquet(folder))
    assert [r.seq for r in jobs.topic_replay_result(spark, latest_work).collect()] == [10**18]


def test_retail_fanout_keyed_state(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "purchases", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "purchases", lambda s: jobs.retail_fanout_keyed_job(s, work))
    cols = ["seq", "customer_id", "first_name", "last_name", "card_number", "item", "department", "employee_id",
            "quantity", "price", "ts", "zip_code", "store_id"]
    assert_same_rows(spark_rows(jobs.retail_fanout_result(spark, work), cols),
                     spark_rows(masked(retail.purchases(spark, sf_small)), cols), [0])
    reward_cols = ["seq", "customer_id", "customer_name", "purchase_total", "points", "total_points",
                   "days_from_last_purchase"]
    assert_same_rows(spark_rows(jobs.retail_fanout_result(spark, work, "rewards"), reward_cols),
                     spark_rows(retail.running_rewards(spark, sf_small), reward_cols), [0])
    route_cols = ["seq", "route", "department"]
    assert_same_rows(spark_rows(jobs.retail_fanout_result(spark, work, "departments"), route_cols),
                     spark_rows(retail.department_routing(spark, sf_small), route_cols), [0])


def test_lookup_reads_running_totals_stream(spark, sf_small, tmp_path):
    work = str(tmp_path / "job")
    src = str(tmp_path / "trades-in")
    trading.trades(spark, sf_small).coalesce(1).write.parquet(src)
    jobs.industry_totals_job(read_table_stream(spark, src, "trades"), work)
    via_stream = {r.industry: r.answer for r in
                  trading.industry_total_lookup(spark, sf_small, streaming_job_dir=work).collect()}
    direct = {r.industry: r.answer for r in trading.industry_total_lookup(spark, sf_small).collect()}
    assert via_stream == direct and direct


def test_window_lookup_reads_stream_table(spark, sf_small, tmp_path):
    work = str(tmp_path / "job")
    src = str(tmp_path / "trades-in")
    trading.trades(spark, sf_small).coalesce(1).write.parquet(src)
    jobs.tumbling_shares_job(read_table_stream(spark, src, "trades"), work)
    cols = ["symbol", "window_start", "window_end", "total_shares", "trade_count"]
    assert_same_rows(spark_rows(windows.window_state_lookup(spark, sf_small, keys=["VQX"], streaming_job_dir=work), cols),
                     spark_rows(windows.window_state_lookup(spark, sf_small, keys=["VQX"]), cols), [0, 1])


def test_record_audit_stream_adds_up(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "topic_records", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts[:4], "topic_records", lambda s: jobs.record_audit_job(s, work))
    per_batch = jobs.record_audit_result(spark, work)
    assert per_batch.select("batch_id").distinct().count() == 4
    totals = {(r.topic, r.partition_id): (r.n, r.nk, r.t, r.rj) for r in per_batch.groupBy("topic", "partition_id")
              .agg(F.sum("records").alias("n"), F.sum("null_keys").alias("nk"), F.sum("tombstones").alias("t"),
                   F.sum("rejects").alias("rj")).collect()}
    want = {(r.topic, r.partition_id): (r.records, r.null_keys, r.tombstones, r.rejects)
            for r in topics.record_audit(spark, sf_small).collect()}
    assert totals == want


def test_uppercase_copy_stream_once(spark, sf_small, tmp_path):
    folder, parts = _split_source(spark, sf_small, "topic_records", tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_with_restart(spark, folder, parts[:4], "topic_records", lambda s: jobs.uppercase_copy_job(s, out, ckpt))
    got = {r.seq: r.rec_value for r in spark.read.parquet(out).collect()}
    want = {r.seq: r.value for r in topics.uppercase_topic_copy(spark, sf_small).collect()}
    assert got == want


def test_live_rankings(spark, sf_small, duck, tmp_path):
    folder, parts = _split_source(spark, sf_small, "topic_records", tmp_path)
    work = str(tmp_path / "job")
    _run_with_restart(spark, folder, parts, "topic_records", lambda s: rankings.ranking_reports_job(s, work))
    assert_same_rows(spark_rows(rankings.ranking_reports_result(spark, work), ["industry", "report"]),
                     duck_rows(duck, expected_sql("live_ranking_reports"), ["industry", "report"]), [0])
    cols = ["industry", "total_volume", "symbol_count"]
    assert_same_rows(spark_rows(rankings.regrouped_volumes_result(spark, work), cols),
                     spark_rows(trading.regroup_symbol_volumes(spark, sf_small), cols), [0])


def test_last_symbol_leaves_its_industry(spark, tmp_path):
    """Made-up records: A moves from food to toys, then is deleted."""
    work, src = str(tmp_path / "job"), str(tmp_path / "in")
    values = ['{"industry": "food", "volume": 1000}', '{"industry": "toys", "volume": 7}', None]
    for seq, value in enumerate(values):
        spark.createDataFrame([(seq, "share-volume", "A", value)], "seq long, topic string, rec_key string, rec_value string") \
            .coalesce(1).write.mode("append").parquet(src)
        rankings.ranking_reports_job(read_table_stream(spark, src, "topic_records"), work)
        if seq == 0:
            opened = rankings.ranking_reports_result(spark, work)
    assert {tuple(r) for r in rankings.ranking_reports_result(spark, work).collect()} == {("food", ""), ("toys", "")}
    published = spark.read.parquet(f"{work}/out/reports").orderBy("batch", "industry").collect()
    assert [(r.industry, r.report) for r in published] == [
        ("food", "[food]: 1)A:1,000 "), ("food", ""), ("toys", "[toys]: 1)A:7 "), ("toys", "")]
    assert [tuple(r) for r in opened.collect()] == [("food", "[food]: 1)A:1,000 ")]  # still there two batches on
