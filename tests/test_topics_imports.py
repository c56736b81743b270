"""Topic decoding, tables read from topics, audit, and database import and append."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tidemark.plans import imports, expected_sql, topics, trading
from tidemark.sources import jdbc
from tidemark.sources import topics as topic_src
from tidemark.sources.tables import read_table

TRADE_COLS = ["seq", "rec_key", "symbol", "sector", "industry", "shares", "share_price", "customer_id",
              "is_purchase", "ts"]
PURCHASE_COLS = ["seq", "first_name", "last_name", "customer_id", "card_number", "item", "department",
                 "employee_id", "quantity", "price", "ts", "zip_code", "store_id"]
CASES = [
    ("decode_trade_records", topics.decode_trade_records, TRADE_COLS, [0]),
    ("decode_purchase_records", topics.decode_purchase_records, PURCHASE_COLS, [0]),
    ("decode_click_records", topics.decode_click_records, ["seq", "symbol", "ts", "page_link"], [0]),
    ("latest_ticker_prices", topics.latest_ticker_prices, ["symbol", "price", "seq"], [0]),
    ("record_audit", topics.record_audit, ["topic", "partition_id", "records", "first_offset", "last_offset",
                                           "null_keys", "tombstones", "rejects", "last_ts"], [0, 1]),
    ("topic_replay", topics.topic_replay, ["seq", "partition_id", "rec_offset", "rec_key", "rec_value", "rec_ts"], [0]),
    ("parse_import_timestamps", topics.parse_import_timestamps, ["seq", "ts_text", "ts"], [0]),
    ("topic_top_symbols", trading.topic_top_symbols, ["industry", "rank", "symbol", "volume"], [0, 1]),
    ("topic_purchase_rewards", topics.topic_purchase_rewards,
     ["seq", "customer_id", "customer_name", "purchase_total", "points", "total_points", "days_from_last_purchase"],
     [0]),
    ("imported_shares_by_symbol", imports.imported_shares_by_symbol, ["symbol", "total_shares", "trade_count"], [0]),
    ("db_trade_incremental_import", imports.db_trade_incremental_import, imports.IMPORT_COLUMNS, [0]),
]


@pytest.mark.parametrize("name,fn,columns,key", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_small, duck, name, fn, columns, key):
    got = spark_rows(fn(spark, sf_small), columns)
    want = duck_rows(duck, expected_sql(name), columns)
    assert_same_rows(got, want, key)


def test_uppercase_full_unicode(spark, sf_small):
    rows = {r.seq: r.value for r in topics.uppercase_topic_copy(spark, sf_small).collect()}
    raw = {r.seq: r.rec_value for r in topic_src.topic(read_table(spark, sf_small, "topic_records"), "src-topic").collect()}
    assert rows.keys() == raw.keys()
    for seq, text in raw.items():
        assert rows[seq] == (text.upper() if text is not None else None)


def test_encode_then_decode_round_trip(spark, sf_small):
    encoded = topics.encode_trade_records(spark, sf_small).withColumn("topic", F.lit("stock-transactions"))
    encoded = encoded.withColumn("partition_id", F.lit(0)).withColumn("rec_offset", F.col("seq"))
    decoded, rejected = topic_src.decode_trades(encoded)
    assert rejected.count() == 0
    original = trading.trades(spark, sf_small)
    cols = ["seq", "symbol", "sector", "industry", "shares", "share_price", "customer_id", "is_purchase"]
    back = decoded.withColumn("ts_s", F.col("ts"))
    want = original.withColumn("ts_s", F.timestamp_seconds(F.floor(F.unix_micros("ts") / 1_000_000)))
    assert_same_rows(spark_rows(back, cols + ["ts_s"]), spark_rows(want, cols + ["ts_s"]), [0])


def test_decode_rejects_and_defaults(spark):
    # Payloads below are made up for the test, including deliberately broken ones.
    rows = [(1, "stock-transactions", 0, 1, "K", '{"symbol":"A","extra":1}', None),
            (2, "stock-transactions", 0, 2, "K", '{"symbol":"A","transactionTimestamp":"June 2, 2025"}', None),
            (3, "stock-transactions", 0, 3, "K", '', None),
            (4, "stock-transactions", 0, 4, "K", '[1]', None),
            (5, "stock-transactions", 0, 5, "K", None, None),
            (6, "stock-transactions", 0, 6, "K", '{"symbol":"B","transactionTimestamp":"Jun 2, 2025, 1:05:09 PM"}', None)]
    df = spark.createDataFrame(rows, "seq long, topic string, partition_id int, rec_offset long, rec_key string, "
                                     "rec_value string, rec_ts timestamp")
    decoded, rejected = topic_src.decode_trades(df)
    got = {r.seq: (r.shares, r.share_price, r.is_purchase, r.ts) for r in decoded.collect()}
    assert got == {1: (0, 0.0, False, None), 6: (0, 0.0, False, dt.datetime(2025, 6, 2, 13, 5, 9))}
    assert sorted(r.seq for r in rejected.collect()) == [2, 3, 4]


def test_latest_by_key_deletes_without_fallback(spark):
    df = spark.createDataFrame([("a", "1", 1), ("b", "2", 2), ("a", "3", 3), ("b", None, 4)],
                               "k string, v string, seq long")
    got = {r.k: r.v for r in topic_src.latest_by_key(df, "k", "seq", ["v"]).where("v is not null").collect()}
    assert got == {"a": "3"}


def test_incremental_import_resumes_from_mark(spark, sf_small, tmp_path):
    source = read_table(spark, sf_small, "db_transactions")
    half = source.agg(F.expr("percentile_disc(0.5) within group (order by txn_id)")).first()[0]
    work = str(tmp_path / "import")
    first = imports.run_import_with_totals(spark, source.where(F.col("txn_id") <= half), work)
    second = imports.run_import_with_totals(spark, source, work)
    third = imports.run_import_with_totals(spark, source, work)
    records = spark.read.parquet(f"{work}/records")
    assert records.count() == source.count()
    assert records.select("txn_id").distinct().count() == source.count()
    assert jdbc.read_mark(spark, f"{work}/state") == source.agg(F.max("txn_id")).first()[0]
    cols = ["symbol", "total_shares", "trade_count"]
    assert_same_rows(spark_rows(second, cols), spark_rows(imports.imported_shares_by_symbol(spark, sf_small), cols), [0])
    assert_same_rows(spark_rows(third, cols), spark_rows(second, cols), [0])
    assert first.count() > 0


def test_import_offset_text(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 2, 10, 0, 0, 123000),), (dt.datetime(2025, 1, 2, 10, 0),)],
                               "t timestamp_ntz")
    got = [r.x for r in df.select(jdbc.import_text_time("t", "America/New_York").alias("x")).collect()]
    assert got == ["2025-06-02T10:00:00.123-0400", "2025-01-02T10:00:00.000-0500"]


def test_append_is_idempotent(spark, sf_small, tmp_path):
    table = str(tmp_path / "transactions")
    first = imports.db_trade_append(spark, sf_small, table)
    n = trading.trades(spark, sf_small).count()
    assert first.count() == n
    assert first.select("txn_id").distinct().count() == n
    again = imports.db_trade_append(spark, sf_small, table)
    assert again.count() == 0
    assert spark.read.parquet(table).count() == n


def test_topic_sink_round_trip(spark, tmp_path):
    # A made-up ticker record, written to a topic folder and read back unchanged.
    df = spark.createDataFrame([(1, "xyZ", 30.0)], "seq long, symbol string, price double")
    out = str(tmp_path / "topics")
    topic_src.write_topic(topic_src.as_topic_records(df, "stock-ticker", F.col("symbol")), out)
    back = spark.read.parquet(out).where("topic = 'stock-ticker'")
    row = back.first()
    assert (row.rec_key, row.rec_value) == ("xyZ", '{"symbol":"xyZ","price":30.0}')
    parsed = back.select(F.from_json("rec_value", topic_src.TICKER_PAYLOAD).alias("p")).first().p
    assert (parsed.symbol, parsed.price) == ("xyZ", 30.0)


def test_topic_stream_sink_is_exactly_once(spark, sf_small, tmp_path):
    src = str(tmp_path / "src")
    trading.trades(spark, sf_small).limit(50).coalesce(1).write.parquet(src)
    from tidemark.sources.tables import read_table_stream
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        stream = read_table_stream(spark, src, "trades")
        topic_src.write_topic_stream(topic_src.as_topic_records(stream, "trades", F.col("symbol")), out, ckpt)
    assert spark.read.parquet(out).count() == 50


def test_rekey_composite(spark):
    df = spark.createDataFrame([("c1", "S")], "customer_id string, symbol string")
    got = topic_src.rekey(df, F.concat_ws("|", "customer_id", "symbol")).first().rec_key
    assert got == "c1|S"


def test_record_event_time_sources(spark):
    # Made-up records: a readable trade, an unreadable one, and a ticker without a record time.
    rows = [(1, "stock-transactions", 0, 1, "A", '{"transactionTimestamp":"Jun 2, 2025, 1:05:09 PM"}',
             dt.datetime(2025, 6, 2, 14, 0)),
            (2, "stock-transactions", 0, 2, "A", '{"symbol":"A"', dt.datetime(2025, 6, 2, 14, 0)),
            (3, "stock-ticker", 0, 3, "A", '{"price":1.0}', None)]
    df = spark.createDataFrame(rows, "seq long, topic string, partition_id int, rec_offset long, rec_key string, "
                                     "rec_value string, rec_ts timestamp")
    got = {r.seq: (r.time_source, r.event_ts) for r in topic_src.record_event_time(df).collect()}
    assert got[1] == ("payload", dt.datetime(2025, 6, 2, 13, 5, 9))
    assert got[2] == ("record", dt.datetime(2025, 6, 2, 14, 0))
    assert got[3][0] == "ingest" and got[3][1] is not None
