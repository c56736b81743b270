"""Topic jobs: decoding, encoding, tables read from topics, replay, audit and copies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import retail as retail_ops
from tidemark.plans.trading import trades
from tidemark.session import job_dir, publish
from tidemark.sources import topics
from tidemark.sources.tables import read_table

RAW_COLUMNS = ["seq", "partition_id", "rec_offset", "rec_key", "rec_value", "rec_ts"]


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def run_decode(spark: SparkSession, root: str, topic: str, out_dir: str | None = None) -> DataFrame:
    """Decode one topic, writing its records and, apart, those that can't be read; return the decoded ones."""
    decoder = {"stock-transactions": topics.decode_trades, "purchases": topics.decode_purchases,
               "click-events": topics.decode_clicks}[topic]
    out_dir = out_dir or job_dir(spark, f"decoded-{topic}")
    decoded, rejected = decoder(topics.topic(records(spark, root), topic))
    publish(rejected, f"{out_dir}/quarantine", topic)
    return publish(decoded, f"{out_dir}/decoded", topic)


def decode_trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades decoded from the transaction topic."""
    return run_decode(spark, root, "stock-transactions")


def decode_purchase_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchases decoded from the purchase topic."""
    return run_decode(spark, root, "purchases")


def decode_click_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed clicks decoded from the click topic."""
    return run_decode(spark, root, "click-events").select("seq", "symbol", "ts", "page_link")


def encode_trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Trades encoded as JSON records keyed by symbol."""
    return topics.encode_trades(trades(spark, root))


def run_encode_trade_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the encoded trade records to the output folder; return them."""
    return publish(encode_trade_records(spark, root), out_dir, "encoded-trades")


def topic_sink_round_trip(spark: SparkSession, root: str, topic_dir: str | None = None,
                          name: str = "trades-by-symbol") -> DataFrame:
    """Append the trades to a topic as records keyed by symbol; return this run's records, read back from there.

    The topic's time text has whole seconds. What the topic held before stays in it.
    """
    target, run = topic_dir or job_dir(spark, "trade-topic"), uuid.uuid4().hex
    topics.write_topic(encode_trade_records(spark, root).select(
        "*", F.lit(name).alias("topic"), F.lit(run).alias("run")), target)
    written = (spark.read.schema("seq long, rec_key string, rec_value string, run string, topic string")
               .parquet(target).where((F.col("topic") == name) & (F.col("run") == run)))
    p = F.from_json("rec_value", topics.TRADE_PAYLOAD)
    return written.withColumn("p", p).select(
        "seq", "rec_key", "p.symbol", "p.sector", "p.industry", "p.shares", F.col("p.sharePrice").alias("share_price"),
        F.col("p.customerId").alias("customer_id"), F.col("p.purchase").alias("is_purchase"),
        topics.parse_trade_time("p.transactionTimestamp").alias("ts"))


def ticker_updates(spark: SparkSession, root: str) -> DataFrame:
    """The ticker topic as a stream of updates: keyed records whose value is a JSON object or a tombstone."""
    ticks = topics.topic(records(spark, root), "stock-ticker")
    return ticks.where(F.col("rec_key").isNotNull()
                       & (F.col("rec_value").isNull() | topics.is_json_object("rec_value")))


def latest_ticker_prices(spark: SparkSession, root: str) -> DataFrame:
    """The ticker topic read as a table: latest price per symbol, tombstones deleting symbols."""
    return latest_prices(ticker_updates(spark, root))


def latest_prices(updates: DataFrame) -> DataFrame:
    latest = topics.latest_by_key(updates, "rec_key", "seq", ["rec_value"])
    live = latest.where(F.col("rec_value").isNotNull())
    price = F.coalesce(F.from_json("rec_value", topics.TICKER_PAYLOAD)["price"], F.lit(0.0))
    return live.select(F.col("rec_key").alias("symbol"), price.alias("price"), "seq")


def record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition: counts, offset range, null keys, tombstones, rejects, last time."""
    return audit(records(spark, root))


def audit(recs: DataFrame, plain_text_topics=("src-topic",)) -> DataFrame:
    reject = (F.col("rec_value").isNotNull() & ~F.col("topic").isin(list(plain_text_topics))
              & ~topics.is_json_object("rec_value"))
    return (recs.groupBy("topic", "partition_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("rec_offset").alias("first_offset"), F.max("rec_offset").alias("last_offset"),
                 F.count(F.when(F.col("rec_key").isNull(), 1)).alias("null_keys"),
                 F.count(F.when(F.col("rec_value").isNull(), 1)).alias("tombstones"),
                 F.count(F.when(reject, 1)).alias("rejects"),
                 F.max("rec_ts").alias("last_ts")))


def run_record_audit(spark: SparkSession, root: str, audit_dir: str | None = None) -> DataFrame:
    """Append this run's audit rows to the audit table, stamped with the run time; return them."""
    table, run = audit_dir or job_dir(spark, "record-audit"), uuid.uuid4().hex
    rows = record_audit(spark, root)
    rows.withColumn("audited_at", F.current_timestamp()).withColumn("run", F.lit(run)).write.mode("append").parquet(table)
    return spark.read.parquet(table).where(F.col("run") == run).select(*rows.columns)


def uppercase_topic_copy(spark: SparkSession, root: str, source_topic: str = "src-topic") -> DataFrame:
    """Copy a plain-text topic with every value upper-cased (full Unicode rules) and keys kept."""
    src = topics.topic(records(spark, root), source_topic)
    return src.select("seq", "rec_key", F.upper("rec_value").alias("value"))


def run_uppercase_topic_copy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the upper-cased copy; return it."""
    return publish(uppercase_topic_copy(spark, root), out_dir, "uppercase-topic")


def topic_replay(spark: SparkSession, root: str, topic: str = "stock-transactions",
                 start: str = "earliest") -> DataFrame:
    """One topic's records from the earliest position; from the latest, none of the existing ones."""
    recs = topics.topic(records(spark, root), topic).select(*RAW_COLUMNS)
    if start == "latest":
        # Starting at the end means the first position is past the highest offset present now.
        ends = recs.groupBy("partition_id").agg(F.max("rec_offset").alias("_end"))
        return (recs.join(ends, on="partition_id", how="left")
                .where(F.col("_end").isNull() | (F.col("rec_offset") > F.col("_end")))
                .select(*RAW_COLUMNS))
    return recs


def parse_import_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Instants of the transaction times of imported database records."""
    return topics.import_timestamps(topics.topic(records(spark, root), "dbTxntransactions"))


def topic_purchase_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Running reward points straight from raw JSON purchase records."""
    from tidemark.operators.prefix import order_bounds
    raw = topics.topic(records(spark, root), "purchases")
    decoded, _ = topics.decode_purchases(raw)
    return retail_ops.running_rewards(decoded, bounds=order_bounds(raw.select("seq")))


def run_topic_purchase_rewards(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decode, quarantine the unreadable records, and write the reward records; return those."""
    out_dir = out_dir or job_dir(spark, "topic-rewards")
    _, rejected = topics.decode_purchases(topics.topic(records(spark, root), "purchases"))
    publish(rejected, f"{out_dir}/quarantine", "rejected")
    return publish(topic_purchase_rewards(spark, root), f"{out_dir}/rewards", "rewards")


def labelled_lines(df: DataFrame, label: str, key_col: str, value: str | None = None) -> DataFrame:
    """Add ``line``, ``[label]: key: K, value: V``, leaving every other column unchanged.

    The value is the given column, or the whole row as JSON. Nulls print as 'null'.
    """
    value_col = F.col(value) if value else F.to_json(F.struct(*[F.col(c) for c in df.columns]), topics.JSON_UTC)
    line = F.format_string("[%s]: key: %s, value: %s", F.lit(label),
                           F.coalesce(F.col(key_col).cast("string"), F.lit("null")),
                           F.coalesce(value_col.cast("string"), F.lit("null")))
    return df.withColumn("line", line)


def labelled_print(spark: SparkSession, root: str, label: str = "trades") -> DataFrame:
    """Trades passed through unchanged with their debug line, keyed by symbol."""
    return labelled_lines(trades(spark, root), label, "symbol")


def run_labelled_print(df: DataFrame, label: str, key_col: str, out_dir: str) -> DataFrame:
    """Write the debug lines to a text folder and return the records unchanged."""
    labelled_lines(df, label, key_col).select("line").write.mode("overwrite").text(out_dir)
    return df
