"""Trade jobs: symbol volumes, top-N rankings and reports, industry totals and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import trades as ops
from tidemark.session import job_dir, publish
from tidemark.sources import topics
from tidemark.sources.tables import distinct_records, read_table


def seq_bounds(spark: SparkSession, root: str, table: str = "trades"):
    """Range and row count of a landing table's seq, from a scan of that one column."""
    from tidemark.operators.prefix import order_bounds
    return order_bounds(read_table(spark, root, table).select("seq"))


def trades(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The trade table, one row per record, keeping ``columns`` (all when None)."""
    return distinct_records(read_table(spark, root, "trades"), columns)


VOLUME_COLUMNS = ["seq", "symbol", "industry", "shares"]


def volume_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Total shares per symbol, with the industry of its first trade and its trade count."""
    return ops.volume_by_symbol(trades(spark, root, VOLUME_COLUMNS)).select("symbol", "industry", "volume",
                                                                             "trade_count")


def top_symbols_by_industry(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-volume symbols of each industry."""
    return ops.top_symbols_by_industry(trades(spark, root, VOLUME_COLUMNS), n)


def top_symbols_report(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """One published report line per industry for its top-``n`` ranking."""
    return ops.top_symbols_report(top_symbols_by_industry(spark, root, n))


def run_top_symbols(spark: SparkSession, root: str, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """Write the ranking table and the report lines under ``out_dir``; return the ranking."""
    out_dir = out_dir or job_dir(spark, "top-symbols")
    written = publish(top_symbols_by_industry(spark, root, n), f"{out_dir}/ranking", "ranking")
    publish(ops.top_symbols_report(written), f"{out_dir}/report", "report")
    return written


def run_top_symbols_report(spark: SparkSession, root: str, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """As :func:`run_top_symbols`; return the report lines as published."""
    out_dir = out_dir or job_dir(spark, "top-symbols")
    run_top_symbols(spark, root, out_dir, n)
    return spark.read.parquet(f"{out_dir}/report")


def industry_share_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total shares and trade count per industry."""
    return ops.industry_share_totals(trades(spark, root, ["seq", "industry", "shares"]))


def run_industry_share_totals(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Write the totals table that lookups read; return it as written."""
    return publish(industry_share_totals(spark, root), table_dir, "industry-totals")


def industry_share_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The industry's running share total after each trade."""
    return ops.industry_share_changelog(trades(spark, root, ["seq", "industry", "shares"]),
                                        bounds=seq_bounds(spark, root))


def industry_total_lookup(spark: SparkSession, root: str, keys: Sequence[str] = (),
                          totals_table: str | None = None, streaming_job_dir: str | None = None) -> DataFrame:
    """Answer lookups of industry totals as ``key:value``, reading the maintained totals
    (a written totals table, or the state of a running totals stream) when one is given
    and computing the totals from the trades otherwise."""
    if streaming_job_dir:
        from tidemark.streaming.jobs import industry_totals_result
        totals = industry_totals_result(spark, streaming_job_dir)
    elif totals_table:
        totals = spark.read.parquet(totals_table)
    else:
        totals = industry_share_totals(spark, root)
    return ops.lookup_totals(totals, "industry", "total_shares", list(keys), spark)


def regroup_symbol_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Regroup the latest share-volume record per symbol by industry.

    A symbol whose latest record moved it to another industry counts only
    there; a tombstone removes it.
    """
    records = topics.topic(read_table(spark, root, "topic_records"), "share-volume")
    usable = records.where(F.col("rec_value").isNull() | topics.is_json_object("rec_value"))
    latest = topics.latest_by_key(usable, "rec_key", "seq", ["rec_value"])
    parsed = (latest.where(F.col("rec_value").isNotNull())
              .withColumn("_p", F.from_json("rec_value", topics.SHARE_VOLUME_PAYLOAD))
              .where(F.col("_p.industry").isNotNull()))
    return (parsed.groupBy(F.col("_p.industry").alias("industry"))
            .agg(F.sum(F.coalesce(F.col("_p.volume"), F.lit(0))).cast("long").alias("total_volume"),
                 F.count(F.lit(1)).alias("symbol_count")))


def decoded_topic_trades(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Trades decoded from the transaction topic, and the quarantined records."""
    return topics.decode_trades(topics.topic(read_table(spark, root, "topic_records"), "stock-transactions"))


def topic_top_symbols(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top ``n`` symbols per industry straight from the raw transaction topic."""
    decoded, _ = decoded_topic_trades(spark, root)
    return ops.top_symbols_by_industry(decoded, n)


def run_topic_top_symbols(spark: SparkSession, root: str, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """Decode, quarantine the unreadable records, and write the ranking."""
    out_dir = out_dir or job_dir(spark, "topic-top-symbols")
    decoded, rejected = decoded_topic_trades(spark, root)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    ranking = ops.top_symbols_by_industry(decoded, n)
    ranking.write.mode("overwrite").parquet(f"{out_dir}/ranking")
    return spark.read.parquet(f"{out_dir}/ranking")


def imported_trades(spark: SparkSession, root: str) -> DataFrame:
    """Database transactions as trade rows, ordered by transaction id."""
    db = read_table(spark, root, "db_transactions")
    return db.select(F.col("txn_id").alias("seq"), F.col("smbl").alias("symbol"),
                     F.col("indsty").alias("industry"),
                     F.coalesce(F.col("shrs"), F.lit(0)).alias("shares"))


def imported_top_symbols(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top ``n`` symbols per industry over the imported database transactions."""
    return ops.top_symbols_by_industry(imported_trades(spark, root), n)


def approx_top_symbols_by_industry(spark: SparkSession, root: str, n: int = 3, eps: float = 0.001) -> DataFrame:
    """Top ``n`` symbols per industry from bounded summaries, each volume within ``eps``
    times the industry total of the true one."""
    from tidemark.operators.approx import approx_top_by_industry
    return approx_top_by_industry(trades(spark, root, VOLUME_COLUMNS), n, eps)


def run_trade_fanout(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Read the trade source once and feed industry totals, windowed symbol totals and
    customer session spend from it, each to its own output.

    The de-duplicated source is written once and read back, so every output
    reads the same rows without repeating the raw scan and shuffle.
    """
    from tidemark.operators import windows as wops
    trades(spark, root).write.mode("overwrite").parquet(f"{out_dir}/source")
    source = spark.read.parquet(f"{out_dir}/source")
    outputs = {
        "industry_totals": ops.industry_share_totals(source),
        "symbol_windows": wops.tumbling_share_totals(source),
        "session_spend": wops.customer_session_spend(source),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in ["source", *outputs]}


def trade_fanout_shared_source(spark: SparkSession, root: str) -> DataFrame:
    """Run the trade fan-out into a fresh folder under the shared folder and report
    each output's row count."""
    written = run_trade_fanout(spark, root, job_dir(spark, "trade-fanout"))
    counts = [df.select(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows")) for name, df in written.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
