"""Database import jobs: incremental import, imported totals and rankings, and trade append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import job_dir
from tidemark.sources import jdbc
from tidemark.sources.tables import read_table
from tidemark.plans.trading import trades

IMPORT_COLUMNS = ["txn_id", "rec_key", "symbol", "sector", "industry", "shares", "share_price", "customer_id",
                  "is_purchase", "transaction_ts"]


def db_trade_incremental_import(spark: SparkSession, root: str, mark: int | None = None,
                                zone: str = "UTC") -> DataFrame:
    """Transactions with ids above ``mark`` (all when None), reshaped into keyed trade records."""
    rows, _ = jdbc.incremental_import(read_table(spark, root, "db_transactions"), mark, zone)
    return rows.select(*IMPORT_COLUMNS)


def imported_totals(records: DataFrame) -> DataFrame:
    """Total shares and row count per symbol over imported trade records."""
    return (records.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.sum(F.coalesce(F.col("shares"), F.lit(0)).cast("long")).alias("total_shares"),
                 F.count(F.lit(1)).alias("trade_count")))


def merge_totals(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add one import's per-symbol totals to the totals kept from earlier imports."""
    if previous is None:
        return delta
    both = previous.unionByName(delta)
    return both.groupBy("symbol").agg(F.sum("total_shares").alias("total_shares"),
                                      F.sum("trade_count").alias("trade_count"))


def imported_shares_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Total shares per symbol over all imported database transactions."""
    return imported_totals(db_trade_incremental_import(spark, root))


def run_import_with_totals(spark: SparkSession, source: DataFrame, work_dir: str, zone: str = "UTC") -> DataFrame:
    """One incremental import run that also folds the new rows into the maintained
    per-symbol totals; returns the totals after the run."""
    totals_root = f"{work_dir}/totals"
    before = jdbc.read_mark(spark, f"{work_dir}/state")
    previous = None if before is None else spark.read.parquet(f"{totals_root}/upto={before}")

    def add_totals(new_rows: DataFrame, upto: int) -> None:
        merge_totals(previous, imported_totals(new_rows)).write.mode("overwrite").parquet(f"{totals_root}/upto={upto}")

    rows = jdbc.run_incremental_import(spark, source, f"{work_dir}/records", f"{work_dir}/state", zone, add_totals)
    after = jdbc.read_mark(spark, f"{work_dir}/state")
    return imported_totals(rows) if after is None else spark.read.parquet(f"{totals_root}/upto={after}")


def resumable_import_totals(spark: SparkSession, root: str, cut: int | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Import the transactions in two runs and keep totals per symbol, with the part the second run added.

    The first run finds ids up to ``cut`` (by default halfway) in the table; the second finds
    all and resumes from the mark that the first stored under ``work_dir``.
    """
    table = read_table(spark, root, "db_transactions")
    work = work_dir or job_dir(spark, "import-totals")
    if cut is None:
        low, high = table.agg(F.min("txn_id"), F.max("txn_id")).first()
        cut = 0 if low is None else (low + high) // 2
    first = run_import_with_totals(spark, table.where(F.col("txn_id") <= cut), work).select(
        "symbol", F.col("total_shares").alias("shares_before"), F.col("trade_count").alias("trades_before"))
    totals = run_import_with_totals(spark, table, work).join(first, "symbol", "left")
    return totals.select(
        "symbol", "total_shares", "trade_count",
        (F.col("total_shares") - F.coalesce("shares_before", F.lit(0))).alias("new_shares"),
        (F.col("trade_count") - F.coalesce("trades_before", F.lit(0))).alias("new_trades"))


def db_trade_append(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Append every trade to a transactions table (a fresh one under the shared folder when
    none is given) and return the rows written."""
    target = table_dir or job_dir(spark, "transactions")
    return jdbc.append_trades(spark, trades(spark, root), target)
