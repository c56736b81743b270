"""Windowed trade jobs: event time, lateness audit, tumbling, hopping and session counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import windows as ops
from tidemark.session import job_dir, publish
from tidemark.sources.tables import read_table
from tidemark.plans.trading import seq_bounds, trades

KEYED_COLUMNS = ["seq", "customer_id", "symbol", "industry", "ts", "arrived"]


def assign_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each trade's event time: payload time, else broker record time."""
    return ops.with_event_time(trades(spark, root, ["seq", "ts", "arrived"])).select("seq", "event_ts", "time_source")


def late_trade_flags(spark: SparkSession, root: str, size_s: float = 3.0, grace_s: float = 2.0) -> DataFrame:
    """Lateness audit: each trade's window, the stream time before it, and whether it is late."""
    return ops.late_flags(trades(spark, root, ["seq", "ts", "arrived"]), size_s, grace_s,
                          bounds=seq_bounds(spark, root)).select(
        "seq", "event_ts", "window_start", "window_end", "stream_time", "is_late")


def run_late_trade_flags(spark: SparkSession, root: str, out_dir: str | None = None,
                         size_s: float = 3.0, grace_s: float = 2.0) -> DataFrame:
    """Write the late trades, whole, to a side table instead of losing them; return all flags."""
    out_dir = out_dir or job_dir(spark, "late-trades")
    flags = ops.late_flags(trades(spark, root), size_s, grace_s, bounds=seq_bounds(spark, root))
    flags.write.mode("overwrite").parquet(f"{out_dir}/flags")
    written = spark.read.parquet(f"{out_dir}/flags")
    written.where("is_late").write.mode("overwrite").parquet(f"{out_dir}/late")
    return written.select("seq", "event_ts", "window_start", "window_end", "stream_time", "is_late")


def tumbling_trade_counts(spark: SparkSession, root: str, size_s: float = 20.0,
                          grace_s: float = 86400.0) -> DataFrame:
    """Trades per customer, symbol and industry in tumbling event-time windows."""
    return ops.tumbling_counts(trades(spark, root, KEYED_COLUMNS), size_s, grace_s, bounds=seq_bounds(spark, root))


def hopping_trade_counts(spark: SparkSession, root: str, size_s: float = 20.0, advance_s: float = 5.0,
                         grace_s: float = 86400.0) -> DataFrame:
    """Trades per customer, symbol and industry in hopping event-time windows."""
    return ops.hopping_counts(trades(spark, root, KEYED_COLUMNS), size_s, advance_s, grace_s,
                              bounds=seq_bounds(spark, root))


def session_trade_counts(spark: SparkSession, root: str, gap_s: float = 10.0) -> DataFrame:
    """Trades per customer, symbol and industry activity session."""
    return ops.session_counts(trades(spark, root, KEYED_COLUMNS), gap_s)


def customer_session_spend(spark: SparkSession, root: str, gap_s: float = 5.0) -> DataFrame:
    """Per customer trading session: shares, price paid and share-weighted average price."""
    return ops.customer_session_spend(
        trades(spark, root, ["seq", "customer_id", "shares", "share_price", "ts", "arrived"]), gap_s)


def run_customer_session_spend(spark: SparkSession, root: str, table_dir: str | None = None, gap_s: float = 5.0) -> DataFrame:
    """Write the session table that lookups read; return it as written."""
    return publish(customer_session_spend(spark, root, gap_s), table_dir, "customer-sessions")


def customer_session_lookup(spark: SparkSession, root: str, customers: Sequence[str] = (),
                            start: str | datetime | None = "2025-06-09T00:00:00Z",
                            end: str | datetime | None = "2025-06-16T00:00:00Z",
                            session_table: str | None = None) -> DataFrame:
    """Trading sessions of the given customers (all when none) that touch the time from ``start`` to ``end``.

    Reads the maintained session table; without one, the session job writes it first.
    """
    if session_table:
        found = spark.read.parquet(session_table)
    else:
        found = run_customer_session_spend(spark, root)
    if customers:
        found = found.where(F.col("customer_id").isin(list(dict.fromkeys(customers))))
    if start is not None:
        found = found.where(F.col("session_end") >= F.lit(start).cast("timestamp"))
    if end is not None:
        found = found.where(F.col("session_start") <= F.lit(end).cast("timestamp"))
    return found


def window_total_corrections(spark: SparkSession, root: str, size_s: float = 3.0, grace_s: float = 2.0) -> DataFrame:
    """Symbol windows that lost late trades, with their live and their complete share totals."""
    return ops.late_corrections(trades(spark, root, ["seq", "symbol", "shares", "ts", "arrived"]), size_s, grace_s,
                                bounds=seq_bounds(spark, root))


def tumbling_shares_by_symbol(spark: SparkSession, root: str, size_s: float = 3.0,
                              grace_s: float = 2.0) -> DataFrame:
    """Shares per symbol in tumbling windows, honouring the grace period for late trades."""
    return ops.tumbling_share_totals(trades(spark, root, ["seq", "symbol", "shares", "ts", "arrived"]), size_s, grace_s,
                                     bounds=seq_bounds(spark, root))


def run_tumbling_shares_by_symbol(spark: SparkSession, root: str, table_dir: str | None = None,
                                  size_s: float = 3.0, grace_s: float = 2.0) -> DataFrame:
    """Write the queryable window table; return it as written."""
    return publish(tumbling_shares_by_symbol(spark, root, size_s, grace_s), table_dir, "symbol-windows")


def window_key_label(spark: SparkSession, root: str) -> DataFrame:
    """Windowed symbol totals labelled ``symbol@start->end``."""
    totals = tumbling_shares_by_symbol(spark, root)
    return totals.select("symbol", "window_start", "window_end", "total_shares",
                         ops.window_label("symbol", "window_start", "window_end").alias("label"))


def window_state_lookup(spark: SparkSession, root: str, keys: Sequence[str] = (), start_from=None,
                        start_to=None, window_table: str | None = None,
                        streaming_job_dir: str | None = None) -> DataFrame:
    """Windowed share totals of the given symbols within an optional start range, read
    from the maintained window table (written, or kept by a running stream) when one is given."""
    if streaming_job_dir:
        from tidemark.streaming.jobs import tumbling_shares_result
        table = tumbling_shares_result(spark, streaming_job_dir)
    elif window_table:
        table = spark.read.parquet(window_table)
    else:
        table = tumbling_shares_by_symbol(spark, root)
    return ops.window_lookup(table, "symbol", list(keys), start_from, start_to).select(
        "symbol", "window_start", "window_end", "total_shares", "trade_count")


def session_trade_counts_with_grace(spark: SparkSession, root: str, gap_s: float = 10.0,
                                    grace_s: float = 1.0) -> DataFrame:
    """Session trade counts as a live job computes them: records arriving after their
    session closed by more than the grace period are dropped."""
    from tidemark.operators.keyed import session_counts_with_grace
    sessions, _ = session_counts_with_grace(trades(spark, root, KEYED_COLUMNS), gap_s, grace_s,
                                            seq_bounds=seq_bounds(spark, root), time_bounds=event_time_bounds(spark, root))
    return sessions


def event_time_bounds(spark: SparkSession, root: str):
    """Range (microseconds) and row count of trade event times, from a scan of two columns."""
    from tidemark.operators.prefix import order_bounds
    raw = read_table(spark, root, "trades")
    return order_bounds(raw.select(F.unix_micros(F.coalesce("ts", "arrived")).alias("e")))


def run_session_trade_counts_with_grace(spark: SparkSession, root: str, out_dir: str | None = None, gap_s: float = 10.0,
                                        grace_s: float = 1.0) -> DataFrame:
    """Write the sessions and, as a side output, the number of dropped records per key; return the sessions."""
    out_dir = out_dir or job_dir(spark, "grace-sessions")
    from tidemark.operators.keyed import session_counts_with_grace, split_grace_sessions
    # Both outputs come from one pass over the ordered trades.
    both = publish(session_counts_with_grace(
        trades(spark, root, KEYED_COLUMNS), gap_s, grace_s, seq_bounds=seq_bounds(spark, root),
        time_bounds=event_time_bounds(spark, root), apart=False), f"{out_dir}/all", "grace-sessions")
    sessions, dropped = split_grace_sessions(both)
    dropped.write.mode("overwrite").parquet(f"{out_dir}/dropped")
    return sessions
