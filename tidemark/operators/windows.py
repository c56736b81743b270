"""Event time, lateness and windowed counts.

Windows are aligned to the epoch and half-open, ``[start, end)``. Lateness is
judged the way a stream processor judges it: a record is late for a window
when that window's end plus the grace period is at or before the highest event
time among the records that arrived before it. That running maximum over the
whole stream is a blocked prefix scan, so no single task sees every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import col_of, utc_wall_clock
from tidemark.operators.prefix import running_aggregate

TRADE_KEY = ("customer_id", "symbol", "industry")
# Length of the time ranges in which sessions are built before those at the edges are merged.
SESSION_RANGE_S = 3600.0


def seconds(x: float) -> int:
    return int(round(x * 1_000_000))


def event_time(ts: str | Column = "ts", record_time: str | Column = "arrived") -> Column:
    """Payload time when present, else the broker record time."""
    return F.coalesce(col_of(ts), col_of(record_time))


def with_event_time(trades: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``time_source`` ('payload' or 'record')."""
    return (trades.withColumn("event_ts", event_time())
            .withColumn("time_source", F.when(F.col("ts").isNotNull(), F.lit("payload")).otherwise(F.lit("record"))))


def tumbling_start(ts: str | Column, size_us: int) -> Column:
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def with_stream_time(df: DataFrame, event_col: str = "event_ts", order_col: str = "seq",
                     out_col: str = "stream_time", include_current: bool = False,
                     rows_per_block: int | None = None, bounds=None) -> DataFrame:
    """Add the highest event time among records earlier in ``order_col`` (and this one
    too when ``include_current``); null for the first record."""
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    return running_aggregate(df, [], order_col, event_col, "max", out_col, include_current, bounds=bounds,
                             **kwargs)


def late_flags(trades: DataFrame, size_s: float = 3.0, grace_s: float = 2.0,
               rows_per_block: int | None = None, bounds=None) -> DataFrame:
    """Per record: event time, its tumbling window, the stream time before it and whether it is late."""
    size = seconds(size_s)
    staged = with_event_time(trades).withColumn("window_start", tumbling_start("event_ts", size))
    staged = staged.withColumn("window_end", F.timestamp_add("MICROSECOND", F.lit(size), F.col("window_start")))
    flagged = with_stream_time(staged, rows_per_block=rows_per_block, bounds=bounds)
    late = F.col("stream_time").isNotNull() & (
        F.timestamp_add("MICROSECOND", F.lit(seconds(grace_s)), F.col("window_end")) <= F.col("stream_time"))
    return flagged.withColumn("is_late", late)


def tumbling_counts(trades: DataFrame, size_s: float = 20.0, grace_s: float = 86400.0,
                    keys: Sequence[str] = TRADE_KEY, bounds=None) -> DataFrame:
    """Records per key and tumbling window, leaving out records late for their window."""
    flagged = late_flags(trades, size_s, grace_s, bounds=bounds).where(~F.col("is_late"))
    return (flagged.groupBy(*keys, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("trade_count")))


def hopping_counts(trades: DataFrame, size_s: float = 20.0, advance_s: float = 5.0, grace_s: float = 86400.0,
                   keys: Sequence[str] = TRADE_KEY, bounds=None) -> DataFrame:
    """Records per key and hopping window; each window judges lateness on its own end."""
    staged = with_stream_time(with_event_time(trades), bounds=bounds)
    windows = staged.withColumn("_w", F.window("event_ts", f"{seconds(size_s)} microseconds",
                                               f"{seconds(advance_s)} microseconds"))
    end = F.col("_w.end")
    late = F.col("stream_time").isNotNull() & (
        F.timestamp_add("MICROSECOND", F.lit(seconds(grace_s)), end) <= F.col("stream_time"))
    return (windows.where(~late)
            .groupBy(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
            .agg(F.count(F.lit(1)).alias("trade_count")))


def sessions(df: DataFrame, keys: Sequence[str], gap_s: float, event_col: str = "event_ts",
             totals: dict[str, Column] | None = None, range_s: float = SESSION_RANGE_S) -> DataFrame:
    """Sessions per key: rows at most ``gap_s`` apart (gap included) in event time share one.

    Sessions are first built within ranges of time, so a key with very many rows is spread
    over tasks. Only those within the gap of a range's edge are then merged per key. The
    reported end is the last event, not the last event plus the gap. ``totals`` are summed.
    """
    gap, width = seconds(gap_s), seconds(max(range_s, 100 * gap_s))
    us = F.unix_micros(event_col)
    parts = (df.withColumn("_range", us - F.pmod(us, F.lit(width)))
             .groupBy(*keys, "_range", F.session_window(event_col, f"{gap} microseconds").alias("_s"))
             .agg(F.min(event_col).alias("session_start"), F.max(event_col).alias("session_end"),
                  F.count(F.lit(1)).alias("trade_count"), *[F.sum(c).alias(n) for n, c in (totals or {}).items()])
             .drop("_s"))
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    inside = (start - F.col("_range") > gap) & (F.col("_range") + width - end > gap)
    reach = F.make_interval(secs=((end - start + gap) / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (parts.withColumn("_range", F.when(inside, F.col("_range"))).withColumn("_reach", reach)
            .groupBy(*keys, "_range", F.session_window("session_start", F.col("_reach")).alias("_s"))
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *[F.sum(n).alias(n) for n in ("trade_count", *(totals or {}))])
            .drop("_range", "_s"))


def session_counts(trades: DataFrame, gap_s: float = 10.0, keys: Sequence[str] = TRADE_KEY) -> DataFrame:
    """Records per key and activity session; every record counts whatever its arrival order."""
    return sessions(with_event_time(trades), keys, gap_s)


def customer_session_spend(trades: DataFrame, gap_s: float = 5.0) -> DataFrame:
    """Per customer session: total shares, total price paid and the share-weighted average price."""
    staged = with_event_time(trades.where(F.col("customer_id").isNotNull()))
    out = sessions(staged, ["customer_id"], gap_s, totals={
        "total_shares": F.col("shares").cast("long"),
        "total_price": F.col("shares").cast("double") * F.col("share_price")})
    avg = F.when(F.col("total_shares") != 0, F.col("total_price") / F.col("total_shares"))
    return out.select("customer_id", "session_start", "session_end", "total_shares", "total_price",
                      avg.alias("average_price"), "trade_count")


def tumbling_share_totals(trades: DataFrame, size_s: float = 3.0, grace_s: float = 2.0, bounds=None) -> DataFrame:
    """Shares and trade count per symbol and tumbling window, without late records.

    Lateness is judged against every earlier record, null symbols included;
    only then are null symbols left out.
    """
    flagged = late_flags(trades, size_s, grace_s, bounds=bounds)
    kept = flagged.where(~F.col("is_late") & F.col("symbol").isNotNull())
    return (kept.groupBy("symbol", "window_start", "window_end")
            .agg(F.sum(F.col("shares").cast("long")).alias("total_shares"),
                 F.count(F.lit(1)).alias("trade_count")))


def late_corrections(trades: DataFrame, size_s: float = 3.0, grace_s: float = 2.0, bounds=None) -> DataFrame:
    """Per symbol and tumbling window that lost late trades: its live total, what it lost and the complete total."""
    late, shares = F.col("is_late"), F.coalesce(F.col("shares").cast("long"), F.lit(0))
    return (late_flags(trades, size_s, grace_s, bounds=bounds).where("symbol is not null")
            .groupBy("symbol", "window_start", "window_end")
            .agg(F.sum(F.when(~late, shares).otherwise(0)).alias("live_shares"),
                 F.count(F.when(~late, 1)).alias("live_trades"),
                 F.sum(F.when(late, shares).otherwise(0)).alias("late_shares"),
                 F.count(F.when(late, 1)).alias("late_trades"))
            .where("late_trades > 0")
            .withColumn("corrected_shares", F.col("live_shares") + F.col("late_shares")))


def iso_instant(ts: str | Column) -> Column:
    """ISO-8601 UTC text, ``yyyy-MM-ddTHH:mm:ssZ``, with a 3- or 6-digit fraction only when non-zero."""
    wall = utc_wall_clock(ts)
    micros = F.pmod(F.unix_micros(col_of(ts)), F.lit(1_000_000))
    fraction = (F.when(micros == 0, F.lit(""))
                .when(F.pmod(micros, F.lit(1000)) == 0, F.concat(F.lit("."), F.date_format(wall, "SSS")))
                .otherwise(F.concat(F.lit("."), F.date_format(wall, "SSSSSS"))))
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


def window_label(key: str | Column, start: str | Column, end: str | Column) -> Column:
    """Flat text key ``key@start->end`` for a windowed total."""
    return F.concat(col_of(key), F.lit("@"), iso_instant(start), F.lit("->"), iso_instant(end))


def window_lookup(windows: DataFrame, key_col: str, keys: Sequence[str] | None,
                  start_from=None, start_to=None) -> DataFrame:
    """Windowed rows of the given keys (all when none) whose start lies in [from, to]."""
    out = windows
    if keys:
        out = out.where(F.col(key_col).isin(list(dict.fromkeys(keys))))
    if start_from is not None:
        out = out.where(F.col("window_start") >= F.lit(start_from).cast("timestamp"))
    if start_to is not None:
        out = out.where(F.col("window_start") <= F.lit(start_to).cast("timestamp"))
    return out
