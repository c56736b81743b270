"""Streaming jobs: each keeps its result current as records arrive and survives restarts.

Every job takes a streaming DataFrame (any source with the landing table's
columns, read in seq order) and a working folder for its checkpoint, state
and outputs. Readers of a job's result use the ``*_result`` functions, which
read what the job has committed so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from tidemark.functions.scalar import amount, customer_name, points
from tidemark.operators import retail as rops
from tidemark.operators import sales as sops
from tidemark.operators import trades as tops
from tidemark.operators import windows as wops
from tidemark.operators.keyed import frame
from tidemark.operators.sizing import broadcast_if_small
from tidemark.sources import topics
from tidemark.sources.tables import INDUSTRY_NEWS, PURCHASES
from tidemark.streaming.runner import BatchContext, read_output, read_state, run_stream, until_end

INDUSTRY_TOTALS = T.StructType([T.StructField("industry", T.StringType()),
                                T.StructField("total_shares", T.LongType()),
                                T.StructField("trade_count", T.LongType())])

SYMBOL_VOLUMES = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("industry", T.StringType()),
                               T.StructField("first_seq", T.LongType()), T.StructField("volume", T.LongType())])

RANKING = T.StructType([T.StructField("industry", T.StringType()), T.StructField("rank", T.IntegerType()),
                        T.StructField("symbol", T.StringType()), T.StructField("volume", T.LongType())])

TICKER = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("price", T.DoubleType()),
                       T.StructField("seq", T.LongType())])

CUSTOMER_REWARDS = T.StructType([T.StructField("customer_id", T.StringType()),
                                 T.StructField("total_points", T.LongType()),
                                 T.StructField("last", T.StructType([T.StructField("ts", T.TimestampNTZType())]))])

REWARDS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("customer_id", T.StringType()),
                        T.StructField("customer_name", T.StringType()),
                        T.StructField("purchase_total", T.DoubleType()), T.StructField("points", T.LongType()),
                        T.StructField("total_points", T.LongType()),
                        T.StructField("days_from_last_purchase", T.IntegerType())])

PARTITION_TIMES = T.StructType([T.StructField("partition_id", T.IntegerType()),
                                T.StructField("last_valid", T.TimestampType())])

WINDOW_TOTALS = T.StructType([T.StructField("symbol", T.StringType()),
                              T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("total_shares", T.LongType()),
                              T.StructField("trade_count", T.LongType())])


# Industry share totals -------------------------------------------------------

def industry_totals_job(trades: DataFrame, work_dir: str, **run) -> None:
    """Keep per-industry share totals current: each batch adds its records to the totals table."""
    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch)
        delta = tops.industry_share_totals(fresh)
        merged = (ctx.state("totals", INDUSTRY_TOTALS).unionByName(delta)
                  .groupBy("industry").agg(F.sum("total_shares").alias("total_shares"),
                                           F.sum("trade_count").alias("trade_count")))
        ctx.put_state("totals", merged)
        ctx.put_progress(fresh)
        ctx.commit()
    return run_stream(trades, work_dir, handle, name="industry_totals", **run)


def industry_totals_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The maintained industry totals as of the last committed batch; lookups read this."""
    return read_state(spark, work_dir, "totals", INDUSTRY_TOTALS)


# Top symbols per industry ----------------------------------------------------

def top_symbols_job(trades: DataFrame, work_dir: str, n: int = 3, **run) -> None:
    """Keep per-symbol volumes and the top-``n`` ranking of the industries each batch touches."""
    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch)
        delta = (fresh.where(F.col("symbol").isNotNull()).groupBy("symbol")
                 .agg(F.min_by("industry", "seq").alias("industry"), F.min("seq").alias("first_seq"),
                      F.sum(F.col("shares").cast("long")).alias("volume")))
        volumes = (ctx.state("volumes", SYMBOL_VOLUMES).unionByName(delta).groupBy("symbol")
                   .agg(F.min_by("industry", "first_seq").alias("industry"), F.min("first_seq").alias("first_seq"),
                        F.sum("volume").alias("volume")))
        ctx.put_state("volumes", volumes)
        volumes = ctx.spark.read.parquet(f"{ctx.work_dir}/state/volumes/v={ctx.batch_id}")
        touched = delta.join(volumes.select("symbol", "industry"), "symbol").select(volumes["industry"]).distinct()
        fresh_rank = tops.top_n_by_group(volumes.where(F.col("industry").isNotNull())
                                         .join(touched, "industry", "left_semi"), "industry", "volume", "symbol", n)
        kept = ctx.state("ranking", RANKING).join(touched, "industry", "left_anti")
        ranking = kept.unionByName(fresh_rank.select("industry", F.col("rank").cast("int"), "symbol", "volume"))
        ctx.put_state("ranking", ranking)
        ctx.put_progress(fresh)
        ctx.commit()
    return run_stream(trades, work_dir, handle, name="top_symbols", **run)


def top_symbols_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_state(spark, work_dir, "ranking", RANKING)


# Latest ticker price ---------------------------------------------------------

def latest_ticker_job(records: DataFrame, work_dir: str, **run) -> None:
    """Apply each batch's ticker updates to the price table: latest record per symbol wins,
    a tombstone removes the symbol."""
    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch)
        updates = fresh.where((F.col("topic") == "stock-ticker") & F.col("rec_key").isNotNull()
                              & (F.col("rec_value").isNull() | topics.is_json_object("rec_value")))
        price = F.coalesce(F.from_json("rec_value", topics.TICKER_PAYLOAD)["price"], F.lit(0.0))
        incoming = updates.select(F.col("rec_key").alias("symbol"),
                                  F.when(F.col("rec_value").isNotNull(), price).alias("price"), "seq",
                                  F.col("rec_value").isNull().alias("deleted"))
        current = ctx.state("prices", TICKER).withColumn("deleted", F.lit(False))
        latest = (current.unionByName(incoming).groupBy("symbol")
                  .agg(F.max_by(F.struct("price", "seq", "deleted"), "seq").alias("r")))
        live = latest.where(~F.col("r.deleted")).select("symbol", "r.price", "r.seq")
        ctx.put_state("prices", live)
        ctx.put_progress(fresh)
        ctx.commit()
    return run_stream(records, work_dir, handle, name="latest_ticker", **run)


def latest_ticker_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_state(spark, work_dir, "prices", TICKER)


# Running rewards -------------------------------------------------------------

def rewards_step(ctx: BatchContext, fresh: DataFrame) -> DataFrame:
    """Running rewards for one batch, continuing each customer's total and last purchase
    from the customer state; updates that state and returns the reward rows."""
    kept = fresh.where(F.col("customer_id").isNotNull())
    within = rops.running_rewards(kept).join(kept.select("seq", "ts"), "seq")
    carried = ctx.state("customers", CUSTOMER_REWARDS)
    first = kept.groupBy("customer_id").agg(F.min("seq").alias("_first"))
    joined = (within.join(carried.withColumnRenamed("total_points", "_carried"), "customer_id", "left")
              .join(first, "customer_id"))
    prev_ts = F.col("last.ts")
    first_days = F.when(F.col("last").isNotNull() & prev_ts.isNotNull() & F.col("ts").isNotNull(),
                        F.datediff(F.to_date("ts"), F.to_date(prev_ts))).otherwise(F.lit(0))
    rows = joined.select(
        "seq", "customer_id", "customer_name", "purchase_total", "points",
        (F.col("total_points") + F.coalesce(F.col("_carried"), F.lit(0))).alias("total_points"),
        F.when(F.col("seq") == F.col("_first"), first_days).otherwise(F.col("days_from_last_purchase"))
        .cast("int").alias("days_from_last_purchase"))
    batch_totals = kept.groupBy("customer_id").agg(
        F.sum(points(amount())).alias("total_points"),
        F.max_by(F.struct(F.col("ts").alias("ts")), "seq").alias("last"))
    merged = (carried.unionByName(batch_totals.select("customer_id", "total_points", "last")
                                  .withColumn("_o", F.lit(1)), allowMissingColumns=True)
              .withColumn("_o", F.coalesce("_o", F.lit(0)))
              .groupBy("customer_id")
              .agg(F.sum("total_points").alias("total_points"), F.max_by("last", "_o").alias("last")))
    ctx.put_state("customers", merged)
    return rows


def running_rewards_job(purchases: DataFrame, work_dir: str, **run) -> None:
    """Emit each purchase's points and its customer's running total as purchases arrive."""
    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch)
        ctx.emit("rewards", rewards_step(ctx, fresh))
        ctx.put_progress(fresh)
        ctx.commit()
    return run_stream(purchases, work_dir, handle, name="running_rewards", **run)


def running_rewards_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_output(spark, work_dir, "rewards", REWARDS)


# Beer sales routing ----------------------------------------------------------

def beer_sales_routing_job(shipments: DataFrame, rates: DataFrame, work_dir: str, **run) -> None:
    """Repair, convert and route shipments per batch, carrying each source partition's last
    valid record time across batches; shipments with no usable time are quarantined."""
    rates = broadcast_if_small(rates.select("currency", "rate"), 10_000)

    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch)
        carried = ctx.state("partitions", PARTITION_TIMES)
        repaired = (sops.repair_record_time(fresh)
                    .join(carried, "partition_id", "left")
                    .withColumn("event_ts", F.coalesce("event_ts", "last_valid"))
                    .drop("last_valid").persist())
        ctx.emit("quarantine", repaired.where(F.col("event_ts").isNull()).drop("repaired"))
        routed = sops.convert_and_route(repaired.where(F.col("event_ts").isNotNull()), rates)
        ctx.emit("domestic", routed.where(F.col("route") == "domestic"))
        ctx.emit("international", routed.where(F.col("route") == "international"))
        valid = F.when(F.unix_micros("record_ts") >= 0, F.col("record_ts"))
        batch_last = fresh.groupBy("partition_id").agg(
            F.max_by(valid, F.when(valid.isNotNull(), F.col("seq"))).alias("last_valid"))
        merged = (carried.join(batch_last.withColumnRenamed("last_valid", "_new"), "partition_id", "full")
                  .select("partition_id", F.coalesce("_new", "last_valid").alias("last_valid")))
        ctx.put_state("partitions", merged)
        ctx.put_progress(fresh)
        ctx.commit()
        repaired.unpersist()
    return run_stream(shipments, work_dir, handle, name="beer_sales", **run)


def beer_sales_routing_result(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("partition_id", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()), T.StructField("route", T.StringType()),
        T.StructField("original_currency", T.StringType()), T.StructField("currency", T.StringType()),
        T.StructField("total_sales_usd", T.DoubleType()), T.StructField("cases", T.IntegerType()),
        T.StructField("product_type", T.StringType())])
    return read_output(spark, work_dir, "domestic", schema).unionByName(
        read_output(spark, work_dir, "international", schema))


# Windowed share totals with a grace period -----------------------------------

def tumbling_shares_job(trades: DataFrame, work_dir: str, size_s: float = 3.0, grace_s: float = 2.0, **run) -> None:
    """Windowed share totals per symbol with lateness judged per record in seq order.

    The stream time before each record is the batch's own running maximum,
    continued from the maximum of earlier batches. Late records go to a side
    output; a window is final, written out and dropped from state once the
    stream time passes its end plus the grace period.
    """
    size, grace = wops.seconds(size_s), wops.seconds(grace_s)

    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch)
        _, carried_time = ctx.progress()
        flagged = wops.late_flags(fresh, size_s, grace_s)
        if carried_time is not None:
            st = F.greatest(F.col("stream_time"), F.lit(carried_time).cast("timestamp"))
            flagged = flagged.withColumn("stream_time", st).withColumn(
                "is_late", F.timestamp_add("MICROSECOND", F.lit(grace), F.col("window_end")) <= F.col("stream_time"))
        flagged = flagged.persist()
        ctx.emit("late", flagged.where("is_late").select("seq", "symbol", "event_ts", "window_start", "stream_time"))
        delta = (flagged.where(~F.col("is_late") & F.col("symbol").isNotNull())
                 .groupBy("symbol", "window_start", "window_end")
                 .agg(F.sum(F.col("shares").cast("long")).alias("total_shares"),
                      F.count(F.lit(1)).alias("trade_count")))
        merged = (ctx.state("windows", WINDOW_TOTALS).unionByName(delta)
                  .groupBy("symbol", "window_start", "window_end")
                  .agg(F.sum("total_shares").alias("total_shares"), F.sum("trade_count").alias("trade_count")))
        ctx.put_progress(flagged, time_col="event_ts")
        new_time = ctx.spark.read.parquet(f"{ctx.work_dir}/state/progress/v={ctx.batch_id}").first()["max_time"]
        closed = F.timestamp_add("MICROSECOND", F.lit(grace), F.col("window_end")) <= F.lit(new_time).cast("timestamp")
        ctx.emit("final", merged.where(closed))
        ctx.put_state("windows", merged.where(~closed))
        ctx.commit()
        flagged.unpersist()
    return run_stream(trades, work_dir, handle, name="tumbling_shares", **run)


def tumbling_shares_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Final windows plus the windows still open: the latest total of every window."""
    return read_output(spark, work_dir, "final", WINDOW_TOTALS).unionByName(
        read_state(spark, work_dir, "windows", WINDOW_TOTALS))


# Retail fan-out ----------------------------------------------------------------

def retail_fanout_job(purchases: DataFrame, work_dir: str, branches: Sequence[str] = rops.DEFAULT_BRANCHES,
                      employee: str = rops.WATCHED_EMPLOYEE, minimum: float = rops.LARGE_PURCHASE_MINIMUM,
                      **run) -> None:
    """The retail job on a stream: each batch is masked once, kept, and feeds every output."""
    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch)
        masked = rops.masked(fresh).persist()
        ctx.emit("archive", masked)
        ctx.emit("patterns", rops.purchase_patterns(masked))
        ctx.emit("large_purchases", rops.large_purchases(masked, minimum))
        ctx.emit("security_alerts", rops.security_alerts(masked, employee))
        ctx.emit("departments", rops.department_routing(masked, branches))
        ctx.emit("rewards", rewards_step(ctx, masked))
        ctx.put_progress(fresh)
        ctx.commit()
        masked.unpersist()
    return run_stream(purchases, work_dir, handle, name="retail_fanout", **run)


def retail_fanout_result(spark: SparkSession, work_dir: str, output: str = "archive") -> DataFrame:
    return read_output(spark, work_dir, output)


# Sessions closed by event time ---------------------------------------------------

SESSIONS = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("symbol", T.StringType()),
                         T.StructField("industry", T.StringType()), T.StructField("session_start", T.TimestampType()),
                         T.StructField("session_end", T.TimestampType()), T.StructField("trade_count", T.LongType())])


def closed_sessions(trades: DataFrame, work_dir: str, gap_s: float, lateness_s: float, keys: Sequence[str]) -> DataFrame:
    """Stream of the sessions that event time has left behind by the gap and the allowed lateness."""
    rows = until_end(wops.with_event_time(trades).select("seq", *keys, "event_ts"), work_dir, "event_ts", lateness_s)
    return (rows.dropDuplicates(["seq", "event_ts"])
            .groupBy(*keys, F.session_window("event_ts", f"{wops.seconds(gap_s)} microseconds").alias("_s"))
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("trade_count")).drop("_s"))


def session_counts_job(trades: DataFrame, work_dir: str, gap_s: float = 10.0, lateness_s: float = 6 * 3600.0,
                       keys: Sequence[str] = wops.TRADE_KEY, **run) -> None:
    """Count trades per key and session; each session is written once, when it closes.

    Open sessions and the records seen are Spark's checkpointed state. With ``end_of_input``
    the sessions still open are closed and written too.
    """
    return run_stream(closed_sessions(trades, work_dir, gap_s, lateness_s, keys), work_dir,
                      lambda ctx, batch: ctx.emit("sessions", batch), name="session_counts", **run)


def session_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_output(spark, work_dir, "sessions", SESSIONS)


# Correlated purchases ------------------------------------------------------------

def correlated_purchases_job(purchases: DataFrame, work_dir: str, window_minutes: float = 20.0,
                             lateness_s: float = 6 * 3600.0, **run) -> None:
    """Pair beer and book purchases of one customer within the window as they arrive.

    A join of two streams: a pair is written in the batch that brings its later side. Spark
    keeps a purchase until event time has passed it by the window and the allowed lateness.
    """
    reach = F.make_interval(mins=F.lit(int(window_minutes)), secs=F.lit(round(window_minutes % 1 * 60, 6)))

    def side(department: str) -> DataFrame:
        rows = rops.pairable(purchases, department).withColumn("_at", F.timestamp_micros("_us"))
        return rows.withWatermark("_at", f"{lateness_s} seconds").dropDuplicates(["seq", "_at"])
    pairs = side("beer").alias("b").join(side("book").alias("k"), (F.col("b.customer_id") == F.col("k.customer_id")) & (
        F.col("k._at") >= F.col("b._at") - reach) & (F.col("k._at") <= F.col("b._at") + reach))
    return run_stream(pairs.select(*rops.pair_columns()), work_dir, lambda ctx, batch: ctx.emit("pairs", batch),
                      name="correlated_purchases", **run)


def correlated_purchases_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_output(spark, work_dir, "pairs")


# Click and trade cogroup -----------------------------------------------------------

def click_trade_cogroup_job(clicks: DataFrame, trades: DataFrame, work_dir: str, interval_s: float = 3.0,
                            lateness_s: float = 6 * 3600.0, **run) -> None:
    """Cogroup streaming clicks and trades per symbol and time bucket; a bucket is written
    once, complete, when event time passes its end plus the allowed lateness.

    The lists of open buckets are Spark's checkpointed state. With ``end_of_input`` the
    buckets still open are written too.
    """
    from tidemark.operators.joins import two_sides
    from tidemark.plans.cogroup import CLICK_FIELDS, TRADE_FIELDS
    # A watermark each: event time then follows the slower stream, and nothing of it is late.
    clicked, traded = (until_end(side, work_dir, "_t", lateness_s)
                       for side in two_sides(clicks, trades, "symbol", "ts", CLICK_FIELDS, TRADE_FIELDS))
    both = clicked.unionByName(traded)
    rows = both.withColumn("_seq", F.coalesce("_l.seq", "_r.seq")).withColumn("_click", F.col("_l").isNotNull())
    buckets = (rows.dropDuplicates(["_click", "_seq", "_t"])
               .groupBy("symbol", F.window("_t", f"{wops.seconds(interval_s)} microseconds").alias("_w"))
               .agg(F.sort_array(F.collect_list("_l")).alias("clicks"), F.sort_array(F.collect_list("_r")).alias("trades"))
               .select("symbol", F.col("_w.start").alias("bucket_start"), F.col("_w.end").alias("bucket_end"),
                       "clicks", "trades"))
    return run_stream(buckets, work_dir, lambda ctx, batch: ctx.emit("cogroups", batch), name="click_trade_cogroup", **run)


def click_trade_cogroup_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_output(spark, work_dir, "cogroups")


# Trend alerts on a schedule ----------------------------------------------------------

ALERTS = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("tick_end", T.TimestampType()),
                       T.StructField("seq", T.LongType()), T.StructField("share_price", T.DoubleType()),
                       T.StructField("shares", T.IntegerType()), T.StructField("price_average", T.DoubleType()),
                       T.StructField("price_change_pct", T.DoubleType()), T.StructField("volume_average", T.DoubleType()),
                       T.StructField("volume_change_pct", T.DoubleType())])

#: The last samples (oldest first) and the sample that the next check looks at, if there is a new one.
MONITORED = T.StructType([T.StructField("prices", T.ArrayType(T.DoubleType())),
                          T.StructField("volumes", T.ArrayType(T.LongType())), T.StructField("last_seq", T.LongType()),
                          T.StructField("check", T.LongType())])


def _check_symbol(n: int, threshold: float, interval_ms: int):
    """State function of the trend monitor: takes one symbol's samples and checks the latest one at every tick."""
    def alert(symbol: str, prices: list, volumes: list, seq: int, check: int) -> list[tuple]:
        row = []
        for values in (prices, volumes):
            total = 0.0  # added oldest first, as the batch form does; sum() would round otherwise
            for value in values:
                total += value
            average = round(total / n, 2) if len(values) == n else 0.0
            row += [average, round((values[-1] / average - 1.0) * 100.0, 2) if average > 0 else 0.0]
        if max(abs(row[1]), abs(row[3])) < threshold:
            return []
        return [(symbol, pd.Timestamp((check + 1) * interval_ms, unit="ms", tz="UTC"), seq, prices[-1], volumes[-1], *row)]

    def monitor(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        prices, volumes, last_seq, check = state.get if state.exists else ([], [], -1, None)
        prices, volumes, alerts = list(prices), list(volumes), []
        if state.hasTimedOut:
            alerts, check = alert(key[0], prices, volumes, last_seq, check), None
        else:
            rows = pd.concat(list(frames)).drop_duplicates("seq").sort_values("seq")
            rows = rows[rows["seq"] > last_seq]
            for seq, price, shares, tick in zip(*(rows[c].tolist() for c in ("seq", "share_price", "shares", "tick"))):
                if check is not None and tick > check:
                    alerts += alert(key[0], prices, volumes, last_seq, check)
                prices, volumes = [*prices, price][-n:], [*volumes, shares][-n:]
                last_seq, check = seq, tick
        state.update((prices, volumes, last_seq, check))
        if check is not None:
            state.setTimeoutTimestamp(max((check + 1) * interval_ms, state.getCurrentWatermarkMs() + 1))
        if alerts:
            yield pd.DataFrame(alerts, columns=ALERTS.fieldNames())
    return monitor


def trend_alerts_job(trades: DataFrame, work_dir: str, n: int = 3, threshold: float = 50.0, interval_ms: int = 600,
                     delay_s: float = 10.0, **run) -> object:
    """Check every symbol that traded once per ``interval_ms`` of the arrival clock, and write an
    alert when its latest price or volume is far off its moving average.

    Each symbol's last ``n`` samples are Spark's checkpointed state. A timer makes the check,
    ``delay_s`` after the clock has passed, so a symbol need not trade again to be checked.
    """
    from tidemark.operators.performance import sample_size
    tick = F.floor(F.unix_micros("arrived") / F.lit(int(interval_ms) * 1000)).cast("long")
    rows = until_end(trades.where("symbol is not null").select("seq", "symbol", "share_price", "shares", "arrived"),
                     work_dir, "arrived", delay_s)
    alerts = rows.withColumn("tick", tick).groupBy("symbol").applyInPandasWithState(
        _check_symbol(sample_size(n), threshold, int(interval_ms)), ALERTS, MONITORED, "append", "EventTimeTimeout")
    return run_stream(alerts, work_dir, lambda ctx, batch: ctx.emit("alerts", batch), name="trend_alerts", **run)


def trend_alerts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_output(spark, work_dir, "alerts", ALERTS)


# Sessions joined to the news as both change -------------------------------------------

NEWS = T.StructType([INDUSTRY_NEWS[c] for c in ("seq", "industry", "news", "ts")])
MESSAGES = T.StructType([*SESSIONS.fields, T.StructField("news", T.StringType()), T.StructField("message", T.StringType())])


def session_news_job(trades: DataFrame, news: DataFrame, work_dir: str, gap_s: float = 10.0,
                     lateness_s: float = 6 * 3600.0, **run) -> None:
    """Write each closing session with the news of its industry that was current at its end.

    The news stream is appended to a table first. Sessions close ``lateness_s`` after their last trade,
    so the news of their time is in that table by then, unless the news lags behind the trades by more.
    """
    from tidemark.plans.news import enrich_sessions
    after_news = {k: v for k, v in run.items() if k != "end_of_input"}
    run_stream(news.select(*NEWS.fieldNames()), work_dir, lambda ctx, batch: ctx.emit("news", batch), name="news", **after_news)

    def enrich(ctx: BatchContext, batch: DataFrame) -> None:
        if not batch.isEmpty():
            known = read_output(ctx.spark, ctx.work_dir, "news", NEWS).distinct()
            ctx.emit("messages", enrich_sessions(batch, known).select(*MESSAGES.fieldNames()))
    return run_stream(closed_sessions(trades, work_dir, gap_s, lateness_s, wops.TRADE_KEY), work_dir, enrich,
                      name="session_news", **run)


def session_news_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_output(spark, work_dir, "messages", MESSAGES)


# Running rewards on Spark's keyed state store -------------------------------------------

REWARD_STATE = T.StructType([T.StructField("total_points", T.LongType()), T.StructField("last_seq", T.LongType()),
                             T.StructField("has_last", T.BooleanType()),
                             T.StructField("last_day", T.LongType())])


def _reward_rows(key, pdfs, state):
    """Per customer and micro-batch: continue the running total from the keyed state."""
    import math

    import pandas as pd

    frames = [p for p in pdfs if len(p)]
    if not frames:
        return
    rows = pd.concat(frames).drop_duplicates("seq").sort_values("seq")
    if state.exists:
        total, last_seq, has_last, last_day = state.get
    else:
        total, last_seq, has_last, last_day = 0, None, False, None
    out = []
    for r in rows.itertuples(index=False):
        if last_seq is not None and r.seq <= last_seq:
            continue
        purchase_total = float(r.quantity) * float(r.price)
        pts = math.trunc(purchase_total)
        total += pts
        day = None if pd.isna(r.day) else int(r.day)
        days = day - last_day if (has_last and day is not None and last_day is not None) else 0
        out.append((int(r.seq), key[0], r.customer_name, purchase_total, pts, total, days))
        last_seq, has_last, last_day = int(r.seq), True, day
    state.update((total, last_seq, has_last, last_day))
    if out:
        yield pd.DataFrame(out, columns=REWARDS.fieldNames())


def running_rewards_keyed_job(purchases: DataFrame, work_dir: str, **run):
    """Running rewards with each customer's total, last seq and last purchase day kept in
    Spark's checkpointed keyed state (only customers seen in a batch are touched).

    Rows reach the state function grouped by customer; a batch's rows of one
    customer are sorted by seq there, and any seq at or below the customer's
    last one is a replayed copy and is skipped.
    """
    staged = (purchases.where(F.col("customer_id").isNotNull())
              .select("seq", "customer_id", "quantity", "price",
                      customer_name("last_name", "first_name").alias("customer_name"),
                      F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("long").alias("day")))
    rewards = staged.groupBy("customer_id").applyInPandasWithState(
        _reward_rows, REWARDS, REWARD_STATE, "append", "NoTimeout")

    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        ctx.emit("rewards", batch)

    return run_stream(rewards, work_dir, handle, name="running_rewards_keyed", **run)


# Topic replay with stored read positions ----------------------------------------------------

POSITIONS = T.StructType([T.StructField("partition_id", T.IntegerType()), T.StructField("last_offset", T.LongType())])
REPLAY_COLUMNS = ["seq", "partition_id", "rec_offset", "rec_key", "rec_value", "rec_ts"]


def topic_replay_job(records: DataFrame, work_dir: str, topic: str, start: str = "earliest",
                     existing: DataFrame | None = None, **run) -> None:
    """Deliver one topic's records exactly once, keeping the read position of every partition.

    Each batch delivers the records above its partition's stored offset and
    then stores the new offsets. With ``start='latest'`` the job, on its first
    start, stores where each partition of ``existing`` (a batch read of the
    same source) ends, so records present then are never delivered.
    """
    spark = records.sparkSession
    if start == "latest":
        if existing is None:
            raise ValueError("start='latest' needs a batch read of the source as 'existing'")
        init = BatchContext(spark, work_dir, -1)
        if init.committed_before() is None:
            ends = (existing.where(F.col("topic") == F.lit(topic)).groupBy("partition_id")
                    .agg(F.max("rec_offset").alias("last_offset")))
            init.put_state("positions", ends)
            init.commit()

    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        rows = batch.where(F.col("topic") == F.lit(topic)).select(*REPLAY_COLUMNS).dropDuplicates(["seq"])
        positions = ctx.state("positions", POSITIONS)
        fresh = (rows.join(positions, "partition_id", "left")
                 .where(F.col("last_offset").isNull() | (F.col("rec_offset") > F.col("last_offset")))
                 .drop("last_offset")).persist()
        ctx.emit("records", fresh)
        ends = fresh.groupBy("partition_id").agg(F.max("rec_offset").alias("last_offset"))
        merged = (positions.unionByName(ends).groupBy("partition_id")
                  .agg(F.max("last_offset").alias("last_offset")))
        ctx.put_state("positions", merged)
        ctx.commit()
        fresh.unpersist()
    return run_stream(records, work_dir, handle, name=f"replay-{topic}", **run)


def topic_replay_result(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("partition_id", T.IntegerType()),
                           T.StructField("rec_offset", T.LongType()), T.StructField("rec_key", T.StringType()),
                           T.StructField("rec_value", T.StringType()), T.StructField("rec_ts", T.TimestampType())])
    return read_output(spark, work_dir, "records", schema)


# Retail fan-out with keyed reward state ---------------------------------------------------

FANOUT_ROWS = T.StructType(list(PURCHASES.fields) + [
    T.StructField("customer_name", T.StringType()), T.StructField("purchase_total", T.DoubleType()),
    T.StructField("points", T.LongType()), T.StructField("total_points", T.LongType()),
    T.StructField("days_from_last_purchase", T.IntegerType())])


def _fanout_rows(key, pdfs, state):
    """Per customer and micro-batch: drop replayed copies and add running reward fields."""
    import math

    import pandas as pd

    frames = [p for p in pdfs if len(p)]
    if not frames:
        return
    rows = pd.concat(frames).drop_duplicates("seq").sort_values("seq")
    if state.exists:
        total, last_seq, has_last, last_day = state.get
    else:
        total, last_seq, has_last, last_day = 0, None, False, None
    out = []
    for r in rows.to_dict("records"):
        if last_seq is not None and r["seq"] <= last_seq:
            continue
        day = None if pd.isna(r["_day"]) else int(r["_day"])
        if key[0] is not None:
            purchase_total = float(r["quantity"]) * float(r["price"])
            pts = math.trunc(purchase_total)
            total += pts
            days = day - last_day if (has_last and day is not None and last_day is not None) else 0
            r.update(purchase_total=purchase_total, points=pts, total_points=total, days_from_last_purchase=days)
        last_seq, has_last, last_day = int(r["seq"]), True, day
        r.pop("_day")
        out.append({k: (None if (not isinstance(v, str) and pd.isna(v)) else v) for k, v in r.items()})
    state.update((total, last_seq, has_last, last_day))
    if out:
        yield frame(out, FANOUT_ROWS)


def retail_fanout_keyed_job(purchases: DataFrame, work_dir: str, branches: Sequence[str] = rops.DEFAULT_BRANCHES,
                            employee: str = rops.WATCHED_EMPLOYEE, minimum: float = rops.LARGE_PURCHASE_MINIMUM,
                            **run) -> None:
    """The retail job on a stream, with each customer's reward total in Spark's keyed state.

    Each batch is masked once in the stream itself; a keyed state step drops
    replayed copies (a seq at or below the customer's last one) and adds the
    running reward fields; every output of the batch is then written from
    that one masked, rewarded batch.
    """
    masked = (rops.masked(purchases)
              .withColumn("customer_name", customer_name("last_name", "first_name"))
              .withColumn("_day", F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("long")))
    rewarded = masked.groupBy("customer_id").applyInPandasWithState(
        _fanout_rows, FANOUT_ROWS, REWARD_STATE, "append", "NoTimeout")

    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        source = batch.select(*rops.PURCHASE_COLUMNS)
        ctx.emit("archive", source)
        ctx.emit("patterns", rops.purchase_patterns(source))
        ctx.emit("large_purchases", rops.large_purchases(source, minimum))
        ctx.emit("security_alerts", rops.security_alerts(source, employee))
        ctx.emit("departments", rops.department_routing(source, branches))
        ctx.emit("rewards", batch.where(F.col("customer_id").isNotNull()).select(*REWARDS.fieldNames()))

    return run_stream(rewarded, work_dir, handle, name="retail_fanout_keyed", **run)


# Audit of consumed records ------------------------------------------------------------------

def record_audit_job(records: DataFrame, work_dir: str, **run) -> None:
    """Append, for every micro-batch, one audit row per topic and partition (counts,
    offset range, null keys, tombstones, undecodable payloads); records are not altered."""
    from tidemark.plans.topics import audit

    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        ctx.emit("audit", audit(batch).withColumn("batch_id", F.lit(ctx.batch_id).cast("long")))

    return run_stream(records, work_dir, handle, name="record_audit", **run)


def record_audit_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Audit rows of every batch so far."""
    return read_output(spark, work_dir, "audit")


# Upper-cased topic copy ---------------------------------------------------------------------

def uppercase_copy_job(records: DataFrame, out_dir: str, checkpoint: str, source_topic: str = "src-topic",
                       target_topic: str = "out-topic", available_now: bool = True):
    """Copy a plain-text topic to another topic with values upper-cased and keys kept,
    through the file sink, whose log writes each record exactly once across restarts."""
    copied = (records.where(F.col("topic") == F.lit(source_topic))
              .select("seq", F.lit(target_topic).alias("topic"), "rec_key", F.upper("rec_value").alias("rec_value")))
    return topics.write_topic_stream(copied, out_dir, checkpoint, available_now)
