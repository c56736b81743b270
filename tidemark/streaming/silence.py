"""Alerts on symbols that stop trading, raised while the silence lasts.

Time is the arrival clock: the latest arrival among all records so far, of any symbol. So a broken feed of one symbol is
noticed as soon as the others' records move the clock on. The job publishes a table of when each symbol was last heard,
one row per symbol, and two outputs: silences as they are noticed, and their ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.prefix import Running, running_aggregates
from tidemark.operators.windows import seconds, with_stream_time
from tidemark.session import publish
from tidemark.streaming.runner import PROGRESS, BatchContext, read_output, run_stream

_LAST = [T.StructField("symbol", T.StringType()), T.StructField("last_seq", T.LongType())]
HEARD = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("seq", T.LongType()),
                      T.StructField("clock", T.TimestampType()), T.StructField("alerted", T.BooleanType())])
SILENCES = T.StructType([*_LAST, T.StructField("silent_since", T.TimestampType()), T.StructField("alert_at", T.TimestampType())])
RETURNS = T.StructType([*_LAST, T.StructField("resumed_at", T.TimestampType())])


def silent_symbols_job(trades: DataFrame, work_dir: str, limit_s: float = 1800.0, **run) -> object:
    """Write an alert for every symbol without a trade for more than ``limit_s``, each once, and its next trade's time."""
    limit = seconds(limit_s)
    silent = lambda since, now: F.unix_micros(now) - F.unix_micros(since) > limit

    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        fresh = ctx.fresh(batch.select("seq", "symbol", "arrived"))
        _, before = ctx.progress()
        timed = with_stream_time(fresh, "arrived", out_col="clock", include_current=True)
        timed = timed.withColumn("clock", F.greatest("clock", F.lit(before).cast("timestamp")))
        rows = timed.where("symbol is not null").select("symbol", "seq", "clock", F.lit(False).alias("alerted"))
        heard = publish(running_aggregates(
            ctx.state("heard", HEARD).unionByName(rows), ["symbol"], ["seq"],
            [Running(F.struct("seq", "clock", "alerted"), "last", "previous", False)]), None, "heard")
        ended = heard.where(silent(F.col("previous.clock"), F.col("clock")))
        ctx.emit("returns", ended.select("symbol", F.col("previous.seq").alias("last_seq"), F.col("clock").alias("resumed_at")))

        ctx.put_progress(fresh, "arrived")
        now = F.lit(ctx.written_state("progress", PROGRESS).first()["max_time"]).cast("timestamp")
        last = heard.groupBy("symbol").agg(F.max_by(F.struct("seq", "clock", "alerted"), "seq").alias("last"))
        last = last.select("symbol", "last.*").withColumn("_open", silent(F.col("clock"), now))
        alerts = ended.where("not previous.alerted").select("symbol", "previous.seq", "previous.clock").unionByName(
            last.where("_open and not alerted").select("symbol", "seq", "clock"))
        ctx.emit("silences", alerts.select("symbol", F.col("seq").alias("last_seq"), F.col("clock").alias("silent_since"),
                                           F.timestamp_micros(F.unix_micros("clock") + limit).alias("alert_at")))
        ctx.put_state("heard", last.select("symbol", "seq", "clock", F.col("_open").alias("alerted")))
        ctx.commit()
    return run_stream(trades, work_dir, handle, name="silent_symbols", **run)


def silent_symbols_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts, with the time of the symbol's next trade where there was one."""
    return read_output(spark, work_dir, "silences", SILENCES).join(
        read_output(spark, work_dir, "returns", RETURNS), ["symbol", "last_seq"], "left")
