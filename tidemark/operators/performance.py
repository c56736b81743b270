"""Stock performance: moving averages of price and volume, and trend alerts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalar import round2
from tidemark.operators.prefix import DEFAULT_ROWS_PER_BLOCK, add_order_blocks, order_bounds
from tidemark.operators.sliding import sliding_frames
from tidemark.session import job_dir

PERFORMANCE_COLUMNS = ["seq", "symbol", "share_price", "shares", "price_average", "price_change_pct",
                       "volume_average", "volume_change_pct"]


def sample_size(n: int) -> int:
    """The number of samples in the moving average; zero or less means five."""
    return n if n > 0 else 5


def _pct(value, average):
    return F.when(average <= 0, F.lit(0.0)).otherwise(round2((value / average - F.lit(1.0)) * F.lit(100.0)))


def _frame_mean(frame: str, n: int):
    # Added oldest first from zero, as a window average adds its frame.
    total = F.aggregate(F.col(frame), F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return total / F.lit(float(n))


def stock_performance(trades: DataFrame, n: int = 3, rows_per_block: int | None = None, bounds=None) -> DataFrame:
    """Per record, the symbol's ``n``-sample moving averages of price and shares (0 until
    ``n`` samples exist) and the current value's percent distance from each.

    The frames come from :func:`sliding_frames`, so a symbol with a huge share
    of the trades is split by seq range rather than held by one task.
    """
    n = sample_size(n)
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    framed = sliding_frames(trades.where(F.col("symbol").isNotNull()), "symbol", "seq",
                            ["share_price", "shares"], n, bounds=bounds, **kwargs)
    ready = F.col("_k") >= n
    staged = (framed
              .withColumn("price_average", F.when(ready, round2(_frame_mean("_frame_share_price", n)))
                          .otherwise(F.lit(0.0)))
              .withColumn("volume_average", F.when(ready, round2(_frame_mean("_frame_shares", n)))
                          .otherwise(F.lit(0.0))))
    return (staged.withColumn("price_change_pct", _pct(F.col("share_price"), F.col("price_average")))
            .withColumn("volume_change_pct", _pct(F.col("shares").cast("double"), F.col("volume_average")))
            .drop("_k", "_frame_share_price", "_frame_shares"))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry both averages through the rows of each (symbol, range), from the range's starting averages."""
    key, price, volume = None, 0.0, 0.0
    for batch in batches:
        prices, volumes = [], []
        names = ("symbol", "_block", "_price_start", "_volume_start", "_price_step", "_volume_step")
        for symbol, block, price_start, volume_start, price_step, volume_step in zip(
                *(batch.column(name).to_pylist() for name in names)):
            if (symbol, block) != key:
                key, price, volume = (symbol, block), price_start, volume_start
            # Python rounds the exact binary value half to even, like the JVM's decimal formatting.
            price, volume = round(price + price_step, 2), round(volume + volume_step, 2)
            prices.append(price)
            volumes.append(volume)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prices, pa.float64()), pa.array(volumes, pa.float64())],
                                         [*batch.schema.names, "price_average", "volume_average"])


def _written(df: DataFrame, name: str) -> DataFrame:
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stock_performance_carry_rounding(trades: DataFrame, n: int = 3, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                                     bounds=None) -> DataFrame:
    """As :func:`stock_performance`, but each average after the ``n``-th is the previous
    rounded average plus (new - oldest) / n, rounded again, so rounding carries forward.

    A symbol's rows are cut into seq ranges that are replayed in parallel. A range starts
    from the sum of the rounded steps before it. That is off only where a step falls midway
    between two cents, so each range's end is then held against the next one's start; where
    they differ, all are replayed from corrected starts. Every replay settles at least one
    more range of each symbol; prices in whole cents need just one.

    With an even ``n`` many steps fall midway, and each average then hangs on the one before.
    So a symbol's rows are one range, streamed through one task in bounded memory.
    """
    n = sample_size(n)
    base = trades.where(F.col("symbol").isNotNull()).select("seq", "symbol", "share_price", "shares")
    bounds = bounds if bounds is not None else order_bounds(base.select("seq"))
    framed = sliding_frames(base, "symbol", "seq", ["share_price", "shares"], n + 1, rows_per_block, bounds)

    def step(value: str) -> Column:
        frame = f"_frame_{value}"
        moved = (F.col(value).cast("double") - F.get(frame, F.lit(0)).cast("double")) / F.lit(float(n))
        return F.when(F.col("_k") > n, moved).when(F.col("_k") == n, _frame_mean(frame, n)).otherwise(F.lit(0.0))

    cut = add_order_blocks(framed, "seq", rows_per_block, bounds)
    block = F.col("_block") if n % 2 else F.lit(0).cast("long")
    steps = _written(cut.select(
        *base.columns, block.alias("_block"), step("share_price").alias("_price_step"), step("shares").alias("_volume_step")),
        "carried-steps")
    kinds = ("price", "volume")
    by_range = Window.partitionBy("symbol").orderBy("_block")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    cents = steps.groupBy("symbol", "_block").agg(
        *[F.sum(F.round(round2(F.col(f"_{k}_step")) * 100)).alias(k) for k in kinds])
    starts = cents.select("symbol", "_block", *[
        (F.coalesce(F.sum(k).over(earlier), F.lit(0.0)) / 100).alias(f"_{k}_start") for k in kinds])
    schema = T.StructType([*steps.schema.fields, *[T.StructField(f"_{k}_start", T.DoubleType()) for k in kinds],
                           *[T.StructField(f"{k}_average", T.DoubleType()) for k in kinds]])
    parts = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        ordered = (steps.join(starts, ["symbol", "_block"]).select(*schema.fieldNames()[:-2])
                   .repartition(parts, "symbol", "_block").sortWithinPartitions("symbol", "_block", "seq"))
        replayed = _written(ordered.mapInArrow(_replay, schema), "carried-averages")
        ends = replayed.groupBy("symbol", "_block").agg(
            *[F.max(f"_{k}_start").alias(f"_{k}_start") for k in kinds],
            *[F.max_by(f"{k}_average", "seq").alias(f"_{k}_end") for k in kinds])
        for k in kinds:
            before, start = F.col(f"_{k}_before"), F.col(f"_{k}_start")
            ends = ends.withColumn(f"_{k}_before", F.coalesce(F.lag(f"_{k}_end").over(by_range), F.lit(0.0)))
            ends = ends.withColumn(f"_{k}_gap", F.when(before == start, 0.0).otherwise(before - start))
        ends = _written(ends, "carried-ends")
        if ends.where("_price_gap != 0 or _volume_gap != 0").isEmpty():
            break
        starts = ends.select("symbol", "_block", *[
            F.round(F.col(f"_{k}_before") + F.coalesce(F.sum(f"_{k}_gap").over(earlier), F.lit(0.0)), 2)
            .alias(f"_{k}_start") for k in kinds])
    return replayed.select(
        *base.columns, "price_average", _pct(F.col("share_price"), F.col("price_average")).alias("price_change_pct"),
        "volume_average", _pct(F.col("shares").cast("double"), F.col("volume_average")).alias("volume_change_pct"))


def trend_alerts(performance: DataFrame, threshold: float = 50.0, interval_ms: int = 600,
                 time_col: str = "arrived") -> DataFrame:
    """At each check tick, the latest performance row of every symbol that traded in the
    tick, kept when either percent change is at least ``threshold`` in size.

    A spike followed by a calm row in the same tick gives no alert: the latest
    row is picked first and tested second.
    """
    interval = int(interval_ms) * 1000
    tick = F.floor(F.unix_micros(time_col) / F.lit(interval)).cast("long")
    payload = [c for c in performance.columns if c not in ("symbol",)]
    latest = (performance.withColumn("_tick", tick)
              .groupBy("symbol", "_tick")
              .agg(F.max_by(F.struct(*payload), "seq").alias("_r")))
    flat = latest.select("symbol", F.timestamp_micros((F.col("_tick") + 1) * F.lit(interval)).alias("tick_end"),
                         "_r.*")
    return flat.where((F.abs("price_change_pct") >= threshold) | (F.abs("volume_change_pct") >= threshold))
