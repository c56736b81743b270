"""Market and security signals: price bars, customer positions, cards used in two places, and trades after clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import CARD_MASK_PREFIX, ntz_micros
from tidemark.operators.prefix import Running, running_aggregates
from tidemark.operators.windows import event_time, seconds


def price_bars(trades: DataFrame, size_s: float = 60.0) -> DataFrame:
    """Open, high, low, close, volume and average price of each symbol per epoch-aligned stretch of ``size_s``.

    Late trades count like all others. Trades at the same time are told apart by seq.
    """
    size = seconds(size_s)
    priced = trades.where("symbol is not null").withColumn("_e", F.unix_micros(event_time()))
    order, volume = F.struct("_e", "seq"), F.col("volume")
    return (priced.groupBy("symbol", (F.col("_e") - F.pmod("_e", F.lit(size))).alias("_bar"))
            .agg(F.min_by("share_price", order).alias("open"), F.max("share_price").alias("high"),
                 F.min("share_price").alias("low"), F.max_by("share_price", order).alias("close"),
                 F.sum(F.col("shares").cast("long")).alias("volume"),
                 F.sum(F.col("shares") * F.col("share_price")).alias("_paid"), F.count(F.lit(1)).alias("trade_count"))
            .select("symbol", F.timestamp_micros("_bar").alias("bar_start"),
                    F.timestamp_micros(F.col("_bar") + size).alias("bar_end"), "open", "high", "low", "close", "volume",
                    F.when(volume != 0, F.col("_paid") / volume).alias("average_price"), "trade_count"))


def customer_positions(trades: DataFrame) -> DataFrame:
    """What each customer holds of each symbol, its value at the symbol's latest price, and the profit so far.

    The latest price is that of the highest seq, whoever traded. Closed and short positions are kept.
    """
    shares, worth = F.col("shares").cast("long"), F.col("shares") * F.col("share_price")
    signed = F.when(F.col("is_purchase"), shares).when(~F.col("is_purchase"), -shares).otherwise(0)
    latest = trades.where("symbol is not null").groupBy("symbol").agg(F.max_by("share_price", "seq").alias("last_price"))
    held = trades.where("customer_id is not null and symbol is not null").groupBy("customer_id", "symbol").agg(
        F.sum(signed).alias("net_shares"), F.sum(F.when(F.col("is_purchase"), worth).otherwise(0.0)).alias("paid"),
        F.sum(F.when(~F.col("is_purchase"), worth).otherwise(0.0)).alias("received"))
    value = F.col("net_shares") * F.col("last_price")
    return held.join(latest, "symbol").select(
        "customer_id", "symbol", "net_shares", "paid", "received", "last_price", value.alias("market_value"),
        (F.col("received") + value - F.col("paid")).alias("profit"))


def cards_used_apart(purchases: DataFrame, window_minutes: float = 20.0, rows_per_block: int | None = None) -> DataFrame:
    """Purchases whose card was last used in another store, at most ``window_minutes`` earlier (bound included).

    A card is its 16 digits, however they are written; other numbers, and rows without a time or store, are left out.
    Only the last four digits are returned.
    """
    digits = F.regexp_replace("card_number", "[^0-9]", "")
    used = (purchases.withColumn("_card", digits).where("length(_card) = 16 and ts is not null and store_id is not null")
            .select("_card", "seq", "store_id", "ts", ntz_micros("ts").alias("_us")))
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    paired = running_aggregates(used, ["_card"], ["_us", "seq"],
                                [Running(F.struct("seq", "store_id", "ts", "_us"), "last", "_before", False)], **kwargs)
    apart = (F.col("_before.store_id") != F.col("store_id")) & (
        F.col("_us") - F.col("_before._us") <= seconds(window_minutes * 60))
    return paired.where(apart).select(
        "seq", F.concat(F.lit(CARD_MASK_PREFIX), F.substring("_card", -4, 4)).alias("card_number"), "store_id",
        F.col("ts").alias("purchase_ts"), F.col("_before.seq").alias("previous_seq"),
        F.col("_before.store_id").alias("previous_store_id"), F.col("_before.ts").alias("previous_ts"))


def trades_after_clicks(clicks: DataFrame, trades: DataFrame, window_s: float = 60.0,
                        rows_per_block: int | None = None) -> DataFrame:
    """Per traded symbol: how many trades come within ``window_s`` of a click, and how that compares with chance.

    ``covered_share`` is the part of the trading period that lies within ``window_s`` after some click. Trades
    indifferent to clicks would fall there as often, so ``lift`` is the share of trades there over that part.
    One ordered scan finds the latest click before each trade, and before each click: what a click covers
    beyond the one before it adds up to the covered time without overlaps.
    """
    window = seconds(window_s)
    rows = [side.where("symbol is not null and ts is not null").select(
        "symbol", F.unix_micros("ts").alias("_t"), F.lit(kind).alias("_kind"), "seq")
        for kind, side in enumerate((clicks, trades))]
    period = rows[1].agg(F.min("_t").alias("first"), F.max("_t").alias("last")).first()
    first, last = (F.lit(period[c]).cast("long") for c in ("first", "last"))
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    scanned = running_aggregates(rows[0].unionByName(rows[1]), ["symbol"], ["_t", "_kind", "seq"],
                                 [Running(F.when(F.col("_kind") == 0, F.col("_t")), "max", "_click", False)], **kwargs)
    trade, delay = F.col("_kind") == 1, F.col("_t") - F.col("_click")
    follows = trade & (delay <= window)
    new = F.least(F.col("_t") + window, last) - F.greatest(F.col("_t"), F.col("_click") + window, first)
    share = F.when(last > first, F.col("_covered") / (last - first))
    return (scanned.groupBy("symbol")
            .agg(F.count(F.when(~trade, 1)).alias("clicks"), F.count(F.when(trade, 1)).alias("trades"),
                 F.count(F.when(follows, 1)).alias("trades_after_click"),
                 (F.avg(F.when(follows, delay)) / 1_000_000).alias("average_delay_s"),
                 F.coalesce(F.sum(F.when(~trade & (new > 0), new)), F.lit(0)).alias("_covered"))
            .where("trades > 0").withColumn("covered_share", share)
            .withColumn("lift", F.when(F.col("covered_share") > 0,
                                       F.col("trades_after_click") / F.col("trades") / F.col("covered_share")))
            .drop("_covered"))
