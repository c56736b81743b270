"""Trade analytics: volumes per symbol, top-N per industry, industry totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.prefix import running_aggregate


def volume_by_symbol(trades: DataFrame) -> DataFrame:
    """Total volume per symbol, the industry of its first record (lowest seq) and its record count.

    ``trades`` must already hold one row per record. The records are first
    summed per (symbol, industry) with hash aggregates, partial on the map
    side, so a hot symbol costs a handful of rows per task in the shuffle; the
    industry of the lowest seq is then picked from those few rows per symbol.
    """
    per_industry = (trades.where(F.col("symbol").isNotNull())
                    .groupBy("symbol", "industry")
                    .agg(F.min("seq").alias("_first"), F.sum(F.col("shares").cast("long")).alias("_volume"),
                         F.count(F.lit(1)).alias("_count")))
    return (per_industry.groupBy("symbol")
            .agg(F.min_by("industry", "_first").alias("industry"),
                 F.sum("_volume").alias("volume"),
                 F.sum("_count").alias("trade_count")))


def top_n_by_group(df: DataFrame, group: str, value: str, tie: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` rows with the highest ``value`` per ``group``, ties by ``tie`` ascending.

    Spark inserts a per-task group limit before the shuffle, so each task sends
    at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_symbols_by_industry(trades: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-volume symbols of each industry (one row per record in ``trades``)."""
    volumes = volume_by_symbol(trades).where(F.col("industry").isNotNull())
    ranked = top_n_by_group(volumes, "industry", "volume", "symbol", n)
    return ranked.select("industry", F.col("rank").cast("int"), "symbol", "volume")


def top_symbols_report(ranking: DataFrame) -> DataFrame:
    """Render each industry's ranking as ``[industry]: 1)sym:1,000 2)sym:500 `` (trailing space)."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "symbol", "volume")))
    rendered = F.transform(entries, lambda e: F.concat(
        e["rank"].cast("string"), F.lit(")"), e["symbol"], F.lit(":"),
        F.format_number(e["volume"], 0), F.lit(" ")))
    return (ranking.groupBy("industry")
            .agg(F.concat(F.lit("["), F.col("industry"), F.lit("]: "),
                          F.array_join(rendered, "")).alias("report")))


def industry_share_totals(trades: DataFrame) -> DataFrame:
    """Total shares and record count per industry (one row per record in ``trades``)."""
    return (trades.where(F.col("industry").isNotNull())
            .groupBy("industry")
            .agg(F.sum(F.col("shares").cast("long")).alias("total_shares"),
                 F.count(F.lit(1)).alias("trade_count")))


def industry_share_changelog(trades: DataFrame, rows_per_block: int | None = None, bounds=None) -> DataFrame:
    """After each record, its industry's running share total in seq order.

    Industries are few, so the running sum is computed per (industry, seq range)
    and stitched together rather than with one task per industry.
    """
    kept = trades.where(F.col("industry").isNotNull()).select("seq", "industry", "shares")
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    out = running_aggregate(kept, ["industry"], "seq", F.col("shares").cast("long"), "sum",
                            "total_shares", bounds=bounds, **kwargs)
    return out.select("seq", "industry", "shares", "total_shares")


def lookup_totals(totals: DataFrame, key_col: str, value_col: str, keys: Sequence[str] | None,
                  spark=None) -> DataFrame:
    """Point lookups on a maintained totals table, answered as ``key:value`` or ``key:null``.

    With no keys every row of the table is answered. The requested keys are a
    small parameter list; they are joined to the table, never the reverse.
    """
    if keys:
        session = spark or totals.sparkSession
        wanted = session.createDataFrame([(k,) for k in dict.fromkeys(keys)], f"{key_col} string")
        found = wanted.join(totals.select(key_col, value_col), on=key_col, how="left")
    else:
        found = totals.select(key_col, value_col)
    answer = F.concat(F.col(key_col), F.lit(":"),
                      F.coalesce(F.col(value_col).cast("string"), F.lit("null")))
    return found.select(key_col, value_col, answer.alias("answer"))
