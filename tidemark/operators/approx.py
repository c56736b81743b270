"""Approximate top-N per group from bounded per-group summaries (weighted Misra-Gries).

Each task keeps at most ``k = ceil(1/eps)`` counters per industry: when a
summary holds more, the (k+1)-th largest count is subtracted from every
counter and non-positive ones are dropped. Summaries from different tasks
merge the same way after their counters are added (Agarwal et al., "Mergeable
Summaries", PODS 2012), so a symbol's estimate v' satisfies
``v - T/(k+1) <= v' <= v`` for its industry's total T, i.e. ``|v' - v| <= eps*T``.
Counts must be non-negative for the bound to hold; volumes are.

Volumes are bounded, first industries are not: a symbol counts for the industry of its first record, which
takes one row per symbol to know. With more symbols than a shuffled table can hold, this does not help.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("first_seq", T.LongType()),
    T.StructField("first_industry", T.StringType()), T.StructField("count", T.LongType()),
])


def _reduce(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Keep at most k counters per industry, subtracting the (k+1)-th largest count."""
    out = []
    for _, grp in counts.groupby("first_industry", dropna=False, sort=False):
        if len(grp) > k:
            cut = grp["count"].nlargest(k + 1).iloc[-1]
            grp = grp.assign(count=grp["count"] - cut)
            grp = grp[grp["count"] > 0]
        out.append(grp)
    return pd.concat(out) if out else counts


def approx_top_by_industry(trades: DataFrame, n: int = 3, eps: float = 0.001) -> DataFrame:
    """Top ``n`` symbols per industry by volume with each reported volume within eps x the
    industry total of the true one. Trades must hold one row per record."""
    k = math.ceil(1.0 / eps)
    base = trades.where(F.col("symbol").isNotNull()).select(
        "symbol", "seq", "industry", F.col("shares").cast("long").alias("volume"))
    # A symbol belongs to the industry of its first record, for good; one without any there isn't ranked.
    first = base.groupBy("symbol").agg(F.min(F.struct("seq", "industry"))["industry"].alias("industry"))
    base = base.drop("industry").join(first.where("industry is not null"), "symbol")

    def summarise(batches):
        acc = None
        for pdf in batches:
            first = pdf.sort_values("seq").groupby("symbol", sort=False).agg(
                first_seq=("seq", "first"), first_industry=("industry", "first"), count=("volume", "sum"))
            part = first.reset_index()
            if acc is None:
                acc = part
            else:
                both = pd.concat([acc, part])
                both = both.sort_values("first_seq")
                acc = both.groupby("symbol", sort=False).agg(
                    first_seq=("first_seq", "first"), first_industry=("first_industry", "first"),
                    count=("count", "sum")).reset_index()
            acc = _reduce(acc, k)
        if acc is not None and len(acc):
            yield acc[["symbol", "first_seq", "first_industry", "count"]]

    partial = base.mapInPandas(summarise, SUMMARY)
    # Counters of the same symbol from different tasks are added; the industry is
    # the one of the symbol's lowest seq seen in any summary.
    merged = partial.groupBy("symbol").agg(
        F.min_by("first_industry", "first_seq").alias("industry"), F.sum("count").alias("count"))
    ranked_by_count = Window.partitionBy("industry").orderBy(F.col("count").desc(), F.col("symbol"))
    # Merge step of the summary: subtract the (k+1)-th largest merged count per industry.
    with_cut = merged.withColumn("_r", F.row_number().over(ranked_by_count))
    cuts = with_cut.where(F.col("_r") == k + 1).select("industry", F.col("count").alias("_cut"))
    reduced = (with_cut.join(cuts, on="industry", how="left")
               .withColumn("volume", F.col("count") - F.coalesce(F.col("_cut"), F.lit(0)))
               .where((F.col("_r") <= k) & (F.col("volume") > 0)))
    top = Window.partitionBy("industry").orderBy(F.col("volume").desc(), F.col("symbol"))
    return (reduced.where(F.col("industry").isNotNull())
            .withColumn("rank", F.row_number().over(top).cast("int"))
            .where(F.col("rank") <= n)
            .select("industry", "rank", "symbol", F.col("volume").cast("long")))
