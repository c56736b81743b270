"""Joins over keyed streams: as-of lookups, tagged unions and cogroups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import col_of
from tidemark.operators.prefix import OrderBounds, Running, running_aggregates


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_order: str, value_cols: Sequence[str], out: str = "_asof",
                rows_per_block: int | None = None,
                bounds: OrderBounds | None = None) -> DataFrame:
    """Attach to each left row the right row with the same ``key`` and the highest
    ``right_order`` among those whose ``right_time`` is at or before ``left_time``.

    Both sides are unioned and scanned in time order per key as a blocked
    prefix scan, so neither side is broadcast and a hot key is split by time.
    A right row at exactly the left row's time counts. The match is a struct
    column ``out`` holding ``value_cols`` (null when nothing matches); left rows
    with a null key match nothing. ``bounds`` (of the microseconds, see
    ``prefix.order_bounds``) cuts the time ranges without a pass over the inputs.
    """
    left_cols = left.columns
    lhs = left.select(F.col(key).alias("_k"), F.unix_micros(left_time).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("long").alias("_o"), F.struct(*left_cols).alias("_row"),
                      F.lit(None).cast(right.select(F.struct(*value_cols)).schema[0].dataType).alias("_val"))
    rhs = (right.where(F.col(key).isNotNull())
           .select(F.col(key).alias("_k"), F.unix_micros(right_time).alias("_t"), F.lit(0).alias("_kind"),
                   F.col(right_order).cast("long").alias("_o"),
                   F.lit(None).cast(lhs.schema["_row"].dataType).alias("_row"),
                   F.struct(*value_cols).alias("_val")))
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    scanned = running_aggregates(lhs.unionByName(rhs), ["_k"], ["_t", "_kind", "_o"],
                                 [Running(F.when(F.col("_kind") == 0, F.struct("_o", "_val")), "max", out)],
                                 bounds=bounds, **kwargs)
    matched = F.when(F.col("_k").isNotNull(), F.col(out)["_val"])
    return scanned.where(F.col("_kind") == 1).select("_row.*", matched.alias(out))


def tagged_union(left: DataFrame, right: DataFrame, key: str, left_tag: str, right_tag: str,
                 left_fields: Sequence[str], right_fields: Sequence[str],
                 left_name: str, right_name: str) -> DataFrame:
    """Merge two differently shaped keyed streams: each row carries one side's struct
    and a null for the other. Rows with a null key are dropped; duplicates are kept."""
    lstruct = F.struct(*[col_of(c) for c in left_fields])
    rstruct = F.struct(*[col_of(c) for c in right_fields])
    l_out = left.where(F.col(key).isNotNull()).select(
        F.lit(left_tag).alias("source"), "seq", F.col(key).alias(key), lstruct.alias(left_name),
        F.lit(None).cast(right.select(rstruct).schema[0].dataType).alias(right_name))
    r_out = right.where(F.col(key).isNotNull()).select(
        F.lit(right_tag).alias("source"), "seq", F.col(key).alias(key),
        F.lit(None).cast(left.select(lstruct).schema[0].dataType).alias(left_name), rstruct.alias(right_name))
    return l_out.unionByName(r_out)


def two_sides(left: DataFrame, right: DataFrame, key: str, time_col: str, left_fields: Sequence[str],
              right_fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides in one shape, their ``key`` and time ``_t``, with a left row in ``_l`` and a right one in ``_r``.
    Rows without a key or a time are dropped."""
    lstruct = F.struct(*[F.col(c) for c in left_fields])
    rstruct = F.struct(*[F.col(c) for c in right_fields])
    l_t = left.select(F.col(key), F.col(time_col).alias("_t"), lstruct.alias("_l"),
                      F.lit(None).cast(right.select(rstruct).schema[0].dataType).alias("_r"))
    r_t = right.select(F.col(key), F.col(time_col).alias("_t"),
                       F.lit(None).cast(left.select(lstruct).schema[0].dataType).alias("_l"), rstruct.alias("_r"))
    placed = F.col(key).isNotNull() & F.col("_t").isNotNull()
    return l_t.where(placed), r_t.where(placed)


def cogroup_buckets(left: DataFrame, right: DataFrame, key: str, time_col: str, interval_s: float,
                    left_fields: Sequence[str], right_fields: Sequence[str],
                    left_name: str, right_name: str) -> DataFrame:
    """Group both sides per key and epoch-aligned time bucket into two lists, each in
    rising seq (the first field of each side must be ``seq``). One list may be
    empty; a bucket with neither side never appears.

    Both sides are tagged and unioned, then aggregated once: the lists are
    built per task before the shuffle, so each (key, bucket) moves as partial
    lists.
    """
    interval = int(round(interval_s * 1_000_000))
    l_t, r_t = two_sides(left, right, key, time_col, left_fields, right_fields)
    both = l_t.unionByName(r_t)
    us = F.unix_micros("_t")
    bucket = (us - F.pmod(us, F.lit(interval)))
    grouped = (both.withColumn("_b", bucket)
               .groupBy(key, "_b")
               .agg(F.sort_array(F.collect_list("_l")).alias(left_name),
                    F.sort_array(F.collect_list("_r")).alias(right_name)))
    return grouped.select(key, F.timestamp_micros("_b").alias("bucket_start"),
                          F.timestamp_micros(F.col("_b") + F.lit(interval)).alias("bucket_end"),
                          left_name, right_name)
