"""Sliding row frames (the current row and the n-1 before it, per key) without hot tasks.

A window ``partitionBy(key).orderBy(seq).rowsBetween(-(n-1), 0)`` puts all of a
key's rows into one task. Here the order column is cut into ranges as in
``prefix.py``; each (key, range) runs its own window, and the n-1 rows a range
needs from before its start (its halo) come from a small table holding the
last n-1 rows of every (key, range). The frame is returned as an array in
order, so sums over it add up in the same order a plain window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.prefix import DEFAULT_ROWS_PER_BLOCK, add_order_blocks

_BLOCK = "_block"


def _field(name: str):
    return lambda h: h[name]


def sliding_frames(df: DataFrame, key: str, order_col: str, value_cols: Sequence[str], n: int,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, bounds=None) -> DataFrame:
    """Add ``_frame_<col>`` (the values of this row and up to n-1 rows before it with the
    same non-null ``key``, oldest first) for each value column, and ``_k``, the row's
    1-based position within its key."""
    blocked = add_order_blocks(df, order_col, rows_per_block, bounds)
    in_block = Window.partitionBy(key, _BLOCK).orderBy(order_col)
    frame_w = in_block.rowsBetween(-(n - 1), 0)
    staged = blocked.withColumn("_p", F.row_number().over(in_block))
    for c in value_cols:
        staged = staged.withColumn(f"_own_{c}", F.collect_list(c).over(frame_w))

    newest_first = Window.partitionBy(key, _BLOCK).orderBy(F.col(order_col).desc())
    tails = (blocked.withColumn("_r", F.row_number().over(newest_first))
             .groupBy(key, _BLOCK)
             .agg(F.count(F.lit(1)).alias("_cnt"),
                  F.sort_array(F.collect_list(F.when(F.col("_r") <= n - 1, F.struct(
                      order_col, *value_cols))).alias("_t")).alias("_tail")))
    before = Window.partitionBy(key).orderBy(_BLOCK)
    halo = tails.select(
        key, _BLOCK,
        F.coalesce(F.sum("_cnt").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.flatten(F.collect_list("_tail").over(before.rowsBetween(-(n - 1), -1))).alias("_halo"))

    out = staged.join(halo, on=[key, _BLOCK], how="left")
    need = F.lit(n) - F.size(F.col(f"_own_{value_cols[0]}"))
    size = F.size("_halo")
    for c in value_cols:
        values = F.transform("_halo", _field(c))
        borrowed = F.slice(values, F.greatest(size - need + 1, F.lit(1)), F.greatest(need, F.lit(0)))
        out = out.withColumn(f"_frame_{c}", F.concat(borrowed, F.col(f"_own_{c}")))
    out = out.withColumn("_k", F.col("_before") + F.col("_p"))
    return out.drop(_BLOCK, "_p", "_before", "_halo", *[f"_own_{c}" for c in value_cols])
