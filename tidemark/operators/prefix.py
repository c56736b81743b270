"""Running aggregates over an ordered stream, split so no task holds a whole key.

A running total per industry, the previous valid time per source partition, or
the highest event time seen so far over the whole stream are prefix scans.
Written as one window ``partitionBy(key).orderBy(seq)`` they put every row of
a key (or of the whole table) into a single task. Here the leading order
column is cut into ranges ("blocks") of about ``rows_per_block`` rows:

1. each (key, block) runs its own window, so a hot key spreads over many tasks;
2. each (key, block) is summarised to one row, and a window over those small
   summaries gives what every block carries in from the blocks before it;
3. the carried value is joined back on (key, block) and combined.

The summaries hold one row per (key, block) present in the data, so their size
is bounded by the input's, and the join back is co-partitioned with step 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 4_000_000
# A scan without keys gives each block a task of its own, whose memory must not grow with the table.
ROWS_PER_TASK = 250_000
LEAST_RANGES = 8

_BLOCK = "_block"
_GROUP = "_group"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` is "sum", "max", "min" or "last" (last non-null)."""

    value: str | Column
    how: str
    out: str
    include_current: bool = True


#: (value at every thousandth of the rows, lowest and highest included; number of rows)
OrderBounds = tuple[list[int], int]


def order_bounds(values: DataFrame) -> OrderBounds:
    """How the single numeric column of ``values`` is spread.

    Pass a cheap projection of a raw table (one pruned column, no shuffle) to
    cut the ranges of a scan over data derived from it.
    """
    col = values.columns[0]
    shares = [i / 1000 for i in range(1001)]
    row = values.agg(F.percentile_approx(col, shares, 10_000).alias("edges"), F.count(F.lit(1)).alias("n")).first()
    return list(row["edges"] or []), row["n"]


def _range_number(value: Column, edges: Sequence[int], parts: int, first: int = 0) -> Column:
    """Number of the range between ``edges`` that holds ``value``, each cut into ``parts`` of equal width."""
    if len(edges) > 2:
        middle = len(edges) // 2
        return F.when(value < F.lit(edges[middle]), _range_number(value, edges[:middle + 1], parts, first)).otherwise(
            _range_number(value, edges[middle:], parts, first + middle))
    if parts == 1:
        return F.lit(first).cast("long")
    inner = F.floor((value - F.lit(edges[0])) * parts / F.lit(max(1, edges[-1] - edges[0])))
    return F.lit(first * parts) + F.greatest(F.lit(0), F.least(F.lit(parts - 1), inner))


def add_order_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     bounds: OrderBounds | None = None) -> DataFrame:
    """Tag each row with ``_block``, a range of the numeric ``order_col`` holding about
    ``rows_per_block`` rows.

    Ranges are cut where equal numbers of rows lie between them, so busy hours
    get many short ranges. Without ``bounds``, one aggregate pass over the order
    column finds the cuts. They only need to be about right, and values beyond
    them fall into the outer ranges. Ranges are deterministic, so a recomputed
    task assigns the same blocks.
    """
    edges, n = bounds if bounds is not None else order_bounds(df.select(order_col))
    if not edges:
        return df.withColumn(_BLOCK, F.lit(0).cast("long"))
    wanted = max(LEAST_RANGES, math.ceil(n / max(1, rows_per_block)))
    ranges = min(wanted, len(edges) - 1)
    cuts = [edges[round(i * (len(edges) - 1) / ranges)] for i in range(1, ranges)]
    kept = [edges[0], *sorted(set(cuts)), edges[-1]]
    number = _range_number(F.col(order_col), kept, math.ceil(wanted / ranges))
    return df.withColumn(_BLOCK, F.when(F.col(order_col).isNull(), F.lit(-1)).otherwise(number).cast("long"))


def _task_per_block(blocked: DataFrame, n: int, rows_per_block: int) -> DataFrame:
    """Deal the blocks of ``n`` rows over as many tasks, so that none gets several by chance."""
    return blocked.repartitionById(max(LEAST_RANGES, math.ceil(n / rows_per_block)), F.col(_BLOCK))


def _block_agg(how: str, value: Column, order: Column) -> Column:
    if how == "sum":
        return F.sum(value)
    if how == "max":
        return F.max(value)
    if how == "min":
        return F.min(value)
    if how == "last":
        return F.max_by(value, F.when(value.isNotNull(), order))
    raise ValueError(f"unknown running aggregate {how!r}")


def _window_agg(how: str, value: Column) -> Column:
    if how == "sum":
        return F.sum(value)
    if how == "max":
        return F.max(value)
    if how == "min":
        return F.min(value)
    if how == "last":
        return F.last(value, ignorenulls=True)
    raise ValueError(f"unknown running aggregate {how!r}")


def _combine(how: str, carried: Column, within: Column) -> Column:
    if how == "sum":
        return F.when(carried.isNull(), within).when(within.isNull(), carried).otherwise(carried + within)
    if how == "max":
        return F.greatest(carried, within)
    if how == "min":
        return F.least(carried, within)
    return F.coalesce(within, carried)


def running_aggregates(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                       specs: Sequence[Running], rows_per_block: int | None = None,
                       bounds: OrderBounds | None = None) -> DataFrame:
    """Add one column per spec: the aggregate of its value over the rows of the same
    ``keys`` that come before this one in ``order_cols`` order (and this row too
    when ``include_current``). The order must be total within a key; its first
    column must be numeric and is the one cut into blocks. Null key values form
    their own group, equal to each other. Without ``keys``, every block is a task.
    """
    rows_per_block = rows_per_block or (DEFAULT_ROWS_PER_BLOCK if keys else ROWS_PER_TASK)
    order_cols = list(order_cols)
    lead = order_cols[0]
    if bounds is None:
        bounds = order_bounds(df.select(lead))
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    staged = df.withColumn(_GROUP, group)
    for i, spec in enumerate(specs):
        value = F.col(spec.value) if isinstance(spec.value, str) else spec.value
        staged = staged.withColumn(f"_v{i}", value)
    blocked = add_order_blocks(staged, lead, rows_per_block, bounds).withColumn(_BLOCK, F.col(_BLOCK).cast("int"))

    order_struct = F.struct(*[F.col(c) for c in order_cols])
    with_within = blocked if keys else _task_per_block(blocked, bounds[1], rows_per_block)
    summary_aggs = []
    for i, spec in enumerate(specs):
        end = Window.currentRow if spec.include_current else -1
        w = (Window.partitionBy(_GROUP, _BLOCK).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, end))
        with_within = with_within.withColumn(f"_w{i}", _window_agg(spec.how, F.col(f"_v{i}")).over(w))
        summary_aggs.append(_block_agg(spec.how, F.col(f"_v{i}"), order_struct).alias(f"_b{i}"))

    summaries = blocked.groupBy(_GROUP, _BLOCK).agg(*summary_aggs)
    carry_w = Window.partitionBy(_GROUP).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(_GROUP, _BLOCK, *[
        _window_agg(spec.how, F.col(f"_b{i}")).over(carry_w).alias(f"_c{i}") for i, spec in enumerate(specs)])

    out = with_within.join(carried if keys else F.broadcast(carried), on=[_GROUP, _BLOCK], how="left")
    for i, spec in enumerate(specs):
        out = out.withColumn(spec.out, _combine(spec.how, F.col(f"_c{i}"), F.col(f"_w{i}")))
    drop = [_GROUP, _BLOCK] + [f"_{p}{i}" for i in range(len(specs)) for p in "vwc"]
    return out.drop(*drop)


def running_aggregate(df: DataFrame, keys: Sequence[str], order_col: str | Sequence[str], value: str | Column,
                      how: str, out_col: str, include_current: bool = True,
                      rows_per_block: int | None = None,
                      bounds: OrderBounds | None = None) -> DataFrame:
    """Single-aggregate form of :func:`running_aggregates`."""
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    return running_aggregates(df, keys, order_cols, [Running(value, how, out_col, include_current)],
                              rows_per_block, bounds)
