"""Keyed, ordered, stateful processing over whole tables.

Rows are hashed on their key, sorted by (key, order) inside each task, and
streamed through Arrow batches to a small per-key state machine. Only the
state of the key being processed is in memory, however long its history, and
Spark handles the shuffle, the sort (which spills) and task retries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.operators.prefix import Running, add_order_blocks, order_bounds, running_aggregates
from tidemark.operators.windows import seconds, with_event_time, with_stream_time, TRADE_KEY
from tidemark.session import publish


ROWS_AT_ONCE = 10_000


class KeyedLogic:
    """User logic for :func:`keyed_stateful_map`.

    ``start`` makes a key's state, ``process`` takes the state and one row (a dict) and
    returns the rows to emit, and ``finish`` runs when the key's rows are exhausted. Both
    ``process`` and ``on_timer`` may call ``set_timer``; ``on_timer`` then runs once the key's
    clock reaches that time, before the row that moved it there, or at the end of the rows.
    """

    def start(self, key: tuple) -> Any:
        return {}

    def process(self, state: Any, key: tuple, row: dict) -> Iterable[dict]:
        return ()

    def on_timer(self, state: Any, key: tuple, at: Any) -> Iterable[dict]:
        return ()

    def finish(self, state: Any, key: tuple) -> Iterable[dict]:
        return ()

    def set_timer(self, at: Any) -> None:
        """Ask for ``on_timer`` at clock time ``at``; asking twice for one time is asking once."""
        if at not in self.timers:
            heapq.heappush(self.timers, at)


def _run_key(logic: KeyedLogic, key: tuple, rows: Iterable[dict], clock: str | None) -> Iterator[dict]:
    """All output of one key: rows, and the timers due between them, in order."""
    logic.timers = []
    state = logic.start(key)
    for row in rows:
        now = row[clock] if clock else None
        while now is not None and logic.timers and logic.timers[0] <= now:
            yield from logic.on_timer(state, key, heapq.heappop(logic.timers))
        yield from logic.process(state, key, row)
    while logic.timers:
        yield from logic.on_timer(state, key, heapq.heappop(logic.timers))
    yield from logic.finish(state, key)


def keyed_stateful_map(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], logic: KeyedLogic,
                       schema: T.StructType, partitions: int | None = None, clock: str | None = None) -> DataFrame:
    """Run ``logic`` over each key's rows in ``order_cols`` order; emit rows of ``schema``.

    ``clock`` names the column whose values, as they pass, make the key's timers fire. A timer
    that sets another one at the end of the rows must stop doing so at some point.
    """
    keys = list(keys)
    parts = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(parts, *keys).sortWithinPartitions(*keys, *order_cols)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out = (made for key, own in groupby(rows, key=lambda row: tuple(row[k] for k in keys))
               for made in _run_key(logic, key, own, clock))
        while block := list(islice(out, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(block, arrow)

    return ordered.mapInArrow(run, schema)


_NULLABLE = {T.LongType: "Int64", T.IntegerType: "Int32", T.ShortType: "Int16", T.BooleanType: "boolean"}


def frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    """Rows as a pandas frame whose integer columns keep full precision next to nulls."""
    data = {}
    for field in schema.fields:
        values = [r.get(field.name) for r in rows]
        dtype = _NULLABLE.get(type(field.dataType))
        data[field.name] = pd.array(values, dtype=dtype) if dtype else values
    return pd.DataFrame(data, columns=schema.fieldNames())


Session = tuple[int, int, int]


def _merge(sessions: list[Session], new: Session, gap: int) -> tuple[Session, list[Session]]:
    """``new`` (start, end, records) joined with the sessions it touches, and those it doesn't."""
    near = [s for s in sessions if s[0] - gap <= new[1] and new[0] <= s[1] + gap]
    whole = [new, *near]
    joined = (min(s[0] for s in whole), max(s[1] for s in whole), sum(s[2] for s in whole))
    return joined, [s for s in sessions if s not in near]


class _GraceSessions(KeyedLogic):
    """Session merging as a live windowing job does it, dropping records whose merged
    session already closed more than the grace period before the stream time.

    Rows that are not ``_live`` come first: sessions open before this stretch of arrivals began."""

    def __init__(self, gap_us: int, grace_us: int, keys: Sequence[str]):
        self.gap, self.grace, self.keys = gap_us, grace_us, list(keys)

    def start(self, key):
        return {"sessions": [], "dropped": 0, "earliest": None}

    def process(self, state, key, row):
        e, st = row["_e"], row["_st"]
        if not row["_live"]:
            state["sessions"].append((e, st, 0))
            return ()
        joined, others = _merge(state["sessions"], (e, e, 1), self.gap)
        if joined[1] < st - self.grace:
            state["dropped"] += 1
            state["earliest"] = e if state["earliest"] is None else min(e, state["earliest"])
        else:
            state["sessions"] = [*others, joined]
        return ()

    def finish(self, state, key):
        base = dict(zip(self.keys, key))
        rows = [{**base, "kind": "session", "start_us": s[0], "end_us": s[1], "n": s[2]}
                for s in state["sessions"] if s[2]]
        if state["dropped"]:
            rows.append({**base, "kind": "dropped", "start_us": state["earliest"], "end_us": None, "n": state["dropped"]})
        return rows


class _Seams(KeyedLogic):
    """Joins the sessions of successive stretches. A stretch that dropped records also gets the
    sessions open before it (``carried``) that the dropped records might have belonged to."""

    def __init__(self, gap_us: int, keys: Sequence[str]):
        self.gap, self.keys = gap_us, list(keys)

    def start(self, key):
        return {"sessions": [], "dropped": 0}

    def process(self, state, key, row):
        if row["kind"] == "session":
            joined, others = _merge(state["sessions"], (row["start_us"], row["end_us"], row["n"]), self.gap)
            state["sessions"] = [*others, joined]
            return ()
        state["dropped"] += row["n"]
        base = {**dict(zip(self.keys, key)), "_block": row["_block"], "kind": "carried"}
        return [{**base, "start_us": s[0], "end_us": s[1]} for s in state["sessions"]
                if s[1] >= row["start_us"] - self.gap]

    def finish(self, state, key):
        base = dict(zip(self.keys, key))
        rows = [{**base, "kind": "session", "start_us": s[0], "end_us": s[1], "n": s[2]} for s in state["sessions"]]
        if state["dropped"]:
            rows.append({**base, "kind": "dropped", "n": state["dropped"]})
        return rows


def session_counts_with_grace(trades: DataFrame, gap_s: float = 10.0, grace_s: float = 1.0,
                              keys: Sequence[str] = TRADE_KEY, rows_per_block: int | None = None,
                              seq_bounds=None, time_bounds=None, apart: bool = True):
    """Sessions per key built in arrival order with late records dropped, and the
    per-key count of dropped records. Without ``apart`` both come as one DataFrame,
    which :func:`split_grace_sessions` takes apart.

    Stream time (the highest event time so far, this record included) is a
    blocked prefix scan. A key's records are split into islands, runs whose
    sorted event times are at most one gap apart: no session can span two
    islands, so each island is processed on its own with a small state.

    An island that never ends is also cut by arrival, into stretches that run in
    parallel, each as if nothing had come before. Where all records of a stretch lie within
    one gap, they can only form one session, and a record is dropped when the highest event
    time so far closed before the grace period: windows and sums do that. Only longer
    stretches are replayed record by record, and only islands in several stretches joined.

    A stretch that starts as if nothing had come before can only drop too many
    records. Stretches that dropped some therefore run again, now with the sessions
    the earlier stretches left open, until no further record is saved. One
    repetition is enough unless saved records in turn save others in later stretches.
    """
    gap, keys = seconds(gap_s), list(keys)
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    staged = with_event_time(trades).withColumn("_e", F.unix_micros("event_ts"))
    seq_bounds = seq_bounds if seq_bounds is not None else order_bounds(trades.select("seq"))
    staged = with_stream_time(staged, "_e", out_col="_st", include_current=True, rows_per_block=rows_per_block,
                              bounds=seq_bounds)
    # Written once: the scans below read it several times.
    staged = publish(staged.select(*keys, "seq", "_e", "_st"), None, "grace-arrivals")
    prev = running_aggregates(staged, keys, ["_e", "seq"], [Running("_e", "max", "_prev", False)],
                              bounds=time_bounds, **kwargs)
    flagged = prev.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_e") - F.col("_prev") > gap), 1)
                              .otherwise(0))
    islands = running_aggregates(flagged, keys, ["_e", "seq"], [Running("_start", "sum", "_island")],
                                 bounds=time_bounds, **kwargs)
    island, stretch = [*keys, "_island"], [*keys, "_island", "_block"]
    whole = Window.partitionBy(*stretch)
    so_far = whole.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    judged = publish(add_order_blocks(islands, "seq", bounds=seq_bounds, **kwargs).select(
        *stretch, F.lit(True).alias("_live"), "seq", "_e", "_st",
        (F.max("_e").over(so_far) < F.col("_st") - seconds(grace_s)).alias("_late"),
        (F.max("_e").over(whole) - F.min("_e").over(whole) > gap).alias("_long")), None, "grace-records")
    rows = judged.drop("_late", "_long")
    schema = T.StructType([*rows.select(*stretch).schema.fields, T.StructField("kind", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in ("start_us", "end_us", "n"))])
    logic, at = _GraceSessions(gap, seconds(grace_s), stretch), F.struct(*stretch).alias("_at")

    short = judged.where("not _long").groupBy(*stretch, "_late").agg(
        F.min("_e").alias("start_us"), F.max("_e").alias("end_us"), F.count("*").alias("n"))
    short = short.select(*stretch, F.when(F.col("_late"), "dropped").otherwise("session").alias("kind"), "start_us",
                         F.when(~F.col("_late"), F.col("end_us")).alias("end_us"), "n")
    replayed = keyed_stateful_map(judged.where("_long").drop("_late", "_long"), stretch, ["_live", "seq"], logic, schema)
    across = Window.partitionBy(*island)
    found = publish(short.unionByName(replayed).withColumn(
        "_cut", F.min("_block").over(across) < F.max("_block").over(across)), None, "grace-stretches")
    settled, found = (found.where(F.col("_cut") == cut).drop("_cut") for cut in (False, True))
    lost = None
    while True:
        # "dropped" sorts before "session": what a stretch is given excludes its own sessions.
        joined = publish(keyed_stateful_map(found, island, ["_block", "kind"], _Seams(gap, island), schema), None,
                         "grace-sessions")
        carried = joined.where("kind = 'carried'")
        before, lost = lost, joined.where("kind = 'dropped'").agg(F.sum("n")).first()[0]
        if lost == before or carried.isEmpty():
            break
        again = carried.select(at).distinct()
        opened = carried.select(*stretch, F.lit(False).alias("_live"), F.lit(None).cast("long").alias("seq"),
                                F.col("start_us").alias("_e"), F.col("end_us").alias("_st"))
        redone = rows.select("*", at).join(again, "_at", "left_semi").drop("_at").unionByName(opened)
        kept = found.select("*", at).join(again, "_at", "left_anti").drop("_at")
        found = publish(kept.unionByName(keyed_stateful_map(redone, stretch, ["_live", "seq"], logic, schema)), None,
                        "grace-stretches")
    out = joined.where("kind != 'carried'").unionByName(settled).drop("_island", "_block")
    return split_grace_sessions(out, keys) if apart else out


def split_grace_sessions(out: DataFrame, keys: Sequence[str] = TRADE_KEY) -> tuple[DataFrame, DataFrame]:
    """The sessions and the dropped records per key."""
    sessions = out.where(F.col("kind") == "session").select(
        *keys, F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"), F.col("n").alias("trade_count"))
    dropped = (out.where(F.col("kind") == "dropped").groupBy(*keys)
               .agg(F.sum("n").alias("dropped_count")))
    return sessions, dropped
