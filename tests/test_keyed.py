"""Keyed stateful processing checked against straightforward loops over collected rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.keyed import KeyedLogic, keyed_stateful_map, session_counts_with_grace
from tidemark.plans.trading import trades

EPOCH = dt.datetime(1970, 1, 1)


def _brute_force_grace(rows, gap, grace):
    """rows: (seq, key, e_us) in any order; returns {key: sorted [(start, end, n)]}."""
    sessions = defaultdict(list)
    stream = None
    for seq, key, e in sorted(rows):
        stream = e if stream is None else max(stream, e)
        touching = [s for s in sessions[key] if s[0] - gap <= e <= s[1] + gap]
        start = min([e] + [s[0] for s in touching])
        end = max([e] + [s[1] for s in touching])
        if end < stream - grace:
            continue
        sessions[key] = [s for s in sessions[key] if s not in touching] + [(start, end, 1 + sum(s[2] for s in touching))]
    return {k: sorted(v) for k, v in sessions.items() if v}


def _us(t):
    return int((t - EPOCH).total_seconds()) * 1_000_000 + t.microsecond


def test_grace_sessions_match_loop(spark, sf_small):
    base = trades(spark, sf_small)
    rows = [(r.seq, (r.customer_id, r.symbol, r.industry), _us(r.e)) for r in
            base.select("seq", "customer_id", "symbol", "industry",
                        F.coalesce("ts", "arrived").alias("e")).collect()]
    want = _brute_force_grace(rows, 10_000_000, 1_000_000)
    sessions, _ = session_counts_with_grace(base, 10, 1, rows_per_block=3000)
    got = defaultdict(list)
    for r in sessions.collect():
        got[(r.customer_id, r.symbol, r.industry)].append((_us(r.session_start), _us(r.session_end), r.trade_count))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_late_record_dropped_and_counted(spark):
    t0 = dt.datetime(2025, 6, 2)
    rows = [(1, "A", 0), (2, "B", 30), (3, "A", 5), (4, "A", 29)]
    df = spark.createDataFrame(
        [(s, "sym", "ind", 1, 1.0, c, True, t0 + dt.timedelta(seconds=x), t0 + dt.timedelta(seconds=x))
         for s, c, x in rows],
        "seq long, symbol string, industry string, shares int, share_price double, customer_id string, "
        "is_purchase boolean, ts timestamp, arrived timestamp").withColumn("sector", F.lit(None).cast("string"))
    sessions, dropped = session_counts_with_grace(df, 10, 1)
    got = sorted((r.customer_id, r.trade_count) for r in sessions.collect())
    assert got == [("A", 1), ("A", 1), ("B", 1)]
    assert [(r.customer_id, r.dropped_count) for r in dropped.collect()] == [("A", 1)]


def test_endless_session_is_cut_by_arrival(spark):
    """A key that trades every second for hours, with late records, gives the same sessions in many stretches."""
    rng = random.Random(5)
    t0 = dt.datetime(2025, 6, 2)
    times = []
    for i in range(6000):
        times.append(i if i % 900 > 40 else i // 900 * 900)  # a short silence every 15 minutes
        if i % 7 == 0:
            times.append(max(0, i - rng.choice([3, 30, 45, 400, 2500])))
    rows = [(s, "sym", "ind", None if s % 3 else "A", t0 + dt.timedelta(seconds=x)) for s, x in enumerate(times)]
    df = spark.createDataFrame([(*r, r[-1]) for r in rows],
                               "seq long, symbol string, industry string, customer_id string, ts timestamp, arrived timestamp")
    want = _brute_force_grace([(r[0], r[3], _us(r[4])) for r in rows], 10_000_000, 1_000_000)
    sessions, dropped = session_counts_with_grace(df, 10, 1, rows_per_block=300)
    got = defaultdict(list)
    for r in sessions.collect():
        got[r.customer_id].append((_us(r.session_start), _us(r.session_end), r.trade_count))
    assert {k: sorted(v) for k, v in got.items()} == want
    kept = sum(s[2] for v in want.values() for s in v)
    assert sum(r.dropped_count for r in dropped.collect()) == len(rows) - kept > 0


def test_short_stretches_are_not_replayed_record_by_record(spark, monkeypatch):
    rng = random.Random(8)
    t0 = dt.datetime(2025, 6, 2)
    rows = [(s, f"s{rng.randrange(40)}", None, rng.choice("AB"), t0 + dt.timedelta(seconds=s // 500 * 60 + rng.random() * 9))
            for s in range(4000)]
    df = spark.createDataFrame([(*r, r[-1]) for r in rows],
                               "seq long, symbol string, industry string, customer_id string, ts timestamp, arrived timestamp")
    replayed = []

    def counted(records, *rest):
        replayed.append(records.count())
        return keyed_stateful_map(records, *rest)

    monkeypatch.setattr("tidemark.operators.keyed.keyed_stateful_map", counted)
    sessions, dropped = session_counts_with_grace(df, 10, 1)
    want = _brute_force_grace([(r[0], (r[1], r[3]), _us(r[4])) for r in rows], 10_000_000, 1_000_000)
    got = defaultdict(list)
    for r in sessions.collect():
        got[r.symbol, r.customer_id].append((_us(r.session_start), _us(r.session_end), r.trade_count))
    assert {k: sorted(v) for k, v in got.items()} == want
    kept = sum(s[2] for v in want.values() for s in v)
    assert sum(r.dropped_count for r in dropped.collect()) == len(rows) - kept > 0
    assert sum(replayed) < len(rows) / 10


class _Silence(KeyedLogic):
    """Reports a key that sends nothing for 10 ticks, while it is silent."""

    def start(self, key):
        return {"due": None}

    def process(self, state, key, row):
        state["due"] = row["at"] + 10
        self.set_timer(state["due"])
        return [{"key": key[0], "what": "row", "at": row["at"]}]

    def on_timer(self, state, key, at):
        return [{"key": key[0], "what": "silent", "at": at}] if at == state["due"] else []

    def finish(self, state, key):
        return [{"key": key[0], "what": "end", "at": None}]


def test_timers_fire_between_rows_and_at_the_end(spark):
    rows = [("a", 1), ("a", 5), ("a", 15), ("a", 40), ("b", 2)]
    out = keyed_stateful_map(spark.createDataFrame(rows, "key string, at long"), ["key"], ["at"], _Silence(),
                             T.StructType.fromDDL("key string, what string, at long"), 1, clock="at").collect()
    assert [tuple(r) for r in out] == [
        ("a", "row", 1), ("a", "row", 5), ("a", "silent", 15), ("a", "row", 15), ("a", "silent", 25), ("a", "row", 40),
        ("a", "silent", 50), ("a", "end", None), ("b", "row", 2), ("b", "silent", 12), ("b", "end", None)]
