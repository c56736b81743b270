"""User logic over each key's rows in arrival order, with per-key state."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import keyed
from tidemark.operators.keyed import KeyedLogic
from tidemark.plans.trading import trades
from tidemark.sources.tables import distinct_records, read_table

EVENTS = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("running", T.DoubleType()),
])


class RewardPoints(KeyedLogic):
    """Per customer: each purchase's points and the running total; a closing total at the end."""

    def start(self, key):
        return {"total": 0}

    def process(self, state, key, row):
        amount = float(row["quantity"]) * float(row["price"])
        points = math.trunc(amount)
        state["total"] += points
        return [{"source": "purchases", "key": key[0], "seq": row["seq"], "kind": "reward",
                 "value": float(points), "running": float(state["total"])}]

    def finish(self, state, key):
        return [{"source": "purchases", "key": key[0], "seq": None, "kind": "customer_total",
                 "value": float(state["total"]), "running": float(state["total"])}]


DAY_US = 24 * 3600 * 1_000_000


class NewHighs(KeyedLogic):
    """Per symbol: a row whenever a trade's price beats every earlier price, another when that price has
    stood for a day, and the high at the end."""

    def start(self, key):
        return {"high": None, "stands": None}

    def process(self, state, key, row):
        price = row["share_price"]
        if state["high"] is None or price > state["high"]:
            previous = state["high"]
            state["high"], state["stands"] = price, row["arrived_us"] + DAY_US
            self.set_timer(state["stands"])
            return [{"source": "trades", "key": key[0], "seq": row["seq"], "kind": "new_high",
                     "value": float(price), "running": None if previous is None else float(previous)}]
        return ()

    def on_timer(self, state, key, at):
        if at != state["stands"]:
            return ()  # beaten within the day
        return [{"source": "trades", "key": key[0], "seq": None, "kind": "standing_high",
                 "value": float(state["high"]), "running": None}]

    def finish(self, state, key):
        return [{"source": "trades", "key": key[0], "seq": None, "kind": "symbol_high",
                 "value": float(state["high"]), "running": float(state["high"])}]


def keyed_stateful_map(spark: SparkSession, root: str) -> DataFrame:
    """Reward points per customer over purchases, and new and standing price highs per symbol over
    trades, both computed by per-key logic in arrival order."""
    bought = distinct_records(read_table(spark, root, "purchases"), ["seq", "customer_id", "quantity", "price"])
    sold = trades(spark, root, ["seq", "symbol", "share_price", "arrived"]).select(
        "seq", "symbol", "share_price", F.unix_micros("arrived").alias("arrived_us"))
    rewards = keyed.keyed_stateful_map(bought.where("customer_id is not null"), ["customer_id"], ["seq"], RewardPoints(), EVENTS)
    highs = keyed.keyed_stateful_map(sold.where("symbol is not null"), ["symbol"], ["seq"], NewHighs(), EVENTS,
                                     clock="arrived_us")
    return rewards.unionByName(highs)
