"""Beer distribution: record-time repair, dollar conversion and domestic/international routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import round2
from tidemark.operators.prefix import running_aggregate
from tidemark.operators.sizing import broadcast_if_small

# Currencies whose sales are routed to the international output.
INTERNATIONAL_CURRENCIES = ("EUROS", "POUNDS")
# Currency every converted sale is labelled with.
TARGET_CURRENCY = "DOLLARS"


def repair_record_time(shipments: DataFrame, rows_per_block: int | None = None, bounds=None) -> DataFrame:
    """Replace record times before 1970 with the last valid time of the same source partition.

    Partitions are few, so the "last valid time so far" runs as a blocked prefix
    scan over seq ranges rather than one task per partition.
    """
    valid = F.when(F.unix_micros("record_ts") >= 0, F.col("record_ts"))
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    out = running_aggregate(shipments, ["partition_id"], "seq", valid, "last", "event_ts", bounds=bounds, **kwargs)
    return out.withColumn("repaired", (F.unix_micros("record_ts") < 0) & F.col("event_ts").isNotNull())


def convert_and_route(shipments: DataFrame, rates: DataFrame,
                      international: Sequence[str] = INTERNATIONAL_CURRENCIES) -> DataFrame:
    """Convert sales to dollars and route them by their original currency.

    International sales are divided by their currency's rate; the rate table is
    broadcast only after its size is checked. Every amount is rounded with
    ``round2`` and relabelled in dollars.
    """
    route = F.when(F.col("currency").isin(list(international)), F.lit("international")).otherwise(F.lit("domestic"))
    joined = (shipments.withColumn("route", route)
              .join(broadcast_if_small(rates.select("currency", "rate"), 10_000), on="currency", how="left"))
    usd = F.when(F.col("route") == "international", round2(F.col("total_sales") / F.col("rate"))) \
        .otherwise(round2("total_sales"))
    return joined.select("seq", "partition_id", "event_ts", "route",
                         F.col("currency").alias("original_currency"),
                         F.lit(TARGET_CURRENCY).alias("currency"), usd.alias("total_sales_usd"),
                         "cases", "product_type")
