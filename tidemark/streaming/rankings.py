"""Live regrouping of a changing table: industry rankings from the share-volume topic, corrected as symbols change.

The topic holds the current volume and industry of each symbol. A new record takes the old one back: Spark keeps every
symbol's current row as keyed state, and each change leaves it as the old row with a minus sign and the new one with a
plus. Adding those up keeps all results right when a symbol's volume changes, when it moves to another industry and
when it is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from tidemark.operators import trades as tops
from tidemark.sources import topics
from tidemark.streaming.runner import BatchContext, read_state, run_stream

CHANGES = T.StructType([T.StructField("industry", T.StringType()), T.StructField("symbol", T.StringType()),
                        T.StructField("volume", T.LongType()), T.StructField("rows", T.LongType())])
CURRENT = T.StructType([T.StructField("last_seq", T.LongType()), T.StructField("industry", T.StringType()),
                        T.StructField("volume", T.LongType())])
REPORTS = T.StructType([T.StructField("industry", T.StringType()), T.StructField("report", T.StringType())])


def _replace_row(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take one symbol's current row back and put the new one in, record by record."""
    last_seq, industry, volume = state.get if state.exists else (-1, None, 0)
    changes = []
    records = pd.concat(list(frames)).sort_values("seq")
    for seq, new_industry, new_volume in zip(*(records[c].tolist() for c in ("seq", "industry", "volume"))):
        if seq <= last_seq:
            continue  # delivered again
        if industry is not None:
            changes.append((industry, key[0], -volume, -1))
        if new_industry is not None:
            changes.append((new_industry, key[0], new_volume, 1))
        last_seq, industry, volume = seq, new_industry, new_volume
    state.update((last_seq, industry, volume))
    if changes:
        yield pd.DataFrame(changes, columns=CHANGES.fieldNames())


def volume_changes(records: DataFrame) -> DataFrame:
    """Stream of signed rows (``industry``, ``symbol``, ``volume``, ``rows``) from the share-volume topic.

    Records without a key and values that are no JSON object are ignored. A null value deletes the symbol, and a value
    without an industry takes it out of all of them.
    """
    usable = topics.topic(records, "share-volume").where(
        F.col("rec_key").isNotNull() & (F.col("rec_value").isNull() | topics.is_json_object("rec_value")))
    value = F.from_json("rec_value", topics.SHARE_VOLUME_PAYLOAD)
    return usable.select("seq", "rec_key", value["industry"].alias("industry"), F.coalesce(
        value["volume"], F.lit(0)).alias("volume")).groupBy("rec_key").applyInPandasWithState(
            _replace_row, CHANGES, CURRENT, "append", "NoTimeout")


def ranking_reports_job(records: DataFrame, work_dir: str, n: int = 3, **run) -> None:
    """Keep the volumes per industry and symbol, and publish an industry's top-``n`` line whenever it changes.

    An industry left by its last symbol gets an empty line.
    """
    def handle(ctx: BatchContext, batch: DataFrame) -> None:
        volumes = (ctx.state("volumes", CHANGES).unionByName(batch).groupBy("industry", "symbol")
                   .agg(F.sum("volume").alias("volume"), F.sum("rows").alias("rows")).where("rows > 0"))
        ctx.put_state("volumes", volumes)
        touched = batch.select("industry").distinct()
        now = ctx.written_state("volumes", CHANGES).join(touched, "industry", "left_semi")
        lines = tops.top_symbols_report(tops.top_n_by_group(now, "industry", "volume", "symbol", n))
        lines = touched.join(lines, "industry", "left").select("industry", F.coalesce("report", F.lit("")).alias("report"))
        before = ctx.state("reports", REPORTS)
        ctx.emit("reports", lines.exceptAll(before))
        ctx.put_state("reports", before.join(touched, "industry", "left_anti").unionByName(lines))
        ctx.commit()
    return run_stream(volume_changes(records), work_dir, handle, name="ranking_reports", **run)


def ranking_reports_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The line last published for each industry."""
    return read_state(spark, work_dir, "reports", REPORTS)


def regrouped_volumes_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current volume and number of symbols of each industry."""
    return (read_state(spark, work_dir, "volumes", CHANGES).groupBy("industry")
            .agg(F.sum("volume").alias("total_volume"), F.sum("rows").alias("symbol_count")))
