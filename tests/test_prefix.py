"""Ranges of ordered scans hold about as many rows as asked for, however the rows are spread."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.prefix import add_order_blocks, running_aggregate


@pytest.mark.parametrize("rows_per_block", [10_000, 400])
def test_a_burst_gets_many_short_ranges(spark, rows_per_block):
    hour, month = 3600 * 10**6, 30 * 24 * 3600 * 10**6
    rows = spark.range(1_000_000, numPartitions=4).select("id", F.when(
        F.col("id") % 10 > 0, month // 2 + F.col("id") * (hour // 10**6)).otherwise(F.col("id") * (month // 10**6)).alias("at"))
    blocks = add_order_blocks(rows, "at", rows_per_block).groupBy("_block").agg(
        F.count("*").alias("n"), F.min("at").alias("low"), F.max("at").alias("high")).orderBy("_block").collect()
    assert max(b.n for b in blocks) <= 2 * rows_per_block
    assert all(a.high < b.low for a, b in zip(blocks, blocks[1:]))


def test_one_value_and_nulls(spark):
    rows = spark.createDataFrame([(5,), (5,), (None,)], "at long")
    assert {tuple(r) for r in add_order_blocks(rows, "at").groupBy("at").agg(F.countDistinct("_block")).collect()} == {
        (5, 1), (None, 1)}
    assert add_order_blocks(rows.where("at < 0"), "at").collect() == []


def test_a_scan_without_keys_gives_each_block_a_task(spark):
    rows = spark.range(4000).withColumn("at", F.col("id") * 3)
    scanned = running_aggregate(rows, [], "id", "at", "max", "highest", False, rows_per_block=100)
    assert scanned.where("highest is distinct from if(id = 0, null, at - 3)").isEmpty()
    sizes = scanned.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) <= 200
