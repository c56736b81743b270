"""Beer distribution jobs: record-time repair and dollar routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sales as ops
from tidemark.session import job_dir
from tidemark.sources.tables import distinct_records, read_table


def shipments(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The beer shipment table, one row per record, keeping ``columns`` (all when None)."""
    return distinct_records(read_table(spark, root, "beer_shipments"), columns)


def repair_record_time(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment's record time, repaired from its partition's last valid time when invalid."""
    from tidemark.plans.trading import seq_bounds
    rows = shipments(spark, root, ["seq", "partition_id", "record_ts"])
    return ops.repair_record_time(rows, bounds=seq_bounds(spark, root, "beer_shipments")).select(
        "seq", "partition_id", "record_ts", "event_ts", "repaired")


def beer_sales_routing(spark: SparkSession, root: str) -> DataFrame:
    """Shipments with a usable time, converted to dollars and routed domestic or international."""
    from tidemark.plans.trading import seq_bounds
    repaired = ops.repair_record_time(shipments(spark, root), bounds=seq_bounds(spark, root, "beer_shipments")) \
        .where(F.col("event_ts").isNotNull())
    return ops.convert_and_route(repaired, read_table(spark, root, "currency_rates"))


def run_beer_sales_routing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write domestic and international sales to separate outputs and quarantine
    shipments left without a usable time; return the routed rows."""
    out_dir = out_dir or job_dir(spark, "beer-sales")
    repaired = ops.repair_record_time(shipments(spark, root))
    repaired.write.mode("overwrite").parquet(f"{out_dir}/_repaired")
    staged = spark.read.parquet(f"{out_dir}/_repaired")
    staged.where(F.col("event_ts").isNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    routed = ops.convert_and_route(staged.where(F.col("event_ts").isNotNull()),
                                   read_table(spark, root, "currency_rates"))
    routed.write.mode("overwrite").partitionBy("route").parquet(f"{out_dir}/sales")
    return spark.read.parquet(f"{out_dir}/sales").select(
        "seq", "partition_id", "event_ts", "route", "original_currency", "currency", "total_sales_usd",
        "cases", "product_type")
