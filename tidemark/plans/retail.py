"""Retail jobs: the masked purchase archive and the outputs fed from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalar import local_to_epoch_seconds, next_workday as next_workday_of
from tidemark.operators import retail as ops
from tidemark.session import job_dir, publish
from tidemark.sources.tables import distinct_records, read_table

# Zone whose clocks a zone-less purchase time is read in, unless one is given.
DEFAULT_PURCHASE_ZONE = "America/Los_Angeles"


def purchases(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The purchase table, one row per record, keeping ``columns`` (all when None)."""
    return distinct_records(read_table(spark, root, "purchases"), columns)


def purchase_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Zip code, item, time and amount of each purchase, for basket-pattern analysis."""
    return ops.purchase_patterns(purchases(spark, root, ["seq", "zip_code", "item", "ts", "quantity", "price"]))


def purchase_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Points earned by each purchase on its own."""
    return ops.purchase_rewards(purchases(
        spark, root, ["seq", "customer_id", "first_name", "last_name", "quantity", "price"]))


def large_purchases(spark: SparkSession, root: str, minimum: float = ops.LARGE_PURCHASE_MINIMUM) -> DataFrame:
    """Purchases above ``minimum``, masked."""
    return ops.large_purchases(purchases(spark, root, [
        "seq", "customer_id", "item", "department", "quantity", "price", "ts", "card_number"]), minimum)


def security_alerts(spark: SparkSession, root: str, employee: str = ops.WATCHED_EMPLOYEE) -> DataFrame:
    """Purchases handled by the watched employee."""
    return ops.security_alerts(purchases(
        spark, root, ["seq", "employee_id", "ts", "item", "store_id", "customer_id"]), employee)


def department_routing(spark: SparkSession, root: str,
                       branches: Sequence[str] = ops.DEFAULT_BRANCHES) -> DataFrame:
    """Purchases routed to their department branch."""
    return ops.department_routing(purchases(
        spark, root, ["seq", "department", "customer_id", "item", "quantity", "price"]), branches)


def running_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's points and the customer's running total, with days since the last purchase."""
    from tidemark.plans.trading import seq_bounds
    columns = ["seq", "customer_id", "first_name", "last_name", "quantity", "price", "ts"]
    return ops.running_rewards(purchases(spark, root, columns), bounds=seq_bounds(spark, root, "purchases"))


def correlated_purchases(spark: SparkSession, root: str, window_minutes: float = 20.0) -> DataFrame:
    """Beer and book purchases of one customer within the window, paired for cross-selling."""
    columns = ["seq", "customer_id", "first_name", "last_name", "item", "department", "quantity", "price", "ts"]
    return ops.correlated_purchases(purchases(spark, root, columns), window_minutes)


def department_affinity(spark: SparkSession, root: str, window_minutes: float = 20.0) -> DataFrame:
    """How often one customer buys in two departments within the window, to choose pairs for cross-selling."""
    return ops.department_affinity(purchases(spark, root, ["seq", "customer_id", "department", "ts"]), window_minutes)


def purchase_epoch_seconds(spark: SparkSession, root: str, zone: str = DEFAULT_PURCHASE_ZONE) -> DataFrame:
    """Epoch seconds of each zone-less purchase time read in ``zone``."""
    return purchases(spark, root, ["seq", "ts"]).select(
        "seq", F.col("ts").alias("purchase_ts"), local_to_epoch_seconds("ts", zone).alias("epoch_seconds"))


def next_workday(spark: SparkSession, root: str) -> DataFrame:
    """The next working day after each purchase's date."""
    d = F.to_date(F.col("ts"))
    return purchases(spark, root, ["seq", "ts"]).select(
        "seq", d.alias("purchase_date"), next_workday_of(d).alias("next_workday"))


def colocate_by_customer(df: DataFrame, files: int) -> DataFrame:
    """Hash rows on customer into ``files`` partitions, each sorted by customer and seq,
    so one written file holds all of a customer's rows in arrival order. Rows without a
    customer have nothing to stay together with and are spread by seq."""
    place = F.when(F.col("customer_id").isNull(), F.xxhash64("seq")).otherwise(F.xxhash64("customer_id"))
    return df.repartition(files, place).sortWithinPartitions("customer_id", "seq")


def run_customer_colocation(spark: SparkSession, root: str, out_dir: str, files: int = 4) -> DataFrame:
    """Write purchases with every customer in exactly one file, in seq order; return them."""
    colocate_by_customer(purchases(spark, root), files).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*ops.PURCHASE_COLUMNS)


def customer_colocation(spark: SparkSession, root: str, files: int = 4) -> DataFrame:
    """Run the co-location job into a fresh folder under the shared folder and return the
    rows as written: every customer in one file, in seq order within it."""
    return run_customer_colocation(spark, root, job_dir(spark, "customer-colocation"), files)


def retail_purchase_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Run the retail job into a fresh folder under the shared folder and return the masked
    archive every output was fed from."""
    return run_retail_fanout(spark, root, job_dir(spark, "retail-fanout"))["archive"]


def run_retail_fanout(spark: SparkSession, root: str, out_dir: str,
                      branches: Sequence[str] = ops.DEFAULT_BRANCHES,
                      employee: str = ops.WATCHED_EMPLOYEE,
                      minimum: float = ops.LARGE_PURCHASE_MINIMUM) -> dict[str, DataFrame]:
    """The retail job: mask the purchases and write all outputs in one pass over them.

    Outputs: archive, patterns, rewards, large_purchases, security_alerts and departments,
    each in its own folder, departments with one folder per branch.
    """
    tagged = ops.tagged_outputs(ops.masked(purchases(spark, root)), branches, employee, minimum)
    tagged.write.mode("overwrite").partitionBy("output", "route").parquet(out_dir)
    written = spark.read.schema(tagged.schema).parquet(out_dir)
    return {name: written.where(F.col("output") == name).select(*[F.col(c).alias(n) for c, n in columns.items()])
            for name, columns in ops.OUTPUTS.items()}


def run_running_rewards(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the running rewards; return them."""
    return publish(running_rewards(spark, root), out_dir, "running-rewards")


def run_large_purchases(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the large purchases; return them."""
    return publish(large_purchases(spark, root), out_dir, "large-purchases")


def run_department_routing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the routed purchases, one folder per branch; return them."""
    routed = department_routing(spark, root)
    return publish(routed, out_dir, "departments", ["route"]).select(*routed.columns)


def raise_security_alerts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Add the alerts that the alert table lacks to it; return those added."""
    source = purchases(spark, root, ["seq", "employee_id", "ts", "item", "store_id", "customer_id"])
    return run_security_alerts(spark, source, table_dir or job_dir(spark, "security-alerts"))


def run_security_alerts(spark: SparkSession, source: DataFrame, table_dir: str,
                        employee: str = ops.WATCHED_EMPLOYEE) -> DataFrame:
    """Append alerts for the watched employee's purchases to the alert table, each
    purchase once: alerts already in the table are not raised again on a rerun.
    Returns the alerts added by this run."""
    return append_once(ops.security_alerts(source, employee), table_dir)


def append_once(alerts: DataFrame, table_dir: str) -> DataFrame:
    """Append the alerts whose ``seq`` the alert table doesn't hold yet; return those."""
    import uuid
    from tidemark.sources.jdbc import read_table_if_exists
    spark, run = alerts.sparkSession, uuid.uuid4().hex
    current = read_table_if_exists(spark, table_dir)
    if current is not None:
        alerts = alerts.join(current.select("seq"), on="seq", how="left_anti")
    alerts.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(table_dir)
    return spark.read.parquet(table_dir).where(F.col("run") == run).drop("run")


def retail_output_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the retail job, then reconcile each written output with the written archive, day by day."""
    written = run_retail_fanout(spark, root, job_dir(spark, "retail-audit"))
    outputs = {name: written[name] for name in ("patterns", "rewards", "large_purchases", "security_alerts")}
    outputs |= {branch: written["departments"].where(F.col("route") == branch) for branch in ops.DEFAULT_BRANCHES}
    return ops.audit_outputs(written["archive"], outputs)
