"""Relational transactions: incremental import by id and append with database-assigned ids.

The import reads only rows whose id lies above the last imported one. The
upper id is fixed before reading, so rows committed during the run wait for
the next one, and the new mark is stored only after the output is written: a
failed run leaves the old mark and is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalar import ntz_micros

# Text format of an imported transaction time, before its zone offset.
IMPORT_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def read_jdbc_range(spark: SparkSession, url: str, table: str, id_col: str, lower_exclusive: int | None,
                    upper_inclusive: int, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``lower < id <= upper`` from a database table, split into id ranges read in parallel.

    Without a lower mark every row up to ``upper`` is read. The bounds given to the reader only set the ranges' width.
    """
    lower = (lower_exclusive if lower_exclusive is not None else -1) + 1
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if upper_inclusive >= lower:
        reader = (reader.option("partitionColumn", id_col).option("lowerBound", str(lower))
                  .option("upperBound", str(upper_inclusive + 1)).option("numPartitions", str(partitions)))
    df = reader.load()
    wanted = df.where(F.col(id_col) <= upper_inclusive)
    return wanted if lower_exclusive is None else wanted.where(F.col(id_col) > lower_exclusive)


def zone_offset_text(local_ts: str | Column, zone: str) -> Column:
    """The zone's true UTC offset at a local time, as ``+hhmm`` or ``-hhmm``."""
    ts = F.col(local_ts) if isinstance(local_ts, str) else local_ts
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    minutes = F.floor((ntz_micros(ts) - ntz_micros(utc_wall)) / F.lit(60_000_000)).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(minutes)
    return F.concat(sign, F.lpad(F.floor(mag / 60).cast("string"), 2, "0"),
                    F.lpad(F.pmod(mag, F.lit(60)).cast("string"), 2, "0"))


def import_text_time(local_ts: str | Column, zone: str) -> Column:
    """A zone-less database time written as ``yyyy-MM-ddTHH:mm:ss.SSS`` plus its zone's offset."""
    ts = F.col(local_ts) if isinstance(local_ts, str) else local_ts
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, IMPORT_TEXT_FORMAT), zone_offset_text(ts, zone)))


def as_trade_records(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Reshape database rows into keyed trade records, keyed by symbol.

    The table has no buy/sell column, so ``is_purchase`` is false.
    """
    return rows.select(
        "txn_id", F.col("smbl").alias("rec_key"), F.col("smbl").alias("symbol"), F.col("sctr").alias("sector"),
        F.col("indsty").alias("industry"), F.col("shrs").alias("shares"), F.col("shrprc").alias("share_price"),
        F.col("cstmrid").alias("customer_id"), F.lit(False).alias("is_purchase"),
        import_text_time("txnts", zone).alias("transaction_ts"))


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_mark(spark: SparkSession, mark_dir: str) -> int | None:
    """The last imported id stored under ``mark_dir``; None before the first import."""
    marks = read_table_if_exists(spark, mark_dir)
    return None if marks is None else marks.agg(F.max("last_id")).first()[0]


def store_mark(spark: SparkSession, mark_dir: str, last_id: int) -> None:
    """Store a new mark as its own committed file set; the highest stored mark wins,
    so a run that dies before this point leaves the previous mark in force."""
    spark.createDataFrame([(int(last_id),)], "last_id long").coalesce(1) \
        .write.mode("overwrite").parquet(f"{mark_dir}/id={int(last_id)}")


def incremental_import(source: DataFrame, mark: int | None, zone: str = "UTC",
                       id_col: str = "txn_id") -> tuple[DataFrame, int | None]:
    """Rows above ``mark`` up to the highest id present now, as trade records, and that highest id.

    The upper id is one aggregate over the id column (pushed to the source),
    fetched before the rows are read.
    """
    above = source if mark is None else source.where(F.col(id_col) > F.lit(mark))
    upper = above.agg(F.max(id_col)).first()[0]
    if upper is None:
        return as_trade_records(above.where(F.lit(False)), zone), mark
    window = above.where(F.col(id_col) <= F.lit(upper))
    return as_trade_records(window, zone), upper


def run_incremental_import(spark: SparkSession, source: DataFrame, out_dir: str, state_dir: str,
                           zone: str = "UTC", follow_up: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """One import run: read above the stored mark, append the records to ``out_dir``
    under this run's range, then store the new mark. Returns this run's records.

    ``follow_up`` gets the written records and the new mark before that is stored, so a run
    that fails in it is repeated as a whole; what it writes must replace an earlier try's.
    """
    mark = read_mark(spark, state_dir)
    rows, upper = incremental_import(source, mark, zone)
    if upper is None or upper == mark:
        return rows
    run_dir = f"{out_dir}/range={mark if mark is not None else -1}-{upper}"
    rows.write.mode("overwrite").parquet(run_dir)
    written = spark.read.parquet(run_dir)
    if follow_up:
        follow_up(written, upper)
    store_mark(spark, state_dir, upper)
    return written


def append_trades(spark: SparkSession, trades: DataFrame, table_dir: str) -> DataFrame:
    """Append trades to the transactions table kept as Parquet under ``table_dir``.

    The table is created on first use. Each new row gets an id above every id
    already present; ids are unique across tasks and attempts because each
    task numbers its own rows in its own id range. A trade whose seq is
    already in the table is not written again, so rerunning the same input
    adds nothing. Returns the rows written by this call.
    """
    new = trades.select(
        "seq", F.col("symbol").alias("smbl"), F.col("sector").alias("sctr"), F.col("industry").alias("indsty"),
        F.col("shares").alias("shrs"), F.col("share_price").alias("shrprc"), F.col("customer_id").alias("cstmrid"),
        _utc_wall("ts").alias("txnts"))
    current = read_table_if_exists(spark, table_dir)
    base = 0
    if current is not None:
        base = current.agg(F.max("txn_id")).first()[0] or 0
        new = new.join(current.select("seq"), on="seq", how="left_anti")
    batch = new.withColumn("txn_id", F.lit(base + 1) + F.monotonically_increasing_id())
    marker = f"batch-{base + 1}"
    batch.withColumn("_batch", F.lit(marker)).write.mode("append").partitionBy("_batch").parquet(table_dir)
    written = spark.read.parquet(table_dir).where(F.col("_batch") == marker).drop("_batch")
    return written.select("txn_id", "seq", "smbl", "sctr", "indsty", "shrs", "shrprc", "cstmrid", "txnts")


def append_trades_jdbc(trades: DataFrame, url: str, table: str, batch_size: int = 1000,
                       properties: dict | None = None) -> None:
    """Insert trades into a database table in batches; the database assigns ``TXN_ID``.

    Spark creates the table when it is missing; an identity column for the id
    belongs in the table's own definition.
    """
    out = trades.select(
        F.col("symbol").alias("SMBL"), F.col("sector").alias("SCTR"), F.col("industry").alias("INDSTY"),
        F.col("shares").alias("SHRS"), F.col("share_price").alias("SHRPRC"), F.col("customer_id").alias("CSTMRID"),
        _utc_wall("ts").alias("TXNTS"))
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def _utc_wall(ts: str) -> Column:
    from tidemark.functions.scalar import utc_wall_clock
    return utc_wall_clock(ts)
