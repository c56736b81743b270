"""Landing tables with their declared schemas.

Every reader applies an explicit schema, so a file with drifting types fails
loudly instead of changing a job's output, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("shares", T.IntegerType()),
    T.StructField("share_price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("is_purchase", T.BooleanType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrived", T.TimestampType()),
])

PURCHASES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("store_id", T.StringType()),
])

PAGE_CLICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("page_link", T.StringType()),
])

INDUSTRY_NEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("industry", T.StringType()),
    T.StructField("news", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

BEER_SHIPMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("cases", T.IntegerType()),
    T.StructField("product_type", T.StringType()),
])

CURRENCY_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

DB_TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("smbl", T.StringType()),
    T.StructField("sctr", T.StringType()),
    T.StructField("indsty", T.StringType()),
    T.StructField("shrs", T.IntegerType()),
    T.StructField("shrprc", T.DoubleType()),
    T.StructField("cstmrid", T.StringType()),
    T.StructField("txnts", T.TimestampNTZType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("rec_offset", T.LongType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("rec_value", T.StringType()),
    T.StructField("rec_ts", T.TimestampType()),
])

SCHEMAS = {
    "trades": TRADES,
    "purchases": PURCHASES,
    "page_clicks": PAGE_CLICKS,
    "industry_news": INDUSTRY_NEWS,
    "beer_shipments": BEER_SHIPMENTS,
    "currency_rates": CURRENCY_RATES,
    "db_transactions": DB_TRANSACTIONS,
    "topic_records": TOPIC_RECORDS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` under folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _located(spark: SparkSession, path: str):
    """``path`` and the file system that holds it (local, HDFS, object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hpath = _located(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file ``path``, or of all files in that folder."""
    fs, hpath = _located(spark, path)
    return fs.getContentSummary(hpath).getLength()


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing table as a stream of appended Parquet files.

    A folder is watched for new files; a single file is read through its parent
    folder with a filter on its name, since a file source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent or ".")


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: a replayed ingest appends exact copies of whole rows.

    Because copies are exact, dropping repeated rows over the columns a job
    needs (the record key among them) is the same as keeping one row per key,
    and it runs as a hash aggregate with map-side combining; ``dropDuplicates``
    on the key alone would carry the other columns through a sort-based
    ``first()``. Filters on the kept columns move below the de-duplication.
    The shuffle hashes whole rows, which spreads a hot symbol or customer.
    """
    return (df.select(*columns) if columns else df).distinct()
