"""Files and tables that a job keeps in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import job_dir


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    A lost executor then costs a re-read of the written part, not a recomputation.
    """
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def bloom_filters(spark: SparkSession) -> Iterator[None]:
    """While this is open, joins with a few selected rows keep the other rows out of the shuffle.

    Spark does so by its own Bloom filter, by default only for scans of many gigabytes.
    """
    name = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "1b")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named by URI or by plain path."""
    return fs.FileSystem.from_uri(uri)


def write_bytes(uri: str, data: bytes) -> None:
    """Write one file, creating its folder."""
    system, path = resolve(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path) as out:
        out.write(data)
