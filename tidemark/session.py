"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their maintained tables under this folder. On a
    cluster it must name shared storage; only a local-mode session with no
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one job run."""
    import uuid

    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, out_dir: str | None, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's output to ``out_dir`` (a fresh folder for ``name`` when None) and return it as written."""
    path = out_dir or job_dir(df.sparkSession, name)
    df.write.mode("overwrite").partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
