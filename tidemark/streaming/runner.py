"""Micro-batch jobs with versioned state tables and per-batch outputs.

Each job reads its source with Structured Streaming and hands every
micro-batch to ``foreachBatch``. Everything a batch must remember (the
highest seq seen, per-key totals, open sessions, buffered rows) is a small
Parquet table written under ``state/<name>/v=<batch id>``; a batch reads the
newest version below its own id. Outputs go to ``out/<name>/batch=<id>`` and
are overwritten when a batch runs again. Spark re-runs an unfinished batch
with the same id and the same rows after a restart, so a rerun rewrites the
same files: nothing is emitted twice and nothing is lost.

Sources are read in seq order, so a record delivered again always carries a
seq at or below the highest one already processed; dropping those rows
removes replayed copies with one number of state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROGRESS = T.StructType([T.StructField("max_seq", T.LongType()), T.StructField("max_time", T.TimestampType())])


#: Batches whose tables stay readable, as many as Spark keeps of its own state; a reader may be that far behind.
KEPT_VERSIONS = 100


class BatchContext:
    """State and output access for one micro-batch of a job."""

    def __init__(self, spark: SparkSession, work_dir: str, batch_id: int):
        self.spark, self.work_dir, self.batch_id = spark, work_dir.rstrip("/"), batch_id
        self.written: list[str] = []

    def committed_before(self) -> int | None:
        """The newest batch id below this one whose state is committed; None before the first."""
        try:
            marks = self.spark.read.parquet(f"{self.work_dir}/state/_commits")
        except AnalysisException:
            return None
        return marks.where(F.col("v") < self.batch_id).agg(F.max("v")).first()[0]

    def state(self, name: str, schema: T.StructType) -> DataFrame:
        """The state table ``name`` as the previous committed batch left it (empty at first)."""
        version = getattr(self, "_version", "unset")
        if version == "unset":
            version = self._version = self.committed_before()
        if version is None:
            return self.spark.createDataFrame([], schema)
        try:
            return self.spark.read.schema(schema).parquet(f"{self.work_dir}/state/{name}/v={version}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def put_state(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.work_dir}/state/{name}/v={self.batch_id}")
        self.written.append(f"{self.work_dir}/state/{name}/v={self.batch_id}")

    def written_state(self, name: str, schema: T.StructType) -> DataFrame:
        """The state table ``name`` as this batch has written it."""
        return self.spark.read.schema(schema).parquet(f"{self.work_dir}/state/{name}/v={self.batch_id}")

    def commit(self) -> None:
        """Mark this batch's state complete; later batches read it from now on."""
        self.spark.createDataFrame([(self.batch_id,)], "b long").coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.work_dir}/state/_commits/v={self.batch_id}")
        self.written.append(f"{self.work_dir}/state/_commits/v={self.batch_id}")

    def emit(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.work_dir}/out/{name}/batch={self.batch_id}")

    def progress(self) -> tuple[int | None, object]:
        row = self.state("progress", PROGRESS).first()
        return (row["max_seq"], row["max_time"]) if row else (None, None)

    def fresh(self, batch: DataFrame, seq_col: str = "seq") -> DataFrame:
        """The batch's records not seen before: one row per seq, above the highest seq processed."""
        last, _ = self.progress()
        rows = batch.dropDuplicates([seq_col])
        return rows if last is None else rows.where(F.col(seq_col) > F.lit(last))

    def put_progress(self, fresh: DataFrame, time_col: str | None = None, seq_col: str = "seq") -> None:
        last_seq, last_time = self.progress()
        aggs = [F.max(seq_col).alias("s")]
        if time_col:
            aggs.append(F.max(time_col).alias("t"))
        row = fresh.agg(*aggs).first()
        seqs = [x for x in (last_seq, row["s"]) if x is not None]
        new_seq = max(seqs) if seqs else None
        new_time = last_time
        if time_col and row["t"] is not None:
            new_time = row["t"] if last_time is None else max(last_time, row["t"])
        self.put_state("progress", self.spark.createDataFrame([(new_seq, new_time)], PROGRESS))


def read_output(spark: SparkSession, work_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Everything a job has emitted to output ``name``, across batches."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())]))
    try:
        return reader.parquet(f"{work_dir.rstrip('/')}/out/{name}").drop("batch")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def read_state(spark: SparkSession, work_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The latest committed version of a job's state table (for readers outside the job)."""
    ctx = BatchContext(spark, work_dir, 1 << 62)
    return ctx.state(name, schema)


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this run wrote, through the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


#: Event time of the marker that ends a job's input; later than any record.
END_OF_INPUT = "9999-01-01 00:00:00"


def until_end(stream: DataFrame, work_dir: str, time_col: str, lateness_s: float) -> DataFrame:
    """``stream`` with a watermark ``lateness_s`` behind its highest ``time_col``, null times left out.

    The job's own end marker, once written by :func:`run_stream`, moves the watermark past every
    record, so that Spark closes whatever windows and timers are still open.
    """
    folder = f"{work_dir.rstrip('/')}/end"
    schema = T.StructType([T.StructField(time_col, T.TimestampType())])
    stream.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    marks = stream.sparkSession.readStream.schema(schema).parquet(folder)
    return (stream.unionByName(marks, allowMissingColumns=True).withWatermark(time_col, f"{lateness_s} seconds")
            .where(F.col(time_col) < F.lit(END_OF_INPUT).cast("timestamp")))


def run_stream(source: DataFrame, work_dir: str, handle: Callable[[BatchContext, DataFrame], None],
               available_now: bool = True, processing_time: str | None = None, name: str = "job",
               end_of_input: bool = False):
    """Run ``handle`` on every micro-batch of ``source``, checkpointed under ``work_dir``.

    With ``available_now`` the call returns once everything present has been
    processed; otherwise the started query is returned. ``end_of_input`` then says that
    no record will follow: a source made by :func:`until_end` closes all it holds open.
    """
    spark = source.sparkSession

    made_here: list[tuple[int, list[str]]] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ctx = BatchContext(spark, work_dir, batch_id)
        try:
            handle(ctx, batch)
        finally:
            batch.unpersist()
        made_here.append((batch_id, ctx.written))
        while len(made_here) > KEPT_VERSIONS:
            _, paths = made_here.pop(0)
            for path in paths:
                _delete(spark, path)

    writer = (source.writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint/{name}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
        writer.start().awaitTermination()
        if end_of_input:
            spark.sql(f"select timestamp'{END_OF_INPUT}' + interval 1 year as t") \
                .toDF(*spark.read.parquet(f"{work_dir.rstrip('/')}/end").columns).write.mode("append").parquet(f"{work_dir.rstrip('/')}/end")
            writer.start().awaitTermination()
        return None
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
