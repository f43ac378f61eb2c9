"""Running a Structured Streaming query over all available input, and reading its state.

A query keeps one row of state per key in RocksDB, under its checkpoint folder. That
state is the current result: ``read_state`` reads it as an ordinary table, so no
second copy of the result has to be logged, compacted or cleaned up. Source offsets
lie in the same folder, and each batch commits both together. A stopped query resumes
where it left off, without losing rows or counting them twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.session import scratch_path

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir``, with the table's own fixed schema.

    A table is either one file ``<name>.parquet`` (then the folder is watched for
    files of that name) or a folder of Parquet files.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return stream.select(*columns) if columns else stream


def folder_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_available(stream: DataFrame, checkpoint_dir: str, report: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process everything available now, batch by batch, and stop.

    ``report(rows, batch_id)`` receives the rows that a batch added or changed. After a
    failure a batch may be reported again, with the same id.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    writer = writer.foreachBatch(report) if report else writer.format("noop")
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, ROCKSDB)  # a query keeps the setting that it starts with
    try:
        query = writer.start()
    finally:
        spark.conf.set(STORE_SETTING, before)
    query.awaitTermination()


def read_state(spark: SparkSession, checkpoint_dir: str, variable: str | None = None) -> DataFrame:
    """The state after the last finished batch: one row per key, with columns ``key`` and ``value``.

    ``variable`` names a state variable of a stateful processor. Without it, ``value``
    holds the running aggregates under their functions' names.
    """
    reader = spark.read.format("statestore")
    if variable:
        reader = reader.option("stateVarName", variable)
    return reader.load(checkpoint_dir).select("key", "value")


def stream_checkpoint(spark: SparkSession, job: str) -> str:
    """A new checkpoint folder for one run of ``job``, under the session's checkpoint root."""
    return scratch_path(spark, "streams", job)
