"""Stream sources and idempotent per-batch sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.session import shared_folder
from hexledger.sources import schemas


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<location>/<name>.parquet`` (a folder of files, or one file) as a stream."""
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{location.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace this batch's output; a replay of the same batch id overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch outputs in a folder, with their ``batch_id``; empty when none were written."""
    if not is_folder(spark, folder):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(folder)


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches whose output in ``folder`` is complete."""
    if not is_folder(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [int(found.getPath().getName().split("=")[1]) for found in files.listStatus(path(folder))
            if files.exists(path(found.getPath(), "_SUCCESS"))]


# Layout version of the state and sink folders; a change of output or state
# schema takes a new version so older checkpoints are never resumed by mistake.
STATE_LAYOUT = 5


def job_folder(spark: SparkSession, job: str, location: str) -> str:
    """Shared folder for one streaming job over one feed of applications.

    A folder of files is one feed that grows. A single file that is delivered
    again under its name is a new feed with a state of its own, because a
    stream passes over names it has read.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/applications.parquet")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    delivery = "" if status.isDirectory() else f"|{status.getModificationTime()}|{status.getLen()}"
    digest = hashlib.sha1((location + delivery).encode()).hexdigest()[:12]
    return shared_folder(spark, f"{job}/layout{STATE_LAYOUT}/{digest}")


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def version_micros():
    """Order of an application's versions: ``ingested_at`` as microseconds."""
    return F.unix_micros(F.col("ingested_at").cast("timestamp"))


def with_trigger(writer, available_now: bool = True, interval: str = "1 minute"):
    """Drain what is available and stop, or keep running on a processing-time trigger."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
