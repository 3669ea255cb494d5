"""Keep the current applications table from the feed read as a stream.

The target holds one row per application. Each micro-batch is reduced to its
latest version per application, merged into the buckets of the target that
hold these applications, and leaves all others as they are. A version older
than the stored one never wins, exact resends change nothing, and rows weeks
late are still applied since nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexledger.sources import schemas
from hexledger.sources.tables import current_applications
from hexledger.streaming.buckets import BucketedTable
from hexledger.streaming.feeds import run_to_end, table_stream, with_trigger


def target_table(spark: SparkSession, target: str) -> BucketedTable:
    return BucketedTable(spark, target, schemas.APPLICATIONS, "application_id")


def start_upsert(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the upsert query; returns the running ``StreamingQuery``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table = target_table(batch.sparkSession, target)
        touched = table.touched(batch.select("application_id"))
        stored = table.read(before=batch_id, only=touched)
        table.replace(current_applications(stored.unionByName(batch)), touched, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def upsert_applications(spark: SparkSession, location: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed at ``location`` into ``target`` and return the current table."""
    stream = table_stream(spark, location, "applications", max_files_per_trigger)
    run_to_end(start_upsert(stream, target, checkpoint))
    return target_table(spark, target).read()
