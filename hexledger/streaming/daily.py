"""Daily application and fraud counts kept from the application stream.

The latest version of each application is kept in the streaming state store
(a max over (ingested_at, ...) per application, in update mode). For every
application a batch touches, the sink compares the state's version with the
one counted before; when it is newer it writes a retraction of the old
contribution and the new one. Resends therefore count once, a revised label
moves the application between counts, and late rows are simply applied.
Daily counts are the sums of these changes by application date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.streaming.feeds import (read_batches, run_to_end, table_stream, version_micros,
                                      with_trigger, write_batch)

_VERSION = "application_id string, ver long, application_date date, is_fraud boolean, requested_amount long"
_DELTA = "application_date date, d_apps long, d_fraud long, d_amount long"


def _fraud_amount(fraud, amount):
    return F.when(fraud, amount).otherwise(F.lit(0)).cast("long")


def _apply_batch(folder: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cur = batch.select("application_id", "v.ver", "v.application_date", "v.is_fraud", "v.requested_amount")
        counted = (read_batches(spark, f"{folder}/versions", _VERSION)
                   .where(F.col("batch_id") < batch_id)
                   .join(cur.select("application_id"), "application_id", "left_semi")
                   .groupBy("application_id")
                   .agg(F.max(F.struct("ver", "application_date", "is_fraud", "requested_amount")).alias("p")))
        changed = (cur.join(counted, "application_id", "left")
                   .where(F.col("p").isNull() | (F.col("ver") > F.col("p.ver"))))
        write_batch(changed.select("application_id", "ver", "application_date", "is_fraud", "requested_amount"),
                    f"{folder}/versions", batch_id)
        plus = changed.select("application_date", F.lit(1).cast("long").alias("d_apps"),
                              F.col("is_fraud").cast("long").alias("d_fraud"),
                              _fraud_amount(F.col("is_fraud"), F.col("requested_amount")).alias("d_amount"))
        minus = changed.where(F.col("p").isNotNull()).select(
            F.col("p.application_date").alias("application_date"), F.lit(-1).cast("long").alias("d_apps"),
            (-F.col("p.is_fraud").cast("long")).alias("d_fraud"),
            (-_fraud_amount(F.col("p.is_fraud"), F.col("p.requested_amount"))).alias("d_amount"))
        write_batch(plus.unionByName(minus), f"{folder}/changes", batch_id)
    return sink


def start_fraud_by_day(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start the query; changes land in ``<folder>/changes``."""
    latest = (stream.groupBy("application_id")
              .agg(F.max(F.struct(version_micros().alias("ver"), "application_date", "is_fraud",
                                  "requested_amount")).alias("v")))
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(_apply_batch(folder))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily counts from all changes written so far."""
    ch = read_batches(spark, f"{folder}/changes", _DELTA)
    return (ch.groupBy("application_date")
            .agg(F.sum("d_apps").alias("applications"), F.sum("d_fraud").alias("fraud_applications"),
                 F.sum("d_amount").alias("fraud_amount_idr"))
            .where(F.col("applications") > 0)
            .select("application_date", F.col("applications").cast("long"),
                    F.col("fraud_applications").cast("long"), F.col("fraud_amount_idr").cast("long")))


def fraud_by_day(spark: SparkSession, location: str, folder: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_fraud_by_day(table_stream(spark, location, "applications", max_files_per_trigger),
                                  folder, checkpoint))
    return daily_counts(spark, folder)
