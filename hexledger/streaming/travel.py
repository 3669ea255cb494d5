"""Impossible-travel alerts kept from the application stream, late rows included.

The per-customer state is the table of application versions seen so far,
written batch by batch. Each micro-batch adds its rows, recomputes the travel
legs of the customers it touched with the same (skew-safe) operator as the
batch report, and writes a change for every application whose alert status
or leg differs from what was last written: new alerts, and retractions when a
late row lands between two applications and splits their leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexledger.operators.signals import impossible_travel_flag, travel_legs
from hexledger.sources.tables import current_applications
from hexledger.streaming.feeds import read_batches, run_to_end, table_stream, with_trigger, write_batch

_SEEN = ("application_id string, customer_id string, event_ts timestamp_ntz, app_lat double, "
         "app_lon double, ingested_at timestamp_ntz")
_CHANGE = ("application_id string, customer_id string, prev_application_id string, "
           "event_ts timestamp_ntz, speed_kmh double, alert boolean")


def _latest_changes(spark: SparkSession, folder: str, before: int) -> DataFrame:
    ch = read_batches(spark, f"{folder}/changes", _CHANGE).where(F.col("batch_id") < before)
    w = Window.partitionBy("application_id").orderBy(F.col("batch_id").desc())
    return ch.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")


def _apply_batch(folder: str, kmh: float, min_km: float):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*[f.split()[0] for f in _SEEN.split(", ")])
        write_batch(rows, f"{folder}/seen", batch_id)
        seen = read_batches(spark, f"{folder}/seen", _SEEN).where(F.col("batch_id") <= batch_id).drop("batch_id")
        customers = rows.select("customer_id").distinct()
        history = current_applications(seen.join(customers, "customer_id", "left_semi"))
        legs = impossible_travel_flag(travel_legs(history), kmh=kmh, min_km=min_km)
        now = legs.select("application_id", "customer_id", "prev_application_id", "event_ts",
                          F.col("_speed").alias("speed_kmh"), F.col("impossible_travel_flag").alias("alert"))
        shown = _latest_changes(spark, folder, batch_id).join(customers, "customer_id", "left_semi")
        j = now.join(shown.select("application_id", F.col("prev_application_id").alias("_pp"),
                                  F.col("speed_kmh").alias("_ps"), F.col("alert").alias("_pa")),
                     "application_id", "left")
        was = F.coalesce(F.col("_pa"), F.lit(False))
        differs = (F.col("alert") != was) | (F.col("alert") & (
            ~F.col("prev_application_id").eqNullSafe(F.col("_pp")) | ~F.col("speed_kmh").eqNullSafe(F.col("_ps"))))
        write_batch(j.where(differs).select(*[f.split()[0] for f in _CHANGE.split(", ")]),
                    f"{folder}/changes", batch_id)
    return sink


def start_travel_alerts(stream: DataFrame, borrowers: DataFrame, folder: str, checkpoint: str,
                        kmh: float = 400.0, min_km: float = 100.0, available_now: bool = True):
    known = stream.join(borrowers.select("customer_id"), "customer_id", "inner")
    writer = (known.writeStream.foreachBatch(_apply_batch(folder, kmh, min_km))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose latest change is an alert."""
    latest = _latest_changes(spark, folder, 1 << 62).where(F.col("alert"))
    return latest.select("application_id", "customer_id", "prev_application_id", "event_ts",
                         F.round("speed_kmh", 2).alias("implied_speed_kmh"))


def travel_alerts(spark: SparkSession, location: str, borrowers: DataFrame, folder: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = table_stream(spark, location, "applications", max_files_per_trigger)
    run_to_end(start_travel_alerts(stream, borrowers, folder, checkpoint))
    return current_alerts(spark, folder)
