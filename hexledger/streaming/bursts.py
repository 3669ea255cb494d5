"""Devices that submit several applications in quick succession, watched in the application stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from hexledger.operators.history import running_sums
from hexledger.operators.signals import travel_legs
from hexledger.storage import stored
from hexledger.streaming.device_state import DeviceFindings
from hexledger.streaming.feeds import run_to_end, table_stream

BURST = (StructType().add("device_id", StringType()).add("burst_start", TimestampNTZType()).add("burst_end", TimestampNTZType())
         .add("applications", LongType()).add("customers", LongType()))


def application_bursts(uses: DataFrame, minutes: int = 30, least: int = 2) -> DataFrame:
    """Longest runs of a device's applications that follow each other within ``minutes``.

    Time since the device's previous application comes from the operator for
    travel legs, and bursts are numbered by a running count of their starts.
    Both spread a busy device over its days.
    """
    nowhere = F.lit(None).cast("double")
    gaps = travel_legs(uses.withColumns({"app_lat": nowhere, "app_lon": nowhere}), "device_id")
    begins = F.when(F.col("_gap_s") <= 60 * minutes, 0).otherwise(1).cast("long")
    begun = stored(gaps.select("device_id", "event_ts", "application_id", "customer_id", begins.alias("burst")), "burst-starts")
    numbered = running_sums(begun, ["device_id"], ["event_ts", "application_id"], ["burst"])
    return (numbered.groupBy("device_id", "burst")
            .agg(F.min("event_ts").alias("burst_start"), F.max("event_ts").alias("burst_end"), F.count("*").alias("applications"),
                 F.count_distinct("customer_id").alias("customers"))
            .where(F.col("applications") >= least).drop("burst"))


def watch_bursts(spark: SparkSession, folder: str) -> DeviceFindings:
    """Bursts by the first delivery of each application; 90 days late is too late."""
    return DeviceFindings(spark, folder, BURST, ["device_id", "burst_start"], application_bursts, first=True, longest_delay_days=90)


def device_application_bursts(spark: SparkSession, location: str, folder: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed and return the bursts that stand."""
    bursts = watch_bursts(spark, folder)
    run_to_end(bursts.start(table_stream(spark, location, "applications", max_files_per_trigger), checkpoint))
    return bursts.standing.read()
