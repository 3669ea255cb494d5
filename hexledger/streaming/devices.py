"""Alerts when a device reaches five distinct customers, raised and withdrawn batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from hexledger.streaming.device_state import DeviceFindings
from hexledger.streaming.feeds import run_to_end, table_stream

ALERT = (StructType().add("device_id", StringType()).add("trigger_application_id", StringType())
         .add("trigger_event_ts", TimestampNTZType()).add("customers_at_end", LongType()))


def ring_alerts(uses: DataFrame, min_customers: int = 5) -> DataFrame:
    """The application with which each device reached ``min_customers`` customers, and how many it has.

    Spark trims the ranking to the first few customers per device before it
    shuffles them, so a device shared by very many is no burden.
    """
    first = F.min(F.struct(F.col("event_ts").alias("ts"), F.col("application_id").alias("app"))).alias("first")
    pairs = uses.groupBy("device_id", "customer_id").agg(first)
    counts = pairs.groupBy("device_id").agg(F.count("*").alias("customers_at_end")).where(F.col("customers_at_end") >= min_customers)
    rank = F.row_number().over(Window.partitionBy("device_id").orderBy("first.ts", "first.app"))
    reached = pairs.withColumn("rank", rank).where(F.col("rank") <= min_customers).where(F.col("rank") == min_customers)
    return reached.join(counts, "device_id").select(
        "device_id", F.col("first.app").alias("trigger_application_id"), F.col("first.ts").alias("trigger_event_ts"), "customers_at_end")


def device_ring_alerts(spark: SparkSession, location: str, folder: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed and return the alerts that stand."""
    alerts = DeviceFindings(spark, folder, ALERT, ["device_id"], ring_alerts)
    run_to_end(alerts.start(table_stream(spark, location, "applications", max_files_per_trigger), checkpoint))
    return alerts.standing.read()
