"""Findings about devices kept current from the application stream, batch by batch.

Three tables are kept: one version of each application, the applications of
each device, and the findings that stand. A batch finds the applications it
changes, the devices they leave and join, and works out the findings on these
devices alone. What differs from the standing ones goes to
``<folder>/changes``: new or corrected findings, and those ``withdrawn``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from hexledger.streaming.buckets import BucketedTable
from hexledger.streaming.feeds import version_micros, with_trigger, write_batch

#: An application as it counts for its device; ``ver`` orders its versions.
USE = (StructType().add("application_id", StringType()).add("ver", LongType()).add("device_id", StringType())
       .add("customer_id", StringType()).add("event_ts", TimestampNTZType()))


class DeviceFindings:
    """``find`` turns the applications of some devices into rows of ``schema``, unique by ``key``.

    The latest version of an application counts or, with ``first``, the
    earliest. Applications that arrive over ``longest_delay_days`` after their
    event count for no device; table ``too_late`` holds them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str],
                 find: Callable[[DataFrame], DataFrame], *, first: bool = False, longest_delay_days: int | None = None):
        self.folder, self.key, self.find, self.first, self.delay = folder, list(key), find, first, longest_delay_days
        self.applications = BucketedTable(spark, f"{folder}/applications", USE, "application_id")
        self.too_late = BucketedTable(spark, f"{folder}/too_late", USE, "application_id")
        self.devices = BucketedTable(spark, f"{folder}/devices", USE, "device_id")
        self.standing = BucketedTable(spark, f"{folder}/standing", schema, "device_id")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the query; a restart from ``checkpoint`` repeats at most the batch it was stopped in."""
        writer = stream.writeStream.foreachBatch(self._apply).option("checkpointLocation", checkpoint)
        return with_trigger(writer, available_now).start()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        pick = F.min_by if self.first else F.max_by
        version = F.struct(version_micros().alias("ver"), "device_id", "customer_id", "event_ts")
        arrived = batch.groupBy("application_id").agg(pick(version, "ingested_at").alias("v")).select("application_id", "v.*")
        buckets = self.applications.touched(batch.select("application_id"))
        known = self.applications.read(before=batch_id, only=buckets)
        was = known.select("application_id", F.col("ver").alias("_ver"), F.col("device_id").alias("left"))
        better = F.col("ver") < F.col("_ver") if self.first else F.col("ver") > F.col("_ver")
        moves = self._once(arrived.join(was, "application_id", "left").where(F.col("_ver").isNull() | better), "moves", batch_id)
        now_known = known.join(moves, "application_id", "left_anti").unionByName(moves.select(*USE.names))
        self.applications.replace(now_known, buckets, batch_id)

        counts = F.col("device_id").isNotNull()
        if self.delay is not None:
            late = F.col("ver") > F.unix_micros(F.col("event_ts").cast("timestamp")) + self.delay * 86_400_000_000
            self.too_late.replace(now_known.where(counts & late), buckets, batch_id)
            counts &= ~late
        met = self._once(moves.select("device_id").unionByName(moves.select(F.col("left").alias("device_id"))).dropna().distinct(), "met", batch_id)
        buckets = self.devices.touched(met)
        uses = (self.devices.read(before=batch_id, only=buckets).join(moves, "application_id", "left_anti")
                .unionByName(moves.where(counts).select(*USE.names)))
        self.devices.replace(uses, buckets, batch_id)

        standing = self.standing.read(before=batch_id, only=buckets)
        now = self._once(self.find(self.devices.read(before=batch_id + 1, only=buckets).join(met, "device_id", "left_semi")), "found", batch_id)
        before = standing.join(met, "device_id", "left_semi")
        write_batch(now.exceptAll(before).withColumn("withdrawn", F.lit(False))
                    .unionByName(before.join(now, self.key, "left_anti").withColumn("withdrawn", F.lit(True))),
                    f"{self.folder}/changes", batch_id)
        self.standing.replace(standing.join(met, "device_id", "left_anti").unionByName(now), buckets, batch_id)

    def _once(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Rows that several steps of a batch read, written so that they are worked out once."""
        write_batch(rows, f"{self.folder}/{name}", batch_id)
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{self.folder}/{name}/batch_id={batch_id}")
