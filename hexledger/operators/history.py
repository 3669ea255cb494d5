"""What was known at a given moment: features from version intervals, without a look into the future."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexledger.operators.busy import BUSY, busy_days
from hexledger.operators.spatial import hex_index
from hexledger.sources.tables import repeated_apart
from hexledger.storage import stored


def running_sums(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str] = (),
                 largest: Sequence[str] = (), busy: int = BUSY) -> DataFrame:
    """Replace each of ``values`` by its sum up to and including the row, per key, and each of ``largest`` by its maximum.

    The first of ``order`` is a time. A busy key must not land in one task, so
    both run within each day of a key with over ``busy`` rows and are then put
    together with those of its earlier days.
    """
    dated = busy_days(rows, keys, order[0], busy)
    so_far = Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    total = {v: F.sum for v in values} | {v: F.max for v in largest}
    days = (dated.where("_busy").groupBy(*keys, "_day").agg(*[add(v).alias(f"_{v}") for v, add in total.items()])
            .select(*keys, "_day", *[add(f"_{v}").over(earlier).alias(f"_{v}") for v, add in total.items()]))
    return (dated.drop("_busy").withColumns({v: add(v).over(so_far) for v, add in total.items()}).join(days, [*keys, "_day"], "left")
            .withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values} | {v: F.greatest(v, f"_{v}") for v in largest})
            .drop("_day", *[f"_{v}" for v in total]))


def point_in_time_features(feed: DataFrame) -> DataFrame:
    """Earlier applications and fraud of the same customer, device and grid cell, as known when each application was made.

    ``feed`` has every delivered version. A version counts from the moment
    after its ``ingested_at`` until the next version of its application
    arrives. Each version therefore adds to its customer, device and cell at
    one moment and takes the same away at another; an application reads the
    running sums at its own ``event_ts``. All three kinds of key go through
    one sweep.

    Customer, device, time and place come from an application's earliest
    version, ``is_fraud`` from its latest. Counts are NULL without a device or
    a cell.
    """
    # Most applications have one version, and need not be moved to be compared with others.
    once, more = repeated_apart(feed.select("application_id", "ingested_at", "customer_id", "device_id", "event_ts", "app_lat", "app_lon", "is_fraud"),
                                ["application_id"])
    once = hex_index(once, resolutions=(7,))
    versions = hex_index(more.dropDuplicates(["application_id", "ingested_at"]), resolutions=(7,))
    fields = ("customer_id", "device_id", "event_ts", "h3_res7")
    applications = stored(versions.groupBy("application_id").agg(
        F.min_by(F.struct(*fields), "ingested_at").alias("first"), F.max_by("is_fraud", "ingested_at").alias("is_fraud"))
        .select("application_id", "first.*", "is_fraud").unionByName(once.select("application_id", *fields, "is_fraud")), "first-versions")

    until = F.lead("ingested_at").over(Window.partitionBy("application_id").orderBy("ingested_at"))
    fraud = F.col("is_fraud").cast("long")
    dated = versions.withColumn("until", until).unionByName(once.withColumn("until", F.lit(None).cast("timestamp_ntz")))
    changes = stored(dated.select("customer_id", "device_id", "h3_res7", F.inline(F.array(
        F.struct(F.col("ingested_at").alias("at"), F.lit(1).cast("long").alias("applications"), fraud.alias("fraud")),
        F.struct(F.col("until").alias("at"), F.lit(-1).cast("long").alias("applications"), (-fraud).alias("fraud")))))
        .where(F.col("at").isNotNull()), "version-changes")

    none = F.lit(0).cast("long")
    asked = applications.select(_keys(), F.col("event_ts").alias("at"), "application_id", none.alias("applications"),
                                none.alias("fraud"), none.alias("customers"))
    moves = (changes.select(_keys(), "at", "applications", "fraud").groupBy("key", "at")
             .agg(F.sum("applications").alias("applications"), F.sum("fraud").alias("fraud"))
             .withColumn("customers", none))
    events = stored(asked.unionByName(moves, allowMissingColumns=True)
                    .unionByName(_customer_moves(changes), allowMissingColumns=True)
                    .where(F.col("key.id").isNotNull()).select("key.kind", "key.id", "at", "application_id", "applications", "fraud", "customers"),
                    "feature-events")
    # At equal times the question comes before the change: only what arrived earlier was known.
    known = running_sums(events, ["kind", "id"], ["at", F.col("application_id").isNull()], ["applications", "fraud", "customers"])

    def of(kind: str, value: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(value))).alias(f"{kind}_{value}")

    counts = (known.where(F.col("application_id").isNotNull()).groupBy("application_id")
              .agg(of("customer", "applications"), of("customer", "fraud"), of("device", "applications"), of("device", "customers"),
                   of("device", "fraud"), of("cell", "applications"), of("cell", "fraud")))
    return applications.join(counts, "application_id", "left").select(
        "application_id", "customer_id", "device_id", "event_ts", "customer_applications", "customer_fraud",
        "device_applications", "device_customers", "device_fraud", "cell_applications", "cell_fraud", "is_fraud")


def _keys() -> Column:
    """One row for each of the customer, the device and the cell."""
    named = {"customer": "customer_id", "device": "device_id", "cell": "h3_res7"}
    return F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in named.items()])).alias("key")


def _customer_moves(changes: DataFrame) -> DataFrame:
    """When a device gains its first known application of a customer, or loses its last."""
    pairs = (changes.where(F.col("device_id").isNotNull()).groupBy("device_id", "customer_id", "at")
             .agg(F.sum("applications").alias("change")).where(F.col("change") != 0))
    pairs = stored(pairs, "customer-moves")
    held = running_sums(pairs.withColumn("held", F.col("change")), ["device_id", "customer_id"], ["at"], ["held"])
    present, before = (F.col("held") > 0).cast("long"), (F.col("held") > F.col("change")).cast("long")
    return (held.select(F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("id")).alias("key"), "at",
                        F.lit(0).cast("long").alias("applications"), F.lit(0).cast("long").alias("fraud"),
                        (present - before).alias("customers")).where(F.col("customers") != 0))
