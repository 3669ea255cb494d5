"""Fraud risk: spread over shared devices, and found in combinations of signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.geo import ratio
from hexledger.storage import stored

FLAGS = ("impossible_travel_flag", "location_mismatch_flag", "foreign_ip_flag", "device_ring_flag")
TRAITS = ("channel", "credit_score_band", "product_id", "app_province")


def fraud_risk_spread(apps: DataFrame, closeness: float = 1e-4) -> DataFrame:
    """Risk of every customer and device, from the fraud of those they are linked with.

    A device has the mean risk of its customers. A customer has half its own
    share of fraud and half the mean risk of its devices. Both means are
    weighted by applications. Each round halves the distance to the solution;
    rounds end when no risk changes by more than ``closeness`` of itself.

    Only devices with several customers take part in the rounds. A device
    with one customer has that customer's risk, which is put into the
    customer's own equation.
    """
    customers = apps.groupBy("customer_id").agg(F.count("*").alias("applications"), F.count_if("is_fraud").alias("fraud"))
    uses = stored(apps.where(F.col("device_id").isNotNull()).groupBy("customer_id", "device_id")
                  .agg(F.count("*").alias("n"), F.count_if("is_fraud").alias("fraud")), "device-uses")
    devices = stored(uses.groupBy("device_id").agg(F.count("*").alias("users"), F.sum("n").alias("device_n")), "device-users")
    shared = stored(uses.join(devices.where(F.col("users") > 1), "device_id").select("customer_id", "device_id", "n", "device_n"), "shared-devices")
    on_devices = (uses.groupBy("customer_id").agg(F.sum("n").alias("all"))
                  .join(shared.groupBy("customer_id").agg(F.sum("n").alias("together")), "customer_id"))
    # all - (all - together) / 2 is what remains of the customer's own risk in its equation, times 2.
    weight = (F.col("all") + F.col("together")) / 2
    own = stored(on_devices.join(customers, "customer_id").select(
        "customer_id", (F.col("fraud") / F.col("applications") * F.col("all") / 2 / weight).alias("start"), (0.5 / weight).alias("heard")), "own-risk")

    # The rounds join by shuffles: a copy of the risks for every task would pass through the driver in each of them.
    shared, own = shared.hint("merge"), own.hint("merge")
    risk, change = own.select("customer_id", F.col("start").alias("risk")).hint("merge"), 1.0
    while change > closeness:
        of_device = shared.join(risk, "customer_id").groupBy("device_id").agg((F.sum(F.col("n") * F.col("risk")) / F.first("device_n")).alias("d"))
        told = shared.join(of_device, "device_id").groupBy("customer_id").agg(F.sum(F.col("n") * F.col("d")).alias("told"))
        new = stored(own.join(told, "customer_id").join(risk.withColumnRenamed("risk", "before"), "customer_id")
                     .select("customer_id", (F.col("start") + F.col("heard") * F.col("told")).alias("risk"), "before"), "risk")
        change = new.agg(F.max(F.try_divide(F.abs(F.col("risk") - F.col("before")), "risk"))).first()[0] or 0.0
        risk = new.drop("before").hint("merge")

    people = stored(customers.join(risk, "customer_id", "left")
                    .withColumn("risk", F.coalesce("risk", F.col("fraud") / F.col("applications"))), "customer-risk")
    things = (uses.join(people.select("customer_id", "risk"), "customer_id").groupBy("device_id")
              .agg(F.sum("n").alias("applications"), F.sum("fraud").alias("fraud"), (F.sum(F.col("n") * F.col("risk")) / F.sum("n")).alias("risk")))

    def nodes(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("node_type"), F.col(f"{kind}_id").alias("node_id"), "applications",
                           F.col("fraud").alias("fraud_applications"), "risk")

    return nodes(people, "customer").unionByName(nodes(things, "device"))


def fraud_signal_rules(signals: DataFrame, one_in: int = 1000) -> DataFrame:
    """Combinations of raised signals and traits that one row in ``one_in`` or more holds, with their fraud.

    Rows are first counted by all their signals and traits, which leaves few
    rows however large the table. Only these are spread over the combinations.
    """
    items = [*[F.when(F.col(f), True).alias(f) for f in FLAGS], *TRAITS]
    names = [*FLAGS, *TRAITS]
    held = stored(signals.groupBy(*items).agg(F.count("*").alias("n"), F.count_if("is_fraud").alias("fraud")), "held-signals")
    total = held.agg(F.sum("n").alias("rows"), F.sum("fraud").alias("all_fraud"))
    inside = [F.grouping(name) == 0 for name in names]
    whole = F.lit(True)
    for name, chosen in zip(names, inside, strict=True):
        whole &= ~chosen | F.col(name).isNotNull()
    found = (held.cube(*names).agg(F.sum("n").alias("applications"), F.sum("fraud").alias("fraud_applications"), whole.alias("whole"),
                                   sum(chosen.cast("int") for chosen in inside).alias("size"))
             .where(F.col("whole") & (F.col("size") > 0)))
    rows, all_fraud = total.first() or (0, 0)
    confidence = F.col("fraud_applications") / F.col("applications")
    return (found.where(F.col("applications") * one_in >= F.lit(rows or 0))
            .select(*names, "applications", "fraud_applications", (F.col("applications") / F.lit(rows)).alias("support"),
                    confidence.alias("confidence"), ratio(confidence, F.lit(all_fraud) / F.lit(rows)).alias("lift")))
