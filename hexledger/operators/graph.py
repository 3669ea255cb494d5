"""Connected components of large graphs, and of customers linked by devices.

Every node starts with the smallest id in its neighbourhood as its label. Each
round it takes the smallest label among its neighbours and then the label of
that label, which halves the remaining distance, so the number of rounds grows
with the logarithm of a component's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.storage import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an undirected edge list (u, v); label = smallest node.

    Edges with a null end or equal ends are ignored. Runs until no label
    changes. Both sides of each join are written tables, so adaptive execution
    can spread a node with very many neighbours over tasks; minimums are
    combined before they are shuffled.
    """
    ends = edges.where(F.col("u") != F.col("v"))
    both = stored(ends.select("u", "v").unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
                  .distinct(), "edges")
    labels = stored(both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("label")),
                    "labels")
    state = None
    while (now := labels.agg(F.bit_xor(F.xxhash64("node", "label"))).first()[0]) != state:
        state = now
        heard = both.join(labels, F.col("v") == F.col("node")).select(F.col("u").alias("node"), "label")
        nearest = stored(labels.unionByName(heard).groupBy("node").agg(F.min("label").alias("label")), "labels")
        follow = nearest.select(F.col("node").alias("via"), F.col("label").alias("next"))
        labels = stored(nearest.join(follow, F.col("label") == F.col("via")).select("node", F.col("next").alias("label")),
                        "labels")
    return labels


def device_customer_components(spark: SparkSession, apps: DataFrame) -> DataFrame:
    """Customers grouped into rings linked by any chain of shared devices.

    One row per customer with a device: ``component_id`` is the smallest
    customer id in its component, with the component's customers, devices and
    fraud-labelled applications.
    """
    used = apps.where(F.col("device_id").isNotNull() & F.col("customer_id").isNotNull())
    uses = stored(used.groupBy("customer_id", "device_id").agg(F.count_if("is_fraud").alias("fraud")), "device-uses")
    devices = stored(uses.groupBy("device_id").agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("users")), "device-users")
    # A device with one customer links nobody, so only the others take part in the rounds.
    # Customer nodes sort before device nodes, so a label is always a customer.
    edges = uses.join(devices.where(F.col("users") > 1).select("device_id"), "device_id").select(
        F.concat(F.lit("c:"), "customer_id").alias("u"), F.concat(F.lit("d:"), "device_id").alias("v"))
    linked = (connected_components(spark, edges).where(F.col("node").startswith("c:"))
              .select(F.expr("substring(node, 3)").alias("customer_id"), F.expr("substring(label, 3)").alias("component_id")))
    # Each device counts once, with the smallest of its customers.
    counted = devices.groupBy("customer_id").agg(F.count("*").alias("devices"))
    people = stored(uses.groupBy("customer_id").agg(F.sum("fraud").alias("fraud"))
                    .join(linked, "customer_id", "left").join(counted, "customer_id", "left")
                    .withColumn("component_id", F.coalesce("component_id", "customer_id")), "ring-members")
    sizes = people.groupBy("component_id").agg(
        F.count("*").alias("component_customers"), F.coalesce(F.sum("devices"), F.lit(0)).alias("component_devices"),
        F.sum("fraud").alias("component_fraud"))
    return people.select("customer_id", "component_id").join(sizes, "component_id").select(
        "customer_id", "component_id", "component_customers", "component_devices", "component_fraud")
