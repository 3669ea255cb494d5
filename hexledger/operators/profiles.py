"""Customer- and flow-level summaries of applications, loans and fraud signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexledger.functions.geo import ratio
from hexledger.operators.spatial import nearest_province

FLAGS = ("impossible_travel_flag", "location_mismatch_flag", "foreign_ip_flag", "device_ring_flag")


def _any_flag():
    c = F.lit(False)
    for f in FLAGS:
        c = c | F.col(f)
    return c


def customer_fraud_profile(signals: DataFrame) -> DataFrame:
    """Per customer: applications by signal raised, labels, top speed and origin provinces."""
    return (signals.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if("impossible_travel_flag").alias("impossible_travel"),
                 F.count_if("location_mismatch_flag").alias("location_mismatch"),
                 F.count_if("foreign_ip_flag").alias("foreign_ip"),
                 F.count_if("device_ring_flag").alias("device_ring"),
                 F.count_if(_any_flag()).alias("any_flag"),
                 F.count_if("is_fraud").alias("fraud_applications"),
                 F.max("implied_speed_kmh").alias("max_speed_kmh"),
                 F.count_distinct("app_province").alias("provinces_applied_from")))


def customer_360(borrowers: DataFrame, apps: DataFrame, loans: DataFrame, signals: DataFrame) -> DataFrame:
    """One row per borrower: profile, application history, loan exposure and fraud signals.

    Each source is aggregated to one row per customer before the joins, so a
    heavy customer is combined map-side and the joins are one-to-one.
    """
    a = (apps.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("applications"),
              F.count_if(F.col("decision") == "approved").alias("approved"),
              F.count_if("is_fraud").alias("fraud_applications")))
    ln = (loans.groupBy("customer_id")
          .agg(F.count(F.lit(1)).alias("loans"),
               F.sum("principal_amount").alias("total_principal"),
               F.sum("outstanding_principal").alias("outstanding"),
               F.max("dpd").alias("max_dpd")))
    s = signals.groupBy("customer_id").agg(F.count_if(_any_flag()).alias("flagged_applications"))
    out = (borrowers.select("customer_id", "province", "credit_score_band", "acquisition_channel")
           .join(a, "customer_id", "left").join(ln, "customer_id", "left")
           .join(s, "customer_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "customer_id", "province", "credit_score_band", "acquisition_channel",
        F.coalesce("applications", zero).alias("applications"),
        F.coalesce("approved", zero).alias("approved"),
        F.coalesce("loans", zero).alias("loans"),
        F.coalesce("total_principal", zero).alias("total_principal"),
        F.coalesce("outstanding", zero).alias("outstanding"),
        "max_dpd",
        F.coalesce("fraud_applications", zero).alias("fraud_applications"),
        F.coalesce("flagged_applications", zero).alias("flagged_applications"))


def province_flow_matrix(apps: DataFrame, borrowers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Home province against origin province of known customers' applications, with fraud."""
    j = apps.join(borrowers.select("customer_id", F.col("province").alias("home_province")),
                  "customer_id", "inner")
    j = nearest_province(j, provinces)
    return (j.groupBy("home_province", "app_province")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if("is_fraud").alias("fraud_applications"))
            .withColumn("fraud_rate", ratio("fraud_applications", "applications", 4)))


def exposure_by_signal(signals: DataFrame, products: DataFrame, loans: DataFrame) -> DataFrame:
    """Funded loans by combination of the four fraud flags: count, principal, outstanding, fraud, NPL.

    Metric-base rows with a loan are exactly the signal rows with a known
    product and a loan, so the signals are joined to loans directly.
    """
    p = products.select("product_id")
    ln = loans.select("application_id", "principal_amount", "outstanding_principal", "dpd")
    j = signals.join(p, "product_id", "left_semi").join(ln, "application_id", "inner")
    return (j.groupBy(*FLAGS)
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("principal_amount").alias("principal"),
                 F.sum("outstanding_principal").alias("outstanding"),
                 F.count_if("is_fraud").alias("fraud_loans"),
                 F.sum(F.when(F.col("dpd") >= 90, F.col("outstanding_principal")).otherwise(F.lit(0))).alias("npl_outstanding")))


def device_ring_timeline(apps: DataFrame, min_customers: int = 5) -> DataFrame:
    """Per shared device and customer: first and latest application, their number, and the order of joining.

    Customers are ranked within each day of a device and then moved up by the
    customers of earlier days, so that no task ranks a busy device alone.
    """
    use = F.struct("event_ts", "application_id")
    pairs = (apps.where(F.col("device_id").isNotNull()).groupBy("device_id", "customer_id")
             .agg(F.min(use).alias("first"), F.max(use).alias("latest"), F.count(F.lit(1)).alias("applications"))
             .withColumn("day", F.to_date("first.event_ts")))
    device = Window.partitionBy("device_id")
    days = (pairs.groupBy("device_id", "day").agg(F.count(F.lit(1)).alias("joined"))
            .withColumn("so_far", F.sum("joined").over(device.orderBy("day")))
            .withColumn("in_all", F.sum("joined").over(device))
            .where(F.col("in_all") >= min_customers))
    rank = F.row_number().over(Window.partitionBy("device_id", "day").orderBy("first"))
    return (pairs.withColumn("rank", rank).join(days, ["device_id", "day"])
            .select("device_id", "customer_id", (F.col("so_far") - F.col("joined") + F.col("rank")).alias("join_order"),
                    F.col("first.application_id").alias("first_application_id"),
                    F.col("first.event_ts").alias("first_event_ts"),
                    F.col("latest.application_id").alias("latest_application_id"),
                    F.col("latest.event_ts").alias("latest_event_ts"), "applications"))


def application_history(feed: DataFrame) -> DataFrame:
    """Every version of each application: its number, period of validity and the columns that changed."""
    values = [c for c in feed.columns if c not in ("application_id", "ingested_at")]
    versions = Window.partitionBy("application_id").orderBy("ingested_at")
    before = F.lag(F.struct(*values)).over(versions)
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(values)])
    return (feed.dropDuplicates(["application_id", "ingested_at"])
            .withColumn("version_no", F.row_number().over(versions))
            .withColumn("valid_to", F.lead("ingested_at").over(versions))
            .withColumn("before", before)
            .select("application_id", "version_no", F.col("ingested_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    F.when(F.col("version_no") > 1, changed).alias("changed_columns"), *values))
