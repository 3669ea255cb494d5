"""Data checks and audits: fraud label share, application validation, row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def fraud_label_summary(apps: DataFrame) -> DataFrame:
    """Applications, those labelled fraud, and the fraud share in percent (r2)."""
    return apps.agg(F.count(F.lit(1)).alias("applications"),
                    F.count_if("is_fraud").alias("fraud_applications")).select(
        "applications", "fraud_applications",
        F.round(F.try_divide(F.col("fraud_applications").cast("double") * 100.0,
                             F.col("applications").cast("double")), 2).alias("fraud_pct"))


CHECKS = ("unknown_customer", "unknown_product", "missing_point", "missing_device",
          "missing_ip_country", "amount_outside_limits", "decision_before_application",
          "missing_rejection_reason")


def validate_applications(apps: DataFrame, borrowers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per application and failed check; passing applications have no row."""
    # customer_id is the borrowers' unique key, so the left join keeps one row per application.
    known = borrowers.select("customer_id", F.lit(True).alias("_known_customer"))
    prods = products.select("product_id", "min_amount", "max_amount", F.lit(True).alias("_known_product"))
    j = apps.join(prods, "product_id", "left")
    known_product = F.coalesce(F.col("_known_product"), F.lit(False))
    conds = {
        "unknown_product": ~known_product,
        "missing_point": F.col("app_lat").isNull() | F.col("app_lon").isNull(),
        "missing_device": F.col("device_id").isNull(),
        "missing_ip_country": F.col("ip_country").isNull(),
        "amount_outside_limits": known_product & ((F.col("requested_amount") < F.col("min_amount"))
                                                  | (F.col("requested_amount") > F.col("max_amount"))),
        "decision_before_application": F.col("decision_date") < F.col("application_date"),
        "missing_rejection_reason": (F.col("decision") == "rejected") & F.col("rejection_reason").isNull(),
    }
    codes = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(c)) for c, cond in conds.items()]))
    # Customers are looked up last, when only the failed checks of an application are left to move.
    found = j.select("application_id", "customer_id", codes.alias("codes")).join(known, "customer_id", "left")
    stranger = F.when(F.col("_known_customer").isNull(), F.array(F.lit("unknown_customer"))).otherwise(F.array().cast("array<string>"))
    return found.select("application_id", F.explode(F.concat(stranger, "codes")).alias("check"))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(obj, n) for each named DataFrame, sorted by name, as one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("obj"), "n")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("obj")
