"""Dashboard datasets: amounts in billions or millions and percentages, unrounded.

The dashboard's definitions differ on purpose from the metric layer: an
active borrower is anyone with a loan and NPL counts dpd strictly above 90.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.geo import month_start


def _npl_pct():
    npl = F.sum(F.when(F.col("dpd") > 90, F.col("outstanding_principal")).otherwise(F.lit(0)))
    return F.try_divide(npl.cast("double") * 100.0, F.sum("outstanding_principal").cast("double"))


def ds_kpi(loans: DataFrame, apps: DataFrame) -> DataFrame:
    """One row: disbursed, borrowers, NPL %, approval %, outstanding and mean loan.

    Loans and applications are tagged and unioned so a single global
    aggregate reads both, with no join.
    """
    l = loans.select(F.lit(True).alias("_loan"), "customer_id", "principal_amount",
                     "outstanding_principal", "dpd", F.lit(None).cast("string").alias("decision"))
    a = apps.select(F.lit(False).alias("_loan"), F.lit(None).cast("string").alias("customer_id"),
                    F.lit(None).cast("long").alias("principal_amount"),
                    F.lit(None).cast("long").alias("outstanding_principal"),
                    F.lit(None).cast("long").alias("dpd"), "decision")
    is_app = ~F.col("_loan")
    return l.unionByName(a).agg(
        (F.sum("principal_amount") / 1e9).alias("total_disbursed_bn"),
        F.count_distinct("customer_id").alias("active_borrowers"),
        _npl_pct().alias("npl_pct"),
        F.try_divide(F.count_if(is_app & (F.col("decision") == "approved")).cast("double") * 100.0,
                     F.count_if(is_app).cast("double")).alias("approval_pct"),
        (F.sum("outstanding_principal") / 1e9).alias("outstanding_bn"),
        (F.avg("principal_amount") / 1e6).alias("avg_loan_mn"))


def ds_monthly(loans: DataFrame) -> DataFrame:
    return (loans.groupBy(month_start("disbursement_date").alias("mth"))
            .agg((F.sum("principal_amount") / 1e9).alias("disbursed_bn"),
                 F.count(F.lit(1)).alias("loans"))
            .orderBy("mth"))


def ds_province(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    return (loans.join(borrowers.select("customer_id", "province"), "customer_id", "inner")
            .groupBy("province")
            .agg((F.sum("principal_amount") / 1e9).alias("disbursed_bn"),
                 (F.sum("outstanding_principal") / 1e9).alias("outstanding_bn")))


def ds_npl_product(loans: DataFrame, products: DataFrame, prefix: str = "Loan") -> DataFrame:
    p = products.select("product_id", F.col("tenor_months").alias("_tenor"))
    return (loans.join(p, "product_id", "inner")
            .groupBy("_tenor").agg(_npl_pct().alias("npl_pct"))
            .select(F.concat(F.lit(prefix + " "), F.col("_tenor").cast("string"), F.lit("mo")).alias("product"),
                    "npl_pct"))


def ds_channel(apps: DataFrame, borrowers: DataFrame) -> DataFrame:
    j = apps.join(borrowers.select("customer_id", "acquisition_channel"), "customer_id", "inner")
    return (j.groupBy(F.col("acquisition_channel").alias("channel"))
            .agg(F.try_divide(F.count_if(F.col("decision") == "approved").cast("double") * 100.0,
                              F.count(F.lit(1)).cast("double")).alias("approval_pct")))


def ds_status(loans: DataFrame) -> DataFrame:
    return loans.groupBy("status").agg(F.count(F.lit(1)).alias("loans"))
