"""BI report tables with stable column names, built from the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.geo import month_start, ratio
from hexledger.operators.metrics import lending_metrics
from hexledger.operators.spatial import map_fields


def _province_map(provinces: DataFrame) -> DataFrame:
    return (map_fields(provinces, "center_lat", "center_lon")
            .select("province", "latitude", "longitude", "latlong"))


def province_choropleth(base: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per home province: fraud, loans, amounts and PAR90, with map fields."""
    m = lending_metrics(base, ["province"], ["total_disbursed", "num_loans_funded",
                                             "total_outstanding_principal"])
    extra = (base.groupBy("province")
             .agg(F.count(F.lit(1)).alias("applications"),
                  F.count_if("is_fraud").alias("fraud_applications"),
                  F.sum(F.when(F.col("dpd") >= 90, F.col("outstanding_principal")).otherwise(F.lit(0))).alias("_npl"),
                  F.sum("outstanding_principal").alias("_out")))
    j = m.join(extra, "province").join(_province_map(provinces), "province", "inner")
    return (j.select("province", "latitude", "longitude", "latlong", "applications",
                     "fraud_applications",
                     ratio("fraud_applications", "applications", 4).alias("fraud_rate"),
                     F.col("num_loans_funded").alias("loans_funded"),
                     F.col("total_disbursed").alias("total_disbursed_idr"),
                     F.col("total_outstanding_principal").alias("outstanding_principal_idr"),
                     ratio("_npl", "_out", 4).alias("par90"))
            .orderBy(F.col("fraud_rate").desc_nulls_last(), F.col("province")))


def ls_portfolio_overview(base: DataFrame) -> DataFrame:
    """One-row scorecard of all fourteen measures; ratios rounded half up once to 4 places."""
    npl = F.sum(F.when(F.col("dpd") >= 90, F.col("outstanding_principal")).otherwise(F.lit(0)))
    p30 = F.sum(F.when(F.col("dpd") > 30, F.col("outstanding_principal")).otherwise(F.lit(0)))
    out = F.sum("outstanding_principal")
    return base.agg(
        F.sum("principal_amount").alias("total_disbursed_idr"),
        F.count("loan_id").alias("loans_funded"),
        F.count_distinct(F.when(F.col("loan_status").isin("current", "delinquent"),
                                F.col("customer_id"))).alias("active_borrowers"),
        F.round(F.avg(F.col("principal_amount").cast("decimal(20,0)")), 0).cast("long").alias("avg_loan_size_idr"),
        out.alias("outstanding_principal_idr"),
        ratio(npl, out, 4).alias("npl_ratio"),
        ratio(p30, out, 4).alias("par30"),
        ratio(npl, out, 4).alias("par90"),
        ratio(F.count_if(F.col("decision") == "approved"), F.count(F.lit(1)), 4).alias("approval_rate"),
        ratio(F.sum("repay_paid"), F.sum("repay_due"), 4).alias("collection_rate"),
        F.round(F.avg(F.col("interest_rate_pa").cast("decimal(20,10)")), 4).cast("double").alias("avg_interest_rate_pa"),
        ratio(F.count_if("is_fraud"), F.count(F.lit(1)), 4).alias("fraud_rate"),
        F.sum(F.when(F.col("is_fraud"), F.col("requested_amount")).otherwise(F.lit(0))).alias("fraud_amount_idr"),
        F.count_if("is_fraud").alias("flagged_applications"))


def ls_disbursement_by_month(loans: DataFrame) -> DataFrame:
    """Monthly disbursement trend over all loans."""
    return (loans.groupBy(month_start("disbursement_date").alias("disbursement_month"))
            .agg(F.sum("principal_amount").alias("total_disbursed_idr"),
                 F.count(F.lit(1)).alias("loans_funded"),
                 F.round(F.avg(F.col("principal_amount").cast("decimal(20,0)")), 0).cast("long").alias("avg_loan_size_idr"),
                 F.sum("outstanding_principal").alias("outstanding_principal_idr"))
            .orderBy("disbursement_month"))


def ls_portfolio_by_province(loans: DataFrame, borrowers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Loans of known borrowers by home province, with map fields."""
    j = loans.join(borrowers.select("customer_id", "province"), "customer_id", "inner")
    agg = (j.groupBy("province")
           .agg(F.count(F.lit(1)).alias("loans_funded"),
                F.count_distinct("customer_id").alias("borrowers"),
                F.sum("principal_amount").alias("total_disbursed_idr"),
                F.sum("outstanding_principal").alias("outstanding_principal_idr"),
                F.sum(F.when(F.col("dpd") >= 90, F.col("outstanding_principal")).otherwise(F.lit(0))).alias("_npl")))
    return (agg.join(_province_map(provinces), "province", "inner")
            .select("province", "latitude", "longitude", "latlong", "loans_funded", "borrowers",
                    "total_disbursed_idr", "outstanding_principal_idr",
                    ratio("_npl", "outstanding_principal_idr", 4).alias("npl_ratio"))
            .orderBy(F.col("total_disbursed_idr").desc(), F.col("province")))


def ls_fraud_by_province(signals: DataFrame, provinces: DataFrame) -> DataFrame:
    """Fraud by the province applications came from, with map fields."""
    agg = (signals.where(F.col("app_province").isNotNull())
           .groupBy(F.col("app_province").alias("province"))
           .agg(F.count(F.lit(1)).alias("applications"),
                F.count_if("is_fraud").alias("fraud_applications"),
                F.sum(F.when(F.col("is_fraud"), F.col("requested_amount")).otherwise(F.lit(0))).alias("fraud_amount_idr")))
    return (agg.join(_province_map(provinces), "province", "inner")
            .select("province", "latitude", "longitude", "latlong", "applications",
                    "fraud_applications",
                    ratio("fraud_applications", "applications", 4).alias("fraud_rate"),
                    "fraud_amount_idr")
            .orderBy(F.col("fraud_applications").desc(), F.col("province")))


def ls_fraud_hotspots(hotspots: DataFrame) -> DataFrame:
    """BI shape of the fraud hotspot cells."""
    return (map_fields(hotspots, "cell_lat", "cell_lon")
            .select(F.col("h3_res7").alias("h3_cell"), "province", "latitude", "longitude", "latlong",
                    F.col("num_applications").alias("applications"),
                    F.col("num_fraud").alias("fraud_applications"), "fraud_rate")
            .orderBy(F.col("fraud_applications").desc(), F.col("h3_cell")))


def ls_hotspots_kring(kring: DataFrame) -> DataFrame:
    """Centre-cell applications beside whole-ring fraud."""
    return (kring.select("h3_cell", "latitude", "longitude", "latlong",
                         F.col("cell_applications").alias("applications"), "kring_applications",
                         F.col("kring_fraud").alias("fraud_applications"),
                         F.col("kring_fraud_rate").alias("fraud_rate"))
            .orderBy(F.col("fraud_applications").desc(), F.col("h3_cell")))


def ls_distance_bands(bands: DataFrame) -> DataFrame:
    """Distance bands in band order, without the order and maximum columns."""
    return (bands.orderBy(F.col("band_order").asc_nulls_last())
            .select("distance_band", "applications", "fraud_applications", "fraud_rate",
                    "avg_distance_km"))


def ls_fraud_rings(clusters: DataFrame) -> DataFrame:
    """Shared-device rings ranked by size and spread."""
    return (clusters.orderBy(F.col("num_customers").desc(), F.col("bbox_span_km").desc_nulls_last(),
                             F.col("device_id"))
            .select("device_id", "num_applications", "num_customers", "fraud_applications",
                    "fraud_rate", "provinces_touched", "bbox_span_km", "latlong",
                    "total_requested_idr"))


def ls_impossible_travel(signals: DataFrame) -> DataFrame:
    """Flagged impossible-travel applications, fastest first."""
    return (signals.where(F.col("impossible_travel_flag"))
            .select("application_id", "customer_id", "event_ts", "prev_event_ts",
                    F.col("travel_km_from_prev").alias("distance_km"),
                    F.col("hours_from_prev").alias("hours_between"), "implied_speed_kmh",
                    F.col("province").alias("home_province"),
                    F.col("app_province").alias("application_province"),
                    F.col("requested_amount").alias("requested_amount_idr"), "device_id",
                    "ip_country")
            .orderBy(F.col("implied_speed_kmh").desc(), F.col("application_id")))


def ls_fraud_by_month(apps: DataFrame) -> DataFrame:
    """Monthly applications, fraud count, rate and amount over all current applications."""
    return (apps.groupBy(month_start("application_date").alias("application_month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if("is_fraud").alias("fraud_applications"),
                 F.sum(F.when(F.col("is_fraud"), F.col("requested_amount")).otherwise(F.lit(0))).alias("fraud_amount_idr"))
            .select("application_month", "applications", "fraud_applications",
                    ratio("fraud_applications", "applications", 4).alias("fraud_rate"),
                    "fraud_amount_idr")
            .orderBy("application_month"))
