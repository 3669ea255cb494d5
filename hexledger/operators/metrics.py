"""The metric layer: one base row per application and named lending measures over it.

Measures are defined once, as Spark aggregate Columns, and applied at any
grain. Ratios and distinct counts are always recomputed from base rows,
never added up from a finer result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexledger.functions.geo import month_start, ratio
from hexledger.functions.hexgrid import cell_to_text, text_to_cell
from hexledger.operators.loans import repayment_rollup
from hexledger.operators.spatial import hex_index, nearest_province

METRIC_BASE_COLUMNS = [
    "application_id", "customer_id", "product_name", "province", "app_province",
    "acquisition_channel", "credit_score_band", "h3_res7", "application_date", "decision",
    "is_fraud", "requested_amount", "loan_id", "principal_amount", "interest_rate_pa",
    "loan_status", "outstanding_principal", "dpd", "disbursement_date", "disbursement_month",
    "repay_paid", "repay_due", "repay_ontime", "repay_total",
]

# Dimensions a caller may group by, with their display names.
DIMENSIONS = {
    "Province": "province",
    "Application Province": "app_province",
    "Product Name": "product_name",
    "Acquisition Channel": "acquisition_channel",
    "Credit Score Band": "credit_score_band",
    "Disbursement Month": "disbursement_month",
    "Loan Status": "loan_status",
    "H3 Cell": "h3_res7",
}


def metric_base(apps: DataFrame, borrowers: DataFrame, provinces: DataFrame,
                products: DataFrame, loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """One row per current application of a known customer with a device and a known product.

    Loan columns come from the application's loan (NULL when unfunded) and
    repayment totals from the per-loan rollup, aggregated before the join so
    principal is never multiplied by installments. ``apps`` that already have
    the columns of their borrower aren't moved to find them.
    """
    home = ["province", "acquisition_channel", "credit_score_band"]
    found = [c for c in home if c in apps.columns]
    p = products.select("product_id", "product_name")
    # Loans are few beside applications, so they take their repayments before the applications are moved.
    ln = loans.select("application_id", "loan_id", "principal_amount", "interest_rate_pa",
                      F.col("status").alias("loan_status"), "outstanding_principal", "dpd",
                      "disbursement_date").join(repayment_rollup(repayments), "loan_id", "left")
    # With its province and cell known, the point of an application needn't be moved.
    place = ["h3_res7"] if "h3_res7" in apps.columns else ["app_lat", "app_lon"]
    rows = apps.where(F.col("device_id").isNotNull())
    if "app_province" not in apps.columns:
        rows = nearest_province(rows, provinces)
    if "h3_res7" in place:  # moved as a number, which takes less room than its text
        rows = rows.withColumn("h3_res7", text_to_cell("h3_res7"))
    # Current applications come grouped by their id, which the join with loans needs as well.
    rows = (rows.select("application_id", "customer_id", "product_id", "application_date", "decision", "is_fraud",
                        "requested_amount", "app_province", *place, *found)
            .join(ln, "application_id", "left").join(p, "product_id", "inner")
            .withColumn("disbursement_month", month_start("disbursement_date")))
    if not found:
        rows = rows.join(borrowers.select("customer_id", *home), "customer_id", "inner")
    rows = rows.withColumn("h3_res7", cell_to_text("h3_res7")) if "h3_res7" in place else hex_index(rows, resolutions=(7,))
    return rows.select(*METRIC_BASE_COLUMNS)


def _past_due_share(threshold: int, strict: bool) -> Column:
    past = F.col("dpd") > threshold if strict else F.col("dpd") >= threshold
    return ratio(F.sum(F.when(past, F.col("outstanding_principal")).otherwise(F.lit(0))),
                 F.sum("outstanding_principal"))


def measures() -> dict[str, Column]:
    """The fourteen lending measures, unrounded. Zero or NULL denominators give NULL."""
    return {
        "total_disbursed": F.sum("principal_amount"),
        "num_loans_funded": F.count("loan_id"),
        "active_borrowers": F.count_distinct(
            F.when(F.col("loan_status").isin("current", "delinquent"), F.col("customer_id"))),
        "avg_loan_size": F.avg("principal_amount"),
        "total_outstanding_principal": F.sum("outstanding_principal"),
        "npl_ratio": _past_due_share(90, strict=False),
        "par30": _past_due_share(30, strict=True),
        "par90": _past_due_share(90, strict=False),
        "approval_rate": ratio(F.count_if(F.col("decision") == "approved"), F.count(F.lit(1))),
        "collection_rate": ratio(F.sum("repay_paid"), F.sum("repay_due")),
        "avg_interest_rate": F.avg("interest_rate_pa"),
        "fraud_rate": ratio(F.count_if("is_fraud"), F.count(F.lit(1))),
        "fraud_amount": F.sum(F.when(F.col("is_fraud"), F.col("requested_amount")).otherwise(F.lit(0))),
        "num_flagged_applications": F.count_if("is_fraud"),
    }


def lending_metrics(base: DataFrame, dimensions=(), names=None, where: Column | None = None) -> DataFrame:
    """Chosen measures by chosen dimensions, computed from base rows.

    ``dimensions`` are column names or display names from ``DIMENSIONS``.
    """
    m = measures()
    names = list(names or m)
    dims = [DIMENSIONS.get(d, d) for d in dimensions]
    rows = base.where(where) if where is not None else base
    aggs = [m[n].alias(n) for n in names]
    out = rows.groupBy(*dims).agg(*aggs) if dims else rows.agg(*aggs)
    return out.select(*dims, *names)
