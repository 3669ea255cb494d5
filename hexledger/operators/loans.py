"""Loans: repayment rollups, loan terms, installment schedules and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexledger.operators.dimensions import dim_date_from

SNAPSHOT_DATE = "2025-12-15"


def repayment_rollup(repayments: DataFrame) -> DataFrame:
    """Per loan: amount paid, amount due, on-time installments and installments in total."""
    return (repayments.groupBy("loan_id")
            .agg(F.sum("amount_paid").alias("repay_paid"),
                 F.sum("installment_amount").alias("repay_due"),
                 F.count_if(F.col("status") == "on_time").alias("repay_ontime"),
                 F.count(F.lit(1)).alias("repay_total")))


def loan_terms(apps: DataFrame, products: DataFrame) -> DataFrame:
    """Approved applications as loan terms: principal from the request, tenor and rate from the product."""
    p = products.select("product_id", "tenor_months", "interest_rate_pa")
    return (apps.where(F.col("decision") == "approved").join(p, "product_id", "inner")
            .select("application_id", "customer_id", "product_id",
                    F.col("requested_amount").alias("principal_amount"),
                    "tenor_months", "interest_rate_pa"))


def installment_schedule(loans: DataFrame, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Flat-interest installments that fell due by ``as_of``, one row per loan and number.

    For principal p, tenor t and annual rate r the installment is
    p(1 + r t / 12) / t and its principal part p / t, both rounded half to
    even; interest is the difference. Installment k falls due 30k days after
    disbursement, for k up to min(t, whole 30-day periods to ``as_of``).
    """
    p = F.col("principal_amount").cast("double")
    t = F.col("tenor_months").cast("double")
    r = F.col("interest_rate_pa")
    periods = F.floor(F.datediff(F.to_date(F.lit(as_of)), F.col("disbursement_date")) / 30)
    n = F.least(F.col("tenor_months"), F.greatest(F.lit(0), periods)).cast("int")
    sched = (loans.withColumn("_n", n).where(F.col("_n") >= 1)
             .withColumn("installment_amount", F.bround(p * (1 + r * t / 12) / t, 0).cast("long"))
             .withColumn("principal_component", F.bround(p / t, 0).cast("long"))
             .select("loan_id", "disbursement_date", "installment_amount", "principal_component",
                     F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("installment_no")))
    return sched.select(
        "loan_id", "installment_no",
        F.date_add("disbursement_date", F.col("installment_no") * 30).alias("due_date"),
        "installment_amount", "principal_component",
        (F.col("installment_amount") - F.col("principal_component")).alias("interest_component"))


ISSUES = ("missing", "unexpected", "repeated", "amount_mismatch", "short_paid")


def schedule_reconciliation(expected: DataFrame, recorded: DataFrame) -> DataFrame:
    """Every difference between the expected schedule and recorded repayments.

    Both sides are reduced to one row per (loan_id, due_date) and joined once.
    Issues: missing, unexpected, repeated, amount_mismatch, short_paid.
    """
    short = F.col("status").isin("on_time", "late") & (F.col("amount_paid") < F.col("installment_amount"))
    rec = (recorded.groupBy("loan_id", "due_date")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.max("installment_amount").alias("_rmax"),
                F.min("installment_amount").alias("_rmin"),
                F.max(short).alias("_short"),
                F.max(F.when(short, F.col("installment_amount"))).alias("_short_amt")))
    exp = expected.select("loan_id", "due_date", F.col("installment_amount").alias("_e"),
                          F.lit(True).alias("_has_e"))
    j = exp.join(rec, ["loan_id", "due_date"], "full_outer")
    has_e = F.coalesce(F.col("_has_e"), F.lit(False))
    has_r = F.col("_n").isNotNull()
    mismatch_amt = F.when(F.col("_rmax") != F.col("_e"), F.col("_rmax")).otherwise(F.col("_rmin"))

    def issue(name, cond, rec_amt):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), F.col("_e").alias("expected_amount"),
                                     rec_amt.cast("long").alias("recorded_amount")))

    issues = F.array(
        issue("missing", has_e & ~has_r, F.lit(None)),
        issue("unexpected", ~has_e & has_r, F.col("_rmax")),
        issue("repeated", has_e & (F.col("_n") > 1), F.col("_rmax")),
        issue("amount_mismatch", has_e & has_r & ((F.col("_rmax") != F.col("_e")) | (F.col("_rmin") != F.col("_e"))),
              mismatch_amt),
        issue("short_paid", has_r & F.coalesce(F.col("_short"), F.lit(False)), F.col("_short_amt")))
    return (j.select("loan_id", "due_date", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("_i"))
            .select("loan_id", "due_date", "_i.issue", "_i.expected_amount", "_i.recorded_amount"))


def vintage_repayment_curve(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Repayment behaviour by disbursement month (vintage) and installment number.

    For each vintage and installment k (due 30k days after disbursement):
    installments recorded, on-time, late and missed counts, amounts due and
    paid, the missed share and the collected share. Repayments of unknown
    loans are left out. Keys are few (months x tenors), so the aggregation
    combines map-side and its shuffle is tiny.
    """
    ln = loans.select("loan_id", "disbursement_date")
    j = repayments.join(ln, "loan_id", "inner")
    k = F.round(F.datediff("due_date", "disbursement_date") / 30).cast("int")
    return (j.groupBy(F.trunc("disbursement_date", "month").alias("vintage_month"), k.alias("installment_no"))
            .agg(F.count(F.lit(1)).alias("installments"),
                 F.count_if(F.col("status") == "on_time").alias("on_time"),
                 F.count_if(F.col("status") == "late").alias("late"),
                 F.count_if(F.col("status") == "missed").alias("missed"),
                 F.sum("installment_amount").alias("amount_due"),
                 F.sum("amount_paid").alias("amount_paid"))
            .withColumn("missed_rate", F.round(F.try_divide(F.col("missed").cast("double"),
                                                            F.col("installments").cast("double")), 4))
            .withColumn("collected_rate", F.round(F.try_divide(F.col("amount_paid").cast("double"),
                                                               F.col("amount_due").cast("double")), 4))
            .orderBy("vintage_month", "installment_no"))


def loan_vintage_delinquency(loans: DataFrame) -> DataFrame:
    """Loans, principal and outstanding by disbursement month, tenor and days-past-due band."""
    dpd = F.col("dpd")
    band = (F.when(dpd.isNull(), "unknown").when(dpd <= 0, "current").when(dpd <= 30, "1-30")
            .when(dpd < 90, "31-89").otherwise("90+"))
    vintage = Window.partitionBy("disbursement_month", "tenor_months")
    return (loans.groupBy(F.trunc("disbursement_date", "month").alias("disbursement_month"), "tenor_months",
                          band.alias("dpd_band"))
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("principal_amount").alias("principal"),
                 F.sum("outstanding_principal").alias("outstanding"))
            .withColumn("loan_share", F.col("loans") / F.sum("loans").over(vintage)))


def daily_cash_flow(loans: DataFrame, repayments: DataFrame, days: DataFrame) -> DataFrame:
    """Amounts disbursed, due and paid per day of the calendar and on any other date that occurs.

    Payments without a date share one row whose date is NULL. Only one row
    per day reaches the running total.
    """
    amounts = ("disbursed_idr", "due_idr", "paid_idr")

    def flow(rows: DataFrame, date: str, amount: str | None = None, kind: str = "") -> DataFrame:
        return rows.select(F.col(date).alias("d"), *[
            (F.col(amount) if kind == name else F.lit(0)).cast("long").alias(name) for name in amounts])

    totals = (flow(loans, "disbursement_date", "principal_amount", "disbursed_idr")
              .unionByName(flow(repayments, "due_date", "installment_amount", "due_idr"))
              .unionByName(flow(repayments, "paid_date", "amount_paid", "paid_idr"))
              .unionByName(flow(days, "calendar_date"))
              .groupBy("d").agg(*[F.sum(name).alias(name) for name in amounts])
              .where(F.col("d").isNotNull() | (F.col("paid_idr") != 0)))
    position = F.sum(F.col("paid_idr") - F.col("disbursed_idr")).over(
        Window.partitionBy(F.col("d").isNull()).orderBy("d"))
    return (dim_date_from(totals.withColumn("position", position), "d", *amounts, "position")
            .select("calendar_date", "date_key", "year_month", "month_name", "day_of_week", "is_weekend", *amounts,
                    F.when(F.col("calendar_date").isNotNull(), F.col("position")).alias("cash_position_idr")))
