"""How loans fall behind and recover: month-end bands, roll rates and time to default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexledger.operators.loans import SNAPSHOT_DATE

#: Past the last month of any calendar.
NEVER = 1 << 20


def _month(date: str | Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def delinquency_migration(loans: DataFrame, repayments: DataFrame, last_month_end: str = "2025-11-30") -> DataFrame:
    """Loans and principal by month end, their days-past-due band a month earlier, and their band then.

    An installment is overdue at all month ends after its due date and before
    its payment, which is an interval of months. A loan carries its intervals
    as an array and looks its band up for each month, so there is never a row
    per loan, installment and month. Intervals are merged per loan before they
    are collected.
    """
    due = _month("due_date") + F.when(F.col("due_date") == F.last_day("due_date"), 1).otherwise(0)
    late = (repayments.groupBy("loan_id", due.alias("since"), F.coalesce(_month("paid_date"), F.lit(NEVER)).alias("paid"))
            .agg(F.min("due_date").alias("due"), F.count("*").alias("n"))
            .groupBy("loan_id").agg(F.collect_list(F.struct("since", "paid", "due", "n")).alias("late")))
    last = _month(F.lit(last_month_end).cast("date"))

    def band(month: Column) -> Column:
        overdue = F.filter("late", lambda i: (i["since"] <= month) & (month < i["paid"]))
        days = F.datediff(_month_end(month), F.array_min(F.transform(overdue, lambda i: i["due"])))
        paid = F.aggregate(F.filter("late", lambda i: i["paid"] <= month), F.lit(0).cast("long"), lambda total, i: total + i["n"])
        return (F.when(days >= 90, "90+").when(days > 30, "31-89").when(days.isNotNull(), "1-30")
                .when(paid >= F.col("tenor_months"), "closed").otherwise("current"))

    first = _month("disbursement_date")
    months = (loans.where(first <= last).join(late, "loan_id", "left")
              .select("principal_amount", F.coalesce("late", F.array().cast(late.schema["late"].dataType)).alias("late"), "tenor_months",
                      F.sequence(first, last).alias("months"))
              .select("principal_amount", "months", F.transform("months", band).alias("bands"))
              .select("principal_amount", F.inline(F.arrays_zip(
                  F.col("months").alias("month"), F.concat(F.array(F.lit("new")), F.expr("slice(bands, 1, size(bands) - 1)")).alias("from_band"),
                  F.col("bands").alias("to_band")))))
    rolled = (months.groupBy(F.col("month"), F.col("from_band"), F.col("to_band"))
              .agg(F.count("*").alias("loans"), F.sum("principal_amount").alias("principal")))
    start = Window.partitionBy("month", "from_band")
    return rolled.select(_month_end(F.col("month")).alias("month_end"), "from_band", "to_band", "loans", "principal",
                         (F.col("loans") / F.sum("loans").over(start)).alias("loan_share"))


def time_to_default(loans: DataFrame, repayments: DataFrame, as_of: str = SNAPSHOT_DATE, days: int = 90) -> DataFrame:
    """Share of each product's loans that had not defaulted, by age in days (Kaplan and Meier, 1958).

    A loan defaults when an installment is still unpaid ``days`` after it was
    due. Loans without a default count up to ``as_of``. Loans are counted per
    product and age first, so the running figures see one row for each age.
    """
    end = F.lit(as_of).cast("date")
    limit = F.date_add("due_date", days)
    defaulted = (repayments.where((limit <= end) & (F.col("paid_date").isNull() | (F.col("paid_date") > limit)))
                 .groupBy("loan_id").agg(F.min(limit).alias("defaulted_on")))
    ages = (loans.join(defaulted, "loan_id", "left")
            .groupBy("product_id", F.datediff(F.coalesce("defaulted_on", end), "disbursement_date").cast("long").alias("age_days"))
            .agg(F.count("*").alias("loans"), F.count("defaulted_on").alias("defaults")))
    by_age = Window.partitionBy("product_id").orderBy("age_days")
    older = Window.partitionBy("product_id").orderBy(F.desc("age_days"))
    return (ages.withColumn("at_risk", F.sum("loans").over(older))
            .withColumn("share_not_defaulted", F.product((F.col("at_risk") - F.col("defaults")) / F.col("at_risk")).over(by_age))
            .where(F.col("defaults") > 0).select("product_id", "age_days", "at_risk", "defaults", "share_not_defaulted"))


def collections_worklist(loans: DataFrame, repayments: DataFrame, borrowers: DataFrame, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Per customer with overdue installments: what is owed, on how many loans and since when."""
    end = F.lit(as_of).cast("date")
    late = (repayments.where((F.col("due_date") < end) & (F.col("amount_paid") < F.col("installment_amount"))).groupBy("loan_id")
            .agg(F.count("*").alias("n"), F.sum(F.col("installment_amount") - F.col("amount_paid")).alias("owed"), F.min("due_date").alias("since")))
    return (loans.where(F.col("status") != "paid_off").join(late, "loan_id").groupBy("customer_id")
            .agg(F.count("*").alias("overdue_loans"), F.sum("n").alias("overdue_installments"), F.sum("owed").alias("overdue_idr"),
                 F.min("since").alias("oldest_due_date"))
            .join(borrowers.select("customer_id", "full_name", "province", "city"), "customer_id", "left")
            .select("customer_id", "full_name", "province", "city", "overdue_loans", "overdue_installments", "overdue_idr", "oldest_due_date",
                    F.datediff(end, "oldest_due_date").cast("long").alias("days_overdue")))
