"""All lending measures at every combination of dimensions, without reading the base rows once per combination."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexledger.functions.geo import ratio

CUBE_DIMENSIONS = ("province", "app_province", "product_name", "acquisition_channel", "credit_score_band",
                   "disbursement_month", "loan_status")


def _totals() -> dict[str, Column]:
    """Sums over base rows that the measures are made of; these, unlike ratios, can be added up."""
    def owed(past: Column | None = None) -> Column:
        amount = F.col("outstanding_principal")
        return F.sum(amount if past is None else F.when(past, amount).otherwise(0))

    return {
        "rows": F.count("*"), "approved": F.count_if(F.col("decision") == "approved"), "loans": F.count("loan_id"),
        "principal": F.sum("principal_amount"), "outstanding": owed(), "past_30": owed(F.col("dpd") > 30), "past_90": owed(F.col("dpd") >= 90),
        "paid": F.sum("repay_paid"), "due": F.sum("repay_due"), "interest": F.sum("interest_rate_pa"), "rated": F.count("interest_rate_pa"),
        "fraud": F.count_if("is_fraud"), "fraud_amount": F.sum(F.when(F.col("is_fraud"), F.col("requested_amount")).otherwise(0)),
    }


def _measures() -> dict[str, Column]:
    return {
        "total_disbursed": F.col("principal"), "num_loans_funded": F.col("loans"), "active_borrowers": F.col("borrowers"),
        "avg_loan_size": ratio("principal", "loans"), "total_outstanding_principal": F.col("outstanding"),
        "npl_ratio": ratio("past_90", "outstanding"), "par30": ratio("past_30", "outstanding"), "par90": ratio("past_90", "outstanding"),
        "approval_rate": ratio("approved", "rows"), "collection_rate": ratio("paid", "due"), "avg_interest_rate": ratio("interest", "rated"),
        "fraud_rate": ratio("fraud", "rows"), "fraud_amount": F.col("fraud_amount"), "num_flagged_applications": F.col("fraud"),
    }


def lending_cube(base: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """The fourteen measures for each group of values of each combination of ``dimensions``.

    ``dimensions`` of the result names the combination; columns outside it are
    NULL. Base rows are reduced to one row of totals per finest group, and
    only those are spread over the combinations.

    Active borrowers are distinct customers, which don't add up. But a
    customer whose active loans all lie in one finest group counts once in
    every group above it, so such customers are totals too. Only the others are
    spread over the combinations one by one.
    """
    active = (base.where(F.col("loan_status").isin("current", "delinquent")).select("customer_id", *dimensions).distinct()
              .withColumn("places", F.count("*").over(Window.partitionBy("customer_id"))))
    settled = active.where(F.col("places") == 1).groupBy(*dimensions).agg(F.count("*").alias("borrowers"))
    totals = _totals()
    sums = [F.sum(name).alias(name) for name in (*totals, "borrowers")]
    finest = base.groupBy(*dimensions).agg(*[total.alias(name) for name, total in totals.items()])
    combination = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions]).alias("dimensions")
    spread = finest.unionByName(settled, allowMissingColumns=True).cube(*dimensions).agg(combination, *sums)

    sets = [[F.col("customer_id"), *map(F.col, chosen)] for n in range(len(dimensions) + 1) for chosen in combinations(dimensions, n)]
    scattered = (active.where(F.col("places") > 1).groupingSets(sets, "customer_id", *dimensions).agg(combination)
                 .groupBy("dimensions", *dimensions).agg(F.count("*").alias("borrowers")))
    cube = spread.unionByName(scattered, allowMissingColumns=True).groupBy("dimensions", *dimensions).agg(*sums)
    return (cube.fillna(0, ["borrowers"])
            .select("dimensions", *dimensions, *[measure.alias(name) for name, measure in _measures().items()]))
