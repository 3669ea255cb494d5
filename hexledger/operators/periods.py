"""Distinct customers over any period, from daily summaries that can be combined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^14 registers are off by about 0.8%; small ones take a few bytes per customer.
LOG_REGISTERS = 14


def daily_customers(apps: DataFrame) -> DataFrame:
    """Applications and a sketch of the customers per resolution-7 cell and day."""
    return (apps.where(F.col("h3_res7").isNotNull()).groupBy("h3_res7", "application_date")
            .agg(F.count("*").alias("applications"), F.hll_sketch_agg("customer_id", F.lit(LOG_REGISTERS)).alias("customers")))


def combined(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """Summaries of days or longer periods put together; a customer seen in several counts once."""
    return summaries.groupBy(*by).agg(F.sum("applications").alias("applications"), F.hll_union_agg("customers").alias("customers"))


def estimated_customers() -> Column:
    return F.least(F.hll_sketch_estimate("customers"), F.col("applications")).cast("long")


def customers_by_period(days: DataFrame) -> DataFrame:
    """Applications and estimated customers per calendar year, quarter and month, for each cell and for all (NULL)."""
    months = combined(days, "h3_res7", F.trunc("application_date", "month").alias("month"))
    year = F.year("month").cast("string")
    periods = F.array(year, F.concat(year, F.lit("-Q"), F.quarter("month")), F.date_format("month", "yyyy-MM"))
    by_cell = combined(months.withColumn("period", F.explode(periods)), "h3_res7", "period")
    everywhere = combined(by_cell, "period").withColumn("h3_res7", F.lit(None).cast("string"))
    return by_cell.unionByName(everywhere).select("h3_res7", "period", "applications", estimated_customers().alias("approx_customers"))
