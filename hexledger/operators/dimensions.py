"""Calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def dim_date(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)),
                                                      F.to_date(F.lit(end)))).alias("d"))
    return dim_date_from(days, "d")


def dim_date_from(days: DataFrame, col: str, *keep: str) -> DataFrame:
    """Calendar attributes of the dates in ``col``, beside the columns to ``keep``."""
    d = F.col(col)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("long").alias("date_key"),
        d.alias("calendar_date"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"), F.date_format(d, "yyyy-MM").alias("year_month"), *keep)


def dim_date_for(apps: DataFrame) -> DataFrame:
    """Calendar covering whole years from the first to the last application date."""
    span = apps.agg(F.min("application_date").alias("lo"), F.max("application_date").alias("hi"))
    days = span.select(F.explode(F.sequence(F.trunc("lo", "year"),
                                            F.date_sub(F.add_months(F.trunc("hi", "year"), 12), 1)))
                       .alias("d"))
    return dim_date_from(days, "d")
