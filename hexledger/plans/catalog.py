"""The installed lending mart: its descriptions, published reports, checks and removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.plans.audit import row_counts
from hexledger.sources.descriptions import TABLE_DESCRIPTIONS
from hexledger.sources.ingest import write_table


def data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, column_name, data_type, description) for every column and table of the stored book."""
    rows = []
    for table in [t for t in TABLE_DESCRIPTIONS if t != "dim_date"]:
        full = f"{database}.{table}"
        rows.append((table, None, None, spark.catalog.getTable(full).description))
        rows += [(table, f.name, f.dataType.simpleString().lower(), f.metadata["comment"])
                 for f in spark.table(full).schema]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "description string")


def publish(reports: dict[str, DataFrame], database: str) -> None:
    """Store every report in the schema under its stable name."""
    for name, df in reports.items():
        write_table(df, name, database)


def count_rows(spark: SparkSession, database: str, reports: list[str]) -> DataFrame:
    """(obj, n) for every stored table and report, sorted by name."""
    return row_counts({name: spark.table(f"{database}.{name}") for name in [*TABLE_DESCRIPTIONS, *reports]})


def uninstall(spark: SparkSession, database: str) -> None:
    """Drop the schema with all its tables, reports and stored data; a missing schema is no error."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def reconcile(spark: SparkSession, database: str) -> DataFrame:
    """Compare each published report's total with the stored rows it was made from.

    One row per check: ``table_total``, ``report_total`` and whether they agree.
    """
    one, fraud = F.lit(1), F.col("is_fraud")
    checks = {
        "disbursed": ("loans", F.col("principal_amount"), "ls_disbursement_by_month", "total_disbursed_idr"),
        "applications": ("applications", one, "ls_fraud_by_month", "applications"),
        "fraud_amount": ("applications", F.when(fraud, F.col("requested_amount")),
                         "ls_fraud_by_month", "fraud_amount_idr"),
        "distance": ("fraud_signals", one, "ls_distance_bands", "applications"),
        "origin": ("fraud_signals", F.when(F.col("app_province").isNotNull(), 1),
                   "ls_fraud_by_province", "applications"),
        "hotspots": ("fraud_signals", F.when(fraud & F.col("h3_res7").isNotNull(), 1),
                     "ls_fraud_hotspots", "fraud_applications"),
        "rings": ("fraud_signals", F.when(F.col("device_ring_flag"), 1), "ls_fraud_rings", "num_applications"),
        "travel": ("fraud_signals", F.when(F.col("impossible_travel_flag"), 1), "ls_impossible_travel", None),
    }

    def total(table: str, value, name: str) -> DataFrame:
        return spark.table(f"{database}.{table}").select(value.cast("long").alias("v")).agg(
            F.coalesce(F.sum("v"), F.lit(0)).alias(name))

    sides = None
    for check, (table, value, report, column) in checks.items():
        for side in (total(table, value, "table_total").withColumn("report_total", F.lit(None).cast("long")),
                     total(report, F.col(column) if column else one, "report_total")
                     .withColumn("table_total", F.lit(None).cast("long"))):
            side = side.select(F.lit(check).alias("check"), "table_total", "report_total")
            sides = side if sides is None else sides.unionByName(side)
    return (sides.groupBy("check").agg(F.max("table_total").alias("table_total"), F.max("report_total").alias("report_total"))
            .withColumn("agrees", F.col("table_total") == F.col("report_total")))
