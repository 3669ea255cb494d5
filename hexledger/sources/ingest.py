"""Loading raw deliveries into stored tables: declared schemas, key checks, atomic replace."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hexledger.operators.spatial import hex_index
from hexledger.session import shared_folder
from hexledger.sources import schemas
from hexledger.sources.descriptions import TABLE_DESCRIPTIONS, column_description
from hexledger.sources.tables import current_applications, latest_versions, repeated_apart, without_resends


class KeyViolation(ValueError):
    """A key column is NULL or repeated."""


def check_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when ``key`` is NULL or repeated; a distributed check, nothing collected but counts."""
    row = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"),
                 (F.count(F.lit(1)) - F.count_distinct(key) - F.count_if(F.col(key).isNull())
                  ).alias("repeats")).first()
    if row["nulls"] or row["repeats"]:
        raise KeyViolation(f"{table}.{key}: {row['nulls']} NULL and {row['repeats']} repeated values")


def open_schema(spark: SparkSession, database: str) -> str:
    """The folder of the schema, which is created under the shared folder if missing."""
    if not spark.catalog.databaseExists(database):
        where = shared_folder(spark, f"warehouse/{database}-{uuid4().hex}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{where}'")
    return spark.catalog.getDatabase(database).locationUri


def write_rows(df: DataFrame, name: str, database: str) -> str:
    """Write the rows of a table to a new folder of the schema and return it; readers see no change yet."""
    folder = f"{open_schema(df.sparkSession, database)}/{name}-{uuid4().hex}"
    df.write.parquet(folder, compression="zstd")
    return folder


def point_table(spark: SparkSession, name: str, database: str, folder: str, schema: StructType) -> DataFrame:
    """Let a stored table, new or not, show the rows in ``folder``: one catalog change unless its columns differ.

    The catalog keeps descriptions of the table and its columns.
    """
    full = f"{database}.{name}"
    if spark.catalog.tableExists(full):
        if [(f.name, f.dataType) for f in spark.table(full).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(full)
            return spark.table(full)
        spark.sql(f"DROP TABLE {full}")
    described = StructType([StructField(f.name, f.dataType, True, {"comment": column_description(f.name)})
                            for f in schema])
    return spark.catalog.createTable(full, path=folder, source="parquet", schema=described,
                                     description=TABLE_DESCRIPTIONS.get(name, f"Report {name}."))


def write_table(df: DataFrame, name: str, database: str) -> DataFrame:
    """Replace a stored table, which ``df`` may itself read, and return the new one.

    A stop before the catalog change leaves the old table whole, and readers
    of the old rows can finish.
    """
    return point_table(df.sparkSession, name, database, write_rows(df, name, database), df.schema)


def merge_delivery(name: str, kept: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored rows with a new delivery of the same table; loading a delivery twice changes nothing.

    Later versions of an application replace earlier ones, and repayments are
    added unless they are exact resends. In the other tables a delivered row
    replaces the one with its key.
    """
    if name == "applications":
        return latest_versions(kept.unionByName(hex_index(latest_versions(delivered))))
    if name == "repayments":
        return without_resends(kept.unionByName(delivered))
    key = schemas.KEYS[name]
    return kept.join(delivered.select(key), key, "left_anti").select(*kept.columns).unionByName(ingest_keyed(delivered, name))


def ingest_applications(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current applications with grid cells, and a one-row load report.

    The report counts rows read, resends of a version and superseded versions.
    """
    once, more = repeated_apart(raw, ["application_id"])
    current = hex_index(once.unionByName(current_applications(more)))
    # Applications delivered once are distinct as they are.
    parts = more.agg(F.count("*").alias("rows_read"), F.count_distinct("application_id", "ingested_at").alias("_distinct_rows"),
                     F.count_distinct("application_id").alias("applications")).unionByName(
        once.agg(F.count("*").alias("rows_read"), F.count_if(F.col("application_id").isNotNull() & F.col("ingested_at").isNotNull()).alias("_distinct_rows"),
                 F.count("application_id").alias("applications")))
    report = parts.agg(*[F.sum(c).alias(c) for c in parts.columns]).select("rows_read", (F.col("rows_read") - F.col("_distinct_rows")).alias("resent"),
             (F.col("_distinct_rows") - F.col("applications")).alias("superseded"), "applications")
    return current, report


def ingest_repayments(raw: DataFrame, loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repayments without exact resends, and a count of rows whose loan is unknown."""
    rows = without_resends(raw)
    unknown = (rows.join(loans.select("loan_id"), "loan_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("unknown_loan_rows")))
    return rows, unknown


def ingest_keyed(raw: DataFrame, table: str) -> DataFrame:
    """Rows unchanged after checking the table's key; raises ``KeyViolation`` otherwise."""
    check_key(raw, schemas.KEYS[table], table)
    return raw


def ingest_reference_tables(provinces: DataFrame, products: DataFrame) -> DataFrame:
    """Check the province and product tables and return (table_name, rows)."""
    check_key(provinces, "province", "provinces")
    check_key(products, "product_id", "loan_products")
    bad = provinces.where(~F.col("center_lat").between(-90, 90) | ~F.col("center_lon").between(-180, 180)
                          | F.col("center_lat").isNull() | F.col("center_lon").isNull()).limit(1).count()
    if bad:
        raise ValueError("a province centre lies outside the valid coordinate range")
    return (provinces.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("provinces").alias("table_name"), "rows")
            .unionByName(products.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("loan_products").alias("table_name"), "rows")))
