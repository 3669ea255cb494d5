"""Reading the lending book and the cleaning every job shares."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexledger.sources import schemas
from hexledger.storage import stored as written


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    ``location`` is a folder holding ``<name>.parquet``. Declaring the schema
    skips inference and keeps column types stable across deliveries.
    """
    return spark.read.schema(schemas.RAW[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


def current_applications(apps: DataFrame) -> DataFrame:
    """Keep the latest delivery (greatest ``ingested_at``) of each application.

    Resent copies are identical, so any one of them serves. A top-1 row number
    lets Spark trim each group before the shuffle.
    """
    w = Window.partitionBy("application_id").orderBy(F.col("ingested_at").desc())
    return (apps.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .drop("_version"))


#: Repeated keys that every task can well hold.
FEW_KEYS = 1_000_000


def repeated_apart(rows: DataFrame, columns: Sequence[str], few: int = FEW_KEYS) -> tuple[DataFrame, DataFrame]:
    """Rows whose values in ``columns`` occur once, and all others.

    Only hashes of the values are shuffled. Equal hashes of different values
    put rows with the others, which does no harm there. With over ``few``
    repeated hashes nothing is gained, and all rows are among the others.
    """
    keyed = rows.withColumn("_key", F.xxhash64(*columns))
    repeated = written(keyed.groupBy("_key").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("_key"), "repeated-keys")
    if repeated.count() > few:
        return rows.where(F.lit(False)), rows
    once, more = (keyed.join(F.broadcast(repeated), "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    return once, more


def latest_versions(apps: DataFrame, few: int = FEW_KEYS) -> DataFrame:
    """The same rows as ``current_applications``, for jobs that store them.

    Most applications are delivered once, so only the others are moved to be compared.
    """
    once, more = repeated_apart(apps, ["application_id"], few)
    return once.unionByName(current_applications(more))


def without_resends(repayments: DataFrame, few: int = FEW_KEYS) -> DataFrame:
    """The same rows as ``distinct_repayments``, for jobs that store them; only rows that may be resends are moved."""
    once, more = repeated_apart(repayments, repayments.columns, few)
    return once.unionByName(distinct_repayments(more))


def distinct_repayments(repayments: DataFrame) -> DataFrame:
    """Drop exact resends: rows equal in every column count once."""
    return repayments.dropDuplicates()


@dataclass
class LendingBook:
    """The tables of one lending book, read lazily.

    ``location`` is a folder of raw deliveries or, with ``stored=True``, the
    schema that the ingest jobs wrote: applications there are already reduced
    to current versions with grid cells, and repayments have no resends.
    ``newer`` has tables that take the place of stored ones.
    """

    spark: SparkSession
    location: str
    stored: bool = False
    newer: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        if name in self.newer:
            return self.newer[name]
        if self.stored:
            return self.spark.table(f"{self.location}.{name}")
        return load_table(self.spark, self.location, name)

    @property
    def provinces(self) -> DataFrame:
        return self.raw("provinces")

    @property
    def products(self) -> DataFrame:
        return self.raw("loan_products")

    @property
    def borrowers(self) -> DataFrame:
        return self.raw("borrowers")

    def settled(self, add: Callable[[DataFrame], DataFrame] = lambda apps: apps) -> LendingBook:
        """This book with its current applications written out, for jobs that read them several times.

        ``add`` gives them further columns, which are then worked out once.
        """
        if self.stored or "current" in self.newer:
            return self
        return replace(self, newer=self.newer | {"current": written(add(latest_versions(self.raw("applications"))), "current-applications")})

    @property
    def applications(self) -> DataFrame:
        """Current applications: one row per application id."""
        if "current" in self.newer:
            return self.newer["current"]
        if self.stored:
            return self.raw("applications")
        return current_applications(self.raw("applications"))

    @property
    def loans(self) -> DataFrame:
        return self.raw("loans")

    @property
    def repayments(self) -> DataFrame:
        """Repayments with exact resends dropped."""
        if self.stored:
            return self.raw("repayments")
        return distinct_repayments(self.raw("repayments"))

    @property
    def device_counts(self) -> DataFrame | None:
        """Applications and customers per device, as counted when the applications were stored."""
        if self.stored and ("device_counts" in self.newer or self.spark.catalog.tableExists(f"{self.location}.device_counts")):
            return self.raw("device_counts")
        return None
