"""Incremental refresh of stored fraud signals and the metric base after a batch of new rows.

A refresh recomputes only what the batch can change: the rows of customers
with new application versions (their travel legs), the device counts of
devices they used, and, for the metric base, the repayment totals of loans
with new repayments. Unchanged rows are carried over. Each refresh writes a
new version folder and then commits it by writing a small marker; a stop
before the marker leaves the previous version current, and re-running a
batch that is already merged changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.operators import loans as loan_ops
from hexledger.operators.metrics import METRIC_BASE_COLUMNS, metric_base
from hexledger.operators.signals import FRAUD_SIGNAL_COLUMNS, device_ring_flag, fraud_signals
from hexledger.sources.tables import latest_versions
from hexledger.storage import stored


class VersionedStore:
    """Tables under ``<root>/v<n>/<name>``, committed by an append-only log.

    A version is current once ``<root>/_commits/<n>`` has been written
    completely (Spark's ``_SUCCESS`` marker); the highest such ``n`` wins.
    Nothing is renamed or deleted, so a stop at any point leaves the last
    committed version readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        log = self._path(self.root + "/_commits")
        if not self._fs.exists(log):
            return 0
        done = [int(st.getPath().getName()) for st in self._fs.listStatus(log)
                if st.isDirectory() and self._fs.exists(self._path(st.getPath(), "_SUCCESS"))]
        return max(done, default=0)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v{self.version()}/{name}")

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the next version and return its rows; readers see no change before the commit."""
        path = f"{self.root}/v{self.version() + 1}/{name}"
        df.write.mode("overwrite").parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, tables: dict[str, DataFrame]) -> int:
        """Write the tables that the next version still lacks, then record it in the commit log."""
        nxt = self.version() + 1
        for name, df in tables.items():
            self.put(name, df)
        self.spark.createDataFrame([(nxt,)], "version int").coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.root}/_commits/{nxt}")
        return nxt


def _newer_versions(stored_apps: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that are newer than what is stored."""
    incoming = latest_versions(batch)
    known = stored_apps.select("application_id", F.col("ingested_at").alias("_stored_at"))
    return stored(incoming.join(known, "application_id", "left")
                  .where(F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at")))
                  .drop("_stored_at"), "newer-versions")


def init_signal_state(store: VersionedStore, apps: DataFrame, borrowers: DataFrame,
                      provinces: DataFrame) -> int:
    """Store the current applications and their full fraud signals as the first version."""
    cur = store.put("applications", latest_versions(apps))
    return store.commit({"signals": fraud_signals(cur, borrowers, provinces, keep_internal=True)})


def refresh_signals(store: VersionedStore, batch: DataFrame, borrowers: DataFrame,
                    provinces: DataFrame) -> DataFrame:
    """Merge a batch of application rows and refresh only the signal rows it can change."""
    stored_apps = store.read("applications")
    stored_sig = store.read("signals")
    changed = _newer_versions(stored_apps, batch)
    if changed.limit(1).count() == 0:
        return stored_sig.select(*FRAUD_SIGNAL_COLUMNS)
    merged = store.put("applications", latest_versions(stored_apps.unionByName(changed)))
    old = stored_apps.join(changed.select("application_id"), "application_id", "left_semi")
    touched = stored(changed.select("customer_id", "device_id").unionByName(old.select("customer_id", "device_id")).distinct(), "touched")
    customers = touched.select("customer_id").distinct()
    # Rows of affected customers: legs and everything else recomputed.
    cust_rows = stored(merged.join(customers, "customer_id", "left_semi"), "touched-rows")
    needed_devices = (cust_rows.select("device_id").unionByName(touched.select("device_id"))
                      .where(F.col("device_id").isNotNull()).distinct())
    counts = stored(device_ring_flag(merged.select("device_id", "customer_id").join(needed_devices, "device_id", "left_semi")), "device-counts")
    fresh = fraud_signals(cust_rows, borrowers, provinces, keep_internal=True, device_counts=counts)
    # Rows of other customers: only the counts of affected devices change.
    cols = stored_sig.columns
    new = {c: F.coalesce(F.col(f"_new.{c}"), F.col(c)).alias(c) for c in counts.columns if c != "device_id"}
    others = (stored_sig.join(customers, "customer_id", "left_anti")
              .join(counts.select("device_id", F.struct(*new).alias("_new")), "device_id", "left")
              .select(*[new.get(c, F.col(c)) for c in cols]))
    store.commit({"signals": others.unionByName(fresh.select(*cols))})
    return store.read("signals").select(*FRAUD_SIGNAL_COLUMNS)


def init_metric_state(store: VersionedStore, apps: DataFrame, borrowers: DataFrame, provinces: DataFrame,
                      products: DataFrame, loans: DataFrame, repayments: DataFrame) -> int:
    """Store current applications, distinct repayments and the metric base as the first version."""
    cur = store.put("applications", latest_versions(apps))
    reps = store.put("repayments", repayments.dropDuplicates(["repayment_id"]))
    return store.commit({"metric_base": metric_base(cur, borrowers, provinces, products, loans, reps)})


def refresh_metric_base(store: VersionedStore, app_batch: DataFrame, repayment_batch: DataFrame,
                        borrowers: DataFrame, provinces: DataFrame, products: DataFrame,
                        loans: DataFrame) -> DataFrame:
    """Merge new application versions and repayments; refresh the affected base rows.

    Rows of changed applications are rebuilt; rows of loans with new
    repayments get their repayment totals recomputed from all stored
    repayments of that loan. Repayment resends change nothing.
    """
    stored_apps = store.read("applications")
    stored_reps = store.read("repayments")
    base = store.read("metric_base")
    changed = _newer_versions(stored_apps, app_batch)
    new_reps = stored(repayment_batch.dropDuplicates(["repayment_id"]).join(stored_reps, "repayment_id", "left_anti"), "new-repayments")
    if changed.limit(1).count() == 0 and new_reps.limit(1).count() == 0:
        return base
    store.put("applications", latest_versions(stored_apps.unionByName(changed)))
    reps = store.put("repayments", stored_reps.unionByName(new_reps))
    # A changed version is newer than the stored one, so it is the current one.
    rows = metric_base(changed, borrowers, provinces, products, loans, reps)
    touched_loans = new_reps.select("loan_id").distinct()
    rollup = loan_ops.repayment_rollup(reps.join(touched_loans, "loan_id", "left_semi"))
    repaid = (base.where(F.col("loan_id").isNotNull())
              .join(changed.select("application_id"), "application_id", "left_anti")
              .join(touched_loans, "loan_id", "left_semi")
              .drop("repay_paid", "repay_due", "repay_ontime", "repay_total")
              .join(rollup, "loan_id", "left"))
    replaced = changed.select("application_id").unionByName(repaid.select("application_id"))
    out = (base.join(replaced, "application_id", "left_anti")
           .unionByName(rows.select(*METRIC_BASE_COLUMNS))
           .unionByName(repaid.select(*METRIC_BASE_COLUMNS)))
    store.commit({"metric_base": out})
    return store.read("metric_base")
