"""A table that a stream keeps current by rewriting only the parts that each batch touches.

Rows are dealt into buckets by a hash of their key. A batch writes its
buckets anew under its own id, then a small list of where each bucket now
stands. Rows of the batch before stay readable until then, so a batch that is
stopped and run again gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexledger.streaming.feeds import batch_ids, is_folder


class BucketedTable:
    """Current rows by bucket of ``key``; ``buckets`` stays the same for the life of the table."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str, buckets: int = 64):
        self.spark, self.folder, self.schema, self.key, self.buckets = spark, folder, schema, key, buckets

    def bucket(self, key: str | None = None) -> Column:
        return F.pmod(F.xxhash64(key or self.key), F.lit(self.buckets)).cast("int")

    def touched(self, *keys: DataFrame) -> list[int]:
        """The buckets of all keys in the given one-column frames; at most ``buckets`` numbers."""
        found = None
        for frame in keys:
            numbers = frame.select(self.bucket(frame.columns[0]).alias("bucket"))
            found = numbers if found is None else found.unionByName(numbers)
        return sorted(r["bucket"] for r in found.distinct().collect())

    def read(self, before: int | None = None, only: Sequence[int] | None = None) -> DataFrame:
        """Rows as they stood before a batch, or now; ``only`` limits them to some buckets."""
        places = {b: n for b, n in self._places(before).items() if only is None or b in only}
        folders = [f"{self.folder}/rows/batch_id={n}/bucket={b}" for b, n in places.items()]
        folders = [f for f in folders if is_folder(self.spark, f)]  # a bucket without rows has none
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, buckets: Sequence[int], batch_id: int) -> None:
        """Make ``rows`` the whole content of ``buckets``.

        Rebalancing gives each bucket few files, and a bucket with a very busy key several tasks.
        """
        (rows.select(*self.schema.names, self.bucket().alias("bucket")).hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.folder}/rows/batch_id={batch_id}"))
        places = self._places(batch_id) | dict.fromkeys(buckets, batch_id)
        (self.spark.createDataFrame(list(places.items()), "bucket int, batch long").coalesce(1).write.mode("overwrite")
         .parquet(f"{self.folder}/places/batch_id={batch_id}"))

    def _places(self, before: int | None) -> dict[int, int]:
        """The batch that last wrote each bucket."""
        done = [n for n in batch_ids(self.spark, f"{self.folder}/places") if before is None or n < before]
        if not done:
            return {}
        return {r["bucket"]: r["batch"] for r in self.spark.read.parquet(f"{self.folder}/places/batch_id={max(done)}").collect()}
