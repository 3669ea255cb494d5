"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hexledger.session import shared_folder


def stored(df: DataFrame, name: str, *, by: str | None = None) -> DataFrame:
    """Write ``df`` as a table under ``spark.checkpoint.dir`` and return a reader of it.

    Later steps reuse the rows instead of recomputing them, a lost executor
    costs nothing already written, and the planner knows the table's true
    size: it broadcasts only what is small, and can split a large key in a
    join. Each call writes a new folder. Readers that select values of the
    column ``by`` read only those rows.
    """
    path = shared_folder(df.sparkSession, f"tables/{name}-{uuid4().hex}")
    df.write.parquet(path, partitionBy=by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def slice_count(df: DataFrame) -> int:
    """How many slices to cut an ordered group into: one per shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
