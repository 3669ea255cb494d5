"""Ordered work per key that stays spread over tasks when a few keys hold very many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task can well take in order.
BUSY = 100_000


def busy_days(rows: DataFrame, keys: Sequence[str], time: str, busy: int = BUSY) -> DataFrame:
    """Add ``_day``: the day of ``time`` for keys with over ``busy`` rows, NULL for all others.

    Work by key and ``_day`` then has no huge group, and only busy keys need
    their days put together. At most one key in ``busy`` rows is busy, so the
    list of them is small. Rows without a key are dropped.
    """
    known = rows.dropna(subset=list(keys))
    many = known.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > busy).select(*keys, F.lit(True).alias("_busy"))
    day = F.coalesce(F.to_date(time), F.lit("0001-01-01").cast("date"))
    return known.join(F.broadcast(many), list(keys), "left").withColumn("_day", F.when(F.col("_busy"), day))
