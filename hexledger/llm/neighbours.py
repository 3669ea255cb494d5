"""Partition trees with overlap: rows closer than a given reach share a leaf.

Every level of the tree measures all rows on one scale (a distance or a
projection) and cuts them in two. A row just above the cut also visits the
lower side, because a partner may lie there. Each pair within reach then meets
in exactly one leaf in which the two are not visitors of the same level.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value
from hexledger.storage import stored


def spread(high: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves that rows belong to or visit: (row, leaf, visits).

    ``high`` (rows by levels) says which side of each cut a row is on and
    ``near`` which rows above a cut are within reach of it. ``visits`` has a
    bit for each level at which a copy visits the lower side.
    """
    row = np.arange(len(high))
    leaf = np.zeros(len(high), dtype=np.int64)
    visits = leaf.copy()
    for level in range(high.shape[1]):
        guest = near[row, level]
        leaf, visits, row = (
            np.concatenate([2 * leaf + high[row, level], 2 * leaf[guest]]),
            np.concatenate([visits, visits[guest] | (1 << level)]),
            np.concatenate([row, row[guest]]))
    return row, leaf, visits


def in_blocks(copies: DataFrame, item: str, most: int) -> DataFrame:
    """Add ``one`` and ``other`` so that no group of (leaf, one, other) holds over about 2 * ``most`` rows.

    The rows of a larger leaf are dealt into parts, and each pair of parts is
    a group of its own (``part`` tells a row's part). Groups with ``one`` =
    ``other`` hold one part.
    """
    crowded = (copies.groupBy("leaf").count().where(F.col("count") > most)
               .select(F.col("leaf").alias("crowded"), F.ceil(F.col("count") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (copies.join(stored(crowded, "crowded-leaves"), F.col("leaf") == F.col("crowded"), "left")
             .withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1))))
    return (dealt.withColumn("one", F.least("part", "with")).withColumn("other", F.greatest("part", "with"))
            .drop("crowded", "parts", "with"))


def merge(root: np.ndarray, linked: np.ndarray) -> None:
    """Put the components of all ``linked`` rows under the smallest of their roots."""
    roots = np.unique(root[linked])
    if len(roots) > 1:
        root[np.isin(root, roots[1:])] = roots[0]


ship_by_value(__name__)
