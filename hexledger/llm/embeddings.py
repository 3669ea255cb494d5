"""Near-duplicate embeddings, by counting collisions of many projections."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value
from hexledger.llm.neighbours import in_blocks, merge
from hexledger.operators.graph import connected_components
from hexledger.storage import stored

#: Rows that a leaf should hold on average, and rows compared at once.
LEAF = 1500
AT_ONCE = 256

#: Projections counted, and the half-width of a window as a multiple of what a
#: projection of the longest allowed difference deviates by. ``RECALL`` is the
#: share of pairs at the similarity limit that shall meet in a leaf, and the
#: share of those that shall have enough collisions.
PROJECTIONS = 16
WINDOW = 1.5
RECALL = 0.999


def collisions_needed(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that a pair at the similarity limit reaches with probability ``recall``.

    The difference of the pair's projections is normal, so each projection
    collides independently with the same probability.
    """
    p = math.erf(window / math.sqrt(2))
    tail, needed = 0.0, projections + 1
    while tail < recall:
        needed -= 1
        tail += math.comb(projections, needed) * p**needed * (1 - p) ** (projections - needed)
    return needed


def trees_needed(levels: int, similarity: float, recall: float = RECALL) -> int:
    """How many trees bring a pair at the similarity limit together at least once with probability ``recall``.

    A cut through the origin separates two vectors with a probability in
    proportion to their angle, whatever the other vectors are.
    """
    together = (1 - math.acos(similarity) / math.pi) ** levels
    return 1 if levels == 0 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def near_duplicate_vectors(vectors: DataFrame, *, key: str = "vec_id", embedding: str = "embedding",
                           similarity: float = 0.95) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` and ``component_id``.

    Vectors are linked if their cosine is at least ``similarity``, computed in
    double precision. ``n_links`` counts the other vectors linked directly,
    and ``component_id`` is the smallest key reachable through links, the
    vector's own included. Null and zero vectors, vectors with null or
    non-finite components and rows with a null key link with nothing; nor do
    vectors of different lengths.

    Equal vectors are merged first and count with their number. Several trees
    cut the rest by the signs of random projections, so that close vectors
    share a leaf of at least one. In a leaf, each vector counts how often
    another falls into the window around it on further sorted projections;
    pairs with enough collisions are verified. Links found are exact; a pair
    just at the limit is missed with a probability of about 0.2%, closer ones
    less. The number of trees grows slowly with the rows (about n^0.15).
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = (F.col("key").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.exists("vector", lambda x: x != 0))
    good = rows.where(usable)
    distinct = stored(good.groupBy("vector").agg(F.min("key").alias("first"), F.count("*").alias("copies")),
                      "distinct-vectors")
    found = stored(_links(distinct, similarity), "vector-links")
    edges = found.where(F.col("item") != F.col("root")).select(F.col("item").alias("u"), F.col("root").alias("v"))
    groups = connected_components(vectors.sparkSession, edges)
    counts = found.groupBy("item").agg(F.sum("links").alias("links"))
    own = (distinct.select("vector", "first", "copies")
           .join(counts, F.col("first") == F.col("item"), "left")
           .join(groups, F.col("first") == F.col("node"), "left")
           .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                   F.coalesce("label", "first").alias("component_id")))
    own = stored(own, "vector-groups")
    linked = good.join(own, "vector").select("key", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("key", key)


def _links(distinct: DataFrame, similarity: float) -> DataFrame:
    """(item, links, root) for the linked vectors of each leaf, with links weighted by copies."""
    levels = max(0, math.ceil(math.log2(max(distinct.count(), 1) / LEAF)))
    trees = trees_needed(levels, similarity)
    window = WINDOW * math.sqrt(2 - 2 * similarity)
    needed = collisions_needed()

    def units(column: pd.Series) -> np.ndarray:
        wide = np.stack(column.to_numpy()).astype(np.float64)
        wide /= np.abs(wide).max(1, keepdims=True)  # keeps squares of extreme values finite
        return wide / np.linalg.norm(wide, axis=1, keepdims=True)

    def directions(size: int) -> np.ndarray:
        """Random directions for vectors of a length: those that are counted, then those of the trees' cuts."""
        return np.random.default_rng(size).standard_normal((size, PROJECTIONS + trees * levels))

    @F.pandas_udf("array<long>")
    def leaves(column: pd.Series) -> pd.Series:
        """The leaf of each vector in every tree."""
        out = pd.Series([None] * len(column), index=column.index, dtype=object)
        for size, group in column.groupby(column.map(len)):
            above = units(group) @ directions(size)[:, PROJECTIONS:] > 0
            found = above.reshape(len(group), trees, levels) @ (1 << np.arange(levels, dtype=np.int64))
            out[group.index] = list(found + (np.arange(trees, dtype=np.int64) << levels))
        return out

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare_equal_lengths(same) for _, same in group.groupby(group["vector"].map(len))])

    def compare_equal_lengths(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("item")
        item, copies, part = (group[c].to_numpy() for c in ("item", "copies", "part"))
        across = group["one"].iloc[0] != group["other"].iloc[0]
        earlier = np.stack(group["leaves"].to_numpy())[:, :group["leaf"].iloc[0] >> levels]
        unit = units(group["vector"])
        projected = unit @ directions(unit.shape[1])[:, :PROJECTIONS]
        orders = [np.argsort(p) for p in projected.T]
        root, links = np.arange(len(item)), np.zeros(len(item), dtype=np.int64)
        for at in range(0, len(item), AT_ONCE):
            some = slice(at, at + AT_ONCE)
            hits = np.zeros((len(item[some]), len(item)), dtype=np.uint8)
            for order, p in zip(orders, projected.T, strict=True):
                first = np.searchsorted(p[order], p[some] - window, side="left")
                last = np.searchsorted(p[order], p[some] + window, side="right")
                for i, (a, b) in enumerate(zip(first.tolist(), last.tolist(), strict=True)):
                    hits[i, order[a:b]] += 1
            allowed = hits >= needed
            allowed &= np.arange(len(item))[None, :] > np.arange(at, at + len(hits))[:, None]
            if across:
                allowed &= part[some, None] != part[None, :]
            for i in np.flatnonzero(allowed.any(1)):
                others = np.flatnonzero(allowed[i])
                others = others[unit[others] @ unit[at + i] >= similarity]
                others = others[(earlier[others] != earlier[at + i]).all(1)]  # else an earlier tree has the pair
                if len(others):
                    links[at + i] += copies[others].sum()
                    links[others] += copies[at + i]
                    merge(root, np.append(others, at + i))
        linked = links > 0
        return pd.DataFrame({"item": item[linked], "links": links[linked], "root": item[root[linked]]})

    placed = (distinct.select(F.col("first").alias("item"), "copies", "vector", leaves("vector").alias("leaves"))
              .withColumn("leaf", F.explode("leaves")))
    return (in_blocks(placed, "item", 2 * LEAF).groupBy("leaf", "one", "other")
            .applyInPandas(compare, "item long, links long, root long"))


ship_by_value(__name__)
