"""SimHash near-duplicates, found with vantage-point trees over fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value
from hexledger.llm.neighbours import in_blocks, merge, spread
from hexledger.operators.graph import connected_components
from hexledger.storage import stored

#: Rows that a leaf of a tree should hold, leaves of the usual tree, and rows compared at once.
LEAF = 500
LEAVES = 8
AT_ONCE = 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 majority votes over the hashes of a text's word shingles; 0 without words.

    Words are separated by blanks, tabs or line breaks, ASCII capitals are
    lowered, and repeated shingles vote repeatedly. A text of fewer words is
    one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    span = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-span]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[span - 1:] - 1).tolist(), strict=True)],
                      dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def near_duplicate_groups(docs: DataFrame, *, text: str = "text", key: str = "doc_id", shingle: int = 3,
                          most_bits: int = 2) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (a signed long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits, and ``component_id`` is the smallest key reachable through links,
    the document's own included. Null texts and texts without words share
    fingerprint 0. Rows with a null key are grouped like others but never name
    a group; a group of only such rows has a null ``component_id``.

    Equal fingerprints are merged first, so copies cost nothing further. The
    others are put into buckets by blocks of their bits, and each bucket has a
    tree that cuts it by the Hamming distance to one vantage fingerprint per
    level, at the median. By the triangle inequality, two fingerprints
    within ``most_bits`` differ by no more than that in any such distance, so
    only those just above a cut are compared with the other side.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    prints = stored(docs.select(F.col(key).alias("key"), hashed(text).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    links = _links(distinct.select("fingerprint"), most_bits)
    groups = connected_components(docs.sparkSession, links)
    named = stored(distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")), "labelled")
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id")).withColumnRenamed("label", "of")
    member = stored(named.join(stored(smallest, "smallest-keys"), F.col("label") == F.col("of"))
                    .select(F.col("fingerprint").alias("print"), "component_id"), "members")
    return (prints.join(member, F.col("fingerprint") == F.col("print"))
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def _links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Edges (u, v) that connect all fingerprints within ``most_bits`` of each other.

    Each leaf returns one edge per linked fingerprint, to the smallest one of
    its component there, instead of every pair.
    """
    placed = stored(_bucketed(distinct, most_bits), "fingerprint-buckets")
    large = stored(placed.groupBy("bucket").count().where(F.col("count") > 2 * LEAVES * LEAF)
                   .select(F.col("bucket").alias("large"), F.ceil(F.log2(F.col("count") / LEAF)).cast("int").alias("deep")),
                   "large-buckets")
    usual = min(LEAVES, max(distinct.count() // LEAF, 1)).bit_length() - 1
    levels = max(usual, large.agg(F.max("deep")).first()[0] or 0)
    vantage = np.array([r[0] for r in distinct.orderBy(F.xxhash64("fingerprint")).limit(levels).collect()], np.int64)
    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(v)))) for v in vantage]
    medians = distinct.agg(*[F.percentile_approx(d, 0.5) for d in distances]).first() if levels else ()
    cuts = np.array(list(medians), dtype=np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for deep, rows in batch.groupby("deep"):
                prints = rows["fingerprint"].to_numpy()
                distance = np.bitwise_count((prints[:, None] ^ vantage[None, :deep]).view(np.uint64)).astype(np.int64)
                above = distance > cuts[:deep]
                row, leaf, visits = spread(above, above & (distance <= cuts[:deep] + most_bits))
                yield pd.DataFrame({"fingerprint": prints[row], "bucket": rows["bucket"].to_numpy()[row],
                                    "leaf": leaf, "visits": visits})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("fingerprint")
        prints, visits, part = (group[c].to_numpy() for c in ("fingerprint", "visits", "part"))
        across = group["one"].iloc[0] != group["other"].iloc[0]
        root = np.arange(len(prints))
        for at in range(0, len(prints), AT_ONCE):
            some = slice(at, at + AT_ONCE)
            close = np.bitwise_count((prints[some, None] ^ prints[None, at:]).view(np.uint64)) <= most_bits
            close &= (visits[some, None] & visits[None, at:]) == 0
            if across:
                close &= part[some, None] != part[None, at:]
            close[np.arange(len(close)), np.arange(len(close))] = False
            for i in np.flatnonzero(close.any(1)):
                merge(root, np.append(np.flatnonzero(close[i]) + at, i + at))
        linked = root != np.arange(len(root))
        return pd.DataFrame({"u": prints[linked], "v": prints[root[linked]]})

    deep = placed.join(large, F.col("bucket") == F.col("large"), "left").select(
        "fingerprint", "bucket", F.coalesce("deep", F.lit(usual)).alias("deep"))
    copies = stored(deep.mapInPandas(place, "fingerprint long, bucket long, leaf long, visits long")
                    .select("fingerprint", F.xxhash64("bucket", "leaf").alias("leaf"), "visits"), "fingerprint-leaves")
    return (in_blocks(copies, "fingerprint", 4 * LEAF).groupBy("leaf", "one", "other")
            .applyInPandas(compare, "u long, v long"))


def _bucketed(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Fingerprints in buckets, one for the value of each of ``most_bits`` + 1 blocks of bits.

    Two fingerprints within ``most_bits`` agree fully in at least one block.
    The number of buckets grows with that of fingerprints, so that a bucket
    holds about as many at every size.
    """
    edges = [64 * k // (most_bits + 1) for k in range(most_bits + 2)]
    buckets = max(1, (most_bits + 1) * distinct.count() // (LEAVES * LEAF))
    blocks = [F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
              for low, high in zip(edges, edges[1:])]
    values = [F.pmod(F.xxhash64(F.lit(k), block), F.lit(buckets)) for k, block in enumerate(blocks)]
    return distinct.select("fingerprint", F.explode(F.array_distinct(F.array(*values))).alias("bucket"))


ship_by_value(__name__)
