"""Exact copies by progressive refinement: length, then a hash of the beginning, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexledger.llm.marks import mark, with_marks
from hexledger.llm.words import GAP
from hexledger.storage import stored


def single_spaced(text: Column) -> Column:
    """The text with each run of blanks, tabs and line breaks as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def mark_exact_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", beginning: int = 1000) -> DataFrame:
    """Find texts that are identical apart from the length and kind of their gaps.

    One scan takes each text's length and a hash of its first ``beginning``
    characters. A text alone in both has no copy. The second scan hashes only
    the other texts whole. What it must know about them is one bit each, in a
    table of fixed size that every task holds; two texts can share a bit,
    which costs a hash too many and changes no result. Texts themselves are
    never shuffled.

    Returns all columns but ``text``, with ``keep_id`` (the smallest key of
    the text's group), ``group_size`` and ``kept`` in place of columns of
    those names. Exactly one row of each group is kept: that with the smallest
    key, any one of them if the key repeats, and one with a null key only if
    the group has no other. Null texts count as empty. An empty table gives
    an empty result.
    """
    body = single_spaced(F.col(text))
    start = F.xxhash64(F.length("body"), F.xxhash64(F.left("body", F.lit(beginning)))).alias("start")
    shared = docs.select(body.alias("body")).select(start).groupBy("start").count().where(F.col("count") > 1).select("start")

    added = ("keep_id", "group_size", "kept")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, *added)])
    rows = (docs.select(others.alias("row"), F.col(key).alias("key"), body.alias("body"))
            .select("row", "key", "body", start))
    rows = with_marks(rows, "start", mark(shared)).select(
        "row", F.struct(F.col("key").isNull().alias("last"), "key", F.monotonically_increasing_id().alias("n")).alias("place"),
        F.when(F.col("marked"), F.sha2("body", 256)).alias("whole"))
    rows = stored(rows, "hashed-texts")

    groups = (rows.where(F.col("whole").isNotNull()).groupBy("whole")
              .agg(F.min("place").alias("first"), F.count("*").alias("size")).where(F.col("size") > 1))
    first = F.coalesce("first", "place")
    return (rows.where(F.col("whole").isNotNull()).join(stored(groups, "copied-texts"), "whole", "left")
            .unionByName(rows.where(F.col("whole").isNull()), allowMissingColumns=True)
            .select("row.*", first["key"].alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (first["n"] == F.col("place.n")).alias("kept")))
