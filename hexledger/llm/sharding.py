"""Shards that each hold the corpus mixture, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexledger.storage import slice_count


def interleave_into_shards(docs: DataFrame, shards: int, *, source: str = "source",
                           key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Deal rows into ``shards`` shards that all match the mixture of sources.

    Rows are shuffled within their source by a seeded hash of ``key`` and
    ranked; a row's fractional rank is (rank - 0.5) / rows of its source.
    Sorting everything by fractional rank spreads each source evenly over the
    whole order, which is then cut into equal runs. Shard sizes differ by at
    most one row.

    Adds ``shard`` and ``slot`` (gapless from 0 in each shard), replacing
    columns of those names; all other columns pass through. A null source is
    a source of its own. Rows with equal or null keys are dealt like any
    others, in no fixed order among themselves. An empty table stays empty.

    Ranks come from slices of the hash range: only one row per source and
    slice meets in a running total, so a source with a third of all rows is
    spread over all tasks.
    """
    slices = slice_count(docs)
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.col(source).isNull().alias("no_source"),
        F.shiftrightunsigned(hashed, 1).alias("draw"),
        F.expr(f"shiftright(shiftrightunsigned({_sql_hash(key, seed)}, 33) * {slices}L, 31)").alias("slice"))
    per_slice = rows.groupBy("source", "no_source", "slice").agg(F.count("*").alias("n"))
    of_source = Window.partitionBy("source", "no_source")
    before = of_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select("source", "no_source", "slice",
                               F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                               F.sum("n").over(of_source).alias("of_source"))
    in_slice = Window.partitionBy("source", "no_source", "slice").orderBy("draw")
    ranked = (rows.join(offsets, ["source", "no_source", "slice"])
              .withColumn("rank", F.col("before") + F.row_number().over(in_slice)))

    # The number of rows of a source whose fractional rank lies before a cut
    # follows from the source's size alone, so the overall order needs no count.
    sources = per_slice.groupBy("source", "no_source").agg(F.sum("n").alias("n"))
    cuts = (sources.withColumn("cut", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
            .groupBy("cut")
            .agg(F.sum(F.expr(f"((2 * n * cut + {slices - 1}) div {slices}) div 2")).alias("start"),
                 F.sum("n").alias("total")))
    by_fraction = Window.partitionBy("cut").orderBy(
        (F.col("rank") - 0.5) / F.col("of_source"), "source", "no_source", "rank")
    placed = (ranked.withColumn("cut", F.expr(f"((2 * rank - 1) * {slices}) div (2 * of_source)"))
              .join(cuts, "cut")
              .withColumn("place", F.col("start") + F.row_number().over(by_fraction) - 1)
              .withColumn("shard", F.expr(f"(place * {shards}) div total").cast("int")))
    slot = F.expr(f"place - (shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", slot.cast("long").alias("slot"))


def _sql_hash(key: str, seed: int) -> str:
    return f"xxhash64({seed}, `{key}`)"
