"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, scaled by its quality weight
(Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
A source is taken in key order until its token budget is used. A budget above
the source's size first takes complete epochs, then the fraction left over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexledger.storage import slice_count, stored


def prose_share(text: Column) -> Column:
    """A quality weight from 0.1 to 1: the share of letters and blanks in a text."""
    prose = F.length(F.regexp_replace(text, r"[^\p{L} ]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(prose, F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Token targets for ``sizes`` (source, source_size): one row per source.

    Sources in code-point order, null last, take ``weights`` in turn,
    repeating. They divide ``share`` times the total size by weight; a target
    stops at ``max_epochs`` times its source's size and the excess goes to
    the others by weight, until no target is above its limit.
    """
    number = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    most = F.col("source_size") * float(max_epochs)
    weighted = (sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(number) - 1) % len(weights) + 1))
                .withColumn("most", most))
    # Sources reach their limit in the order of limit per weight. The level is
    # what each unit of weight gets once all that reach theirs have stopped.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (weighted.withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("most", F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, *, size: Column, quality: Column, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, max_epochs: int = 2, source: str = "source", key: str = "doc_id",
                seed: int = 29) -> DataFrame:
    """How often the mix takes each document, as ``copies`` (0 to ``max_epochs``).

    ``size`` is a document's tokens and ``quality`` its weight in the draw (at
    least 0.01 is assumed; higher is taken sooner). Adds ``source_size``,
    ``target`` and ``copies``, replacing columns of those names. The taken
    tokens of a source differ from its target by at most half of the document
    at the cut. The draw hashes ``key``, so reruns agree.

    A null source is a source of its own. Rows equal in key and quality are
    taken or left together. Documents without tokens weigh nothing and may be
    taken. An empty table stays empty.

    The cut is found from totals per slice of the key range, then within the
    one slice it falls into; no source is gathered or sorted as a whole, and
    the documents themselves are never shuffled.
    """
    slices = slice_count(docs)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(2**53)
    draw = -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(0.01))
    drawn = stored(docs.select(F.col(source).alias("source"), size.cast("long").alias("size"), draw.alias("draw")),
                   "mix-draws")
    sliced = drawn.withColumn("slice", _slice(F.col("draw"), slices))
    totals = stored(sliced.groupBy("source", "slice").agg(F.sum("size").alias("size")), "mix-slices")
    targets = source_targets(totals.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_epochs)
    epochs = F.least(F.lit(max_epochs), F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    targets = stored(targets.withColumn("epochs", epochs.cast("int"))
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    running = Window.partitionBy("source").orderBy("slice")
    edge = (totals.withColumn("before", F.sum("size").over(running) - F.col("size"))
            .withColumnRenamed("source", "of").withColumnRenamed("size", "slice_size")
            .join(targets, F.col("of").eqNullSafe(F.col("source")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("slice_size")))
            .select("of", F.col("slice").alias("cut_slice"), "before", "rest"))
    edge = stored(edge, "mix-edges")
    within = (sliced.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("cut_slice")))
              .groupBy("of", "cut_slice", "before", "rest", "draw").agg(F.sum("size").alias("size")))
    upto = Window.partitionBy("of").orderBy("draw")
    middle = F.col("before") + F.sum("size").over(upto) - F.col("size") / 2
    cut = (within.withColumn("middle", middle).groupBy("of", "cut_slice")
           .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("cut_draw")))
    plan = stored(targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select(F.struct("source", "source_size", "target", "epochs", "cut_slice", "cut_draw").alias("plan")),
                  "mix-plan")

    # Without a cut the rest covers the whole source (or nothing of an empty one).
    own = _slice(F.col("draw"), slices)
    chosen = F.when(F.col("plan.cut_slice").isNull(), F.col("plan.epochs") < max_epochs).otherwise(
        (own < F.col("plan.cut_slice"))
        | ((own == F.col("plan.cut_slice")) & F.coalesce(F.col("draw") <= F.col("plan.cut_draw"), F.lit(False))))
    added = ("source_size", "target", "copies")
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row")
    return (docs.select(kept, F.col(source).alias("source"), draw.alias("draw"))
            .join(plan, F.col("source").eqNullSafe(F.col("plan.source")))
            .select("row.*", "plan.source_size", "plan.target",
                    (F.col("plan.epochs") + chosen.cast("int")).alias("copies")))


def _slice(draw: Column, slices: int) -> Column:
    """The slice of a key: e / (1 + e) spreads exponential keys over 0 to 1 in their order."""
    return F.floor(draw / (1 + draw) * slices)
