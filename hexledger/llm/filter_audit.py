"""What each quality filter removes, alone and beside the others, by the potential of the removal game.

A coalition of filters removes the documents that fail any of its filters.
The potential of a coalition (Hart and Mas-Colell, "Potential, value and
consistency", 1989) follows from those of the coalitions with one filter less.
A filter's Shapley value is the potential of all filters less the potential
without that filter.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexledger.llm.words import GAP

#: The filters of ``count_failures``; a document's ``failed`` has bit i set if it fails the i-th.
FILTERS = "ABCDE"


def quality_failures(text: Column) -> Column:
    """Bits 0 to 3: under 50 words, under 65% distinct words, over 5% capitals, a markup sign."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, GAP), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = (F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words), 100 * capitals > 5 * F.length(text), F.rlike(text, F.lit("[#$%&*|]")))
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per source (``part``), failed filters, good label and toxic label.

    The fifth filter removes copies: of identical texts, one with the smallest
    ``doc_id`` passes. Copies are counted together per source and label before
    they meet, so a text copied very often needs no large group. Null texts
    and sources count as empty; null ids come last. A document is good or
    toxic if any of its labels says so; labels without a document are ignored.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), quality_failures(F.col("text")).alias("failed"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    no = F.lit(False)
    alike = (rows.join(known, "doc_id", "left")
             .groupBy("content", "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    order = F.row_number().over(Window.partitionBy("content").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic"))
    passing = F.when(order == 1, 1).otherwise(0)
    copies = 1 << FILTERS.index("E")
    return (alike.withColumn("passing", passing)
            .select("part", "good", "toxic", F.inline(F.array(
                F.struct(F.col("failed"), F.col("passing").cast("long").alias("n")),
                F.struct((F.col("failed") + copies).alias("failed"), (F.col("n") - F.col("passing")).alias("n")))))
            .groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")))


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Each filter's effect at each step of every order of the filters, per part.

    ``counts`` has documents (``n``) per ``part``, ``failed``, ``good`` and
    ``toxic``; ``filters`` gives each bit of ``failed`` a letter. All figures
    are differences between coalitions. ``shapley`` is the filter's Shapley
    value times the number of orders, a whole number. A part without failures
    has zeros; no counts give no rows.
    """
    orders = factorial(len(filters))
    coalitions = range(1 << len(filters))

    def removed(where: Column = F.lit(True)) -> Column:
        """Documents that each coalition removes."""
        return F.array(*[F.sum(F.when(where & (F.col("failed").bitwiseAND(c) != 0), F.col("n")).otherwise(0)) for c in coalitions])

    games = (counts.groupBy("part").agg(F.sum("n").alias("documents"), removed().alias("removed_by"),
                                        removed(F.col("good")).alias("good_by"), removed(F.col("toxic")).alias("toxic_by"))
             .withColumn("potential", _potentials(F.col("removed_by"), len(filters), orders)))
    steps = (games.withColumn("filter_order", F.explode(F.lit(["".join(order) for order in permutations(filters)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("after", _coalition(F.left("filter_order", "step"), filters))
             .withColumn("before", _coalition(F.left("filter_order", F.col("step") - 1), filters))
             .withColumn("one", F.col("after") - F.col("before")))
    everyone = coalitions[-1]

    def without(values: str) -> Column:
        return F.get(values, F.lit(everyone)) - F.get(values, everyone - F.col("one"))

    def gained(values: str) -> Column:
        return F.get(values, "after") - F.get(values, "before")

    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.get("removed_by", "after")).alias("kept"),
        gained("removed_by").alias("removed"), (F.get("removed_by", "one") - gained("removed_by")).alias("redundant"),
        without("removed_by").alias("unique_fails"), gained("good_by").alias("good_lost"),
        gained("toxic_by").alias("toxic_lost"), without("potential").alias("shapley"))


def _coalition(letters: Column, filters: str) -> Column:
    return sum((F.when(F.contains(letters, F.lit(name)), 1 << bit).otherwise(0) for bit, name in enumerate(filters)), F.lit(0))


def _potentials(worth: Column, filters: int, scale: int) -> Column:
    """The potential of every coalition times ``scale``, each from those with one filter less.

    With the factorial of ``filters`` as scale, every division is exact.
    """
    def add(known: Column, coalition: Column) -> Column:
        smaller = sum((F.when(coalition.bitwiseAND(1 << bit) != 0, F.get(known, coalition - (1 << bit))).otherwise(0)
                       for bit in range(filters)), scale * F.get(worth, coalition))
        return F.array_append(known, F.call_function("div", smaller, F.bit_count(coalition)))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), add)
