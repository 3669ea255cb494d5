"""Benchmark passages in training documents, found by spaced-seed hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexledger.llm.marks import mark, with_marks
from hexledger.llm.words import words
from hexledger.storage import stored

#: Word offsets that a seed compares; the offsets left out may differ. Any
#: stretch of 12 words with at most 2 substitutions holds a match of one of them.
SEEDS = ((0, 1, 2, 3, 5), (0, 1, 2, 4, 7))

#: Items under this many words may have one substitution; the words before or after it fill the short seed.
SHORT, SHORT_SEED = 9, (0, 1, 2)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text", stretch: int = 12,
                            most_changed: int = 2) -> DataFrame:
    """Documents that repeat a passage of a benchmark item: (key, item, start, matched).

    Texts and items are compared as lower-case words. Fixed masks hash words
    at chosen offsets and ignore those between, for every position of both
    sides; equal hashes align a document with an item. An alignment counts if
    some ``stretch`` consecutive words around the hit have at most
    ``most_changed`` substitutions (items shorter than that are compared
    whole, allowing the same share of substitutions). ``start`` is the
    position in the document of the item's first word (negative when the
    document begins inside the item) and ``matched`` the number of equal words.

    Documents send only the seeds that may occur in the benchmark through the
    join; words are fetched afterwards, for documents with a hit. So neither a
    large benchmark nor a long text needs a plan of its own.

    One row per document, item and alignment. Null and empty texts match
    nothing, and so do items under 5 words. Rows with
    equal keys are reported as one document. Items with equal texts are all
    reported.
    """
    items = stored(benchmark.select(F.col(item).alias("item"), _hashes(F.col(item_text)).alias("item_words")).where(F.size("item_words") >= 5),
                   "benchmark-items")
    short = items.where(F.size("item_words") < SHORT)
    own = _seeded(items.where(F.size("item_words") >= SHORT).select("item", "item_words"), SEEDS)
    seeds = SEEDS
    if short.limit(1).count():
        own, seeds = own.unionByName(_seeded(short, (SHORT_SEED,))), (*SEEDS, SHORT_SEED)
    own = stored(own.select(F.col("seed").alias("item_seed"), "item", F.col("at").alias("item_at")), "benchmark-seeds")

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    placed = _seeded(texts.select("key", _hashes(F.col("text")).alias("words")), seeds)
    hits = stored(with_marks(placed, "seed", mark(own.select("item_seed"))).where("marked")
                  .join(own, F.col("seed") == F.col("item_seed"))
                  .select(F.col("key").alias("hit"), "item", (F.col("at") - F.col("item_at")).alias("start")).distinct(), "benchmark-hits")
    found = stored(hits.select(F.col("hit").alias("found")).distinct(), "documents-hit")
    hits = (texts.join(found, F.col("key").eqNullSafe(F.col("found")), "left_semi").select("key", _hashes(F.col("text")).alias("doc_words"))
            .join(hits, F.col("key").eqNullSafe(F.col("hit")))
            .join(items.withColumnRenamed("item", "of"), F.col("item").eqNullSafe(F.col("of"))))
    begin = F.greatest(-F.col("start"), F.lit(0))
    length = F.least(F.size("item_words") - begin, F.size("doc_words") - F.greatest("start", F.lit(0)))
    # Only the aligned words leave this stage, not the whole document.
    aligned = hits.select(
        "key", "item", "start", F.size("item_words").alias("item_size"),
        F.slice("item_words", begin + 1, length).alias("a"),
        F.slice("doc_words", F.greatest("start", F.lit(0)) + 1, length).alias("b"))
    equal = F.zip_with("a", "b", lambda x, y: (x == y).cast("int"))
    span = F.least(F.lit(stretch), F.col("item_size"))
    needed = F.ceil(span * (stretch - most_changed) / stretch)
    starts = F.sequence(F.lit(1), F.size("equal") - F.col("span") + 1)
    close = F.exists(starts, lambda i: _sum(F.slice("equal", i, F.col("span"))) >= F.col("needed"))
    return (aligned.withColumn("equal", equal).withColumn("span", span).withColumn("needed", needed)
            .where(F.when(F.size("equal") >= F.col("span"), close))
            .groupBy(F.col("key").alias(key), F.col("item").alias(item), "start")
            .agg(F.max(_sum(F.col("equal"))).alias("matched")))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _seeded(rows: DataFrame, seeds: tuple[tuple[int, ...], ...]) -> DataFrame:
    """The first column with each position (``at``) of the word hashes in the second, and each ``seed`` that fits there.

    The hashes are zipped with themselves once per offset, so that row i has words i, i + 1, ...
    """
    first, hashes = rows.columns
    offsets = sorted({k for seed in seeds for k in seed})
    shifted = [F.slice(hashes, k + 1, F.size(hashes)).alias(f"w{k}") for k in offsets]
    zipped = F.arrays_zip(F.sequence(F.lit(0), F.size("w0") - 1).alias("at"), *[F.col(f"w{k}") for k in offsets])
    placed = (rows.where(F.size(hashes) > 0).select(first, *shifted)
              .select(first, F.inline(zipped).alias("at", *[f"w{k}" for k in offsets])))
    # Equal offsets hash alike wherever a seed stands in the list.
    hashed = [F.when(F.col(f"w{seed[-1]}").isNotNull(), F.xxhash64(F.lit(seed[-1]), *[F.col(f"w{k}") for k in seed])) for seed in seeds]
    return placed.select(first, "at", F.explode(F.array(*hashed)).alias("seed")).where(F.col("seed").isNotNull())
