"""Removal of passages repeated across documents, by windows of three lines or of fewer long ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexledger.llm.words import word_count
from hexledger.storage import stored


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                             window: int = 3, long: int = 50) -> DataFrame:
    """Remove lines covered by a window of consecutive lines seen earlier in the corpus.

    Every run of ``window`` lines with content is hashed; lines are compared
    without blanks around them, and lines without content are skipped. The
    first occurrence of a window, by key and then position, stays. Each later
    one covers its lines, and the union of covered lines is removed, so
    overlapping windows remove a long repeated passage once and whole. A
    document with fewer lines than a window counts as one window. Fewer
    consecutive lines are a window too if they have at least ``long`` words
    together, so a long paragraph is found whatever lines are around it.
    Passages that begin or end within a line are not cut out of it.

    Replaces ``text`` by what is left (empty if all of it is repeated) and
    adds ``n_lines`` (lines of the original) and ``removed`` (ascending
    numbers of the removed lines, from 0), replacing columns of those names.
    Null texts stay null with 0 lines; empty texts stay empty. Rows with the
    same key count as one document for choosing the first occurrence and
    lose the same lines; null keys are never a later occurrence.
    """
    lines = F.split(F.col(text), "\n")
    hashed = F.transform(lines, lambda line, i: F.struct(i.alias("line"), F.xxhash64(F.trim(line)).alias("h"),
                                                         (F.length(F.trim(line)) > 0).alias("full"),
                                                         word_count(line).alias("words")))
    filled = F.filter(hashed, lambda x: x["full"])
    windows = _windows(window)
    few = [_windows(size, long) for size in range(1, window)]
    short = F.array(F.struct(F.xxhash64(F.lit("short"), F.to_json(F.col("filled.h"))).alias("h"),
                             F.col("filled.line").alias("lines")))
    found = (docs.where(F.col(key).isNotNull())
             .select(F.col(key).alias("key"), filled.alias("filled"))
             .where(F.size("filled") > 0)
             .select("key", F.inline(F.concat(F.when(F.size("filled") < window, short).otherwise(windows), *few))))
    found = stored(found, "line-windows")

    place = F.struct("key", "lines")
    first = (found.groupBy("h").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where(F.col("n") > 1).select("h", "first"))
    later = found.join(stored(first, "line-firsts"), "h").where(place > F.col("first"))
    covered = (later.select("key", F.explode("lines").alias("line")).distinct()
               .groupBy("key").agg(F.sort_array(F.collect_list("line")).alias("covered")))
    # Hashing the small side spares sorting the texts.
    covered = stored(covered.withColumnRenamed("key", "covered_key"), "line-covered")

    added = (text, "n_lines", "removed")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    removed = F.coalesce("covered", F.array().cast("array<int>"))
    kept = F.transform(F.array(F.split("body", "\n")), lambda lines: _without(lines, F.col("covered")))[0]
    return (docs.select(row.alias("row"), F.col(key).alias("key"), F.col(text).alias("body"))
            .join(covered.hint("shuffle_hash"), F.col("key") == F.col("covered_key"), "left")
            .select("row", F.struct(
                F.when(F.col("covered").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n")).alias(text),
                F.when(F.col("body").isNull(), 0).otherwise(F.size(F.split("body", "\n"))).alias("n_lines"),
                removed.alias("removed")).alias("new"))
            .select("row.*", "new.*"))


def _without(lines: Column, removed: Column) -> Column:
    """The lines between the removed ones, whose numbers ascend; one pass over the text."""
    def between(at: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(removed, i - 1) + 1)
        return F.slice(lines, start + 1, at - start)

    after = F.array_max(removed) + 1
    return F.concat(F.flatten(F.transform(removed, between)), F.slice(lines, after + 1, F.size(lines) - after))


def _windows(size: int, least: int = 0) -> Column:
    """All runs of ``size`` consecutive lines with content that have ``least`` words together."""
    shifted = [F.slice(F.col("filled"), i + 1, F.greatest(F.size("filled") - size + 1, F.lit(0))) for i in range(size)]
    runs = F.arrays_zip(*[s.alias(f"w{i}") for i, s in enumerate(shifted)])
    parts = lambda z: [z[f"w{i}"] for i in range(size)]
    if least:
        runs = F.filter(runs, lambda z: sum(p["words"] for p in parts(z)) >= least)
    return F.transform(runs, lambda z: _window(parts(z)))


def _window(parts: list[Column]) -> Column:
    return F.struct(F.xxhash64(*[p["h"] for p in parts]).alias("h"),
                    F.array(*[p["line"] for p in parts]).alias("lines"))
