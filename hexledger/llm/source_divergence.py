"""How the sources of each language differ in their words, by counts from a byte-translating tokenizer."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value
from hexledger.storage import stored

#: Lowers A-Z and blanks every other ASCII character that isn't a letter.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Bytes split at once; longer texts are cut between terms.
BLOCK = 1 << 20

#: A task sends its counts on once it holds this many.
HELD = 200_000

#: Shares (sources times terms) compared at once.
CELLS = 1 << 18

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])


def source_divergence(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the term shares of every (language, source) group with its language and the other sources.

    Terms are runs of letters and non-ASCII characters. A language keeps those
    in at least ``least_docs`` of its documents. A group's share of a term is a
    whole number of billionths, smoothed so that it is never 0; two shares p
    and q differ by floor((p - q)^2 / (p + q)).

    Returns (lang, source, part, item, value, rank). In part ``pair`` each
    other source of the language has the sum of the differences over all
    kept terms. Part ``term`` has the ``top`` terms that the group uses more
    than its language does. Nulls count as empty text. A group without terms has
    pairs but no terms; a language that keeps no term has pairs of value 0.
    An empty table gives no rows.
    """
    named = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"),
                        F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    counts = stored(named.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
                    .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "source-term-counts")
    terms = stored(counts.where(F.col("term") != "").groupBy("lang", "term")
                   .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("used"))
                   .where(F.col("docs") >= least_docs), "kept-terms")
    used = terms.select("lang", "term", "in_lang", F.inline("used"))

    sizes = (counts.select("lang", "source").distinct()
             .join(used.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
             .join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_size")), "lang", "left")
             .fillna(0, ["size", "terms", "lang_size"]))
    groups = stored(sizes.withColumn("unused", _share(F.lit(0), F.col("size"))), "source-sizes")

    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("size")))
    return _terms(shares, top).unionByName(_pairs(shares, groups))


def _share(count: Column, size: Column) -> Column:
    """1 + floor(billion * (count + 2) / (size + 2 * terms)), exact for counts of any size; 1 without terms."""
    part = (count + 2).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.when(F.col("terms") > 0, F.call_function("div", part, (size + 2 * F.col("terms")).cast("decimal(28,0)")) + 1).otherwise(1)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))


def _terms(shares: DataFrame, top: int) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    more = (shares.withColumn("q", _share(F.col("in_lang"), F.col("lang_size"))).where(p > q)
            .select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value")))
    return _ranked(more, "term").where(F.col("rank") <= top)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair of sources of a language, summed over blocks of its terms."""
    sources = F.count("*").over(Window.partitionBy("lang"))
    blocks = stored(groups.withColumn("blocks", F.greatest(F.ceil(F.col("terms") * sources / CELLS), F.lit(1)).cast("int")), "source-blocks")
    everywhere = blocks.select("lang", "source", "unused", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    present = (shares.join(blocks.select("lang", "source", "blocks"), ["lang", "source"])
               .select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "p"))
    sums = (present.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
            .applyInPandas(_compare, "lang string, source string, item string, value long"))
    return _ranked(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _compare(present: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources over one block of terms, in whole numbers."""
    names = pd.Index(sources["source"])
    column, terms = pd.factorize(present["term"])
    share = np.repeat(sources["unused"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    share[names.get_indexer(present["source"]), column] = present["p"]
    rows = []
    for at, name in enumerate(names):
        others = np.delete(share, at, axis=0)
        value = ((others - share[at]) ** 2 // (others + share[at])).sum(axis=1)
        rows.append(pd.DataFrame({"source": name, "item": names.delete(at), "value": value}))
    return pd.concat(rows).assign(lang=sources["lang"].iloc[0])[["lang", "source", "item", "value"]]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group; an empty term stands for the group itself."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = term_counts(text)
            counts[lang, source].update(found)
            docs[lang, source].update([b"", *found])
            if sum(map(len, docs.values())) > HELD:
                yield from _held(counts, docs)
    yield from _held(counts, docs)


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    clean = text.translate(TERMS)
    counts: Counter = Counter()
    at = 0
    while at < len(clean):
        cut = clean.find(b" ", at + BLOCK)
        end = cut if cut >= 0 else len(clean)
        counts.update(clean[at:end].split())
        at = end
    return counts


def _held(counts: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    """Hand over what was counted so far and start anew."""
    for (lang, source), holding in docs.items():
        terms = list(holding)
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()),
            pa.array([counts[lang, source][term] for term in terms], pa.int64()), pa.array(holding.values(), pa.int64())], schema=COUNTS)
    counts.clear()
    docs.clear()


ship_by_value(__name__)
