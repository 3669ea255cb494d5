"""From raw documents to training shards.

Each stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
``documents`` table and ``sf_dir`` is the folder of all tables. All but the
last return those columns, so stages can be run, stored and resumed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.llm import decontamination, language_id, mixing, sharding, simhash
from hexledger.llm.words import word_count
from hexledger.storage import stored

SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled documents teach."""
    model = language_id.fit(docs)
    return language_id.identify(docs, model).where(~F.col("rejected")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    groups = simhash.near_duplicate_groups(docs, shingle=3, most_bits=2)
    copies = stored(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    leaks = stored(found.select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share of the training mix; a document taken twice has two rows."""
    text = F.col("text")
    mixed = mixing.mix_sources(docs, size=word_count(text), quality=mixing.prose_share(text))
    taken = mixed.where(F.col("copies") > 0).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*docs.columns)


def dealt_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each row and its slot there; every shard holds the same mixture."""
    return sharding.interleave_into_shards(docs, SHARDS)


STAGES = [
    ("language identification", known_language),
    ("near-copies", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_to_targets),
    ("sharding", dealt_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
