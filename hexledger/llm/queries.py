"""The text and embedding operators applied to a folder of tables.

Each function takes (spark, location) and returns one row per document or
vector, ready to be checked or joined back by id.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.llm import (decontamination, embeddings, exact_dedup, filter_audit, language_id, language_model, line_dedup, mixing,
                           secrets, sharding, simhash, source_divergence, toxicity)
from hexledger.llm.words import word_count


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _fold(count: int) -> Column:
    """The fold of a document, from its id; unlike a random split it never changes."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % count, F.lit(-1))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The links and the group of near-equal vectors of every embedding."""
    groups = embeddings.near_duplicate_vectors(_table(spark, location, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def secrets_found(spark: SparkSession, location: str) -> DataFrame:
    """Named values, access keys, hex strings and random-looking strings in every document."""
    return secrets.find_secrets(_table(spark, location, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from three of four labelled ones."""
    docs = _table(spark, location, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(_fold(4) != 2))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .withColumn("held_out", _fold(4) == 2)
            .select("doc_id", "held_out", "lang_pred", "score", "bits", "rejected"))


def document_probabilities(spark: SparkSession, location: str) -> DataFrame:
    """How probable every document is to a language model of nine documents in ten."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    training = docs.where(_fold(10) != 0)
    tokenizer = Path(language_model.default_tokenizer()).read_bytes()
    counts = language_model.count_words(training)
    model = language_model.fit_attention(training, tokenizer)
    return (language_model.score_texts(docs, counts, model, tokenizer)
            .select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
                    F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five labelled ones."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    labels = _table(spark, location, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels.where(_fold(5) != 0))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """Words the training mix takes from each document, at 150% of the corpus size."""
    docs = _table(spark, location, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), mixing.prose_share(F.col("text")).alias("quality"))
    mixed = mixing.mix_sources(docs, size=F.col("size"), quality=F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "source")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Each document's place in 24 shards that all hold the corpus mixture."""
    text = F.col("text")
    docs = _table(spark, location, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.interleave_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def benchmark_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the benchmark items whose passages it repeats."""
    docs = _table(spark, location, "documents")
    found = decontamination.find_benchmark_passages(docs, _table(spark, location, "benchmark"))
    items = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                        F.max("matched").alias("most_matched"))
    return (docs.select("doc_id").join(items, "doc_id", "left")
            .select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
                    F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
                    F.coalesce("most_matched", F.lit(0)).alias("most_matched")))


def passages_removed(spark: SparkSession, location: str) -> DataFrame:
    """Documents without the passages that an earlier document already holds."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs)


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of the filters."""
    counts = filter_audit.count_failures(_table(spark, location, "documents"), _table(spark, location, "labels"))
    return filter_audit.filter_interactions(counts)


def source_differences(spark: SparkSession, location: str) -> DataFrame:
    """How far the words of each source are from its language and from the other sources."""
    return source_divergence.source_divergence(_table(spark, location, "documents"))


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the one that stays for its text, and a digest of the text."""
    docs = _table(spark, location, "documents").select(
        "doc_id", "text", F.sha2(exact_dedup.single_spaced(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
