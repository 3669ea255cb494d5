"""Every operator on rows with nulls, empty texts, copies and clashing columns, and on empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hexledger.llm import (decontamination, embeddings, language_id, language_model, line_dedup, mixing, secrets,
                           sharding, simhash, toxicity)
from hexledger.llm.words import word_count

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, key string, slice int, draw double, size long, found string, covered int")
PROSE = "the quick brown fox jumps over the lazy dog while seven green birds sing\nin the old oak\nby the river"


def _row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, len(text or ""), "r", "k", 1, 0.5, 7, "f", 3)


ROWS = [
    _row(1, PROSE), _row(1, PROSE), _row(2, PROSE), _row(3, None), _row(4, ""), _row(5, " \n\t "),
    _row(None, PROSE), _row(None, None, None, None), _row(6, PROSE + " again", None, None),
    _row(7, "ein kleiner hund läuft über die grüne wiese und bellt laut", "de", "b"),
    _row(8, "1234 5678 !!", "en", "b"), _row(9, "word " * 60000, "en", "b"), _row(10, "😀 é ſ K", "en", ""),
]


@pytest.fixture(params=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)


def _same_rows(out, docs, *added):
    """All input rows come back with their own columns, and with the added ones."""
    out = out.cache()
    assert set(added) <= set(out.columns)
    own = [c for c in docs.columns if c in out.columns and c not in added]
    assert out.select(own).exceptAll(docs.select(own)).count() == 0
    assert out.count() == docs.count()
    return out.collect()


def test_near_duplicate_groups(docs):
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r["component_id"] for r in found if r["doc_id"] in (1, 2, None)} <= {1, 3}
    assert {r["component_id"] for r in found if r["doc_id"] in (3, 4, 5)} <= {3}


def test_secrets(docs):
    for r in _same_rows(secrets.find_secrets(docs), docs, "spans", "base_sha256", "n_hex"):
        assert r["spans"] == "" and r["n_assign"] == 0


def test_mixing(docs):
    mixed = mixing.mix_sources(docs, size=word_count(F.col("text")), quality=mixing.prose_share(F.col("text")))
    rows = _same_rows(mixed, docs, "source_size", "target", "copies")
    assert all(0 <= r["copies"] <= 2 for r in rows)
    assert len({r["target"] for r in rows if r["source"] is None}) <= 1


def test_languages(docs):
    model = language_id.fit(docs)
    for r in _same_rows(language_id.identify(docs, model), docs, "lang_pred", "score", "rejected"):
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] != "und") == letters and 0 <= r["score"] <= 1
        assert letters or r["rejected"]


def test_shards(docs):
    rows = _same_rows(sharding.interleave_into_shards(docs, 4), docs, "shard", "slot")
    slots = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert not rows or max(map(len, slots)) - min(map(len, slots)) <= 1


def test_probabilities(docs):
    tokenizer = open(language_model.default_tokenizer(), "rb").read()
    counts = language_model.count_words(docs)
    model = language_model.fit_attention(docs, tokenizer)
    scored = language_model.score_texts(docs, counts, model, tokenizer).collect()
    assert len(scored) == docs.count()
    for r in scored:
        assert r["n_known"] == r["n_tokens"] >= 1 and r["score"] < 0 and r["base_score"] < 0


def test_toxicity(docs):
    labelled = docs.withColumn("toxic", F.when(F.col("doc_id") < 7, 0).when(F.col("doc_id") == 7, 1))
    for r in _same_rows(toxicity.score_toxicity(docs, toxicity.fit(labelled, labelled)), docs, "score"):
        assert 0 <= r["score"] <= 1


def test_benchmark_passages(docs, spark):
    items = spark.createDataFrame([(1, PROSE), (2, None), (3, ""), (None, PROSE), (4, "too short")],
                                  "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert {r["doc_id"] for r in found} == ({1, 2, 6, None} if docs.count() else set())
    assert {r["item_id"] for r in found} == ({1, None} if docs.count() else set())


def test_repeated_passages(docs):
    rows = line_dedup.remove_repeated_passages(docs).collect()
    assert len(rows) == docs.count()
    left = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    if rows:
        assert left[1]["text"] == PROSE and left[2]["text"] == "" and left[2]["removed"] == [0, 1, 2]
        assert left[3]["text"] is None and left[4]["text"] == "" and left[5]["text"] == " \n\t "


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.1]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    schema = "vec_id long, embedding array<float>"
    found = {r["vec_id"]: (r["n_links"], r["component_id"])
             for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), None: (0, None)} | {i: (0, i) for i in range(4, 11)}
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_pipeline_stages(docs, spark, sample_dir):
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, plain, sample_dir).columns == plain.columns
        stage(spark, plain, sample_dir).collect()
