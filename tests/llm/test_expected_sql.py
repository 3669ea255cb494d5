"""Corpus queries return the same rows as their SQL, on the sample and on made-up odd rows."""

from pathlib import Path

import duckdb
import pytest

from hexledger.llm import exact_dedup, queries, source_divergence
from hexledger.llm.sql import expected_sql

LONG = "Lorem ipsum dolor sit amet, consectetur adipiscing elit. " * 30

# Made up for the test: nulls, empty texts, texts that differ only in gaps or only at the end, and repeated rows.
ODD = [(n, text, lang, source, 0) for n, (text, lang, source) in enumerate([
    (None, None, None), ("", "en", "a"), (" \n\t ", "en", ""), (" ", "en", "a"), ("one  two\nthree", "en", "a"),
    ("one two three", "en", "b"), ("one two three ", None, "b"), ("ONE two three", "en", "b"), (LONG + "x", "de", "a"), (LONG + "y", "de", "a"),
    (LONG + "x", "de", None), (" nbsp é ſ K 😀 $ MORE", "fr", "c"), ("a\x0bb\x0cc\x1fd", "fr", "c"), *[("same WORDS & signs " * 20, "en", "hot")] * 30,
    *[(f"word{n} common été " * 9, "es", f"s{n % 3}") for n in range(40)], ("no terms: 1 2 3", "xx", "lone")])]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "odd", "empty"])
def location(request, spark, tmp_path_factory):
    if request.param.endswith("_dir"):
        return request.getfixturevalue(request.param)
    where = str(tmp_path_factory.mktemp(request.param))
    odd = request.param == "odd"
    (spark.createDataFrame(ODD if odd else [], "doc_id long, text string, lang string, source string, n_chars long")
     .coalesce(2).write.parquet(f"{where}/documents.parquet"))
    labels = [(4, 1, 1), (5, 0, None), (13, 1, 0), (999, 1, 1)] if odd else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


@pytest.mark.parametrize("query, name", [
    (queries.filter_interactions, "filter_interactions"), (queries.source_differences, "source_divergence"),
    (queries.exact_copies, "exact_copies")])
def test_query_matches_sql(spark, location, query, name, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 500)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        files = Path(f"{location}/{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files / '*.parquet' if files.is_dir() else files}')")
    want = con.sql(expected_sql(name))
    found = query(spark, location)
    assert found.columns == want.columns
    assert sorted(map(tuple, found.collect())) == sorted(want.fetchall())


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = "Über alles, ÜBER   under1und2under ".encode() * 50
    whole = source_divergence.term_counts(text)
    monkeypatch.setattr(source_divergence, "BLOCK", 7)
    assert source_divergence.term_counts(text) == whole
    assert whole["under".encode()] == 100 and whole["Über".encode()] == 100 and whole["alles".encode()] == 50


def test_one_row_of_each_text_is_kept(spark):
    """Repeated and null keys, and columns named like those that are added."""
    rows = [(1, "a b", 7), (1, "a  b", 8), (None, "a\tb", 9), (None, None, 1), (None, "", 2), (3, "c", 3)]
    found = exact_dedup.mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string, kept int").withColumnRenamed("kept", "row")
                                          .selectExpr("*", "row AS kept", "row AS whole", "row AS size"))
    found = found.collect()
    assert {(r["row"], r["keep_id"], r["group_size"]) for r in found} == {
        (7, 1, 3), (8, 1, 3), (9, 1, 3), (1, None, 2), (2, None, 2), (3, 3, 1)}
    assert sorted(r["group_size"] for r in found if r["kept"]) == [1, 2, 3]
    assert all(r["whole"] == r["row"] for r in found)
