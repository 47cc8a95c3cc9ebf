"""Term counts of documents, also of repeated ids and of rows without words."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import explode_token_counts
from quarry.plans import docs

ONCE = [(1, "b a b, A"), (2, "a"), (3, None), (4, ""), (5, " .. "), (6, "Été a_1 a_1 x"), (None, "a c")]
TWICE = [*ONCE, (1, "b c"), (2, "a"), (None, "a")]


def _store(spark, rows, path) -> str:
    spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("made"), "n_chars": F.length("text").cast("long")}).write.parquet(f"{path}/documents.parquet")
    return str(path)


def _counts(rows) -> Counter:
    split = {"b a b, A": "b a b a", "Été a_1 a_1 x": "t a_1 a_1 x", " .. ": ""}
    return Counter((i, w) for i, text in rows for w in split.get(text, text or "").split())


def test_tokens_are_counted_per_row(spark):
    df = spark.createDataFrame([(1, ["b", "a", "b"]), (1, ["b"]), (2, []), (3, None)], "id int, t array<string>")
    got = explode_token_counts(df, F.col("t"), ["id"]).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1), (1, "b", 1), (1, "b", 2)]


@pytest.mark.parametrize("rows", [ONCE, TWICE])
def test_tfidf_adds_up_the_rows_of_a_document(spark, tmp_path, rows):
    got = docs.doc_tfidf(spark, _store(spark, rows, tmp_path)).collect()
    assert {(r.doc_id, r.term): r.tf for r in got} == _counts(rows) and len(got) == len(_counts(rows))


def test_tfidf_neither_groups_nor_sorts_all_terms_of_all_documents(spark, tmp_path):
    plan = docs.doc_tfidf(spark, _store(spark, ONCE, tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "keys=[term" in plan and "keys=[doc_id" not in plan
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan


@pytest.mark.parametrize("rows", [ONCE, TWICE])
def test_vocabulary_counts_add_up_the_rows_of_a_document(spark, tmp_path, rows):
    got = docs.doc_term_counts(spark, _store(spark, rows, tmp_path)).collect()
    assert {(r.doc_id, r.term): r["count"] for r in got} == {k: n for k, n in _counts(rows).items() if k[1] in {r.term for r in got}}
    # "b" has two rows, but both are of one document.
    assert {(r.term, r.term_index) for r in got} == ({("a", 0), ("c", 1)} if rows is TWICE else {("a", 0)})


def test_vocabulary_is_learned_without_grouping_all_terms_of_all_documents(spark, tmp_path):
    plan = docs.doc_term_counts(spark, _store(spark, ONCE, tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [term" in plan and "Aggregate [doc_id#" in plan
    assert all("term_index" in line for line in plan.splitlines() if "Aggregate [doc_id" in line)
