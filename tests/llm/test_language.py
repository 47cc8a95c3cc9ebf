"""Languages: pieces equal those of a plain search, and texts that weren't learned from are recognised."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import language
from quarry.sources.tables import read_table


def plain_pieces(text: bytes, sample: bytes) -> int:
    """Cut off the longest piece that lies within a passage of the sample, or one byte, until nothing is left."""
    passages, n = sample.split(b"\n"), 0
    for at in range(0, len(text), language.STRETCH):
        rest = text[at:at + language.STRETCH]
        while rest:
            size = 1
            while size < len(rest) and any(rest[:size + 1] in p for p in passages):
                size += 1
            rest, n = rest[size:], n + 1
    return n


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abé\n", max_size=40), min_size=1, max_size=3), st.lists(st.text("abcé", max_size=30), min_size=1, max_size=6))
def test_pieces_equal_a_plain_search(samples, texts):
    got = language.count_pieces(pa.array(texts), samples)
    assert got.tolist() == [[plain_pieces(t.encode(), s.encode()) for s in samples] for t in texts]


def test_long_texts_are_cut_as_a_whole():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("ab c"), n)) for n in (5000, 0, 1024, 1025, 3)]
    sample = "".join(rng.choice(list("ab c"), 300))
    got = language.count_pieces(pa.array(["skipped", *texts])[1:], [sample])
    assert got[:, 0].tolist() == [plain_pieces(t.encode(), sample.encode()) for t in texts]


def test_recognises_texts_it_has_not_seen(spark, data_root):
    got = language.document_languages(spark, f"{data_root}/sf0.01")
    truth = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    seen = got.join(truth, "doc_id").where("held_out")
    n, right = seen.agg(F.count("*"), F.sum((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert n > 200 and right >= 0.97 * n


def test_odd_rows(spark, odd_docs):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None), (None, "fr"), ("12", "es")],
                                     "text string, lang string")
    languages = language.learn_languages(labelled)
    assert sorted(languages) == ["de", "en"]
    rows = spark.createDataFrame([("The DOG!",), ("die katze",), (None,), ("",), ("12 %",), ("the dog " * 50_000,)], "text string")
    got = language.predict_language(rows, languages).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und", "en"]
    assert [r.score > 0 for r in got] == [True, True, False, False, False, True]
    result = language.predict_language(odd_docs, languages)
    assert result.count() == odd_docs.count() and set(odd_docs.columns) < set(result.columns)
    assert {r.lang_pred for r in language.predict_language(rows, {}).collect()} == {"und"}
    assert language.learn_languages(labelled.limit(0)) == {}
