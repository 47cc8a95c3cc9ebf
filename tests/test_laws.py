"""What must hold for jobs whose exact numbers depend on a fit, a split or a hash."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import docs, edits, lines, ratings, vectors
from quarry.reporting import last_report
from quarry.sources.tables import read_table


def tokens(text):
    return [t for t in re.split(r"[^A-Za-z0-9_]+", text.lower()) if t]


def test_stop_words_are_left_out(spark, small_dir):
    stops = {w.lower() for w in docs.stop_words()}
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    got = {r.doc_id: r.filtered for r in docs.doc_stop_words(spark, small_dir).collect()}
    assert got == {i: None if t is None else [w for w in tokens(t) if w not in stops] for i, t in texts.items()}
    assert any(len(f) < len(tokens(texts[i])) for i, f in got.items() if f is not None)


def test_hashed_counts_keep_every_token(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    found = Counter()
    for r in docs.doc_hashed_term_counts(spark, small_dir).collect():
        assert 0 <= r.bucket < 20 and r["count"] > 0
        found[r.doc_id] += r["count"]
    assert found == {i: len(tokens(t)) for i, t in texts.items() if t and tokens(t)}


def test_equal_texts_have_equal_word_vectors(spark, small_dir):
    texts = read_table(spark, small_dir, "documents").select("doc_id", "text")
    got = docs.doc_word_vectors(spark, small_dir).join(texts, "doc_id").collect()
    assert all(len(r.vector) == 3 and np.isfinite(r.vector).all() for r in got)
    by_text = {}
    for r in got:
        assert np.allclose(by_text.setdefault(r.text, r.vector), r.vector)


def test_nearest_vectors_have_exact_distances(spark, small_dir):
    points = {r.vec_id: np.array(r.embedding, dtype=float) for r in read_table(spark, small_dir, "embeddings").collect() if r.embedding}
    first = points[min(points)]
    got = vectors.vec_nearest(spark, small_dir).collect()
    assert 0 < len(got) <= 2 and [r.distance for r in got] == sorted(r.distance for r in got)
    assert np.allclose([r.distance for r in got], [np.linalg.norm(points[r.vec_id] - first) for r in got], atol=1e-6)
    hashes = {r.vec_id: r.hashes for r in vectors.vec_hash_buckets(spark, small_dir).collect()}
    assert hashes.keys() == points.keys() and all(float(h).is_integer() for v in hashes.values() for h in v)


def test_clusters_and_mixtures(spark, small_dir):
    rows = vectors.vec_bisecting_kmeans(spark, small_dir).collect()
    assert {r.cluster for r in rows} == {0, 1}
    assert np.isclose(last_report("vec_bisecting_kmeans")["cost"], sum(r.sq_distance for r in rows))
    parts = vectors.vec_gaussian_mixture(spark, small_dir).collect()
    assert sorted(r.component for r in parts) == [0, 1, 2, 3] and np.isclose(sum(r.weight for r in parts), 1)
    for r in parts:
        spread = np.reshape(r.covariance, (2, 2))
        assert np.allclose(spread, spread.T) and (np.linalg.eigvalsh(spread) > 0).all()


@pytest.mark.parametrize("job,column,figure", [
    ("clf_random_forest", "predicted_label", "test_error"), ("clf_perceptron", "prediction", "test_accuracy"),
    ("clf_one_vs_rest", "prediction", "test_error"), ("clf_multinomial", "prediction", None)])
def test_classifiers_report_what_their_rows_show(spark, small_dir, job, column, figure):
    known = {r.label for r in read_table(spark, small_dir, "embeddings").select("label").distinct().collect()}
    rows = getattr(vectors, job)(spark, small_dir).collect()
    assert rows and {r[column] for r in rows} <= known
    right = np.mean([r[column] == r.label for r in rows])
    if figure:
        assert np.isclose(last_report(job)[figure], right if "accuracy" in figure else 1 - right)
    else:
        assert len(last_report(job)["coefficient_matrix"]) == len(known) and all(0 < r.probability <= 1 for r in rows)


def test_price_models(spark, small_dir):
    rows = lines.reg_linear(spark, small_dir).collect()
    fit = last_report("reg_linear")
    errors = np.array([r.residual for r in rows])
    assert np.allclose(errors, [r.l_extendedprice - r.prediction for r in rows])
    assert np.isclose(fit["rmse"], np.sqrt(np.mean(errors ** 2))) and fit["r2"] <= 1
    terms = lines.reg_glm(spark, small_dir).collect()
    assert [r.term for r in terms] == [*lines.REG_FEATURES, "intercept"]
    assert all(np.isclose(r.t_value, r.estimate / r.std_error) and 0 <= r.p_value <= 1 for r in terms)
    prices = [r.l_extendedprice for r in rows]
    for job in ("reg_decision_tree", "reg_boosted_trees"):
        held = getattr(lines, job)(spark, small_dir).collect()
        assert 0.2 * len(rows) < len(held) < 0.4 * len(rows)
        assert np.isclose(last_report(job)["rmse"], np.sqrt(np.mean([(r.l_extendedprice - r.prediction) ** 2 for r in held])))
        if job == "reg_decision_tree":
            assert all(min(prices) <= r.prediction <= max(prices) for r in held)
    assert 0.05 * len(rows) < lines.reg_tuned_split(spark, small_dir).count() < 0.15 * len(rows)


def test_chosen_features_depend_most(spark, small_dir):
    tests = {r.feature: r.p_value for r in lines.line_chi_square(spark, small_dir).collect()}
    rows = lines.line_chi_select(spark, small_dir).collect()
    chosen = last_report("line_chi_select")["selected"]
    assert len(chosen) == 2 and max(tests[f] for f in chosen) <= min(p for f, p in tests.items() if f not in chosen)
    table = read_table(spark, small_dir, "lineitem").dropna(subset=["l_linenumber", "l_discount", "l_tax"])
    want = Counter((r.l_orderkey, r.l_linenumber, tuple(float(r[c]) for c in chosen)) for r in table.collect())
    assert Counter((r.l_orderkey, r.l_linenumber, tuple(r.selected)) for r in rows) == want


def test_waiting_times_and_audiences(spark, small_dir):
    times = edits.edit_gap_survival(spark, small_dir).collect()
    assert times and all(0 < r.q30 < r.q60 for r in times)
    movies = {}
    for r in sorted(ratings.audience_per_movie(spark, small_dir).collect(), key=lambda r: (r.movie_id, r.rank)):
        movies.setdefault(r.movie_id, []).append(r)
    for rows in movies.values():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len({r.user_id for r in rows}) == len(rows) <= 10
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_word_vectors_split_every_text_once(spark, small_dir, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def split(text):
        seen.add(1)
        return None if text is None else text.split()

    monkeypatch.setattr(docs, "words", split)
    docs.doc_word_vectors(spark, small_dir).collect()
    assert seen.value == docs._docs(spark, small_dir).count()
