"""Properties of fitted models on the small table set."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import docs, lines, ratings, vectors, web
from quarry.reporting import last_report


@pytest.fixture(scope="module")
def two_classes(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 3))
    return spark.createDataFrame([(i, r.tolist(), int(r[0] + 0.3 * r[2] > 0)) for i, r in enumerate(x)], "id long, x array<double>, label int")


def test_kmeans_assigns_nearest_centre(spark, small_dir):
    out = {r["vec_id"]: r for r in vectors.vec_kmeans(spark, small_dir).collect()}
    rep = last_report("vec_kmeans")
    centres = np.array(rep["centres"])
    pts = {r["vec_id"]: np.array(r["embedding"]) for r in vectors._embeddings(spark, small_dir).collect()}
    for vid, r in out.items():
        d = ((centres - pts[vid]) ** 2).sum(axis=1)
        assert r["cluster"] == int(np.argmin(d))
        assert math.isclose(r["sq_distance"], d[r["cluster"]], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(rep["cost"], sum(r["sq_distance"] for r in out.values()), rel_tol=1e-6)
    assert {r["cluster"] for r in out.values()} == {0, 1}


def test_tree_flow_parts_and_error(spark, small_dir):
    rows = vectors.clf_decision_tree(spark, small_dir).collect()
    err = sum(r["label"] != r["predicted_label"] for r in rows) / len(rows)
    assert math.isclose(err, last_report("clf_decision_tree")["test_error"])


def test_naive_bayes_matches_mllib(spark, small_dir):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer

    out = {r["doc_id"]: r for r in docs.doc_naive_bayes(spark, small_dir).collect()}
    toks = docs._tokens(spark, small_dir)
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where(F.col("quality").isNotNull()) \
        .select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = toks.join(labels, "doc_id")
    train, test = docs.train_test_parts(rows)
    train = train.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    test = test.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=1 << 20).fit(train)
    model = NaiveBayes(smoothing=1.0).fit(cv.transform(train))
    ref = {r["doc_id"]: r for r in model.transform(cv.transform(test)).collect()}
    assert set(ref) == set(out)
    for k, r in ref.items():
        assert int(r["prediction"]) == out[k]["prediction"]
        assert math.isclose(float(r["probability"][1]), out[k]["probability"], rel_tol=1e-6, abs_tol=1e-9)


def test_isotonic_is_monotone(spark, small_dir):
    rows = sorted(lines.reg_isotonic(spark, small_dir).collect())
    assert all(a["fitted"] <= b["fitted"] + 1e-9 for a, b in zip(rows, rows[1:]))


def test_ratings_recommendations_sorted(spark, small_dir):
    rows = ratings.movie_picks_per_user(spark, small_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r["user_id"], []).append(r)
    for recs in by.values():
        recs.sort(key=lambda r: r["rank"])
        assert len({r["movie_id"] for r in recs}) == len(recs)
        assert all(a["score"] >= b["score"] for a, b in zip(recs, recs[1:]))


def test_quantile_bins_grow_with_value(spark, small_dir):
    rows = [r for r in web.duration_quantile_bins(spark, small_dir).collect() if r["avg_duration"] is not None]
    rows.sort(key=lambda r: r["avg_duration"])
    assert all(a["bucket"] <= b["bucket"] for a, b in zip(rows, rows[1:]))
    assert {r["bucket"] for r in rows} <= {0, 1, 2}


def test_rating_ids_may_have_64_bits(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(2 ** 40 + u, 2 ** 35 + m, float(1 + (u + m) % 5), 0) for u in range(30) for m in range(20) if rng.random() < 0.7]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating float, rated_at long").write.parquet(f"{tmp_path}/ratings.parquet")
    known = {r[:2] for r in rows}
    tested = ratings.rating_model_rmse(spark, str(tmp_path)).collect()
    assert tested and {(r.user_id, r.movie_id) for r in tested} <= known
    picks = ratings.movie_picks_per_user(spark, str(tmp_path)).collect()
    assert {r.user_id for r in picks} == {r[0] for r in rows} and {r.movie_id for r in picks} <= {r[1] for r in rows}
