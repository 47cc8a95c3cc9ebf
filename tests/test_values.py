"""Jobs without SQL, checked against NumPy or by properties of their results."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.ml import regress
from quarry.operators import stats
from quarry.plans import docs, edits, lines, vectors, web
from quarry.sources.tables import read_table
from quarry.streaming import runner


@pytest.fixture(scope="module")
def embedded(spark, small_dir):
    p = read_table(spark, small_dir, "embeddings").where("embedding is not null").orderBy("vec_id").toPandas()
    return p["vec_id"].to_numpy(), np.stack(p["embedding"]).astype(float)


def _array(df, ids, column):
    p = df.toPandas().set_index("vec_id")
    return np.stack([np.asarray(x, dtype=float) for x in p.loc[ids, column]])


def _result_columns(df):
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "array"]


@pytest.mark.parametrize("job,expected", [
    ("vec_standard_scale", lambda x: x / x.std(axis=0, ddof=1)),
    ("vec_minmax_scale", lambda x: (x - x.min(0)) / (x.max(0) - x.min(0))),
    ("vec_maxabs_scale", lambda x: x / np.abs(x).max(0)),
    ("vec_normalize", lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)),
    ("vec_dct", lambda x: x @ np.array([[math.sqrt((1 if k == 0 else 2) / x.shape[1]) * math.cos(math.pi * (n + .5) * k / x.shape[1])
                                         for k in range(x.shape[1])] for n in range(x.shape[1])])),
])
def test_vector_transforms(spark, small_dir, embedded, job, expected):
    ids, x = embedded
    out = getattr(vectors, job)(spark, small_dir)
    assert np.allclose(_array(out, ids, _result_columns(out)[0]), expected(x), atol=1e-5)


def test_projection_keeps_the_leading_variances(spark, small_dir, embedded):
    ids, x = embedded
    out = vectors.vec_pca(spark, small_dir)
    got = _array(out, ids, _result_columns(out)[0])
    values = np.linalg.eigvalsh(np.cov(x.T))[::-1][:got.shape[1]]
    assert np.allclose(got.var(axis=0, ddof=1), values, rtol=1e-4)


def test_correlations_with_a_constant_slot(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.random(50), np.full(50, 3.0), rng.random(50)])
    df = spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>")
    for method in ("pearson", "spearman"):
        m = {(r.i, r.j): r.r for r in stats.correlation_matrix(df, "v", method).collect()}
        assert all(math.isnan(m[i, j]) == (1 in (i, j)) for i in range(3) for j in range(3))
        assert m[0, 0] == 1 and abs(m[0, 2] - m[2, 0]) < 1e-12
    assert abs({(r.i, r.j): r.r for r in stats.correlation_matrix(df, "v").collect()}[0, 2] - np.corrcoef(x.T)[0, 2]) < 1e-9


def test_chi_square_equals_the_formula(spark):
    rows = [(i % 3, "ab"[(i * i) % 5 > 1]) for i in range(90)]
    got = stats.chi_square_tests(spark.createDataFrame(rows, "x int, y string"), "y", ["x"]).first()
    seen = np.array([[sum(r == (a, b) for r in rows) for b in "ab"] for a in range(3)], dtype=float)
    want = seen.sum(1, keepdims=True) * seen.sum(0) / seen.sum()
    assert abs(got.statistic - ((seen - want) ** 2 / want).sum()) < 1e-9 and got.dof == 2


def test_chi_square_equals_mllib_for_every_feature(spark, small_dir):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import ChiSquareTest
    names = ["l_linenumber", "l_discount", "l_tax", "l_quantity"]
    items = read_table(spark, small_dir, "lineitem").dropna(subset=[*names, "l_returnflag"])
    rows = VectorAssembler(inputCols=names, outputCol="v").transform(items.withColumn("y", F.ascii("l_returnflag").cast("double")))
    want = ChiSquareTest.test(rows, "v", "y", flatten=True).orderBy("featureIndex").collect()
    got = stats.chi_square_tests(items, "l_returnflag", names).collect()
    assert [(r.feature, r.dof) for r in got] == [(n, w.degreesOfFreedom) for n, w in zip(names, want)]
    assert np.allclose([(r.statistic, r.p_value) for r in got], [(w.statistic, w.pValue) for w in want], rtol=1e-6)


def test_isotonic_fit_equals_pooling(spark):
    rng = np.random.default_rng(1)
    rows = [(float(x), float(x + 8 * rng.standard_normal())) for x in rng.integers(0, 20, 400)]
    got = {r.x: r.fitted for r in regress.isotonic(spark.createDataFrame(rows, "x double, y double"), "x", "y").collect()}
    pools = []
    for x in sorted({r[0] for r in rows}):
        y = [b for a, b in rows if a == x]
        pools.append([[x], sum(y), len(y)])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    assert all(abs(got[x] - total / n) < 1e-9 for xs, total, n in pools for x in xs)


def test_documents_with_a_null_label_are_not_scored(spark, odd_dir):
    labelled = {r[0] for r in read_table(spark, odd_dir, "labels").select("doc_id").collect()}
    everything = {r[0] for r in read_table(spark, odd_dir, "documents").select("doc_id").collect()}
    scored = docs.text_classifier(spark, odd_dir).collect()
    assert {r.doc_id for r in scored} == everything - labelled
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in scored)


def test_topic_terms_and_mixtures(spark, small_dir):
    top = docs.doc_topics(spark, small_dir).collect()
    assert [(r.topic, r.term_rank) for r in sorted(top)] == list(itertools.product(range(5), range(3)))
    for r in docs.doc_topic_mixtures(spark, small_dir).limit(50).collect():
        assert len(r.mixture) == 5 and abs(sum(r.mixture) - 1) < 1e-6


def test_models_are_reported_whole(spark, small_dir):
    from quarry.reporting import last_report
    lines.reg_random_forest(spark, small_dir).count()
    assert last_report("reg_random_forest")["model"].count("Tree ") == 20


def test_each_edit_is_scored_by_the_model_before_it(spark, small_dir):
    got = edits.edit_model_refresh(spark, small_dir).select(
        F.unix_micros("ts").alias("ts"), F.unix_micros("model_window_start").alias("m")).collect()
    windows = sorted({r.ts // 5_000_000 for r in got})
    before = dict(zip(windows[1:], windows))
    assert all((r.m and r.m // 5_000_000) == before.get(r.ts // 5_000_000) for r in got)


def test_replayed_slices_come_in_order(spark, small_dir):
    from quarry.session import new_work_dir
    work, seen = new_work_dir(spark, "replay-order"), []
    e = edits._edits(spark, small_dir).select("edit_id", "ts").repartition(7)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        path = runner.replay_folder(e, "ts", 6, f"{work}/slices")
        runner.drain(runner.read_replay(spark, path, e.schema), f"{work}/checkpoint",
                     foreach_batch=lambda b, i: seen.append({r[0] for r in b.select(runner.BATCH_COL).distinct().collect()}))
    finally:
        spark.conf.set(setting, "true")
    assert [s for s in seen if s] == [{i} for i in range(6)]


def test_job_outputs_are_written(spark, small_dir, tmp_path):
    web.run_word_count(spark, small_dir, f"{tmp_path}/words")
    assert spark.read.text(f"{tmp_path}/words").count() == web.word_count(spark, small_dir).count()
    web.run_weblog_analysis(spark, small_dir, f"{tmp_path}/pages")
    assert spark.read.text(f"{tmp_path}/pages").count() == web.weblog_analysis(spark, small_dir).count()
    report = edits.run_empty_fields_report(spark, small_dir, f"{tmp_path}/kept")
    assert report.count() == 3 and spark.read.parquet(f"{tmp_path}/kept").count() == edits.complete_edits(spark, small_dir).count()


def test_fits_read_stored_counts_and_tokens(spark, small_dir, monkeypatch):
    _, lda, counts = docs._topic_model(spark, small_dir, 2, 1)
    assert all("/topic-counts-" in f for f in counts.inputFiles())
    assert counts.agg(F.sum("n_words")).first()[0] == docs._tokens(spark, small_dir).select(F.explode("tokens")).count()
    seen, fit = [], docs.CrossValidator.fit
    monkeypatch.setattr(docs.CrossValidator, "fit", lambda cv, rows: seen.extend(rows.inputFiles()) or fit(cv, rows))
    docs.text_classifier_tuned(spark, small_dir)
    assert seen and all("/labelled-tokens-" in f for f in seen)


def test_tuning_hashes_tokens_before_the_settings(spark, small_dir, monkeypatch):
    seen, fit = [], docs.CrossValidator.fit
    monkeypatch.setattr(docs.CrossValidator, "fit", lambda cv, rows: seen.append((cv.getEstimator(), len(cv.getEstimatorParamMaps()), rows.columns)) or fit(cv, rows))
    docs.text_classifier_tuned(spark, small_dir)
    (estimator, settings, columns), = seen
    assert isinstance(estimator, docs.mlc.LogisticRegression) and settings == 6
    assert columns == ["label", "features_10", "features_100", "features_1000"]
