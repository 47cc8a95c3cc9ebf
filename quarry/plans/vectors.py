"""Jobs over the embeddings table: vector transforms, statistics, similarity,
clustering and classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import classify, cluster, similarity
from quarry.operators import features as fx
from quarry.operators.stats import correlation_matrix
from quarry.sources.tables import read_table


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "embeddings")
    return e.where(F.col("embedding").isNotNull()).withColumn("embedding", F.col("embedding").cast("array<double>"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _embeddings(spark, data_dir).where(F.col("label").isNotNull())


# ---------------------------------------------------------------- transforms

def vec_binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.0 where an element exceeds 0.5, else 0.0."""
    e = _embeddings(spark, data_dir)
    return e.select("vec_id", fx.binarize_elements("embedding", 0.5).alias("values"))


VEC_BINARIZE_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: CASE WHEN x::DOUBLE > 0.5 THEN 1.0 ELSE 0.0 END) AS values
FROM embeddings WHERE embedding IS NOT NULL
"""

BUCKET_SPLITS = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]


def vec_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket of every element among the fixed ranges split at -0.5, 0 and 0.5."""
    e = _embeddings(spark, data_dir)
    return e.select("vec_id", fx.bucketize_elements("embedding", BUCKET_SPLITS).alias("buckets"))


VEC_BUCKETIZE_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: CASE WHEN x IS NULL OR isnan(x) THEN NULL
       WHEN x::DOUBLE < -0.5 THEN 0 WHEN x::DOUBLE < 0 THEN 1 WHEN x::DOUBLE < 0.5 THEN 2 ELSE 3 END) AS buckets
FROM embeddings WHERE embedding IS NOT NULL
"""


def vec_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot divided by its sample standard deviation, not centred."""
    return fx.standard_scale(_embeddings(spark, data_dir), "embedding", "scaled").select("vec_id", "scaled")


def vec_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot rescaled to [0, 1]."""
    return fx.minmax_scale(_embeddings(spark, data_dir), "embedding", "scaled").select("vec_id", "scaled")


def vec_maxabs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot divided by its largest magnitude."""
    return fx.maxabs_scale(_embeddings(spark, data_dir), "embedding", "scaled").select("vec_id", "scaled")


def vec_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit Euclidean length and, separately, unit largest magnitude."""
    e = _embeddings(spark, data_dir)
    e = fx.normalize(e, "embedding", "l2", 2.0)
    e = fx.normalize(e, "embedding", "linf", float("inf"))
    return e.select("vec_id", "l2", "linf")


def vec_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element i multiplied by the weight i mod 3."""
    e = _embeddings(spark, data_dir)
    return e.select("vec_id", fx.weighted_elements("embedding", lambda i: (i % 3).cast("double")).alias("weighted"))


VEC_WEIGHTED_SQL = """
SELECT vec_id, list_transform(embedding, lambda x, i: x::DOUBLE * ((i - 1) % 3)) AS weighted
FROM embeddings WHERE embedding IS NOT NULL
"""


def vec_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monomials of slots 0 and 1 up to degree four, one row each."""
    e = _embeddings(spark, data_dir)
    terms = fx.polynomial_terms(F.get("embedding", 0), F.get("embedding", 1), 4)
    return e.select("vec_id", F.inline(terms))


VEC_POLYNOMIAL_SQL = """
WITH e AS (SELECT vec_id, embedding[1]::DOUBLE AS x, embedding[2]::DOUBLE AS y FROM embeddings
           WHERE embedding IS NOT NULL),
p AS (SELECT px, py FROM range(0, 5) a(px), range(0, 5) b(py) WHERE px + py BETWEEN 1 AND 4)
SELECT vec_id, px::INT AS px, py::INT AS py, pow(x, px) * pow(y, py) AS value FROM e, p
"""


def vec_dct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orthonormal DCT-II of every embedding."""
    return fx.dct(_embeddings(spark, data_dir), "embedding", "coefficients").select("vec_id", "coefficients")


def vec_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection on the four leading principal components."""
    out, _ = fx.pca(_embeddings(spark, data_dir), "embedding", "projected", 4)
    return out.select("vec_id", "projected")


def vec_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered slot pair."""
    return correlation_matrix(_embeddings(spark, data_dir), "embedding", "pearson", "r")


def vec_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every ordered slot pair."""
    return correlation_matrix(_embeddings(spark, data_dir), "embedding", "spearman", "rho")


# ---------------------------------------------------------------- similarity

def vec_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed random-projection hashes (bucket length 2, three tables)."""
    return similarity.euclidean_hashes(_embeddings(spark, data_dir), "vec_id", "embedding", 2.0, 3)


def vec_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of embeddings closer than 1.5, found through shared hash buckets."""
    return similarity.euclidean_pairs(_embeddings(spark, data_dir), "vec_id", "embedding", 1.5, 2.0, 3,
                                      ("vec_a", "vec_b"))


def vec_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two embeddings nearest to the one with the smallest id."""
    e = _embeddings(spark, data_dir)
    return similarity.euclidean_nearest_to_first(e, "vec_id", "embedding", 2, 2.0, 3)


# ---------------------------------------------------------------- clustering

def vec_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means clusters; each row with its squared distance to its centre."""
    return cluster.kmeans(_embeddings(spark, data_dir), "vec_id", "embedding", 2, 1, bisecting=False,
                          job="vec_kmeans")


def vec_bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two clusters found by top-down bisecting k-means."""
    return cluster.kmeans(_embeddings(spark, data_dir), "vec_id", "embedding", 2, 1, bisecting=True,
                          job="vec_bisecting_kmeans")


def vec_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-component Gaussian mixture of slots 0 and 1."""
    e = _embeddings(spark, data_dir).withColumn("xy", F.slice("embedding", 1, 2))
    return cluster.gaussian_mixture(e, "xy", 4, seed=1)


# ---------------------------------------------------------------- classifiers

def clf_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net softmax model of the ten classes."""
    return classify.multinomial(_labelled(spark, data_dir), "vec_id", "embedding", "label",
                                max_iter=10, reg=0.3, elastic_net=0.8, job="clf_multinomial")


def clf_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree on 70 % of rows; labels restored on the other 30 %."""
    return classify.tree_flow(_labelled(spark, data_dir), "vec_id", "embedding", "label", "tree",
                              train_share=0.7, seed=42, job="clf_decision_tree")


def clf_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 20 trees on 70 % of rows."""
    return classify.tree_flow(_labelled(spark, data_dir), "vec_id", "embedding", "label", "forest",
                              train_share=0.7, seed=42, job="clf_random_forest")


def clf_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron with hidden layers 5 and 4, trained on 60 % of rows."""
    return classify.perceptron(_labelled(spark, data_dir), "vec_id", "embedding", "label", hidden=(5, 4),
                               block_size=128, seed=1234, max_iter=100, train_share=0.6, job="clf_perceptron")


def clf_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logistic model per class, 80 % training, scored on the rest."""
    return classify.one_vs_rest(_labelled(spark, data_dir), "vec_id", "embedding", "label",
                                max_iter=10, tol=1e-6, train_share=0.8, seed=42, job="clf_one_vs_rest")
