"""Clustering on MLlib: k-means, bisecting k-means, Gaussian mixtures."""

from __future__ import annotations

from pyspark.ml import clustering as mlcl
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.features import as_vector
from quarry.reporting import report


def kmeans(df: DataFrame, id_col: str, features: str, k: int, seed: int, bisecting: bool = False,
           job: str = "kmeans") -> DataFrame:
    """``id, cluster, sq_distance``; centres and cost are reported.

    The k centres (k x d numbers) are inlined as literals, so scoring is a
    projection with no join.
    """
    data = as_vector(df, features, "features")
    est = (mlcl.BisectingKMeans if bisecting else mlcl.KMeans)(k=k, seed=seed, featuresCol="features")
    model = est.fit(data)
    centres = [c.tolist() for c in model.clusterCenters()]
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    x = F.col(features)
    scored = model.transform(data).withColumn("cluster", F.col("prediction").cast("int"))
    centre = F.get(centre_arr, F.col("cluster"))
    sq = F.aggregate(F.zip_with(x, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    out = scored.select(id_col, "cluster", sq.alias("sq_distance"))
    # The cost of the final assignment to the final centres.
    cost = out.agg(F.sum("sq_distance")).first()[0]
    report(job, centres=centres, cost=cost)
    return out


def gaussian_mixture(df: DataFrame, features: str, k: int, seed: int = 1, job: str = "gaussian_mixture") -> DataFrame:
    """One row per component: weight, mean and row-major covariance."""
    data = as_vector(df, features, "features")
    model = mlcl.GaussianMixture(k=k, seed=seed, featuresCol="features").fit(data)
    rows = []
    for i, (w, g) in enumerate(zip(model.weights, model.gaussians)):
        cov = g.cov.toArray()
        rows.append((i, float(w), [float(v) for v in g.mean.toArray()], [float(v) for v in cov.reshape(-1)]))
    report(job, log_likelihood=model.summary.logLikelihood)
    schema = T.StructType([T.StructField("component", T.IntegerType()), T.StructField("weight", T.DoubleType()),
                           T.StructField("mean", T.ArrayType(T.DoubleType())),
                           T.StructField("covariance", T.ArrayType(T.DoubleType()))])
    return df.sparkSession.createDataFrame(rows, schema)
