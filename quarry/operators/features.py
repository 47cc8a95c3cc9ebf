"""Feature transforms for numeric, categorical, vector and text columns.

Array columns are the API edge; inside, MLlib transformers work on
``VectorUDT`` columns.  Per-slot statistics (means, deviations, extremes) are
computed by MLlib's distributed summarizers, so only one value per slot ever
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import feature as mlf
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_vector(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    """Add ``out`` as a dense vector of the (non-null) array column."""
    return df.withColumn(out, array_to_vector(F.col(array_col).cast("array<double>")))


def as_array(col: str | Column) -> Column:
    return vector_to_array(F.col(col) if isinstance(col, str) else col)


def _vector_stage(df: DataFrame, array_col: str, stage, out: str, fit: bool) -> DataFrame:
    v = as_vector(df, array_col, "_in")
    stage = stage.setInputCol("_in").setOutputCol("_out")
    model = stage.fit(v) if fit else stage
    return model.transform(v).withColumn(out, as_array("_out")).drop("_in", "_out")


def binarize_elements(c, threshold: float) -> Column:
    """1.0 where an element is strictly greater than ``threshold``, else 0.0."""
    return F.transform(F.col(c) if isinstance(c, str) else c,
                       lambda x: F.when(x.cast("double") > threshold, 1.0).otherwise(0.0))


def bucketize_elements(c, splits: Sequence[float]) -> Column:
    """Bucket of each element for ascending ``splits``; left-closed, last closed.

    A null or NaN element gives null.
    """
    def bucket(x):
        x = x.cast("double")
        expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int"))
        for i in range(len(splits) - 1):
            lo, hi = splits[i], splits[i + 1]
            last = i == len(splits) - 2
            cond = (x >= lo) & ((x <= hi) if last else (x < hi))
            expr = expr.when(cond, F.lit(i))
        return expr
    return F.transform(F.col(c) if isinstance(c, str) else c, bucket)


def standard_scale(df: DataFrame, array_col: str, out: str, with_mean=False, with_std=True) -> DataFrame:
    """Divide each slot by its sample standard deviation (0 when constant)."""
    return _vector_stage(df, array_col, mlf.StandardScaler(withMean=with_mean, withStd=with_std), out, True)


def minmax_scale(df: DataFrame, array_col: str, out: str, lo=0.0, hi=1.0) -> DataFrame:
    """Rescale each slot to [lo, hi]; a constant slot maps to the midpoint."""
    return _vector_stage(df, array_col, mlf.MinMaxScaler(min=lo, max=hi), out, True)


def maxabs_scale(df: DataFrame, array_col: str, out: str) -> DataFrame:
    """Divide each slot by its largest magnitude (0 when that is 0)."""
    return _vector_stage(df, array_col, mlf.MaxAbsScaler(), out, True)


def normalize(df: DataFrame, array_col: str, out: str, p: float = 2.0) -> DataFrame:
    """Unit p-norm per row; an all-zero row stays zero."""
    return _vector_stage(df, array_col, mlf.Normalizer(p=p), out, False)


def dct(df: DataFrame, array_col: str, out: str, inverse: bool = False) -> DataFrame:
    """Orthonormal DCT-II (or its inverse) of every vector."""
    return _vector_stage(df, array_col, mlf.DCT(inverse=inverse), out, False)


def pca(df: DataFrame, array_col: str, out: str, k: int):
    """Project raw rows on the top-k principal components; returns (df, model)."""
    v = as_vector(df, array_col, "_in")
    model = mlf.PCA(k=k, inputCol="_in", outputCol="_out").fit(v)
    return model.transform(v).withColumn(out, as_array("_out")).drop("_in", "_out"), model


def weighted_elements(c, weight_of_index) -> Column:
    """Multiply element i by ``weight_of_index(i)`` (a Column function of i)."""
    return F.transform(F.col(c) if isinstance(c, str) else c,
                       lambda x, i: x.cast("double") * weight_of_index(i))


def polynomial_terms(x: Column, y: Column, degree: int) -> Column:
    """Array of ``struct(px, py, value)`` for all monomials 1 <= px+py <= degree."""
    terms = []
    for total in range(1, degree + 1):
        for px in range(total, -1, -1):
            py = total - px
            terms.append(F.struct(F.lit(px).alias("px"), F.lit(py).alias("py"),
                                  (F.pow(x, px) * F.pow(y, py)).alias("value")))
    return F.array(*terms)


def interaction(a: Sequence[Column], b: Sequence[Column], c: Sequence[Column]) -> Column:
    """All products a_i * b_j * c_k, with the last input varying fastest."""
    return F.array(*[ai * bj * ck for ai in a for bj in b for ck in c])


def assemble(cols: Sequence[str]) -> Column:
    """Concatenate scalar columns into one array of doubles, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def slice_slots(features: Column, names: Sequence[str], indices: Sequence[int], by_name: Sequence[str]) -> Column:
    """Indexed slots first, then named ones (0-based indices into ``names``)."""
    picks = list(indices) + [list(names).index(n) for n in by_name]
    return F.array(*[F.get(features, i) for i in picks])


def string_index(df: DataFrame, col: str, out: str, handle_invalid: str = "keep"):
    """Index categories by descending frequency, ties alphabetically.

    Returns ``(df, labels)``; a null category gets ``len(labels)`` when
    ``handle_invalid='keep'``.
    """
    model = mlf.StringIndexer(inputCol=col, outputCol=out, handleInvalid=handle_invalid,
                              stringOrderType="frequencyDesc").fit(df)
    return model.transform(df), list(model.labels)


def index_to_string(df: DataFrame, col: str, out: str, labels: Sequence[str]) -> DataFrame:
    """Decode indexes back to labels; an index outside the labels gives null."""
    arr = F.array(*[F.lit(x) for x in labels])
    return df.withColumn(out, F.get(arr, F.col(col).cast("int")))


def one_hot(df: DataFrame, index_col: str, out: str, size: int, drop_last: bool = True) -> DataFrame:
    """One-hot array of ``size`` categories; the last is all zeros when dropped."""
    width = size - 1 if drop_last else size
    idx = F.col(index_col).cast("int")
    return df.withColumn(out, F.transform(F.sequence(F.lit(0), F.lit(width - 1)) if width > 0
                                          else F.array().cast("array<int>"),
                                          lambda i: F.when(i == idx, 1.0).otherwise(0.0)))


def vector_index(df: DataFrame, array_col: str, out: str, max_categories: int):
    """Recode slots with at most ``max_categories`` distinct values to indexes.

    Returns ``(df, category_maps)`` where ``category_maps`` maps a slot to
    ``{value: index}``; 0.0 always gets index 0 when present.
    """
    v = as_vector(df, array_col, "_in")
    model = mlf.VectorIndexer(maxCategories=max_categories, inputCol="_in", outputCol="_out",
                              handleInvalid="keep").fit(v)
    res = model.transform(v).withColumn(out, as_array("_out")).drop("_in", "_out")
    return res, {int(k): {float(a): int(b) for a, b in m.items()} for k, m in model.categoryMaps.items()}


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement over ``__THIS__`` as a transformation stage."""
    return mlf.SQLTransformer(statement=statement).transform(df)


def impute_mean(df: DataFrame, cols: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """Replace null and NaN by the column mean over non-missing values."""
    cast = df
    tmp = [f"_imp_{c}" for c in cols]
    for c, t in zip(cols, tmp):
        cast = cast.withColumn(t, F.col(c).cast("double"))
    model = mlf.Imputer(strategy="mean", inputCols=tmp, outputCols=list(outs)).fit(cast)
    return model.transform(cast).drop(*tmp)


def quantile_buckets(df: DataFrame, col: str, out: str, buckets: int, relative_error: float = 0.001):
    """Bucket ``col`` at approximate quantiles; null stays null.

    Returns ``(df, splits)``.  The split points come from Spark's
    distributed quantile sketch, so no value list reaches the driver.
    """
    d = df.withColumn("_qv", F.col(col).cast("double"))
    model = mlf.QuantileDiscretizer(numBuckets=buckets, inputCol="_qv", outputCol="_qb",
                                    relativeError=relative_error, handleInvalid="keep").fit(d.where(F.col("_qv").isNotNull()))
    res = model.transform(d).withColumn(out, F.when(F.col("_qv").isNull(), None).otherwise(F.col("_qb").cast("int")))
    return res.drop("_qv", "_qb"), list(model.getSplits())
