"""Statistics: correlation matrices and chi-square independence tests."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.features import as_vector


def correlation_matrix(df: DataFrame, array_col: str, method: str = "pearson", value_name: str = "r") -> DataFrame:
    """``i, j, value`` for every ordered slot pair.

    MLlib computes the matrix with one distributed pass (Spearman first
    ranks every slot with a distributed sort); only the d x d result is
    brought back and turned into rows.  A slot without variance has no
    correlation: NaN with every slot, itself included.
    """
    v = as_vector(df.where(F.col(array_col).isNotNull()), array_col, "_v")
    m = Correlation.corr(v, "_v", method).head()[0].toArray()
    d = m.shape[0]
    constant = v.select(Summarizer.variance(F.col("_v"))).head()[0].toArray() == 0
    m[constant, :] = m[:, constant] = float("nan")  # MLlib puts 1 on the diagonal
    rows = [(i, j, float(m[i, j])) for i in range(d) for j in range(d)]
    spark = df.sparkSession
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                           T.StructField(value_name, T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def chi_square_tail(statistic: float, dof: int) -> float:
    """The chance of a chi-square value of at least ``statistic``, as a finite sum over every second degree."""
    half = statistic / 2
    if dof <= 0 or half <= 0:
        return 1.0
    odd = dof % 2  # then the powers are 1/2, 3/2, ... instead of 0, 1, ...
    terms = (math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in (i + odd / 2 for i in range(dof // 2)))
    return min(1.0, odd * math.erfc(math.sqrt(half)) + sum(terms))


def chi_square_tests(df: DataFrame, label_col: str, features: Sequence[str]) -> DataFrame:
    """``feature, statistic, dof, p_value``: Pearson's test of each feature
    against the label, every distinct value a category.

    Rows with a null label or a null value are left out for that feature
    only.  One pass over the rows counts the categories of all features; a feature without a row has no result.
    """
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features))
    cells = (df.select(F.col(label_col).alias("y"), F.inline(pairs)).where("x is not null and y is not null")
             .groupBy("feature", "x", "y").agg(F.count(F.lit(1)).cast("double").alias("n")).persist())
    by_value = cells.groupBy("feature", "x").agg(F.sum("n").alias("of_x"))
    by_label = cells.groupBy("feature", "y").agg(F.sum("n").alias("of_y"))
    fit = (cells.join(by_value, ["feature", "x"]).join(by_label, ["feature", "y"]).groupBy("feature")
           .agg(F.sum(F.col("n") / F.col("of_x") * F.col("n") / F.col("of_y")).alias("fit"), F.sum("n").alias("total")))
    sizes = by_value.groupBy("feature").agg(F.count(F.lit(1)).alias("values")) \
        .join(by_label.groupBy("feature").agg(F.count(F.lit(1)).alias("labels")), "feature")
    found = {r["feature"]: r for r in fit.join(sizes, "feature").collect()}  # one row per feature
    cells.unpersist()
    rows = []
    for f in features:
        if f in found:
            r = found[f]
            statistic, dof = max(0.0, r["total"] * (r["fit"] - 1)), (r["values"] - 1) * (r["labels"] - 1)
            rows.append((f, statistic, dof, chi_square_tail(statistic, dof)))
    return df.sparkSession.createDataFrame(rows, "feature string, statistic double, dof int, p_value double")
