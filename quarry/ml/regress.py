"""Regressors on MLlib: linear, generalised linear, trees, isotonic, survival,
and model selection by train-validation split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml import feature as mlf
from pyspark.ml import regression as mlr
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.ml.evaluate import regression_metrics
from quarry.reporting import report


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return mlf.VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def linear(df: DataFrame, keys: Sequence[str], label: str, features: Sequence[str], max_iter: int, reg: float,
           elastic_net: float, job: str = "linear") -> DataFrame:
    data = assemble(df, features)
    model = mlr.LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
                                 elasticNetParam=elastic_net).fit(data)
    s = model.summary
    report(job, coefficients=model.coefficients.toArray().tolist(), intercept=model.intercept,
           objective_history=list(s.objectiveHistory), rmse=s.rootMeanSquaredError, r2=s.r2)
    out = model.transform(data)
    return out.select(*keys, label, F.col("prediction"), (F.col(label) - F.col("prediction")).alias("residual"))


def glm(df: DataFrame, label: str, features: Sequence[str], family: str, link: str, max_iter: int, reg: float,
        job: str = "glm") -> DataFrame:
    """One row per coefficient (features, then ``intercept``) with its statistics."""
    data = assemble(df, features)
    model = mlr.GeneralizedLinearRegression(featuresCol="features", labelCol=label, family=family, link=link,
                                            maxIter=max_iter, regParam=reg).fit(data)
    s = model.summary
    estimates = list(model.coefficients.toArray()) + [model.intercept]
    terms = list(features) + ["intercept"]
    se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    rows = [(t, float(e), float(a), float(b), float(c)) for t, e, a, b, c in zip(terms, estimates, se, tv, pv)]
    report(job, dispersion=s.dispersion, null_deviance=s.nullDeviance, residual_deviance=s.deviance,
           dof=s.degreesOfFreedom, residual_dof=s.residualDegreeOfFreedom, aic=s.aic)
    residuals = s.residuals("response")
    report(job, residuals=residuals)
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
                           T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType())])
    return df.sparkSession.createDataFrame(rows, schema)


def tree_flow(df: DataFrame, keys: Sequence[str], label: str, features: Sequence[str], kind: str,
              train_share: float, seed: int, max_categories: int = 4, job: str = "tree") -> DataFrame:
    """Fit a tree model on a random part and predict the rest.

    Features with at most ``max_categories`` distinct values are treated as
    categorical; the indexing is fitted on the training part only.
    """
    data = assemble(df, features, "_raw")
    train, test = data.randomSplit([train_share, 1.0 - train_share], seed=seed)
    idx = mlf.VectorIndexer(inputCol="_raw", outputCol="features", maxCategories=max_categories,
                            handleInvalid="keep")
    common = dict(featuresCol="features", labelCol=label, seed=seed)
    if kind == "tree":
        est = mlr.DecisionTreeRegressor(**common)
    elif kind == "forest":
        est = mlr.RandomForestRegressor(numTrees=20, **common)
    elif kind == "boosted":
        est = mlr.GBTRegressor(maxIter=10, **common)
    else:
        raise ValueError(kind)
    model = Pipeline(stages=[idx, est]).fit(train)
    out = model.transform(test).select(*keys, label, "prediction")
    metrics = regression_metrics(out, label, "prediction")
    fitted = model.stages[1]
    extra = {"depth": fitted.depth, "nodes": fitted.numNodes} if kind == "tree" else {}
    report(job, rmse=metrics["rmse"], model=fitted.toDebugString, **extra)
    return out


def isotonic(df: DataFrame, x: str, y: str, job: str = "isotonic") -> DataFrame:
    """Best non-decreasing fit of ``y`` on ``x``; one row per distinct x.

    The fit only depends on the mean of ``y`` and the number of rows at each x,
    so MLlib gets one weighted row per x instead of all rows of an x at once.
    """
    means = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x)
             .agg(F.avg(y).alias("_mean"), F.count(F.lit(1)).cast("double").alias("_rows")))
    model = mlr.IsotonicRegression(featuresCol="features", labelCol="_mean", weightCol="_rows",
                                   isotonic=True).fit(assemble(means, [x]))
    report(job, boundaries=model.boundaries.toArray().tolist(), predictions=model.predictions.toArray().tolist())
    distinct_x = assemble(df.select(x).distinct(), [x])
    return model.transform(distinct_x).select(F.col(x), F.col("prediction").alias("fitted"))


def tuned_linear(df: DataFrame, keys: Sequence[str], label: str, features: Sequence[str], test_share: float,
                 train_ratio: float, seed: int, job: str = "tuned_linear") -> DataFrame:
    """Choose penalty, intercept and elastic-net mix on a validation split,
    refit on the training part, and predict the held-out part."""
    data = assemble(df, features)
    train, test = data.randomSplit([1.0 - test_share, test_share], seed=seed)
    lr = mlr.LinearRegression(featuresCol="features", labelCol=label, maxIter=10)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build())
    ev = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, evaluator=ev, trainRatio=train_ratio, seed=seed)
    model = tvs.fit(train)
    settings = [{p.name: v for p, v in m.items()} for m in grid]
    best = int(min(range(len(grid)), key=lambda i: model.validationMetrics[i]))
    report(job, validation=[dict(s, rmse=r) for s, r in zip(settings, model.validationMetrics)], chosen=settings[best])
    return model.bestModel.transform(test).select(*keys, label, "prediction")


def survival_quantiles(df: DataFrame, keys: Sequence[str], time: str, censor: str, features: Sequence[str],
                       quantiles: Sequence[float], names: Sequence[str], job: str = "survival") -> DataFrame:
    """Weibull accelerated failure time model; predicted time quantiles."""
    data = assemble(df, features)
    model = mlr.AFTSurvivalRegression(featuresCol="features", labelCol=time, censorCol=censor,
                                      quantileProbabilities=list(quantiles), quantilesCol="_q").fit(data)
    report(job, coefficients=model.coefficients.toArray().tolist(), intercept=model.intercept, scale=model.scale)
    out = model.transform(data)
    arr = vector_to_array(F.col("_q"))
    return out.select(*keys, *[F.get(arr, i).alias(n) for i, n in enumerate(names)])
