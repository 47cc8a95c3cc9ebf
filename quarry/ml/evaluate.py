"""Model evaluation: ROC points, accuracy, regression error, log loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import running_aggregate


def roc_points(scored: DataFrame, score: str, label: str, resolution: int = 4096) -> DataFrame:
    """``threshold, fpr, tpr, f1`` for predicting 1 when ``score >= threshold``.

    Rows are first counted per distinct score (partial aggregation), and the
    cumulative counts over falling thresholds come from a chunked running
    sum, so no single task sees all scores.  The last point is ``(1, 1)``; the
    starting point ``(0, 0)`` has no threshold and is left out.
    """
    per = (scored.groupBy(F.col(score).alias("threshold"))
           .agg(F.sum(F.col(label).cast("long")).alias("pos"), F.count(F.lit(1)).alias("n")))
    totals = per.agg(F.sum("pos").alias("p"), F.sum("n").alias("n")).first()
    p_all, n_all = int(totals["p"] or 0), int(totals["n"] or 0)
    neg_all = n_all - p_all
    chunk = -F.floor(F.col("threshold") * resolution)
    cum = running_aggregate(per, [], [F.desc("threshold")], chunk, F.col("pos"), "tp")
    cum = running_aggregate(cum, [], [F.desc("threshold")], chunk, F.col("n") - F.col("pos"), "fp")
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    recall = tp / p_all if p_all else F.lit(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return cum.select(F.col("threshold").cast("double").alias("threshold"),
                      (fp / neg_all if neg_all else F.lit(0.0)).alias("fpr"),
                      (tp / p_all if p_all else F.lit(0.0)).alias("tpr"), f1.alias("f1"))


def accuracy(df: DataFrame, label: str, prediction: str) -> float:
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


def regression_metrics(df: DataFrame, label: str, prediction: str) -> dict:
    """RMSE and r2 in one aggregate pass."""
    r = df.agg(F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
               F.var_pop(label).alias("var"), F.count(F.lit(1)).alias("n")).first()
    mse, var = r["mse"], r["var"]
    return {"rmse": None if mse is None else mse ** 0.5,
            "r2": None if not var else 1.0 - mse / var, "n": r["n"]}


def log_loss(df: DataFrame, label: str, prob: str, eps: float = 1e-15) -> float:
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return df.agg(-F.avg(y * F.log(p) + (1 - y) * F.log1p(-p))).first()[0]
