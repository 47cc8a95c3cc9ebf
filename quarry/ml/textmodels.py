"""Closed-form text models expressed as Spark aggregations and joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import explode_tokens
from quarry.operators.relational import splittable
from quarry.session import new_work_dir


def naive_bayes_scores(train: DataFrame, test: DataFrame, id_col: str, tokens: str, label: str,
                       smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes over term counts, fitted and applied with joins.

    With V training terms, class c's term weight is
    ``log(n_ct + a) - log(n_c + a*V)`` and its prior
    ``log(docs_c + a) - log(docs + K*a)``; a document scores
    ``prior + sum(tf * weight)`` over its training terms, and the
    probabilities are the softmax of the class scores.  Only the class list
    (K values) reaches the driver; term weights stay distributed.
    Returns ``id, label, prediction, probability`` (of the largest class).
    """
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    k = len(classes)
    a = smoothing
    terms = explode_tokens(train, F.col(tokens), [label], "term")
    per = terms.groupBy("term").agg(*[F.count_if(F.col(label) == c).alias(f"n_{i}") for i, c in enumerate(classes)])
    path = new_work_dir(train.sparkSession, "term-counts")
    per.write.parquet(path)  # so that the training texts are tokenized once
    per = train.sparkSession.read.parquet(path)
    vocab = per.count()
    totals = per.agg(*[F.sum(f"n_{i}").alias(f"t_{i}") for i in range(k)]).first()
    docs = train.groupBy(label).count().collect()
    n_docs = sum(r["count"] for r in docs)
    prior = {r[label]: math.log(r["count"] + a) - math.log(n_docs + k * a) for r in docs}
    weights = per.select("term", *[(F.log(F.col(f"n_{i}") + a) - math.log((totals[f"t_{i}"] or 0) + a * vocab))
                                   .alias(f"w_{i}") for i in range(k)])
    tf = explode_tokens(test, F.col(tokens), [id_col], "term").groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    sums = (tf.join(splittable(weights), "term").groupBy(id_col)
            .agg(*[F.sum(F.col("tf") * F.col(f"w_{i}")).alias(f"s_{i}") for i in range(k)]))
    scored = test.select(id_col, label).join(sums, id_col, "left")
    score = [F.coalesce(F.col(f"s_{i}"), F.lit(0.0)) + F.lit(prior.get(c, math.log(a) - math.log(n_docs + k * a)))
             for i, c in enumerate(classes)]
    top = F.greatest(*score) if k > 1 else score[0]
    norm = sum((F.exp(s - top) for s in score), F.lit(0.0))
    best = F.lit(classes[-1])
    for i in range(k - 2, -1, -1):
        best = F.when(score[i] == top, F.lit(classes[i])).otherwise(best)
    pos = classes.index(1) if 1 in classes else k - 1
    return scored.select(id_col, F.col(label).cast("int").alias("label"), best.cast("int").alias("prediction"),
                         (F.exp(score[pos] - top) / norm).alias("probability"))
