"""Matrix-factorisation recommendations with MLlib's alternating least squares."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.reporting import report
from quarry.session import new_work_dir


def dense_ids(rows: DataFrame, column: str, out: str) -> DataFrame:
    """``column, out``: a number from 0 for every distinct value, since the
    factorisation takes ids of 32 bits only.  The numbers are stored, so they
    stay the same when a task runs again."""
    path = new_work_dir(rows.sparkSession, "dense-ids")
    place = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's in the lower 33
    (rows.select(column).where(F.col(column).isNotNull()).distinct()
     .select(column, F.shiftright(place, 33).alias("task"), place.bitwiseAND((1 << 33) - 1).alias("row")).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path)
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = stored.groupBy("task").agg(F.count(F.lit(1)).alias("n")).select("task", before.alias("before"))
    return stored.join(F.broadcast(tasks), "task").select(column, (F.col("before") + F.col("row")).cast("int").alias(out))


def fit(train: DataFrame, user: str, item: str, rating: str, rank: int, max_iter: int, reg: float,
        seed: int) -> ALSModel:
    """ALS on integer ids; rows with an id or rating unseen at scoring time are dropped."""
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter, regParam=reg,
              coldStartStrategy="drop", seed=seed)
    return als.fit(train)


def test_predictions(model: ALSModel, test: DataFrame, train: DataFrame, rating: str, job: str) -> DataFrame:
    pred = model.transform(test)
    r = pred.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(rating), 2))).alias("rmse")).first()
    mean = train.agg(F.avg(rating)).first()[0]
    base = test.agg(F.sqrt(F.avg(F.pow(F.lit(mean) - F.col(rating), 2)))).first()[0]
    report(job, rmse=r["rmse"], mean_predictor_rmse=base)
    return pred


def top_k(model: ALSModel, k: int, for_users: bool, key: str, other: str) -> DataFrame:
    """``key, rank, other, score``: each key's k best partners, rank from 1."""
    recs = model.recommendForAllUsers(k) if for_users else model.recommendForAllItems(k)
    exploded = recs.select(F.col(recs.columns[0]).alias(key), F.posexplode("recommendations").alias("pos", "r"))
    return exploded.select(F.col(key).cast("long"), (F.col("pos") + 1).cast("int").alias("rank"),
                           F.col(f"r.{recs.schema['recommendations'].dataType.elementType.names[0]}")
                           .cast("long").alias(other),
                           F.col("r.rating").cast("float").alias("score"))
