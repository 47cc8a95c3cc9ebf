"""Jobs over movie ratings: a factorisation model and its recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import recommend, similarity
from quarry.sources.tables import read_table

RANK, MAX_ITER, REG, SEED = 10, 5, 0.01, 42


def _model(spark: SparkSession, data_dir: str):
    """The model of 80 % of the ratings, both parts, and the numbers that
    stand for users and movies in it."""
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    users, movies = recommend.dense_ids(ratings, "user_id", "user"), recommend.dense_ids(ratings, "movie_id", "movie")
    train, test = (part.join(users, "user_id").join(movies, "movie_id") for part in ratings.randomSplit([0.8, 0.2], seed=SEED))
    return recommend.fit(train, "user", "movie", "rating", RANK, MAX_ITER, REG, SEED), train, test, users, movies


def rating_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set predictions of an ALS model fitted on 80 % of ratings."""
    model, train, test, _, _ = _model(spark, data_dir)
    pred = recommend.test_predictions(model, test, train, "rating", "rating_model_rmse")
    return pred.select("user_id", "movie_id", "rating", F.col("prediction").cast("float").alias("prediction"))


def movie_picks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring movies for every user."""
    model, _, _, users, movies = _model(spark, data_dir)
    picks = recommend.top_k(model, 10, True, "user", "movie")
    return picks.join(users, "user").join(movies, "movie").select("user_id", "rank", "movie_id", "score")


def audience_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users predicted to rate each movie highest."""
    model, _, _, users, movies = _model(spark, data_dir)
    picks = recommend.top_k(model, 10, False, "movie", "user")
    return picks.join(users, "user").join(movies, "movie").select("movie_id", "rank", "user_id", "score")


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies that each movie's users rated most alike.

    Similarity is the cosine of two movies' rating vectors over all users,
    rounded to six decimals; a user's newest rating of a movie counts.
    """
    latest = (read_table(spark, data_dir, "ratings").groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("rated_at", "rating"))["rating"].cast("double").alias("r")).where("r != 0"))
    return similarity.cosine_neighbours(latest, "user_id", "movie_id", "r", k).toDF("movie_id", "rank", "similar_id", "similarity")


SIMILAR_MOVIES_SQL = """
WITH l AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating))::DOUBLE AS r FROM ratings GROUP BY ALL),
n AS (SELECT movie_id, sqrt(sum(r * r)) AS len FROM l GROUP BY movie_id),
d AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.r * b.r) AS dot
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id WHERE a.r <> 0 AND b.r <> 0 GROUP BY ALL),
s AS (SELECT d.movie_id, similar_id, round(dot / (x.len * y.len), 6) AS similarity
      FROM d JOIN n x ON x.movie_id = d.movie_id JOIN n y ON y.movie_id = d.similar_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id)::INT AS rank, similar_id, similarity
FROM s QUALIFY rank <= 10
"""
