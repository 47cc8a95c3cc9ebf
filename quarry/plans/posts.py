"""Jobs over raw social posts held as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json import parse, typed_path
from quarry.sources.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    return posts.select("received_at", parse("payload").alias("doc"))


POST_FIELDS = {
    "id": ("id", "long", True),
    "hashtag_end": ("entities.hashtags[0].indices[1]", "int", False),
    "lang": ("lang", "string", False),
    "text": ("text", "string", False),
    "user_name": ("user.name", "string", False),
}


def post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five fields of every well-formed post that has all of them."""
    d = _parsed(spark, data_dir)
    cols = [typed_path(F.col("doc"), p, k, digits).alias(n) for n, (p, k, digits) in POST_FIELDS.items()]
    return d.select(*cols).dropna(how="any")


POST_PATHS = {
    "id": ("id", "long", True),
    "followers": ("user.followers", "long", False),
    "first_tag": ("entities.hashtags[0].text", "string", False),
    "second_tag": ("entities.hashtags[1].text", "string", False),
    "second_tag_start": ("entities.hashtags[1].indices[0]", "int", False),
    "lang": ("lang", "string", False),
}


def post_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values at six JSON paths of every post; null where a path is missing."""
    d = _parsed(spark, data_dir)
    return d.select("received_at", *[typed_path(F.col("doc"), p, k, digits).alias(n)
                                     for n, (p, k, digits) in POST_PATHS.items()])


def _duck_long(path: str, digits: bool) -> str:
    t = f"json_type(p, '{path}')"
    base = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(p, '{path}') AS BIGINT)"
    if digits:
        base += (f" WHEN {t} = 'VARCHAR' AND regexp_matches(json_extract_string(p, '{path}'), '^[0-9]+$') "
                 f"THEN try_cast(json_extract_string(p, '{path}') AS BIGINT)")
    return base + " END"


def _duck_int(path: str) -> str:
    return (f"CASE WHEN json_type(p, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract(p, '{path}') AS INTEGER) END")


def _duck_str(path: str) -> str:
    return f"CASE WHEN json_type(p, '{path}') = 'VARCHAR' THEN json_extract_string(p, '{path}') END"


POST_JSON_PATHS_SQL = f"""
WITH j AS (SELECT received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS p FROM posts)
SELECT received_at, {_duck_long('$.id', True)} AS id, {_duck_long('$.user.followers', False)} AS followers,
       {_duck_str('$.entities.hashtags[0].text')} AS first_tag, {_duck_str('$.entities.hashtags[1].text')} AS second_tag,
       {_duck_int('$.entities.hashtags[1].indices[0]')} AS second_tag_start, {_duck_str('$.lang')} AS lang
FROM j
"""

POST_FIELDS_SQL = f"""
WITH j AS (SELECT CASE WHEN json_valid(payload) THEN payload::JSON END AS p FROM posts),
f AS (SELECT {_duck_long('$.id', True)} AS id, {_duck_int('$.entities.hashtags[0].indices[1]')} AS hashtag_end,
             {_duck_str('$.lang')} AS lang, {_duck_str('$.text')} AS text, {_duck_str('$.user.name')} AS user_name
      FROM j)
SELECT * FROM f WHERE id IS NOT NULL AND hashtag_end IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL
  AND user_name IS NOT NULL
"""


def hashtag_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different posts carry each hashtag, per UTC day of arrival."""
    d = _parsed(spark, data_dir).select(
        F.to_date("received_at").alias("day"), typed_path(F.col("doc"), "id", "long", True).alias("id"),
        F.try_variant_get("doc", "$.entities.hashtags", "array<variant>").alias("tags"))
    tags = d.where(F.col("id").isNotNull()).select("day", "id", F.explode("tags").alias("tag"))
    return (tags.select("day", F.lower(typed_path(F.col("tag"), "text", "string")).alias("hashtag"), "id")
            .where(F.col("hashtag") != "").groupBy("day", "hashtag").agg(F.count_distinct("id").alias("n_posts")))


HASHTAG_DAILY_POSTS_SQL = f"""
WITH j AS (SELECT received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS p FROM posts),
f AS (SELECT received_at::DATE AS day, {_duck_long('$.id', True)} AS id,
             unnest(CASE WHEN json_type(p, '$.entities.hashtags') = 'ARRAY'
                         THEN json_extract(p, '$.entities.hashtags')::JSON[] END) AS p FROM j),
t AS (SELECT day, id, lower(replace({_duck_str('$.text')}, chr(304), 'i' || chr(775))) AS hashtag FROM f WHERE id IS NOT NULL)
SELECT day, hashtag, count(DISTINCT id)::BIGINT AS n_posts FROM t WHERE hashtag <> '' GROUP BY ALL
"""
