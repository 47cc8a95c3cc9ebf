"""Jobs over the web tables: documents, rank list and visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import gradient as gd
from quarry.ml import patterns
from quarry.operators import features as fx
from quarry.operators import relational as rel
from quarry.reporting import report
from quarry.session import new_work_dir
from quarry.sources.sinks import write_delimited, write_lines
from quarry.sources.tables import read_table, spread, stream_table
from quarry.streaming.joins import enrich_in_order

WEBLOG_KEYWORDS = (" harbor ", " lantern ")
WEBLOG_MIN_RANK = 40
WEBLOG_YEAR = "2007"


def weblog_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-ranked pages that mention both keywords and had no visit in 2007."""
    docs = read_table(spark, data_dir, "web_docs")
    ranks = read_table(spark, data_dir, "web_ranks")
    visits = read_table(spark, data_dir, "web_visits")
    return rel.weblog_analysis(docs, ranks, visits, WEBLOG_KEYWORDS, WEBLOG_MIN_RANK, WEBLOG_YEAR)


def run_weblog_analysis(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the result as ``rank|url|avg_duration`` lines, no header."""
    write_delimited(weblog_analysis(spark, data_dir), out_path, "|")


WEBLOG_ANALYSIS_SQL = """
SELECT r.rank_score, r.url, r.avg_duration
FROM web_ranks r
WHERE r.rank_score > 40
  AND EXISTS (SELECT 1 FROM web_docs d WHERE d.url = r.url AND d.body IS NOT NULL
              AND contains(d.body, ' harbor ') AND contains(d.body, ' lantern '))
  AND NOT EXISTS (SELECT 1 FROM web_visits v WHERE v.url = r.url
                  AND substr(v.visit_date, 1, 4) = '2007')
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word over all page texts."""
    return rel.word_count(spread(read_table(spark, data_dir, "web_docs").select("body")), "body")


def run_word_count(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write ``word count`` lines, space separated."""
    counts = word_count(spark, data_dir)
    write_lines(counts, F.concat_ws(" ", "word", F.col("count").cast("string")), out_path)


# Full Unicode lower-casing maps U+0130 to "i" plus a combining dot; DuckDB
# maps it to a plain "i", so the oracle spells the full mapping out.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(replace(body, 'İ', 'i̇')), '[^A-Za-z0-9_]+')) AS word
      FROM web_docs WHERE body IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


# ---------------------------------------------------------------- rank list features

def rank_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rank scores and durations replaced by their column means."""
    ranks = read_table(spark, data_dir, "web_ranks")
    out = fx.impute_mean(ranks, ["rank_score", "avg_duration"], ["rank_filled", "duration_filled"])
    return out.select("url", "rank_filled", "duration_filled")


RANK_IMPUTE_SQL = """
SELECT url, coalesce(rank_score::DOUBLE, (SELECT avg(rank_score) FROM web_ranks)) AS rank_filled,
       coalesce(avg_duration::DOUBLE, (SELECT avg(avg_duration) FROM web_ranks)) AS duration_filled
FROM web_ranks
"""


def duration_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations split into three buckets at approximate tertiles."""
    ranks = read_table(spark, data_dir, "web_ranks").select("url", "avg_duration")
    out, splits = fx.quantile_buckets(ranks, "avg_duration", "bucket", 3)
    report("duration_quantile_bins", splits=splits)
    return out.select("url", "avg_duration", "bucket")


def duration_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten full-batch gradient steps of a line through (duration, rank) points."""
    ranks = read_table(spark, data_dir, "web_ranks").where(
        F.col("avg_duration").isNotNull() & F.col("rank_score").isNotNull())
    points = ranks.select((F.col("avg_duration") / 100.0).alias("x"), (F.col("rank_score") / 100.0).alias("y"))
    return gd.line_fit(points, "x", "y", rate=0.01, steps=10)


DURATION_LINE_FIT_SQL = """
WITH RECURSIVE p AS (SELECT avg_duration / 100.0 AS x, rank_score / 100.0 AS y FROM web_ranks
                     WHERE avg_duration IS NOT NULL AND rank_score IS NOT NULL),
m AS (SELECT avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx, avg(x * y) AS mxy FROM p),
it(step, theta0, theta1) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT step + 1, theta0 - 0.01 * (theta0 + theta1 * mx - my), theta1 - 0.01 * (theta0 * mx + theta1 * mxx - mxy)
  FROM it, m WHERE step < 10)
SELECT theta0, theta1 FROM it WHERE step = 10
"""


# ---------------------------------------------------------------- visit baskets

VISIT_MIN_SUPPORT = 0.02
VISIT_MIN_CONFIDENCE = 0.6


def _visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "web_visits")
    return patterns.baskets(visits, "visitor_ip", "url")


def visit_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of pages visited together by at least 2 % of visitors."""
    model = patterns.fit(_visit_baskets(spark, data_dir), VISIT_MIN_SUPPORT, VISIT_MIN_CONFIDENCE)
    return patterns.itemsets(model)


def visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules with confidence of at least 0.6 between visited pages."""
    model = patterns.fit(_visit_baskets(spark, data_dir), VISIT_MIN_SUPPORT, VISIT_MIN_CONFIDENCE)
    return patterns.rules(model)


def visit_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages suggested to every visitor by the rules their visits satisfy."""
    baskets = _visit_baskets(spark, data_dir)
    model = patterns.fit(baskets, VISIT_MIN_SUPPORT, VISIT_MIN_CONFIDENCE)
    return patterns.suggest(model, baskets, "visitor_ip")


def visit_rank_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with the best rank score of its page (null when unranked).

    The visits are read as a stream and come out in the order in which they arrived.
    """
    work = new_work_dir(spark, "visit-ranks")
    best = rel.best_per_key(read_table(spark, data_dir, "web_ranks"), "url", "rank_score")
    return enrich_in_order(stream_table(spark, data_dir, "web_visits"), best, "url", f"{work}/visits", f"{work}/checkpoint")


VISIT_RANK_ENRICHMENT_SQL = """
SELECT v.url, v.visit_date, v.visitor_ip, r.rank_score
FROM web_visits v LEFT JOIN (SELECT url, max(rank_score) AS rank_score FROM web_ranks GROUP BY url) r USING (url)
"""
