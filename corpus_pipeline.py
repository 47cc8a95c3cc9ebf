"""Prepare a training corpus: from raw documents to a mix with target weights.

``run`` applies the stages in order.  Each one gets what its predecessor kept,
and its result is stored before the next begins, so a lost executor costs
one stage's tasks and not the whole run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, mixing, near_duplicates, personal_data, quality
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality.keep_good(docs, quality.fit_from_labels(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.redact_personal_data(docs, personal_data.fit_from_corpus(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents by target weights.  Adds ``domain``, ``n_tokens`` and
    ``copies`` (how often a document is used); columns of these names are replaced."""
    placed = docs.withColumn("domain", mixing.source_domain(F.col("source")))
    path = new_work_dir(spark, "token-counts")
    tokens = mixing.count_tokens(F.col("text")).alias("n_tokens")
    placed.select("doc_id", tokens, *mixing.LEVELS).write.parquet(path)
    plan = mixing.plan_mix(spark.read.parquet(path), mixing.LEVELS, mixing.WEIGHTS, mixing.BUDGET_SHARE,
                           mixing.MAX_EPOCHS, mixing.SEED)
    # Only the chosen texts are counted again for the result.
    chosen = mixing.mix_documents(placed.where(mixing.has_tokens(F.col("text"))), plan, mixing.LEVELS, mixing.SEED)
    return chosen.select(*[c for c in docs.columns if c not in ("domain", "n_tokens", "copies")], "domain", tokens, "copies")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    where = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{where}/{name}")
        docs = spark.read.parquet(f"{where}/{name}")
    return docs
