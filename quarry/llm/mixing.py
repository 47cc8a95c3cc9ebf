"""Mixing sources to target weights.

Documents form a tree of levels (domain, language, source).  A token budget is
handed down from the root: siblings share it by weight, but none gets more than
it can supply in the allowed epochs.  What one can't use goes to its
siblings first; only what no sibling can use is missing at their parent and is
shared out one level higher.  Each leaf then takes whole epochs and, of one more
epoch in an order of its own, the longest prefix that fits.

No row is ever sorted within a whole leaf: the leaf's order is a hash, bucket
totals find the bucket where the prefix ends, and only that bucket is
scanned for the exact cut.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
#: Which domain each source belongs to; all others are "web".
DOMAINS = {
    "news": ("src1", "src2", "src3", "src4"),
    "books": ("src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
WEIGHTS = {
    "domain": {"web": 0.4, "news": 0.25, "books": 0.25, "forums": 0.1},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
#: The budget as a share of all tokens, and how often a document may be repeated.
BUDGET_SHARE, MAX_EPOCHS = 0.6, 3
SEED = 11
BUCKETS = 4096


def source_domain(source: Column) -> Column:
    out = F.lit("web")
    for domain, sources in DOMAINS.items():
        out = F.when(source.isin(*sources), domain).otherwise(out)
    return out


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns that may be null; ``right``'s copies are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_mix_{c}") for c in columns], *[c for c in right.columns if c not in columns])
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(renamed[f"_mix_{c}"])
    return left.join(renamed, condition, how).drop(*[f"_mix_{c}" for c in columns])


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float) -> DataFrame:
    """Add ``budget`` to a table of leaves with their ``capacity``.

    A value without a weight has weight 1.  Among siblings, the shares are
    ``least(capacity, level * weight)`` with the one ``level`` that spends the
    parent's budget.  In order of capacity per weight, that level is the
    largest of (budget - capacities before) / (weights from here on).
    """
    above = leaves.sparkSession.range(1).select(F.lit(float(budget)).alias("parent"))
    for depth, level in enumerate(levels):
        path = list(levels[:depth + 1])
        known = weights.get(level, {})
        weight = F.lit(1.0)
        for value, w in known.items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity")).withColumn("weight", weight)
        nodes = _same(nodes, above, path[:-1])
        family = Window.partitionBy(*path[:-1])
        order = family.orderBy(F.col("capacity") / F.col("weight"), level)
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        above = (nodes.where("weight > 0").withColumn("line", (F.col("parent") - before) / rest)
                 .withColumn("parent", F.least("capacity", F.col("weight") * F.max("line").over(family)))
                 .select(*path, "parent"))
    return _same(leaves, above.withColumnRenamed("parent", "budget"), levels)


def plan_mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget_share: float,
             max_epochs: int, seed: int, buckets: int = BUCKETS) -> DataFrame:
    """One row per leaf: its ``tokens``, ``budget``, whole ``epochs`` and the
    ``cut``: documents whose order value is not above it are taken once more.
    ``docs`` has the levels, ``doc_id`` and ``n_tokens``."""
    spark = docs.sparkSession
    where = new_work_dir(spark, "mixing")
    leaves = docs.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    leaves.write.parquet(f"{where}/leaves")
    leaves = spark.read.parquet(f"{where}/leaves").withColumn("capacity", F.col("tokens") * max_epochs)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shared = share_budget(leaves, levels, weights, total * budget_share)
    epochs = F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(max_epochs)).cast("int")
    (shared.withColumn("epochs", epochs)
     .withColumn("left_over", F.when(F.col("epochs") < max_epochs, F.col("budget") - F.col("epochs") * F.col("tokens"))
                 .otherwise(0.0)).drop("capacity").write.parquet(f"{where}/budgets"))
    budgets = spark.read.parquet(f"{where}/budgets")

    placed = _same(docs.select(*levels, "doc_id", "n_tokens"), budgets, levels).select(
        *levels, "n_tokens", "left_over", order_value(seed).alias("place"))
    bucket = F.shiftright("place", 64 - (buckets.bit_length() - 1))
    leaf = Window.partitionBy(*levels)
    upto = leaf.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (placed.groupBy(*levels, bucket.alias("bucket"))
              .agg(F.sum("n_tokens").alias("n"), F.first("left_over").alias("left_over"), F.max("place").alias("top"))
              .withColumn("reached", F.sum("n").over(upto)))
    fit = totals.where("reached <= left_over").groupBy(*levels).agg(F.max("top").alias("cut"))
    edge = (totals.where("reached > left_over").groupBy(*levels)
            .agg(F.min(F.struct("bucket", (F.col("reached") - F.col("n")).alias("before"))).alias("e"))
            .select(*levels, "e.bucket", "e.before"))
    inside = _same(placed.withColumn("bucket", bucket), edge, [*levels, "bucket"])
    running = Window.partitionBy(*levels, "bucket").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (inside.withColumn("reached", F.col("before") + F.sum("n_tokens").over(running))
            .where("reached <= left_over").groupBy(*levels).agg(F.max("place").alias("cut")))
    cuts = fit.unionByName(last).groupBy(*levels).agg(F.max("cut").alias("cut"))
    _same(budgets, cuts, levels, "left").write.parquet(f"{where}/plan")
    return spark.read.parquet(f"{where}/plan")


def order_value(seed: int, epochs: str = "epochs") -> Column:
    """Where a document stands in its leaf's next epoch."""
    return F.xxhash64(F.lit(seed), F.col(epochs), F.col("doc_id"))


def count_tokens(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def has_tokens(text: Column) -> Column:
    """Whether ``count_tokens`` is above 0, without reading on after the first."""
    return text.rlike(r"\S")


def mix_documents(docs: DataFrame, plan: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """The chosen documents with ``copies``, how often each is taken.

    Equal ids in a leaf are taken or left together.  ``docs`` should hold no
    documents without tokens: they would be taken like any other.
    """
    chosen = plan.select(*levels, F.col("epochs").alias("_mix_epochs"), F.col("cut").alias("_mix_cut"))
    more = order_value(seed, "_mix_epochs") <= F.coalesce("_mix_cut", F.lit(-(1 << 63)))
    return (_same(docs, chosen, levels).withColumn("copies", F.col("_mix_epochs") + more.cast("int"))
            .where("copies > 0").drop("_mix_epochs", "_mix_cut"))


def mix_to_weights(docs: DataFrame, levels: Sequence[str] = LEVELS, weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                   budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Choose documents so that their tokens follow the weights.

    ``docs`` has ``doc_id``, ``n_tokens`` and the levels; it is read several times, so
    it should be a stored table.  Null level values form a node of their own.
    Documents without tokens are never taken.
    """
    plan = plan_mix(docs, levels, weights, budget_share, max_epochs, seed)
    return mix_documents(docs.where("n_tokens > 0"), plan, levels, seed)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all documents: ids, leaves, tokens and copies."""
    docs = read_table(spark, data_dir, "documents")
    path = new_work_dir(spark, "token-counts")
    (docs.select("doc_id", source_domain(F.col("source")).alias("domain"), "lang", "source",
                 count_tokens(F.col("text")).alias("n_tokens")).write.parquet(path))
    return mix_to_weights(spark.read.parquet(path))
