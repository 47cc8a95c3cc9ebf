"""Connected components of a link table that may have very large groups.

Alternating large-star and small-star steps: every step is a grouped minimum
(combined before its shuffle) and a join, and the number of links never grows,
so a group with a third of all nodes costs no more than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir


def _saved(df: DataFrame, label: str) -> DataFrame:
    """Write to the shared work folder and read back; this cuts the lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node (the larger ones, or else the smaller
    ones and the node itself) to the smallest of the node's neighbours."""
    if large:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(low, "a")
    if large:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
               .union(low.select("a", F.col("m").alias("b"))))
    return out.where(F.col("a") != F.col("b")).distinct()


def component_labels(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``a, b`` for every linked node ``a`` that is not the smallest of its
    component, with ``b`` the smallest.  ``links`` has two id columns
    ``a, b`` in any direction; nulls and self-links are left out."""
    now = _saved(links.select("a", "b").where(F.col("a") != F.col("b")), "links")
    before = None
    for _ in range(max_rounds):
        now = _saved(_star(_star(now, True), False), "links")
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now
        before = mark
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
