"""A hash-tree manifest of a data set, with a proof for every row.

The rows of each group (say, each source) are the leaves of a tree in which
``FAN_OUT`` consecutive nodes make one parent, and the roots of the groups are the leaves
of a last tree of the same kind.  Whoever knows the final root can check a
single row: its digest and the digests beside its path give the root again.

A level isn't kept as rows.  Each aligned block of nodes is one text of digests of
equal width, so parents are hashes of substrings, and the digests beside a node are the
text before and after it.  Two levels are done at a time; then the blocks'
own roots are the nodes of the next pass.  A group with most of the rows therefore
spreads over as many blocks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.numbering import number_rows
from quarry.session import new_work_dir

#: Nodes below one parent.
FAN_OUT = 16
#: Hexadecimal digits of a digest.
WIDTH = 64
#: Nodes in a block: two levels.
BLOCK = FAN_OUT * FAN_OUT

PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each with its length in bytes; null is ``-``, unlike any value."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the digests beside its path."""
    return F.aggregate(path, leaf, lambda h, beside: F.sha2(F.concat(beside["before"], h, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all digests beside a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda b: F.concat(b["before"], b["after"])), ""), 256)


def _run(level: Column, number: Column) -> Column:
    return F.substring(level, number * (FAN_OUT * WIDTH) + 1, F.lit(FAN_OUT * WIDTH))


def _parents(level: Column) -> Column:
    def hashed(text: Column) -> Column:
        runs = F.ceil(F.length(text) / (FAN_OUT * WIDTH)).cast("int")
        return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), lambda i: F.sha2(_run(text, i), 256)), "")

    # As the element of an array, the level is put together once and not for every run.
    return F.transform(F.array(level), hashed)[0]


def _beside(level: Column, place: Column) -> Column:
    """The digests before and after a node in its run of siblings."""
    run, offset = _run(level, F.floor(place / FAN_OUT).cast("int")), (place % FAN_OUT) * WIDTH
    return F.struct(F.substring(run, F.lit(1), offset).alias("before"),
                    F.substring(run, offset + WIDTH + 1, F.lit(FAN_OUT * WIDTH)).alias("after"))


def _grow(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The tree of each family of ``nodes`` (``family, at, n, digest, row``): ``family, row,
    path, top`` for every node, and ``family, top`` for every family.

    ``n`` is the number of nodes of the family and ``most`` the largest of these.
    """
    spark = nodes.sparkSession
    level = F.array_join(F.transform("nodes", lambda x: x["digest"]), "")
    blocks = (nodes.groupBy("family", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
              .withColumn("level0", level)
              .withColumn("level1", F.when(F.col("n") > 1, _parents(F.col("level0"))))
              .withColumn("level2", F.when(F.col("n") > FAN_OUT, _parents(F.col("level1"))))
              .withColumn("top", F.coalesce("level2", "level1", "level0")))
    where = new_work_dir(spark, "tree-blocks")
    blocks.write.parquet(where)
    blocks = spark.read.parquet(where)
    if most > BLOCK:
        upper, _ = _grow(blocks.select("family", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                       F.col("top").alias("digest"), F.col("block").alias("row")), -(-most // BLOCK))
        upper = upper.select(F.col("family").alias("_family"), F.col("row").alias("_block"), F.col("path").alias("above"), "top")
        blocks = blocks.drop("top").join(upper, F.col("family").eqNullSafe(F.col("_family")) & (F.col("block") == F.col("_block")))
    else:
        blocks = blocks.withColumn("above", F.array().cast(PATH))
    each = blocks.select("family", "n", "level0", "level1", "above", "top", F.posexplode("nodes").alias("place", "node"))
    beside = F.when(F.col("n") > FAN_OUT, F.array(_beside(F.col("level0"), F.col("place")),
                                                 _beside(F.col("level1"), F.floor(F.col("place") / FAN_OUT).cast("int"))))
    beside = beside.when(F.col("n") > 1, F.array(_beside(F.col("level0"), F.col("place")))).otherwise(F.array().cast(PATH))
    return (each.select("family", F.col("node.row").alias("row"), F.concat(beside, "above").alias("path"), "top"),
            blocks.where("block = 0").select("family", "top"))


def _largest(numbered: DataFrame) -> int:
    return numbered.agg(F.max("n")).first()[0] or 0


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str, carry: Sequence[str] = ()) -> DataFrame:
    """``group, order..., leaf, carry..., subroot, root, path``: one row per input row.

    ``leaf`` is the column with the row's digest (see ``row_digest``).  The rows of a group
    stand by ``order``, nulls first; rows that are equal in it by their digest, so
    repeated rows can't change the roots.  The groups stand by name, null first; null is a group like
    any other.  ``path`` has the digests beside the row's path, from the leaf to the
    root (see ``fold_path``).  An empty table gives an empty manifest.
    """
    kept = [*dict.fromkeys([*order, leaf, *carry])]
    leaves = rows.select(F.col(group).alias("family"), F.col(leaf).alias("digest"),
                         F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept))).alias("row"))
    numbered = number_rows(leaves, ["family"], [*(f"row.c{kept.index(c)}" for c in order), "digest"])
    trees, tops = _grow(numbered, _largest(numbered))
    tops = number_rows(tops.select(F.lit(0).alias("family"), F.col("top").alias("digest"), F.col("family").alias("row")),
                       ["family"], ["row"])
    last, _ = _grow(tops, _largest(tops))
    tops = last.select(F.col("row").alias("_family"), F.col("path").alias("last"), F.col("top").alias("root"))
    return trees.join(tops, F.col("family").eqNullSafe(F.col("_family"))).select(
        F.col("family").alias(group), *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept) if c != group),
        F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path"))
