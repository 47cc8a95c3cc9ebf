"""Numbers for rows: unique ones, and positions within keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir


def stored_rows(df: DataFrame, label: str) -> DataFrame:
    """Store the table once as ``row, record``: a number that no other row has, and a struct
    of all columns.  Joins on the number tell rows apart whose ids are null or repeated."""
    path = new_work_dir(df.sparkSession, label)
    (df.select(F.struct(*(df[c] for c in df.columns)).alias("record"))
     .select(F.monotonically_increasing_id().alias("row"), "record").write.parquet(path))
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], at: str = "at", n: str = "n") -> DataFrame:
    """Add ``at``, the row's place in its key by ``order`` (from 0, nulls first), and
    ``n``, the number of rows of the key.

    The rows are sorted into ranges and stored, so a key of any size lies in as many
    files as it needs.  What is then scanned per key has one row for each of these.  The
    names ``_row``, ``_part`` and ``_before`` are used inside.
    """
    keys = list(keys)
    path = new_work_dir(df.sparkSession, "numbered")
    (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    # The upper bits of the number tell the task, which are in the order of the ranges.
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(*keys, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    key = Window.partitionBy(*keys)
    earlier = key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*(F.col(k).alias(f"_{i}") for i, k in enumerate(keys)), F.col("_part").alias("_p"),
                         (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_before"),
                         F.sum("_rows").over(key).alias(n))
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_{i}"))
    return rows.join(parts, same).select(*df.columns, (F.col("_row") + F.col("_before")).alias(at), n)
