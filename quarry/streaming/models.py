"""Models that a stream refits as it goes, kept as a table with one version per micro-batch.

A batch reads the version that the batch before it wrote and nothing else, so a batch
that runs again after a failure, or the first one after a restart, gives the same predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import running_aggregate

#: Windows that one task scans for the newest line, at most.
SCAN_CHUNK = 1_000
_SUMS = ("n", "sx", "sy", "sxx", "sxy")
_STATE = ("key long, win long, n double, sx double, sy double, sxx double, sxy double, lo double, hi double, "
          "line struct<win:long,slope:double,start:double>")


def _line(flat: bool) -> Column:
    """The least-squares line of a window's sums; with ``flat``, the mean where ``x`` has one value."""
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    sloped = F.struct("win", slope.alias("slope"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("start"))
    level = F.struct("win", F.lit(0.0).alias("slope"), (F.col("sy") / F.col("n")).alias("start"))
    return F.when(F.col("lo") < F.col("hi"), sloped).when(F.lit(flat) & (F.col("n") > 0), level)


def newest_lines(batch: DataFrame, batch_id: int, versions: str, key: Column, window: Column, x: Column, y: Column,
                 flat: bool = False) -> DataFrame:
    """Add ``line`` (``win, slope, start``): the line of ``y`` over ``x`` that was fitted to the newest
    window of the row's key before its own; null where there is none.

    ``versions`` is the folder of the model table.  A version has, per key, the sums of its newest window, which the next
    batch may go on with, and the newest line before it.  Windows have to come in order: all rows of earlier
    ones in this batch or before.  The columns ``key``, ``win`` and ``line`` are replaced.
    """
    spark = batch.sparkSession
    rows = batch.withColumns({"key": key.cast("long"), "win": window.cast("long")}).drop("line")
    known = spark.read.schema(_STATE).parquet(f"{versions}/version={batch_id - 1}") if batch_id else spark.createDataFrame([], _STATE)
    used = rows.select("key", "win", x.cast("double").alias("x"), y.cast("double").alias("y"))
    seen = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = (F.when(seen, F.col(c)) for c in ("x", "y"))
    new = used.groupBy("key", "win").agg(F.count_if(seen).cast("double").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                                         F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    windows = new.unionByName(known.drop("line")).groupBy("key", "win").agg(
        *(F.sum(c).alias(c) for c in _SUMS), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    # The line that is already known stands in its own window, which is over.
    lines = windows.withColumn("own", _line(flat)).unionByName(
        known.where("line is not null").select("key", "line.win", F.col("line").alias("own")), allowMissingColumns=True)
    lines = running_aggregate(lines, ["key"], [F.col("win")], F.floor(F.col("win") / SCAN_CHUNK), F.col("own"), "line",
                              how="max", inclusive=False).where("n is not null")
    state = ["win", *_SUMS, "lo", "hi", "line"]
    newest = lines.groupBy("key").agg(F.max_by(F.struct(*state), "win").alias("s")).select("key", "s.*")
    newest.write.mode("overwrite").parquet(f"{versions}/version={batch_id}")
    return rows.join(lines.select("key", "win", "line"), ["key", "win"], "left")
