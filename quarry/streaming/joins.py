"""Joins of a stream with another stream (usable on tables too) or with a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import enrich_with_lookup
from quarry.sources.sinks import batch_writer
from quarry.streaming import runner

#: What tells the order of a file stream's rows within a micro-batch.
ARRIVAL = ("file_modification_time", "file_path", "row_index")


def window_join(left: DataFrame, right: DataFrame, key: str, ts_ms: str, size_ms: int,
                left_cols: Sequence[str], right_cols: Sequence[str], delay: str = "1 second") -> DataFrame:
    """Every pair with the same key in the same tumbling window of epoch
    milliseconds, for two streams (or two tables).

    Both sides get an event-time watermark; the equality on the window
    start lets Structured Streaming drop a window's state once the
    watermark passes its end.
    """
    def side(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        t = F.timestamp_millis(F.col(ts_ms))
        w = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
        return (df.select(key, *cols, t.alias("_et"), w.alias("window_start_ms"))
                .withWatermark("_et", delay))

    lt, rt = side(left, left_cols), side(right, right_cols)
    lt = lt.withColumnRenamed("_et", "_l_et")
    rt = rt.withColumnRenamed("_et", "_r_et").withColumnRenamed(key, "_r_key") \
        .withColumnRenamed("window_start_ms", "_r_w")
    cond = ((F.col(key) == F.col("_r_key")) & (F.col("window_start_ms") == F.col("_r_w"))
            & (F.col("_r_et") >= F.col("_l_et") - F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
            & (F.col("_r_et") <= F.col("_l_et") + F.expr(f"INTERVAL {size_ms} MILLISECONDS")))
    return lt.join(rt, cond).select("window_start_ms", key, *left_cols, *right_cols)


def enrich_in_order(stream: DataFrame, lookup: DataFrame, key: str, path: str, checkpoint: str) -> DataFrame:
    """Add the lookup's columns to every row of a file stream, in the order in which the rows arrived.

    ``lookup`` is a table with one row per ``key``; rows without a match get null.
    The place of a row (its micro-batch, file and line) is stored with it under ``path``, so the order doesn't depend on the
    tasks that did the join, and a batch that runs again after a failure replaces its own rows.
    """
    placed = stream.select("*", *(F.col(f"_metadata.{c}").alias(f"_{c}") for c in ARRIVAL))
    runner.drain(placed, checkpoint, foreach_batch=batch_writer(path, transform=lambda batch, _: enrich_with_lookup(batch, lookup, key)))
    rows = stream.sparkSession.read.schema(enrich_with_lookup(placed, lookup, key).schema.add("batch_id", "long")).parquet(path)
    return rows.orderBy("batch_id", *(f"_{c}" for c in ARRIVAL)).drop("batch_id", *(f"_{c}" for c in ARRIVAL))
