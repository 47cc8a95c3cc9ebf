"""Event-time windows that work on a table and on a stream alike.

Windows are aligned to the epoch and half-open.  Each function only uses
operations that Structured Streaming supports, so a caller can pass a
streaming DataFrame (after ``withWatermark``) or a bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling_sum(df: DataFrame, ts: str, keys: Sequence[str], value: str, size: str, out: str = "sum") -> DataFrame:
    """``window_start, window_end, keys..., out`` per tumbling window and key."""
    w = F.window(F.col(ts), size)
    return (df.groupBy(w.alias("w"), *keys).agg(F.sum(value).cast("long").alias(out))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, out))


def sliding_sum(df: DataFrame, ts: str, keys: Sequence[str], value: str, size: str, slide: str,
                out: str = "sum") -> DataFrame:
    """Sum per sliding window and key; a row counts in size/slide windows."""
    w = F.window(F.col(ts), size, slide)
    return (df.groupBy(w.alias("w"), *keys).agg(F.sum(value).cast("long").alias(out))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, out))


def windowed_count(df: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str | None = None,
                   out: str = "count") -> DataFrame:
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return (df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias(out))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, out))


def session_sums(df: DataFrame, ts: str, keys: Sequence[str], value: str, gap: str) -> DataFrame:
    """Sessions per key with Spark's session windows (stream or table).

    Events exactly one gap apart stay in one session; the session ends one
    gap after its last event.
    """
    s = F.session_window(F.col(ts), gap)
    return (df.groupBy(*keys, s.alias("s"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.sum(value).cast("long").alias("sum"))
            .select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "n_events", "sum"))


def window_start_ms(ts_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding an epoch-millisecond time."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))
