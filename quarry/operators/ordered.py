"""Order-dependent operators: running totals, count windows, row numbering.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task.  When one key holds a large share of the data that task becomes the
whole job.  ``running_aggregate`` therefore splits each key into chunks of
its ordering column: a small table of per-chunk totals is scanned first
(one row per key and chunk), and the row-level running value is the total of
the earlier chunks plus a running value inside the chunk.  The row-level
window is partitioned by ``(key, chunk)``, so a hot key spreads over as many
tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right
    renamed = {c: f"_r_{c}" for c in cols}
    for c, n in renamed.items():
        r = r.withColumnRenamed(c, n)
    cond = None
    for c, n in renamed.items():
        e = F.col(c).eqNullSafe(F.col(n))
        cond = e if cond is None else cond & e
    return left.join(r, cond, "inner").drop(*renamed.values())


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column,
                      value: Column, out: str, how: str = "sum", inclusive: bool = True,
                      by_range: bool = False) -> DataFrame:
    """Add ``out``: the running ``sum``/``max``/``count`` of ``value`` per key in ``order``.

    ``chunk`` must be a non-decreasing function of the ordering (for
    example the first order column divided into fixed ranges), so that all
    rows of a chunk come after all rows of earlier chunks.  With
    ``inclusive=False`` the row itself is left out (the value of the rows
    strictly before it; null when there are none for ``max``).  With
    ``by_range=True`` (one numeric order column) rows with equal order values
    are treated alike: all of them see the same value, which includes all
    of them (``inclusive``) or none of them.  The names ``_chunk``, ``_v``,
    ``_t`` and ``_off`` are used inside and must not be input columns.
    """
    keys = list(keys)
    d = df.withColumn("_chunk", chunk).withColumn("_v", value)
    if how == "count":
        d = d.withColumn("_v", F.lit(1).cast("long"))
    agg = F.max if how == "max" else F.sum
    totals = d.groupBy(*keys, "_chunk").agg(agg("_v").alias("_t"))
    prev = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", agg("_t").over(prev).alias("_off"))
    joined = _null_safe_join(d, offsets, keys + ["_chunk"])
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    if by_range:
        within = within.rangeBetween(Window.unboundedPreceding, frame_end)
    else:
        within = within.rowsBetween(Window.unboundedPreceding, frame_end)
    inner = agg("_v").over(within)
    if how == "max":
        result = F.greatest(F.col("_off"), inner)  # greatest skips nulls
    else:
        result = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(inner, F.lit(0))
    return joined.withColumn(out, result).drop("_chunk", "_v", "_off")


def row_number_chunked(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column,
                       out: str) -> DataFrame:
    """0-based position of each row within its key in ``order`` (chunked)."""
    numbered = running_aggregate(df, keys, order, chunk, F.lit(1), out, how="count", inclusive=True)
    return numbered.withColumn(out, F.col(out) - 1)


def count_window_average(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column,
                         value: str, n: int, block_col: str = "block", avg_col: str = "avg") -> DataFrame:
    """Per key, each block of ``n`` consecutive rows gives one integer mean
    (sum div n); a short last block gives nothing."""
    numbered = row_number_chunked(df, keys, order, chunk, "_pos")
    blocks = numbered.withColumn(block_col, F.floor(F.col("_pos") / n).cast("long"))
    return (blocks.groupBy(*keys, block_col)
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
            .where(F.col("_n") == n)
            .select(*keys, block_col, F.expr(f"_s div {n}").alias(avg_col)))


def iterate_pairs(a: Column, b: Column, bound: int, max_steps: int) -> Column:
    """Apply ``(a, b) -> (b, a + b)`` at least once until either value reaches
    ``bound`` (or ``max_steps``); returns ``struct(a, b, steps)``.

    The loop runs inside one expression per row (``aggregate`` over a step
    sequence), so it needs neither shuffle nor state.
    """
    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"), F.lit(0).alias("steps"),
                     F.lit(False).alias("done"))

    def step(acc, _):
        stop = acc["done"]
        na, nb = acc["b"], acc["a"] + acc["b"]
        return F.when(stop, acc).otherwise(
            F.struct(na.alias("a"), nb.alias("b"), (acc["steps"] + 1).alias("steps"),
                     ((na >= bound) | (nb >= bound)).alias("done")))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(max_steps)), start, step)
    return F.struct(res["a"].alias("a"), res["b"].alias("b"), res["steps"].alias("steps"))


def gap_sessions(df: DataFrame, keys: Sequence[str], ts_us: Column, gap_us: int, chunk: Column,
                 value: str, out_count: str = "n_events", out_sum: str = "sum") -> DataFrame:
    """Sessions per key: a new session starts when an event comes more than
    ``gap_us`` after the previous one; events exactly ``gap_us`` apart stay
    together.  Returns ``keys, session_start_us, session_end_us`` (last event
    plus the gap), the event count and the sum of ``value``.

    Both scans are chunked running aggregates, so a key with a large share
    of the events is processed by many tasks, not one.
    """
    d = df.withColumn("_t", ts_us)
    # Range frames give all events of one time the same previous time and
    # the same session, whatever order the ties are scanned in.
    d = running_aggregate(d, keys, [F.col("_t")], chunk, F.col("_t"), "_prev", how="max", inclusive=False,
                          by_range=True)
    starts = F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_us), F.col("_t"))
    d = running_aggregate(d, keys, [F.col("_t")], chunk, starts, "_sess", how="max", inclusive=True,
                          by_range=True)
    return (d.groupBy(*keys, "_sess")
            .agg(F.count(F.lit(1)).alias(out_count), F.sum(value).cast("long").alias(out_sum),
                 F.max("_t").alias("_last"))
            .select(*keys, F.col("_sess").alias("session_start_us"),
                    (F.col("_last") + gap_us).alias("session_end_us"), out_count, out_sum))
