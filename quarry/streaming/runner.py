"""Running stream queries to completion over stored or live input.

``replay_folder`` lays a table out as an ordered series of files so that a
file stream source reads it back as fixed micro-batches.  ``drain`` runs a
streaming query with ``availableNow`` (or on a live source, until stopped)
into a sink with a checkpoint, so a stopped query resumes where it stopped
and every batch is written once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "replay_batch"


def _slice_number(df: DataFrame, order_col: str, n: int) -> Column:
    """Which of ``n`` equal parts of ``order_col``'s range a row lies in."""
    dtype = df.schema[order_col].dataType.simpleString()
    at = F.unix_micros(F.col(order_col).cast("timestamp")) if dtype.startswith("timestamp") else F.col(order_col)
    lo, hi = df.agg(F.min(at), F.max(at)).first()
    if lo is None:
        return F.lit(0)
    return F.least(F.floor((at - F.lit(lo)) / float(hi - lo + 1) * n), F.lit(n - 1)).cast("int")


def _last_row(df: DataFrame, time_col: str, after: str) -> DataFrame:
    """A row whose ``time_col`` is ``after`` later than the latest of ``df``, and nothing else in it."""
    last = df.agg(F.max(time_col).alias(time_col))
    wait = F.expr(f"INTERVAL {after}")
    at = F.col(time_col) + wait if isinstance(df.schema[time_col].dataType, T.TimestampType) else \
        F.unix_millis(F.timestamp_millis(time_col) + wait)
    return last.select(*((at if c == time_col else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in df.columns))


def replay_steps(df: DataFrame, order_col: str, n: int, path: str, run: Callable[[], None],
                 end: tuple[str, str] | None = None) -> None:
    """Let ``df`` arrive in ``path`` in ``n`` slices of ``order_col``'s range, and
    call ``run`` after each, which drains a stream over ``path``.  A slice is written by
    as many tasks as it needs, and all of it is one increment.

    ``end`` names the event-time column and a while, such as "1 day", that is longer than any row is late.  Then a last
    row comes so much later than all others and with no other value, which closes every window."""
    number = _slice_number(df, order_col, n)
    for i in range(n):
        df.where(number == i).write.mode("append").parquet(path)
        if end and i == n - 1:
            _last_row(df, *end).write.mode("append").parquet(path)
        run()


def replay_folder(df: DataFrame, order_col: str, n_batches: int, path: str) -> str:
    """Write ``df`` as ``n_batches`` slices of ``order_col``'s range, one
    folder and one file per slice; returns the folder.  A file stream reads
    files by their modification time, so the slices are written one after
    another; choose ``n_batches`` so that a slice suits one task."""
    sliced = df.withColumn(BATCH_COL, _slice_number(df, order_col, n_batches)).persist()
    for i in range(n_batches):
        (sliced.where(F.col(BATCH_COL) == i).repartition(1)
         .write.mode("append").partitionBy(BATCH_COL).parquet(path))
    sliced.unpersist()
    return path


def read_replay(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The replay folder as a stream, one file (one slice) per micro-batch."""
    full = T.StructType(list(schema.fields))
    if BATCH_COL not in full.fieldNames():
        full = full.add(BATCH_COL, T.IntegerType())
    return (spark.readStream.schema(full).option("maxFilesPerTrigger", files_per_batch)
            .option("basePath", path).parquet(path))


#: For keyed state with timers, and for a full count of late rows.
TIMER_SETTINGS = {"spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
COUNT_SETTINGS = {"spark.sql.streaming.numRecentProgressUpdates": "10000"}


def _start(writer, settings: dict[str, str], conf) -> StreamingQuery:
    """Start a query with settings of its own; it keeps them when they are set back."""
    before = {k: conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            conf.set(k, v)
        return writer.start()
    finally:
        for k, v in before.items():
            conf.set(k, v)


def late_rows(query: StreamingQuery) -> int:
    """Rows that a query has dropped because the watermark had passed their time.

    Joins, duplicate removal and keyed state count every row.  A windowed
    aggregation counts what is left of them after its first step, which may be fewer.
    """
    return sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])


def drain(stream: DataFrame, checkpoint: str, *, sink_path: str | None = None, fmt: str = "parquet",
          mode: str = "append", foreach_batch: Callable | None = None, query_name: str | None = None,
          available_now: bool = True, timers: bool = False) -> int:
    """Run ``stream`` into its sink until the input available now is consumed, and
    return its ``late_rows``.  Set ``timers`` for a stream with ``transformWithState``."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if query_name:
        w = w.queryName(query_name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(fmt).option("path", sink_path)
    if available_now:
        w = w.trigger(availableNow=True)
    q = _start(w, COUNT_SETTINGS | (TIMER_SETTINGS if timers else {}), stream.sparkSession.conf)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return late_rows(q)
