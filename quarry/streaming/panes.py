"""Event-time windows over one or two streams that report before they close.

A tumbling window fires at regular times after its start, up to its end, and each firing
has all of the window's rows before that time.  ``every_ms = size_ms`` gives one firing per window, when it
closes.  Rows of both streams are kept in one state until then, so a window with
rows of one side only comes out too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Keys of the state, each with the open windows whose hash it is: as many calls run side by side at most.
BUCKETS = 64

_ROWS = "at array<bigint>, key array<string>, side array<int>, value array<bigint>"
_OUT = "window_start_ms long, key string, fire_ms long, left array<bigint>, right array<bigint>"


class _Panes(StatefulProcessor):
    """Keeps the rows of open windows; an event-time timer stands at the next firing."""

    def __init__(self, size: int, every: int):
        self.size, self.every = size, every

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", _ROWS)
        self.until = handle.getValueState("until", "fired_until bigint")

    def _wait(self, rows: pd.DataFrame, now: int) -> None:
        """Set a timer for the first firing after ``now`` that has a row to report."""
        if len(rows):
            start = rows["at"] - rows["at"] % self.size
            since = np.maximum(rows["at"], now) - start
            self.handle.registerTimer(int((start + (since // self.every + 1) * self.every).min()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for new in rows:
            new = new.dropna(subset=["at", "value"]).astype({"at": "int64", "value": "int64", "side": "int64"})
            self.rows.appendValue(tuple(new[c].tolist() for c in ("at", "key", "side", "value")))
            self._wait(new, timerValues.getCurrentWatermarkInMs())
        yield pd.DataFrame()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        before = self.until.get()[0] if self.until.exists() else -1
        if now > before and self.rows.exists():
            rows = pd.concat([pd.DataFrame(dict(zip(("at", "key", "side", "value"), part))) for part in self.rows.get()], ignore_index=True)
            yield self._fire(rows, before, now)
            rows = rows[rows["at"] - rows["at"] % self.size + self.size > now]
            self.rows.clear()
            if len(rows):
                self.rows.appendValue(tuple(rows[c].tolist() for c in rows.columns))
            self._wait(rows, now)
            self.until.update((now,))
        yield pd.DataFrame()

    def _fire(self, rows: pd.DataFrame, before: int, now: int) -> pd.DataFrame:
        """All firings later than ``before`` and not later than ``now``."""
        at = rows["at"].to_numpy()
        start = at - at % self.size
        first = np.maximum(at - start, before - start) // self.every + 1
        last = np.minimum((now - start) // self.every, self.size // self.every)
        times = np.maximum(last - first + 1, 0)
        row = np.repeat(np.arange(len(rows)), times)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        fire = start[row] + (first[row] + nth) * self.every
        key = pd.factorize(rows["key"])[0][row]
        # One sort puts the rows of a pane together, left before right and each side ascending.
        order = np.lexsort((rows["value"].to_numpy()[row], rows["side"].to_numpy()[row], key, fire))
        row, fire, key = row[order], fire[order], key[order]
        value, right = rows["value"].to_numpy()[row], rows["side"].to_numpy()[row] == 1
        new = np.ones(len(row), dtype=bool)
        new[1:] = (fire[1:] != fire[:-1]) | (key[1:] != key[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(row))[:len(begin)]
        rights = np.append(0, np.cumsum(right))
        middle = end - (rights[end] - rights[begin])
        # Arrow takes lists and missing keys only from columns of plain objects.
        return pd.DataFrame({
            "window_start_ms": start[row[begin]],
            "key": pd.Series([k if isinstance(k, str) else None for k in rows["key"].to_numpy()[row[begin]]], dtype=object),
            "fire_ms": fire[begin],
            "left": pd.Series([value[i:j] for i, j in zip(begin, middle)], dtype=object),
            "right": pd.Series([value[i:j] for i, j in zip(middle, end)], dtype=object)})


def window_panes(stream: DataFrame, at_ms: Column, value: Column, size_ms: int, every_ms: int, delay: str,
                 key: Column | None = None, side: Column | None = None, buckets: int = BUCKETS) -> DataFrame:
    """``window_start_ms, key, fire_ms, left, right``: the values of each firing, ascending.

    ``at_ms`` is the event time in epoch milliseconds and ``side`` 0 (the default) or 1, for ``left``
    and ``right``.  Firings without a row don't come out.  A firing waits until rows of
    its time may no longer be ``delay`` late; rows that are later than that are dropped (``runner.drain`` tells
    how many).  Rows without a value or time are in no firing.  ``every_ms`` must divide ``size_ms``.
    """
    if size_ms % every_ms:
        raise ValueError("every_ms must divide size_ms")
    at = at_ms.cast("long")
    rows = stream.select(F.timestamp_millis(at).alias("event_time"), at.alias("at"),
                         (F.lit(None) if key is None else key).cast("string").alias("key"),
                         F.coalesce(F.lit(0) if side is None else side, F.lit(0)).cast("int").alias("side"), value.cast("long").alias("value"))
    rows = rows.withWatermark("event_time", delay)
    bucket = F.pmod(F.xxhash64(F.col("at") - F.pmod("at", F.lit(size_ms)), "key"), F.lit(buckets))
    return rows.withColumn("bucket", bucket).groupBy("bucket").transformWithStateInPandas(
        _Panes(size_ms, every_ms), _OUT, "Append", "EventTime")
