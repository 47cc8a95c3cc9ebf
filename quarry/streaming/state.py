"""Custom keyed state for streams (``applyInPandasWithState``).

Each function keeps one small state per key and emits rows as records are
processed.  Spark gathers all of a key's rows of one micro-batch into one
call, sorts nothing, and keeps the state in its fault-tolerant state store;
the functions sort the batch's rows by the given order themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.operators.triggers import scan_delta_trigger


def running_totals(stream: DataFrame, key: str, order: Sequence[str], seeds: Mapping[str, int]) -> DataFrame:
    """One row per occurrence: ``key, order..., total`` where the total starts
    from ``seeds`` (0 for an unseeded key) and grows by one per occurrence.

    ``seeds`` is a parameter table of known, small size; a seeded key that
    never occurs produces nothing.
    """
    seeds = dict(seeds)
    order = list(order)
    out_schema = f"{key} string, " + ", ".join(
        f"{c} {stream.schema[c].dataType.simpleString()}" for c in order) + ", total long"

    def step(k, batches: Iterator[pd.DataFrame], st: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        start = st.get[0] if st.exists else int(seeds.get(k[0], 0))
        totals = start + pd.Series(range(1, len(pdf) + 1), dtype="int64").to_numpy()
        st.update((int(totals[-1]),))
        out = pdf[[key, *order]].copy()
        out["total"] = totals
        yield out

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, "total long", "append",
                                                      GroupStateTimeout.NoTimeout)


def running_sums(stream: DataFrame, key: str, order: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """One row per record: the running sum of ``value`` of its key so far."""
    order = list(order)
    fields = {f.name: f.dataType.simpleString() for f in stream.schema.fields}
    out_schema = ", ".join(f"{c} {fields[c]}" for c in [key, *order]) + f", {out} long"

    def step(k, batches: Iterator[pd.DataFrame], st: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        start = st.get[0] if st.exists else 0
        sums = start + pdf[value].astype("int64").cumsum().to_numpy()
        st.update((int(sums[-1]),))
        res = pdf[[key, *order]].copy()
        res[out] = sums
        yield res

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, f"{out} long", "append",
                                                      GroupStateTimeout.NoTimeout)


def count_window_averages(stream: DataFrame, key: str, order: Sequence[str], value: str, n: int = 2,
                          block: str = "block", out: str = "avg") -> DataFrame:
    """Per key, every ``n`` consecutive records give one integer mean
    (sum div n).  The state is the open block (count, sum) and the number
    of blocks closed so far; an unfinished block waits for the next batch."""
    order = list(order)
    key_type = stream.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, {block} long, {out} long"

    def step(k, batches: Iterator[pd.DataFrame], st: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        done, count, total = st.get if st.exists else (0, 0, 0)
        rows = []
        for v in pdf[value].astype("int64"):
            count += 1
            total += int(v)
            if count == n:
                rows.append((k[0], done, total // n))
                done, count, total = done + 1, 0, 0
        st.update((done, count, total))
        yield pd.DataFrame(rows, columns=[key, block, out]) if rows else \
            pd.DataFrame({key: pd.Series(dtype="int64"), block: pd.Series(dtype="int64"), out: pd.Series(dtype="int64")})

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, "done long, count long, total long",
                                                      "append", GroupStateTimeout.NoTimeout)


def delta_trigger_maxima(stream: DataFrame, key: str, ts: str, position: str, value: str, order: Sequence[str],
                         delta: float, horizon: int) -> DataFrame:
    """The stream form of ``delta_trigger_max``: a row per firing, as soon as
    its batch is read.  The state is the key's anchor and the few rows of the last
    ``horizon`` that a later firing may still choose."""
    order = list(order)
    fields = {f.name: f.dataType.simpleString() for f in stream.schema.fields}
    columns = list(dict.fromkeys([key, ts, position, value, *order]))
    out_schema = (f"{key} {fields[key]}, fire_{ts} {fields[ts]}, {value} {fields[value]}, "
                  f"{position} double, {ts} {fields[ts]}")

    def step(k, batches: Iterator[pd.DataFrame], st: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort")
        anchor, kept = None, 0
        if st.exists:
            anchor, *old = st.get
            before = pd.DataFrame({key: k[0], **dict(zip((ts, position, value), map(list, old)))})
            kept, pdf = len(before), pd.concat([before, pdf], ignore_index=True)
        found, anchor, rest = scan_delta_trigger(pdf, key, ts, position, value, delta, horizon, anchor, kept)
        st.update((float(anchor), *(rest[c].tolist() for c in (ts, position, value))))
        yield found

    state = f"anchor double, times array<{fields[ts]}>, places array<{fields[position]}>, amounts array<{fields[value]}>"
    return stream.select(*columns).groupBy(key).applyInPandasWithState(step, out_schema, state, "append",
                                                                       GroupStateTimeout.NoTimeout)
