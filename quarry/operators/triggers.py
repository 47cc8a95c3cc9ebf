"""Delta-triggered windows: fire when a position has moved far enough.

Per key, rows are scanned in order.  The first row sets the anchor and
fires nothing; a later row fires when ``position - anchor > delta`` and
becomes the new anchor.  A firing emits the row of largest value among the
key's rows with time in ``(fire_time - horizon, fire_time]`` seen so far,
the earliest in the order on a tie.  Because the anchor moves with the data,
the scan is sequential per key; it runs in ``applyInPandas`` over one key's
rows at a time, with a monotonic queue for the window maximum.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import row_number_chunked, running_aggregate


def scan_delta_trigger(pdf: pd.DataFrame, key: str, ts: str, position: str, value: str, delta: float, horizon: int,
                       anchor: float | None = None, kept: int = 0) -> tuple[pd.DataFrame, float | None, pd.DataFrame]:
    """Scan one key's rows, which are in order.  Returns the firings, the last
    anchor, and the rows that a later firing may still choose.

    To go on where an earlier scan stopped, put the rows that it returned first,
    and give their number as ``kept`` and its anchor.
    """
    t = pdf[ts].to_numpy()
    pos = pdf[position].to_numpy(dtype=np.float64)
    val = pdf[value].to_numpy()
    window: deque[int] = deque(range(kept))  # indexes with strictly decreasing values
    fires = []
    for i in range(kept, len(pdf)):
        while window and val[window[-1]] < val[i]:
            window.pop()
        window.append(i)
        while t[window[0]] <= t[i] - horizon:
            window.popleft()
        if anchor is None:
            anchor = pos[i]
        elif pos[i] - anchor > delta:
            anchor = pos[i]
            fires.append((i, window[0]))
    fi, bi = np.array(fires, dtype=np.int64).reshape(-1, 2).T
    found = pd.DataFrame({key: pdf[key].to_numpy()[fi], "fire_" + ts: t[fi], value: val[bi], position: pos[bi], ts: t[bi]})
    return found, anchor, pdf.iloc[list(window)]


def delta_trigger_max(df: DataFrame, key: str, ts: str, position: str, value: str, order: list[str],
                      delta: float, horizon: int) -> DataFrame:
    """One row per firing: key, fire time, and the chosen row's value,
    position and time."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = (f"{key} {fields[key]}, fire_{ts} {fields[ts]}, {value} {fields[value]}, "
              f"{position} double, {ts} {fields[ts]}")
    cols = list(dict.fromkeys([key, ts, position, value, *order]))
    return df.select(*cols).groupBy(key).applyInPandas(
        lambda pdf: scan_delta_trigger(pdf.sort_values(order, kind="mergesort"), key, ts, position, value, delta, horizon)[0],
        schema)


# ---------------------------------------------------------------- parallel form

#: Rows of one key that one task follows at a time.
PART_ROWS = 1 << 14


def _cut(df: DataFrame) -> DataFrame:
    from quarry.session import work_root
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _window_best(pdf: pd.DataFrame, key: str, ts: str, position: str, value: str, horizon: int) -> pd.DataFrame:
    """Within one chunk plus its halo: the best row of each firing's window."""
    pdf = pdf.sort_values("_idx", kind="mergesort").reset_index(drop=True)
    t = pdf[ts].to_numpy()
    val = pdf[value].to_numpy()
    fire = pdf["_fire"].to_numpy()
    window: deque[int] = deque()
    out = []
    for i in range(len(pdf)):
        while window and val[window[-1]] < val[i]:
            window.pop()
        window.append(i)
        while t[window[0]] <= t[i] - horizon:
            window.popleft()
        if fire[i]:
            out.append((i, window[0]))
    cols = [key, "fire_" + ts, value, position, ts]
    if not out:
        return pd.DataFrame({c: pd.Series(dtype="float64" if c == position else "int64") for c in cols})
    fi, bi = (np.array(x) for x in zip(*out))
    return pd.DataFrame({key: pdf[key].to_numpy()[fi], "fire_" + ts: t[fi], value: val[bi],
                         position: pdf[position].to_numpy(dtype=np.float64)[bi], ts: t[bi]})


def _exceed_threshold(delta: float):
    """Pandas UDF: the smallest double x with ``x - d > delta`` for each d."""
    @F.pandas_udf("double")
    def threshold(d: pd.Series) -> pd.Series:
        base = d.to_numpy(dtype=np.float64)
        x = base + delta
        for _ in range(8):  # step down while the value below still exceeds
            lower = np.nextafter(x, -np.inf)
            down = (lower - base) > delta
            if not down.any():
                break
            x = np.where(down, lower, x)
        for _ in range(8):  # step up while x itself does not exceed
            up = ~((x - base) > delta)
            if not up.any():
                break
            x = np.where(up, np.nextafter(x, np.inf), x)
        return pd.Series(x)
    return threshold


def _follow(pdf: pd.DataFrame, key: str, part_rows: int) -> pd.DataFrame:
    """Where following ``_j`` from each row first leaves the row's part."""
    low = int(pdf["_part"].iloc[0]) * part_rows
    jump = np.full(part_rows, -1, dtype=np.int64)
    jump[pdf["_idx"].to_numpy() - low] = pdf["_j"].to_numpy()
    while True:  # each pass doubles the distance covered
        inside = np.flatnonzero((jump >= 0) & (jump < low + part_rows))
        if not len(inside):
            break
        jump[inside] = jump[jump[inside] - low]
    left = np.flatnonzero(jump >= 0)
    return pd.DataFrame({key: pdf[key].iloc[0], "_idx": left + low, "_j": jump[left]})


def _mark(pdf: pd.DataFrame, key: str, part_rows: int) -> pd.DataFrame:
    """The rows of a part that the chain visits; its first one has no ``_j``."""
    start = pdf["_j"].isna()
    rows = pdf[~start]
    jump = dict(zip(rows["_idx"].astype("int64"), rows["_j"].astype("int64")))
    chain, at = [], int(pdf.loc[start, "_idx"].iloc[0]) if start.any() else None
    end = (int(pdf["_part"].iloc[0]) + 1) * part_rows
    while at is not None and at < end:
        chain.append(at)
        at = jump.get(at)
    return pd.DataFrame({key: pd.Series(pdf[key].iloc[0], index=range(len(chain))), "_idx": pd.Series(chain, dtype="int64")})


def delta_trigger_max_parallel(df: DataFrame, key: str, ts: str, position: str, value: str, order: list[str],
                               delta: float, horizon: int, time_chunk: int, position_chunk: float,
                               part_rows: int = PART_ROWS) -> DataFrame:
    """The delta trigger of ``delta_trigger_max`` without a per-key scan.

    ``delta`` must not be negative.  Then a firing row lies further than every row
    before it, so each row's position may be replaced by the furthest one so far,
    which never decreases:

    1. rows are numbered per key with a chunked running count;
    2. the next firing row after row i is the first whose furthest position
       exceeds ``position_i + delta``; its number is the count of rows at or below
       that value, a running count over the merged list of positions and
       thresholds (chunked by position);
    3. the firings are the rows reached from the first row by following "next".
       Every key is cut into parts of ``part_rows`` rows.  Within a part "next" is
       followed in one task; pointer doubling then only has to jump from part
       to part, and each part that the chain enters marks its own rows;
    4. each firing's window maximum comes from a monotonic queue run per
       time chunk of the key (plus the chunk before it as a halo).

    Every step is a join, an aggregation or a window over key and chunk, so
    a key with a large share of the rows runs on many tasks.
    """
    if delta < 0:
        raise ValueError("delta must not be negative")
    fields = {f.name: f.dataType for f in df.schema.fields}
    base = df.select(*dict.fromkeys([key, ts, position, value, *order]))
    tchunk = F.floor(F.col(ts) / time_chunk)
    numbered = _cut(row_number_chunked(base, [key], [F.col(c) for c in order], tchunk, "_idx"))
    reached = running_aggregate(numbered, [key], [F.col("_idx")], tchunk, F.col(position).cast("double"), "_far", how="max") \
        .select(key, "_idx", "_far")

    # 2. A row j fires after an anchor i when ``d_j - d_i > delta`` in floating
    # point; the smallest such d is found exactly (a few ulp steps around d_i + delta).
    thr = _exceed_threshold(delta)
    data = reached.select(key, F.col("_far").alias("_val"), F.lit(1).alias("_typ"), F.lit(None).cast("long").alias("_qi"))
    queries = reached.select(key, thr("_far").alias("_val"), F.lit(0).alias("_typ"), F.col("_idx").alias("_qi"))
    counted = running_aggregate(data.unionByName(queries), [key], [F.col("_val"), F.col("_typ")],
                                F.floor(F.col("_val") / position_chunk), F.col("_typ").cast("long"), "_c")
    sizes = _cut(numbered.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    part = F.floor(F.col("_idx") / part_rows).alias("_part")
    nxt = _cut(counted.where(F.col("_typ") == 0).join(sizes, key).where((F.col("_c") < F.col("_n")) & (F.col("_c") > F.col("_qi")))  # a missing position leads nowhere
               .select(key, F.col("_qi").alias("_idx"), F.col("_c").alias("_j")).select("*", part))

    # 3. Jumps of 1, 2, 4, ... parts, then the chain's first row in every part.
    kind = fields[key].simpleString()
    entries = numbered.where(F.col("_idx") == 0).select(key, "_idx")
    parts = (sizes.agg(F.max("_n")).first()[0] or 0) // part_rows
    jumps = []
    for _ in range(int(parts).bit_length()):
        if not jumps:
            jumps.append(_cut(nxt.groupBy(key, "_part").applyInPandas(
                lambda pdf: _follow(pdf, key, part_rows), f"{key} {kind}, _idx long, _j long")))
            continue
        a, b = jumps[-1], jumps[-1].select(key, F.col("_idx").alias("_j"), F.col("_j").alias("_k"))
        jumps.append(_cut(a.join(b, [key, "_j"]).select(key, "_idx", F.col("_k").alias("_j"))))
    for j in reversed(jumps):
        moved = entries.join(j, [key, "_idx"]).select(key, F.col("_j").alias("_idx"))
        entries = _cut(entries.unionByName(moved).distinct())
    starts = entries.select(key, "_idx", F.lit(None).cast("long").alias("_j"), part)
    chain = nxt.unionByName(starts).groupBy(key, "_part").applyInPandas(
        lambda pdf: _mark(pdf, key, part_rows), f"{key} {kind}, _idx long")
    fires = chain.where(F.col("_idx") > 0).withColumn("_fire", F.lit(True))

    # 4. window maxima per time chunk with the previous chunk as halo.
    size = max(time_chunk, horizon)
    rows = numbered.select(key, ts, position, value, "_idx").join(fires, [key, "_idx"], "left") \
        .withColumn("_fire", F.coalesce("_fire", F.lit(False)))
    own = F.floor(F.col(ts) / size)
    spread_rows = rows.select("*", F.explode(F.array(own, own + 1)).alias("_g")) \
        .withColumn("_fire", F.col("_fire") & (F.col("_g") == own))
    schema = (f"{key} {fields[key].simpleString()}, fire_{ts} {fields[ts].simpleString()}, "
              f"{value} {fields[value].simpleString()}, {position} double, {ts} {fields[ts].simpleString()}")
    return spread_rows.groupBy(key, "_g").applyInPandas(
        lambda pdf: _window_best(pdf, key, ts, position, value, horizon), schema)
