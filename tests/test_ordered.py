"""Chunked running scans, sessions, count windows, pair iteration and the
delta trigger against plain Python versions on made-up rows."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import ordered
from quarry.operators.triggers import delta_trigger_max


def _rows(seed=1, n=400):
    rnd = random.Random(seed)
    # Made up for the test: one hot key holding most rows, ties in time, nulls in keys.
    keys = ["hot"] * 6 + ["a", "b", None]
    return [(rnd.choice(keys), rnd.randint(0, 50) * 1000, i, rnd.randint(-5, 9)) for i in range(n)]


def test_running_sum_and_max_match_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    chunk = F.floor(F.col("t") / 7000)
    s = ordered.running_aggregate(df, ["k"], [F.col("t"), F.col("i")], chunk, F.col("v"), "run")
    m = ordered.running_aggregate(s, ["k"], [F.col("t"), F.col("i")], chunk, F.col("v"), "mx", how="max",
                                  inclusive=False)
    got = {r["i"]: (r["run"], r["mx"]) for r in m.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "i", "v"]).fillna({"k": "<null>"}).sort_values(["k", "t", "i"])
    for _, g in pdf.groupby("k"):
        total, best = 0, None
        for r in g.itertuples():
            total += r.v
            assert got[r.i] == (total, best)
            best = r.v if best is None else max(best, r.v)


def test_gap_sessions(spark):
    df = spark.createDataFrame([("u", 1), ("u", 4), ("u", 8), ("u", 11), ("u", 15), ("w", 2)], "k string, t long")
    out = ordered.gap_sessions(df.withColumn("v", F.lit(1)), ["k"], F.col("t"), 3, F.floor(F.col("t") / 5), "v")
    got = sorted((r["k"], r["session_start_us"], r["session_end_us"], r["n_events"]) for r in out.collect())
    assert got == [("u", 1, 7, 2), ("u", 8, 14, 2), ("u", 15, 18, 1), ("w", 2, 5, 1)]


def test_count_window_average_drops_short_block(spark):
    df = spark.createDataFrame([(1, t, s) for t, s in [(1, 10), (2, 15), (3, 20), (4, 25), (5, 30)]],
                               "car int, t long, speed int")
    out = ordered.count_window_average(df, ["car"], [F.col("t")], F.floor(F.col("t") / 2), "speed", 2)
    assert sorted((r["block"], r["avg"]) for r in out.collect()) == [(0, 12), (1, 22)]


def test_iterate_pairs_examples(spark):
    df = spark.createDataFrame([(1, 1), (49, 49)], "a int, b int")
    res = df.select(ordered.iterate_pairs(F.col("a"), F.col("b"), 100, 1000).alias("r")).collect()
    assert (res[0]["r"]["a"], res[0]["r"]["b"], res[0]["r"]["steps"]) == (89, 144, 10)
    assert res[1]["r"]["steps"] == 2


def _delta_ref(rows, delta, horizon):
    out = []
    for car in sorted({r[0] for r in rows}):
        rs = sorted([r for r in rows if r[0] == car], key=lambda r: (r[3], r[2], r[1]))
        anchor, seen = None, []
        for r in rs:
            seen.append(r)
            if anchor is None:
                anchor = r[2]
                continue
            if r[2] - anchor > delta:
                anchor = r[2]
                win = [s for s in seen if r[3] - horizon < s[3] <= r[3]]
                best = max(win, key=lambda s: s[1])  # first of the largest in order
                out.append((car, r[3], best[1], best[2], best[3]))
    return sorted(out)


def test_delta_trigger_matches_python(spark):
    rnd = random.Random(3)
    rows, dist = [], {1: 0.0, 2: 0.0}
    for i in range(600):
        car = rnd.choice([1, 2])
        dist[car] += rnd.choice([0.0, 5.0, 12.5, 30.0])
        rows.append((car, rnd.randint(0, 20) * 5, dist[car], i * 100 + rnd.randint(0, 3000)))
    df = spark.createDataFrame(rows, "car_id int, speed int, distance double, ts_ms long")
    got = delta_trigger_max(df, "car_id", "ts_ms", "distance", "speed", ["ts_ms", "distance", "speed"], 50.0, 10_000)
    got = sorted(tuple(r) for r in got.select("car_id", "fire_ts_ms", "speed", "distance", "ts_ms").collect())
    assert got == _delta_ref(rows, 50.0, 10_000)


def test_gap_sessions_with_tied_times(spark):
    # Made-up events: repeated times, including a repeat on a session start.
    rows = [("u", t) for t in [1, 1, 1, 4, 4, 8, 8, 8, 11, 20, 20]] * 3
    df = spark.createDataFrame(rows, "k string, t long").withColumn("v", F.lit(1))
    for _ in range(3):
        out = ordered.gap_sessions(df.repartition(7), ["k"], F.col("t"), 3, F.floor(F.col("t") / 5), "v")
        got = sorted((r["session_start_us"], r["session_end_us"], r["n_events"]) for r in out.collect())
        assert got == [(1, 7, 15), (8, 14, 12), (20, 23, 6)]


@pytest.mark.parametrize("part_rows", [1 << 14, 16])
def test_parallel_delta_trigger_matches_python(spark, part_rows):
    from quarry.operators.triggers import delta_trigger_max_parallel
    rnd = random.Random(5)
    rows, dist = [], {1: 0.0, 2: 0.0, 3: 0.0}
    for i in range(900):
        car = rnd.choice([1, 2, 3])
        # Made-up readings; speeds in steps of 5 km/h give many exact 50 m gaps.
        step = rnd.choice([0, 5, 10, 25]) / 3.6
        dist[car] = dist[car] + step if car != 3 else max(0.0, dist[car] + rnd.choice([-30.0, 40.0]))
        rows.append((car, rnd.randint(0, 20) * 5, dist[car], i * 100 + rnd.randint(0, 3000)))
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "car_id int, speed int, distance double, ts_ms long")
    got = delta_trigger_max_parallel(df, "car_id", "ts_ms", "distance", "speed", ["ts_ms", "distance", "speed"],
                                     50.0, 10_000, 5_000, 100.0, part_rows)
    got = sorted(tuple(r) for r in got.select("car_id", "fire_ts_ms", "speed", "distance", "ts_ms").collect())
    assert got == _delta_ref(rows, 50.0, 10_000)
