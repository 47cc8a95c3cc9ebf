"""Open windows that report, joins in order of arrival, refitted models and double outputs, each across restarts."""

import random

import pandas as pd
from pyspark.sql import functions as F
from quarry.streaming import runner
from quarry.streaming.joins import enrich_in_order
from quarry.streaming.models import newest_lines
from quarry.streaming.panes import _Panes, window_panes


def test_open_windows_fire_again_and_late_rows_are_counted(spark, tmp_path):
    schema = "ms long, who string, side int, v long"

    def arrive(*rows):
        """The firings that these rows bring, and how many rows were late."""
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        panes = window_panes(stream, F.col("ms"), F.col("v"), 100, 50, "10 milliseconds", F.col("who"), F.col("side"), buckets=3)
        late = runner.drain(panes, f"{tmp_path}/checkpoint", sink_path=f"{tmp_path}/out", timers=True)
        now = {(r.window_start_ms, r.key, r.fire_ms, tuple(r.left), tuple(r.right)) for r in spark.read.schema(panes.schema).parquet(f"{tmp_path}/out").collect()}
        new, before[:] = now - set(before), now
        return new, late

    before = []
    assert arrive((1000, "a", 0, 5), (1010, "a", 1, 7), (1040, "b", 1, 1), (1065, None, 0, 3)) == \
        ({(1000, "a", 1050, (5,), (7,)), (1000, "b", 1050, (), (1,))}, 0)
    # The window is still open: its first rows are reported again, with those that came since.
    assert arrive((1060, "a", 0, 2), (1115, "b", 0, 4)) == (
        {(1000, "a", 1100, (2, 5), (7,)), (1000, "b", 1100, (), (1,)), (1000, None, 1100, (3,), ())}, 0)
    # Three rows come after their time has passed; they are dropped and counted.
    got, late = arrive((1001, "a", 0, 9), (1002, "b", 0, 9), (1099, "a", 1, 9), (1120, "b", 1, 6), (None, None, None, None), (5000, None, None, None))
    assert (got, late) == ({(1100, "b", 1150, (4,), (6,)), (1100, "b", 1200, (4,), (6,))}, 3)


def test_panes_hold_the_sorted_rows_of_both_sides():
    rng = random.Random(7)
    rows = [(rng.randrange(60), rng.choice(["a", "b", None]), rng.randrange(2), rng.randrange(9)) for _ in range(200)]
    for rows, before, now in ((rows, -1, 100), (rows, 13, 47), (rows[:1], -1, 100), (rows, 200, 201), ([], -1, 100)):
        want = {}
        for at, key, side, value in rows:
            start = at - at % 10
            for fire in range(at - at % 2 + 2, start + 11, 2):
                if before < fire <= now:
                    want.setdefault((start, key, fire), ([], []))[side].append(value)
        table = pd.DataFrame(rows, columns=["at", "key", "side", "value"]).astype({"at": "int64", "side": "int64", "value": "int64"})
        got = _Panes(10, 2)._fire(table, before, now)
        assert len(got) == len(want)
        assert {(r.window_start_ms, r.key, r.fire_ms): ([*r.left], [*r.right]) for r in got.itertuples()} == \
            {k: (sorted(left), sorted(right)) for k, (left, right) in want.items()}


def test_rows_leave_in_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(4)
    sent = []
    ranks = spark.createDataFrame([(k, k * 10) for k in range(5)], "k int, rank int")
    for _ in range(3):
        rows = [(rng.choice([0, 0, 0, 1, 4, 7]), n) for n in range(len(sent), len(sent) + 400)]
        sent += rows
        spark.createDataFrame(rows, "k int, n int").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("k int, n int").parquet(f"{tmp_path}/in")
        got = enrich_in_order(stream, ranks, "k", f"{tmp_path}/out", f"{tmp_path}/checkpoint").collect()
        assert [(r.k, r.n, r["rank"]) for r in got] == [(k, n, k * 10 if k < 5 else None) for k, n in sent]


def test_models_are_the_same_when_a_batch_runs_again(spark, tmp_path):
    rows = [(k, t, 3.0 * t + 50 * k + (t // 10) ** 2) for k in range(3) for t in range(0, 60, 1 + k)]
    table = spark.createDataFrame(rows, "car int, t int, y double")

    def scores(batch, number):
        lined = newest_lines(batch, number, f"{tmp_path}/versions", F.col("car"), F.floor(F.col("t") / 10), F.col("t"), F.col("y"))
        return sorted((r.car, r.t, r.line and (r.line.win, round(r.line.slope, 6), round(r.line.start, 6))) for r in lined.collect())

    parts = [table.where("t < 25"), table.where("t between 25 and 31"), table.where("t > 31")]
    first = [scores(p, i) for i, p in enumerate(parts)]
    assert scores(parts[1], 1) == first[1] and scores(parts[2], 2) == first[2]
    want = [(k, t, (t // 10 - 1, 3.0, float(50 * k + (t // 10 - 1) ** 2)) if t >= 10 else None) for k, t, _ in rows]
    assert sorted(sum(first, [])) == sorted(want)
