"""Stream forms agree with the table forms, and restarts neither lose nor
repeat output."""

import tempfile

from pyspark.sql import functions as F

from quarry.plans import edits
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import runner
from tests.compare import assert_same


def _scratch():
    return tempfile.mkdtemp(prefix="quarry-test-")


def test_tumbling_sum_stream_equals_table(spark, small_dir):
    work = _scratch()
    e = read_table(spark, small_dir, "wiki_edits")
    path = runner.replay_folder(e, "received_at", 3, f"{work}/replay")
    stream = runner.read_replay(spark, path, SCHEMAS["wiki_edits"]).withWatermark("received_at", "0 seconds")
    sums = edits.edit_bytes(stream)
    runner.drain(sums, f"{work}/ck", mode="complete", fmt="memory", query_name="edit_sums_test")
    got = spark.table("edit_sums_test")
    assert_same(got.toArrow(), edits.edit_bytes_per_user(spark, small_dir).toArrow())


def test_window_join_stream_equals_table(spark, small_dir):
    from quarry.plans import cars
    from quarry.streaming.joins import window_join
    work = _scratch()
    g = read_table(spark, small_dir, "grades")
    s = read_table(spark, small_dir, "salaries")
    gp = runner.replay_folder(g, "ts_ms", 3, f"{work}/g")
    sp = runner.replay_folder(s, "ts_ms", 3, f"{work}/s")
    gs = runner.read_replay(spark, gp, SCHEMAS["grades"])
    ss = runner.read_replay(spark, sp, SCHEMAS["salaries"])
    joined = window_join(gs, ss, "name", "ts_ms", 5, ["grade"], ["salary"], delay="10 seconds")
    runner.drain(joined, f"{work}/ck", sink_path=f"{work}/out")
    got = spark.read.parquet(f"{work}/out")
    assert_same(got.toArrow(), cars.grade_salary_join(spark, small_dir).toArrow())


def test_last_pane_holds_the_whole_window(spark, small_dir):
    panes = edits.edit_pane_updates(spark, small_dir)
    last = panes.where(F.col("fire_ms") == F.col("window_start_ms") + 10) \
        .select("window_start_ms", "page_title", "growing", "shrinking")
    e = read_table(spark, small_dir, "wiki_edits")
    ms = F.floor(F.unix_micros("ts") / 1000).cast("long")
    full = (e.select("page_title", "byte_diff", (ms - F.pmod(ms, F.lit(10))).alias("window_start_ms"))
            .groupBy("window_start_ms", "page_title")
            .agg(F.sort_array(F.collect_list(F.when(F.col("byte_diff") >= 0, F.col("byte_diff")))).alias("growing"),
                 F.sort_array(F.collect_list(F.when(F.col("byte_diff") < 0, F.col("byte_diff")))).alias("shrinking")))
    assert_same(last.toArrow(), full.toArrow())
    # Panes only grow while a window is open.
    sizes = panes.select("window_start_ms", "page_title", "fire_ms",
                         (F.size("growing") + F.size("shrinking")).alias("n")).collect()
    by = {}
    for r in sizes:
        by.setdefault((r["window_start_ms"], r["page_title"]), []).append((r["fire_ms"], r["n"]))
    for seq in by.values():
        seq.sort()
        assert all(a[1] <= b[1] for a, b in zip(seq, seq[1:]))


def test_stream_running_sums_and_count_windows_equal_tables(spark, small_dir):
    from quarry.plans import cars
    from quarry.streaming import state
    work = _scratch()
    e = read_table(spark, small_dir, "wiki_edits").select("edit_id", "page_title", "ts", "received_at", "byte_diff")
    path = runner.replay_folder(e, "ts", 3, f"{work}/edits")
    stream = runner.read_replay(spark, path, e.schema)
    sums = state.running_sums(stream, "page_title", ["ts", "edit_id", "received_at"], "byte_diff", "running_bytes")
    runner.drain(sums, f"{work}/ck1", sink_path=f"{work}/sums")
    got = spark.read.parquet(f"{work}/sums").select("edit_id", "page_title", "ts", "received_at", "running_bytes")
    assert_same(got.toArrow(), edits.page_size_running_total(spark, small_dir).toArrow())

    r = read_table(spark, small_dir, "car_readings")
    rpath = runner.replay_folder(r, "ts_ms", 3, f"{work}/cars")
    rstream = runner.read_replay(spark, rpath, r.schema)
    avgs = state.count_window_averages(rstream, "car_id", ["ts_ms", "distance", "speed"], "speed", 2, "block",
                                       "avg_speed")
    runner.drain(avgs, f"{work}/ck2", sink_path=f"{work}/avgs")
    got = spark.read.parquet(f"{work}/avgs").select("car_id", "block", "avg_speed")
    assert_same(got.toArrow(), cars.speed_pair_average(spark, small_dir).toArrow())


def test_stream_delta_trigger_equals_table(spark, small_dir, tmp_path):
    from quarry.operators.triggers import delta_trigger_max
    from quarry.plans import cars
    from quarry.streaming import state
    readings = read_table(spark, small_dir, "car_readings")
    how = ("car_id", "ts_ms", "distance", "speed", cars.READING_ORDER, 50.0, 10_000)

    def go_on():
        stream = spark.readStream.schema(readings.schema).parquet(f"{tmp_path}/readings")
        runner.drain(state.delta_trigger_maxima(stream, *how), f"{tmp_path}/ck", sink_path=f"{tmp_path}/out")

    runner.replay_steps(readings, "ts_ms", 4, f"{tmp_path}/readings", go_on)
    want = delta_trigger_max(readings, *how)
    assert want.count() > 10
    assert_same(spark.read.parquet(f"{tmp_path}/out").toArrow(), want.toArrow())
