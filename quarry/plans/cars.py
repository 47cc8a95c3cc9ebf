"""Jobs over keyed readings: car telemetry, and the grade and salary streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tuple_text
from quarry.operators import ordered
from quarry.operators import relational as rel
from quarry.operators.triggers import delta_trigger_max_parallel
from quarry.session import new_work_dir
from quarry.sources.sinks import batch_writer, write_lines
from quarry.sources.tables import read_table
from quarry.streaming import runner, state
from quarry.streaming.models import newest_lines
from quarry.streaming.panes import window_panes
from quarry.streaming.windows import window_start_ms

READING_ORDER = ["ts_ms", "distance", "speed"]
# Chunk length of the running scans over readings: ten seconds (about a
# hundred readings of one car).
CHUNK_MS = 10_000
# Chunk length, in metres, of the running count over distances.
POSITION_CHUNK_M = 1_000.0


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_readings")


def car_fastest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's reading of highest speed; ties by earliest time, then shortest distance."""
    r = _readings(spark, data_dir)
    return rel.arg_max(r, ["car_id"], [F.col("speed"), -F.col("ts_ms"), -F.col("distance")],
                       ["car_id", "speed", "distance", "ts_ms"])


CAR_FASTEST_READING_SQL = """
SELECT car_id, speed, distance, ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY speed DESC, ts_ms, distance) AS rn FROM car_readings)
WHERE rn = 1
"""


def speed_pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean speed of each car over consecutive blocks of two readings."""
    r = _readings(spark, data_dir)
    return ordered.count_window_average(r, ["car_id"], [F.col(c) for c in READING_ORDER],
                                        F.floor(F.col("ts_ms") / CHUNK_MS), "speed", 2, "block", "avg_speed")


SPEED_PAIR_AVERAGE_SQL = """
WITH n AS (SELECT car_id, speed, (row_number() OVER (PARTITION BY car_id ORDER BY ts_ms, distance, speed) - 1) // 2 AS block
           FROM car_readings)
SELECT car_id, block::BIGINT AS block, (sum(speed) // 2)::BIGINT AS avg_speed FROM n
GROUP BY car_id, block HAVING count(*) = 2
"""


def car_top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top speed of the last ten seconds, each time a car has gone 50 m further."""
    return delta_trigger_max_parallel(_readings(spark, data_dir), "car_id", "ts_ms", "distance", "speed",
                                      READING_ORDER, 50.0, 10_000, CHUNK_MS, POSITION_CHUNK_M) \
        .select("car_id", "fire_ts_ms", "speed", "distance", "ts_ms")


AVERAGE_STEPS = 4


def stream_count_window_average(spark: SparkSession, data_dir: str, steps: int = AVERAGE_STEPS) -> DataFrame:
    """``speed_pair_average`` over a stream of readings that comes in several
    steps; a half-filled block waits in the state for the next one."""
    work = new_work_dir(spark, "speed-averages")
    readings = _readings(spark, data_dir)

    def go_on() -> None:
        stream = spark.readStream.schema(readings.schema).parquet(f"{work}/readings")
        averages = state.count_window_averages(stream, "car_id", READING_ORDER, "speed", 2, "block", "avg_speed")
        runner.drain(averages, f"{work}/checkpoint", sink_path=f"{work}/averages")

    runner.replay_steps(readings, "ts_ms", steps, f"{work}/readings", go_on)
    return spark.read.schema("car_id int, block long, avg_speed long").parquet(f"{work}/averages")


STREAM_COUNT_WINDOW_AVERAGE_SQL = SPEED_PAIR_AVERAGE_SQL


FORECAST_MS = 5_000


def car_distance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's distance as foretold by its car's newest earlier line.

    A line of distance over time is fitted to each car's readings of every
    five seconds, if they have two times or more.  A reading is foretold by the
    latest such window before its own; null where there is none.  The readings come as a
    stream, by time, and each step goes on with the lines of the one before.
    """
    work = new_work_dir(spark, "distance-forecast")
    readings = _readings(spark, data_dir).select("car_id", "ts_ms", "distance")
    win = F.floor(F.col("ts_ms") / FORECAST_MS)
    since = F.col("ts_ms") - win * FORECAST_MS  # small numbers keep the fit exact

    def foretell(batch: DataFrame, batch_id: int) -> DataFrame:
        lined = newest_lines(batch, batch_id, f"{work}/lines", F.col("car_id"), win, since, F.col("distance"))
        foretold = F.col("line.start") + F.col("line.slope") * (F.col("ts_ms") - F.col("line.win") * FORECAST_MS)
        return lined.select("car_id", "ts_ms", "distance", foretold.alias("predicted_distance"))

    def go_on() -> None:
        stream = spark.readStream.schema(readings.schema).parquet(f"{work}/readings")
        runner.drain(stream, f"{work}/checkpoint", foreach_batch=batch_writer(f"{work}/forecast", transform=foretell))

    runner.replay_steps(readings, "ts_ms", AVERAGE_STEPS, f"{work}/readings", go_on)
    return spark.read.schema("car_id int, ts_ms long, distance double, predicted_distance double").parquet(f"{work}/forecast").drop("batch_id")


CAR_DISTANCE_FORECAST_SQL = """
WITH r AS (SELECT car_id, ts_ms, distance, ts_ms // 5000 AS w FROM car_readings),
m AS (SELECT car_id, w, regr_slope(distance, ts_ms - w * 5000) AS slope, regr_intercept(distance, ts_ms - w * 5000) AS start
      FROM r GROUP BY car_id, w HAVING min(ts_ms) < max(ts_ms))
SELECT r.car_id, r.ts_ms, r.distance, m.start + m.slope * (r.ts_ms - m.w * 5000) AS predicted_distance
FROM r ASOF LEFT JOIN m ON r.car_id = m.car_id AND r.w > m.w
"""


PAIR_BOUND = 100
PAIR_MAX_STEPS = 1000


def pair_step_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of ``(a, b) -> (b, a + b)`` from pairs drawn from each reading until a bound."""
    r = _readings(spark, data_dir)
    a = (F.pmod(F.col("speed"), F.lit(49)) + 1).cast("int")
    b = (F.pmod(F.col("car_id"), F.lit(49)) + 1).cast("int")
    res = ordered.iterate_pairs(a, b, PAIR_BOUND, PAIR_MAX_STEPS)
    return r.select("car_id", "ts_ms", a.alias("a"), b.alias("b"), res.alias("_r")).select(
        "car_id", "ts_ms", "a", "b", F.col("_r.a").alias("final_a"), F.col("_r.b").alias("final_b"),
        F.col("_r.steps").alias("steps"))


PAIR_STEP_ITERATION_SQL = """
WITH RECURSIVE s AS (SELECT row_number() OVER () AS rid, car_id, ts_ms, (speed % 49 + 1)::INT AS a,
                            (car_id % 49 + 1)::INT AS b FROM car_readings),
it(rid, fa, fb, steps) AS (
  SELECT rid, b::BIGINT, (a + b)::BIGINT, 1 FROM s
  UNION ALL
  SELECT rid, fb, fa + fb, steps + 1 FROM it WHERE fa < 100 AND fb < 100 AND steps < 1000)
SELECT car_id, ts_ms, a, b, fa AS final_a, fb AS final_b, steps::INT AS steps
FROM s JOIN (SELECT rid, arg_max(fa, steps) AS fa, arg_max(fb, steps) AS fb, max(steps) AS steps FROM it GROUP BY rid)
USING (rid)
"""


# ---------------------------------------------------------------- grades and salaries

def grade_salary_pairs(grades: DataFrame, salaries: DataFrame, size_ms: int = 5) -> DataFrame:
    """Every grade and salary of the same name in the same tumbling window."""
    g = grades.select("name", "grade", window_start_ms(F.col("ts_ms"), size_ms).alias("window_start_ms"))
    s = salaries.select("name", "salary", window_start_ms(F.col("ts_ms"), size_ms).alias("window_start_ms"))
    return g.join(s, ["window_start_ms", "name"]).select("window_start_ms", "name", "grade", "salary")


def grade_salary_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade-salary pairs of one person within one 5 ms window."""
    return grade_salary_pairs(read_table(spark, data_dir, "grades"), read_table(spark, data_dir, "salaries"), 5)


def run_grade_salary_join(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the pairs as ``(name,grade,salary)`` lines."""
    write_lines(grade_salary_join(spark, data_dir), tuple_text("name", "grade", "salary"), out_path)


GRADE_SALARY_JOIN_SQL = """
SELECT g.ts_ms - (g.ts_ms % 5) AS window_start_ms, g.name, g.grade, s.salary
FROM grades g JOIN salaries s ON g.name = s.name AND g.ts_ms - (g.ts_ms % 5) = s.ts_ms - (s.ts_ms % 5)
"""


def grade_salary_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All grades and all salaries per person and 10 ms window, either side possibly empty.

    The rows of both tables arrive together, by time; a window is reported once, when it closes.
    """
    work = new_work_dir(spark, "grade-salary-groups")
    grades, salaries = (read_table(spark, data_dir, t).select("ts_ms", "name", F.lit(side).alias("side"), F.col(value).alias("value"))
                        for side, (t, value) in enumerate((("grades", "grade"), ("salaries", "salary"))))
    both = grades.unionByName(salaries)

    def groups() -> DataFrame:
        stream = spark.readStream.schema(both.schema).parquet(f"{work}/rows")
        return window_panes(stream, F.col("ts_ms"), F.col("value"), 10, 10, "5 seconds", key=F.col("name"), side=F.col("side"))

    def go_on() -> None:
        runner.drain(groups(), f"{work}/checkpoint", sink_path=f"{work}/groups", timers=True)

    runner.replay_steps(both, "ts_ms", AVERAGE_STEPS, f"{work}/rows", go_on, end=("ts_ms", "1 day"))
    found = spark.read.schema(groups().schema).parquet(f"{work}/groups")
    return found.select("window_start_ms", F.col("key").alias("name"), F.col("left").cast("array<int>").alias("grades"),
                        F.col("right").cast("array<int>").alias("salaries"))


GRADE_SALARY_COGROUP_SQL = """
WITH k AS (SELECT ts_ms - (ts_ms % 10) AS w, name FROM grades UNION SELECT ts_ms - (ts_ms % 10), name FROM salaries)
SELECT k.w AS window_start_ms, k.name,
  coalesce((SELECT list_sort(list(grade)) FROM grades g WHERE g.name = k.name AND g.ts_ms - (g.ts_ms % 10) = k.w), []) AS grades,
  coalesce((SELECT list_sort(list(salary)) FROM salaries s WHERE s.name = k.name AND s.ts_ms - (s.ts_ms % 10) = k.w), []) AS salaries
FROM k
"""
