"""Jobs over the page-edit stream: windows, sessions, running totals,
lateness, early-fired panes, model refresh, data quality and survival."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tuple_text
from quarry.ml import regress
from quarry.operators import ordered
from quarry.operators import relational as rel
from quarry.reporting import report
from quarry.session import new_work_dir
from quarry.sources.sinks import batch_writer, topic_records, write_topic
from quarry.sources.tables import read_table
from quarry.streaming import runner
from quarry.streaming import windows as win
from quarry.streaming.models import newest_lines
from quarry.streaming.panes import window_panes

EDIT_COLUMNS = ["edit_id", "ts", "received_at", "user_name", "page_title", "byte_diff", "summary"]
# Chunk lengths of the running scans.  A keyed scan (per page or user) uses
# one minute of time, so even a user with a tenth of all edits is cut into
# thousands of tasks; the one global scan (arrival order) uses one second.
CHUNK_US = 60_000_000
GLOBAL_CHUNK_US = 1_000_000


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_edits")


def _chunk(ts_col: str, size_us: int = CHUNK_US):
    return F.floor(F.unix_micros(F.col(ts_col)) / size_us)


# ---------------------------------------------------------------- windows

def edit_bytes(edits: DataFrame) -> DataFrame:
    """Signed byte changes per user in 5 s tumbling windows of arrival time."""
    named = edits.where(F.col("user_name").isNotNull())
    return win.tumbling_sum(named, "received_at", ["user_name"], "byte_diff", "5 seconds", "byte_sum")


def edit_bytes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte changes per user and 5 s window of arrival time."""
    return edit_bytes(_edits(spark, data_dir))


def run_edit_bytes_per_user(spark: SparkSession, data_dir: str, topic_path: str) -> None:
    """Publish every window sum as a ``(user_name,byte_sum)`` text record."""
    sums = edit_bytes_per_user(spark, data_dir)
    write_topic(topic_records(sums, tuple_text("user_name", "byte_sum"), key=F.col("user_name")), topic_path)


EDIT_BYTES_PER_USER_SQL = """
SELECT make_timestamp((epoch_us(received_at) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(received_at) // 5000000) * 5000000 + 5000000) AS window_end,
       user_name, sum(byte_diff)::BIGINT AS byte_sum
FROM wiki_edits WHERE user_name IS NOT NULL GROUP BY ALL
"""


def edit_sliding_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte changes per user in 2.5 s windows starting every 0.5 s."""
    named = _edits(spark, data_dir).where(F.col("user_name").isNotNull())
    return win.sliding_sum(named, "received_at", ["user_name"], "byte_diff", "2500 milliseconds",
                           "500 milliseconds", "byte_sum")


EDIT_SLIDING_BYTES_SQL = """
WITH e AS (SELECT epoch_us(received_at) AS t, user_name, byte_diff FROM wiki_edits WHERE user_name IS NOT NULL),
w AS (SELECT (t // 500000) * 500000 - k * 500000 AS ws, user_name, byte_diff
      FROM e, range(0, 5) r(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 2500000) AS window_end, user_name,
       sum(byte_diff)::BIGINT AS byte_sum
FROM w GROUP BY ALL
"""


def edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each user's edits separated by more than 3 ms."""
    named = _edits(spark, data_dir).where(F.col("user_name").isNotNull())
    s = ordered.gap_sessions(named, ["user_name"], F.unix_micros("ts"), 3000, _chunk("ts"), "byte_diff",
                             "n_edits", "byte_sum")
    return s.select("user_name", F.timestamp_micros("session_start_us").alias("session_start"),
                    F.timestamp_micros("session_end_us").alias("session_end"), "n_edits", "byte_sum")


EDIT_SESSIONS_SQL = """
WITH e AS (SELECT user_name, epoch_us(ts) AS t, byte_diff FROM wiki_edits WHERE user_name IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_name ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY user_name ORDER BY t) > 3000 THEN 1 ELSE 0 END AS s
      FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_name, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 3000) AS session_end,
       count(*)::BIGINT AS n_edits, sum(byte_diff)::BIGINT AS byte_sum
FROM g GROUP BY user_name, sid
"""


def page_size_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of byte changes of the edit's page, for every edit."""
    e = _edits(spark, data_dir).select("edit_id", "page_title", "ts", "received_at", "byte_diff")
    out = ordered.running_aggregate(e, ["page_title"], [F.col("ts"), F.col("edit_id"), F.col("received_at")],
                                    _chunk("ts"), F.col("byte_diff").cast("long"), "running_bytes")
    return out.select("edit_id", "page_title", "ts", "received_at", "running_bytes")


PAGE_SIZE_RUNNING_TOTAL_SQL = """
SELECT edit_id, page_title, ts, received_at,
       sum(byte_diff) OVER (PARTITION BY page_title ORDER BY ts, edit_id, received_at
                            ROWS UNBOUNDED PRECEDING)::BIGINT AS running_bytes
FROM wiki_edits
"""


def late_edits_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per minute of event time, split into kept and late.

    The watermark a row sees is the largest event time of the rows that
    arrived before it, minus 1 ms; a row is late when its minute ended at or
    before that watermark.
    """
    e = _edits(spark, data_dir).select("edit_id", "ts", "received_at")
    e = e.withColumn("_ts", F.unix_micros("ts"))
    seen = ordered.running_aggregate(e, [], [F.col("received_at"), F.col("edit_id")], _chunk("received_at", GLOBAL_CHUNK_US),
                                     F.col("_ts"), "_max_before", how="max", inclusive=False)
    wstart = F.col("_ts") - F.pmod(F.col("_ts"), F.lit(60_000_000))
    late = (wstart + 60_000_000) <= (F.col("_max_before") - 1000)
    flagged = seen.select(wstart.alias("_ws"), F.coalesce(late, F.lit(False)).alias("_late"))
    counts = flagged.groupBy("_ws").agg(F.count_if(~F.col("_late")).alias("n_kept"),
                                        F.count_if(F.col("_late")).alias("n_late"))
    return counts.select(F.timestamp_micros("_ws").alias("window_start"), "n_kept", "n_late")


def run_late_edits_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and report the number of rows dropped as late."""
    counts = late_edits_dropped(spark, data_dir).cache()
    report("late_edits_dropped", dropped=counts.agg(F.sum("n_late")).first()[0])
    return counts


LATE_EDITS_DROPPED_SQL = """
WITH e AS (SELECT epoch_us(ts) AS t,
                  max(epoch_us(ts)) OVER (ORDER BY received_at, edit_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
           FROM wiki_edits),
f AS (SELECT t - (t % 60000000) AS ws, coalesce(t - (t % 60000000) + 60000000 <= mb - 1000, false) AS late FROM e)
SELECT make_timestamp(ws) AS window_start, count(*) FILTER (WHERE NOT late)::BIGINT AS n_kept,
       count(*) FILTER (WHERE late)::BIGINT AS n_late
FROM f GROUP BY ws
"""


# ---------------------------------------------------------------- early firing

PANE_SIZE_MS = 10
PANE_EVERY_MS = 1


#: Edits arrive up to two hours late.
EDIT_DELAY = "3 hours"
EDIT_STEPS = 3


def _edit_panes(spark: SparkSession, data_dir: str, job: str, panes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``panes`` reports while the edits arrive, in several steps and each time after a restart."""
    work, late = new_work_dir(spark, job), []
    e = _edits(spark, data_dir).select("edit_id", "page_title", "ts", "received_at", "byte_diff")

    def stream() -> DataFrame:
        return panes(spark.readStream.schema(e.schema).parquet(f"{work}/edits"))

    def go_on() -> None:
        late.append(runner.drain(stream(), f"{work}/checkpoint", sink_path=f"{work}/panes", timers=True))

    runner.replay_steps(e, "received_at", EDIT_STEPS, f"{work}/edits", go_on, end=("ts", "1 day"))
    report(job, dropped=sum(late))
    return spark.read.schema(stream().schema).parquet(f"{work}/panes")


def edit_pane_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-fired panes of two edit streams co-grouped per page.

    The streams are growing edits (``byte_diff >= 0``) and shrinking edits.
    Windows are 10 ms of event time; every 1 ms tick of an open window fires
    a pane that holds the window's rows with an earlier time, so a window
    is reported again and again as it fills, and the last pane (at the
    window end) holds all of it.
    """
    panes = _edit_panes(spark, data_dir, "edit_pane_updates", lambda edits: window_panes(
        edits, F.unix_millis("ts"), F.col("byte_diff"), PANE_SIZE_MS, PANE_EVERY_MS, EDIT_DELAY,
        key=F.col("page_title"), side=(F.col("byte_diff") < 0).cast("int")))
    return panes.select("window_start_ms", F.col("key").alias("page_title"), "fire_ms",
                        *(F.col(c).cast("array<int>").alias(n) for c, n in (("left", "growing"), ("right", "shrinking"))))


def edit_early_panes_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each 10 ms window of edits holds at every millisecond until it closes.

    A pane has all edits of its window before ``fire_time``; the pane at the
    window's end has them all.
    """
    panes = _edit_panes(spark, data_dir, "edit_early_panes_fixed", lambda edits: window_panes(
        edits, F.unix_millis("ts"), F.col("edit_id"), PANE_SIZE_MS, PANE_EVERY_MS, EDIT_DELAY))
    return panes.select(F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("fire_ms").alias("fire_time"),
                        F.col("left").alias("edit_ids"))


EDIT_EARLY_PANES_FIXED_SQL = """
WITH e AS (SELECT edit_id, epoch_us(ts) // 1000 AS ms FROM wiki_edits),
p AS (SELECT edit_id, ms - ms % 10 AS start, unnest(range(ms + 1, ms - ms % 10 + 11)) AS fire FROM e)
SELECT make_timestamp(start * 1000)::TIMESTAMPTZ AS window_start, make_timestamp(fire * 1000)::TIMESTAMPTZ AS fire_time,
       list_sort(list(edit_id)) AS edit_ids
FROM p GROUP BY start, fire
"""


# ---------------------------------------------------------------- model refresh

MODEL_WINDOW_US = 5_000_000


def edit_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every edit with the newest model fitted on a closed 5 s window.

    The model is a least-squares line of ``byte_diff`` on the summary
    length, fitted per window of event time from five sums.  An edit in
    window j is scored by the model of the newest window i < j that had
    edits; edits before the first model get null.  The edits come as a stream, by time,
    and each step goes on with the model table that the one before has written.
    """
    work = new_work_dir(spark, "edit-models")
    e = _edits(spark, data_dir).select("edit_id", "ts", "byte_diff", "summary")
    length = F.coalesce(F.length("summary"), F.lit(0))

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        lined = newest_lines(batch, batch_id, f"{work}/models", F.lit(0), F.floor(F.unix_micros("ts") / MODEL_WINDOW_US),
                             length, F.col("byte_diff"), flat=True)
        return lined.select("edit_id", "ts", "byte_diff", F.timestamp_micros(F.col("line.win") * MODEL_WINDOW_US).alias("model_window_start"),
                            (F.col("line.start") + F.col("line.slope") * length).alias("prediction"))

    def go_on() -> None:
        stream = spark.readStream.schema(e.schema).parquet(f"{work}/edits")
        runner.drain(stream, f"{work}/checkpoint", foreach_batch=batch_writer(f"{work}/scores", transform=score))

    runner.replay_steps(e, "ts", EDIT_STEPS, f"{work}/edits", go_on)
    return spark.read.schema("edit_id long, ts timestamp, byte_diff int, model_window_start timestamp, prediction double") \
        .parquet(f"{work}/scores").drop("batch_id")


EDIT_MODEL_REFRESH_SQL = """
WITH e AS (SELECT edit_id, ts, byte_diff, coalesce(length(summary), 0) AS x, epoch_us(ts) // 5000000 AS w FROM wiki_edits),
m AS (SELECT w, CASE WHEN min(x) < max(x) THEN regr_slope(byte_diff, x) ELSE 0 END AS slope,
             CASE WHEN min(x) < max(x) THEN regr_intercept(byte_diff, x) ELSE avg(byte_diff) END AS start FROM e GROUP BY w)
SELECT edit_id, e.ts, byte_diff, make_timestamp(m.w * 5000000)::TIMESTAMPTZ AS model_window_start, m.start + m.slope * x AS prediction
FROM e ASOF LEFT JOIN m ON e.w > m.w
"""


# ---------------------------------------------------------------- data quality

CHECKED_COLUMNS = ["user_name", "page_title", "summary"]


def empty_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty values per checked column (null or only U+0000 to U+0020)."""
    return rel.profile_empty_fields(_edits(spark, data_dir), CHECKED_COLUMNS)


def complete_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edits whose user, title and summary are all filled."""
    return rel.filter_complete_rows(_edits(spark, data_dir), CHECKED_COLUMNS)


def run_empty_fields_report(spark: SparkSession, data_dir: str, kept_path: str) -> DataFrame:
    """Write the kept rows unchanged and return the per-column report."""
    complete_edits(spark, data_dir).write.mode("overwrite").parquet(kept_path)
    return empty_fields_report(spark, data_dir)


EMPTY_FIELDS_REPORT_SQL = """
SELECT * FROM (VALUES
  ('user_name', (SELECT count(*) FROM wiki_edits WHERE user_name IS NULL OR NOT regexp_matches(user_name, '[^\\x00-\\x20]'))),
  ('page_title', (SELECT count(*) FROM wiki_edits WHERE page_title IS NULL OR NOT regexp_matches(page_title, '[^\\x00-\\x20]'))),
  ('summary', (SELECT count(*) FROM wiki_edits WHERE summary IS NULL OR NOT regexp_matches(summary, '[^\\x00-\\x20]')))
) t(column_name, n_empty)
"""


# ---------------------------------------------------------------- survival

GAP_CHUNK_US = 3_600_000_000


def edit_gap_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull AFT model of the wait until a page's next edit, with censoring."""
    e = _edits(spark, data_dir)
    first = rel.arg_max(e, ["edit_id"], [-F.unix_micros("received_at")],
                        ["edit_id", "ts", "page_title", "byte_diff", "summary"])
    first = first.withColumn("_at", F.unix_micros("ts"))
    last_ts = first.agg(F.max("_at")).first()[0]
    # The next edit is the running maximum of -time over the edits after this one, latest first.
    back = -F.col("_at")
    first = ordered.running_aggregate(first, ["page_title"], [back], F.floor(back / GAP_CHUNK_US), back, "_next",
                                      how="max", inclusive=False, by_range=True)
    nxt = -F.col("_next")
    subj = first.select("edit_id", "byte_diff", "summary",
                        F.when(nxt.isNotNull(), (nxt - F.col("_at")) / 1e6)
                        .otherwise((F.lit(last_ts) - F.col("_at")) / 1e6).alias("time"),
                        F.when(nxt.isNotNull(), 1.0).otherwise(0.0).alias("censor"))
    subj = subj.where(F.col("time") > 0).select(
        "edit_id", "time", "censor", (F.col("byte_diff") / 1000.0).alias("f_bytes"),
        (F.coalesce(F.length("summary"), F.lit(0)) / 100.0).alias("f_summary"))
    return regress.survival_quantiles(subj, ["edit_id"], "time", "censor", ["f_bytes", "f_summary"], [0.3, 0.6],
                                      ["q30", "q60"], job="edit_gap_survival")
