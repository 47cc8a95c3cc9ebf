"""Stream sources and time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_lines(spark: SparkSession, path: str, with_arrival_time: bool = False, fmt: str = "text",
                 options: dict | None = None) -> DataFrame:
    """An unbounded stream of lines appearing under ``path`` (or any source
    format with options); optionally stamped with the file's arrival time,
    which keeps ingestion-time windows repeatable on a replay."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    df = reader.load(path)
    if with_arrival_time:
        df = df.select("*", F.col("_metadata.file_modification_time").alias("arrived_at"))
    return df


def ingestion_time(df: DataFrame, out: str = "ingested_at") -> DataFrame:
    """Stamp every row with the time it is processed."""
    return df.withColumn(out, F.current_timestamp())


def event_time(df: DataFrame, ts: str, delay: str = "1 millisecond") -> DataFrame:
    """Declare ``ts`` as event time with a watermark trailing it by ``delay``;
    rows for windows the watermark has closed are dropped as late."""
    return df.withColumn(ts, F.col(ts).cast("timestamp")).withWatermark(ts, delay)


def millis_to_time(ms) -> F.Column:
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)
