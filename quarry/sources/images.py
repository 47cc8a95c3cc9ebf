"""Folders of image files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quarry.sources.sinks import write_lines


@F.pandas_udf(BinaryType())
def _red_first(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Spark stores blue, green, red (and alpha), or one grey value."""
    def pixels(values: bytes, n: int) -> bytes:
        grid = np.frombuffer(values, dtype=np.uint8).reshape(-1, n)
        return (np.repeat(grid, 3, axis=1) if n == 1 else grid[:, 2::-1]).tobytes()

    return pd.Series([pixels(d, n) for d, n in zip(data, channels)], dtype=object)


def scan_image_folder(spark: SparkSession, path: str, unreadable_path: str) -> DataFrame:
    """``image_id, height, width, channels, pixels`` per readable file of a folder.

    The id is the file name before its extension; pixels are red, green and
    blue bytes by row and column.  The names of files that hold no
    readable image are written to ``unreadable_path``, one a line.
    """
    files = spark.read.format("image").load(path).select("image.*")
    name = F.element_at(F.split("origin", "/"), -1)
    write_lines(files.where("height < 0"), name, unreadable_path)
    return files.where("height >= 0").select(
        F.regexp_extract(name, r"^(\d+)\.", 1).cast("long").alias("image_id"), "height", "width", F.lit(3).alias("channels"),
        _red_first("data", "nChannels").alias("pixels"))
