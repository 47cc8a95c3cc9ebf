"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, rows: int, total: int, spread: int = 3) -> DataFrame:
    """At most ``rows`` rows of ``df`` with the smallest hashes of ``key``.

    ``total`` is the number of rows that ``df`` comes from.  All but about ``spread *
    rows`` of these are put aside by their hash where they are read, so the task that
    sorts the rest doesn't grow with the table.
    """
    bound = min(1.0, spread * rows / max(total, 1)) * (1 << 32)
    place = F.pmod(F.xxhash64(key), F.lit(1 << 32))
    return df.where(place <= int(bound)).orderBy(place, key).limit(rows)
