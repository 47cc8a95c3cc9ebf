"""User code in queries, on the vectorized (Arrow) path.

Every helper runs user Python over Arrow batches, never one row at a time:
scalar functions as pandas UDFs, flat maps and per-partition set-up with
``mapInPandas``, per-group code with ``applyInPandas``, and associative
reducers with a partial reduce per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Register a vectorized scalar function callable from SQL and ``F.call_udf``."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """0..n output rows per input row, produced batch by batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable[[pd.Series], object], schema: str) -> DataFrame:
    """Reduce values per key with an associative ``fn`` (a Series to one value).

    Each partition first reduces its own rows per key (the combiner), so a
    frequent key sends one partial value per partition through the shuffle;
    the partials are then reduced per key.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf[[key, value]] for pdf in batches]
        if parts:
            whole = pd.concat(parts, ignore_index=True)
            yield whole.groupby(key, as_index=False, dropna=False)[value].agg(fn)

    pre = df.select(key, value).mapInPandas(partial, schema)

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [pdf[key].iloc[0]], value: [fn(pdf[value])]})

    return pre.groupBy(key).applyInPandas(final, schema)
