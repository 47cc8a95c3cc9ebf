"""Table inputs with declared schemas.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading with a declared
schema keeps jobs independent of inference and lets Catalyst prune columns
and push filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _F = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
_TS, _B = T.TimestampType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "web_docs": _schema(("url", _S), ("body", _S)),
    "web_ranks": _schema(("rank_score", _I), ("url", _S), ("avg_duration", _I)),
    "web_visits": _schema(("url", _S), ("visit_date", _S), ("visitor_ip", _S)),
    "log_records": _schema(("topic", _S), ("partition", _I), ("offset", _L), ("key", _B),
                           ("value", _B), ("timestamp", _TS)),
    "wiki_edits": _schema(("edit_id", _L), ("ts", _TS), ("received_at", _TS), ("user_name", _S),
                          ("page_title", _S), ("byte_diff", _I), ("summary", _S)),
    "car_readings": _schema(("car_id", _I), ("speed", _I), ("distance", _D), ("ts_ms", _L)),
    "grades": _schema(("ts_ms", _L), ("name", _S), ("grade", _I)),
    "salaries": _schema(("ts_ms", _L), ("name", _S), ("salary", _I)),
    "posts": _schema(("received_at", _TS), ("payload", _S)),
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _F), ("rated_at", _L)),
    "page_links": _schema(("src_id", _L), ("dst_id", _L)),
    "images": _schema(("image_id", _L), ("split", _S), ("label", _I), ("class_name", _S),
                      ("height", _I), ("width", _I), ("channels", _I), ("pixels", _B)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(_F)), ("label", _I)),
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                        ("c_mktsegment", _S)),
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                      ("o_totalprice", _D), ("o_orderdate", T.TimestampNTZType()),
                      ("o_orderpriority", _S)),
    "lineitem": _schema(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L),
                        ("l_linenumber", _I), ("l_quantity", _D), ("l_extendedprice", _D),
                        ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S),
                        ("l_linestatus", _S), ("l_shipdate", T.TimestampNTZType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, with its declared schema when quarry knows it."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as an unbounded stream of its files.

    New files that are written beside the table, or into its folder, join the stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table stored in fewer files than the session has cores.

    A table in one or two large files (each one row group) is read by one
    or two tasks; CPU-heavy work after the scan (tokenizing text) would then
    run on those tasks only.  Such a table is repartitioned round-robin right
    after the scan.  A table in many files is left alone: its scan already
    runs in parallel, and a shuffle of the raw input would only cost.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < cores:
        return df.repartition(cores)
    return df
