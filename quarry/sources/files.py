"""File inputs and outputs: text lines, delimited text, LIBSVM, '::' ratings
and tuple text, as tables or as streams."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import tuple_text


def scan_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line (``value``)."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", columns: Sequence[str] | None = None,
             stream: bool = False) -> DataFrame:
    """Headerless delimited text with declared types; a malformed row fails the read.

    With ``columns`` only those fields are kept, and the CSV parser skips
    converting the others.
    """
    reader = (spark.readStream if stream else spark.read).schema(schema).option("sep", sep) \
        .option("header", "false").option("mode", "FAILFAST")
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label, features`` from LIBSVM text (file indices from 1, vector indices from 0)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def scan_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user, item, rating, ts`` from ``a::b::c::d`` lines; any other field count fails."""
    parts = F.split(F.col("value"), "::", -1)
    checked = F.when(F.size(parts) == 4, parts).otherwise(
        F.raise_error(F.concat(F.lit("expected 4 fields: "), F.col("value"))))
    lines = spark.read.text(path).select(checked.alias("p"))
    return lines.select(F.col("p")[0].cast("int").alias("user"), F.col("p")[1].cast("int").alias("item"),
                        F.col("p")[2].cast("float").alias("rating"), F.col("p")[3].cast("long").alias("ts"))


def parse_tuple_text(lines: DataFrame, schema: T.StructType, col: str = "value") -> DataFrame:
    """Parse ``(a,b,c)`` lines: drop the first and last character, split on
    commas and cast to the schema (no quoting).  Works on tables and streams."""
    body = F.expr(f"substring({col}, 2, length({col}) - 2)")
    parts = F.split(body, ",", -1)
    return lines.select(*[parts[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """No header, one line per row."""
    df.write.mode(mode).option("sep", sep).option("header", "false").csv(path)


def write_tuple_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One ``(a,b,c)`` line per row."""
    df.select(tuple_text(*df.columns).alias("value")).write.mode(mode).text(path)


def write_key_value_text(df: DataFrame, key: str, value: str, path: str, mode: str = "overwrite") -> None:
    """One ``key value`` line per row, as Hadoop text output writes it."""
    df.select(F.concat_ws(" ", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")) \
        .write.mode(mode).text(path)


# In record text a backslash begins one of these escapes, and ``\N`` is null.
_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))
_NULL = "\\N"


def write_records(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Delimited text that keeps every value: null and empty text differ, and
    line breaks, separators and backslashes within text are escaped, so one
    line is one record and large files can be read in parts."""
    def field(name: str):
        text = F.col(name).cast("string")
        for plain, escaped in (*_ESCAPES, (sep, "\\p")):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.coalesce(text, F.lit(_NULL))

    line = F.array_join(F.array(*map(field, df.columns)), sep)
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def scan_records(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read what ``write_records`` wrote, with declared types.  A record with
    another number of fields, or a value that isn't of its type, fails the read."""
    fields = F.split(F.col("value"), re.escape(sep), -1)
    checked = F.when(F.size(fields) == len(schema), fields).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(schema)} fields: "), F.col("value"))))

    def value(i: int, dtype: T.DataType):
        text = F.when(F.col("fields")[i] != _NULL, F.col("fields")[i])
        for plain, escaped in ((sep, "\\p"), *reversed(_ESCAPES)):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text.cast(dtype)

    lines = spark.read.option("lineSep", "\n").text(path).select(checked.alias("fields"))
    return lines.select(*[value(i, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
