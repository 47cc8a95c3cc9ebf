"""Topic records: decoding, routing and encoding.

A topic record has ``topic, partition, offset, key, value, timestamp`` with
binary key and value, as the Kafka source delivers it.  The functions here
work on any DataFrame of that shape: a Kafka stream
(``spark.readStream.format('kafka')``), or records stored as files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of records, from the earliest offset by default."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id; a record delivered twice is read once."""
    return records.dropDuplicates(RECORD_ID)


def decoded(records: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 bytes to text (null key stays null)."""
    return records.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), "timestamp")


def key_suffix_partition(key: Column, n: int) -> Column:
    """``(integer after the key's last '.') mod n``, or 0.

    0 when the key is null, has no '.', its last '.' is its first character,
    or the text after the last '.' is not a non-empty decimal number.  The
    remainder is folded digit by digit, so numbers of any length work.
    """
    tail = F.substring_index(key, ".", -1)
    last_dot = F.length(key) - F.length(tail)  # 1-based position of the last '.'
    digits = F.split(tail, "")
    rem = F.aggregate(digits, F.lit(0).cast("long"), lambda acc, ch: (acc * 10 + ch.cast("long")) % n)
    ok = key.contains(".") & (last_dot > 1) & tail.rlike("^[0-9]+$")
    return F.when(ok, rem.cast("int")).otherwise(F.lit(0))


def long_bytes(n: Column) -> Column:
    """A 64-bit integer as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def bytes_long(b: Column) -> Column:
    """Inverse of ``long_bytes``."""
    return F.conv(F.hex(b), 16, 10).cast("decimal(20,0)").cast("long")
