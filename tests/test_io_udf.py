"""File round trips and vectorized user code."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import udf
from quarry.sources import files
from quarry.sources.tables import read_table
from quarry.sources.topics import bytes_long, key_suffix_partition, long_bytes
from tests.compare import assert_same


def test_csv_and_tuple_text_round_trip(spark, small_dir):
    work = tempfile.mkdtemp(prefix="quarry-test-")
    cust = read_table(spark, small_dir, "customer").select("c_custkey", "c_nationkey", "c_acctbal")
    files.write_csv(cust, f"{work}/csv", sep="|")
    back = files.scan_csv(spark, f"{work}/csv", cust.schema, sep="|")
    assert_same(back.toArrow(), cust.toArrow())
    files.write_tuple_text(cust.where(F.col("c_nationkey").isNotNull() & F.col("c_acctbal").isNotNull()),
                           f"{work}/tuples")
    parsed = files.parse_tuple_text(files.scan_text(spark, f"{work}/tuples"), cust.schema)
    want = cust.where(F.col("c_nationkey").isNotNull() & F.col("c_acctbal").isNotNull())
    assert_same(parsed.toArrow(), want.toArrow())


def test_ratings_lines_need_four_fields(spark):
    work = tempfile.mkdtemp(prefix="quarry-test-")
    # Made-up rating lines; the second one is short on purpose.
    spark.createDataFrame([("1::10::4.5::100",)], "value string").write.text(f"{work}/good")
    assert files.scan_ratings(spark, f"{work}/good").first()["rating"] == 4.5
    spark.createDataFrame([("1::10::4.5",)], "value string").write.text(f"{work}/bad")
    with pytest.raises(Exception):
        files.scan_ratings(spark, f"{work}/bad").collect()


def test_key_routing_and_long_bytes(spark):
    keys = ["192.168.1.7", "gateway", "10.0.0.", ".5", None, "a.b.12345678901234567890123", "x.y.z9", "1.2.3"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(key_suffix_partition(F.col("k"), 3)).collect()]
    assert got == [1, 0, 0, 0, 0, int("12345678901234567890123") % 3, 0, 0]
    nums = spark.createDataFrame([(0,), (1,), (2 ** 40 + 5,)], "n long")
    out = nums.select(long_bytes(F.col("n")).alias("b")).select(F.length("b").alias("len"), bytes_long(F.col("b")).alias("n"))
    assert [tuple(r) for r in out.collect()] == [(8, 0), (8, 1), (8, 2 ** 40 + 5)]


def test_reduce_by_key_and_flat_map(spark, small_dir):
    li = read_table(spark, small_dir, "lineitem").select("l_returnflag", "l_quantity")
    got = udf.reduce_by_key(li.repartition(5), "l_returnflag", "l_quantity", lambda s: float(s.sum()),
                            "l_returnflag string, l_quantity double")
    want = li.groupBy("l_returnflag").agg(F.sum("l_quantity").alias("l_quantity"))
    assert_same(got.toArrow(), want.toArrow())
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")

    def pieces(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(d, w) for d, t in zip(pdf.doc_id, pdf.text) if t for w in t.split()[:3]]
        return pd.DataFrame(rows, columns=["doc_id", "word"])

    fm = udf.flat_map(docs, pieces, "doc_id long, word string")
    assert fm.count() == sum(min(3, len(r["text"].split())) for r in docs.collect() if r["text"])
    sq = udf.register_scalar(spark, "token_count", lambda s: s.fillna("").str.split().str.len(), "long")
    total = docs.select(F.call_udf("token_count", F.col("text")).alias("n")).agg(F.sum("n")).first()[0]
    assert total == sum(len(r["text"].split()) for r in docs.collect() if r["text"])


def test_records_keep_every_text(spark, tmp_path):
    texts = [None, "", " ", "\\N", "\\", "a|b", "\\p|", "x\ny\r\nz\r", '"quoted", "twice"', "tab\t", "\\n\n\\s", "é\u2028\U0001f600 "]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "id long, text string, n int")
    files.write_records(rows, f"{tmp_path}/records")
    assert sorted(map(tuple, files.scan_records(spark, f"{tmp_path}/records", rows.schema).collect())) == [(i, t, None) for i, t in enumerate(texts)]
    spark.createDataFrame([("1|short",)], "value string").write.text(f"{tmp_path}/short")
    with pytest.raises(Exception, match="expected 3 fields"):
        files.scan_records(spark, f"{tmp_path}/short", rows.schema).collect()
