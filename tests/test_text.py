"""Text expressions on hand-made rows, odd ones included."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import contains_all, is_blank, java_split, space_tokens, whitespace_tokens, words


def java_split_ref(s, pattern):
    """Java String.split: empty input gives [''], trailing empty pieces go."""
    if s is None:
        return None
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = ["", " ", "   ", "a b", " a  b ", "a\tb c", "hello", "  lead", "trail  ", "ÉtÉ été", "o'er the", None,
         "a..b..", "..", "x"]


@pytest.mark.parametrize("pattern", [" ", r"[^A-Za-z0-9_]+", r"[ \t\n\x0B\f\r]"])
def test_java_split_matches_python_version(spark, pattern):
    df = spark.createDataFrame([(c,) for c in CASES], "s string")
    got = [r[0] for r in df.select(java_split("s", pattern)).collect()]
    want = [java_split_ref(c, pattern) for c in CASES]
    assert got == want


def test_words_are_ascii_word_runs_of_lower_text(spark):
    df = spark.createDataFrame([("Café O'er the İzmir x_1",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(words("s")).collect()]
    assert got[0] == ["caf", "o", "er", "the", "i", "zmir", "x_1"]
    assert got[1] is None and got[2] == []


def test_whitespace_and_space_tokens(spark):
    df = spark.createDataFrame([("Hi I heard about Spark",), ("a\tb  c ",)], "s string")
    rows = df.select(whitespace_tokens("s").alias("w"), space_tokens("s").alias("p")).collect()
    assert len(rows[0]["w"]) == 5
    assert rows[1]["w"] == ["a", "b", "", "c"]
    assert rows[1]["p"] == ["a\tb", "", "c"]


def test_contains_all_and_blank(spark):
    df = spark.createDataFrame([(" harbor  lantern ",), ("Harbor lanterns",), (None,), ("\t\n ",), (" ",)],
                               "s string")
    rows = df.select(contains_all("s", [" harbor ", " lantern "]).alias("c"), is_blank("s").alias("b")).collect()
    assert [r["c"] for r in rows] == [True, False, False, False, False]
    assert [r["b"] for r in rows] == [False, False, True, True, False]
