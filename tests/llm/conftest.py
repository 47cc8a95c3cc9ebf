import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def words():
    """Lower-cased words of a text, by a plain regular expression."""
    import re
    upper = {c: c + 32 for c in range(65, 91)}
    return lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and very long texts, repeats,
    and extra columns whose names the operators use themselves."""
    plain = " ".join(f"word{i} runs over hill{i % 7}" for i in range(60))
    rows = [(1, plain, "en", "src0", 10), (1, plain, "en", "src0", 10), (2, plain, None, None, None), (3, None, "en", "src1", 0),
            (4, "", "de", "src1", 0), (5, " \n\t ", "de", "src2", 3), (None, plain + " end", "en", "src0", 1),
            (6, "long text é " * 60_000, "fr", "src5", 720_000), (7, "%%% ### \U0001f600", "xx", "src9", 9), (8, "x" * 300_000, "en", "src0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("score", "kept", "copies", "epochs", "cut", "domain", "words", "items", "n_hit", "class_id", "toxic", "quality"):
        docs = docs.withColumn(name, F.lit("other"))
    return docs
