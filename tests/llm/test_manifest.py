"""The manifest equals a plain recursive hash tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests, and the digests beside each node's path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            run = at - at % 16
            path += nodes[run:at] + nodes[at + 1:run + 16]
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        places = [p // 16 for p in places]
    return nodes[0], paths


def plain_manifest(rows):
    """``(id, leaf) -> subroot, root, digest of the path`` of ``(source, id, text)`` rows."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for source, key, text in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, h(field(key), field(source), field(text)), key))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda r: r[:3])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    out = []
    for s, upper in zip(names, above):
        for (_, _, leaf, key), path in zip(sorted(groups[s], key=lambda r: r[:3]), trees[s][1]):
            out.append((str(key), leaf, trees[s][0], root, h(*path, *upper)))
    return sorted(out)


def sealed(spark, rows):
    docs = spark.createDataFrame(rows, "source string, id long, text string").withColumns({c: F.lit("x") for c in ("family", "row", "at", "n")})
    leaves = docs.withColumn("leaf", manifest.row_digest("id", "source", "text"))
    return manifest.build_manifest(leaves, "source", ["id"], "leaf")


ODD = [(None, 1, "no source"), (None, None, None), ("", 5, ""), ("é", 7, "é" * 70_000), ("z", 7, "a"), ("z", 7, "a"), ("z", 7, "b")]


@pytest.mark.parametrize("sizes", [(1,), (2, 16, 17), (256, 257, 1), (5000, 3)])
def test_equals_the_plain_tree(spark, sizes):
    rows = [(f"s{i}", k * 3 % 7919, f"text {k}") for i, n in enumerate(sizes) for k in range(n)] + ODD[:len(sizes) * 7 - 7]
    got = sealed(spark, rows)
    want = plain_manifest(rows)
    folded = manifest.fold_path(F.col("leaf"), F.col("path"))
    assert got.where(folded != F.col("root")).count() == 0
    assert sorted((str(r[0]), *r[1:]) for r in got.select("id", "leaf", "subroot", "root", manifest.path_digest(F.col("path"))).collect()) == want


def test_many_groups(spark):
    rows = [(f"s{i}", i, "t") for i in range(700)] + ODD
    got = sealed(spark, rows).select("id", "leaf", "subroot", "root", manifest.path_digest(F.col("path"))).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain_manifest(rows)


def test_a_changed_row_gives_another_root(spark):
    got = sealed(spark, [("a", i, f"t{i}") for i in range(40)])
    changed = F.when(F.col("id") == 7, manifest.row_digest("id", "source", F.lit("other"))).otherwise(F.col("leaf"))
    assert [r.id for r in got.where(manifest.fold_path(changed, F.col("path")) != F.col("root")).collect()] == [7]


def test_an_empty_table_gives_an_empty_manifest(spark):
    assert sealed(spark, []).count() == 0
