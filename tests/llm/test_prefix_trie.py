"""The trie equals one that is built turn by turn."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from quarry.llm.prefix_trie import prefix_trie, turn_keys

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows, silent=()):
    talks = {c: [] for c in silent}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in talks.items():
        said = tuple(t[2:] for t in sorted(turns))
        ends.setdefault(said, []).append(conv)
        for d in range(len(said) + 1):
            members.setdefault(said[:d], set()).add(conv)
    total = {node: [0, 0, 0] for node in members}
    for node in sorted(members, key=len, reverse=True):
        sums = total[node]
        sums[1] += sums[0] == 0
        sums[2] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            up = total[node[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + sums[1], up[2] + sums[2]
    digest = lambda node: sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), *total[n], digest(n)) for n, m in members.items()}


def trie(spark, rows, silent=()):
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("at", "depth", "node", "weight")})
    ids = turns.select("conv_id").union(spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    got = list(map(tuple, prefix_trie(turn_keys(turns), ids).collect()))
    assert len(got) == len(set(got))
    return set(got)


def test_equals_the_plain_trie(spark):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "bot"]) if t else None, rng.choice(["é", "b", None]) if t < 5 else f"t{c % 7}")
            for c in range(-5, 200) for t in range(rng.choice([1, 2, 3, 9]))]
    rows += [(900 + c, t, "user", "hot") for c in range(300) for t in range(3)]  # many equal ones
    rows += [(7, 1, "user", "b"), (7, 1, "user", "b"), (8, None, None, None), (None, 1, "user", "nobody"), (9, 3, "user", "long " * 50_000)]
    assert trie(spark, rows, [5000, 5001, 3]) == plain_trie(rows, [5000, 5001])


def test_long_conversations(spark):
    """A chain of turns that is longer than a piece, with branches."""
    rows = [(1, t, "user", f"t{t}") for t in range(4500)] + [(c, t, "user", f"t{t}" if t < 300 * c else "end") for c in range(2, 6) for t in range(300 * c + 2)]
    rng = random.Random(2)
    rng.shuffle(rows)
    assert trie(spark, rows) == plain_trie(rows)


def test_many_equal_conversations_are_listed_in_order(spark):
    rows = [(c, 0, "user", "same") for c in range(10_000)]
    assert trie(spark, rows) == plain_trie(rows)


def test_empty_and_silent(spark):
    assert trie(spark, []) == set()
    assert trie(spark, [], [4, 2]) == plain_trie([], [4, 2])
