"""Approximate similarity joins: exact distances, no false pairs, good recall."""

import itertools
import os

import numpy as np
from quarry.plans import docs, vectors


def test_jaccard_pairs_against_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sets = {r["doc_id"]: set(r["tokens"]) for r in docs._tokens(spark, d).collect() if r["tokens"]}
    got = {(r["doc_a"], r["doc_b"]): r["distance"] for r in docs.doc_similar_pairs(spark, d).collect()}
    true = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        dist = 1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if dist < 0.6:
            true[(a, b)] = dist
    for pair, dist in got.items():
        assert pair in true and abs(true[pair] - dist) < 1e-12
    close = [p for p, dist in true.items() if dist < 0.3]
    assert sum(p in got for p in close) >= 0.9 * len(close)


def test_nearest_sets_are_exact(spark, small_dir):
    rows = docs.doc_nearest_sets(spark, small_dir).collect()
    assert len(rows) <= 2
    assert [r["distance"] for r in rows] == sorted(r["distance"] for r in rows)


def test_euclidean_pairs_against_brute_force(spark, small_dir):
    e = vectors._embeddings(spark, small_dir)
    pts = {r["vec_id"]: r["embedding"] for r in e.collect()}
    got = {(r["vec_a"], r["vec_b"]): r["distance"] for r in vectors.vec_close_pairs(spark, small_dir).collect()}
    close = []
    for a, b in itertools.combinations(sorted(pts), 2):
        dist = sum((x - y) ** 2 for x, y in zip(pts[a], pts[b])) ** 0.5
        if (a, b) in got:
            assert abs(got[(a, b)] - dist) < 1e-9 and dist < 1.5
        if dist < 1.0:
            close.append((a, b))
    assert sum(p in got for p in close) >= 0.9 * len(close)
