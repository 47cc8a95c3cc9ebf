"""Quality rules: fixed limits on document statistics, then boosted trees.

``text_statistics`` measures whole texts.  ``fit_quality_trees`` learns
gradient-boosted trees from labelled statistics; chosen features are
monotonic (more symbols or repetition can never raise a document's score).
The trees are stored as flat NumPy node arrays, so a batch of documents is
scored by a few array look-ups per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sampling import hash_sample
from quarry.llm.wordhash import CASED_CODES, INK_BYTES, text_blocks
from quarry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000

#: feature -> -1 if a higher value may only lower the score, +1 if only raise it, 0 if free
FEATURES = {
    "n_words": 0, "mean_word_chars": 0, "symbol_share": -1, "repeat_share": -1, "dup_line_share": -1,
    "upper_share": -1, "mark_share": -1, "digit_share": 0, "distinct_share": 0, "mean_line_words": 0,
}

_LUT = {
    "symbols": np.isin(np.arange(256), [ord(c) for c in SYMBOLS]),
    "upper": np.array([65 <= b <= 90 for b in range(256)]),
    "letter": np.array([b >= 128 or chr(b).isalpha() for b in range(256)]),
    "digit": np.array([48 <= b <= 57 for b in range(256)]),
    "mark": np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)]),
    "head": np.array([b & 0xC0 != 0x80 for b in range(256)]),
}


def _owned(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags the entries whose (owner, hash) occurs twice or more."""
    key = _owned(owner, hashes)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _line_counts(text: str) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Per text: the counts that the fixed limits use and the tree features.

    Words are runs of anything but ASCII white space.  A null or empty text
    has zero everywhere.
    """
    parts: dict[str, list[np.ndarray]] = {}
    for b in text_blocks(column, INK_BYTES, CASED_CODES):
        hashes, owner, words = b.word_hashes(), b.text_of_word(), np.diff(b.first)
        repeated = np.zeros(len(hashes) + 3, dtype=np.int64)
        at, grams = b.ngrams(hashes, 3)
        hit = at[_repeats(owner[at], grams)]
        np.add.at(repeated, hit, 1)
        np.add.at(repeated, hit + 3, -1)
        covered = np.cumsum(repeated[:len(hashes)]) > 0
        per_text = np.bincount(owner[covered], minlength=b.size)
        found = {k: b.counts(t[b.data]) for k, t in _LUT.items() if k != "head"}
        lines = np.array([_line_counts(t or "") for t in column[b.first_row:b.first_row + b.size].to_pylist()],
                         dtype=np.int64).reshape(-1, 2)
        singles = _distinct_words(owner, hashes, b.size)
        row = {
            "n_words": words, "word_chars": b.counts(_LUT["head"][b.data] & b.inside), "n_symbols": found["symbols"],
            "n_dup_lines": lines[:, 1], "n_repeat_words": per_text,
            "mean_word_chars": b.counts(_LUT["head"][b.data] & b.inside) / np.maximum(words, 1),
            "symbol_share": found["symbols"] / np.maximum(words, 1), "repeat_share": per_text / np.maximum(words, 1),
            "dup_line_share": lines[:, 1] / np.maximum(lines[:, 0], 1),
            "upper_share": found["upper"] / np.maximum(found["letter"], 1),
            "mark_share": found["mark"] / np.maximum(words, 1), "digit_share": found["digit"] / np.maximum(words, 1),
            "distinct_share": singles / np.maximum(words, 1), "mean_line_words": words / np.maximum(lines[:, 0], 1),
        }
        for k, v in row.items():
            parts.setdefault(k, []).append(v)
    names = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES]
    return {k: np.concatenate(parts[k]) if parts else np.zeros(0) for k in names}


def _distinct_words(owner: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    order = np.argsort(_owned(owner, hashes))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=size)


def feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([np.asarray(stats[k], dtype=np.float64) for k in FEATURES])


@dataclass
class FlatTrees:
    """Boosted trees of one depth; node ``i`` has the children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; values above it go right
    value: np.ndarray      # trees x leaves
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:  # every path has the same length
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -50, 50)))


def fit_quality_trees(x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...], trees: int = 40, depth: int = 4,
                      rate: float = 0.2, bins: int = 64, penalty: float = 1.0) -> FlatTrees:
    """Logistic gradient boosting on binned features.

    A split on a constrained feature must order its two sides the allowed
    way, and the middle between the sides bounds everything below them, so
    the whole model is monotonic in that feature.  Without labels of both
    kinds, the model is a constant.
    """
    inner, n, width = 2 ** depth - 1, len(y), x.shape[1]
    share = (y.sum() + 0.5) / (n + 1)
    model = FlatTrees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                      np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if n == 0 or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
    score = np.full(n, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        low, high = {0: -np.inf}, {0: np.inf}
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            best = _best_split(binned[rows], g[rows], h[rows], edges, monotone, bins, penalty, low[i], high[i])
            cut = np.inf
            left, right = (low[i], high[i]), (low[i], high[i])
            if best:
                f, b, lo, hi = best
                model.feature[t, i], model.threshold[t, i] = f, edges[f][b]
                cut, middle = b, (lo + hi) / 2
                if monotone[f] > 0:
                    left, right = (low[i], middle), (middle, high[i])
                elif monotone[f] < 0:
                    left, right = (middle, high[i]), (low[i], middle)
            node[rows] = 2 * i + 1 + (binned[rows, model.feature[t, i]] > cut)
            (low[2 * i + 1], high[2 * i + 1]), (low[2 * i + 2], high[2 * i + 2]) = left, right
        leaf = node - inner
        raw = np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + penalty)
        bounds = np.array([(low[inner + k], high[inner + k]) for k in range(inner + 1)])
        model.value[t] = rate * np.clip(raw, bounds[:, 0], bounds[:, 1])
        score += model.value[t][leaf]
    return model


def _best_split(binned, g, h, edges, monotone, bins, penalty, low, high, least_weight: float = 1.0):
    best, gain = None, 1e-6
    if len(g) < 2:
        return None
    whole = g.sum() ** 2 / (h.sum() + penalty)
    for f, sign in enumerate(monotone):
        gl = np.cumsum(np.bincount(binned[:, f], g, bins + 1))[:len(edges[f])]
        hl = np.cumsum(np.bincount(binned[:, f], h, bins + 1))[:len(edges[f])]
        gr, hr = g.sum() - gl, h.sum() - hl
        vl, vr = (np.clip(a / (b + penalty), low, high) for a, b in ((gl, hl), (gr, hr)))
        won = gl ** 2 / (hl + penalty) + gr ** 2 / (hr + penalty) - whole
        won[(hl < least_weight) | (hr < least_weight) | (sign * (vr - vl) < 0)] = -1
        if len(won) and won.max() > gain:
            b = int(won.argmax())
            best, gain = (f, b, float(vl[b]), float(vr[b])), won[b]
    return best


def _base_failed(s: dict[str, np.ndarray]) -> np.ndarray:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def fit_from_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FlatTrees:
    """Fit the trees on at most ``rows`` labelled documents, picked by a hash
    of their id.  Rows with a null id or label are not used."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    picked = hash_sample(known, "doc_id", rows, labels.count())
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most `rows` ids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column("text"))
            x = feature_matrix(stats)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), *[pa.array(x[:, i]) for i in range(x.shape[1])]],
                ["quality", *FEATURES])

    schema = "quality int, " + ", ".join(f"{k} double" for k in FEATURES)
    table = sample.select("text", "quality").mapInArrow(measure, schema).toArrow()
    x = np.column_stack([table[k].to_numpy() for k in FEATURES]) if len(table) else np.zeros((0, len(FEATURES)))
    order = np.lexsort(x.T[::-1]) if len(x) else np.zeros(0, dtype=int)  # the same model whatever the row order
    return fit_quality_trees(x[order], table["quality"].to_numpy()[order] > 0, tuple(FEATURES.values()))


def judge_quality(docs: DataFrame, model: FlatTrees, threshold: float = 0.5) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``score`` and ``kept``.

    A document is kept if it passes the fixed limits and the trees give it at
    least ``threshold``.  Null and empty texts have no words and fail.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = text_statistics(batch.column("text"))
            score, failed = model.probability(feature_matrix(s)), _base_failed(s)
            names = [x.split()[0] for x in _STATS_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(s[k].astype(np.int64)) for k in names], pa.array(failed),
                 pa.array(~failed & (score >= threshold)), pa.array(score)],
                ["doc_id", *names, "base_failed", "kept", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {_STATS_SCHEMA}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, model: FlatTrees, threshold: float = 0.5) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = text_statistics(batch.column("text"))
            yield batch.filter(pa.array(~_base_failed(s) & (model.probability(feature_matrix(s)) >= threshold)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with trees fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, fit_from_labels(docs, read_table(spark, data_dir, "labels")))
