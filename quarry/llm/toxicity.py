"""Toxicity of texts, with disguised words restored first.

Writers hide words with look-alike signs (``1d10t``), spacing (``i d i o t``) and
repeated letters (``idiooot``).  ``restore_text`` treats such a word as the
output of a noisy channel: every sign opens a few possible letters, and the
Viterbi path that is likeliest under a character model of the whole corpus
is the restored word.  The restored text is then scored by a logistic model
over words and word beginnings learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sampling import hash_sample
from quarry.llm.wordhash import TextBlock, text_blocks
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

#: Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
    "$": "s", "!": "i", "|": "il", "+": "t", "*": "abcdefghijklmnopqrstuvwxyz",
}
#: Log-costs of the channel: a look-alike, a wildcard, a dropped repeat or filler.
LOOK_ALIKE_COST, WILDCARD_COST, REPEAT_COST, FILLER_COST = 1.0, 3.5, 0.7, 0.3
#: Log-cost of a number at the end of a word that is meant as one (``covid19``), per digit.
NUMBER_COST = 8.0
FILLERS = " .-_"

#: Word beginnings of these byte lengths are features, besides whole words.
PREFIX_BYTES = (4, 5, 6, 7)
#: Labelled documents per class that the model is fitted on, at most.
TRAINING_ROWS = 4_000

_SIGNS = "".join(map(re.escape, LOOK_ALIKES))
_SPACED = re.compile(r"(?<![^\W_])[A-Za-z0-9@$!|](?:[ ._\-*][A-Za-z0-9@$!|]){2,}(?![^\W_])")
_WORD = re.compile(rf"[^\s.,;:?()\[\]\"'<>#%&/\\=]+")
_NUMBERED = re.compile(r"([a-z]{2,})([0-9]+)", re.A)
#: The parts of a word between joints; single letters in a row are one part.
_PART = re.compile(r"(?<![^._\-])[^._\-](?:[._\-]+[^._\-](?![^._\-]))+|[^._\-]+")
_MIXED = re.compile(
    rf"[A-Za-z][{_SIGNS}._\-]+[A-Za-z]|^[{_SIGNS}]+[A-Za-z]{{2}}|[A-Za-z][{_SIGNS}]+$|([A-Za-z])\1\1", re.I | re.A)


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in chars])


_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_LOOK_ALIKE, _JOINT = _bytes("".join(LOOK_ALIKES)), _bytes("!_-")
#: What stands alone in a spaced word, and what stands between.
_LONE, _GAP = _ALNUM | _bytes("@$!|"), _bytes(" ._-*")
_LETTER_CODE = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256)])


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of letter triples (anything but a-z is a border) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, dtype=np.int64)
        for batch in batches:
            for b in text_blocks(batch.column("text")):
                code = _LETTER_CODE[b.data]
                triple = code[:-2] * 729 + code[1:-1] * 27 + code[2:]
                inside = np.ones(len(triple), dtype=bool)
                borders = b.offsets[1:-1]
                for back in (1, 2):
                    at = borders - back
                    inside[at[(at >= 0) & (at < len(triple))]] = False
                total += np.bincount(triple[inside], minlength=27 ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["triple", "n"])

    table = docs.select("text").mapInArrow(count, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(27 ** 3, dtype=np.int64)
    out[table["triple"].to_numpy()] = table["n"].to_numpy()
    return out


def letter_model(counts: np.ndarray) -> np.ndarray:
    """``[a, b, c]`` -> log-probability of ``c`` after ``a, b``, smoothed by
    the pair and single frequencies."""
    c = counts.reshape(27, 27, 27).astype(np.float64)
    one = (c.sum((0, 1)) + 1) / (c.sum() + 27)
    two = (c.sum(0) + 5 * one) / (c.sum((0, 2))[:, None] + 5)
    return np.log((c + 5 * two[None]) / (c.sum(2)[:, :, None] + 5))


def decode(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind ``word``; itself, if it more likely ends in a number."""
    word = word.lower()
    score, text = _decode(word, model)
    numbered = _NUMBERED.fullmatch(word)
    if numbered and _decode(numbered[1], model)[0] - NUMBER_COST * len(numbered[2]) >= score:
        return word
    return text


def _decode(word: str, model: np.ndarray) -> tuple[float, str]:
    paths = {(0, 0): (0.0, "")}
    signs = [LOOK_ALIKES.get(ch, ch)[0] for ch in word if ch not in FILLERS]
    # Two equal letters are common in plain words; only longer runs are made up.
    runs = iter([n > 2 for n in (len(list(g)) for _, g in groupby(signs)) for _ in range(n)])
    for at, ch in enumerate(word):
        if ch == "*":
            return _decode_wildcards(word[at:], [ch not in FILLERS and next(runs) for ch in word[at:]], paths, model)
        stretched = ch not in FILLERS and next(runs)
        options = []
        if "a" <= ch <= "z":
            options.append((ch, 0.0))
        elif ch in LOOK_ALIKES:
            options += [(x, LOOK_ALIKE_COST) for x in LOOK_ALIKES[ch]]
        best: dict = {}

        def offer(state, score, text):
            if state not in best or score > best[state][0]:
                best[state] = (score, text)

        for (a, b), (score, text) in paths.items():
            for letter, cost in options:
                code = ord(letter) - 96
                offer((b, code), score + model[a, b, code] - cost, text + letter)
                if code == b and stretched:
                    offer((a, b), score - REPEAT_COST, text)
            if ch in FILLERS:
                offer((a, b), score - FILLER_COST, text)
            elif not options:
                offer((0, 0), score, text + ch)
        paths = best
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items())


def _decode_wildcards(rest: str, stretched: list[bool], paths: dict, model: np.ndarray) -> tuple[float, str]:
    """Go on from ``paths`` over the rest of a word.  A wildcard opens every letter
    after every pair of letters, so all pairs are handled at once."""
    score = np.full((27, 27), -np.inf)
    for state, (value, _) in paths.items():
        score[state] = value
    here, letters, steps = np.arange(729).reshape(27, 27), np.arange(27), []
    for ch, long in zip(rest, stretched):
        new, back, added = np.full((27, 27), -np.inf), here.copy(), np.zeros((27, 27), dtype=int)
        if ch == "*":
            used = np.flatnonzero(score.max(axis=1) > -np.inf)
            step = score[used, :, None] + model[used]
            new = step.max(axis=0) - WILDCARD_COST
            back = used[step.argmax(axis=0)] * 27 + letters[:, None]
            added[:] = letters
            new[:, 0] = -np.inf
        elif ch in LOOK_ALIKES or "a" <= ch <= "z":
            for letter in LOOK_ALIKES.get(ch, ch):
                code = ord(letter) - 96
                step = score + model[:, :, code] - (LOOK_ALIKE_COST if ch in LOOK_ALIKES else 0.0)
                first = step.argmax(axis=0)
                value = step[first, letters]
                # Only the column of this letter is written, by the step or by a dropped repeat.
                new[:, code], back[:, code], added[:, code] = value, first * 27 + letters, code
                if long:
                    same = score[:, code] - REPEAT_COST
                    drop = same > new[:, code]
                    new[drop, code], back[drop, code], added[drop, code] = same[drop], here[drop, code], 0
        elif ch not in FILLERS:
            new[0, 0], back[0, 0], added[0, 0] = score.max(), score.argmax(), -1
        if ch == "*" or ch in FILLERS:
            drop = score - FILLER_COST > new
            new[drop], back[drop], added[drop] = score[drop] - FILLER_COST, here[drop], 0
        steps.append((ch, back, added))
        score = new
    final = score + model[:, :, 0]
    at, text = divmod(int(final.argmax()), 27), []
    for ch, back, added in reversed(steps):
        if added[at]:
            text.append(ch if added[at] < 0 else chr(96 + added[at]))
        at = divmod(int(back[at]), 27)
    return float(final.max()), paths[at][1] + "".join(reversed(text))


def restore_text(text: str, decoder) -> str:
    """Replace disguised words by what ``decoder`` makes of them.  Exclamation
    marks at the end of a word are no part of it.  The parts of a hyphenated or dotted word
    are words of their own, unless they are single letters."""
    def restore(word: str) -> str:
        body = word.rstrip("!")
        return decoder(body) + word[len(body):]

    def restore_mixed(found: re.Match) -> str:
        return restore(found[0]) if _MIXED.search(found[0].rstrip("!")) else found[0]

    text = _SPACED.sub(lambda m: restore(m[0]), text)
    return _WORD.sub(lambda m: _PART.sub(restore_mixed, m[0]) if _MIXED.search(m[0].rstrip("!")) else m[0], text)


def _disguised(b: TextBlock) -> np.ndarray:
    """Per text, whether ``restore_text`` may find a disguised word in it (a quick
    test on bytes; it may flag too many texts, never too few)."""
    d, n = b.data, len(b.data)
    letter, sign, joint, code = _LETTER[d], _LOOK_ALIKE[d], _JOINT[d], _LETTER_CODE[d]
    hit = np.zeros(n, dtype=bool)
    # A letter beside a look-alike; after a letter, marks that also end plain words need more behind them.
    hit[1:] = sign[:-1] & letter[1:] | letter[:-1] & sign[1:] & ~joint[1:]
    if n > 2:
        hit[2:] |= letter[:-2] & joint[1:-1] & (letter | sign | joint)[2:]
        hit[2:] |= letter[2:] & (code[2:] == code[1:-1]) & (code[1:-1] == code[:-2])
    if n > 4:
        # Three lone signs with gaps between them, and no letter or digit around.
        lone, gap, alnum = _LONE[d], _GAP[d], _ALNUM[d]
        before, after = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        before[1:], after[:-1] = alnum[:-1], alnum[1:]
        filled = b.offsets[1:] > b.offsets[:-1]
        before[b.offsets[:-1][filled]] = after[b.offsets[1:][filled] - 1] = False
        hit[4:] |= (lone & ~before)[:-4] & gap[1:-3] & lone[2:-2] & gap[3:-1] & (lone & ~after)[4:]
    return b.counts(hit) > 0


def restore_column(column: pa.Array, model: np.ndarray) -> pa.Array:
    decoder = lru_cache(maxsize=100_000)(lambda word: decode(word, model))
    column = pc.fill_null(column, "")
    flags = np.concatenate([_disguised(b) for b in text_blocks(column)] or [np.zeros(0, dtype=bool)])
    if not flags.any():
        return column
    mask = pa.array(flags)
    fixed = [restore_text(t, decoder) for t in column.filter(mask).to_pylist()]
    return pc.replace_with_mask(column, mask, pa.array(fixed, column.type))


def _features(b: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` for every word and word beginning."""
    owner, out = b.text_of_word(), [(b.text_of_word(), b.word_hashes())]
    for n in PREFIX_BYTES:
        long = b.ends - b.starts > n
        at = b.starts[long]
        out.append((owner[long], b.span_hashes(at, at + n) ^ np.uint64(n)))
    return tuple(np.concatenate(x) for x in zip(*out))


@dataclass
class WordModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability per text; a feature counts once however often it occurs."""
        out = []
        for b in text_blocks(column):
            total = np.full(b.size, self.bias)
            if len(self.features):
                owner, feature = _features(b)
                slot = np.searchsorted(self.features, feature).clip(max=len(self.features) - 1)
                hit = self.features[slot] == feature
                pair = np.unique(owner[hit] * len(self.features) + slot[hit])
                total += np.bincount(pair // len(self.features), self.weights[pair % len(self.features)], b.size)
            out.append(1 / (1 + np.exp(-total.clip(-50, 50))))
        return np.concatenate(out) if out else np.zeros(0)


def fit_word_model(docs: DataFrame, labels: DataFrame, letters: np.ndarray,
                   rows: int = TRAINING_ROWS) -> WordModel:
    """Fit on at most ``rows`` labelled documents of each class, picked by a
    hash of their id.  ``labels`` has ``doc_id, toxic``; rows with a null are not used.

    Features are the words and word beginnings that are far commoner in toxic
    documents.  Without documents of both classes, the score is constant.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic"))
    n_toxic, n_known = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    share = n_toxic / max(n_known, 1)
    picked = (hash_sample(known.where("toxic = 0"), "doc_id", rows, n_known - n_toxic)
              .union(hash_sample(known.where("toxic = 1"), "doc_id", rows, n_toxic)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for b in text_blocks(restore_column(batch.column("text"), letters)):
                owner, feature = _features(b)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(1, b.size))
                found += [np.unique(x).view(np.int64) for x in np.split(feature[order], cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "toxic", "features"])

    where = new_work_dir(spark, "toxicity")
    (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(picked), "doc_id")  # 2 * rows ids at most
     .mapInArrow(words, "doc_id long, toxic int, features array<long>").write.parquet(where))
    sample = spark.read.parquet(where)
    n = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(n) < 2:
        return WordModel(np.zeros(0, dtype=np.uint64), np.zeros(0), 5.0 if share == 1 else -5.0)
    bad, good = F.col("bad"), F.col("good")
    ratio = F.log((bad + 0.5) / (n[1] + 1)) - F.log((good + 0.5) / (n[0] + 1))
    chosen = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where((bad >= 3) & (ratio > 1.5)).where(bad * ratio > 10))  # the sample bounds their number
    features = np.sort(chosen.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))
    model = WordModel(features, np.zeros(len(features)), 0.0)
    wanted = F.array_intersect("features", F.lit([int(x) for x in features.view(np.int64)]) if len(features)
                               else F.array().cast("array<long>"))
    rows_of = sample.orderBy("doc_id").select("toxic", wanted.alias("own")).toArrow()
    y = rows_of["toxic"].to_numpy().astype(float)
    own = rows_of["own"].combine_chunks()
    at = np.repeat(np.arange(len(y)), pc.list_value_length(own).to_numpy(zero_copy_only=False))
    slot = np.searchsorted(features, own.flatten().to_numpy().view(np.uint64))
    _descend(model, y, at, slot)
    # The sample is balanced; the score should follow the real share of toxic documents.
    real, seen = min(max(share, 1e-4), 1 - 1e-4), y.mean()
    model.bias += math.log(real / (1 - real)) - math.log(seen / (1 - seen))
    return model


def _descend(model: WordModel, y: np.ndarray, at: np.ndarray, slot: np.ndarray, steps: int = 300,
             rate: float = 0.3, penalty: float = 1e-4) -> None:
    """Logistic regression with Adam steps over the whole sample."""
    k = len(model.features)
    w, m, v = np.zeros(k + 1), np.zeros(k + 1), np.zeros(k + 1)
    for t in range(1, steps + 1):
        z = np.bincount(at, w[slot], len(y)) + w[k]
        r = (1 / (1 + np.exp(-z.clip(-50, 50))) - y) / len(y)
        g = np.append(np.bincount(slot, r[at], k) + penalty * w[:k], r.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-6) / math.sqrt(t)
    model.weights, model.bias = w[:k], float(w[k])


def toxicity_scores(docs: DataFrame, model: WordModel, letters: np.ndarray) -> DataFrame:
    """``doc_id, score`` per document, from its whole restored text.  Null and
    empty texts get the score of a text without evidence."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(restore_column(batch.column("text"), letters))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    letters = letter_model(letter_counts(docs))
    model = fit_word_model(docs, read_table(spark, data_dir, "labels").where(~held_out), letters)
    return toxicity_scores(docs, model, letters).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
