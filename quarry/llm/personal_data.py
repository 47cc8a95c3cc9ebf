"""Personal data in texts: fixed patterns, then a semi-Markov random field.

The patterns find well-formed email addresses, IP addresses, payment cards and
phone numbers.  People also write these in looser ways (``ann [at] site dot com``,
a phone number without its plus).  For those, a semi-Markov conditional random field scores
whole candidate segments of a few words with features of the entire span, and
dynamic programming picks boundaries and kinds together.  It learns from the
corpus itself: the spans that the patterns find, rewritten in looser ways, are
its positive examples; numbers that are nothing personal are its negative ones.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: A segment has at most this many words.
MAX_WORDS = 8
#: The field's spans count from this marginal probability on.
CONFIDENCE = 0.75
#: Different texts with personal data that the field learns from, at most.
TRAINING_TEXTS = 1_000
#: Characters on each side of a number or @ that belong to its window.
CONTEXT = 40
#: Words that are cut into segments at once; longer stretches are done piece by piece.
WINDOW_WORDS = 400

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds only skip starts inside a run of digits whose own start has failed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]| at \S{1,80} dot ")
_WORD = re.compile(r"\S+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and start; spans of one kind don't overlap."""
    found, start = [], 0
    at = text.find("@")
    while at >= 0:
        begin = start + len(text[start:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        start = domain.end() if domain else at + 1
        if domain:
            found.append(Span("email", begin, start))
        at = text.find("@", start)
    found += [Span("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# --- the semi-Markov field ---------------------------------------------------

_LOOSE_EMAIL = re.compile(
    r"[\w.%+-]+(?:@| at |\s?[(\[]at[)\]]\s?)[\w-]+(?:(?:\.| dot |\s?[(\[]dot[)\]]\s?)[\w-]+)*"
    r"(?:\.| dot |\s?[(\[]dot[)\]]\s?)[a-z]{2,}", re.I)
_LOOSE_IP = re.compile(r"\d+(?:\s?[(\[]?\.[)\]]?\s?\d+){3}")

def span_features(text: str) -> list[float]:
    """Features of a whole candidate span."""
    digits = sum(c in "0123456789" for c in text)
    letters = sum(c.isalpha() for c in text)
    groups = re.findall(r"[0-9]+", text[:80])
    low = text[:200].lower()
    at = "@" in text or re.search(r"[(\[ ]at[)\] ]", low) is not None
    dot = re.search(r"[a-z0-9-](\.|\s?[(\[ ]dot[)\] ]\s?)[a-z]{2,}$", low) is not None
    octets = len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    card = 13 <= digits <= 19 and luhn(_digits(text))
    regular = bool(groups) and len({len(g) for g in groups[:-1]}) <= 1
    return [
        1.0, _LOOSE_EMAIL.fullmatch(text[:400]) is not None, octets and _LOOSE_IP.fullmatch(text) is not None,
        low.split()[0] in ("the", "look") or " the dot " in low, at and dot, at and dot and len(re.findall(r"\w+", low)) <= 8 and low[0].isalnum(), at != dot,
        octets and not letters, octets and not letters and len(re.findall(r"[^0-9]+", text)) == 3,
        card and not letters, card and not letters and regular, digits > 19,
        9 <= digits <= 12 and not letters, 9 <= digits <= 15 and not letters and len(groups) >= 3,
        "(" in text and ")" in text and digits > 0, text[0] in "+(", text.startswith("00"), digits < 8 and not at,
        letters > 0 and digits > 0, letters > 0 and not at, " " in text, text.count(" ") > 3,
        bool(re.match(r"(19|20)\d\d[-/. ]\d\d?[-/. ]\d\d?", text)), ":" in text or "/" in text, len(groups) == 1,
        [len(g) for g in groups[-2:]] == [3, 4] and not letters, max(map(len, groups), default=0) > 6, bool(re.search(r"^\W*\w+\s+\W?\s*$", text)),
    ]


N_FEATURES = len(span_features("0"))


class Window:
    """A stretch of words with every candidate segment in it."""

    def __init__(self, text: str, start: int, end: int):
        words = [m.span() for m in _WORD.finditer(text, start, end)]
        self.words, self.size, self.segments, rows = words, len(words), [], []
        for i in range(len(words)):
            for j in range(i, min(len(words), i + MAX_WORDS)):
                a, b = words[i][0], words[j][1]
                while b > a and text[b - 1] in ".,;:!?\"'":
                    b -= 1
                while a < b and text[a] in "\"'":
                    a += 1
                if a < b and _TRIGGER.search(text, a, b):
                    self.segments.append((i, j + 1, a, b))
                    rows.append(span_features(text[a:b]))
        self.features = np.array(rows, dtype=float).reshape(len(rows), N_FEATURES)


def marginals(window: Window, weights: np.ndarray) -> np.ndarray:
    """Probability of every (segment, kind), summed over all ways to cut the
    window into segments and plain words (which score zero)."""
    if not window.segments:
        return np.zeros((0, len(KINDS)))
    score = window.features @ weights.T
    total = np.logaddexp.reduce(score, axis=1)
    n = window.size
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    by_end: list[list[int]] = [[] for _ in range(n + 1)]
    by_start: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (i, j, _, _) in enumerate(window.segments):
        by_end[j].append(k)
        by_start[i].append(k)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[window.segments[k][0]] + total[k] for k in by_end[j])])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[window.segments[k][1]] + total[k] for k in by_start[i])])
    i, j = np.array([s[:2] for s in window.segments]).T
    return np.exp(score + (ahead[i] + behind[j] - ahead[n])[:, None])


def best_segments(window: Window, weights: np.ndarray) -> list[tuple[int, int]]:
    """``(segment, kind)`` of the likeliest cut, by dynamic programming."""
    if not window.segments:
        return []
    score = window.features @ weights.T
    kind, top = score.argmax(axis=1), score.max(axis=1)
    best, back = np.full(window.size + 1, -np.inf), [-1] * (window.size + 1)
    best[0] = 0.0
    ends: dict[int, list[int]] = {}
    for k, s in enumerate(window.segments):
        ends.setdefault(s[1], []).append(k)
    for j in range(1, window.size + 1):
        best[j] = best[j - 1]
        for k in ends.get(j, ()):
            if best[window.segments[k][0]] + top[k] > best[j]:
                best[j], back[j] = best[window.segments[k][0]] + top[k], k
    out, j = [], window.size
    while j > 0:
        k = back[j]
        if k >= 0:
            out.append((k, int(kind[k])))
        j = window.segments[k][0] if k >= 0 else j - 1
    return out[::-1]


def _looser(span: str, kind: str, rng: random.Random) -> str:
    """The same data as people write it by hand."""
    if kind == "email":
        at, dot = rng.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", ".")])
        name, _, host = span.partition("@")
        return name + at + host.replace(".", dot)
    digits = _digits(span)
    if kind == "phone":
        body = digits[-10:]
        return rng.choice([f"({body[:3]}) {body[3:6]}-{body[6:]}", f"{body[:3]}-{body[3:6]}-{body[6:]}",
                           f"{body[:3]}.{body[3:6]}.{body[6:]}", f"00{digits[:-9]} {digits[-9:-6]} {digits[-6:-3]} {digits[-3:]}"])
    if kind == "ip":
        return span.replace(".", rng.choice([" . ", "[.]"]))
    return rng.choice([".", "/", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))


def _harmless(rng: random.Random) -> str:
    """Numbers that are nobody's data."""
    n = rng.randrange
    return rng.choice([
        f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(1, 29)}.{n(1, 13)}.{n(1990, 2030)}", f"{n(10)}.{n(20)}",
        f"{n(10)}.{n(20)}.{n(20)}", f"{n(24):02}:{n(60):02}:{n(60):02}", f"{n(1, 1000)},{n(1000):03},{n(1000):03}",
        f"{n(10 ** 8)}", f"{n(10 ** 12)}", f"{n(10 ** 15, 10 ** 16)}", f"{n(100)} {n(100)} {n(100)} {n(100)}", f"{n(16 ** 16):x}",
        f"{n(1900, 2100)} {n(1900, 2100)} {n(1900, 2100)}", f"@{n(100)}", f"{n(100)}%", f"{n(1000)}/{n(1000)}", f"978-{n(10)}-{n(10 ** 4)}-{n(10 ** 4)}-{n(10)}",
        "look at the dot on the", f"at {n(100)} dot"])


def fit_field(texts: list[str], steps: int = 400, seed: int = 5) -> np.ndarray:
    """Fit the field's weights (kinds x features) by its likelihood.

    Each pattern span of ``texts`` is put back into its text in a looser form,
    and each also gives a place for a harmless number."""
    rng, windows = random.Random(seed), []
    for text in texts:
        for span in pattern_spans(text)[:1]:
            before, after = text[max(0, span.start - CONTEXT):span.start], text[span.end:span.end + CONTEXT]
            before, after = (re.sub(r"[0-9@+]+", " ", x) for x in (before, after))
            for gold in (True, False):
                middle = _looser(text[span.start:span.end], span.kind, rng) if gold else _harmless(rng)
                window = Window(f"{before} {middle} {after}", 0, len(before) + len(middle) + len(after) + 2)
                at = (len(before) + 1, len(before) + 1 + len(middle))
                right = np.zeros((len(window.segments), len(KINDS)))
                for k, s in enumerate(window.segments):
                    right[k, KINDS.index(span.kind)] = gold and s[2:] == at
                if right.any() or not gold:
                    windows.append((window, right))
    if not windows:
        return np.zeros((0, 0))
    weights = np.zeros((len(KINDS), N_FEATURES))
    weights[:, 0] = -3.0
    speed = np.full_like(weights, 1e-8)
    for step in range(steps):
        batch = [windows[rng.randrange(len(windows))] for _ in range(24)]
        slope = -0.0005 * weights
        for window, right in batch:
            if window.segments:
                slope += (right - marginals(window, weights)).T @ window.features / len(batch)
        speed += slope ** 2
        weights += 0.5 * slope / np.sqrt(speed)
    return weights


def _stretch_spans(text: str, start: int, end: int, weights: np.ndarray) -> Iterator[Span]:
    """The field's spans in one stretch.  What begins near the end of a window is
    left to the next one, which starts where the last settled segment ends, so
    every span lies in one window as a whole."""
    while start < end:
        words = list(islice(_WORD.finditer(text, start, end), WINDOW_WORDS + 1))
        last = len(words) <= WINDOW_WORDS
        window = Window(text, start, end if last else words[-2].end())
        settled = window.size if last else window.size - 2 * MAX_WORDS
        chosen, after = best_segments(window, weights), settled
        sure = marginals(window, weights) if chosen else None
        for k, kind in chosen:
            i, j, a, b = window.segments[k]
            if i < settled:
                after = max(after, j)
                if sure[k, kind] >= CONFIDENCE:
                    yield Span(KINDS[kind], a, b)
        start = end if last else window.words[after][0]


def field_spans(text: str, known: list[Span], weights: np.ndarray) -> list[Span]:
    """What the field finds in the stretches between the known spans."""
    taken = sorted((s.start, s.end) for s in known)
    gaps, at = [], 0
    for a, b in taken:
        if a > at:
            gaps.append((at, a))
        at = max(at, b)
    gaps.append((at, len(text)))
    found = []
    for lo, hi in gaps:
        done = lo
        m = _TRIGGER.search(text, lo, hi)
        while m:
            start, end = max(done, m.start() - CONTEXT), m.end()
            while m and m.start() - end <= 2 * CONTEXT:
                end = m.end()
                m = _TRIGGER.search(text, end, hi)
            end = min(hi, end + CONTEXT)
            # Stretches begin and end between words.
            while start > done and not text[start - 1].isspace():
                start -= 1
            while end < hi and not text[end].isspace():
                end += 1
            found += _stretch_spans(text, start, end, weights)
            done = end
            m = _TRIGGER.search(text, end, hi) if end < hi else None
    return found


def personal_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans (by kind, then start)."""
    text = text or ""
    if not _TRIGGER.search(text):
        return [], []
    base = pattern_spans(text)
    more = field_spans(text, base, weights) if weights.size else []
    return base, sorted(base + more, key=lambda s: (KINDS.index(s.kind), s.start))


def fit_from_corpus(docs: DataFrame, texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Learn from at most ``texts`` different texts with personal data, evenly over
    the kinds and picked by a hash of the text.  If there are none, the patterns
    work alone."""
    share = texts // len(KINDS)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per kind, the texts of this task with the smallest hashes: no others can be picked.
        best: dict[str, dict[str, str]] = {kind: {} for kind in KINDS}
        for batch in batches:
            for t in batch.column("text"):
                text = t.as_py()
                first = {s.kind: s for s in reversed(pattern_spans(text))}
                place = hashlib.blake2b(text.encode(), digest_size=16).hexdigest() if first else ""
                for kind, s in first.items():
                    best[kind][place] = text[max(0, s.start - CONTEXT):s.end + CONTEXT]
            for kind, found in best.items():
                if len(found) > share:
                    best[kind] = {place: found[place] for place in heapq.nsmallest(share, found)}
        rows = [(kind, place, near) for kind, found in best.items() for place, near in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in list(zip(*rows)) or [(), (), ()]], ["kind", "place", "near"])

    where = new_work_dir(docs.sparkSession, "personal-data")
    (docs.select("text").where(F.col("text").rlike("[0-9@]"))
     .mapInArrow(surroundings, "kind string, place string, near string").write.parquet(where))
    found = docs.sparkSession.read.parquet(where).dropDuplicates(["kind", "place"])
    near = [r["near"] for kind in KINDS for r in found.where(F.col("kind") == kind).orderBy("place").limit(share).collect()]
    return fit_field(sorted(near))


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, base, spans`` per document; both are arrays of
    ``(kind, start, end)`` in code points.  Null and empty texts have none."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [personal_spans(t.as_py(), weights) for t in batch.column("text")]
            columns = [pa.array([[s._asdict() for s in f[i]] for f in found], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base {spans}, spans {spans}")


def redact(text: str, spans: list[Span]) -> str:
    """Put ``<KIND>`` in place of every span; overlapping spans become one."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at:s.start], f"<{s.kind.upper()}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents with personal data replaced; ``n_chars``, if there is
    such a column, follows the new text.  Null texts stay null."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for t in batch.column("text"):
                text = t.as_py()
                spans = personal_spans(text, weights)[1]
                texts.append(redact(text, spans) if spans else text)
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_from_corpus(docs))

    def digest(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(digest("base"), 256).alias("base_sha256"), digest("spans").alias("spans"))
