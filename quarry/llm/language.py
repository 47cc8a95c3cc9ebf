"""Tell the language of a text by how well texts of known languages describe it.

A text is cut, from left to right, into the longest pieces that occur anywhere in a
sample of a language.  In its own language few long pieces are enough, in another many short ones are
needed.  The suffix automaton of a sample recognises all of its pieces, so cutting takes
one step per byte.  The steps are table look-ups, made for thousands of stretches of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Passages that a language is learned from, and the most letters and spaces of each.
PASSAGES, PASSAGE_CHARS = 128, 400
#: Bytes that are cut in one go.  A piece ends at the end of a stretch.
STRETCH = 1024
#: Bytes of text that one block of stretches has, unless a single text is longer.
BLOCK_BYTES = 8 << 20
#: The answer for texts without a letter.
UNKNOWN = "und"

_FAILED = np.int32(-1 << 31)
_STATE = np.int32((1 << 31) - 1)


def letters(text: Column) -> Column:
    """The words of a text in lower case, each between two spaces; null or no letter: empty."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), F.trim(words), F.lit(" "))).otherwise("")


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[str, int]]:
    """``{language: (sample, texts)}`` from all rows with a language and a letter.

    Texts are dealt by their hash over ``PASSAGES`` places, and the one with the smallest hash
    gives each place a passage from its middle.  So copies of a text count once, the sample's size is
    bounded whatever the table's, and only these passages (50 KB a language) leave the tasks.
    """
    clean = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), letters(F.col(text)).alias("text"))
    place = F.xxhash64("text")
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - PASSAGE_CHARS) / 2)).cast("int")
    best = (clean.where("text != ''")
            .select("lang", place.alias("place"), F.substring("text", middle, F.lit(PASSAGE_CHARS)).alias("passage"))
            .groupBy("lang", F.pmod("place", F.lit(PASSAGES)).alias("slot"))
            .agg(F.min(F.struct("place", "passage"))["passage"].alias("passage"), F.count(F.lit(1)).alias("n")))
    rows = best.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("passage")), "\n").alias("sample"), F.sum("n").alias("n"))
    return {r["lang"]: (r["sample"], r["n"]) for r in rows.collect()}


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """The transitions of every state; state 0 is the start.  A byte string
    can be followed from the start exactly if it occurs in ``sample``."""
    steps, link, length, last = [{}], [-1], [0], 0
    for byte in sample:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            target = steps[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                twin = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(byte) == target:
                    steps[at][byte] = twin
                    at = link[at]
                link[target] = link[new] = twin
        last = new
    return steps


@lru_cache(maxsize=4)
def _tables(samples: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray], int]:
    """The class of each byte, per sample a table of the next state by state and
    class, and the number of classes.

    Where no piece goes on, the entry has its sign bit set and leads to where the next piece begins.
    A byte that a sample lacks is a piece by itself; so from the last state, nothing goes on.  Class 0 is
    for bytes that no sample has.
    """
    raw = [s.encode() for s in samples]
    seen = sorted(set().union(*raw) - {10})
    classes = np.zeros(256, dtype=np.uint8)
    classes[seen] = np.arange(1, len(seen) + 1)
    width, tables = len(seen) + 1, []
    for sample in raw:
        steps = suffix_automaton(sample)
        table = np.zeros((len(steps) + 1, width), dtype=np.int32)
        for state, nexts in enumerate(steps):
            for byte, target in nexts.items():
                if byte != 10:  # the border between two passages
                    table[state, classes[byte]] = target * width
        begin = np.where(table[0] == 0, len(steps) * width, table[0]).astype(np.int32)
        table = np.where(table == 0, begin | _FAILED, table)
        tables.append(table.ravel())
    return classes, tables, width


def count_pieces(texts: pa.Array, samples: Sequence[str]) -> np.ndarray:
    """How many pieces each text is cut into, one column per sample."""
    classes, tables, width = _tables(tuple(samples))
    counts = np.zeros((len(texts), len(tables)), dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    # Stretches of all texts, the longest first: those that are still going on always stand in front.
    pieces = -(-np.diff(offsets) // STRETCH)
    row = np.repeat(np.arange(len(texts)), pieces)
    start = offsets[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    size = np.minimum(offsets[1:][row] - start, STRETCH)
    for low in range(0, len(row), BLOCK_BYTES // STRETCH):
        part = slice(low, low + BLOCK_BYTES // STRETCH)
        by_size = np.argsort(-size[part], kind="stable")
        rows, starts, sizes = row[part][by_size], start[part][by_size], size[part][by_size]
        going = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        steps = np.empty((sizes[0], len(rows)), dtype=np.uint8)
        for k, n in enumerate(going):
            steps[k, :n] = classes[data[starts[:n] + k]]
        for j, table in enumerate(tables):
            state = np.full(len(rows), len(table) - width, dtype=np.int32)
            begun = np.zeros(len(rows), dtype=np.int32)
            for k, n in enumerate(going):
                now = table[state[:n] + steps[k, :n]]
                begun[:n] -= now >> 31
                state[:n] = now & _STATE
            counts[:, j] += np.bincount(rows, begun, len(texts)).astype(np.int64)
    return counts


def predict_language(texts: DataFrame, languages: dict[str, tuple[str, int]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``; columns of these names are replaced.

    Each piece costs as many bits as it takes to name a place in the language's sample, so a
    language with a small sample has no disadvantage, and the language itself costs the fewer bits the
    more texts it has.  The cheapest wins; of equal ones, the first by name.  ``score`` is how much
    cheaper it is than the second (0: not at all; 1: there is no second).  A text that is null or has no
    letter, and any text if no language is known, gets ``und`` and 0.
    """
    names = sorted(languages)
    samples = [languages[n][0] for n in names]
    piece_bits = np.log2([max(2, len(s.encode())) for s in samples])
    name_bits = -np.log2(np.array([languages[n][1] for n in names]) / max(1, sum(languages[n][1] for n in names)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            best, score = np.full(len(column), UNKNOWN, dtype=object), np.zeros(len(column))
            if names:
                filled = pc.binary_length(column).to_numpy(zero_copy_only=False) > 0
                bits = count_pieces(column, samples) * piece_bits + name_bits
                first = bits.argmin(axis=1)
                rest = bits.copy()
                rest[np.arange(len(bits)), first] = np.inf
                best = np.where(filled, np.array(names, dtype=object)[first], UNKNOWN)
                score = np.where(filled, 1 - bits.min(axis=1) / rest.min(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(best, pa.string()), pa.array(score)],
                                             names=[*batch.schema.names[:-1], "lang_pred", "score"])

    kept = [c for c in texts.columns if c not in ("lang_pred", "score")]
    schema = texts.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return texts.select(*kept, letters(F.col(text)).alias("_letters")).mapInArrow(judge, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), languages) \
        .select("doc_id", "held_out", "lang_pred", "score")
