"""Benchmark decontamination by winnowing.

Of every run of consecutive k-grams the one with the smallest hash is kept as
a fingerprint, on both sides.  Two texts that share ``window`` words then
share a fingerprint inside them, so joining fingerprints misses nothing.
Every joined pair is extended word by word, and counts if the shared run
is long enough.  Items shorter than the window must occur whole; for them every
gram of their length is a fingerprint.

Documents are read once.  A bitmap of fixed size, whatever the benchmark's
size, drops most fingerprints that no item has before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.wordhash import TextBlock, text_blocks
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

WINDOW = 10
FILTER_BITS = 1 << 24  # 2 MB

_PRINTS = "array<struct<fp:long,length:int,at:int,around:array<long>>>"


def _winnow(at: np.ndarray, grams: np.ndarray, run: int) -> np.ndarray:
    """Flags the grams that are the smallest of some ``run`` consecutive ones."""
    chosen, m = np.zeros(len(at), dtype=bool), len(at) - run + 1
    if m > 0:
        low = grams[:m].copy()
        for j in range(1, run):
            np.minimum(low, grams[j:j + m], out=low)
        whole = at[run - 1:] - at[:m] == run - 1  # false where the run would cross into another text
        for j in range(run):
            chosen[j:j + m] |= whole & (grams[j:j + m] == low)
    return chosen


def _prints(block: TextBlock, window: int, short: list[int], edge: int, known: np.ndarray | None):
    """``(text, fp, length, at, around)`` of a block's fingerprints.

    ``around`` holds the hashes of the words that a window over the fingerprint can
    reach; places outside the text hold ``edge``.  ``known`` is the bitmap.
    """
    words, k = block.word_hashes(), window // 2
    ends = np.repeat(block.first[1:], np.diff(block.first))
    heads = np.repeat(block.first[:-1], np.diff(block.first))
    found = []
    for n in [window, *short]:
        at, grams = block.ngrams(words, k if n == window else n)
        fp = grams ^ np.uint64(n)
        keep = _winnow(at, grams, window - k + 1) if n == window else np.ones(len(at), dtype=bool)
        if known is not None:
            slot = fp % np.uint64(FILTER_BITS)
            keep &= (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
        at, fp = at[keep], fp[keep]
        around = np.full((len(at), 2 * (window - k)), edge, dtype=np.uint64)
        if n == window and len(at):
            reach = np.concatenate([np.arange(k - window, 0), np.arange(k, window)]) + at[:, None]
            inside = (reach >= heads[at][:, None]) & (reach < ends[at][:, None])
            around = np.where(inside, words[np.clip(reach, 0, len(words) - 1)], np.uint64(edge))
        found.append((np.searchsorted(block.first, at, side="right") - 1, fp, np.full(len(at), n), at - heads[at], around))
    owner, fp, length, at, around = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return owner[order], fp[order], length[order], at[order], around[order]


def _scan(id_col: str, window: int, short: list[int], edge: int,
          known: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_blocks(batch.column("text")):
                owner, fp, length, at, around = _prints(b, window, short, edge, known)
                rows = pa.StructArray.from_arrays(
                    [pa.array(fp.view(np.int64)), pa.array(length.astype(np.int32)), pa.array(at.astype(np.int32)),
                     pa.ListArray.from_arrays(np.arange(len(fp) + 1, dtype=np.int32) * around.shape[1],
                                              pa.array(around.ravel().view(np.int64)))], ["fp", "length", "at", "around"])
                offsets = np.searchsorted(owner, np.arange(b.size + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).slice(b.first_row, b.size), pa.array(np.diff(b.first).astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, rows)], [id_col, "n_words", "prints"])
    return run


def _extend(window: int):
    """Turn joined fingerprints into ``[begin, end)`` runs of shared words."""
    k = window // 2
    side = window - k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * side)
                    for c in ("around", "item_around"))
            same = a == b
            left = np.cumprod(same[:, :side][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, side:], axis=1).sum(axis=1)
            n, at = batch.column("length").to_numpy(), batch.column("at").to_numpy()
            gram = np.where(n == window, k, n)
            begin, end = at - left, at + gram + right
            out = pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("item_id"), pa.array(begin.astype(np.int32)),
                 pa.array(end.astype(np.int32))], ["row", "item_id", "begin", "end"])
            yield out.filter(pa.array(end - begin >= n))
    return run


def benchmark_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any run of ``window`` words that an item
    also has (or inside a whole shorter item); ``items`` lists the ids of
    these items as sorted strings.  Null and empty texts have no words.
    Every row is judged by its own text, also if its id is null or repeated.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), "text")
    sized = items.mapInArrow(_scan("item_id", window, [], 1, None),
                             f"item_id string, n_words long, prints {_PRINTS}")
    short = sorted(r[0] for r in sized.where(f"n_words between 1 and {window - 1}").select("n_words").distinct().collect())
    where = new_work_dir(spark, "winnowing")
    (items.mapInArrow(_scan("item_id", window, short, 1, None),
                      f"item_id string, n_words long, prints {_PRINTS}")
     .select("item_id", "n_words", F.inline("prints"))
     .where(F.col("length") == F.least("n_words", F.lit(window)))
     .select("item_id", "fp", "length", F.col("around").alias("item_around")).distinct()
     .write.parquet(f"{where}/items"))
    postings = spark.read.parquet(f"{where}/items")

    bits = np.zeros(FILTER_BITS, dtype=np.uint8)
    slots = postings.select(F.pmod(F.col("fp"), F.lit(FILTER_BITS)).cast("int").alias("slot")).distinct()
    bits[slots.toArrow()["slot"].to_numpy()] = 1  # no more rows than the bitmap has bits
    known = np.packbits(bits, bitorder="little")
    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text")
     .mapInArrow(_scan("doc_id", window, short, 0, known), f"doc_id {kind}, n_words long, prints {_PRINTS}")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{where}/documents"))
    scanned = spark.read.parquet(f"{where}/documents")

    runs = (scanned.select("row", F.inline("prints")).join(postings, ["fp", "length"])
            .select("row", "at", "around", "item_id", "item_around", "length")
            .mapInArrow(_extend(window), "row long, item_id string, begin int, end int"))
    hits = runs.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("begin", F.col("end") - 1))))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return (scanned.select("row", "doc_id", "n_words").join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item."""
    found = benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with an item, with all their
    columns.  Texts are matched to their hits by a digest, so ids don't matter."""
    digest = F.md5(docs["text"])
    found = benchmark_overlaps(docs.select(digest.alias("doc_id"), docs["text"]), items, window)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_digest")).distinct()
    return docs.join(hit, digest == hit["_digest"], "left_anti")
