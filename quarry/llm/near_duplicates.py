"""N-gram Jaccard join: near-duplicate documents by MinHash banding.

1. Every text becomes the set of its word n-grams (hashed) and a min-hash
   signature cut into bands.  Texts with equal sets form one class; only its
   first row goes on.
2. Rows are shuffled on band hashes.  Documents that share a band are
   compared on their full n-gram sets.
3. A bucket is cut into blocks, and each pair of blocks is compared in a task of
   its own.  Pairs are counted there and never written out: what leaves
   the task is one row per document.

The band count follows from the rows per band and the target recall.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import component_labels
from quarry.llm.numbering import stored_rows
from quarry.llm.wordhash import mix, ngram_hashes, text_blocks
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

N_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
BAND_ROWS = 4
#: Documents that one side of a comparison task holds, on average.
BLOCK_DOCUMENTS = 400


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair of this similarity shares one with this probability."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _text_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word n-grams.  A text of
    fewer words than ``n`` has one: all its words.  No words: an empty set."""
    for block in text_blocks(column):
        words = block.word_hashes()
        for i in range(block.size):
            own = words[block.first[i]:block.first[i + 1]]
            yield np.unique(ngram_hashes(own, min(n, len(own)))) if len(own) else own


def _bands(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    k = bands * rows
    seeds = np.random.default_rng(7).integers(1, 1 << 63, size=(2, k, 1), dtype=np.uint64)
    low = np.full(k, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), 4096):  # bounded memory for very long texts
        part = grams[None, at:at + 4096] * (seeds[0] | np.uint64(1)) + seeds[1]
        np.minimum(low, part.min(axis=1), out=low)
    return ngram_hashes_by_row(low.reshape(bands, rows))


def ngram_hashes_by_row(values: np.ndarray) -> np.ndarray:
    out = np.arange(1, len(values) + 1, dtype=np.uint64)  # equal minima in two bands differ
    for column in values.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def document_sketches(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``row, doc_id, content`` (a digest of the n-gram set; null without words)
    and ``bands`` (one hash per band) for ``row, doc_id, text``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, found = [], []
            for grams in _text_sets(batch.column("text"), n):
                content.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                found.append(_bands(grams, bands, rows).view(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(content, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["row", "doc_id", "content", "bands"])

    return docs.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "row long, doc_id long, content binary, bands array<long>")


def _links_in_group(group: int, left: list, right: list, similarity: float) -> Iterator[tuple[int, int, int]]:
    """``(doc, links, root)`` for the linked documents of one task; the root is
    the smallest number that a chain of links within the task reaches.

    Each entry is ``(doc, copies, groups, grams)``.  A pair that shares
    several groups is counted in the smallest of them.  Without ``right``, all
    pairs within ``left`` are compared.
    """
    entries = left + right
    sizes = np.array([len(e[3]) for e in entries])
    owner = np.repeat(np.arange(len(entries)), sizes)
    _, code, times = np.unique(np.concatenate([e[3] for e in entries]), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, (_, code) = owner[shared], np.unique(code[shared], return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    cut, width = len(left) if right else len(entries), 4096
    common = np.zeros((cut, len(entries)), dtype=np.float32)
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, (at, at + width))
        member = np.zeros((len(entries), width), dtype=np.float32)
        member[owner[a:b], code[a:b] - at] = 1
        common += member[:cut] @ member.T
    total = sizes[:cut, None] + sizes[None, :] - common
    linked = np.argwhere(common >= similarity * total - 1e-6 * total)
    linked = linked[linked[:, 1] >= cut] if right else linked[linked[:, 0] < linked[:, 1]]
    if not len(linked):
        return
    groups = [set(e[2]) for e in entries]
    own = [len(g) == 1 for g in groups]
    counted = np.array([own[i] or own[j] or min(groups[i] & groups[j]) == group for i, j in linked])
    linked = linked[counted]
    ids, copies = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
    links = np.zeros(len(entries), dtype=np.int64)
    i, j = linked.T
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    root = np.arange(len(entries))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in linked:
        a, b = top(x), top(y)
        if a != b:
            hi, lo = (a, b) if ids[a] > ids[b] else (b, a)
            root[hi] = lo
    for x in np.flatnonzero(links):
        yield int(ids[x]), int(links[x]), int(ids[top(x)])


def _verify(similarity: float):
    """Compare the rows of each ``(grp, x, y)``; they arrive sorted by it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sides, out = None, ([], []), []

        def close() -> None:
            if key and len(sides[0]) + len(sides[1]) > 1 and (sides[0] and sides[1] or key[1] == key[2]):
                out.extend(_links_in_group(key[0], sides[0], sides[1], similarity))

        for batch in batches:
            data = batch.to_pydict()
            for grp, x, y, block, doc, copies, groups, grams in zip(*(data[c] for c in (
                    "grp", "x", "y", "block", "rep", "copies", "groups", "grams"))):
                if (grp, x, y) != key:
                    close()
                    key, sides = (grp, x, y), ([], [])
                sides[int(block != x)].append((doc, copies, groups, np.frombuffer(grams, dtype=np.uint64)))
            yield _rows(out)
            out.clear()
        close()
        yield _rows(out)

    def _rows(found: list) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["rep", "links", "low"])

    return run


def _row_classes(docs: DataFrame, n: int, similarity: float, recall: float, rows: int, block: int) -> DataFrame:
    """``row, doc_id, top, n_links, n_copies`` for ``row, doc_id, text``.  ``top`` is the first
    row of the class by id, as a struct ``no_id, doc_id, row``."""
    spark = docs.sparkSession
    where = new_work_dir(spark, "near-duplicates")
    document_sketches(docs, n, band_count(similarity, recall, rows), rows).write.parquet(f"{where}/sketches")
    sketches = spark.read.parquet(f"{where}/sketches")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    (sketches.where(F.col("content").isNotNull()).groupBy("content")
     .agg(F.min(place).alias("top"), F.count(F.lit(1)).alias("copies"), F.min("bands").alias("bands"))
     .withColumn("rep", F.col("top.row")).write.parquet(f"{where}/classes"))
    classes = spark.read.parquet(f"{where}/classes")

    # Buckets with the same members are one group: they would repeat the same comparisons.
    slots = classes.select("rep", F.explode("bands").alias("bucket"))
    buckets = (slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("lo"), F.max("rep").alias("hi"),
                                           F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("members"))
               .where(F.col("n") > 1)
               .select("bucket", "n", F.xxhash64("n", "lo", "hi", "members").alias("grp"))
               .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))  # so that a hot bucket's join can be split
    groups = (slots.join(buckets, "bucket").groupBy("rep")
              .agg(F.collect_set(F.struct("grp", "n")).alias("own"))  # one entry per band at most
              .join(classes.select("rep", "copies"), "rep"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([g.tobytes() for g in _text_sets(batch.column("text"), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], sets], [*batch.schema.names[1:], "grams"])

    texts = (docs.select(F.col("row").alias("rep"), "text").join(groups, "rep")
             .select("text", "rep", "copies", "own")
             .mapInArrow(grams, "rep long, copies long, own array<struct<grp:long,n:long>>, grams binary"))
    blocks = F.ceil(F.col("g.n") / F.lit(block)).cast("int")
    tasks = (texts.withColumn("groups", F.col("own.grp")).select("*", F.explode("own").alias("g"))
             .withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select(F.col("g.grp").alias("grp"), F.least("block", "other").alias("x"),
                     F.greatest("block", "other").alias("y"), "block", "rep", "copies", "groups", "grams"))
    (tasks.repartition("grp", "x", "y").sortWithinPartitions("grp", "x", "y")
     .mapInArrow(_verify(similarity), "rep long, links long, low long").write.parquet(f"{where}/links"))
    found = spark.read.parquet(f"{where}/links")

    labels = component_labels(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    linked = (found.groupBy("rep").agg(F.sum("links").alias("links"))
              .join(labels.select(F.col("a").alias("rep"), F.col("b").alias("label")), "rep", "left")
              .select("rep", "links", F.coalesce("label", "rep").alias("label")))
    tops = linked.join(classes.select("rep", "top"), "rep").groupBy("label").agg(F.min("top").alias("first"))
    named = (classes.select("content", "rep", "copies", "top").join(linked.join(tops, "label"), "rep", "left")
             .select("content", "copies", "links", F.coalesce("first", "top").alias("top")))
    return (sketches.select("row", "doc_id", "content", place.alias("own")).join(named, "content", "left")
            .select("row", "doc_id", F.coalesce("top", "own").alias("top"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies")))


def near_duplicate_classes(docs: DataFrame, n: int = N_WORDS, similarity: float = SIMILARITY,
                           recall: float = RECALL, rows: int = BAND_ROWS,
                           block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the smallest id among the documents joined to this one by
    a chain of links (similarity at least ``similarity``), ``n_links`` the
    number of other documents linked to it directly, and ``n_copies`` how many
    of these have the same n-gram set.  Null, empty and wordless texts are
    linked to nothing.  Every row is a document of its own, also if its id is null or
    repeated; ``class_id`` is null if no document of the class has an id.
    """
    stored = stored_rows(docs.select("doc_id", "text"), "documents").select("row", "record.*")
    return _row_classes(stored, n, similarity, recall, rows, block).select(
        "doc_id", F.col("top.doc_id").alias("class_id"), "n_links", "n_copies")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate class, the one with the smallest
    id, with all its columns.  Rows are told apart by themselves, so null and
    repeated ids lose no text; a document without an id stays only if no copy has one."""
    stored = stored_rows(docs, "documents")
    classes = _row_classes(stored.select("row", "record.doc_id", "record.text"), N_WORDS, SIMILARITY, RECALL, BAND_ROWS,
                           BLOCK_DOCUMENTS)
    path = new_work_dir(docs.sparkSession, "copies")
    classes.where("row != top.row").select("row").write.parquet(path)
    return stored.join(docs.sparkSession.read.parquet(path), "row", "left_anti").select("record.*")
