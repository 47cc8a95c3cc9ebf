"""The trie of conversation openings, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns.  What a subtree
holds (its ends, or the bytes that a cache of openings saves) is summed by centroid
decomposition: in every component of the tree, the deepest node that still has about half of
the weight below it is taken out.  What lies below it counts for all nodes from there up to
the component's top, and the rest falls into components of which none has as many binary digits of
weight.  So a chain of a billion turns takes thirty rounds and not a billion, and
each round is a few joins over all components at once.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.numbering import number_rows
from quarry.session import new_work_dir

#: Turns, or ids, that are handled as one piece of a long conversation or a long list.
PIECE = 4096


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, key_a, key_b, n_bytes``: 128 bits for what was said and by whom, instead of the text.

    A null role or text counts as empty.  Rows without ``conv_id`` belong to no conversation and are left out.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("key_a"), F.xxhash64(F.lit(2), *said).alias("key_b"),
        F.octet_length(said[1]).cast("long").alias("n_bytes"))


def _store(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _openings(keys: DataFrame) -> DataFrame:
    """``conv_id, depth, length, n_bytes, a, b``: every turn with its place, the conversation's length
    and the id of the opening that it ends.

    The id of an opening is the exclusive or of its turns' keys, each mixed with its place.
    """
    placed = number_rows(keys, ["conv_id"], ["turn", "key_a", "key_b"], "at", "length")
    placed = placed.select("conv_id", (F.col("at") + 1).alias("depth"), "length", "n_bytes",
                           F.floor(F.col("at") / PIECE).alias("piece"),
                           *(F.xxhash64(f"key_{x}", "at").alias(f"turn_{x}") for x in "ab"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (placed.where(F.col("length") > PIECE).groupBy("conv_id", "piece").agg(*(F.bit_xor(f"turn_{x}").alias(x) for x in "ab"))
              .select("conv_id", "piece", *(F.bit_xor(x).over(earlier).alias(f"before_{x}") for x in "ab")))
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    ids = [F.coalesce(f"before_{x}", F.lit(0)).bitwiseXOR(F.bit_xor(f"turn_{x}").over(so_far)).alias(x) for x in "ab"]
    return placed.join(pieces, ["conv_id", "piece"], "left").select("conv_id", "depth", "length", "n_bytes", *ids)


def _list_digests(ends: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256``: the digest of the ascending ids of all conversations with one whole text.

    The ids are joined in pieces, which then pass one hash object in order, so a list of any length
    needs the memory of a piece.
    """
    keys = ["depth", "a", "b"]
    pieces = (number_rows(ends, keys, ["conv_id"]).groupBy(*keys, F.floor(F.col("at") / PIECE).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches):
        last, running = None, None
        for batch in batches:
            done = []
            for *key, piece, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    done += [(*last, running.hexdigest())] if last else []
                    last, running = key, sha256()
                running.update((("," if piece else "") + ids).encode())
            yield as_batch(done)
        yield as_batch([(*last, running.hexdigest())] if last else [])

    def as_batch(rows):
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*keys, "ends_sha256"])

    return (pieces.repartition(*keys).sortWithinPartitions(*keys, "piece").select(*keys, "piece", "ids")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def _digits(weight: str) -> Column:
    return F.length(F.bin(weight))


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``conv_id, depth, values...``: the sum of each value over the subtree of each node.

    ``nodes`` has ``conv_id, depth`` (the smallest member and the depth name a node), ``weight``
    and the values.  The weight must be larger than the children's weights together.  ``paths`` tells for a conversation
    and a depth above 0 the node (``node``) that it passes there, and that node's parent (``parent``).
    """
    # A component is named by its top; the first one, of all nodes, by a depth that no later top has.
    left = nodes.select("conv_id", "depth", "weight", *values, *(F.lit(0).cast("long").alias(c) for c in ("top", "top_depth")))
    steps = paths.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), "node", "parent")
    rounds, part = [], ["top", "top_depth"]
    while not left.isEmpty():
        # Nodes whose weight has all digits of the component's form a chain from its top; its last one is taken out.
        taken = left.groupBy(*part).agg(F.max(F.struct(_digits("weight").alias("digits"), (-F.col("weight")).alias("less"), "depth", "conv_id")).alias("cut"))
        cut = left.join(taken, part).join(
            steps, (F.col("conv_id") == F.col("_conv")) & (F.col("_depth") == F.col("cut.depth") + 1) & (F.col("depth") > F.col("cut.depth")), "left")
        below = F.coalesce(F.col("parent") == F.col("cut.conv_id"), F.lit(False))
        on_path = _digits("weight") == F.col("cut.digits")
        itself = (F.col("conv_id") == F.col("cut.conv_id")) & (F.col("depth") == F.col("cut.depth"))
        done = _store(cut.select(
            "conv_id", "depth", *values, F.lit(len(rounds)).alias("round"), *(F.col(c).alias(f"old_{c}") for c in part),
            on_path.alias("on_path"), itself.alias("taken"), (below | itself).alias("counts"),
            F.when(below, F.col("node")).otherwise(F.col("top")).alias("top"),
            F.when(below, F.col("cut.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            F.when(on_path, F.col("weight") + F.col("cut.less")).otherwise(F.col("weight")).alias("weight")), "components")
        rounds.append(done)
        left = done.where("not taken").select("conv_id", "depth", "weight", *values, *part)
    if not rounds:
        return nodes.select("conv_id", "depth", *values)
    every, where = reduce(DataFrame.unionByName, rounds), ["round", "old_top", "old_top_depth"]
    sums = every.where("counts").groupBy(*where).agg(*(F.sum(v).alias(v) for v in values))
    return (every.where("on_path").select("conv_id", "depth", *where).join(sums, where)
            .groupBy("conv_id", "depth").agg(*(F.sum(v).alias(v) for v in values)))


def prefix_trie(keys: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per opening that a conversation has, the empty one included.

    ``keys`` comes from ``turn_keys``; turns stand by ``turn`` (null first), and turns of
    one number in a fixed order.  ``conversations`` has the ``conv_id`` of all conversations, also of those without a
    turn; repeats don't matter.

    Columns: ``conv_id`` (smallest member) and ``depth`` name the node; ``parent_conv_id`` (null at the root);
    ``n_convs``, how many conversations begin so; ``n_children``; ``n_leaves`` in the subtree;
    ``saved_tokens``, the bytes that need no second reading if every opening of the subtree is read once; and
    ``ends_sha256`` over the ids of conversations that end here.  No conversations: no rows.
    """
    openings = _store(_openings(keys), "openings")
    silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct() \
        .join(openings.select("conv_id").where("depth = 1"), "conv_id", "left_anti")
    ends = openings.where("depth = length").select("conv_id", "depth", "a", "b").unionByName(
        silent.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b"))))
    ends = _store(ends, "conversation-ends")

    # From here on, one conversation stands for all that are equal.
    kinds = ends.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    kinds = _store(kinds.select("conv_id", F.col("depth").alias("length"), "copies"), "distinct-conversations")
    passed = openings.drop("length").join(kinds, "conv_id")
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "n_bytes", "a", "b")]
    passed = passed.unionByName(kinds.select("conv_id", *zero, "length", "copies"))
    nodes = _store(passed.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("node"), F.sum("copies").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "nodes")
    root = nodes.where("depth = 0").first()
    if root is None:
        return _result(nodes.select(F.col("node").alias("conv_id"), "*", *(F.lit(None).cast("long").alias(c) for c in (
            "parent", "n_children", "n_leaves", "saved_tokens")), F.lit("").alias("ends_sha256")))

    through = passed.where("depth > 0").select("conv_id", "depth", "a", "b").join(nodes.select("depth", "a", "b", "node"), ["depth", "a", "b"])
    through = _store(through.select("conv_id", "depth", "node"), "passed-nodes")
    above = through.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    paths = _store(through.join(above, ["conv_id", "depth"], "left").withColumn(
        "parent", F.when(F.col("depth") == 1, F.lit(root["node"])).otherwise(F.col("parent"))), "paths")

    own = nodes.withColumnRenamed("node", "conv_id").join(
        paths.where("conv_id = node").select("conv_id", "depth", "parent"), ["conv_id", "depth"], "left")
    children = own.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    tree = _store(own.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
                  .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                  .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_bytes")), "trie")
    sums = subtree_sums(tree, paths, ["n_leaves", "saved_tokens"])
    return _result(tree.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"])
                   .join(_list_digests(ends), ["depth", "a", "b"], "left"))


def _result(nodes: DataFrame) -> DataFrame:
    return nodes.select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
