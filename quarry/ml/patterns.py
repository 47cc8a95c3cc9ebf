"""Frequent itemsets and association rules with MLlib's parallel FP-growth."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import splittable
from quarry.session import new_work_dir


def baskets(df: DataFrame, basket_key: str, item: str) -> DataFrame:
    """One basket per key: the sorted set of its distinct items.

    ``collect_set`` is combined on every partition before the shuffle, so a
    key with many rows costs at most one set per partition.
    """
    return df.groupBy(basket_key).agg(F.array_sort(F.collect_set(item)).alias("items"))


def fit(basket_df: DataFrame, min_support: float, min_confidence: float) -> FPGrowthModel:
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(basket_df)


def itemsets(model: FPGrowthModel) -> DataFrame:
    """``items`` (sorted) and ``freq`` of every frequent set."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def rules(model: FPGrowthModel) -> DataFrame:
    """``antecedent`` (sorted), ``consequent``, ``confidence``, ``support``."""
    return model.associationRules.select(F.array_sort("antecedent").alias("antecedent"),
                                         F.get("consequent", 0).alias("consequent"),
                                         F.col("confidence").cast("double").alias("confidence"),
                                         F.col("support").cast("double").alias("support"))


#: Baskets that one task compares with the rules of one first item.
TASK_BASKETS = 20_000


def _consequents(tree: dict, items: list[str], start: int) -> set[str]:
    """What the rules suggest whose antecedents continue ``tree`` with some of ``items`` from ``start`` on."""
    found, open_nodes = set(), [(tree, start)]
    while open_nodes:
        node, at = open_nodes.pop()
        found |= node["then"]
        if len(node["next"]):
            open_nodes += [(node["next"][item], i + 1) for i, item in enumerate(items[at:], at) if item in node["next"]]
    return found


def _prefix_tree(antecedents, consequents) -> dict:
    root = {"next": {}, "then": set()}
    for items, then in zip(antecedents, consequents):
        node = root
        for item in items:
            node = node["next"].setdefault(item, {"next": {}, "then": set()})
        node["then"] = set(then)
    return root


def held_items(basket_df: DataFrame, key: str, by_ante: DataFrame) -> DataFrame:
    """``first, basket, items`` for every item of a basket that begins a rule; ``items`` are those of the basket that occur in rules."""
    # Every item of a rule is frequent, so there are at most (mean basket size / support) of them.
    named = by_ante.select(F.explode(F.concat(F.array("first"), "rest", "then")).alias("item")).agg(F.collect_set("item").alias("named"))
    firsts = by_ante.select("first").distinct()
    return (basket_df.crossJoin(F.broadcast(named)).select(F.col(key).alias("basket"), F.array_intersect("items", "named").alias("items"))
            .select("*", F.explode("items").alias("first")).join(F.broadcast(firsts), "first", "left_semi"))


def suggest(model: FPGrowthModel, basket_df: DataFrame, key: str) -> DataFrame:
    """Per basket, the sorted distinct consequents of all rules whose
    antecedent it contains, less the items it already holds; baskets with no
    suggestion get an empty array.

    Baskets are first cut down to the items that occur in rules, so the rare pages of a busy visitor are never copied.
    The antecedents with one first item form a prefix tree, which meets the baskets that hold this item and is walked
    once for each.  Only branches that the basket contains are entered.  The baskets of a
    popular item are dealt over several tasks, each with the tree.
    """
    spark, path = basket_df.sparkSession, new_work_dir(basket_df.sparkSession, "rules")
    (rules(model).groupBy("antecedent").agg(F.collect_set("consequent").alias("then"))
     .select(F.get("antecedent", 0).alias("first"), F.slice("antecedent", 2, F.size("antecedent")).alias("rest"), "then").write.parquet(path))
    by_ante = spark.read.parquet(path)  # stored, since the sets would be mined again for every use
    held = held_items(basket_df, key, by_ante)
    counts = held.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / TASK_BASKETS).cast("int").alias("parts"))
    trees = by_ante.join(counts, "first").select("first", "rest", "then", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = held.join(splittable(counts), "first").select("first", F.pmod(F.xxhash64("basket"), "parts").cast("int").alias("part"), "basket", "items")

    def walk(rule_rows: pd.DataFrame, baskets_here: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rule_rows) and len(baskets_here):
            first, tree = rule_rows["first"].iloc[0], _prefix_tree(rule_rows["rest"], rule_rows["then"])
            for basket, items in zip(baskets_here["basket"], map(list, baskets_here["items"])):
                fresh = _consequents(tree, items, items.index(first) + 1) - set(items)
                if fresh:
                    out.append((basket, sorted(fresh)))
        return pd.DataFrame(out, columns=["basket", "fresh"], dtype=object)

    kind = basket_df.schema[key].dataType.simpleString()
    found = trees.groupBy("first", "part").cogroup(dealt.groupBy("first", "part")).applyInPandas(walk, f"basket {kind}, fresh array<string>")
    per = found.groupBy(F.col("basket").alias(key)).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("fresh")))).alias("_s"))
    out = basket_df.select(key).join(per, key, "left")
    return out.select(key, F.coalesce("_s", F.array().cast("array<string>")).alias("suggestions"))
