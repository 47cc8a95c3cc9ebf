"""Frequent sets, rules and suggestions against counting by hand."""

import itertools
import random

import pytest

from quarry.ml import patterns


@pytest.mark.parametrize("task_baskets", [patterns.TASK_BASKETS, 7])
def test_sets_rules_and_suggestions_match_counting(spark, monkeypatch, task_baskets):
    monkeypatch.setattr(patterns, "TASK_BASKETS", task_baskets)
    rnd = random.Random(4)
    # Made-up visits; a and b mostly come together, and some rows repeat.
    held = {v: {p for p in "abcdef" if rnd.random() < 0.4} | ({"a", "b"} if rnd.random() < 0.5 else {"f"}) for v in range(60)}
    rows = [(v, p) for v, pages in held.items() for p in pages for _ in range(1 + v % 2)]
    baskets = patterns.baskets(spark.createDataFrame(rows, "visitor int, page string"), "visitor", "page")
    model = patterns.fit(baskets, 0.15, 0.6)

    freq = {}
    for n in range(1, 7):
        for items in itertools.combinations("abcdef", n):
            count = sum(set(items) <= pages for pages in held.values())
            if count >= 0.15 * len(held):
                freq[items] = count
    assert {tuple(r["items"]): r["freq"] for r in patterns.itemsets(model).collect()} == freq

    rules = {}
    for items, count in freq.items():
        for last in items if len(items) > 1 else ():
            first = tuple(x for x in items if x != last)
            if count / freq[first] >= 0.6:
                rules[first, last] = (round(count / freq[first], 9), round(count / len(held), 9))
    got = {(tuple(r.antecedent), r.consequent): (round(r.confidence, 9), round(r.support, 9))
           for r in patterns.rules(model).collect()}
    assert rules and got == rules

    want = {v: sorted({last for first, last in rules if set(first) <= pages} - pages) for v, pages in held.items()}
    assert {r.visitor: r.suggestions for r in patterns.suggest(model, baskets, "visitor").collect()} == want


def test_rare_pages_are_not_copied(spark):
    # Made-up visits: one busy visitor opened 500 pages that nobody else did.
    rows = [(v, ["a", "b"]) for v in range(20)] + [(99, sorted(["a"] + [f"rare{i}" for i in range(500)]))]
    rules = spark.createDataFrame([("a", [], ["b"])], "first string, rest array<string>, then array<string>")
    held = patterns.held_items(spark.createDataFrame(rows, "visitor int, items array<string>"), "visitor", rules)
    assert {r.basket: (r["first"], r["items"]) for r in held.collect()} == {v: ("a", ["a", "b"]) for v in range(20)} | {99: ("a", ["a"])}
    assert held.count() == 21
