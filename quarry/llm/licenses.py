"""Licence notices in texts, found with a positional index of rare words.

Every notice has a key phrase that must occur word for word.  How many documents
hold each word of the phrases is counted first; the two rarest words of a phrase
are its entries in the index, with their places in the phrase.  In a
document, only places of such rare words are looked at: the second rare word
must stand at the right distance from the first, and then the whole phrase
is compared.  Everything is built from SQL functions on one row, so nothing
but the word counts is shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


class Notice(NamedTuple):
    label: str
    text: str  # as it usually stands; lower-case words
    key: str   # the part that must occur


#: These count as base notices.
BASE_NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
)
MORE_NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "hereby granted free of charge to any person obtaining a copy"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute this software"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
)

_BREAKS = r"[\x00-/:-`{-\x7F]+"


def text_words(text: str | Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(F.coalesce(column, F.lit(""))), _BREAKS), "")


def word_document_counts(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of the array column ``words`` each of these words occurs."""
    found = words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def rare_word_index(notices: list[tuple[Notice, bool]], counts: dict[str, int], documents: int) -> Column:
    """A constant map from each phrase's rarest word to its postings."""
    postings: dict[str, list[Column]] = {}
    for notice, base in notices:
        phrase, whole = notice.key.split(), notice.text.split()
        idf = {w: math.log((documents + 1) / (counts.get(w, 0) + 1)) for w in phrase}
        first, second = sorted(range(len(phrase)), key=lambda i: (-idf[phrase[i]], phrase.index(phrase[i]), i))[:2]
        lead = next(i for i in range(len(whole)) if whole[i:i + len(phrase)] == phrase)
        postings.setdefault(phrase[first], []).append(F.struct(
            F.lit(notice.label).alias("label"), F.lit(base).alias("base"), F.lit(first).alias("at"),
            F.lit(second).alias("next_at"), F.lit(phrase[second]).alias("next_word"), F.lit(phrase).alias("key"),
            F.lit(whole).alias("text"), F.lit(lead).alias("lead")))
    return F.create_map(*[x for word, found in sorted(postings.items()) for x in (F.lit(word), F.array(*found))])


def find_notices(docs: DataFrame, base: tuple[Notice, ...] = BASE_NOTICES,
                 more: tuple[Notice, ...] = MORE_NOTICES) -> DataFrame:
    """``doc_id, n_words, places`` per document.

    ``places`` has every place of a key phrase: ``start`` (a word number
    from 0), ``label``, ``base`` and ``share`` (how much of the notice's usual text
    stands around the phrase).  Null and empty texts have no words.
    """
    notices = [*((n, True) for n in base), *((n, False) for n in more)]
    vocabulary = sorted({w for n, _ in notices for w in n.key.split()})
    words = docs.select("doc_id", text_words("text").alias("words"))
    index = rare_word_index(notices, word_document_counts(words, vocabulary), docs.count())
    table = words.withColumn("postings", index)
    rare = F.map_keys("postings")
    spots = F.when(F.arrays_overlap("words", rare), F.filter(
        F.transform("words", lambda w, i: F.when(F.array_contains(rare, w), i)), lambda i: i.isNotNull()))

    def confirmed(spot: Column) -> Column:
        def fits(p: Column) -> Column:
            start = spot - p["at"]
            return ((start >= 0) & (F.get("words", start + p["next_at"]) == p["next_word"])
                    & (F.slice("words", F.greatest(start + 1, F.lit(1)), F.size(p["key"])) == p["key"]))

        def place(p: Column) -> Column:
            start = spot - p["at"]
            around = F.transform(p["text"], lambda w, i: (F.get("words", start - p["lead"] + i) == w).cast("int"))
            hits = F.aggregate(around, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
            return F.struct(start.cast("long").alias("start"), p["label"].alias("label"), p["base"].alias("base"),
                            (hits / F.size(p["text"])).alias("share"))

        return F.transform(F.filter(F.element_at("postings", F.get("words", spot)), fits), place)

    return (table.select("doc_id", "words", "postings", spots.alias("spots"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.coalesce(F.flatten(F.transform("spots", confirmed)), F.array()).alias("places")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document; ``score`` is the largest share
    of a notice's usual text that was found."""
    found = find_notices(read_table(spark, data_dir, "documents"))
    base = found.withColumn("own", F.filter("places", lambda p: p["base"]))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    return base.select(
        "doc_id", "n_words", F.size("own").cast("long").alias("n_base"), F.array_min("own.start").alias("first_word"),
        F.array_max("own.start").alias("last_word"), labels("own").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
