"""Text column expressions.

All functions return ``Column`` expressions evaluated inside the JVM, so they
stay in whole-stage code generation and work on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not ASCII letters, digits or underscore: the
# ASCII meaning of the regex class \W.
NON_WORD = r"[^A-Za-z0-9_]+"
# One character that is not an ASCII letter, digit or underscore.
NON_WORD_CHAR = r"[^A-Za-z0-9_]"
# One white-space character in the Java sense: space, tab, newline,
# vertical tab, form feed, carriage return.
WHITESPACE_CHAR = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text, pattern: str) -> Column:
    """Split like Java's ``String.split(pattern)``.

    Leading and inner empty pieces stay, trailing empty pieces are dropped,
    an empty string gives ``['']`` and a string made only of separators gives
    ``[]``.  Spark's ``split`` keeps trailing pieces, so they are cut here.
    """
    text = _col(text)
    pieces = F.split(text, pattern, -1)
    # 1-based position, from the end, of the last non-empty piece (0: none).
    from_end = F.array_position(F.transform(F.reverse(pieces), lambda p: p != F.lit("")), True)
    trimmed = F.slice(pieces, F.lit(1), F.size(pieces) - from_end + 1)
    empty = F.array().cast("array<string>")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text == F.lit(""), F.array(F.lit("")))
            .when(from_end == 0, empty)
            .otherwise(trimmed))


def _split_at_spaces(text: Column) -> Column:
    """As ``java_split(text, " ")``, but several times faster."""
    kept = F.rtrim(text)
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(kept == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(kept, " ", -1)))


def words(text, pattern: str = NON_WORD, lower: bool = True) -> Column:
    """Lower-case (full Unicode), split at ``pattern`` and drop empty tokens."""
    text = _col(text)
    if lower:
        text = F.lower(text)
    return F.array_remove(F.split(text, pattern, -1), "")


def whitespace_tokens(text) -> Column:
    """Lower-case and split at every single white-space character, Java rules."""
    return _split_at_spaces(F.regexp_replace(F.lower(_col(text)), WHITESPACE_CHAR.replace(" ", ""), " "))


def space_tokens(text) -> Column:
    """Split at every single space (U+0020 only), Java rules, keeping case."""
    return _split_at_spaces(_col(text))


def contains_all(text, keywords) -> Column:
    """True when every keyword occurs as a case-sensitive substring.

    A null text never qualifies.
    """
    text = _col(text)
    cond = text.isNotNull()
    for k in keywords:
        cond = cond & text.contains(k)
    return cond


def is_blank(c) -> Column:
    """Null, or made only of characters U+0000 to U+0020 (Java ``trim`` rule)."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"[^\x00-\x20]")


def ngrams(tokens, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by single spaces."""
    tokens = _col(tokens)
    k = F.size(tokens) - (n - 1)
    grams = F.transform(F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0))),
                        lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))
    return (F.when(tokens.isNull(), F.lit(None).cast("array<string>"))
            .when(k <= 0, F.array().cast("array<string>"))
            .otherwise(grams))


def tuple_text(*cols) -> Column:
    """``(a,b,c)`` tuple text of the given columns; nulls print as ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def delimited_text(cols, sep: str) -> Column:
    """Join fields with ``sep``; a null field prints as an empty field."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def text_after_last(c, delim: str) -> Column:
    """Text after the last ``delim`` (the whole text when there is none)."""
    return F.substring_index(_col(c), delim, -1)


def explode_tokens(df, tokens: Column, keep=(), alias: str = "token", position: str | None = None):
    """One row per token, keeping the ``keep`` columns.

    The outer form of explode is used on purpose: for an inner explode the
    optimizer adds a ``size(tokens) > 0`` filter below the projection and
    so tokenizes every text twice.  Rows of empty or null token arrays are
    removed after the explode instead.
    """
    if position:
        out = df.select(*keep, F.posexplode_outer(tokens).alias(position, alias))
        return out.where(F.col(position).isNotNull())
    out = df.select(*keep, F.explode_outer(tokens).alias(alias))
    return out.where(F.col(alias).isNotNull())


def explode_token_counts(df, tokens: Column, keep=(), alias: str = "token", count: str = "count"):
    """One row per different token of each row, and how often it occurs in that row.

    Every row is counted by itself, so a task holds the tokens of one row at
    a time.  Grouping exploded tokens would hold all groups of the task's input.
    """
    t = df.select(*keep, F.sort_array(tokens).alias("_sorted"))
    places = F.when(F.size("_sorted") > 0, F.sequence(F.lit(0), F.size("_sorted") - 1))
    first = F.filter(places, lambda i: (i == 0) | (F.get("_sorted", i) != F.get("_sorted", i - 1)))
    t = t.select(*keep, F.array_distinct("_sorted").alias("_distinct"), first.alias("_first"), F.size("_sorted").alias("_size"))
    out = explode_tokens(t, F.col("_distinct"), [*keep, "_first", "_size"], alias, "_nth")
    end = F.coalesce(F.get("_first", F.col("_nth") + 1), F.col("_size"))
    return out.select(*keep, alias, (end - F.get("_first", F.col("_nth"))).cast("long").alias(count))
