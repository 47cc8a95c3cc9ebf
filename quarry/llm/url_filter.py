"""Allow and block lists for urls, held in one trie.

A rule is a host with a path beginning.  The trie is walked over the host's
labels from the right and then over path segments, so a url costs as many
steps as it has parts, whatever the number of rules.  Of all rules that fit, the
longest decides.  Urls that no rule fits are judged by words in their host.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table

RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Host words that block a url which no rule fits.
BLOCKED_WORDS = frozenset(
    "adult bet bets betting casino escort gambling malware phishing pills poker porn sex slots spam warez xxx".split())

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Both are empty for a null url or one without ``://``."""
    m = _PARTS.search(url or "")
    return (m[1].translate(_UPPER), m[2]) if m else ("", "")


class RuleTrie:
    """``hosts`` and ``segments`` lead to child nodes; ``ends`` has the rules whose
    path ends at a node, by the beginning that the next segment must have."""

    __slots__ = ("hosts", "segments", "ends")

    def __init__(self, rules: Iterable[tuple[str, str, str]] = ()):
        self.hosts: dict[str, RuleTrie] = {}
        self.segments: dict[str, RuleTrie] = {}
        self.ends: dict[str, tuple[int, str, str]] = {}
        for host, path, verdict in rules:
            node = self
            for label in reversed(host.split(".")):
                node = node.hosts.setdefault(label, RuleTrie())
            *whole, rest = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, RuleTrie())
            node.ends.setdefault(rest, (len(host) + len(path), host + path, verdict))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict.  Of two equally long
        ones, that with the longer host wins."""
        best, node, parts = (0, "", ""), self, path.split("/")
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            at = node
            for part in parts:
                for rest, rule in at.ends.items() if len(at.ends) <= len(part) else (
                        (part[:n], at.ends[part[:n]]) for n in range(len(part) + 1) if part[:n] in at.ends):
                    if part.startswith(rest) and rule[0] >= best[0]:
                        best = rule
                at = at.segments.get(part)
                if at is None:
                    break
        return best[1:] if best[0] else None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES,
               blocked_words: frozenset[str] = BLOCKED_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``page_id, url``.

    ``rules`` are ``(host, path beginning, "allow" or "block")`` and fit the
    host and its subdomains.  ``rule`` is null where none fits; then a
    blocked word in the host blocks, and anything else is allowed.  A null url has
    an empty host and path.
    """
    trie = RuleTrie(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = host_and_path(url)
                rule, verdict = trie.longest(host, path) or (None, None)
                if rule is None:
                    verdict = "block" if blocked_words.intersection(re.split(r"[.\-_]", host)) else "allow"
                rows.append((host, path, rule, verdict))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *[pa.array(c, pa.string()) for c in columns]],
                                             ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every crawled page by the standing rules."""
    return judge_urls(read_table(spark, data_dir, "pages"))
