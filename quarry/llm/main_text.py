"""Main text of web pages by tag-path ratios.

Text nodes with the same root-to-leaf tag path play the same part in a page:
paragraphs of an article share a path with much text and punctuation per node,
menus and link lists one with little.  Both ratios are aggregated per path,
smoothed over neighbouring nodes, fused by multiplication and cut at a threshold;
the nodes above it point to the element that holds the article.  All its
text is kept, but for elements that say themselves that they are something else
(navigation, adverts, forms, comments).  Such a claim is not believed of an element
that wraps the article itself, like a form around the whole page, nor of a section whose id
only repeats its heading.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split())
#: Elements whose content is not markup, or not shown.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
ASIDE = frozenset("nav footer aside button select menu dialog head svg canvas object audio video".split())
#: Words in an element's class, id or role that mark it as no part of the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice popup modal overlay newsletter subscribe subscription signup comment comments disqus reply replies respond "
    "discussion sidebar side menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social "
    "related recommended widget toolbar pagination pager contentinfo complementary search login alert".split())
COMMENT_WORDS = frozenset("comment comments disqus reply replies respond discussion form".split())
ARTICLE = frozenset(["article", "main"])
LISTED = frozenset("ul ol dl table pre".split())
THRESHOLD = 1.0  # times the standard deviation of the fused ratios
#: Marked elements whose main text is longer than so many times the rest of the page are wrappers.
WRAPPER_RATIO = 10

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ID = re.compile(r"""\bid\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?。，、]")


class Element(NamedTuple):
    tag: str
    path: int  # the same number for the same tags from the root to here
    parent: Element | None
    skipped: bool
    marks: tuple | None  # ((path, words), outer marks): elements around it that may be no part of the article
    article: Element | None  # the outermost article around it
    titled: tuple  # (letters of the id, mark) if an id speaks against the element


class Node(NamedTuple):
    element: Element
    text: str
    linked: int  # characters inside links


def _is_aside(tag: str, attributes: str, parent: Element | None) -> bool:
    if tag in ASIDE or tag == "header" and not (parent and parent.article):
        return True
    return bool(attributes) and tag not in ("html", "body") and _HIDDEN.search(attributes) is not None


def _aside_words(tag: str, attributes: str) -> frozenset:
    """What an element says about itself that speaks against its being part of the article."""
    if tag == "form":
        return frozenset(["form"])
    if not attributes or tag in ("html", "body") or tag in ARTICLE:
        return frozenset()
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return ASIDE_WORDS.intersection(w.lower() for w in _WORDS.findall(names)) if names else frozenset()


def _letters(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def text_nodes(page: str) -> list[Node]:
    """Blocks of visible text in page order.  Broken markup is read as
    browsers do where it matters: open paragraphs end at the next block, and
    end tags without a start are ignored."""
    root = Element("", 0, None, False, None, None, ())
    now, nodes, pieces, linked, in_link, at = root, [], [], 0, 0, 0
    low, paths, is_open = None, {}, Counter()

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text and not now.skipped:
                nodes.append(Node(now, text, linked))
            pieces.clear()
        linked = 0

    while at < len(page):
        lt = page.find("<", at)
        if lt < 0:
            lt = len(page)
        if lt > at:
            pieces.append(page[at:lt])
            linked += (lt - at) * (in_link > 0)
        if lt == len(page):
            break
        if page.startswith("<!--", lt):
            end = page.find("-->", lt + 4)
            at = len(page) if end < 0 else end + 3
            continue
        if page.startswith(("<!", "<?"), lt):
            end = page.find(">", lt)
            at = len(page) if end < 0 else end + 1
            continue
        m = _TAG.match(page, lt) or _LOOSE_TAG.match(page, lt)
        if not m:
            pieces.append("<")
            at = lt + 1
            continue
        at, closing, tag = m.end(), m[1], m[2].lower()
        if tag in RAW and not closing:
            low = low or page.lower()
            end = low.find("</" + tag, at)
            end = len(page) if end < 0 else page.find(">", end)
            at = len(page) if end < 0 else end + 1
        elif tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
        elif tag in VOID:
            flush()
        elif closing:
            flush()
            if is_open[tag]:
                while now.tag != tag:
                    is_open[now.tag] -= 1
                    now = now.parent
                is_open[tag] -= 1
                now, in_link = now.parent, 0
        else:
            flush()
            e = now
            for ended in ("p", tag if tag in ("li", "dt", "dd", "tr", "td", "th") else "p"):
                if e.tag == ended:
                    is_open[ended] -= 1
                    e = e.parent
            is_open[tag] += 1
            aside = e.skipped or _is_aside(tag, m[3], e)
            path = paths.setdefault((e.path, tag), len(paths) + 1)
            words, marks, titled = _aside_words(tag, m[3]), e.marks, ()
            if words:
                marks, name = ((path, words), marks), _ID.search(m[3])
                if name and not words & COMMENT_WORDS:
                    titled = (_letters(name[1] or name[2] or name[3] or ""), marks[0])
            new = Element(tag, path, e, aside, marks, e.article, titled)
            now = new._replace(article=new) if tag in ARTICLE and not e.article else new
    flush()
    return nodes


def _with_high_ratios(nodes: list[Node]) -> list[Node]:
    # Ratios per path: unlinked characters and punctuation marks per node.
    paths: dict[int, list[float]] = {}
    for n in nodes:
        total = paths.setdefault(n.element.path, [0, 0, 0])
        total[0] += max(len(n.text) - n.linked, 0)
        total[1] += len(_MARKS.findall(n.text)) if n.linked < len(n.text) else 0
        total[2] += 1
    length = np.array([paths[n.element.path][0] / paths[n.element.path][2] for n in nodes])
    marks = np.array([paths[n.element.path][1] / paths[n.element.path][2] for n in nodes])
    weights = np.array([0.25, 0.5, 0.25])
    smooth = [np.convolve(np.pad(x, 1, mode="edge"), weights, mode="valid") for x in (length, marks)]
    fused = np.where(length > 0, smooth[0] * (1 + smooth[1]), 0)
    return [n for n, x in zip(nodes, fused) if x >= THRESHOLD * fused.std()]


def _named_by_headings(nodes: list[Node]) -> set[tuple]:
    """Marks of elements whose id repeats their first text, as tools make ids from
    headings, unless links follow it."""
    seen, named = set(), set()
    for n, follower in zip(nodes, [*nodes[1:], nodes[-1]]):
        e = n.element
        while e is not None and id(e) not in seen:
            seen.add(id(e))
            if e.titled and e.titled[0] == _letters(n.text) and 2 * follower.linked < len(follower.text):
                named.add(e.titled[1])
            e = e.parent
    return named


def _outermost(marks: tuple | None, wrappers: set[tuple], known: dict) -> tuple | None:
    """The outermost mark that is no wrapper's; ``known`` keeps what was found."""
    passed = []
    while marks is not None and id(marks) not in known:
        passed.append(marks)
        marks = marks[1]
    found = None if marks is None else known[id(marks)]
    for m in reversed(passed):
        if found is None and m[0] not in wrappers:
            found = m[0]
        known[id(m)] = found
    return found


def _without_asides(nodes: list[Node]) -> list[Node]:
    """Drop the nodes inside marked elements, but for those that wrap the main
    text.  Elements with the same path and words play the same part."""
    if not any(n.element.marks for n in nodes):
        return nodes
    chosen = {id(n) for n in _with_high_ratios(nodes)}
    wrappers = _named_by_headings(nodes)
    while True:
        free, free_article, held, articles, known = 0, False, Counter(), {}, {}
        for n in nodes:
            e, size = n.element, max(len(n.text) - n.linked, 0)
            mark = _outermost(e.marks, wrappers, known)
            if mark is None:
                free += size
                free_article = free_article or e.article is not None
            elif id(n) in chosen:
                held[mark] += size
                if e.article:
                    articles.setdefault(mark, Counter())[id(e.article)] += size
        found = [m for m, size in held.items() if size > WRAPPER_RATIO * free]
        if not found and not free_article:
            # The page's only article is inside.
            found = [m for m, sizes in articles.items() if len(sizes) == 1 and sizes.total() > free]
        if not found:
            return [n for n in nodes if _outermost(n.element.marks, wrappers, known) is None]
        wrappers.add(max(found, key=held.__getitem__))


def _is_inner(e: Element | None) -> bool:
    """Whether an element has a parent below the page's body."""
    return e is not None and e.parent is not None and e.parent.tag not in ("", "html", "body")


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by single spaces."""
    nodes = _without_asides(text_nodes(page or ""))
    if not nodes:
        return ""
    chosen = _with_high_ratios(nodes)
    if any(n.element.article for n in chosen):
        chosen = [n for n in chosen if n.element.article]
    holders = {id(n.element.article or n.element.parent or n.element) for n in chosen}

    known: dict[int, bool] = {}

    def inside(e: Element | None) -> bool:
        passed, found = [], False
        while e is not None and not found:
            if id(e) in known:
                found = known[id(e)]
                break
            passed.append(id(e))
            found = id(e) in holders or e.article is not None and id(e.article) in holders
            e = e.parent
        known.update(dict.fromkeys(passed, found))
        return found

    # Lists and tables may have a holder of their own beside that of the paragraphs.
    around = {id(n.element.parent.parent) for n in chosen if not n.element.article and _is_inner(n.element.parent)}

    def beside(n: Node) -> bool:
        e, listed = n.element, False
        while _is_inner(e) and id(e.parent) not in around:
            listed = listed or e.tag in LISTED
            e = e.parent
        return (listed or e.tag in LISTED) and _is_inner(e) and 2 * n.linked < len(n.text)

    return " ".join(n.text for n in nodes if inside(n.element) or around and beside(n))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per row of ``page_id, url, html``.

    Null and empty pages, and pages without text, give an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
