import random

import corpus_pipeline
from quarry.llm import main_text, mixing, url_filter, web_archive
from quarry.llm.components import component_labels

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Alpha</a></li><li><a href="/b">Beta</a></li></ul></nav>
<div class="cookie-notice">We use cookies, is that fine?</div>%s
<aside>Popular, as ever.</aside><form>Name: <input></form>
<section id="comments"><p>I agree with every word of this, well done!</p></section>
<script>var t = "</p>";</script><footer>&copy; Site</footer></body></html>"""
BODY = """<h1>A&nbsp;title</h1><p>First <b>bo</b>ld paragraph, with &lt;signs&gt; and
 more.<div class="ad">Buy this, now!</div><p>Second paragraph has text, too.<br>And a line.<ul><li>one<li>two</ul>"""
TEXT = "A title First bold paragraph, with <signs> and more. Second paragraph has text, too. And a line. one two"


def test_main_text_with_and_without_an_article():
    for holder in ("<article>%s</article>", "<main>%s</main>", "<div><div class='content'>%s</div></div>"):
        assert main_text.main_text(PAGE % (holder % BODY)) == TEXT
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<script>x", "<!-- open", "a < b")] == ["", "", "", "", "", "a < b"]


def test_main_text_inside_marked_wrappers():
    for holder in ('<div class="content has-sidebar"><article>%s</article></div>', '<div class="elementor-widget-wrap"><div>%s</div></div>',
                   '<form action="/"><div>%s</div></form>', '<p>Welcome, reader.</p><div class="has-sidebar"><article>%s</article></div>'):
        assert main_text.main_text(PAGE % (holder % BODY)) == TEXT
    whole = PAGE.replace("<body>", '<body><form id="page">').replace("</body>", "</form></body>")
    assert main_text.main_text(whole % f"<div><div>{BODY}</div></div>") == TEXT
    # Long comments don't take the place of a short article.
    long = PAGE.replace("well done!", "well done! " * 20)
    assert main_text.main_text(long % f"<div><div>{BODY}</div></div>") == TEXT


def test_sections_named_by_their_headings_stay():
    text = "A paragraph of the article, with commas, clauses and a full stop. It goes on for a while, as such texts do."
    page = f"""<main><h1>T</h1><p>{text}</p><section id='search-options'><h2>Search options</h2><p>{text}</p></section>
      <h2 id=Related_work>Related work</h2><p>Short.</p><section id="comments"><h2>Comments</h2><p>{text}</p></section>
      <div id="related"><h3>Related</h3><ul><li><a href="/x">Another page</a></ul></div></main>"""
    assert main_text.main_text(page) == f"T {text} Search options {text} Related work Short."


def test_lists_beside_the_paragraphs_stay():
    text = "A paragraph of the text, with commas, clauses and a full stop. It goes on for a while."
    page = f"""<body><div id="page"><div><p>{text}<p>{text}</div><div><ul><li>one<li>two</ul><table><tr><td>cell</table></div>
      <div><ul><li><a href="/a">Alpha</a><li><a href="/b">Beta</a></ul></div></div></body>"""
    assert main_text.main_text(page) == f"{text} {text} one two cell"


def test_stray_end_tags_are_cheap():
    import time
    start = time.process_time()
    assert main_text.main_text("<div>" * 8000 + "a text" + "</p>" * 40_000) == "a text"
    assert time.process_time() - start < 5


def test_url_rules_equal_a_plain_search():
    rng = random.Random(1)
    rules = [("org", "/", "allow"), ("a.org", "/b/", "block"), ("a.org", "/b/c", "allow"), ("b.a.org", "/b", "block"), ("com", "/c/1", "block")]
    trie = url_filter.RuleTrie(rules)
    for _ in range(5000):
        host = ".".join(rng.choice(["a", "b", "org", "com", ""]) for _ in range(rng.randrange(1, 5)))
        path = "".join(rng.choice(["/", "b", "c", "1"]) for _ in range(rng.randrange(6)))
        fit = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert trie.longest(host, path) == (max(fit)[2:] if fit else None)
    assert url_filter.host_and_path("HTTP://Ex.ORG:80/A?b#c") == ("ex.org:80", "/A")
    assert url_filter.host_and_path(None) == url_filter.host_and_path("ex.org/a") == ("", "")


def test_page_tables_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "http://casino.example.net/", "", "y"), (1, "", "<p>Hi.", "z")],
                                  "page_id long, url string, html string, text string")
    assert [r.text for r in main_text.extract_main_text(pages).collect()] == ["", "", "Hi."]
    assert [r.verdict for r in url_filter.judge_urls(pages).collect()] == ["allow", "block", "allow"]
    assert main_text.extract_main_text(pages.limit(0)).count() == url_filter.judge_urls(pages.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(5, 5), (None, 3)]
    rng.shuffle(links)
    got = {r.a: r.b for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {200 + i: 100 for i in range(50)}


def _plain_shares(tree, budget):
    """Share a budget by repeated rounds: whoever is full leaves the table."""
    open_, out = dict(tree), {}
    while open_:
        level = budget / sum(w for w, _ in open_.values())
        full = {k: c for k, (w, c) in open_.items() if c <= level * w}
        if not full:
            return out | {k: level * w for k, (w, _) in open_.items()}
        out |= full
        budget -= sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return out


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 5.0, ("b", None): 15.0, ("c", "x"): 500.0}
    weights = {"top": {"a": 0.5, "b": 0.3, "c": 0.2}, "leaf": {"x": 2.0}}
    table = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "top string, leaf string, capacity double")
    got = {(r.top, r.leaf): r.budget for r in mixing.share_budget(table, ["top", "leaf"], weights, 200.0).collect()}
    tops = _plain_shares({t: (weights["top"][t], sum(v for k, v in leaves.items() if k[0] == t)) for t in "abc"}, 200.0)
    for t in "abc":
        own = _plain_shares({k: (2.0 if k[1] == "x" else 1.0, v) for k, v in leaves.items() if k[0] == t}, tops[t])
        assert all(abs(got[k] - v) < 1e-6 for k, v in own.items())


def test_prefixes_fill_budgets(spark):
    rng = random.Random(3)
    rows = [(i, "p" if i % 3 else "q", rng.randrange(0, 9)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, n_tokens long")
    for share, epochs in ((0.3, 1), (0.9, 3), (5.0, 2)):
        got = mixing.mix_to_weights(docs, ["kind"], {"kind": {"p": 0.2, "q": 0.8}}, share, epochs)
        taken = {k: 0 for k in "pq"}
        for r in got.collect():
            assert 1 <= r.copies <= epochs
            taken[r.kind] += r.copies * r.n_tokens
        size = {k: sum(n for _, x, n in rows if x == k) for k in "pq"}
        want = _plain_shares({k: (w, size[k] * epochs) for k, w in (("p", 0.2), ("q", 0.8))}, share * sum(size.values()))
        assert all(0 <= want[k] - taken[k] < 9 for k in "pq")


def test_revisits_take_the_latest_earlier_response(spark):
    day = "2026-03-0"
    rows = [
        (1, "response", "http://www.Ex.org/a/?utm_x=1#f", day + "2 10:00:00", 200, "d1", {"ETag": "1", "Content-Type": "html", "Date": "x"}),
        (2, "response", "https://ex.org/a", day + "3 10:00:00", 200, "d2", {"etag": "2"}),
        (3, "response", "https://ex.org/a", day + "4 09:00:00", 404, "d3", {"etag": "3"}),
        (4, "revisit", "https://ex.org/a", day + "3 10:00:00", 304, None, {"ETAG": "1", "Date": "y", "Content-Type": "no"}),
        (5, "revisit", "https://ex.org/a", day + "4 10:00:00", 304, None, {"ETag": "9"}),
        (6, "revisit", "https://ex.org/a", day + "1 10:00:00", 304, None, None),
        (7, "revisit", None, None, None, None, None), (8, "revisit", "https://ex.org/a/", day + "5 10:00:00", 304, None, {}),
    ]
    table = spark.createDataFrame(rows, "record_id long, kind string, url string, fetched_at string, status int, digest string, "
                                        "headers map<string,string>")
    got = {r.record_id: r for r in web_archive.resolve_revisits(table).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in got.items()} == {
        4: (1, "resolved"), 5: (2, "changed"), 6: (None, "missing"), 7: (None, "missing"), 8: (2, "unchecked")}
    assert got[4].headers == {"etag": "1", "date": "y", "content-type": "html"}
    assert web_archive.resolve_revisits(table.limit(0)).count() == 0
    twice = web_archive.resolve_revisits(table.union(table)).collect()
    assert sorted((r.record_id, r.response_id or 0, r.outcome) for r in twice) == sorted(
        2 * [(k, r.response_id or 0, r.outcome) for k, r in got.items()])


def test_stages_take_odd_documents(spark, odd_docs, tmp_path):
    spark.createDataFrame([(1, 1), (7, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "nothing like it")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, str(tmp_path))
            assert set(docs.columns) <= set(out.columns) and out.count() <= docs.count(), name


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    rows = out.collect()
    assert rows and len({r.doc_id for r in rows}) == len(rows)
    assert all("@mail" not in r.text and r.copies >= 1 for r in rows)
