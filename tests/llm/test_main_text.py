import time

from riskloom.llm.main_text import extract_main_text, learn_places, main_text

#: Made-up pages in the shapes that sites use.
PLAIN = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header class="site"><a href="/">Home page of the site</a></header><nav><ul><li><a>Menu one</a><li><a>Menu two</a></ul></nav>
<div id="cookie-notice"><p>We use cookies and hope that you accept them all today.</p></div>
<article><header><h1>Head&shy;line &amp; more</h1></header><p>First   <b>bold</b>word text,<br>same block.
<div class="ad">Buy this now, it is a very good thing to buy.</div><p>Second &lt;b&gt; paragraph of text &#8212; end</p>
<form><p>Send us your address and name please</p></form></article>
<aside><p>Read these other articles that have nothing to do with it.</p></aside>
<section class="comments"><p>I am a reader and this is my long comment on the article.</p></section>
<footer>&copy; someone</footer></body></html>"""
WANTED = "Head­line & more\nFirst boldword text, same block.\nSecond <b> paragraph of text — end"


def test_article_without_its_surroundings():
    assert main_text(PLAIN, {}) == WANTED
    assert main_text(PLAIN.replace("article>", "main>"), {}) == WANTED


def test_odd_pages():
    for page in (None, "", "<", "<p", "<script>never closed", "<!-- open", "<nav>menu only</nav>"):
        assert main_text(page, {}) in ("", "<", "<p")
    assert main_text("just text", {}) == "just text"
    assert len(main_text("<div>" * 20_000 + "<p>" + "word " * 100_000, {})) == 499_999
    assert main_text("<p title='" + "x" * 100_000 + "<p>after all", {}) != ""


def test_names_that_describe_the_layout():
    page = PLAIN.replace("<article>", '<main class="content no-sidebar has-comments">').replace("</article>", "</main>")
    assert main_text(page, {}) == WANTED
    page = PLAIN.replace("<article><header>", '<article><div class="entry-header">').replace("</h1></header>", "</h1></div>")
    assert main_text(page, {}) == WANTED
    assert main_text('<div class="post-sidebar"><p>Some links to other pages</p></div><p>The text itself</p>', {}) == "The text itself"


def test_time_grows_with_the_page_only():
    started = time.perf_counter()
    for page in ("<a " * 350_000, "<div>" * 100_000 + "</ul>" * 100_000, '<a "' * 250_000, "<ul>" * 100_000 + "</ol></div>" * 50_000):
        main_text(page, {})
    assert time.perf_counter() - started < 20


def test_weights_are_learned(spark):
    page = "<body><article><dl><dt>term of the text</dt></dl></article><p>outside words here</p></body>"
    pages = spark.createDataFrame([(i, "u", page, "x") for i in range(40)] + [(None, None, None, "x"), (1, "u", PLAIN, "x")],
                                  "page_id bigint, url string, html string, text string")
    counts = learn_places(pages)
    assert counts["open dt"] == (160, 0) and counts["open p"][1] == 120
    rows = extract_main_text(pages).collect()
    assert len(rows) == 42 and sum(r.text == "term of the text" for r in rows) == 40
    assert sum(r.text == "" for r in rows) == 1
    assert extract_main_text(pages.limit(0)).collect() == []
