"""Main text of pages, and templates that only their repetition gives away."""

import time

from quorum.llm.html import extract_text, main_text

from .conftest import prose

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>
 line<br>goes on<p>Second &lt;b&gt;<div class=ad>Buy</div><form>Send</form><!-- no --><ul><li>one<li>two</ul>
<section class="comments"><p>Nice!</section></article><footer>&copy; us</footer></body></html>"""


def test_article_text():
    assert main_text(PAGE, set()) == "Title & more\nFirst bold line goes on\nSecond <b>\none\ntwo"
    assert main_text("plain <b>text", set()) == "plain text"
    assert main_text("a < b <i", set()) == "a < b <i"


def test_wrappers_of_the_article_stay():
    article = "<article><h1>Title</h1><p>A long enough story</p></article>"
    teaser = "<aside><article>Other</article></aside>"
    for page in (
        f'<body class="right-sidebar">{article}{teaser}</body>',
        f'<body><div class="content-sidebar-wrap">{article}</div>{teaser}</body>',
        f'<body><main><div class="has-sidebar">{article}</div></main>{teaser}</body>',
        f'<body class="search"><main><h1>Title</h1><p>A long enough story</p></main>{teaser}</body>',
    ):
        assert main_text(page, set()) == "Title\nA long enough story"


def test_recurring_subtrees_are_removed_per_host(spark):
    box = "<div><p>Read more stories</p><p>Contact</p></div>"
    rows = [(i, f"https://Site.example.com/{i}", f"<body>{box}<div><p>Story {i}</p></div></body>") for i in range(30)]
    rows += [(99, "https://other.example.com/", f"<body>{box}</body>")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}" for i in range(30)} | {99: "Read more stories\nContact"}


def test_recurring_articles_stay(spark):
    rows = [(i, "https://site.example.com/", PAGE) for i in range(20)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("text").distinct().collect()
    assert [r.text.splitlines()[0] for r in found] == ["Title & more"]


def test_odd_pages(spark):
    deep = "<div>" * 5_000 + "deep"
    rows = [(1, None, None, "x"), (None, "no url", "", None), (3, "", "<p>a" * 20_000, "x"), (4, "http://h", deep, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {1: "", None: "", 3: "\n".join(["a"] * 20_000), 4: "deep"}
    assert extract_text(pages.limit(0)).count() == 0


def test_names_alone_do_not_remove_article_text():
    for part in (
        '<h2 id="related-work">Related work</h2>',
        '<h2 id="notice">Notice</h2>',
        '<p class="ad-hoc">An ad hoc rule</p>',
        '<div class="share-price-table">Share prices</div>',
        '<p class="hidden-gem" data-x="a hidden b">A gem</p>',
    ):
        kept = main_text(f"<article><p>Story</p>{part}</article>")
        assert kept.count("\n") == 1, part
    links = '<div class="related-articles"><a href="/1">One</a> <a href="/2">Two</a></div>'
    assert main_text(f"<article><p>Story</p>{links}<div class='comments-list'>Nice</div></article>") == "Story"


def test_words_that_recur_inside_sentences_stay(spark):
    rows = [(i, "https://a.example.com/", f"<body><p>Story {i} is <b>very</b> good, said <i>Ann</i>.</p></body>") for i in range(30)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} is very good, said Ann." for i in range(30)}


def test_boxes_inside_articles(spark):
    """A box that recurs in different articles goes; an article published again and again, edited or not, stays."""
    box = '<div class="x1"><p>Read our other stories</p></div>'
    rows = [(i, "https://a.example.com/", f"<article><p>{prose(i, 40)}</p>{box}<p>End</p></article>") for i in range(30)]
    own = "<div><p>Part of the story</p></div>"
    body = prose(99, 60).split()
    for i in range(30, 90):
        words = [*body]
        words[i % 60] = "edited"
        rows.append((i, "https://b.example.com/", f"<article><p>{' '.join(words)}</p>{own}</article>"))
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"{prose(i, 40)}\nEnd" for i in range(30))
    assert all(found[i].endswith("\nPart of the story") for i in range(30, 90))


def test_broken_pages_take_time_in_line_with_their_length():
    started = time.monotonic()
    n = 100_000
    assert main_text("<a x " * n).startswith("<a x")
    assert main_text("<a x='" * n + ">") == ""
    for page in ("<b>" * n + "<p>a</p>" * n, "<div>" * n + "</x>" * n, "</ " * n, "<article>" * n + "a", "<p class='" + "a =" * n + "'>a"):
        main_text(page)
    assert time.monotonic() - started < 30
