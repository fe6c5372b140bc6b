"""Main text of made-up web pages from several templates."""

from __future__ import annotations

from crashlens.llm.pages import extract_pages, page_text

SEMANTIC = """<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style>
<script>var a="</p>";</script></head><body class=home><header>Site</header><nav><ul><li><a href=/>Home</a>
<li>More {n}</ul></nav><div class="cookie-notice">We use cookies</div><main><article><h1>Head&nbsp;{n}</h1>
<!-- <p>no</p> --><p>One &amp; <b>two<br>three<p>Four
  five</p><aside>See also</aside><div class="ad-0">Buy {n}</div></article>
<section id="comments"><article class="comment">First!</article></section></main>
<form>Mail <input></form><footer>&copy; {n}</footer></body></html>"""

PLAIN = """<html><body><div id=top>Links <a href=/a>a{n}</a></div><div id=middle><h2>Story {n}</h2>
{paragraphs}</div><div class=side-box>Other {n}</div></body></html>"""


def test_semantic_and_plain_templates(spark):
    rows = [(n, f"https://One.example/{n}?x#y", SEMANTIC.format(n=n)) for n in range(6)]
    long = "A long story about something. " * 20
    rows += [(10 + n, f"//two.example:80/{n}", PLAIN.format(n=n, paragraphs=f"<p>{long}" * (n + 1)))
             for n in range(5)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(
        rows, "page_id int, url string, html string").repartition(3)).collect()}
    for n in range(6):
        assert got[n] == f"Head {n}\nOne & two three\nFour five"
    for n in range(5):
        assert got[10 + n] == "\n".join([f"Story {n}", *[long.strip()] * (n + 1)])


def test_wrappers_named_like_noise(spark):
    page = """<html><body><a href=#m>Skip to the story</a>{start}<div class=sidebar><p>About us: we write
news.</div><div id=middle><h2>Story {n}</h2><p>{story}</div><div id=comments><div class=comment>Nice one!
</div><div class=comment>{story}</div></div>{end}<div class=cookie-notice>We use cookies</div></body></html>"""
    starts = ["", "<div class=has-sidebar>", "<div class='sticky-header page'>", "<form id=aspnetForm>",
              "<div class=has-sidebar><form method=post>"]
    story = "A long story about something. " * 10
    rows = [(10 * k + n, f"http://site{k}.example/{n}", page.format(
        n=n, story=story, start=start, end="</form></div>" if start else ""))
        for k, start in enumerate(starts) for n in range(4)]
    # One site with all of the layouts.
    rows += [(100 + i, f"http://mixed.example/{i}", source) for i, _, source in rows]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(
        rows, "page_id int, url string, html string").repartition(3)).collect()}
    assert {i: text.removeprefix("Skip to the story\n") for i, text in got.items()} == {
        i: f"Story {i % 10}\n{story.strip()}" for i, _, _ in rows}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, None, "just text"), (4, "http://h/", "<p>a<p>b</div>c"),
            (5, "http://h/", "<b>cut <i"), (5, "http://h/", "<b>cut <i"), (6, "http://k/", "<script>x")]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract_pages(frame).collect())
    assert got == [(1, ""), (2, ""), (3, "just text"), (4, "a\nbc"), (5, "cut <i"), (5, "cut <i"),
                   (6, "")]
    assert extract_pages(frame.limit(0)).collect() == []
    assert page_text("<p>&lt;b&gt; &#233;</p>") == "<b> é"


def test_article_text_with_noisy_names_stays(spark):
    """Ids made from headings, and classes of the text's own parts, remove nothing."""
    story = "A long story about something. " * 10
    page = """<html><body><div id=search>Find</div><h1 class="page-header">Title {n}</h1><article>
<div class="article-header"><h1>Story {n}</h1></div><h2 id="search">Search</h2><p>{story}
<section id="related-work"><h2 id="social-effects">Social effects</h2><p class="has-share-price">Cheap {n}
</section><div class="related-posts">More</div></article></body></html>"""
    rows = [(n, f"http://h/{n}", page.format(n=n, story=story)) for n in range(5)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(
        rows, "page_id int, url string, html string")).collect()}
    assert got == {n: f"Story {n}\nSearch\n{story.strip()}\nSocial effects\nCheap {n}"
                   for n in range(5)}
    bare = "<body><div class=nav>Home</div><h1 class='page-header'>Title</h1><p>Text</p></body>"
    assert page_text(bare) == "Title\nText"


def test_tags_that_never_end_take_no_time():
    assert page_text("<p>x " + "<a " * 400_000).startswith("x <a <a")
    assert page_text("<p>x</p>" + "<a href='" * 100_001 + ">").startswith("x")
