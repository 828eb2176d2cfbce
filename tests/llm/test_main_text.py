"""Main text of pages, all made up for the test."""

from __future__ import annotations

from luxrank.llm.main_text import main_text

FURNITURE = (
    '<nav><a href="/">Home</a></nav><header>The site</header><div class="cookie-notice">We use <div>cookies</div></div>'
    "<form>Your name</form><aside>Elsewhere</aside><script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no</p> -->"
)


def _texts(spark, pages):
    rows = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id int, url string, html string")
    return [r.text for r in main_text(rows).orderBy("page_id").collect()]


def test_article_without_furniture(spark):
    article = (
        "<article><h1>Fish &amp; chips</h1><p>One<br>two\n three <b>fo</b>ur<p>1 < 2 &eacute;"
        '<div class="comments"><p>First!</p></div></article>'
    )
    page = f"<html><body>{FURNITURE}{article}<footer>&copy; us</footer>"
    copies = [("http://a.example/1", page)] * 3  # copies do not make an article boilerplate
    assert _texts(spark, copies) == ["Fish & chips\nOne two three four\n1 < 2 é"] * 3


def test_repeated_runs_of_a_host_go_where_markup_is_silent(spark):
    def page(i):
        own = " ".join(f"word{i}x{j}" for j in range(12))
        return f"<div>Welcome to the best site of all for news about fish</div><div>{own}</div><div>All rights reserved by the owners of this site since 1999</div>"

    pages = [(f"http://b.example/{i}", page(i)) for i in range(4)] + [("http://c.example/", page(9))]
    found = _texts(spark, pages)
    assert found[:4] == [" ".join(f"word{i}x{j}" for j in range(12)) for i in range(4)]
    assert found[4].count("\n") == 2  # the only page of its host repeats nothing


def test_odd_pages(spark):
    assert _texts(spark, [(None, None), ("x", ""), ("y", "<p>"), ("z", "plain &am text"), (None, "<article>open")]) == [
        "", "", "", "plain &am text", "open",
    ]


def test_only_whole_names_of_blocks_mark_furniture(spark):
    page = (
        '<article><p>Buy <span class="ad-free">ad-free</span> news</p><section class="related-work"><p>Related work</p></section>'
        '<div class="ad">Buy</div><div class="main-content ad-banner">Buy more</div><div id="commentList">First!</div></article>'
    )
    assert _texts(spark, [("http://a.example/", page)]) == ["Buy ad-free news\nRelated work"]
