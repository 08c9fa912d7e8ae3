"""Pages with markup that is never closed."""

import time

import pytest

from reelhouse.llm.html_text import content_model, extract_text, main_text


@pytest.mark.parametrize(("page", "text"), [
    ("<p>a</p><!-- x</p>", "a"),
    ("<p>a</p><!--><p>b</p><!---><p>c<!-- > --!>d", "a\nb\ncd"),
    ("<p>a &lt; b < c &amp; d<br/>e</p>", "a < b < c & d e"),
    ("<p title='>\"'>a</p></ x><?php 1 ?><p>b<![CDATA[ c ]]></p>", "a\nb"),
    ("<SCRIPT>1<p></scripty></SCRIPT ><p>a", "a"),
    ('<p>a<a href="x', "a"),
])
def test_reads_broken_markup_as_browsers_do(page, text):
    assert main_text(page, content_model()) == text


@pytest.mark.parametrize("broken", ["<a ", '<a b="', "<!-- ", "</a ", "<b>", "<div><b>", "< ", "<![", "<script>"])
def test_time_grows_with_the_page_only(broken):
    model = content_model()

    def seconds(times):
        begun = time.process_time()
        assert main_text("<p>one</p>" + broken * times, model).startswith("one")
        return time.process_time() - begun

    seconds(1000)
    assert seconds(80_000) < 40 * max(seconds(8_000), 0.02)


@pytest.mark.parametrize("name", ["toplinks", "gdpr", "replies"])
def test_leaves_out_parts_around_the_article(name):
    page = f'<body><article><h1>Title</h1><p>one</p></article><div class="{name}"><p>other</p></div></body>'
    assert main_text(page, content_model()) == "Title\none"


def test_pages_in_a_table(spark):
    rows = [(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (2, None, None), (3, "", "y"), (None, "<p>b", "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    assert sorted(map(repr, ((r["page_id"], r["main_text"]) for r in extract_text(pages).collect()))) == sorted(
        map(repr, [(1, "a"), (1, "a"), (2, ""), (3, ""), (None, "b")])
    )
    assert extract_text(pages.limit(0)).count() == 0
