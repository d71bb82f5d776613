"""Main text of invented pages with all kinds of furniture."""

import time

import pytest

from panelprep.llm.pages import best_run, extractor, learn_weights, main_text

BODY = "<h1>Title &amp; more</h1><p>First  long\n paragraph with <b>many</b> plain words in it.<p>Second&nbsp;one.</p>"
WANTED = "Title & more\nFirst long paragraph with many plain words in it.\nSecond one."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("plain words", "plain words"),
    (f"<nav><a href='/'>Home</a></nav><article>{BODY}</article><footer>Imprint</footer>", WANTED),
    (f"<main><div class='cookie-notice'>We use cookies</div>{BODY}<form>Mail <input></form><section id=comments><p>Nice one!</p></section></main>", WANTED),
    (f"<div class=header>Site</div><div id=text>{BODY}</div><aside>Other news</aside><script>var a='<p>no</p>'</script><div class='ad'>Buy</div>", WANTED),
])
def test_main_text(html, text):
    assert main_text(html, {}) == text


def test_the_best_run_decides_between_marked_articles():
    """A teaser far from the article is marked like it, but the words between them cost more than it adds."""
    page = f"<article>{BODY}</article><div>{'other words ' * 40}</div><article><p>Short teaser</p></article>"
    assert main_text(page.replace("plain words", "plain words " * 20), {}) == WANTED.replace("plain words", ("plain words " * 20).strip())


def test_long_furniture_does_not_end_the_article():
    first, last = "plain words " * 50, "closing words " * 10
    page = f"<div><p>{first}</p><div class='ad'>{'buy this ' * 60}</div><p>{last}</p></div>"
    assert main_text(page, {}) == f"{first.strip()}\n{last.strip()}"


@pytest.mark.parametrize("html", [
    "<article><h2 id='related-work'>Related work</h2><p>Some plain words.</p></article>",
    "<article><h2 id='search'>Related work</h2><section id='discussion'><p>Some plain words.</p></section></article>",
    "<body><form id=page><nav>Home</nav><h2>Related work</h2><p>Some plain words.</p><div class=ad>Buy</div></form></body>",
    "<div class='comments'><h2>Related work</h2><p>Some plain words.</p></div>",
])
def test_names_and_forms_do_not_hide_the_article(html):
    assert main_text(html, {}) == "Related work\nSome plain words."


@pytest.mark.parametrize("name", ["comments-area", "related-posts", "site-header", "cookie-notice", "search", "top-ads"])
def test_furniture_names(name):
    assert main_text(f"<div>{BODY}<div class='{name}'>Left out</div></div>", {}) == WANTED


def test_best_run_is_the_largest_sum():
    scores = [1, -3, 4, -1, 2, -6, 5, 0, -1]
    runs = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)}
    assert runs[best_run(scores)] == max(runs.values()) and best_run([-1, -2]) == (0, 0)


@pytest.mark.parametrize("extra", ["<div id='comment-12'>Nice one!</div>", "<li class='comment_3'>Nice one!</li>", "<p>Buy this</p>"])
def test_numbered_comments_and_names_in_other_attributes(extra):
    kept = "\nBuy this" if "Buy" in extra else ""
    assert main_text(f"<article>{BODY}{extra.replace('<p>', '<p data-id=menu>')}</article>", {}) == WANTED + kept


def test_adverts_inside_a_paragraph():
    page = BODY.replace("plain words", "plain <span class='ad'>buy <b>this</b> now</span>words").replace("Second", "<i class=sponsored>Ad")
    assert main_text(f"<article>{page}</p><p>Third.</p></article>", {}) == WANTED.removesuffix("\nSecond one.") + "\nThird."


@pytest.mark.parametrize("part", ["<a ", "<! ", "<script ", '<p title="', "</p>", "<div>text ", "<p class=ad>text "])
def test_long_broken_pages_take_linear_time(part):
    started = time.process_time()
    main_text(part * (2**20 // len(part)), {})
    assert time.process_time() - started < 15


def test_learned_weights_decide_pages_without_article_tags(spark):
    """Pages are made up: articles consist of sections, everything around them of table cells."""
    cells = "<table><tr><td>other words here and there and everywhere</td></tr></table>" * 3
    marked = [(i, f"{cells}<article><section>some plain words of an article number {i}</section></article>{cells}", "x") for i in range(40)]
    pages = spark.createDataFrame([*marked, (None, None, None), (1, marked[1][1], None)], "page_id long, html string, key string")
    weights = learn_weights(pages, "page_id")
    assert weights["td"] < 0 < weights["section"]
    page = f"{cells}<section>Plain words.</section><section>And more.</section>{cells}"
    assert main_text(page, weights) == "Plain words.\nAnd more."
    assert len(main_text(page, {}).split("\n")) == 8
    rows = pages.select("key", extractor(weights)("html").alias("found")).collect()
    assert len(rows) == 42 and pages.limit(0).select(extractor(learn_weights(pages.limit(0), "page_id"))("html")).count() == 0
