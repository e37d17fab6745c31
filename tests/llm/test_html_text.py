"""Main text of made-up pages."""

import time

import pytest

from tessera.llm.html_text import extract_texts, main_text

LONG = "The committee met again on Tuesday and agreed to publish all of its minutes from now on."

PAGE = f"""<!DOCTYPE html><html><head><title>Minutes | Site</title><style>p {{}}</style></head>
<body class="has-sidebar"><header><h1>Site name</h1><form>Search <input></form></header>
<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>
<div class="cookie-notice"><p>{LONG} We use cookies. {LONG}</p></div>
<div class="widget"><article class="post type-post"><header class="entry-header"><h1>Minutes &amp; more</h1></header>
<p><b>{LONG}<br>Caf&eacute;&nbsp;  a
 <i>b</i>c <span class="ad">Buy <span>now</span>!</span>d<p>Yes.<script>var a = "</p>";</script>
<div class="ad">{LONG}</div><ul><li>One<li>Two</ul><!-- {LONG} --><table><tr><td>1<td>2</table>
<section id="comments"><article class="comment">{LONG} {LONG}</article></section></article></div>
<aside>{LONG}</aside><footer>&copy; {LONG}</footer></body></html>"""

TEXT = "\n\n".join(["Minutes & more", f"{LONG} Café a bc d", "Yes.", "One", "Two", "1", "2"])


def test_article_is_cut_out_of_the_page():
    assert main_text(PAGE) == TEXT


def test_page_without_an_article_element():
    links = "".join(f'<a href="/{i}">Topic {i}</a> ' for i in range(9))
    page = (f"<body><div>{links}</div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
            f"<div><p>{links}</p></div></body>")
    assert main_text(page) == f"Title\n\n{LONG}\n\nShort.\n\n{LONG}"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), (" \n ", ""), ("plain", "plain"), ("<nav>Menu</nav>", ""), ("a < b &lt;i&gt; &#x41;", "a < b <i> A"),
    ("<article><p>cut o", "cut o"), ("<p>end <b", "end"), ("</div></p>x", "x"), ("<p>a<!-- b", "a"),
    ("<article>" + "<p>Be." * 500 + "</article>", "\n\n".join(["Be."] * 500))])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<!--", "<!-- >", "<div ", "<div>", "<nav>x", "<li>x", '<a href="', "</", "<b>x</i>"])
def test_broken_markup_takes_linear_time(part):
    start = time.perf_counter()
    main_text(part * 20_000)
    assert time.perf_counter() - start < 5


def test_every_row_is_read(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None), (2, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_texts(pages).collect()), key=repr)
    assert got == sorted([(1, "u", TEXT, len(TEXT))] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=repr)
    assert extract_texts(pages.where("page_id = 9")).count() == 0
