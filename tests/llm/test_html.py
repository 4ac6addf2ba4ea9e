import html
import re

import pytest

from quern.llm.html_page import Page
from quern.llm.html_text import extract_main_text
from quern.llm.queries import page_texts
from tests.llm.support import generate_text, stored
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
A = generate_text(1, 30)
B = generate_text(2, 25)
NOISE = generate_text(3, 120)
LINKS_HTML = "".join(f"<li><a href='/{n}'>Link number {n}</a>" for n in range(6))


def extract_page_text(source: str) -> str:
    page = Page(source)
    return page.text(page.best())


@pytest.mark.parametrize(
    "source",
    [
        f"<header><h1>Site</h1></header><nav>{NOISE}</nav><main><p>{A}<p>{B}</main><aside>{NOISE}</aside>",
        f"<div id=cookieNotice>{NOISE}</div><div class='story s7'><p>{A}</p><p>{B}</p></div><div class=foot>x</div>",
        f"<article><p>{A}<div class='inline-ad'>Buy</div><p>{B}<section id='comments'><p>{NOISE}</section></article>",
        f"<article><header><h1>{A}</h1><p>By someone</header><p>{B}<footer>Tags</footer><ul>{LINKS_HTML}</ul></article>",
        f"<article><section>{A}</section><form><label>Mail<input><button>Go</form><section>{B}</section></article>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{A}<br>{B}<td>Elsewhere</table>",
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{A}</div><div>{B}</div></div><div>All rights reserved</div>",
        f"<form><div class='content-sidebar-wrap'><div class=x><h1>{A}</h1><p>{B}</div><div class=sidebar>{NOISE}",
        f"<div class='page has-sidebar'><div class=part><p>{A}</div><p hidden>{NOISE}<div class=part><p>{B}</div>",
        f"<ARTICLE data-x='>'><script>a='</p><p>x'</script><!-- <p>x --><style>p{{}}</style><ol><li>{A}<li>{B}",
        f"\ufeff<title>x</title>{A}\n\t{B}",
    ],
    ids=range(11),
)
def test_extracts_main_text_across_layouts(source):
    assert extract_page_text(source) == f"{A} {B}"


def test_handles_entities_inline_tags_and_whitespace():
    source = "<p>caf&eacute; <b>bo</b>ld&nbsp; &#x1F642;&#00000000065; 1 < 2 &lt;p&gt; &amp;amp;<p><a href=x>link</a>"
    assert (
        extract_page_text(f"<article>{source}</article>")
        == "café bold 🙂A 1 < 2 <p> &amp; link"
    )


def test_pathological_markup_parses_in_linear_time():
    assert extract_page_text("<div>" * 50_000 + "deep" + "</span>" * 50_000) == "deep"
    assert extract_page_text(
        "<p><b>x" * 50_000 + "<a href='" + "<!--" * 50_000
    ) == " ".join("x" * 50_000)
    assert extract_page_text("&#" + "9" * 9000 + ";") == "\ufffd"


@pytest.mark.parametrize("broadcast_hosts", [0, 100])
def test_host_level_content_path_overrides_page_heuristic(table, broadcast_hosts):
    def make_page(n: int, article: str, comment: str) -> str:
        return (
            f"<div class='q post-{n}'><p>{article}</div><div class=z><p>{comment}</div>"
        )

    articles = (
        [(generate_text(n, 80), "Nice") for n in range(3)]
        + [("Short", NOISE)] * 9
        + [("", "Only a remark")]
    )
    rows = [
        (n, f"https://Example.org:8/{n}", make_page(n, *parts))
        for n, parts in enumerate(articles)
    ]
    fallback_rows = [
        (20, "http://example.org/other", f"<section>{A}</section>"),
        (21, "http://elsewhere.example/", make_page(1, "Short", NOISE)),
        (22, None, make_page(1, "Short", NOISE)),
        (None, "not an address", None),
    ]
    result = extract_main_text(
        table(PAGES_SCHEMA, *rows, *fallback_rows), broadcast_hosts
    ).select("page_id", "text")
    expected = [(n, article) for n, (article, _) in enumerate(articles)]
    assert_rows(result, [*expected, (20, A), (21, NOISE), (22, NOISE), (None, "")])


def test_page_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page in stored(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text), "body>article"))
    assert_rows(page_texts(spark, data_dir), expected)
