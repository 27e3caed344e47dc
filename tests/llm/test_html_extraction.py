"""Test that articles are extracted in full without boilerplate. All inline pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridemill.llm import queries
from ridemill.llm.containers import ParsedPage
from ridemill.llm.html_extraction import extract_main_text
from tests.llm.texts import to_multiset, pages, prose

STORY, FILLER = prose(1, 40), prose(2, 80)
ARTICLE = f"<h1>Title</h1><p>{STORY}</p>"
TEXT = f"Title\n{STORY}"
LINKS = "".join(f'<li><a href="/{n}">Part {n}</a>' for n in range(4))

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE}</article><footer>{FILLER}",
    f"<main><article>{ARTICLE}</article><aside>{FILLER}</aside><p>More soon</p></main>",
    f'<div class="post">{ARTICLE}<div id="comments"><article>{FILLER}</article></div></div>',
    f'<article>{ARTICLE}<div class="ad-slot-3">Buy</div><ul>{LINKS}</ul><form>Hi</form></article>',
    f'<div class="cookie-notice">{FILLER}</div><div class="x1">{ARTICLE}</div><div>Bye</div>',
    f'<form id="all"><div class="sidebar-layout"><div class="has-ads">{ARTICLE}</div></div></form>',
    f'<article><header><h1>Title</h1></header><div class="post-content"><p>{STORY}</div></article>',
    f'<table><tr><td class="menu">Home<td>{ARTICLE}<tr><td>Small print</table>',
    f'<head><title>T</title><script>"</p><p>"</script><style>p{{}}</style><body>{ARTICLE}<!-- x',
    f'<div role="dialog">Hi</div><p hidden>x<p style="display: none">y<p class=notice>z{ARTICLE}',
    f'<div><div class="q">{ARTICLE}<p class="topAd">Buy</div><div class="r">{FILLER}</div></div>',
    f"<title>Title | Zed</title><div><h1>Zed</h1></div><td><h2>Title</h2>{STORY}<td>{FILLER}",
    f'<div class="col-8 comments-open">{ARTICLE}</div><div class="col-4">{FILLER}</div>',
    f'<title>Title</title><div class="sidebar-layout"><h2>Title</h2>{STORY}</div>',
    f'<div class="commentary">{ARTICLE}<ol class="usercommentlist"><li>{FILLER}</ol></div>',
]


def extract_best_block(markup: str) -> str:
    page = ParsedPage(markup)
    return page.text_at(page.best_path())


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_removes_boilerplate(layout):
    assert extract_best_block(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    "source, text",
    [
        ("<P> a\n\tb <B>c</B>d <a title='>' href=x>e</a><br>f<p>g", "a b cd e\nf\ng"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 &x;</p>",
            "<b> &amp; ééé 1 < 2 &x;",
        ),
        (
            '<p>a <span class="ad">buy</span>b</p></div></span><ul><li>c<li>c</ul>',
            "a b\nc\nc",
        ),
        (
            '<pre><span class="comment"># why</span></pre><h2 id="related">Work</h2>',
            "# why\nWork",
        ),
        (f"<nav>{LINKS}</nav><footer>Small print</footer>", ""),
    ],
)
def test_handles_blocks_entities_and_whitespace(source, text):
    assert extract_best_block(source) == text


SPLIT_ARTICLES = [
    f"<div>{ARTICLE}</div><div class=ad>Buy</div><div><p>Second part</p></div><div>{LINKS}</div>",
    f"<article>{ARTICLE}</article><aside>{FILLER}</aside><article>Second part</article>",
    f"<table><tr><td>Left<td>{ARTICLE}<tr><td class=ad>Buy<tr><td>Left<td>Second part</table>",
    f"<table><tr><td><div>{ARTICLE}</div><div>Second part</div><td><div>{FILLER}</div></table>",
    f"<div class=col-8><div>{ARTICLE}</div><div>Second part</div></div><div class=col-4><div>Hi",
]


@pytest.mark.parametrize("layout", range(len(SPLIT_ARTICLES)))
def test_extracts_article_split_across_unnamed_containers(layout):
    assert extract_best_block(SPLIT_ARTICLES[layout]) == f"{TEXT}\nSecond part"


def test_extracts_all_unnamed_containers_at_host_consensus_path(spark):
    rows = [(n, f"http://a.org/{n}", SPLIT_ARTICLES[0]) for n in range(3)]
    actual_df = extract_main_text(pages(spark, rows)).select(
        "text", "path", "by_consensus"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(f"{TEXT}\nSecond part", "body>div", True)] * 3
    )


def test_parses_pathological_pages_in_linear_time():
    assert extract_best_block("<div>x" * 30_000) == "\n".join("x" * 30_000)
    for fragment in ("<a ", '<a b="', "<!--", "<script>", "<p " + "a" * 9, "</x>"):
        assert extract_best_block(fragment * 50_000) == ""
    assert extract_best_block("&#" + "9" * 10_000 + ";") == "�"


HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> <tr> <a> <br> <nav> </nav> <!-- --> < > & " = x'.split()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"])).map("".join))
def test_arbitrary_markup_yields_trimmed_lines(markup):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_best_block(markup).splitlines()
    )


def test_host_consensus_recovers_short_article_and_preserves_edge_case_rows(
    spark, either_join
):
    def build_page(number: int, article: str) -> str:
        return f'<div class="k-{number}"><p>{article}</div><div class="z"><p>{prose(0, 30)}</div>'

    articles = [prose(n, 200) for n in range(6)] + ["Short."]
    cases = [
        ((n, f"http://A.org/{n}", build_page(n, article)), article)
        for n, article in enumerate(articles)
    ]
    cases += [((10, "http://a.org/other", LAYOUTS[0]), TEXT)] * 2
    cases += [
        ((11, "http://b.org/", build_page(0, "Short.")), prose(0, 30)),
        ((None, None, LAYOUTS[1]), TEXT),
        ((12, "http://a.org/", None), ""),
        ((13, "no host", ""), ""),
        ((14, "http://a.org/", build_page(0, prose(3, 450_000))), prose(3, 450_000)),
    ]
    actual_df = extract_main_text(pages(spark, [row for row, _ in cases]))
    assert to_multiset(actual_df.select("page_id", "url", "text")) == to_multiset(
        (*r[:2], text) for r, text in cases
    )


def test_host_consensus_supports_any_number_of_templates(spark, either_join):
    def build_page(template: str, article: str) -> str:
        return f'<div class="{template}"><p>{article}</div><div class="z"><p>{prose(0, 30)}</div>'

    articles = [prose(1, 200), prose(2, 200), "Short."]
    cases = [
        (f"http://{host}/", build_page("k" * length, article), article)
        for host, num_templates in (("many.org", 50), ("few.org", 2))
        for length in range(1, num_templates + 1)
        for article in articles
    ]
    # A page with two consensus paths uses the one with higher confidence. A page with none falls
    # back to its own best path.
    cases += [
        ("http://many.org/", build_page(name, FILLER), FILLER)
        for name in ["k"] * 5 + ["kk"]
    ]
    cases += [
        (
            "http://many.org/",
            build_page("k", "Sure.") + build_page("kk", "Less so."),
            "Sure.",
        )
    ]
    cases += [("http://many.org/", LAYOUTS[0], TEXT), ("http://many.org/", None, "")]
    actual_df = extract_main_text(
        pages(spark, [(None, url, markup) for url, markup, _ in cases])
    )
    assert to_multiset(actual_df.select("url", "text")) == to_multiset(
        (url, text) for url, _, text in cases
    )


def test_no_pages(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_article_element_from_supplied_pages(spark, data_dir):
    expected = []
    for id_, url, markup in queries.table(spark, data_dir, "pages").collect():
        article = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((id_, url, text, len(text)))
    actual_df = queries.main_texts(spark, data_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_multiset(actual_df) == to_multiset(expected)
