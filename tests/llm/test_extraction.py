"""Test main-text extraction from HTML. All pages and URLs are synthetic."""

import re
from collections import Counter
from html import unescape

import pytest

from tests.llm.support import to_row_multiset, generate_text, table
from tests.support import read_table_rows, rows
from trisketch.llm import queries
from trisketch.llm.extraction import extract_main_text, host_paths
from trisketch.llm.markup import Outline

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_single_page(html: str) -> str:
    outline = Outline(html)
    container = outline.best_container()
    return outline.text_at(container.path) if container else ""


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just  text, 1 < 2 &amp; 3", "just text, 1 < 2 & 3"),
        ("<nav>Menu</nav><footer>Bye</footer>", ""),
        (
            "<P>un<B>closed<br>line<p>caf&eacute; &#x41;&#66;\n &lt;i&gt;</b></div>",
            "unclosed line\ncafé AB <i>",
        ),
        (
            '<p title="a > b">kept</p><script>x = "<p>no</p>"</script><!-- <p>no</p> --><style>p {}',
            "kept",
        ),
        ("<ul><li>one<li>two<ul><li>three</ul></ul>", "one\ntwo\nthree"),
        (
            "<article><p>intro</p><table><tr><td>a<td>b<tr><td>c</table></article>",
            "intro\na\nb\nc",
        ),
        (
            "<p>shown<span hidden>no</span></p><p style='display: none'>no</p><button>no</button>",
            "shown",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><div>Body</div></article>",
            "Title\nBody",
        ),
        (
            '<div><h1>Title</h1><div>The longer body</div></div><div class="x">Other</div>',
            "Title\nThe longer body",
        ),
        (
            "<div><p>The longer part</p></div><hr><div><p>Same path</p></div>",
            "The longer part\nSame path",
        ),
        (
            '<form><div class="sidebar-left"><main><p>Body</p><form>Log in</form></main></div></form>',
            "Body",
        ),
        (
            '<div class="post has-comments">Body<div id="commentList"><article>Long reply</article></div></div>',
            "Body",
        ),
        (
            '<article><p>See <a href="/x">this</a>.</p><div><a href>a <a href>b <a href>c</div></article>',
            "See this.",
        ),
        (
            "<a name=top><b><article><p>One</b> <a href=/>two</a><p>three</article>",
            "One two\nthree",
        ),
        (
            f"<form><h1>Title</h1><p>{generate_text(60, 0)}</form>",
            f"Title\n{generate_text(60, 0)}",
        ),
        (
            '<div><div class="post-header"><h1>Title</h1></div><p>The longer body</div>',
            "Title\nThe longer body",
        ),
        (
            '<div><h1>Title</h1><p>Short body</div><div class="x">A reply that is longer</div>',
            "Title\nShort body",
        ),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="huge reference"),
        (
            '<article><p>One</p><div class="ad-slot">Buy</div><aside>More</aside><p>Two</p></article>',
            "One\nTwo",
        ),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_single_page(html) == text


def make_templated_page(page_number: int, article: str, replies: str) -> str:
    """Build a page with no semantic markup to distinguish the article from the replies."""
    return f'<div class="w"><div class="c{page_number} x"><p>{article}</p></div><div class="y"><p>{replies}</p></div></div>'


def test_host_template_selects_article_over_longer_replies(spark, either_plan):
    long_replies_html = make_templated_page(99, "Short note.", generate_text(300, 0))
    pages = [
        (
            n,
            f"https://Blog.example/{n}",
            make_templated_page(n, generate_text(80, n), generate_text(9, n)),
            generate_text(80, n),
        )
        for n in range(60)
    ]
    pages += [
        (60, "http://user@blog.example:8080/short", long_replies_html, "Short note."),
        (
            61,
            "https://blog.example/about",
            "<section>Another template</section>",
            "Another template",
        ),
        (62, "https://other.example/", long_replies_html, generate_text(300, 0)),
    ]
    pages_df = table(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    assert rows(host_paths(pages_df)) == [("blog.example", 62, ["body/div.w/div.c.x"])]
    assert rows(extract_main_text(pages_df).select("page_id", "text")) == [
        (page[0], page[3]) for page in pages
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    paragraphs = [generate_text(10, seed) for seed in range(20_000)]
    cases = [
        ((1, "https://a.example/", None), ""),
        ((None, None, "<p>No address"), "No address"),
        *[((2, "not a url", "<p>Twice"), "Twice")] * 2,
        (
            (
                3,
                "https://b.example/",
                "<div>" * 30_000 + "Deep" + "</span>" * 30_000 + "<a href='" * 30_000,
            ),
            "Deep",
        ),
        ((4, "https://c.example/", "<p>".join(paragraphs)), "\n".join(paragraphs)),
    ]
    extracted = extract_main_text(
        table(spark, [row for row, _ in cases], PAGES_SCHEMA)
    ).drop("path")
    assert to_row_multiset(extracted) == Counter(
        (*row[:2], text) for row, text in cases
    )
    assert not to_row_multiset(extract_main_text(table(spark, [], PAGES_SCHEMA)))


def test_page_texts_query(spark, small_archive):
    def extract_article(html):
        blocks = re.split(
            "</?p>|</h1>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (*page, extract_article(html), len(extract_article(html)))
        for *page, html in read_table_rows(small_archive, "pages")
    ]
    assert rows(queries.page_texts(spark, small_archive).drop("path")) == sorted(
        expected
    )
