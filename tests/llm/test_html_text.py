"""Tests for HTML text extraction. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starhouse.llm.html_blocks import extract_content_blocks
from starhouse.llm.html_text import extract_main_text
from starhouse.llm.queries import page_texts
from tests.llm.support import generate_text, read_records, with_conflicting_columns
from tests.support import collect_sorted, get_data_folder, create_df


def extract(spark, rows) -> list[tuple]:
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )
    return collect_sorted(extract_main_text(pages), "page_id", "text")


def make_unmarked_page(body: str) -> str:
    """Build a page whose boilerplate cannot be identified by tag or class."""
    return f"<div><div>Gear <i>weekly</i></div><div>All welcome</div></div><div><p>{body}</p>Printed with care</div>"


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<h1> A\n b </h1><p>c<b>d</b><br>e &amp;lt; &#233;&nbsp;f",
            ["A b", "cd e &lt; é f"],
        ),
        ("<p><b>open<br><p>next</b> one</p></div>tail", ["open", "next one", "tail"]),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>x",
            ["x"],
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            "<p>out</p><article><header><h1>t</h1></header><div class='ad'>a</div><p>x</article>",
            ["t", "x"],
        ),
        (
            "<main><p>x</p><section id=comments><article>reply</article></section></main>",
            ["x"],
        ),
        (
            "<form><div class=has-sidebar><main>x<span hidden>h</span>y</main></div></form>",
            ["xy"],
        ),
        (
            "<ul><li><a href=/>Home</a><li>see <a href=/>it</a> here<ul><li>sub</ul></ul>",
            ["see it here", "sub"],
        ),
        ("<table><tr><td class=menu>m<td>a<tr><td>b</table>", ["a", "b"]),
        ("<![odd]><p>1 < 2", ["1 < 2"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_content_blocks(html, texts):
    assert [block.text for block in extract_content_blocks(html)] == texts


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & &# x ' = p li td a main script <p> </p> <a> <svg> <br/>".split()
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(block.text for block in extract_content_blocks("".join(fragments)))


@pytest.mark.usefixtures("as_if_large")
def test_removes_repeated_subtrees_per_host(spark):
    hosts = ["https://shop.example", "http://SHOP.example:80"]
    rows = [
        (n, f"{hosts[n % 2]}/{n}", make_unmarked_page(generate_text(n, 9)))
        for n in range(300)
    ]
    rows += [
        (300, "http://other.example/", make_unmarked_page("own")),
        (301, None, make_unmarked_page("own")),
    ]
    full_text = "Gear weekly\n\nAll welcome\n\nown\n\nPrinted with care"
    assert extract(spark, rows) == [
        *((n, generate_text(n, 9)) for n in range(300)),
        (300, full_text),
        (301, full_text),
    ]


def test_keeps_quoted_passages_and_removes_boilerplate_in_articles(spark):
    texts = [
        [generate_text(n, 9), *["A much quoted passage"] * (n < 6)] for n in range(10)
    ]
    rows = [
        (n, f"//a.example/{n}", f"<article><p>{'<p>'.join(texts[n])}<p>Follow us")
        for n in range(10)
    ]
    assert extract(spark, rows) == [(n, "\n\n".join(texts[n])) for n in range(10)]


def test_handles_duplicates_nulls_and_long_pages(spark):
    paragraphs = [generate_text(n, 50) for n in range(5000)]
    rows = [(1, "http://a.example/", "<p>copied")] * 5 + [
        (None, "no url", "x"),
        (2, None, None),
        (3, "", ""),
    ]
    rows.append((4, "http://b.example/", "<p>".join(paragraphs)))
    assert extract(spark, rows) == [
        (None, "x"),
        *[(1, "copied")] * 5,
        (2, ""),
        (3, ""),
        (4, "\n\n".join(paragraphs)),
    ]


def test_empty_table(spark):
    assert extract(spark, []) == []


def test_query_returns_article_text_for_each_page(spark):
    folder, expected = get_data_folder("sf0.1"), []
    for page in read_records(folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(page_texts(spark, folder)) == collect_sorted(expected)
