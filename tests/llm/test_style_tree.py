import html
import re

import pytest

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, query
from tillsight.frames import from_rows
from tillsight.llm.queries import page_texts
from tillsight.llm.style_tree import extract_main_text
from tillsight.llm.tables import PAGES_SCHEMA

# All pages and hosts in this file are synthetic.
LONG_TEXT = generate_text(0, 200)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &amp more": "just text & more",
    "<p>a<b>b</b>c<br>d<script>x = '</p>'</script>e<p>&lt;f&gt; &#233;&#x1F600;": "abc de <f> é😀",
    "<nav><a href=/>Home</a></nav><footer>Imprint</footer>": "",
    "<div><a href=/>Home</a> <a href=/a>About</a></div>": "",
    "<div>Welcome</div><article></article><div>Imprint</div>": "",
    f"<div class=ad>{LONG_TEXT}</div><article><h1>Hi</h1><p><b>Hi.<br></article>{LONG_TEXT}": "Hi Hi.",
    "<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>Body"
    f"<aside>{LONG_TEXT}</aside><ul><li>one<li>two</ul><table><tr><td>1<td>2</table><form>Mail</form>"
    f"<section id=comments><article><h1>Reply</h1>{LONG_TEXT}</article></section>": "Title Body one two 1 2",
    "<form><div class='page has-sidebar'><h1>Title</h1><p>Body</p><p hidden>no</p></div>"
    f"<div class=sideBar-widget>{LONG_TEXT}</div></form>": "Title Body",
    "<div class=sidebar-layout><main><p>Body <a href=x>link</a><!-- note --></main></div>": "Body link",
    f"<div><h1>Title</h1><p>{LONG_TEXT}</div><section><article>Teaser</article></section>": f"Title {LONG_TEXT}",
    "<pre><span class=comment># note</span>\n  code</pre></div></b>": "# note code",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p><b>again" * 30_000: " ".join(["again"] * 30_000),
}


def extract_page_texts(spark, rows, **options):
    pages = with_conflicting_columns(from_rows(spark, rows, PAGES_SCHEMA))
    return extract_main_text(pages, **options).select("page_id", "text")


def make_templated_page(article, seed):
    """Build a page with no semantic markup to identify the element containing the article."""
    return (
        f"<div><div>{generate_text(1000, 30)}</div><div>{generate_text(2000 + seed % 3, 40)}</div></div>"
        f"<div><p>{article}<p>The end.<div>Tell a friend about this</div></div>"
        f"<div><div>{generate_text(3000, 300)}</div><div>Made in {seed} ms</div></div>"
    )


def test_sample_extracts_exact_article_text(spark, sample_dir):
    def extract_article(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = query(sample_dir, "SELECT page_id, url, html FROM pages").fetchall()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(page_texts(spark, sample_dir), expected)


@pytest.mark.parametrize("use_markup", [False, True])
def test_entropy_filter_removes_template_but_keeps_duplicated_article(
    spark, use_markup, either_route
):
    seeds = [*range(40), *[0] * 30]
    rows = [
        (
            page_id,
            f"https://Site.example:80/{page_id}",
            make_templated_page(generate_text(seed, 20), seed),
        )
        for page_id, seed in enumerate(seeds)
    ]
    rows.append(
        (
            99,
            "http://other.example/",
            f"<div><div>{generate_text(3000, 300)}</div></div>",
        )
    )
    expected = [
        (page_id, f"{generate_text(seed, 20)} The end.")
        for page_id, seed in enumerate(seeds)
    ]
    assert_rows(
        extract_page_texts(spark, rows, use_markup=use_markup),
        [*expected, (99, generate_text(3000, 300))],
    )


def test_handles_edge_case_and_standalone_pages(spark):
    rows = [(page_id, None, page) for page_id, page in enumerate(SINGLE_PAGE_CASES)]
    duplicate_rows = [(None, "not a url", "<p>same")] * 3
    expected = [*enumerate(SINGLE_PAGE_CASES.values()), *[(None, "same")] * 3]
    assert_rows(extract_page_texts(spark, [*rows, *duplicate_rows]), expected)


def test_empty_table(spark):
    assert extract_page_texts(spark, []).count() == 0
