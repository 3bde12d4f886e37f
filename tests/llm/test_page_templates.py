"""Tests for main-content extraction, using synthetic sites with known article text."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm import page_templates, queries
from tarn.llm.markup import Page
from tarn.llm.page_templates import infer_templates, extract_text
from tests.llm.support import generate_text, read_sample_table, with_clashing_columns
from tests.support.exports import get_sample_export

PAGE_SCHEMA = "page_id long, url string, html string"

# This markup has no semantic hints, so boilerplate can only be identified by comparing pages.
UNLABELLED_LAYOUT = """<html><body><div class=a>Welcome to the site of all sites</div>
<div class=b><div class=c>{teaser}</div><div class=d><h2>{title}</h2>{first}
<p>Like this story? Tell a friend.</p>{rest}</div></div>{offer}<div class=f>Seen {n} times</div>"""

SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("plain  text, 1 < 2", "plain text, 1 < 2"),
    (
        "<p>a&amp;b&nbsp;&#233;&#x41; &lt;p&gt;<p>c<br>d<b>e</b>\n f",
        "a&b éA <p>\nc de f",
    ),
    (
        "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p>kept",
        "kept",
    ),
    ('<p title="a > b">one</p><script>never closed <p>lost', "one"),
    (
        "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
        "one\ntwo\na\nb\nc",
    ),
    (
        "<div><a href=/>Home</a> <a href=/x>More</a></div><p>see <a>this</a></p>",
        "see this",
    ),
    ("<form><nav>menu</nav><main><p>text<button>Go</button></main></form>", "text"),
    (
        """<header><h1>Site</h1></header><div id=cookie-notice>We use cookies</div>
        <div class="page has-sidebar"><aside>side</aside><article><header><h1>Title</h1></header>
        <p>Body.<div class="ad slot">Buy</div><p hidden>no<p>End.<form>Mail <input></form>
        <section id=comments><article>A far longer comment by a reader</article></section>
        </article></div><footer>foot</footer>""",
        "Title\nBody.\nEnd.",
    ),
    ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
    ("<p>word " * 30_000, "\n".join(["word"] * 30_000)),
]


def run_text_extraction(spark, rows):
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 AS host")
    return extract_text(pages_df, infer_templates(pages_df)).collect()


def test_template_extracts_article_from_unlabelled_markup(spark):
    rng = random.Random(1)
    rows, expected = [], {}
    for n in range(40):
        title, *blocks = (generate_text(rng, 25) for _ in range(rng.randint(3, 6)))
        blocks += ["A line that many articles quote."] * (n % 2)
        first, *rest = (f"<p>{block}</p>" for block in blocks)
        offer = "<div class=e>Half price today</div>" * (n % 3 == 0)
        parts = {
            "teaser": generate_text(rng, 12),
            "title": title,
            "first": first,
            "rest": "".join(rest),
        }
        page = UNLABELLED_LAYOUT.format(n=n, offer=offer, **parts)
        rows.append((n, f"https://News.example:8/{n}", page))
        expected[n] = "\n".join([title, *blocks])
    assert {
        row.page_id: row.text for row in run_text_extraction(spark, rows)
    } == expected


def generate_article_pages(rng, layout, n_pages, n_words=25):
    """Yield (html, article text) pairs for `n_pages` pages with the given layout."""
    for n in range(n_pages):
        title, first, rest = blocks = [generate_text(rng, n_words) for _ in range(3)]
        offer = "<div class=e>Half price today</div>" * (n % 3 == 0)
        parts = {"title": title, "first": f"<p>{first}</p>", "rest": f"<p>{rest}</p>"}
        yield layout.format(
            n=n, offer=offer, teaser=generate_text(rng, 12), **parts
        ), "\n".join(blocks)


def count_single_host_mismatches(spark, pages):
    rows = [(n, f"https://news.example/{n}", page) for n, (page, _) in enumerate(pages)]
    texts = [row.text for row in sorted(run_text_extraction(spark, rows))]
    return sum(text != article for text, (_, article) in zip(texts, pages, strict=True))


@pytest.mark.parametrize(
    "common",
    [
        UNLABELLED_LAYOUT.replace("class=", "class=x"),
        "<div class=b><div class=c><h2>{title}</h2>{first}{rest}</div></div>",
        "<div class=b><div class=d><h2>{title}</h2>{first}{rest}</div></div>",
    ],
    ids=["no shared tags", "article in the teaser's tags", "article in the same tags"],
)
def test_infers_template_for_layout_on_five_percent_of_host_pages(spark, common):
    rng = random.Random(2)
    pages = [
        *generate_article_pages(rng, UNLABELLED_LAYOUT, 40),
        *generate_article_pages(rng, common, 760, n_words=200),
    ]
    assert count_single_host_mismatches(spark, pages) == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_infers_template_per_layout_despite_many_duplicate_pages(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(page_templates, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(3)
    layouts = [
        UNLABELLED_LAYOUT.replace("class=", f"class={letter}")
        for letter in "ghijklmnopq"
    ]
    pages = [
        page for layout in layouts for page in generate_article_pages(rng, layout, 8)
    ]
    assert (
        count_single_host_mismatches(spark, [*pages, *pages[:1] * 100, (None, "")]) == 0
    )


def test_rare_long_block_does_not_replace_article(spark):
    rng = random.Random(4)
    pages = list(generate_article_pages(rng, UNLABELLED_LAYOUT, 200))
    for page, article in generate_article_pages(rng, UNLABELLED_LAYOUT, 3):
        quote = generate_text(rng, 300)
        sibling_block = f"<div class=h>{generate_text(rng, 300)}</div><div class=b>"
        page_with_quote = page.replace(
            "</div></div>", f"<div class=g>{quote}</div></div></div>"
        )
        pages += [
            (page_with_quote, f"{article}\n{quote}"),
            (page.replace("<div class=b>", sibling_block), article),
        ]
    assert count_single_host_mismatches(spark, pages) == 0


def test_keeps_article_block_unique_to_one_duplicated_page(spark):
    *pages, (page, article) = generate_article_pages(
        random.Random(5), UNLABELLED_LAYOUT, 20
    )
    page_with_summary = page.replace(
        "</div></div>", "<div class=g>In brief.</div></div></div>"
    )
    assert (
        count_single_host_mismatches(
            spark, pages + [(page_with_summary, f"{article}\nIn brief.")] * 9
        )
        == 0
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    page = "<nav>{}</nav><article><h1>Same title</h1><p>Same text.</p></article>"
    rows = [(n // 2, "http://copies.example/", page.format(n // 2)) for n in range(12)]
    assert [row.text for row in run_text_extraction(spark, rows)] == [
        "Same title\nSame text."
    ] * 12


@pytest.mark.parametrize("url", [None, "not a url", "http://host{}.example/"])
def test_extracts_edge_case_pages_without_template(spark, url):
    rows = [
        (n or None, url and url.format(n), page)
        for n, (page, _) in enumerate(SINGLE_PAGE_CASES)
    ]
    texts = {row.page_id or 0: row.text for row in run_text_extraction(spark, rows)}
    assert [texts[n] for n in range(len(rows))] == [
        text for _, text in SINGLE_PAGE_CASES
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / p div li a svg = \" ' <!-- --> script & x".split() + [" "]
        )
    )
)
def test_arbitrary_markup_produces_balanced_tokens(parts):
    page = Page("".join(parts))
    assert sum(not token.text for token in page.tokens) == 2 * len(page.elements)
    assert all(element.parent.holds(element) for element in page.elements[1:])


def test_empty_input_returns_no_rows(spark):
    assert run_text_extraction(spark, []) == []


def test_query_extracts_articles_from_sample_pages(spark):
    expected = []
    for page_id, url, page in read_sample_table(spark, "pages", "sf0.1").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        queries.page_texts(spark, get_sample_export("sf0.1")).collect()
    ) == sorted(expected)
