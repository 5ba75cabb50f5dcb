"""Tests for main-text extraction on synthetic websites."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, expr, spark_partition_id

from termsieve.llm.queries import page_texts
from termsieve.llm.wrappers import Slot, extract_main_text, main_texts, match_trees
from tests.compare import assert_rows
from tests.llm.texts import prose, sentence, table


def _make_non_semantic_page(rng, page_id):
    """Return (HTML, article text) for a page with no semantic markup to identify the article."""
    blocks = [sentence(rng), *(prose(rng, 3) for _ in range(page_id % 7))]
    offer = "<div class=k9>Half price this week only</div>" * (page_id % 3 == 0)
    page = f"""<body>{offer}<div class=k1><p>The Daily Example<p>All the news there is</div>
        <div class=k2><div class=k3><h2>{blocks[0]}</h2><p>By our staff
        {"".join(f"<p>{block}" for block in blocks[1:])}<p>Thanks for reading!</div>
        <div class=k4><p>Weather: {page_id} degrees</p><a href=/{page_id}>{prose(rng, 9)}</a></div>
        </div><div>Printed on recycled electrons</div>"""
    return page, "\n\n".join(blocks)


def test_learns_template_per_host(spark, as_if_large):
    rng = random.Random(13)
    rows = [
        (i, f"https://News.example/{i}", *_make_non_semantic_page(rng, i))
        for i in range(150)
    ]
    rows += [rows[5]] * 70
    long_text = prose(rng, 20_000)
    rows += [
        (200, "http://other.example", "<p>Thanks for reading!", "Thanks for reading!"),
        (201, None, f"<p>{long_text}", long_text),
        (202, "::no url::", None, ""),
        (None, "http://news.example:80/x", "", ""),
    ]
    pages = table(
        spark, [row[:3] for row in rows], "page_id long, url string, html string"
    )
    assert_rows(
        extract_main_text(pages, group_pages=40), [(*row[:2], row[3]) for row in rows]
    )


def _assert_extracted_text(spark, cases, **options):
    rows = [(i, f"https://news.example/{i}", *case) for i, case in enumerate(cases)]
    pages = table(
        spark, [row[:3] for row in rows], "page_id long, url string, html string"
    )
    assert_rows(
        extract_main_text(pages, **options), [(*row[:2], row[3]) for row in rows]
    )


def test_large_host_shares_one_template_across_groups(spark, as_if_large):
    """Cover a five-page layout and boilerplate on 85% of the other pages, across many groups."""
    rng, cases = random.Random(17), []
    for i in range(200):
        article = prose(rng, 4)
        ending = sentence(rng)
        boilerplate = "<p>Share this" * (i % 20 < 17)
        page = f"<article><p>{article}{boilerplate}<p class={'k' * (1 + i % 23)}>{ending}</article>"
        cases.append((page, f"{article}\n\n{ending}"))
    for i in range(5):
        article = prose(rng, 4)
        cases.append(
            (
                f"<div class=dish><article><p>Enjoy!<p class=d{'d' * i}>{article}",
                article,
            )
        )
    _assert_extracted_text(spark, cases, group_pages=4)


def test_heavily_duplicated_row_is_spread_across_partitions_with_same_text(
    spark, as_if_large
):
    rng, n_copies = random.Random(15), 100_000
    rows = [
        (i, f"https://news.example/{i}", *_make_non_semantic_page(rng, i))
        for i in range(30)
    ]
    pages = table(
        spark, [row[:3] for row in rows], "page_id long, url string, html string"
    )
    copies = pages.filter("page_id = 7").select(
        "*", explode(expr(f"sequence(1, {n_copies})"))
    )
    texts = extract_main_text(pages.union(copies.select(*pages.columns)))
    counts = texts.groupBy(*texts.columns, spark_partition_id()).count().collect()

    assert {row[:3] for row in counts} == {(*row[:2], row[3]) for row in rows}
    assert sum(row["count"] for row in counts) == n_copies + len(rows)
    assert max(row["count"] for row in counts) < n_copies / 2


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &lt;text&gt; 1 < 2 &#x1F3B2;", "plain <text> 1 < 2 🎲"),
        (
            "<P><b>un<i>closed<br>\n tags<p>next&nbsp; one</div>",
            "unclosed tags\n\nnext one",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>no --><p title='a>b'>yes<a",
            "yes",
        ),
        ("<nav>menu</nav><div class='top ad'>buy</div><p>text</p><footer>end", "text"),
        ("<h1 class=page-header>A</h1><h2 id=related-work>B</h2><p>c", "A\n\nB\n\nc"),
        ("<form><h1>Title</h1><p>text<button>Send</button></form>", "Title\n\ntext"),
        (
            "<div class=has-sidebar><article><header><h1>T</h1>by X</header>a<ul><li>b<li>c</ul>d"
            "<section id=comments><article>First, and much longer!</article></section></article>",
            "T\n\na\n\nb\n\nc\n\nd",
        ),
        ("<table><tr><td>a<td>b<tr><td>c<td>d</table>", "a\n\nb\n\nc\n\nd"),
        ("<div>" * 5000 + "<p>deep<p>down", "deep\n\ndown"),
        ("<aside>nothing else</aside>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(page, text):
    assert main_texts([page]) == [text]


def test_article_revisions_are_not_treated_as_boilerplate():
    article = prose(random.Random(14))
    pages = [
        f"<div>Site</div><article><h1>News</h1><p>{article}<p>Update {i}"
        for i in range(5)
    ]
    assert main_texts(pages) == [f"News\n\n{article}\n\nUpdate {i}" for i in range(5)]


def test_removes_boilerplate_inside_article_tag_only_if_seen_on_enough_pages():
    articles = [prose(random.Random(seed)) for seed in range(6)]
    pages = [f"<article><p>{article}<p>Share this</article>" for article in articles]
    assert main_texts(pages) == articles
    assert main_texts(pages[:2]) == [
        f"{article}\n\nShare this" for article in articles[:2]
    ]


@pytest.mark.parametrize("block", ["<div class=b>", "<div>"])
def test_extracts_full_article_split_across_similar_blocks(block):
    rng = random.Random(18)
    articles = [
        [sentence(rng) for _ in range(size)] for size in [30] * 10 + [1, 2, 7, 8, 9]
    ]
    articles.append([*(sentence(rng) for _ in range(7)), prose(rng, 40)])
    pages = [
        "".join(f"{block}<p>{text}</p></div>" for text in article)
        for article in articles
    ]
    assert main_texts(pages) == ["\n\n".join(article) for article in articles]


def test_tree_matching_preserves_hierarchy_and_sibling_order():
    def make_tree(label, *children):
        return Slot(
            (label, ""), [make_tree(c) if isinstance(c, str) else c for c in children]
        )

    left = make_tree("r", make_tree("a", "x", "y", "z"), "b", make_tree("c", "x"))
    right = make_tree("r", "b", make_tree("a", "z", "x", "y"), make_tree("d", "x"), "c")
    assert match_trees(left, right) == (
        5,
        ((0, 1, ((0, 1, ()), (1, 2, ()))), (2, 3, ())),
    )


_HTML_FRAGMENTS = '<p> </p> <div> </div> <article> <li> <td> <tr> <a> <nav> <h1> <main> <!-- < > " &# x y'


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(_HTML_FRAGMENTS.split())).map("".join), max_size=5
    )
)
def test_malformed_html_returns_trimmed_text(pages):
    assert [text.strip() for text in main_texts(pages)] == main_texts(pages)


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in spark.read.parquet(
        f"{medium_dir}/pages.parquet"
    ).collect():
        fragments = re.split(
            "<[^>]*>", page.split("<article>")[1].split("</article>")[0]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, medium_dir), expected)


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, [], "page_id long, url string, html string")
    assert extract_main_text(pages).collect() == []
