import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import documents, generate_text, load_recorded_rows
from tests.support import assert_rows_equal, get_data_dir
from tickweir.llm import extraction, jobs
from tickweir.llm.html_blocks import Page
from tickweir.llm.mincut import min_cut_source_side

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# The pages defined in this file are synthetic, and some are intentionally malformed.
FIRST, SECOND, CHATTER = (
    " ".join(generate_text(n, n).split()) + "." for n in (60, 45, 25)
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = "\n\n".join(["A title", FIRST, "Short.", "More", "one", "two", SECOND])
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{CHATTER}</footer>",
    "classes": f"<div id=topMenu>{CHATTER}</div><div>{ARTICLE_HTML}</div><div class='site-footer'><p>{CHATTER}</p></div>",
    "bare": f"<div>{LINKS_HTML}</div><div>We use biscuits.</div><div>{ARTICLE_HTML}</div><div><div><p>{CHATTER}</p></div></div>",
    "flat": f"{LINKS_HTML}<div>We use cookies.</div>{ARTICLE_HTML}<div>&copy; 2024 The site</div>",
    "line breaks": "<div>Good day!</div><div class=has-ads><div>"
    + ARTICLE_TEXT.replace("\n", "<br>")
    + "</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Made by us</table>",
    "long comments": f"<main><article>{ARTICLE_HTML}</article><div id=comments>{f'<article><p>{CHATTER * 9}</article>' * 9}",
    "inserts": f"<article><div class=ad><p>{CHATTER}</div>{ARTICLE_HTML}{LINKS_HTML}<form>Write <textarea>us</textarea></form>",
    "wrappers": f"<form><div class='left-sidebar'><div>{ARTICLE_HTML}</div><aside><p>{CHATTER}</aside></div></form>",
    "own header": "<article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>")
    + "<footer>Filed under x</footer>",
    "teasers": f"<article><p>{CHATTER}</article><article>{ARTICLE_HTML}</article><article><p>{CHATTER}</article>",
    "sections": "<div><section>"
    + ARTICLE_HTML.replace("<h2>", "</section><section><h2>")
    + f"</section></div>{LINKS_HTML}",
    "topic as a class": f'<nav>{LINKS_HTML}</nav><article class="post category-social-media">{H2_ARTICLE_HTML}</article>',
    "named wrapper": f'<div class="content-sidebar-wrap"><article>{H2_ARTICLE_HTML}</article><div class=sidebar><p>{CHATTER}',
    "all in a form": f"<form>{LINKS_HTML}<div>{H2_ARTICLE_HTML}</div><div id=footer>{CHATTER}</div></form>",
    "page builder": "<article>"
    + ARTICLE_HTML.replace("</h1>", '</h1><div class="elementor-widget-container">'),
    "title outside": "<main>"
    + ARTICLE_HTML.replace("</h1>", '</h1><article class="post tag-cookies">'),
    **{
        f"{attribute} in {tag}": f"<{tag}>{ARTICLE_HTML}<div {attribute}>{f'<p>{CHATTER}</p>' * 12}</div></{tag}>"
        for attribute in (
            'class="comments no-print"',
            'class="ad no-print"',
            'class="commentlist"',
            'id="disqus_thread"',
        )
        for tag in ("article", "main")
    },
}


def extract_article_tag_text(page: str) -> str:
    """Return the text inside the ``<article>`` element of a recorded page."""
    inner_html = page.partition("<article>")[2].partition("</article>")[0]
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", block)).split()
        for block in re.split("</?(?:p|h1)>", inner_html)
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


@pytest.fixture(scope="module")
def weights(spark):
    return extraction.fit_classifier(
        spark.read.parquet(f"{get_data_dir('sf0.001')}/pages.parquet")
    )


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=15
    ),
)
def test_min_cut_matches_brute_force(node_scores, edges):
    def compute_cost(labels: tuple[bool, ...]) -> tuple:
        cut_cost = sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
        return cut_cost + sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        ), sum(labels)

    assert tuple(min_cut_source_side(node_scores, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<P title='a > b'>one <B>t</B>wo\n 3<p>&lt;b&gt; &amp;amp; &#233;&nbsp;x",
            ["one two 3", "<b> &amp; é x"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b --> < c",
            ["a < c"],
        ),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless reference"),
        pytest.param(f"&#{'0' * 5000}65;", ["A"], id="padded reference"),
        (
            "<p hidden>a</p><p style='display: none'>b</p><svg/><b><p>c</b>d</p></div>e<a href='cut",
            ["cd", "e"],
        ),
        ("<button><div>press</button>a<script>never closed", ["a"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(source, expected):
    assert [block.text for block in Page(source).blocks] == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(weights, layout):
    assert extraction.extract_main_text(LAYOUTS[layout], weights) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        ("<h2 id=market-share>Market share</h2>", ["Market share"]),
        ("<h2><span id=Social_impact>Social impact</span></h2>", ["Social impact"]),
        (
            "<pre><code>x = 1 <span class=comment># the first value</span></code></pre>",
            ["x = 1 # the first value"],
        ),
        ("<table><tr class=header><th>Year<tr><td>1999</table>", ["Year", "1999"]),
        (
            "<h2 id=comments>Comments</h2><div id=related-posts><h3>More posts</h3></div>",
            [],
        ),
    ],
)
def test_only_page_region_ids_and_classes_mark_boilerplate(part, expected):
    page = f"<article><p>{FIRST}</p>{part}<p>{SECOND}</p></article>"
    prior_weights = np.array(list(extraction.PRIOR_WEIGHTS.values()))
    assert extraction.extract_main_text(page, prior_weights).split("\n\n") == [
        FIRST,
        *expected,
        SECOND,
    ]


def test_keeps_negative_score_block_between_content_blocks(weights):
    page = f"<div><p>{FIRST}</p><p>See also <a href=x>the report</a>.</p><p>{SECOND}</p></div>"
    layout = extraction.PageLayout(page)
    assert np.dot(layout.features(layout.blocks[1]), weights) < 0
    assert (
        extraction.extract_main_text(page, weights)
        == f"{FIRST}\n\nSee also the report.\n\n{SECOND}"
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div", "td"])
@pytest.mark.parametrize(
    "doubtful", ["<p class=share-price>{}</p>", "<p class=editor-reply-quote>{}</p>"]
)
def test_graph_edges_override_false_positive_boilerplate_class(
    weights, monkeypatch, wrapper, doubtful
):
    page = f"<{wrapper}><p>{FIRST}</p>{doubtful.format(CHATTER)}<p>{SECOND}</p><p class=ad>{CHATTER}</p><p>{FIRST}</p>"
    assert extraction.extract_main_text(page, weights).split("\n\n") == [
        FIRST,
        CHATTER,
        SECOND,
        FIRST,
    ]
    monkeypatch.setattr(extraction.PageLayout, "ties", lambda _: ())
    assert CHATTER not in extraction.extract_main_text(page, weights)


@pytest.mark.parametrize(
    "rest",
    ["<footer>{}</footer>", "<div class=ad>{}</div>", "<div id=comments><p>{}</div>"],
)
def test_does_not_fall_back_to_boilerplate_when_article_is_missing(weights, rest):
    for page, expected in [
        ("{}", ""),
        ("<article></article>{}", ""),
        ("<article><h1>Video</h1>{}</article>", "Video"),
    ]:
        assert (
            extraction.extract_main_text(page.format(rest.format(FIRST)), weights)
            == expected
        )


def test_extracts_held_out_pages_without_semantic_markup(weights):
    pages = [
        page for (page,) in load_recorded_rows("pages", "html", scale="sf0.01")[100:]
    ]
    stripped_pages = (
        re.sub(r"(</?)(?:nav|article|footer|div[^>]*)>", r"\1div>", page)
        for page in pages
    )
    assert (
        np.mean(
            [
                extraction.extract_main_text(a, weights) == extract_article_tag_text(b)
                for a, b in zip(stripped_pages, pages)
            ]
        )
        > 0.95
    )


def test_job_output_matches_recorded_articles(spark):
    pages = load_recorded_rows("pages", "page_id", "url", "html", scale="sf0.01")
    expected = [
        (
            page_id,
            url,
            extract_article_tag_text(page),
            len(extract_article_tag_text(page)),
        )
        for page_id, url, page in pages
    ]
    assert_rows_equal(jobs.extract_pages(spark, get_data_dir("sf0.01")), expected)


def test_handles_edge_case_pages_and_empty_input(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
    ]
    cases += [
        ("<div><b>" * 20_000 + FIRST, FIRST),
        (f"<p>{CHATTER}" * 20_000, "\n\n".join([CHATTER] * 20_000)),
    ]
    pages_df = documents(spark, [(None, None, page) for page, _ in cases], PAGES_SCHEMA)
    assert_rows_equal(
        extraction.extract(pages_df), [(None, None, text) for _, text in cases]
    )
    assert extraction.extract(documents(spark, [], PAGES_SCHEMA)).collect() == []
