"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpora import stored, with_conflicting_columns
from touchline.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from touchline.llm.min_cut import solve_min_cut
from touchline.llm.queries import page_texts
from touchline.operators.frames import create_local_df

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town had to be cleared."
)
SECOND_PARAGRAPH = "Nobody was hurt, but the bridge will stay closed until the piers have been inspected."
COMMENT_TEXT = "I have lived here for forty years and can tell you this was bound to happen one day."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Again.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY_HTML}"
COMMENT_HTML = f"<div><p>{COMMENT_TEXT}</p></div>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "Sport", "Weather")
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>
        {ARTICLE_HTML}<aside><p>{COMMENT_TEXT}</p></aside></article><section id=comments><article><p>{COMMENT_TEXT}
        </p></article></section></main><footer><p>{COMMENT_TEXT}</p></footer>""",
    "named": f"""<div class="cookieNotice"><p>{COMMENT_TEXT}</p></div><div class="post-body">{ARTICLE_HTML}
        <div class="ad-slot">{COMMENT_TEXT}</div></div>
        <form><p>{COMMENT_TEXT}</p><button>Go</button></form>""",
    "nameless": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div>
        <div><div><a href=/more>{COMMENT_TEXT}</a></div><div>2024 Gazette</div></div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    "wrapped": f"""<body class="has-menu"><form><div class="with-sidebar"><div>{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div></form>""",
    "titled": f"""<article><header><h1>Flood</h1><p>By a reporter</p></header><p>{FIRST_PARAGRAPH}<p>Again.
        <p hidden>{COMMENT_TEXT}<p>{SECOND_PARAGRAPH}<footer>Filed under floods</footer></article>""",
    "comments under a heading": f"<main>{ARTICLE_HTML}<div><h2>3 Comments</h2>{COMMENT_HTML * 3}</div></main>",
    "nameless neighbours": f"<main>{COMMENT_HTML}<article>{ARTICLE_HTML}</article>{COMMENT_HTML}</main>",
    "outweighed": f"<div id=content><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 20}</div></div>",
    "nested comments": f"<article>{ARTICLE_HTML}<div>{f'<article>{COMMENT_HTML}</article>' * 3}</div></article>",
    "nested body": f"<article><h1>Flood</h1><article>{BODY_HTML}</article></article>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h3><a href=/a>More</a></h3>{COMMENT_HTML}</article>",
    "only a teaser is an article": f"<div>{ARTICLE_HTML}</div><article><a href=/a>{COMMENT_TEXT}</a></article>",
    "notice before the title": f"{COMMENT_HTML}<div>{ARTICLE_HTML}</div>",
    "title ahead": f"<div><h1>Flood</h1><div class=entry-content>{BODY_HTML}</div></div>",
    "title in a header": f"<div class=post-header><h1>Flood</h1></div><div class=post>{BODY_HTML}</div>",
    "site title": f"<div><h1><a href=/>Gazette</a></h1></div><div><h2>Flood</h2>{BODY_HTML}</div>",
    "topic classes": f"<h1 id=legal>Flood</h1><article class='tag-social has-ads'>{BODY_HTML}</article>",
    "wrapped and outweighed": f"<form>{ARTICLE_HTML}</form><div id=comments>{COMMENT_HTML * 9}</div>",
    "labelled adverts": f"""<article>{ARTICLE_HTML}<ins class=adsbygoogle>{COMMENT_TEXT}</ins>
        <div aria-label=Advertisement>{COMMENT_HTML}</div><div role=alertdialog>{COMMENT_HTML}</div>""",
    "advert in a paragraph": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class=ad300x250>Buy
        <b>now</b></span><p><span class=adSlot>Sale</span>Again.<p>{SECOND_PARAGRAPH}</article>""",
    "generated names": f"""<article><h1>Flood</h1><p id=4ad1>{FIRST_PARAGRAPH}<p><i class=x7ad>Again.</i>
        <p class=css-1nav3>{SECOND_PARAGRAPH}<div class=col2Sidebar>{COMMENT_HTML}</div></article>""",
    "anchored title": f"<article><h1><span id=Advertising>Flood</span></h1>{BODY_HTML}</article>",
    "boxed paragraphs": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</div>
        <div><p>Again.</div><div><p>{SECOND_PARAGRAPH}</div></div>""",
    "sections": f"""<div class=post><section><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Again.</section>
        <section><p>{SECOND_PARAGRAPH}</section></div>""",
    "unclosed header": f"<header><ul>{NAV_LINKS_HTML}</ul><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}",
}


@pytest.fixture(scope="module")
def fitted(spark, sample_tables):
    return fit_block_classifier(spark.read.parquet(f"{sample_tables}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted):
    for weights in (PRIOR_WEIGHTS, fitted):
        assert (
            extract_page_text(LAYOUTS[layout], weights)
            == f"Flood\n{FIRST_PARAGRAPH}\nAgain.\n{SECOND_PARAGRAPH}"
        )


def test_preserves_lists_and_tables_in_article(fitted):
    page = f"<article><p>{FIRST_PARAGRAPH}<ul>{'<li>ab' * 30}</ul><table>{'<tr><td>1<td>2' * 30}"
    assert extract_page_text(page, fitted).split("\n") == [
        FIRST_PARAGRAPH,
        *["ab"] * 30,
        *"12" * 30,
    ]


def test_classifier_generalizes_to_pages_without_semantic_tags(spark):
    verse = "".join(f"<div>{word}</div>" for word in "A rose is a rose".split())
    training_rows = [
        (f"<article>{verse}</article><footer><p>{n} {COMMENT_TEXT}</footer>",)
        for n in range(20)
    ]
    pages = create_local_df(spark, [*training_rows, (None,)], "html string")
    unlabeled_page = f"<div>{verse * 10}</div><div><p>{COMMENT_TEXT}</div>"
    assert "rose" not in extract_page_text(unlabeled_page)
    weights = fit_block_classifier(pages)
    assert (
        extract_page_text(unlabeled_page, weights).split()
        == "A rose is a rose".split() * 10
    )
    single_class_df = create_local_df(
        spark, [(f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}",)], "html string"
    )
    assert (
        fit_block_classifier(single_class_df)
        == fit_block_classifier(pages.limit(0))
        == PRIOR_WEIGHTS
    )


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p><a href=/map>See the map</a></p><p>{SECOND_PARAGRAPH}</p></div>"
    assert (
        extract_page_text(page) == f"{FIRST_PARAGRAPH}\nSee the map\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(page, smoothness=0)
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_strips_markup_and_decodes_character_references_once():
    page = """<ARTICLE><p title="a > b">Fish &amp;amp;\n <i>ch</i>ips&#33;<br>1 < 2<!-- <p>no -->
        <script>let end = "</p>";</script><style>p {}</style></div> &eacute;<p>Cut <a href='x"""
    assert extract_page_text(page) == "Fish &amp; chips! 1 < 2 é\nCut"


def test_decodes_numeric_character_references_of_any_length():
    page = f"<article><p>&#{'0' * 5000}65;&#{'1' * 5000};&#x{'f' * 5000};&#000;&#128512"
    assert extract_page_text(page) == "A\ufffd\ufffd\ufffd\U0001f600"


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]

        def compute_cost(labels):
            unary_cost = sum(
                abs(t) for t, label in zip(terminals, labels) if label != (t > 0)
            )
            return unary_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        assert compute_cost(solve_min_cut(terminals, edges)) == min(
            map(compute_cost, product([0, 1], repeat=7))
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <p> </p> <li> <a <!-- <svg> <td> =' & &#0; x html".split()
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for page in stored(sample_tables, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, sample_tables), expected)


def test_handles_edge_case_pages(spark):
    text_by_html = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "<p>\U0001f600 ok.": "\U0001f600 ok.",
    }
    text_by_html["<div>" * 20_000 + FIRST_PARAGRAPH] = FIRST_PARAGRAPH
    text_by_html[f"<p>{FIRST_PARAGRAPH}" * 20_000] = "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    input_rows = [(None, page, "old") for page in text_by_html] * 2
    pages = with_conflicting_columns(
        create_local_df(spark, input_rows, "url string, html string, text string")
    )
    result_df = extract_main_text(pages).select("text", "n_chars")
    assert_rows_equal(
        result_df, [(text, len(text)) for text in text_by_html.values()] * 2
    )
    assert rows(extract_main_text(pages.limit(0))) == []
