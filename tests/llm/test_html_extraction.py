"""Tests for HTML main-text extraction. All pages here are synthetic."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storkline.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    fit_to_markup,
    main_text,
)
from storkline.llm.min_cut import source_side
from tests.llm.support import make_prose
from tests.support import assert_rows_equal

ONE = make_prose(1, 50)
TWO = make_prose(2, 40)
OTHER = make_prose(3, 30)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Of.</p><p>{TWO}</p>"
ARTICLE = f"Title\n{ONE}\nOf.\n{TWO}"
LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1>{OTHER}</header><nav>{LINKS}</nav><main><article>{BODY}
        </article><p>{OTHER}</p></main><aside><article><p>{OTHER}</p></article></aside><footer>{OTHER}</footer>""",
    "classes": f"""<div id="cookieNotice">{OTHER}</div><div class="post-body">{BODY}</div><div class="side-bar">{OTHER}
        </div><div id="comments">{f"<div><p>{OTHER}</p></div>" * 20}</div>""",
    "bare divs": f"""<div>{LINKS}</div><div>{OTHER}</div><div>{BODY}</div>
        <div>{f"<div><b>Ann</b><p>{OTHER}</p></div>" * 3}</div><div>&copy; Site. All rights reserved.</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><b>Title</b><br><br>{ONE}<br>Of.<br>{TWO}<td>Buy more things today.
        <tr><td>&copy; Site</table>""",
    "wrapped in a form": f"""<body class="sidebar-left"><form><div class="nav">{LINKS}</div><div>{BODY}</div>
        <button>Send</button></form>""",
    "furniture inside": f"""<article class="post tag-cookies"><header><h1>Title</h1><p>By Ann</p></header><p>{ONE}</p>
        <div class="ad-slot">{OTHER}</div><section><p>Of.</p><form><label>Mail</label><input></form><p>{TWO}</p>
        </section>{LINKS}<p><span class="share">Share this.</span></p><section class="comments"><article>{OTHER}
        </article></section></article>""",
    "unclosed tags": f"""<head><script>var t="</p><p>x";</script><style>p{{}}</style><body><!-- <p>no</p> --><![x]>
        <article><h1>Title<p><b>{ONE}<br><p>O<svg><g>icon</g></svg><i>f</b>.</span><p hidden>gone
        <p style="display: none">gone<p>{TWO}""",
    "nothing but the article": BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_link_between_paragraphs_and_drops_isolated_link():
    link = '<p><a href="/x">See the full report</a></p>'
    assert (
        main_text(f"<article><p>{ONE}</p>{link}<p>{TWO}</p></article>")
        == f"{ONE}\nSee the full report\n{TWO}"
    )
    assert main_text(f"<article>{link}</article>") == ""


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<!",
                "[",
                "--",
                "&",
                "#",
                " ",
                "p",
                "a",
                "li",
                "h1",
                "svg",
                "td",
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert "\n\n" not in main_text("".join(fragments))


@given(st.lists(st.integers(-20, 20), min_size=2, max_size=7), st.data())
def test_min_cut_matches_brute_force(terminal, data):
    node = st.integers(0, len(terminal) - 1)
    edges = [
        edge
        for edge in data.draw(st.lists(st.tuples(node, node, st.integers(0, 15))))
        if edge[0] != edge[1]
    ]

    def cut_cost(labels):
        unary_cost = sum(
            abs(capacity)
            for capacity, label in zip(terminal, labels)
            if label != (capacity > 0)
        )
        return unary_cost + sum(
            capacity for src, dst, capacity in edges if labels[src] != labels[dst]
        ), sum(labels)

    assert cut_cost(source_side(terminal, edges)) == min(
        map(cut_cost, product([False, True], repeat=len(terminal)))
    )


def test_extracts_full_text_for_every_row(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{OTHER}</nav>", ""),
        ("just text", "just text"),
        *[("<p> a &amp;\n\t&lt;b&gt;&nbsp; &#233;&#x1F600; </p>", "a & <b> é😀")] * 2,
        ("<div>" * 5000 + "deep", "deep"),
        (
            f"<article>{'<p>Again.</p>' * 20_000}</article>",
            "\n".join(["Again."] * 20_000),
        ),
    ]
    pages = spark.createDataFrame(
        pa.table({"html": [html for html, _ in cases], "text": [0] * len(cases)})
    )
    assert_rows_equal(extract_main_text(pages), cases)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_weights_fitted_on_labelled_pages_keep_link_lists(spark):
    html = f"<article>{BODY}{LINKS}</article>"
    text = "\n".join([ARTICLE, *(f"Section {n}" for n in range(5))])
    pages = spark.createDataFrame(
        pa.table({"html": [html] * 30 + [None], "text": [text] * 30 + [None]})
    )
    assert (main_text(html), main_text(html, fit_block_weights(pages))) == (
        ARTICLE,
        text,
    )


def test_weights_fitted_on_markup_generalize_to_unseen_layouts(spark, sample_dir):
    weights = fit_to_markup(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    title_outside_article = f"<main><h1>Title</h1><article><p>{ONE}</p><p>Of.</p><p>{TWO}</p></article></main>"
    assert weights != DEFAULT_WEIGHTS
    assert {
        main_text(html, weights) for html in (*LAYOUTS.values(), title_outside_article)
    } == {ARTICLE}


def test_fit_ignores_duplicates_and_pages_without_semantic_markup(spark):
    def fit_weights(*pages):
        return fit_to_markup(
            spark.createDataFrame(
                [(page, 0) for page in pages], "html string, page int"
            )
        )

    assert (
        fit_weights() == fit_weights(None, "", LAYOUTS["bare divs"]) == DEFAULT_WEIGHTS
    )
    assert (
        fit_weights(LAYOUTS["semantic"])
        == fit_weights(*[LAYOUTS["semantic"]] * 5)
        != DEFAULT_WEIGHTS
    )
