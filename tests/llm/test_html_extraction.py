"""Test HTML block segmentation and main-content extraction with the BiLSTM labeller."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, df_from_tuples, collect_values
from tracklytics.llm.html_blocks import leaf_blocks
from tracklytics.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
    page_main_texts,
)
from tracklytics.llm.lstm import BiLstm
from tracklytics.llm.tables import read_pages

# The pages and reader comments in this file are synthetic.
PARAGRAPHS = [
    "The harbour was rebuilt over three summers, and the first ferry came back last week.",
    "Short one.",
    "Fishermen say that the new wall keeps out the swell, though the mooring fees have doubled.",
]
ARTICLE_HTML = "<h1>A new harbour</h1>" + "".join(
    f"<p>{text}</p>" for text in PARAGRAPHS
)
ARTICLE_TEXT = "\n".join(["A new harbour", *PARAGRAPHS])
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 4 + "</ul>"
COMMENT_HTML = (
    "<p>I was there on Sunday and found it all much nicer than the old one, thanks.</p>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{COMMENT_HTML}</aside><section id=comments>{COMMENT_HTML * 5}</section></article></main>
        <form><label>Your address</label></form><footer>All rights reserved.</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-notice">We use cookies.</div>
        <div id="mainMenu">{LINKS_HTML}</div><div class="post-body tag-social">{ARTICLE_HTML}
        <div class="ad">Buy boats</div></div><div class=sidebar>{COMMENT_HTML}</div>""",
    "bare": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<p>Imprint</p></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Contact</a></table>",
    "wrapped": f"<form><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{COMMENT_HTML}</footer></form>",
    "fragment": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir) -> BiLstm:
    return fit_block_labeller(read_pages(spark, sample_dir))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<P>a <b>b</b>c\n\t d<p>e</P>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp;&nbsp;&#233;&#x1F600; &am", ["<p> &amp; é😀 &am"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            "<title>t</title><script>'</p>'</SCRIPT >a<style>p{}</style><!-- <p>x -->b",
            ["ab"],
        ),
        ("<p title='a > b' it's>1 < 2 <3</div></p>", ["1 < 2 <3"]),
        ("a<p class='cut", ["a"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("<a " * 50_000, []),
    ],
    ids=range(10),
)
def test_leaf_blocks(markup, texts):
    assert [block.text for block in leaf_blocks(markup)] == texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(labeller, layout):
    assert predict_main_texts(pa.array([LAYOUTS[layout]]), labeller).to_pylist() == [
        ARTICLE_TEXT
    ]


def test_extracts_edge_case_pages_without_shuffle(spark, labeller):
    long_page = f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML * 3000}</article><footer>End</footer>"
    html_pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "<article>é😀</article>",
        long_page,
        ARTICLE_HTML,
        ARTICLE_HTML,
    ]
    pages_df = with_conflicting_columns(
        df_from_tuples(spark, enumerate(html_pages), "page_id long, html string"),
        "text",
    )
    extracted_df = extract_main_text(pages_df, labeller)
    expected_texts = [
        "",
        "",
        "",
        "é😀",
        "\n".join([ARTICLE_TEXT] * 3000),
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    expected = [(n, text, len(text)) for n, text in enumerate(expected_texts)]
    assert collect_values(extracted_df, "page_id", "text", "n_chars") == expected
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_fit_on_empty_input_returns_usable_labeller(spark):
    pages_df = df_from_tuples(spark, [], "html string")
    labeller = fit_block_labeller(pages_df)
    assert extract_main_text(pages_df, labeller).collect() == []
    assert predict_main_texts(
        pa.array([LAYOUTS["semantic"]]), labeller
    ).to_pylist() == [ARTICLE_TEXT]


def test_page_main_texts_returns_article_text(spark, large_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].split("<p>")
        block_words = (
            html.unescape(re.sub("<.*?>", " ", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = collect_values(read_pages(spark, large_dir), "page_id", "url", "html")
    actual = collect_values(page_main_texts(spark, large_dir), "page_id", "url", "text")
    assert actual == [
        (page_id, url, extract_article_text(markup)) for page_id, url, markup in pages
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm.initial(3, 2, rng)
    offsets = np.array([0, 4, 4, 5, 11])
    features = rng.normal(0, 5, (11, 3))
    labels = rng.random(11)
    weights = rng.random(11)

    def compute_loss() -> float:
        logits = model.logits(features, offsets)
        return weights @ (np.logaddexp(0, logits) - labels * logits)

    gradients = model.gradients(features, offsets, labels, weights)
    for param, gradient in zip(model.parameters, gradients, strict=True):
        delta = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_logits_use_bidirectional_context_within_page_only():
    rng = np.random.default_rng(0)
    model = BiLstm.initial(3, 4, rng)
    features = rng.normal(0, 5, (8, 3))
    logits_before = model.logits(features, np.array([0, 5, 8]))
    features[2] += 1
    changed = model.logits(features, np.array([0, 5, 8])) != logits_before
    assert changed.tolist() == [True] * 5 + [False] * 3
