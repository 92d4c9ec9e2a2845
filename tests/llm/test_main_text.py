"""Tests for the LSTM block labeller, using synthetic pages with layouts not seen in training."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from spindrift.llm import lstm, queries
from spindrift.llm.main_text import BlockLabeller, extract_main_text, train_labeller
from spindrift.llm.page_blocks import Page
from spindrift.llm.page_examples import generate_synthetic_page
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Placeholders {0} to {3} are main text; {x} and {y} are boilerplate.
LAYOUTS = {
    "semantic": """<header><a href=/>Site</a><p>{x}</p></header><div id=cookieBar><p>{y}</p>
        <button>OK</button></div><main><article><h1>{0}</h1><p>{1}<aside>{y}</aside><p>{2}</p>
        <div class="adSlot top">{x}</div><ul><li>{3}</ul></article><section id=comments>
        <h2>Talk</h2><article><p>{y}</p></article><article><p>{y} {y}</p></article></section></main>
        <footer>{x}</footer>""",
    "named": """<div id=page><div class=topnav><a href=a>A</a> <a href=b>B</a></div><div class=cols>
        <div class=leftSidebar><h3>More</h3><p>{y}</p></div><div class=blogpost><h1>{0}</h1>
        <div class=postText><p>{1}</p><div class=sponsored><p>{y}</p></div>
        <p>{2}</p><p>{3}</p></div></div>
        <div class=commentlist><div><p>{y}</p></div></div></div><div class=footer>{x}</div>""",
    "unnamed": """<div class=x1><a href=a>A</a><a href=b>B</a><a href=c>C</a></div><div class=x2>{x}
        </div><div class=x3><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>
        <div class=x4><h3>Said</h3>
        <div class=x5><b>ana</b><p>{y}</p></div><div class=x5><b>bo</b><p>{y}</p></div></div>
        <div class=x6>{x}</div>""",
    "table": """<table><tr><td><a href=a>A</a><br><a href=b>B</a><td><h1>{0}</h1><p>{1}<p>{2}<p>{3}
        <tr><td colspan=2><a href=c>Imprint</a> &copy; {x}</table>""",
    "bare": "<h1>{0}</h1><p>{1}</p><form><label>{x}</label><input></form><p>{2}</p><p>{3}</p>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir) -> BlockLabeller:
    return train_labeller(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), sample_pages=100
    )


def extract_article_text(page_html: str) -> str:
    article_html = re.search(r"<article>(.*)</article>", page_html, re.S)[1]
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article_html)).split())


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(4, 3, rng).items()
    }
    features = rng.normal(size=(12, 4))
    grad_output = rng.normal(size=12)
    for name, gradient in lstm.forward_pass(weights, features, lengths)[1](
        grad_output
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        output_plus, output_minus = (
            lstm.forward_pass(
                weights | {name: weights[name] + delta}, features, lengths
            )[0]
            for delta in (perturbation, -perturbation)
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            grad_output @ (output_plus - output_minus) / 2, rel=1e-5
        ), name


def test_lstm_is_bidirectional_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 3])
    weights = lstm.init_weights(4, 8, rng)
    features = rng.normal(size=(10, 4))
    baseline = lstm.forward_pass(weights, features, lengths)[0]
    for index in (2, 6):
        perturbed = lstm.forward_pass(
            weights, features + (np.arange(10) == index)[:, None], lengths
        )[0]
        assert np.flatnonzero(abs(perturbed - baseline) > 1e-12).tolist() == [
            2,
            3,
            4,
            5,
            6,
        ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>un<b>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>c -->ok",
            ["ok"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp; a &\n\t b</p>",
            ["<b> &amp; ééé a & b"],
        ),
        ("a<div>b</span></section><div>c</div>d</div>e", list("abcde")),
        (
            "<svg><title>t</title><text>x</text></svg><![odd]><P TITLE='>'>1 < 2",
            ["1 < 2"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "unshown", "references", "stray ends", "odd markup", "deep"],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(labeller, layout):
    def make_text(n_words: int, seed: int) -> str:
        return " ".join(prose(n_words, seed).split())

    main_blocks = [
        [make_text(n_words, 10 * i + n_words) for n_words in (7, 60, 45, 12)]
        for i in range(20)
    ]
    pages = [
        LAYOUTS[layout].format(*blocks, x=make_text(8, -i), y=make_text(35, -i))
        for i, blocks in enumerate(main_blocks)
    ]
    assert labeller.main_texts(pages) == list(map(" ".join, main_blocks))


def test_accuracy_on_held_out_random_layouts(labeller):
    rng = random.Random(99)
    texts = [prose(5 + seed % 90, seed) for seed in range(300)]
    pages, labels = zip(*(generate_synthetic_page(texts, rng) for _ in range(300)))
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) > 0.98
    )


def test_handles_edge_case_rows(spark, labeller):
    paragraphs = [" ".join(prose(20, seed).split()) for seed in range(5000)]
    text_by_html = {
        f"<nav>Home</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Bye": " ".join(
            paragraphs
        ),
        "<nav><a href=/>Only a menu</a></nav>": "",
        paragraphs[0]: paragraphs[0],
        "": "",
        None: "",
    }
    rows = [
        (None, None, None),
        *[(page_id, "url", page) for page_id, page in enumerate(text_by_html)] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    ).withColumnRenamed("size", "text")
    expected = to_sorted_tuples(
        (page_id, text_by_html[page], len(text_by_html[page]))
        for page_id, _, page in rows
    )
    assert (
        to_sorted_tuples(
            extract_main_text(pages_df, labeller), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        extract_main_text(pages_df, train_labeller(pages_df, layouts=20)).collect()
        == []
    )


def test_query_extracts_article_text(spark, sample_dir):
    result_df = queries.page_main_text(spark, sample_dir)
    corpora.assert_single_pass(result_df)
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (*row, len(row[2])) for row in expected
    )
