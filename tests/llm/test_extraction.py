"""Test browser-like block parsing, the CRF against brute force, and main text extraction on unseen pages."""

from __future__ import annotations

import random
import re
from html import unescape
from itertools import compress, product

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_PAGES, PAGES_SCHEMA, generate_text
from tests.llm.written_pages import LAYOUTS, build_labelled_page
from tests.support import collect_sorted_tuples
from touchmark.llm.extraction import (
    Crf,
    extract_main_text,
    labelled_pages,
    train_extractor,
)
from touchmark.llm.extraction.blocks import Page, join_blocks
from touchmark.llm.extraction.crf import Chain, NegativeLogLikelihood, fit_crf
from touchmark.llm.extraction.features import extract_block_features
from touchmark.llm.queries import page_main_texts, read_table

LABELLED_PAGES_SCHEMA = "html string, main_text string"


def labelled_page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    """Generate an (html, main_text) pair, with or without semantic markup, whose comments resemble the article."""
    rng = random.Random(seed)

    def random_text(max_words: int) -> str:
        return generate_text(rng.getrandbits(30), rng.randint(3, max_words))

    main_blocks = [
        random_text(8),
        *(random_text(60) for _ in range(paragraphs or rng.randint(1, 7))),
    ]
    body = [f"<p>{paragraph}" for paragraph in main_blocks[1:]]
    body.insert(
        rng.randint(0, len(body)),
        f"<div class=shop>{random_text(20)}</div>" * rng.randint(0, 1),
    )
    article = rng.choice(["<article>{}</article>", "<div>{}</div>"]).format(
        f"<h1>{main_blocks[0]}</h1>{''.join(body)}"
    )
    comments = "".join(
        f"<div class=voice><p>{random_text(60)}</p></div>"
        for _ in range(rng.randint(0, 4))
    )
    return (
        f"<ul><li><a href=/>{random_text(3)}</a></ul>{article}{comments}<div>&copy; {random_text(9)}</div>",
        "\n\n".join(main_blocks),
    )


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(labelled_page, range(150)), (None, ""), ("<p>unlabelled", None)]
    return train_extractor(
        spark.createDataFrame(pages, LABELLED_PAGES_SCHEMA).coalesce(2), max_chains=120
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p> a\n<b>b</b>c<br>d&nbsp;&amp;lt; &#x41;</p>tail",
            ["a bc d &lt; A", "tail"],
        ),
        (
            "<title>t</title><SCRIPT>'</p>'</script ><p>a<!-- <p>no -->b<style>p{}</style>c",
            ["abc"],
        ),
        ("<div title='a>b'>one<p>two</div></span></div>1 < 2", ["one", "two", "1 < 2"]),
        ("<![if odd]><?xml?><p>a<svg/>b<button>c", ["abc"]),
        ("<p>a<script>never closed", ["a"]),
        ("<p>a<script>write('<script ')</script>b", ["ab"]),
        ("<p>a<svg><svg/><svg>x</svg>y</svg>b<video>z</video>c", ["abc"]),
        ("<p>a<object><object>x</object>b<object>y</object>c", ["abc"]),
        (
            "<p><code>a <i class=comment># b</i></code> c<pre><i class=comment>d</i> e",
            ["a # b c", "d e"],
        ),
        ("", []),
    ],
)
def test_splits_html_into_blocks(html, texts):
    assert [block.text for block in Page(html).blocks] == texts


def test_blocks_split_at_inline_boilerplate_can_be_rejoined():
    page = Page(
        "<p>a <span class=ad>b<span>c</span>d</span> <i hidden>e</i>f<p><ins class=ad>g<p>h</ins>i"
    )
    assert [block.text for block in page.blocks] == [*"abcdefg", "hi"]
    assert join_blocks(page.blocks) == "a bcd ef\n\ng\n\nhi"
    assert (
        join_blocks(block for block in page.blocks if block.element.tag == "p")
        == "a f\n\nhi"
    )


def test_omitted_end_tags_do_not_nest():
    page = Page("<ul><li><p>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p>f<p>g")
    assert [block.element.parent.tag for block in page.blocks] == [
        "li",
        "ul",
        "tr",
        "tr",
        "tr",
        "html",
        "html",
    ]


def test_end_tags_close_any_heading_level_and_respect_table_scope():
    page = Page("<div><h1>a</h2><p>b<table><tr><td>c</div><td>d</table><p>e</div><p>f")
    assert [block.element.parent.tag for block in page.blocks] == [
        "div",
        "div",
        "tr",
        "tr",
        "div",
        "html",
    ]


@pytest.mark.parametrize(
    "piece",
    [
        *(
            "<div class=a>x",
            "<nav>x",
            "<b class=ad>x",
            "<a ",
            "<!--",
            "</p>",
            "<button>",
            '<p a="',
            "&#1111",
        ),
        *("<svg><svg></svg>", "<div><table></div>x"),
    ],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    page = Page("&#" + "1" * 5000 + piece * 20_000)
    assert len(extract_block_features(page)) == len(page.blocks) > 0


def test_likelihood_gradient_and_decoding_match_brute_force():
    chains = [
        Chain(["ab", "b", "c", "ac", "a"], [0, 1, 0, 1, 1], [1, 1, 0, 0, 1]),
        Chain(["c"], [0], [1]),
    ]
    nll = NegativeLogLikelihood(chains)
    for weights in np.random.default_rng(1).normal(size=(10, 11)):
        crf = Crf(dict(zip("abc", weights)), weights[3:].reshape(2, 2, 2).tolist())

        def score(chain: Chain, labels, crf: Crf = crf) -> float:
            transition_score = sum(
                crf.transitions[edge][a][b]
                for edge, a, b in zip(chain.edges[1:], labels, labels[1:])
            )
            return transition_score + sum(
                crf.weights[name]
                for step in compress(chain.features, labels)
                for name in step
            )

        expected = 0
        for chain in chains:
            scores = {
                labels: score(chain, labels)
                for labels in product((0, 1), repeat=len(chain.labels))
            }
            expected += np.logaddexp.reduce(list(scores.values())) - score(
                chain, chain.labels
            )
            assert tuple(crf.decode(chain.features, chain.edges)) == max(
                scores, key=scores.get
            )
        loss, gradient = nll(weights)
        assert loss == pytest.approx(expected)
        numerical_gradient = [
            (nll(weights + delta)[0] - loss) / 1e-7 for delta in 1e-7 * np.eye(11)
        ]
        np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def test_crf_infers_ambiguous_label_from_neighbours():
    crf = fit_crf(
        [
            Chain(["a", "x", "a"], [1] * 3, [1] * 3),
            Chain(["b", "x", "b"], [1] * 3, [0] * 3),
        ]
        * 20
    )
    assert [
        crf.decode(features, [1] * 3) for features in (["a", "x", "a"], ["b", "x", "b"])
    ] == [[1] * 3, [0] * 3]


def test_extracts_main_text_from_unseen_pages(spark, model):
    pages = spark.createDataFrame(
        [labelled_page(seed) for seed in range(1000, 1200)], LABELLED_PAGES_SCHEMA
    ).coalesce(2)
    assert extract_main_text(pages, model).filter("text = main_text").count() >= 196


def test_handles_edge_case_pages(spark, model):
    rows = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        *[labelled_page(1)] * 2,
        labelled_page(2, paragraphs=5000),
    ]
    pages = (
        spark.createDataFrame(rows, LABELLED_PAGES_SCHEMA)
        .coalesce(1)
        .selectExpr("*", "'mine' AS text", "'mine' AS blocks")
    )
    extracted = extract_main_text(pages, model)
    assert collect_sorted_tuples(
        extracted.selectExpr("text = main_text", "blocks")
    ) == [(True, "mine")] * len(rows)
    assert set(
        collect_sorted_tuples(
            extract_main_text(pages, train_extractor(pages.limit(0))), "text"
        )
    ) == {("",)}
    assert extract_main_text(pages.limit(0), model).isEmpty()


@pytest.fixture(scope="module")
def general_model(spark, sample):
    return train_extractor(labelled_pages(read_table(spark, sample, "pages")))


def test_extracts_handwritten_pages_exactly(spark, general_model):
    rows = [(name, *build_labelled_page(name)) for name in LAYOUTS]
    pages = spark.createDataFrame(
        rows, f"name string, {LABELLED_PAGES_SCHEMA}"
    ).coalesce(1)
    assert dict(
        collect_sorted_tuples(extract_main_text(pages, general_model), "name", "text")
    ) == {row[0]: row[2] for row in rows}


def test_generalizes_to_unseen_synthetic_layouts(spark, large_sample, general_model):
    unseen = labelled_pages(
        read_table(spark, large_sample, "pages").filter("page_id >= 250"), 100
    )
    pairs = collect_sorted_tuples(
        extract_main_text(unseen, general_model), "text", "main_text"
    )
    actual_blocks, expected_blocks = (
        {
            (page, block)
            for page, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in zip(*pairs)
    )
    assert len(actual_blocks & expected_blocks) > 0.98 * max(
        len(actual_blocks), len(expected_blocks)
    )


def test_sample_main_texts_match_regex_article_extraction(spark, sample):
    def extract_article(html: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = collect_sorted_tuples(read_table(spark, sample, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert collect_sorted_tuples(page_main_texts(spark, sample)) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_returns_text_for_every_input_page(spark, tmp_path, rows):
    spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    extracted = page_main_texts(spark, str(tmp_path)).filter("n_chars = length(text)")
    assert collect_sorted_tuples(extracted, "page_id", "url") == [
        row[:2] for row in rows
    ]
