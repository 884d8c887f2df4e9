"""Test main-text extraction on hand-written pages whose layouts are not in the training sample."""

import html
import re

import numpy as np
import pytest

from orderloom.llm import main_text, queries
from orderloom.llm.main_text.extraction import extract_main_texts
from orderloom.llm.main_text.leaves import read_leaves
from orderloom.llm.main_text.lstm import BiLstm
from tests.llm.support import prose, with_clashing_columns
from tests.support import create_df, tuples

PAGE_SCHEMA = "page_id bigint, html string"
TITLE, FIRST, SECOND, OTHER = (
    prose(seed, n_words) + "." for seed, n_words in enumerate([6, 50, 35, 30])
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a?b>c">World</a><li><a href=/s>Sport</a></ul>'
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND} <a href=x>A link</a> ends it.</p><p>Yes.</p>"
EXPECTED_TEXT = f"{TITLE}\n{FIRST}\nPart two\n{SECOND} A link ends it.\nYes."
LAYOUTS = {
    "semantic": f"""
        <header><h1>Daily</h1><nav>{MENU_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}<aside><p>{OTHER}</p></aside></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <form><label>Search</label></form><footer><p>{OTHER}</p></footer>""",
    "named": f"""
        <div class="cookieBar">{OTHER}</div><div id="menu">{MENU_HTML}</div>
        <div class="wrap"><div class="entry-text">{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</p></div></div>
        <div class="comment-list"><div><b>Ann</b><p>{OTHER}</p></div></div>""",
    "bare": f"""
        <div class="x1">{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3"><h3>More</h3>{MENU_HTML}</div><div>&copy; Daily</div>""",
    "unknown names": f"""
        <div class="k1"><p>{OTHER}</p></div><article>{ARTICLE_HTML}</article>
        <div class="k2"><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div>""",
    "qualified names": f"""
        <div class="site-header">{MENU_HTML}</div><div class="post tag-social has-comments">{ARTICLE_HTML}</div>
        <div class="widget-area"><div class="widget-content"><p>{OTHER}</p></div></div>""",
    "comments with a body": f"""
        <article>{ARTICLE_HTML}</article>
        <ol class="commentlist"><li><div class="content"><p>{OTHER}</p><p>{OTHER}</p></div></ol>""",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><aside><article><h3>Next</h3><p>{OTHER}</p></article></aside></main>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div>&copy; 2020 Daily</div>",
}


@pytest.fixture(scope="module")
def model(session, small_dir):
    return main_text.train(queries.read_table(session, small_dir, "pages"))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm.random(5, 3, rng, np.float64)
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def compute_loss(weights: BiLstm) -> float:
        logits = weights.logits(weights.embed(features), offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in network.gradient(features, offsets, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=grad.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-5
        )


def test_context_is_bidirectional_and_does_not_cross_sequences():
    rng = np.random.default_rng(1)
    network = BiLstm.random(5, 3, rng, np.float64)
    embedded = rng.normal(size=(8, 3))
    offsets = np.array([0, 5, 8])
    perturbed = embedded + (np.arange(8) == 2)[:, None]
    assert (
        network.logits(embedded, offsets) != network.logits(perturbed, offsets)
    ).tolist() == [True] * 5 + [False] * 3


def test_html_parsing_matches_browser_behavior():
    page = (
        "<TITLE>t</TITLE><script>a='</p>'</script><!-- <p>c -->"
        "<P title='>'>1 < 2<b>&amp;lt;</b> <i>&#x1F4E6;<svg/>z<style>p{"
    )
    assert [leaf.text for leaf in read_leaves(page)] == ["1 < 2", "&lt; ", "📦", "z"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert extract_main_texts(
        [
            f"<html><head><title>Daily</title></head><body>{LAYOUTS[layout]}</body></html>"
        ],
        model,
    ) == [EXPECTED_TEXT]


def test_short_article_keeps_h2_title(model):
    page = f"<nav>{MENU_HTML}</nav><article><header><h2>{TITLE}</h2></header><p>{FIRST}</p></article><footer>x</footer>"
    assert extract_main_texts([page], model) == [f"{TITLE}\n{FIRST}"]


def test_handles_edge_case_pages(session, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (LAYOUTS["bare"], EXPECTED_TEXT),
        (LAYOUTS["bare"], EXPECTED_TEXT),
    ]
    cases += [
        (
            "<article><p> a\n\t<b>b</b>c&nbsp;&lt;é📦<br>d<p>e<a href='",
            "a bc <é📦\nd\ne",
        )
    ]
    cases += [
        (
            f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST}' * 5_000}</article><footer>x</footer>",
            "\n".join([FIRST] * 5_000),
        )
    ]
    cases += [("<div>" * 20_000 + f"<article>{ARTICLE_HTML}", EXPECTED_TEXT)]
    pages_df = with_clashing_columns(
        create_df(session, PAGE_SCHEMA, [(None, page) for page, _ in cases])
    )
    assert tuples(main_text.extract(pages_df, model), "text", "n_chars") == [
        (text, len(text)) for _, text in cases
    ]


def test_extracts_exact_article_text_from_other_sample_pages(
    session, model, medium_dir
):
    for page, text in tuples(
        main_text.extract(queries.read_table(session, medium_dir, "pages"), model),
        "html",
        "text",
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        assert text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )


def test_training_on_empty_input_returns_usable_model(session):
    empty_df = create_df(session, PAGE_SCHEMA, [])
    baseline_model = main_text.train(empty_df)
    assert extract_main_texts([LAYOUTS["semantic"]], baseline_model) == [EXPECTED_TEXT]
    assert main_text.extract(empty_df, baseline_model).isEmpty()
