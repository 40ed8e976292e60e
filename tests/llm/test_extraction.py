from __future__ import annotations

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import PAGES_SCHEMA, prose, table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.dom import Forest
from tillhouse.llm.extraction import (
    content_marginals,
    extract_text,
    fit_extractor,
    starter_model,
)
from tillhouse.llm.starter_pages import generate_synthetic_pages
from tillhouse.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    STATES,
    Evidence,
    TreeModel,
    Trees,
)

TITLE = prose("title", 6)
FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose("other", 30)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
)

# Layouts written independently of the training layouts. Each contains the same article.
LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{ARTICLE_HTML}</article><section id=comments><h2>Replies</h2>
        {f"<article><p>{OTHER}</p></article>" * 30}</section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "names": f"""<div id="cookieBar">{OTHER}</div><div id="wrapper"><div id="topNav">{LINKS}</div>
        <div class="col post-body">{ARTICLE_HTML}</div><div class="col sidebar"><p>{OTHER}</div>
        <ol class="comment-list"><li><b>Someone</b><p>{OTHER} {OTHER} {OTHER} {OTHER}</ol></div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div></div><div>&copy; 2020 Someone</div>""",
    "unnamed boilerplate": f"""<div class=a1>{OTHER} <a href=/>More</a></div><div class=a2>
        <div class=a3>{ARTICLE_HTML}</div><div class=a4>{f"<div><b>Someone</b><p>{OTHER}</div>" * 6}</div>
        </div><div class=a5><p>{OTHER}</p><ul>{LINKS}</ul></div>""",
    "misleading names": f"""<div class=sidebar-right><div class="post comments-open">{ARTICLE_HTML}</div>
        <div class=side><p>{OTHER}</p></div></div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Site</a><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}
        <tr><td colspan=2>&copy; Someone | <a href=/about>About</a></table>""",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><aside>{OTHER}</aside><p>{SECOND}</p>
        <form><p>{OTHER}</p><input></form><div class="comments"><p>{OTHER}</p></div></article>""",
    "roles": f"""<div role="banner">{OTHER}</div><div role="main">{ARTICLE_HTML}</div>
        <div role="complementary">{OTHER}</div><div role="contentinfo">{OTHER}</div>""",
    "in a form": f"<form><input type=hidden><nav>{LINKS}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
}


def extract_blocks(html: str) -> list[str]:
    forest = Forest()
    forest.add_page(html)
    return [text for text in forest.texts if text]


def extract_content_blocks(html: str) -> list[str]:
    [page] = content_marginals(starter_model(), [html])
    return [text for text, marginal in page if marginal > 0.5]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<P>a \n b<b>c</b><p>&lt;d&gt; &amp;amp; &#233;&#x21;&copy",
            ["a bc", "<d> &amp; é!©"],
        ),
        (
            '<title>t</title><script>x="</p>"</script>a<style>p{}</style>b<!-- <p>c -->',
            ["ab"],
        ),
        ("<p>a<br>b<br> <br/>c", ["a b", "c"]),
        ('<div title="a > b">1 < 2 <3</div>tail', ["1 < 2 <3", "tail"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></p>e", list("abcde")),
        (
            '<p hidden>a</p><p class="is hidden">b<span style="display: none">c</span>',
            ["b"],
        ),
        (
            "<p>a<span hidden><span>b</span>c</span>d<svg/>e<svg><text>f</text></svg>",
            ["ade"],
        ),
        pytest.param(
            f"a&#{'9' * 5_000};b&#xD800;", ["a\ufffdb\ufffd"], id="no such characters"
        ),
        ("<p>a<script>never closed", ["a"]),
        ('<p>a<a href="cut off', ["a"]),
    ],
)
def test_parses_html_into_text_blocks(html, expected):
    assert extract_blocks(html) == expected


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('< > / <p> </p> <div <td> <a href= <svg> <!-- " = & x'.split())
    )
)
def test_malformed_html_yields_valid_marginals(fragments):
    (page,) = content_marginals(starter_model(), ["".join(fragments)])
    assert all(0 <= marginal <= 1 + 1e-9 for _, marginal in page)


def test_message_passing_matches_brute_force_marginals():
    parents = [-1, 0, 1, 1, 0, 4, -1, 6]
    depths = [0, 1, 2, 2, 1, 2, 0, 1]
    is_text = np.isin(np.arange(8), [2, 3, 5, 7])
    rng = np.random.default_rng(0)
    model = TreeModel(rng.normal(size=(5, 4)), rng.normal(size=(4, 4)))
    features = rng.normal(size=(8, 5))
    marginals = np.zeros((8, 4))
    edge_counts = np.zeros((4, 4))
    total = 0
    for states in product(
        *[(BOILERPLATE, CONTENT) if has_text else STATES for has_text in is_text]
    ):
        edges = [
            (states[parent], state)
            for parent, state in zip(parents, states)
            if parent >= 0
        ]
        node_score = (features @ model.node_weights)[range(8), states].sum()
        weight = np.exp(node_score + sum(model.edge_weights[edge] for edge in edges))
        marginals[range(8), states] += weight
        np.add.at(edge_counts, tuple(zip(*edges)), weight)
        total += weight
    actual = model.infer(
        Evidence(Trees(parents, depths), features, ~is_text, np.ones(8, bool))
    )
    assert actual == tuple(
        map(pytest.approx, (marginals / total, edge_counts / total, np.log(total)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout):
    assert extract_content_blocks(LAYOUTS[layout]) == [TITLE, FIRST, SECOND]


def test_held_out_character_level_precision_and_recall():
    predicted_chars = expected_chars = correct_chars = 0
    for html, main_text in generate_synthetic_pages(300, seed=1):
        predicted, expected = set(extract_content_blocks(html)), set(
            main_text.split("\n\n")
        )
        predicted_chars, expected_chars, correct_chars = (
            total + sum(map(len, texts))
            for total, texts in [
                (predicted_chars, predicted),
                (expected_chars, expected),
                (correct_chars, predicted & expected),
            ]
        )
    assert (
        correct_chars / predicted_chars > 0.97 and correct_chars / expected_chars > 0.97
    )


def test_extracts_exact_article_from_every_sample_page(spark, larger_sample_dir):
    def parse_article(html: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_table(spark, larger_sample_dir, "pages").collect()
    expected = [
        (i, url, parse_article(html), len(parse_article(html)))
        for i, url, html in pages
    ]
    actual_df = queries.extract_main_texts(spark, larger_sample_dir).drop("marginals")
    assert_same_rows(actual_df.collect(), expected)


def test_handles_edge_case_pages(spark):
    paragraphs = [f"Line {n}." for n in range(20_000)]
    long_page = (
        f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}<div class=ad>x</div>"
    )
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (1, "u", "", ""),
        (2, "u", "<html><head></head><body> </body>", ""),
        (3, "u", f"<nav>{LINKS}</nav>", ""),
        (4, "u", "Just text 🙂.", "Just text 🙂."),
        (5, "u", long_page, "\n\n".join(paragraphs)),
        (
            6,
            "u",
            "<div>" * 5_000 + f"<article>{ARTICLE_HTML}",
            f"{TITLE}\n\n{FIRST}\n\n{SECOND}",
        ),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    actual_df = extract_text(pages_df, starter_model()).drop("marginals")
    assert_same_rows(
        actual_df.collect(), [(i, url, text, len(text)) for i, url, _, text in cases]
    )
    assert extract_text(table(spark, [], PAGES_SCHEMA), starter_model()).isEmpty()


def test_model_learns_content_from_training_labels(spark):
    def make_page(seed: int) -> str:
        return f"<article><p>{prose(seed, 30)}</article><aside><p>{prose(-seed, 30)}</aside>"

    rows = [(make_page(seed), prose(-seed, 30)) for seed in range(1, 20)] + [
        (None, "x"),
        ("", None),
    ]
    model = fit_extractor(table(spark, rows, "html string, text string"))
    holdout_df = table(spark, [(0, "u", make_page(99))], PAGES_SCHEMA)
    assert extract_text(holdout_df, model).first().text == prose(-99, 30)
