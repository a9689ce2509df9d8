"""Tests for main-text extraction on pages not seen in training. The pages defined here are synthetic."""

import re
import time
from html import unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paytide.llm import queries
from paytide.llm.boosted_trees import BoostedTrees, TreeBoostingParams
from paytide.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    general_extractor,
    predict_main_texts,
    train_extractor,
)
from paytide.llm.page_layouts import generate_labelled_pages
from tests.llm.corpora import prose, read_stored_rows, table
from tests.support.compare import assert_same_rows

KEEP_ALL_MODEL = BoostedTrees(1.0, [])
A = prose(1, 60)
B = prose(2, 35)
C = prose(3, 80)
TALK = prose(4, 150)
NAV_LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
STORY = f"<h1>The title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
STORY_TEXT = f"The title\n{A}\nShort.\n{B}"

PAGES = {
    "semantic": (
        f"""<header><h1>Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{STORY}</article>
        <section id="comments"><h2>Comments</h2><article><p>{TALK}</p></article><article><p>{TALK}</p></article>
        </section>
        </main><aside><p>{C}</p></aside><footer>All rights reserved</footer>""",
        STORY_TEXT,
    ),
    "named boxes": (
        f"""<div class="cookie-banner"><p>{C}</p><button>Accept</button></div><div id="menu"><ul>{NAV_LINKS}</ul></div>
        <div class="page has-sidebar"><div class="post">{STORY}</div><div class="sidebar"><p>{C}</p></div></div>
        <div class="commentList"><div class="comment"><p>{TALK}</p></div></div><div id="footer">Contact us</div>""",
        STORY_TEXT,
    ),
    "nameless boxes": (
        f"<div><ul>{NAV_LINKS}</ul></div><div>{STORY}</div><div><ul>{NAV_LINKS}</ul>Since 2020</div>",
        STORY_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{STORY}</table>",
        STORY_TEXT,
    ),
    "one form": (
        f'<form id="all"><input name="state"><nav>{NAV_LINKS}</nav><div id="content">{STORY}</div></form>',
        STORY_TEXT,
    ),
    "bare": (f"<html><body>{STORY}</body></html>", STORY_TEXT),
    "bare between furniture": (
        f"<nav><ul>{NAV_LINKS}</ul></nav>{STORY}<footer>{B}</footer>",
        STORY_TEXT,
    ),
    "furniture inside": (
        f"""<article><h1>The title</h1><p>{A}</p><div class="ad">{C}</div><h2>Next</h2><ul><li>one<li>two</ul>
        <aside>{C}</aside><blockquote>{B}</blockquote><form><label>Mail</label><input></form></article>""",
        f"The title\n{A}\nNext\none\ntwo\n{B}",
    ),
    "links in the text": (
        f'<nav>{NAV_LINKS}</nav><article><p>{A}</p><p>See <a href="/x">the whole report</a>.</p><p>{B}</p></article>',
        f"{A}\nSee the whole report.\n{B}",
    ),
    "in parts": (
        f'<nav>{NAV_LINKS}</nav><div class="x">{STORY}</div><div class="ad">{TALK}</div><div class="x"><p>{C}</p></div>',
        f"{STORY_TEXT}\n{C}",
    ),
    "untitled": (
        f"<header><h1>Site</h1></header><article><p>{B}</p></article><aside><p>{TALK}</p></aside>",
        B,
    ),
    "furniture only": (
        f'<nav><ul>{NAV_LINKS}</ul></nav><div class="ad">{B}</div><footer>{A}</footer>',
        "",
    ),
    "empty article": (
        f"<nav>{NAV_LINKS}</nav><article></article><footer>{A}</footer>",
        "",
    ),
    "one paragraph": ("<p>Hello there</p>", "Hello there"),
    "no markup": (A, A),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_handwritten_layouts(name):
    html, expected = PAGES[name]
    assert predict_main_texts([html], general_extractor()) == [expected]


def test_extracts_main_text_from_held_out_generated_layouts():
    pages, expected = zip(*generate_labelled_pages(300, seed=1))
    actual, expected = (
        set("\n".join(texts).split("\n"))
        for texts in (predict_main_texts(pages, general_extractor()), expected)
    )
    assert len(actual & expected) / len(actual | expected) > 0.96


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a &amp;amp;\n\t b&#233;&lt;i&gt; <B>c</B>d<p> </p><p>e",
            "a &amp; bé<i> cd\ne",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        ('<script src="a.js"/><div>a<div>b</div>c</div></span></p>d', "a\nb\nc\nd"),
        (
            'a<br>b<br> <br>c<span hidden>x<span>y</span>z</span><p style="display: none">w',
            "a b\nc",
        ),
        (
            '<p><span class="text">a</span> <span class="text">b</span></p><p>cut <a href="',
            "a b\ncut",
        ),
    ],
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert predict_main_texts([html], KEEP_ALL_MODEL) == [text]


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "</p>", "<!--", '<a b="', "<", "<li><b class=ad>", "<script>", "&#1"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    predict_main_texts([piece * 30_000], KEEP_ALL_MODEL)
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_tree_finds_highest_scoring_valid_mask(nodes):
    parents = [min(parent, i) for i, (parent, _) in enumerate(nodes)]
    logits = [logit for _, logit in nodes]
    all_masks = [list(mask) for mask in product([False, True], repeat=len(nodes))]
    valid_masks = [
        mask
        for mask in all_masks
        if all(mask[i] <= mask[parent] for i, parent in enumerate(parents))
    ]
    scores = [
        sum(logit for logit, is_selected in zip(logits, mask) if is_selected)
        for mask in valid_masks
    ]
    assert scores[valid_masks.index(decode_tree(parents, logits))] == max(scores)


def test_handles_edge_case_rows_and_empty_input(spark):
    lines = [prose(n, 40) for n in range(4000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(lines)}</article>"
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        *[(2, "u", STORY, STORY_TEXT)] * 2,
    ]
    cases += [(3, "u", long_page, "\n".join(lines))]
    cases += [(4, "u", "<article><p>😀\x00é &#" + "9" * 5000 + ";", "😀\x00é �")]
    extracted_df = extract_main_text(
        table(spark, [case[:3] for case in cases], "page_id url html")
    )
    assert_same_rows(
        extracted_df,
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
    assert extract_main_text(table(spark, [], "page_id url html")).count() == 0


def test_trains_extractor_on_custom_labels(spark):
    rows = [
        (n, f"<p>{prose(n, 30)}</p><aside>{prose(-n, 9)}</aside>", prose(-n, 9))
        for n in range(1, 40)
    ]
    model = train_extractor(
        table(spark, [*rows, (0, None, "x")], "page_id html main_text"),
        30,
        TreeBoostingParams(trees=10),
    )
    assert predict_main_texts([f"<p>{A}</p><aside>{B}</aside>"], model) == [B]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(html)) for page_id, url, html in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir).drop("n_chars"), expected)
