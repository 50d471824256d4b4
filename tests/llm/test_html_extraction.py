"""Tests for HTML main-text extraction. All pages, people and comments are synthetic."""

import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from simrec.llm.html_blocks import flatten
from simrec.llm.html_examples import generate_example_pages
from simrec.llm.html_extraction import extract_main_text, label_blocks, train_block_tree
from simrec.llm.html_features import block_features
from simrec.llm.kernels.decision_tree import classify
from tests.llm.support import count_rows_by, prose, with_conflicting_columns
from tests.support import create_df

PAGE_SCHEMA = "page_id long, url string, html string"

FIRST = prose(1, 60)
SECOND = prose(2, 25)
OTHER = prose(3, 70)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND} <a href=x>here</a>.</p>"
ARTICLE_TEXT = f"A title {FIRST} Yes. More {SECOND} here."
LEAD_TEXT = prose(1, 6)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><p>A motto</p></header><nav>{MENU_HTML}</nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under news</footer></article>
        <section id="comments"><article><p>{OTHER} {OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>&copy; {OTHER}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieBanner">{OTHER}</div>{MENU_HTML}
        <div class="layout with-sidebar"><div class="entry-content">{ARTICLE_HTML}
        <div class="ad-slot">Buy now and save</div></div><div id="sidebar">{SECOND}</div></div>""",
    "anonymous": f"""<div>{MENU_HTML}</div><div>{SECOND}</div><div><div>{ARTICLE_HTML}</div>
        <div><h3>Opinions</h3><div><p>{OTHER} {OTHER}</p></div></div></div><div>{SECOND}</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{SECOND}<tr><td>All rights reserved</table>",
    "in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "article header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article>",
    "no headline": f"""<div class="page with-sidebar">{MENU_HTML}<div class="post-body">
        {ARTICLE_HTML.replace("h1", "h2")}</div><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "title apart": f"""{MENU_HTML}<div><h1>A title</h1><p>{LEAD_TEXT}</p></div>
        <div>{ARTICLE_HTML.replace("<h1>A title</h1>", "").replace(LEAD_TEXT, "")}</div>
        {MENU_HTML}<div>{SECOND}</div>""",
    "in parts": f"""<div class=x1>{ARTICLE_HTML.replace("<h2>", "</div><div class=x1><h2>")}</div>
        <div class=x2><p>{SECOND}</p></div>""",
    "site name on top": f"""<div><h1>Site</h1>A motto</div>{MENU_HTML}
        <div>{ARTICLE_HTML.replace("h1", "h2")}</div><div><p>{SECOND}</p></div>""",
    "captioned": f"""<div>{ARTICLE_HTML}<div><h3>12 Comments</h3>{f"<p>{OTHER}" * 12}</div></div>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(label_blocks(generate_example_pages(spark)))


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in flatten(page)[0]]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("a<b>b</b>c<br>d\n\t e<p>f", ["abc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&bogus;", ["<p> &amp; é😀 &bogus;"]),
        ("1 < 2 <3 <p title='a>b' class=\"<p>\">x", ["1 < 2 <3", "x"]),
        ('<SCRIPT>a="</p><p>"</Script >x<style>p{}</style><!-- <p>y -->z', ["xz"]),
        (
            "<title>t</title><svg/>a<svg><text>b</text></svg><div hidden>c</div>d",
            ["a", "d"],
        ),
        ("</div></p>a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["� A"]),
    ],
    ids=range(8),
)
def test_extracts_blocks_from_edge_case_markup(page, texts):
    assert extract_block_texts(page) == texts


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / ! - = ' x &# <p> <h1> </h1> <td> <li> <div> </div> <header>"
            " <article> <a\thref> </a> <script> <main> <body>".split(" ")
        )
    )
)
def test_arbitrary_markup_yields_features_for_every_block(parts):
    blocks, elements = flatten("".join(parts))
    assert len(block_features(blocks, elements)) == len(blocks)


@pytest.mark.parametrize(
    "run", ["<div>a", "<", "<a ", "<!--", "</p>", "<a b='", "<script ", "&"]
)
def test_repeated_markup_parses_in_linear_time(run):
    start_time = time.process_time()
    block_features(*flatten(run * 50_000))
    assert time.process_time() - start_time < 10


def test_classifier_accuracy_on_held_out_blocks(spark, tree):
    blocks = label_blocks(generate_example_pages(spark, 150, seed=1)).collect()
    num_correct = sum(
        classify(tree, block.features) == block.is_main for block in blocks
    )
    assert num_correct >= 0.98 * len(blocks)


def test_extracts_exact_article_text_from_handwritten_layouts(spark, tree):
    pages = create_df(
        spark, [(1, name, html) for name, html in LAYOUTS.items()], PAGE_SCHEMA
    )
    actual = dict(extract_main_text(pages, tree).select("url", "text").collect())
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_handles_edge_case_pages(spark, tree):
    long_text = prose("long", 100_000)
    cases = [
        (None, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}</nav>", ""),
        (4, f"<p>{long_text}", long_text),
    ]
    cases += [(5, ARTICLE_HTML, ARTICLE_TEXT)] * 2
    pages = with_conflicting_columns(
        create_df(spark, [(n, None, html) for n, html, _ in cases], PAGE_SCHEMA)
    )
    assert count_rows_by(extract_main_text(pages, tree)) == Counter(
        (n, None, text) for n, _, text in cases
    )
    assert extract_main_text(pages.limit(0), tree).isEmpty()


def test_tree_trained_without_labels_rejects_all_blocks(spark):
    unlabeled = generate_example_pages(spark, 3).withColumn(
        "main_text", F.lit(None).cast("string")
    )
    assert train_block_tree(label_blocks(unlabeled)) is False
