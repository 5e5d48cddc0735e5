"""Main text of web pages.  All pages are made up for the tests."""

import time

import numpy as np
import pytest

from sparkmeans.llm import main_text
from sparkmeans.llm.page_blocks import blocks_of
from sparkmeans.llm.page_layouts import MARK, Layouts

PAGE = """<!DOCTYPE html><html><head><title>Name</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav><!-- <p>not shown</p> -->
<div class="cookie-notice"><p>We use cookies to make this site better.</p></div>
<article><h1>A  walk\n by the sea</h1><p title="a>b">It was <b>ver</b>y windy &amp; cold.<br>We went home.
<p>Later the sun came out, and we &lt;3 it.</p><div class="ad">Buy one boat, get one free.</div><p>That was all.</p></article>
<section class="comments"><div class="comment"><p>What a nice walk that was!</p></div></section>
<form><label>Email</label><button>Send</button></form><footer>&copy; Some site. All rights reserved."""
TEXT = "A walk by the sea It was very windy & cold. We went home. Later the sun came out, and we <3 it. That was all."


def test_texts_of_a_table(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<p", "old"), (5, PAGE, "old"), (None, "<script>x", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").repartition(2)
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: TEXT, 2: "", 3: "", 4: "", 5: TEXT, None: ""}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_accuracy_on_unseen_pages():
    layouts, labeller = Layouts(99), main_text.trained()
    pages = [blocks_of(layouts.page()) for _ in range(300)]
    labels = [np.array([MARK in b.text for b in page]) for page in pages]
    for page in pages:
        for b in page:
            b.text = b.text.replace(MARK, "")
    right = np.concatenate([a == b for a, b in zip(labeller.label(pages), labels)])
    assert right.mean() > 0.97
    alone = [labeller.label([page])[0] for page in pages[:20]]
    assert all((a == b).all() for a, b in zip(alone, labeller.label(pages)))


@pytest.mark.parametrize("part", ["<", "<a ", "<!--", "</", '<a href="', "<p>", "<div></p>", "<a title='x>b", "&"])
def test_broken_markup_takes_no_longer(part):
    start = time.monotonic()
    blocks_of(part * 50_000)
    assert time.monotonic() - start < 10
