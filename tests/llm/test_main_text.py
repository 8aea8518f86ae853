"""Extraction of main text: parsing, exact marginals, held-out pages and odd ones."""

import itertools
import math
import random

import pytest

from marquee.llm.html_tree import parse
from marquee.llm.labelled_pages import labelled_pages
from marquee.llm.main_text import PAIRS, BlockModel, block_features, block_labels, extracted, main_text, train


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_marginals_are_those_of_all_labellings():
    rng, model = random.Random(1), BlockModel()
    page = parse("<div>a<p>b<p>c</div><ul><li>d<li>e</ul>")
    for block in page.blocks:
        for f in block_features(block):
            model.feature[f] = rng.uniform(-1, 1)
        for pair in PAIRS:
            model.pair["any", *pair] = rng.uniform(-2, 2)
            model.pair[block.tag, *pair] = rng.uniform(-2, 2)
    mass = [[0.0, 0.0] for _ in page.blocks]
    for labels in itertools.product((0, 1), repeat=len(page.blocks)):
        score = sum(model.feature[f] for b, on in zip(page.blocks, labels) if on for f in block_features(b))
        for b, label in list(zip(page.blocks, labels))[1:]:
            pair = labels[b.parent], label
            score += model.pair.get(("any", *pair), 0) + model.pair.get((b.tag, *pair), 0)
        for own, label in zip(mass, labels):
            own[label] += math.exp(score)
    assert model.beliefs(page)[0] == pytest.approx([math.log(on / off) for off, on in mass])


def test_held_out_pages(model):
    wrong = blocks = 0
    for source in labelled_pages(200, seed=77):
        page = parse(source)
        for block, label, odds in zip(page.blocks, block_labels(page), model.beliefs(page)[0]):
            wrong += block.characters > 0 and (odds > 0) != label
            blocks += block.characters > 0
    assert wrong < 0.01 * blocks


def test_badly_written_pages(model):
    page = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style><script>var t="</p><p>no";</script></head>
    <body><nav><ul><li><a href="/a>b">menu</a><li>more</ul></nav><!-- <p>hidden</p> --><div class="ad">Buy &amp; save.</div>
    <article><h1>A &quot;title&quot;</h1><p><b>First
       words</b>, joi<i>ned</i>.<br>Next&nbsp;line <p>Short.<p>1 < 2 &eacute;</article>
    <section class="comments"><p>I read all of it and have an opinion on every word.</p></section>
    <footer>&copy; somebody"""
    assert main_text(model, page) == 'A "title" First words, joined. Next line Short. 1 < 2 é'


# Written by hand, unlike the pages that the model learns from.
PAGES = [
    ("<header><h1>Site name</h1></header><article><h1>Rain in May</h1><p>It rained for a week, and the river rose.</p></article>"
     "<footer><h2>Contact</h2><p>Mail us</p></footer>", "Rain in May It rained for a week, and the river rose."),
    ("<body><header><h2>The Daily</h2><p>News since 1900</p></header><main><header><h1>A find</h1></header><p>They dug up a jar.</p>"
     "<p>It was empty.</p></main></body>", "A find They dug up a jar. It was empty."),
    ("<article><p>See <a>here<svg><g><path d=''/></g></svg></a>, then go<script>track()</script>ing on <button>Ok</button>home.</p></article>",
     "See here, then going on home."),
    ("<div id=top-bar><a href=/>Home</a></div><div class='content main'><h1>Soup</h1><ul><li>Two onions</li><li>Salt</li></ul><p>Boil it all.</p></div>"
     "<div class='cookie-banner'><p>We use cookies.</p><button>Fine</button></div><footer><p>All rights reserved</p></footer>",
     "Soup Two onions Salt Boil it all."),
    ("<nav><ul><li><a href=/a>A</a></li></ul></nav><article><h2>Trains</h2><table><tr><td>Nine</td><td>North</td></tr></table><p>None on Sundays.</p>"
     "<aside><p>Read more about buses</p></aside></article><section class=comments><p>Great article, thanks!</p></section>",
     "Trains Nine North None on Sundays."),
]


@pytest.mark.parametrize("source,text", PAGES)
def test_pages_written_by_hand(model, source, text):
    assert main_text(model, source) == text


def test_odd_pages(spark, model):
    deep = "<article>" + "<div>" * 20_000 + "the bottom" + "</div>" * 20_000
    rows = [(1, None), (2, ""), (3, "<"), (4, "<p"), (5, "<nav><a href=x>menu</a></nav>"), (6, deep), (6, deep), (None, "<!-- open"),
            (8, "<article><p>" + "long text " * 100_000 + "</p>")]
    pages = spark.createDataFrame([(i, h, "kept") for i, h in rows], "page_id long, html string, url string")
    got = [(r.page_id, r.text) for r in extracted(pages, model).collect()]
    assert len(got) == len(rows)
    texts = dict(got)
    assert texts[1] == texts[2] == texts[5] == texts[None] == ""
    assert len(texts[8]) == 999_999
    assert extracted(pages.limit(0), model).count() == 0
