"""Main-text extraction: held-out example pages, exact marginals and odd pages."""

import itertools
import time

import numpy as np
import pytest

from newsflow.llm import main_text
from newsflow.llm.page_examples import labelled_pages
from newsflow.llm.page_tree import FEATURES, ContentModel, Forest, Tree


@pytest.fixture(scope="module")
def model():
    return main_text.fit(800)


def test_held_out_blocks(model):
    trees = labelled_pages(300, seed=77)
    forest = Forest(trees)
    chance, _ = model.marginals(forest)
    right = [(chance[start + node] > 0.5) == tree.labels[node]
             for tree, start in zip(trees, forest.starts) for node, _ in tree.blocks]
    assert np.mean(right) > 0.97


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    model = ContentModel()
    model.look, model.pair = rng.normal(size=FEATURES), rng.normal(size=(2, 2))
    tree = Tree("<div><p>a</p><ul><li>b<li>c</ul></div><p>d")
    forest = Forest([tree])
    own = np.add.reduceat(model.look[forest.looks], forest.first)
    total, chance = 0.0, np.zeros(len(own))
    for state in itertools.product((0, 1), repeat=len(own)):
        weight = np.exp(sum(own[i] for i, s in enumerate(state) if s)
                        + sum(model.pair[state[p], s] for p, s in zip(tree.parent[1:], state[1:])))
        total += weight
        chance += weight * np.array(state)
    assert np.allclose(model.marginals(forest)[0], chance / total)


def test_deep_and_broken_markup_takes_little_time(model):
    pages = ["<ul>" * 30_000 + "x", "<b>" * 30_000 + "<p>x</p>" * 30_000, "</div>" * 100_000, "<" * 100_000,
             "<p><b>" * 30_000]
    started = time.monotonic()
    main_text.texts(pages, model)
    assert time.monotonic() - started < 60


def test_formulas_and_open_heads_keep_their_text():
    def shown(html):
        return [text for _, text in Tree(html).blocks]

    assert shown("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p>") == ["Let x=2 hold."]
    head = "<html><head><meta charset=utf-8><noscript><img src=a><p>none</p></noscript><title>t</title>"
    assert shown(head + "<article><p>One.<p>Two.</article>") == ["One.", "Two."]
    assert shown(head + "\n<img src=b>One.") == shown(head + "\nOne.") == ["One."]


@pytest.mark.parametrize("opening, closing", [
    ("<article>", "</article>"), ("<main><div class=content>", "</div></main>"), ("<div class=post>", "</div>")])
def test_articles_keep_headings_and_linked_paragraphs(model, opening, closing):
    inside = ["Rates rise again", "The bank raised its rate for the third time this year, as prices went on rising.",
              "What it means", "Read the full statement of the bank", "Loans will cost more from next month on, banks say.",
              "A chart of the rate", "Savers gain", "First, look at the terms.", "Then compare the offers of several banks."]
    h1, first, h3, link, second, caption, h2, *steps = inside
    page = (f"<html><body><header class=masthead><h2>The Daily</h2></header><nav><a href=/>Home</a> <a href=/m>Markets</a></nav>"
            f"{opening}<h1>{h1}</h1><p>{first}</p><h3>{h3}</h3><p><a href=/s>{link}</a></p><p>{second}</p>"
            f"<figure><img src=c><figcaption>{caption}</figcaption></figure><h2>{h2}</h2><ol><li>{steps[0]}</li><li>{steps[1]}</li></ol>{closing}"
            "<section class=comments><h2>Comments</h2><div class=comment><p>I do not agree with this at all.</p></div></section>"
            "<div class=related><h2>Read next</h2><ul><li><a href=/1>Prices fall</a></li><li><a href=/2>Jobs grow</a></li></ul></div>"
            "<footer>Imprint</footer></body></html>")
    assert main_text.texts([page], model) == ["\n".join(inside)]


def test_pages(spark, model):
    article = ("<!DOCTYPE html><head><title>t</title><script>var t='</p>'</script></head><body><nav><ul><li><a href=/>"
               "Home</a></ul></nav><div class=ad>Buy it now.</div><article><h1>A&nbsp;title &amp; more</h1><p>First <b>bold"
               "</b>\n\n text of the page, which goes on.<p>Second   text, which is a little longer than that.</p>"
               "<div class='comments'><p>I like it</p></div></article><footer>&copy; us</footer>")
    pages = [(1, "u", article), (2, None, None), (3, "u", ""), (4, "u", "<div><div>"), (1, "u", article),
             (5, "u", "<p>" * 3000 + "x"), (6, "u", "<!-- <p>never shown</p>")]
    table = spark.createDataFrame([(*p, "other", 1) for p in pages], "page_id long, url string, html string, text string, n int")
    rows = main_text.extract(spark, table, model).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages)
    assert found[1] == ("A title & more\nFirst bold text of the page, which goes on.\n"
                        "Second text, which is a little longer than that.")
    assert [found[i] for i in (2, 3, 4, 6)] == [""] * 4
    assert main_text.extract(spark, table.limit(0), model).count() == 0
