"""Main text of real and made-up pages, by unseen layouts and odd markup."""

import random

import numpy as np

from opsframe.llm import html, layouts
from opsframe.llm.recurrent import SequenceLabeller


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    sequences = [rng.normal(size=(n, 3)).astype(np.float32) for n in (4, 2)]
    labels = [np.ones(4, np.float32), np.zeros(2, np.float32)]
    network = SequenceLabeller(3, hidden=4)

    def loss():
        return -sum(np.log(np.where(y > 0, p, 1 - p)).sum() for p, y in zip(network.predict(sequences), labels)) / 6

    before = [w.copy() for w in (network.ahead.w, network.back.w, network.out)]
    start = loss()
    network.fit(sequences, labels, epochs=1, rate=1e-3)  # the first step goes against each slope's sign
    moved = [np.sign(b - a) for b, a in zip(before, (network.ahead.w, network.back.w, network.out))]
    for weights, old, sign in zip((network.ahead.w, network.back.w, network.out), before, moved):
        weights[...] = old
        for at in list(np.ndindex(old.shape))[::7]:
            weights[at] = old[at] + 0.01
            up = loss()
            weights[at] = old[at] - 0.01
            slope = (up - loss()) / 0.02
            weights[at] = old[at]
            assert abs(slope) < 1e-4 or np.sign(slope) == sign[at]
    assert loss() == start


def test_unseen_layouts():
    rng = random.Random(77)
    pages = [layouts.page(rng) for _ in range(300)]
    found = html.labeller().predict([html.blocks(page)[1] for page, _ in pages])
    right = [((p > 0.5) == np.array(wanted, bool)).all() for p, (_, wanted) in zip(found, pages)]
    assert np.mean(right) > 0.95


def test_text_behind_elements_without_text():
    for odd in ('<svg class="i"/>', "<svg a='>'/>", "<select><option>", "<object data=x>", "<svg><svg>no</svg>no</svg>",
                "<svg><title/>no</svg>", "<select>no</select>", "<SVG>no</svg>"):
        for end in ("", "<svg>no</svg>", "<select>no</select>"):
            assert html.blocks(f"<p>One {odd}<p>Two</p>{end}<p>Three")[0] == ["One", "Two", "Three"], odd
    for raw in ("script", "style", "title", "textarea", "iframe"):
        assert html.blocks(f"<p>One<{raw}><p>no")[0] == ["One"]


def test_all_words_of_a_block_count():
    one, other = (html.word_vector("same " * 100 + f"{end} " * 100 + "end.", 0) for end in ("one", "other"))
    assert (one[:html.WORD_SIZE] != other[:html.WORD_SIZE]).any()


def test_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One\n  <b>t</b>wo&nbsp;words.<p>Next <i>para</i>graph with text.<br></article>"
    menu = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>'
    script = "<script>var t='</p><p>no';</script><style>p{}</style><!-- <p>no</p> -->"
    comments = '<section class="comments"><p>I liked this very much.</p></section>'
    rows = [(1, f"<html><body>{menu}{script}{article}{comments}<footer>&copy; x</footer></body></html>"),
            (2, None), (3, ""), (4, "<"), (5, "<p"), (6, "<!-- open"), (7, f"<body>{menu}</body>"),
            (8, f"{menu}<article>" + "<p>Some words here.</p>" * 3000 + "&am")]
    table = spark.createDataFrame([(i, "u", page, "x") for i, page in rows], "page_id long, url string, html string, text string")
    found = {r.id: r.text for r in html.main_text(table).collect()}
    assert found[1] == "A & B\nOne two words.\nNext paragraph with text."
    assert [found[i] for i in (2, 3, 5, 6, 7)] == [""] * 5
    assert found[8].split("\n")[:3000] == ["Some words here."] * 3000
    assert html.main_text(table.limit(0)).count() == 0
