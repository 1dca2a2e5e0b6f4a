"""Main text extraction. All pages are made up for the tests."""

import itertools
import random

import numpy as np

from checkmart.llm import main_text as mt

SCHEMA = "page_id long, url string, html string"
PROSE = "The river rose over night, and by noon, when the rain had stopped, half of the town stood under water."
NONE = np.zeros(mt.FEATURES + 1)


def texts(spark, *pages):
    rows = spark.createDataFrame([(i, f"u{i}", h) for i, h in enumerate(pages)], SCHEMA)
    return [r.text for r in mt.extract_main_text(rows).orderBy("page_id").collect()]


def test_an_article_without_its_surroundings(spark):
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body class="has-sidebar">
      <header><h2>My site</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
      <div class="cookie-notice"><p>{PROSE}</p></div><!-- <p>hidden</p> -->
      <article><header><h1>Flood &amp; rain</h1></header><p>{PROSE}<br>Short.<p><b>Wa</b>ter&nbsp;&#233;
      <div class="ad">Buy boots, now!</div><ul><li>one</li><li>two</ul></article>
      <aside><p>{PROSE}</p></aside><form><label>Mail</label><button>Send</button></form>
      <section id="comments"><article class="comment"><p>{PROSE}</p></article></section><footer>&copy; me</footer>"""
    assert texts(spark, page) == [f"Flood & rain {PROSE} Short. Water é one two"]


def test_odd_pages(spark):
    long = "<article><p>" + "word " * 400_000 + "</p></article>"
    deep = "<div>" * 20_000 + "<p>x</p>"
    found = texts(spark, None, "", "<nav>menu</nav>", long, long, deep, "<article><p>cut off &am", "<<>< </ <article>a<")
    assert found[:3] == ["", "", ""]
    assert found[3] == found[4] == ("word " * 400_000).strip()
    assert found[6] == "cut off &am"


def test_an_empty_table(spark):
    assert mt.extract_main_text(spark.createDataFrame([], SCHEMA + ", text int, n_chars string")).count() == 0


def test_plain_wording_is_learned_where_markup_says_nothing(spark):
    taught = [f"<nav><a href=x>Item {i}</a></nav><article><p>{PROSE} {i}</p></article>" for i in range(50)]
    unmarked = f"<div><a href=x>Start</a></div><div><a href=y>All items</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div>"
    assert texts(spark, *taught, unmarked)[-1] == f"{PROSE} {PROSE}"


def test_the_labelling_is_the_cheapest():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 9)
        scores = [rng.randint(-6, 6) / 2 for _ in range(n)]
        edges = [(a, b, rng.randint(0, 4) / 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.4]

        def cost(labels):
            return sum(abs(s) for s, c in zip(scores, labels) if c != (s > 0) and s) + sum(w for a, b, w in edges if labels[a] != labels[b])

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(mt.cheapest_labels(scores, edges)) - least) < 1e-6


def test_a_page_of_many_blocks_is_labelled_in_one_go():
    page = "<article>" + "<p>One line.</p><div class=ad>Buy</div>" * 20_000 + "</article>"
    assert mt.main_text(page, NONE) == " ".join(["One line."] * 20_000)
