"""Main-text extraction, leak search and the quality classifier."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from versionary.llm import decontamination, html_extraction, quality_classifier, queries

#: A made-up page with everything that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) document.write("<p>no</p>")</script></head><body class="no-sidebar">
<div class="menu"><a href=x>Home</a> <a href=y>About</a></div><div class="cookie-notice">We use cookies on this site today</div>
<article><header><h1>Trees &amp;  woods</h1></header><p>The <b>oak</b> is&nbsp;old,<br>and the ash is taller than most of them.</p>
<aside>Read more about pines</aside><p>Yews live for a thousand years or longer &lt;here&gt;.</p></article>
<div id="comments"><p>Great post, thank you very much indeed for this article</p></div><footer>Copyright and legal words</footer></body></html>"""
TEXT = "Trees & woods\n\nThe oak is old, and the ash is taller than most of them.\n\nYews live for a thousand years or longer <here>."


def test_article_without_its_surroundings(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "<p><div", None),
                                   (4, "u", "<p>Plain words only</p>", "x")], "page_id long, url string, html string, text string")
    out = {(r.page_id, r.n_chars): r.text for r in html_extraction.main_text(pages, html_extraction.Weights()).collect()}
    assert out[1, len(TEXT)] == TEXT
    assert out[2, 0] == out[3, 0] == ""
    assert out[4, 16] == "Plain words only"
    assert html_extraction.main_text(pages.limit(0), html_extraction.learn_weights(pages.limit(0))).count() == 0


def test_learned_weights_keep_text_in_plain_containers():
    outside = "<div><section>" + "All sections and pages of this site " * 20 + "</section></div>"
    weights = html_extraction.learn([outside + PAGE] * 20 + [outside] * 20)
    text = "Larches lose their needles in autumn, unlike most conifers."
    assert html_extraction.extract(f"<body><nav>Home</nav><div><section><p>{text}</p></section></div></body>", weights) == text
    assert html_extraction.extract(f"<article><div><p>{text}</p></div></article>", weights) == text
    assert html_extraction.extract(PAGE, weights) == TEXT
    assert html_extraction.learn([outside] * 20) == html_extraction.Weights()


def test_weights_are_learned_from_whole_pages(spark):
    html = PAGE.replace("The <b>oak</b>", "The oak stands. " * 20_000) + "<h6>Partners</h6>" * 9
    pages = spark.createDataFrame([(1, html), (2, PAGE), (3, None)], "page_id long, html string")
    weights = html_extraction.learn_weights(pages)
    assert weights == html_extraction.learn([html, PAGE])
    assert weights.tags["h6"] < -0.5


def test_best_region_is_the_maximum_over_all_regions():
    rng = random.Random(6)
    weights = html_extraction.Weights()
    for _ in range(50):
        html = "".join(rng.choice(["<nav>menu a b</nav>", "<p>some words here</p>", "<hr>" * 9, "<p>x</p>"]) for _ in range(12))
        found = html_extraction.blocks(html, weights)
        value = lambda i, j: sum(s for _, s, _ in found[i:j]) + sum(t for _, _, t in found[i + 1:j])
        best = max(((value(i, j), i, j) for i in range(len(found)) for j in range(i + 1, len(found) + 1)), default=(0, 0, 0))
        text = html_extraction.extract(html, weights)
        regions = ["\n\n".join(t for t, s, _ in found[i:j] if s > 0) for i in range(len(found)) for j in range(i + 1, len(found) + 1)
                   if abs(value(i, j) - best[0]) < 1e-9]
        assert text in regions or best[0] <= 0 and text == ""


def plain_tiles(a, b, least):
    """Greedy tiling by comparing every pair of places: total length covered."""
    free_a, free_b, total = [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for j in range(len(b)):
            for i in range(len(a)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < least:
            return total
        free_a[i:i + n] = free_b[j:j + n] = [False] * n
        total += n


def test_tiles_match_the_plain_method():
    rng = random.Random(8)
    for _ in range(150):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(25))] for _ in range(2))
        tiles = decontamination.tile_pair(np.array(a, int), np.array(b, int), 3)
        assert sum(n for *_, n in tiles) == plain_tiles(a, b, 3)


def test_reordered_passages_leak(spark):
    words = [f"w{k}" for k in range(40)]
    item = " ".join(words)
    texts = ["intro " + item.upper().replace(" ", ", ") + " end", " ".join(words[20:] + ["and", "then"] + words[:20]), " ".join(words[:12]),
             None, "", item, item]
    docs = spark.createDataFrame([(min(k, 5), t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, item_id int, coverage string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "a b"), (4, "none of these words occurs in any text")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in decontamination.find_leaks(docs, items).collect())
    assert found == [(0, 1, 1.0, 1), (1, 1, 1.0, 2), (5, 1, 1.0, 1), (5, 1, 1.0, 1)]
    for chars in (1, 10_000):  # one item a pass, and all at once
        kept = decontamination.drop_leaking(docs, items, block_chars=chars)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert decontamination.find_leaks(docs.limit(0), items).count() == decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(os.path.join(data_root(), "sf0.01", "labels.parquet")).select("doc_id", "quality")
    rows = queries.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").where("quality is not null").toPandas()
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert (good[:, None] > bad).mean() > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (1, "a b c", "y")], "doc_id long, text string, score string")
    model = quality_classifier.fit_model(docs, docs.where(F.lit(False)))
    assert [r.score for r in quality_classifier.score(docs, model).collect()] == [0.5] * 3
    assert quality_classifier.score(docs.limit(0), model).count() == 0


def test_prior_is_recovered():
    rng = np.random.default_rng(1)
    good = rng.normal(3, 1, 4000)
    mixed = np.concatenate([rng.normal(3, 1, 2400), rng.normal(-3, 1, 1600)])
    assert quality_classifier.estimate_prior(good, mixed) == pytest.approx(0.6, abs=0.08)
