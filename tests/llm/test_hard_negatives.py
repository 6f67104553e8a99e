"""Hard negatives and the cover tree against comparing all pairs of vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from versionary.llm import cover_tree, hard_negatives


def plain(rows, positives=5, negatives=5):
    """Hard negatives of the anchors, ids divisible by 10, by comparing all rows."""
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    out = set()
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = (vectors @ vectors[anchor]).astype(int)
        order = np.lexsort((ids, -scores))
        near = [n for n in order if labels[n] == labels[anchor] and ids[n] != ids[anchor]][:positives]
        for p in near:
            hard = [n for n in order if labels[n] != labels[anchor] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            out |= {(ids[anchor], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(hard[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in loose groups, with copies and ties."""
    rnd = np.random.default_rng(3)
    centres = rnd.normal(0, 60, (6, 8))
    vectors = np.floor(centres[rnd.integers(0, 6, 700)] + rnd.normal(0, 25, (700, 8)))
    vectors[100:180] = vectors[5]
    vectors[200:204] = 0
    return [(n, int(label), vector.tolist()) for n, (label, vector) in enumerate(zip(rnd.integers(0, 3, 700), vectors))]


def test_hard_negatives_equal_comparing_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 40)
    found = hard_negatives.mine(spark.createDataFrame(rows, "id long, label long, vector array<double>"), F.col("id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == plain(rows)


@pytest.mark.parametrize("leaf", [4, 64])
def test_the_tree_finds_what_a_scan_finds_and_skips_nodes(rows, monkeypatch, leaf):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", leaf)
    monkeypatch.setattr(cover_tree, "CHILD_ROWS", 1)
    ids, labels, vectors = (np.array([r[k] for r in rows]) for k in range(3))
    tree = cover_tree.CoverTree(ids, labels, vectors)
    assert tree.root.rows is None
    for n in range(0, 700, 35):
        scores = vectors @ vectors[n]
        for low, high in ((-np.inf, np.inf), (1000, 9000), (1e9, 1e10)):
            wanted = [m for m in np.lexsort((ids, -scores)) if low <= scores[m] <= high and labels[m] != labels[n] and m != n][:5]
            found, found_scores = tree.search(vectors[n], 5, low, high, n, labels[n], False)
            assert found.tolist() == wanted and found_scores.tolist() == scores[wanted].tolist()


def test_rows_without_label_or_whole_vector_take_no_part(spark):
    # made-up rows, most of them broken on purpose
    rows = [(1, 0, [0.5, -0.01]), (None, 0, [1.0]), (2, None, [1.0]), (3, 0, None), (4, 0, [1.0, None]), (5, 0, [float("nan")]),
            (6, 0, [float("inf")]), (7, 1, [])]
    given = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    scaled = hard_negatives.scaled_vectors(given, "vec_id", "label", "embedding", 256)
    assert [tuple(r) for r in scaled.orderBy("id").collect()] == [(1, 0, [128.0, -3.0]), (7, 1, [])]
    assert hard_negatives.mine(scaled, F.lit(True)).count() == 0
    assert hard_negatives.mine(scaled.where("false"), F.lit(True)).count() == 0
